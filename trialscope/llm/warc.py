"""Web archives as a chunked record table.

Payloads are cut into chunks, each written as a WARC record of its own: the
first opens the record, the others continue it as numbered segments. Archives
are read back as rows of record id and chunk number, and the digest of a
payload is carried from chunk to chunk, so no step needs a whole large record.
Files are written and read by Spark, on any store it knows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.session import ship_package
from trialscope.sources.store import materialize

VERSION = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
CHUNK_CHARACTERS = 1 << 16
# The standard's name for revisits of a payload that has not changed.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEX_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a string's or binary's bytes."""
    return hex_to_base32(F.sha1(payload))


def hex_to_base32(digest: Column) -> Column:
    """A 40-digit hexadecimal digest in base32: ten digits at a time make eight."""
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), HEX_DIGITS, BASE32_DIGITS)


def payload_chunks(payload: Column, size: int = CHUNK_CHARACTERS) -> Column:
    """``payload`` as an array of chunks of at most ``size`` characters; an empty one has one empty chunk.

    A payload may itself hold archive text. It is also cut inside every version
    mark, so that only records begin with one.
    """
    parts = F.when(payload.contains(VERSION.strip()), F.split(payload, r"(?<=WARC)(?=/1\.1)")).otherwise(F.array(payload))
    cut = F.transform(parts, lambda p: F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(F.length(p) / size).cast("int"), F.lit(1)) - 1),
        lambda i: F.substr(p, i * size + 1, F.lit(size))))
    return F.when(F.length(payload) <= size, parts).otherwise(F.flatten(cut))


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  revisit_from: int = 0, chunk_characters: int = CHUNK_CHARACTERS) -> None:
    """Writes one record per row of ``pages`` as WARC files in ``path``.

    Of the rows with equal payloads of at least ``revisit_from`` bytes, those
    with the smallest id are responses and the others revisits that refer to
    it and carry no payload. Smaller payloads are always responses. Null
    payloads count as empty and null urls as missing; a null id never is the
    smallest unless its payload has no other. Payloads may be text or binary.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumns(
        {"bytes": F.octet_length("payload"), "digest": F.sha1("payload")})
    shared = rows.where(F.col("bytes") >= revisit_from).groupBy("digest").agg(
        F.min("id").alias("first_id"), F.min_by("url", "id").alias("first_url"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Stored, this table has a known size: Spark broadcasts it only below its threshold.
    shared = materialize(shared, path.rstrip("/") + "-shared")
    known = rows.join(shared, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("id").eqNullSafe(F.col("first_id")) & (F.col("bytes") >= revisit_from), F.col("first_id")))
    chunks = F.when(F.col("refers_to").isNotNull(), F.array(F.lit(""))).otherwise(
        payload_chunks(F.col("payload"), chunk_characters))
    cut = known.withColumn("record", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))).withColumn(
        "chunks", chunks).withColumn("n", F.size("chunks")).select("*", F.posexplode("chunks").alias("number", "chunk"))
    first = F.col("number") == 0

    def one_line(url: str) -> Column:
        return F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))

    def field(name: str, value: Column, when: Column | None = None) -> Column:
        line = F.concat(F.lit(name + ": "), value.cast("string"), F.lit("\r\n"))
        return F.coalesce(line if when is None else F.when(when, line), F.lit(""))

    kind = F.when(~first, "continuation").when(F.col("refers_to").isNotNull(), "revisit").otherwise("response")
    several = F.col("n") > 1
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    revisit = F.col("refers_to").isNotNull()
    record = F.concat(
        F.lit(VERSION), field("WARC-Type", kind),
        field("WARC-Record-ID", F.when(first, F.col("record")).otherwise(F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        field("WARC-Date", now), field("WARC-Target-URI", one_line("url")),
        field("WARC-Profile", F.lit(SAME_PAYLOAD), revisit), field("WARC-Refers-To-Target-URI", one_line("first_url"), revisit),
        field("WARC-Refers-To-Date", now, revisit),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), hex_to_base32(F.col("digest"))), first),
        field("WARC-Segment-Number", F.col("number") + 1, several),
        field("WARC-Segment-Origin-ID", F.col("record"), ~first),
        field("WARC-Segment-Total-Length", F.col("bytes"), several & (F.col("number") == F.col("n") - 1)),
        field("X-Source-Key", F.col("id")), field("X-Refers-To-Source-Key", F.col("refers_to")),
        field("X-Payload-Length", F.col("bytes")),
        field("Content-Length", F.octet_length("chunk")), F.lit("\r\n"), F.col("chunk"))
    cut.select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The chunks of the archives in ``path``, one row each.

    ``record_id`` names the record and ``chunk_no`` counts its chunks from 0;
    ``record_type``, ``source_key``, ``refers_to``, ``payload_bytes`` and ``payload_digest``
    come from the header of the first chunk. ``segmented`` tells whether there are more.
    """
    text = F.col("value")
    lines = spark.read.option("lineSep", RECORD_END + VERSION).text(path).select(
        F.when(text.startswith(VERSION), F.substr(text, F.lit(len(VERSION) + 1))).otherwise(text).alias("value"))
    split = lines.withColumn("header", F.concat(F.lit("\r\n"), F.substring_index("value", RECORD_END, 1), F.lit("\r\n")))

    def field(name: str) -> Column:
        value = F.substring_index(F.substring_index("header", f"\r\n{name}: ", -1), "\r\n", 1)
        return F.when(F.col("header").contains(f"\r\n{name}: "), value)

    # The header column has a line end more at its start and one at its end than the file, and the blank line has two bytes.
    start = F.octet_length("header") + 1
    return split.select(
        F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")).alias("record_id"),
        (F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)) - 1).alias("chunk_no"),
        field("WARC-Segment-Number").isNotNull().alias("segmented"), field("WARC-Type").alias("record_type"),
        field("X-Source-Key").alias("source_key"), field("X-Refers-To-Source-Key").alias("refers_to"),
        field("X-Payload-Length").cast("long").alias("payload_bytes"),
        F.replace(field("WARC-Payload-Digest"), F.lit("sha1:"), F.lit("")).alias("payload_digest"),
        F.substr(F.col("value").cast("binary"), start, field("Content-Length").cast("int")).alias("chunk"))


def running_digests(chunks: DataFrame) -> DataFrame:
    """For every chunk, the bytes and hexadecimal SHA-1 of its payload up to and including it.

    One hash object is carried along the sorted chunks of a record, over batch
    borders, so memory never holds more than a batch of chunks.
    """
    ship_package(chunks.sparkSession)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        record, state, size = None, hashlib.sha1(), 0
        for frame in frames:
            seen, digests = [], []
            for name, chunk in zip(frame["record_id"], frame["chunk"]):
                if name != record:
                    record, state, size = name, hashlib.sha1(), 0
                state.update(chunk)
                size += len(chunk)
                seen.append(size)
                digests.append(state.hexdigest())
            yield pd.DataFrame({"record_id": frame["record_id"], "chunk_no": frame["chunk_no"],
                                "bytes_so_far": seen, "digest_so_far": digests})

    return chunks.select("record_id", "chunk_no", "chunk").repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no").mapInPandas(run, "record_id string, chunk_no int, bytes_so_far long, digest_so_far string")


def record_table(chunks: DataFrame) -> DataFrame:
    """One row per record: type, keys, and the size and digest of the payload as read back.

    Payloads in one chunk are hashed where they lie; only the chunks of
    segmented records are brought together. A revisit has the size and digest
    its header states.
    """
    whole = chunks.where(~F.col("segmented")).select(
        "record_id", "record_type", "source_key", "refers_to",
        F.when(F.col("record_type") == "revisit", F.col("payload_bytes")).otherwise(F.octet_length("chunk")).alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("payload_digest")).otherwise(sha1_base32(F.col("chunk"))).alias("payload_digest"))
    several = chunks.where("segmented")
    totals = running_digests(several).groupBy("record_id").agg(
        F.max("bytes_so_far").alias("payload_bytes"), hex_to_base32(F.max_by("digest_so_far", "chunk_no")).alias("payload_digest"))
    heads = several.where("chunk_no = 0").select("record_id", "record_type", "source_key", "refers_to")
    return whole.unionByName(heads.join(totals, "record_id"))

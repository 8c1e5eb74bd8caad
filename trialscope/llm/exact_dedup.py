"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch of
documents is reduced to one row per distinct text, sort-merge anti-joined with
the index (whose side needs no shuffle), and the texts not seen before are
appended. Only digests travel between executors; texts never do.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.text import single_spaced
from trialscope.sources.store import pin

DEFAULT_BUCKETS = 64


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text with whitespace runs made single spaces; null counts as empty."""
    return F.sha2(single_spaced(text), 256)


def open_index(spark: SparkSession, path: str, key_type: str = "bigint", buckets: int = DEFAULT_BUCKETS) -> str:
    """Registers the digest index stored at ``path`` (created empty if absent) and returns its table name.

    The files are the index; the name only attaches them to this session's
    catalog, so a later session continues the same index. ``buckets`` must stay
    the same for one path: choose it so that a bucket's digests fit one task.
    """
    name = "text_digests_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest STRING, keep_id {key_type}, copies BIGINT, batch STRING) "
        f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{location}'"
    )
    return name


def deduplicate_batch(docs: DataFrame, index_path: str, batch: str, id_col: str = "doc_id",
                      text_col: str = "text", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Deduplicates one batch of documents against the index at ``index_path`` and appends its new texts.

    Returns one row per document: the id, ``digest``, ``keep_id`` (smallest id
    among the documents that first brought the text), ``group_size`` (how many
    rows of that first batch have the text) and ``kept``. A batch may be run
    again under the same name: it finds its own rows and gives the same result.

    Null texts equal empty ones. Null ids lose against any other id; a text
    that only null ids have keeps all of them. Rows repeating the keeper's id
    and text are one document and stay together. An empty batch appends nothing.
    """
    spark = docs.sparkSession
    key_type = docs.schema[id_col].dataType.simpleString()
    table = open_index(spark, index_path, key_type, buckets)
    digests = pin(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")))
    groups = digests.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("copies"))
    unseen = groups.join(spark.table(table).select("digest").hint("merge"), "digest", "left_anti")
    # Bucket by bucket, not by digest: however many tasks write, each bucket gets one file, not one from every task.
    (unseen.withColumn("batch", F.lit(batch)).repartition(buckets, F.pmod(F.hash("digest"), F.lit(buckets)))
        .write.mode("append").insertInto(table))
    spark.catalog.refreshTable(table)
    # Only the batch's digests leave the index. Once stored they have no bucketing, so adaptive execution can split a
    # digest with many copies.
    known = pin(groups.select("digest").join(spark.table(table).hint("merge"), "digest"))
    return digests.join(known, "digest", "left").select(
        F.col("id").alias(id_col), "digest", "keep_id", F.col("copies").alias("group_size"),
        ((F.col("batch") == batch) & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
    )


def deduplicate_in_batches(docs: DataFrame, index_path: str, batches: int = 3, id_col: str = "doc_id",
                           text_col: str = "text", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Feeds documents to the index in batches of ascending ids, as if they had arrived over time.

    The result is that of :func:`deduplicate_batch` for all documents at once:
    the smallest id of each text stays, and ``group_size`` counts all its rows.
    Ids must be numbers; null ones come in the last batch.
    """
    shares = [i / batches for i in range(1, batches)]
    cuts = docs.select(F.percentile_approx(id_col, shares)).first()[0] or []
    # The number of the batch: how many cuts lie below the id.
    place = F.lit(0)
    for cut in cuts:
        place = place + F.coalesce(F.col(id_col) > cut, F.lit(True)).cast("int")
    found = None
    for number in range(len(cuts) + 1):
        part = deduplicate_batch(docs.where(place == number), index_path, f"batch-{number}", id_col, text_col, buckets)
        found = part if found is None else found.unionByName(part)
    found = pin(found)
    sizes = found.groupBy("digest").agg(F.count("*").alias("group_size"))
    return found.drop("group_size").join(sizes, "digest").select(id_col, "digest", "keep_id", "group_size", "kept")

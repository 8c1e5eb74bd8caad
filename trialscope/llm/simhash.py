"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

Two 64-bit fingerprints within the distance limit have, on a ring of four
segments, a start from which every chain of consecutive segments stays within
its proportional share of the limit. Candidates must agree on 32 bits that
this implies, then pass the chain budgets, and only then the full check.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.llm.components import connected_components
from trialscope.llm.text import words
from trialscope.session import ship_package
from trialscope.sources.store import pin

SEGMENTS, SEGMENT_BITS = 4, 16
HASH_SEED = 42


def shingle_hashes(text: str | None, length: int) -> np.ndarray:
    """XXH64 of every run of ``length`` words, A-Z lower-cased, joined by single spaces.

    A text with fewer words is one shingle, one without words has none.
    """
    from xxhash import xxh64_intdigest

    parts = words(text)
    if not parts:
        return np.empty(0, np.uint64)
    joined = b" ".join(parts).lower()  # bytes.lower() changes A-Z only
    if len(parts) <= length:
        return np.array([xxh64_intdigest(joined, HASH_SEED)], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-length] + 1))
    cuts = map(slice, starts.tolist(), ends[length - 1:].tolist())
    return np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, cuts), repeat(HASH_SEED)), np.uint64, len(starts))


def simhashes(hashes: list[np.ndarray]) -> np.ndarray:
    """One fingerprint per array of hashes: a bit is 1 if more than half of the hashes set it; 0 without hashes."""
    sizes = np.array([len(h) for h in hashes], np.int64)
    out = np.zeros(len(hashes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    every, sizes = np.concatenate([hashes[i] for i in full]), sizes[full]
    # Eight bits are counted at once, one per byte, over runs of at most 255 hashes.
    first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    runs = -(-sizes // 255)
    run_start = np.concatenate(([0], np.cumsum(runs)[:-1]))
    place = np.arange(runs.sum()) - np.repeat(run_start, runs)
    cuts = np.repeat(first, runs) + place * 255
    result = np.zeros(len(full), np.uint64)
    for bit in range(8):
        lanes = np.add.reduceat((every >> np.uint64(bit)) & np.uint64(0x0101010101010101), cuts)
        counts = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), run_start, axis=0)
        for byte in range(8):
            result |= (counts[:, byte] * 2 > sizes).astype(np.uint64) << np.uint64(8 * byte + bit)
    out[full] = result
    return out


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and 64-bit ``fingerprint`` (as a signed long) of every document."""
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = simhashes([shingle_hashes(t.as_py(), shingle_words) for t in batch.column(1)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], names=["id", "fingerprint"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col)).mapInArrow(run, f"id {id_type}, fingerprint long")


def _segment(value: Column, i: int) -> Column:
    i %= SEGMENTS
    return F.shiftrightunsigned(value, SEGMENT_BITS * i).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))


def _keys(value: Column) -> Column:
    """The 32-bit agreements, one of which every pair within three bits shares.

    With a limit of 3, the chain from the right start has 0 differences in its
    first segment, at most 1 after the second and at most 2 after the third.
    Of the bytes a, b of the second and c, d of the third segment, two are
    then equal, and at least one of these is a or b.
    """
    keys = []
    for start in range(SEGMENTS):
        second, third = _segment(value, start + 1), _segment(value, start + 2)
        quarters = [F.shiftright(second, 8), second.bitwiseAND(F.lit(255)),
                    F.shiftright(third, 8), third.bitwiseAND(F.lit(255))]
        for code, (i, j) in enumerate(combinations(range(4), 2)):
            if i < 2:
                tag = F.lit((start * 8 + code) << 32)
                keys.append(tag + F.shiftleft(_segment(value, start), 16) + F.shiftleft(quarters[i], 8) + quarters[j])
    return F.array(*keys)


def within_chains(difference: Column, limit: int) -> Column:
    """Whether some start on the ring keeps every chain of segments within its share of ``limit`` differing bits."""
    counts = [F.bit_count(_segment(difference, i)) for i in range(SEGMENTS)]
    found = F.lit(False)
    for start in range(SEGMENTS):
        total, fits = F.lit(0), F.lit(True)
        for length in range(1, SEGMENTS + 1):
            total = total + counts[(start + length - 1) % SEGMENTS]
            fits = fits & (total <= limit * length // SEGMENTS)
        found = found | fits
    return found


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest id reachable over near-equal fingerprints.

    ``max_bits`` may be 0 to 3; the candidate keys rest on that. Documents
    with equal fingerprints are compared once. Null, empty and wordless texts
    have fingerprint 0 and are linked like any other. Null ids never name a
    component unless all documents of a fingerprint lack an id.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    marks = pin(fingerprints(docs, id_col, text_col, shingle_words))
    classes = pin(marks.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    keyed = classes.select("fingerprint", "first_id", F.explode(_keys(F.col("fingerprint"))).alias("key"))
    left = keyed.select("key", F.col("fingerprint").alias("f"), F.col("first_id").alias("a"))
    right = keyed.select("key", F.col("fingerprint").alias("g"), F.col("first_id").alias("b"))
    difference = F.col("f").bitwiseXOR(F.col("g"))
    links = left.join(right, "key").where(
        (F.col("f") < F.col("g")) & within_chains(difference, max_bits) & (F.bit_count(difference) <= max_bits))
    groups = connected_components(links, "a", "b")
    named = classes.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return marks.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")

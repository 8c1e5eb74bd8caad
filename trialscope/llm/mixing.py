"""Mixing sources to target weights by drawing fixed-length blocks of words.

The documents of a source, in a pseudorandom order fixed by their ids, form one
word stream that is cut into blocks of equal length. Each source gets as many
slots as its target needs. Slots fall on output shards by multinomial draws
(given the source's total), a keyed permutation per source maps slots to
blocks, and blocks are joined by their index. Each shard holds its slots in
order, with the sources spread evenly. Nothing depends on partitioning, so
reruns give the same mix.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trialscope.llm.text import word_count
from trialscope.session import ship_package
from trialscope.sources.store import pin

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Weights that the sources take in turn, and how often the mix may take one document.
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_WORDS = 1 << 18
SLOTS_PER_ROW = 16384


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source, from ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn and share
    the sum of all sizes. A target stops at ``max_repeats`` times its source's
    size; the excess is shared again by weight until none is above. Adds
    ``source_no`` (0, 1, ... in that order) and ``target``.
    """
    ordered = pin(sizes.repartitionByRange(F.col("source").asc_nulls_last())
                  .sortWithinPartitions(F.col("source").asc_nulls_last())
                  .withColumn("part", F.spark_partition_id())
                  .withColumn("row", F.monotonically_increasing_id()))
    # The id is the partition number times 2^33 plus the row's place in it.
    parts = ordered.groupBy("part").agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    number = F.col("offset") + F.col("row").bitwiseAND(F.lit(2**33 - 1))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    ranked = pin(ordered.join(offsets, "part").select("source", "source_size", number.alias("source_no"),
                                                      turn.alias("weight")))
    cap, level, capped = F.col("source_size") * max_repeats, 0.0, -1
    while True:
        full = cap <= F.col("weight") * level
        r = ranked.agg(F.sum("source_size").alias("total"), F.sum(F.when(full, cap)).alias("used"),
                       F.sum(F.when(~full, F.col("weight"))).alias("open"), F.count_if(full).alias("capped")).first()
        if r.capped == capped or not r.open:
            break
        capped, level = r.capped, (r.total - (r.used or 0)) / r.open
    return ranked.withColumn("target", F.least(cap.cast("double"), F.col("weight") * level)).drop("weight")


def _mix64(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Images of ``index`` under a keyed pseudorandom permutation of 0 .. ``size`` - 1.

    A four-round Feistel network permutes the next even power of two; values
    outside the range are mapped again until they fall inside.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    shift, mask = np.uint64(half), np.uint64((1 << half) - 1)
    x = index.astype(np.uint64)
    todo = np.arange(len(x))
    while len(todo):
        left, right = x[todo] >> shift, x[todo] & mask
        for turn in range(4):
            salt = np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)
            left, right = right, left ^ (_mix64(right + salt) & mask)
        x[todo] = (left << shift) | right
        todo = todo[x[todo] >= size]
    return x.astype(np.int64)


def _fill_slots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for r in frame.itertuples(index=False):
            slot = np.arange(r.first, min(r.first + SLOTS_PER_ROW, r.slots), dtype=np.int64)
            turn, place = slot // r.blocks, slot % r.blocks
            block = np.empty_like(slot)
            for t in np.unique(turn):  # every pass over a source has its own permutation
                block[turn == t] = permuted(place[turn == t], r.blocks, int(r.source_no) * MAX_REPEATS + int(t))
            shard = _mix64(slot.astype(np.uint64) + np.uint64(_seed(r.source_no))) % np.uint64(r.shards)
            yield pd.DataFrame({"source_no": r.source_no, "slot": slot, "place": (slot + 0.5) / r.slots,
                                "shard": shard.astype(np.int64), "block": block})


def _seed(source_no: int) -> int:
    return int(_mix64(np.array([source_no + 1], dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))[0])


def draw_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The output slots: ``source_no``, ``slot``, ``place``, output ``shard`` and the index of the ``block`` that fills it.

    ``place`` is the slot's position among its source's slots, from 0 to 1.

    A source's slots number its target divided by its mean block length, at
    most the repeat limit times its blocks, so it meets its target to within a
    block. Each slot falls on a uniformly drawn shard: the counts of a source
    over the shards are multinomial.
    """
    ship_package(targets.sparkSession)
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.round(F.col("target") * blocks / F.col("source_size")).cast("long")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    shards = max(1, math.ceil(total / SHARD_WORDS))
    ranges = targets.where("source_size > 0").select(
        "source_no", blocks.alias("blocks"), slots.alias("slots"), F.lit(shards).alias("shards")).where("slots > 0")
    rows = ranges.withColumn("first", F.explode(F.expr(f"sequence(0L, slots - 1, {SLOTS_PER_ROW}L)")))
    # Without a number, the few small rows would end up in one task, though each becomes many slots.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "source_no", "first").mapInPandas(
        _fill_slots, "source_no long, slot long, place double, shard long, block long")


def _mark(id_col: str, text_col: str, source_col: str) -> Column:
    return F.xxhash64(id_col, text_col, source_col, F.octet_length(text_col))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Mixes ``docs``; returns (documents, pieces).

    documents: one row per row of ``docs`` with the id, ``source``, ``size``
    in words, ``mark`` (a hash of the row), ``source_size``, ``target``,
    ``source_no`` and ``start``, its place in the source's word stream. pieces: the part of a document in one
    block (``source_no``, ``start``, ``block``, ``first`` word in the document,
    ``length``), ``times``, how often the mix takes it, 0 included, and the
    ``slots`` (``shard``, ``place``, ``slot``) that it goes to.

    Null texts and texts without words have size 0 and no pieces. Null sources
    form a source of their own. Rows with equal ids are separate documents.
    """
    sized = pin(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                            word_count(F.col(text_col)).alias("size"), _mark(id_col, text_col, source_col).alias("mark")))
    targets = pin(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    # Two levels of prefix sums: within ranges of the id hash, and over the ranges of a source.
    bits = max(1, math.ceil(math.log2(sized.count() + 1) / 2))
    placed = (sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
              .select("d.*", "source_size", "source_no", "target"))
    placed = placed.withColumn("hash", F.xxhash64("id")).withColumn("range", F.shiftrightunsigned("hash", 64 - bits))
    within = Window.partitionBy("source_no", "range").orderBy("hash", "id", "mark").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    sums = placed.groupBy("source_no", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("source_no", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    documents = pin(placed.withColumn("start", F.sum("size").over(within) - F.col("size"))
                    .join(offsets, ["source_no", "range"])
                    .withColumn("start", F.col("start") + F.col("offset")).drop("hash", "range", "offset"))
    end = F.col("start") + F.col("size")
    cut = documents.where("size > 0").select(
        "source_no", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block"))
    low = F.greatest("start", F.col("block") * block_words)
    high = F.least(end, (F.col("block") + 1) * block_words)
    spans = cut.select("source_no", "start", "block", (low - F.col("start")).alias("first"), (high - low).alias("length"))
    times = draw_blocks(targets, block_words).groupBy("source_no", "block").agg(
        F.count("*").alias("times"), F.array_sort(F.collect_list(F.struct("shard", "place", "slot"))).alias("slots"))
    pieces = spans.join(times, ["source_no", "block"], "left").fillna(0, ["times"])
    return documents.withColumnRenamed("id", id_col), pieces


def _cut_texts(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, texts, shards, places = [], [], [], []
        columns = (batch.column(c).to_pylist() for c in (text_col, "_size", "_pieces"))
        for i, (text, size, pieces) in enumerate(zip(*columns)):
            spans = None
            for p in pieces:
                rows.append(i)
                shards.append(p["shard"])
                places.append(p["place"])
                if p["length"] == size:
                    texts.append(text)
                    continue
                spans = spans or [m.span() for m in WORD.finditer(text)]
                texts.append(text[spans[p["first"]][0]:spans[p["first"] + p["length"] - 1][1]])
        # Arrow keeps whole numbers beside nulls as they are.
        taken = {name: texts if name == text_col else batch.column(name).take(pa.array(rows, pa.int64()))
                 for name in batch.schema.names if name not in ("_pieces", "_size")}
        taken |= {"_shard": pa.array(shards, pa.int64()), "_place": pa.array(places, pa.float64())}
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if v is texts else v for v in taken.values()],
                                         names=list(taken))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    length_col: str = "n_chars", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as documents with the columns of ``docs``, by shard in slot order.

    Each row is the part of a document in one block, once per slot that the
    block fills. Partitions hold whole shards. Documents that the mix leaves
    out, and those without words, are gone. ``length_col``, if present, is set
    to the new number of characters. Repeated rows and rows with a null id are
    documents of their own.
    """
    ship_package(docs.sparkSession)
    documents, pieces = mix(docs, id_col, text_col, source_col, block_words)
    taken = pieces.select("source_no", "start", "first", "length", F.explode("slots").alias("to")).groupBy(
        "source_no", "start").agg(F.collect_list(F.struct("first", "length", "to.shard", "to.place")).alias("_pieces"))
    # Rows are matched by what they hold, so null and repeated ids find their own pieces.
    copy = F.row_number().over(Window.partitionBy("_mark").orderBy("_mark"))
    named = documents.where("size > 0").join(taken, ["source_no", "start"]).select(
        F.col("mark").alias("_mark"), F.col("source_no").alias("_source_no"), F.col("start").alias("_start"),
        F.col("size").alias("_size"), "_pieces").withColumn("_copy", copy)
    marked = docs.withColumn("_mark", _mark(id_col, text_col, source_col)).withColumn("_copy", copy)
    whole = marked.join(named, ["_mark", "_copy"]).select(*docs.columns, "_source_no", "_start", "_size", "_pieces")
    schema = whole.drop("_size", "_pieces").schema.add("_shard", "long").add("_place", "double")
    cut = whole.mapInArrow(lambda batches: _cut_texts(batches, text_col), schema)
    if length_col in docs.columns:
        cut = cut.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType))
    return cut.repartition("_shard").sortWithinPartitions(
        "_shard", "_place", "_source_no", "_start").select(docs.columns)

"""Packing whole documents into as few fixed-length sequences as possible.

At most two pieces longer than a third of the capacity fit one sequence, so these
are matched greedily: the longest with the longest that still fits. Shorter
pieces then go, longest first, where they leave the least room.

Only lengths matter for this, and there are no more lengths than the capacity.
The driver therefore plans on the number of pieces of each length, which gives
kinds of sequences with the number of each, and the workers look up the place of
the n-th piece of a length. Pieces are numbered by counting within tasks and adding
up the tasks' counts, so no length, however common, meets in one task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trialscope.llm.packing import read_definition, read_ranks, text_encoder
from trialscope.operators.joins import bounded_broadcast
from trialscope.session import ship_package
from trialscope.sources.store import materialize, pin

CAPACITY = 1024
END_OF_DOCUMENT = 2
# A task's counts take some 20 bytes a length in memory; beyond this many the pieces are shuffled to them instead.
MAX_COUNT_ROWS = 2_000_000


class Kind(NamedTuple):
    """``number`` sequences that hold the same (length, how many) pieces, in this order, and have ``room`` left."""

    number: int
    room: int
    pieces: tuple[tuple[int, int], ...]


def match_large(counts: list[int], capacity: int) -> list[Kind]:
    """Pairs the pieces longer than a third of the capacity; ``counts[n]`` pieces of length n are used up."""
    kinds = []
    smallest = capacity // 3 + 1
    for length in range(capacity, smallest - 1, -1):
        partner = min(length, capacity - length)
        while counts[length]:
            while partner >= smallest and counts[partner] < 1 + (partner == length):
                partner -= 1
            if partner < smallest:
                kinds.append(Kind(counts[length], capacity - length, ((length, 1),)))
                counts[length] = 0
            elif partner == length:
                kinds.append(Kind(counts[length] // 2, capacity - 2 * length, ((length, 2),)))
                counts[length] %= 2
            else:
                pairs = min(counts[length], counts[partner])
                kinds.append(Kind(pairs, capacity - length - partner, ((length, 1), (partner, 1))))
                counts[length] -= pairs
                counts[partner] -= pairs
    return kinds


def plan_sequences(counts: list[int], capacity: int = CAPACITY) -> list[Kind]:
    """Kinds of sequences that hold ``counts[n]`` pieces of every length n from 1 to ``capacity``."""
    left = list(counts)
    by_room: list[list[Kind]] = [[] for _ in range(capacity + 1)]
    for kind in match_large(left, capacity):
        by_room[kind.room].append(kind)
    for length in range(capacity // 3, 0, -1):
        waiting = left[length]
        by_room[capacity].append(Kind(waiting, capacity, ()))  # new sequences, as many as could be needed
        for room in range(length, capacity + 1):
            # A sequence that takes one piece has the least room from then on, so it is filled up before the next.
            fit = room // length
            while waiting and by_room[room]:
                kind = by_room[room].pop()
                full = min(kind.number, waiting // fit)
                last = waiting - full * fit if full < kind.number else 0
                for number, times in ((full, fit), (1, last)):
                    if number and times:
                        rest = room - times * length
                        by_room[rest].append(Kind(number, rest, (*kind.pieces, (length, times))))
                        waiting -= number * times
                        kind = kind._replace(number=kind.number - number)
                if kind.number:
                    by_room[room].append(kind)
            if not waiting:
                break
        by_room[capacity] = []
    return [kind for kinds in by_room for kind in kinds]


class Places:
    """Sequence and offset of the n-th piece of each length, counted from 0."""

    def __init__(self, kinds: list[Kind]):
        taken: dict[int, int] = {}
        rows, sequence = [], 0
        for kind in kinds:
            offset = 0
            for length, times in kind.pieces:
                first = taken.get(length, 0)
                rows.append((length << 44 | first, times, sequence, offset))
                taken[length] = first + kind.number * times
                offset += length * times
            sequence += kind.number
        self.first, self.times, self.sequence, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T.copy()

    def __call__(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = length << 44 | number
        row = np.searchsorted(self.first, key, "right") - 1
        before = key - self.first[row]
        return self.sequence[row] + before // self.times[row], self.offset[row] + before % self.times[row] * length


def _cut(tokens: bytes, capacity: int) -> Iterator[tuple[int, bytes]]:
    """(start, ids) of a document's pieces: all but the first fill a sequence."""
    length = len(tokens) // 4
    start, end = 0, (length - 1) % capacity + 1
    while start < length:
        yield start, tokens[4 * start:4 * end]
        start, end = end, end + capacity


def pack_whole_documents(docs: DataFrame, scratch: str, tokenizer_dir: str | None = None, id_col: str = "doc_id",
                         text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: the id, ``piece``, ``start``, ``length``, ``tokens``, ``sequence_id`` and ``offset``.

    ``tokens`` holds little-endian unsigned 32-bit ids. A document is its text's
    ids and then END_OF_DOCUMENT; null and empty texts have that id alone. Only
    documents longer than ``capacity`` are cut, and only their first piece may be
    shorter. Repeated rows and rows with a null id are documents of their own.
    ``scratch`` is a new folder that all workers share; it keeps the ids, which
    the result reads. ``tokenizer_dir`` defaults to TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = spark.sparkContext.broadcast((read_ranks(folder), read_definition(folder)))
    id_type = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "piece", "start", "length", "tokens", "task", "number"]

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(*vocabulary.value)
        last = END_OF_DOCUMENT.to_bytes(4, "little")
        seen = [0] * (capacity + 1)
        task = TaskContext.get().partitionId()
        for batch in batches:
            key_type, rows, size = batch.schema.field(0).type, [], 0

            def finished() -> pa.RecordBatch:
                types = [key_type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
                return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                for piece, (start, tokens) in enumerate(_cut((encode(text) if text else b"") + last, capacity)):
                    length = len(tokens) // 4
                    rows.append((key, piece, start, length, tokens, task, seen[length]))
                    seen[length] += 1
                    size += length
                if size > 1 << 20:
                    yield finished()
                    rows, size = [], 0
            if rows:
                yield finished()

    schema = f"`{id_col}` {id_type}, piece int, start long, length long, tokens binary, task int, number long"
    pieces = materialize(docs.select(id_col, F.col(text_col)).mapInArrow(tokenise, schema), scratch)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = pin(pieces.groupBy("task", "length").agg(F.count("*").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    lengths = [0] * (capacity + 1)
    for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        lengths[r.length] = r.n
    places = spark.sparkContext.broadcast(Places(plan_sequences(lengths, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = places.value(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    counted = pieces.join(bounded_broadcast(counts.select("task", "length", "before"), MAX_COUNT_ROWS), ["task", "length"])
    return counted.withColumn("place", place("length", F.col("number") + F.col("before"))).select(
        id_col, "piece", "start", "length", "tokens", "place.sequence_id", "place.offset")

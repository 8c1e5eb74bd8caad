"""Short codes for vectors: a codebook entry for each of a vector's consecutive parts.

Codebooks are refined by rounds of assigning every part to its nearest entry and
moving the entries. Most parts keep their entry, so each remembers a few of its
closest other entries, ordered by lower bounds on their distances, and one
outer bound for all the rest. When entries move, the bounds shrink by the way
they moved. Only entries whose bound comes down to the distance of the part's
own entry are compared again, in whole numbers, and only where the outer bound
does so is the whole codebook. How many entries are remembered adapts to how
many the parts needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialscope.llm.integer_vectors import whole_vectors
from trialscope.session import ship_package
from trialscope.sources.store import materialize

PARTS, ENTRIES, ROUNDS, DIMENSIONS = 4, 256, 4, 64
# Entries remembered beside the own one: at first, and at least.
MOST_NEAR, LEAST_NEAR = 16, 8
# Share of the parts that may need more entries than are remembered, and so the whole codebook, before adapting stops.
MISSES = 0.01
# Relative room for rounding in bounds, which are stored as 32-bit floats.
ROUNDING = 1e-6


class Bounds(NamedTuple):
    """What the parts of one position remember, a row for each part.

    ``own`` is the assigned entry. ``near`` are other entries in ascending order of
    ``lower``, bounds on their distances; the last column of ``lower`` bounds the
    distances of all entries not in ``near``.
    """

    own: np.ndarray
    near: np.ndarray
    lower: np.ndarray


def _squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((parts - entries) ** 2).sum(axis=-1)


def assign_fully(parts: np.ndarray, codebook: np.ndarray, remembered: int) -> tuple[Bounds, np.ndarray]:
    """Compares every part with the whole codebook; returns the bounds and the squared distances to the own entries."""
    squared = (parts ** 2).sum(axis=1)[:, None] + (codebook ** 2).sum(axis=1) - 2 * (parts @ codebook.T)
    order = np.argsort(squared, axis=1, kind="stable")[:, :remembered + 2]
    squared = np.take_along_axis(squared, order, axis=1)
    lower = np.full((len(parts), remembered + 1), np.inf)
    lower[:, :order.shape[1] - 1] = np.sqrt(squared[:, 1:]) * (1 - ROUNDING)
    return Bounds(order[:, 0], order[:, 1:remembered + 1], lower.astype(np.float32)), squared[:, 0]


def reassign(parts: np.ndarray, codebook: np.ndarray, moved: np.ndarray, old: Bounds,
             remembered: int) -> tuple[Bounds, np.ndarray, np.ndarray]:
    """Assigns parts again after each entry moved by at most ``moved``.

    Returns the bounds, the squared distances and how many remembered entries
    came into question; a number above ``remembered`` means the whole codebook.
    """
    near = old.near[:, :remembered].astype(np.int64)
    way = np.concatenate([moved[near], np.full((len(parts), 1), moved.max())], axis=1)
    kept = old.lower[:, :remembered + 1].astype(np.float64)  # in order, so a dropped entry's bound holds for all behind it
    lower = kept * (1 - ROUNDING) - way * (1 + ROUNDING)
    lower = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]
    own, squared = old.own.astype(np.int64), _squared(parts, codebook[old.own])
    needed = (lower <= np.sqrt(squared)[:, None]).sum(axis=1)
    for count in np.unique(needed[(needed > 0) & (needed <= remembered)]):
        rows = np.flatnonzero(needed == count)
        entries = np.concatenate([own[rows, None], near[rows, :count]], axis=1)
        exact = _squared(parts[rows, None], codebook[entries])
        order = np.lexsort((entries, exact), axis=1)
        entries, exact = (np.take_along_axis(x, order, axis=1) for x in (entries, exact))
        own[rows], near[rows, :count], squared[rows] = entries[:, 0], entries[:, 1:], exact[:, 0]
        # A distance may exceed the bounds behind it, which then hold for it too.
        lower[rows, :count] = np.minimum(np.sqrt(exact[:, 1:]) * (1 - ROUNDING), lower[rows, count, None])
    lower = (lower * (1 - ROUNDING)).astype(np.float32)
    rows = np.flatnonzero(needed > remembered)
    if len(rows):
        full, squared[rows] = assign_fully(parts[rows], codebook, remembered)
        own[rows], near[rows], lower[rows] = full
    return Bounds(own, near, lower), squared, needed


def _column(batch: pa.RecordBatch, name: str, kind: str, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(len(batch), *shape)


def _blobs(values: np.ndarray, kind: str) -> pa.Array:
    return pa.array([v.tobytes() for v in np.ascontiguousarray(values, kind)], pa.binary())


def _components(batch: pa.RecordBatch, parts: int, dimensions: int) -> np.ndarray:
    return _column(batch, "components", "<i4", parts, dimensions // parts).astype(np.int64)


STATE = "components binary, own binary, near binary, lower binary, needed binary, error long"


def encode_vectors(vectors: DataFrame, scratch: str, label_col: str | None = None, parts: int = PARTS, entries: int = ENTRIES,
                   rounds: int = ROUNDS, dimensions: int = DIMENSIONS, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> tuple[DataFrame, list[list[list[int]]]]:
    """Returns (id, ``label``, ``code``, ``error`` per vector) and the final codebooks, one per part.

    Components are taken as ``floor(1024 * x)``. The codebooks start as the parts
    of the vectors with the smallest ids. Each of the ``rounds`` assigns every part to
    its nearest entry, the first in a tie, and moves each entry that has parts to
    the floor of their mean; then parts are assigned once more. ``code`` has a byte
    for each part, so ``entries`` is at most 256; ``error`` sums the parts' squared
    distances; ``label`` is taken from ``label_col`` as it is. Null vectors, those without exactly ``dimensions`` components and those
    with a null, non-finite or huge one (see :mod:`trialscope.llm.integer_vectors`)
    are left out. Repeated rows are vectors of their own, and a null id comes last. With
    fewer vectors than ``entries``, codebooks are as small.

    Only the first entries and sums per entry reach the driver. ``scratch`` is a
    new folder that all workers share: every round's bounds are stored there
    before the next round reads them.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    width = dimensions // parts
    label = F.col(label_col) if label_col else F.lit(None).cast("string")
    whole = whole_vectors(vectors, id_col, vector_col, dimensions, label.alias("label")).select(
        "id", "label", "components")
    first = whole.orderBy(F.col("id").asc_nulls_last(), "components").limit(entries).select("components").collect()
    if not first:
        none = whole.withColumns({"code": F.lit(b""), "error": F.lit(0).cast("long")})
        return none.select(F.col("id").alias(id_col), "label", "code", "error"), []
    books = np.array([r.components for r in first], np.int64).reshape(-1, parts, width).swapaxes(0, 1)
    size = books.shape[1]
    near = [min(MOST_NEAR, size - 1)] * parts

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            components = batch.column("components").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            yield batch.set_column(2, "components", _blobs(components, "<i4"))

    given = StructType([whole.schema["id"], whole.schema["label"]])
    moved, widths = None, None

    def step(batches: Iterator[pa.RecordBatch], books: np.ndarray, moved: np.ndarray | None, stored: list[int] | None,
             near: list[int], last: bool) -> Iterator[pa.RecordBatch]:
        """Assigns the parts of all vectors; ``stored`` and ``near`` say how many entries are remembered before and after."""
        for batch in batches:
            if not len(batch):
                continue
            components = _components(batch, parts, dimensions)
            if stored:
                own = _column(batch, "own", "u1", parts)
                others = np.split(_column(batch, "near", "u1", sum(stored)), np.cumsum(stored)[:-1], axis=1)
                lowers = np.split(_column(batch, "lower", "<f4", sum(stored) + parts), np.cumsum(np.add(stored, 1))[:-1], axis=1)
            done, errors, needs = [], 0, []
            for p in range(parts):
                if stored:
                    bounds, squared, needed = reassign(components[:, p], books[p], moved[p],
                                                       Bounds(own[:, p], others[p], lowers[p]), near[p])
                else:
                    bounds, squared = assign_fully(components[:, p], books[p], near[p])
                    needed = np.full(len(batch), near[p])
                done.append(bounds)
                needs.append(needed)
                errors = errors + squared
            if last:  # nothing reads these any more
                done = [Bounds(b.own, b.near[:, :0], b.lower[:, :0]) for b in done]
                components = components[:, :, :0]
            columns = {
                "components": _blobs(components, "<i4"), "own": _blobs(np.stack([b.own for b in done], axis=1), "u1"),
                "near": _blobs(np.concatenate([b.near for b in done], axis=1), "u1"),
                "lower": _blobs(np.concatenate([b.lower for b in done], axis=1), "<f4"),
                "needed": _blobs(np.stack(needs, axis=1), "<u2"), "error": pa.array(errors)}
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *columns.values()],
                                             names=["id", "label", *columns])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per part and entry: the sum of its parts' components and, last, their number; and a count for each ``needed``."""
        total = np.zeros((parts, size, width + 1), np.int64)
        needs = np.zeros((parts, size + 1), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            components = _components(batch, parts, dimensions)
            own, needed = _column(batch, "own", "u1", parts), _column(batch, "needed", "<u2", parts)
            for p in range(parts):
                np.add.at(total[p, :, :width], own[:, p], components[:, p])
                total[p, :, width] += np.bincount(own[:, p], minlength=size)
                needs[p] += np.bincount(needed[:, p], minlength=size + 1)
        part, entry = np.indices((parts, size + 1))
        rows = np.concatenate([np.pad(total, ((0, 0), (0, 1), (0, 0))), needs[:, :, None]], axis=2).reshape(-1, width + 2)
        some = rows.any(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (part.ravel(), entry.ravel(), *rows.T)],
                                         names=["part", "entry", *totals])

    totals = [f"c{i}" for i in range(width)] + ["members", "needed"]
    schema = StructType([*given, *StructType.fromDDL(STATE)])
    state = whole.mapInArrow(pack, StructType([*given, *StructType.fromDDL("components binary")]))
    for turn in range(rounds + 1):
        def run(batches: Iterator[pa.RecordBatch],
                args: tuple = (books, moved, widths, near, turn == rounds)) -> Iterator[pa.RecordBatch]:
            return step(batches, *args)

        state = materialize(state.mapInArrow(run, schema), f"{scratch}/{turn}")
        if turn == rounds:
            break
        counted = state.select("components", "own", "needed").mapInArrow(
            sums, ", ".join(f"{c} long" for c in ["part", "entry", *totals]))
        found = counted.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in totals]).collect()
        before, books, widths = books, books.copy(), near
        needs = np.zeros((parts, size + 1), np.int64)
        for r in found:
            if r.members:
                books[r.part, r.entry] = [r[c] // r.members for c in totals[:width]]
            needs[r.part, r.entry] = r.needed
        moved = np.sqrt(_squared(books, before))
        if turn:
            near = [adapted(n, b) for n, b in zip(needs, near)]
    return state.select(F.col("id").alias(id_col), "label", F.col("own").alias("code"), "error"), books.tolist()


def adapted(needed: np.ndarray, remembered: int) -> int:
    """Entries to remember next: as few as left all but ``MISSES`` of the parts without a full comparison.

    ``needed[n]`` parts had n entries in question.
    """
    enough = int(np.searchsorted(needed.cumsum(), needed.sum() * (1 - MISSES)))
    return min(remembered, max(LEAST_NEAR, enough))

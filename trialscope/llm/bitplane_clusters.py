"""Centroid clustering of whole-number vectors on packed bit planes.

A vector of 64 components is kept as one unsigned 64-bit word per bit plane:
bit c of word b is bit b of component c, in two's complement. The dot product of
two vectors is then the sum of the popcounts of all plane pairs' ANDs, each
weighted by its two places, and squared distances follow exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.integer_vectors import whole_vectors
from trialscope.session import ship_package
from trialscope.sources.store import pin

DIMENSIONS = 64


def place_values(planes: int) -> np.ndarray:
    """What a set bit of each plane adds to its component; the last plane holds the sign."""
    values = np.int64(1) << np.arange(planes, dtype=np.int64)
    values[-1] *= -1
    return values


def to_planes(components: np.ndarray, planes: int) -> np.ndarray:
    """Rows of 64 whole numbers as rows of ``planes`` words."""
    bits = components[:, None, :] >> np.arange(planes)[None, :, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def member_sum(words: np.ndarray) -> np.ndarray:
    """Componentwise sum of the vectors whose planes are the rows of ``words``."""
    bits = np.unpackbits(np.ascontiguousarray(words).view(np.uint8).reshape(*words.shape, 8), axis=2, bitorder="little")
    return place_values(words.shape[1]) @ bits.sum(axis=0, dtype=np.int64)


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot product of every vector of ``a`` with every vector of ``b``."""
    values = place_values(a.shape[1])
    total = np.zeros((len(a), len(b)), np.int64)
    for plane, value in enumerate(values):
        total += value * (np.bitwise_count(a[:, plane, None, None] & b) @ values)
    return total


def squared_norms(a: np.ndarray) -> np.ndarray:
    values = place_values(a.shape[1])
    return sum(value * (np.bitwise_count(a[:, plane, None] & a) @ values) for plane, value in enumerate(values))


def nearest(words: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smallest in a tie, and the squared distance."""
    distance = squared_norms(words)[:, None] + squared_norms(centroids) - 2 * dot_products(words, centroids)
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(words)), best]


def _words(column: pa.Array, planes: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(-1, planes)


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: str = "3", id_col: str = "vec_id",
                    vector_col: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """Returns (id, ``cluster``, squared ``distance`` per vector) and the final centroids.

    Components are taken as ``floor(1024 * x)``. The first centroids are the
    vectors with the smallest SHA-256 of ``<seed>:<id>``. In each round every
    vector goes to its nearest centroid, and each centroid with vectors moves to
    the floor of their mean. Null vectors, those without exactly 64 components
    and those with a null, non-finite or huge one (see
    :mod:`trialscope.llm.integer_vectors`) are left out. Repeated rows are
    vectors of their own, a null id counts as empty text, and with fewer
    vectors than ``clusters`` each starts as a centroid.

    Workers send only sums per cluster; no vector but the first centroids
    reaches the driver.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = whole_vectors(vectors, id_col, vector_col, DIMENSIONS)
    largest = whole.select(F.max(F.array_max(F.transform("components", lambda x: F.greatest(x, -x))))).first()[0] or 0
    planes = int(largest).bit_length() + 1
    id_type = vectors.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            components = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS)
            words = to_planes(components, planes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([w.tobytes() for w in words], pa.binary())],
                                             names=["id", "planes"])

    packed = pin(whole.mapInArrow(pack, f"id {id_type}, planes binary"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = packed.orderBy(order, "planes").limit(clusters).collect()
    if not first:
        return packed.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    centroids = [member_sum(np.frombuffer(r.planes, "<u8")[None]).tolist() for r in first]

    def assigned(batches: Iterator[pa.RecordBatch], goals: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, tuple]]:
        for batch in batches:
            if len(batch):
                words = _words(batch.column("planes"), planes)
                yield batch.column("id"), words, nearest(words, goals)

    for _ in range(rounds):
        goals = to_planes(np.array(centroids, np.int64), planes)

        def sums(batches: Iterator[pa.RecordBatch], goals: np.ndarray = goals) -> Iterator[pa.RecordBatch]:
            # The last column counts the members.
            total = np.zeros((len(goals), DIMENSIONS + 1), np.int64)
            for _, words, (best, _) in assigned(batches, goals):
                for k in np.unique(best):
                    mine = words[best == k]
                    total[k] += np.append(member_sum(mine), len(mine))
            cluster, place = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, place, total)],
                                             names=["cluster", "place", "total"])

        found = packed.mapInArrow(sums, "cluster long, place long, total long").groupBy("cluster", "place").agg(
            F.sum("total").alias("total")).collect()
        total = {(r.cluster, r.place): r.total for r in found}
        for k in range(len(centroids)):
            if members := total[k, DIMENSIONS]:
                centroids[k] = [total[k, c] // members for c in range(DIMENSIONS)]

    goals = to_planes(np.array(centroids, np.int64), planes)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, (best, distance) in assigned(batches, goals):
            yield pa.RecordBatch.from_arrays([ids, pa.array(best.astype(np.int32)), pa.array(distance)],
                                             names=[id_col, "cluster", "distance"])

    return packed.mapInArrow(finish, f"`{id_col}` {id_type}, cluster int, distance long"), centroids

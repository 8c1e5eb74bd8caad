"""Connected components of a link table too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.sources.store import pin


def local_roots(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """Smallest node index reachable from each of ``nodes`` nodes over the links (a[i], b[i])."""
    root = np.arange(nodes)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for end in (root[a], root[b], a, b):
            np.minimum.at(root, end, low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """For each ``u``, the smallest of itself and its neighbours; stored so that later joins can split a hot ``u``."""
    return pin(edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")))


def _fingerprint(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node that has a link to another.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest one, then so are its smaller neighbours. Both
    keep the components and shorten paths, so the number of rounds grows with
    the logarithm of the size. Each round is stored in the shared folder. Links
    with a null end or from a node to itself join nothing.
    """
    edges = pin(links.where(F.col(a) != F.col(b))
                .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = _fingerprint(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_least_neighbour(both), "u").where("v > u and v > m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = pin(large)
        least = _least_neighbour(large)
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = pin(small.unionByName(least.withColumnRenamed("m", "v")).distinct())
        now = _fingerprint(edges)
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())

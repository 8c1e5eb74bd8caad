"""Near-duplicate vectors by random-hyperplane hashing, exact cosines and connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope.llm.components import connected_components, local_roots
from trialscope.session import ship_package
from trialscope.sources.store import pin

# Chance that a pair exactly at the threshold meets in no table.
MISSED = 1 / 30_000
# Rows that a bucket of evenly spread vectors holds.
BUCKET_ROWS = 64
SEED = 7
# Vectors hashed at once.
HASH_ROWS = 1024
# Most rows of one bucket compared with each other in one step; larger buckets are cut into blocks.
BLOCK_ROWS = 512


def hash_shape(rows: int, threshold: float) -> tuple[int, int]:
    """Number of tables, and of planes in each, for ``rows`` vectors.

    Every doubling of the rows adds a plane, so that buckets keep their size,
    and about a tenth more tables at a threshold of 0.95, so that no more pairs
    are missed. The comparisons thus grow little faster than the rows.
    """
    planes = min(max(math.ceil(math.log2(max(rows, 1) / BUCKET_ROWS)), 1), 30)
    same_side = 1 - math.acos(min(threshold, 1 - 1e-9)) / math.pi
    return math.ceil(math.log(MISSED) / math.log1p(-same_side**planes)), planes


def signatures(vectors: np.ndarray, tables: int, planes: int) -> np.ndarray:
    """Bucket number of each vector (row) in each table."""
    normals = np.random.default_rng([SEED, vectors.shape[1]]).normal(size=(vectors.shape[1], tables * planes))
    bits = 1 << np.arange(planes)
    return np.concatenate([((vectors[i:i + HASH_ROWS] @ normals > 0).reshape(-1, tables, planes) @ bits).astype(np.int32)
                           for i in range(0, len(vectors), HASH_ROWS)])


def scaled(vector: np.ndarray) -> np.ndarray:
    """``vector`` times a power of two that brings its largest component near 1, so that no norm overflows or vanishes."""
    return np.ldexp(vector, -np.frexp(np.abs(vector).max())[1])


def _hash(frames: Iterator[pd.DataFrame], tables: int, planes: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        size = frame["data"].str.len()
        for _, same in frame.groupby(size):
            vectors = np.frombuffer(b"".join(same["data"]), "<f8").reshape(len(same), -1)
            yield pd.DataFrame({"rep": same["rep"], "size": same["data"].str.len(),
                                "signature": [s.tobytes() for s in signatures(vectors, tables, planes)]})


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroups frames sorted by ``keys`` so that no group is spread over two of them."""
    held = None
    for frame in frames:
        if not len(frame):
            continue
        if held is not None:
            frame = pd.concat([held, frame], ignore_index=True)
        last = np.ones(len(frame), bool)
        for k in keys:
            last &= (frame[k] == frame[k].iloc[-1]).to_numpy()
        held = frame[last]
        if not last.all():
            yield frame[~last]
    if held is not None:
        yield held


def _compare(frames: Iterator[pd.DataFrame], threshold: float, planes: int) -> Iterator[pd.DataFrame]:
    keys = ["slot", "size", "low", "high"]
    for frame in whole_groups(frames, keys):
        change = np.zeros(len(frame), bool)
        for k in keys:
            values = frame[k].to_numpy()
            change[1:] |= values[1:] != values[:-1]
        bounds = [0, *np.flatnonzero(change).tolist(), len(frame)]
        rep, copies, block = (frame[c].to_numpy() for c in ("rep", "copies", "block"))
        slot, low, high = (frame[c].to_numpy() for c in ("slot", "low", "high"))
        data, marks = frame["data"].to_numpy(), frame["signature"].to_numpy()
        found = []
        for start, end in zip(bounds, bounds[1:]):
            if end - start < 2:
                continue
            v = np.frombuffer(b"".join(data[start:end]), "<f8").reshape(end - start, -1)
            v = v / np.linalg.norm(v, axis=1, keepdims=True)
            a, b = np.nonzero(np.triu(v @ v.T >= threshold, 1))
            if low[start] != high[start]:  # pairs inside one block are compared in its own group
                across = block[start:end][a] != block[start:end][b]
                a, b = a[across], b[across]
            if not len(a):
                continue
            # A pair that meets in several tables counts in the first of them.
            s = np.frombuffer(b"".join(marks[start:end]), np.int32).reshape(end - start, -1)
            first = (s[a] == s[b]).argmax(axis=1) == slot[start] >> planes
            a, b = a[first], b[first]
            if len(a):
                ids, n = rep[start:end], copies[start:end]
                order = np.argsort(ids, kind="stable")
                rank = np.empty_like(order)
                rank[order] = np.arange(len(order))
                root = ids[order][local_roots(rank[a], rank[b], len(ids))][rank]
                links = np.bincount(a, n[b], len(ids)) + np.bincount(b, n[a], len(ids))
                some = links > 0
                found.append(pd.DataFrame({"rep": ids[some], "links": links[some].astype(np.int64), "root": root[some]}))
        if found:
            yield pd.concat(found)


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.95) -> DataFrame:
    """``n_links``, ``component_id`` and ``kept`` for every vector.

    Vectors link when their cosine, in double precision, is at least
    ``threshold``; ``n_links`` counts the other vectors linked directly. Equal
    vectors are compared once. Null, empty and zero vectors and those with a
    null or non-finite component link with nothing, nor do vectors of
    different length. Buckets of any size are compared in full, block by block.
    A pair exactly at the threshold is missed about once in 30,000 times, a
    closer one more rarely.
    """
    ship_package(vectors.sparkSession)
    id_type = vectors.schema[id_col].dataType.simpleString()
    values = F.col("v")
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = values.isNotNull() & ~bad & F.exists(values, lambda x: x != 0)
    rows = pin(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast(T.ArrayType(T.DoubleType())).alias("v"))
               .withColumn("v", F.when(usable, values)))
    classes = rows.where("v is not null").groupBy("v").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["data"] = [scaled(np.asarray(v, "<f8")).tobytes() for v in frame.pop("v")]
            yield frame[["rep", "copies", "data"]]

    packed = pin(classes.where("rep is not null").mapInPandas(pack, f"rep {id_type}, copies long, data binary"))
    tables, planes = hash_shape(packed.count(), threshold)
    signed = pin(packed.mapInPandas(lambda frames: _hash(frames, tables, planes), f"rep {id_type}, size int, signature binary"))

    def slots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            s = np.frombuffer(b"".join(frame["signature"]), np.int32).reshape(-1, tables).astype(np.int64)
            slot = s + (np.arange(tables) << planes)
            yield pd.DataFrame({"rep": np.repeat(frame["rep"].to_numpy(), tables), "slot": slot.ravel(),
                                "size": np.repeat(frame["size"].to_numpy(), tables)})

    members = signed.mapInPandas(slots, f"rep {id_type}, slot long, size int")
    counts = pin(members.groupBy("slot", "size").agg(F.count("*").alias("n")).where("n > 1"))
    blocks = F.ceil(F.col("n") / BLOCK_ROWS)
    placed = members.join(counts, ["slot", "size"]).select(
        "rep", "slot", "size", blocks.alias("blocks"), F.pmod(F.xxhash64("rep"), blocks).cast("int").alias("block"))
    other = F.explode(F.expr("sequence(0, int(blocks) - 1)")).alias("other")
    paired = placed.select("rep", "slot", "size", "block", other).select(
        "rep", "slot", "size", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    full = paired.join(packed.join(signed.select("rep", "signature"), "rep"), "rep")
    found = pin(full.repartition("slot", "size", "low", "high").sortWithinPartitions("slot", "size", "low", "high")
                .mapInPandas(lambda frames: _compare(frames, threshold, planes), f"rep {id_type}, links long, root {id_type}"))
    groups = connected_components(found, "rep", "root")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    named = classes.join(links, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"))
    joined = rows.join(named, "v", "left")
    component = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))

"""Vector codes, bit-plane clusters and large-item packing against brute-force versions on rows made up here."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from trialscope.llm import bitplane_clusters, jobs, large_item_packing, vector_codes

VECTORS = "vec_id long, embedding array<double>, label int, id long, code string, cluster int"


def vector_rows(count: int, seed: int = 4, copies: int = 3) -> list[tuple]:
    """Clustered vectors with ties, copies, odd labels and rows that no operator can use."""
    r = np.random.default_rng(seed)
    centres = r.normal(size=(12, 64))
    values = np.round(centres[r.integers(0, 12, count)] + r.normal(scale=0.3, size=(count, 64)), 1)
    rows = [(i * 7 % (count + 1), v.tolist(), int(i % 3) if i % 5 else None) for i, v in enumerate(values)]
    rows += [(2000 + i, rows[0][1], 1) for i in range(copies)]
    bad = [None, [], [1.0] * 63, [0.5] * 63 + [None], [0.5] * 63 + [math.nan], [math.inf] + [0.5] * 63, [1e300] * 64]
    rows += [(3000 + i, v, 1) for i, v in enumerate(bad)] + [(4000, [0.0] * 64, None), (4001, [-0.0001] * 64, 2)]
    return [(*row, None, None, None) for row in rows]


def whole(rows: list[tuple]) -> dict[int, list[int]]:
    usable = {i: v for i, v, *_ in rows if v and len(v) == 64 and all(x is not None and abs(x) < 2**17 for x in v)}
    return {i: [math.floor(1024 * x) for x in v] for i, v in usable.items()}


def squared(a, b) -> int:
    return sum((x - y) ** 2 for x, y in zip(a, b))


def nearest(v, goals) -> tuple[int, int]:
    return min((squared(v, g), k) for k, g in enumerate(goals))


def moved(goals, members) -> list:
    return [[sum(c) // len(m) for c in zip(*m)] if m else g for g, m in zip(goals, members)]


def refine(vectors: list, goals: list, rounds: int) -> list:
    for _ in range(rounds):
        members = [[] for _ in goals]
        for v in vectors:
            members[nearest(v, goals)[1]].append(v)
        goals = moved(goals, members)
    return goals


def test_clusters_match_plain_arithmetic(spark):
    rows = vector_rows(150)
    vectors = whole(rows)
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    goals = refine(list(vectors.values()), [vectors[i] for i in order[:8]], 10)
    got, centroids = bitplane_clusters.cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(5))
    assert centroids == goals
    assert {r.vec_id: (r.distance, r.cluster) for r in got.collect()} == {i: nearest(v, goals) for i, v in vectors.items()}


def test_plane_products_are_exact():
    r = np.random.default_rng(1)
    for planes in (2, 11, 28):
        top = 1 << (planes - 1)
        a = r.integers(-top, top, size=(9, 64))
        a[0], a[1] = -top, top - 1
        words = bitplane_clusters.to_planes(a, planes)
        assert (bitplane_clusters.dot_products(words, words) == a @ a.T).all()
        assert (bitplane_clusters.squared_norms(words) == (a * a).sum(axis=1)).all()
        assert (bitplane_clusters.member_sum(words) == a.sum(axis=0)).all()


@pytest.mark.parametrize("entries,remembered", [(256, 32), (20, 3), (20, 32)])
def test_codes_match_plain_arithmetic(spark, monkeypatch, scratch, entries, remembered):
    monkeypatch.setattr(vector_codes, "MOST_NEAR", remembered)
    monkeypatch.setattr(vector_codes, "LEAST_NEAR", 1)
    rows = vector_rows(120)
    vectors = whole(rows)
    got, books = vector_codes.encode_vectors(spark.createDataFrame(rows, VECTORS).repartition(4), scratch, "label", entries=entries)
    codes, errors = {i: b"" for i in vectors}, dict.fromkeys(vectors, 0)
    for part in range(4):
        cut = {i: vectors[i][16 * part:16 * part + 16] for i in sorted(vectors)}
        goals = refine(list(cut.values()), list(cut.values())[:entries], 4)
        assert books[part] == goals
        for i, v in cut.items():
            distance, entry = nearest(v, goals)
            codes[i] += bytes([entry])
            errors[i] += distance
    assert {r.vec_id: (bytes(r.code), r.error, r.label) for r in got.collect()} == {
        i: (codes[i], errors[i], label) for i, _, label, *_ in rows if i in vectors}


def test_bounds_save_comparisons_and_lose_nothing():
    r = np.random.default_rng(2)
    parts = r.integers(-500, 500, size=(40, 16))[r.integers(0, 40, 4000)] + r.integers(-60, 60, size=(4000, 16))
    book = parts[:64].copy()
    bounds, _ = vector_codes.assign_fully(parts, book, 8)
    for _ in range(6):
        new = np.array([parts[bounds.own == k].sum(axis=0) // max(1, (bounds.own == k).sum()) for k in range(64)])
        way = np.sqrt(((new - book) ** 2).sum(axis=1))
        book = new
        bounds, distance, needed = vector_codes.reassign(parts, book, way, bounds, 8)
        full = ((parts[:, None] - book) ** 2).sum(axis=2)
        assert (bounds.own == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()
        assert (np.diff(bounds.lower, axis=1) >= 0).all()
        assert (bounds.lower[:, :8] <= np.sqrt(np.take_along_axis(full, bounds.near.astype(int), axis=1))).all()
    assert (needed == 0).mean() > 0.2


def test_remembered_entries_adapt():
    needed = np.zeros(257, int)
    needed[[0, 3, 9]] = 900, 95, 5
    assert vector_codes.adapted(needed, 32) == vector_codes.LEAST_NEAR
    needed[12] = 500
    assert vector_codes.adapted(needed, 32) == 12
    needed[33] = 500
    assert vector_codes.adapted(needed, 32) == 32


def test_vectors_of_empty_and_tiny_tables(spark, scratch):
    for rows in ([], [(1, None, 1, None, None, None)]):
        df = spark.createDataFrame(rows, VECTORS)
        assert vector_codes.encode_vectors(df, scratch)[0].count() == bitplane_clusters.cluster_vectors(df)[0].count() == 0
    df = spark.createDataFrame([(None, [0.25] * 64, 1, None, None, None)] * 2, VECTORS)
    assert [tuple(r) for r in vector_codes.encode_vectors(df, scratch, "label")[0].collect()] == [(None, 1, bytearray(4), 0)] * 2
    assert [tuple(r) for r in bitplane_clusters.cluster_vectors(df)[0].collect()] == [(None, 0, 0)] * 2


def test_embedding_job_columns(spark, scratch):
    rows = vector_rows(40)
    spark.createDataFrame(rows, VECTORS).write.parquet(f"{scratch}/embeddings.parquet")
    coded, clustered = jobs.embedding_codes(spark, scratch).collect(), jobs.embedding_clusters(spark, scratch).collect()
    labels, errors = {r[0]: r[2] for r in rows}, {}
    for r in coded:
        errors[labels[r.vec_id]] = errors.get(labels[r.vec_id], 0) + r.error
    assert all(r.label_error == errors[labels[r.vec_id]] and len(r.code) == 8 for r in coded)
    books = vector_codes.encode_vectors(spark.createDataFrame(rows, VECTORS), scratch)[1]
    flat = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in coded} == {hashlib.sha256(flat.encode()).hexdigest()}
    centroids = bitplane_clusters.cluster_vectors(spark.createDataFrame(rows, VECTORS))[1]
    assert {r.inertia for r in clustered} == {sum(r.distance for r in clustered)}
    for r in clustered:
        assert r.cluster_inertia == sum(x.distance for x in clustered if x.cluster == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def fewest(lengths: list[int], capacity: int) -> int:
    """Smallest number of bins, by trying every way to add the pieces one by one."""
    best = len(lengths)

    def add(rest, rooms):
        nonlocal best
        if len(rooms) >= best and rest or len(rooms) > best:
            return
        if not rest:
            best = min(best, len(rooms))
            return
        for room in {r for r in rooms if r >= rest[0]}:
            i = rooms.index(room)
            add(rest[1:], rooms[:i] + [room - rest[0]] + rooms[i + 1:])
        add(rest[1:], [*rooms, capacity - rest[0]])

    add(sorted(lengths, reverse=True), [])
    return best


def test_plans_hold_every_piece_once_and_few_sequences():
    r = random.Random(8)
    extra = 0
    for _ in range(300):
        capacity = r.choice([10, 16, 30])
        lengths = [r.randint(1, r.choice([capacity, capacity // 2])) for _ in range(r.randint(0, 9))]
        counts = [lengths.count(n) for n in range(capacity + 1)]
        kinds = large_item_packing.plan_sequences(counts, capacity)
        assert sorted(lengths) == sorted(n for k in kinds for n, times in k.pieces for _ in range(times * k.number))
        assert all(k.room == capacity - sum(n * t for n, t in k.pieces) >= 0 and k.pieces for k in kinds)
        assert all(sum(t for n, t in k.pieces if 3 * n > capacity) <= 2 for k in kinds)
        extra += sum(k.number for k in kinds) - fewest(lengths, capacity)
    assert extra <= 6


def test_large_pieces_are_paired_as_often_as_possible():
    r = random.Random(9)
    for _ in range(200):
        lengths = [r.randint(11, 30) for _ in range(7)]
        kinds = large_item_packing.match_large([lengths.count(n) for n in range(31)], 30)
        most = max(sum(a + b <= 30 for a, b in zip(p[::2], p[1::2])) for p in itertools.permutations(lengths))
        assert sum(k.number for k in kinds) == 7 - most


def test_whole_documents_are_packed_without_loss(spark, scratch):
    r = random.Random(6)
    texts = [" ".join(r.choices(["soil", "yield", "über", "12.5", "trial\n"], k=k)) for k in [0, 1, 5, 40, 200, 500, 1200, 3000] * 4]
    texts += [None, "", "same text " * 60] + ["same text " * 60] * 20 + ["x" * 50000, "<|endoftext|>"]
    rows = [(i if i else None, t, None, None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long, task int").repartition(7)
    got = large_item_packing.pack_whole_documents(docs, f"{scratch}/pieces").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces, sequences = {}, {}
    for p in got:
        assert p.length == len(p.tokens) // 4
        pieces.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert len(pieces) == len(rows)
    for i, t, *_ in rows:
        mine = sorted(pieces[i], key=lambda p: p.piece)
        ids = np.frombuffer(b"".join(bytes(p.tokens) for p in mine), "<u4").tolist()
        assert ids == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        assert [p.piece for p in mine] == list(range(len(mine)))
        assert [p.start for p in mine] == [sum(q.length for q in mine[:k]) for k in range(len(mine))]
        assert all(p.length == 1024 for p in mine[1:])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= math.ceil(sum(p.length for p in got) / 1024) + 1


def test_no_documents_need_no_sequences(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert large_item_packing.pack_whole_documents(docs, f"{scratch}/pieces").count() == 0

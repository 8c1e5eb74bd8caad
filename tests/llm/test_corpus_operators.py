"""Corpus operators against brute-force versions on small rows built here, odd ones included.

All texts and labels are made up for these tests.
"""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trialscope.llm import (
    compression_quality, embedding_dedup, exact_dedup, jobs, labels, mixing, packing, page_text, phrases, simhash, text,
    toxicity, url_filter, warc,
)
from trialscope.llm.components import connected_components, local_roots

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Columns whose names the operators also use inside.
CLASHING = "doc_id long, text string, source string, id long, digest string, fingerprint long, size int, start int"


def documents(spark, rows):
    """rows: (doc_id, text, source); the other columns hold nulls."""
    return spark.createDataFrame([(*r, None, None, None, None, None) for r in rows], CLASHING)


def reachable(ids, links):
    """Smallest id reachable from each id."""
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.fixture(scope="module")
def rows():
    r = random.Random(3)
    vocabulary = ["".join(r.choices("abcdeé", k=r.randint(1, 5))) for _ in range(400)]
    base = [" ".join(r.choices(vocabulary, k=r.choice([0, 1, 2, 34, 35, 36, 90, 400]))) for _ in range(60)]
    shared = " ".join(r.choices(vocabulary, k=50))
    texts = base + base[:15] + [f"{a}\n{shared}  {b}" for a, b in zip(base[:12], base[20:])]
    texts += [t.upper() for t in base[40:44]] + ["same " * 80, None, None, "", " \t\n", "x\x1cy z\xa0w"]
    near = base[45].split() or ["a"]
    texts += [" ".join(near[:i] + ["changed"] + near[i + 1:]) for i in range(0, len(near), 17)]
    return [(i * 3 + 1, t, r.choice(["b", "a", None, "hot", "hot", "hot"])) for i, t in enumerate(texts)]


def test_word_rules(spark, rows):
    got = documents(spark, rows).select("text", text.word_count(F.col("text")).alias("n")).collect()
    assert all(r.n == len(WORD.findall(r.text or "")) == len(text.words(r.text)) for r in got)


def test_exact_dedup_over_batches(spark, rows, scratch):
    half = len(rows) // 2
    first = exact_dedup.deduplicate_batch(documents(spark, rows[:half]), f"{scratch}/index", "one", buckets=4).collect()

    def norm(t):
        return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()

    groups = collections.defaultdict(list)
    for i, t, _ in rows[:half]:
        groups[norm(t)].append(i)
    assert len(first) == half
    for r in first:
        ids = groups[r.digest]
        assert (r.keep_id, r.group_size, r.kept) == (min(ids), len(ids), r.doc_id == min(ids))
    for _ in range(2):  # a batch that runs again finds its own rows
        later = exact_dedup.deduplicate_batch(documents(spark, rows[half:]), f"{scratch}/index", "two", buckets=4).collect()
        known, kept = set(groups), set()
        for i, t, _ in sorted(rows[half:], key=lambda r: r[0]):
            if norm(t) not in known:
                known.add(norm(t))
                kept.add(i)
        assert {r.doc_id for r in later if r.kept} == kept
    index = spark.read.parquet(f"{scratch}/index")
    assert index.count() == index.select("digest").distinct().count()


@pytest.mark.parametrize("batches", [1, 3])
def test_exact_dedup_in_batches_equals_one_pass(spark, rows, scratch, batches):
    given = [*rows, (None, "only without an id", "a"), (None, rows[20][1], "a"), (rows[5][0], rows[5][1], "b")]
    groups = collections.defaultdict(list)
    for i, t, _ in given:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()].append(i)
    got = exact_dedup.deduplicate_in_batches(documents(spark, given), f"{scratch}/index", batches, buckets=4).collect()
    assert len(got) == len(given)
    for r in got:
        ids = groups[r.digest]
        first = min((i for i in ids if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (first, len(ids), r.doc_id == first)
    empty = documents(spark, [])
    assert exact_dedup.deduplicate_in_batches(empty, f"{scratch}/empty", batches, buckets=4).count() == 0


def test_exact_dedup_writes_a_bucket_once(spark, scratch, monkeypatch):
    """A batch adds at most one file per bucket to the index, also when more tasks write than there are buckets."""
    frame = type(spark.range(0))
    deal = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda self, number, *by: deal(self, max(number, 23), *by))
    docs = documents(spark, [(i, f"text {i % 300}", "a") for i in range(400)])
    found = exact_dedup.deduplicate_batch(docs, f"{scratch}/index", "one", buckets=4)
    assert found.where("kept").count() == 300
    assert len([f for f in os.listdir(f"{scratch}/index") if f.startswith("part-")]) == 4


def test_simhash_groups(spark, rows):
    from xxhash import xxh64_intdigest

    def fingerprint(t):
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        hashes = [xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    marks = {i: fingerprint(t) for i, t, _ in rows}
    links = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 3]
    expected = reachable(marks, links)
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (marks[i], expected[i]) for i in marks}
    assert len(set(expected.values())) < len(expected)


def test_every_pair_within_three_bits_shares_a_key(spark):
    r = random.Random(5)
    pairs = []
    for _ in range(3000):
        a, b = r.getrandbits(64), 0
        b = a
        for bit in {r.randrange(64) for _ in range(r.randint(0, 3))}:
            b ^= 1 << bit
        pairs.append([x - 2**64 if x >= 2**63 else x for x in (a, b)])
    df = spark.createDataFrame(pairs, "a long, b long")
    difference = F.col("a").bitwiseXOR(F.col("b"))
    missed = df.where(~F.arrays_overlap(simhash._keys(F.col("a")), simhash._keys(F.col("b")))
                      | ~simhash.within_chains(difference, 3))
    assert missed.count() == 0


def test_components(spark):
    r = random.Random(1)
    links = [(r.randrange(300), r.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 460)] + [
        (500, i) for i in range(501, 540)] + [(7, 7), (None, 3)]
    expected = reachable(range(600), [x for x in links if None not in x])
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {x.node: x.component for x in got} == {
        i: c for i, c in expected.items() if any(i in x and x[0] != x[1] and None not in x for x in links)}
    a, b = (np.array(x) for x in zip(*[x for x in links if None not in x]))
    assert local_roots(a, b, 600).tolist() == [expected[i] for i in range(600)]


@pytest.mark.parametrize("block_rows", [512, 4])
def test_embedding_links(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_rows)
    g = np.random.default_rng(2)
    centre = g.normal(size=(6, 16))
    vectors = [(centre[i % 6] + g.normal(size=16) * 0.12).tolist() for i in range(120)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]], None, [], [0.0] * 16, [None] + [1.0] * 15,
                [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [1.0, 2.0]]
    vectors += [[x * scale for x in vectors[2]] for scale in (1e300, 1e-300)]
    usable = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)]
    level = {i: np.array(vectors[i]) / np.abs(vectors[i]).max() for i in usable}
    unit = {i: v / np.linalg.norm(v) for i, v in level.items()}
    links = [(a, b) for a in usable for b in usable if a < b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.95]
    count = collections.Counter(x for pair in links for x in pair)
    expected = reachable(range(len(vectors)), links)
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_duplicate_vectors(df).collect()}
    assert got == {i: (count[i], expected[i], expected[i] == i) for i in range(len(vectors))}
    assert len(links) > 100


@pytest.mark.parametrize("rows", [10**4, 10**6, 10**9])
def test_embedding_hashing_grows_with_the_rows(rows):
    def comparisons(n):
        tables, planes = embedding_dedup.hash_shape(n, 0.95)
        return tables * n * n / 2**planes

    assert comparisons(4 * rows) < 5.5 * comparisons(rows)
    g = np.random.default_rng(3)
    a = g.normal(size=(3000, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = g.normal(size=a.shape)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.95 * a + np.sqrt(1 - 0.95**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    shape = embedding_dedup.hash_shape(rows, 0.95)
    met = (embedding_dedup.signatures(a, *shape) == embedding_dedup.signatures(b, *shape)).any(axis=1)
    assert met.mean() > 0.998


def test_recurring_passages(spark, rows):
    rows = rows + [(9001, rows[30][1], None), (9001, rows[30][1], None)]
    split = [(i, WORD.findall(t or "")) for i, t, _ in rows]
    seen = collections.Counter(tuple(w[j:j + 35]) for _, w in split for j in range(len(w) - 34))
    expected = collections.Counter()
    for i, w in split:
        covered = [False] * len(w)
        for j in range(len(w) - 34):
            if seen[tuple(w[j:j + 35])] > 1:
                covered[j:j + 35] = [True] * 35
        expected[i, len(w), sum(covered), " ".join(x for x, c in zip(w, covered) if not c)] += 1
    got = phrases.remove_recurring(documents(spark, rows)).collect()
    assert collections.Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got) == expected
    assert all(sum(s.length for s in r.removed) == r.n_removed for r in got)


def test_mix_meets_targets(spark, rows):
    docs, pieces = mixing.mix(documents(spark, rows), block_words=8)
    docs, pieces = docs.collect(), pieces.collect()
    size = {i: len(WORD.findall(t or "")) for i, t, _ in rows}
    source = {i: s for i, _, s in rows}
    assert {r.doc_id: r.size for r in docs} == size
    sizes = collections.Counter()
    for i, s in source.items():
        sizes[s] += size[i]
    names = sorted((s for s in sizes if s is not None)) + [None]
    weight = dict(zip(names, [5, 2, 1, 5]))
    target, open_ = {}, set(names)
    while True:  # share what is left by weight until no source is above three times its size
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not above:
            target |= share
            break
        target |= {s: 3 * sizes[s] for s in above}
        open_ -= above
    taken = collections.Counter()
    for p in pieces:
        assert 0 <= p.times <= 3
        taken[p.source_no] += p.length * p.times
    for r in docs:
        assert r.target == pytest.approx(target[r.source])
        assert abs(taken[r.source_no] - r.target) <= 12
    again = mixing.mix(documents(spark, rows[::-1]).repartition(5), block_words=8)[1].collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, pieces))


def test_mixed_documents_hold_the_taken_words(spark, rows):
    docs = documents(spark, rows)
    pieces = mixing.mix(docs, block_words=8)[1].agg(F.sum(F.col("length") * F.col("times"))).first()[0]
    mixed = mixing.mixed_documents(docs, block_words=8)
    assert mixed.columns == docs.columns
    whole = {i: " ".join(WORD.findall(t or "")) for i, t, _ in rows}
    total = 0
    for r in mixed.collect():
        total += len(WORD.findall(r.text))
        assert " ".join(WORD.findall(r.text)) in whole[r.doc_id]
    assert total == pieces


def test_mix_is_written_by_shard_in_slot_order(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 400)
    docs = documents(spark, [(i, f"w{i} " * 8, "ab"[i % 4 == 0]) for i in range(400)])
    slots = {}
    for p in mixing.mix(docs, block_words=8)[1].join(
            mixing.mix(docs, block_words=8)[0].select("doc_id", "source_no", "start"), ["source_no", "start"]).collect():
        for s in p.slots or []:
            slots[s.shard, s.place, p.source_no] = p.doc_id
    assert len({shard for shard, _, _ in slots}) == 8
    expected = collections.defaultdict(list)
    for (shard, _, _), i in sorted(slots.items()):
        expected[shard].append(i)
    got = [r.doc_id for r in mixing.mixed_documents(docs, block_words=8).coalesce(1).collect()]
    assert len(got) == len(slots)
    text = ",".join(map(str, ["", *got, ""]))
    assert all("," + ",".join(map(str, ids)) + "," in text for ids in expected.values())
    assert sum(a == b for a, b in zip(got, got[1:])) < 10


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000])
def test_permutation(size):
    assert sorted(mixing.permuted(np.arange(size), size, 11).tolist()) == list(range(size))


def test_packing_round_trip(spark, rows):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coder.encode_special_tokens = True
    odd = "<|endoftext|> I'm  it's\u2003\u200b\u3000x \x85\x1c\x1d a\u0301\U0001f600 \u0661\u00b2 \ufeff\x00 \n\n  end  "
    rows = [*rows, (9000, odd, None), (9003, "word " * 5000, None), (9006, "a" + " " * 1_500_000 + "b", None)]
    pieces = packing.pack_documents(documents(spark, rows).coalesce(2)).collect()
    back = collections.defaultdict(bytes)
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start * 4 == len(back[p.doc_id])
        back[p.doc_id] += p.tokens
    for i, t, _ in rows:
        ids = coder.encode(t or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(back[i], "<u4").tolist() == ids
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, len(p.tokens) // 4))
    padding = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
        padding += 0 if end & (end - 1) == 0 else 2048 - end
    assert padding <= 0.03 * sum(len(b) // 4 for b in back.values())


def test_archives_round_trip(spark, scratch):
    mark = "\r\n\r\nWARC/1.1\r\n"
    payloads = ["a" + mark + "b" + mark, "", "\r\n\r\n", "é" * 200, "x" * 99 + mark + "WARC-Type: x" + "\r\n\r\n", None, "é" * 200, "<p>hi"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a/é\n{i}", p) for i, p in enumerate(payloads)],
                                  "page_id long, url string, html string")
    for minimum in (0, 10):
        path = f"{scratch}/archive-{minimum}"
        warc.write_archive(pages, path, revisit_from=minimum, chunk_characters=50)
        got = {int(r.source_key): r for r in warc.record_table(warc.read_archive(spark, path)).collect()}
        for i, p in enumerate(payloads):
            data = (p or "").encode()
            first = next(j for j, q in enumerate(payloads) if (q or "") == (p or ""))
            again = first != i and len(data) >= minimum
            assert (got[i].payload_bytes, got[i].payload_digest) == (
                len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
            assert (got[i].record_type, got[i].refers_to) == (("revisit", str(first)) if again else ("response", None))


def test_archives_hold_archive_text(spark, scratch):
    mark = "WARC/1.1"
    payloads = [f"{mark}\r\nx", f"x\r\n\r\n{mark}", mark, f"{mark}\r\n\r\n{mark}\r\n", f"a\r\n\r\n{mark}\r\n" * 9, "\r\n\r\n",
                f"12345{mark}\r\n\r\n", f"{mark}{mark}", "\r\n\r\nWARC", "/1.1\r\n"]
    pages = spark.createDataFrame([(i, f"http://a/{i}", p) for i, p in enumerate(payloads * 2)], "page_id long, url string, html string")
    for size in (1 << 16, 8, 3):
        warc.write_archive(pages, f"{scratch}/{size}", revisit_from=1 << 20, chunk_characters=size)
        got = warc.record_table(warc.read_archive(spark, f"{scratch}/{size}")).collect()
        assert sorted((int(r.source_key), r.payload_bytes, r.payload_digest) for r in got) == [
            (i, len(p), base64.b32encode(hashlib.sha1(p.encode()).digest()).decode()) for i, p in enumerate(payloads * 2)]
    warc.write_archive(pages, f"{scratch}/shared")
    revisits = spark.read.text(f"{scratch}/shared", wholetext=True).selectExpr(
        "count_if(value like '%WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest%')").first()[0]
    assert revisits > 0


def test_url_rules_and_templates(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]
    urls = ["http://A.Example.NET/en/1", "x://example.net/de?x", "http://net", "http://badnet/", "http://a.org/fr/x#y", None,
            "no host", "http://É.Org/fr/", "http://h.com/a/b/c/d/e/f/g/h/i/j"]
    urls += [f"http://h.com/spam/{i}" for i in range(30)] + [f"http://h.com/good/{i}.html" for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    bad = F.when(F.col("page_id") % 2 == 0, F.col("url").contains("/spam/"))
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules, bad=bad).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(8)] == [
        ("a.example.net", "/en/1", "example.net/en/"), ("example.net", "/de", "net/"), ("net", "", None), ("badnet", "/", None),
        ("a.org", "/fr/x", "org/fr/"), ("", "", None), ("", "", None), ("É.org", "/fr/", "org/fr/")]
    assert all(r.verdict == ("block" if "spam" in (urls[i] or "") or r.rule == "net/" else "allow") for i, r in got.items())


def test_rare_sections_are_judged_by_their_own_labels(spark):
    # Made-up sites: "even" has one bad section among 120 labelled ones, "few" labels only in one bad section of 120,
    # and "names" bad pages under 200 names of their own, half of them labelled.
    urls = [(f"http://even.org/s{chr(97 + i // 26)}{chr(97 + i % 26)}/{k}", i == 7) for i in range(120) for k in range(20)]
    urls += [(f"http://few.org/s{chr(97 + i // 26)}{chr(97 + i % 26)}/{k}", True if i == 7 else None)
             for i in range(120) for k in range(8)]
    urls += [(f"http://names.org/x/n{chr(97 + i // 26)}{chr(97 + i % 26)}", True if i % 2 else None) for i in range(200)]
    pages = spark.createDataFrame([(i, u, bad) for i, (u, bad) in enumerate(urls)], "page_id long, url string, bad boolean")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, [], bad=F.col("bad")).collect()}
    assert got == {i: "block" if bad or "names" in u else "allow" for i, (u, bad) in enumerate(urls)}


@pytest.mark.parametrize("size", [10, 60, 90, 200])
def test_verdicts_do_not_depend_on_the_size_of_a_section(spark, size):
    # Made-up site: half of a bad section's pages have labels; the section beside it has none.
    names = ["".join(chr(97 + int(d)) for d in str(i)) for i in range(size)]
    urls = [(f"http://h.org/bad/{n}", True if i % 2 else None) for i, n in enumerate(names)]
    urls += [(f"http://h.org/new/{n}", None) for n in names] + [(f"http://h.org/good/{n}", False) for n in names]
    pages = spark.createDataFrame([(i, u, bad) for i, (u, bad) in enumerate(urls)], "page_id long, url string, bad boolean")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, [], bad=F.col("bad")).collect()}
    assert got == {i: "block" if "/bad/" in u else "allow" for i, (u, _) in enumerate(urls)}


def test_nested_folders_take_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(url_filter, "_skip_common", lambda tree, skip=url_filter._skip_common: rounds.append(1) or skip(tree))
    folders = "/".join("abcdefghij"[i % 10] * (i % 7 + 1) for i in range(1000))
    urls = [f"http://h.org/{folders}/{'bad' if i % 2 else 'good'}/{i}" for i in range(40)]
    urls += ["http://trap.org/" + "next/back/" * i for i in range(1, 400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, [], bad=F.col("url").contains("/bad/")).collect()}
    assert got == {i: "block" if "/bad/" in u else "allow" for i, u in enumerate(urls)}
    assert len(rounds) <= 8


def test_deep_sections_are_told_apart(spark):
    deep = "http://h.org/" + "a/" * 11
    urls = [f"{deep}{'bad' if i % 2 else 'good'}/{i}" for i in range(60)] + ["http://h.org/" + "b/" * 300]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, [], bad=F.col("url").contains("/bad/")).collect()}
    assert got == {i: "block" if "/bad/" in u else "allow" for i, u in enumerate(urls)}


def test_main_text():
    page = ("<title>t</title><body>menu<article><h1>Head</h1><!-- no --><p>a <b>b</b>c &amp;\n d<br>e<nav><a>x</a></nav>"
            "<script>'</p>'</script></article><footer>f</footer>")
    assert page_text.main_text(page) == "a bc & d e"
    assert page_text.main_text("<p>only<p>this <!-- open") == "only this"
    assert page_text.main_text(None) == page_text.main_text("<nav>x") == ""


def test_urls_are_judged_by_labels_of_their_texts(spark, scratch):
    # Made-up texts: those of the section "win" are labelled toxic, except for the last ones without a label.
    docs = [(i, f"text  number {i}\nof many", i % 2) for i in range(60)]
    spark.createDataFrame(docs, "doc_id long, text string, odd int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, odd) for i, _, odd in docs if i < 40], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    pages = [(100 + i, f"http://h.org/{'win' if odd else 'news'}/{i}", f"<nav>n</nav><article><h1>T</h1><p>{t}</p></article>")
             for i, t, odd in docs]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: r.verdict for r in jobs.judged_urls(spark, scratch).collect()}
    assert got == {100 + i: "block" if odd else "allow" for i, _, odd in docs}


@pytest.fixture(scope="module")
def labelled():
    r = random.Random(8)
    plain = ["".join(r.choices("abcdefgh", k=r.randint(2, 8))) for _ in range(900)]
    out = []
    for i in range(900):
        w = r.choices(plain, k=r.randint(20, 300))
        quality, toxic = r.random() > 0.3, r.random() < 0.3
        if toxic:
            for _ in range(2):
                w[r.randrange(len(w))] = "zork" + r.choice(["", "en", "ist"])
        if not quality:
            w = [x.upper() + "!!" for x in w]
        out.append((i, " ".join(w), int(quality), int(toxic)))
    return out


def test_classifiers_on_held_out_texts(spark, labelled):
    docs = spark.createDataFrame(labelled, "doc_id long, text string, quality int, toxic int")
    texts = labels.training_texts(docs, docs, "quality", 300, usable=labels.id_remainder("doc_id", 4) != 2)
    model = compression_quality.fit(texts[1], texts[0])
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "word " * 30000)], "doc_id long, text string")
    all_docs = docs.select("doc_id", "text").unionByName(odd)
    truth = {i: (q, t) for i, _, q, t in labelled}
    held = spark.range(900).where(labels.id_remainder("id", 4) == 2).collect()
    score = {r.doc_id: r.score for r in compression_quality.score_quality(all_docs, model).collect()}
    assert len(score) == 903 and all(0 <= s <= 1 for s in score.values())
    assert np.mean([(score[r.id] >= 0.5) == truth[r.id][0] for r in held]) > 0.95
    kept = compression_quality.filter_quality(all_docs, model, 0.5)
    assert {r.doc_id for r in kept.collect()} == {i for i, s in score.items() if s >= 0.5}
    texts = labels.training_texts(docs, docs, "toxic", 300, usable=labels.id_remainder("doc_id", 4) != 2)
    network = toxicity.fit(texts[1], texts[0])
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(all_docs, network).collect()}
    assert len(score) == 903 and all(0 <= s <= 1 for s in score.values())
    assert np.mean([(score[r.id] >= 0.5) == truth[r.id][1] for r in held]) > 0.9


def test_toxicity_reads_long_words_whole(labelled):
    joined = [(t.replace(" ", "_"), toxic) for _, t, quality, toxic in labelled if quality]
    known, held = joined[:450], joined[450:]
    network = toxicity.fit([t for t, toxic in known if toxic], [t for t, toxic in known if not toxic])
    score = toxicity.score_texts(network, [t for t, _ in held])
    assert np.mean((score >= 0.5) == [toxic for _, toxic in held]) > 0.9
    counts, _, grams = toxicity.word_codes([b"", b"short", bytes(range(65, 125))])
    assert counts.tolist() == [1, 1, 5]
    assert len(np.unique(grams[2:][grams[2:] >= 0])) == 59 + 58 + 57


@pytest.mark.parametrize("length", [17, 33, 49, 200])
def test_short_passages_lie_whole_in_a_window(length):
    starts = toxicity.window_starts(length)
    assert all(((starts <= i) & (i + 17 <= starts + toxicity.WINDOW)).any() for i in range(length - 16))


def test_network_gradients():
    g = np.random.default_rng(0)
    network = toxicity.Network(seed=1)
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    x, y = g.normal(size=(6, 5, toxicity.INPUTS)), np.array([1, 0, 1, 0, 0.0])

    def loss():
        z = network.logits(x)
        return np.mean(np.log1p(np.exp(z)) - y * z)

    found, at_inputs = network.gradients(x, y)
    found["inputs"] = at_inputs
    for name, values in [*network.p.items(), ("inputs", x)]:
        i = tuple(g.integers(0, s) for s in values.shape)
        old, step = values[i], 1e-3
        values[i] = old + step
        up = loss()
        values[i] = old - step
        down = loss()
        values[i] = old
        assert found[name][i] == pytest.approx((up - down) / (2 * step), abs=2e-4)


def test_training_changes_the_vectors_that_were_read():
    g = np.random.default_rng(4)
    vectors = toxicity.Vectors.start(np.zeros(toxicity.WORD_SLOTS, np.float32), np.zeros(toxicity.GRAM_SLOTS, np.float32))
    _, slot, grams = toxicity.word_codes([b"", b"zorken", b"plain"])
    before, change = vectors.inputs(slot, grams), np.abs(g.normal(size=(3, toxicity.INPUTS))).astype(np.float32)
    change[0] = 0
    vectors.learn(slot, grams, change)
    assert vectors.inputs(slot, grams) == pytest.approx(before + change, abs=1e-6)


def test_models_without_one_class():
    assert compression_quality.fit([], []).score(np.array([[1, 1, 10]])).shape == (1,)
    assert toxicity.score_texts(toxicity.fit([], ["fine"]), ["a", None])[0] < 0.5


def test_empty_tables(spark, scratch):
    docs = documents(spark, [])
    assert exact_dedup.deduplicate_batch(docs, f"{scratch}/index", "b", buckets=2).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert phrases.remove_recurring(docs).count() == 0
    assert mixing.mixed_documents(docs).count() == 0
    assert packing.pack_documents(docs).count() == 0
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.judge_urls(pages, []).count() == 0
    warc.write_archive(pages, f"{scratch}/archive")
    assert warc.record_table(warc.read_archive(spark, f"{scratch}/archive")).count() == 0
    assert labels.training_texts(docs, spark.createDataFrame([], "doc_id long, toxic int"), "toxic", 5) == {0: [], 1: []}


def test_pipeline_tells_rows_with_equal_ids_apart(spark, scratch):
    long = " ".join(f"w{i}" for i in range(400))
    near = long.replace("w200 ", "other ")
    docs = documents(spark, [
        (3, "a b", "s"), (5, "a  b", "s"), (5, "c d e f", "s"), (None, "a b", "s"), (None, "g h", "s"), (None, "g h", "t"),
        (3, "a b", "s")])
    kept = corpus_pipeline.drop_exact_copies(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "g h"), (3, "a b"), (5, "c d e f")]
    docs = documents(spark, [(7, long, "s"), (8, near, "s"), (8, "c d e f", "s"), (None, long + " x", "s"), (None, "g h", "s")])
    kept = corpus_pipeline.drop_near_copies(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "g h"), (7, long), (8, "c d e f")]


def test_null_ids(spark):
    docs = documents(spark, [(None, "a b c", "s"), (None, "a b c", "s"), (None, "d e", None), (4, "a b c", "s")])
    assert simhash.near_duplicates(docs).where("component_id = 4").count() == 3
    assert phrases.remove_recurring(docs).count() == mixing.mix(docs)[0].count() == 4
    assert packing.pack_documents(docs).where("start = 0").count() == 4
    found = mixing.mixed_documents(docs.where("doc_id is null"), block_words=8)
    assert {r.text for r in found.collect()} == {"a b c", "d e"}


def test_mix_keeps_large_ids_beside_nulls(spark):
    ids = [1152921504606846977, 1152921504606846979, None, 7]
    docs = documents(spark, [(i, " ".join(f"w{n}" for n in range(300)), "s") for i in ids])
    got = mixing.mixed_documents(docs, block_words=100)
    assert got.columns == docs.columns and {r.doc_id for r in got.collect()} == set(ids)


def test_slots_are_drawn_in_many_tasks(spark):
    targets = spark.createDataFrame([(0, 40_000_000, 4e7), (1, 10_000_000, 1e7)], "source_no long, source_size long, target double")
    slots = mixing.draw_blocks(targets)
    sizes = [r["count"] for r in slots.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 50_000_000 // 64 and len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))

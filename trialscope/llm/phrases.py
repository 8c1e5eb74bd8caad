"""Removing passages that recur anywhere in the corpus, located with Aho-Corasick automata.

Documents are dealt to shards. A first pass picks a few word sequences (seeds)
of every document so that equal windows always share one; only windows around
seeds that recur are then confirmed by their own hash. Each shard learns where
it has one copy of every confirmed window, compiles these passages into an
automaton, and streams its documents through it to find all their occurrences.
Between executors travel hashes and positions, packed by range, and the
documents once per pass; nothing is gathered in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.text import words
from trialscope.session import ship_package

WINDOW_WORDS = 35
SHARD_BYTES = 6 << 20
MIN_SHARDS = 32
_PLACED = np.dtype([("hash", "<u8"), ("at", "<u4")])
_SEED = np.dtype([("hash", "<u8")])


def word_hashes(parts: list[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, parts), np.uint64, len(parts))


def sequence_hashes(hashed: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive word hashes, built from runs of doubling length."""
    if len(hashed) < length:
        return np.empty(0, np.uint64)
    power, run, size, out, done = np.uint64(0x9E3779B97F4A7C15), hashed, 1, None, 0
    while True:
        if length & size:
            if out is None:
                out = run
            else:
                n = len(hashed) - done - size + 1
                out = out[:n] * power + run[done:done + n]
            done += size
        if done == length:
            break
        n = len(run) - size
        with np.errstate(over="ignore"):
            run, power, size = run[:n] * power + run[size:size + n], power * power, size * 2
    out = out[:len(hashed) - length + 1]
    out = (out ^ (out >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values, size = pick(values[:-size], values[size:]), size * 2
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def _spread(least: np.ndarray) -> np.ndarray:
    """Minima are small numbers; this one-to-one map spreads them evenly over the ranges that tasks compare."""
    return least * np.uint64(0xD6E8FEB86659FD93)


def window_seeds(hashed: np.ndarray, window: int) -> np.ndarray:
    """For each window, the smallest hash among the seeds (runs of a third of its words) inside it."""
    seeds = sequence_hashes(hashed, max(1, window // 3))
    return _spread(_sliding(seeds, window - max(1, window // 3) + 1, np.minimum))


def picked_seeds(hashed: np.ndarray, window: int) -> np.ndarray:
    """The seeds that are smallest in some window, once per place where they stand."""
    seeds = sequence_hashes(hashed, max(1, window // 3))
    width = window - max(1, window // 3) + 1
    least = _sliding(seeds, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return _spread(seeds[_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == seeds])


def _first_two(found: np.ndarray) -> np.ndarray:
    """Sorted by hash, with at most two rows of each hash: enough to show that it recurs."""
    found = found[np.argsort(found["hash"], kind="stable")]
    h = found["hash"]
    third = np.zeros(len(h), bool)
    third[2:] = h[2:] == h[:-2]
    return found[~third]


def _packed(found: np.ndarray, shard: int, buckets: int) -> pd.DataFrame:
    """One row per range of hashes, for the task that compares that range."""
    bucket = (found["hash"] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    start = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(found) else np.empty(0, int)
    return pd.DataFrame({"bucket": bucket[start].astype(np.int32), "shard": np.int32(shard),
                         "found": [part.tobytes() for part in np.split(found, start[1:])] if len(found) else []})


def _recurring(packed: DataFrame, kind: np.dtype) -> DataFrame:
    """What each shard has that occurs at least twice over all shards: its first copy of each hash."""
    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(b, kind) for b in frame["found"]]
        every = np.sort(np.concatenate([p["hash"] for p in parts]))
        twice = np.unique(every[1:][every[1:] == every[:-1]])
        out = []
        for part in parts:
            h = part["hash"]
            spot = np.minimum(np.searchsorted(twice, h), max(len(twice) - 1, 0))
            keep = (twice[spot] == h) if len(twice) else np.zeros(len(h), bool)
            keep[1:] &= h[1:] != h[:-1]
            out.append(np.ascontiguousarray(part[kind.names[-1]][keep]).tobytes())
        return pd.DataFrame({"shard": frame["shard"], "known": out})[[bool(o) for o in out]]

    return packed.groupBy("bucket").applyInPandas(compare, "shard int, known binary")


def letters(hashed: np.ndarray) -> str:
    """Each word as two letters from its hash, of 64 possible first and 64 other second letters.

    An automaton looks through the children of a state one by one, so it must
    not branch on whole words. Separate letters keep matches on word borders.
    """
    pairs = np.stack([hashed & np.uint64(63), (hashed >> np.uint64(6) & np.uint64(63)) + np.uint64(64)], 1)
    return pairs.astype(np.uint8).tobytes().decode("ascii")


class Passages:
    """Recurring passages of one word stream, compiled so that every occurrence of their windows is found.

    ``starts`` are the places in ``stream`` (word hashes) of one copy of each recurring window.
    """

    def __init__(self, stream: np.ndarray, starts: np.ndarray, window: int = WINDOW_WORDS):
        import ahocorasick

        self.stream, self.window = stream, window
        self.block = (window + 1) // 2  # every window of a passage holds a whole block of it
        self.automaton = ahocorasick.Automaton()
        starts = np.sort(starts.astype(np.int64))
        gap = np.flatnonzero(np.diff(starts) != 1) + 1
        spelled = letters(stream)
        for run in np.split(starts, gap) if len(starts) else []:
            first, end = int(run[0]), int(run[-1]) + window
            for at in range(first, end - self.block + 1, self.block):
                key = spelled[2 * at:2 * (at + self.block)]
                known = self.automaton.get(key, None)
                if known is None:
                    self.automaton.add_word(key, [(at, first, end)])
                else:
                    known.append((at, first, end))
        self.size = len(self.automaton)
        if self.size:
            self.automaton.make_automaton()

    def cover(self, text: np.ndarray) -> np.ndarray:
        """Which words of ``text`` (word hashes) lie in an occurrence of a recurring window."""
        change = np.zeros(len(text) + 1, np.int32)
        if not self.size or len(text) < self.window:
            return change[:-1] > 0
        reached: dict[tuple[int, int], int] = {}
        for last, places in self.automaton.iter(letters(text)):
            here = last // 2 - self.block + 1
            for at, first, end in places:
                shift = here - at
                if reached.get((shift, first), -1) >= here:
                    continue  # already inside a longer match of the same passage
                low, high = max(first, -shift), min(end, len(text) - shift)
                differ = np.flatnonzero(self.stream[low:high] != text[low + shift:high + shift]) + low
                cut = int(np.searchsorted(differ, at))
                low = int(differ[cut - 1]) + 1 if cut else low
                high = int(differ[cut]) if cut < len(differ) else high
                reached[shift, first] = high + shift - 1
                if high - low >= self.window:
                    change[low + shift] += 1
                    change[high + shift] -= 1
        return np.cumsum(change[:-1]) > 0


def remove_recurring(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Removes every word covered by a window of ``window`` words that also starts elsewhere, same document included.

    Returns per document the id, ``n_words``, ``n_removed``, ``removed`` (first
    word and length of each removed stretch) and ``kept`` (the other words
    joined by single spaces). Windows are judged on the input. Null texts have
    no words; documents shorter than a window keep all. Repeated rows are
    separate documents, so they remove each other's windows.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards = max(MIN_SHARDS, math.ceil(size / shard_bytes))
    buckets = max(MIN_SHARDS, shards // 4)
    dealt = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "shard", F.pmod(F.xxhash64("id", "text"), F.lit(shards)).cast("int"))
    blocks = "bucket int, shard int, found binary"

    def pick(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, list[np.ndarray]] = {}
        held = 0
        for frame in frames:
            for shard, text in zip(frame["shard"], frame["text"]):
                hashed = word_hashes(words(text))
                if len(hashed) >= window:
                    found.setdefault(shard, []).append(picked_seeds(hashed, window))
                    held += len(found[shard][-1])
            if held > 4_000_000:
                yield from _seed_rows(found, buckets)
                found, held = {}, 0
        yield from _seed_rows(found, buckets)

    seeds = _recurring(dealt.select("shard", "text").mapInPandas(pick, blocks), _SEED)

    def confirm(frame: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        recurring = np.sort(np.frombuffer(b"".join(known["known"]), "<u8"))
        parts, base = [], 0
        for _, hashed in _ordered(frame):
            if len(hashed) >= window and len(recurring):
                seed = window_seeds(hashed, window)
                at = np.flatnonzero(recurring[np.minimum(np.searchsorted(recurring, seed), len(recurring) - 1)] == seed)
                part = np.empty(len(at), _PLACED)
                part["hash"], part["at"] = sequence_hashes(hashed, window)[at], at + base
                parts.append(part)
            base += len(hashed)
        if not parts:
            return pd.DataFrame({"bucket": [], "shard": [], "found": []})
        return _packed(_first_two(np.concatenate(parts)), frame["shard"].iloc[0], buckets)

    by_shard = dealt.groupBy("shard")
    windows = _recurring(by_shard.cogroup(seeds.groupBy("shard")).applyInPandas(confirm, blocks), _PLACED)

    def clean(frame: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        texts = list(_ordered(frame))
        stream = np.concatenate([h for _, h in texts]) if texts else np.empty(0, np.uint64)
        passages = Passages(stream, np.frombuffer(b"".join(known["known"]), "<u4"), window)
        rows = []
        for key, hashed in texts:
            covered = passages.cover(hashed)
            parts = words(key[1])
            edges = np.flatnonzero(np.diff(np.r_[False, covered, False]))
            removed = [{"first": int(a), "length": int(b - a)} for a, b in edges.reshape(-1, 2)]
            if removed:
                parts = [parts[i] for i in np.flatnonzero(~covered).tolist()]
            rows.append((key[0], len(hashed), len(hashed) - len(parts), removed, b" ".join(parts).decode("utf-8")))
        return pd.DataFrame(rows, columns=[id_col, "n_words", "n_removed", "removed", "kept"])

    return by_shard.cogroup(windows.groupBy("shard")).applyInPandas(
        clean, f"`{id_col}` {id_type}, n_words long, n_removed long, removed array<struct<first:int,length:int>>, kept string")


def _seed_rows(found: dict[int, list[np.ndarray]], buckets: int) -> Iterator[pd.DataFrame]:
    for shard, parts in found.items():
        yield _packed(_first_two(np.concatenate(parts).view(_SEED)), shard, buckets)


def _ordered(frame: pd.DataFrame) -> Iterator[tuple[tuple, np.ndarray]]:
    """((id, text), word hashes) of a shard's documents, in an order that every pass repeats."""
    frame = frame.sort_values(["id", "text"], kind="stable")
    for key, text in zip(frame["id"], frame["text"]):
        text = text if isinstance(text, str) else None
        yield (key, text), word_hashes(words(text))

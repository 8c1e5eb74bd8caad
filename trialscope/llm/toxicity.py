"""Toxicity of texts by a bidirectional gated recurrent network with attention pooling.

Each word enters with a vector of its own and one made of the vectors of the
character sequences in it. Both start from how much more often the word or
sequence occurs in toxic labelled documents, and are then trained together with
the network. Long words, such as whole sentences of scripts without spaces,
enter piece by piece. The network reads overlapping windows of words in both
directions, pools them by attention, and the highest window decides the text's
score. Everything is trained in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.text import words
from trialscope.session import ship_package

# Any 17 words in a row lie whole in a window.
WINDOW, STRIDE = 32, 16
HIDDEN = 8
# Numbers of a word's learnt vector and of a character sequence's.
WORD_SIZE, GRAM_SIZE = 4, 4
INPUTS = WORD_SIZE + GRAM_SIZE
# Words and character sequences are hashed into tables of fixed size.
WORD_SLOTS, GRAM_SLOTS = 1 << 18, 1 << 18
GRAMS = (3, 4, 5)
# Bytes that enter the network in one step; longer words take several.
STEP_BYTES = 17
# Words whose inputs are computed at once.
WORDS_AT_ONCE = 8192
WINDOWS_PER_STEP = 2048
# Step sizes of the training of the network (Adam) and of the vectors (plain gradient descent).
NETWORK_RATE, VECTOR_RATE = 0.02, 10.0


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)


def word_codes(vocabulary: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table slots of the steps in which the distinct lower-cased words are read.

    Returns how many steps each word has, and for every step the slot of its
    whole word and those of the step's character sequences (-1 where it has none).
    """
    # The first byte is a start mark. Steps of a long word share enough bytes to hold every character sequence.
    marked = [b"\x01" + w.strip(b".,;:!?\"'()") for w in vocabulary]
    shared = max(GRAMS) - 1
    steps = [[w[i:i + STEP_BYTES] for i in range(0, max(len(w) - shared, 1), STEP_BYTES - shared)] for w in marked]
    counts = np.array([len(s) for s in steps])
    key = np.repeat(np.array([crc32(w) for w in marked], np.uint64), counts)
    table = np.array([s for word in steps for s in word], f"S{STEP_BYTES}").view(np.uint8).reshape(-1, STEP_BYTES)
    grams = []
    for n in GRAMS:
        code = np.full((len(table), STEP_BYTES + 1 - n), n, np.uint64)
        for i in range(n):
            code = (code << np.uint64(8)) | table[:, i:i + code.shape[1]]
        slot = (_mixed(code) % np.uint64(GRAM_SLOTS)).astype(np.int32)
        slot[table[:, n - 1:] == 0] = -1
        grams.append(slot)
    return counts, (_mixed(key) % np.uint64(WORD_SLOTS)).astype(np.int32), np.concatenate(grams, 1)


def as_steps(texts: list[np.ndarray], counts: np.ndarray) -> list[np.ndarray]:
    """Texts given as word indexes, as indexes of the steps of their words."""
    first = np.cumsum(counts) - counts
    out = []
    for t in texts:
        n = counts[t]
        out.append((np.repeat(first[t] - np.cumsum(n) + n, n) + np.arange(n.sum())).astype(np.int32))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """The recurrent network; ``p`` maps parameter names to arrays."""

    def __init__(self, p: dict[str, np.ndarray] | None = None, seed: int = 0):
        g = np.random.default_rng(seed)
        self.p = p or {
            **{f"{d}{n}": g.normal(0, s, shape).astype(np.float32) for d in "fb" for n, s, shape in (
                ("x", 0.4, (INPUTS, 3 * HIDDEN)), ("h", 0.3, (HIDDEN, 3 * HIDDEN)), ("c", 0.0, (3 * HIDDEN,)))},
            "attend": g.normal(0, 0.5, 2 * HIDDEN).astype(np.float32),
            "out": g.normal(0, 0.5, 2 * HIDDEN).astype(np.float32), "bias": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, d: str, keep: list | None) -> np.ndarray:
        """States after each step, in reading order; x is (steps, windows, inputs)."""
        w, h = self.p[d + "h"], np.zeros((x.shape[1], HIDDEN), np.float32)
        seen = np.empty((len(x), x.shape[1], HIDDEN), np.float32)
        given = x @ self.p[d + "x"] + self.p[d + "c"]
        for t in range(len(x)):
            own = h @ w
            gates = _sigmoid(given[t, :, :2 * HIDDEN] + own[:, :2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[t, :, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((h, own, update, reset, new))
            h = new + update * (h - new)
            seen[t] = h
        return seen

    def logits(self, x: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """One logit per window; x is (steps, windows, inputs)."""
        kept = {d: [] if keep is not None else None for d in "fb"}
        states = np.concatenate([self._read(x, "f", kept["f"]), self._read(x[::-1], "b", kept["b"])[::-1]], 2)
        score = states @ self.p["attend"]
        share = np.exp(score - score.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tn,tnh->nh", share, states)
        if keep is not None:
            keep.update(kept, states=states, share=share, pooled=pooled)
        return pooled @ self.p["out"] + self.p["bias"][0]

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean log loss over windows with labels ``y``, by parameter and by input."""
        k: dict = {}
        error = ((_sigmoid(self.logits(x, k)) - y) / len(y)).astype(np.float32)
        g = {"out": k["pooled"].T @ error, "bias": np.array([error.sum()], np.float32)}
        pooled = error[:, None] * self.p["out"]
        share, states = k["share"], k["states"]
        along = np.einsum("nh,tnh->tn", pooled, states)
        score = share * (along - (share * along).sum(0))
        g["attend"] = np.einsum("tn,tnh->h", score, states)
        inputs = []
        into = share[:, :, None] * pooled + score[:, :, None] * self.p["attend"]
        for d, part, order in (("f", into[:, :, :HIDDEN], x), ("b", into[::-1, :, HIDDEN:], x[::-1])):
            w = self.p[d + "h"]
            g[d + "h"], given = np.zeros_like(w), np.empty((*x.shape[:2], 3 * HIDDEN), np.float32)
            back = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t in range(len(x) - 1, -1, -1):
                h, own, update, reset, new = k[d][t]
                back = back + part[t]
                inner = back * (1 - update) * (1 - new**2)
                given[t] = np.concatenate([back * (h - new) * update * (1 - update),
                                           inner * own[:, 2 * HIDDEN:] * reset * (1 - reset), inner], 1)
                through = given[t].copy()
                through[:, 2 * HIDDEN:] *= reset
                g[d + "h"] += h.T @ through
                back = back * update + through @ w.T
            g[d + "x"], g[d + "c"] = np.tensordot(order, given, ((0, 1), (0, 1))), given.sum((0, 1))
            inputs.append(given @ self.p[d + "x"].T)
        return g, inputs[0] + inputs[1][::-1]


class Vectors:
    """Learnt vectors of words and character sequences, kept in hashed tables."""

    def __init__(self, word: np.ndarray, gram: np.ndarray):
        self.word, self.gram = word, gram

    @classmethod
    def start(cls, word_evidence: np.ndarray, gram_evidence: np.ndarray, seed: int = 0) -> Vectors:
        """Vectors before training: evidence of toxicity in their first places, small random numbers in the others."""
        g = np.random.default_rng([seed, 1])
        word = g.normal(0, 0.1, (len(word_evidence), WORD_SIZE)).astype(np.float32)
        gram = g.normal(0, 0.1, (len(gram_evidence) + 1, GRAM_SIZE)).astype(np.float32)
        word[:, 0] = word_evidence
        gram[:-1, 0], gram[:-1, 1] = gram_evidence, -gram_evidence
        gram[-1] = 0  # read where a step has no character sequence
        return cls(word, gram)

    def inputs(self, slot: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """Network inputs of steps: the word's vector and the greatest numbers among its character sequences' vectors."""
        return np.concatenate([self.word[slot], self.gram[grams].max(1)], 1)

    def learn(self, slot: np.ndarray, grams: np.ndarray, change: np.ndarray) -> None:
        """Adds ``change``, one row per step, to the numbers that :meth:`inputs` read."""
        np.add.at(self.word, slot, change[:, :WORD_SIZE])
        best = np.take_along_axis(grams, self.gram[grams].argmax(1), 1)
        np.add.at(self.gram, (best, np.arange(GRAM_SIZE)), change[:, WORD_SIZE:])
        self.gram[-1] = 0

    def read(self, vocabulary: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """How many steps each word has, and the inputs of all steps."""
        counts, inputs = [], []
        for i in range(0, len(vocabulary), WORDS_AT_ONCE):
            count, slot, grams = word_codes(vocabulary[i:i + WORDS_AT_ONCE])
            counts.append(count)
            inputs.append(self.inputs(slot, grams))
        return np.concatenate(counts), np.concatenate(inputs)


@dataclass
class ToxicityModel:
    """Learnt vectors, network parameters and the calibration of a text's highest window."""

    vectors: Vectors
    network: dict[str, np.ndarray]
    slope: float = 1.0
    shift: float = 0.0


def _indexed(texts: list[str | None]) -> tuple[list[bytes], list[np.ndarray]]:
    """Distinct lower-cased words, the first an empty filler, and each text as indexes into them."""
    index: dict[bytes, int] = {b"": 0}
    out = []
    for text in texts:
        parts = words(text.lower() if text else text)
        for w in set(parts).difference(index):
            index[w] = len(index)
        out.append(np.fromiter(map(index.__getitem__, parts), np.int32, len(parts)))
    return list(index), out


def window_starts(length: int) -> np.ndarray:
    """Starts of windows that cover ``length`` words, each overlapping the next."""
    return np.arange(0, max(length - (WINDOW - STRIDE), 1), STRIDE)


def _windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Word indexes of all windows (windows, steps) and the number of the text each belongs to."""
    counts = np.array([len(window_starts(len(t))) for t in texts])
    flat, base = [], []
    at = 0
    for t in texts:
        base.append(at + window_starts(len(t)))
        room = base[-1][-1] - at + WINDOW
        flat.append(np.pad(t, (0, room - len(t))))
        at += room
    return np.concatenate(flat)[np.concatenate(base)[:, None] + np.arange(WINDOW)], np.repeat(np.arange(len(texts)), counts)


def _highest(network: Network, table: np.ndarray, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's highest window logit, that window's row, and all windows."""
    windows, owner = _windows(texts)
    logits = np.concatenate([network.logits(table[windows[i:i + WINDOWS_PER_STEP].T])
                             for i in range(0, len(windows), WINDOWS_PER_STEP)])
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    best = np.maximum.reduceat(logits, first)
    order = np.lexsort((-logits, owner))
    return best, order[first], windows


def _evidence(slots: list[np.ndarray], y: np.ndarray, size: int, weight: float = 4.0) -> np.ndarray:
    """Log odds of toxicity given a table slot, from the documents that have it, shrunk towards the base rate."""
    toxic, clean = np.zeros(size), np.zeros(size)
    for s, label in zip(slots, y):
        (toxic if label else clean)[s] += 1
    base = (y.sum() + 1) / (len(y) + 2)
    rate = (toxic + weight * base) / (toxic + clean + weight)
    return (np.log(rate / (1 - rate)) - np.log(base / (1 - base))).astype(np.float32)


def fit(toxic: list[str], clean: list[str], rounds: int = 4, steps: int = 150, batch: int = 256,
        seed: int = 0) -> ToxicityModel:
    """Trains on whole labelled texts.

    The vectors' first values come from one half of the texts; the network and
    the vectors then learn from the other half, so that they find out how far
    to trust these values. Labels belong to texts, not windows: in each round
    the highest window of a toxic text stands for it, against the highest and
    random windows of clean ones.
    """
    texts = toxic + clean
    y = np.array([1] * len(toxic) + [0] * len(clean))
    if not len(toxic) or not len(clean):
        net = {k: v * 0 for k, v in Network().p.items()}
        blank = Vectors.start(np.zeros(WORD_SLOTS, np.float32), np.zeros(GRAM_SLOTS, np.float32))
        return ToxicityModel(blank, net, 1.0, 2.0 if len(toxic) else -2.0)
    vocabulary, indexed = _indexed(texts)
    counts, slot, grams = word_codes(vocabulary)
    indexed = as_steps(indexed, counts)
    first, learn = np.arange(0, len(texts), 2), np.arange(1, len(texts), 2)
    held = [np.unique(indexed[i]) for i in first]
    vectors = Vectors.start(
        _evidence([np.unique(slot[t]) for t in held], y[first], WORD_SLOTS),
        _evidence([s[s >= 0] for s in (np.unique(grams[t]) for t in held)], y[first], GRAM_SLOTS), seed)
    own, label = [indexed[i] for i in learn], y[learn]
    # A word of a single text would only learn that text's label.
    shared = np.bincount(np.concatenate([np.unique(slot[t]) for t in own]), minlength=WORD_SLOTS) > 1
    random = np.random.default_rng(seed)
    network = Network(seed=seed)
    table = vectors.inputs(slot, grams)
    strong = table[:, 0] + table[:, WORD_SIZE]
    windows, owner = _windows(own)
    clean_rows = np.flatnonzero(label[owner] == 0)
    moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.p.items()}
    count = 0
    for turn in range(rounds):
        if turn:
            row = _highest(network, vectors.inputs(slot, grams), own)[1]
        else:  # before any training, the window with the strongest word stands for a text
            order = np.lexsort((-strong[windows].max(1), owner))
            row = order[np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])]
        good = np.concatenate([row[label == 0], random.choice(clean_rows, len(row))])
        for _ in range(steps):
            count += 1
            pick = np.concatenate([random.choice(row[label == 1], batch // 2), random.choice(good, batch // 2)])
            used, place = np.unique(windows[pick].T, return_inverse=True)
            x = vectors.inputs(slot[used], grams[used])[place.reshape(WINDOW, -1)]
            g, at_inputs = network.gradients(x, np.repeat([1.0, 0.0], batch // 2))
            for k, v in g.items():  # Adam
                m, s = moment[k]
                m += 0.1 * (v - m)
                s += 0.01 * (v * v - s)
                network.p[k] -= (NETWORK_RATE * (m / (1 - 0.9**count)) / (np.sqrt(s / (1 - 0.99**count)) + 1e-8)).astype(np.float32)
            change = np.zeros((len(used), INPUTS), np.float32)
            np.add.at(change, place.ravel(), at_inputs.reshape(-1, INPUTS))
            change[~shared[slot[used]], :WORD_SIZE] = 0
            vectors.learn(slot[used], grams[used], -VECTOR_RATE * change)
    best, _, _ = _highest(network, vectors.inputs(slot, grams), own)
    slope, shift = _calibrate(best, label)
    return ToxicityModel(vectors, network.p, slope, shift)


def _calibrate(logit: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    x, w = np.stack([logit, np.ones_like(logit)], 1).astype(float), np.array([1.0, 0.0])
    for _ in range(100):
        p = _sigmoid(np.clip(x @ w, -30, 30))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), x.T @ (y - p) - 0.1 * w)
        w += step * min(1.0, 1 / (np.abs(step).max() + 1e-12))
    return float(w[0]), float(w[1])


def score_texts(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    """Toxicity from 0 to 1 of whole texts; null and empty ones are read as one window of fillers."""
    if not texts:
        return np.empty(0)
    vocabulary, indexed = _indexed(texts)
    counts, table = model.vectors.read(vocabulary)
    best, _, _ = _highest(Network(model.network), table, as_steps(indexed, counts))
    return _sigmoid(np.clip(model.slope * best + model.shift, -30, 30)).astype(float)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and toxicity ``score`` of every document, from all overlapping windows of its whole text."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(score_texts(shared.value, part.column(1).to_pylist()))],
                    names=[id_col, "score"])

    return docs.select(id_col, F.col(text_col)).mapInArrow(run, f"`{id_col}` {id_type}, score double")

"""Text quality from how well dictionaries of good and bad text compress it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.session import ship_package

DICTIONARY_BYTES = 112_640
LEVEL = 3
# Texts are compressed in pieces of this many bytes: within a longer one the text's own beginning would replace the
# dictionary, and the difference would fade with length.
PIECE_BYTES = 2048


@dataclass(frozen=True)
class CompressionModel:
    """Two zstandard dictionaries and the calibration of their size difference."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def score(self, sizes: np.ndarray) -> np.ndarray:
        """Probability of good text from rows of (size with good, size with bad dictionary, raw size)."""
        return 1 / (1 + np.exp(-np.clip(_inputs(sizes) @ np.array(self.weights), -30, 30)))


def _inputs(sizes: np.ndarray) -> np.ndarray:
    """The size difference per raw byte, beside how compressible and how long the text is, up to second order."""
    good, bad, raw = sizes.T.astype(float)
    raw = raw + 16
    x = np.stack([10 * (bad - good) / raw, 5 * (bad + good) / raw, np.log(raw) / 8], 1)
    return np.concatenate([np.ones((len(x), 1)), x, (x[:, :, None] * x[:, None, :])[:, *np.triu_indices(3)]], 1)


def _pieces(text: bytes) -> list[bytes]:
    return [text[i:i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]


def _dictionary(texts: list[bytes]) -> bytes:
    import zstandard

    pieces = [p for t in texts for p in _pieces(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves as the dictionary
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _sizer(good: bytes, bad: bytes):
    import zstandard

    coders = []
    for content in (good, bad):
        known = zstandard.ZstdCompressionDict(content)
        known.precompute_compress(level=LEVEL)
        coders.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known) if content else
                      zstandard.ZstdCompressor(level=LEVEL))

    def sizes(text: bytes) -> tuple[int, int, int]:
        pieces = _pieces(text)
        return *(sum(len(c.compress(p)) for p in pieces) for c in coders), len(text)

    return sizes


def fit(good: list[str], bad: list[str]) -> CompressionModel:
    """Builds the dictionaries from one half of the labelled texts and calibrates on the other half.

    With one class missing the score is constant: that class's label, smoothed.
    """
    halves = [[t.encode("utf-8") for t in texts] for texts in (good, bad)]
    built = [_dictionary(texts[::2]) if texts else b"" for texts in halves]
    held = [texts[1::2] or texts for texts in halves]
    sizes = _sizer(*built)
    x = _inputs(np.array([sizes(t) for texts in held for t in texts] or [(0, 0, 0)]))
    y = np.array([1.0] * len(held[0]) + [0.0] * len(held[1]) or [0.5])
    w = np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps of a lightly regularised logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.01 * np.eye(len(w)), x.T @ (y - p) - 0.01 * w)
        w += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
    return CompressionModel(built[0], built[1], tuple(w))


def score_quality(docs: DataFrame, model: CompressionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and quality ``score`` (0 to 1, higher is better) of every document, from its whole text.

    Only the text counts. Null texts score like empty ones; repeated rows score alike.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = _sizer(shared.value.good, shared.value.bad)
        for batch in batches:
            measured = np.array([sizes((t.as_py() or "").encode("utf-8")) for t in batch.column(1)]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(shared.value.score(measured))], names=[id_col, "score"])

    return docs.select(id_col, F.col(text_col)).mapInArrow(run, f"`{id_col}` {id_type}, score double")


def filter_quality(docs: DataFrame, model: CompressionModel, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns, in one pass."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = _sizer(shared.value.good, shared.value.bad)
        for batch in batches:
            if batch.num_rows:
                measured = np.array([sizes((t.as_py() or "").encode("utf-8")) for t in batch.column(place)])
                yield batch.filter(pa.array(shared.value.score(measured) >= threshold))

    return docs.mapInArrow(run, docs.schema)

"""Packing tokenised documents into fixed-length training sequences.

Harmonic packing: a piece that fits k times but not k + 1 times into a
sequence belongs to class k, and k pieces of a class fill one sequence. Classes
never interact, so every worker packs its own documents in one pass with a
few open sequences in memory; no document is shuffled. Since documents may be
cut, lengths that would waste space are first split into reciprocal fractions
of the capacity.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.session import ship_package

CAPACITY = 2048
END_OF_DOCUMENT = 1
# Share of a piece's room in a sequence that may stay unused before the piece is cut instead.
SLACK = 0.02
# Pre-token pattern of the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(folder: str, name: str = "byte_bpe_50k.tiktoken") -> dict[bytes, int]:
    """The byte-level BPE vocabulary in ``folder`` as token bytes to id."""
    with open(os.path.join(folder, name), "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def read_definition(folder: str, name: str = "byte_bpe_50k.json") -> str:
    """The same vocabulary in ``folder`` as a tokenizer definition."""
    with open(os.path.join(folder, name), encoding="utf-8") as f:
        return f.read()


def text_encoder(ranks: dict[bytes, int], definition: str) -> Callable[[str], bytes]:
    """A function from text to little-endian unsigned 32-bit ids; strings of special tokens are ordinary text.

    The fast encoder's pattern engine gives up on whitespace runs of about a
    million characters. Such texts go through the slower one, with the same ids.
    """
    import tiktoken

    fast = tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> bytes:
        try:
            return fast.encode_to_numpy(text).astype("<u4").tobytes()
        except ValueError:
            from tokenizers import Tokenizer

            patient = Tokenizer.from_str(definition)
            patient.encode_special_tokens = True
            return np.array(patient.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    return encode


def reciprocal_lengths(length: int, capacity: int = CAPACITY, slack: float = SLACK) -> Iterator[tuple[int, int]]:
    """Cuts ``length`` tokens into (piece length, class) pairs, full sequences first.

    A piece of class k fills its k-th of the capacity up to ``slack``; a longer
    remainder gives up exactly a (k + 1)-th and goes on with the rest, which
    shrinks quadratically.
    """
    for _ in range(length // capacity):
        yield capacity, 1
    rest = length % capacity
    while rest:
        k = capacity // rest
        room = capacity // k
        if room - rest <= slack * room:
            yield rest, k
            return
        part = capacity // (k + 1)
        yield part, k + 1
        rest -= part


class HarmonicPacker:
    """Fills sequences with pieces (document, start, token bytes); ``placed`` collects finished ones.

    A placed piece is (document, start, token bytes, sequence, offset).
    Sequences are numbered upwards from ``first_sequence``.
    """

    def __init__(self, first_sequence: int = 0, capacity: int = CAPACITY):
        self.capacity, self.next, self.open, self.placed = capacity, first_sequence, {}, []

    def add(self, document, tokens: bytes) -> None:
        start = 0
        for length, k in reciprocal_lengths(len(tokens) // 4, self.capacity):
            waiting = self.open.setdefault(k, [])
            waiting.append((document, start, tokens[4 * start:4 * (start + length)]))
            start += length
            if len(waiting) == k:
                self._close(self.open.pop(k))

    def _close(self, pieces: list) -> None:
        offset = 0
        for document, start, tokens in pieces:
            self.placed.append((document, start, tokens, self.next, offset))
            offset += len(tokens) // 4
        self.next += 1

    def finish(self) -> None:
        """Packs what the open sequences hold end to end, the last part into power-of-two sequences without padding."""
        rest = [p for pieces in self.open.values() for p in pieces]
        self.open = {}
        left = sum(len(p[2]) // 4 for p in rest)
        room, current = 0, []
        for document, start, tokens in rest:
            while tokens:
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                    left -= room
                part = tokens[:4 * room]
                current.append((document, start, part))
                start, tokens, room = start + len(part) // 4, tokens[len(part):], room - len(part) // 4
                if not room:
                    self._close(current)
                    current = []


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: the id, ``start`` in the document, ``tokens``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``tokens`` holds little-endian unsigned 32-bit ids. A document is its text's
    ids and then END_OF_DOCUMENT; null and empty texts have that id alone.
    Sequences hold ``capacity`` ids, or a smaller power of two at the end of a
    worker's input. ``tokenizer_dir`` defaults to TOKENIZER_DIR; the
    vocabulary travels to the workers as a broadcast of fixed size.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = spark.sparkContext.broadcast((read_ranks(folder), read_definition(folder)))
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(*vocabulary.value)
        packer = HarmonicPacker(TaskContext.get().partitionId() << 40, capacity)
        last = END_OF_DOCUMENT.to_bytes(4, "little")
        key_type = None

        def finished() -> pa.RecordBatch:
            done, packer.placed = packer.placed, []
            keys, start, tokens, sequence, offset = zip(*done)
            key, total = zip(*keys)
            return pa.RecordBatch.from_arrays(
                [pa.array(key, key_type), pa.array(start, pa.int64()), pa.array(tokens, pa.binary()),
                 pa.array(total, pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                names=[id_col, "start", "tokens", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            key_type = batch.schema.field(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                tokens = (encode(text) if text else b"") + last
                packer.add((key, len(tokens) // 4), tokens)
                if len(packer.placed) >= 2000:
                    yield finished()
        packer.finish()
        if packer.placed:
            yield finished()

    return docs.select(id_col, F.col(text_col)).mapInArrow(
        pack, f"`{id_col}` {id_type}, start long, tokens binary, doc_tokens long, sequence_id long, offset long")

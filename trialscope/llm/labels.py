"""Bounded training sets of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(id_col: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``: a stable way to set documents aside."""
    return (F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % divisor).cast("int")


def training_texts(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int, id_col: str = "doc_id",
                   text_col: str = "text", usable: Column | None = None) -> dict[int, list[str]]:
    """Whole texts of at most ``per_class`` documents of each label 0 and 1, picked by a hash of their ids.

    Only the picked ids are broadcast and only their texts reach the driver,
    so the cost is bounded by ``per_class`` however large the tables are. Rows with a
    null id, label or text, and rows that ``usable`` excludes, are never picked.
    """
    known = labels.where(F.col(id_col).isNotNull() & (F.lit(True) if usable is None else usable)).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    texts: dict[int, list[str]] = {}
    picked = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).distinct().orderBy(F.xxhash64("id"), "id").limit(per_class)
        picked = part if picked is None else picked.unionByName(part)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").join(
        F.broadcast(picked), "id").orderBy("id", "text").collect()
    for label in (0, 1):
        texts[label] = [r.text for r in rows if r.label == label]
    return texts

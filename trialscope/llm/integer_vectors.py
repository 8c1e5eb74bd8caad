"""Vectors as whole numbers, so that distances, sums and ties come out the same on every machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCALE = 1024
# Components from this size on are left out: squared distances between them don't fit a long.
LIMIT = float(1 << 17)


def whole_components(vector: Column, dimensions: int) -> Column:
    """``floor(1024 * x)`` of each component as an array of longs.

    Null where the vector is null, has another number of components, or holds a
    null, a non-finite one, or one of ``LIMIT`` or more in size.
    """
    values = vector.cast(T.ArrayType(T.DoubleType()))
    usable = (F.size(values) == dimensions) & ~F.exists(
        values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= LIMIT))
    return F.when(usable, F.transform(values, lambda x: F.floor(x * SCALE).cast("long")))


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, *extra: Column) -> DataFrame:
    """``id``, ``components`` and the ``extra`` columns of the vectors that :func:`whole_components` accepts."""
    return vectors.select(F.col(id_col).alias("id"), whole_components(F.col(vector_col), dimensions).alias("components"),
                          *extra).where("components is not null")

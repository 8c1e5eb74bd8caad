"""Join helpers.

Tables that grow with the data are joined plainly: adaptive execution measures
them at run time and switches to a broadcast only when they turn out small.
Dimension tables (thresholds, page configuration, report styles) are
broadcast explicitly, but only after their rows and bytes have been checked
against a bound; past the bound the join falls back to a shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest table broadcast without a shuffle.
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 128 << 20


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(small)`` when it holds at most ``max_rows`` rows and ``max_bytes`` of JSON text, else ``small``."""
    rows, size = small.limit(max_rows + 1).agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))).first()
    return F.broadcast(small) if rows <= max_rows and size <= max_bytes else small


@contextmanager
def only_asked_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Joins run inside broadcast a table only if :func:`bounded_broadcast` has checked it.

    Spark otherwise judges a table by its compressed shuffle files. A row per
    trial and metric compresses so well that tables of 100 MB and more pass as
    small, and the driver holds every one of them while a job with dozens of
    joins runs.
    """
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {name: spark.conf.get(name, None) for name in names}
    for name in names:
        spark.conf.set(name, "-1")
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Number of salt values a hot key is spread over in a salted join.
SALT_BUCKETS = 8


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "left",
                salt_from: list[str] | None = None, buckets: int = SALT_BUCKETS) -> DataFrame:
    """Joins raw-scale ``big`` to a per-key ``small`` table without putting a hot key on one task.

    ``small`` must have at most one row per key. Within the bound of
    :func:`bounded_broadcast` it is broadcast as it is. Past it, each ``big`` row
    gets a salt from a hash of ``salt_from`` columns, and every ``small`` row is
    repeated once per salt value, so the rows of one key are spread over
    ``buckets`` join partitions. The repeated rows compress so well that they
    would pass for a small table and be broadcast; the hint keeps them in their
    partitions, where only they are held in memory.
    """
    checked = bounded_broadcast(small)
    if checked is not small:
        return big.join(checked, key, how)
    cols = salt_from or [
        f.name for f in big.schema.fields if f.name != key and not isinstance(f.dataType, T.MapType)
    ]
    salted = big.withColumn("_salt", F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int"))
    spread = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))).hint("shuffle_hash")
    return salted.join(spread, [key, "_salt"], how).drop("_salt")

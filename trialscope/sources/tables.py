"""Declared schemas of the field-trial input tables and a reader that applies them.

Every job reads its inputs through :func:`read_table`, so a column that changes
type upstream fails loudly at the scan instead of silently changing results.
Timestamps are stored as UTC wall-clock values without a zone, so they are
declared ``timestamp_ntz`` and never shift with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "trials": _schema(
        ("trial_id", _S), ("trial_name", _S), ("season", _I), ("state", _S),
        ("county", _S), ("crop", _S), ("grower_name", _S), ("field_name", _S),
        ("planting_status", _S), ("planting_date", _S), ("reduction_date", _S),
        ("reduced_product", _S), ("updated_at", _TS),
    ),
    "plots": _schema(
        ("plot_id", _L), ("trial_id", _S), ("state", _S), ("crop", _S),
        ("treatment", _S), ("product", _S), ("rate_class", _S), ("is_control", _B),
        ("rep", _I), ("n_rate", _D), ("full_rate", _D), ("reduced_rate", _D),
        ("pct_diff", _D), ("diff_by_treatment", T.MapType(_S, _D, True)),
        ("stand_count", _D), ("yield_bu_ac", _D), ("moisture_pct", _D),
        ("harvested_at", _TS), ("loaded_at", _TS),
    ),
    "measurements": _schema(
        ("trial_id", _S), ("page", _I), ("treatment", _S), ("sample_id", _S),
        ("metric", _S), ("value", _D), ("raw_value", _S), ("unit", _S), ("lab", _S),
        ("sampled_at", _TS), ("loaded_at", _TS),
    ),
    "applications": _schema(
        ("app_id", _L), ("trial_id", _S), ("treatment", _S), ("fertilizer", _S),
        ("nutrient", _S), ("lb_ac", _D), ("applied_at", _TS), ("loaded_at", _TS),
    ),
    "page_records": _schema(
        ("trial_id", _S), ("page", _I), ("data_json", _S), ("exported_at", _TS),
    ),
    "summary_files": _schema(
        ("file_path", _S), ("trial_id", _S), ("kind", _S), ("file_name", _S),
        ("content", _S), ("size_bytes", _L), ("modified_at", _TS),
    ),
    "model_responses": _schema(
        ("resp_id", _L), ("request_id", _S), ("trial_id", _S), ("kind", _S),
        ("page", _I), ("style", _S), ("transport", _S), ("attempt", _I),
        ("http_status", _I), ("body", _S), ("received_at", _TS),
    ),
    "config_files": _schema(("file_path", _S), ("content", _S), ("modified_at", _TS)),
    "thresholds": _schema(
        ("page", _I), ("metric", _S), ("crop", _S), ("low", _D), ("high", _D),
        ("target", _D), ("higher_is_better", _B),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the input tables of one data folder.

    ``Tables(spark, root).plots`` reads ``<root>/plots.parquet`` with its schema.
    Reading is lazy, so unused tables cost nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        # JSON texts may repeat a key; the last value counts.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

"""Data-quality checks that run before the reporting jobs.

:func:`data_quality_report` profiles every column of every input table in one
scan per table; :func:`validate_plots` splits plots into clean rows and
quarantined rows with their reasons.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope.functions import sqltext as sq
from trialscope.functions.columns import strip_text
from trialscope.sources.tables import SCHEMAS, TABLE_NAMES

# Crops the reports know.
KNOWN_CROPS = ("corn", "soybean", "wheat", "sorghum")

# Largest allowed difference between a plot's applied and planned N, lb/ac.
N_PLAN_TOLERANCE = 2.0


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs and blank texts of every column of one table, in a single aggregation."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(F.when(c.isNull(), F.lit(1))).alias(f"n__{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count(F.when(c.isNotNull() & (F.length(strip_text(c)) == 0), F.lit(1))).alias(f"b__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"b__{f.name}"))
    one = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"`n__{f.name}`").alias("n_null"),
                 F.col(f"`b__{f.name}`").alias("n_blank"))
        for f in df.schema.fields
    ])
    return one.select(F.col("__rows").alias("n_rows"), F.explode(entries).alias("e")).select(
        F.lit(name).alias("table_name"), "e.column_name", "n_rows",
        F.col("e.n_null").cast("long").alias("n_null"), F.col("e.n_blank").cast("long").alias("n_blank"),
    )


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column): row count, NULL count and blank-text count."""
    return reduce(DataFrame.unionByName, [profile_table(n, df) for n, df in tables.items()])


def plot_failures(plots: DataFrame) -> DataFrame:
    """Adds ``reasons``: the sorted names of the rules each plot row breaks (empty when none)."""
    state_blank = F.col("state").isNull() | (F.length(strip_text("state")) == 0)
    crop_known = F.lower(strip_text("crop")).isin(*KNOWN_CROPS)
    rate_ok = F.col("rate_class").isin("full", "reduced")
    planned = F.when(F.col("rate_class") == "full", F.col("full_rate")).when(
        F.col("rate_class") == "reduced", F.col("reduced_rate")
    )
    off_plan = (
        F.col("n_rate").isNotNull() & F.col("full_rate").isNotNull() & F.col("reduced_rate").isNotNull()
        & (F.abs(F.col("n_rate") - planned) > F.lit(N_PLAN_TOLERANCE))
    )
    rules = [
        ("state_missing", state_blank),
        ("crop_unknown", ~F.coalesce(crop_known, F.lit(False))),
        ("rate_class_invalid", ~F.coalesce(rate_ok, F.lit(False))),
        ("n_rate_missing", F.col("n_rate").isNull()),
        ("n_off_plan", F.coalesce(off_plan, F.lit(False))),
        ("yield_missing", F.col("yield_bu_ac").isNull()),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])))
    return plots.withColumn("reasons", reasons)


def validate_plots(plots: DataFrame) -> DataFrame:
    """Plots failing at least one rule, with their reasons in ascending order."""
    return plot_failures(plots).where(F.size("reasons") > 0).select("plot_id", "trial_id", "reasons")


def write_plot_checks(plots: DataFrame, quarantine_path: str, clean_path: str) -> None:
    """Writes failing plots with their reasons to ``quarantine_path`` and passing plots to ``clean_path``."""
    checked = plot_failures(plots)
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(clean_path)


# Reference statements of these jobs in DuckDB SQL, over views named after the input tables.

VALIDATE_PLOTS_SQL = f"""
WITH r AS (
  SELECT plot_id, trial_id, list_filter([
    CASE WHEN state IS NULL OR {sq.strip("state")} = '' THEN 'state_missing' END,
    CASE WHEN coalesce(lower({sq.strip("crop")}) IN ('corn', 'soybean', 'wheat', 'sorghum'), false) = false
         THEN 'crop_unknown' END,
    CASE WHEN coalesce(rate_class IN ('full', 'reduced'), false) = false THEN 'rate_class_invalid' END,
    CASE WHEN n_rate IS NULL THEN 'n_rate_missing' END,
    CASE WHEN n_rate IS NOT NULL AND full_rate IS NOT NULL AND reduced_rate IS NOT NULL AND
              abs(n_rate - CASE WHEN rate_class = 'full' THEN full_rate WHEN rate_class = 'reduced' THEN reduced_rate END)
              > 2.0 THEN 'n_off_plan' END,
    CASE WHEN yield_bu_ac IS NULL THEN 'yield_missing' END], lambda x: x IS NOT NULL) AS reasons
  FROM plots
)
SELECT plot_id, trial_id, list_sort(reasons) AS reasons FROM r WHERE len(reasons) > 0
"""


def _profile_sql(name: str) -> str:
    parts = []
    for f in SCHEMAS[name].fields:
        quoted = '"' + f.name + '"'
        blank = (f"COUNT(*) FILTER (WHERE {quoted} IS NOT NULL AND {sq.strip(quoted)} = '')"
                 if isinstance(f.dataType, T.StringType) else "0")
        parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, COUNT(*) AS n_rows, "
                     f"COUNT(*) - COUNT({quoted}) AS n_null, CAST({blank} AS BIGINT) AS n_blank FROM {name}")
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_profile_sql(n) for n in TABLE_NAMES)

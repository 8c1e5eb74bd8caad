"""Sufficiency bands: picking a reading's threshold row and classing values against it.

The thresholds table is a small, fixed dimension (pages x metrics x crops), so
it is broadcast after a size check. A crop-specific row overrides the row with
NULL crop for the same page and metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.functions import sqltext as sq
from trialscope.operators.joins import bounded_broadcast, salted_join

BAND_COLUMNS = ["low", "high", "target", "higher_is_better"]

# Labels of a value against its band.
DEFICIENT, SUFFICIENT, HIGH = "deficient", "sufficient", "high"


def with_threshold(
    df: DataFrame,
    thresholds: DataFrame,
    columns: list[str] | None = None,
    page_col: str = "page",
    crop_col: str = "crop",
    prefix: str = "",
) -> DataFrame:
    """Adds the threshold row's ``columns`` for each row's (page, metric, crop).

    The crop-specific row wins; otherwise the all-crops row; otherwise NULLs.
    ``has_threshold`` tells whether any row was found.
    """
    columns = columns or BAND_COLUMNS
    th = thresholds.dropDuplicates(["page", "metric", "crop"])
    specific = bounded_broadcast(
        th.where(F.col("crop").isNotNull()).select(
            F.col("page").alias("_t_page"), F.col("metric").alias("_t_metric"), F.col("crop").alias("_t_crop"),
            F.lit(True).alias("_s_found"), *[F.col(c).alias(f"_s_{c}") for c in columns],
        )
    )
    generic = bounded_broadcast(
        th.where(F.col("crop").isNull()).select(
            F.col("page").alias("_g_page"), F.col("metric").alias("_g_metric"),
            F.lit(True).alias("_g_found"), *[F.col(c).alias(f"_g_{c}") for c in columns],
        )
    )
    out = df.join(
        specific,
        (F.col(page_col) == F.col("_t_page")) & (F.col("metric") == F.col("_t_metric"))
        & (F.col(crop_col) == F.col("_t_crop")),
        "left",
    ).join(
        generic, (F.col(page_col) == F.col("_g_page")) & (F.col("metric") == F.col("_g_metric")), "left"
    )
    found_s = F.coalesce(F.col("_s_found"), F.lit(False))
    picked = [
        F.when(found_s, F.col(f"_s_{c}")).otherwise(F.col(f"_g_{c}")).alias(prefix + c) for c in columns
    ]
    has = (found_s | F.coalesce(F.col("_g_found"), F.lit(False))).alias(prefix + "has_threshold")
    keep = [c for c in df.columns if c not in {prefix + c2 for c2 in columns}]
    return out.select(*keep, *picked, has)


def band_class(value, low, high) -> F.Column:
    """``deficient`` below ``low``, ``high`` above ``high``, else ``sufficient``; both bounds inclusive.

    A NULL bound is open on that side. NULL when there is no bound at all or no value.
    """
    v, lo, hi = F.col(value), F.col(low), F.col(high)
    return (
        F.when(v.isNull() | (lo.isNull() & hi.isNull()), F.lit(None))
        .when(lo.isNotNull() & (v < lo), F.lit(DEFICIENT))
        .when(hi.isNotNull() & (v > hi), F.lit(HIGH))
        .otherwise(F.lit(SUFFICIENT))
    )


def classify_by_threshold(readings: DataFrame, trial_crops: DataFrame, thresholds: DataFrame,
                          band_page: int | None = None) -> DataFrame:
    """Classes each reading's value against its band.

    ``readings`` needs trial_id, page, metric and value. ``band_page`` reads the
    bands of another page (page 6 cores use page 3's soil bands). Readings may
    be raw-scale, so the crop of each trial is attached with a salted join.
    """
    r = salted_join(readings, trial_crops, "trial_id", "left")
    if band_page is not None:
        r = r.withColumn("_band_page", F.lit(band_page))
        r = with_threshold(r, thresholds, ["low", "high"], page_col="_band_page").drop("_band_page")
    else:
        r = with_threshold(r, thresholds, ["low", "high"])
    return r.withColumn("class", band_class("value", "low", "high"))


def with_lower_bounds(readings: DataFrame, thresholds: DataFrame) -> tuple[DataFrame, list[str | None]]:
    """Adds the lower bound that each crop gives a reading, as ``low_0``, ``low_1`` and so on.

    Returns the crops in that order; the last is None, for crops without bands of
    their own. A trial's crop can so be chosen after its readings are counted,
    on a few rows, instead of being joined to every reading.
    """
    th = thresholds.dropDuplicates(["page", "metric", "crop"])
    crops = sorted(r[0] for r in th.where(F.col("crop").isNotNull()).select("crop").distinct().collect())
    general = F.max(F.when(F.col("crop").isNull(), F.col("low")))
    bounds = [F.when(F.count_if(F.col("crop") == c) > 0, F.max(F.when(F.col("crop") == c, F.col("low")))).otherwise(general)
              for c in crops] + [general]
    lows = th.groupBy("page", "metric").agg(*[b.alias(f"low_{i}") for i, b in enumerate(bounds)])
    return readings.join(bounded_broadcast(lows), ["page", "metric"], "left"), [*crops, None]


def deficient_counts(crops: list[str | None]) -> list[Column]:
    """Aggregates ``below_0``, ``below_1`` and so on: readings under each bound of :func:`with_lower_bounds`."""
    return [F.count_if(F.col("value") < F.col(f"low_{i}")).alias(f"below_{i}") for i in range(len(crops))]


def deficient_readings(summary: DataFrame, trial_crops: DataFrame, crops: list[str | None]) -> DataFrame:
    """``n_deficient`` per trial, from a summary with :func:`deficient_counts`."""
    totals = summary.groupBy("trial_id").agg(*[F.sum(f"below_{i}").alias(f"below_{i}") for i in range(len(crops))])
    chosen = F.col(f"below_{len(crops) - 1}")
    for i, crop in enumerate(crops[:-1]):
        chosen = F.when(F.col("crop") == crop, F.col(f"below_{i}")).otherwise(chosen)
    return totals.join(trial_crops, "trial_id").select("trial_id", chosen.alias("n_deficient"))


def limiting_factor(classified: DataFrame) -> DataFrame:
    """Per (trial, page): the deficient metric furthest below its lower bound in relative terms.

    Shortfall is ``(low - value) / low``; ties go to the smaller metric name. Each
    metric is first reduced to its lowest value under a bound, which takes no
    sorting, so only a few rows per trial are sorted.
    """
    d = classified.where((F.col("class") == DEFICIENT) & (F.col("low") > 0)).groupBy(
        "trial_id", "page", "metric", "low").agg(F.min("value").alias("value"))
    shortfall = (F.col("low") - F.col("value")) / F.col("low")
    best = d.groupBy("trial_id", "page").agg(
        F.min(F.struct((-shortfall).alias("neg"), "metric", "value", "low")).alias("b")
    )
    return best.select("trial_id", "page", "b.metric", "b.value", "b.low", (-F.col("b.neg")).alias("shortfall"))


def rating_label(current: DataFrame, low_cut: float = 3.0, high_cut: float = 4.0) -> DataFrame:
    """Soil nutrient rating scores of page 3 as Low, Medium, High or No Rating."""
    suffix = "_rating_score"
    r = current.where((F.col("page") == 3) & F.col("metric").endswith(suffix))
    score = F.col("value")
    return r.select(
        "trial_id",
        F.upper(F.expr(f"substr(metric, 1, length(metric) - {len(suffix)})")).alias("nutrient"),
        score.alias("score"),
        F.when(score.isNull(), F.lit("No Rating"))
        .when(score < F.lit(float(low_cut)), F.lit("Low"))
        .when(score < F.lit(float(high_cut)), F.lit("Medium"))
        .otherwise(F.lit("High"))
        .alias("label"),
    )


# Reference statements of these jobs in DuckDB SQL, over views named after the input tables.

RATING_LABEL_SQL = f"""
WITH {sq.CURRENT_MEASUREMENTS}
SELECT trial_id, upper(substr(metric, 1, length(metric) - {len('_rating_score')})) AS nutrient, value AS score,
       CASE WHEN value IS NULL THEN 'No Rating' WHEN value < 3.0 THEN 'Low' WHEN value < 4.0 THEN 'Medium'
            ELSE 'High' END AS label
FROM current WHERE page = 3 AND suffix(metric, '_rating_score')
"""

"""Per-trial statistics of the current readings and treatment comparisons.

All inputs are the rows of :func:`trialscope.operators.registry.current_measurements`.
Raw readings are only ever aggregated (map-side combine first); windows run
over the per-treatment means, a handful of rows per trial, page and metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions.columns import (
    EXACT,
    CONTROL_PRODUCT,
    FULL_CONTROL,
    REDUCED_CONTROL,
    pct_of,
    product_of,
    rate_of,
    ratio_mean,
)
from trialscope.functions import sqltext as sq
from trialscope.operators.thresholds import with_threshold
from trialscope.sources.store import pin

SITE_KEY = ["trial_id", "page", "metric"]
TREATMENT_KEY = ["trial_id", "page", "metric", "treatment"]


def reading_summary(current: DataFrame, *more: Column) -> DataFrame:
    """Per (trial, page, treatment, metric): exact sum, count, NULL count, minimum and maximum of the values.

    Every per-trial statistic of the readings derives from these rows, so the
    readings are aggregated once; decimal sums add exactly, so regrouping the
    summary gives the same means as grouping the readings. ``more`` adds
    aggregates to the same pass.
    """
    return current.groupBy(*TREATMENT_KEY).agg(
        F.sum(F.col("value").cast(EXACT)).alias("s"),
        F.count("value").alias("n"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("n_null"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *more,
    )


def _mean(s, n) -> F.Column:
    return F.try_divide(F.col(s).cast("double"), F.col(n).cast("double"))


def site_average_from(summary: DataFrame) -> DataFrame:
    """:func:`site_average` from a :func:`reading_summary`."""
    g = summary.groupBy(*SITE_KEY).agg(
        F.sum("s").alias("s"), F.sum("n").alias("n_values"), F.sum("n_null").alias("n_missing")
    )
    return g.select(*SITE_KEY, _mean("s", "n_values").alias("mean_value"), "n_values", "n_missing")


def site_average(current: DataFrame) -> DataFrame:
    """Per (trial, page, metric): unweighted mean over cores or treatments, with counts."""
    return site_average_from(reading_summary(current))


def measurement_spread_from(summary: DataFrame) -> DataFrame:
    """:func:`measurement_spread` from a :func:`reading_summary`."""
    stats = summary.where(F.col("n") > 0).groupBy(*SITE_KEY).agg(
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("s").alias("s"),
        F.sum("n").alias("n_values"),
    ).withColumn("mean_value", _mean("s", "n_values"))
    rng = F.col("max_value") - F.col("min_value")
    return stats.select(
        *SITE_KEY, "min_value", "max_value", "mean_value",
        rng.alias("value_range"),
        pct_of(rng, "mean_value").alias("range_pct_of_mean"),
        "n_values",
    )


def measurement_spread(current: DataFrame) -> DataFrame:
    """Per (trial, page, metric): minimum, maximum, mean, range and range as a percent of the mean."""
    return measurement_spread_from(reading_summary(current))


def treatment_means_from(summary: DataFrame) -> DataFrame:
    """:func:`treatment_means` from a :func:`reading_summary`."""
    return summary.where(F.col("treatment").isNotNull() & (F.col("n") > 0)).select(
        *TREATMENT_KEY, _mean("s", "n").alias("value")
    )


def treatment_means(current: DataFrame) -> DataFrame:
    """Mean of non-NULL values per (trial, page, metric, canonical treatment); NULL means are dropped."""
    return treatment_means_from(reading_summary(current))


def _with_controls(means: DataFrame) -> DataFrame:
    """Adds the full-rate and reduced-rate control means of the same trial, page and metric."""
    w = Window.partitionBy(*SITE_KEY)
    return means.select(
        "*",
        F.max(F.when(F.col("treatment") == FULL_CONTROL, F.col("value"))).over(w).alias("full_control"),
        F.max(F.when(F.col("treatment") == REDUCED_CONTROL, F.col("value"))).over(w).alias("reduced_control"),
    )


def delta_vs_control(means: DataFrame) -> DataFrame:
    """Each treatment mean minus the full-rate untreated control's, absolute and in percent."""
    m = _with_controls(means)
    delta = F.col("value") - F.col("full_control")
    return m.select(
        "trial_id", "page", "metric", "treatment", "value",
        F.col("full_control").alias("control_value"),
        delta.alias("delta"),
        pct_of(delta, "full_control").alias("delta_pct"),
    )


def product_effect(means: DataFrame, trial_crops: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Each product treatment against the untreated control at the same rate, labelled better, worse or equal.

    The direction comes from the threshold row of the page and metric (crop-specific
    first); without one, higher is better.
    """
    m = _with_controls(means).withColumn("rate_class", rate_of("treatment"))
    m = m.where(product_of("treatment") != F.lit(CONTROL_PRODUCT))
    control = F.when(F.col("rate_class") == "full", F.col("full_control")).when(
        F.col("rate_class") == "reduced", F.col("reduced_control")
    )
    m = m.withColumn("control_value", control)
    m = with_threshold(m.join(trial_crops, "trial_id", "left"), thresholds, ["higher_is_better"])
    hib = F.coalesce(F.col("higher_is_better"), F.lit(True))
    delta = F.col("value") - F.col("control_value")
    return m.select(
        "trial_id", "page", "metric", "treatment", "rate_class", "value", "control_value",
        delta.alias("delta"),
        pct_of(delta, "control_value").alias("delta_pct"),
        F.when(delta.isNull(), F.lit(None))
        .when(delta == 0, F.lit("equal"))
        .when(((delta > 0) & hib) | ((delta < 0) & ~hib), F.lit("better"))
        .otherwise(F.lit("worse"))
        .alias("effect"),
    )


def top_treatment(means: DataFrame, k: int = 1, products_only: bool = False) -> DataFrame:
    """The ``k`` best treatment means per (trial, page, metric); ties go to the smaller label."""
    m = means
    if products_only:
        m = m.where(~F.coalesce(product_of("treatment") == F.lit(CONTROL_PRODUCT), F.lit(False)))
    w = Window.partitionBy(*SITE_KEY).orderBy(F.col("value").desc(), F.col("treatment").asc())
    return (
        m.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("trial_id", "page", "metric", "rank", "treatment", "value")
    )


def peer_average_of_max(means: DataFrame, groups: DataFrame) -> DataFrame:
    """Each trial's best treatment mean, the peer mean of those bests and the trial's margin over it."""
    best = means.groupBy(*SITE_KEY).agg(F.max("value").alias("best_value"))
    with_group = pin(best.join(groups, "trial_id", "left"))  # one small row per trial and metric, read twice below
    peers = (
        with_group.where(F.col("state").isNotNull())
        .groupBy("state", "crop", "page", "metric")
        .agg(ratio_mean("best_value").alias("peer_mean_best"), F.count(F.lit(1)).alias("n_peer_trials"))
    )
    out = with_group.join(peers, ["state", "crop", "page", "metric"], "left")
    return out.select(
        "trial_id", "page", "metric", "best_value", "peer_mean_best", "n_peer_trials",
        (F.col("best_value") - F.col("peer_mean_best")).alias("margin"),
    )


def product_win_rate(effects: DataFrame) -> DataFrame:
    """How often each product beats the same-rate untreated control, per page and metric, across trials."""
    e = effects.where(F.col("effect").isNotNull()).withColumn("product", product_of("treatment"))
    agg = e.groupBy("product", "rate_class", "page", "metric").agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.count(F.when(F.col("effect") == "better", F.lit(1))).alias("n_better"),
        F.count(F.when(F.col("effect") == "worse", F.lit(1))).alias("n_worse"),
        F.count(F.when(F.col("effect") == "equal", F.lit(1))).alias("n_equal"),
        ratio_mean("delta_pct").alias("mean_delta_pct"),
    )
    return agg.select(
        "product", "rate_class", "page", "metric", "n_trials", "n_better", "n_worse", "n_equal",
        (F.col("n_better") / F.col("n_trials")).alias("win_rate"),
        "mean_delta_pct",
    )


# Reference statements of these jobs in DuckDB SQL, over views named after the input tables.

SITE_AVERAGE_SQL = f"""
WITH {sq.CURRENT_MEASUREMENTS}
SELECT trial_id, page, metric, {sq.exact_mean("value")} AS mean_value, COUNT(value) AS n_values,
       COUNT(*) - COUNT(value) AS n_missing
FROM current GROUP BY trial_id, page, metric
"""

MEASUREMENT_SPREAD_SQL = f"""
WITH {sq.CURRENT_MEASUREMENTS},
s AS (SELECT trial_id, page, metric, MIN(value) AS min_value, MAX(value) AS max_value,
             {sq.exact_mean("value")} AS mean_value, COUNT(*) AS n_values
      FROM current WHERE value IS NOT NULL GROUP BY trial_id, page, metric)
SELECT trial_id, page, metric, min_value, max_value, mean_value, max_value - min_value AS value_range,
       {sq.pct("max_value - min_value", "mean_value")} AS range_pct_of_mean, n_values
FROM s
"""

DELTA_VS_CONTROL_SQL = f"""
WITH {sq.CURRENT_MEASUREMENTS}, {sq.TREATMENT_MEANS.strip()},
c AS (SELECT trial_id, page, metric, value AS control_value FROM means WHERE treatment = 'UTC @ Full N')
SELECT m.trial_id, m.page, m.metric, m.treatment, m.value, c.control_value,
       m.value - c.control_value AS delta, {sq.pct("m.value - c.control_value", "c.control_value")} AS delta_pct
FROM means m LEFT JOIN c USING (trial_id, page, metric)
"""

TOP_TREATMENT_SQL = f"""
WITH {sq.CURRENT_MEASUREMENTS}, {sq.TREATMENT_MEANS.strip()},
r AS (SELECT trial_id, page, metric, CAST(row_number() OVER (PARTITION BY trial_id, page, metric
             ORDER BY value DESC, treatment ASC) AS INTEGER) AS rank, treatment, value FROM means)
SELECT * FROM r WHERE rank <= 1
"""

PEER_AVERAGE_OF_MAX_SQL = f"""
WITH {sq.CURRENT_MEASUREMENTS}, {sq.TREATMENT_MEANS.strip()}, {sq.CURRENT_TRIALS.strip()},
best AS (SELECT trial_id, page, metric, MAX(value) AS best_value FROM means GROUP BY trial_id, page, metric),
bg AS (SELECT b.*, g.state, g.crop FROM best b LEFT JOIN groups g USING (trial_id)),
peers AS (SELECT state, crop, page, metric, {sq.ratio_mean("best_value")} AS peer_mean_best,
                 COUNT(*) AS n_peer_trials
          FROM bg WHERE state IS NOT NULL GROUP BY state, crop, page, metric)
SELECT bg.trial_id, bg.page, bg.metric, bg.best_value, p.peer_mean_best, p.n_peer_trials,
       bg.best_value - p.peer_mean_best AS margin
FROM bg LEFT JOIN peers p ON bg.state = p.state AND bg.crop = p.crop AND bg.page = p.page AND bg.metric = p.metric
"""

# Product-effect CTEs over ``current``, ``means``, ``cur_trials`` and ``th``.
EFFECT_CTES = f"""
mc AS (SELECT m.*, f.value AS full_control, r.value AS reduced_control FROM means m
       LEFT JOIN means f ON f.trial_id = m.trial_id AND f.page = m.page AND f.metric = m.metric
                         AND f.treatment = 'UTC @ Full N'
       LEFT JOIN means r ON r.trial_id = m.trial_id AND r.page = m.page AND r.metric = m.metric
                         AND r.treatment = 'UTC @ Reduced N'),
e AS (SELECT mc.trial_id, mc.page, mc.metric, mc.treatment, {sq.rate("mc.treatment")} AS rate_class, mc.value,
             CASE {sq.rate("mc.treatment")} WHEN 'full' THEN mc.full_control WHEN 'reduced' THEN mc.reduced_control END
               AS control_value,
             coalesce({sq.threshold_col("x", "higher_is_better")}, true) AS hib
      FROM mc LEFT JOIN cur_trials c USING (trial_id) {sq.pick_threshold("x", "mc.page", "mc.metric", "c.crop")}
      WHERE {sq.product("mc.treatment")} <> 'UTC'),
effects AS (
  SELECT trial_id, page, metric, treatment, rate_class, value, control_value, value - control_value AS delta,
         {sq.pct("value - control_value", "control_value")} AS delta_pct,
         CASE WHEN value - control_value IS NULL THEN NULL WHEN value - control_value = 0 THEN 'equal'
              WHEN (value - control_value > 0 AND hib) OR (value - control_value < 0 AND NOT hib) THEN 'better'
              ELSE 'worse' END AS effect
  FROM e)"""

_EFFECTS = f"""
{sq.CURRENT_MEASUREMENTS}, {sq.TREATMENT_MEANS.strip()}, {sq.CURRENT_TRIALS.strip()}, {sq.THRESHOLDS.strip()},
{EFFECT_CTES.strip()}"""

PRODUCT_EFFECT_SQL = f"WITH {_EFFECTS.strip()} SELECT * FROM effects"

PRODUCT_WIN_RATE_SQL = f"""
WITH {_EFFECTS.strip()}
SELECT {sq.product("treatment")} AS product, rate_class, page, metric, COUNT(*) AS n_trials,
       COUNT(*) FILTER (WHERE effect = 'better') AS n_better, COUNT(*) FILTER (WHERE effect = 'worse') AS n_worse,
       COUNT(*) FILTER (WHERE effect = 'equal') AS n_equal,
       COUNT(*) FILTER (WHERE effect = 'better') / COUNT(*) AS win_rate, {sq.ratio_mean("delta_pct")} AS mean_delta_pct
FROM effects WHERE effect IS NOT NULL GROUP BY ALL
"""

"""Regional (state, crop) benchmarks and each trial's position against them.

Peer groups come from the current registry (:func:`registry.trial_groups`).
Readings are first reduced to exact per-trial sums and counts; only those small
rows are joined to the registry and regrouped by state and crop, so a hot
trial or a peer group holding a third of all rows never reaches one task as
raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions.columns import EXACT, canonical_label, pct_of, ratio_mean, sign_label
from trialscope.functions import sqltext as sq
from trialscope.operators.joins import salted_join
from trialscope.operators.readings import reading_summary
from trialscope.operators.thresholds import with_threshold

# Harvest page and the plot columns that feed it.
HARVEST_PAGE = 16
HARVEST_METRICS = ("yield_bu_ac", "moisture_pct")

BENCHMARK_COLUMNS = ["state", "crop", "page", "treatment", "metric", "peer_value", "n_rows", "n_trials"]

# Metrics that make up the overall verdict: (page, metric, sign).
VERDICT_METRICS = ((16, "yield_bu_ac", 1), (6, "nitrate_lb_ac", 1), (10, "n_pct", 1))


def plot_summary(plots: DataFrame) -> DataFrame:
    """Per (trial, state, crop, canonical treatment): plot count, control nitrogen and harvest sums.

    The plot-side statistics of every job derive from these rows, so plots are
    aggregated once: control rates, harvest readings for benchmarks, harvest
    site values, treatment yields and plot counts.
    """
    def control(rate_class: str) -> F.Column:
        return F.when(F.col("is_control") & (F.col("rate_class") == rate_class), F.col("n_rate"))

    aggs = [
        F.count(F.lit(1)).alias("n_plots"),
        F.sum(control("full").cast(EXACT)).alias("full_sum"), F.count(control("full")).alias("n_full"),
        F.sum(control("reduced").cast(EXACT)).alias("reduced_sum"), F.count(control("reduced")).alias("n_reduced"),
    ]
    for m in HARVEST_METRICS:
        aggs += [F.sum(F.col(m).cast(EXACT)).alias(f"{m}_s"), F.count(m).alias(f"{m}_n")]
    return plots.groupBy("trial_id", "state", "crop", canonical_label("treatment").alias("treatment")).agg(*aggs)


def harvest_sums(plot_sums: DataFrame) -> DataFrame:
    """Page 16 reading sums per (trial, treatment, metric) from a :func:`plot_summary`."""
    stacked = plot_sums.select(
        "trial_id", "treatment",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(f"{m}_s").alias("s"), F.col(f"{m}_n").alias("n"))
            for m in HARVEST_METRICS
        ])).alias("r"),
    )
    return (
        stacked.groupBy("trial_id", "treatment", F.col("r.metric").alias("metric"))
        .agg(F.sum("r.s").alias("s"), F.sum("r.n").alias("n"))
        .where(F.col("n") > 0)
        .select("trial_id", F.lit(HARVEST_PAGE).alias("page"), "treatment", "metric", "s", "n")
    )


def benchmark_sums(reading_sums: DataFrame, plot_sums: DataFrame) -> DataFrame:
    """Exact sums and counts per (trial, page, treatment, metric) of every reading that feeds benchmarks."""
    m = reading_sums.where(F.col("n") > 0).select("trial_id", "page", "treatment", "metric", "s", "n")
    return m.unionByName(harvest_sums(plot_sums))


def benchmarks_from_sums(sums: DataFrame, groups: DataFrame) -> DataFrame:
    """Peer means per (state, crop, page, metric) with NULL treatment, and per treatment.

    Both levels come from one grouping-sets aggregation over the per-trial
    sums, so the sums are read once.
    """
    keyed = sums.join(groups, "trial_id", "inner")
    levels = [["state", "crop", "page", "metric", "treatment"], ["state", "crop", "page", "metric"]]
    g = keyed.groupingSets(levels, "state", "crop", "page", "metric", "treatment").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n"), F.count_distinct("trial_id").alias("n_trials"),
        F.grouping("treatment").alias("site_level"),
    )
    g = g.where((F.col("site_level") == 1) | F.col("treatment").isNotNull())
    return g.select(
        "state", "crop", "page", "treatment", "metric",
        F.try_divide(F.col("s").cast("double"), F.col("n").cast("double")).alias("peer_value"),
        F.col("n").cast("long").alias("n_rows"),
        F.col("n_trials").cast("long").alias("n_trials"),
    )


def build_peer_benchmarks(current: DataFrame, plots: DataFrame, groups: DataFrame) -> DataFrame:
    """Regional averages per state, crop, page, treatment and metric for every peer group in one pass."""
    return benchmarks_from_sums(benchmark_sums(reading_summary(current), plot_summary(plots)), groups)


def harvest_site_values(plot_sums: DataFrame) -> DataFrame:
    """Each trial's harvest site values: the mean of its plots' yield and moisture."""
    h = harvest_sums(plot_sums).groupBy("trial_id", "page", "metric").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    return h.select("trial_id", "page", "metric",
                    F.try_divide(F.col("s").cast("double"), F.col("n").cast("double")).alias("value"))


def site_values_from(site_avg: DataFrame, plot_sums: DataFrame | None) -> DataFrame:
    """Each trial's site value per page and metric; with plot sums, harvest values are the trial's plot means."""
    s = site_avg.where(F.col("mean_value").isNotNull()).select(
        "trial_id", "page", "metric", F.col("mean_value").alias("value")
    )
    return s if plot_sums is None else s.unionByName(harvest_site_values(plot_sums))


def gap_vs_peers(values: DataFrame, groups: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Site value minus the site-wide regional benchmark, absolute and in percent, with a direction."""
    site_bench = benchmarks.where(F.col("treatment").isNull()).select(
        "state", "crop", "page", "metric", "peer_value"
    )
    v = values.join(groups, "trial_id", "left").join(site_bench, ["state", "crop", "page", "metric"], "left")
    gap = F.col("value") - F.col("peer_value")
    return v.select(
        "trial_id", "page", "metric", "value", "peer_value",
        gap.alias("gap"),
        pct_of(gap, "peer_value").alias("gap_pct"),
        sign_label(gap).alias("direction"),
    )


def gap_vs_target(values: DataFrame, trial_crops: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Site value against the agronomic target of its page and metric, in percent."""
    v = with_threshold(values.join(trial_crops, "trial_id", "left"), thresholds, ["target"])
    v = v.where(F.col("target").isNotNull() & (F.col("target") != 0))
    return v.select(
        "trial_id", "page", "metric", "value", "target",
        (F.lit(100.0) * (F.col("value") - F.col("target")) / F.col("target")).alias("gap_pct"),
        (F.col("value") < F.col("target")).alias("below_target"),
    )


def largest_deviation(gaps: DataFrame) -> DataFrame:
    """Per (trial, page): the metric with the largest absolute percent gap; ties to the smaller name."""
    g = gaps.where(F.col("gap_pct").isNotNull())
    best = g.groupBy("trial_id", "page").agg(
        F.min(
            F.struct(
                (-F.abs(F.col("gap_pct"))).alias("k"), F.col("metric").alias("metric"),
                F.col("value").alias("value"), F.col("peer_value").alias("peer_value"),
                F.col("gap_pct").alias("gap_pct"),
            )
        ).alias("b")
    )
    return best.select("trial_id", "page", "b.metric", "b.value", "b.peer_value", "b.gap_pct")


def overall_verdict(
    gaps: DataFrame,
    metrics: tuple[tuple[int, str, int], ...] = VERDICT_METRICS,
    tolerance_pct: float = 5.0,
) -> DataFrame:
    """Above Average, In Line or Below Average: mean direction-signed percent gap against a tolerance."""
    chosen_cond = F.lit(False)
    sign = F.lit(None).cast("double")
    for p, m, sgn in metrics:
        hit = (F.col("page") == F.lit(p)) & (F.col("metric") == F.lit(m))
        chosen_cond = chosen_cond | hit
        sign = F.when(hit, F.lit(float(sgn))).otherwise(sign)
    chosen = gaps.where(F.col("gap_pct").isNotNull() & chosen_cond).withColumn("sign", sign)
    scored = chosen.groupBy("trial_id").agg(
        ratio_mean(F.col("sign") * F.col("gap_pct")).alias("score"),
        F.count(F.lit(1)).cast("int").alias("n_metrics"),
    )
    tol = F.lit(float(tolerance_pct))
    return scored.select(
        "trial_id", "score", "n_metrics",
        F.when(F.col("score") > tol, F.lit("Above Average"))
        .when(F.col("score") < -tol, F.lit("Below Average"))
        .otherwise(F.lit("In Line"))
        .alias("verdict"),
    )


def plot_yields(plots: DataFrame, groups: DataFrame) -> DataFrame:
    """Non-NULL plot yields with the peer group of the plot's trial (a salted join: plots are raw-scale)."""
    y = plots.where(F.col("yield_bu_ac").isNotNull()).select("trial_id", "plot_id", "yield_bu_ac")
    return salted_join(y, groups, "trial_id", "inner", salt_from=["plot_id"]).select("trial_id", "yield_bu_ac", "state", "crop")


def peer_yield_quantiles(plots: DataFrame, groups: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of plot yield per peer group.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregation combines map-side and returns values that occur in the data,
    with rank error at most ``n / accuracy``.
    """
    y = plot_yields(plots, groups)
    agg = y.groupBy("state", "crop").agg(
        F.count(F.lit(1)).alias("n_plots"),
        F.percentile_approx("yield_bu_ac", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return agg.select(
        "state", "crop", "n_plots",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
    )


def trial_mean_yields(plot_sums: DataFrame) -> DataFrame:
    """Each trial's mean plot yield (trials without a yield are left out)."""
    m = plot_sums.groupBy("trial_id").agg(F.sum("yield_bu_ac_s").alias("s"), F.sum("yield_bu_ac_n").alias("n"))
    return m.where(F.col("n") > 0).select(
        "trial_id", F.try_divide(F.col("s").cast("double"), F.col("n").cast("double")).alias("mean_yield")
    )


def peer_percentile_rank(plots: DataFrame, groups: DataFrame, buckets: int = 64) -> DataFrame:
    """Percentile of each trial's mean yield among its peers: the share of other peers with a lower mean."""
    return peer_percentile_rank_from(trial_mean_yields(plot_summary(plots)), groups, buckets)


def peer_percentile_rank_from(trial_means: DataFrame, groups: DataFrame, buckets: int = 64) -> DataFrame:
    """:func:`peer_percentile_rank` from per-trial mean yields.

    The rank is exact. Each peer group is cut into value buckets at approximate
    quantiles, so ranking runs per bucket and no group, however large, is
    sorted on one task: a trial's rank is the count of peers in lower buckets
    plus its rank among the distinct means of its own bucket.
    """
    means = trial_means.join(groups, "trial_id", "inner")
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = means.groupBy("state", "crop").agg(
        F.percentile_approx("mean_yield", fractions, 1000).alias("cuts"),
        F.count(F.lit(1)).alias("n_peer_trials"),
    )
    b = means.join(cuts, ["state", "crop"], "inner").withColumn(
        "bucket", F.size(F.filter("cuts", lambda c: c < F.col("mean_yield")))
    )
    distinct_values = b.groupBy("state", "crop", "bucket", "mean_yield").agg(F.count(F.lit(1)).alias("n_same"))
    within = Window.partitionBy("state", "crop", "bucket").orderBy("mean_yield").rowsBetween(
        Window.unboundedPreceding, -1
    )
    distinct_values = distinct_values.withColumn(
        "lower_in_bucket", F.coalesce(F.sum("n_same").over(within), F.lit(0))
    )
    bucket_sizes = distinct_values.groupBy("state", "crop", "bucket").agg(F.sum("n_same").alias("n_bucket"))
    before = Window.partitionBy("state", "crop").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_sizes = bucket_sizes.withColumn(
        "lower_buckets", F.coalesce(F.sum("n_bucket").over(before), F.lit(0))
    )
    ranked = (
        b.join(distinct_values.select("state", "crop", "bucket", "mean_yield", "lower_in_bucket"),
               ["state", "crop", "bucket", "mean_yield"], "inner")
        .join(bucket_sizes.select("state", "crop", "bucket", "lower_buckets"), ["state", "crop", "bucket"], "inner")
    )
    lower = F.col("lower_buckets") + F.col("lower_in_bucket")
    return ranked.select(
        "trial_id", "state", "crop", "mean_yield",
        F.col("n_peer_trials").cast("long").alias("n_peer_trials"),
        F.when(F.col("n_peer_trials") > 1, lower / (F.col("n_peer_trials") - 1)).otherwise(F.lit(0.0)).alias("pct_rank"),
    )


def peer_group_sizes(groups: DataFrame, plots: DataFrame, current: DataFrame) -> DataFrame:
    """Trials, plots and readings per peer group, to judge how far its benchmarks can be trusted."""
    return peer_group_sizes_from(groups, plot_summary(plots), reading_summary(current))


def peer_group_sizes_from(groups: DataFrame, plot_sums: DataFrame, reading_sums: DataFrame) -> DataFrame:
    """:func:`peer_group_sizes` from the plot and reading summaries."""
    plot_counts = plot_sums.groupBy("trial_id").agg(F.sum("n_plots").alias("n_plots"))
    reading_counts = reading_sums.groupBy("trial_id").agg((F.sum("n") + F.sum("n_null")).alias("n_readings"))
    t = groups.join(plot_counts, "trial_id", "left").join(reading_counts, "trial_id", "left")
    return t.groupBy("state", "crop").agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.count("n_plots").alias("n_trials_with_plots"),
        F.coalesce(F.sum("n_plots"), F.lit(0)).cast("long").alias("n_plots"),
        F.coalesce(F.sum("n_readings"), F.lit(0)).cast("long").alias("n_readings"),
    )


# Reference statements of these jobs in DuckDB SQL, over views named after the input tables.

_READINGS = f"""
readings AS (
  SELECT trial_id, page, treatment, metric, value FROM current WHERE value IS NOT NULL
  UNION ALL
  SELECT trial_id, 16, {sq.canon("treatment")}, 'yield_bu_ac', yield_bu_ac FROM plots WHERE yield_bu_ac IS NOT NULL
  UNION ALL
  SELECT trial_id, 16, {sq.canon("treatment")}, 'moisture_pct', moisture_pct FROM plots WHERE moisture_pct IS NOT NULL
),
r AS (SELECT g.state, g.crop, x.* FROM readings x JOIN groups g USING (trial_id)),
bench AS (
  SELECT state, crop, page, CAST(NULL AS VARCHAR) AS treatment, metric,
         CAST(SUM(CAST(value AS DECIMAL(38,6))) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS peer_value,
         COUNT(*) AS n_rows, COUNT(DISTINCT trial_id) AS n_trials
  FROM r GROUP BY state, crop, page, metric
  UNION ALL
  SELECT state, crop, page, treatment, metric,
         CAST(SUM(CAST(value AS DECIMAL(38,6))) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE),
         COUNT(*), COUNT(DISTINCT trial_id)
  FROM r WHERE treatment IS NOT NULL GROUP BY state, crop, page, treatment, metric
)"""

BUILD_PEER_BENCHMARKS_SQL = f"""
WITH {sq.CURRENT_MEASUREMENTS}, {sq.CURRENT_TRIALS.strip()}, {_READINGS.strip()}
SELECT * FROM bench
"""

GAP_VS_PEERS_SQL = f"""
WITH {sq.CURRENT_MEASUREMENTS}, {sq.CURRENT_TRIALS.strip()}, {_READINGS.strip()},
site AS (
  SELECT trial_id, page, metric, {sq.exact_mean("value")} AS value FROM current GROUP BY trial_id, page, metric
  HAVING COUNT(value) > 0
  UNION ALL
  SELECT trial_id, 16, 'yield_bu_ac', {sq.exact_mean("yield_bu_ac")} FROM plots
  GROUP BY trial_id HAVING COUNT(yield_bu_ac) > 0
  UNION ALL
  SELECT trial_id, 16, 'moisture_pct', {sq.exact_mean("moisture_pct")} FROM plots
  GROUP BY trial_id HAVING COUNT(moisture_pct) > 0
),
v AS (SELECT s.*, b.peer_value FROM site s LEFT JOIN groups g USING (trial_id)
      LEFT JOIN bench b ON b.state = g.state AND b.crop = g.crop AND b.page = s.page AND b.metric = s.metric
                         AND b.treatment IS NULL)
SELECT trial_id, page, metric, value, peer_value, value - peer_value AS gap,
       {sq.pct("value - peer_value", "peer_value")} AS gap_pct,
       CASE WHEN value - peer_value > 0 THEN 'higher' WHEN value - peer_value < 0 THEN 'lower'
            WHEN value - peer_value = 0 THEN 'equal' END AS direction
FROM v
"""

PEER_GROUP_SIZES_SQL = f"""
WITH {sq.CURRENT_MEASUREMENTS}, {sq.CURRENT_TRIALS.strip()},
p AS (SELECT trial_id, COUNT(*) AS n FROM plots GROUP BY trial_id),
c AS (SELECT trial_id, COUNT(*) AS n FROM current GROUP BY trial_id)
SELECT g.state, g.crop, COUNT(*) AS n_trials, COUNT(p.n) AS n_trials_with_plots,
       CAST(coalesce(SUM(p.n), 0) AS BIGINT) AS n_plots, CAST(coalesce(SUM(c.n), 0) AS BIGINT) AS n_readings
FROM groups g LEFT JOIN p USING (trial_id) LEFT JOIN c USING (trial_id) GROUP BY g.state, g.crop
"""

GAP_VS_TARGET_SQL = f"""
WITH {sq.CURRENT_MEASUREMENTS}, {sq.CURRENT_TRIALS.strip()}, {sq.THRESHOLDS.strip()},
site AS (SELECT trial_id, page, metric, {sq.exact_mean("value")} AS value FROM current
         GROUP BY trial_id, page, metric HAVING COUNT(value) > 0),
t AS (SELECT s.*, {sq.threshold_col("x", "target")} AS target
      FROM site s LEFT JOIN cur_trials c USING (trial_id) {sq.pick_threshold("x", "s.page", "s.metric", "c.crop")})
SELECT trial_id, page, metric, value, target, 100.0 * (value - target) / target AS gap_pct, value < target AS below_target
FROM t WHERE target IS NOT NULL AND target <> 0
"""

# The CTEs of the gap statement, ending with ``v``: each site value with its site-wide peer value.
GAPS_CTE = GAP_VS_PEERS_SQL.strip()[:GAP_VS_PEERS_SQL.strip().rindex("SELECT trial_id, page, metric, value, peer_value")]

LARGEST_DEVIATION_SQL = f"""
{GAPS_CTE}, gaps AS (SELECT trial_id, page, metric, value, peer_value, {sq.pct("value - peer_value", "peer_value")} AS gap_pct
                  FROM v)
SELECT trial_id, page, metric, value, peer_value, gap_pct FROM gaps WHERE gap_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trial_id, page ORDER BY abs(gap_pct) DESC, metric) = 1
"""

OVERALL_VERDICT_SQL = f"""
{GAPS_CTE}, gaps AS (SELECT trial_id, page, metric, {sq.pct("value - peer_value", "peer_value")} AS gap_pct FROM v),
chosen AS (SELECT trial_id, 1.0 * gap_pct AS g FROM gaps
           WHERE gap_pct IS NOT NULL AND ((page = 16 AND metric = 'yield_bu_ac') OR (page = 6 AND metric = 'nitrate_lb_ac')
                                          OR (page = 10 AND metric = 'n_pct'))),
scored AS (SELECT trial_id, {sq.ratio_mean("g")} AS score, CAST(COUNT(*) AS INTEGER) AS n_metrics FROM chosen GROUP BY trial_id)
SELECT trial_id, score, n_metrics,
       CASE WHEN score > 5.0 THEN 'Above Average' WHEN score < -5.0 THEN 'Below Average' ELSE 'In Line' END AS verdict
FROM scored
"""

PEER_PERCENTILE_RANK_SQL = f"""
WITH {sq.CURRENT_TRIALS.strip()},
m AS (SELECT trial_id, {sq.exact_mean("yield_bu_ac")} AS mean_yield FROM plots GROUP BY trial_id HAVING COUNT(yield_bu_ac) > 0),
g AS (SELECT m.trial_id, x.state, x.crop, m.mean_yield,
             COUNT(*) OVER (PARTITION BY x.state, x.crop) AS n_peer_trials,
             rank() OVER (PARTITION BY x.state, x.crop ORDER BY m.mean_yield) - 1 AS lower
      FROM m JOIN groups x USING (trial_id))
SELECT trial_id, state, crop, mean_yield, n_peer_trials,
       CASE WHEN n_peer_trials > 1 THEN lower / (n_peer_trials - 1) ELSE 0.0 END AS pct_rank
FROM g
"""

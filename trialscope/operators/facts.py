"""Facts behind each report page, computed per trial so the model only words them.

Every builder combines the shared per-trial results (treatment means, site
averages, gaps to peers, bands) with joins on small per-trial rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions.columns import (
    CONTROL_PRODUCT,
    FULL_CONTROL,
    product_of,
    round_half_away,
    same_rate_control,
)
from trialscope.functions import sqltext as sq
from trialscope.operators.benchmarks import GAPS_CTE, plot_summary
from trialscope.operators.readings import EFFECT_CTES
from trialscope.operators.thresholds import classify_by_threshold, limiting_factor
from trialscope.sources.store import materialize

SOIL_CORE_PAGE = 6
SOIL_BAND_PAGE = 3
TISSUE_PAGE = 4
STAND_PAGE, STAND_METRIC = 7, "stand_plants_ac"
FRESH_PAGE, FRESH_METRIC = 9, "fresh_weight_g"
TISSUE_TREATMENT_PAGE = 10
HARVEST_PAGE = 16


def _pick(df: DataFrame, page: int, metric: str | None = None) -> DataFrame:
    d = df.where(F.col("page") == page)
    return d.where(F.col("metric") == metric) if metric else d


def soil_analysis_facts(site_avg: DataFrame, gaps: DataFrame, deviations: DataFrame,
                        trial_crops: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Site soil values from the cores, rounded for display, against peers and the soil bands."""
    s = _pick(site_avg, SOIL_CORE_PAGE).where(F.col("mean_value").isNotNull()).select(
        "trial_id", "page", "metric", F.col("mean_value").alias("value")
    )
    g = _pick(gaps, SOIL_CORE_PAGE).select("trial_id", "metric", "peer_value", "gap_pct", "direction")
    d = _pick(deviations, SOIL_CORE_PAGE).select("trial_id", F.col("metric").alias("largest_metric"))
    c = classify_by_threshold(s, trial_crops, thresholds, band_page=SOIL_BAND_PAGE)
    out = c.join(g, ["trial_id", "metric"], "left").join(d, "trial_id", "left")
    return out.select(
        "trial_id", "metric",
        F.col("value").alias("site_value"),
        round_half_away("value", 1).alias("display_value"),
        "peer_value", "gap_pct", "direction", "class",
        F.coalesce(F.col("largest_metric") == F.col("metric"), F.lit(False)).alias("is_largest_deviation"),
    )


def tissue_sufficiency_facts(current: DataFrame, gaps: DataFrame, trial_crops: DataFrame,
                             thresholds: DataFrame) -> DataFrame:
    """Each site tissue reading with its band, class, peer gap and whether it limits the crop."""
    r = _pick(current, TISSUE_PAGE).where(F.col("value").isNotNull()).select("trial_id", "page", "metric", "value")
    c = classify_by_threshold(r, trial_crops, thresholds)
    lim = limiting_factor(c).select("trial_id", F.col("metric").alias("limiting_metric"))
    g = _pick(gaps, TISSUE_PAGE).select("trial_id", "metric", "gap_pct")
    out = c.join(g, ["trial_id", "metric"], "left").join(lim, "trial_id", "left")
    return out.select(
        "trial_id", "metric", "value", "low", "high", "class", "gap_pct",
        F.coalesce(F.col("limiting_metric") == F.col("metric"), F.lit(False)).alias("is_limiting"),
    )


def _site_columns(trial_rows: DataFrame, page: int, metric: str, **sources: DataFrame) -> DataFrame:
    out = trial_rows
    for name, (df, col) in sources.items():
        out = out.join(_pick(df, page, metric).select("trial_id", F.col(col).alias(name)), "trial_id", "left")
    return out


def stand_count_facts(means: DataFrame, effects: DataFrame, site_avg: DataFrame, spread: DataFrame,
                      target_gaps: DataFrame, gaps: DataFrame) -> DataFrame:
    """Each treatment's plant stand, its effect against the same-rate control, and the site's position."""
    m = _pick(means, STAND_PAGE, STAND_METRIC).select("trial_id", "treatment", F.col("value").alias("stand"))
    e = _pick(effects, STAND_PAGE, STAND_METRIC).select(
        "trial_id", "treatment", F.col("delta").alias("effect_delta"), "effect"
    )
    out = m.join(e, ["trial_id", "treatment"], "left")
    out = _site_columns(
        out, STAND_PAGE, STAND_METRIC,
        site_mean=(site_avg, "mean_value"), site_range_pct=(spread, "range_pct_of_mean"),
        target_gap_pct=(target_gaps, "gap_pct"), peer_gap_pct=(gaps, "gap_pct"),
    )
    return out.select("trial_id", "treatment", "stand", "effect_delta", "effect", "site_mean", "site_range_pct",
                      "target_gap_pct", "peer_gap_pct")


def fresh_weight_facts(deltas: DataFrame, effects: DataFrame, top: DataFrame, best_margins: DataFrame) -> DataFrame:
    """Each treatment's fresh weight against both controls, the best treatment and the margin over peers."""
    d = _pick(deltas, FRESH_PAGE, FRESH_METRIC).select(
        "trial_id", "treatment", F.col("value").alias("grams"),
        F.col("delta").alias("delta_vs_full"), F.col("delta_pct").alias("delta_pct_vs_full"),
    )
    e = _pick(effects, FRESH_PAGE, FRESH_METRIC).select("trial_id", "treatment", F.col("delta").alias("delta_vs_same_rate"))
    t = _pick(top, FRESH_PAGE, FRESH_METRIC).where(F.col("rank") == 1).select(
        "trial_id", F.col("treatment").alias("best_treatment")
    )
    margin = _pick(best_margins, FRESH_PAGE, FRESH_METRIC).select("trial_id", F.col("margin").alias("peer_margin"))
    out = d.join(e, ["trial_id", "treatment"], "left").join(t, "trial_id", "left").join(margin, "trial_id", "left")
    return out.select(
        "trial_id", "treatment", "grams", "delta_vs_full", "delta_pct_vs_full", "delta_vs_same_rate",
        F.coalesce(F.col("best_treatment") == F.col("treatment"), F.lit(False)).alias("is_best"),
        "peer_margin",
    )


def tissue_by_treatment_facts(deltas: DataFrame, top: DataFrame, site_avg: DataFrame, gaps: DataFrame,
                              trial_crops: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Each treatment's tissue values with band class, change from control, best treatment and site gap."""
    d = _pick(deltas, TISSUE_TREATMENT_PAGE).select("trial_id", "page", "metric", "treatment", "value", "delta",
                                                    "delta_pct")
    c = classify_by_threshold(d, trial_crops, thresholds)
    t = _pick(top, TISSUE_TREATMENT_PAGE).where(F.col("rank") == 1).select(
        "trial_id", "metric", F.col("treatment").alias("best_treatment")
    )
    s = _pick(site_avg, TISSUE_TREATMENT_PAGE).select("trial_id", "metric", F.col("mean_value").alias("site_average"))
    g = _pick(gaps, TISSUE_TREATMENT_PAGE).select("trial_id", "metric", F.col("gap_pct").alias("peer_gap_pct"))
    out = c.join(t, ["trial_id", "metric"], "left").join(s, ["trial_id", "metric"], "left") \
        .join(g, ["trial_id", "metric"], "left")
    return out.select(
        "trial_id", "treatment", "metric", "value", "class", "delta", "delta_pct",
        F.coalesce(F.col("best_treatment") == F.col("treatment"), F.lit(False)).alias("is_best"),
        "site_average", "peer_gap_pct",
    )


def yield_facts_from(plot_sums: DataFrame, gaps: DataFrame) -> DataFrame:
    """:func:`yield_facts` from a plot summary (:func:`benchmarks.plot_summary`)."""
    y = plot_sums.where(F.col("treatment").isNotNull()).groupBy("trial_id", "treatment").agg(
        *[F.sum(f"{m}_{k}").alias(f"{m}_{k}") for m in ("yield_bu_ac", "moisture_pct") for k in ("s", "n")]
    )
    m = y.select(
        "trial_id", "treatment",
        F.try_divide(F.col("yield_bu_ac_s").cast("double"), F.col("yield_bu_ac_n").cast("double")).alias("yield"),
        F.try_divide(F.col("moisture_pct_s").cast("double"), F.col("moisture_pct_n").cast("double")).alias("moisture"),
    ).where(F.col("yield").isNotNull() | F.col("moisture").isNotNull())
    controls = m.where(product_of("treatment") == F.lit(CONTROL_PRODUCT)).select(
        "trial_id", F.col("treatment").alias("control"), F.col("yield").alias("c_yield"),
        F.col("moisture").alias("c_moisture"),
    )
    full = controls.where(F.col("control") == FULL_CONTROL).select(
        "trial_id", F.col("c_yield").alias("full_yield"), F.col("c_moisture").alias("full_moisture")
    )
    out = m.withColumn("control", same_rate_control("treatment")).join(full, "trial_id", "left").join(
        controls.select("trial_id", "control", F.col("c_yield").alias("same_yield"),
                        F.col("c_moisture").alias("same_moisture")),
        ["trial_id", "control"], "left",
    )
    spread = m.groupBy("trial_id").agg((F.max("yield") - F.min("yield")).alias("yield_range"))
    g = _pick(gaps, HARVEST_PAGE, "yield_bu_ac").select("trial_id", F.col("gap_pct").alias("peer_yield_gap_pct"))
    out = out.join(spread, "trial_id", "left").join(g, "trial_id", "left")
    is_product = ~F.coalesce(product_of("treatment") == F.lit(CONTROL_PRODUCT), F.lit(False))
    return out.select(
        "trial_id", "treatment", "yield", "moisture",
        (F.col("yield") - F.col("full_yield")).alias("yield_vs_full"),
        (F.col("moisture") - F.col("full_moisture")).alias("moisture_vs_full"),
        F.when(is_product, F.col("yield") - F.col("same_yield")).alias("yield_vs_same_rate"),
        F.when(is_product, F.col("moisture") - F.col("same_moisture")).alias("moisture_vs_same_rate"),
        "yield_range", "peer_yield_gap_pct",
    )


def yield_facts(plots: DataFrame, gaps: DataFrame) -> DataFrame:
    """Each treatment's yield and moisture from plots, against both controls, with site spread and peer gap."""
    return yield_facts_from(plot_summary(plots), gaps)


# The results that make up each report page's facts.
PAGE_SOURCES = {
    1: ("trial_nitrogen_stance",),
    3: ("soil_analysis_facts", "rating_label", "limiting_factor"),
    4: ("tissue_sufficiency_facts",),
    5: ("fertilizer_program_facts", "fertilizer_rate_range", "fertilizer_program_vs_peers"),
    6: ("soil_analysis_facts", "measurement_spread"),
    7: ("stand_count_facts",),
    9: ("fresh_weight_facts",),
    10: ("tissue_by_treatment_facts",),
    16: ("yield_facts",),
}


def page_fact_documents(sources: dict[str, DataFrame], folder: str) -> DataFrame:
    """Per trial and report page, the computed facts as one JSON object: an array of rows per source of the page.

    ``sources`` holds a DataFrame with a ``trial_id`` for every name in
    :data:`PAGE_SOURCES`. Sources without a row for the trial give an empty
    array; NULLs are kept and numbers are not rounded. Each source's facts are
    stored in the shared ``folder`` before the next source is computed, so the
    driver never plans and runs all of them at once.
    """
    rows = []
    for name, df in sources.items():
        pages = [page for page, names in PAGE_SOURCES.items() if name in names]
        fact = F.to_json(F.struct(*[c for c in df.columns if c not in ("trial_id", "page")]), {"ignoreNullFields": "false"})
        stored = materialize(df.select("trial_id", fact.alias("fact")), f"{folder}/{name}")
        rows.append(stored.select("trial_id", F.explode(F.array(*[F.lit(p) for p in pages])).alias("page"),
                                  F.lit(name).alias("source"), "fact"))
    facts = reduce(DataFrame.unionByName, rows).groupBy("trial_id", "page").agg(
        F.collect_list(F.struct("source", "fact")).alias("facts"))

    def listed(name: str) -> F.Column:
        of_source = F.filter("facts", lambda f: f["source"] == name)
        return F.concat(F.lit(f'"{name}":['), F.array_join(F.transform(of_source, lambda f: f["fact"]), ","), F.lit("]"))

    document = F.lit(None)
    for page, names in PAGE_SOURCES.items():
        text = F.concat(F.lit("{"), F.concat_ws(",", *[listed(n) for n in names]), F.lit("}"))
        document = F.when(F.col("page") == page, text).otherwise(document)
    return facts.select("trial_id", "page", document.alias("facts_json"), F.size("facts").cast("long").alias("n_facts"))


# Reference statements of these jobs in DuckDB SQL, over views named after the input tables.

YIELD_FACTS_SQL = f"""
{GAPS_CTE},
y AS (SELECT trial_id, {sq.canon("treatment")} AS treatment, yield_bu_ac, moisture_pct FROM plots),
m AS (SELECT trial_id, treatment, {sq.exact_mean("yield_bu_ac")} AS yield, {sq.exact_mean("moisture_pct")} AS moisture
      FROM y WHERE treatment IS NOT NULL GROUP BY trial_id, treatment
      HAVING COUNT(yield_bu_ac) > 0 OR COUNT(moisture_pct) > 0),
f AS (SELECT * FROM m WHERE treatment = 'UTC @ Full N'),
spread AS (SELECT trial_id, MAX(yield) - MIN(yield) AS yield_range FROM m GROUP BY trial_id),
gy AS (SELECT trial_id, {sq.pct("value - peer_value", "peer_value")} AS peer_yield_gap_pct FROM v
       WHERE page = 16 AND metric = 'yield_bu_ac')
SELECT m.trial_id, m.treatment, m.yield, m.moisture, m.yield - f.yield AS yield_vs_full,
       m.moisture - f.moisture AS moisture_vs_full,
       CASE WHEN coalesce({sq.product("m.treatment")} = 'UTC', false) = false THEN m.yield - s.yield END AS yield_vs_same_rate,
       CASE WHEN coalesce({sq.product("m.treatment")} = 'UTC', false) = false THEN m.moisture - s.moisture END
         AS moisture_vs_same_rate,
       spread.yield_range, gy.peer_yield_gap_pct
FROM m LEFT JOIN f USING (trial_id)
LEFT JOIN m s ON s.trial_id = m.trial_id AND s.treatment = CASE {sq.rate("m.treatment")} WHEN 'full' THEN 'UTC @ Full N'
                                                            WHEN 'reduced' THEN 'UTC @ Reduced N' END
LEFT JOIN spread USING (trial_id) LEFT JOIN gy USING (trial_id)
"""

# Shared CTEs of the page facts: gaps, means, bands, effects, site statistics, bests.
_FACT_CTES = f"""
{GAPS_CTE}, {sq.TREATMENT_MEANS.strip()}, {sq.THRESHOLDS.strip()}, {EFFECT_CTES.strip()},
gaps AS (SELECT trial_id, page, metric, value, peer_value, {sq.pct("value - peer_value", "peer_value")} AS gap_pct,
                CASE WHEN value - peer_value > 0 THEN 'higher' WHEN value - peer_value < 0 THEN 'lower'
                     WHEN value - peer_value = 0 THEN 'equal' END AS direction FROM v),
site_avg AS (SELECT trial_id, page, metric, {sq.exact_mean("value")} AS mean_value FROM current
             GROUP BY trial_id, page, metric),
spread AS (SELECT trial_id, page, metric,
                  {sq.pct("MAX(value) - MIN(value)", sq.exact_mean("value"))} AS range_pct_of_mean
           FROM current WHERE value IS NOT NULL GROUP BY trial_id, page, metric),
deltas AS (SELECT m.*, f.value AS control_value, m.value - f.value AS delta,
                  {sq.pct("m.value - f.value", "f.value")} AS delta_pct
           FROM means m LEFT JOIN means f ON f.trial_id = m.trial_id AND f.page = m.page AND f.metric = m.metric
                                         AND f.treatment = 'UTC @ Full N'),
best AS (SELECT trial_id, page, metric, treatment AS best_treatment FROM means
         QUALIFY row_number() OVER (PARTITION BY trial_id, page, metric ORDER BY value DESC, treatment) = 1)"""

STAND_COUNT_FACTS_SQL = f"""
{_FACT_CTES},
tgt AS (SELECT s.trial_id, 100.0 * (s.mean_value - {sq.threshold_col("x", "target")}) / {sq.threshold_col("x", "target")}
               AS gap_pct
        FROM site_avg s LEFT JOIN cur_trials c USING (trial_id)
        {sq.pick_threshold("x", "s.page", "s.metric", "c.crop")}
        WHERE s.page = 7 AND s.metric = 'stand_plants_ac' AND s.mean_value IS NOT NULL
          AND {sq.threshold_col("x", "target")} IS NOT NULL AND {sq.threshold_col("x", "target")} <> 0)
SELECT m.trial_id, m.treatment, m.value AS stand, e.delta AS effect_delta, e.effect, s.mean_value AS site_mean,
       sp.range_pct_of_mean AS site_range_pct, t.gap_pct AS target_gap_pct, g.gap_pct AS peer_gap_pct
FROM means m
LEFT JOIN effects e ON e.trial_id = m.trial_id AND e.page = m.page AND e.metric = m.metric AND e.treatment = m.treatment
LEFT JOIN site_avg s ON s.trial_id = m.trial_id AND s.page = 7 AND s.metric = 'stand_plants_ac'
LEFT JOIN spread sp ON sp.trial_id = m.trial_id AND sp.page = 7 AND sp.metric = 'stand_plants_ac'
LEFT JOIN tgt t ON t.trial_id = m.trial_id
LEFT JOIN gaps g ON g.trial_id = m.trial_id AND g.page = 7 AND g.metric = 'stand_plants_ac'
WHERE m.page = 7 AND m.metric = 'stand_plants_ac'
"""

FRESH_WEIGHT_FACTS_SQL = f"""
{_FACT_CTES},
bests AS (SELECT trial_id, page, metric, MAX(value) AS best_value FROM means GROUP BY trial_id, page, metric),
bg AS (SELECT b.*, x.state, x.crop FROM bests b LEFT JOIN groups x USING (trial_id)),
peer AS (SELECT state, crop, page, metric, {sq.ratio_mean("best_value")} AS peer_mean_best FROM bg
         WHERE state IS NOT NULL GROUP BY state, crop, page, metric),
margin AS (SELECT bg.trial_id, bg.best_value - p.peer_mean_best AS peer_margin FROM bg
           LEFT JOIN peer p ON p.state = bg.state AND p.crop = bg.crop AND p.page = bg.page AND p.metric = bg.metric
           WHERE bg.page = 9 AND bg.metric = 'fresh_weight_g')
SELECT d.trial_id, d.treatment, d.value AS grams, d.delta AS delta_vs_full, d.delta_pct AS delta_pct_vs_full,
       e.delta AS delta_vs_same_rate, coalesce(b.best_treatment = d.treatment, false) AS is_best, mg.peer_margin
FROM deltas d
LEFT JOIN effects e ON e.trial_id = d.trial_id AND e.page = d.page AND e.metric = d.metric AND e.treatment = d.treatment
LEFT JOIN best b ON b.trial_id = d.trial_id AND b.page = d.page AND b.metric = d.metric
LEFT JOIN margin mg ON mg.trial_id = d.trial_id
WHERE d.page = 9 AND d.metric = 'fresh_weight_g'
"""

TISSUE_BY_TREATMENT_FACTS_SQL = f"""
{_FACT_CTES}
SELECT d.trial_id, d.treatment, d.metric, d.value,
       {sq.band_class("d.value", sq.threshold_col("x", "low"), sq.threshold_col("x", "high"))} AS class,
       d.delta, d.delta_pct, coalesce(b.best_treatment = d.treatment, false) AS is_best,
       s.mean_value AS site_average, g.gap_pct AS peer_gap_pct
FROM deltas d LEFT JOIN cur_trials c USING (trial_id)
{sq.pick_threshold("x", "d.page", "d.metric", "c.crop")}
LEFT JOIN best b ON b.trial_id = d.trial_id AND b.page = d.page AND b.metric = d.metric
LEFT JOIN site_avg s ON s.trial_id = d.trial_id AND s.page = d.page AND s.metric = d.metric
LEFT JOIN gaps g ON g.trial_id = d.trial_id AND g.page = d.page AND g.metric = d.metric
WHERE d.page = 10
"""

TISSUE_SUFFICIENCY_FACTS_SQL = f"""
{_FACT_CTES},
cls AS (SELECT r.trial_id, r.metric, r.value, {sq.threshold_col("x", "low")} AS low, {sq.threshold_col("x", "high")} AS high
        FROM current r LEFT JOIN cur_trials c USING (trial_id) {sq.pick_threshold("x", "r.page", "r.metric", "c.crop")}
        WHERE r.page = 4 AND r.value IS NOT NULL),
cls2 AS (SELECT *, {sq.band_class("value", "low", "high")} AS class FROM cls),
lim AS (SELECT trial_id, metric AS limiting_metric FROM cls2 WHERE class = 'deficient' AND low > 0
        QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY (low - value) / low DESC, metric) = 1)
SELECT c.trial_id, c.metric, c.value, c.low, c.high, c.class, g.gap_pct,
       coalesce(l.limiting_metric = c.metric, false) AS is_limiting
FROM cls2 c LEFT JOIN gaps g ON g.trial_id = c.trial_id AND g.page = 4 AND g.metric = c.metric
LEFT JOIN lim l ON l.trial_id = c.trial_id
"""

SOIL_ANALYSIS_FACTS_SQL = f"""
{_FACT_CTES},
largest AS (SELECT trial_id, metric AS largest_metric FROM gaps WHERE page = 6 AND gap_pct IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY abs(gap_pct) DESC, metric) = 1)
SELECT s.trial_id, s.metric, s.mean_value AS site_value,
       CAST(round(CAST(s.mean_value AS DECIMAL(38,6)), 1) AS DOUBLE) AS display_value,
       g.peer_value, g.gap_pct, g.direction,
       {sq.band_class("s.mean_value", sq.threshold_col("x", "low"), sq.threshold_col("x", "high"))} AS class,
       coalesce(l.largest_metric = s.metric, false) AS is_largest_deviation
FROM site_avg s LEFT JOIN cur_trials c USING (trial_id) {sq.pick_threshold("x", "3", "s.metric", "c.crop")}
LEFT JOIN gaps g ON g.trial_id = s.trial_id AND g.page = 6 AND g.metric = s.metric
LEFT JOIN largest l ON l.trial_id = s.trial_id
WHERE s.page = 6 AND s.mean_value IS NOT NULL
"""

"""Fertilizer programme of each trial: nutrients per treatment, cut fertilizers, uniformity.

Applications are delivered with repeated rows (same ``app_id``), nutrients in
mixed case and treatment labels in several spellings; :func:`clean_applications`
settles all three before any sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions import sqltext as sq
from trialscope.functions.columns import (
    EXACT, FULL_CONTROL, REDUCED_CONTROL, canonical_label, exact_mean, pct_of, strip_text,
)
from trialscope.sources.store import pin

NUTRIENTS = ("N", "P", "K", "S")


def clean_applications(applications: DataFrame) -> DataFrame:
    """One row per ``app_id`` with canonical treatment, upper-case nutrient and trimmed fertilizer."""
    return applications.dropDuplicates(["app_id"]).select(
        "app_id", "trial_id",
        canonical_label("treatment").alias("treatment"),
        strip_text("fertilizer").alias("fertilizer"),
        F.upper(strip_text("nutrient")).alias("nutrient"),
        "lb_ac",
    )


def application_summary(applications: DataFrame) -> DataFrame:
    """Per (trial, canonical treatment, fertilizer, nutrient): exact sum and counts of the amounts.

    Totals, rate ranges and uniformity all derive from these rows, so the
    applications are deduplicated and aggregated once.
    """
    return clean_applications(applications).groupBy("trial_id", "treatment", "fertilizer", "nutrient").agg(
        F.sum(F.col("lb_ac").cast(EXACT)).alias("s"),
        F.count("lb_ac").alias("n"),
        F.count(F.when(F.col("lb_ac").isNull(), F.lit(1))).alias("n_null"),
    )


def nutrient_totals_from(summary: DataFrame) -> DataFrame:
    """:func:`nutrient_totals` from an :func:`application_summary`."""
    sums = [
        F.coalesce(F.sum(F.when(F.col("nutrient") == n, F.col("s"))), F.lit(0).cast(EXACT))
        .cast("double").alias(f"{n.lower()}_lb")
        for n in NUTRIENTS
    ]
    return summary.groupBy("trial_id", "treatment").agg(*sums, F.sum("n_null").alias("n_null_amounts"))


def nutrient_totals(applications: DataFrame) -> DataFrame:
    """Pounds per acre of N, P, K and S per (trial, treatment), summed over fertilizers."""
    return nutrient_totals_from(application_summary(applications))


def fertilizer_rate_range_from(summary: DataFrame) -> DataFrame:
    """:func:`fertilizer_rate_range` from an :func:`application_summary`."""
    per_treatment = (
        summary.where((F.col("nutrient") == "N") & (F.col("n") > 0))
        .groupBy("trial_id", "fertilizer", "treatment")
        .agg(F.sum("s").cast("double").alias("n"))
    )
    return (
        per_treatment.groupBy("trial_id", "fertilizer")
        .agg(
            F.max("n").alias("max_n_lb_ac"),
            F.min("n").alias("min_n_lb_ac"),
            F.count(F.lit(1)).alias("n_treatments"),
        )
        .withColumn("reduction_lb_ac", F.col("min_n_lb_ac") - F.col("max_n_lb_ac"))
        .withColumn("was_cut", F.col("reduction_lb_ac") < 0)
        .select("trial_id", "fertilizer", "max_n_lb_ac", "min_n_lb_ac", "reduction_lb_ac",
                "was_cut", "n_treatments")
    )


def fertilizer_rate_range(applications: DataFrame) -> DataFrame:
    """Per (trial, fertilizer): highest and lowest N it supplied across treatments, and whether it was cut."""
    return fertilizer_rate_range_from(application_summary(applications))


def baseline_uniformity(totals: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Per trial: whether P, K and S were applied equally to every treatment (within ``tolerance``)."""
    spreads = totals.groupBy("trial_id").agg(
        *[(F.max(f"{n}_lb") - F.min(f"{n}_lb")).alias(f"{n}_spread") for n in ("p", "k", "s")],
        F.count(F.lit(1)).alias("n_treatments"),
    )
    tol = F.lit(float(tolerance))
    return spreads.select(
        "trial_id", "p_spread", "k_spread", "s_spread",
        (F.col("p_spread") <= tol).alias("p_uniform"),
        (F.col("k_spread") <= tol).alias("k_uniform"),
        (F.col("s_spread") <= tol).alias("s_uniform"),
        ((F.col("p_spread") <= tol) & (F.col("k_spread") <= tol) & (F.col("s_spread") <= tol)).alias("all_uniform"),
        "n_treatments",
    )


def fertilizer_program_facts(applications: DataFrame) -> DataFrame:
    """Nutrients per treatment with the N change from the full-rate control, uniformity and cut count.

    The application summary is pinned, so the totals, the control row, the
    uniformity test and the cut count read the applications once.
    """
    summary = pin(application_summary(applications))
    totals = nutrient_totals_from(summary)
    control = totals.where(F.col("treatment") == FULL_CONTROL).select(
        "trial_id", F.col("n_lb").alias("control_n_lb")
    )
    uniform = baseline_uniformity(totals).select("trial_id", F.col("all_uniform").alias("baseline_uniform"))
    cuts = (
        fertilizer_rate_range_from(summary)
        .groupBy("trial_id")
        .agg(F.count(F.when(F.col("was_cut"), F.lit(1))).alias("n_fertilizers_cut"))
    )
    out = totals.join(control, "trial_id", "left").join(uniform, "trial_id", "left").join(cuts, "trial_id", "left")
    diff = F.col("n_lb") - F.col("control_n_lb")
    return out.select(
        "trial_id", "treatment", "n_lb", "p_lb", "k_lb", "s_lb", "control_n_lb",
        diff.alias("n_diff_from_full"),
        pct_of(diff, "control_n_lb").alias("n_pct_diff"),
        "baseline_uniform",
        F.coalesce("n_fertilizers_cut", F.lit(0)).cast("long").alias("n_fertilizers_cut"),
    )


def fertilizer_rate_reconciliation(totals: DataFrame, rates: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Whether the N summed from applications matches the N on the control plots, per trial."""
    app = totals.groupBy("trial_id").agg(
        F.max(F.when(F.col("treatment") == FULL_CONTROL, F.col("n_lb"))).alias("app_full_n"),
        F.max(F.when(F.col("treatment") == REDUCED_CONTROL, F.col("n_lb"))).alias("app_reduced_n"),
    )
    plot = rates.select(
        "trial_id", F.col("full_rate").alias("plot_full_rate"), F.col("reduced_rate").alias("plot_reduced_rate")
    )
    out = app.join(plot, "trial_id", "full")
    tol = F.lit(float(tolerance))
    return out.select(
        "trial_id", "app_full_n", "app_reduced_n", "plot_full_rate", "plot_reduced_rate",
        (F.abs(F.col("app_full_n") - F.col("plot_full_rate")) <= tol).alias("full_matches"),
        (F.abs(F.col("app_reduced_n") - F.col("plot_reduced_rate")) <= tol).alias("reduced_matches"),
    )


def fertilizer_program_vs_peers(totals: DataFrame, groups: DataFrame) -> DataFrame:
    """Each trial's nitrogen cut and P, K and S baseline beside the means of its state-and-crop peers.

    ``totals`` has nutrient sums per trial and treatment, ``groups`` the state
    and crop of trials that have both. Each trial counts once in its peers'
    means, itself included. ``stance`` calls a deeper cut than the peers'
    aggressive, within a millionth of a percent in line.
    """
    def control(label: str):
        return F.max(F.when(F.col("treatment") == label, F.col("n_lb")))

    trial = totals.groupBy("trial_id").agg(
        control(FULL_CONTROL).alias("full_n_lb"), control(REDUCED_CONTROL).alias("reduced"),
        *[exact_mean(f"{n}_lb").alias(f"{n}_lb") for n in "pks"],
    ).withColumn("n_diff_lb", F.col("reduced") - F.col("full_n_lb")).withColumn(
        "n_pct_diff", pct_of("n_diff_lb", "full_n_lb")).drop("reduced")
    trial = pin(trial.join(groups, "trial_id", "left"))
    figures = ["full_n_lb", "n_diff_lb", "n_pct_diff", "p_lb", "k_lb", "s_lb"]
    peers = trial.where("state is not null and crop is not null").groupBy("state", "crop").agg(
        *[F.avg(c).alias(f"peer_{c}") for c in figures])
    gap = F.col("n_pct_diff") - F.col("peer_n_pct_diff")
    return trial.join(peers, ["state", "crop"], "left").select(
        "trial_id", *figures, *[f"peer_{c}" for c in figures],
        F.when(F.abs(gap) <= 1e-6, "in_line").when(gap < 0, "aggressive").when(gap > 0, "conservative").alias("stance"))


# Reference statements of these jobs in DuckDB SQL, over views named after the input tables.

_CLEAN_APPLICATIONS = f"""
apps AS (
  SELECT trial_id, {sq.canon("treatment")} AS treatment, {sq.strip("fertilizer")} AS fertilizer,
         upper({sq.strip("nutrient")}) AS nutrient, lb_ac
  FROM (SELECT DISTINCT ON (app_id) * FROM applications)
)"""

_TOTALS = f"""
totals AS (
  SELECT trial_id, treatment,
         {", ".join(f"coalesce(CAST(SUM(CASE WHEN nutrient = '{n}' THEN CAST(lb_ac AS DECIMAL(38,6)) END) AS DOUBLE), 0.0) AS {n.lower()}_lb" for n in NUTRIENTS)},
         COUNT(*) - COUNT(lb_ac) AS n_null_amounts
  FROM apps GROUP BY trial_id, treatment
)"""

NUTRIENT_TOTALS_SQL = f"WITH {_CLEAN_APPLICATIONS}, {_TOTALS.strip()} SELECT * FROM totals"

FERTILIZER_RATE_RANGE_SQL = f"""
WITH {_CLEAN_APPLICATIONS},
t AS (SELECT trial_id, fertilizer, treatment, CAST(SUM(CAST(lb_ac AS DECIMAL(38,6))) AS DOUBLE) AS n
      FROM apps WHERE nutrient = 'N' AND lb_ac IS NOT NULL GROUP BY trial_id, fertilizer, treatment)
SELECT trial_id, fertilizer, MAX(n) AS max_n_lb_ac, MIN(n) AS min_n_lb_ac, MIN(n) - MAX(n) AS reduction_lb_ac,
       MIN(n) - MAX(n) < 0 AS was_cut, COUNT(*) AS n_treatments
FROM t GROUP BY trial_id, fertilizer
"""

BASELINE_UNIFORMITY_SQL = f"""
WITH {_CLEAN_APPLICATIONS}, {_TOTALS.strip()},
s AS (SELECT trial_id, MAX(p_lb) - MIN(p_lb) AS p_spread, MAX(k_lb) - MIN(k_lb) AS k_spread,
             MAX(s_lb) - MIN(s_lb) AS s_spread, COUNT(*) AS n_treatments FROM totals GROUP BY trial_id)
SELECT trial_id, p_spread, k_spread, s_spread, p_spread <= 0 AS p_uniform, k_spread <= 0 AS k_uniform,
       s_spread <= 0 AS s_uniform, p_spread <= 0 AND k_spread <= 0 AND s_spread <= 0 AS all_uniform, n_treatments
FROM s
"""

FERTILIZER_PROGRAM_FACTS_SQL = f"""
WITH {_CLEAN_APPLICATIONS}, {_TOTALS.strip()},
control AS (SELECT trial_id, n_lb AS control_n_lb FROM totals WHERE treatment = 'UTC @ Full N'),
uniform AS (SELECT trial_id, MAX(p_lb) - MIN(p_lb) <= 0 AND MAX(k_lb) - MIN(k_lb) <= 0 AND MAX(s_lb) - MIN(s_lb) <= 0
                   AS baseline_uniform FROM totals GROUP BY trial_id),
per_fert AS (SELECT trial_id, fertilizer, treatment, SUM(CAST(lb_ac AS DECIMAL(38,6))) AS n FROM apps
             WHERE nutrient = 'N' AND lb_ac IS NOT NULL GROUP BY trial_id, fertilizer, treatment),
cuts AS (SELECT trial_id, COUNT(*) FILTER (WHERE cut) AS n_fertilizers_cut FROM
           (SELECT trial_id, fertilizer, MIN(n) < MAX(n) AS cut FROM per_fert GROUP BY trial_id, fertilizer)
         GROUP BY trial_id)
SELECT t.trial_id, t.treatment, t.n_lb, t.p_lb, t.k_lb, t.s_lb, c.control_n_lb, t.n_lb - c.control_n_lb AS n_diff_from_full,
       {sq.pct("t.n_lb - c.control_n_lb", "c.control_n_lb")} AS n_pct_diff, u.baseline_uniform,
       CAST(coalesce(x.n_fertilizers_cut, 0) AS BIGINT) AS n_fertilizers_cut
FROM totals t LEFT JOIN control c USING (trial_id) LEFT JOIN uniform u USING (trial_id) LEFT JOIN cuts x USING (trial_id)
"""

FERTILIZER_RATE_RECONCILIATION_SQL = f"""
WITH {_CLEAN_APPLICATIONS}, {_TOTALS.strip()},
app AS (SELECT trial_id, MAX(CASE WHEN treatment = 'UTC @ Full N' THEN n_lb END) AS app_full_n,
               MAX(CASE WHEN treatment = 'UTC @ Reduced N' THEN n_lb END) AS app_reduced_n
        FROM totals GROUP BY trial_id),
plot AS (SELECT trial_id,
                {sq.exact_mean("CASE WHEN is_control AND rate_class = 'full' THEN n_rate END")} AS plot_full_rate,
                {sq.exact_mean("CASE WHEN is_control AND rate_class = 'reduced' THEN n_rate END")} AS plot_reduced_rate
         FROM plots GROUP BY trial_id)
SELECT coalesce(a.trial_id, p.trial_id) AS trial_id, a.app_full_n, a.app_reduced_n, p.plot_full_rate, p.plot_reduced_rate,
       abs(a.app_full_n - p.plot_full_rate) <= 0.5 AS full_matches,
       abs(a.app_reduced_n - p.plot_reduced_rate) <= 0.5 AS reduced_matches
FROM app a FULL OUTER JOIN plot p ON a.trial_id = p.trial_id
"""

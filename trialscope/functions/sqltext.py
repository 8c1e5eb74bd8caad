"""DuckDB SQL fragments that state the same rules as the Spark column functions.

The reference queries built from these fragments read the input tables as
views named after them, and serve as independent statements of what each job
returns; the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from trialscope.functions.columns import REST_PLACES, WHITESPACE

# Whitespace class matching Java's Unicode ``\s`` plus the ASCII separators.
WS = r"[\s\x{0b}\x{85}\p{Z}\x{1c}-\x{1f}]"


_WS_CHARS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def strip(x: str) -> str:
    return f"trim({x}, {_WS_CHARS})"


def blank_null(x: str) -> str:
    return f"nullif({strip(x)}, '')"


def exact_mean(x: str) -> str:
    return f"(CAST(SUM(CAST({x} AS DECIMAL(38,6))) AS DOUBLE) / CAST(COUNT({x}) AS DOUBLE))"


def ratio_mean(x: str) -> str:
    """Mean of values with any number of decimals: their parts up to the sixth decimal and the rests, summed apart."""
    scale = f"{float(1 << REST_PLACES):.0f}::DOUBLE"
    rest = f"CAST(floor(({x} - CAST(CAST({x} AS DECIMAL(38,6)) AS DOUBLE)) * {scale}) AS HUGEINT)"
    return (f"(CASE WHEN MIN({x}) = MAX({x}) THEN MIN({x}) ELSE (CAST(SUM(CAST({x} AS DECIMAL(38,6))) AS DOUBLE) "
            f"+ CAST(SUM({rest}) AS DOUBLE) / {scale}) / CAST(COUNT({x}) AS DOUBLE) END)")


def pct(num: str, den: str) -> str:
    return f"CASE WHEN {den} <> 0 THEN 100.0 * ({num}) / {den} END"


def _right(x: str) -> str:
    return f"lower(regexp_replace(substr({x}, position('@' IN {x}) + 1), '{WS}+', '', 'g'))"


def canon(x: str) -> str:
    """Canonical treatment label."""
    r = _right(x)
    return (
        f"CASE WHEN position('@' IN {x}) > 0 AND {r} IN ('fulln', 'reducedn') "
        f"THEN upper({strip(f'substr({x}, 1, position(chr(64) IN {x}) - 1)')}) || "
        f"CASE WHEN {r} = 'fulln' THEN ' @ Full N' ELSE ' @ Reduced N' END "
        f"ELSE {strip(x)} END"
    )


def product(c: str) -> str:
    """Product of a canonical label."""
    return f"CASE WHEN position(' @ ' IN {c}) > 0 THEN split_part({c}, ' @ ', 1) END"


def rate(c: str) -> str:
    return f"CASE WHEN suffix({c}, ' @ Full N') THEN 'full' WHEN suffix({c}, ' @ Reduced N') THEN 'reduced' END"


CURRENT_MEASUREMENTS = f"""
current AS (
  SELECT trial_id, page, treatment, sample_id, metric,
         coalesce(arg_max_null(value, loaded_at), TRY_CAST({strip('arg_max_null(raw_value, loaded_at)')} AS DOUBLE)) AS value
  FROM (SELECT trial_id, page, {canon('treatment')} AS treatment, sample_id, metric, value, raw_value, loaded_at
        FROM measurements)
  GROUP BY trial_id, page, treatment, sample_id, metric
)"""

CURRENT_TRIALS = f"""
cur_trials AS (
  SELECT trial_id,
         upper({blank_null('arg_max_null(state, updated_at)')}) AS state,
         upper(substr({blank_null('arg_max_null(crop, updated_at)')}, 1, 1))
           || lower(substr({blank_null('arg_max_null(crop, updated_at)')}, 2)) AS crop
  FROM trials GROUP BY trial_id
),
groups AS (SELECT trial_id, state, crop FROM cur_trials WHERE state IS NOT NULL AND crop IS NOT NULL)"""

TREATMENT_MEANS = f"""
means AS (
  SELECT trial_id, page, metric, treatment, {exact_mean('value')} AS value
  FROM current WHERE treatment IS NOT NULL
  GROUP BY trial_id, page, metric, treatment
  HAVING COUNT(value) > 0
)"""

THRESHOLDS = """
th AS (SELECT DISTINCT page, metric, crop, low, high, target, higher_is_better FROM thresholds)"""


def pick_threshold(alias: str, page: str, metric: str, crop: str) -> str:
    """Joins for the threshold row of (page, metric, crop): crop-specific first, else the all-crops row."""
    return (f"LEFT JOIN th {alias}_s ON {alias}_s.page = {page} AND {alias}_s.metric = {metric} "
            f"AND {alias}_s.crop = {crop} "
            f"LEFT JOIN th {alias}_g ON {alias}_g.page = {page} AND {alias}_g.metric = {metric} "
            f"AND {alias}_g.crop IS NULL")


def threshold_col(alias: str, col: str) -> str:
    return f"CASE WHEN {alias}_s.page IS NOT NULL THEN {alias}_s.{col} ELSE {alias}_g.{col} END"


def band_class(value: str, low: str, high: str) -> str:
    return (f"CASE WHEN {value} IS NULL OR ({low} IS NULL AND {high} IS NULL) THEN NULL "
            f"WHEN {low} IS NOT NULL AND {value} < {low} THEN 'deficient' "
            f"WHEN {high} IS NOT NULL AND {value} > {high} THEN 'high' ELSE 'sufficient' END")

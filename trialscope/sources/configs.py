"""Report-page configuration and report styles, read from the configuration files.

Files are listed as (file_path, content, modified_at). A page's files are
``pages/page<n>/page<n>_<suffix>``; report styles are
``styles/<style>_prompt.txt``. The result has one row per page, a few dozen
at most, so downstream joins broadcast it after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions.columns import parsed_json
from trialscope.functions.columns import strip_text

# File suffixes of a page's configuration.
PROMPT = "prompt.json"
METADATA = "column_metadata.json"
THRESHOLDS = "metrics_threshold.json"
THRESHOLDS_ALT = "metrics.json"
TEMPLATE = "comparison_template.txt"
SETTINGS = "settings.json"
SUFFIXES = (PROMPT, METADATA, THRESHOLDS, THRESHOLDS_ALT, TEMPLATE, SETTINGS)

# Page statuses.
OK = "ok"
MISSING_CONFIG = "missing_config"
BAD_JSON = "bad_json"

PAGE_FILE = r"^pages/page(\d+)/page\1_(.+)$"
STYLE_FILE = r"^styles/(.+)_prompt\.txt$"

CONFIG_COLUMNS = [
    "page", "status", "prompt_json", "metadata_json", "thresholds_json",
    "comparison_template", "min_words", "max_words",
]


def _safe(suffix: str) -> str:
    return suffix.replace(".", "_")


def _parses(text) -> F.Column:
    return parsed_json(text).isNotNull()


def load_page_configs(config_files: DataFrame) -> DataFrame:
    """One row per configured page with its files' texts and a status.

    ``missing_config`` when the prompt or column metadata is absent; ``bad_json``
    when the prompt, the metadata or the chosen thresholds file does not parse;
    else ``ok``. ``metrics_threshold.json`` wins over ``metrics.json``.
    """
    files = config_files.select(
        F.regexp_extract("file_path", PAGE_FILE, 1).alias("page_text"),
        F.regexp_extract("file_path", PAGE_FILE, 2).alias("suffix"),
        "content",
    ).where(F.col("page_text") != "")
    files = files.select(F.col("page_text").try_cast("int").alias("page"), "suffix", "content").where(F.col("page").isNotNull())
    wide = files.groupBy("page").agg(*[
        F.max(F.when(F.col("suffix") == s, F.col("content"))).alias(_safe(s)) for s in SUFFIXES
    ] + [F.max(F.when(F.col("suffix") == s, F.lit(True))).alias("has_" + _safe(s)) for s in SUFFIXES])

    def present(suffix: str) -> F.Column:
        return F.coalesce(F.col("has_" + _safe(suffix)), F.lit(False))

    thresholds = F.when(present(THRESHOLDS), F.col(_safe(THRESHOLDS))).otherwise(F.col(_safe(THRESHOLDS_ALT)))
    has_thresholds = present(THRESHOLDS) | present(THRESHOLDS_ALT)
    status = (
        F.when(~present(PROMPT) | ~present(METADATA), F.lit(MISSING_CONFIG))
        .when(~_parses(F.col(_safe(PROMPT))) | ~_parses(F.col(_safe(METADATA)))
              | (has_thresholds & ~F.coalesce(_parses(thresholds), F.lit(False))), F.lit(BAD_JSON))
        .otherwise(F.lit(OK))
    )
    ok = status == F.lit(OK)
    settings = F.col(_safe(SETTINGS))
    return wide.select(
        "page",
        status.alias("status"),
        F.when(ok, F.col(_safe(PROMPT))).alias("prompt_json"),
        F.when(ok, F.col(_safe(METADATA))).alias("metadata_json"),
        F.when(ok & has_thresholds, thresholds).alias("thresholds_json"),
        F.col(_safe(TEMPLATE)).alias("comparison_template"),
        F.get_json_object(settings, "$.min_words").try_cast("int").alias("min_words"),
        F.get_json_object(settings, "$.max_words").try_cast("int").alias("max_words"),
    )


def load_styles(config_files: DataFrame) -> DataFrame:
    """Report styles: (style, instruction) from ``styles/<style>_prompt.txt``, stripped."""
    return config_files.select(
        F.regexp_extract("file_path", STYLE_FILE, 1).alias("style"),
        strip_text("content").alias("instruction"),
    ).where(F.col("style") != "")


# Reference statement of the configuration loader in DuckDB SQL, over a view named config_files.

LOAD_PAGE_CONFIGS_SQL = r"""
WITH f AS (
  SELECT TRY_CAST(regexp_extract(file_path, '^pages/page(\d+)/page(\d+)_(.+)$', 1) AS INTEGER) AS page,
         regexp_extract(file_path, '^pages/page(\d+)/page(\d+)_(.+)$', 3) AS suffix, content
  FROM config_files
  WHERE regexp_matches(file_path, '^pages/page(\d+)/page(\d+)_(.+)$')
    AND regexp_extract(file_path, '^pages/page(\d+)/page(\d+)_(.+)$', 1)
        = regexp_extract(file_path, '^pages/page(\d+)/page(\d+)_(.+)$', 2)
),
w AS (
  SELECT page,
         MAX(content) FILTER (WHERE suffix = 'prompt.json') AS prompt,
         bool_or(suffix = 'prompt.json') AS has_prompt,
         MAX(content) FILTER (WHERE suffix = 'column_metadata.json') AS metadata,
         bool_or(suffix = 'column_metadata.json') AS has_metadata,
         MAX(content) FILTER (WHERE suffix = 'metrics_threshold.json') AS th1,
         bool_or(suffix = 'metrics_threshold.json') AS has_th1,
         MAX(content) FILTER (WHERE suffix = 'metrics.json') AS th2,
         bool_or(suffix = 'metrics.json') AS has_th2,
         MAX(content) FILTER (WHERE suffix = 'comparison_template.txt') AS template,
         MAX(content) FILTER (WHERE suffix = 'settings.json') AS settings
  FROM f WHERE page IS NOT NULL GROUP BY page
),
s AS (
  SELECT *, CASE WHEN has_th1 THEN th1 ELSE th2 END AS th, has_th1 OR has_th2 AS has_th,
         CASE WHEN NOT has_prompt OR NOT has_metadata THEN 'missing_config'
              WHEN NOT coalesce(json_valid(prompt), false) OR NOT coalesce(json_valid(metadata), false)
                   OR ((has_th1 OR has_th2) AND NOT coalesce(json_valid(CASE WHEN has_th1 THEN th1 ELSE th2 END), false))
                THEN 'bad_json'
              ELSE 'ok' END AS status
  FROM w
)
SELECT page, status, CASE WHEN status = 'ok' THEN prompt END AS prompt_json,
       CASE WHEN status = 'ok' THEN metadata END AS metadata_json,
       CASE WHEN status = 'ok' AND has_th THEN th END AS thresholds_json,
       template AS comparison_template,
       TRY_CAST(json_extract_string(settings, '$.min_words') AS INTEGER) AS min_words,
       TRY_CAST(json_extract_string(settings, '$.max_words') AS INTEGER) AS max_words
FROM s
"""

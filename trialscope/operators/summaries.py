"""Operators over stored summaries: sections, page-ordered concatenation, previews, budgets, coverage.

Input rows are those of :func:`trialscope.sources.summaries.load_summary_files`.
Concatenation sorts inside aggregates, never relying on shuffle order, and
builds each trial's text from ordered fragments made by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions import sqltext as sq
from trialscope.functions.columns import NON_WHITESPACE_RUN, strip_text, word_count
from trialscope.operators.joins import bounded_broadcast

# Report pages, in report order.
REPORT_PAGES = (1, 3, 4, 5, 6, 7, 9, 10, 16)

# Separator between page summaries in a report context.
PAGE_SEPARATOR = "\n\n=== END OF PAGE SUMMARY ===\n\n"

# Section headings of a summary, in their usual order.
GROUND_TRUTH = "Ground Truth:"
TECHNICAL = "Technical Understanding:"
SALES = "Sales Takeaway:"
HEADINGS = (GROUND_TRUTH, TECHNICAL, SALES)

_ANY_HEADING = "(?:" + "|".join(HEADINGS) + ")"
_LINE_START = r"(?:^|\n)[ \t]*"


def _heading_present(text, heading: str):
    return F.col(text).rlike("(?i)" + _LINE_START + heading)


def _section(text, heading: str):
    pattern = "(?is)" + _LINE_START + heading + r"(.*?)(?=\n[ \t]*" + _ANY_HEADING + r"|\z)"
    return F.when(_heading_present(text, heading), strip_text(F.regexp_extract(F.col(text), pattern, 1)))


def with_sections(summaries: DataFrame) -> DataFrame:
    """Adds the three sections, ``unsectioned`` and ``sales_view`` to summary rows."""
    s = summaries.select(
        "*",
        _section("text", GROUND_TRUTH).alias("ground_truth"),
        _section("text", TECHNICAL).alias("technical_understanding"),
        _section("text", SALES).alias("sales_takeaway"),
    )
    any_heading = (
        F.col("ground_truth").isNotNull() | F.col("technical_understanding").isNotNull()
        | F.col("sales_takeaway").isNotNull()
    )
    parts = F.array_compact(F.array(
        F.when(F.col("technical_understanding").isNotNull(),
               F.concat(F.lit(TECHNICAL + "\n"), F.col("technical_understanding"))),
        F.when(F.col("sales_takeaway").isNotNull(), F.concat(F.lit(SALES + "\n"), F.col("sales_takeaway"))),
    ))
    sales_view = F.when(~any_heading, F.col("text")).otherwise(
        F.when(F.size(parts) > 0, F.array_join(parts, "\n\n"))
    )
    return s.select(
        "*", F.when(~any_heading, F.col("text")).alias("unsectioned"), sales_view.alias("sales_view"),
    )


def select_sections(summaries: DataFrame) -> DataFrame:
    """Splits each summary into ground truth, technical understanding and sales takeaway.

    ``sales_view`` is the technical and sales sections under their headings,
    the view two report styles are written from; unsectioned text passes whole.
    """
    return with_sections(summaries).select(
        "trial_id", "kind", "file_name", "ground_truth", "technical_understanding", "sales_takeaway",
        "unsectioned", "sales_view",
    )


def concat_summaries(summaries: DataFrame, text_col: str = "text",
                     by: tuple[str, ...] = ("trial_id", "kind")) -> DataFrame:
    """One text per (trial, kind): summaries in page order, ties by file name, joined by the page separator.

    Summaries are range-partitioned by (group, page, file name); each task joins
    its ordered slice of a group into a fragment, and the final step only joins
    a group's fragments in order. A trial with very many files is therefore
    sorted and joined by many tasks.
    """
    items = summaries.select(
        *by, "page_num", "file_name", F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    ranged = items.repartitionByRange(*by, "page_num", "file_name").withColumn("part", F.spark_partition_id())
    slices = ranged.groupBy(*by, "part").agg(
        F.array_sort(F.collect_list(F.struct("page_num", "file_name", "text"))).alias("items")
    )
    fragments = slices.select(
        *by,
        F.struct(F.col("items")[0]["page_num"].alias("page_num"),
                 F.col("items")[0]["file_name"].alias("file_name")).alias("first"),
        F.size("items").alias("n"),
        F.transform("items", lambda x: x["page_num"]).alias("pages"),
        F.array_join(F.transform("items", lambda x: x["text"]), PAGE_SEPARATOR).alias("body"),
    )
    g = fragments.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct("first", "n", "pages", "body"))).alias("fs")
    )
    return g.select(
        *by,
        F.aggregate("fs", F.lit(0), lambda acc, f: acc + f["n"]).cast("int").alias("n_pages"),
        F.flatten(F.transform("fs", lambda f: f["pages"])).alias("page_order"),
        F.array_join(F.transform("fs", lambda f: f["body"]), PAGE_SEPARATOR).alias("text"),
    )


def report_preview(concatenated: DataFrame, chars: int = 5000) -> DataFrame:
    """The first ``chars`` characters of each merged text, for review; nothing is written back."""
    n = F.length("text").cast("long")
    return concatenated.select(
        "trial_id", "kind",
        F.substring("text", 1, chars).alias("preview"),
        n.alias("n_chars"),
        (n > F.lit(chars)).alias("truncated"),
    )


def check_length(summaries: DataFrame, configs: DataFrame) -> DataFrame:
    """Word count of every summary against its page's word budget."""
    budgets = bounded_broadcast(configs.select(
        F.col("page").alias("page_num"), "min_words", "max_words"
    ))
    s = summaries.join(budgets, "page_num", "left")
    words = word_count("text")
    return s.select(
        "trial_id", "kind", "file_name", "page_num",
        words.alias("words"), "min_words", "max_words",
        ((F.col("min_words") <= words) & (words <= F.col("max_words"))).alias("within_budget"),
    )


def summary_coverage(summaries: DataFrame, pages: tuple[int, ...] = REPORT_PAGES) -> DataFrame:
    """For each (trial, kind) with summaries: the report pages that still lack a non-empty summary."""
    g = summaries.groupBy("trial_id", "kind").agg(
        F.collect_set(F.when(F.length("text") > 0, F.col("page_num"))).alias("covered"),
        F.collect_set(F.when(F.length("text") == 0, F.col("page_num"))).alias("empty"),
    )
    wanted = F.array(*[F.lit(p) for p in pages])
    missing = g.select("trial_id", "kind", "empty", F.explode(F.array_except(wanted, F.col("covered"))).alias("page"))
    return missing.select(
        "trial_id", "kind", F.col("page").cast("int").alias("page"),
        F.array_contains("empty", F.col("page")).alias("has_empty_file"),
    )


# Reference statements of these jobs in DuckDB SQL, over views named after the input tables.

_LOADED = f"""
loaded AS (
  SELECT trial_id, kind, file_name,
         coalesce(TRY_CAST(nullif(regexp_extract(file_name, 'page(\\d+)_page_summary\\.txt', 1), '') AS INTEGER), 9999)
           AS page_num,
         {sq.strip("replace(content, chr(13) || chr(10), chr(10))")} AS text, modified_at
  FROM (SELECT * FROM summary_files WHERE suffix(file_name, '.txt')
        QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC) = 1)
)"""

LOAD_SUMMARY_FILES_SQL = f"WITH {_LOADED} SELECT * FROM loaded"

CONCAT_SUMMARIES_SQL = f"""
WITH {_LOADED}
SELECT trial_id, kind, CAST(COUNT(*) AS INTEGER) AS n_pages,
       list(page_num ORDER BY page_num, file_name) AS page_order,
       string_agg(text, chr(10) || chr(10) || '=== END OF PAGE SUMMARY ===' || chr(10) || chr(10)
                  ORDER BY page_num, file_name) AS text
FROM loaded GROUP BY trial_id, kind
"""

SUMMARY_COVERAGE_SQL = f"""
WITH {_LOADED},
pairs AS (SELECT DISTINCT trial_id, kind FROM loaded),
pages AS (SELECT unnest([{", ".join(str(p) for p in REPORT_PAGES)}]) AS page),
wanted AS (SELECT trial_id, kind, page FROM pairs, pages)
SELECT w.trial_id, w.kind, CAST(w.page AS INTEGER) AS page,
       EXISTS (SELECT 1 FROM loaded l WHERE l.trial_id = w.trial_id AND l.kind = w.kind AND l.page_num = w.page
               AND l.text = '') AS has_empty_file
FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.trial_id = w.trial_id AND l.kind = w.kind
                  AND l.page_num = w.page AND l.text <> '')
"""

REPORT_PREVIEW_SQL = f"""
WITH {_LOADED},
c AS (SELECT trial_id, kind,
             string_agg(text, chr(10) || chr(10) || '=== END OF PAGE SUMMARY ===' || chr(10) || chr(10)
                        ORDER BY page_num, file_name) AS text
      FROM loaded GROUP BY trial_id, kind)
SELECT trial_id, kind, substring(text, 1, 5000) AS preview, CAST(length(text) AS BIGINT) AS n_chars,
       length(text) > 5000 AS truncated
FROM c
"""

CHECK_LENGTH_SQL = f"""
WITH {_LOADED},
settings AS (
  SELECT TRY_CAST(regexp_extract(file_path, '^pages/page(\\d+)/page(\\d+)_settings\\.json$', 1) AS INTEGER) AS page,
         TRY_CAST(json_extract_string(content, '$.min_words') AS INTEGER) AS min_words,
         TRY_CAST(json_extract_string(content, '$.max_words') AS INTEGER) AS max_words
  FROM config_files
  WHERE regexp_extract(file_path, '^pages/page(\\d+)/page(\\d+)_settings\\.json$', 1)
        = regexp_extract(file_path, '^pages/page(\\d+)/page(\\d+)_settings\\.json$', 2)
    AND regexp_matches(file_path, '^pages/page(\\d+)/page(\\d+)_settings\\.json$')
)
SELECT l.trial_id, l.kind, l.file_name, l.page_num,
       CAST(len(regexp_extract_all(l.text, '{NON_WHITESPACE_RUN}')) AS INTEGER) AS words, s.min_words, s.max_words,
       s.min_words <= len(regexp_extract_all(l.text, '{NON_WHITESPACE_RUN}'))
         AND len(regexp_extract_all(l.text, '{NON_WHITESPACE_RUN}')) <= s.max_words AS within_budget
FROM loaded l LEFT JOIN settings s ON s.page = l.page_num
"""

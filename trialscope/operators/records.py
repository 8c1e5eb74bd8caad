"""Page records: each trial page's values as one JSON object.

:func:`ingest_page_records` keeps the latest valid export of every trial page
and quarantines the rest; :func:`to_page_records` builds records from the long
readings; :func:`select_page_fields` narrows a record to the keys a comparison
needs while keeping the delivered text of each value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions.columns import canonical_label, exact_mean, is_json_object, number_from_text

# Why an export was quarantined.
REASON_NULL = "null"
REASON_NOT_OBJECT = "not_json_object"


def classify_page_records(records: DataFrame) -> DataFrame:
    """Adds ``reason``: NULL for a usable export, else ``null`` or ``not_json_object``."""
    return records.withColumn(
        "reason",
        F.when(F.col("data_json").isNull(), F.lit(REASON_NULL))
        .when(~is_json_object(F.col("data_json")), F.lit(REASON_NOT_OBJECT)),
    )


def quarantined_page_records(records: DataFrame) -> DataFrame:
    """Exports that cannot be used, with their reason."""
    return classify_page_records(records).where(F.col("reason").isNotNull())


def ingest_page_records(records: DataFrame) -> DataFrame:
    """Latest valid export per (trial, page), byte for byte as delivered.

    ``n_exports`` counts every export of the page, valid or not; a later invalid
    export never replaces an earlier valid one.
    """
    c = classify_page_records(records)
    valid = F.col("reason").isNull()
    agg = c.groupBy("trial_id", "page").agg(
        F.max(F.when(valid, F.struct("exported_at", "data_json"))).alias("v"),
        F.count(F.lit(1)).alias("n_exports"),
    )
    out = agg.where(F.col("v").isNotNull())
    return out.select(
        "trial_id", "page",
        F.col("v.data_json").alias("data_json"),
        F.col("v.exported_at").alias("exported_at"),
        "n_exports",
        F.size(F.json_object_keys(F.col("v.data_json"))).cast("int").alias("n_keys"),
    )


def reading_key() -> F.Column:
    """``treatment|sample_id|metric`` with NULL parts written as empty text."""
    return F.concat_ws(
        "|", F.coalesce("treatment", F.lit("")), F.coalesce("sample_id", F.lit("")), F.coalesce("metric", F.lit(""))
    )


def to_page_records(current: DataFrame) -> DataFrame:
    """Each trial page's readings as one flat JSON object with keys in code-point order.

    Readings are range-partitioned by (trial, page, key), so one very large page
    is spread over many tasks. Each task writes its sorted slice of the object
    as a text fragment; the final step only joins a page's fragments in order.
    """
    entries = current.select(
        "trial_id", "page", reading_key().alias("key"),
        F.to_json(F.create_map(reading_key(), F.col("value"))).alias("entry"),
    )
    ranged = entries.repartitionByRange("trial_id", "page", "key").withColumn("part", F.spark_partition_id())
    fragments = ranged.groupBy("trial_id", "page", "part").agg(
        F.array_sort(F.collect_list(F.struct("key", "entry"))).alias("es")
    )
    fragments = fragments.select(
        "trial_id", "page",
        F.col("es")[0]["key"].alias("first_key"),
        F.size("es").alias("n"),
        F.array_join(
            F.transform("es", lambda e: F.substr(e["entry"], F.lit(2), F.length(e["entry"]) - 2)),
            ",",
        ).alias("body"),
    )
    pages = fragments.groupBy("trial_id", "page").agg(
        F.array_sort(F.collect_list(F.struct("first_key", "body"))).alias("fs"),
        F.sum("n").alias("n_keys"),
    )
    return pages.select(
        "trial_id", "page",
        F.concat(F.lit("{"), F.array_join(F.transform("fs", lambda f: f["body"]), ","), F.lit("}")).alias("data_json"),
        F.col("n_keys").cast("int").alias("n_keys"),
    )


def select_page_fields(records: DataFrame, keep: dict[int, list[str]],
                       leave_out: dict[int, list[str]] | None = None) -> DataFrame:
    """Narrows each page's record to some of its top-level keys, in the record's order.

    ``keep`` lists the keys that stay on a page, ``leave_out`` those that go; a
    page in neither keeps every key. Values keep their delivered form (padded
    strings stay padded, ``"N/A"`` stays text).
    """
    def lists(of_pages: dict[int, list[str]]) -> F.Column:
        page = F.lit(None).cast("array<string>")
        for number, keys in of_pages.items():
            page = F.when(F.col("page") == number, F.array(*[F.lit(k) for k in keys])).otherwise(page)
        return page

    wanted, unwanted = lists(keep), lists(leave_out or {})
    fields = F.from_json("data_json", "map<string,variant>")
    stays = F.map_filter(fields, lambda k, _: F.coalesce(F.array_contains(wanted, k), F.lit(True))
                         & ~F.coalesce(F.array_contains(unwanted, k), F.lit(False)))
    untouched = wanted.isNull() & unwanted.isNull()
    r = records.select("trial_id", "page", "data_json", F.when(untouched, fields).otherwise(stays).alias("kept"))
    return r.select(
        "trial_id", "page",
        F.when(untouched, F.col("data_json")).otherwise(F.to_json("kept")).alias("data_json"),
        F.size("kept").cast("int").alias("n_keys"),
    )


# Reference statements of these jobs in DuckDB SQL, over views named after the input tables.

INGEST_PAGE_RECORDS_SQL = """
WITH valid AS (
  SELECT * FROM page_records WHERE data_json IS NOT NULL AND json_valid(data_json) AND json_type(data_json) = 'OBJECT'
),
latest AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY trial_id, page ORDER BY exported_at DESC) = 1),
counts AS (SELECT trial_id, page, COUNT(*) AS n_exports FROM page_records GROUP BY trial_id, page)
SELECT l.trial_id, l.page, l.data_json, l.exported_at, c.n_exports, CAST(len(json_keys(l.data_json)) AS INTEGER) AS n_keys
FROM latest l JOIN counts c USING (trial_id, page)
"""


# Key grammars of page records, tried in this order; a key that matches none is a trial-level value.
CORE_KEY = r"^Sample_(\d+)_(.+)$"
RATE_WORD_KEY = r"^(.+?):\s*N\s*(100%|Reduced)_(.+)$"
LABEL_METRIC_KEY = r"(?i)^(.+?@\s*(?:full|reduced)\s*n)_(.+)$"
LABEL_ONLY_KEY = r"(?i)^(.+?@\s*(?:full|reduced)\s*n)\s*$"


# A JSON string with the colon after it, if any, and then a number, if any. Strings are matched whole, so digits inside
# them never count; repetition is possessive, so long texts need no backtracking.
_STRING_THEN_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+"(?:\s*+:\s*+)?+)(-?+[0-9][0-9.eE+-]*+)?+'


def delivered_values(data_json: str) -> F.Column:
    """A record's values by key, numbers spelled as delivered (``4.40`` stays ``4.40``).

    Spark respells numbers that it reads as text, so they are put in quotes
    first: between two control characters that JSON text cannot hold, as a
    replacement cannot depend on what matched. Nested values are read from the
    unchanged record.
    """
    marked = F.regexp_replace(F.col(data_json), _STRING_THEN_NUMBER, "$1\x01$2\x02")
    quoted = F.regexp_replace(F.regexp_replace(marked, "\x01\x02", ""), "[\x01\x02]", '"')
    plain = F.from_json(data_json, "map<string,string>")
    nested = F.map_filter(plain, lambda k, v: v.rlike(r"^[\[{]"))
    return F.transform_values(F.from_json(quoted, "map<string,string>"),
                              lambda k, v: F.coalesce(F.try_element_at(nested, k), v))


def page_record_values(records: DataFrame) -> DataFrame:
    """Splits each page record into one row per key: treatment or core, metric, delivered text and number.

    Keys follow the page grammars ``Sample_<n>_<metric>``, ``<product>: N <100%|Reduced>_<metric>``,
    ``<treatment label>_<metric>`` and a bare treatment label; treatments come out canonical. Other
    keys are trial-level values with NULL treatment and core. ``position`` keeps the delivered order.
    """
    e = records.select(
        "trial_id", "page",
        F.posexplode(delivered_values("data_json")).alias("position", "key", "raw_value"),
    )
    k = F.col("key")
    is_core = k.rlike(CORE_KEY)
    is_rate_word = k.rlike(RATE_WORD_KEY)
    is_label_metric = k.rlike(LABEL_METRIC_KEY)
    is_label = k.rlike(LABEL_ONLY_KEY)
    rate_word = F.regexp_extract(k, RATE_WORD_KEY, 2)
    from_rate_word = F.concat(
        F.regexp_extract(k, RATE_WORD_KEY, 1), F.lit(" @ "),
        F.when(rate_word == "100%", F.lit("Full")).otherwise(F.lit("Reduced")), F.lit(" N"),
    )
    treatment = (
        F.when(is_core, F.lit(None))
        .when(is_rate_word, canonical_label(from_rate_word))
        .when(is_label_metric, canonical_label(F.regexp_extract(k, LABEL_METRIC_KEY, 1)))
        .when(is_label, canonical_label(F.regexp_extract(k, LABEL_ONLY_KEY, 1)))
    )
    metric = (
        F.when(is_core, F.regexp_extract(k, CORE_KEY, 2))
        .when(is_rate_word, F.regexp_extract(k, RATE_WORD_KEY, 3))
        .when(is_label_metric, F.regexp_extract(k, LABEL_METRIC_KEY, 2))
        .when(is_label, F.lit(None))
        .otherwise(k)
    )
    return e.select(
        "trial_id", "page", F.col("position").cast("int").alias("position"), "key",
        treatment.cast("string").alias("treatment"),
        F.when(is_core, F.regexp_extract(k, CORE_KEY, 1)).alias("sample_id"),
        metric.cast("string").alias("metric"),
        "raw_value",
        number_from_text("raw_value").alias("value"),
    )


# Figures shown on one page and the page they come from: shown page and key, source page and key pattern, tolerance.
SOIL_TOLERANCE = 0.051
NITROGEN_TOLERANCE = 0.5
SHOWN_FIGURES = {
    "nitrate_lb_ac": (3, "Nitrate (lb/ac)", 6, r"^Sample_\d+_nitrate_lb_ac$", SOIL_TOLERANCE),
    "weo_c_ppm": (3, "WEO C (ppm)", 6, r"^Sample_\d+_weo_c_ppm$", SOIL_TOLERANCE),
    "weo_n_ppm": (3, "WEO N (ppm)", 6, r"^Sample_\d+_weo_n_ppm$", SOIL_TOLERANCE),
    "c_n_ratio": (3, "C:N Ratio", 6, r"^Sample_\d+_c_n_ratio$", SOIL_TOLERANCE),
    "n_full_lb_ac": (1, "n_full_lb_ac", 5, "^UTC @ Full N_N_Total_lb_ac$", NITROGEN_TOLERANCE),
    "n_reduced_lb_ac": (1, "n_reduced_lb_ac", 5, "^UTC @ Reduced N_N_Total_lb_ac$", NITROGEN_TOLERANCE),
}


def reconcile_report_pages(records: DataFrame) -> DataFrame:
    """Per trial and figure: the value one page shows, the mean of its source values on another, and whether they agree.

    Soil figures are shown to one decimal, nitrogen to whole pounds. Values that
    hold no number count as absent; a figure needs both sides.
    """
    pages = sorted({p for shown, _, source, _, _ in SHOWN_FIGURES.values() for p in (shown, source)})
    e = records.where(F.col("page").isin(pages)).select(
        "trial_id", "page", F.explode(F.from_json("data_json", "map<string,string>")).alias("key", "raw"))
    e = e.withColumn("value", number_from_text("raw")).where(F.col("value").isNotNull())
    figure = shown = tolerance = F.lit(None)
    for name, (page, key, source, pattern, allowed) in SHOWN_FIGURES.items():
        is_shown = (F.col("page") == page) & (F.col("key") == key)
        figure = F.when(is_shown | ((F.col("page") == source) & F.col("key").rlike(pattern)), F.lit(name)).otherwise(figure)
        shown = F.when(is_shown, F.col("value")).otherwise(shown)
        tolerance = F.when(F.col("figure") == name, F.lit(allowed)).otherwise(tolerance)
    f = e.select("trial_id", figure.alias("figure"), "value", shown.alias("shown")).where(F.col("figure").isNotNull())
    g = f.groupBy("trial_id", "figure").agg(
        F.max("shown").alias("shown_value"), exact_mean(F.when(F.col("shown").isNull(), F.col("value"))).alias("source_value"))
    return g.where(F.col("shown_value").isNotNull() & F.col("source_value").isNotNull()).select(
        "*", (F.abs(F.col("shown_value") - F.col("source_value")) <= tolerance).alias("matches"))

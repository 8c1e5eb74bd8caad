"""Building model prompts for every trial page and report, as columns of DataFrames.

Per-page work (reading a prompt template, cutting it around the slot where a
record goes, tokenising a comparison template) happens once per page on the
small configuration table. Per-record work is then only string concatenation
inside the JVM, so building millions of prompts never leaves Spark's code
generation.
"""

from __future__ import annotations

import json
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope.functions.columns import is_json_object
from trialscope.operators.joins import bounded_broadcast
from trialscope.session import ship_package
from trialscope.operators.summaries import concat_summaries, with_sections
from trialscope.sources.configs import OK
from trialscope.sources.store import pin

# Prompt statuses before inference.
READY = "ready"
MISSING_CONFIG = "missing_config"
BAD_TEMPLATE = "bad_template"
MISSING_BENCHMARK = "missing_benchmark"
TOO_LONG = "too_long"

# Longest prompt or report context sent to a model, in characters.
MAX_PROMPT_CHARS = 100_000

# Report styles per summary kind, and the styles written from technical and sales sections only.
PAGE_STYLES = ("marketing", "marketing_quantified", "technical_brief")
COMPARATIVE_STYLES = ("marketing", "regional_position")
SALES_VIEW_STYLES = ("marketing", "marketing_quantified")

REPORT_SYSTEM_MESSAGE = (
    "You write field-trial reports for agronomists and sales teams. Use only the facts in the "
    "context; do not invent numbers."
)

_INPUT_DATA_PATH = "$.instructions_and_output_structure.input_data"
_SLOT = "__page_data_slot_" + uuid.uuid5(uuid.NAMESPACE_URL, "trialscope/page_data").hex + "__"


def _cut_prompt(prompt: str | None, metadata: str | None, thresholds: str | None) -> tuple[str | None, str | None]:
    """Sets the per-page keys of a prompt's ``input_data`` and cuts it where the page record goes."""
    if prompt is None or metadata is None:
        return None, None
    obj = json.loads(prompt)
    section = obj.get("instructions_and_output_structure") if isinstance(obj, dict) else None
    if not isinstance(section, dict) or not isinstance(section.get("input_data"), dict):
        return None, None
    meta = json.loads(metadata)
    input_data = dict(section["input_data"])
    input_data["page_data"] = _SLOT
    input_data["column_metadata"] = meta.get("column_metadata", []) if isinstance(meta, dict) else []
    if thresholds is not None:
        th = json.loads(thresholds)
        if th not in (None, {}, []):
            input_data["key_metrics_threshold_info"] = th
    section = dict(section, input_data=input_data)
    text = json.dumps(dict(obj, instructions_and_output_structure=section), ensure_ascii=False)
    prefix, suffix = text.split(json.dumps(_SLOT), 1)
    return prefix, suffix


@F.pandas_udf(T.StructType([T.StructField("prefix", T.StringType()), T.StructField("suffix", T.StringType())]))
def _prompt_parts(prompt: pd.Series, metadata: pd.Series, thresholds: pd.Series) -> pd.DataFrame:
    parts = [
        _cut_prompt(p, m, t)
        for p, m, t in zip(prompt.where(prompt.notna(), None), metadata.where(metadata.notna(), None),
                           thresholds.where(thresholds.notna(), None))
    ]
    return pd.DataFrame(parts, columns=["prefix", "suffix"])


def has_input_data(prompt_json: Column) -> Column:
    """Whether a prompt has an object at ``instructions_and_output_structure.input_data``."""
    v = F.variant_get(F.try_parse_json(prompt_json), _INPUT_DATA_PATH, "variant")
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def prompt_templates(configs: DataFrame) -> DataFrame:
    """Per page: status, and the prompt cut into the text before and after the page record."""
    ship_package(configs.sparkSession)
    c = configs.select(
        "page",
        F.when(F.col("status") != F.lit(OK), F.lit(MISSING_CONFIG))
        .when(~has_input_data(F.col("prompt_json")), F.lit(BAD_TEMPLATE))
        .otherwise(F.lit(READY)).alias("template_status"),
        "prompt_json", "metadata_json", "thresholds_json",
    )
    parts = _prompt_parts(
        F.when(F.col("template_status") == READY, F.col("prompt_json")),
        F.col("metadata_json"), F.col("thresholds_json"),
    )
    return c.select("page", "template_status", parts.alias("parts")).select(
        "page", "template_status", "parts.prefix", "parts.suffix"
    )


def structured_prompt(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Each trial page's prompt: the page template with the record, metadata and thresholds in ``input_data``."""
    t = bounded_broadcast(prompt_templates(configs))
    r = records.join(t, "page", "left")
    status = F.coalesce(F.col("template_status"), F.lit(MISSING_CONFIG))
    return r.select(
        "trial_id", "page", status.alias("status"),
        F.when(status == READY, F.concat("prefix", "data_json", "suffix")).alias("prompt_json"),
    )


def benchmark_documents(benchmarks: DataFrame) -> DataFrame:
    """Per (state, crop, page): the benchmarks as one flat JSON object with keys in code-point order.

    Site-wide values are keyed by metric, per-treatment values by
    ``<treatment>_<metric>``. A group's entries are bounded by its treatments
    times metrics.
    """
    key = F.when(F.col("treatment").isNull(), F.col("metric")).otherwise(
        F.concat(F.col("treatment"), F.lit("_"), F.col("metric"))
    )
    e = benchmarks.select("state", "crop", "page", key.alias("key"), "peer_value")
    g = e.groupBy("state", "crop", "page").agg(
        F.array_sort(F.collect_list(F.struct("key", "peer_value"))).alias("es")
    )
    return g.select(
        "state", "crop", "page",
        F.to_json(F.map_from_entries("es")).alias("benchmark_json"),
        F.size("es").cast("int").alias("n_keys"),
    )


def write_benchmark_documents(docs: DataFrame, path: str) -> None:
    """One text file per (state, crop, page) in a folder tree partitioned by them."""
    (docs.select("state", "crop", "page", "benchmark_json")
     .repartition("state", "crop", "page")
     .write.mode("overwrite").partitionBy("state", "crop", "page").text(path))


def read_benchmark_documents(spark, path: str) -> DataFrame:
    """Benchmark documents read back from their folder tree; missing or malformed files give no row."""
    raw = spark.read.schema("value string, state string, crop string, page int").text(path, wholetext=True)
    doc = F.regexp_replace("value", r"\n\z", "")
    parsed = raw.select("state", "crop", "page", doc.alias("benchmark_json")).where(
        is_json_object("benchmark_json")
    )
    return parsed.select(
        "state", "crop", "page", "benchmark_json",
        F.size(F.json_object_keys("benchmark_json")).cast("int").alias("n_keys"),
    )


def comparison_payload(records: DataFrame, trials: DataFrame, docs: DataFrame) -> DataFrame:
    """Each trial page's values paired with its state, crop and page benchmark document.

    There is one document per peer group and page, so they are broadcast while
    they fit: page records then need no shuffle on a key that few groups share.
    """
    docs = bounded_broadcast(pin(docs.select("state", "crop", "page", "benchmark_json")))
    r = records.select("trial_id", "page", "data_json").join(
        trials.select("trial_id", "state", "crop"), "trial_id", "left"
    )
    r = r.join(docs, ["state", "crop", "page"], "left")
    return r.select(
        "trial_id", "page", "state", "crop",
        F.col("data_json").alias("trial_data"),
        F.col("benchmark_json").alias("comparative_data"),
        F.col("benchmark_json").isNotNull().alias("has_benchmark"),
    )


COMPARISON_SLOTS = ("trial_data", "comparative_data")


def template_tokens(template: Column, slots: tuple[str, ...] = COMPARISON_SLOTS) -> Column:
    """A template split, left to right, into ``{slot}`` for each of ``slots``, escaped braces and literal text."""
    tokens = "|".join([*(rf"\{{{slot}\}}" for slot in slots), r"\{\{", r"\}\}", r"[^{}]+", "[{}]"])
    return F.regexp_extract_all(template, F.lit(tokens), 0)


def fill_template(tokens: Column, values: dict[str, Column]) -> Column:
    """Template text with its slots filled once; inserted text is never scanned again."""
    def fill(tok: Column) -> Column:
        text = F.when(tok == "{{", F.lit("{")).when(tok == "}}", F.lit("}"))
        for slot, value in values.items():
            text = text.when(tok == f"{{{slot}}}", value)
        return text.otherwise(tok)

    return F.array_join(F.transform(tokens, fill), "")


def comparison_prompt(payload: DataFrame, configs: DataFrame) -> DataFrame:
    """Each page's comparison template filled with the trial's values and its peer benchmarks."""
    templates = bounded_broadcast(configs.select(
        "page", template_tokens(F.col("comparison_template")).alias("tokens"),
        F.col("comparison_template").isNotNull().alias("has_template"),
    ))
    p = payload.join(templates, "page", "left")
    status = (
        F.when(~F.coalesce(F.col("has_template"), F.lit(False)), F.lit(MISSING_CONFIG))
        .when(F.col("comparative_data").isNull(), F.lit(MISSING_BENCHMARK))
        .otherwise(F.lit(READY))
    )
    return p.select(
        "trial_id", "page", status.alias("status"),
        F.when(status == READY, fill_template(F.col("tokens"), {s: F.col(s) for s in COMPARISON_SLOTS})).alias("prompt"),
    )


# Pages whose peer figures are all among the computed facts, so that they need no benchmark document.
PAGES_WITH_PEER_FACTS = (1, 5)
FACTS_HEADING = "\nComputed facts: "


def comparison_prompt_with_facts(payload: DataFrame, configs: DataFrame, facts: DataFrame) -> DataFrame:
    """:func:`comparison_prompt` with each trial page's computed facts, so that the model need not calculate.

    ``facts`` are the documents of :func:`trialscope.operators.facts.page_fact_documents`.
    They fill a template's ``{facts}`` slot, or follow the text of a template
    without one. Pages 1 and 5 are also ready without a benchmark document if
    there are facts.
    """
    slots = (*COMPARISON_SLOTS, "facts")
    templates = bounded_broadcast(configs.where("comparison_template is not null").select(
        "page", template_tokens(F.col("comparison_template"), slots).alias("tokens")))
    p = payload.join(templates, "page", "left").join(facts.select("trial_id", "page", "facts_json", "n_facts"),
                                                     ["trial_id", "page"], "left")
    n_facts = F.coalesce("n_facts", F.lit(0)).cast("long")
    status = (
        F.when(F.col("tokens").isNull(), F.lit(MISSING_CONFIG))
        .when(F.col("comparative_data").isNull() & ~(F.col("page").isin(*PAGES_WITH_PEER_FACTS) & (n_facts > 0)),
              F.lit(MISSING_BENCHMARK))
        .otherwise(F.lit(READY))
    )
    known = F.coalesce("facts_json", F.lit("{}"))
    text = fill_template(F.col("tokens"), {
        "trial_data": F.col("trial_data"), "comparative_data": F.coalesce("comparative_data", F.lit("{}")), "facts": known})
    whole = F.when(F.array_contains("tokens", "{facts}"), text).otherwise(F.concat(text, F.lit(FACTS_HEADING), known))
    return p.select("trial_id", "page", status.alias("status"), n_facts.alias("n_facts"),
                    F.when(status == READY, whole).alias("prompt"))


def styles_for(kind: str) -> tuple[str, ...]:
    return COMPARATIVE_STYLES if kind == "comparative" else PAGE_STYLES


def report_messages(task: Column, instruction: Column, context: Column, verdict: Column | None = None) -> Column:
    """The chat messages that ask for a report: a system message and the request as one JSON object."""
    user = F.to_json(F.struct(
        task.alias("task"), instruction.alias("instruction"), context.alias("context"),
        *([] if verdict is None else [verdict.alias("verdict")]),
    ), {"ignoreNullFields": "false"})
    return F.array(
        F.struct(F.lit("system").alias("role"), F.lit(REPORT_SYSTEM_MESSAGE).alias("content")),
        F.struct(F.lit("user").alias("role"), user.alias("content")),
    )


def report_task() -> Column:
    return F.concat(F.lit("Write the final report for trial "), F.col("trial_id"), F.lit("."))


def report_requests(summaries: DataFrame, styles: DataFrame, kind: str = "page",
                    verdicts: DataFrame | None = None) -> DataFrame:
    """Per trial and report style: the chat request that merges the trial's summaries into a report.

    Marketing styles are written from the technical and sales sections of each
    summary; the others from whole summaries. With ``verdicts``, the trial's
    computed verdict is part of the request. Each of the two contexts is put
    together once, whatever the number of styles that use it.
    """
    by_view: dict[str, list[str]] = {}
    for style in styles_for(kind):
        by_view.setdefault("sales_view" if style in SALES_VIEW_STYLES else "text", []).append(style)
    s = with_sections(summaries.where(F.col("kind") == kind)).withColumn("v", F.explode(F.array(*[
        F.struct(F.lit(view).alias("view"), F.coalesce(view, F.lit("")).alias("view_text")) for view in by_view])))
    ctx = concat_summaries(s.select("trial_id", "kind", "page_num", "file_name", "v.*"), "view_text",
                           by=("trial_id", "kind", "view"))
    chosen = F.create_map(*[x for view, names in by_view.items()
                            for x in (F.lit(view), F.array(*[F.lit(n) for n in names]))])
    ctx = ctx.withColumn("style", F.explode(chosen[F.col("view")]))
    ctx = ctx.join(bounded_broadcast(styles.select("style", "instruction")), "style", "left")
    if verdicts is not None:
        ctx = ctx.join(verdicts.select("trial_id", "verdict"), "trial_id", "left")
    messages = report_messages(report_task(), F.col("instruction"), F.col("text"),
                               None if verdicts is None else F.col("verdict"))
    extra = ["verdict"] if verdicts is not None else []
    return ctx.select(
        "trial_id", "style", "n_pages", "instruction", F.col("text").alias("context"), messages.alias("messages"),
        *extra,
    )


def prompt_size_guard(prompts: DataFrame, requests: DataFrame, max_chars: int = MAX_PROMPT_CHARS) -> DataFrame:
    """Length of every ready comparison prompt and report request, with a too-long flag."""
    p = prompts.where(F.col("status") == READY).select(
        F.lit("comparative").alias("kind"), "trial_id", "page", F.lit(None).cast("string").alias("style"),
        F.length("prompt").cast("long").alias("n_chars"),
    )
    r = requests.select(
        F.lit("report").alias("kind"), "trial_id", F.lit(None).cast("int").alias("page"), "style",
        (F.coalesce(F.length("instruction"), F.lit(0)) + F.coalesce(F.length("context"), F.lit(0)))
        .cast("long").alias("n_chars"),
    )
    both = p.unionByName(r)
    return both.withColumn("too_long", F.col("n_chars") > F.lit(max_chars))


"""Final reports for trials whose summaries don't fit one request.

A context that is too long is spread in page order over several requests. Their
replies, in the same order, are the next and shorter context, until one request
holds it. All trials go through a stage together, as one batch.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from trialscope.operators.summaries import PAGE_SEPARATOR
from trialscope.plans.inference import CLAIM_SIZE, Client, request_id, rows_at_a_time
from trialscope.plans.prompts import TOO_LONG, report_messages, report_task
from trialscope.plans.reports import LEDGER, answer_reports, replace_rows
from trialscope.session import ship_package
from trialscope.sources.store import materialize

MAX_CHARS = 8000


def share_out(context: str, room: int, separator: str = PAGE_SEPARATOR) -> list[str]:
    """Cuts a context at its separators into parts of at most ``room`` characters; only longer texts are cut inside."""
    parts: list[str] = []
    for text in context.split(separator):
        if parts and len(parts[-1]) + len(separator) + len(text) <= room:
            parts[-1] += separator + text
        else:
            parts += [text[i:i + room] for i in range(0, max(len(text), 1), room)]
    return parts


@F.pandas_udf(ArrayType(StringType()))
def _share_out(context: pd.Series, room: pd.Series) -> pd.Series:
    return pd.Series([share_out(c, r) for c, r in zip(context, room)], dtype=object)


def staged_report_batch(requests: DataFrame, primary: Client, fallback: Client, kind: str, table: str, scratch: str,
                        max_chars: int = MAX_CHARS) -> DataFrame:
    """One report per request of :func:`trialscope.plans.prompts.report_requests`, however long its context.

    Requests within ``max_chars`` (instruction and context) are sent unchanged.
    ``n_stages`` counts the stages sent and ``largest_request`` is the longest request
    sent. A part without a usable reply gives its status to the report.
    ``too_long`` remains only if the instruction leaves no room for a context, or
    if a stage's replies are no shorter than what they were written from.
    """
    ship_package(requests.sparkSession)
    verdict = F.col("verdict") if "verdict" in requests.columns else None
    instruction = F.coalesce(F.length("instruction"), F.lit(0))
    size = (instruction + F.length("context")).cast("long")
    key = ["trial_id", "style"]
    waiting = materialize(requests.withColumns({
        "context": F.coalesce("context", F.lit("")), "n_stages": F.lit(0), "largest_request": F.lit(None).cast("long"),
    }).drop("messages", "n_pages").withColumn("n_chars", size), f"{scratch}/0")
    settled, stage = [], 0
    result = [*key, "n_chars", "n_stages", "largest_request", "status", "text"]
    while not waiting.isEmpty():
        stage += 1
        no_room = (size > max_chars) & (instruction >= max_chars)
        settled.append(waiting.where(no_room).withColumns({
            "status": F.lit(TOO_LONG), "text": F.lit(None).cast("string")}).select(result))
        parts = F.when(size <= max_chars, F.array("context")).otherwise(_share_out("context", max_chars - instruction))
        sent = waiting.where(~no_room).select("*", F.posexplode(parts).alias("part", "part_context"), F.size(parts).alias("n"))
        task = F.when(F.col("n") == 1, report_task()).otherwise(F.format_string(
            "Merge part %d of %d of the summaries for trial %s into one shorter summary for the final report.",
            F.col("part") + 1, F.col("n"), "trial_id"))
        sent = sent.withColumn("messages", report_messages(task, F.col("instruction"), F.col("part_context"), verdict))
        with rows_at_a_time(requests.sparkSession, CLAIM_SIZE):  # contexts to be cut are the longest texts of all
            sent = materialize(sent.withColumn("request_id", request_id(F.to_json("messages"))), f"{scratch}/{stage}/sent")
        replies = answer_reports(sent.select("request_id", "messages").dropDuplicates(["request_id"]), primary, fallback,
                                 f"{table}/{LEDGER}", f"{scratch}/{stage}")
        answer = F.struct("part", "r_status", "r_text")
        length = (instruction + F.length("part_context")).cast("long")
        answers = sent.select(*key, "part", "request_id", length.alias("length")).join(replies, "request_id").groupBy(key).agg(
            F.array_sort(F.collect_list(answer)).alias("answers"), F.max("length").alias("longest"))
        failed = F.filter("answers", lambda a: a["r_status"] != "ok")
        texts = F.transform("answers", lambda a: a["r_text"])
        done = materialize(waiting.join(answers, key).withColumns({
            "n_stages": F.lit(stage), "largest_request": F.greatest("largest_request", "longest"),
            "last": F.size("answers") == 1, "failed": F.try_element_at(failed, F.lit(1))["r_status"],
            "replies": F.array_join(texts, PAGE_SEPARATOR)}), f"{scratch}/{stage}/done")
        shorter = F.length("replies") < F.length("context")
        status = F.coalesce("failed", F.when(F.col("last"), F.lit("ok")).when(~shorter, F.lit(TOO_LONG)))
        settled.append(done.withColumn("status", status).where("status is not null").withColumn(
            "text", F.when(F.col("status") == "ok", F.col("replies"))).select(result))
        waiting = done.where(status.isNull()).withColumn("context", F.col("replies")).select(waiting.columns)
    if not settled:
        settled = [waiting.withColumns({"status": F.lit(TOO_LONG), "text": F.lit("")}).select(result)]
    return replace_rows(reduce(DataFrame.unionByName, settled), table, scratch, kind=kind, source="stages")

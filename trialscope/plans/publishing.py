"""From settled model answers to the summary files that reports are written from, and back again when they age."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.operators.benchmarks import HARVEST_PAGE
from trialscope.operators.responses import outcome_aggregates, outcome_columns, with_content
from trialscope.operators.summaries import REPORT_PAGES
from trialscope.session import ship_package
from trialscope.sources.store import pin, replace_table, worker_file_system

KINDS = ("page", "comparative")


def publishable_summaries(responses: DataFrame) -> DataFrame:
    """The answer to publish for each trial, kind and page of the call log, or why there is none.

    Where several requests share a page, a usable answer comes first, then the
    one received last.
    """
    when = [F.coalesce(f"best_ok.{c}", f"best_any.{c}").alias(c) for c in ("received_at", "resp_id")]
    settled = with_content(responses).groupBy("request_id").agg(*outcome_aggregates()).select(*outcome_columns(), *when)
    mine = settled.where(F.col("kind").isin(*KINDS) & F.col("page").isin(*REPORT_PAGES))
    best = mine.groupBy("trial_id", "kind", "page").agg(F.max(F.struct(
        (F.col("status") == "ok").alias("usable"), "received_at", "resp_id", "request_id", "status", "text")).alias("v"))
    name = F.format_string("page%d_page_summary.txt", "page")
    folder = F.concat(F.lit("trial_id="), F.replace("trial_id", F.lit("/"), F.lit("%2F")))
    path = F.concat_ws("/", F.lit("summaries"), "kind", folder, name)
    return best.select("trial_id", "kind", "page", "v.request_id", "v.status",
                       F.when(F.col("v.usable"), path).alias("file_path"), "v.text")


def publish_summaries(responses: DataFrame, root: str, failures: str) -> DataFrame:
    """Writes every usable text as a UTF-8 file under ``root`` and the other pages to the ``failures`` table.

    A file takes the place of an earlier one in one step, so a reader never
    sees half a text, and running again adds none.
    """
    spark = responses.sparkSession
    ship_package(spark)
    chosen = pin(publishable_summaries(responses))
    fs, base = worker_file_system(spark, root)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, text in zip(batch["file_path"], batch["text"]):
                folder, name = f"{base}/{path}".rsplit("/", 1)
                fs.create_dir(folder, recursive=True)
                written = f"{folder}/.{name}-{uuid.uuid4().hex}"
                with fs.open_output_stream(written) as f:
                    f.write(text.encode("utf-8"))
                fs.move(written, f"{folder}/{name}")
            yield batch[["file_path"]]

    files = chosen.where("file_path is not null").select("file_path", "text")
    files.repartition("file_path").mapInPandas(write, "file_path string").count()
    replace_table(chosen.where("file_path is null").drop("file_path", "text"), failures)
    return chosen


def stale_summaries(summaries: DataFrame, records: DataFrame, measurements: DataFrame, plots: DataFrame,
                    groups: DataFrame) -> DataFrame:
    """Stored summaries older than their page record or, for comparisons, than their peers' latest readings.

    ``reasons`` names which: ``record``, ``peers`` or both.
    """
    stored = summaries.where(F.col("kind").isin(*KINDS) & F.col("page_num").isin(*REPORT_PAGES)).groupBy(
        "trial_id", "kind", F.col("page_num").alias("page")).agg(F.max("modified_at").alias("written_at"))
    loads = measurements.where(F.col("page") != HARVEST_PAGE).groupBy("trial_id", "page").agg(
        F.max("loaded_at").alias("at")).unionByName(plots.groupBy("trial_id").agg(F.max("loaded_at").alias("at")).select(
            "trial_id", F.lit(HARVEST_PAGE).alias("page"), "at"))
    peers = loads.join(groups, "trial_id").groupBy("state", "crop", "page").agg(F.max("at").alias("group_at"))
    s = stored.join(records.select("trial_id", "page", F.col("exported_at").alias("record_at")), ["trial_id", "page"], "left")
    s = s.join(groups, "trial_id", "left").join(peers, ["state", "crop", "page"], "left").withColumn(
        "peers_at", F.when(F.col("kind") == "comparative", F.col("group_at")))
    reasons = F.array_compact(F.array(*[
        F.when(F.col(f"{what}_at") > F.col("written_at"), F.lit(what)) for what in ("record", "peers")]))
    return s.select("trial_id", "kind", "page", "written_at", "record_at", "peers_at", reasons.alias("reasons")).where(
        F.size("reasons") > 0)

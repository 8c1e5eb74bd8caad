"""Answers with unsupported figures are held back; long reports are merged in stages without losing a summary.

All prompts, figures and replies are made up for the tests.
"""

from __future__ import annotations

import json
import re
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from trialscope.operators.summaries import PAGE_SEPARATOR
from trialscope.plans import staged_reports
from trialscope.plans.prompts import report_messages, report_task
from trialscope.sources.store import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Repeats:
    """Replies with the prompt itself."""

    def __call__(self, messages):
        return 200, json.dumps({"choices": [{"message": {"content": messages[-1]["content"]}}]})


class Condenses:
    """Replies with the marks ``#n`` of its context, or as told by a word in it."""

    def __call__(self, messages):
        context = json.loads(messages[-1]["content"])["context"]
        if "BROKEN" in context:
            return 500, "no"
        text = context if "WORDY" in context else " ".join(re.findall(r"#\d+;", context))
        return 200, json.dumps({"choices": [{"message": {"content": text}}]})


def requests(spark, contexts, instruction="Write."):
    rows = [(trial, "brief", len(texts), instruction, PAGE_SEPARATOR.join(texts)) for trial, texts in contexts.items()]
    df = spark.createDataFrame(rows, "trial_id string, style string, n_pages int, instruction string, context string")
    return df.withColumn("messages", report_messages(report_task(), F.col("instruction"), F.col("context")))


def test_long_reports_are_merged_in_stages(spark, scratch):
    filler = "é" * 90
    texts = {
        "short": ["#1; a", "#2; b"],
        "long": [f"#{i}; {filler}" for i in range(9)],
        "one page": [f"{filler * 3} #1; {filler * 3} #2;"],
        "many": [f"#{i}; {filler}" for i in range(40)],
        "broken": [f"#1; {filler}", f"BROKEN {filler}", f"#3; {filler}", filler],
        "wordy": [f"WORDY {filler}"] * 5,
        "empty": [filler] * 5,
    }
    out = staged_reports.staged_report_batch(requests(spark, texts), Condenses(), Condenses(), "page", f"{scratch}/reports",
                                             f"{scratch}/run", max_chars=300)
    got = {r.trial_id: r for r in out.collect()}
    assert len(got) == out.count() == len(texts)
    for name, r in got.items():
        assert r.n_chars == len("Write.") + len(PAGE_SEPARATOR.join(texts[name]))
        assert r.largest_request <= 300
    assert (got["short"].status, got["short"].n_stages, got["short"].largest_request) == ("ok", 1, got["short"].n_chars)
    for name, marks in (("short", 3), ("long", 9), ("one page", 3), ("many", 40)):
        first = 0 if name in ("long", "many") else 1
        assert got[name].status == "ok" and re.findall(r"\d+", got[name].text) == [str(i) for i in range(first, marks)]
    assert got["long"].n_stages == 2 and got["many"].n_stages > 2
    assert {n: (got[n].status, got[n].text) for n in ("broken", "wordy", "empty")} == {
        "broken": ("model_error", None), "wordy": ("too_long", None), "empty": ("empty", None)}
    stored = read_table(spark, f"{scratch}/reports")
    assert {(r.trial_id, r.kind, r.source, r.status) for r in stored.collect()} == {
        (n, "page", "stages", r.status) for n, r in got.items()}


def test_contexts_are_cut_a_few_at_a_time(spark, scratch, monkeypatch):
    """Thousands of long contexts at once would fill a Python worker's memory."""
    seen, write = {}, staged_reports.materialize

    def noted(df, path, *args):
        seen[path.rsplit("/", 1)[1]] = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
        return write(df, path, *args)

    monkeypatch.setattr(staged_reports, "materialize", noted)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    staged_reports.staged_report_batch(requests(spark, {"t": ["some text"]}), Condenses(), Condenses(), "page",
                                       f"{scratch}/reports", f"{scratch}/run", max_chars=300)
    assert seen["sent"] <= 100
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_instruction_without_room_for_a_context(spark, scratch):
    out = staged_reports.staged_report_batch(requests(spark, {"t": ["some text"]}, "x" * 300), Condenses(), Condenses(), "page",
                                             f"{scratch}/reports", f"{scratch}/run", max_chars=300)
    assert [tuple(r) for r in out.select("status", "n_stages", "largest_request", "text").collect()] == [
        ("too_long", 0, None, None)]


def test_sharing_out_loses_nothing():
    texts = ["a" * n for n in (3, 0, 50, 7, 7, 20, 1)]
    parts = staged_reports.share_out("|".join(texts), 20, "|")
    assert max(map(len, parts)) <= 20
    assert "".join(parts).replace("|", "") == "".join(texts) and parts[0] == "aaa|"

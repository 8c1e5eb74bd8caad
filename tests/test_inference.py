"""Batch model calls: one row per request, failures as rows, fallback only on exceptions, no resends.

The clients and messages below are made up for the tests; no network is used.
"""

from __future__ import annotations

import hashlib
import json
import os
import sys
import time
from pyspark import cloudpickle


# Workers cannot import this test module, so its clients travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class CountingClient:
    """Records each call as a file (calls happen in worker processes) and behaves by a marker in the prompt."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, messages):
        text = messages[-1]["content"]
        with open(os.path.join(self.folder, hashlib.md5(text.encode()).hexdigest() + "-" + os.urandom(4).hex()), "w"):
            pass
        if "RAISE" in text:
            raise RuntimeError("boom")
        if "E500" in text:
            return 500, '{"error": "internal"}'
        return 200, json.dumps({"choices": [{"message": {"content": f" reply to {text} "}}]})


class AlwaysRaises:
    def __call__(self, messages):
        raise ConnectionError("down")


def calls(folder):
    return len(os.listdir(folder))


class DiesOnce:
    """Ends its worker process during the call for ``die``, the first time only."""

    def __init__(self, folder: str):
        self.count = CountingClient(folder)

    def __call__(self, messages):
        reply = self.count(messages)
        if messages[-1]["content"] == "die":
            os._exit(1)
        return reply


class RaisesAtLength:
    def __call__(self, messages):
        raise ValueError("e" * 5000)


class DiesAtSixth:
    """Ends its worker process in the sixth call."""

    def __init__(self, folder: str):
        self.count = CountingClient(folder)

    def __call__(self, messages):
        time.sleep(0.05)
        reply = self.count(messages)
        if calls(self.count.folder) == 6:
            os._exit(1)
        return reply


def test_report_run_writes_from_fresh_summaries_and_resends_nothing(spark, scratch, data_dir):
    from trialscope import jobs
    from trialscope.operators.summaries import PAGE_SEPARATOR

    root = os.path.join(data_dir, "sf0.001")
    data = f"{scratch}/data"  # a folder of its own, so no other test's stored answers count
    os.symlink(root, data)
    os.makedirs(f"{scratch}/calls")
    client = CountingClient(f"{scratch}/calls")
    rows = jobs.trial_report_run(spark, data, client, client).collect()
    got = {(r.trial_id, r.kind, r.style): r for r in rows}
    trials = {r.trial_id for r in jobs.ingest_page_records(spark, data).select("trial_id").distinct().collect()}
    assert len(got) == len(rows) == 5 * len(trials) and {t for t, _, _ in got} == trials
    ready: dict = {}
    for r in jobs.structured_prompt(spark, data).where("status = 'ready'").collect():
        ready.setdefault(r.trial_id, []).append(r.page)
    for (trial, kind, style), r in got.items():
        if kind == "page":
            assert (r.n_ready, r.pages_used) == (len(ready.get(trial, [])), sorted(ready.get(trial, [])))
        assert (r.status == "no_summaries") == (not r.pages_used) and (r.text is not None) == (r.status == "ok")
        if r.status == "ok" and style == "technical_brief":
            context = json.loads(r.text.removeprefix("reply to "))["context"]
            assert context.count(PAGE_SEPARATOR) == len(r.pages_used) - 1
    assert any(r.status == "ok" for r in rows)
    sent = calls(f"{scratch}/calls")
    again = jobs.trial_report_run(spark, data, client, client).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows)) and calls(f"{scratch}/calls") == sent


def test_retry_stores_answers_and_asks_once(spark, scratch, data_dir):
    from trialscope import jobs

    data = f"{scratch}/data"
    os.symlink(os.path.join(data_dir, "sf0.001"), data)
    os.makedirs(f"{scratch}/calls")
    client = CountingClient(f"{scratch}/calls")
    first = jobs.retry_failed_requests(spark, data, client).collect()
    answered = [r for r in first if r.status == "ok"]
    assert answered and calls(f"{scratch}/calls") == len(answered)
    assert len({r.request_id for r in first}) == len(first) == jobs.pending_model_requests(spark, data).count()
    assert sorted(map(str, jobs.retry_failed_requests(spark, data, client).collect())) == sorted(map(str, first))
    assert calls(f"{scratch}/calls") == len(answered)

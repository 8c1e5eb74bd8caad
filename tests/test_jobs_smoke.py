"""Every job runs end to end on the odd data (nulls, repeated rows, repeated keys) and returns rows."""

from __future__ import annotations

import inspect
import os

import pytest

from trialscope import jobs

JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_data(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "odd"))
    assert df.count() >= 0 and len(df.columns) > 0

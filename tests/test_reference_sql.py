"""Each job with a reference SQL statement returns exactly the statement's rows, in DuckDB, at sf0.01 and on odd data."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from trialscope import jobs
from trialscope.sources.tables import TABLE_NAMES, table_path
from trialscope.sql import reference_sql

# Jobs whose stored variant is what the reference statement describes.
JOB_FOR = {"trial_nitrogen_stance": jobs.write_trial_nitrogen_stance, "peer_average": jobs.export_peer_average_json,
           "build_peer_benchmarks": jobs.write_peer_benchmarks, "current_trials": jobs.upsert_current_trials,
           "ingest_page_records": jobs.store_page_records, "validate_plots": jobs.store_validated_plots}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, (list, tuple)) else str(x)) for x in row)


def duck(root: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    rel = con.sql(sql)
    rows = rel.select(*[f'"{c}"' for c in columns]).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    job = JOB_FOR.get(name, getattr(jobs, name))
    df = job(spark, root)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = duck(root, reference_sql()[name], df.columns)
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:3]

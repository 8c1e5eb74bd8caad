"""Stored tables, incremental refresh and streams: round trips, refresh equals rebuild, restart-safe streams."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from trialscope import jobs
from trialscope.plans import prompts
from trialscope.sources import store
from trialscope.sources.tables import Tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_benchmark_documents_round_trip(spark, sf001, scratch):
    docs = prompts.benchmark_documents(jobs.build_peer_benchmarks(spark, sf001))
    prompts.write_benchmark_documents(docs, f"{scratch}/docs")
    back = prompts.read_benchmark_documents(spark, f"{scratch}/docs")
    parsed = F.to_json(F.from_json("benchmark_json", "map<string,double>"))
    assert _rows(back.select("state", "crop", "page", parsed, "n_keys")) == _rows(
        docs.select("state", "crop", "page", parsed, "n_keys"))
    bad = f"{scratch}/docs/state=ZZ/crop=Corn/page=1"
    os.makedirs(bad)
    with open(os.path.join(bad, "part-00000.txt"), "w") as fh:
        fh.write("{not json")  # deliberately corrupted for the test
    again = prompts.read_benchmark_documents(spark, f"{scratch}/docs")
    assert again.count() == back.count() and again.where(F.col("state") == "ZZ").count() == 0


def _split_table(spark, sf001, name, folder, order_col):
    """Writes a table as two Parquet files in arrival order, for a stream to read in two runs."""
    df = Tables(spark, sf001).__getattr__(name)
    cut = df.selectExpr(f"percentile_approx({order_col}, 0.5)").first()[0]
    first = df.where(F.col(order_col) <= cut)
    second = df.where(F.col(order_col) > cut)
    return first, second


def test_stored_tables_are_stable_on_rerun(spark, sf001):
    first = _rows(jobs.upsert_current_trials(spark, sf001))
    assert first == _rows(jobs.upsert_current_trials(spark, sf001))
    assert first == _rows(jobs.current_trials(spark, sf001))
    records = _rows(jobs.store_page_records(spark, sf001))
    assert records == _rows(jobs.store_page_records(spark, sf001))
    assert records == _rows(jobs.ingest_page_records(spark, sf001))


def test_stored_trials_hold_one_row_each_and_count_versions_across_runs(spark, scratch):
    from trialscope.sources.tables import SCHEMAS

    def registry_of(*versions):
        rows = [tuple({"trial_id": t, "state": s, "updated_at": dt.datetime(2025, 1, d)}.get(f.name)
                      for f in SCHEMAS["trials"].fields) for t, s, d in versions]
        spark.createDataFrame(rows, SCHEMAS["trials"]).write.mode("overwrite").parquet(f"{scratch}/trials.parquet")

    registry_of(("A", "ia", 1), ("A", "ne", 2), ("B", "il", 5))
    jobs.upsert_current_trials(spark, scratch)
    registry_of(("A", "mn", 3), ("A", "ne", 2), ("B", "wi", 4))
    got = jobs.upsert_current_trials(spark, scratch).select("trial_id", "state", "n_versions")
    assert _rows(got) == [("A", "MN", 3), ("B", "IL", 2)]
    stored = store.read_table(spark, f"{store.store_root(spark, scratch)}/current_trials")
    assert sorted(r.trial_id for r in stored.collect()) == ["A", "B"]


def test_stopped_update_leaves_the_old_table_whole(spark, scratch, monkeypatch):
    path = f"{scratch}/table"
    assert store.read_table(spark, path) is None
    store.replace_table(spark.range(3), path)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(store, "_publish", stop)  # as if the job ended just before the switch
        with pytest.raises(KeyboardInterrupt):
            store.update_table(spark, path, lambda old: old.union(spark.range(3, 4)))
    assert _rows(store.read_table(spark, path)) == [(0,), (1,), (2,)]
    new = store.update_table(spark, path, lambda old: old.union(spark.range(3, 4)))
    assert _rows(new) == _rows(store.read_table(spark, path)) == [(0,), (1,), (2,), (3,)]


def test_writers_at_the_same_time_lose_no_update(spark, scratch):
    path, turns = f"{scratch}/table", []
    store.replace_table(spark.range(1), path)

    def slow(old):
        turns.append(old.count())
        if len(turns) == 1:  # another writer is faster
            store.update_table(spark, path, lambda rows: rows.union(spark.range(5, 6)))
        return old.union(spark.range(9, 10))

    assert _rows(store.update_table(spark, path, slow)) == [(0,), (5,), (9,)] and turns == [1, 2]


def test_repeated_updates_remove_their_own_old_versions_only(spark, scratch):
    path, mine = f"{scratch}/table", []
    first = store.replace_table(spark.range(1), path)
    for n in range(2, 5):
        last = store.update_table(spark, path, lambda _, n=n: spark.range(n), superseded=mine)
    assert (first.count(), last.count(), len(os.listdir(f"{path}/_data"))) == (1, 4, 2)


def test_plot_validation_splits_every_plot_once(spark, sf001):
    from trialscope.sources.store import store_root

    failing = jobs.store_validated_plots(spark, sf001)
    base = store_root(spark, sf001)
    clean = spark.read.parquet(f"{base}/plots_clean")
    plots = Tables(spark, sf001).plots
    assert failing.count() + clean.count() == plots.count()
    assert failing.join(clean, "plot_id", "inner").count() == 0
    assert failing.where(F.size("reasons") == 0).count() == 0

"""Physical-plan properties: pushed filters, pruned scans, broadcast dimensions, no Python in analytics."""

from __future__ import annotations

import pytest

from trialscope import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_peer_filter_reaches_the_scan(spark, sf001):
    p = plan(jobs.filter_peers(spark, sf001))
    assert "PushedFilters: [IsNotNull(state), IsNotNull(crop), EqualTo(state,MN), EqualTo(crop,Corn)]" in p
    p = plan(jobs.peer_average(spark, sf001))
    assert "EqualTo(state,MN)" in p and "ReadSchema: struct<state:string,crop:string,full_rate:double,reduced_rate:double,pct_diff:double>" in p


def test_scans_read_only_needed_columns(spark, sf001):
    p = plan(jobs.control_rates(spark, sf001))
    assert "ReadSchema: struct<trial_id:string,rate_class:string,is_control:boolean,n_rate:double>" in p
    p = plan(jobs.site_average(spark, sf001))
    assert "unit" not in p.split("ReadSchema:")[1].split(">")[0] and "lab:" not in p


@pytest.mark.parametrize("name", ["product_effect", "gap_vs_target", "check_length", "tissue_by_treatment_facts"])
def test_dimension_tables_are_broadcast(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert "BroadcastExchange" in p


@pytest.mark.parametrize("name", [
    "trial_nitrogen_stance", "build_peer_benchmarks", "gap_vs_peers", "delta_vs_control", "product_win_rate",
    "nutrient_totals", "model_response_outcomes", "concat_summaries", "comparison_prompt", "to_page_records",
    "peer_percentile_rank", "trial_scorecard", "select_sections", "data_quality_report",
])
def test_analytics_stay_in_the_jvm(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in p


def test_reading_deduplication_is_a_hash_aggregate(spark, sf001):
    p = plan(jobs.Context(spark, sf001).current())
    assert "HashAggregate" in p and "SortAggregate" not in p


@pytest.mark.parametrize("name", ["current_measurements", "classify_by_threshold", "limiting_factor", "screen_readings"])
def test_whole_readings_are_not_sorted_by_input_split(spark, data_dir, name, monkeypatch):
    from trialscope.operators import registry

    made = []
    build = registry.current_readings
    monkeypatch.setattr(jobs.reg, "current_readings", lambda rows: made.append(build(rows)) or made[-1])
    getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    before_shuffle = plan(made[0]).split("Exchange")[-1]
    assert "REPARTITION_BY_NUM" in before_shuffle and "Sort" not in before_shuffle


def test_more_readings_are_sorted_by_more_tasks(spark, data_dir, monkeypatch):
    from trialscope.operators import registry

    readings = jobs.Tables(spark, f"{data_dir}/sf0.001").measurements
    monkeypatch.setattr(registry, "READINGS_PER_TASK", 50, raising=False)
    tasks = -(-readings.count() // 50)
    assert tasks > 8 and f"{tasks}), REPARTITION_BY_NUM" in plan(registry.current_readings(readings))

"""Analyses over all trials, published summaries and stale ones, against plain-Python versions of the same rules."""

from __future__ import annotations

import collections
import json
import math
import os
import random
import statistics

import pytest

from trialscope import jobs
from trialscope.operators.summaries import REPORT_PAGES
from trialscope.sources.store import read_table, store_root
from trialscope.sources.summaries import list_summary_folder, load_summary_files
from trialscope.sources.tables import Tables

# 97.5 percent quantiles of Student's t for 1, 2, 3 and 9 degrees of freedom, from printed tables.
T_975 = {1: 12.706205, 2: 4.302653, 3: 3.182446, 9: 2.262157}


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def close(a, b, places=1e-6):
    return a is None and b is None or a is not None and b is not None and math.isclose(a, b, rel_tol=places, abs_tol=places)


def test_yield_drivers_match_plain_ranks(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    trials = {r.trial_id: r for r in jobs.current_trials(spark, folder).collect()}
    size = {(r.state, r.crop, r.page, r.metric): r.n_trials
            for r in jobs.build_peer_benchmarks(spark, folder).where("treatment is null").collect()}
    gaps = collections.defaultdict(dict)
    for r in jobs.gap_vs_peers(spark, folder).collect():
        t = trials[r.trial_id]
        if r.gap_pct is not None and size[t.state, t.crop, r.page, r.metric] > 1:
            gaps[t.crop, r.page, r.metric][r.trial_id] = round(r.gap_pct, 6)

    def ranked(values):
        return [sum(v < x for v in values) + (values.count(x) + 1) / 2 for x in values]

    want = {}
    for (crop, page, metric), found in gaps.items():
        harvest = gaps[crop, 16, "yield_bu_ac"]
        ids = sorted(found.keys() & harvest.keys())
        if (page, metric) == (16, "yield_bu_ac") or not ids:
            continue
        a, b = (ranked([x[i] for i in ids]) for x in (found, harvest))
        varied = len(ids) > 2 and len(set(a)) > 1 and len(set(b)) > 1
        want[crop, page, metric] = len(ids), statistics.correlation(a, b) if varied else None
    got = {(r.crop, r.page, r.metric): (r.n_trials, r.rank_correlation) for r in jobs.yield_drivers(spark, folder).collect()}
    assert got.keys() == want.keys() and got
    assert all(got[k][0] == want[k][0] and close(got[k][1], want[k][1], 1e-9) for k in want)


def test_readings_far_from_the_crop_are_set_apart(spark, root):
    crops = {r.trial_id: r.crop for r in jobs.current_trials(spark, root).collect()}
    groups = collections.defaultdict(list)
    for r in jobs.current_measurements(spark, root).collect():
        if r.value is not None and math.isfinite(r.value):
            groups[r.page, r.metric, crops.get(r.trial_id)].append(r)
    got = jobs.screen_readings(spark, root).collect()
    assert {(r.page, r.metric, r.crop) for r in got} == groups.keys() and len(got) == len(groups)
    outside = 0
    for r in got:
        values = [x.value for x in groups[r.page, r.metric, r.crop]]
        n_trials = len({x.trial_id for x in groups[r.page, r.metric, r.crop]})
        median = statistics.median(values)
        spread = statistics.median(abs(v - median) for v in values)
        assert (r.n_readings, r.n_trials) == (len(values), n_trials) and close(r.median, median) and close(r.spread, spread)
        if spread == 0 or n_trials < 10:
            assert (r.low_limit, r.high_limit, r.n_outside) == (None, None, 0)
            continue
        width = 3.5 * spread / 0.6745
        assert close(r.low_limit, median - width) and close(r.high_limit, median + width)
        assert r.n_outside == sum(abs(v - median) > width + 1e-6 for v in values)
        outside += r.n_outside
    store = store_root(spark, root)
    quarantine, clean = (read_table(spark, f"{store}/readings_{name}") for name in ("quarantine", "clean"))
    assert quarantine.count() == outside and clean.count() + outside == sum(map(len, groups.values()))
    assert quarantine.where("value between low_limit and high_limit").count() == 0


def test_regional_requests_hold_all_pooled_results(spark, root):
    groups = collections.Counter((r.state, r.crop) for r in jobs.current_trials(spark, root).collect() if r.state and r.crop)
    verdicts = {r.trial_id: r.verdict for r in jobs.overall_verdict(spark, root).collect()}
    effects = jobs.yield_effect_across_trials(spark, root).where("state is not null").collect()
    drivers = jobs.yield_drivers(spark, root).collect()
    got = jobs.regional_report_batch(spark, root).collect()
    assert {(r.state, r.crop): r.n_trials for r in got} == groups and {r.status for r in got} == {"ok"}
    place = {r.trial_id: (r.state, r.crop) for r in jobs.current_trials(spark, root).collect()}
    for r in got:
        facts = json.loads(r.facts_json)
        assert list(facts) == ["yield_effect_across_trials", "nitrogen_replacement_value", "yield_drivers", "verdicts"]
        here = {e.treatment: e for e in effects if (e.state, e.crop) == (r.state, r.crop)}
        assert {f["treatment"]: f["ci_low"] for f in facts["yield_effect_across_trials"]} == pytest.approx(
            {t: e.ci_low for t, e in here.items()})
        assert len(facts["yield_drivers"]) == sum(d.crop == r.crop for d in drivers)
        assert facts["verdicts"] == {v: sum(verdicts.get(t) == v for t, p in place.items() if p == (r.state, r.crop))
                                     for v in ("Above Average", "In Line", "Below Average")}


def test_published_summaries_read_back_as_they_were_logged(spark, root):
    got = jobs.publish_summaries(spark, root).collect()
    log = [r for r in jobs.model_response_outcomes(spark, root).collect() if r.kind != "report" and r.page in REPORT_PAGES]
    answered = {(r.trial_id, r.kind, r.page) for r in log if r.status == "ok"}
    assert {(r.trial_id, r.kind, r.page) for r in got} == {(r.trial_id, r.kind, r.page) for r in log}
    assert len(got) == len({(r.trial_id, r.kind, r.page) for r in log})
    assert {(r.trial_id, r.kind, r.page) for r in got if r.status == "ok"} == answered
    store = store_root(spark, root)
    folder = f"{store}/published/summaries"
    for _ in range(2):
        files = load_summary_files(list_summary_folder(spark, folder)).collect()
        texts = {(r.trial_id, r.kind, r.page_num): r.text for r in files}
        assert len(files) == len(answered)
        assert texts == {(r.trial_id, r.kind, r.page): r.text.replace("\r\n", "\n") for r in got if r.status == "ok"}
        jobs.publish_summaries(spark, root)  # again: replaces files, adds none
    assert read_table(spark, f"{store}/unpublished").count() == len(got) - len(answered)


def test_stale_summaries_are_found_and_written_again(spark, root):
    t = Tables(spark, root)
    groups = {r.trial_id: (r.state, r.crop) for r in jobs.current_trials(spark, root).collect()}
    records = {(r.trial_id, r.page): r.exported_at for r in jobs.ingest_page_records(spark, root).collect()}
    latest = {}
    rows = [(r.trial_id, r.page, r.loaded_at) for r in t.measurements.select("trial_id", "page", "loaded_at").collect()]
    for trial, page, at in rows + [(r.trial_id, 16, r.loaded_at) for r in t.plots.select("trial_id", "loaded_at").collect()]:
        place = groups.get(trial, (None, None))
        if None not in place:
            latest[place, page] = max(latest.get((place, page), at), at)
    written = {}
    for r in jobs.load_summary_files(spark, root).collect():
        if r.page_num in REPORT_PAGES:
            key = r.trial_id, r.kind, r.page_num
            written[key] = max(written.get(key, r.modified_at), r.modified_at)
    want = {}
    for (trial, kind, page), at in written.items():
        record = records.get((trial, page))
        peers = latest.get((groups.get(trial), page)) if kind == "comparative" else None
        reasons = [name for name, when in (("record", record), ("peers", peers)) if when is not None and when > at]
        if reasons:
            want[trial, kind, page] = at, record, peers, reasons
    got = {(r.trial_id, r.kind, r.page): r for r in jobs.refresh_stale_summaries(spark, root).collect()}
    assert {k: (r.written_at, r.record_at, r.peers_at, r.reasons) for k, r in got.items()} == want and want
    assert all((r.status == "no_record") == (r.record_at is None) and (r.text is None) == (r.status != "ok") for r in got.values())

"""Worked examples and edge cases of the analytics operators, on rows the tests build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trialscope.functions.columns import canonical_label, number_from_text, page_number, round_half_away, strip_text
from trialscope.operators import benchmarks as bm
from trialscope.operators import facts, fertilizer, readings, registry, thresholds
from trialscope.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 5, 1)


def frame(spark, name, rows):
    """Rows given as dicts; missing columns are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def readings_of(spark, trial, page, metric, values, treatment=None, raw=False):
    out = []
    for i, v in enumerate(values):
        out.append({"trial_id": trial, "page": page, "metric": metric, "treatment": treatment,
                    "sample_id": f"S{i}", "lab": "lab", "unit": "u", "sampled_at": T0, "loaded_at": T0,
                    "value": None if raw else v, "raw_value": v if raw else None})
    return out


def test_canonical_label_laws(spark):
    labels = ["NX-L@Reduced N", "  nx-l @ reduced n ", "UTC @ FULL N", "UTC@Full N", "odd label ", None,
              "A @ Full N @ x"]
    df = spark.createDataFrame([(x,) for x in labels], "l string")
    once = [r[0] for r in df.select(canonical_label("l")).collect()]
    assert once == ["NX-L @ Reduced N", "NX-L @ Reduced N", "UTC @ Full N", "UTC @ Full N", "odd label", None,
                    "A @ Full N @ x"]
    twice = [r[0] for r in df.select(canonical_label(canonical_label("l"))).collect()]
    assert twice == once


def test_column_helpers(spark):
    df = spark.createDataFrame(
        [(" 4.40", "x_page3_page_summary.txt", "  a b\n\t"), ("N/A", "page09_page_summary.txt", ""),
         ("<LOD", "notes.txt", " "), ("", "page10_page_summary.txt", "x")],
        "raw string, name string, t string",
    )
    rows = df.select(number_from_text("raw"), page_number("name"), strip_text("t")).collect()
    assert [r[0] for r in rows] == [4.4, None, None, None]
    assert [r[1] for r in rows] == [3, 9, 9999, 10]
    assert [r[2] for r in rows] == ["a b", "", "", "x"]
    r = spark.createDataFrame([(59.575,), (60.15,), (-23.53,), (30982.8333,)], "v double")
    assert [x[0] for x in r.select(round_half_away("v", 1)).collect()] == [59.6, 60.2, -23.5, 30982.8]


def test_site_average_spread_and_display(spark):
    rows = (readings_of(spark, "A", 6, "nitrate_lb_ac", [58.1, 58.5, 63.9, 57.8])
            + readings_of(spark, "A", 6, "weo_n_ppm", [51.8, 60.5, 60.7, 67.6])
            + readings_of(spark, "A", 6, "c_n_ratio", [6.4, 5.5, 4.2, 4.8])
            + readings_of(spark, "A", 7, "stand_plants_ac", ["30889", "31264", "30952", "30451", "31139", "31202"],
                          raw=True))
    current = registry.current_measurements(frame(spark, "measurements", rows))
    avg = {r.metric: r for r in readings.site_average(current).collect()}
    assert avg["nitrate_lb_ac"].mean_value == pytest.approx(59.575)
    assert avg["weo_n_ppm"].mean_value == pytest.approx(60.15)
    assert avg["c_n_ratio"].mean_value == pytest.approx(5.225)
    assert avg["stand_plants_ac"].mean_value == pytest.approx(30982.8333, abs=1e-3)
    shown = {r.metric: r.d for r in readings.site_average(current).select(
        "metric", round_half_away("mean_value", 1).alias("d")).collect()}
    assert shown["nitrate_lb_ac"] == 59.6 and shown["weo_n_ppm"] == 60.2 and shown["c_n_ratio"] == 5.2
    spread = {r.metric: r for r in readings.measurement_spread(current).collect()}
    assert spread["nitrate_lb_ac"].value_range == pytest.approx(6.1)
    assert spread["c_n_ratio"].value_range == pytest.approx(2.2)
    assert spread["stand_plants_ac"].value_range == 813.0
    assert spread["stand_plants_ac"].range_pct_of_mean == pytest.approx(2.62, abs=0.005)


def test_current_measurements_keeps_latest_load(spark):
    base = {"trial_id": "A", "page": 10, "metric": "n_pct", "treatment": "utc @ full n", "sample_id": "T1",
            "lab": "l", "unit": "%", "sampled_at": T0}
    rows = [dict(base, value=4.0, loaded_at=T0), dict(base, value=4.0, loaded_at=T0),
            dict(base, value=5.0, loaded_at=T0 + dt.timedelta(days=40), treatment="UTC@Full N")]
    cur = registry.current_measurements(frame(spark, "measurements", rows)).collect()
    assert len(cur) == 1 and cur[0].value == 5.0 and cur[0].treatment == "UTC @ Full N"


def _means(spark, rows):
    return readings.treatment_means(registry.current_measurements(frame(spark, "measurements", rows)))


def test_delta_effect_and_top_treatment(spark):
    rows = []
    for label, v in [("UTC @ Full N", 14.0 - 14.0), ("UTC @ Reduced N", 14.0), ("A @ Reduced N", 11.0),
                     ("B @ Reduced N", 19.0), ("OS @ Full N", 16.0)]:
        rows += readings_of(spark, "T", 9, "fresh_weight_g", [v], treatment=label)
    means = _means(spark, rows)
    th = frame(spark, "thresholds", [{"page": 9, "metric": "fresh_weight_g", "higher_is_better": True}])
    crops = spark.createDataFrame([("T", "Corn")], "trial_id string, crop string")
    effects = {r.treatment: r for r in readings.product_effect(means, crops, th).collect()}
    assert effects["B @ Reduced N"].delta == 5.0 and effects["B @ Reduced N"].effect == "better"
    assert effects["A @ Reduced N"].effect == "worse"
    assert effects["OS @ Full N"].control_value == 0.0 and effects["OS @ Full N"].delta_pct is None
    assert "UTC @ Reduced N" not in effects
    top = readings.top_treatment(means).collect()
    assert [(r.treatment, r.value) for r in top] == [("B @ Reduced N", 19.0)]
    deltas = {r.treatment: r for r in readings.delta_vs_control(means).collect()}
    assert deltas["UTC @ Full N"].delta == 0.0 and deltas["UTC @ Full N"].delta_pct is None


def test_top_treatment_ties_go_to_smaller_label(spark):
    rows = (readings_of(spark, "T", 10, "n_pct", [4.47], treatment="S @ Full N")
            + readings_of(spark, "T", 10, "n_pct", [4.47], treatment="B @ Full N")
            + readings_of(spark, "T", 10, "n_pct", [None], treatment="Z @ Full N"))
    top = readings.top_treatment(_means(spark, rows), k=5).collect()
    assert [(r.rank, r.treatment) for r in top] == [(1, "B @ Full N"), (2, "S @ Full N")]


def test_threshold_classes_and_limiting_factor(spark):
    rows = []
    for metric, v in [("n_pct", "4.40"), ("p_pct", "0.41"), ("k_pct", "1.47"), ("s_pct", " 0.29")]:
        rows += [{"trial_id": "T", "page": 4, "metric": metric, "raw_value": v, "lab": "l", "unit": "%",
                  "sampled_at": T0, "loaded_at": T0}]
    cur = registry.current_measurements(frame(spark, "measurements", rows))
    th = frame(spark, "thresholds", [
        {"page": 4, "metric": "n_pct", "crop": "Corn", "low": 3.5, "high": 4.2, "higher_is_better": True},
        {"page": 4, "metric": "n_pct", "crop": None, "low": 1.0, "high": 9.0, "higher_is_better": True},
        {"page": 4, "metric": "p_pct", "crop": None, "low": 0.3, "high": 0.5, "higher_is_better": True},
        {"page": 4, "metric": "k_pct", "crop": None, "low": 1.75, "high": 2.5, "higher_is_better": True},
        {"page": 4, "metric": "s_pct", "crop": None, "low": 0.2, "high": 0.29, "higher_is_better": True},
    ])
    crops = spark.createDataFrame([("T", "Corn")], "trial_id string, crop string")
    c = thresholds.classify_by_threshold(cur.select("trial_id", "page", "metric", "value"), crops, th)
    got = {r.metric: r["class"] for r in c.collect()}
    assert got == {"n_pct": "high", "p_pct": "sufficient", "k_pct": "deficient", "s_pct": "sufficient"}
    assert [r.metric for r in thresholds.limiting_factor(c).collect()] == ["k_pct"]


def test_rating_labels(spark):
    rows = []
    for n, v in [("n", "2.6"), ("p", "3.0"), ("k", "4.0"), ("s", "N/A")]:
        rows += [{"trial_id": "T", "page": 3, "metric": f"{n}_rating_score", "raw_value": v, "lab": "l",
                  "unit": "", "sampled_at": T0, "loaded_at": T0}]
    cur = registry.current_measurements(frame(spark, "measurements", rows))
    got = {r.nutrient: r.label for r in thresholds.rating_label(cur).collect()}
    assert got == {"N": "Low", "P": "Medium", "K": "High", "S": "No Rating"}


def test_yield_facts_against_both_controls(spark):
    plots = frame(spark, "plots", [
        {"plot_id": 1, "trial_id": "T", "treatment": "UTC @ Full N", "yield_bu_ac": 275.0, "moisture_pct": 27.1},
        {"plot_id": 2, "trial_id": "T", "treatment": "UTC @ Reduced N", "yield_bu_ac": 275.0, "moisture_pct": 26.3},
        {"plot_id": 3, "trial_id": "T", "treatment": "g @ reduced n", "yield_bu_ac": 274.0, "moisture_pct": 26.6},
    ])
    gaps = spark.createDataFrame([], "trial_id string, page int, metric string, gap_pct double")
    got = {r.treatment: r for r in facts.yield_facts(plots, gaps).collect()}
    g = got["G @ Reduced N"]
    assert g.yield_vs_full == -1.0 and g.yield_vs_same_rate == -1.0 and g.yield_range == 1.0
    assert g.moisture_vs_full == pytest.approx(-0.5) and g.moisture_vs_same_rate == pytest.approx(0.3)
    assert got["UTC @ Reduced N"].yield_vs_same_rate is None


def test_fertilizer_totals_range_and_uniformity(spark):
    rows, app = [], 0
    for treatment, first in [("UTC @ Full N", 90.0), ("UTC @ Reduced N", 50.0)]:
        for fert, n in [("UAN 28-0-0", first), ("DAP 18-46-0", 18.0), ("AMS", 12.0), ("MAP", 46.0), ("ATS", 4.0)]:
            app += 1
            rows.append({"app_id": app, "trial_id": "T", "treatment": treatment, "fertilizer": fert, "nutrient": "n",
                         "lb_ac": n, "applied_at": T0, "loaded_at": T0})
        for nut, amount in [("P", 86.0), ("K", 80.0), ("S", 15.0)]:
            app += 1
            rows.append({"app_id": app, "trial_id": "T", "treatment": treatment, "fertilizer": "mix",
                         "nutrient": nut, "lb_ac": amount, "applied_at": T0, "loaded_at": T0})
    rows.append(dict(rows[0]))
    apps = frame(spark, "applications", rows)
    totals = {r.treatment: r for r in fertilizer.nutrient_totals(apps).collect()}
    assert totals["UTC @ Full N"].n_lb == 170.0 and totals["UTC @ Reduced N"].n_lb == 130.0
    ranges = {r.fertilizer: r for r in fertilizer.fertilizer_rate_range(apps).collect()}
    assert ranges["UAN 28-0-0"].reduction_lb_ac == -40.0 and ranges["UAN 28-0-0"].was_cut
    assert [f for f, r in ranges.items() if r.was_cut] == ["UAN 28-0-0"]
    uniform = fertilizer.baseline_uniformity(fertilizer.nutrient_totals(apps)).collect()[0]
    assert uniform.all_uniform and uniform.n_treatments == 2


def test_gap_vs_target_and_verdict(spark):
    values = spark.createDataFrame([("T", 7, "stand_plants_ac", 30982.83)], "trial_id string, page int, metric string, value double")
    th = frame(spark, "thresholds", [{"page": 7, "metric": "stand_plants_ac", "crop": "Corn", "target": 35500.0,
                                      "higher_is_better": True}])
    crops = spark.createDataFrame([("T", "Corn")], "trial_id string, crop string")
    g = bm.gap_vs_target(values, crops, th).collect()[0]
    assert g.gap_pct == pytest.approx(-12.72, abs=0.005) and g.below_target
    gaps = spark.createDataFrame(
        [("T", 16, "yield_bu_ac", 10.0), ("T", 6, "nitrate_lb_ac", 2.0), ("T", 10, "n_pct", None), ("T", 4, "x", 99.0)],
        "trial_id string, page int, metric string, gap_pct double")
    v = bm.overall_verdict(gaps).collect()[0]
    assert v.n_metrics == 2 and v.score == pytest.approx(6.0) and v.verdict == "Above Average"


def test_percentile_rank_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    plots, trials = [], []
    for t in range(300):
        state = "IA" if t < 250 else "MN"
        trials.append({"trial_id": f"T{t}", "state": state, "crop": "corn", "county": "c", "grower_name": "g",
                       "field_name": "f", "reduced_product": "p", "season": 2025, "trial_name": "n",
                       "updated_at": T0})
        for p in range(3):
            y = float(rnd.choice([150, 175, 200])) if t % 5 == 0 else round(rnd.uniform(100, 250), 1)
            plots.append({"plot_id": t * 10 + p, "trial_id": f"T{t}", "yield_bu_ac": y})
    pl, tr = frame(spark, "plots", plots), frame(spark, "trials", trials)
    got = {r.trial_id: r for r in bm.peer_percentile_rank(pl, registry.trial_groups(tr), buckets=8).collect()}
    means = {}
    for p in plots:
        means.setdefault(p["trial_id"], []).append(p["yield_bu_ac"])
    means = {k: sum(v) / len(v) for k, v in means.items()}
    for t, m in means.items():
        peers = [x for k, x in means.items() if k != t and (int(k[1:]) < 250) == (int(t[1:]) < 250)]
        exact = sum(1 for x in peers if x < m - 1e-9) / len(peers)
        assert got[t].pct_rank == pytest.approx(exact, abs=0.02)
        assert got[t].n_peer_trials == len(peers) + 1

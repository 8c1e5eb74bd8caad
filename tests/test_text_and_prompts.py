"""Summary files, sections, concatenation, call-log settlement and prompt building, on rows the tests build.

All summary texts, chat replies and prompts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from trialscope.operators import records, responses, summaries
from trialscope.plans import prompts
from trialscope.sources.configs import load_page_configs, load_styles
from trialscope.sources.summaries import NoSummaryFiles, load_summary_files
from trialscope.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 12, 1)


def frame(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def files(spark, entries):
    rows = []
    for i, (trial, kind, name, content, *later) in enumerate(entries):
        rows.append({"file_path": f"summaries/{kind}/trial_id={trial}/{name}", "trial_id": trial, "kind": kind,
                     "file_name": name, "content": content, "size_bytes": len(content),
                     "modified_at": T0 + dt.timedelta(minutes=i + (later[0] if later else 0))})
    return frame(spark, "summary_files", rows)


def test_load_order_and_concatenate(spark):
    listing = files(spark, [
        ("007", "page", "page10_page_summary.txt", "ten"),
        ("007", "page", "page9_page_summary.txt", "nine\r\nsecond line\r\n  "),
        ("007", "page", "notes.txt", "notes"),
        ("007", "page", "x_page3_page_summary.txt", "three"),
        ("007", "page", "page1_page_summary.TXT", "ignored"),
        ("007", "page", "page16_page_summary.txt", " \n\t "),
        ("007", "page", "page1_page_summary.txt", "old one"),
        ("007", "page", "page1_page_summary.txt", "one", 100),
    ])
    loaded = load_summary_files(listing)
    rows = {r.file_name: r for r in loaded.collect()}
    assert rows["page9_page_summary.txt"].text == "nine\nsecond line"
    assert rows["page1_page_summary.txt"].text == "one"
    assert rows["notes.txt"].page_num == 9999 and rows["x_page3_page_summary.txt"].page_num == 3
    assert rows["page16_page_summary.txt"].text == "" and "page1_page_summary.TXT" not in rows
    assert {r.trial_id for r in loaded.collect()} == {"007"}
    c = summaries.concat_summaries(loaded).collect()[0]
    assert c.page_order == [1, 3, 9, 10, 16, 9999] and c.n_pages == 6
    sep = summaries.PAGE_SEPARATOR
    assert c.text == sep.join(["one", "three", "nine\nsecond line", "ten", "", "notes"])
    preview = summaries.report_preview(summaries.concat_summaries(loaded), chars=5).collect()[0]
    assert preview.preview == "one\n\n" and preview.truncated and preview.n_chars == len(c.text)
    coverage = {(r.page, r.has_empty_file) for r in summaries.summary_coverage(loaded).collect()}
    assert coverage == {(4, False), (5, False), (6, False), (7, False), (16, True)}


def test_no_summary_files_is_an_error(spark):
    with pytest.raises(NoSummaryFiles):
        load_summary_files(files(spark, [("1", "page", "page1_page_summary.TXT", "x")]))


def test_sections(spark):
    text = ("intro line\n  ground truth: facts here\nmore facts\nTechnical Understanding: tech\n"
            "Sales Takeaway:\n sell it \nGround Truth: second copy ignored")
    plain = "no headings at all"
    only_gt = "Ground Truth: just this"
    df = spark.createDataFrame([("t", "page", "a", text), ("t", "page", "b", plain), ("t", "page", "c", only_gt)],
                               "trial_id string, kind string, file_name string, text string")
    got = {r.file_name: r for r in summaries.select_sections(df).collect()}
    a = got["a"]
    assert a.ground_truth == "facts here\nmore facts" and a.technical_understanding == "tech"
    assert a.sales_takeaway == "sell it" and a.unsectioned is None
    assert a.sales_view == "Technical Understanding:\ntech\n\nSales Takeaway:\nsell it"
    assert got["b"].unsectioned == plain and got["b"].sales_view == plain and got["b"].ground_truth is None
    assert got["c"].sales_view is None and got["c"].ground_truth == "just this"


def test_call_log_outcomes(spark):
    def chat(text):
        return json.dumps({"choices": [{"message": {"role": "assistant", "content": text}}]})

    rows = []

    def log(rid, attempt, status, body, transport="primary", minute=0, resp=None):
        rows.append({"resp_id": resp or len(rows) + 1, "request_id": rid, "trial_id": "T", "kind": "page", "page": 1,
                     "transport": transport, "attempt": attempt, "http_status": status, "body": body,
                     "received_at": T0 + dt.timedelta(minutes=minute)})

    log("r1", 1, 500, '{"error": "x"}')
    log("r1", 2, 200, chat("  Error bars overlap; fine text \n"), minute=1)
    log("r1", 2, 200, chat("  Error bars overlap; fine text \n"), minute=1, resp=2)
    log("r2", 1, 200, chat("ok text"))
    log("r2", 2, 429, '{"error": "rate"}', minute=5)
    log("r3", 1, 200, '{"choices": []}')
    log("r4", 1, None, "Error: connection reset")
    log("r5", 1, 200, '{"predictions": [{"content": " p "}]}')
    log("r6", 1, 200, "plain words", transport="fallback")
    log("r7", 1, 200, '{"output": 5}')
    got = {r.request_id: r for r in responses.model_response_outcomes(frame(spark, "model_responses", rows)).collect()}
    assert got["r1"].status == "ok" and got["r1"].text == "Error bars overlap; fine text" and got["r1"].attempts == 2
    assert got["r2"].status == "ok" and got["r2"].text == "ok text"
    assert got["r3"].status == "empty" and got["r3"].text is None
    assert got["r4"].status == "model_error"
    assert got["r5"].text == "p" and got["r6"].text is None and got["r6"].status == "empty"
    assert got["r7"].status == "empty"
    pending = {r.request_id for r in responses.pending_model_requests(frame(spark, "model_responses", rows)).collect()}
    assert pending == {"r3", "r4", "r6", "r7"}


CONFIGS = [
    ("pages/page1/page1_prompt.json",
     '{"role": "x", "instructions_and_output_structure": {"task": "t", "input_data": {"notes": "n"}}, "z": 1}'),
    ("pages/page1/page1_column_metadata.json", '{"other": 1}'),
    ("pages/page1/page1_metrics.json", "{}"),
    ("pages/page1/page1_comparison_template.txt",
     "A {trial_data} B {comparative_data} C {{literal}} 100% {{{trial_data}}}"),
    ("pages/page1/page1_settings.json", '{"min_words": 2, "max_words": 3}'),
    ("pages/page3/page3_prompt.json", '{"instructions_and_output_structure": {"task": "t"}}'),
    ("pages/page3/page3_column_metadata.json", '{"column_metadata": [{"name": "a"}]}'),
    ("pages/page3/page3_metrics_threshold.json", '{"metrics": [1]}'),
    ("pages/page3/page3_metrics.json", "{bad"),
    ("pages/page4/page4_prompt.json", '{"instructions_and_output_structure": {"input_data": {}}}'),
    ("pages/page4/page4_column_metadata.json", "{}"),
    ("pages/page4/page4_metrics.json", "{bad"),
    ("pages/page5/page5_prompt.json", ""),
    ("pages/README.md", "x"),
    ("styles/marketing_prompt.txt", "  Sell.\n"),
]


def config_frame(spark):
    return frame(spark, "config_files", [{"file_path": p, "content": c, "modified_at": T0} for p, c in CONFIGS])


def test_page_configs(spark):
    got = {r.page: r for r in load_page_configs(config_frame(spark)).collect()}
    assert set(got) == {1, 3, 4, 5}
    assert got[1].status == "ok" and got[1].thresholds_json == "{}" and got[1].min_words == 2
    assert got[3].status == "ok" and got[3].thresholds_json == '{"metrics": [1]}'
    assert got[4].status == "bad_json" and got[4].prompt_json is None
    assert got[5].status == "missing_config" and got[5].comparison_template is None
    assert [tuple(r) for r in load_styles(config_frame(spark)).collect()] == [("marketing", "Sell.")]


def test_structured_and_comparison_prompts(spark):
    configs = load_page_configs(config_frame(spark))
    recs = spark.createDataFrame(
        [("T", 1, '{"b": " 4.40", "a": "N/A", "x": "{comparative_data} 50%"}'), ("T", 3, '{"a": 1}'),
         ("T", 4, '{"a": 1}'), ("T", 9, '{"a": 1}')],
        "trial_id string, page int, data_json string",
    )
    sp = {r.page: r for r in prompts.structured_prompt(recs, configs).collect()}
    assert sp[3].status == "bad_template" and sp[4].status == "missing_config" and sp[9].status == "missing_config"
    doc = json.loads(sp[1].prompt_json)
    inner = doc["instructions_and_output_structure"]["input_data"]
    assert inner["page_data"] == {"b": " 4.40", "a": "N/A", "x": "{comparative_data} 50%"}
    assert inner["column_metadata"] == [] and inner["notes"] == "n" and "key_metrics_threshold_info" not in inner
    assert doc["z"] == 1
    payload = recs.selectExpr("trial_id", "page", "data_json AS trial_data",
                              "CASE WHEN page = 1 THEN '{\"m\": 2}' END AS comparative_data")
    cp = {r.page: r for r in prompts.comparison_prompt(payload, configs).collect()}
    assert cp[1].status == "ready"
    assert cp[1].prompt == ('A {"b": " 4.40", "a": "N/A", "x": "{comparative_data} 50%"} B {"m": 2} '
                            'C {literal} 100% {{"b": " 4.40", "a": "N/A", "x": "{comparative_data} 50%"}}')
    assert cp[9].status == "missing_config" and cp[9].prompt is None


def test_select_page_fields_keeps_order_and_text(spark):
    recs = spark.createDataFrame([("T", 1, '{"c": 1, "b": " 4.40", "a": "N/A", "d": 4.40}'), ("T", 2, '{"z": 1}')],
                                 "trial_id string, page int, data_json string")
    got = {r.page: r for r in records.select_page_fields(recs, {1: ["a", "b", "d", "missing"]}).collect()}
    assert list(json.loads(got[1].data_json).items()) == [("b", " 4.40"), ("a", "N/A"), ("d", 4.4)]
    assert got[1].n_keys == 3 and got[2].data_json == '{"z": 1}'


def test_ingest_keeps_latest_valid_export(spark):
    rows = [("T", 1, '{"a": 1}', T0), ("T", 1, "{bad", T0 + dt.timedelta(days=1)), ("T", 1, None, T0),
            ("T", 3, "[1]", T0), ("T", 1, '{"a": 2, "b": 3}', T0 - dt.timedelta(days=1))]
    df = frame(spark, "page_records", [dict(zip(["trial_id", "page", "data_json", "exported_at"], r)) for r in rows])
    got = records.ingest_page_records(df).collect()
    assert len(got) == 1 and got[0].data_json == '{"a": 1}' and got[0].n_exports == 4 and got[0].n_keys == 1
    reasons = sorted(r.reason for r in records.quarantined_page_records(df).collect())
    assert reasons == ["not_json_object", "not_json_object", "null"]


def test_page_record_values_split_keys(spark):
    recs = spark.createDataFrame([
        ("T", 5, '{"trial_code": "X", "UTC @ Full N_N_Total_lb_ac": 170, "nx-l@reduced n_P_Total_lb_ac": " 86"}'),
        ("T", 6, '{"Sample_2_nitrate_lb_ac": 58.1, "Sample_10_ID": "S-10"}'),
        ("T", 7, '{"NX-S @ Reduced N": "31264", "UTC@Full N ": "N/A"}'),
        ("T", 16, '{"NX-D1: N 100%_yield_bu_ac": 274, "UTC: N Reduced_moisture_pct": 26.3}'),
    ], "trial_id string, page int, data_json string")
    got = {(r.page, r.key): r for r in records.page_record_values(recs).collect()}
    r = got[(5, "UTC @ Full N_N_Total_lb_ac")]
    assert (r.treatment, r.sample_id, r.metric, r.value) == ("UTC @ Full N", None, "N_Total_lb_ac", 170.0)
    r = got[(5, "nx-l@reduced n_P_Total_lb_ac")]
    assert (r.treatment, r.metric, r.raw_value, r.value) == ("NX-L @ Reduced N", "P_Total_lb_ac", " 86", 86.0)
    r = got[(5, "trial_code")]
    assert (r.treatment, r.sample_id, r.metric, r.value, r.position) == (None, None, "trial_code", None, 0)
    assert (got[(6, "Sample_2_nitrate_lb_ac")].sample_id, got[(6, "Sample_2_nitrate_lb_ac")].metric) == ("2", "nitrate_lb_ac")
    assert got[(6, "Sample_10_ID")].metric == "ID"
    assert (got[(7, "NX-S @ Reduced N")].treatment, got[(7, "NX-S @ Reduced N")].metric) == ("NX-S @ Reduced N", None)
    assert got[(7, "UTC@Full N ")].treatment == "UTC @ Full N" and got[(7, "UTC@Full N ")].value is None
    r = got[(16, "NX-D1: N 100%_yield_bu_ac")]
    assert (r.treatment, r.metric, r.value) == ("NX-D1 @ Full N", "yield_bu_ac", 274.0)
    assert got[(16, "UTC: N Reduced_moisture_pct")].treatment == "UTC @ Reduced N"

"""Jobs checked against brute-force computations in Python at sf0.01 (approximate quantiles, page records)."""

from __future__ import annotations

import json
import os
import math

from trialscope import jobs
from trialscope.operators import registry
from trialscope.sources.tables import Tables


def test_quartiles_within_allowed_rank_error(spark, sf001):
    got = {(r.state, r.crop): r for r in jobs.peer_yield_quantiles(spark, sf001).collect()}
    groups = {r.trial_id: (r.state, r.crop) for r in registry.trial_groups(Tables(spark, sf001).trials).collect()}
    values: dict[tuple, list[float]] = {}
    for r in Tables(spark, sf001).plots.select("trial_id", "yield_bu_ac").collect():
        if r.yield_bu_ac is not None and r.trial_id in groups:
            values.setdefault(groups[r.trial_id], []).append(r.yield_bu_ac)
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key].n_plots == n
        for q, v in ((0.25, got[key].p25), (0.5, got[key].p50), (0.75, got[key].p75)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, (key, q, v)
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in positions), (key, q, v, positions, n)


def test_page_records_match_readings(spark, sf001):
    current = registry.current_measurements(Tables(spark, sf001).measurements).collect()
    want: dict[tuple, dict] = {}
    for r in current:
        key = "|".join(x or "" for x in (r.treatment, r.sample_id, r.metric))
        want.setdefault((r.trial_id, r.page), {})[key] = r.value
    got = jobs.to_page_records(spark, sf001).collect()
    assert len(got) == len(want)
    for r in got:
        pairs = json.loads(r.data_json, object_pairs_hook=list)
        keys = [k for k, _ in pairs]
        assert keys == sorted(keys)
        assert len(keys) == len(set(keys)) == r.n_keys
        expected = want[(r.trial_id, r.page)]
        assert dict(pairs).keys() == expected.keys()
        for k, v in pairs:
            e = expected[k]
            assert (v is None and e is None) or math.isclose(v, e, rel_tol=0, abs_tol=0)


HEADINGS = ("Ground Truth:", "Technical Understanding:", "Sales Takeaway:")


def _sections_by_hand(text: str):
    """Plain-Python reading of the section rule: headings start a line after spaces or tabs, case-insensitive."""
    lines = text.split("\n")
    found = {}
    current = None
    for line in lines:
        stripped = line.lstrip(" \t")
        hit = next((h for h in HEADINGS if stripped.lower().startswith(h.lower())), None)
        if hit is not None:
            current = hit if hit not in found else None
            if current is not None:
                found[current] = [stripped[len(hit):]]
            continue
        if current is not None:
            found[current].append(line)
    ws = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
    sections = {h: "\n".join(v).strip(ws) for h, v in found.items()}
    if not sections:
        return None, None, None, text, text
    parts = [f"{h}\n{sections[h]}" for h in HEADINGS[1:] if h in sections]
    return (sections.get(HEADINGS[0]), sections.get(HEADINGS[1]), sections.get(HEADINGS[2]), None,
            "\n\n".join(parts) if parts else None)


def test_sections_match_hand_reading(spark, sf001):
    loaded = {(r.trial_id, r.kind, r.file_name): r.text for r in jobs.load_summary_files(spark, sf001).collect()}
    got = jobs.select_sections(spark, sf001).collect()
    assert len(got) == len(loaded)
    for r in got:
        want = _sections_by_hand(loaded[(r.trial_id, r.kind, r.file_name)])
        assert (r.ground_truth, r.technical_understanding, r.sales_takeaway, r.unsectioned, r.sales_view) == want


def test_selected_fields_keep_order_and_values(spark, sf001):
    records = {(r.trial_id, r.page): r.data_json for r in jobs.ingest_page_records(spark, sf001).collect()}
    setup = {"trial_name", "state", "n_full_lb_ac", "n_reduced_lb_ac", "n_diff_lb_ac", "n_pct_diff"}
    lab_details = {"trial_code", "lab", "sample_depth", "results_received"}
    for r in jobs.select_page_fields(spark, sf001).collect():
        pairs = json.loads(records[(r.trial_id, r.page)], object_pairs_hook=list)
        keep = [(k, v) for k, v in pairs if (r.page != 1 or k in setup) and (r.page != 6 or k not in lab_details)]
        assert json.loads(r.data_json, object_pairs_hook=list) == keep and r.n_keys == len(keep)


def _fill_by_hand(template: str, trial: str, comparative: str) -> str:
    out, i = [], 0
    while i < len(template):
        for token, value in (("{trial_data}", trial), ("{comparative_data}", comparative), ("{{", "{"), ("}}", "}")):
            if template.startswith(token, i):
                out.append(value)
                i += len(token)
                break
        else:
            out.append(template[i])
            i += 1
    return "".join(out)


def test_facts_stand_in_the_prompts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    templates = {r.page: r.comparison_template for r in jobs.load_page_configs(spark, root).collect()}
    payload = {(r.trial_id, r.page): r for r in jobs.comparison_payload(spark, root).collect()}
    facts = {(r.trial_id, r.page): r for r in jobs.page_fact_documents(spark, root).collect()}
    got = jobs.comparison_prompt_with_facts(spark, root).collect()
    assert len(got) == len(payload)
    for r in got:
        p, f, template = payload[r.trial_id, r.page], facts.get((r.trial_id, r.page)), templates.get(r.page)
        assert r.n_facts == (f.n_facts if f else 0)
        if template is None:
            assert (r.status, r.prompt) == ("missing_config", None)
        elif p.comparative_data is None and not (r.page in (1, 5) and f):
            assert (r.status, r.prompt) == ("missing_benchmark", None)
        else:
            text, found = r.prompt.split("\nComputed facts: ")
            assert r.status == "ready" and text == _fill_by_hand(template, p.trial_data, p.comparative_data or "{}")
            assert json.loads(found).keys() == (json.loads(f.facts_json) if f else {}).keys()
    stance = {r.trial_id: r.gap_lb for r in jobs.trial_nitrogen_stance(spark, root).collect()}
    ready = [r for r in got if r.page == 1 and r.status == "ready" and stance[r.trial_id] is not None]
    assert ready
    for r in ready:
        stated = json.loads(r.prompt.split("\nComputed facts: ")[1])["trial_nitrogen_stance"][0]["gap_lb"]
        assert abs(stated - stance[r.trial_id]) < 1e-9


def test_facts_fill_their_own_slot_once(spark):
    from trialscope.plans import prompts

    # Made-up data that looks like a slot.
    payload = spark.createDataFrame([("T", 1, '{"a":"{facts}"}', None), ("U", 3, "{}", None)],
                                    "trial_id string, page int, trial_data string, comparative_data string")
    configs = spark.createDataFrame([(1, "{facts} for {trial_data} {{x}} {comparative_data}")],
                                    "page int, comparison_template string")
    facts = spark.createDataFrame([("T", 1, '{"gap":1.5}', 1)], "trial_id string, page int, facts_json string, n_facts long")
    got = prompts.comparison_prompt_with_facts(payload, configs, facts).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == [
        ("T", 1, "ready", 1, '{"gap":1.5} for {"a":"{facts}"} {x} {}'), ("U", 3, "missing_config", 0, None)]


def test_prompts_match_hand_built(spark, sf001):
    configs = {r.page: r for r in jobs.load_page_configs(spark, sf001).collect()}
    payload = {(r.trial_id, r.page): r for r in jobs.comparison_payload(spark, sf001).collect()}
    for r in jobs.comparison_prompt(spark, sf001).collect():
        p, c = payload[(r.trial_id, r.page)], configs.get(r.page)
        if c is None or c.comparison_template is None:
            assert r.status == "missing_config"
        elif p.comparative_data is None:
            assert r.status == "missing_benchmark"
        else:
            assert r.status == "ready" and r.prompt == _fill_by_hand(c.comparison_template, p.trial_data, p.comparative_data)
    records = {(r.trial_id, r.page): r.data_json for r in jobs.ingest_page_records(spark, sf001).collect()}
    for r in jobs.structured_prompt(spark, sf001).collect():
        c = configs.get(r.page)
        if r.status != "ready":
            continue
        doc = json.loads(r.prompt_json)
        template = json.loads(c.prompt_json)
        inner = doc["instructions_and_output_structure"]["input_data"]
        assert inner["page_data"] == json.loads(records[(r.trial_id, r.page)])
        meta = json.loads(c.metadata_json)
        assert inner["column_metadata"] == (meta.get("column_metadata", []) if isinstance(meta, dict) else [])
        th = json.loads(c.thresholds_json) if c.thresholds_json is not None else None
        if th in (None, {}, []):
            assert inner.get("key_metrics_threshold_info") == template["instructions_and_output_structure"]["input_data"].get(
                "key_metrics_threshold_info")
        else:
            assert inner["key_metrics_threshold_info"] == th
        for k, v in template["instructions_and_output_structure"]["input_data"].items():
            if k not in ("page_data", "column_metadata", "key_metrics_threshold_info"):
                assert inner[k] == v
        assert {k: v for k, v in doc.items() if k != "instructions_and_output_structure"} == {
            k: v for k, v in template.items() if k != "instructions_and_output_structure"}


def _md5(text: str) -> str:
    import hashlib

    return hashlib.md5(text.encode("utf-8")).hexdigest()


def test_report_requests_match_hand_built(spark, sf001):
    loaded = jobs.load_summary_files(spark, sf001).where("kind = 'page'").collect()
    styles = {r.file_path.split("/")[1].removesuffix("_prompt.txt"): r.content.strip()
              for r in Tables(spark, sf001).config_files.where("file_path LIKE 'styles/%'").collect()}
    by_trial: dict[str, list] = {}
    for r in loaded:
        by_trial.setdefault(r.trial_id, []).append(r)
    got = jobs.report_requests(spark, sf001).collect()
    assert len(got) == 3 * len(by_trial)
    sep = "\n\n=== END OF PAGE SUMMARY ===\n\n"
    for r in got:
        files = sorted(by_trial[r.trial_id], key=lambda f: (f.page_num, f.file_name))
        if r.style in ("marketing", "marketing_quantified"):
            texts = [(_sections_by_hand(f.text)[4] or "") for f in files]
        else:
            texts = [f.text for f in files]
        assert r.context == sep.join(texts) and r.n_pages == len(files)
        assert r.instruction == styles.get(r.style)
        assert [m.role for m in r.messages] == ["system", "user"]
        user = json.loads(r.messages[1].content)
        assert list(user) == ["task", "instruction", "context"] and user["context"] == r.context


def test_size_guard_counts_characters(spark, sf001):
    prompts = {(r.trial_id, r.page): r.prompt for r in jobs.comparison_prompt(spark, sf001).collect()
               if r.status == "ready"}
    requests = {(r.trial_id, r.style): r for r in jobs.report_requests(spark, sf001).collect()}
    got = jobs.prompt_size_guard(spark, sf001).collect()
    assert len(got) == len(prompts) + len(requests)
    for r in got:
        if r.kind == "comparative":
            assert r.n_chars == len(prompts[(r.trial_id, r.page)]) and r.style is None
        else:
            q = requests[(r.trial_id, r.style)]
            assert r.n_chars == len(q.instruction or "") + len(q.context or "") and r.page is None
        assert r.too_long == (r.n_chars > 100_000)


def test_batches_send_exactly_the_built_prompts(spark, sf001):
    prompts = {(r.trial_id, r.page): r for r in jobs.structured_prompt(spark, sf001).collect()}
    got = jobs.page_summary_batch(spark, sf001).collect()
    assert len(got) == len(prompts)
    for r in got:
        p = prompts[(r.trial_id, r.page)]
        if p.status == "ready":
            assert r.status == "ok" and r.request_id == _md5(p.prompt_json) and r.text == _md5(p.prompt_json)
        else:
            assert r.status == p.status and r.text is None and r.request_id is None
    requests = {(r.trial_id, r.style): r for r in jobs.report_requests(spark, sf001).collect()}
    reports = jobs.final_report_batch(spark, sf001).collect()
    assert len(reports) == len(requests)
    for r in reports:
        q = requests[(r.trial_id, r.style)]
        assert r.status == "ok" and r.transport == "primary" and r.text == _md5(q.messages[1].content)

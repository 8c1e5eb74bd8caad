"""Reference SQL of the jobs whose results plain SQL can state, keyed by job name.

Each statement runs in DuckDB over views named after the input tables and
states what the Spark job returns; the tests compare the two.
"""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    from trialscope.plans import refresh
    from trialscope.sources import configs
    from trialscope.streaming import summaries as summaries_stream
    from trialscope.operators import (
        benchmarks, facts, fertilizer, nitrogen, portfolio, quality, readings, records, regions, registry, responses, summaries,
        thresholds,
    )

    return {
        "trial_nitrogen_stance": nitrogen.TRIAL_NITROGEN_STANCE_SQL,
        "control_rates": nitrogen.CONTROL_RATES_SQL,
        "filter_peers": nitrogen.FILTER_PEERS_SQL,
        "peer_average": nitrogen.PEER_AVERAGE_SQL,
        "peer_benchmarks_by_trial": nitrogen.PEER_BENCHMARKS_BY_TRIAL_SQL,
        "treatment_map_average": nitrogen.TREATMENT_MAP_AVERAGE_SQL,
        "site_average": readings.SITE_AVERAGE_SQL,
        "measurement_spread": readings.MEASUREMENT_SPREAD_SQL,
        "delta_vs_control": readings.DELTA_VS_CONTROL_SQL,
        "top_treatment": readings.TOP_TREATMENT_SQL,
        "peer_average_of_max": readings.PEER_AVERAGE_OF_MAX_SQL,
        "nutrient_totals": fertilizer.NUTRIENT_TOTALS_SQL,
        "fertilizer_rate_range": fertilizer.FERTILIZER_RATE_RANGE_SQL,
        "baseline_uniformity": fertilizer.BASELINE_UNIFORMITY_SQL,
        "build_peer_benchmarks": benchmarks.BUILD_PEER_BENCHMARKS_SQL,
        "gap_vs_peers": benchmarks.GAP_VS_PEERS_SQL,
        "peer_group_sizes": benchmarks.PEER_GROUP_SIZES_SQL,
        "load_summary_files": summaries.LOAD_SUMMARY_FILES_SQL,
        "concat_summaries": summaries.CONCAT_SUMMARIES_SQL,
        "summary_coverage": summaries.SUMMARY_COVERAGE_SQL,
        "current_trials": registry.CURRENT_TRIALS_SQL,
        "normalize_treatment_labels": registry.NORMALIZE_TREATMENT_LABELS_SQL,
        "rating_label": thresholds.RATING_LABEL_SQL,
        "gap_vs_target": benchmarks.GAP_VS_TARGET_SQL,
        "largest_deviation": benchmarks.LARGEST_DEVIATION_SQL,
        "overall_verdict": benchmarks.OVERALL_VERDICT_SQL,
        "fertilizer_program_facts": fertilizer.FERTILIZER_PROGRAM_FACTS_SQL,
        "fertilizer_rate_reconciliation": fertilizer.FERTILIZER_RATE_RECONCILIATION_SQL,
        "model_response_outcomes": responses.MODEL_RESPONSE_OUTCOMES_SQL,
        "response_status_audit": responses.RESPONSE_STATUS_AUDIT_SQL,
        "pending_model_requests": responses.PENDING_MODEL_REQUESTS_SQL,
        "ingest_page_records": records.INGEST_PAGE_RECORDS_SQL,
        "validate_plots": quality.VALIDATE_PLOTS_SQL,
        "data_quality_report": quality.DATA_QUALITY_REPORT_SQL,
        "product_effect": readings.PRODUCT_EFFECT_SQL,
        "nitrogen_replacement_value": regions.NITROGEN_REPLACEMENT_VALUE_SQL,
        "product_win_rate": readings.PRODUCT_WIN_RATE_SQL,
        "yield_facts": facts.YIELD_FACTS_SQL,
        "report_preview": summaries.REPORT_PREVIEW_SQL,
        "check_length": summaries.CHECK_LENGTH_SQL,
        "peer_percentile_rank": benchmarks.PEER_PERCENTILE_RANK_SQL,
        "stand_count_facts": facts.STAND_COUNT_FACTS_SQL,
        "fresh_weight_facts": facts.FRESH_WEIGHT_FACTS_SQL,
        "tissue_by_treatment_facts": facts.TISSUE_BY_TREATMENT_FACTS_SQL,
        "tissue_sufficiency_facts": facts.TISSUE_SUFFICIENCY_FACTS_SQL,
        "soil_analysis_facts": facts.SOIL_ANALYSIS_FACTS_SQL,
        "load_page_configs": configs.LOAD_PAGE_CONFIGS_SQL,
        "trial_scorecard": portfolio.TRIAL_SCORECARD_SQL,
        "incremental_benchmark_refresh": benchmarks.BUILD_PEER_BENCHMARKS_SQL,
        "response_stream_merge": responses.MODEL_RESPONSE_OUTCOMES_SQL,
        "report_when_complete_stream": summaries_stream.REPORT_WHEN_COMPLETE_SQL,
        "benchmark_refresh_plan": refresh.REFRESH_PLAN_SQL,
    }

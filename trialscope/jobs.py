"""Ready-to-run jobs: each takes a SparkSession and a data folder and returns a DataFrame.

The folder holds the input tables as ``<name>.parquet`` (see
:mod:`trialscope.sources.tables`). Jobs that keep state between runs store it
under :func:`trialscope.sources.store.store_root` of that folder. Parameters of
the underlying operators keep their defaults here; call the operators directly
for other settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.operators import benchmarks as bm
from trialscope.operators import fertilizer as fert
from trialscope.operators import nitrogen as nit
from trialscope.operators import readings as rd
from trialscope.operators import registry as reg
from trialscope.operators import thresholds as th
from trialscope.operators.joins import only_asked_broadcasts
from trialscope.sources.store import pin
from trialscope.sources.tables import Tables


class Context:
    """Shared building blocks of one data folder, so a job builds each of them once.

    Each base table is aggregated once into a small summary (current
    registry, readings per trial, page, treatment and metric, plots per trial,
    state, crop and treatment), and everything else derives from those. With
    ``pinned``, the reading and plot summaries (the aggregates of the two
    large tables) are checkpointed in the shared folder when first built, for
    jobs that read them from several branches; everything derived from them
    is cheap to recompute. Single-chain jobs leave them lazy. ``many_readers``
    also pins what most page facts share: treatment means, effects and gaps.
    """

    def __init__(self, spark: SparkSession, root: str, pinned: bool = False, many_readers: bool = False):
        self.spark = spark
        self.root = root
        self.pinned = pinned or many_readers
        self.many_readers = many_readers
        self.t = Tables(spark, root)
        self._built: dict[str, DataFrame] = {}

    def _once(self, key: str, build, pinnable: bool = False) -> DataFrame:
        if key not in self._built:
            df = build()
            self._built[key] = pin(df) if (self.pinned and pinnable) else df
        return self._built[key]

    def current_trials(self) -> DataFrame:
        return self._once("trials", lambda: reg.current_trials(self.t.trials), self.many_readers)

    def groups(self) -> DataFrame:
        return self.current_trials().select("trial_id", "state", "crop").where(
            F.col("state").isNotNull() & F.col("crop").isNotNull()
        )

    def trial_crops(self) -> DataFrame:
        return self.current_trials().select("trial_id", "crop")

    def current(self) -> DataFrame:
        return reg.current_measurements(self.t.measurements)

    def reading_sums(self) -> DataFrame:
        return self._once("readings", lambda: rd.reading_summary(self.current()), pinnable=True)

    def count_deficient(self) -> list[str | None]:
        """Makes :meth:`reading_sums` count deficient readings for every crop's bands in its one pass; returns the crops."""
        readings, crops = th.with_lower_bounds(self.current(), self.t.thresholds)
        self._once("readings", lambda: rd.reading_summary(readings, *th.deficient_counts(crops)), pinnable=True)
        return crops

    def plot_sums(self) -> DataFrame:
        return self._once("plots", lambda: bm.plot_summary(self.t.plots), pinnable=True)

    def means(self) -> DataFrame:
        return self._once("means", lambda: rd.treatment_means_from(self.reading_sums()), self.many_readers)

    def site_average(self) -> DataFrame:
        return rd.site_average_from(self.reading_sums())

    def benchmarks(self) -> DataFrame:
        return self._once("benchmarks", lambda: bm.benchmarks_from_sums(
            bm.benchmark_sums(self.reading_sums(), self.plot_sums()), self.groups()))

    def gaps(self) -> DataFrame:
        return self._once("gaps", lambda: bm.gap_vs_peers(
            bm.site_values_from(self.site_average(), self.plot_sums()), self.groups(), self.benchmarks()),
            self.many_readers)

    def effects(self) -> DataFrame:
        return self._once("effects", lambda: rd.product_effect(self.means(), self.trial_crops(), self.t.thresholds),
                          self.many_readers)

    def totals(self) -> DataFrame:
        return fert.nutrient_totals(self.t.applications)


# Registry and readings


def current_trials(spark: SparkSession, root: str) -> DataFrame:
    """Latest registry version of every trial, with state and crop cleaned."""
    return Context(spark, root).current_trials()


def normalize_treatment_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every treatment spelling in the data with its canonical label, product, rate class and control flag."""
    t = Tables(spark, root)
    return reg.normalize_treatment_labels(t.plots, t.measurements, t.applications)


def site_average(spark: SparkSession, root: str) -> DataFrame:
    """Per trial, page and metric: mean of the current readings, with counts of present and missing values."""
    return Context(spark, root).site_average()


def measurement_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per trial, page and metric: minimum, maximum, mean, range and range as a percent of the mean."""
    return rd.measurement_spread_from(Context(spark, root).reading_sums())


def delta_vs_control(spark: SparkSession, root: str) -> DataFrame:
    """Each treatment mean minus the full-rate untreated control's, absolute and in percent."""
    return rd.delta_vs_control(Context(spark, root).means())


def product_effect(spark: SparkSession, root: str) -> DataFrame:
    """Each product treatment against the same-rate untreated control, labelled better, worse or equal."""
    return Context(spark, root).effects()


def top_treatment(spark: SparkSession, root: str) -> DataFrame:
    """The best treatment per trial, page and metric (ties to the smaller label)."""
    return rd.top_treatment(Context(spark, root).means())


def peer_average_of_max(spark: SparkSession, root: str) -> DataFrame:
    """Each trial's best treatment mean, the peer mean of those bests and the trial's margin."""
    ctx = Context(spark, root)
    return rd.peer_average_of_max(ctx.means(), ctx.groups())


def product_win_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often each product beats the same-rate untreated control, per page and metric, across trials."""
    return rd.product_win_rate(Context(spark, root).effects())


def rating_label(spark: SparkSession, root: str) -> DataFrame:
    """Soil nutrient rating scores as Low, Medium, High or No Rating."""
    return th.rating_label(Context(spark, root).current())


# Nitrogen


def filter_peers(spark: SparkSession, root: str) -> DataFrame:
    """Plot rows of the default peer group (exact state and crop match)."""
    return nit.filter_peers(Tables(spark, root).plots)


def peer_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean planned full, reduced and percent nitrogen over the default peer group's plot rows."""
    return nit.peer_average(Tables(spark, root).plots)


def control_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per trial: nitrogen applied to the full-rate and reduced-rate controls, difference and percent change."""
    return nit.control_rates(Tables(spark, root).plots)


def peer_benchmarks_by_trial(spark: SparkSession, root: str) -> DataFrame:
    """Peer means of control nitrogen per stored state and crop, each trial counted once."""
    return nit.peer_benchmarks_by_trial(Tables(spark, root).plots)


def trial_nitrogen_stance(spark: SparkSession, root: str) -> DataFrame:
    """Every trial's nitrogen cut against its peers: aggressive, conservative or in line, and by how many lb/ac."""
    return nit.trial_nitrogen_stance(Tables(spark, root).plots)


def treatment_map_average(spark: SparkSession, root: str) -> DataFrame:
    """Regional mean of the per-treatment nitrogen difference map, per state, crop and map key."""
    return nit.treatment_map_average(Tables(spark, root).plots)


# Fertilizer


def nutrient_totals(spark: SparkSession, root: str) -> DataFrame:
    """N, P, K and S applied per trial and treatment, summed over fertilizers."""
    return Context(spark, root).totals()


def fertilizer_rate_range(spark: SparkSession, root: str) -> DataFrame:
    """Per trial and fertilizer: highest and lowest N across treatments, and whether it was cut."""
    return fert.fertilizer_rate_range(Tables(spark, root).applications)


def baseline_uniformity(spark: SparkSession, root: str) -> DataFrame:
    """Per trial: whether P, K and S were applied equally to every treatment."""
    return fert.baseline_uniformity(Context(spark, root).totals())


def fertilizer_program_facts(spark: SparkSession, root: str) -> DataFrame:
    """Nutrients per treatment with the change from the full-rate control, uniformity and cut count."""
    return fert.fertilizer_program_facts(Tables(spark, root).applications)


def fertilizer_rate_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Whether the N summed from applications matches the N on the control plots."""
    ctx = Context(spark, root)
    return fert.fertilizer_rate_reconciliation(ctx.totals(), nit.control_rates_from(ctx.plot_sums()))


def fertilizer_program_vs_peers(spark: SparkSession, root: str) -> DataFrame:
    """Each trial's nitrogen cut and P, K and S baseline beside its peers' means."""
    ctx = Context(spark, root)
    return fert.fertilizer_program_vs_peers(ctx.totals(), ctx.groups())


def nitrogen_use_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Yield per pound of nitrogen of every treatment, against the full-rate control and peers."""
    ctx = Context(spark, root)
    return nit.nitrogen_use_efficiency(ctx.t.plots, ctx.groups())


# Readings against their bands


def current_measurements(spark: SparkSession, root: str) -> DataFrame:
    """The current value of every reading: latest load, canonical treatment, numbers read from text."""
    return reg.current_readings(Tables(spark, root).measurements)


def classify_by_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Every current reading labelled deficient, sufficient or high against its page, metric and crop band."""
    ctx = Context(spark, root)
    readings = reg.current_readings(ctx.t.measurements).where("value is not null")
    return th.classify_by_threshold(readings, ctx.trial_crops(), ctx.t.thresholds).select(
        "trial_id", "page", "treatment", "specimen_id", "metric", "value", "low", "high", "class")


def limiting_factor(spark: SparkSession, root: str) -> DataFrame:
    """Per trial and page, the deficient reading furthest below its band."""
    return th.limiting_factor(classify_by_threshold(spark, root))


# Benchmarks and gaps


def build_peer_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Regional means per state, crop, page, treatment and metric (not stored)."""
    return Context(spark, root).benchmarks()


def gap_vs_peers(spark: SparkSession, root: str) -> DataFrame:
    """Each trial's site values against the regional benchmark, absolute and in percent."""
    return Context(spark, root, pinned=True).gaps()


def gap_vs_target(spark: SparkSession, root: str) -> DataFrame:
    """Each trial's site values against the agronomic target, in percent."""
    ctx = Context(spark, root)
    values = bm.site_values_from(ctx.site_average(), None)
    return bm.gap_vs_target(values, ctx.trial_crops(), ctx.t.thresholds)


def largest_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Per trial and page: the metric furthest from the regional benchmark in relative terms."""
    return bm.largest_deviation(Context(spark, root, pinned=True).gaps())


def overall_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Above Average, In Line or Below Average against peers over yield, soil nitrate and tissue N."""
    return bm.overall_verdict(Context(spark, root, pinned=True).gaps())


def peer_yield_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of plot yield per peer group."""
    ctx = Context(spark, root)
    return bm.peer_yield_quantiles(ctx.t.plots, ctx.groups())


def peer_percentile_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each trial's mean yield as a percentile among its peers (exact)."""
    ctx = Context(spark, root)
    return bm.peer_percentile_rank_from(bm.trial_mean_yields(ctx.plot_sums()), ctx.groups())


def peer_group_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Trials, plots and readings per peer group."""
    ctx = Context(spark, root)
    return bm.peer_group_sizes_from(ctx.groups(), ctx.plot_sums(), ctx.reading_sums())


# Cleaned and stored tables


def upsert_current_trials(spark: SparkSession, root: str) -> DataFrame:
    """Merges the registry into the stored table of one row per trial and returns the current trials."""
    from trialscope.sources.store import read_table, replace_table, store_root

    path = f"{store_root(spark, root)}/current_trials"
    latest = reg.latest_versions(Tables(spark, root).trials)
    stored = read_table(spark, path)
    merged = latest if stored is None else reg.merge_versions(stored, latest)
    return reg.clean_trials(replace_table(merged, path))


def validate_plots(spark: SparkSession, root: str) -> DataFrame:
    """Plots breaking a basic rule, with the sorted names of the rules (not stored)."""
    from trialscope.operators import quality

    return quality.validate_plots(Tables(spark, root).plots)


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs and blank texts for every column of every input table."""
    from trialscope.operators import quality
    from trialscope.sources.tables import TABLE_NAMES

    t = Tables(spark, root)
    return quality.data_quality_report({name: getattr(t, name) for name in TABLE_NAMES})


# Page records and configuration

# Fields of a page that its comparison needs, or those that it does not need; other pages keep every field.
COMPARISON_FIELDS = {1: ["trial_name", "state", "n_full_lb_ac", "n_reduced_lb_ac", "n_diff_lb_ac", "n_pct_diff"]}
FIELDS_LEFT_OUT = {6: ["trial_code", "lab", "sample_depth", "results_received"]}


def ingest_page_records(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid export of every trial page, as delivered (not stored)."""
    from trialscope.operators import records

    return records.ingest_page_records(Tables(spark, root).page_records)


def to_page_records(spark: SparkSession, root: str) -> DataFrame:
    """Each trial page's current readings as one JSON object, keys in code-point order."""
    from trialscope.operators import records

    return records.to_page_records(Context(spark, root).current())


def page_record_values(spark: SparkSession, root: str) -> DataFrame:
    """Every key of every current page record as a row: treatment or core, metric, text and number."""
    from trialscope.operators import records

    return records.page_record_values(ingest_page_records(spark, root))


def select_page_fields(spark: SparkSession, root: str) -> DataFrame:
    """Page records narrowed to the fields their comparison needs."""
    from trialscope.operators import records

    return records.select_page_fields(ingest_page_records(spark, root), COMPARISON_FIELDS, FIELDS_LEFT_OUT)


def reconcile_report_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether figures shown on one report page agree with the page they come from."""
    from trialscope.operators import records

    return records.reconcile_report_pages(ingest_page_records(spark, root))


def load_page_configs(spark: SparkSession, root: str) -> DataFrame:
    """Each report page's configuration files and a status."""
    from trialscope.sources.configs import load_page_configs as load

    return load(Tables(spark, root).config_files)


# Summaries


def load_summary_files(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every stored summary file with its page number and stripped text."""
    from trialscope.sources.summaries import load_summary_files as load

    return load(Tables(spark, root).summary_files)


def select_sections(spark: SparkSession, root: str) -> DataFrame:
    """Every stored summary split into its three sections, plus the technical-and-sales view."""
    from trialscope.operators import summaries

    return summaries.select_sections(load_summary_files(spark, root))


def concat_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Each trial's summaries of one kind joined in page order."""
    from trialscope.operators import summaries

    return summaries.concat_summaries(load_summary_files(spark, root))


def report_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first 5000 characters of each merged summary text."""
    from trialscope.operators import summaries

    return summaries.report_preview(concat_summaries(spark, root))


def check_length(spark: SparkSession, root: str) -> DataFrame:
    """Word count of every stored summary against its page's word budget."""
    from trialscope.operators import summaries

    return summaries.check_length(load_summary_files(spark, root), load_page_configs(spark, root))


def summary_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Report pages that still lack a usable summary, per trial and kind."""
    from trialscope.operators import summaries

    return summaries.summary_coverage(load_summary_files(spark, root))


# Model call log


def model_response_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One settled outcome per model request from the call log."""
    from trialscope.operators import responses

    return responses.model_response_outcomes(Tables(spark, root).model_responses)


def response_status_audit(spark: SparkSession, root: str) -> DataFrame:
    """Requests per kind, status and transport, with retry counts."""
    from trialscope.operators import responses

    return responses.response_status_audit(model_response_outcomes(spark, root))


def pending_model_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests that still lack a usable answer."""
    from trialscope.operators import responses

    return responses.pending_model_requests(Tables(spark, root).model_responses)


# Prompts


def structured_prompt(spark: SparkSession, root: str) -> DataFrame:
    """Each trial page's model prompt, or the reason it cannot be built."""
    from trialscope.plans import prompts

    return prompts.structured_prompt(ingest_page_records(spark, root), load_page_configs(spark, root))


def export_benchmark_json(spark: SparkSession, root: str) -> DataFrame:
    """Writes one benchmark document per state, crop and page, and returns them as read back."""
    from trialscope.plans import prompts
    from trialscope.sources.store import store_root

    path = f"{store_root(spark, root)}/benchmark_documents"
    prompts.write_benchmark_documents(prompts.benchmark_documents(Context(spark, root).benchmarks()), path)
    return prompts.read_benchmark_documents(spark, path)


def comparison_payload(spark: SparkSession, root: str) -> DataFrame:
    """Each trial page's values with its regional benchmark document."""
    from trialscope.plans import prompts

    ctx = Context(spark, root, pinned=True)
    with only_asked_broadcasts(spark):
        docs = prompts.benchmark_documents(ctx.benchmarks())
        return prompts.comparison_payload(ingest_page_records(spark, root), ctx.current_trials(), docs)


def comparison_prompt(spark: SparkSession, root: str) -> DataFrame:
    """Each page's comparison template filled with the trial's values and benchmarks."""
    from trialscope.plans import prompts

    return prompts.comparison_prompt(comparison_payload(spark, root), load_page_configs(spark, root))


def comparison_prompt_with_facts(spark: SparkSession, root: str) -> DataFrame:
    """Each comparison prompt with the trial page's computed facts in it."""
    from trialscope.plans import prompts

    return prompts.comparison_prompt_with_facts(comparison_payload(spark, root), load_page_configs(spark, root),
                                                page_fact_documents(spark, root))


def report_requests(spark: SparkSession, root: str, kind: str = "page") -> DataFrame:
    """Per trial and report style, the chat request that merges the trial's summaries."""
    from trialscope.plans import prompts
    from trialscope.sources.configs import load_styles

    verdicts = overall_verdict(spark, root) if kind == "comparative" else None
    return prompts.report_requests(load_summary_files(spark, root), load_styles(Tables(spark, root).config_files),
                                   kind, verdicts)


def prompt_size_guard(spark: SparkSession, root: str) -> DataFrame:
    """Length of every comparison prompt and report request, with a too-long flag."""
    from trialscope.plans import prompts

    reports = report_requests(spark, root, "page")
    return prompts.prompt_size_guard(comparison_prompt(spark, root), reports).select(
        "kind", "trial_id", "page", "style", "n_chars", "too_long"
    )


# Model batches (offline client unless one is given)


def _run_dirs(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    from trialscope.sources.store import scratch_dir, store_root

    return store_root(spark, root), scratch_dir(spark, root, name)


def batch_generate(spark: SparkSession, root: str, client=None) -> DataFrame:
    """Sends every ready page prompt once and returns the raw replies."""
    from pyspark.sql import functions as F

    from trialscope.plans import inference, reports

    _, scratch = _run_dirs(spark, root, "batch_generate")
    ready = structured_prompt(spark, root).where(F.col("status") == "ready")
    requests = ready.select(inference.request_id("prompt_json").alias("request_id"),
                            inference.user_messages("prompt_json").alias("messages")).dropDuplicates(["request_id"])
    return inference.generate(requests, client or reports.offline_client(), scratch)


def generate_with_fallback(spark: SparkSession, root: str, primary=None, fallback=None) -> DataFrame:
    """Sends every page report request through the primary client, and through the fallback only when it raises."""
    from trialscope.plans import inference, reports

    _, scratch = _run_dirs(spark, root, "generate_with_fallback")
    from pyspark.sql import functions as F

    req = report_requests(spark, root).select(
        inference.request_id(F.to_json("messages")).alias("request_id"), "messages",
    ).dropDuplicates(["request_id"])
    return inference.generate_with_fallback(req, primary or reports.offline_client(),
                                            fallback or reports.offline_client(), scratch)


def page_summary_batch(spark: SparkSession, root: str, client=None) -> DataFrame:
    """Page summaries for every trial page from a model client (offline client by default), stored."""
    from trialscope.plans import reports

    store, scratch = _run_dirs(spark, root, "page_summary_batch")
    return reports.summary_batch(structured_prompt(spark, root), "prompt_json", "page",
                                 client or reports.offline_client(), f"{store}/summaries", scratch)


def comparative_summary_batch(spark: SparkSession, root: str, client=None) -> DataFrame:
    """Peer comparisons for every trial page from a model client, stored."""
    from trialscope.plans import reports

    store, scratch = _run_dirs(spark, root, "comparative_summary_batch")
    return reports.summary_batch(comparison_prompt(spark, root), "prompt", "comparative",
                                 client or reports.offline_client(), f"{store}/summaries", scratch,
                                 max_chars=reports.MAX_PROMPT_CHARS)


def grounded_comparison_batch(spark: SparkSession, root: str, client=None) -> DataFrame:
    """Peer comparisons worded from finished figures, stored; answers that cite unsupported figures are held back."""
    from trialscope.plans import prompts, reports
    from trialscope.sources.store import materialize

    store, scratch = _run_dirs(spark, root, "grounded_comparison_batch")
    with only_asked_broadcasts(spark):
        payload = materialize(comparison_payload(spark, root), f"{scratch}/payload")
        facts = materialize(page_fact_documents(spark, root), f"{scratch}/facts")
        asked = prompts.comparison_prompt_with_facts(payload, load_page_configs(spark, root), facts)
        documents = [df.select("trial_id", "page", F.col(name).alias("document")) for df, name in (
            (payload, "trial_data"), (payload, "comparative_data"), (facts, "facts_json"))]
        return reports.grounded_batch(asked, client or reports.offline_client(), f"{store}/summaries", scratch, documents,
                                      Tables(spark, root).thresholds)


def final_report_batch(spark: SparkSession, root: str, primary=None, fallback=None) -> DataFrame:
    """One report per trial and style from its page summaries, stored."""
    from trialscope.plans import reports

    store, scratch = _run_dirs(spark, root, "final_report_batch")
    out = reports.report_batch(report_requests(spark, root, "page"), primary or reports.offline_client(),
                               fallback or reports.offline_client(), "page", f"{store}/reports", scratch)
    return out.select(*reports.REPORT_COLUMNS)


def final_comparative_report_batch(spark: SparkSession, root: str, primary=None, fallback=None) -> DataFrame:
    """One report per trial and style from its comparative summaries, with the verdict, stored."""
    from trialscope.plans import reports

    store, scratch = _run_dirs(spark, root, "final_comparative_report_batch")
    out = reports.report_batch(report_requests(spark, root, "comparative"), primary or reports.offline_client(),
                               fallback or reports.offline_client(), "comparative", f"{store}/reports", scratch)
    return out.select("trial_id", "style", "n_pages", "verdict", "request_id", "status", "transport", "text",
                      "error")


def long_report_batch(spark: SparkSession, root: str, primary=None, fallback=None, max_chars: int | None = None) -> DataFrame:
    """One report per trial, kind and style, stored; contexts too long for one request are merged in stages."""
    from trialscope.plans import reports, staged_reports

    store, scratch = _run_dirs(spark, root, "long_report_batch")
    clients = primary or reports.offline_client(), fallback or reports.offline_client()
    page, comparative = (
        staged_reports.staged_report_batch(report_requests(spark, root, kind), *clients, kind, f"{store}/reports",
                                           f"{scratch}/{kind}", max_chars or staged_reports.MAX_CHARS)
        .withColumn("kind", F.lit(kind)) for kind in ("page", "comparative"))
    return page.unionByName(comparative).select(
        "trial_id", "kind", "style", "n_chars", "n_stages", "largest_request", "status", "text")


def trial_report_run(spark: SparkSession, root: str, primary=None, fallback=None) -> DataFrame:
    """The whole workflow for every trial: page summaries, peer comparisons, and reports written from both.

    Summaries go through the primary client and into the table of the summary
    batches, reports into that of the report batches, beside those written from
    delivered summary files. A rerun sends only what has no stored answer. A
    page without a usable summary never stops a report.
    """
    from functools import reduce

    from trialscope.plans import prompts, reports
    from trialscope.sources.configs import load_styles

    primary, fallback = primary or reports.offline_client(), fallback or reports.offline_client()
    store, scratch = _run_dirs(spark, root, "trial_report_run")
    styles = load_styles(Tables(spark, root).config_files)
    batches = {"page": (page_summary_batch, None), "comparative": (comparative_summary_batch, overall_verdict)}
    done = []
    for kind, (summarise, verdict) in batches.items():
        summaries = summarise(spark, root, primary)
        requests = prompts.report_requests(reports.usable_summaries(summaries, kind), styles, kind,
                                           verdict(spark, root) if verdict else None)
        written = reports.report_batch(requests, primary, fallback, kind, f"{store}/reports", f"{scratch}/{kind}",
                                       source="run")
        done.append(reports.run_overview(summaries, written, kind, prompts.styles_for(kind)))
    return reduce(DataFrame.unionByName, done)


def retry_failed_requests(spark: SparkSession, root: str, client=None, max_rounds: int = 3) -> DataFrame:
    """Rebuilds the current prompt of every request still pending in the call log and resends it in rounds.

    The log does not say which summaries a report was written from: page
    summaries are taken where the trial has such a report, else comparisons.
    Prompts past the size limit are not sent (``too_long``). Answers are stored,
    so a later run does not ask again.
    """
    from trialscope.plans import inference, prompts, reports
    from trialscope.sources.store import materialize, read_table, replace_table

    store, scratch = _run_dirs(spark, root, "retry_failed_requests")
    pending = pending_model_requests(spark, root)
    limit = prompts.MAX_PROMPT_CHARS
    page = structured_prompt(spark, root).where(F.col("status") == "ready").select(
        "trial_id", "page", inference.user_messages("prompt_json").alias("messages"), F.lit(False).alias("too_long"))
    comp = comparison_prompt(spark, root).where(F.col("status") == "ready").select(
        "trial_id", "page", inference.user_messages("prompt").alias("messages"),
        (F.length("prompt") > limit).alias("too_long"))
    size = F.coalesce(F.length("instruction"), F.lit(0)) + F.coalesce(F.length("context"), F.lit(0))
    both = [report_requests(spark, root, kind).select("trial_id", "style", F.struct(
        F.lit(order).alias("order"), "messages", (size > limit).alias("too_long")).alias("r"))
        for order, kind in enumerate(("page", "comparative"))]
    rep = both[0].unionByName(both[1]).groupBy("trial_id", "style").agg(F.min_by("r", "r.order").alias("r")).select(
        "trial_id", "style", "r.messages", "r.too_long")
    requests = materialize(
        pending.where(F.col("kind") == "page").join(page, ["trial_id", "page"], "inner")
        .unionByName(pending.where(F.col("kind") == "comparative").join(comp, ["trial_id", "page"], "inner"))
        .unionByName(pending.where(F.col("kind") == "report").join(rep, ["trial_id", "style"], "inner"))
        .select("request_id", "messages", "too_long"), f"{scratch}/requests")
    answered = read_table(spark, f"{store}/retried")
    to_send = requests.where(~F.col("too_long")).select("request_id", "messages")
    if answered is not None:
        answered = answered.where(F.col("status") == "ok")
        to_send = to_send.join(answered, "request_id", "left_anti")
    settled = reports.retry_failed_requests(to_send, client or reports.offline_client(), scratch, max_rounds,
                                            f"{store}/retried/{reports.LEDGER}")
    settled = replace_table(settled if answered is None else settled.unionByName(answered), f"{store}/retried")
    not_sent = F.when(F.col("too_long"), F.lit(prompts.TOO_LONG)).otherwise(F.lit("missing_prompt"))
    return pending.select("request_id", "trial_id", "kind", "page", "style", "attempts").join(
        requests.select("request_id", "too_long"), "request_id", "left").join(settled, "request_id", "left").select(
        "request_id", "trial_id", "kind", "page", "style", F.col("attempts").alias("logged_attempts"),
        "rounds", F.coalesce("status", not_sent).alias("status"), "text", "error")


# Page facts


def soil_analysis_facts(spark: SparkSession, root: str, ctx: Context | None = None) -> DataFrame:
    """Facts of the soil analysis page: core means, display values, peer gaps and bands."""
    from trialscope.operators import facts

    ctx = ctx or Context(spark, root, pinned=True)
    gaps = ctx.gaps()
    return facts.soil_analysis_facts(ctx.site_average(), gaps, bm.largest_deviation(gaps), ctx.trial_crops(),
                                     ctx.t.thresholds)


def tissue_sufficiency_facts(spark: SparkSession, root: str, ctx: Context | None = None) -> DataFrame:
    """Facts of the tissue page: each value with band, class, peer gap and limiting flag."""
    from trialscope.operators import facts

    ctx = ctx or Context(spark, root, pinned=True)
    return facts.tissue_sufficiency_facts(ctx.current(), ctx.gaps(), ctx.trial_crops(), ctx.t.thresholds)


def stand_count_facts(spark: SparkSession, root: str, ctx: Context | None = None) -> DataFrame:
    """Facts of the stand count page: stands, effects, and the site against target and peers."""
    from trialscope.operators import facts

    ctx = ctx or Context(spark, root, pinned=True)
    site = ctx.site_average()
    targets = bm.gap_vs_target(bm.site_values_from(site, None), ctx.trial_crops(), ctx.t.thresholds)
    return facts.stand_count_facts(ctx.means(), ctx.effects(), site, rd.measurement_spread_from(ctx.reading_sums()),
                                   targets, ctx.gaps())


def fresh_weight_facts(spark: SparkSession, root: str, ctx: Context | None = None) -> DataFrame:
    """Facts of the vigour page: fresh weights against both controls, best treatment, peer margin."""
    from trialscope.operators import facts

    ctx = ctx or Context(spark, root, pinned=True)
    means = ctx.means()
    return facts.fresh_weight_facts(rd.delta_vs_control(means), ctx.effects(), rd.top_treatment(means),
                                    rd.peer_average_of_max(means, ctx.groups()))


def tissue_by_treatment_facts(spark: SparkSession, root: str, ctx: Context | None = None) -> DataFrame:
    """Facts of the tissue-by-treatment page: values with bands, deltas, best and site gap."""
    from trialscope.operators import facts

    ctx = ctx or Context(spark, root, pinned=True)
    means = ctx.means()
    return facts.tissue_by_treatment_facts(rd.delta_vs_control(means), rd.top_treatment(means), ctx.site_average(),
                                           ctx.gaps(), ctx.trial_crops(), ctx.t.thresholds)


def yield_facts(spark: SparkSession, root: str, ctx: Context | None = None) -> DataFrame:
    """Facts of the harvest page: yield and moisture per treatment against both controls."""
    from trialscope.operators import facts

    ctx = ctx or Context(spark, root, pinned=True)
    return facts.yield_facts_from(ctx.plot_sums(), ctx.gaps())


def page_fact_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each trial page's computed facts in one JSON document, so that a prompt can give finished figures."""
    from trialscope.operators import facts
    from trialscope.sources.store import scratch_dir

    with only_asked_broadcasts(spark):
        ctx = Context(spark, root, many_readers=True)
        soil = F.col("page") == facts.SOIL_CORE_PAGE
        return facts.page_fact_documents({
            "trial_nitrogen_stance": trial_nitrogen_stance(spark, root),
            "soil_analysis_facts": soil_analysis_facts(spark, root, ctx),
            "rating_label": rating_label(spark, root),
            "limiting_factor": limiting_factor(spark, root).where(soil),
            "tissue_sufficiency_facts": tissue_sufficiency_facts(spark, root, ctx),
            "fertilizer_program_facts": fertilizer_program_facts(spark, root),
            "fertilizer_rate_range": fertilizer_rate_range(spark, root),
            "fertilizer_program_vs_peers": fertilizer_program_vs_peers(spark, root),
            "measurement_spread": rd.measurement_spread_from(ctx.reading_sums()).where(soil),
            "stand_count_facts": stand_count_facts(spark, root, ctx),
            "fresh_weight_facts": fresh_weight_facts(spark, root, ctx),
            "tissue_by_treatment_facts": tissue_by_treatment_facts(spark, root, ctx),
            "yield_facts": yield_facts(spark, root, ctx),
        }, scratch_dir(spark, root, "page_facts"))


def summary_number_audit(spark: SparkSession, root: str) -> DataFrame:
    """Figures cited in stored summaries that neither the trial's page, its facts, benchmarks nor bands support."""
    from trialscope.operators import citations

    facts = pin(page_fact_documents(spark, root))
    documents = [
        ingest_page_records(spark, root).select("trial_id", "page", F.col("data_json").alias("document")),
        facts.select("trial_id", "page", F.col("facts_json").alias("document")),
        comparison_payload(spark, root).select("trial_id", "page", F.col("comparative_data").alias("document")),
    ]
    return citations.summary_number_audit(load_summary_files(spark, root), documents, Tables(spark, root).thresholds)


def yield_difference_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether each treatment's yield differs from the full-rate control's beyond plot-to-plot variation."""
    from trialscope.operators import yields

    return yields.yield_difference_test(Tables(spark, root).plots)


# All trials of a region


def yield_effect_across_trials(spark: SparkSession, root: str) -> DataFrame:
    """Whether each treatment keeps the full-rate control's yield over all trials of a crop, and per state."""
    from trialscope.operators import regions

    return regions.yield_effect_across_trials(yield_difference_test(spark, root), Context(spark, root).current_trials())


def nitrogen_replacement_value(spark: SparkSession, root: str) -> DataFrame:
    """How many pounds of nitrogen each product makes up for at the reduced rate, per crop and per state."""
    from trialscope.operators import regions

    ctx = Context(spark, root)
    return regions.nitrogen_replacement_value(nit.treatment_rates(ctx.t.plots), ctx.current_trials())


def yield_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each reading's gap to the peers goes along with the yield gap, per crop."""
    from trialscope.operators import regions

    ctx = Context(spark, root, pinned=True)
    return regions.yield_drivers(ctx.gaps(), ctx.benchmarks(), ctx.current_trials())


def screen_readings(spark: SparkSession, root: str) -> DataFrame:
    """Plausible limits of every metric per crop; stores readings outside them apart from the others."""
    from trialscope.operators import regions
    from trialscope.sources.store import replace_table, store_root

    limits, readings = regions.screened_readings(current_measurements(spark, root), Context(spark, root).current_trials())
    base = store_root(spark, root)
    replace_table(readings.where("outside").drop("outside"), f"{base}/readings_quarantine")
    replace_table(readings.where("not outside").drop("outside", "low_limit", "high_limit"), f"{base}/readings_clean")
    return limits


def regional_report_batch(spark: SparkSession, root: str, client=None) -> DataFrame:
    """One report per state and crop from the pooled results of all its trials, stored."""
    from trialscope.plans import regional_reports, reports

    store, scratch = _run_dirs(spark, root, "regional_report_batch")
    ctx = Context(spark, root, pinned=True)
    verdicts = bm.overall_verdict(ctx.gaps())
    requests = regional_reports.regional_requests(ctx.groups(), verdicts, {
        "yield_effect_across_trials": yield_effect_across_trials(spark, root),
        "nitrogen_replacement_value": nitrogen_replacement_value(spark, root)},
        {"yield_drivers": yield_drivers(spark, root)})
    return regional_reports.regional_report_batch(requests, client or reports.offline_client(), f"{store}/reports", scratch)


# Portfolio


def trial_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per trial gathering its nitrogen cut, gaps, verdict, deficiencies and progress."""
    from trialscope.operators import portfolio

    ctx = Context(spark, root, pinned=True)
    crops = ctx.count_deficient()
    gaps = ctx.gaps()
    deficient = th.deficient_readings(ctx.reading_sums(), ctx.trial_crops(), crops)
    return portfolio.trial_scorecard(
        ctx.current_trials(), nit.control_rates_from(ctx.plot_sums()), gaps, bm.overall_verdict(gaps), deficient,
        ingest_page_records(spark, root), model_response_outcomes(spark, root),
    )


# Incremental and streaming


def incremental_benchmark_refresh(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Brings the stored benchmark table up to date, first building it from loads before ``cutoff`` if absent."""
    from trialscope.plans import refresh

    path = _benchmark_table(spark, root)
    t = Tables(spark, root)
    if refresh.read_benchmarks(spark, path) is None:
        refresh.build_benchmarks_before(t.measurements, t.plots, t.trials, cutoff or refresh.DEFAULT_CUTOFF, path)
    return refresh.refresh_benchmarks(t.measurements, t.plots, t.trials, path)


def benchmark_refresh_plan(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Peer groups whose trials received plot or reading loads at or after the cutoff, with counts."""
    from trialscope.plans import refresh

    t = Tables(spark, root)
    return refresh.refresh_plan(t.measurements, t.plots, t.trials, cutoff or refresh.DEFAULT_CUTOFF)


def publish_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Writes the call log's usable summaries as files and the pages without one to a failures table."""
    from trialscope.plans import publishing
    from trialscope.sources.store import store_root

    base = store_root(spark, root)
    return publishing.publish_summaries(Tables(spark, root).model_responses, f"{base}/published", f"{base}/unpublished")


def refresh_stale_summaries(spark: SparkSession, root: str, client=None) -> DataFrame:
    """Has a model write again those stored summaries whose page record or peer data changed since."""
    from trialscope.plans import publishing, reports
    from trialscope.sources.store import materialize

    store, scratch = _run_dirs(spark, root, "refresh_stale_summaries")
    ctx = Context(spark, root)
    stale = materialize(publishing.stale_summaries(
        load_summary_files(spark, root), ingest_page_records(spark, root), ctx.t.measurements, ctx.t.plots, ctx.groups()),
        f"{scratch}/stale")
    table, asked = f"{store}/summaries", client or reports.offline_client()
    prompts = {"page": (structured_prompt, "prompt_json", None),
               "comparative": (comparison_prompt, "prompt", reports.MAX_PROMPT_CHARS)}
    answers = None
    for kind, (build, column, limit) in prompts.items():
        needed = build(spark, root).join(stale.where(F.col("kind") == kind), ["trial_id", "page"], "left_semi")
        answered = reports.answer_prompts(needed, column, asked, f"{table}/{reports.LEDGER}", f"{scratch}/{kind}", limit)
        answered = answered.withColumn("kind", F.lit(kind))
        answers = answered if answers is None else answers.unionByName(answered)
    answers = materialize(answers, f"{scratch}/answers")
    reports.replace_usable(answers, table)
    return stale.join(answers.select("trial_id", "kind", "page", "status", "text"), ["trial_id", "kind", "page"], "left").select(
        "trial_id", "kind", "page", "written_at", "record_at", "peers_at", "reasons",
        F.coalesce("status", F.lit("no_record")).alias("status"), "text")


def report_when_complete_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streams summary uploads and signals each trial and kind once all report pages are present."""
    from trialscope.sources.store import store_root
    from trialscope.streaming import summaries as streams

    base = f"{store_root(spark, root)}/streams/report_when_complete"
    files = streams.stream_table(spark, root, "summary_files")
    return streams.report_when_complete(files, f"{base}/signals", f"{base}/checkpoint")


def response_stream_merge(spark: SparkSession, root: str) -> DataFrame:
    """Streams the call log into a table of settled outcomes per request."""
    from trialscope.sources.store import store_root
    from trialscope.streaming import summaries as streams

    base = f"{store_root(spark, root)}/streams/response_merge"
    log = streams.stream_table(spark, root, "model_responses")
    return streams.merge_response_stream(log, f"{base}/summaries", f"{base}/checkpoint")


def write_trial_nitrogen_stance(spark: SparkSession, root: str) -> DataFrame:
    """Writes the stance table keyed by trial_id (clustered by it) and returns it as stored."""
    from trialscope.sources.store import store_root

    path = f"{store_root(spark, root)}/trial_nitrogen_stance"
    df = trial_nitrogen_stance(spark, root)
    df.repartition("trial_id").sortWithinPartitions("trial_id").write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def export_peer_average_json(spark: SparkSession, root: str) -> DataFrame:
    """Writes the single-group peer average as one JSON object (NULLs kept) and returns it as read back."""
    from trialscope.sources.store import store_root

    path = f"{store_root(spark, root)}/peer_average_json"
    averages = peer_average(spark, root)
    nit.peer_average_json(averages).coalesce(1).write.mode("overwrite").text(path)
    return spark.read.schema(averages.schema).json(path)


def store_validated_plots(spark: SparkSession, root: str) -> DataFrame:
    """Writes quarantined and clean plots to the store and returns the quarantined plots with reasons."""
    from trialscope.operators import quality
    from trialscope.sources.store import store_root

    base = store_root(spark, root)
    quality.write_plot_checks(Tables(spark, root).plots, f"{base}/plots_quarantine", f"{base}/plots_clean")
    return spark.read.parquet(f"{base}/plots_quarantine").select("plot_id", "trial_id", "reasons")


def store_page_records(spark: SparkSession, root: str) -> DataFrame:
    """Writes the current page records (and quarantined exports with reasons) and returns the current table."""
    from trialscope.operators import records
    from trialscope.sources.store import store_root

    base = store_root(spark, root)
    raw = Tables(spark, root).page_records
    records.quarantined_page_records(raw).write.mode("overwrite").parquet(f"{base}/page_records_quarantine")
    current = records.ingest_page_records(raw)
    current.repartition("trial_id").write.mode("overwrite").parquet(f"{base}/page_records")
    return spark.read.schema(current.schema).parquet(f"{base}/page_records")


def _benchmark_table(spark: SparkSession, root: str) -> str:
    from trialscope.sources.store import store_root

    return f"{store_root(spark, root)}/benchmarks"


def write_peer_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Builds the benchmark table, replaces the stored one, and returns it as stored."""
    from trialscope.plans import refresh

    t = Tables(spark, root)
    return refresh.build_benchmarks(t.measurements, t.plots, t.trials, _benchmark_table(spark, root))

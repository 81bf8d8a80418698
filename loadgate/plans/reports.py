"""One function per report over a data folder: ``(spark, base_dir) -> DataFrame``.

Each reads the tables it needs from ``base_dir`` and returns a lazy DataFrame
built from the operators; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.operators import (approx, artifacts, catalog, compact, compare, drift, errors, gaps,
                                history, latency, load_checks, models, reconcile, significance,
                                slowdown, statistics)
from loadgate.operators import archives as archive_ops
from loadgate.operators import runs as run_ops
from loadgate.operators import samples as samples_ops
from loadgate.operators import summaries as summary_ops
from loadgate.plans import jobs
from loadgate.session import scratch_path
from loadgate.sources import tables as t
from loadgate.sources.sinks import read_replaced


# -- request samples -------------------------------------------------------------

def filter_server_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid samples that returned 500, 501, 502 or 503."""
    return samples_ops.filter_server_errors(t.samples(spark, base_dir))


def count_errors_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid samples per run, label and response code."""
    return errors.count_errors_by_label(t.samples(spark, base_dir))


def error_count_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of 500, 501, 502 and 503 side by side per run and label."""
    return errors.error_count_matrix(t.samples(spark, base_dir))


def sum_5xx_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Server errors per run and label, 0 for labels without any."""
    return errors.sum_5xx_by_label(t.samples(spark, base_dir))


def total_5xx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Server errors per run."""
    return errors.total_5xx(t.samples(spark, base_dir))


def label_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load-report statistics per run and label from the raw log."""
    return statistics.label_statistics(t.samples(spark, base_dir))


def statistics_with_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label statistics plus a Total row per run, Total last."""
    return statistics.statistics_with_total(t.samples(spark, base_dir))


# -- summaries -------------------------------------------------------------------

def total_error_pct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, the overall error percentage of its summary."""
    return summary_ops.total_error_pct(t.summaries(spark, base_dir))


def summary_label_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summaries that repeat a label."""
    return summary_ops.label_violations(t.summaries(spark, base_dir))


def ingest_run_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed summary rows with parsed error %, NaN as null and repeat flags."""
    return summary_ops.typed_summaries(t.summaries(spark, base_dir))


# -- comparison and gate ---------------------------------------------------------

def pair_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run with the previous run of its suite."""
    return run_ops.pair_releases(t.runs(spark, base_dir))


def timestamped_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Output keys per run stamped from its trigger time."""
    return run_ops.timestamped_keys(spark, t.runs(spark, base_dir))


def compare_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and label: p90 change against the previous run, 5xx, status."""
    return compare.compare_releases(t.samples(spark, base_dir), t.summaries(spark, base_dir),
                                    t.runs(spark, base_dir))


def release_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The comparison with bands, row index and the strict run verdict."""
    return compare.release_gate(t.samples(spark, base_dir), t.summaries(spark, base_dir),
                                t.runs(spark, base_dir))


def gate_from_report_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the report archives as summary CSVs, read them back and gate each run."""
    out = scratch_path(spark, "report-files")
    jobs.gate_exported_runs_job(spark, t.archives(spark, base_dir), t.samples(spark, base_dir), out)
    return read_replaced(spark, f"{out}/gate", compare.GATE_SCHEMA)


def gate_latest_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate report of each suite's newest run."""
    return compare.gate_latest_release(t.samples(spark, base_dir),
                                       t.summaries(spark, base_dir), t.runs(spark, base_dir))


def compare_with_last_passing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and label, the comparison against the suite's last passing run."""
    return compare.compare_with_last_passing(t.samples(spark, base_dir),
                                             t.summaries(spark, base_dir), t.runs(spark, base_dir))


def latency_shift_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and label, rank-sum test of latencies against the previous run."""
    return significance.latency_shift_significance(t.samples(spark, base_dir),
                                                   t.runs(spark, base_dir))


def run_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strict and lenient run verdicts."""
    return compare.run_verdicts(t.samples(spark, base_dir), t.summaries(spark, base_dir))


def compare_two_runs(spark: SparkSession, base_dir: str, baseline_run_id: str | None = None,
                     candidate_run_id: str | None = None) -> DataFrame:
    """Compare two chosen runs; by default the two newest runs of the first suite.

    Without explicit ids the pair is chosen with a one-row query over the runs
    table (the newest run of the alphabetically first suite and the run before it).
    """
    if baseline_run_id is None or candidate_run_id is None:
        pairs = run_ops.pair_releases(t.runs(spark, base_dir)) \
            .where("previous_run_id IS NOT NULL") \
            .orderBy("suite", F.col("run_number").desc()).limit(1).collect()
        if not pairs:
            return compare.compare_two_runs(t.samples(spark, base_dir).limit(0),
                                            t.summaries(spark, base_dir), "", "")
        baseline_run_id, candidate_run_id = pairs[0].previous_run_id, pairs[0].run_id
    return compare.compare_two_runs(t.samples(spark, base_dir), t.summaries(spark, base_dir),
                                    baseline_run_id, candidate_run_id)


# -- log audits ------------------------------------------------------------------

def run_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: header lines, truncated lines, duplicates and valid samples."""
    return samples_ops.run_completeness(t.samples(spark, base_dir), t.runs(spark, base_dir))


def duplicate_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines stored more than once."""
    return samples_ops.duplicate_samples(t.samples(spark, base_dir))


def out_of_order_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples flushed to the log long after later requests."""
    return samples_ops.out_of_order_samples(t.samples(spark, base_dir))


def distinct_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's labels in order of first appearance."""
    return samples_ops.distinct_labels(t.samples(spark, base_dir))


def ingest_sample_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean sample table: distinct valid lines, all columns as written."""
    return samples_ops.clean_samples(t.samples(spark, base_dir))


def compact_sample_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw logs as counts that still give exact label statistics and gate reports."""
    return compact.compact_samples(t.samples(spark, base_dir))


# -- errors ----------------------------------------------------------------------

def response_code_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, samples and share per response-code class."""
    return errors.response_code_breakdown(t.samples(spark, base_dir))


def non_http_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per suite, the non-HTTP failures seen."""
    return errors.non_http_failures(t.samples(spark, base_dir))


def failure_message_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per suite, failures grouped by masked first message line."""
    return errors.failure_message_groups(t.samples(spark, base_dir))


def error_rate_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, label and minute: failure share."""
    return errors.error_rate_per_minute(t.samples(spark, base_dir))


def error_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, bursts of failures close together in time."""
    return errors.error_bursts(t.samples(spark, base_dir))


def run_error_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and label, when failures first reach 5 % of a minute's requests."""
    return errors.run_error_timeline(t.samples(spark, base_dir), t.runs(spark, base_dir))


# -- latency and load ------------------------------------------------------------

def throughput_per_second(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and second: started requests, failures, mean latency."""
    return latency.throughput_per_second(t.samples(spark, base_dir))


def latency_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and label, power-of-two latency histogram."""
    return latency.latency_histogram(t.samples(spark, base_dir))


def concurrency_latency_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, latency against active virtual users."""
    return latency.concurrency_latency_curve(t.samples(spark, base_dir))


def steady_state_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and label, statistics after the planned ramp-up."""
    return latency.steady_state_statistics(t.samples(spark, base_dir), t.runs(spark, base_dir))


def apdex_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and label, the application performance index."""
    return latency.apdex_by_label(t.samples(spark, base_dir))


def slowest_samples_top_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and label, the five slowest samples."""
    return latency.slowest_samples_top_k(t.samples(spark, base_dir))


def run_duration_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed against planned run length, and the longest pause."""
    return latency.run_duration_check(t.samples(spark, base_dir), t.runs(spark, base_dir))


def endpoint_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per suite and endpoint template: samples, p90, error %."""
    return latency.endpoint_rollup(t.samples(spark, base_dir))


def release_tag_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per suite, release tag and label, pooled statistics."""
    return latency.release_tag_statistics(t.samples(spark, base_dir), t.runs(spark, base_dir))


# -- approximate -----------------------------------------------------------------

def approx_label_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and label, approximate p50/p90/p99."""
    return approx.approx_label_percentiles(t.samples(spark, base_dir))


def approx_distinct_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per suite and label, approximate distinct URLs."""
    return approx.approx_distinct_urls(t.samples(spark, base_dir))


def approx_history_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per suite and label, approximate p90/p99 over the whole history."""
    return approx.approx_history_quantiles(t.samples(spark, base_dir))


def heavy_hitter_error_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per suite, labels with a large share of failures."""
    return approx.heavy_hitter_error_labels(t.samples(spark, base_dir))


# -- history ---------------------------------------------------------------------

def label_p90_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per suite and label, summary p90 per run and its change."""
    return history.label_p90_history(t.summaries(spark, base_dir), t.runs(spark, base_dir))


def rolling_baseline_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary p90 against the median of the five previous runs."""
    return history.rolling_baseline_comparison(t.summaries(spark, base_dir),
                                               t.runs(spark, base_dir))


def ewma_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exponentially weighted p90 baseline per label."""
    return history.ewma_baseline(t.summaries(spark, base_dir), t.runs(spark, base_dir))


def change_point_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs where a label's p90 level shifted lastingly."""
    return history.change_point_runs(t.summaries(spark, base_dir), t.runs(spark, base_dir))


def _comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return compare.comparison(t.samples(spark, base_dir), t.summaries(spark, base_dir),
                              t.runs(spark, base_dir))


def regression_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels failing the gate in consecutive runs."""
    return history.regression_streaks(_comparison(spark, base_dir))


def flaky_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often labels flip between PASS and FAIL."""
    return history.flaky_labels(_comparison(spark, base_dir))


def top_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 worst latency regressions across all runs."""
    return history.top_regressions(_comparison(spark, base_dir))


def label_set_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels added or dropped between consecutive runs."""
    return history.label_set_changes(t.samples(spark, base_dir), t.runs(spark, base_dir))


def suite_status_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each suite's newest verdict, its slowest label, and since when it has been failing."""
    return history.suite_status_board(release_gate(spark, base_dir), t.runs(spark, base_dir))


def expiring_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs whose report artifact will expire, and what is left of their results then."""
    return gaps.expiring_reports(t.runs(spark, base_dir), t.artifacts(spark, base_dir),
                                 t.summaries(spark, base_dir), t.archives(spark, base_dir),
                                 t.samples(spark, base_dir))


def creeping_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels that got slower over several runs in steps that each passed the gate."""
    return drift.creeping_regressions(t.summaries(spark, base_dir), t.runs(spark, base_dir))


def rerun_noise(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far p90 moves between runs of the same release under the same load."""
    return drift.rerun_noise(t.summaries(spark, base_dir), t.runs(spark, base_dir))


def gate_threshold_tradeoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confirmed regressions caught against false alarms, for each latency limit."""
    return drift.gate_threshold_tradeoff(compare_releases(spark, base_dir), t.runs(spark, base_dir))


def slowdown_phases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and label, whether connecting, the first byte or receiving got slower."""
    return drift.slowdown_phases(t.samples(spark, base_dir), t.runs(spark, base_dir))


def complete_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary for every run: stored, else from its report archive, else from its log."""
    return gaps.complete_summaries(t.summaries(spark, base_dir), t.archives(spark, base_dir),
                                   t.samples(spark, base_dir))


def suite_monthly_pass_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per suite and month, gated runs passing the strict verdict."""
    return history.suite_monthly_pass_rate(spark, release_gate(spark, base_dir),
                                           t.runs(spark, base_dir))


# -- storage listing -------------------------------------------------------------

def file_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored objects under perf/."""
    return catalog.file_catalog(t.objects(spark, base_dir))


def latest_object(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest stored object and its prefix."""
    return catalog.latest_object(t.objects(spark, base_dir))


def object_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objects per parent prefix."""
    return catalog.object_prefixes(t.objects(spark, base_dir))


def latest_n_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two newest objects of every suite folder."""
    return catalog.latest_n_objects(t.objects(spark, base_dir))


def latest_two_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current and previous release object per suite folder."""
    return catalog.latest_two_runs(t.objects(spark, base_dir))


def storage_usage_by_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Objects and bytes per top folder, month and storage class."""
    return catalog.storage_usage_by_prefix(spark, t.objects(spark, base_dir))


def unreferenced_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored objects no summary points to."""
    return catalog.unreferenced_objects(t.objects(spark, base_dir), t.summaries(spark, base_dir))


# -- artifacts and archives ------------------------------------------------------

def first_artifact_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per workflow run, the first html-report artifact."""
    return artifacts.first_artifact_by_name(t.artifacts(spark, base_dir))


def report_artifact_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, report artifacts and stored archives."""
    return artifacts.report_artifact_status(t.runs(spark, base_dir), t.artifacts(spark, base_dir),
                                            t.archives(spark, base_dir))


def missing_run_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs lacking a log, summary, archive or report artifact."""
    return artifacts.missing_run_outputs(t.runs(spark, base_dir), t.samples(spark, base_dir),
                                         t.summaries(spark, base_dir),
                                         t.archives(spark, base_dir),
                                         t.artifacts(spark, base_dir))


def runner_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per CI runner, aborted, resumed and restarted runs and duration overrun."""
    return artifacts.runner_health(t.runs(spark, base_dir), t.samples(spark, base_dir))


def validate_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report archives whose statistics document is unusable."""
    return archive_ops.validate_statistics(t.archives(spark, base_dir))


def explode_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every accepted statistics document, one row per entry."""
    return archive_ops.explode_statistics(t.archives(spark, base_dir))


def export_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's newest report archive as a summary, Total last."""
    return archive_ops.export_summary(t.archives(spark, base_dir)) \
        .select(*archive_ops.SUMMARY_COLUMNS)


def summary_vs_archive_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored summary p90 against the newest valid archive's."""
    return reconcile.summary_vs_archive_diff(t.summaries(spark, base_dir),
                                             archive_ops.export_summary(t.archives(spark, base_dir)))


def summary_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary sample counts against counts from the log."""
    return reconcile.summary_reconciliation(t.summaries(spark, base_dir),
                                            t.samples(spark, base_dir))


# -- load and interference -------------------------------------------------------

def planned_mix_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests sent against the mix that each run's test plan asked for."""
    return load_checks.planned_mix_check(t.samples(spark, base_dir), t.planned(spark, base_dir))


def planned_load_reached(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether and when each run had its planned users, and its most requests in flight."""
    return load_checks.planned_load_reached(t.samples(spark, base_dir), t.runs(spark, base_dir))


def label_capacity_knee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and label, the users above which p90 grows faster than the load."""
    return load_checks.label_capacity_knee(t.samples(spark, base_dir))


def overlapping_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs that shared a runner or target host at the same time."""
    return load_checks.overlapping_runs(t.samples(spark, base_dir), t.runs(spark, base_dir))


def slowdown_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's change in mean response time, split by label into latency and mix."""
    return slowdown.slowdown_attribution(t.samples(spark, base_dir), t.runs(spark, base_dir))


# -- models ----------------------------------------------------------------------

def label_latency_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels clustered by latency-distribution shape."""
    return models.label_latency_clusters(t.samples(spark, base_dir))


def run_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How unusual each run is against its suite's history."""
    return models.run_anomaly_scores(t.samples(spark, base_dir), t.runs(spark, base_dir))


def triage_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted triage (confirmed or noise) for failing runs."""
    predictions, _ = models.triage_classifier(release_gate(spark, base_dir),
                                              t.runs(spark, base_dir))
    return predictions

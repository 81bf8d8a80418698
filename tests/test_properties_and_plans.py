"""Properties of the reports and checks on their physical plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from loadgate.plans import reports
from loadgate.sources import tables as t
from tests.frames import assert_same_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow", "MapInArrow")
# Reports that open ZIP archives on executors; the only ones allowed Python.
ARCHIVE_REPORTS = {"validate_statistics", "explode_statistics", "export_summary",
                   "summary_vs_archive_diff", "complete_summaries", "expiring_reports"}
MODEL_REPORTS = {"label_latency_clusters", "run_anomaly_scores", "triage_classifier"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = reports.release_gate(spark, small_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        many = reports.release_gate(spark, small_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(one, many)


def test_label_counts_add_up_to_total(spark, small_dir):
    rows = reports.statistics_with_total(spark, small_dir)
    sums = rows.groupBy("run_id", "is_total").agg(F.sum("samples").alias("n")).collect()
    by_run = {}
    for r in sums:
        by_run.setdefault(r.run_id, {})[r.is_total] = r.n
    assert by_run and all(v[True] == v[False] for v in by_run.values())
    last = rows.groupBy("run_id").agg(F.max_by("is_total", "seq").alias("t")).collect()
    assert all(r.t for r in last)


def test_lenient_fail_implies_strict_fail(spark, medium_dir):
    rows = reports.run_verdicts(spark, medium_dir).collect()
    assert rows
    assert all(r.verdict_strict == "FAIL" for r in rows if r.verdict_lenient == "FAIL")


def test_comparison_scans_samples_once_with_pruning_and_pushdown(spark, small_dir):
    plan = _plan(reports.compare_releases(spark, small_dir))
    scans = [m for m in re.findall(r"FileScan parquet [^\n]*", plan) if "request_samples" in m]
    assert len(scans) == 1
    listed = re.match(r"FileScan parquet \[([^\]]*)\]", scans[0]).group(1)
    cols = {c.split("#")[0] for c in listed.split(",")}
    assert cols == {"run_id", "suite", "seq", "start_ms", "elapsed_ms", "label",
                    "response_code", "success"}
    assert "IsNotNull(start_ms)" in scans[0] and "IsNotNull(success)" in scans[0]


@pytest.mark.parametrize("name", sorted(n for n in dir(reports) if not n.startswith("_")
                                        and callable(getattr(reports, n))
                                        and getattr(reports, n).__module__ == reports.__name__))
def test_no_python_outside_archive_parsing(spark, small_dir, name):
    if name in MODEL_REPORTS or name == "compare_two_runs":
        pytest.skip("model reports train during planning; compare_two_runs picks a pair first")
    plan = _plan(getattr(reports, name)(spark, small_dir))
    uses_python = any(node in plan for node in PYTHON_NODES)
    assert uses_python == (name in ARCHIVE_REPORTS)


def test_windows_are_partitioned(spark, small_dir):
    for name in ["release_gate", "distinct_labels", "out_of_order_samples", "error_bursts",
                 "slowest_samples_top_k", "label_p90_history", "regression_streaks"]:
        plan = _plan(getattr(reports, name)(spark, small_dir))
        for window in re.findall(r"Window \[[^\n]*", plan):
            # "Window [functions], [partition keys], [order]": keys must not be empty.
            assert re.search(r"\], \[[^\]]+\]", window), (name, window)


def test_top_k_filter_becomes_a_group_limit(spark, small_dir):
    plan = _plan(reports.slowest_samples_top_k(spark, small_dir))
    assert "WindowGroupLimit" in plan

"""Reports over small tables whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

from loadgate.operators import compare, errors, history, reconcile
from loadgate.plans import stream_reports
from loadgate.sources import tables as t
from tests.builders import run_rows, sample_rows, summary_rows


def test_a_label_missing_from_the_log_counts_as_zero(spark):
    samples = sample_rows(spark, [{"run_id": "r", "label": "a"}] * 3)
    summaries = summary_rows(spark, [{"run_id": "r", "label": "a", "samples": 2},
                                     {"run_id": "r", "label": "gone", "samples": 143}])
    got = {r.label: (r.samples_log, r.difference, r.in_log)
           for r in reconcile.summary_reconciliation(summaries, samples).collect()}
    assert got == {"a": (3, 1, True), "gone": (0, -143, False)}


def test_a_run_that_repeats_a_label_is_no_baseline(spark):
    runs = run_rows(spark, [{"run_id": f"r{i}", "triggered_at": dt.datetime(2026, 1, i)}
                            for i in range(1, 5)])
    samples = sample_rows(spark, [{"run_id": f"r{i}", "label": "a"} for i in range(1, 5)])
    rows = [{"run_id": f"r{i}", "label": "a", "p90_ms": 100.0} for i in (1, 2, 2, 3, 4)]
    got = {r.run_id: r.baseline_run_id for r in compare.compare_with_last_passing(
        samples, summary_rows(spark, rows), runs).collect()}
    assert got == {"r1": None, "r3": "r1", "r4": "r3"}


def test_copies_of_an_error_count_once(spark):
    lines = [{"run_id": "r", "label": "a", "seq": 1, "response_code": "500"},
             {"run_id": "r", "label": "a", "seq": 1, "response_code": "500"},
             {"run_id": "r", "label": "a", "seq": 2, "response_code": "503"},
             {"run_id": "r", "label": "a", "seq": 3, "response_code": "504"},
             {"run_id": "r", "label": None, "seq": 4}]
    samples = sample_rows(spark, lines)
    assert {(r.label, r.errors_5xx) for r in errors.sum_5xx_by_label(samples).collect()} \
        == {("a", 2), (None, 0)}
    assert [r.total_5xx for r in errors.total_5xx(samples).collect()] == [2]
    matrix = {r.label: (r.c500, r.c503) for r in errors.error_count_matrix(samples).collect()}
    assert matrix == {"a": (1, 1), None: (0, 0)}


def test_slow_baseline_remembers_its_whole_history(spark):
    values = [1000.0] + [100.0] * 199
    start = dt.datetime(2026, 1, 1)
    runs = run_rows(spark, [{"run_id": f"r{i:03d}", "triggered_at": start + dt.timedelta(days=i)}
                            for i in range(200)])
    summaries = summary_rows(spark, [{"run_id": f"r{i:03d}", "label": "a", "p90_ms": v}
                                     for i, v in enumerate(values)])
    expected = values[0]
    for value in values[1:-1]:
        expected = 0.01 * value + 0.99 * expected
    last = history.ewma_baseline(summaries, runs, alpha=0.01).where("run_id = 'r199'").first()
    assert abs(last.baseline_before - expected) < 1e-6


def test_streams_read_tables_of_several_files(spark, small_dir, tmp_out):
    samples = t.samples(spark, small_dir)
    samples.repartition(3).write.parquet(f"{tmp_out}/request_samples.parquet")
    got = stream_reports.stream_dedup_samples(spark, tmp_out)
    assert got.count() == samples.distinct().count() > 0

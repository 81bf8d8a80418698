"""Counts over raw samples worked out by hand; all rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from loadgate.operators import compare, errors, samples as sample_ops
from tests.builders import sample_rows, summary_rows

LINES = [  # a copy of line 2, null labels and codes, text that only looks like a server error
    {"run_id": "a", "seq": 1, "label": "x", "response_code": "200"},
    {"run_id": "a", "seq": 2, "label": "x", "response_code": "503"},
    {"run_id": "a", "seq": 2, "label": "x", "response_code": "503"},
    {"run_id": "a", "seq": 3, "label": "x", "response_code": "503"},
    {"run_id": "a", "seq": 4, "label": None, "response_code": "500"},
    {"run_id": "a", "seq": 5, "label": "x ", "response_code": None},
    {"run_id": "a", "seq": 6, "label": "x", "response_code": "504"},
    {"run_id": "a", "seq": 7, "label": "x", "response_code": " 500"},
    {"run_id": "a", "seq": 8, "label": "x", "response_code": "Non HTTP response code: 500"},
    {"run_id": "a", "seq": 9, "label": "late", "response_code": "500", "success": None},
    {"run_id": "b", "seq": 1, "label": "x", "response_code": "501", "success": False},
]


def _tuples(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_error_counts_with_copies_and_nulls(spark):
    lines = sample_rows(spark, LINES)
    assert _tuples(errors.count_errors_by_label(lines)) == sorted([
        ("a", "x", "200", 1), ("a", "x", "503", 2), ("a", None, "500", 1), ("a", "x ", None, 1),
        ("a", "x", "504", 1), ("a", "x", " 500", 1), ("a", "x", "Non HTTP response code: 500", 1),
        ("b", "x", "501", 1)], key=str)


def test_only_exact_server_errors_are_kept(spark):
    kept = [(r.run_id, r.seq, r.response_code)
            for r in sample_ops.filter_server_errors(sample_rows(spark, LINES)).orderBy("run_id", "seq").collect()]
    assert kept == [("a", 2, "503"), ("a", 3, "503"), ("a", 4, "500"), ("b", 1, "501")]


def test_label_positions_with_copies_and_a_null_label(spark):
    shuffled = sample_rows(spark, LINES[::-1]).repartition(3)
    assert _tuples(sample_ops.distinct_labels(shuffled)) == sorted([
        ("a", "x", 1, 0), ("a", None, 4, 1), ("a", "x ", 5, 2), ("b", "x", 1, 0)], key=str)


def test_run_verdicts_count_errors_once_and_shuffle_no_plain_samples(spark):
    lines = sample_rows(spark, LINES + [{"run_id": "c", "seq": i, "response_code": "200"} for i in (1, 2)])
    summaries = summary_rows(spark, [{"run_id": run, "label": "Total", "error_pct": pct}
                                     for run, pct in (("a", "1.01%"), ("b", "1.01%"), ("c", "1.0"))])
    found = compare.run_verdicts(lines, summaries)
    assert _tuples(found) == [("a", 1.01, 3, "FAIL", "FAIL"), ("b", 1.01, 1, "FAIL", "PASS"),
                              ("c", 1.0, 0, "PASS", "PASS")]
    assert [r.total_5xx for r in errors.total_5xx(lines).orderBy("run_id").collect()] == [3, 1, 0]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # errors alone are told apart by their line
    assert "CASE WHEN response_code" in plan and "Aggregate [run_id#" in plan
    keys = [line for line in plan.splitlines() if "Aggregate [" in line and ", seq#" in line.split("]")[0]]
    assert not keys, keys
    assert found.where(F.col("verdict_strict").isNull()).count() == 0

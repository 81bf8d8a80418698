"""Golden comparison and verdict cases worked by hand from the gate's rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from loadgate.operators import compare
from loadgate.operators.summaries import RepeatedLabelError, check_no_violations
from tests.builders import run_rows, sample_rows, summary_rows

# label: (codes in the current log, previous p90, current p90)
GOLDEN_INPUT = {
    "steady": (["200"], 100.0, 100.0),
    "faster": (["404", "Non HTTP response code: java.net.SocketException"], 150.0, 100.0),
    "boundary": (["504"], 90.0, 100.0),
    "just_over": (["200"], 899.96, 1000.0),
    "tiny": (["200"], 999.96, 1000.0),
    "slower": (["200"], 100.0, 200.0),
    "errors": (["500", "501", "502", "503", "200"], 100.0, 100.0),
    "new": (["200"], None, 100.0),
    "unsummarized": (["200"], 100.0, None),
    "zero_now": (["200"], 100.0, 0.0),
    "zero_both": (["200"], 0.0, 0.0),
}

# label: (5xx, difference, deviation, status, band)
GOLDEN_OUTPUT = {
    "steady": (0, 0.0, 0.0, "PASS", "green"),
    "faster": (0, 50.0, 50.0, "PASS", "green"),
    "boundary": (0, -10.0, -10.0, "PASS", "amber"),
    "just_over": (0, -100.04, -10.0, "FAIL", "amber"),
    "tiny": (0, -0.04, 0.0, "PASS", "green"),
    "slower": (0, -100.0, -50.0, "FAIL", "red"),
    "errors": (4, 0.0, 0.0, "FAIL", "green"),
    "new": (0, None, None, "FAIL", None),
    "unsummarized": (0, None, None, "FAIL", None),
    "zero_now": (0, 100.0, math.inf, "PASS", "green"),
    "zero_both": (0, 0.0, None, "FAIL", None),
}


def _golden_tables(spark):
    samples, prev_summary, cur_summary = [], [], []
    for label, (codes, prev, cur) in GOLDEN_INPUT.items():
        for code in codes:
            samples.append({"run_id": "r2", "label": label, "response_code": code,
                            "success": code == "200"})
        if label != "new":
            prev_summary.append({"run_id": "r1", "label": label, "p90_ms": prev})
        if label != "unsummarized":
            cur_summary.append({"run_id": "r2", "label": label, "p90_ms": cur})
    # A copy of one line (same run and seq) counts once.
    samples.append(dict(samples[0], seq=1))
    runs = run_rows(spark, [{"run_id": "r1"}, {"run_id": "r2"}])
    return (sample_rows(spark, samples), summary_rows(spark, prev_summary + cur_summary), runs)


def test_golden_comparison(spark):
    samples, summaries, runs = _golden_tables(spark)
    rows = {r.label: r for r in compare.release_gate(samples, summaries, runs).collect()}
    assert set(rows) == set(GOLDEN_OUTPUT)
    for label, (e5xx, diff, dev, status, band) in GOLDEN_OUTPUT.items():
        r = rows[label]
        assert r.previous_run_id == "r1"
        assert (r.errors_5xx, r.status, r.band) == (e5xx, status, band), label
        assert (r.p90_difference is None) == (diff is None), label
        if diff is not None:
            assert r.p90_difference == pytest.approx(diff), label
        assert (r.deviation_pct is None) == (dev is None), label
        if dev is not None:
            assert r.deviation_pct == dev or r.deviation_pct == pytest.approx(dev), label
    # Row index follows first appearance in the log.
    order = sorted(rows.values(), key=lambda r: r.row_index)
    assert [r.label for r in order] == list(GOLDEN_INPUT)
    assert {r.total_5xx for r in rows.values()} == {4}
    assert {r.verdict for r in rows.values()} == {"FAIL"}


def test_negative_zero_is_removed(spark):
    samples = sample_rows(spark, [{"run_id": "r2", "label": "a"}])
    summaries = summary_rows(spark, [{"run_id": "r1", "label": "a", "p90_ms": 100.001},
                                     {"run_id": "r2", "label": "a", "p90_ms": 100.002}])
    runs = run_rows(spark, [{"run_id": "r1"}, {"run_id": "r2"}])
    r = compare.compare_releases(samples, summaries, runs).collect()[0]
    assert math.copysign(1.0, r.deviation_pct) == 1.0 and r.deviation_pct == 0.0
    assert math.copysign(1.0, r.p90_difference) == 1.0


@pytest.mark.parametrize("pct,total,lenient,strict", [
    ("0", 0, "PASS", "PASS"), ("1", 1, "PASS", "PASS"), ("1.01", 1, "PASS", "FAIL"),
    ("0.5", 4, "PASS", "FAIL"), ("1.01%", 2, "FAIL", "FAIL"), (None, 4, "PASS", "FAIL")])
def test_verdict_truth_table(spark, pct, total, lenient, strict):
    lines = [{"run_id": "r1", "label": "a", "response_code": "500", "success": False}
             for _ in range(total)] + [{"run_id": "r1", "label": "a"}]
    samples = sample_rows(spark, lines)
    summaries = summary_rows(spark, [{"run_id": "r1", "label": "a", "p90_ms": 1.0},
                                     {"run_id": "r1", "label": "Total", "error_pct": pct}])
    r = compare.run_verdicts(samples, summaries).collect()[0]
    assert (r.verdict_lenient, r.verdict_strict) == (lenient, strict)


def test_error_pct_forms_and_last_row_fallback(spark):
    from loadgate.operators.summaries import total_error_pct
    summaries = summary_rows(spark, [
        {"run_id": "a", "label": "x", "error_pct": "9%"}, {"run_id": "a", "label": "Total", "error_pct": "1.50%"},
        {"run_id": "b", "label": "x", "error_pct": "3"}, {"run_id": "b", "label": "y", "error_pct": " 1.5 "},
        {"run_id": "c", "label": "x", "error_pct": ""},
        {"run_id": "d", "label": "Total", "error_pct": "2"}, {"run_id": "d", "label": "x", "error_pct": "7"}])
    got = {r.run_id: (r.source, r.total_error_pct) for r in total_error_pct(summaries).collect()}
    assert got == {"a": ("total", 1.5), "b": ("last", 1.5), "c": ("last", None),
                   "d": ("total", 2.0)}


def test_repeated_label_withholds_run_and_strict_mode_raises(spark):
    samples = sample_rows(spark, [{"run_id": "r2", "label": "a"}, {"run_id": "r3", "label": "a"}])
    summaries = summary_rows(spark, [
        {"run_id": "r1", "label": "a", "p90_ms": 1.0},
        {"run_id": "r2", "label": "a", "p90_ms": 1.0}, {"run_id": "r2", "label": "unused", "p90_ms": 1.0},
        {"run_id": "r2", "label": "unused", "p90_ms": 2.0},
        {"run_id": "r3", "label": "a", "p90_ms": 1.0}])
    runs = run_rows(spark, [{"run_id": "r1"}, {"run_id": "r2"}, {"run_id": "r3"}])
    # r2 repeats a label; r3 is compared with r2, so both are withheld.
    assert compare.compare_releases(samples, summaries, runs).count() == 0
    with pytest.raises(RepeatedLabelError):
        check_no_violations(summaries)


def test_labels_are_exact_text_and_null_label_counts(spark):
    samples = sample_rows(spark, [
        {"run_id": "r2", "label": "Login"}, {"run_id": "r2", "label": "Login "},
        {"run_id": "r2", "label": "NA"}, {"run_id": "r2", "label": 'a "q", b'},
        {"run_id": "r2", "label": None, "response_code": "502", "success": False}])
    summaries = summary_rows(spark, [{"run_id": "r1", "label": "Login", "p90_ms": 10.0},
                                     {"run_id": "r2", "label": "Login", "p90_ms": 10.0},
                                     {"run_id": "r2", "label": "Retired", "p90_ms": 10.0}])
    runs = run_rows(spark, [{"run_id": "r1"}, {"run_id": "r2"}])
    rows = {r.label: r for r in compare.compare_releases(samples, summaries, runs).collect()}
    assert set(rows) == {"Login", "Login ", "NA", 'a "q", b', None}
    assert rows["Login"].status == "PASS" and rows["Login "].status == "FAIL"
    assert rows[None].errors_5xx == 1 and rows[None].status == "FAIL"


def test_single_run_suite_has_null_baseline(spark):
    samples = sample_rows(spark, [{"run_id": "only", "label": "a"}])
    summaries = summary_rows(spark, [{"run_id": "only", "label": "a", "p90_ms": 5.0}])
    runs = run_rows(spark, [{"run_id": "only"}])
    r = compare.compare_releases(samples, summaries, runs).collect()[0]
    assert r.previous_run_id is None and r.p90_previous is None and r.status == "FAIL"


def test_equal_trigger_times_put_smaller_run_id_later(spark):
    from loadgate.operators.runs import pair_releases
    import datetime as dt
    t = dt.datetime(2026, 2, 1)
    runs = run_rows(spark, [{"run_id": "b", "triggered_at": t}, {"run_id": "a", "triggered_at": t},
                            {"run_id": "c", "triggered_at": t + dt.timedelta(hours=1)}])
    got = {r.run_id: (r.run_number, r.previous_run_id) for r in pair_releases(runs).collect()}
    assert got == {"b": (1, None), "a": (2, "b"), "c": (3, "a")}


def test_self_comparison_gives_zero_deviation(spark, small_dir):
    """Comparing every run with itself: deviation 0 wherever p90 is non-zero."""
    from loadgate.sources import tables as t
    samples, summaries = t.samples(spark, small_dir), t.summaries(spark, small_dir)
    pairs = t.runs(spark, small_dir).select("run_id", F.col("run_id").alias("previous_run_id"),
                                            F.lit(1).alias("run_number"))
    rows = compare.compare_labels(compare.label_errors(samples), summaries, pairs)
    bad = rows.where("p90_current IS NOT NULL AND p90_current <> 0 AND deviation_pct <> 0")
    assert bad.count() == 0


def test_parse_percent_reads_only_decimal_text(spark):
    from loadgate.functions.columns import parse_percent
    values = ["1.50%", "1.5", " 1.5 ", "%", "", None, "NaN", "Infinity", "abc", "1e2", "-0.5%", ".5"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.p for r in df.select(parse_percent("s").alias("p")).collect()]
    assert got == [1.5, 1.5, 1.5, None, None, None, None, None, None, 100.0, -0.5, 0.5]


def test_last_passing_run_is_the_baseline(spark):
    # r1 passes, r2 fails its verdict (error % 5), r3 is compared with r1, r4 with r3.
    samples = sample_rows(spark, [{"run_id": r, "label": "a"} for r in ("r1", "r2", "r3", "r4")])
    summaries = summary_rows(spark, [
        {"run_id": "r1", "label": "a", "p90_ms": 100.0}, {"run_id": "r1", "label": "Total", "error_pct": "0"},
        {"run_id": "r2", "label": "a", "p90_ms": 300.0}, {"run_id": "r2", "label": "Total", "error_pct": "5"},
        {"run_id": "r3", "label": "a", "p90_ms": 105.0}, {"run_id": "r3", "label": "Total", "error_pct": "0.5"},
        {"run_id": "r4", "label": "a", "p90_ms": 105.0}, {"run_id": "r4", "label": "Total", "error_pct": "0"}])
    runs = run_rows(spark, [{"run_id": r} for r in ("r1", "r2", "r3", "r4")])
    got = {r.run_id: (r.baseline_run_id, r.status)
           for r in compare.compare_with_last_passing(samples, summaries, runs).collect()}
    assert got == {"r1": (None, "FAIL"), "r2": ("r1", "FAIL"), "r3": ("r1", "PASS"),
                   "r4": ("r3", "PASS")}

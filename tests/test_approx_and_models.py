"""Approximate reports stay within their promised error; models learn."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from loadgate.operators import approx, samples as sample_ops
from loadgate.sources import tables as t
from tests.builders import sample_rows


def _nearest_rank(values, q):
    k = max(1, math.ceil(q / 100.0 * len(values) - 1e-12))
    return values[min(k, len(values)) - 1]


def test_approx_percentiles_within_rank_error(spark, medium_dir):
    samples = t.samples(spark, medium_dir)
    got = {(r.run_id, r.label): r for r in approx.approx_label_percentiles(samples).collect()}
    groups = (sample_ops.valid_samples(samples, ["label", "elapsed_ms"])
              .groupBy("run_id", "label").agg(F.sort_array(F.collect_list("elapsed_ms")).alias("v"))
              .collect())
    for g in groups:
        r = got[(g.run_id, g.label)]
        assert r.samples == len(g.v)
        for p, value in ((50, r.p50_ms), (90, r.p90_ms), (99, r.p99_ms)):
            lo = _nearest_rank(g.v, max(p - 1, 0))
            hi = _nearest_rank(g.v, min(p + 1, 100))
            assert lo <= value <= hi and value in g.v


def test_history_quantiles_pool_all_runs(spark, small_dir):
    samples = t.samples(spark, small_dir)
    got = {(r.suite, r.label): r.samples for r in approx.approx_history_quantiles(samples).collect()}
    want = {(r.suite, r.label): r["count"] for r in
            sample_ops.valid_samples(samples, ["suite", "label"]).groupBy("suite", "label")
            .count().collect()}
    assert got == want


def test_distinct_urls_exact_when_small_and_close_when_large(spark):
    rnd = random.Random(4)
    lines = [{"run_id": "r", "label": "big", "url": f"https://h.test/i/{rnd.randint(0, 30000)}"}
             for _ in range(20000)]
    lines += [{"run_id": "r", "label": lbl, "url": f"https://h.test/{i % n}"}
              for lbl, n in (("one", 1), ("few", 7), (None, 99)) for i in range(400)]
    lines += [{"run_id": "r", "label": "few", "url": None}]
    df = sample_rows(spark, lines)
    got = {r.label: r.distinct_urls for r in approx.approx_distinct_urls(df).collect()}
    exact_big = len({ln["url"] for ln in lines if ln["label"] == "big"})
    assert got["one"] == 1 and got["few"] == 7 and got[None] == 99
    assert abs(got["big"] - exact_big) <= 0.05 * exact_big


def test_heavy_hitters_meet_support_bounds(spark, medium_dir):
    samples = t.samples(spark, medium_dir)
    got = {(r.suite, r.label): r.failures_est for r in
           approx.heavy_hitter_error_labels(samples).collect()}
    fails = (sample_ops.valid_samples(samples, ["suite", "label", "success"])
             .where(~F.col("success")).groupBy("suite", "label").count().collect())
    per_suite = {}
    for r in fails:
        per_suite[r.suite] = per_suite.get(r.suite, 0) + r["count"]
    for r in fails:
        total = per_suite[r.suite]
        if r["count"] > 0.02 * total:
            assert abs(got[(r.suite, r.label)] - r["count"]) <= 0.005 * total
        if r["count"] < 0.01 * total:
            assert (r.suite, r.label) not in got


def test_histogram_statistics_equal_direct_statistics(spark, medium_dir):
    from loadgate.operators import statistics
    from tests.frames import assert_same_rows
    samples = t.samples(spark, medium_dir)
    valid = sample_ops.valid_samples(samples, statistics.STAT_INPUT)
    halves = [statistics.value_histogram(valid.where(F.col("seq") % 2 == i)) for i in (0, 1)]
    merged = statistics.merge_histograms(halves[0].unionByName(halves[1]))
    assert_same_rows(statistics.statistics_from_histogram(merged).toPandas(),
                     statistics.label_statistics(samples).toPandas())

"""History reports against brute-force recurrences on made-up run histories."""

from __future__ import annotations

import datetime as dt
import math
import random

from loadgate.operators import history
from tests.builders import run_rows, summary_rows


def _history(spark, values_by_label, runs=12):
    runs_df = run_rows(spark, [{"run_id": f"r{i:02d}",
                                "triggered_at": dt.datetime(2026, 1, 1) + dt.timedelta(days=i // 2)}
                               for i in range(runs)])
    rows = []
    for label, values in values_by_label.items():
        for i, v in enumerate(values):
            if v is not False:
                rows.append({"run_id": f"r{i:02d}", "label": label, "p90_ms": v})
    return summary_rows(spark, rows), runs_df


def _run_order(runs):
    # Equal trigger days put the larger run id first.
    return sorted(runs, key=lambda i: (i // 2, -i))


def test_ewma_matches_recurrence(spark):
    rnd = random.Random(1)
    values = {"a": [rnd.choice([None, float("nan"), rnd.uniform(50, 150)]) for _ in range(12)],
              "b": [rnd.uniform(1, 9) if i % 3 else False for i in range(12)],
              "c": [0.0, 10.0, 0.0, 5.0] + [False] * 8}
    summaries, runs = _history(spark, values)
    got = {(r.label, r.run_id): (r.baseline_before, r.deviation_pct)
           for r in history.ewma_baseline(summaries, runs).collect()}
    want = {}
    for label, vals in values.items():
        baseline = None
        for i in _run_order(range(12)):
            v = vals[i]
            if v is False:
                continue
            p = None if v is None or (isinstance(v, float) and math.isnan(v)) else v
            dev = None if baseline is None or p is None or p == 0 else (baseline - p) / p * 100
            want[(label, f"r{i:02d}")] = (baseline, dev)
            if p is not None:
                baseline = p if baseline is None else 0.3 * p + 0.7 * baseline
    assert set(got) == set(want)
    for k, (b, d) in want.items():
        gb, gd = got[k]
        assert (gb is None) == (b is None) and (gd is None) == (d is None), k
        if b is not None:
            assert math.isclose(gb, b, rel_tol=1e-12)
        if d is not None:
            assert math.isclose(gd, d, rel_tol=1e-9)


def test_change_points_find_a_lasting_step(spark):
    rnd = random.Random(3)
    step = [100 + rnd.uniform(-3, 3) for _ in range(6)] + [200 + rnd.uniform(-3, 3) for _ in range(6)]
    flat = [100 + rnd.uniform(-3, 3) for _ in range(12)]
    spike = [100.0] * 5 + [400.0] + [100.0] * 6
    summaries, runs = _history(spark, {"step": step, "flat": flat, "spike": spike})
    points = history.change_point_runs(summaries, runs).collect()
    order = _run_order(range(12))
    assert [(p.label, p.run_id) for p in points] == [("step", f"r{order[6]:02d}")]
    assert points[0].shift_pct > 90 and points[0].segment == 2


def test_baseline_over_many_blocks_of_runs(spark):
    count = 300
    runs = run_rows(spark, [{"run_id": f"r{i:03}"} for i in range(count)])
    value = lambda i: None if i % 11 == 3 else float(50 + (i * 37) % 100)
    rows = [{"run_id": f"r{i:03}", "label": label, "p90_ms": value(i)} for i in range(count) for label in "ab"]
    got = {(r.label, r.run_id): r.baseline_before
           for r in history.ewma_baseline(summary_rows(spark, rows), runs, block_runs=16).collect()}
    baseline = None
    for i in range(count):
        for label in "ab":
            before = got[label, f"r{i:03}"]
            assert before == baseline if baseline is None else abs(before - baseline) < 1e-9
        if value(i) is not None:
            baseline = value(i) if baseline is None else 0.3 * value(i) + 0.7 * baseline

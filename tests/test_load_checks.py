"""Load checks worked out by hand on small made-up logs."""

from __future__ import annotations

import datetime as dt

from loadgate.operators import load_checks, slowdown
from tests.builders import run_rows, sample_rows


def _by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_planned_mix_tells_missing_from_unplanned(spark):
    planned = spark.createDataFrame(
        [("a", "web", 1, "x", 3, True), ("a", "web", 2, "x", 1, True), ("a", "web", 3, "y", 4, True),
         ("a", "web", 4, "off", 9, False), ("b", "web", 1, "z", 0, True)],
        "run_id string, suite string, seq long, label string, weight long, enabled boolean")
    samples = sample_rows(spark, [{"run_id": "a", "label": c} for c in ("x", "x", "off", None)]
                          + [{"run_id": "a", "label": "x", "seq": 1}, {"run_id": "c", "label": "x"}])
    got = {k: tuple(r)[2:] for k, r in _by(load_checks.planned_mix_check(samples, planned),
                                           "run_id", "label").items()}
    assert got == {("a", "x"): (50.0, 2, 50.0, "covered"), ("a", "y"): (50.0, 0, 0.0, "missing"),
                   ("a", "off"): (0.0, 1, 25.0, "unplanned"), ("a", None): (0.0, 1, 25.0, "unplanned"),
                   ("b", "z"): (None, 0, None, "missing")}


def test_samples_that_touch_are_not_in_flight_together(spark):
    at = lambda start, length, users: {"run_id": "a", "start_ms": start, "elapsed_ms": length,
                                       "all_threads": users}
    samples = sample_rows(spark, [at(59_000, 1000, 1), at(60_000, 5, 2), at(60_001, 200_000, 3),
                                  at(60_002, 0, 3), at(180_000, 10, 2), at(180_009, 10, None)])
    runs = run_rows(spark, [{"run_id": "a", "users": 2}, {"run_id": "b", "users": 5},
                            {"run_id": "c"}])
    got = {k[0]: tuple(r)[1:] for k, r in
           _by(load_checks.planned_load_reached(samples, runs), "run_id").items()}
    assert got == {"a": (2, 3, 1000, 3), "b": (5, None, None, 0), "c": (None, None, None, 0)}


def test_knee_is_the_last_point_before_latency_outgrows_users(spark):
    curve = lambda label, points: [{"run_id": "a", "label": label, "all_threads": n, "elapsed_ms": p}
                                   for n, p in points]
    samples = sample_rows(spark, curve("bends", [(1, 100), (2, 110), (4, 120), (8, 400)])
                          + curve("flat", [(1, 100), (2, 200), (4, 400)]) + curve(None, [(3, 7)]))
    got = {k[0]: tuple(r)[2:] for k, r in
           _by(load_checks.label_capacity_knee(samples), "label").items()}
    assert got == {"bends": (4, 120.0, 8, 400.0), "flat": (None, None, 4, 400.0),
                   None: (None, None, 3, 7.0)}


def test_runs_overlap_on_a_shared_runner_or_host(spark):
    def span(run, start, end):
        return {"run_id": run, "start_ms": start, "elapsed_ms": end - start}

    runs = run_rows(spark, [{"run_id": r, "runner": runner, "target_host": host} for r, runner, host in
                            [("long", "r1", "h1"), ("b", "r1", "h2"), ("c", "r2", "h1"),
                             ("d", "r3", "h3"), ("e", "r1", "h1")]])
    samples = sample_rows(spark, [span("long", 0, 10 ** 10), span("b", 10 ** 9, 10 ** 9 + 5),
                                  span("c", 10 ** 10 - 1, 10 ** 10 + 9), span("d", 0, 10 ** 10),
                                  span("e", 10 ** 10, 10 ** 10 + 1), span("unknown", 0, 10 ** 10)])
    got = sorted(map(tuple, load_checks.overlapping_runs(samples, runs).collect()))
    assert got == [("b", "long", True, False, 5), ("c", "e", False, True, 1),
                   ("c", "long", False, True, 1)]


def test_effects_of_all_labels_add_up_to_the_change(spark):
    day = dt.datetime(2026, 1, 1)
    runs = run_rows(spark, [{"run_id": "a", "triggered_at": day},
                            {"run_id": "b", "triggered_at": day + dt.timedelta(1)},
                            {"run_id": "c", "triggered_at": day + dt.timedelta(2)}])
    rows = lambda run, *ms: [{"run_id": run, "label": c, "elapsed_ms": v} for c, v in ms]
    samples = sample_rows(spark, rows("a", ("x", 100), ("x", 100), ("x", 100), ("y", 500))
                          + rows("b", ("x", 120), ("y", 500), ("y", 500), (None, 80)))
    got = _by(slowdown.slowdown_attribution(samples, runs), "run_id", "label")
    assert set(got) == {("b", "x"), ("b", "y"), ("b", None)}
    assert got["b", "x"].latency_effect_ms == 10.0 and got["b", "y"].latency_effect_ms == 0.0
    assert (got["b", None].samples_previous, got["b", None].samples_current) == (0, 1)
    total = sum(r.latency_effect_ms + r.mix_effect_ms for r in got.values())
    assert abs(total - 100.0) < 1e-9 and all(r.run_change_ms == 100.0 for r in got.values())

"""Compact logs, rebuilt summaries and history checks; hand-worked rows are made up."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pandas as pd
import pytest

from loadgate.operators import compact, compare, drift, errors, gaps, samples as sample_ops, statistics
from loadgate.operators.runs import pair_releases
from loadgate.plans import reports
from loadgate.sources import tables as t
from tests.builders import run_rows, sample_rows, summary_rows
from tests.frames import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_from_compact_rows_equal_those_from_the_log(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    log, runs = t.samples(spark, base), t.runs(spark, base)
    small = compact.compact_samples(log).persist()
    for name, module in (("label_statistics", statistics), ("statistics_with_total", statistics),
                         ("count_errors_by_label", errors), ("distinct_labels", sample_ops)):
        expected = getattr(module, name)(log).toPandas()
        assert_same_rows(getattr(compact, name)(small).toPandas(), expected)
    pairs = pair_releases(runs).select("run_id", "previous_run_id", "run_number")
    gate = compare.add_gate_columns(compare.compare_labels(
        compact.label_errors(small, runs), t.summaries(spark, base), pairs), t.summaries(spark, base))
    registered = reports.release_gate(spark, base).join(runs, "run_id", "left_semi")
    assert_same_rows(gate.select(*compare.GATE_COLUMNS).toPandas(),
                     registered.select(*compare.GATE_COLUMNS).toPandas())
    small.unpersist()


def test_steps_that_pass_alone_but_not_together(spark):
    values = {"x": [100, 105, 105, 112, 200, 210, 199, 230], "y": [100, 109, 50, 54, 59, None, 64],
              "z": [100, 100, float("inf"), 111, 0, 122]}
    runs = run_rows(spark, [{"run_id": f"r{i}"} for i in range(8)])
    rows = [{"run_id": f"r{i}", "label": label, "p90_ms": None if v is None else float(v)}
            for label, own in values.items() for i, v in enumerate(own)]
    got = {(r.label, r.from_run_id): (r.to_run_id, r.steps, round(r.deviation_pct, 4))
           for r in drift.creeping_regressions(summary_rows(spark, rows), runs).collect()}
    assert got == {("x", "r0"): ("r3", 3, -10.7143), ("y", "r2"): ("r6", 3, -21.875),
                   ("z", "r1"): ("r5", 2, -18.0328)}


def test_reruns_of_one_release(spark):
    plan = [("v1", 10), ("v2", 10), ("v1", 10), ("v1", 20), ("v1", 10), (None, 10), (None, 10), ("v1", None)]
    runs = run_rows(spark, [{"run_id": f"r{i}", "release_tag": tag, "users": users}
                            for i, (tag, users) in enumerate(plan)])
    rows = [{"run_id": f"r{i}", "label": label, "p90_ms": p} for i, p in
            ((0, 100.0), (1, 5.0), (2, 125.0), (3, 1.0), (4, 100.0), (5, 1.0), (6, 9.0)) for label in ("x", "Total")]
    got = [tuple(r) for r in drift.rerun_noise(summary_rows(spark, rows), runs).collect()]
    assert got == [("web", "x", 2, 1, 0.5, 22.5)]  # 100 to 125 is -20 %, back it is 25 %


def test_latency_limits_against_triage(spark):
    runs = run_rows(spark, [{"run_id": r, "triage": triage, "triggered_at": dt.datetime(2026, 1, 1)} for r, triage in
                            (("a", "confirmed"), ("b", "noise"), ("c", "confirmed"), ("d", None), ("e", "noise"))])
    rows = spark.createDataFrame([("a", -30.0), ("a", 5.0), ("b", -20.0), ("c", -20.0), ("c", None), ("d", -90.0),
                                  ("e", None)], "run_id string, deviation_pct double")
    got = sorted(map(tuple, drift.gate_threshold_tradeoff(rows, runs).collect()))
    assert got == [(-30.0, 1, 0, 1, 1.0, 0.5), (-20.0, 2, 1, 0, 2 / 3, 1.0)]


def test_phases_add_up(spark):
    rows = [{"run_id": run, "label": None, "elapsed_ms": e, "latency_ms": f, "connect_ms": c}
            for run, e, f, c in (("a", 100, 60, 10), ("a", 200, 80, 30), ("a", 900, None, 1), ("b", 300, 90, 10))]
    runs = run_rows(spark, [{"run_id": "a"}, {"run_id": "b"}])
    got = [tuple(r) for r in drift.slowdown_phases(sample_rows(spark, rows), runs).collect()]
    assert got == [("web", "b", "a", None, 150.0, 20.0, 130.0, -10.0)]


def test_reports_that_expire_with_their_artifact(spark, data_root):
    day = lambda n: dt.datetime(2026, 3, 1, 12) + dt.timedelta(days=n)
    plan = {"stored": 1, "doubled": 2, "none": 3, "expired": 4, "gone": 5, "other": 6}
    runs = run_rows(spark, [{"run_id": r, "workflow_run_id": w} for r, w in plan.items()])
    rows = [(10 + w, w, "html-report", day(0), day(40 + w), False) for w in (1, 2, 3)]
    rows += [(20, 3, "html-report", day(1), day(44), False), (21, 4, "html-report", day(0), day(9), True),
             (22, 5, "html-report", day(0), day(2), False), (23, 6, "jtl-results", day(3), day(90), False)]
    artifacts = spark.createDataFrame(rows, "artifact_id bigint, workflow_run_id bigint, name string, "
                                            "created_at timestamp, expires_at timestamp, expired boolean")
    summaries = summary_rows(spark, [{"run_id": "stored", "label": "x"}] + [{"run_id": "doubled", "label": "x"}] * 2)
    archives = t.archives(spark, os.path.join(data_root, "sf0.001")).limit(0)
    log = sample_rows(spark, [{"run_id": "none"}, {"run_id": "doubled", "success": None}])
    got = sorted(map(tuple, gaps.expiring_reports(runs, artifacts, summaries, archives, log).collect()))
    assert [(r[1], r[2], r[4], r[5]) for r in got] == [
        ("doubled", 12, 39, None), ("none", 20, 41, "log"), ("stored", 11, 38, "summary")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_expiring_reports_are_kept_where_summaries_come_from(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    expiring = {r.run_id: r.kept_in for r in reports.expiring_reports(spark, base).collect()}
    sources = {r.run_id: r.source for r in reports.complete_summaries(spark, base).select("run_id", "source")
               .distinct().collect()}
    assert expiring
    assert {run: sources.get(run) for run in expiring} \
        == {run: "stored" if kept == "summary" else kept for run, kept in expiring.items()}

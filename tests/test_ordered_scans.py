"""Blocked order-dependent scans agree with a one-pass brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from loadgate.operators import errors, latency, samples as sample_ops
from loadgate.operators.ordered import prefix_max
from tests.builders import sample_rows


def test_prefix_max_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(f"r{rnd.randint(0, 3)}", i, rnd.choice([None, rnd.randint(-50, 500)]))
            for i in range(600)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    for inclusive in (False, True):
        got = prefix_max(df, ["k"], [F.col("seq")], F.floor(F.col("seq") / 7), F.col("v"),
                         "m", inclusive).collect()
        best: dict = {}
        want = {}
        for k, seq, v in sorted(rows, key=lambda r: r[1]):
            prev = best.get(k)
            cur = prev if v is None else (v if prev is None else max(prev, v))
            want[(k, seq)] = cur if inclusive else prev
            best[k] = cur
        assert {(r.k, r.seq): r.m for r in got} == want


def _failures(rnd, n):
    lines = []
    t = 0
    for _ in range(n):
        t += rnd.choice([1, 100, 2000, 4999, 5000, 5001, 20000])
        lines.append({"run_id": rnd.choice(["a", "b"]), "start_ms": t,
                      "success": rnd.random() < 0.3, "label": rnd.choice(["x", "y", None])})
    return lines


def test_error_bursts_match_brute_force(spark):
    rnd = random.Random(9)
    lines = _failures(rnd, 400)
    df = sample_rows(spark, lines)
    got = {(r.run_id, r.burst_start_ms): (r.burst_end_ms, r.failures, r.labels)
           for r in errors.error_bursts(df, block_ms=3000).collect()}
    want = {}
    for run in ("a", "b"):
        fails = sorted(((ln["start_ms"], i + 1, ln["label"]) for i, ln in enumerate(lines)
                        if ln["run_id"] == run and not ln["success"]))
        bursts, cur = [], []
        for f in fails:
            if cur and f[0] - cur[-1][0] > 5000:
                bursts.append(cur)
                cur = []
            cur.append(f)
        if cur:
            bursts.append(cur)
        for b in bursts:
            if len(b) >= 3:
                want[(run, b[0][0])] = (b[-1][0], len(b), len({x[2] for x in b if x[2]}))
    assert got == want


def test_out_of_order_and_duration_match_brute_force(spark):
    rnd = random.Random(2)
    lines = [{"run_id": "a", "start_ms": rnd.randint(0, 400_000), "elapsed_ms": rnd.randint(0, 90_000)}
             for _ in range(300)]
    df = sample_rows(spark, lines)
    got = {r.seq: r.lag_ms for r in
           sample_ops.out_of_order_samples(df, block_rows=16).collect()}
    want, horizon = {}, None
    for i, ln in enumerate(lines):
        if horizon is not None and ln["start_ms"] < horizon - 60000:
            want[i + 1] = horizon - ln["start_ms"]
        end = ln["start_ms"] + ln["elapsed_ms"]
        horizon = end if horizon is None else max(horizon, end)
    assert got == want
    from tests.builders import run_rows
    runs = run_rows(spark, [{"run_id": "a", "ramp_up_s": 10, "duration_s": 100}])
    r = latency.run_duration_check(df, runs, block_ms=5000).collect()[0]
    starts = sorted({ln["start_ms"] for ln in lines})
    assert r.max_gap_s == max(b - a for a, b in zip(starts, starts[1:])) / 1000.0
    assert r.planned_s == 110

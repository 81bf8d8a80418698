"""The rank-sum test against a brute-force count over all sample pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

from loadgate.operators.significance import latency_shift_significance
from tests.builders import run_rows, sample_rows


def _brute(cur, prev):
    u = sum((c > p) + 0.5 * (c == p) for c in cur for p in prev)
    n1, n2 = len(cur), len(prev)
    n = n1 + n2
    counts = {}
    for x in cur + prev:
        counts[x] = counts.get(x, 0) + 1
    ties = sum(t ** 3 - t for t in counts.values())
    var = n1 * n2 / 12 * ((n + 1) - ties / (n * (n - 1)))
    z = (u - n1 * n2 / 2) / math.sqrt(var)
    return u, z, math.erfc(abs(z) / math.sqrt(2))


def test_rank_sum_matches_brute_force(spark):
    rnd = random.Random(12)
    data = {
        ("r1", "same"): [rnd.randint(90, 110) for _ in range(150)],
        ("r2", "same"): [rnd.randint(90, 110) for _ in range(140)],
        ("r1", "slow"): [rnd.randint(90, 110) for _ in range(120)],
        ("r2", "slow"): [rnd.randint(100, 130) for _ in range(130)],
        ("r1", None): [rnd.randint(1, 5) for _ in range(40)],
        ("r2", None): [rnd.randint(1, 5) for _ in range(45)],
        ("r2", "new"): [10, 20],
    }
    lines = [{"run_id": run, "label": label, "elapsed_ms": v}
             for (run, label), vals in data.items() for v in vals]
    lines.append(dict(lines[0], seq=1))  # a stored copy counts once
    runs = run_rows(spark, [{"run_id": "r1"},
                            {"run_id": "r2", "triggered_at": dt.datetime(2026, 2, 1)}])
    got = {r.label: r for r in latency_shift_significance(sample_rows(spark, lines), runs).collect()}
    assert set(got) == {"same", "slow", None}
    for label in ("same", "slow", None):
        u, z, p = _brute(data[("r2", label)], data[("r1", label)])
        r = got[label]
        assert r.previous_run_id == "r1" and r.n_current == len(data[("r2", label)])
        assert math.isclose(r.u_current, u, rel_tol=1e-12)
        assert math.isclose(r.z, z, rel_tol=1e-9)
        assert abs(r.p_value - p) < 1e-6
    assert got["slow"].shifted == "slower" and got["same"].shifted == "same"

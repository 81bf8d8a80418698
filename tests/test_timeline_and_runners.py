"""Error onset per label and runner health, against hand-built histories."""

from __future__ import annotations

from loadgate.operators import errors
from tests.builders import run_rows, sample_rows


def test_error_onset_finds_first_qualifying_minute(spark):
    t0 = 6_000_000  # a minute boundary
    lines = []
    # Minute 0: 20 samples, 0 failures. Minute 1: 5 samples, all failing (the onset).
    # Minute 2: 20 samples, 2 failures (10 %). Minute 3: 20 samples, 10 failures.
    plan = [(0, 20, 0), (1, 5, 5), (2, 20, 2), (3, 20, 10)]
    for minute, n, fails in plan:
        for i in range(n):
            lines.append({"run_id": "r", "label": "a", "start_ms": t0 + minute * 60000 + i,
                          "success": i >= fails})
    lines += [{"run_id": "r", "label": "quiet", "start_ms": t0 + i} for i in range(30)]
    df = sample_rows(spark, lines)
    runs = run_rows(spark, [{"run_id": "r", "ramp_up_s": 150}])
    rows = errors.run_error_timeline(df, runs).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.label, r.onset_minute_start, r.minutes_in) == ("a", t0 + 60000, 1)
    assert (r.samples, r.failures, r.error_pct) == (5, 5, 100.0)
    assert r.in_ramp_up  # 120 s after the first request, inside a 150 s ramp-up

"""Small tables built in tests; every value here is made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loadgate.sources.tables import SAMPLE_COLUMNS, SAMPLE_SCHEMA, SUMMARY_SCHEMA

RUNS_SCHEMA = ("run_id string, suite string, release_tag string, workflow_run_id bigint, "
               "triggered_at timestamp, users int, ramp_up_s int, duration_s int, "
               "target_host string, branch string, runner string, outcome string, triage string")


def sample_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Sample table from partial dicts; missing fields default to a valid 200."""
    defaults = {"suite": "web", "start_ms": 1_000_000, "elapsed_ms": 100, "label": "x",
                "response_code": "200", "success": True, "bytes": 1000, "sent_bytes": 100,
                "all_threads": 1, "grp_threads": 1, "url": "https://h.test/a"}
    full = []
    for i, r in enumerate(rows):
        d = dict(defaults)
        d["seq"] = i + 1
        d.update(r)
        full.append(tuple(d.get(c) for c in SAMPLE_COLUMNS))
    return spark.createDataFrame(full, SAMPLE_SCHEMA)


def summary_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = [f.strip().split(" ")[0] for f in SUMMARY_SCHEMA.split(",")]
    full = []
    seqs: dict = {}
    for r in rows:
        d = {"suite": "web", "samples": 10, "error_count": 0, "error_pct": "0.00%"}
        d.update(r)
        d.setdefault("object_key", f"perf/{d['suite']}/{d['run_id']}.csv")
        seqs[d["object_key"]] = seqs.get(d["object_key"], 0) + 1
        d.setdefault("seq", seqs[d["object_key"]])
        full.append(tuple(d.get(c) for c in cols))
    return spark.createDataFrame(full, SUMMARY_SCHEMA)


def run_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = [f.strip().split(" ")[0] for f in RUNS_SCHEMA.split(",")]
    full = []
    for i, r in enumerate(rows):
        d = {"suite": "web", "workflow_run_id": 100 + i, "ramp_up_s": 0, "duration_s": 60,
             "target_host": "h.test", "runner": "r1", "outcome": "completed",
             "triggered_at": dt.datetime(2026, 1, 1, 12) + dt.timedelta(days=i)}
        d.update(r)
        full.append(tuple(d.get(c) for c in cols))
    return spark.createDataFrame(full, RUNS_SCHEMA)

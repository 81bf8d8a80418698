"""Streaming jobs end with the batch result, whatever the batches and restarts.

The sample table is split into files that arrive out of order (copies of
lines in different files), read one file per micro-batch, and the job is
stopped and restarted from its checkpoint half way through.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loadgate.operators import compare, samples as sample_ops, statistics
from loadgate.sources import tables as t
from loadgate.sources.tables import SAMPLE_SCHEMA, SUMMARY_SCHEMA
from loadgate.streaming import jobs
from tests.frames import assert_same_rows

PARTS = 4


def _split(df, folder: str, name: str, parts: int = PARTS) -> list[str]:
    """Write ``df`` as ``parts`` files, in a scrambled order; return their folders."""
    os.makedirs(folder, exist_ok=True)
    bucket = F.abs(F.hash("seq", "run_id")) % parts
    staged = []
    for i in reversed(range(parts)):
        path = f"{folder}/_part{i}"
        df.where(bucket == i).coalesce(1).write.parquet(path)
        staged.append(path)
    return staged


def _feed(staged: list[str], source: str, name: str, upto: int) -> None:
    os.makedirs(source, exist_ok=True)
    for i, path in enumerate(staged[:upto]):
        files = [f for f in os.listdir(path) if f.endswith(".parquet")]
        target = f"{source}/{name}-{i}.parquet"
        if not os.path.exists(target):
            os.link(f"{path}/{files[0]}", target)


@pytest.fixture()
def lines(spark, small_dir):
    base = t.samples(spark, small_dir)
    # Lines stored twice, in other files than their first copy.
    return base.unionByName(base.where(F.col("seq") % 17 == 0))


def _run_twice(spark, lines, tmp_out, start):
    staged = _split(lines, f"{tmp_out}/staged", "request_samples")
    source = f"{tmp_out}/source"
    for upto in (PARTS // 2, PARTS):
        _feed(staged, source, "request_samples", upto)
        stream = jobs.file_stream(spark, source, SAMPLE_SCHEMA, "request_samples-*.parquet", 1)
        jobs.await_all(start(stream))


def test_stream_ingest_equals_batch(spark, lines, tmp_out):
    out = f"{tmp_out}/out"
    _run_twice(spark, lines, tmp_out, lambda s: jobs.ingest_sample_logs(
        s, f"{out}/samples", f"{out}/bad", f"{out}/ckpt", available_now=True))
    got = spark.read.schema(SAMPLE_SCHEMA).parquet(f"{out}/samples").select(*t.SAMPLE_COLUMNS)
    assert_same_rows(got.toPandas(), sample_ops.clean_samples(lines).toPandas())


def test_stream_dedup_equals_distinct(spark, lines, tmp_out):
    out = f"{tmp_out}/out"
    _run_twice(spark, lines, tmp_out, lambda s: [jobs.dedup_samples(
        s, f"{out}/lines", f"{out}/ckpt", available_now=True)])
    got = spark.read.schema(SAMPLE_SCHEMA).parquet(f"{out}/lines").select(*t.SAMPLE_COLUMNS)
    assert_same_rows(got.toPandas(), lines.distinct().toPandas())


def test_upsert_statistics_equals_batch(spark, lines, tmp_out):
    out = f"{tmp_out}/out"
    _run_twice(spark, lines, tmp_out, lambda s: [jobs.upsert_label_statistics(
        s, out, f"{out}/ckpt", available_now=True, compact_every=2)])
    hist = spark.read.schema(jobs.HIST_PART_SCHEMA).parquet(f"{out}/_histograms")
    assert hist.where("full").count() > 0
    got = jobs.read_run_results(spark, f"{out}/statistics", jobs.STATS_SCHEMA)
    assert_same_rows(got.toPandas(), statistics.label_statistics(lines).toPandas())


def test_label_windows_equal_batch(spark, lines, tmp_out):
    out = f"{tmp_out}/out"
    _run_twice(spark, lines, tmp_out, lambda s: [jobs.stream_label_windows(
        s, out, f"{out}/ckpt", available_now=True)])
    got = jobs.read_run_results(spark, f"{out}/windows", jobs.LABEL_WINDOW_SCHEMA)
    valid = sample_ops.valid_samples(lines)
    assert_same_rows(got.toPandas(), jobs.label_windows(valid).toPandas())
    late = jobs.read_run_results(spark, f"{out}/late", jobs.LATE_SCHEMA)
    assert_same_rows(late.toPandas(), jobs.late_counts(valid).toPandas())


def test_label_windows_in_log_order_take_the_append_path(spark, lines, tmp_out):
    """Files that each hold the next seq range of every run: the append-only path."""
    out, source = f"{tmp_out}/out", f"{tmp_out}/source"
    os.makedirs(source)
    bounds = [0, 300, 700, 10**9]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = lines.where((F.col("seq") > lo) & (F.col("seq") <= hi))
        part.coalesce(1).write.parquet(f"{tmp_out}/ordered{i}")
        name = [f for f in os.listdir(f"{tmp_out}/ordered{i}") if f.endswith(".parquet")][0]
        os.link(f"{tmp_out}/ordered{i}/{name}", f"{source}/request_samples-{i}.parquet")
        stream = jobs.file_stream(spark, source, SAMPLE_SCHEMA, "request_samples-*.parquet", 1)
        jobs.await_all([jobs.stream_label_windows(stream, out, f"{out}/ckpt", available_now=True,
                                                  compact_every=2)])
    parts = spark.read.schema(jobs.WINDOW_PART_SCHEMA).parquet(f"{out}/_window_parts")
    # Only the compaction at batch 2 writes full partials; no run was recomputed.
    assert {r.batch_id for r in parts.where("full").select("batch_id").distinct().collect()} \
        == {2}
    valid = sample_ops.valid_samples(lines)
    got = jobs.read_run_results(spark, f"{out}/windows", jobs.LABEL_WINDOW_SCHEMA)
    assert_same_rows(got.toPandas(), jobs.label_windows(valid).toPandas())
    late = jobs.read_run_results(spark, f"{out}/late", jobs.LATE_SCHEMA)
    assert_same_rows(late.toPandas(), jobs.late_counts(valid).toPandas())


def test_label_windows_drop_late_rows_by_log_order(spark):
    from tests.builders import sample_rows
    df = sample_rows(spark, [{"run_id": "a", "start_ms": 1_000_000},
                             {"run_id": "a", "start_ms": 1_300_000},
                             {"run_id": "a", "start_ms": 1_000_500},   # late by 299.5 s
                             {"run_id": "a", "start_ms": 1_190_000}])  # 110 s behind: kept
    got = {r.window_start: r.samples for r in jobs.label_windows(df).collect()}
    assert got == {960_000: 1, 1_260_000: 1, 1_140_000: 1}


def test_progress_and_alerts(spark, lines, tmp_out):
    out = f"{tmp_out}/out"
    _run_twice(spark, lines, tmp_out, lambda s: [
        jobs.run_progress(s, f"{out}/progress", f"{out}/ckpt-p", available_now=True),
        jobs.alerts_5xx(s, f"{out}/alerts", f"{out}/ckpt-a", threshold=1, available_now=True)])
    valid = sample_ops.valid_samples(lines)
    progress = {r.run_id: r.samples for r in jobs.run_progress_result(spark, f"{out}/progress").collect()}
    assert progress == {r.run_id: r["count"] for r in valid.groupBy("run_id").count().collect()}
    alerts = jobs.alerts_5xx_result(spark, f"{out}/alerts", threshold=1)
    want = (valid.where(F.col("response_code").isin("500", "501", "502", "503"))
            .groupBy("run_id", "label", (F.floor(F.col("start_ms") / 60000) * 60000)
                     .cast("long").alias("window_start")).count())
    assert alerts.count() == want.count()
    emitted = spark.read.parquet(f"{out}/alerts/alerts")
    assert emitted.count() == emitted.select("run_id", "label", "window_start").distinct().count()


def test_stream_gate_equals_batch(spark, lines, small_dir, tmp_out):
    out = f"{tmp_out}/out"
    summaries = t.summaries(spark, small_dir)
    runs = t.runs(spark, small_dir)
    staged = _split(lines, f"{tmp_out}/staged", "request_samples")
    staged_sum = _split(summaries, f"{tmp_out}/staged_sum", "run_summaries", 2)
    source = f"{tmp_out}/source"
    for upto in (PARTS // 2, PARTS):
        _feed(staged, source, "request_samples", upto)
        _feed(staged_sum, source, "run_summaries", upto // 2)
        s1 = jobs.file_stream(spark, source, SAMPLE_SCHEMA, "request_samples-*.parquet", 1)
        s2 = jobs.file_stream(spark, source, SUMMARY_SCHEMA, "run_summaries-*.parquet", 1)
        jobs.await_all([jobs.stream_release_gate(s1, s2, runs, out, f"{out}/ckpt",
                                                 available_now=True, compact_every=2)])
    got = jobs.read_run_results(spark, f"{out}/gate", jobs.GATE_SCHEMA)
    assert_same_rows(got.toPandas(), compare.release_gate(lines, summaries, runs).toPandas())

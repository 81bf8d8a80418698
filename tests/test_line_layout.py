"""Lines are dealt out by run before they are grouped, and streams keep few files and no state for them."""

from __future__ import annotations

import glob
import os
import re

import pytest

from loadgate.operators import load_checks, samples as sample_ops, statistics
from loadgate.sources import tables as t
from loadgate.sources.tables import SAMPLE_SCHEMA, SUMMARY_SCHEMA
from loadgate.streaming import jobs
from tests.builders import run_rows, sample_rows, summary_rows

RUNS = [f"r{i}" for i in range(20)]


def _below_shuffle(df, block: str = "_block") -> list[str]:
    """The plan's operators right below the shuffles by run and block of lines."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(rf"Exchange hashpartitioning\(run_id#\d+, {block}#.*\n\W*(\w+)", plan)


def _assert_dealt_out(df, block: str = "_block") -> None:
    below = _below_shuffle(df, block)
    assert below and not [name for name in below if "Aggregate" in name]


@pytest.fixture()
def source(spark, tmp_out) -> str:
    """Two lines of each run, one of them stored twice, in one file."""
    rows = [{"run_id": run, "seq": seq} for run in RUNS for seq in (1, 2, 2)]
    sample_rows(spark, rows).coalesce(1).write.parquet(f"{tmp_out}/source")
    return f"{tmp_out}/source"


def _files(path: str) -> list[str]:
    return glob.glob(f"{path}/**/*.parquet", recursive=True)


def test_clean_samples_are_not_grouped_before_the_shuffle(spark, small_dir):
    _assert_dealt_out(sample_ops.clean_samples(t.samples(spark, small_dir)))


def test_label_statistics_deal_out_lines_first(spark, small_dir):
    _assert_dealt_out(statistics.label_statistics(t.samples(spark, small_dir)))


def test_statistics_with_total_deal_out_lines_first(spark, small_dir):
    _assert_dealt_out(statistics.statistics_with_total(t.samples(spark, small_dir)))


def test_completeness_deals_out_lines_first(spark, small_dir):
    samples = t.samples(spark, small_dir)
    _assert_dealt_out(sample_ops.run_completeness(samples, t.runs(spark, small_dir)))
    _assert_dealt_out(sample_ops.duplicate_samples(samples))


def test_moments_are_dealt_out_before_they_are_summed(spark, small_dir):
    _assert_dealt_out(load_checks.peak_in_flight(t.samples(spark, small_dir)), "block")


def test_window_lines_of_all_runs_share_files(spark, source, tmp_out):
    lines = jobs.file_stream(spark, source, SAMPLE_SCHEMA)
    jobs.await_all([jobs.stream_label_windows(lines, tmp_out, f"{tmp_out}/ckpt", available_now=True)])
    assert 0 < len(_files(f"{tmp_out}/_staged")) < len(RUNS)
    assert spark.read.parquet(f"{tmp_out}/_staged").count() == 2 * len(RUNS)


def test_gate_keeps_no_state_for_lines(spark, source, tmp_out):
    runs = run_rows(spark, [{"run_id": run} for run in RUNS])
    summary_rows(spark, [{"run_id": run, "label": "x", "p90_ms": 100.0} for run in RUNS]) \
        .write.parquet(f"{tmp_out}/summaries")
    jobs.await_all([jobs.stream_release_gate(
        jobs.file_stream(spark, source, SAMPLE_SCHEMA),
        jobs.file_stream(spark, f"{tmp_out}/summaries", SUMMARY_SCHEMA), runs, tmp_out,
        f"{tmp_out}/ckpt", available_now=True)])
    assert not os.path.exists(f"{tmp_out}/ckpt/state")
    assert jobs.read_run_results(spark, f"{tmp_out}/gate", jobs.GATE_SCHEMA).count() == len(RUNS)


def test_ingest_writes_one_file_for_a_short_run(spark, tmp_out):
    rows = [{"run_id": run, "seq": seq} for run in RUNS[:3] for seq in range(1, 50)]
    sample_rows(spark, rows).write.parquet(f"{tmp_out}/source")
    jobs.await_all(jobs.ingest_sample_logs(
        jobs.file_stream(spark, f"{tmp_out}/source", SAMPLE_SCHEMA), f"{tmp_out}/samples",
        f"{tmp_out}/bad", f"{tmp_out}/ckpt", available_now=True))
    assert len(_files(f"{tmp_out}/samples")) == 3


def test_histograms_of_all_runs_share_files(spark, source, tmp_out):
    lines = jobs.file_stream(spark, source, SAMPLE_SCHEMA)
    jobs.await_all([jobs.upsert_label_statistics(lines, tmp_out, f"{tmp_out}/ckpt", available_now=True)])
    assert 0 < len(_files(f"{tmp_out}/_histograms")) < len(RUNS)


def test_statistics_of_all_runs_share_files(spark, source, tmp_out):
    lines = jobs.file_stream(spark, source, SAMPLE_SCHEMA)
    jobs.await_all([jobs.upsert_label_statistics(lines, tmp_out, f"{tmp_out}/ckpt", available_now=True)])
    assert 0 < len(_files(f"{tmp_out}/statistics")) < len(RUNS)
    assert jobs.read_run_results(spark, f"{tmp_out}/statistics", jobs.STATS_SCHEMA).count() == len(RUNS)


def _writers(path: str) -> set[str]:
    """The tasks that wrote the files under ``path``."""
    return {re.search(r"part-(\d+)", f)[1] for f in glob.glob(f"{path}/**/part-*", recursive=True)}


def _tasks_by_block(df) -> int:
    """How many tasks lines are dealt out to by run and block."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return max(int(n) for n in re.findall(r"hashpartitioning\(run_id#\d+, _block#\d+L?, (\d+)\)", plan))


def test_windows_of_many_runs_are_written_by_several_tasks(spark, source, tmp_out):
    lines = jobs.file_stream(spark, source, SAMPLE_SCHEMA)
    jobs.await_all([jobs.stream_label_windows(lines, tmp_out, f"{tmp_out}/ckpt", available_now=True)])
    assert len(_writers(f"{tmp_out}/windows")) > 1
    assert len(_writers(f"{tmp_out}/late")) > 1


def test_ingest_keeps_fewer_lines_in_a_task(spark, source, tmp_out):
    jobs.await_all(jobs.ingest_sample_logs(
        jobs.file_stream(spark, source, SAMPLE_SCHEMA), f"{tmp_out}/samples", f"{tmp_out}/bad",
        f"{tmp_out}/ckpt", available_now=True))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(map(int, _writers(f"{tmp_out}/samples"))) >= partitions


def test_statistics_of_many_runs_are_written_by_several_tasks(spark, source, tmp_out):
    lines = jobs.file_stream(spark, source, SAMPLE_SCHEMA)
    jobs.await_all([jobs.upsert_label_statistics(lines, tmp_out, f"{tmp_out}/ckpt", available_now=True)])
    assert len(_writers(f"{tmp_out}/statistics")) > 1


def test_label_statistics_keep_fewer_lines_in_a_task(spark, small_dir):
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert _tasks_by_block(statistics.label_statistics(t.samples(spark, small_dir))) >= 4 * partitions


def test_statistics_with_total_keep_fewer_lines_in_a_task(spark, small_dir):
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert _tasks_by_block(statistics.statistics_with_total(t.samples(spark, small_dir))) >= 4 * partitions

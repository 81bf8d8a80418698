"""Streaming reports over a data folder: ``(spark, base_dir) -> DataFrame``.

Each function runs its streaming job over the folder's tables with an
available-now trigger -- every file present is processed, in micro-batches,
then the query stops -- and returns the job's result table.  Outputs and
checkpoints go to a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadgate.session import scratch_path, table_path
from loadgate.sources import tables as t
from loadgate.sources.tables import SAMPLE_SCHEMA, SUMMARY_SCHEMA
from loadgate.streaming import jobs


def _table(base_dir: str, name: str) -> str:
    """A pattern that finds a table stored as one file or as a folder of part files."""
    return table_path(base_dir, name).removesuffix(".parquet") + "[.]parquet"


def _lines(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return jobs.file_stream(spark, _table(base_dir, t.SAMPLES), SAMPLE_SCHEMA,
                            max_files_per_trigger=files_per_batch)


def stream_ingest_sample_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean sample table written by the streaming ingest."""
    root = scratch_path(spark, "stream-ingest")
    jobs.await_all(jobs.ingest_sample_logs(_lines(spark, base_dir), f"{root}/samples",
                                           f"{root}/quarantine", f"{root}/_checkpoint",
                                           available_now=True))
    return spark.read.schema(SAMPLE_SCHEMA).parquet(f"{root}/samples").select(*t.SAMPLE_COLUMNS)


def stream_dedup_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct log lines written by the streaming dedup."""
    root = scratch_path(spark, "stream-dedup")
    jobs.await_all([jobs.dedup_samples(_lines(spark, base_dir), f"{root}/lines",
                                       f"{root}/_checkpoint", available_now=True)])
    return spark.read.schema(SAMPLE_SCHEMA).parquet(f"{root}/lines").select(*t.SAMPLE_COLUMNS)


def stream_run_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-run live totals after all lines arrived."""
    root = scratch_path(spark, "stream-progress")
    jobs.await_all([jobs.run_progress(_lines(spark, base_dir), f"{root}/progress",
                                      f"{root}/_checkpoint", available_now=True)])
    return jobs.run_progress_result(spark, f"{root}/progress")


def stream_5xx_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label-minutes whose server errors reached the alert threshold."""
    root = scratch_path(spark, "stream-alerts")
    jobs.await_all([jobs.alerts_5xx(_lines(spark, base_dir), root, f"{root}/_checkpoint",
                                    available_now=True)])
    return jobs.alerts_5xx_result(spark, root)


def stream_label_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-label minute windows without late rows."""
    root = scratch_path(spark, "stream-windows")
    jobs.await_all([jobs.stream_label_windows(_lines(spark, base_dir), root,
                                              f"{root}/_checkpoint", available_now=True)])
    return jobs.read_run_results(spark, f"{root}/windows", jobs.LABEL_WINDOW_SCHEMA)


def upsert_label_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-run, per-label statistics kept current by the streaming upsert."""
    root = scratch_path(spark, "stream-stats")
    jobs.await_all([jobs.upsert_label_statistics(_lines(spark, base_dir), root,
                                                 f"{root}/_checkpoint", available_now=True)])
    return jobs.read_run_results(spark, f"{root}/statistics", jobs.STATS_SCHEMA)


def stream_release_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate reports kept current as log lines and summary rows arrive."""
    root = scratch_path(spark, "stream-gate")
    summaries = jobs.file_stream(spark, _table(base_dir, t.SUMMARIES), SUMMARY_SCHEMA)
    jobs.await_all([jobs.stream_release_gate(_lines(spark, base_dir), summaries,
                                             t.runs(spark, base_dir), root,
                                             f"{root}/_checkpoint", available_now=True)])
    return jobs.read_run_results(spark, f"{root}/gate", jobs.GATE_SCHEMA)

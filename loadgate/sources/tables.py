"""Readers for the Parquet tables of a load-test history.

A data folder holds one Parquet table per name (``request_samples``,
``test_runs``, ``run_summaries``, ``report_archives``, ``ci_artifacts``,
``bucket_objects``, ``planned_requests``).  Readers return lazy DataFrames;
Catalyst prunes columns and pushes filters into the scan, so callers select
only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadgate.session import table_path

SAMPLES = "request_samples"
RUNS = "test_runs"
SUMMARIES = "run_summaries"
ARCHIVES = "report_archives"
ARTIFACTS = "ci_artifacts"
OBJECTS = "bucket_objects"
PLANNED = "planned_requests"

# Declared schema of a clean request-sample table (one row per log line).
SAMPLE_SCHEMA = (
    "run_id string, suite string, seq bigint, start_ms bigint, elapsed_ms bigint, "
    "label string, response_code string, response_message string, thread_name string, "
    "data_type string, success boolean, failure_message string, bytes bigint, "
    "sent_bytes bigint, grp_threads int, all_threads int, url string, latency_ms bigint, "
    "idle_ms bigint, connect_ms bigint")

SAMPLE_COLUMNS = [f.strip().split(" ")[0] for f in SAMPLE_SCHEMA.split(",")]

SUMMARY_SCHEMA = (
    "run_id string, suite string, object_key string, seq bigint, label string, "
    "samples bigint, error_count bigint, error_pct string, mean_ms double, min_ms double, "
    "max_ms double, p90_ms double, p95_ms double, p99_ms double, throughput double, "
    "received_kb_s double, sent_kb_s double")


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named table from a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, SAMPLES)


def runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, RUNS)


def summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, SUMMARIES)


def archives(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, ARCHIVES)


def artifacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, ARTIFACTS)


def objects(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, OBJECTS)


def planned(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, PLANNED)

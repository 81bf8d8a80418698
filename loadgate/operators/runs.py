"""Run history: release order within a suite and timestamped output keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadgate.functions.columns import stamp


def suite_order() -> Window:
    """Runs of a suite by trigger time; equal times put the larger run_id first."""
    return Window.partitionBy("suite").orderBy(F.col("triggered_at").asc(),
                                               F.col("run_id").desc())


def pair_releases(runs: DataFrame) -> DataFrame:
    """Each run with its suite position and the run just before it.

    The window runs over the runs table (one row per run), never per label,
    so a label missing from the previous run is not compared with an older one.
    """
    w = suite_order()
    return runs.select(
        "suite", "run_id", "triggered_at",
        F.row_number().over(w).alias("run_number"),
        F.lag("run_id").over(w).alias("previous_run_id"),
        F.lag("triggered_at").over(w).alias("previous_triggered_at"))


def timestamped_keys(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """Output keys per run, stamped from its trigger time (not the clock)."""
    s = stamp(spark, F.col("triggered_at"))
    return runs.select(
        "run_id", s.alias("stamp"),
        F.concat(F.lit("perf/"), F.col("suite"), F.lit("/"), F.col("suite"), F.lit("_"), s,
                 F.lit(".csv")).alias("summary_key"),
        F.concat(F.lit("comparison/compare-output_"), s, F.lit(".xlsx")).alias("report_key"))

"""Cross-checks between the exported summaries, the raw logs and the archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadgate.operators.samples import valid_samples
from loadgate.operators.summaries import latest_label_rows


def summary_reconciliation(summaries: DataFrame, samples: DataFrame) -> DataFrame:
    """Per summarized run and label: summary sample count against the log's count."""
    summary_side = latest_label_rows(summaries).select(
        "run_id", "label", F.col("samples").alias("samples_summary"),
        F.lit(True).alias("in_summary"))
    summarized = summaries.select("run_id").distinct()
    log = (valid_samples(samples, ["label"]).where(F.col("label").isNotNull())
           .join(summarized, "run_id", "left_semi")
           .groupBy("run_id", "label").agg(F.count(F.lit(1)).alias("_n"))
           .withColumn("in_log", F.lit(True)))
    rows = summary_side.join(log, ["run_id", "label"], "full")
    return rows.select(
        "run_id", "label", "samples_summary",
        F.coalesce("_n", F.lit(0).cast("long")).alias("samples_log"),
        (F.coalesce("_n", F.lit(0).cast("long")) - F.col("samples_summary")).alias("difference"),
        F.coalesce("in_summary", F.lit(False)).alias("in_summary"),
        F.coalesce("in_log", F.lit(False)).alias("in_log"))


def summary_vs_archive_diff(summaries: DataFrame, exported: DataFrame) -> DataFrame:
    """For runs with both, stored summary p90 against the newest valid archive's p90.

    ``exported`` is ``export_summary`` output (run_id, label, p90_ms, ...).
    """
    stored = latest_label_rows(summaries, keep_total=True) \
        .select("run_id", "label", F.col("p90_ms").alias("p90_summary"),
                F.lit(1).alias("_s"))
    archived = exported.select("run_id", "label", F.col("p90_ms").alias("p90_archive"),
                               F.lit(1).alias("_a"))
    # Join once, then keep runs present on both sides (a window over label rows),
    # so the archives are parsed once.
    rows = stored.join(archived, ["run_id", "label"], "full")
    per_run = Window.partitionBy("run_id")
    rows = rows.withColumn("_both", (F.max("_s").over(per_run) == 1)
                           & (F.max("_a").over(per_run) == 1))
    return rows.where("_both").select(
        "run_id", "label", "p90_summary", "p90_archive",
        (F.col("p90_summary") - F.col("p90_archive")).alias("difference"))

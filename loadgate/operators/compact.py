"""Raw logs shrunk to counts that still give exact statistics and gate reports.

Samples of a run that share label, response code, success flag and duration become one row.  Its
counts and sums merge by addition, so every report that needs no single request can be computed
from them, and old logs can go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadgate.functions.columns import server_error
from loadgate.operators.samples import valid_samples
from loadgate.operators.statistics import merge_histograms, statistics_from_histogram
from loadgate.policy import DEFAULT_POLICY, GatePolicy

COMPACT_SCHEMA = ("run_id string, label string, response_code string, success boolean, "
                  "elapsed_ms bigint, samples bigint, first_seq bigint, first_start_ms bigint, "
                  "last_end_ms bigint, bytes bigint, sent_bytes bigint")


def compact_samples(samples: DataFrame) -> DataFrame:
    """One row per run, label, response code, success flag and duration among valid samples."""
    keys = ["run_id", "label", "response_code", "success", "elapsed_ms"]
    v = valid_samples(samples, [*keys, "start_ms", "bytes", "sent_bytes"])
    return v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("samples"), F.min("seq").alias("first_seq"),
        F.min("start_ms").alias("first_start_ms"),
        F.max(F.col("start_ms") + F.col("elapsed_ms")).alias("last_end_ms"),
        F.sum("bytes").alias("bytes"), F.sum("sent_bytes").alias("sent_bytes"))


def _histogram(compact: DataFrame) -> DataFrame:
    return merge_histograms(compact.select(
        "run_id", "label", "elapsed_ms", F.col("samples").alias("n"),
        F.when(F.col("success"), F.lit(0)).otherwise(F.col("samples")).cast("long").alias("failures"),
        F.col("first_start_ms").alias("first_start"), F.col("last_end_ms").alias("last_end"),
        "bytes", "sent_bytes"))


def label_statistics(compact: DataFrame) -> DataFrame:
    """Statistics per run and label, as from the log."""
    return statistics_from_histogram(_histogram(compact))


def statistics_with_total(compact: DataFrame) -> DataFrame:
    """Label statistics in log order, then the run's Total row, as from the log."""
    # The flag keeps a run's total apart from a label of the same name.
    sides = F.explode(F.array(F.struct(F.col("label"), F.lit(False).alias("is_total")),
                              F.struct(F.lit("Total").alias("label"), F.lit(True).alias("is_total"))))
    both = compact.withColumn("_side", sides).drop("label") \
        .withColumn("label", F.struct("_side.is_total", "_side.label"))
    firsts = both.groupBy("run_id", "label").agg(F.min("first_seq").alias("_first_seq"))
    rows = statistics_from_histogram(_histogram(both)).join(firsts, ["run_id", "label"])
    order = Window.partitionBy("run_id").orderBy("label.is_total", "_first_seq")
    statistics = [c for c in rows.columns if c not in ("run_id", "label", "_first_seq")]
    return rows.select("run_id", F.row_number().over(order).alias("seq"), "label.label",
                       "label.is_total", *statistics)


def count_errors_by_label(compact: DataFrame) -> DataFrame:
    """Samples per run, label and response code, as from the log."""
    return compact.groupBy("run_id", "label", "response_code").agg(F.sum("samples").alias("count"))


def distinct_labels(compact: DataFrame) -> DataFrame:
    """A run's labels in order of their first line, as from the log."""
    firsts = compact.groupBy("run_id", "label").agg(F.min("first_seq").alias("first_seq"))
    order = Window.partitionBy("run_id").orderBy("first_seq")
    return firsts.withColumn("position", (F.row_number().over(order) - 1).cast("int"))


def label_errors(compact: DataFrame, runs: DataFrame,
                 policy: GatePolicy = DEFAULT_POLICY) -> DataFrame:
    """Server errors and first line per run and label: what ``compare.compare_labels`` takes."""
    errors = F.when(server_error("response_code", policy.server_error_codes), F.col("samples")) \
        .otherwise(F.lit(0))
    return compact.groupBy("run_id", "label").agg(
        F.sum(errors).cast("long").alias("errors_5xx"), F.min("first_seq").alias("first_seq")) \
        .join(runs.select("run_id", "suite"), "run_id")


def runs_stored_whole(samples: DataFrame, compact: DataFrame) -> DataFrame:
    """Runs whose compact rows hold as many samples and bytes as their log: safe to delete."""
    def totals(rows: DataFrame, count: Column) -> DataFrame:
        return rows.groupBy("run_id").agg(count.alias("samples"), *[
            F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("bytes", "sent_bytes")])

    logged = totals(valid_samples(samples, ["bytes", "sent_bytes"]), F.count(F.lit(1)))
    stored = totals(compact, F.sum("samples"))
    return logged.join(stored, logged.columns, "left_semi").select("run_id", "samples")

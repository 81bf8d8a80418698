"""Exported run summaries: typing, repeated labels, and the run error rate.

A summary has one row per label plus, normally, a ``Total`` row last.  The
release comparison joins it one row per label, so a summary that repeats a
label is a violation and withholds that run from comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadgate.functions.columns import nan_to_null, parse_percent

DOUBLE_METRICS = ["mean_ms", "min_ms", "max_ms", "p90_ms", "p95_ms", "p99_ms",
                  "throughput", "received_kb_s", "sent_kb_s"]

TOTAL = "Total"


class RepeatedLabelError(RuntimeError):
    """Raised in strict mode when a summary repeats a label."""


def typed_summaries(summaries: DataFrame) -> DataFrame:
    """One typed row per summary line: parsed error %, NaN as null, flags.

    ``dup_label`` marks rows whose label occurs again in the same summary
    object (exact text); ``is_total`` marks rows labelled exactly 'Total'.
    """
    same_label = Window.partitionBy("object_key", "label")
    return summaries.select(
        "run_id", "suite", "object_key", "seq", "label",
        (F.col("label") == TOTAL).alias("is_total"),
        (F.count(F.lit(1)).over(same_label) > 1).alias("dup_label"),
        "samples", "error_count", parse_percent("error_pct").alias("error_pct"),
        *[nan_to_null(c).alias(c) for c in DOUBLE_METRICS])


def label_violations(summaries: DataFrame) -> DataFrame:
    """Summary objects that repeat a label, with how often and where."""
    return (summaries.groupBy("object_key", "label")
            .agg(F.min("run_id").alias("run_id"), F.count(F.lit(1)).alias("rows"),
                 F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .where(F.col("rows") > 1)
            .select("object_key", "run_id", "label", "rows", "first_seq", "last_seq"))


def check_no_violations(summaries: DataFrame, sample_size: int = 20) -> None:
    """Strict mode: raise when any summary repeats a label.

    Only a bounded sample of violations is brought to the driver.
    """
    found = label_violations(summaries).limit(sample_size).collect()
    if found:
        listed = ", ".join(f"{r.object_key}:{r.label!r}x{r.rows}" for r in found)
        raise RepeatedLabelError(f"summaries repeat labels: {listed}")


def runs_with_repeated_labels(summaries: DataFrame) -> DataFrame:
    """run_id of every run whose summary lists some label more than once."""
    return (summaries.groupBy("run_id", "label").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1).select("run_id").distinct())


def latest_label_rows(summaries: DataFrame, keep_total: bool = False) -> DataFrame:
    """One row per run and label: a repeated label keeps its largest-seq row.

    Doubles have NaN turned into null.  ``Total`` rows are dropped unless
    ``keep_total``.
    """
    rows = summaries if keep_total else summaries.where(F.col("label") != TOTAL)
    last = Window.partitionBy("run_id", "label").orderBy(F.col("seq").desc())
    return (rows.withColumn("_rank", F.row_number().over(last)).where("_rank = 1")
            .drop("_rank")
            .select(*[nan_to_null(c).alias(c) if c in DOUBLE_METRICS else F.col(c)
                      for c in rows.columns]))


def total_error_pct(summaries: DataFrame) -> DataFrame:
    """Per run: the error % text of its Total row (smallest seq), else its last row."""
    is_total = F.col("label") == TOTAL
    # Smallest key wins: Total rows by ascending seq, then others by descending seq.
    pick = F.struct(F.when(is_total, 0).otherwise(1).alias("k"),
                    F.when(is_total, F.col("seq")).otherwise(-F.col("seq")).alias("s"))
    chosen = summaries.groupBy("run_id").agg(
        F.min_by(F.struct(is_total.alias("is_total"), F.col("error_pct").alias("raw")), pick)
        .alias("row"))
    return chosen.select(
        "run_id",
        F.when(F.col("row.is_total"), F.lit("total")).otherwise(F.lit("last")).alias("source"),
        F.col("row.raw").alias("raw"),
        parse_percent(F.col("row.raw")).alias("total_error_pct"))

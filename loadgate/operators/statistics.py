"""Per-label load-report statistics computed from raw request samples.

Definitions (per group of distinct valid samples):

* samples, error_count (success false), error_pct = 100 * error_count / samples
* mean_ms = sum(elapsed_ms) / samples, min_ms, max_ms
* p90/p95/p99: nearest rank -- the smallest elapsed_ms v with at least p % of
  the group's samples <= v.  ``percentile_disc`` computes exactly that; its
  buffer is a value -> count map, so it aggregates partially before the
  shuffle and a hot label costs its distinct latencies, not its rows.
* span_s = (max(start_ms + elapsed_ms) - min(start_ms)) / 1000;
  throughput = samples / span_s and received/sent KB/s = sum(bytes) / 1024 /
  span_s, all null when span_s is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadgate.functions.columns import count_where
from loadgate.operators.samples import valid_samples

STAT_COLUMNS = ["samples", "error_count", "error_pct", "mean_ms", "min_ms", "max_ms",
                "p90_ms", "p95_ms", "p99_ms", "throughput", "received_kb_s", "sent_kb_s"]

STAT_INPUT = ["label", "start_ms", "elapsed_ms", "success", "bytes", "sent_bytes"]


def nearest_rank(column: str, p: float) -> Column:
    """Exact nearest-rank percentile of ``column`` (p in [0, 1])."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{column}`)")


def raw_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("samples"),
        count_where(~F.col("success")).alias("error_count"),
        F.sum("elapsed_ms").alias("_sum_elapsed"),
        F.min("elapsed_ms").cast("double").alias("min_ms"),
        F.max("elapsed_ms").cast("double").alias("max_ms"),
        nearest_rank("elapsed_ms", 0.90).alias("p90_ms"),
        nearest_rank("elapsed_ms", 0.95).alias("p95_ms"),
        nearest_rank("elapsed_ms", 0.99).alias("p99_ms"),
        F.min("start_ms").alias("_first_start"),
        F.max(F.col("start_ms") + F.col("elapsed_ms")).alias("_last_end"),
        F.sum("bytes").alias("_bytes"),
        F.sum("sent_bytes").alias("_sent_bytes"),
    ]


def finish(df: DataFrame) -> DataFrame:
    """Turn the raw aggregates into the report columns."""
    span = (F.col("_last_end") - F.col("_first_start")) / F.lit(1000.0)
    nonzero = span != 0
    return (df.withColumn("error_pct", F.lit(100.0) * F.col("error_count") / F.col("samples"))
            .withColumn("mean_ms", F.col("_sum_elapsed") / F.col("samples"))
            .withColumn("throughput", F.when(nonzero, F.col("samples") / span))
            .withColumn("received_kb_s",
                        F.when(nonzero, F.col("_bytes") / F.lit(1024.0) / span))
            .withColumn("sent_kb_s",
                        F.when(nonzero, F.col("_sent_bytes") / F.lit(1024.0) / span)))


def label_statistics(samples: DataFrame) -> DataFrame:
    """One row per run and label (null is a label) with the report statistics."""
    v = valid_samples(samples, STAT_INPUT)
    return finish(v.groupBy("run_id", "label").agg(*raw_aggregates())) \
        .select("run_id", "label", *STAT_COLUMNS)


def statistics_with_total(samples: DataFrame) -> DataFrame:
    """Label statistics plus one Total row per run computed over all its samples.

    One aggregation with grouping sets ((run_id, label), (run_id)) computes
    both; the Total row is never an average of label rows.  Label rows are
    numbered by their first sample in the log and the Total row comes last.
    """
    v = valid_samples(samples, STAT_INPUT)
    agg = v.groupingSets([["run_id", "label"], ["run_id"]], "run_id", "label") \
        .agg(F.grouping("label").cast("boolean").alias("is_total"),
             F.min("seq").alias("_first_seq"), *raw_aggregates())
    agg = finish(agg).withColumn(
        "label", F.when(F.col("is_total"), F.lit("Total")).otherwise(F.col("label")))
    order = Window.partitionBy("run_id").orderBy("is_total", "_first_seq")
    return agg.select("run_id", F.row_number().over(order).alias("seq"), "label",
                      "is_total", *STAT_COLUMNS)


# -- the same statistics from mergeable value histograms -------------------------

HISTOGRAM_SCHEMA = ("run_id string, label string, elapsed_ms bigint, n bigint, failures bigint, "
                    "first_start bigint, last_end bigint, bytes bigint, sent_bytes bigint")


def value_histogram(valid: DataFrame) -> DataFrame:
    """Per (run_id, label, elapsed_ms): counts and sums that merge by addition.

    Histograms of disjoint sets of samples combine with ``merge_histograms``,
    so a stream can keep one per micro-batch and still get exact statistics.
    """
    return valid.groupBy("run_id", "label", "elapsed_ms").agg(
        F.count(F.lit(1)).alias("n"), count_where(~F.col("success")).alias("failures"),
        F.min("start_ms").alias("first_start"),
        F.max(F.col("start_ms") + F.col("elapsed_ms")).alias("last_end"),
        F.sum("bytes").alias("bytes"), F.sum("sent_bytes").alias("sent_bytes"))


def merge_histograms(parts: DataFrame) -> DataFrame:
    return parts.groupBy("run_id", "label", "elapsed_ms").agg(
        F.sum("n").alias("n"), F.sum("failures").alias("failures"),
        F.min("first_start").alias("first_start"), F.max("last_end").alias("last_end"),
        F.sum("bytes").alias("bytes"), F.sum("sent_bytes").alias("sent_bytes"))


def statistics_from_histogram(hist: DataFrame) -> DataFrame:
    """label_statistics computed from a merged value histogram.

    Nearest rank k = ceil(p * n / 100) is computed in integers; the value is
    the smallest one whose running count reaches k.  The windows run over
    the distinct latencies of one (run, label), not over its samples.
    """
    keys = ["run_id", "label"]
    running = Window.partitionBy(*keys).orderBy("elapsed_ms") \
        .rowsBetween(Window.unboundedPreceding, 0)
    h = (hist.withColumn("_cum", F.sum("n").over(running))
         .withColumn("_total", F.sum("n").over(Window.partitionBy(*keys))))

    def rank_value(p: int):
        k = F.floor((F.col("_total") * p + 99) / 100)
        return F.min(F.when(F.col("_cum") >= k, F.col("elapsed_ms"))).cast("double")

    agg = h.groupBy(*keys).agg(
        F.sum("n").alias("samples"), F.sum("failures").cast("long").alias("error_count"),
        F.sum(F.col("elapsed_ms") * F.col("n")).alias("_sum_elapsed"),
        F.min("elapsed_ms").cast("double").alias("min_ms"),
        F.max("elapsed_ms").cast("double").alias("max_ms"),
        rank_value(90).alias("p90_ms"), rank_value(95).alias("p95_ms"),
        rank_value(99).alias("p99_ms"),
        F.min("first_start").alias("_first_start"), F.max("last_end").alias("_last_end"),
        F.sum("bytes").alias("_bytes"), F.sum("sent_bytes").alias("_sent_bytes"))
    return finish(agg).select("run_id", "label", *STAT_COLUMNS)

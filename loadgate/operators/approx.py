"""Approximate reports: sketches that stay small however many rows a group has.

* quantiles: ``percentile_approx`` (a mergeable quantile summary) with an
  accuracy far tighter than the one-percent rank error promised;
* distinct URLs: a theta sketch, which is exact for small groups;
* heavy hitters: exact partial-aggregate counts, which cost one row per
  (suite, label) per task -- cheaper than a sketch at this cardinality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadgate.functions.columns import valid_sample_condition
from loadgate.operators.samples import valid_samples

# Rank error of percentile_approx is about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_label_percentiles(samples: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per run and label: exact count and approximate p50, p90, p99 latency."""
    v = valid_samples(samples, ["label", "elapsed_ms"])
    q = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], accuracy)
    return (v.groupBy("run_id", "label").agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
            .select("run_id", "label", "samples",
                    *[F.col("_q")[i].cast("double").alias(n)
                      for i, n in enumerate(["p50_ms", "p90_ms", "p99_ms"])]))


def approx_history_quantiles(samples: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per suite and label over every run: exact count, approximate p90 and p99."""
    v = valid_samples(samples, ["suite", "label", "elapsed_ms"])
    q = F.percentile_approx("elapsed_ms", [0.9, 0.99], accuracy)
    return (v.groupBy("suite", "label").agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
            .select("suite", "label", "samples", F.col("_q")[0].cast("double").alias("p90_ms"),
                    F.col("_q")[1].cast("double").alias("p99_ms")))


def approx_distinct_urls(samples: DataFrame, log_entries: int = 14) -> DataFrame:
    """Per suite and label, distinct URLs by a theta sketch of 2 ** ``log_entries`` hashes.

    The sketch is exact while a group has fewer URLs than entries, and within about
    one percent beyond.  Lines stored twice count once by themselves.
    """
    urls = F.theta_sketch_estimate(F.theta_sketch_agg("url", log_entries))
    return samples.where(valid_sample_condition() & F.col("url").isNotNull()) \
        .groupBy("suite", "label").agg(urls.cast("long").alias("distinct_urls"))


def heavy_hitter_error_labels(samples: DataFrame, support: float = 0.02) -> DataFrame:
    """Per suite, labels holding at least ``support`` of the suite's failures."""
    v = valid_samples(samples, ["suite", "label", "success"]).where(~F.col("success"))
    per_label = v.groupBy("suite", "label").agg(F.count(F.lit(1)).alias("failures_est"))
    # The suite total is a window over one row per label, not a second pass.
    suite_failures = F.sum("failures_est").over(Window.partitionBy("suite"))
    return (per_label.withColumn("_suite_failures", suite_failures)
            .where(F.col("failures_est") >= F.lit(support) * F.col("_suite_failures"))
            .select("suite", "label", "failures_est"))

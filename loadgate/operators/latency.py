"""Latency and load-shape reports over distinct valid samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadgate.functions.columns import count_where, power_of_two_floor, url_template
from loadgate.operators.ordered import prefix_max
from loadgate.operators.samples import valid_samples
from loadgate.operators.statistics import nearest_rank


def throughput_per_second(samples: DataFrame) -> DataFrame:
    """Per run and epoch second: requests started, failures and mean latency."""
    v = valid_samples(samples, ["start_ms", "elapsed_ms", "success"])
    second = F.floor(F.col("start_ms") / 1000).cast("long")
    return (v.groupBy("run_id", second.alias("second"))
            .agg(F.count(F.lit(1)).alias("samples"), count_where(~F.col("success")).alias("failures"),
                 F.avg("elapsed_ms").alias("mean_ms")))


def latency_histogram(samples: DataFrame) -> DataFrame:
    """Per run and label, samples per power-of-two millisecond bucket [lo, hi)."""
    v = valid_samples(samples, ["label", "elapsed_ms"])
    lo = F.when(F.col("elapsed_ms") <= 1, F.lit(0).cast("long")) \
        .otherwise(power_of_two_floor("elapsed_ms"))
    hi = F.when(lo == 0, F.lit(2).cast("long")).otherwise(lo * 2)
    return (v.groupBy("run_id", "label", lo.alias("bucket_lo"), hi.alias("bucket_hi"))
            .agg(F.count(F.lit(1)).alias("samples")))


def concurrency_latency_curve(samples: DataFrame) -> DataFrame:
    """Per run and active-thread count: samples, mean and p90 latency, failures."""
    v = valid_samples(samples.where(F.col("all_threads").isNotNull()),
                      ["all_threads", "elapsed_ms", "success"])
    return (v.groupBy("run_id", "all_threads")
            .agg(F.count(F.lit(1)).alias("samples"), F.avg("elapsed_ms").alias("mean_ms"),
                 nearest_rank("elapsed_ms", 0.90).alias("p90_ms"),
                 count_where(~F.col("success")).alias("failures")))


def steady_state_statistics(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and label, statistics over samples after the planned ramp-up.

    The run start is an aggregate over the run's samples; it is joined back as
    a one-row-per-run table, which AQE broadcasts when it is small.
    """
    v = valid_samples(samples, ["label", "start_ms", "elapsed_ms", "success"])
    starts = v.groupBy("run_id").agg(F.min("start_ms").alias("run_start")) \
        .join(runs.select("run_id", "ramp_up_s"), "run_id")
    steady = v.join(starts, "run_id") \
        .where(F.col("start_ms") >= F.col("run_start") + F.col("ramp_up_s") * 1000)
    return (steady.groupBy("run_id", "label")
            .agg(F.count(F.lit(1)).alias("samples"),
                 (F.lit(100.0) * count_where(~F.col("success")) / F.count(F.lit(1)))
                 .alias("error_pct"),
                 F.avg("elapsed_ms").alias("mean_ms"),
                 nearest_rank("elapsed_ms", 0.90).alias("p90_ms"),
                 nearest_rank("elapsed_ms", 0.99).alias("p99_ms")))


def apdex_by_label(samples: DataFrame, satisfied_ms: int = 500,
                   tolerated_ms: int = 1500) -> DataFrame:
    """Application performance index per run and label (failures frustrate)."""
    v = valid_samples(samples, ["label", "elapsed_ms", "success"])
    ok = F.col("success")
    e = F.col("elapsed_ms")
    return (v.groupBy("run_id", "label")
            .agg(F.count(F.lit(1)).alias("samples"),
                 count_where(ok & (e <= satisfied_ms)).alias("satisfied"),
                 count_where(ok & (e > satisfied_ms) & (e <= tolerated_ms)).alias("tolerating"))
            .withColumn("apdex", (F.col("satisfied") + F.col("tolerating") / 2.0)
                        / F.col("samples")))


def slowest_samples_top_k(samples: DataFrame, k: int = 5) -> DataFrame:
    """Per run and label, the ``k`` slowest samples (ties by log position).

    The rank filter lets Spark apply a per-group limit before the shuffle, so
    a hot label sends at most k rows per task.
    """
    v = valid_samples(samples, ["label", "elapsed_ms", "response_code", "start_ms"])
    w = Window.partitionBy("run_id", "label").orderBy(F.col("elapsed_ms").desc(), F.col("seq"))
    return (v.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("run_id", "label", F.col("rank").cast("int"), "seq", "elapsed_ms",
                    "response_code", "start_ms"))


def run_duration_check(samples: DataFrame, runs: DataFrame, block_ms: int = 60000) -> DataFrame:
    """Observed length of each run against ramp-up plus hold, and its longest pause."""
    v = valid_samples(samples, ["start_ms", "elapsed_ms"])
    span = v.groupBy("run_id").agg(
        ((F.max(F.col("start_ms") + F.col("elapsed_ms")) - F.min("start_ms")) / 1000.0)
        .alias("observed_s"))
    starts = v.select("run_id", "start_ms").distinct()
    starts = prefix_max(starts, ["run_id"], [F.col("start_ms")],
                        F.floor(F.col("start_ms") / block_ms), F.col("start_ms"), "_prev")
    gaps = starts.groupBy("run_id").agg(
        (F.coalesce(F.max(F.col("start_ms") - F.col("_prev")), F.lit(0)) / 1000.0)
        .alias("max_gap_s"))
    planned = runs.select("run_id", (F.col("ramp_up_s") + F.col("duration_s")).cast("int")
                          .alias("planned_s"))
    return planned.join(span, "run_id").join(gaps, "run_id") \
        .select("run_id", "planned_s", "observed_s", "max_gap_s")


def endpoint_rollup(samples: DataFrame) -> DataFrame:
    """Per suite and endpoint template (numeric ids as {id}): samples, p90, error %."""
    # templates are made first, so whole URLs are never shuffled
    v = valid_samples(samples.where(F.col("url").isNotNull())
                      .withColumn("template", url_template("url")),
                      ["suite", "template", "elapsed_ms", "success"])
    return (v.groupBy("suite", "template")
            .agg(F.count(F.lit(1)).alias("samples"),
                 nearest_rank("elapsed_ms", 0.90).alias("p90_ms"),
                 (F.lit(100.0) * count_where(~F.col("success")) / F.count(F.lit(1)))
                 .alias("error_pct")))


def release_tag_statistics(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Per suite, release tag and label: latency and errors pooled over its runs."""
    tagged = runs.where(F.col("release_tag").isNotNull()).select("run_id", "release_tag")
    v = valid_samples(samples, ["suite", "label", "elapsed_ms", "success"]).join(tagged, "run_id")
    return (v.groupBy("suite", "release_tag", "label")
            .agg(F.countDistinct("run_id").alias("runs"), F.count(F.lit(1)).alias("samples"),
                 (F.lit(100.0) * count_where(~F.col("success")) / F.count(F.lit(1)))
                 .alias("error_pct"),
                 nearest_rank("elapsed_ms", 0.90).alias("p90_ms")))

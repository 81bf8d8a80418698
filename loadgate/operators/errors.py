"""Server-error counts and failure breakdowns over distinct valid samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadgate.functions.columns import (NON_HTTP_PREFIX, code_class, count_where,
                                        message_key, server_error, valid_sample_condition)
from loadgate.operators.ordered import prefix_max
from loadgate.operators.samples import valid_samples
from loadgate.policy import DEFAULT_POLICY, GatePolicy


def count_errors_by_label(samples: DataFrame) -> DataFrame:
    """Valid samples per run, label and exact response code."""
    v = valid_samples(samples, ["label", "response_code"])
    return v.groupBy("run_id", "label", "response_code").agg(F.count(F.lit(1)).alias("count"))


def distinct_errors(samples: DataFrame, groups: list[str],
                    policy: GatePolicy = DEFAULT_POLICY) -> DataFrame:
    """A row for each server error of a group, and one (without error_seq) for all its other lines.

    Lines stored twice matter only where they are counted, so only errors are told apart by
    ``seq``; everything else shrinks to partial aggregates before the shuffle.  ``first_seq`` is
    the first line that a row stands for.
    """
    failed = server_error("response_code", policy.server_error_codes)
    return (samples.where(valid_sample_condition())
            .groupBy(*groups, F.when(failed, F.col("seq")).alias("error_seq"),
                     F.when(failed, F.col("response_code")).alias("error_code"))
            .agg(F.min("seq").alias("first_seq")))


def error_count_matrix(samples: DataFrame, policy: GatePolicy = DEFAULT_POLICY) -> DataFrame:
    """Per run and label, one count column per server-error code, 0 where none.

    One conditional aggregate replaces a filter, count and join per code.
    """
    counts = [count_where(F.col("error_code") == c).alias(f"c{c}")
              for c in policy.server_error_codes]
    return distinct_errors(samples, ["run_id", "label"], policy).groupBy("run_id", "label") \
        .agg(*counts)


def sum_5xx_by_label(samples: DataFrame, policy: GatePolicy = DEFAULT_POLICY) -> DataFrame:
    """Per run and label, the number of server errors (0 for labels without)."""
    return distinct_errors(samples, ["run_id", "label"], policy).groupBy("run_id", "label") \
        .agg(F.count("error_seq").alias("errors_5xx"))


def total_5xx(samples: DataFrame, policy: GatePolicy = DEFAULT_POLICY) -> DataFrame:
    """Server errors per run with at least one valid sample."""
    return distinct_errors(samples, ["run_id"], policy).groupBy("run_id") \
        .agg(F.count("error_seq").alias("total_5xx"))


def response_code_breakdown(samples: DataFrame) -> DataFrame:
    """Per run, valid samples and their share in each response-code class."""
    v = valid_samples(samples, ["response_code"])
    per_class = v.groupBy("run_id", code_class("response_code").alias("code_class")) \
        .agg(F.count(F.lit(1)).alias("samples"))
    run_total = F.sum("samples").over(Window.partitionBy("run_id"))
    return per_class.withColumn("share", F.col("samples") / run_total)


def non_http_failures(samples: DataFrame) -> DataFrame:
    """Per suite, each non-HTTP failure (the text after the tool's prefix)."""
    prefix = NON_HTTP_PREFIX + ": "
    v = valid_samples(samples.where(F.col("response_code").startswith(prefix)),
                      ["suite", "response_code", "start_ms"])
    failure = F.expr(f"substring(response_code, {len(prefix) + 1})")
    return (v.groupBy("suite", failure.alias("failure"))
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.countDistinct("run_id").alias("runs"),
                 F.min("start_ms").alias("first_start_ms"),
                 F.max("start_ms").alias("last_start_ms")))


def failure_message_groups(samples: DataFrame) -> DataFrame:
    """Per suite, failures grouped by masked first line of their message."""
    v = valid_samples(samples.where(F.col("failure_message").isNotNull() & ~F.col("success"))
                      .withColumn("message_key", message_key("failure_message")),
                      ["suite", "label", "message_key"])
    return (v.groupBy("suite", "message_key")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.countDistinct("run_id").alias("runs"),
                 F.min("label").alias("example_label")))


def error_rate_per_minute(samples: DataFrame) -> DataFrame:
    """Per run, label and UTC minute: samples, failures and error percentage."""
    v = valid_samples(samples, ["label", "start_ms", "success"])
    minute = (F.floor(F.col("start_ms") / 60000) * 60000).cast("long")
    return (v.groupBy("run_id", "label", minute.alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("samples"), count_where(~F.col("success")).alias("failures"))
            .withColumn("error_pct", F.lit(100.0) * F.col("failures") / F.col("samples")))


def error_bursts(samples: DataFrame, max_gap_ms: int = 5000, min_failures: int = 3,
                 block_ms: int = 60000) -> DataFrame:
    """Bursts of failures: maximal runs of failures at most ``max_gap_ms`` apart.

    Failures are ordered by (start_ms, seq).  The previous failure's start is
    the running maximum of start_ms over earlier failures, computed per time
    block so no run is scanned by a single task.  A burst is keyed by its
    first start: the running maximum of the starts that open a burst.
    """
    f = valid_samples(samples, ["label", "start_ms", "success"]).where(~F.col("success"))
    order = [F.col("start_ms"), F.col("seq")]
    block = F.floor(F.col("start_ms") / block_ms)
    f = prefix_max(f, ["run_id"], order, block, F.col("start_ms"), "_prev_start")
    opens = F.col("_prev_start").isNull() | (F.col("start_ms") - F.col("_prev_start") > max_gap_ms)
    f = f.withColumn("_open_start", F.when(opens, F.col("start_ms")))
    f = prefix_max(f, ["run_id"], order, block, F.col("_open_start"), "burst_start_ms",
                   inclusive=True)
    return (f.groupBy("run_id", "burst_start_ms")
            .agg(F.max("start_ms").alias("burst_end_ms"),
                 F.count(F.lit(1)).alias("failures"),
                 F.countDistinct("label").alias("labels"))
            .where(F.col("failures") >= min_failures))


def run_error_timeline(samples: DataFrame, runs: DataFrame, min_error_pct: float = 5.0) -> DataFrame:
    """Per run and label, the first minute whose failure share reaches ``min_error_pct``.

    ``samples`` tells how much a quiet label's minute weighs.  The onset is placed against the run's first request: ``minutes_in`` counts whole
    minutes from it, and ``in_ramp_up`` tells whether the onset minute starts
    before the planned ramp-up ended -- failures while load is still rising
    point at capacity, failures in the steady phase at the release.
    """
    v = valid_samples(samples, ["label", "start_ms", "success"])
    minute = (F.floor(F.col("start_ms") / 60000) * 60000).cast("long")
    minutes = (v.groupBy("run_id", "label", minute.alias("minute_start"))
               .agg(F.count(F.lit(1)).alias("samples"),
                    count_where(~F.col("success")).alias("failures"),
                    F.min("start_ms").alias("_first_start"))
               .withColumn("error_pct", F.lit(100.0) * F.col("failures") / F.col("samples")))
    # The run's first request comes from the same per-minute rows: one pass.
    minutes = minutes.withColumn("_run_start",
                                 F.min("_first_start").over(Window.partitionBy("run_id")))
    onset = (minutes.where(F.col("error_pct") >= min_error_pct)
             .groupBy("run_id", "label", "_run_start")
             .agg(F.min_by(F.struct("minute_start", "samples", "failures", "error_pct"),
                           "minute_start").alias("o")))
    start = runs.select("run_id", "suite", "ramp_up_s")
    rows = onset.join(start, "run_id")
    return rows.select(
        "suite", "run_id", "label", F.col("o.minute_start").alias("onset_minute_start"),
        F.floor((F.col("o.minute_start") - F.floor(F.col("_run_start") / 60000) * 60000) / 60000)
        .cast("int").alias("minutes_in"),
        (F.col("o.minute_start") < F.col("_run_start") + F.col("ramp_up_s") * 1000)
        .alias("in_ramp_up"),
        F.col("o.samples").alias("samples"), F.col("o.failures").alias("failures"),
        F.col("o.error_pct").alias("error_pct"))

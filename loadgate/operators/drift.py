"""What the gate misses or calls wrongly, seen over a suite's whole history.

Everything here works on summary rows, one for each run and label, so a window holds at most one
row per run of a suite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadgate.functions.columns import count_where
from loadgate.operators.runs import pair_releases
from loadgate.operators.samples import valid_samples
from loadgate.operators.summaries import TOTAL, runs_with_repeated_labels
from loadgate.policy import DEFAULT_POLICY, GatePolicy


def _comparable_p90(summaries: DataFrame) -> DataFrame:
    """(run_id, label, p90_ms) of summaries that repeat no label; finite values above 0 only."""
    p90 = F.col("p90_ms")
    return summaries.join(runs_with_repeated_labels(summaries), "run_id", "left_anti") \
        .where((F.col("label") != TOTAL) & (p90 > 0) & (p90 < float("inf"))) \
        .select("run_id", "label", "p90_ms")


def _deviation(earlier: Column, later: Column) -> Column:
    return (earlier - later) / later * F.lit(100.0)


def creeping_regressions(summaries: DataFrame, runs: DataFrame,
                         policy: GatePolicy = DEFAULT_POLICY) -> DataFrame:
    """Slowdowns in steps that each pass the gate, though together they exceed its limit.

    A label's history is cut where one step fails the gate.  In each stretch between two cuts,
    the later run that is slowest against the fastest run before it stands for the stretch.
    """
    order = pair_releases(runs).select("suite", "run_id", "run_number")
    label = Window.partitionBy("suite", "label").orderBy("run_number")
    rows = _comparable_p90(summaries).join(order, "run_id") \
        .withColumn("nth", F.row_number().over(label)) \
        .withColumn("step", _deviation(F.lag("p90_ms").over(label), F.col("p90_ms")))
    fails = (F.col("step") < policy.deviation_threshold).cast("int")
    rows = rows.withColumn("stretch", F.coalesce(F.sum(fails).over(label), F.lit(0)))
    before = Window.partitionBy("suite", "label", "stretch").orderBy("run_number") \
        .rowsBetween(Window.unboundedPreceding, -1)
    # of equally fast runs the latest one
    fastest = F.min(F.struct("p90_ms", (-F.col("nth")).alias("nth"), "run_id")).over(before)
    rows = rows.withColumn("from", fastest).where("from is not null") \
        .withColumn("deviation_pct", _deviation(F.col("from.p90_ms"), F.col("p90_ms"))) \
        .where(F.col("deviation_pct") < policy.deviation_threshold)
    worst = rows.groupBy("suite", "label", "stretch").agg(
        F.min(F.struct("deviation_pct", "nth", "run_id", "p90_ms", "from")).alias("w"))
    return worst.select(
        "suite", "label", F.col("w.from.run_id").alias("from_run_id"), F.col("w.run_id").alias("to_run_id"),
        (F.col("w.nth") + F.col("w.from.nth")).cast("int").alias("steps"),
        F.col("w.from.p90_ms").alias("p90_from"), F.col("w.p90_ms").alias("p90_to"), "w.deviation_pct")


def rerun_noise(summaries: DataFrame, runs: DataFrame,
                policy: GatePolicy = DEFAULT_POLICY) -> DataFrame:
    """How far p90 moves between runs of one release under one load, and how often the gate fails it."""
    same = Window.partitionBy("suite", "release_tag", "users") \
        .orderBy(F.col("triggered_at").asc(), F.col("run_id").desc())
    pairs = runs.where("release_tag is not null and users is not null") \
        .select("suite", "run_id", F.lag("run_id").over(same).alias("earlier_run_id")) \
        .where("earlier_run_id is not null")
    p90 = _comparable_p90(summaries)
    earlier = p90.select(F.col("run_id").alias("earlier_run_id"), "label", F.col("p90_ms").alias("earlier"))
    moved = pairs.join(p90, "run_id").join(earlier, ["earlier_run_id", "label"]) \
        .withColumn("deviation", _deviation(F.col("earlier"), F.col("p90_ms")))
    return moved.groupBy("suite", "label").agg(
        F.count(F.lit(1)).alias("pairs"),
        count_where(F.col("deviation") < policy.deviation_threshold).alias("false_alarms"),
        F.avg(F.abs("deviation")).alias("mean_abs_deviation_pct")) \
        .select("suite", "label", "pairs", "false_alarms",
                (F.col("false_alarms") / F.col("pairs")).alias("false_alarm_rate"),
                "mean_abs_deviation_pct")


def gate_threshold_tradeoff(comparison: DataFrame, runs: DataFrame) -> DataFrame:
    """What each latency limit would catch of confirmed regressions, and its false alarms.

    ``comparison`` has run_id and deviation_pct.  Limits are the runs' own worst deviations,
    rounded to two decimals, so one task can add them up.
    """
    triaged = runs.where(F.col("triage").isin("confirmed", "noise")).select("run_id", "triage")
    worst = comparison.join(triaged, "run_id").groupBy("run_id", "triage") \
        .agg(F.min("deviation_pct").alias("threshold_pct")).where("threshold_pct is not null")
    limits = worst.groupBy("threshold_pct").agg(
        count_where(F.col("triage") == "confirmed").alias("confirmed"),
        count_where(F.col("triage") == "noise").alias("noise"))
    upto = Window.orderBy("threshold_pct").rowsBetween(Window.unboundedPreceding, 0)
    beyond = Window.orderBy("threshold_pct").rowsBetween(1, Window.unboundedFollowing)
    caught, missed = F.col("confirmed_caught"), F.col("confirmed_missed")
    return limits.select(
        "threshold_pct", F.sum("confirmed").over(upto).alias("confirmed_caught"),
        F.sum("noise").over(upto).alias("false_alarms"),
        F.coalesce(F.sum("confirmed").over(beyond), F.lit(0)).alias("confirmed_missed")) \
        .withColumn("precision", caught / (caught + F.col("false_alarms"))) \
        .withColumn("recall", F.when(caught + missed > 0, caught / (caught + missed)))


def slowdown_phases(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Where a label's change in response time since the previous run arose.

    Connecting is part of the time to the first byte; receiving is the rest of the response.
    """
    phases = {"elapsed": F.col("elapsed_ms"), "first_byte": F.col("latency_ms"),
              "receive": F.col("elapsed_ms") - F.col("latency_ms"), "connect": F.col("connect_ms")}
    means = valid_samples(samples.where("latency_ms is not null and connect_ms is not null"),
                          ["label", "elapsed_ms", "latency_ms", "connect_ms"]) \
        .groupBy("run_id", "label").agg(*[F.avg(c).alias(name) for name, c in phases.items()])
    pairs = pair_releases(runs).where("previous_run_id is not null") \
        .select("suite", "run_id", "previous_run_id")
    previous = means.select(F.col("run_id").alias("previous_run_id"), F.col("label").alias("previous_label"),
                            *[F.col(name).alias(f"{name}_before") for name in phases])
    rows = pairs.join(means, "run_id").join(previous, "previous_run_id") \
        .where(F.col("label").eqNullSafe(F.col("previous_label")))
    return rows.select("suite", "run_id", "previous_run_id", "label", *[
        (F.col(name) - F.col(f"{name}_before")).alias(f"{name}_change_ms") for name in phases])

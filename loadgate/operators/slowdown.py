"""Why did a run's mean response time change: slower labels, or another mix of requests?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadgate.operators.runs import pair_releases
from loadgate.operators.samples import valid_samples


def slowdown_attribution(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Split each run's change in mean response time since the run before by label.

    A label's latency effect is its own change in mean at its average share of
    requests; its mix effect is its change in share, at the distance of its
    average mean from the overall one.  All effects of a run add up to its change.
    """
    sums = valid_samples(samples, ["label", "elapsed_ms"]).groupBy("run_id", "label").agg(
        F.count(F.lit(1)).alias("n"), F.sum("elapsed_ms").alias("ms"))
    pairs = pair_releases(runs).where("previous_run_id is not null") \
        .select("suite", "run_id", "previous_run_id")
    # Each label row counts for its own run and for the run that follows it.
    follows = F.explode(F.array(
        F.struct(F.col("run_id").alias("of"), F.lit(True).alias("current")),
        F.struct(F.col("previous_run_id").alias("of"), F.lit(False).alias("current"))))
    rows = pairs.select("*", follows.alias("side")) \
        .join(sums.withColumnRenamed("run_id", "of"), F.col("side.of") == F.col("of"))
    side = lambda c, current: F.coalesce(
        F.sum(F.when(F.col("side.current") == current, F.col(c))), F.lit(0).cast("long"))
    rows = rows.groupBy("suite", "run_id", "previous_run_id", "label").agg(
        side("n", False).alias("n0"), side("n", True).alias("n1"),
        side("ms", False).alias("ms0"), side("ms", True).alias("ms1"))
    run = Window.partitionBy("run_id")
    for c in ("n0", "n1", "ms0", "ms1"):
        rows = rows.withColumn(f"all_{c}", F.sum(c).over(run))
    rows = rows.where("all_n0 > 0 and all_n1 > 0")
    mean = lambda i: F.when(F.col(f"n{i}") > 0, F.col(f"ms{i}") / F.col(f"n{i}"))
    before, now = F.coalesce(mean(0), mean(1)), F.coalesce(mean(1), mean(0))
    share0, share1 = F.col("n0") / F.col("all_n0"), F.col("n1") / F.col("all_n1")
    all0, all1 = F.col("all_ms0") / F.col("all_n0"), F.col("all_ms1") / F.col("all_n1")
    return rows.select(
        "suite", "run_id", "previous_run_id", "label", F.col("n0").alias("samples_previous"),
        F.col("n1").alias("samples_current"),
        ((share0 + share1) / 2 * (now - before)).alias("latency_effect_ms"),
        ((share1 - share0) * ((before + now) / 2 - (all0 + all1) / 2)).alias("mix_effect_ms"),
        (all1 - all0).alias("run_change_ms"))

"""Rank-sum (Mann-Whitney) test of each label's latencies against the previous run.

A p90 change says how far the tail moved; the rank-sum test says whether the
whole distribution moved more than chance would explain, so a noisy label
with a few slow outliers is not mistaken for a regression.

Plan: samples are reduced to a value histogram per (run, label, elapsed_ms)
-- a partial aggregate, so a hot label costs its distinct latencies, not its
rows.  Each run's histogram is paired with its previous run's by a join on
the runs table, and mid-ranks come from a running sum over the distinct
values of one (run, label) pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadgate.operators.runs import pair_releases
from loadgate.operators.samples import valid_samples


def erfc(x: Column) -> Column:
    """Complementary error function for x >= 0 (absolute error below 1.5e-7).

    Abramowitz and Stegun, formula 7.1.26.
    """
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.3275911) * x)
    poly = t * (F.lit(0.254829592) + t * (F.lit(-0.284496736) + t * (
        F.lit(1.421413741) + t * (F.lit(-1.453152027) + t * F.lit(1.061405429)))))
    return poly * F.exp(-x * x)


def latency_shift_significance(samples: DataFrame, runs: DataFrame,
                               alpha: float = 0.01) -> DataFrame:
    """Per run and label: rank-sum test of this run's latencies against the previous run's.

    Columns: suite, run_id, previous_run_id, label, n_current, n_previous,
    u_current (the Mann-Whitney U of the current run), p_slower (the share of
    (current, previous) pairs where the current sample is slower, ties count
    half), z (tie-corrected normal score), p_value (two-sided), and shifted:
    'slower' or 'faster' when p_value < alpha, else 'same'.  Labels absent
    from either run are left out (null labels are a label).
    """
    v = valid_samples(samples, ["label", "elapsed_ms"])
    hist = v.groupBy("run_id", "label", "elapsed_ms").agg(F.count(F.lit(1)).alias("n"))
    pairs = pair_releases(runs).where(F.col("previous_run_id").isNotNull()) \
        .select("suite", "run_id", "previous_run_id")
    # Each pair lists its two runs with their side; the histogram is joined once.
    members = pairs.select("suite", F.col("run_id").alias("pair_run"), "previous_run_id",
                           F.explode(F.array(
                               F.struct(F.col("run_id").alias("member"), F.lit(1).alias("cur")),
                               F.struct(F.col("previous_run_id").alias("member"),
                                        F.lit(0).alias("cur")))).alias("m"))
    values = (hist.join(members, F.col("run_id") == F.col("m.member"))
              .groupBy("suite", F.col("pair_run").alias("run_id"), "previous_run_id", "label",
                       "elapsed_ms")
              .agg(F.sum(F.when(F.col("m.cur") == 1, F.col("n")).otherwise(0)).alias("n_cur"),
                   F.sum(F.when(F.col("m.cur") == 0, F.col("n")).otherwise(0)).alias("n_prev"))
              .withColumn("t", F.col("n_cur") + F.col("n_prev")))
    below = Window.partitionBy("run_id", "label").orderBy("elapsed_ms") \
        .rowsBetween(Window.unboundedPreceding, -1)
    values = values.withColumn(
        "mid_rank", F.coalesce(F.sum("t").over(below), F.lit(0)) + (F.col("t") + 1) / 2.0)
    per_label = values.groupBy("suite", "run_id", "previous_run_id", "label").agg(
        F.sum("n_cur").alias("n_current"), F.sum("n_prev").alias("n_previous"),
        F.sum(F.col("n_cur") * F.col("mid_rank")).alias("_rank_sum"),
        F.sum(F.pow(F.col("t"), 3) - F.col("t")).alias("_ties"))
    n1, n2 = F.col("n_current").cast("double"), F.col("n_previous").cast("double")
    n = n1 + n2
    u = F.col("_rank_sum") - n1 * (n1 + 1) / 2
    variance = n1 * n2 / 12.0 * ((n + 1) - F.col("_ties") / (n * (n - 1)))
    z = F.when(variance > 0, (u - n1 * n2 / 2) / F.sqrt(variance))
    rows = (per_label.where((F.col("n_current") > 0) & (F.col("n_previous") > 0))
            .withColumn("u_current", u).withColumn("z", z))
    p_value = F.when(F.col("z").isNull(), F.lit(1.0)) \
        .otherwise(F.least(F.lit(1.0), erfc(F.abs(F.col("z")) / F.sqrt(F.lit(2.0)))))
    rows = rows.withColumn("p_value", p_value)
    shifted = (F.when((F.col("p_value") < alpha) & (F.col("z") > 0), F.lit("slower"))
               .when((F.col("p_value") < alpha) & (F.col("z") < 0), F.lit("faster"))
               .otherwise(F.lit("same")))
    return rows.select("suite", "run_id", "previous_run_id", "label", "n_current", "n_previous",
                       "u_current", (F.col("u_current") / (n1 * n2)).alias("p_slower"), "z",
                       "p_value", shifted.alias("shifted"))

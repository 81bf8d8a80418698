"""Run-history reports: p90 trends, baselines, streaks, flips and label sets.

All windows here are partitioned by (suite, label) or by suite over tables
with one row per run and label -- the history, not the raw log -- so a
partition holds at most one row per run of that suite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadgate.functions.columns import FAIL, PASS, count_where, utc_format
from loadgate.operators.runs import pair_releases
from loadgate.operators.samples import valid_samples
from loadgate.operators.summaries import latest_label_rows


def _ordered_summary_rows(summaries: DataFrame, runs: DataFrame) -> DataFrame:
    """Summary label rows (no Total, last copy of a repeated label) with run order."""
    order = pair_releases(runs).select("run_id", "triggered_at", "run_number")
    rows = latest_label_rows(summaries).select("suite", "run_id", "label", "p90_ms")
    return rows.join(order, "run_id")


def _label_history() -> Window:
    return Window.partitionBy("suite", "label").orderBy("run_number")


def _change(new: Column, base: Column) -> Column:
    """(new - base) / base * 100, null when either is null or base is 0."""
    return F.when(new.isNull() | base.isNull() | (base == 0), F.lit(None).cast("double")) \
        .otherwise((new - base) / base * F.lit(100.0))


def label_p90_history(summaries: DataFrame, runs: DataFrame) -> DataFrame:
    """Per suite and label: each run's summary p90 and its change from the last one."""
    w = _label_history()
    rows = _ordered_summary_rows(summaries, runs)
    rows = rows.withColumn("prev_run_id", F.lag("run_id").over(w)) \
        .withColumn("prev_p90_ms", F.lag("p90_ms").over(w))
    return rows.select("suite", "label", "run_id", "triggered_at", "p90_ms", "prev_run_id",
                       "prev_p90_ms",
                       _change(F.col("p90_ms"), F.col("prev_p90_ms")).alias("change_pct"))


def _median(values: Column) -> Column:
    s = F.array_sort(values)
    n = F.size(s)
    mid = F.element_at(s, ((n + 1) / 2).cast("int"))
    pair = (F.element_at(s, (n / 2).cast("int")) + F.element_at(s, (n / 2 + 1).cast("int"))) / 2
    return F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, mid).otherwise(pair)


def rolling_baseline_comparison(summaries: DataFrame, runs: DataFrame,
                                window_runs: int = 5) -> DataFrame:
    """Each summary p90 against the median of the label's previous ``window_runs`` runs."""
    rows = _ordered_summary_rows(summaries, runs).where(F.col("p90_ms").isNotNull())
    frame = _label_history().rowsBetween(-window_runs, -1)
    rows = rows.withColumn("_prev", F.collect_list("p90_ms").over(frame))
    baseline = _median(F.col("_prev"))
    return rows.select(
        "suite", "run_id", "label", "p90_ms", F.size("_prev").cast("int").alias("baseline_runs"),
        baseline.alias("baseline_p90"),
        _change(baseline, F.col("p90_ms")).alias("deviation_pct"))


def ewma_baseline(summaries: DataFrame, runs: DataFrame, alpha: float = 0.3,
                  block_runs: int = 64) -> DataFrame:
    """Exponentially weighted p90 baseline per label, updated run by run.

    After a run with a p90 the baseline becomes alpha * p90 + (1 - alpha) *
    baseline (the first p90 starts it); a missing p90 leaves it unchanged.
    A label's history is folded in blocks of ``block_runs``.  Each block shrinks
    to what it adds and what it leaves of the baseline before it, so a run
    holds the values of its block and not those of the whole history.
    """
    rows = _ordered_summary_rows(summaries, runs)
    w = _label_history()

    def fold(values: Column, start: Column) -> Column:
        return F.aggregate(values, start.cast("double"),
                           lambda acc, x: F.when(acc.isNull(), x)
                           .otherwise(F.lit(alpha) * x + F.lit(1.0 - alpha) * acc))

    label = ["suite", "label"]
    seen = rows.where(F.col("p90_ms").isNotNull()) \
        .withColumn("_block", F.floor((F.row_number().over(w) - 1) / block_runs))
    values = F.transform(F.sort_array(F.collect_list(F.struct("run_number", "p90_ms"))),
                         lambda x: x["p90_ms"])
    blocks = seen.groupBy(*label, "_block").agg(values.alias("_values")).select(
        *label, "_block", F.struct(
            fold(F.col("_values"), F.when(F.col("_block") > 0, F.lit(0.0))).alias("adds"),
            F.pow(F.lit(1.0 - alpha), F.size("_values")).alias("leaves")).alias("_own"))
    earlier = Window.partitionBy(*label).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.aggregate(F.collect_list("_own").over(earlier), F.lit(None).cast("double"),
                          lambda acc, x: F.when(acc.isNull(), x["adds"])
                          .otherwise(acc * x["leaves"] + x["adds"]))
    seen = seen.join(blocks.select(*label, "_block", carried.alias("_carried")), [*label, "_block"])
    recent = F.collect_list("p90_ms").over(Window.partitionBy(*label, "_block").orderBy("run_number"))
    seen = seen.withColumn("_recent", recent)
    fold = fold(F.col("_recent"), F.col("_carried"))
    after = seen.select("run_id", "label", fold.alias("_after"))
    rows = rows.join(after, ["run_id", "label"], "left")
    rows = rows.withColumn(
        "baseline_before",
        F.last("_after", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    return rows.select(
        "suite", "label", "run_id", "p90_ms", "baseline_before",
        F.when(F.col("baseline_before").isNull() | F.col("p90_ms").isNull()
               | (F.col("p90_ms") == 0), F.lit(None).cast("double"))
        .otherwise((F.col("baseline_before") - F.col("p90_ms")) / F.col("p90_ms")
                   * F.lit(100.0)).alias("deviation_pct"))


def regression_streaks(comparison: DataFrame, min_runs: int = 2) -> DataFrame:
    """Maximal streaks of consecutive FAIL rows per suite and label.

    ``comparison`` needs suite, run_id, label, status, deviation_pct and
    run_number.  Gaps-and-islands: within a streak the row number over all of
    the label's runs minus the row number over its FAIL rows is constant.
    """
    w = _label_history()
    fails = (comparison.withColumn("_all", F.row_number().over(w))
             .where(F.col("status") == FAIL)
             .withColumn("_island", F.col("_all") - F.row_number().over(w)))
    return (fails.groupBy("suite", "label", "_island")
            .agg(F.min_by("run_id", "run_number").alias("first_run_id"),
                 F.max_by("run_id", "run_number").alias("last_run_id"),
                 F.count(F.lit(1)).cast("int").alias("runs"),
                 F.min("deviation_pct").alias("worst_deviation_pct"))
            .where(F.col("runs") >= min_runs).drop("_island"))


def flaky_labels(comparison: DataFrame) -> DataFrame:
    """How often each label's status flips between PASS and FAIL along its history."""
    w = _label_history()
    rows = comparison.withColumn("_prev", F.lag("status").over(w))
    flipped = F.col("_prev").isNotNull() & (F.col("_prev") != F.col("status"))
    agg = rows.groupBy("suite", "label").agg(
        F.count(F.lit(1)).cast("int").alias("runs"),
        F.sum(F.when(F.col("status") == FAIL, 1).otherwise(0)).cast("int").alias("fails"),
        F.sum(F.when(flipped, 1).otherwise(0)).cast("int").alias("flips"))
    return agg.where(F.col("runs") >= 2).withColumn(
        "flip_rate", F.col("flips") / (F.col("runs") - 1).cast("double"))


def label_set_changes(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Labels added or dropped between each run and the previous run of its suite.

    Each pair of runs lists its two members with their role; the label sets
    are joined to that list once, so the sample table is read once.
    """
    labels = valid_samples(samples, ["label"]).where(F.col("label").isNotNull()) \
        .select("run_id", "label").distinct()
    pairs = pair_releases(runs).where(F.col("previous_run_id").isNotNull()) \
        .select("suite", "run_id", "previous_run_id")
    members = pairs.select("suite", F.col("run_id").alias("pair_run"), "previous_run_id",
                           F.explode(F.array(
                               F.struct(F.col("run_id").alias("member"), F.lit(1).alias("cur")),
                               F.struct(F.col("previous_run_id").alias("member"),
                                        F.lit(0).alias("cur")))).alias("m"))
    present = (members.join(labels, F.col("m.member") == F.col("run_id"))
               .groupBy("suite", "pair_run", "previous_run_id", "label")
               .agg(F.max("m.cur").alias("in_cur"), F.min("m.cur").alias("_lowest")))
    change = (F.when((F.col("in_cur") == 1) & (F.col("_lowest") == 1), F.lit("added"))
              .when(F.col("in_cur") == 0, F.lit("dropped")))
    return (present.where(change.isNotNull())
            .select("suite", F.col("pair_run").alias("run_id"), "previous_run_id", "label",
                    change.alias("change")))


def suite_monthly_pass_rate(spark: SparkSession, gate: DataFrame, runs: DataFrame) -> DataFrame:
    """Per suite and UTC month of triggering: gated runs and how many passed."""
    verdicts = gate.select("run_id", "verdict").distinct()
    rows = verdicts.join(runs.select("run_id", "suite", "triggered_at"), "run_id")
    return (rows.groupBy("suite", utc_format(spark, F.col("triggered_at"), "yyyy-MM")
                         .alias("month"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.sum(F.when(F.col("verdict") == PASS, 1).otherwise(0)).cast("long")
                 .alias("passed"))
            .withColumn("pass_rate", F.col("passed") / F.col("runs")))


def suite_status_board(gate: DataFrame, runs: DataFrame) -> DataFrame:
    """Where each suite stands: its newest gated run, and since when it has been failing.

    ``failing_runs`` counts the gated runs after the last one that passed, and
    ``failing_since_run_id`` is the first of them.
    """
    slowest = F.min(F.when(F.col("deviation_pct").isNotNull(), F.struct("deviation_pct", "label")))
    each = gate.groupBy("suite", "run_id", "verdict").agg(
        F.sum(F.when(F.col("status") == FAIL, 1).otherwise(0)).cast("int").alias("failing_labels"),
        slowest.alias("slowest")) \
        .join(pair_releases(runs).select("run_id", "triggered_at", "run_number"), "run_id")
    passed = F.when(F.col("verdict") == PASS, F.struct("run_number", "run_id"))
    each = each.withColumn("passed", F.max(passed).over(Window.partitionBy("suite")))
    fails = F.col("passed").isNull() | (F.col("run_number") > F.col("passed.run_number"))
    newest = F.struct("run_number", "run_id", "triggered_at", "verdict", "failing_labels", "slowest")
    return each.groupBy("suite", "passed").agg(
        F.max_by(newest, "run_number").alias("n"), count_where(fails).cast("int").alias("failing_runs"),
        F.min(F.when(fails, F.struct("run_number", "run_id"))).alias("since")) \
        .select("suite", "n.run_id", "n.triggered_at", "n.verdict", "n.failing_labels",
                F.col("n.slowest.label").alias("slowest_label"), F.col("n.slowest.deviation_pct").alias("deviation_pct"),
                "failing_runs", F.col("since.run_id").alias("failing_since_run_id"),
                F.col("passed.run_id").alias("last_passing_run_id"))


def top_regressions(comparison: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` comparisons with the most negative finite deviation."""
    d = F.col("deviation_pct")
    worst = (comparison.where(d.isNotNull() & (d < 0) & (d != float("-inf")))
             .orderBy(d.asc(), F.col("run_id").asc(), F.col("label").asc_nulls_first())
             .limit(k))
    rank = F.row_number().over(Window.orderBy(d.asc(), F.col("run_id").asc(),
                                              F.col("label").asc_nulls_first()))
    return worst.select(rank.cast("int").alias("rank"), "suite", "run_id", "label",
                        "p90_previous", "p90_current", "deviation_pct", "status")


def change_point_runs(summaries: DataFrame, runs: DataFrame, window_runs: int = 4,
                      min_side: int = 3, min_shift_pct: float = 20.0) -> DataFrame:
    """Runs where a label's p90 level shifts lastingly, and the segments they open.

    For each run, the median p90 of up to ``window_runs`` earlier runs is
    compared with the median of this and up to ``window_runs - 1`` later runs.
    A run is a change point when both sides hold at least ``min_side`` values,
    the medians differ by at least ``min_shift_pct`` percent, and its mean
    shift is the largest within ``window_runs`` runs on either side (so one
    shift is reported once, at the first run of the new level).  ``segment``
    numbers the stable stretch each point opens.
    """
    rows = _ordered_summary_rows(summaries, runs).where(F.col("p90_ms").isNotNull())
    w = _label_history()
    before_frame = w.rowsBetween(-window_runs, -1)
    after_frame = w.rowsBetween(0, window_runs - 1)
    rows = (rows.withColumn("_before", F.collect_list("p90_ms").over(before_frame))
            .withColumn("_after", F.collect_list("p90_ms").over(after_frame))
            .withColumn("level_before", _median(F.col("_before")))
            .withColumn("level_after", _median(F.col("_after")))
            .withColumn("shift_pct", _change(F.col("level_after"), F.col("level_before")))
            .withColumn("_mean_shift", _change(F.avg("p90_ms").over(after_frame),
                                               F.avg("p90_ms").over(before_frame))))
    # Medians decide that a shift is real (a single spike moves no median); the
    # mean shift peaks exactly at the first run of the new level, so it places it.
    qualifies = ((F.size("_before") >= min_side) & (F.size("_after") >= min_side)
                 & (F.abs(F.col("shift_pct")) >= min_shift_pct))
    rows = rows.withColumn("_score", F.when(qualifies, F.abs(F.col("_mean_shift"))))
    rows = rows.withColumn("_local", F.max("_score").over(w.rowsBetween(-window_runs, window_runs)))
    points = rows.where(F.col("_score").isNotNull() & (F.col("_score") == F.col("_local")))
    seg = Window.partitionBy("suite", "label").orderBy("run_number")
    return points.select("suite", "label", "run_id", "triggered_at", "level_before",
                         "level_after", "shift_pct",
                         (F.row_number().over(seg) + 1).cast("int").alias("segment"))

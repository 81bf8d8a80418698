"""Release comparison and gating.

For every run, each distinct label among its valid samples is compared with
the suite's previous run: server errors (exact codes 500-503) come from the
log, the 90th percentiles from the two runs' exported summaries.

Plan shape: partial aggregates reduce the sample scan to one row per (run, label)
and one per server error before the shuffle; everything after that works on
per-label rows, so only small tables meet in the joins.  No side is forced to
broadcast -- summaries grow with the history -- and AQE picks the join once
sizes are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadgate.functions.columns import (deviation_band, deviation_pct, label_status, nan_to_null,
                                        p90_difference, round2, valid_sample_condition,
                                        verdict_band, verdict_lenient, verdict_strict)
from loadgate.operators.errors import distinct_errors, total_5xx
from loadgate.operators.runs import pair_releases
from loadgate.operators.summaries import runs_with_repeated_labels, total_error_pct
from loadgate.policy import DEFAULT_POLICY, GatePolicy

COMPARISON_COLUMNS = ["suite", "run_id", "previous_run_id", "label", "errors_5xx",
                      "p90_previous", "p90_current", "p90_difference", "deviation_pct",
                      "status"]

GATE_COLUMNS = ["suite", "run_id", "previous_run_id", "row_index", "label", "errors_5xx",
                "p90_previous", "p90_current", "p90_difference", "deviation_pct", "status",
                "band", "total_error_pct", "total_5xx", "verdict", "verdict_band"]

GATE_SCHEMA = ("suite string, run_id string, previous_run_id string, row_index int, label string, "
               "errors_5xx bigint, p90_previous double, p90_current double, p90_difference double, "
               "deviation_pct double, status string, band string, total_error_pct double, "
               "total_5xx bigint, verdict string, verdict_band string")

ROUNDED = ["p90_previous", "p90_current", "p90_difference", "deviation_pct"]


def label_errors(samples: DataFrame, policy: GatePolicy = DEFAULT_POLICY) -> DataFrame:
    """Per run and label: server errors and the label's first line in the log."""
    groups = ["suite", "run_id", "label"]
    return distinct_errors(samples, groups, policy).groupBy(*groups).agg(
        F.count("error_seq").alias("errors_5xx"), F.min("first_seq").alias("first_seq"))


def summary_p90(summaries: DataFrame) -> DataFrame:
    """(run_id, label, p90_ms) of every summary row, NaN as null."""
    return summaries.select("run_id", "label", nan_to_null("p90_ms").alias("p90_ms"))


def compare_labels(per_label: DataFrame, summaries: DataFrame, pairs: DataFrame,
                   policy: GatePolicy = DEFAULT_POLICY) -> DataFrame:
    """Join per-label error rows to both runs' p90 and derive the comparison.

    ``per_label`` has suite, run_id, label, errors_5xx, first_seq; ``pairs``
    has run_id, previous_run_id (and run_number).  Runs whose own or previous
    summary repeats a label are withheld.  Keeps first_seq and run_number.
    """
    repeated = runs_with_repeated_labels(summaries)
    p90 = summary_p90(summaries)
    rows = (per_label.join(pairs, "run_id", "left")
            .join(repeated, "run_id", "left_anti")
            .join(repeated.withColumnRenamed("run_id", "previous_run_id"),
                  "previous_run_id", "left_anti"))
    current = p90.withColumnRenamed("p90_ms", "p90_current")
    previous = p90.withColumnRenamed("run_id", "previous_run_id") \
        .withColumnRenamed("p90_ms", "p90_previous")
    rows = (rows.join(current, ["run_id", "label"], "left")
            .join(previous, ["previous_run_id", "label"], "left"))
    dev = deviation_pct("p90_previous", "p90_current")
    rows = (rows.withColumn("p90_difference", p90_difference("p90_previous", "p90_current"))
            .withColumn("deviation_pct", dev)
            .withColumn("status", label_status("errors_5xx", "deviation_pct",
                                               policy.deviation_threshold)))
    for c in ROUNDED:
        rows = rows.withColumn(c, round2(c))
    return rows


def comparison(samples: DataFrame, summaries: DataFrame, runs: DataFrame,
               policy: GatePolicy = DEFAULT_POLICY) -> DataFrame:
    """compare_releases rows plus first_seq and run_number for later steps."""
    pairs = pair_releases(runs).select("run_id", "previous_run_id", "run_number")
    return compare_labels(label_errors(samples, policy), summaries, pairs, policy)


def compare_releases(samples: DataFrame, summaries: DataFrame, runs: DataFrame,
                     policy: GatePolicy = DEFAULT_POLICY) -> DataFrame:
    """Per run and label: server errors, p90 change against the previous run, status."""
    return comparison(samples, summaries, runs, policy).select(*COMPARISON_COLUMNS)


def compare_two_runs(samples: DataFrame, summaries: DataFrame, baseline_run_id: str,
                     candidate_run_id: str, policy: GatePolicy = DEFAULT_POLICY) -> DataFrame:
    """Compare any candidate run with any baseline run, label by label."""
    cand = samples.where(F.col("run_id") == candidate_run_id)
    chosen = summaries.where(F.col("run_id").isin(baseline_run_id, candidate_run_id))
    spark = samples.sparkSession
    pairs = spark.createDataFrame([(candidate_run_id, baseline_run_id, 1)],
                                  "run_id string, previous_run_id string, run_number int")
    rows = compare_labels(label_errors(cand, policy), chosen, pairs, policy)
    return rows.select("label", "errors_5xx", *ROUNDED, "status")


def add_gate_columns(rows: DataFrame, summaries: DataFrame,
                     policy: GatePolicy = DEFAULT_POLICY) -> DataFrame:
    """Band per label, row index, and the run's strict verdict on every row."""
    per_run = Window.partitionBy("run_id")
    rows = (rows.withColumn("band", deviation_band("deviation_pct", policy.deviation_threshold))
            .withColumn("row_index",
                        (F.row_number().over(per_run.orderBy("first_seq")) - 1).cast("int"))
            .withColumn("total_5xx", F.sum("errors_5xx").over(per_run).cast("long")))
    rows = rows.join(total_error_pct(summaries).select("run_id", "total_error_pct"),
                     "run_id", "left")
    verdict = verdict_strict("total_error_pct", "total_5xx", policy.max_error_pct,
                             policy.max_server_errors)
    return (rows.withColumn("verdict", verdict)
            .withColumn("verdict_band", verdict_band("verdict")))


def release_gate(samples: DataFrame, summaries: DataFrame, runs: DataFrame,
                 policy: GatePolicy = DEFAULT_POLICY) -> DataFrame:
    """The release comparison with bands, row index and the run verdict."""
    rows = comparison(samples, summaries, runs, policy)
    return add_gate_columns(rows, summaries, policy).select(*GATE_COLUMNS)


def gate_exported_runs(samples: DataFrame, summaries: DataFrame, exported: DataFrame,
                       policy: GatePolicy = DEFAULT_POLICY) -> DataFrame:
    """The gate over runs known only by their report archives.

    ``exported`` has suite, run_id, path and modification_time of each run's
    archive; a suite's runs are in order of that time, equal times putting the
    larger path first.
    """
    order = Window.partitionBy("suite").orderBy("modification_time", F.col("path").desc())
    pairs = exported.select("suite", "run_id", F.lag("run_id").over(order).alias("previous_run_id"))
    per_label = label_errors(samples, policy).drop("suite").join(pairs.select("suite", "run_id"),
                                                                 "run_id")
    rows = compare_labels(per_label, summaries, pairs.drop("suite"), policy)
    return add_gate_columns(rows, summaries, policy).select(*GATE_COLUMNS)


def gate_latest_release(samples: DataFrame, summaries: DataFrame, runs: DataFrame,
                        policy: GatePolicy = DEFAULT_POLICY) -> DataFrame:
    """The gate report of each suite's newest run that has valid samples.

    The newest run is found from the run keys alone; then only its samples and
    the summaries of it and its previous run enter the comparison.
    """
    pairs = pair_releases(runs)
    # Which runs have a valid sample needs no dedup: one row per run per task.
    sampled = samples.where(valid_sample_condition()).select("run_id").distinct()
    newest = (pairs.join(sampled, "run_id", "left_semi")
              .groupBy("suite").agg(F.max_by(F.struct("run_id", "previous_run_id",
                                                      "run_number"), "run_number")
                                    .alias("r"))
              .select("r.run_id", "r.previous_run_id", "r.run_number"))
    # Only the newest runs' samples are deduplicated; summaries are small and
    # are used whole, so they carry no second pass over the samples.
    own_samples = samples.join(newest.select("run_id"), "run_id", "left_semi")
    rows = compare_labels(label_errors(own_samples, policy), summaries, newest, policy)
    return add_gate_columns(rows, summaries, policy).select(*GATE_COLUMNS)


def run_verdicts(samples: DataFrame, summaries: DataFrame,
                 policy: GatePolicy = DEFAULT_POLICY) -> DataFrame:
    """Strict and lenient run verdicts for every run with valid samples."""
    rows = total_5xx(samples, policy).join(total_error_pct(summaries).select("run_id", "total_error_pct"),
                                           "run_id", "left")
    args = ("total_error_pct", "total_5xx", policy.max_error_pct, policy.max_server_errors)
    return rows.select("run_id", "total_error_pct", "total_5xx",
                       verdict_strict(*args).alias("verdict_strict"),
                       verdict_lenient(*args).alias("verdict_lenient"))


def compare_with_last_passing(samples: DataFrame, summaries: DataFrame, runs: DataFrame,
                              policy: GatePolicy = DEFAULT_POLICY) -> DataFrame:
    """Compare each run with the latest earlier run of its suite that passed.

    The baseline is the nearest earlier run (suite order) whose strict run
    verdict is PASS, so a failed release never becomes the next baseline.
    The window runs over the runs table, one row per run.  Columns are those
    of compare_releases with ``baseline_run_id`` for the baseline.
    """
    per_label = label_errors(samples, policy)
    # The run's 5xx total is the sum over its label rows: no second pass over samples.
    totals = per_label.groupBy("run_id").agg(F.sum("errors_5xx").alias("total_5xx")) \
        .join(total_error_pct(summaries).select("run_id", "total_error_pct"), "run_id", "left")
    verdicts = totals.select("run_id", verdict_strict(
        "total_error_pct", "total_5xx", policy.max_error_pct, policy.max_server_errors)
        .alias("verdict_strict"))
    order = pair_releases(runs).select("suite", "run_id", "run_number") \
        .join(verdicts, "run_id", "left")
    earlier = Window.partitionBy("suite").orderBy("run_number") \
        .rowsBetween(Window.unboundedPreceding, -1)
    # A summary that repeats a label can't be compared with.
    repeated = runs_with_repeated_labels(summaries).withColumn("_repeated", F.lit(True))
    order = order.join(repeated, "run_id", "left")
    passing = F.when((F.col("verdict_strict") == "PASS") & F.col("_repeated").isNull(),
                     F.col("run_id"))
    pairs = order.select("run_id", "run_number",
                         F.last(passing, ignorenulls=True).over(earlier).alias("previous_run_id"))
    rows = compare_labels(per_label, summaries, pairs, policy)
    return rows.select("suite", "run_id", F.col("previous_run_id").alias("baseline_run_id"),
                       "label", "errors_5xx", "p90_previous", "p90_current", "p90_difference",
                       "deviation_pct", "status")

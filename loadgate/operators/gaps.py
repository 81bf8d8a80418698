"""Runs without a usable summary: rebuild it, and see what is left once artifacts expire."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.functions.columns import valid_sample_condition
from loadgate.operators.archives import export_summary
from loadgate.operators.artifacts import REPORT_ARTIFACT, archive_run_id
from loadgate.operators.statistics import STAT_COLUMNS, statistics_with_total
from loadgate.operators.summaries import runs_with_repeated_labels, typed_summaries


def complete_summaries(summaries: DataFrame, archives: DataFrame, samples: DataFrame) -> DataFrame:
    """Each run's summary rows from the first source that can give any.

    A stored summary that repeats a label can't be compared with, so it doesn't count.  Only
    archives and logs of runs without a better source are read through.
    """
    def of(rows: DataFrame, source: str) -> DataFrame:
        return rows.select("run_id", F.lit(source).alias("source"), "label", "is_total", *STAT_COLUMNS)

    usable = summaries.join(runs_with_repeated_labels(summaries), "run_id", "left_anti")
    stored = of(typed_summaries(usable), "stored")
    served = usable.select("run_id").distinct()
    rest = archives.join(served, archive_run_id() == served["run_id"], "left_anti")
    exported = of(export_summary(rest), "archive")
    served = served.unionByName(exported.select("run_id").distinct())
    logged = of(statistics_with_total(samples.join(served, "run_id", "left_anti")), "log")
    return stored.unionByName(exported).unionByName(logged)


def expiring_reports(runs: DataFrame, artifacts: DataFrame, summaries: DataFrame,
                     archives: DataFrame, samples: DataFrame) -> DataFrame:
    """Runs whose report artifact will expire, and what is left of their results then.

    ``kept_in`` names the best source that stays: a usable stored "summary", a readable report
    "archive", the raw "log", or null if nothing does.  ``days_left`` counts whole days from the
    newest artifact in the listing.
    """
    now = artifacts.agg(F.max("created_at")).first()[0]
    reports = artifacts.where((F.col("name") == REPORT_ARTIFACT) & ~F.col("expired")) \
        .groupBy("workflow_run_id").agg(F.max(F.struct("expires_at", "artifact_id")).alias("a"))
    expiring = runs.select("suite", "run_id", "workflow_run_id").join(reports, "workflow_run_id") \
        .where(F.col("a.expires_at") > F.lit(now))
    usable = summaries.join(runs_with_repeated_labels(summaries), "run_id", "left_anti")
    # only archives of runs without a stored summary are opened
    rest = archives.join(expiring.join(usable, "run_id", "left_anti").select("run_id"),
                         archive_run_id() == F.col("run_id"), "left_semi")
    sources = {"summary": usable, "archive": export_summary(rest), "log": samples.where(valid_sample_condition())}
    rows = expiring
    for name, found in sources.items():
        rows = rows.join(found.select("run_id").distinct().withColumn(name, F.lit(name)), "run_id", "left")
    left = F.unix_timestamp("a.expires_at") - F.unix_timestamp(F.lit(now))
    return rows.select("suite", "run_id", "a.artifact_id", "a.expires_at",
                       F.floor(left / 86400).cast("int").alias("days_left"), F.coalesce(*sources).alias("kept_in"))

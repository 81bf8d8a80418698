"""Request-sample validation, deduplication and log audits.

A log line is a *valid sample* when ``start_ms``, ``elapsed_ms`` and
``success`` are present; a repeated header line or a truncated last line
fails that test.  Lines stored twice are identical copies and count once.
Copies share ``(run_id, seq)``, so deduplicating a projection that keeps
those two columns equals deduplicating whole rows while shuffling only the
columns a report needs.
"""

from __future__ import annotations

import contextlib
import contextvars

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadgate.functions.columns import count_where, server_error, valid_sample_condition
from loadgate.operators.ordered import prefix_max
from loadgate.policy import DEFAULT_POLICY, GatePolicy

KEY = ["run_id", "seq"]

_DEDUPLICATED = contextvars.ContextVar("loadgate_deduplicated_input", default=False)


@contextlib.contextmanager
def deduplicated_input():
    """Plans built inside this block treat sample inputs as already distinct.

    Use it for reports over the clean sample table written by the ingest job
    (one row per run and seq): the per-report deduplication -- a shuffle of
    every projected column of the largest table -- is then skipped.
    """
    token = _DEDUPLICATED.set(True)
    try:
        yield
    finally:
        _DEDUPLICATED.reset(token)


def by_block(lines: DataFrame, finer: int = 8) -> DataFrame:
    """Lines dealt out by run and ``_block``, a stretch of 32,768 lines, so that copies meet.

    Group by ``run_id``, ``_block`` and ``seq`` afterwards: that moves no line again.  Hardly any
    line has a copy, so grouping before the shuffle would only gather each task's input in memory.
    Grouping keeps all lines of a task in memory, so there are ``finer`` times as many tasks as
    ``spark.sql.shuffle.partitions`` says, and small ones are not put together.  Above 200 tasks
    that setting alone counts, as Spark then sorts lines in memory before it deals them out.
    """
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(tasks, min(finer * tasks, 200))
    return lines.withColumn("_block", F.bitmap_bucket_number("seq")).repartition(tasks, "run_id", "_block")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """``lines``, which have run_id and seq, without repeated rows."""
    return by_block(lines).distinct().drop("_block")


def valid_samples(samples: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct valid samples, projected to ``run_id``, ``seq`` and ``columns``.

    With ``columns=None`` all columns are kept and whole rows are compared.
    The filter runs before the distinct, so it reaches the Parquet scan.
    Inside ``deduplicated_input()`` the distinct is skipped.
    """
    rows = samples.where(valid_sample_condition())
    if _DEDUPLICATED.get():
        return rows if columns is None else \
            rows.select(*list(dict.fromkeys(KEY + list(columns))))
    if columns is None:
        return distinct_lines(rows)
    wanted = list(dict.fromkeys(KEY + list(columns)))
    return distinct_lines(rows.select(*wanted))


def clean_condition() -> Column:
    """Whether a line belongs in the clean sample table."""
    return valid_sample_condition() & (F.col("elapsed_ms") >= 0)


def clean_samples(samples: DataFrame) -> DataFrame:
    """The clean sample table: distinct valid lines with a non-negative duration."""
    return distinct_lines(samples.where(clean_condition()))


def quarantine(samples: DataFrame) -> DataFrame:
    """Invalid log lines with the first reason each fails, one row per line."""
    is_header = (F.col("label") == "label") & (F.col("response_code") == "responseCode")
    reason = (F.when(is_header, F.lit("header_line"))
              .when(F.col("start_ms").isNull(), F.lit("missing_start"))
              .when(F.col("elapsed_ms").isNull(), F.lit("missing_elapsed"))
              .when(F.col("success").isNull(), F.lit("missing_success"))
              .when(F.col("elapsed_ms") < 0, F.lit("negative_elapsed")))
    return (samples.select("run_id", "suite", "seq", reason.alias("reason"))
            .where(F.col("reason").isNotNull()).distinct())


def run_completeness(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Per registered run: header lines, other invalid lines, duplicates, valid samples."""
    is_header = (F.col("label") == "label") & (F.col("response_code") == "responseCode")
    invalid = ~valid_sample_condition()
    # Copies share (run_id, seq): count lines and copies per key first.
    lines = samples.select("run_id", "seq", F.when(is_header, 1).otherwise(0).alias("h"),
                           F.when(invalid, 1).otherwise(0).alias("bad"))
    per_key = (by_block(lines).groupBy("run_id", "_block", "seq")
               .agg(F.count(F.lit(1)).alias("n"), F.max("h").alias("h"), F.max("bad").alias("bad")))
    per_run = (per_key.groupBy("run_id")
               .agg(F.sum(F.col("n") * F.col("h")).cast("long").alias("header_lines"),
                    F.sum(F.when((F.col("h") == 0) & (F.col("bad") == 1), F.col("n"))
                          .otherwise(0)).cast("long").alias("invalid_lines"),
                    F.sum(F.col("n") - 1).cast("long").alias("duplicate_rows"),
                    count_where(F.col("bad") == 0).alias("valid_samples")))
    zero = F.lit(0).cast("long")
    return (runs.select("run_id", "outcome").join(per_run, "run_id", "left")
            .select("run_id", "outcome",
                    *[F.coalesce(F.col(c), zero).alias(c) for c in
                      ["header_lines", "invalid_lines", "duplicate_rows", "valid_samples"]]))


def duplicate_samples(samples: DataFrame) -> DataFrame:
    """Log lines stored more than once, with how many copies exist."""
    return (by_block(samples.select("run_id", "seq")).groupBy("run_id", "_block", "seq")
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).select("run_id", "seq", "copies"))


def filter_server_errors(samples: DataFrame, policy: GatePolicy = DEFAULT_POLICY) -> DataFrame:
    """Distinct valid samples whose response code is a server error (exact text)."""
    cols = ["label", "response_code", "start_ms", "elapsed_ms"]
    return (valid_samples(samples.where(server_error("response_code",
                                                     policy.server_error_codes)), cols)
            .select("run_id", "seq", *cols))


def out_of_order_samples(samples: DataFrame, max_lag_ms: int = 60000,
                         block_rows: int = 1 << 16) -> DataFrame:
    """Samples written long after requests that started later (late rows).

    horizon: the latest end time (start + elapsed) among earlier lines of the
    same run; a line is late when it started more than ``max_lag_ms`` before it.
    """
    v = valid_samples(samples, ["start_ms", "elapsed_ms"])
    v = prefix_max(v, ["run_id"], [F.col("seq")], F.floor(F.col("seq") / block_rows),
                   F.col("start_ms") + F.col("elapsed_ms"), "horizon")
    return (v.where(F.col("horizon").isNotNull()
                    & (F.col("start_ms") < F.col("horizon") - max_lag_ms))
            .select("run_id", "seq", "start_ms",
                    (F.col("horizon") - F.col("start_ms")).alias("lag_ms")))


def distinct_labels(samples: DataFrame) -> DataFrame:
    """Each run's distinct labels in order of first appearance in its log.

    position is the 0-based rank of the label's first line within the run;
    the window holds one row per label of a run, never the run's samples.
    """
    firsts = valid_samples(samples, ["label"]).groupBy("run_id", "label") \
        .agg(F.min("seq").alias("first_seq"))
    order = Window.partitionBy("run_id").orderBy("first_seq")
    return firsts.select("run_id", "label", "first_seq",
                         (F.row_number().over(order) - 1).cast("int").alias("position"))

"""Streaming jobs: ingest, dedup, progress, alerts, windows, statistics, gate."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadgate.functions.columns import count_where, server_error, valid_sample_condition
from loadgate.operators import compare
from loadgate.operators.ordered import prefix_max
from loadgate.operators.runs import pair_releases
from loadgate.operators.samples import by_block, clean_condition, quarantine
from loadgate.operators.statistics import (HISTOGRAM_SCHEMA, STAT_INPUT, merge_histograms,
                                           statistics_from_histogram, value_histogram)
from loadgate.policy import DEFAULT_POLICY, GatePolicy
from loadgate.sources.sinks import by_folder, read_replaced, replace_partitions
from loadgate.sources.tables import SUMMARY_SCHEMA

KEY = ["run_id", "seq"]


# -- sources and triggers --------------------------------------------------------

def file_stream(spark: SparkSession, folder: str, schema: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching a glob)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime=interval)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an available-now trigger to finish."""
    for q in queries:
        q.awaitTermination()


# -- exactly-once ingest and dedup -----------------------------------------------

SEEN_SCHEMA = "run_id string, _block bigint, _word bigint, bits bigint, batch_id bigint"


def _new_lines(lines: DataFrame, batch_id: int, seen_path: str, finer: int = 1) -> DataFrame:
    """Each line of a batch once, without those that earlier batches had.

    The lines seen are kept under ``seen_path`` as one bit each, in a row for every run and 64
    lines, so they cost little however long the stream runs.  Batch N reads what batches before it
    wrote and writes only its own part, so a replay gives the same lines.  The lines are in
    ``finer`` times as many tasks as shuffles have.
    """
    word = F.shiftright(F.col("seq") - 1, 6)
    bit = F.expr("shiftleft(1L, cast((seq - 1) & 63 as int))")
    seen = lines.groupBy("run_id", F.bitmap_bucket_number("seq").alias("_block"), word.alias("_word")) \
        .agg(F.bit_or(bit).alias("bits"))
    _stage(seen, seen_path, batch_id)
    new = by_block(lines, finer).distinct()
    if batch_id > 0:
        before = lines.sparkSession.read.schema(SEEN_SCHEMA).parquet(seen_path) \
            .where(F.col("batch_id") < batch_id) \
            .groupBy("run_id", "_block", "_word").agg(F.bit_or("bits").alias("bits")) \
            .groupBy("run_id", "_block") \
            .agg(F.map_from_entries(F.collect_list(F.struct("_word", "bits"))).alias("_bits"))
        bits = F.coalesce(F.try_element_at("_bits", word), F.lit(0))
        new = new.join(before, ["run_id", "_block"], "left").where(bits.bitwiseAND(bit) == 0).drop("_bits")
    return new.drop("_block")


def _append_new(lines: DataFrame, path: str, checkpoint: str, partition_by: list[str],
                available_now: bool, interval: str, choose=lambda batch: batch) -> StreamingQuery:
    """Append what ``choose`` takes of each batch, every line once, under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(_new_lines(choose(batch), batch_id, f"{checkpoint}/seen", finer=8)
                     .withColumn("batch_id", F.lit(batch_id).cast("long")), path, partition_by)

    return _trigger(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
                    available_now, interval).start()


def ingest_sample_logs(lines: DataFrame, table_path: str, quarantine_path: str,
                       checkpoint: str, available_now: bool = False,
                       interval: str = "30 seconds") -> list[StreamingQuery]:
    """Append clean samples and quarantined lines as log lines arrive.

    Lines need start, duration and success flag and a non-negative duration;
    copies (same run_id and seq) are dropped however far apart they arrive.
    Each batch writes its own partitions of both tables, so each line lands
    exactly once across restarts.
    """
    q1 = _append_new(lines.where(clean_condition()), table_path, f"{checkpoint}/clean",
                     ["suite", "run_id"], available_now, interval)
    q2 = _append_new(lines, quarantine_path, f"{checkpoint}/quarantine", ["run_id"],
                     available_now, interval, quarantine)
    return [q1, q2]


def dedup_samples(lines: DataFrame, out_path: str, checkpoint: str,
                  available_now: bool = False, interval: str = "30 seconds") -> StreamingQuery:
    """Every distinct log line once, valid or not, also across restarts."""
    return _append_new(lines, out_path, checkpoint, [], available_now, interval)


def _valid_distinct(lines: DataFrame) -> DataFrame:
    return lines.where(valid_sample_condition()).dropDuplicates(KEY)


# -- native streaming aggregates ------------------------------------------------

def run_progress(lines: DataFrame, out_path: str, checkpoint: str,
                 policy: GatePolicy = DEFAULT_POLICY, available_now: bool = False,
                 interval: str = "10 seconds") -> StreamingQuery:
    """Live per-run totals: samples, failures, server errors, last start, peak users.

    The aggregate state holds one row per run; each batch writes a snapshot
    of all runs under its batch id (a replay rewrites the same snapshot), and
    ``run_progress_result`` reads the latest one.
    """
    progress = _valid_distinct(lines).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("samples"), count_where(~F.col("success")).alias("failures"),
        count_where(server_error("response_code", policy.server_error_codes))
        .alias("server_errors"),
        F.max("start_ms").alias("last_start_ms"), F.max("all_threads").alias("peak_threads"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out_path))

    return _trigger(progress.writeStream.outputMode("complete").foreachBatch(write)
                    .option("checkpointLocation", checkpoint), available_now, interval).start()


PROGRESS_SCHEMA = ("run_id string, samples bigint, failures bigint, server_errors bigint, "
                   "last_start_ms bigint, peak_threads int, batch_id bigint")


def run_progress_result(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest progress snapshot."""
    snapshots = spark.read.schema(PROGRESS_SCHEMA).parquet(out_path)
    latest = snapshots.agg(F.max("batch_id").alias("batch_id"))
    return snapshots.join(latest, "batch_id").drop("batch_id")


def alerts_5xx(lines: DataFrame, out_path: str, checkpoint: str, threshold: int = 5,
               policy: GatePolicy = DEFAULT_POLICY, available_now: bool = False,
               interval: str = "10 seconds") -> StreamingQuery:
    """Alert once per run, label and minute whose server errors reach ``threshold``.

    The streaming aggregate emits updated minute counts; each batch logs them
    under its batch id (a replay overwrites the same folder) and appends an
    alert for every window crossing the threshold that earlier batches did
    not alert on.  No row is dropped for lateness.
    """
    # only errors are counted, so only these are kept as state
    counts = (_valid_distinct(lines.where(server_error("response_code", policy.server_error_codes)))
              .groupBy("run_id", "label",
                       (F.floor(F.col("start_ms") / 60000) * 60000).cast("long")
                       .alias("window_start"))
              .agg(F.count(F.lit(1)).alias("errors_5xx")))
    spark = lines.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        _write_batch(batch, f"{out_path}/counts")
        crossing = batch.where(F.col("errors_5xx") >= threshold)
        earlier = _read_optional(spark, f"{out_path}/alerts",
                                 "run_id string, label string, window_start bigint, "
                                 "errors_5xx bigint, batch_id bigint")
        if earlier is not None:
            earlier = earlier.where(F.col("batch_id") < batch_id).select(
                F.col("run_id").alias("_r"), F.col("label").alias("_l"),
                F.col("window_start").alias("_w"))
            same = ((F.col("run_id") == F.col("_r")) & F.col("label").eqNullSafe(F.col("_l"))
                    & (F.col("window_start") == F.col("_w")))
            crossing = crossing.join(earlier, same, "left_anti")
        _write_batch(crossing, f"{out_path}/alerts")
        batch.unpersist()

    return _trigger(counts.writeStream.outputMode("update").foreachBatch(write)
                    .option("checkpointLocation", checkpoint), available_now, interval).start()


def _write_batch(rows: DataFrame, path: str, within: list[str] = []) -> None:
    """Write one batch's rows under batch_id=N; a replay replaces only that folder.

    The folder lies ``within`` those of other columns, if any.
    """
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*within, "batch_id").parquet(path))


def alerts_5xx_result(spark: SparkSession, out_path: str, threshold: int = 5) -> DataFrame:
    """Current alert table: windows at or over the threshold with their final count."""
    counts = spark.read.schema("run_id string, label string, window_start bigint, "
                               "errors_5xx bigint, batch_id bigint").parquet(f"{out_path}/counts")
    latest = counts.groupBy("run_id", "label", "window_start") \
        .agg(F.max("errors_5xx").alias("errors_5xx"))
    return latest.where(F.col("errors_5xx") >= threshold)


def _read_optional(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The table at ``path``, or None before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


# -- run-partitioned recompute ---------------------------------------------------

def _stage(batch: DataFrame, staging_path: str, batch_id: int) -> None:
    """Write a batch's rows under its batch id; a replay replaces the same folder.

    Runs share files, as a folder for each run of each batch would cost more than its few rows.
    """
    _write_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), staging_path)


def _staged(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What ``_stage`` wrote for one batch."""
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path) \
        .where(F.col("batch_id") == batch_id).drop("batch_id")


def _of_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    return rows.join(runs, "run_id", "left_semi")


def read_run_results(spark: SparkSession, result_path: str, schema: str) -> DataFrame:
    """The current rows of a result table: each run's latest where rows have a ``batch_id``."""
    rows = read_replaced(spark, result_path, schema)
    if "batch_id" not in rows.columns:
        return rows
    latest = rows.groupBy("run_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["run_id", "batch_id"], "left_semi").drop("batch_id")


def late_flags(samples: DataFrame, max_late_ms: int = 120000,
               block_rows: int = 1 << 16) -> DataFrame:
    """Mark samples starting more than ``max_late_ms`` before the run's latest
    earlier start (earlier by seq), computed per block of seq."""
    flagged = prefix_max(samples, ["run_id"], [F.col("seq")], F.floor(F.col("seq") / block_rows),
                         F.col("start_ms"), "_latest_before")
    return flagged.withColumn(
        "late", F.coalesce(F.col("start_ms") < F.col("_latest_before") - max_late_ms,
                           F.lit(False)))


def label_windows(samples: DataFrame, max_late_ms: int = 120000) -> DataFrame:
    """One-minute windows per run and label over samples that were not late."""
    kept = late_flags(samples, max_late_ms).where(~F.col("late"))
    return (kept.groupBy("run_id", "label",
                         (F.floor(F.col("start_ms") / 60000) * 60000).cast("long")
                         .alias("window_start"))
            .agg(F.count(F.lit(1)).alias("samples"), count_where(~F.col("success")).alias("failures"),
                 F.max("elapsed_ms").alias("max_ms")))


def late_counts(samples: DataFrame, max_late_ms: int = 120000) -> DataFrame:
    """Per run, how many samples were dropped as late."""
    return late_flags(samples, max_late_ms).groupBy("run_id") \
        .agg(count_where(F.col("late")).alias("late_samples"))


LABEL_WINDOW_SCHEMA = ("run_id string, label string, window_start bigint, samples bigint, "
                       "failures bigint, max_ms bigint")
LATE_SCHEMA = "run_id string, late_samples bigint"
STATS_SCHEMA = ("run_id string, label string, samples bigint, error_count bigint, "
                "error_pct double, mean_ms double, min_ms double, max_ms double, p90_ms double, "
                "p95_ms double, p99_ms double, throughput double, received_kb_s double, "
                "sent_kb_s double, batch_id bigint")
GATE_SCHEMA = compare.GATE_SCHEMA


WINDOW_LINE_SCHEMA = ("run_id string, seq bigint, label string, start_ms bigint, "
                      "elapsed_ms bigint, success boolean")
CARRY_SCHEMA = "run_id string, max_seq bigint, max_start bigint, batch_id bigint"
WINDOW_PART_SCHEMA = ("run_id string, label string, window_start bigint, samples bigint, "
                      "failures bigint, max_ms bigint, late_samples bigint, full boolean, batch_id bigint")


def _windows_from(lines: DataFrame, max_late_ms: int) -> DataFrame:
    """Window partials of ``lines``, with how many were late; ``_prior_start`` is the latest
    start among earlier (smaller-seq) lines of the run that are not in ``lines``."""
    flagged = prefix_max(lines, ["run_id"], [F.col("seq")], F.floor(F.col("seq") / (1 << 16)),
                         F.col("start_ms"), "_latest_before")
    latest = F.greatest("_latest_before", "_prior_start")
    flagged = flagged.withColumn("late", F.coalesce(F.col("start_ms") < latest - max_late_ms, F.lit(False)))
    return (flagged.groupBy("run_id", "label",
                            (F.floor(F.col("start_ms") / 60000) * 60000).cast("long")
                            .alias("window_start"))
            .agg(count_where(~F.col("late")).alias("samples"),
                 count_where(~F.col("late") & ~F.col("success")).alias("failures"),
                 F.max(F.when(~F.col("late"), F.col("elapsed_ms"))).alias("max_ms"),
                 count_where(F.col("late")).alias("late_samples")))


def stream_label_windows(lines: DataFrame, out_path: str, checkpoint: str,
                         max_late_ms: int = 120000, available_now: bool = False,
                         interval: str = "30 seconds", compact_every: int = 16) -> StreamingQuery:
    """Live per-label minute windows, dropping late rows; late counts as a side table.

    A line is late when it started more than ``max_late_ms`` before the
    latest start among lines of its run with smaller seq, so its fate never
    depends on lines with larger seq.  When a batch brings a run only lines
    beyond everything staged for it before -- a log read in order -- the
    batch needs just the run's carried latest start, and its window counts
    are partials that merge by addition.  Otherwise (lines arriving out of
    order) the run is recomputed from its staged lines and that result
    supersedes its earlier partials.  Every ``compact_every`` batches the
    merged counts of each touched run are written back as that batch's
    partial, superseding the older ones, so merging stays small for long
    runs.  Batch N reads only what batches before it staged and writes only
    batch N's partitions, so a replay is exact.
    """
    staging = f"{out_path}/_staged"
    carries, parts = f"{out_path}/_carry", f"{out_path}/_window_parts"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _stage(_new_lines(batch, batch_id, f"{checkpoint}/seen"), staging, batch_id)
        batch = _staged(spark, staging, WINDOW_LINE_SCHEMA, batch_id)
        stats = batch.groupBy("run_id").agg(F.min("seq").alias("_min_seq"),
                                            F.max("seq").alias("max_seq"),
                                            F.max("start_ms").alias("max_start")).persist()
        if stats.isEmpty():
            stats.unpersist()
            return
        runs = stats.select("run_id")
        prior = _prior_carry(spark, carries, runs, batch_id)
        in_order = F.col("_prior_seq").isNull() | (F.col("_min_seq") > F.col("_prior_seq"))
        decided = stats.join(prior, "run_id", "left").withColumn("_in_order", in_order)
        fast = decided.where("_in_order").select("run_id", "_prior_start")
        slow = decided.where("not _in_order").select("run_id", F.lit(None).cast("long").alias("_prior_start"))
        partials = _windows_from(batch.join(fast, "run_id"), max_late_ms).withColumn("full", F.lit(False))
        if not slow.isEmpty():
            staged = spark.read.schema(f"{WINDOW_LINE_SCHEMA}, batch_id bigint").parquet(staging) \
                .where(F.col("batch_id") <= batch_id)
            partials = partials.unionByName(
                _windows_from(staged.join(slow, "run_id"), max_late_ms).withColumn("full", F.lit(True)))
        _stage(partials, parts, batch_id)
        _stage(stats.select("run_id", "max_seq", "max_start"), carries, batch_id)
        merged = _since_full(spark, parts, WINDOW_PART_SCHEMA, runs, batch_id) \
            .groupBy("run_id", "label", "window_start").agg(
                F.sum("samples").alias("samples"), F.sum("failures").alias("failures"),
                F.max("max_ms").alias("max_ms"), F.sum("late_samples").alias("late_samples"))
        if _compacting(batch_id, compact_every):
            # Cut the merged rows loose from the files they were read from,
            # then let them replace this batch's partials as a full result.
            merged = merged.checkpoint()
            _stage(merged.withColumn("full", F.lit(True)), parts, batch_id)
        replace_partitions(merged.where("samples > 0").drop("late_samples"), runs, f"{out_path}/windows")
        replace_partitions(merged.groupBy("run_id").agg(F.sum("late_samples").alias("late_samples")), runs,
                           f"{out_path}/late")
        stats.unpersist()

    used = [c.split(" ")[0] for c in WINDOW_LINE_SCHEMA.split(", ")]
    return _trigger(lines.select(*used).where(valid_sample_condition()).writeStream.foreachBatch(write)
                    .option("checkpointLocation", checkpoint), available_now, interval).start()


def _prior_carry(spark: SparkSession, path: str, runs: DataFrame, batch_id: int) -> DataFrame:
    """Per run, the largest seq and start staged by batches before ``batch_id``."""
    rows = _read_optional(spark, path, CARRY_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], "run_id string, _prior_seq bigint, _prior_start bigint")
    return (_of_runs(rows.where(F.col("batch_id") < batch_id), runs)
            .groupBy("run_id").agg(F.max("max_seq").alias("_prior_seq"),
                                   F.max("max_start").alias("_prior_start")))


def _since_full(spark: SparkSession, path: str, schema: str, runs: DataFrame,
                batch_id: int) -> DataFrame:
    """Staged partials of ``runs`` up to ``batch_id``, from each run's latest full one on.

    They are dealt out by run, so merging them and what follows per run moves no row again.
    """
    rows = by_folder(_of_runs(spark.read.schema(schema).parquet(path)
                              .where(F.col("batch_id") <= batch_id), runs), "run_id")
    last_full = rows.where("full").groupBy("run_id").agg(F.max("batch_id").alias("_from"))
    return rows.join(last_full, "run_id", "left") \
        .where(F.col("_from").isNull() | (F.col("batch_id") >= F.col("_from"))) \
        .drop("_from")


def _compacting(batch_id: int, every: int) -> bool:
    return bool(every) and batch_id > 0 and batch_id % every == 0


HIST_PART_SCHEMA = HISTOGRAM_SCHEMA + ", full boolean, batch_id bigint"


def upsert_label_statistics(lines: DataFrame, out_path: str, checkpoint: str,
                            available_now: bool = False, interval: str = "30 seconds",
                            compact_every: int = 16) -> StreamingQuery:
    """Keep per-run, per-label statistics current as lines arrive.

    Lines already seen are dropped from each micro-batch.  The batch is
    reduced to a value histogram per (run, label, elapsed_ms) and staged
    under its batch id; the statistics of every run it
    touched are then recomputed from the merged histograms -- work that
    grows with the run's distinct latencies, not its lines -- and written under
    that batch id, superseding the runs' older ones (see ``read_run_results``).
    Runs share files, as opening one for each run takes longer than its few rows.
    Every ``compact_every`` batches the merged histogram of each touched run
    is written back as that batch's, superseding the older ones.
    """
    staging, result = f"{out_path}/_histograms", f"{out_path}/statistics"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = _new_lines(batch, batch_id, f"{checkpoint}/seen", finer=8)
        _stage(value_histogram(new).withColumn("full", F.lit(False)), staging, batch_id)
        runs = _staged(spark, staging, HISTOGRAM_SCHEMA, batch_id).select("run_id").distinct().persist()
        if runs.isEmpty():
            runs.unpersist()
            return
        merged = merge_histograms(_since_full(spark, staging, HIST_PART_SCHEMA, runs, batch_id))
        if _compacting(batch_id, compact_every):
            merged = merged.checkpoint()
            _stage(merged.withColumn("full", F.lit(True)), staging, batch_id)
        _stage(statistics_from_histogram(merged), result, batch_id)
        runs.unpersist()

    used = ["run_id", "seq", *STAT_INPUT]
    return _trigger(lines.select(*used).where(valid_sample_condition()).writeStream.foreachBatch(write)
                    .option("checkpointLocation", checkpoint), available_now, interval).start()


LABEL_PARTIAL_SCHEMA = ("suite string, run_id string, label string, errors_5xx bigint, "
                        "first_seq bigint, full boolean, batch_id bigint")


def stream_release_gate(lines: DataFrame, summary_rows: DataFrame, runs: DataFrame,
                        out_path: str, checkpoint: str, policy: GatePolicy = DEFAULT_POLICY,
                        available_now: bool = False, interval: str = "30 seconds",
                        compact_every: int = 16) -> StreamingQuery:
    """Re-gate runs as their log lines and summary rows arrive.

    Both streams feed one query, so reports have a single writer, and rows that
    come again count once.  Log lines of a micro-batch are reduced to
    per-(run, label) partials -- server errors and first line -- which merge by
    sum and min; summary rows are staged as they come.  Then every touched run
    and every run whose previous run was touched is re-gated from the merged
    partials and its report replaced.  Every ``compact_every`` batches the
    merged partials of the touched runs are written back as that batch's,
    superseding the older ones.
    """
    partials_stage = f"{out_path}/_label_partials"
    summaries_stage = f"{out_path}/_staged_summaries"
    pairs = pair_releases(runs).select("run_id", "previous_run_id", "run_number")

    def merged_partials(spark: SparkSession, of: DataFrame, batch_id: int) -> DataFrame:
        return _since_full(spark, partials_stage, LABEL_PARTIAL_SCHEMA, of, batch_id) \
            .groupBy("suite", "run_id", "label").agg(
                F.sum("errors_5xx").alias("errors_5xx"), F.min("first_seq").alias("first_seq"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = _new_lines(batch.where("line is not null").select("line.*"), batch_id, f"{checkpoint}/seen")
        partial = new.groupBy("suite", "run_id", "label").agg(
                count_where(server_error("response_code", policy.server_error_codes))
                .alias("errors_5xx"), F.min("seq").alias("first_seq")) \
            .withColumn("full", F.lit(False))
        _stage(partial, partials_stage, batch_id)
        _stage(batch.where("summary is not null").select("summary.*"), summaries_stage, batch_id)
        touched = _staged(spark, partials_stage, "run_id string", batch_id).select("run_id") \
            .union(_staged(spark, summaries_stage, SUMMARY_SCHEMA, batch_id).select("run_id")) \
            .distinct().persist()
        if _compacting(batch_id, compact_every):
            merged = merged_partials(spark, touched, batch_id).checkpoint()
            _stage(merged.withColumn("full", F.lit(True)), partials_stage, batch_id)
        followers = _of_runs(pairs.select(F.col("previous_run_id").alias("run_id"),
                                          F.col("run_id").alias("next")), touched)
        affected = touched.union(followers.select("next")).distinct().persist()
        before = _of_runs(pairs, affected).select("previous_run_id")
        summaries = _of_runs(spark.read.schema(f"{SUMMARY_SCHEMA}, batch_id bigint")
                             .parquet(summaries_stage), affected.union(before)) \
            .where(F.col("batch_id") <= batch_id).drop("batch_id").dropDuplicates(["object_key", "seq"])
        rows = compare.compare_labels(merged_partials(spark, affected, batch_id), summaries, pairs,
                                      policy)
        gate = compare.add_gate_columns(rows, summaries, policy).select(*compare.GATE_COLUMNS)
        replace_partitions(gate, affected, f"{out_path}/gate")
        for held in (affected, touched):
            held.unpersist()

    line = F.struct("suite", "run_id", "label", "response_code", "seq").alias("line")
    parsed = lines.where(valid_sample_condition()).select(line)
    rows = summary_rows.select(F.struct("*").alias("summary"))
    return _trigger(parsed.unionByName(rows, allowMissingColumns=True).writeStream
                    .foreachBatch(write).option("checkpointLocation", checkpoint),
                    available_now, interval).start()

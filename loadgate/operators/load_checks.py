"""Was the load right?  Planned mix and users, capacity, and tests that disturbed each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadgate.functions.columns import valid_sample_condition
from loadgate.operators.samples import valid_samples
from loadgate.operators.statistics import nearest_rank


def planned_mix_check(samples: DataFrame, planned: DataFrame) -> DataFrame:
    """Per run and label, the share of requests planned and sent.

    Samplers that are switched off count as not planned.  Only runs with a
    plan are listed.  Plan and log meet in one aggregate, so null labels match.
    """
    none = F.lit(0).cast("long")
    wanted = planned.where("enabled").select("run_id", "label", "weight", none.alias("samples"),
                                             F.lit(True).alias("planned"))
    sent = valid_samples(samples, ["label"]).groupBy("run_id", "label") \
        .agg(F.count(F.lit(1)).alias("samples")) \
        .select("run_id", "label", none.alias("weight"), "samples", F.lit(False).alias("planned"))
    rows = wanted.unionByName(sent).groupBy("run_id", "label").agg(
        F.sum("weight").alias("weight"), F.sum("samples").alias("samples"),
        F.max("planned").alias("planned"))
    run = Window.partitionBy("run_id")

    def share(c: str):
        total = F.sum(c).over(run)
        return F.when(total != 0, F.lit(100.0) * F.col(c) / total)

    coverage = F.when(~F.col("planned"), F.lit("unplanned")) \
        .when(F.col("samples") == 0, F.lit("missing")).otherwise(F.lit("covered"))
    return rows.withColumn("has_plan", F.max("planned").over(run)) \
        .withColumn("planned_pct", share("weight")).withColumn("actual_pct", share("samples")) \
        .where("has_plan").select("run_id", "label", "planned_pct", "samples", "actual_pct",
                                  coverage.alias("coverage"))


def peak_in_flight(samples: DataFrame, block_ms: int = 60000) -> DataFrame:
    """Per run, the most valid samples that were in flight at one moment.

    Each sample adds one at its start and takes one away at its end.  The sum is
    run within blocks of time first; then the blocks' totals carry over, so a
    long run is not summed in one task.
    """
    v = valid_samples(samples, ["start_ms", "elapsed_ms"]).where("elapsed_ms > 0")
    change = F.explode(F.array(
        F.struct(F.col("start_ms").alias("at"), F.lit(1).alias("by")),
        F.struct((F.col("start_ms") + F.col("elapsed_ms")).alias("at"), F.lit(-1).alias("by"))))
    # few samples share a moment, so they are dealt out before they are summed
    tasks = int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moments = v.select("run_id", change.alias("c")).select("run_id", "c.*") \
        .withColumn("block", F.floor(F.col("at") / block_ms)).repartition(tasks, "run_id", "block") \
        .groupBy("run_id", "block", "at").agg(F.sum("by").alias("by"))
    until = Window.partitionBy("run_id", "block").orderBy("at")
    blocks = moments.withColumn("open", F.sum("by").over(until)).groupBy("run_id", "block") \
        .agg(F.max("open").alias("most"), F.sum("by").alias("by"))
    earlier = Window.partitionBy("run_id").orderBy("block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return blocks.withColumn("most", F.col("most") + F.coalesce(F.sum("by").over(earlier),
                                                                F.lit(0))) \
        .groupBy("run_id").agg(F.max("most").alias("peak_in_flight"))


def planned_load_reached(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Per registered run: users planned and reached, how soon, and requests in flight."""
    # copies change neither a minimum nor a maximum
    by_users = samples.where(valid_sample_condition()).groupBy("run_id", "all_threads") \
        .agg(F.min("start_ms").alias("start_ms"))
    users = runs.select("run_id", F.col("users").alias("planned_users"))
    reached = users.join(by_users, "run_id").groupBy("run_id").agg(
        F.max("all_threads").alias("peak_threads"),
        (F.min(F.when(F.col("all_threads") >= F.col("planned_users"), F.col("start_ms")))
         - F.min("start_ms")).alias("full_load_after_ms"))
    return users.join(reached, "run_id", "left").join(peak_in_flight(samples), "run_id", "left") \
        .select("run_id", "planned_users", "peak_threads", "full_load_after_ms",
                F.coalesce("peak_in_flight", F.lit(0)).alias("peak_in_flight"))


def label_capacity_knee(samples: DataFrame) -> DataFrame:
    """Per run and label, the number of users above which p90 grows faster than the load.

    That is the smallest number whose p90 per user is below that of every
    larger number.  The ratio is compared as a whole part and a fraction, which
    tells any two ratios apart.
    """
    v = valid_samples(samples.where("all_threads >= 1"), ["label", "all_threads", "elapsed_ms"])
    curve = v.groupBy("run_id", "label", F.col("all_threads").alias("n")) \
        .agg(nearest_rank("elapsed_ms", 0.90).alias("p90"))
    rest = F.pmod(F.col("p90").cast("long"), F.col("n").cast("long"))
    ratio = F.struct(((F.col("p90").cast("long") - rest) / F.col("n")).cast("long").alias("whole"),
                     (rest / F.col("n")).alias("part"))
    larger = Window.partitionBy("run_id", "label").orderBy(F.col("n").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    curve = curve.withColumn("ratio", ratio).withColumn("least", F.min("ratio").over(larger))
    knee = F.when(F.col("ratio") < F.col("least"), F.struct("n", "p90"))
    return curve.groupBy("run_id", "label").agg(F.min(knee).alias("knee"),
                                                F.max(F.struct("n", "p90")).alias("top")) \
        .select("run_id", "label", F.col("knee.n").alias("knee_threads"),
                F.col("knee.p90").cast("double").alias("knee_p90_ms"),
                F.col("top.n").alias("max_threads"),
                F.col("top.p90").cast("double").alias("max_p90_ms"))


def overlapping_runs(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Pairs of runs that used the same runner or target host at the same time.

    Of two overlapping runs, one starts within the other.  Each run's span is
    covered by one or two cells of a grid about as wide as the span, and its
    start is looked up in the grids of all widths.  So only runs that lie close
    together meet, whatever their lengths.
    """
    spans = samples.where(valid_sample_condition()).groupBy("run_id").agg(
        F.min("start_ms").alias("start"), F.max(F.col("start_ms") + F.col("elapsed_ms"))
        .alias("end")).where("end > start")
    place = F.explode(F.array(F.struct(F.lit("runner").alias("kind"), F.col("runner").alias("name")),
                              F.struct(F.lit("host").alias("kind"), F.col("target_host").alias("name"))))
    placed = spans.join(runs.select("run_id", "runner", "target_host"), "run_id") \
        .select("run_id", "start", "end", place.alias("place"))
    width = F.greatest(F.length(F.bin(F.col("end") - F.col("start"))), F.lit(16))
    cell = lambda at, bits: F.call_function("shiftright", at, bits)
    around = placed.withColumn("width", width).select(
        "place", "width", F.col("run_id").alias("around_id"), F.col("start").alias("around_start"),
        F.col("end").alias("around_end"),
        F.explode(F.sequence(cell(F.col("start"), F.col("width")),
                             cell(F.col("end") - 1, F.col("width")))).alias("cell"))
    starts = placed.withColumn("width", F.explode(F.sequence(F.lit(16), F.lit(63)))) \
        .withColumn("cell", cell(F.col("start"), F.col("width")))
    shares = lambda kind: F.max(F.col("place.kind") == kind)
    return starts.join(around, ["place", "width", "cell"]) \
        .where((F.col("run_id") != F.col("around_id")) & (F.col("start") >= F.col("around_start"))
               & (F.col("start") < F.col("around_end"))) \
        .groupBy(F.least("run_id", "around_id").alias("run_id"),
                 F.greatest("run_id", "around_id").alias("other_run_id")) \
        .agg(shares("runner").alias("same_runner"), shares("host").alias("same_host"),
             F.max(F.least("end", "around_end") - F.col("start")).alias("overlap_ms"))

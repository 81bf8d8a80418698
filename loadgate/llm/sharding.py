"""Uniform random shuffle into shards of exact size.

The rows lie in cells.  First a matrix is drawn that says how many rows of each cell go to
each shard, with the probabilities that a shuffle of all rows would give it (a multivariate
hypergeometric law).  Then each cell shuffles its own rows and deals them out by its line
of the matrix, the rows move to their shards, and each shard shuffles what it got.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadgate.llm.shared import BLOCK_ROWS, running_sum, staged


def _draw_matrix(provisional: DataFrame, shards: int, rows: int, seed: int) -> DataFrame:
    """Exact counts (cell, shard, n) whose sums by shard differ by one at most.

    ``provisional`` counts rows by cell and a shard drawn for each row on its own.  Shards
    that got too many give up rows at random, and those fill the others in random order.
    No row is treated unlike another, so all shuffles stay equally likely.
    """
    spark = provisional.sparkSession
    got = {r["shard"]: r["n"] for r in provisional.groupBy("shard").agg(F.sum("n").alias("n"))
           .collect()}  # one number for each shard
    over = {s: got.get(s, 0) - rows // shards - (s < rows % shards) for s in range(shards)}
    surplus = [(s, got[s], n) for s, n in over.items() if n > 0]
    if not surplus:
        return provisional
    missing = [s for s, n in over.items() if n < 0]
    filled = list(accumulate(-over[s] for s in missing))
    # n different places among a shard's rows: draw places until n different ones are there
    draws = spark.createDataFrame([(s, n, up, math.ceil((up + 1) * (math.log(n + 1) + 40)))
                                   for s, n, up in surplus],
                                  "shard int, n long, surplus long, draws long") \
        .select("shard", "n", "surplus", F.explode(F.sequence(F.lit(1), "draws")).alias("draw")) \
        .withColumn("place", F.pmod(F.xxhash64("shard", "draw", F.lit(seed)), "n"))
    places = draws.groupBy("shard", "surplus", "place").agg(F.min("draw").alias("draw")) \
        .withColumn("nth", F.row_number().over(Window.partitionBy("shard").orderBy("draw"))) \
        .where("nth <= surplus")
    # the cell that holds a place: the first whose running count passes it
    upto = provisional.withColumn("end", F.sum("n").over(
        Window.partitionBy("shard").orderBy("cell")))
    lines = upto.select("shard", F.col("end").alias("at"), "cell", F.lit(None).cast("long")
                        .alias("draw")) \
        .unionByName(places.select("shard", F.col("place").alias("at"),
                                   F.lit(None).cast("long").alias("cell"), "draw"))
    after = Window.partitionBy("shard").orderBy(F.col("at"), F.col("cell").asc_nulls_last()) \
        .rowsBetween(1, Window.unboundedFollowing)
    moved = lines.withColumn("cell", F.coalesce(
        "cell", F.first("cell", ignorenulls=True).over(after))).where("draw is not null")
    nth = F.row_number().over(Window.orderBy(F.xxhash64("shard", "at", F.lit(seed + 1)),
                                             "shard", "at"))
    moved = moved.withColumn("nth", nth).withColumn("to", F.get(
        F.array(*map(F.lit, missing)),
        F.size(F.filter(F.array(*map(F.lit, filled)), lambda x: x < F.col("nth")))))
    return provisional.select("cell", "shard", "n") \
        .unionByName(moved.select("cell", "shard", F.lit(-1).cast("long").alias("n"))) \
        .unionByName(moved.select("cell", F.col("to").alias("shard"),
                                  F.lit(1).cast("long").alias("n"))) \
        .groupBy("cell", "shard").agg(F.sum("n").alias("n"))


def shuffle_into_shards(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, without gaps).

    ``key`` names a 64-bit hash that tells the rows apart; rows that share it are dealt out in
    no set order.  All other columns pass through, with null values or not; they may not be
    named shard, slot, cell or place.  With fewer rows than shards some stay empty; an empty
    table gives an empty result.
    """
    count = rows.count()
    cells = max(1, math.ceil(count / BLOCK_ROWS))
    dealt = rows.withColumn("cell", F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(cells)))
    provisional = staged(
        dealt.withColumn("shard", F.pmod(F.xxhash64(key, F.lit(seed + 1)), F.lit(shards))
                         .cast("int"))
        .groupBy("cell", "shard").agg(F.count("*").alias("n")), "shard-counts")
    matrix = _draw_matrix(provisional, shards, count, seed + 2)
    lines = matrix.groupBy("cell").agg(F.sort_array(F.collect_list(F.struct("shard", "n")))
                                       .alias("line"))  # at most one entry for each shard
    place = F.row_number().over(Window.partitionBy("cell")
                                .orderBy(F.xxhash64(key, F.lit(seed + 3)), key))
    ends = F.transform("line", lambda x, i: F.struct(x["shard"].alias("shard"), F.aggregate(
        F.slice("line", 1, i + 1), F.lit(0).cast("long"), lambda a, y: a + y["n"]).alias("end")))
    placed = dealt.withColumn("place", place).join(lines.select("cell", ends.alias("ends")),
                                                   "cell") \
        .withColumn("shard", F.get(F.filter("ends", lambda x: x["end"] >= F.col("place")),
                                   F.lit(0))["shard"]) \
        .drop("cell", "place", "ends").withColumn("_order", F.xxhash64(key, F.lit(seed + 4)))
    return running_sum(placed, ["shard"], "_order", F.lit(1).cast("long"), "slot", count) \
        .drop("_order")

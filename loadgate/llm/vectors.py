"""What the two vector searches share: distinct vectors, shards, query blocks and merging."""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 4096


def usable(vector: str) -> Column:
    """Whether a vector is not null, not empty and has finite components only."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
        F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """Each different vector with its ``keep`` smallest ids, in order.

    ``rows`` has the columns id and vector.  The ``keep`` nearest rows of any query lie among
    these, so a vector that is stored many times costs no more than that.
    """
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return rows.withColumn("nth", nth).where(F.col("nth") <= keep) \
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))


def everywhere(queries: DataFrame, shards: int) -> DataFrame:
    """Each query once for each shard."""
    return queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))


def best_by_shard(shards: DataFrame, queries: DataFrame, query_count: int,
                  search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                  score_type: str) -> DataFrame:
    """Search shards with blocks of queries: rows (query, ids, score).

    ``shards`` has a column shard; ``queries`` has query (its id), vector and the shard to
    search, one row for each.  ``search`` gets the rows of one shard and of one block of queries.
    """
    blocks = max(1, math.ceil(query_count / QUERY_BLOCK))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int"))
    wanted = asked.select(F.col("shard").alias("shard"), F.col("block").alias("block")).distinct()
    return shards.join(wanted, "shard") \
        .groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")) \
        .applyInPandas(search, f"query long, ids array<long>, score {score_type}")


def merged(found: DataFrame, queries: DataFrame, k: int, best_first: Column) -> DataFrame:
    """The ``k`` best of all shards for each query row: (query_id, rank, id, score).

    ``queries`` has the id of each query row and the ``query`` that was searched for it; rows
    with equal vectors share one.  A row never finds itself.
    """
    def top(rows: DataFrame, key: str, n: int) -> DataFrame:
        order = Window.partitionBy(key).orderBy(best_first, "id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    # one more than asked for, as one of them can be the query's own row
    near = top(found.select("query", F.explode("ids").alias("id"), "score"), "query", k + 1)
    pairs = queries.select(F.col("id").alias("query_id"), "query") \
        .join(near.drop("rank"), "query").where("query_id <> id")
    return top(pairs, "query_id", k).select("query_id", "rank", "id", "score")

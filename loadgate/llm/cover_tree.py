"""Exact largest inner products by a walk of two cover trees.

A node of a cover tree holds the points within its radius of its centre; its children lie
more than half that radius apart and each covers what is within half of it.  Data and
queries have a tree each.  A pair of nodes can't hold a product above

    <a, b> + radius_a |b| + radius_b |a| + radius_a radius_b

(a and b are the centres), so it is left out with everything below it when that is under the
k-th best product that each query of the group has already.

Vectors near each other share a shard.  A query first searches the group of shards that promises
most, and then only those that can still beat its k-th best product.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadgate.llm import vectors
from loadgate.llm.shared import staged

SHARD_VECTORS = 4096
GROUPS = 256
LEAF = 64
EXACT = 2.0 ** 52


@dataclass
class Node:
    """Points within ``radius`` of ``centre``: all of them in a leaf, or else in children."""

    centre: np.ndarray
    radius: float
    points: np.ndarray
    children: list["Node"] = field(default_factory=list)


def build_tree(data: np.ndarray, points: np.ndarray, centre: int) -> Node:
    """Tree over the positions ``points`` of ``data``, around one of them."""
    away = np.sqrt(((data[points] - data[centre]) ** 2).sum(axis=1))
    node = Node(data[centre], float(away.max()), points)
    if len(points) <= LEAF or not node.radius:
        return node
    reach, left, single = node.radius / 2, points, []
    while len(left):
        near = away <= reach
        if near.sum() > 1:
            node.children.append(build_tree(data, left[near], centre))
        else:
            single.append(centre)
        left, away = left[~near], away[~near]
        if len(left):  # the next centre is one that no other covers
            centre = left[away.argmax()]
            away = np.sqrt(((data[left] - data[centre]) ** 2).sum(axis=1))
    for at in range(0, len(single), LEAF):  # children of one point share leaves
        some = np.array(single[at:at + LEAF])
        spread = np.sqrt(((data[some] - data[some[0]]) ** 2).sum(axis=1)).max()
        node.children.append(Node(data[some[0]], float(spread), some))
    return node


class LargestProducts:
    """The ``k`` best points for each query, ties to the smaller position."""

    def __init__(self, data: np.ndarray, queries: np.ndarray, k: int):
        self.data, self.queries = data.astype(float), queries.astype(float)
        largest = np.abs(self.data).max() * np.abs(self.queries).max() * data.shape[1]
        # products of whole numbers are exact in floating point up to this size
        self.whole = None if largest < EXACT else (data, queries)
        self.slack = 1e-9 * largest
        kind = float if self.whole is None else object
        self.best = np.full((len(queries), k), -np.inf, kind)
        self.at = np.full((len(queries), k), len(data))
        everything = lambda x: build_tree(x, np.arange(len(x)), 0)
        self.visit(everything(self.queries), everything(self.data))

    def bound(self, a: Node, b: Node) -> float:
        return (a.centre @ b.centre + a.radius * np.linalg.norm(b.centre)
                + b.radius * np.linalg.norm(a.centre) + a.radius * b.radius + self.slack)

    def visit(self, asked: Node, there: Node) -> None:
        if self.bound(asked, there) < self.best[asked.points, -1].min():
            return
        if there.children and (not asked.children or there.radius >= asked.radius):
            for child in sorted(there.children, key=lambda x: -self.bound(asked, x)):
                self.visit(asked, child)
        elif asked.children:
            for child in asked.children:
                self.visit(child, there)
        else:
            self.compare(asked.points, there.points)

    def compare(self, asked: np.ndarray, there: np.ndarray) -> None:
        if self.whole is None:
            products = self.queries[asked] @ self.data[there].T
        else:
            data, queries = self.whole
            products = queries[asked].astype(object) @ data[there].T.astype(object)
        scores = np.concatenate([self.best[asked], products], axis=1)
        places = np.concatenate([self.at[asked], np.broadcast_to(there, products.shape)], axis=1)
        by_place = np.argsort(places, axis=1, kind="stable")
        order = np.take_along_axis(by_place, np.argsort(
            -np.take_along_axis(scores, by_place, 1), axis=1, kind="stable"), 1)
        order = order[:, :self.best.shape[1]]
        self.best[asked] = np.take_along_axis(scores, order, 1)
        self.at[asked] = np.take_along_axis(places, order, 1)


@dataclass
class Groups:
    """Up to ``GROUPS`` groups of vectors around a centre each, cut into shards of even size."""

    centres: np.ndarray
    radii: np.ndarray
    first_shard: np.ndarray  # of each group, then the number of all shards

    def promising(self, queries: np.ndarray, floor: np.ndarray | None = None) -> np.ndarray:
        """Which groups each query should search.

        Without ``floor`` (the k-th best product so far) it is the one of the highest bound; with
        it, all others that can reach it.
        """
        length = np.linalg.norm(queries, axis=1)[:, None]
        bound = queries @ self.centres.T + length * self.radii
        bound += 1e-9 * length * (np.linalg.norm(self.centres, axis=1) + self.radii)
        best = np.arange(len(self.radii)) == bound.argmax(axis=1)[:, None]
        return best if floor is None else ~best & (bound >= floor[:, None])

    def shards(self, searched: np.ndarray) -> list[list[int]]:
        """The shards of each query's groups."""
        ranges = [list(range(a, b)) for a, b in zip(self.first_shard, self.first_shard[1:])]
        return [[shard for group in np.flatnonzero(row) for shard in ranges[group]] for row in searched]


def grouped(distinct: DataFrame) -> tuple[DataFrame, Groups]:
    """Vectors with their shard, and the groups they are in."""
    count = min(GROUPS, max(1, math.ceil(distinct.count() / SHARD_VECTORS)))
    chosen = distinct.orderBy(F.xxhash64("vector"), "vector").limit(count).select("vector").collect()
    centres = np.array([r["vector"] for r in chosen] or [[0]], float)

    def nearest(rows: pd.Series) -> pd.DataFrame:
        points = np.stack(rows).astype(float)
        group = ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        return pd.DataFrame({"group": group, "away": np.linalg.norm(points - centres[group], axis=1)})

    placed = staged(distinct.withColumn("near", F.pandas_udf(nearest, "group int, away double")("vector"))
                    .select("vector", "ids", "near.*"), "grouped-vectors")
    sizes = placed.groupBy("group").agg(F.count("*").alias("n"), F.max("away").alias("radius"))
    radii, parts = np.zeros(len(centres)), np.ones(len(centres), int)
    for row in sizes.collect():  # one row for each group
        radii[row["group"]], parts[row["group"]] = row["radius"], math.ceil(row["n"] / SHARD_VECTORS)
    first = np.append(0, np.cumsum(parts))
    starts, split = (F.array(*[F.lit(int(x)) for x in own]) for own in (first, parts))
    shard = F.get(starts, "group") + F.pmod(F.xxhash64("vector"), F.get(split, "group")).cast("int")
    return placed.select("vector", "ids", shard.alias("shard")), Groups(centres, radii, first)


def largest_inner_products(rows: DataFrame, is_query: Column, k: int, id_column: str = "vec_id",
                           vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, exactly.

    Vectors hold whole numbers (bigint); returns (query_id, rank, id, score), ties to the
    smaller id.  Null and empty vectors and those with null components take no part.  Equal
    vectors are compared once and all found.  With fewer than ``k`` other rows all are
    returned, and an empty table gives an empty result.  All vectors must have one length, and
    products must fit 64 bits.
    """
    clean = rows.select(F.col(id_column).cast("long").alias("id"),
                        F.col(vector_column).alias("vector"), is_query.alias("asks")) \
        .where(vectors.usable("vector"))
    distinct = staged(vectors.distinct_vectors(clean, k + 1), "distinct-vectors")
    placed, groups = grouped(distinct)
    asking = staged(clean.where("asks").join(
        distinct.select("vector", F.col("ids")[0].alias("query")), "vector"), "vector-queries")

    def search(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or asked.empty:
            return pd.DataFrame({"query": [], "ids": [], "score": []})
        # in order of the smallest id, so that ties fall to it
        shard = shard.iloc[np.argsort([ids[0] for ids in shard["ids"]])]
        found = LargestProducts(np.stack(shard["vector"]), np.stack(asked["vector"]), k + 1)
        row, place = np.nonzero(found.at < len(shard))
        return pd.DataFrame({"query": asked["query"].to_numpy()[row],
                             "ids": shard["ids"].to_numpy()[found.at[row, place]],
                             "score": found.best[row, place].astype(np.int64)})

    def where(rows: pd.Series, floor: pd.Series) -> pd.Series:
        floor = floor.astype(float)  # missing before the first search
        searched = groups.promising(np.stack(rows).astype(float),
                                    None if floor.isna().all() else floor.fillna(-np.inf).to_numpy())
        return pd.Series(groups.shards(searched))

    def searched(asked: DataFrame, floor: Column, name: str) -> DataFrame:
        shard = F.explode(F.pandas_udf(where, "array<int>")("vector", floor))
        return staged(vectors.best_by_shard(
            placed, asked.select("query", "vector", shard.alias("shard")), count, search, "long"), name)

    queries = staged(asking.select("query", "vector").dropDuplicates(["query"]), "vectors-asked")
    count = queries.count()
    near = searched(queries, F.lit(None).cast("double"), "products-near")
    nth = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc()))
    floors = near.select("query", "score", nth.alias("nth")).where(F.col("nth") == k + 1)
    rest = queries.join(floors, "query", "left") \
        .select("query", "vector", F.coalesce(F.col("score").cast("double"), F.lit(float("-inf"))).alias("floor"))
    far = searched(rest, F.col("floor"), "products-far")
    return vectors.merged(near.unionByName(far), asking, k, F.col("score").desc())

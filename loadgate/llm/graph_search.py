"""Approximate nearest neighbours on robust-pruned graphs.

Each shard of the vectors has a directed graph.  A new vector is looked up by greedy search
in the graph so far; of the vectors met on the way it links to the nearest, then drops every
other candidate that lies closer to that neighbour (with some slack) than to itself, and so
on.  The edges that stay point in different directions, and some of them far.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.llm import vectors
from loadgate.llm.shared import staged

SHARD_VECTORS = 16384
DEGREE = 32
BEAM = 64
SLACK = 1.2
BATCH = 512
AT_ONCE = 4


def scale_of(*vectors: np.ndarray) -> float:
    """A power of two near the largest component, by which vectors divide without rounding.

    Squares of what is left neither overflow nor vanish.
    """
    return 2.0 ** np.clip(np.frexp(max(np.abs(v).max() for v in vectors))[1], -1000, 1000)


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, asked: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Walk the graph towards many queries at once.

    Returns the positions of the nearest points found (-1: none) and their squared distances,
    nearest first, and all points whose edges were followed.
    """
    squares = (points ** 2).sum(axis=1)
    own = (asked ** 2).sum(axis=1)
    rows = np.arange(len(asked))[:, None]
    near = np.full((len(asked), beam), -1)
    far = np.full((len(asked), beam), np.inf)
    near[:, 0], far[:, 0] = start, squares[start] + own - 2 * asked @ points[start]
    done = np.zeros(near.shape, bool)
    met = []
    while True:
        open_ = np.where(done | (near < 0), np.inf, far)
        pick = np.argsort(open_, axis=1)[:, :AT_ONCE]  # the nearest not yet followed
        fresh = np.isfinite(np.take_along_axis(open_, pick, 1))
        if not fresh.any():
            return near, far, np.concatenate(met, axis=1)
        done[rows, pick] |= fresh
        nodes = np.where(fresh, near[rows, pick], -1)
        met.append(nodes)
        new = np.where(nodes[:, :, None] >= 0, edges[nodes], -1).reshape(len(asked), -1)
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[(new[:, :, None] == near[:, None, :]).any(axis=2)] = -1
        away = squares[new] + own[:, None] - 2 * np.einsum("qd,qnd->qn", asked, points[new],
                                                           optimize=True)
        away[new < 0] = np.inf
        every, all_far = np.concatenate([near, new], 1), np.concatenate([far, away], 1)
        order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        near, far = every[rows, order], all_far[rows, order]
        done = np.concatenate([done, np.zeros(new.shape, bool)], 1)[rows, order]


def robust_prune(points: np.ndarray, of: np.ndarray, candidates: np.ndarray,
                 degree: int, slack: float) -> np.ndarray:
    """Choose edges for the points ``of`` from rows of candidates (-1: none)."""
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == of[:, None]] = -1
    there = points[candidates]
    squares = (there ** 2).sum(axis=2)
    between = squares[:, :, None] + squares[:, None, :] - 2 * there @ there.transpose(0, 2, 1)
    away = ((there - points[of][:, None]) ** 2).sum(axis=2)
    left = np.where(candidates < 0, np.inf, away)
    rows, chosen = np.arange(len(of)), np.full((len(of), degree), -1)
    for n in range(degree):
        best = left.argmin(axis=1)
        some = np.isfinite(left[rows, best])
        if not some.any():
            break
        chosen[some, n] = candidates[rows, best][some]
        left[slack ** 2 * between[rows, best] <= away] = np.inf
        left[rows, best] = np.inf
    return chosen


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM,
                slack: float = SLACK) -> tuple[np.ndarray, int]:
    """Edges of each point (-1: none) and the point where searches start."""
    n = len(points)
    start = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    random = np.random.default_rng(0)
    edges = random.integers(0, n, (n, degree // 2)) if n > 1 else np.full((n, 1), -1)
    edges = np.concatenate([edges, np.full((n, degree - edges.shape[1]), -1)], axis=1)
    for batch in np.array_split(random.permutation(n), math.ceil(n / BATCH)):
        near, _, met = beam_search(points, edges, start, points[batch], beam)
        edges[batch] = robust_prune(points, batch, np.concatenate([near, met, edges[batch]], 1),
                                    degree, slack)
        # each new edge also leads back; a full list is pruned again
        source = np.repeat(batch, degree)
        target = edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        heads, first, counts = np.unique(target, return_index=True, return_counts=True)
        for some in np.array_split(np.argsort(counts, kind="stable"), math.ceil(len(heads) / 256)):
            back = np.full((len(some), counts[some].max()), -1)
            row = np.repeat(np.arange(len(some)), counts[some])
            nth = np.arange(len(row)) - np.repeat(np.cumsum(counts[some]) - counts[some],
                                                  counts[some])
            back[row, nth] = source[first[some][row] + nth]
            edges[heads[some]] = robust_prune(points, heads[some], np.concatenate(
                [edges[heads[some]], back], 1), degree, slack)
    return edges, start


def graph_index(distinct: DataFrame) -> tuple[DataFrame, int]:
    """Graphs over distinct vectors (vector, ids), as a table, and the number of shards."""
    shards = max(1, math.ceil(distinct.count() / SHARD_VECTORS))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(rows["vector"])
        edges, start = build_graph(points / scale_of(points))
        return rows.assign(edges=list(edges.astype(np.int32)), node=np.arange(len(rows)),
                           start=start)

    placed = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    return staged(placed.groupBy("shard").applyInPandas(
        build, "vector array<double>, ids array<long>, shard int, edges array<int>, node int, "
               "start int"), "vector-graphs"), shards


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int, id_column: str = "vec_id",
                       vector_column: str = "embedding", beam: int = BEAM) -> DataFrame:
    """The ``k`` nearest rows found for each query row: (query_id, rank, id, score).

    ``score`` is the Euclidean distance in double precision; equal ones go by the smaller id.
    ``is_query`` is a condition on the rows.  Null, empty, zero and non-finite vectors take no
    part; equal vectors are indexed once and all found.  With fewer than ``k`` other rows all
    are returned, and an empty table gives an empty result.  All vectors must have one length.
    """
    clean = rows.select(F.col(id_column).cast("long").alias("id"),
                        F.col(vector_column).cast("array<double>").alias("vector"),
                        is_query.alias("asks")) \
        .where(vectors.usable("vector") & F.exists("vector", lambda x: x != 0))
    distinct = staged(vectors.distinct_vectors(clean, k + 1), "distinct-vectors")
    index, shards = graph_index(distinct)
    asking = staged(clean.where("asks").join(
        distinct.select("vector", F.col("ids")[0].alias("query")), "vector"), "vector-queries")

    def search(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or asked.empty:
            return pd.DataFrame({"query": [], "ids": [], "score": []})
        shard = shard.sort_values("node", ignore_index=True)
        points, wanted = np.stack(shard["vector"]), np.stack(asked["vector"])
        scale = scale_of(points, wanted)
        points, wanted, edges = points / scale, wanted / scale, np.stack(shard["edges"])
        found = []
        for at in range(0, len(asked), BATCH):
            some = wanted[at:at + BATCH]
            near, _, _ = beam_search(points, edges, int(shard["start"].iat[0]), some, max(beam, k + 1))
            away = np.sqrt(((points[near] - some[:, None]) ** 2).sum(axis=2))
            away[near < 0] = np.inf
            # one more than asked for, as one can be the query's own row, and all that are as near
            last = np.partition(away, k, axis=1)[:, k:k + 1]
            row, place = np.nonzero((near >= 0) & (away <= last))
            found.append(pd.DataFrame({
                "query": asked["query"].to_numpy()[at + row],
                "ids": shard["ids"].to_numpy()[near[row, place]], "score": away[row, place] * scale}))
        return pd.concat(found)

    queries = staged(asking.select("query", "vector").dropDuplicates(["query"]), "vectors-asked")
    found = vectors.best_by_shard(index, vectors.everywhere(queries, shards), queries.count(),
                                  search, "double")
    return vectors.merged(found, asking, k, F.col("score").asc())

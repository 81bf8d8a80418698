"""Near duplicates by SimHash fingerprints and a self-join of their binary trie.

Fingerprints that differ in a few bits are found by walking the trie of all distinct
fingerprints in pairs of nodes: each step adds the bits in which the two paths differ, and a
pair that is over the limit ends there with everything below it.  The top of the trie
deals the pairs out to tasks.  A task returns a spanning forest of the links it finds, so a
dense group of fingerprints costs as many rows as it has members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.llm.components import connected_components
from loadgate.llm.shared import staged

SUBTRIE = 8192
PAIRS_AT_ONCE = 1 << 20
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's shingles.

    Words are runs without ASCII white space, A-Z in lower case.  With fewer words than a
    shingle takes, the whole sequence is hashed; without words the result is 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:len(words) - shingle + 1].tolist()
    ends = ends[shingle - 1:].tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in
                           zip(starts[at:at + HASHES_AT_ONCE], ends[at:at + HASHES_AT_ONCE])],
                          "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (votes * 2 > len(starts)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(text, shingle: int):
    """Column of fingerprints (signed 64-bit) of a text column."""
    return F.pandas_udf(lambda texts: pd.Series([fingerprint(t, shingle) for t in texts],
                                                dtype="int64"), "long")(text)


def _root(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := parent[nodes], nodes):
        nodes = up
    return nodes


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of each a and b; the smallest member stays the root."""
    while len(a):
        a, b = _root(parent, a), _root(parent, b)
        apart = a != b
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(parent, a, b)


def trie_links(prints: np.ndarray, limit: int, split: int | None = None) \
        -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between sorted distinct fingerprints.

    With ``split``, only links between the first ``split`` and the others are searched (each
    part sorted).  Returns two arrays of positions.
    """
    n, parent = len(prints), np.arange(len(prints))
    whole = (0, n, 0, n) if split is None else (0, split, split, n)
    waiting = [(63, np.array([whole]), np.zeros(1, np.int64))]
    while waiting:
        bit, pairs, apart = waiting.pop()
        if len(pairs) > PAIRS_AT_ONCE:  # the rest waits, so memory stays bounded
            half = len(pairs) // 2
            waiting += [(bit, pairs[half:], apart[half:]), (bit, pairs[:half], apart[:half])]
            continue
        sizes = pairs[:, [1, 3]] - pairs[:, [0, 2]]
        small = (sizes.prod(axis=1) <= 4) | (bit < 0)
        if small.any():
            few, counts = pairs[small], sizes[small].prod(axis=1)
            of = np.repeat(np.arange(len(few)), counts)
            nth = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
            width = sizes[small][of, 1]
            a, b = few[of, 0] + nth // width, few[of, 2] + nth % width
            near = np.bitwise_count(prints[a] ^ prints[b]) <= limit
            _unite(parent, a[near], b[near])
            pairs, apart = pairs[~small], apart[~small]
        if not len(pairs):
            continue
        # where the next bit turns from 0 to 1 inside each node
        middle = np.stack([_turn(prints, pairs[:, i], pairs[:, i + 1], bit) for i in (0, 2)], 1)
        a = [(pairs[:, 0], middle[:, 0]), (middle[:, 0], pairs[:, 1])]
        b = [(pairs[:, 2], middle[:, 1]), (middle[:, 1], pairs[:, 3])]
        own = (pairs[:, 0] == pairs[:, 2]) & (pairs[:, 1] == pairs[:, 3])
        below, costs = [], []
        for i in (0, 1):
            for j in (0, 1):
                cost = apart + (i != j)
                go = (cost <= limit) & (a[i][0] < a[i][1]) & (b[j][0] < b[j][1])
                if i > j:
                    go &= ~own  # of a node paired with itself, 0-1 holds all of 1-0
                below.append(np.stack([*a[i], *b[j]], 1)[go])
                costs.append(cost[go])
        waiting.append((bit - 1, np.concatenate(below), np.concatenate(costs)))
    roots = _root(parent, np.arange(n))
    linked = np.flatnonzero(roots != np.arange(n))
    return linked, roots[linked]


def _turn(prints: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
    """First position in each sorted range whose ``bit`` is set (the range's end if none)."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        one = np.zeros(len(low), bool)
        one[open_] = (prints[middle[open_]] >> np.uint64(bit)) & np.uint64(1) == 1
        high = np.where(open_ & one, middle, high)
        low = np.where(open_ & ~one, middle + 1, low)
    return low


def link_fingerprints(prints: DataFrame, limit: int) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (column ``fingerprint``) at most
    ``limit`` bits apart: enough of them to connect all that are linked."""
    depth = max(0, math.ceil(math.log2(max(1, prints.count()) / SUBTRIE)))
    # A subtrie meets itself and those whose path differs in few bits.
    masks = [sum(1 << i for i in flips) for k in range(min(limit, depth) + 1)
             for flips in combinations(range(depth), k)]
    path = F.shiftrightunsigned("fingerprint", 64 - depth) if depth else F.lit(0).cast("long")
    met = prints.select("fingerprint", path.alias("path"),
                        F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask")) \
        .select("fingerprint", "mask", F.least("path", F.col("path").bitwiseXOR(F.col("mask")))
                .alias("low"), "path")

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        first = (rows["path"] == rows["low"]).to_numpy()
        values = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
        parts = [np.sort(values[first]), np.sort(values[~first])]
        prints = np.concatenate(parts)
        own = rows["mask"].iat[0] == 0
        a, b = trie_links(prints, limit, None if own else len(parts[0]))
        return pd.DataFrame({"a": prints[a].view(np.int64), "b": prints[b].view(np.int64)})

    return met.groupBy("low", "mask").applyInPandas(search, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int, limit: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Group texts whose fingerprints are linked: (doc_id, fingerprint, component_id).

    Two fingerprints are linked if they differ in at most ``limit`` bits; component_id is the
    smallest id in the group.  Null and empty texts have fingerprint 0 and are linked like
    any other; repeated rows are all returned; an empty table gives an empty result.  Other
    columns are not read.
    """
    marked = staged(documents.select(F.col(id_column).alias("doc_id"),
                                     fingerprints(F.col(text_column), shingle)
                                     .alias("fingerprint")), "fingerprints")
    prints = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                    "distinct-fingerprints")
    linked = connected_components(link_fingerprints(prints, limit)) \
        .withColumnRenamed("node", "fingerprint")
    rooted = staged(prints.join(linked, "fingerprint", "left")
                    .withColumn("root", F.coalesce("root", "fingerprint")), "rooted-fingerprints")
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(groups, "root").select("fingerprint", "component_id"),
                       "fingerprint").select("doc_id", "fingerprint", "component_id")

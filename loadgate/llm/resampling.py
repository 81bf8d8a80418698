"""Draw documents that look like a target collection.

Every word and pair of neighbouring words counts in a bucket.  A bucket's gain says how much
more often the target collection uses it than the documents do.  A document's weight is its mean
gain; noise from its id turns the highest scores into a random draw in proportion to weights.

The n-grams of a batch meet in an open-addressed table with one slot for each different n-gram,
so buckets are worked out once for each.  Every occurrence gets its bucket, and later its gain,
through its slot.  Texts are read once: their buckets are stored until all gains are known.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgate.llm.shared import numbered, staged
from loadgate.llm.words import ascii_lower_words, slices

BUCKETS = 10_000
BYTES_AT_ONCE, WORDS_AT_ONCE = 1 << 20, 1 << 17


def intern(grams: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each n-gram's slot, and each slot's bucket and number of n-grams."""
    from xxhash import xxh64_intdigest

    names = np.array(grams, dtype=object)
    keys = np.fromiter(map(xxh64_intdigest, grams), np.uint64, len(grams))
    size = 1 << (2 * len(grams) - 1).bit_length()
    holder = np.full(size, -1, np.int32)  # the n-gram that a slot stands for
    slots = (keys & np.uint64(size - 1)).astype(np.int32)
    left = np.arange(len(grams), dtype=np.int32)
    while len(left):
        wanted = slots[left]
        free = holder[wanted] < 0
        holder[wanted[free]] = left[free]  # of several n-grams the last one gets the slot
        there = holder[wanted]
        same = there == left
        other = np.flatnonzero(~same)
        other = other[keys[there[other]] == keys[left[other]]]
        # equal keys can be of different bytes
        same[other] = names[there[other]] == names[left[other]]
        left = left[~same]
        slots[left] = (slots[left] + 1) & (size - 1)
    used = np.flatnonzero(holder >= 0)
    buckets = np.zeros(size, np.uint16)
    buckets[used] = [crc % BUCKETS for crc in map(zlib.crc32, names[holder[used]])]
    return slots, buckets, np.bincount(slots, minlength=size)


def features(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Words and word pairs of texts in blocks: the text each is of, then what ``intern`` gives."""
    words = [ascii_lower_words(text) for text in texts]
    owner = np.repeat(np.arange(len(words)), list(map(len, words)))
    words = list(chain.from_iterable(words))
    for at in range(0, len(words), WORDS_AT_ONCE):
        block, own = words[at:at + WORDS_AT_ONCE + 1], owner[at:at + WORDS_AT_ONCE + 1]
        joined = own[:-1] == own[1:]
        pairs = list(compress(map(b" ".join, zip(block, block[1:])), joined.tolist()))
        yield (np.append(own[:WORDS_AT_ONCE], own[:-1][joined]),
               *intern(block[:WORDS_AT_ONCE] + pairs))


def bucketed(texts: DataFrame) -> DataFrame:
    """Each text's features as bucket numbers, and a row with the counts of each task.

    ``texts`` has id and text.  A text's row has its id and its features as unsigned 16-bit
    numbers; a row of counts says how many features of its task each bucket holds.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            sizes = batch["text"].map(len, na_action="ignore").fillna(0).to_numpy(np.int64)
            for part in slices(sizes, BYTES_AT_ONCE):
                rows, owners, held = batch.iloc[part], [np.empty(0, int)], [np.empty(0, np.uint16)]
                for owner, slots, buckets, counts in features(rows["text"].tolist()):
                    total += np.bincount(buckets, counts, BUCKETS).astype(np.int64)
                    owners.append(owner)
                    held.append(buckets[slots])
                owner = np.concatenate(owners)
                of_text = np.concatenate(held)[np.argsort(owner, kind="stable")].astype("<u2")
                ends = np.cumsum(np.bincount(owner, minlength=len(rows)))
                yield pd.DataFrame({"id": rows["id"].astype("Int64"), "counts": None,
                                    "features": [x.tobytes() for x in np.split(of_text, ends[:-1])]})
        yield pd.DataFrame({"id": pd.array([None], "Int64"), "counts": [total], "features": [None]})

    return texts.select("id", F.col("text").cast("binary").alias("text")) \
        .mapInPandas(each, "id long, features binary, counts array<long>")


def bucket_counts(rows: DataFrame) -> np.ndarray:
    """How many features of all texts each bucket holds, from what ``bucketed`` gives."""
    sums = rows.where("counts is not null").select(F.posexplode("counts").alias("bucket", "n")) \
        .groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in sums.collect():  # one row for each bucket
        counts[row["bucket"]] = row["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more often the target uses each bucket, rounded down."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())])


def mean_gain(features: Column, gain: np.ndarray) -> Column:
    """The mean gain of a text's features, rounded down; 0 without any."""

    def each(texts: pd.Series) -> pd.Series:
        ends = np.append(0, np.cumsum(texts.map(len).to_numpy()) // 2)
        sums = np.append(0, np.cumsum(gain[np.frombuffer(b"".join(texts), "<u2")]))[ends]
        return pd.Series(np.diff(sums) // np.maximum(np.diff(ends), 1))

    return F.pandas_udf(each, "long")(features)


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20,
             seed: int = 7, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, like ``target`` texts.

    Returns a row for each document: its id, n_features, weight, score and, for those drawn,
    rank (1 for the highest score; equal scores go to the smaller id).  ``target`` has a column
    text.  Null and empty texts have no features and weight 0.  A null id draws its noise like an
    empty one and comes first; rows that share an id share their noise and are ranked in any
    order where they have equal scores.  Without documents the result is empty, and without
    target texts every bucket counts as unused there.  Other columns are not read.
    """
    texts = staged(bucketed(documents.select(F.col(id_column).cast("long").alias("id"),
                                             F.col(text_column).alias("text"))), "resampling-features")
    gain = gains(bucket_counts(texts), bucket_counts(bucketed(target.select(
        F.lit(0).cast("long").alias("id"), "text"))))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(
        F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))
    scored = texts.where("features is not null") \
        .select("id", (F.octet_length("features") / 2).cast("long").alias("n_features"),
                mean_gain(F.col("features"), gain).alias("weight")) \
        .select("*", (F.col("weight") + noise).alias("score"),
                # n words make 2 n - 1 features
                (F.col("n_features") >= 2 * min_words - 1).alias("long_enough"))
    scored = staged(scored, "resampling-scores")
    size = scored.where("long_enough").count() * percent // 100
    order = [F.col("long_enough").desc(), F.col("score").desc(), F.col("id")]
    return numbered(scored, order, "place", "resampling-order") \
        .select(F.col("id").alias(id_column), "n_features", "weight", "score",
                F.when(F.col("place") < size, F.col("place") + 1).alias("rank"))

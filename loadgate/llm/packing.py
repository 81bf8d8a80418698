"""Pack documents into token windows together with documents that share their words.

Texts are tokenized once.  Documents are sorted by their most telling token, so that likely
neighbours meet, and cut into shards.  Each shard has an inverted index with BM25 weights,
whose document frequencies cover the whole corpus.  The first unused document opens a window;
the index returns the unused documents closest to it, and they fill the window in that order.
The last one is cut where the window is full and its rest goes back into the shard.

A document's neighbours come from its own shard alone.  Near copies nearly always share one; of
documents that only treat the same subject, most lie in others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.llm.shared import staged
from loadgate.llm.tokens import ChunkEncoder

SHARD_DOCUMENTS = 1024  # each has less than a window of ids here
WINDOWS_AT_ONCE = 1024
SATURATION, LENGTH_SHARE = 1.2, 0.75  # the usual k1 and b of BM25
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


def _tokenized(documents: DataFrame, tokenizer: str, end_id: int, spell_special: bool) -> DataFrame:
    """A row (doc_id, ids, telling) for each document, and one (frequencies) for each task."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.of(tokenizer, spell_special)
        size = max(encoder.vocabulary, end_id + 1)
        kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        # tokens are numbered in the order of their merges, so larger ids are rarer
        telling = np.random.default_rng(0).exponential(size=size) / np.arange(1, size + 1)
        telling[end_id] = np.inf
        frequencies, last = np.zeros((2, size), np.int64)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                ids, counts = encoder.encode(rows["text"].fill_null("").to_pylist())
                ids = np.insert(ids, np.cumsum(counts), end_id).astype(kind)
                counts = counts + 1
                ends = np.cumsum(counts)
                each = np.split(ids, ends[:-1])
                for own in each:
                    place = np.arange(len(own))
                    last[own] = place  # of equal ids one place stays
                    frequencies[own[last[own] == place]] += 1
                yield pa.record_batch({
                    "doc_id": rows["id"], "telling": np.minimum.reduceat(telling[ids], ends - counts),
                    "ids": pa.array([own.tobytes() for own in each], pa.binary()), "tokens": counts,
                    "frequencies": pa.nulls(len(rows), pa.list_(pa.int64()))})
        yield pa.record_batch({
            "doc_id": pa.nulls(1, pa.int64()), "telling": pa.nulls(1, pa.float64()),
            "ids": pa.nulls(1, pa.binary()), "tokens": np.zeros(1, np.int64),
            "frequencies": pa.array([frequencies], pa.list_(pa.int64()))})

    return staged(documents.mapInArrow(encode, "doc_id long, telling double, ids binary, "
                                       "tokens long, frequencies array<long>"), "packing-tokens")


class Shard:
    """BM25 index of pieces of documents, from which windows take what they use."""

    def __init__(self, pieces: list[list], idf: np.ndarray, mean_length: float):
        self.pieces = pieces  # [doc_id, ids, start, all ids of the document]
        lengths = np.array([len(p[1]) for p in pieces])
        size = len(idf)
        keys, often = np.unique(np.repeat(np.arange(len(pieces)), lengths) * size
                                + np.concatenate([p[1] for p in pieces]), return_counts=True)
        owner, term = np.divmod(keys, size)
        norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * lengths / mean_length)
        weight = (idf[term] * often * (SATURATION + 1) / (often + norm[owner])).astype(np.float32)
        # Lists of tokens that many pieces hold are kept as columns and scored all at once.
        held = np.bincount(term, minlength=size)
        wide = held * 8 > len(pieces)
        column = np.cumsum(wide) - 1
        columns = np.zeros((len(pieces), int(wide.sum())), np.float32)
        of_wide = wide[term]
        columns[owner[of_wide], column[term[of_wide]]] = weight[of_wide]
        self.scores = (columns > 0).astype(np.float32) @ columns.T
        owner, term, weight = owner[~of_wide], term[~of_wide], weight[~of_wide]
        self.terms = np.split(term, np.searchsorted(owner, np.arange(1, len(pieces))))
        by_term = np.argsort(term, kind="stable")
        self.owner, self.weight = owner[by_term], weight[by_term]
        self.first = np.searchsorted(term[by_term], np.arange(size + 1))
        self.unused = np.ones(len(pieces), bool)

    def neighbours(self, seed: int) -> np.ndarray:
        """Unused pieces, those that share the most telling tokens with the seed first."""
        low, high = self.first[self.terms[seed]], self.first[self.terms[seed] + 1]
        counts = high - low
        at = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        scores = self.scores[seed] + np.bincount(self.owner[at], self.weight[at],
                                                 len(self.pieces))
        left = np.flatnonzero(self.unused)
        return left[np.argsort(-scores[left], kind="stable")]

    def windows(self, size: int) -> Iterator[list[list]]:
        """Full windows, then one with what is left."""
        for seed in range(len(self.pieces)):
            while self.unused[seed]:
                window, room = [], size
                self.unused[seed] = False
                for piece in [seed, *(self.neighbours(seed) if len(self.pieces[seed][1]) < size
                                      else ())]:
                    doc_id, ids, start, total = self.pieces[piece]
                    window.append([doc_id, ids[:room], start, total])
                    self.unused[piece] = len(ids) > room
                    if len(ids) > room:
                        self.pieces[piece] = [doc_id, ids[room:], start + room, total]
                    room -= len(window[-1][1])
                    if not room:
                        break
                yield window


def pack(documents: DataFrame, tokenizer: str, end_id: int, size: int = 2048,
         id_column: str = "doc_id", text_column: str = "text", spell_special: bool = False) -> DataFrame:
    """Pack whole texts into sequences of at most ``size`` ids.

    Returns a row for each piece of a document: doc_id, start (ids of the document before it),
    length, doc_tokens (all ids of the document, ``end_id`` included), sequence_id, offset in the
    sequence, and ids as little-endian unsigned 32-bit integers.  Only the last sequence of a
    task is not full.  Null and empty texts are packed as their ``end_id`` alone, repeated rows
    and null ids each count, an empty table gives an empty result, and other columns are not read.
    With ``spell_special`` the names of special tokens in texts are text like any other.
    """
    tokens = _tokenized(documents.select(F.col(id_column).cast("long").alias("id"),
                                         F.col(text_column).alias("text")), tokenizer, end_id,
                        spell_special)
    texts = tokens.where("ids is not null")
    stats = texts.agg(F.count("*").alias("n"), F.avg("tokens").alias("mean")).first()
    # one number for each entry of the vocabulary
    held = tokens.where("frequencies is not null") \
        .select(F.posexplode("frequencies").alias("token", "n")).where("n > 0") \
        .groupBy("token").agg(F.sum("n").alias("n")).collect()
    frequencies = np.zeros(max([r["token"] for r in held], default=0) + 1)
    for row in held:
        frequencies[row["token"]] = row["n"]
    idf = np.log(1 + (stats["n"] - frequencies + 0.5) / (frequencies + 0.5)).astype(np.float32)
    mean = float(min(stats["mean"] or 1, size))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence, pieces, fresh, full = TaskContext.get().partitionId() << 33, [], 0, []

        def rows(windows: list[list[list]]) -> pd.DataFrame:
            nonlocal sequence
            out = []
            for window in windows:
                offset = 0
                for doc_id, ids, start, total in window:
                    out.append((doc_id, start, len(ids), total, sequence, offset,
                                ids.astype("<u4").tobytes()))
                    offset += len(ids)
                sequence += 1
            return pd.DataFrame(out, columns=[c.split(" ")[0] for c in PIECES.split(", ")]) \
                .astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, data, n in zip(batch["doc_id"].astype(object), batch["ids"],
                                       batch["tokens"]):
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                ids, whole = np.frombuffer(data, f"<u{len(data) // n}"), n // size * size
                for start in range(0, whole, size):  # these need no neighbours
                    full.append([[doc_id, ids[start:start + size], start, n]])
                    if len(full) == WINDOWS_AT_ONCE:
                        yield rows(full)
                        full = []
                if whole < n:
                    pieces.append([doc_id, ids[whole:].astype(np.int64), whole, n])
                    fresh += 1
                if fresh == SHARD_DOCUMENTS:
                    windows = list(Shard(pieces, idf, mean).windows(size))
                    pieces, fresh = windows.pop(), 0  # may not be full: it goes on with the next shard
                    yield rows(windows)
        if pieces:
            full += Shard(pieces, idf, mean).windows(size)
        if full:
            yield rows(full)

    return texts.drop("frequencies").repartitionByRange("telling", "doc_id") \
        .sortWithinPartitions("telling", "doc_id").mapInPandas(fill, PIECES)

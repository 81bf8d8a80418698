"""Token ids in files of patched frame-of-reference blocks.

A file holds the ids of a run of documents one after another, in blocks of 128:

* block: minimum (4 bytes), bit width (1), number of exceptions (1), the ids less
  the minimum packed at that width, then the exceptions' positions (1 byte each) and
  full differences (4 bytes each).  The width is the one that holds 90 % of the block.
* then: the start of each block (8 bytes each), and for each document its id (8 bytes,
  zero if null), whether it has one (1) and its number of ids (8);
* last: five 8-byte numbers (blocks, ids, documents, where the starts begin, format mark).

All numbers are little-endian.  The last block repeats its last id to reach 128.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadgate.llm.shared import file_system, staged
from loadgate.llm.tokens import ChunkEncoder
from loadgate.session import scratch_path

BLOCK = 128
HEAD = 6
PERCENTILE = 0.9
MARK = 0x31524F46504B4F54
BLOCKS_AT_ONCE = 2048


def encode_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of whole blocks of ids, and each block's number of bytes."""
    values = ids.reshape(-1, BLOCK)
    low = values.min(axis=1)
    rest = values - low[:, None]
    rank = int(np.ceil(PERCENTILE * BLOCK)) - 1
    widths = np.frexp(np.partition(rest, rank, axis=1)[:, rank].astype(float))[1]
    patched = rest >> widths[:, None].astype(np.uint32) > 0
    exceptions = patched.sum(axis=1)
    sizes = HEAD + widths * (BLOCK // 8) + exceptions * 5
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)
    out[starts[:, None] + np.arange(4)] = low.astype("<u4").view(np.uint8).reshape(-1, 4)
    out[starts + 4], out[starts + 5] = widths, exceptions
    for width in np.unique(widths[widths > 0]):
        mine = np.flatnonzero(widths == width)
        kind = "<u2" if width <= 16 else "<u4"
        bits = np.unpackbits(rest[mine].astype(kind).view(np.uint8).ravel(), bitorder="little")
        bits = bits.reshape(len(mine) * BLOCK, -1)[:, :width]
        packed = np.packbits(bits.ravel(), bitorder="little").reshape(len(mine), -1)
        out[starts[mine][:, None] + HEAD + np.arange(packed.shape[1])] = packed
    block, place = np.nonzero(patched)
    nth = np.arange(len(block)) - (np.cumsum(exceptions) - exceptions)[block]
    lists = (starts + HEAD + widths * (BLOCK // 8))[block]
    out[lists + nth] = place
    out[(lists + exceptions[block] + 4 * nth)[:, None] + np.arange(4)] = \
        rest[block, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    return out, sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Ids of the blocks that begin at ``starts`` in ``data``."""
    low = data[starts[:, None] + np.arange(4)].view("<u4").ravel()
    widths, exceptions = data[starts + 4].astype(np.int64), data[starts + 5].astype(np.int64)
    rest = np.zeros((len(starts), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        mine = np.flatnonzero(widths == width)
        packed = data[starts[mine][:, None] + HEAD + np.arange(width * (BLOCK // 8))]
        bits = np.unpackbits(packed.ravel(), bitorder="little").reshape(-1, width)
        kind = "<u2" if width <= 16 else "<u4"
        whole = np.zeros((len(bits), 8 * np.dtype(kind).itemsize), np.uint8)
        whole[:, :width] = bits
        rest[mine] = np.packbits(whole.ravel(), bitorder="little").view(kind).reshape(-1, BLOCK)
    block = np.repeat(np.arange(len(starts)), exceptions)
    nth = np.arange(len(block)) - (np.cumsum(exceptions) - exceptions)[block]
    lists = (starts + HEAD + widths * (BLOCK // 8))[block]
    rest[block, data[lists + nth]] = \
        data[(lists + exceptions[block] + 4 * nth)[:, None] + np.arange(4)].view("<u4").ravel()
    return (rest + low[:, None]).ravel()


class TokenFile:
    """Writes one file; ids wait until they fill a block."""

    def __init__(self, folder: str, name: str):
        files, path = file_system(folder)
        files.create_dir(path, recursive=True)
        self.out = files.open_output_stream(f"{path}/{name}")
        self.wait = np.empty(0, np.uint32)
        self.sizes, self.documents, self.total = [], [], 0

    def add(self, doc_ids: pd.Series, ids: np.ndarray, counts: np.ndarray) -> None:
        self.documents.append((doc_ids.fillna(0).to_numpy(np.int64),
                               doc_ids.notna().to_numpy(), counts))
        self.total += len(ids)
        ids = np.concatenate([self.wait, ids])
        whole = len(ids) // BLOCK * BLOCK
        self._write(ids[:whole])
        self.wait = ids[whole:]

    def _write(self, ids: np.ndarray) -> None:
        for at in range(0, len(ids), BLOCK * BLOCKS_AT_ONCE):
            data, sizes = encode_blocks(ids[at:at + BLOCK * BLOCKS_AT_ONCE])
            self.out.write(data.tobytes())
            self.sizes.append(sizes)

    def close(self) -> None:
        if len(self.wait):
            self._write(np.pad(self.wait, (0, BLOCK - len(self.wait)), mode="edge"))
        sizes = np.concatenate([np.empty(0, np.int64), *self.sizes])
        names, given, counts = (np.concatenate(x) for x in zip(*self.documents))
        for part in ((np.cumsum(sizes) - sizes).astype("<u8"), names.astype("<i8"),
                     given.astype(np.uint8), counts.astype("<u8"),
                     np.array([len(sizes), self.total, len(names), sizes.sum(), MARK], "<u8")):
            self.out.write(part.tobytes())
        self.out.close()


def read_file(folder: str, name: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and token ids, in the file's order."""
    files, path = file_system(folder)
    with files.open_input_file(f"{path}/{name}") as file:
        end = file.size()
        blocks, _, documents, index, mark = np.frombuffer(file.read_at(40, end - 40), "<u8") \
            .astype(np.int64).tolist()
        if mark != MARK:
            raise ValueError(f"{name} is not a token file")
        tail = file.read_at(end - 40 - index, index)
        starts = np.append(np.frombuffer(tail, "<u8", blocks), index).astype(np.int64)
        names = np.frombuffer(tail, "<i8", documents, 8 * blocks)
        given = np.frombuffer(tail, np.uint8, documents, 8 * (blocks + documents))
        counts = np.frombuffer(tail, "<u8", documents, 8 * (blocks + documents) + documents)
        ready, block = np.empty(0, np.uint32), 0
        for doc_id, known, count in zip(names.tolist(), given.tolist(), counts.tolist()):
            parts, have = [ready], len(ready)
            while have < count:
                upto = min(block + BLOCKS_AT_ONCE, blocks)
                data = np.frombuffer(file.read_at(int(starts[upto] - starts[block]),
                                                  int(starts[block])), np.uint8)
                parts.append(decode_blocks(data, starts[block:upto] - starts[block]))
                have, block = have + len(parts[-1]), upto
            ready = np.concatenate(parts) if len(parts) > 1 else ready
            yield (doc_id if known else None), ready[:count]
            ready = ready[count:]


def write_tokens(documents: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id",
                 text_column: str = "text", folder: str | None = None,
                 spell_special: bool = False) -> DataFrame:
    """Tokenize texts and write them as token files in ascending order of their ids.

    Returns the list of files (part, folder, file, documents, ids, start), where ``start``
    counts the ids in all earlier files.  Each text's ids are followed by ``end_id``.  A null
    text counts as empty, null document ids come first, repeated rows are all written (rows
    that share an id in no set order), and an empty table gives no files.  Other columns are
    not read.  A file that a lost task left behind is in no list.  With ``spell_special`` the
    names of special tokens in texts are text like any other.
    """
    spark = documents.sparkSession
    folder = folder or scratch_path(spark, "token-files")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, file, documents = ChunkEncoder.of(tokenizer, spell_special), None, 0
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}.tokens"
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at:at + 1000]
                ids, counts = encoder.encode(rows["text"].fillna("").tolist())
                file = file or TokenFile(folder, name)
                file.add(rows["id"], np.insert(ids, np.cumsum(counts), end_id), counts + 1)
                documents += len(rows)
        if file:
            file.close()
            yield pd.DataFrame({"part": [part], "folder": [folder], "file": [name],
                                "documents": [documents], "ids": [file.total]})

    ordered = documents.select(F.col(id_column).cast("long").alias("id"),
                               F.col(text_column).alias("text")) \
        .repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id")
    files = staged(ordered.mapInPandas(
        write, "part int, folder string, file string, documents long, ids long"), "token-list")
    # one row for each file, so one task can number them
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))


def read_tokens(files: DataFrame, file_count: int) -> DataFrame:
    """Read token files back: doc_id, start (ids of all earlier documents), n_tokens, and ids
    as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                start, rows, held = row.start, [], 0
                for doc_id, ids in read_file(row.folder, row.file):
                    rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                    start, held = start + len(ids), held + len(ids)
                    if held > 1 << 21:
                        yield frame(rows)
                        rows, held = [], 0
                if rows:
                    yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids"])
        return out.astype({"doc_id": "Int64"})

    return files.repartitionByRange(max(1, file_count), "part") \
        .mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")

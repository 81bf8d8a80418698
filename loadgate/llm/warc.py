"""Web archives in which equal payloads are stored once.

Records are grouped by the digest of their payload.  One response of each group keeps the
payload; the others become revisit records that refer to it.  All get fresh headers, and each
record is a gzip member of its own, as archive readers expect.
"""

from __future__ import annotations

import gzip
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadgate.llm.shared import file_system, staged
from loadgate.session import scratch_path

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 1 << 30
FILES = "folder string, file string, records long, bytes long"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long")
NO_ID = -(1 << 63)  # stands for a null page_id in the archives
WHOLE = {"page_id": "Int64", "refers_to": "Int64"}


def _digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _record(row, date: str) -> bytes:
    """One record: its headers, then the HTTP headers, then the payload if it is kept here."""
    payload = bytes(row.payload)
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    own = row.page_id == row.kept_page and row.copy == 1
    block = http + payload if own else http
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if own else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{row.page_id}:{row.copy}>",
        f"WARC-Target-URI: {quote(row.url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if not own:
        headers += [f"WARC-Profile: {PROFILE}",
                    f"WARC-Refers-To: <urn:page:{row.kept_page}:1>"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z",
                   folder: str | None = None) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html); returns the list of files.

    Of the rows with equal payloads the one with the largest page_id keeps it.  A null html is
    an empty payload and is treated like any other; rows that repeat a page_id are records of
    their own, of which one can keep the payload.  A null page_id comes after all others and
    is null again when it is read.  Other columns are not read, and an empty
    table gives no files.  A file that a lost task left behind is in no list.
    """
    folder = folder or scratch_path(pages.sparkSession, "archives")
    rows = pages.select(
        F.coalesce(F.col("page_id").cast("long"), F.lit(NO_ID)).alias("page_id"), F.col("url"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")) \
        .withColumn("digest", F.sha1("payload")) \
        .withColumn("copy", F.row_number().over(
            Window.partitionBy("page_id", "digest").orderBy("url")))
    # Only headers meet by digest.  Payloads move once, to the headers of their own page.
    headers = rows.select("digest", "page_id").distinct()
    kept = headers.groupBy("digest").agg(F.max("page_id").alias("kept_page"))
    resolved = rows.join(headers.join(kept, "digest"), ["page_id", "digest"])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, done = None, []
        for batch in batches:
            for row in batch.itertuples():
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    files, path = file_system(folder)
                    files.create_dir(path, recursive=True)
                    out, records = files.open_output_stream(f"{path}/{name}", compression=None), 0
                out.write(gzip.compress(_record(row, date), 6, mtime=0))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    done.append((folder, name, records, out.tell()))
                    out = out.close()
        if out is not None:
            done.append((folder, name, records, out.tell()))
            out.close()
        yield pd.DataFrame(done, columns=["folder", "file", "records", "bytes"])

    return staged(resolved.mapInPandas(write, FILES), "archive-list")


def _headers(stream) -> dict[bytes, bytes]:
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.partition(b":")
        found[name.lower()] = value.strip()
    return found


def _page(record_id: bytes) -> int | None:
    page = int(record_id.split(b":")[2])
    return None if page == NO_ID else page


def read_archives(files: DataFrame, file_count: int) -> DataFrame:
    """Read every record of the listed archives.

    A response's length and digest come from the payload that is read; a revisit's come from
    its headers, which describe the payload it refers to.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split(" ")[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for row in batch.itertuples():
                system, path = file_system(row.folder)
                rows = []
                with system.open_input_file(f"{path}/{row.file}") as raw, gzip.open(raw) as stream:
                    while stream.readline():
                        warc, http = _headers(stream), None
                        stream.readline()
                        http = _headers(stream)
                        size = int(http[b"content-length"])
                        digest = warc[b"warc-payload-digest"].decode().removeprefix("sha1:")
                        revisit = warc[b"warc-type"] == b"revisit"
                        if not revisit:
                            payload = stream.read(size)
                            size, digest = len(payload), _digest(payload)
                        stream.readline(), stream.readline()
                        rows.append((_page(warc[b"warc-record-id"]),
                                     warc[b"warc-target-uri"].decode(), size, digest,
                                     warc[b"warc-type"].decode(),
                                     _page(warc[b"warc-refers-to"]) if revisit else None))
                        if len(rows) == 10000:
                            yield pd.DataFrame(rows, columns=columns).astype(WHOLE)
                            rows = []
                yield pd.DataFrame(rows, columns=columns).astype(WHOLE)

    return files.repartitionByRange(max(1, file_count), "file").mapInPandas(read, RECORDS)

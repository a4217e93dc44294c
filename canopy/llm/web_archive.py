"""Write web pages to WARC files in parallel, and read them back.

Records are sorted by key over all tasks, and each task writes its range to
gzip files, with one member for each record, that are closed once they reach a
size.  A file is named after its first record, is written under a temporary
name, and takes its name when it is complete, so a task that runs again only
replaces files by equal ones.  The list of files is written last, as a
manifest; files that it doesn't name don't belong to the archive.

Of records with equal payloads the one with the smallest key is a response with
the payload, and the others are revisits that refer to it.  Headers, lengths
and digests are made anew from the payload.  A null payload counts as empty,
and a record without a URL is named by its key.  A record without a key is named
by its digest and number among equal ones, and is always a response.  Where a
key is repeated, the digest tells which record a revisit refers to.  An empty
table gives an empty archive.

The folder must be one that all tasks reach, on any store that Arrow can write.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.session import prepare, scratch_path

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "urn:record:"
#: Begins the names of records without a key.
NO_KEY = "none-"


def _store(path: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(re.sub(r"^(?:file:)?/+", "file:///", path))


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(key: int | str, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record of an HTTP response, or a revisit without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    target = quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else f"{RECORD}{key}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{RECORD}{key}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{_digest(payload)}",
             f"WARC-Block-Digest: sha1:{_digest(block)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines[4:4] = [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{RECORD}{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archive(
    pages: DataFrame, folder: str, file_bytes: int = 256 << 20, least_revisit: int = 0,
    key: str = "page_id", url: str = "url", payload: str = "html", date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write ``pages`` to WARC files of about ``file_bytes`` each in ``folder``, and the manifest to ``folder/manifest``.

    Payloads under ``least_revisit`` bytes are always written in full.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        out, temporary, name, count, size = None, "", "", 0, 0
        done: list[tuple[str, int, int]] = []
        earlier: tuple[tuple, int | None] = ((), None)  # a revisit's key and digest, and the record it refers to
        last, serial = (), 0  # key and digest of the record before, and how many had the same

        def close() -> None:
            out.close()
            store.move(f"{base}/{temporary}", f"{base}/{name}")
            done.append((name, count, size))

        for x in batches:
            for row in zip(*(x[c] for c in ("id", "digest", "refers_to", "url", "payload")), strict=True):
                at, digest, first, target, data = (v.as_py() for v in row)
                if first is not None:
                    earlier = ((at, digest), first)
                    continue
                refers_to = earlier[1] if earlier[0] == (at, digest) else None
                last, serial = (at, digest), serial + 1 if last == (at, digest) else 0
                if at is None:
                    at = f"{NO_KEY}{digest}-{serial}"
                if out is None:
                    name = f"records-{at:020d}-{digest}-{serial}.warc.gz" if isinstance(at, int) else f"records-{at}.warc.gz"
                    temporary, count, size = f".{name}.{uuid.uuid4().hex}", 0, 0
                    out = store.open_output_stream(f"{base}/{temporary}")
                member = gzip.compress(record(at, target, (data or "").encode(), refers_to, date), 6, mtime=0)
                out.write(member)
                count, size = count + 1, size + len(member)
                if size >= file_bytes:
                    close()
                    out = None
        if out is not None:
            close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=["file", "records", "bytes"])

    spark = prepare(pages.sparkSession)
    store, base = _store(folder)
    store.create_dir(base)
    rows = pages.select(
        F.col(key).alias("id"), F.col(url).alias("url"), F.col(payload).alias("payload"),
        F.sha1(F.coalesce(F.col(payload), F.lit("")).cast("binary")).alias("digest"),
        F.coalesce(F.octet_length(payload), F.lit(0)).alias("size"),
    )
    # Only keys and digests are grouped and joined.  What a revisit refers to is sorted in as a row
    # of its own, just before the page, so that payloads move only once.
    small = rows.where(F.col("size") >= least_revisit).select("id", "digest")
    first = small.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = small.join(first, "digest").where("id <> refers_to").select("id", "digest", "refers_to")
    both = rows.selectExpr("id", "digest", "CAST(NULL AS BIGINT) AS refers_to", "url", "payload").unionByName(again, allowMissingColumns=True)
    order = [F.col("id"), F.col("digest"), F.col("refers_to").asc_nulls_last()]
    manifest = both.repartitionByRange("id", "digest").sortWithinPartitions(*order).mapInArrow(run, "file string, records bigint, bytes bigint")
    manifest.write.mode("errorifexists").parquet(f"{folder}/manifest")


def read_archive(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """Records of the files that the manifest names.

    Returns ``id`` (null for records without a key), ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` and, with ``payloads``, ``payload``
    (null for revisits).  Files are read as streams, a record at a time.  A
    payload that doesn't match its digest is an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        for name in (n for x in batches for n in x["file"].to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{base}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
                while line := file.readline():
                    if not line.startswith(b"WARC/"):
                        raise ValueError(f"{name}: not a WARC record")
                    head = {}
                    while line := file.readline().strip():
                        field, _, value = line.decode().partition(": ")
                        head[field] = value
                    http, _, payload = file.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
                    file.read(4)
                    digest, full = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"] == "response"
                    if full and _digest(payload) != digest:
                        raise ValueError(f"{name}: {head['WARC-Record-ID']} doesn't match its digest")
                    names = [head.get(f, "")[1:-1].removeprefix(RECORD) for f in ("WARC-Record-ID", "WARC-Refers-To")]
                    number = [int(v) if v and not v.startswith(NO_KEY) else None for v in names]
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    kept = payload.decode() if payloads and full else None
                    rows.append((number[0], head["WARC-Target-URI"], head["WARC-Type"], number[1], size, digest, kept))
                    held += len(kept or "") + 200
                    if held > 4 << 20:
                        yield batch(rows)
                        rows, held = [], 0
            if rows:
                yield batch(rows)

    kinds = {"id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_bytes": pa.int64(),
             "payload_digest": pa.string(), "payload": pa.string()}

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds.values(), strict=True)], names=list(kinds))

    files = spark.read.schema("file string, records bigint, bytes bigint").parquet(f"{folder}/manifest").select("file")
    # As many tasks as files: a number of its own keeps small names from being put together.
    found = files.repartition(max(files.count(), 1), "file").mapInArrow(
        run, "id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload string"
    )
    return found if payloads else found.drop("payload")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``pages`` table of ``folder`` to an archive in the checkpoint folder, and list what it holds."""
    archive = scratch_path(spark, "archive")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    return read_archive(spark, archive).selectExpr("id AS page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

"""Web archives in the WARC format, written from and read back as rows of payload chunks.

A record is one or more rows of ``record_id, chunk, data``, in order, so neither a
writer nor a reader ever holds more than a chunk of an oversized payload. Digests
are carried from chunk to chunk. Records are compressed one by one, as the format
asks for, and a payload that an earlier record has is stored as a revisit of it.

Null payloads are empty. Rows with a null id are stored like any other, and revisit
a record with an id that has their payload; without one they are responses. Rows
that share both the smallest id and the payload are responses each. An empty table
gives no archive and no rows.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import time
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from practicelab.llm.tables import create_file, open_file, read
from practicelab.session import ship_package
from practicelab.sources.publish import new_run_dir, write_table

#: Bytes of payload in a row.
CHUNK = 1 << 20
#: Shorter payloads are always stored in full: a revisit would save nothing.
LEAST_REVISITED = 100
MANIFEST = "archive string, n_records long"
CHUNKS = pa.schema(
    [
        ("record_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("chunk", pa.int32()), ("data", pa.binary()), ("last", pa.bool_()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()),
    ]
)
RECORD_URI = "urn:record:"
REVISIT_PROFILE = b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"


def records(pages: DataFrame) -> DataFrame:
    """Rows of ``page_id, url, html`` with payload, digest, and which record each one revisits."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("record_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"payload_bytes": F.length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    firsts = rows.where(F.col("payload_bytes") >= LEAST_REVISITED).groupBy("digest").agg(F.min("record_id").alias("first"), F.count("*").alias("n"))
    rows = rows.join(firsts.where("n > 1").select("digest", "first"), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("record_id").eqNullSafe(F.col("first"))
    return rows.withColumn("refers_to", F.when(revisit, F.col("first"))).drop("first")


def payload_chunks(rows: DataFrame, chunk_bytes: int = CHUNK) -> DataFrame:
    """One row per ``chunk_bytes`` of payload, one at least; revisits carry none."""
    body = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    last = F.floor(F.greatest(F.length(body) - 1, F.lit(0)) / chunk_bytes).cast("int")
    parts = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(body, i * chunk_bytes + 1, F.lit(chunk_bytes)))
    return rows.select("record_id", "url", "refers_to", "payload_bytes", "digest", F.posexplode(parts).alias("chunk", "data"))


def record_head(record: dict, date: str) -> bytes:
    """The headers of a record and of the HTTP response in it."""
    revisit = record["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['payload_bytes']}\r\n\r\n".encode()
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{RECORD_URI}{record['record_id']}>",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{record['digest']}", "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else record['payload_bytes'])}",
    ]
    if record["url"] is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", record["url"]))
    if revisit:
        lines.append(f"WARC-Refers-To: <{RECORD_URI}{record['refers_to']}>")
    return "\r\n".join(lines).encode() + b"\r\n" + (REVISIT_PROFILE if revisit else b"") + b"\r\n" + http


def write_archives(chunks: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """Write one archive for each task with rows; returns the manifest.

    Only archives named there count, so a task that runs again leaves at most an
    unused file behind.
    """
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink, member, n = None, None, 0
        uri = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            data = batch.column("data")
            for i, record in enumerate(batch.drop_columns(["data"]).to_pylist()):
                sink = sink or create_file(uri)
                if record["chunk"] == 0:
                    if member:
                        sink.write(member.compress(b"\r\n\r\n") + member.flush())
                    member, n = zlib.compressobj(level, zlib.DEFLATED, 31), n + 1
                    sink.write(member.compress(record_head(record, date)))
                sink.write(member.compress(data[i].as_buffer()))
        if sink:
            sink.write(member.compress(b"\r\n\r\n") + member.flush())
            sink.close()
            yield pa.RecordBatch.from_pydict({"archive": [uri], "n_records": [n]})

    return chunks.sparkSession.read.parquet(write_table(chunks.mapInArrow(write, MANIFEST), f"{folder}/manifest"))


def header_lines(archive: gzip.GzipFile) -> tuple[dict[bytes, bytes], int]:
    """Named fields up to the next empty line, and the bytes they take."""
    fields, size = {}, 0
    while (line := archive.readline()) not in (b"\r\n", b""):
        name, _, value = line.partition(b":")
        fields[name.lower()], size = value.strip(), size + len(line)
    return fields, size + len(line)


def record_number(uri: bytes) -> int | None:
    number = uri.decode().strip("<>").removeprefix(RECORD_URI)
    return None if number == "None" else int(number)


def archive_chunks(uri: str, chunk_bytes: int, keep_data: bool) -> Iterator[tuple]:
    """The rows of :data:`CHUNKS` in an archive, in order. Raises ValueError for a payload unlike its digest."""
    with gzip.GzipFile(fileobj=open_file(uri)) as archive:
        while archive.readline():
            head, _ = header_lines(archive)
            http, size = header_lines(archive)
            revisit = head[b"warc-type"] == b"revisit"
            known = (
                record_number(head[b"warc-record-id"]), head[b"warc-target-uri"].decode() if b"warc-target-uri" in head else None,
                head[b"warc-type"].decode(), record_number(head[b"warc-refers-to"]) if revisit else None,
            )
            stated = head[b"warc-payload-digest"].decode().removeprefix("sha256:")
            left, done, chunk, digest = int(head[b"content-length"]) - size, 0, 0, hashlib.sha256()
            if revisit:
                yield (*known, 0, b"", True, int(http[b"content-length"]), stated)
            while not revisit:
                data = archive.read(min(left, chunk_bytes))
                digest.update(data)
                left, done = left - len(data), done + len(data)
                last = not left or not data
                if last and (left or digest.hexdigest() != stated):
                    raise ValueError(f"{uri}: the payload of record {known[0]} is damaged")
                yield (*known, chunk, data if keep_data else None, last, done, digest.hexdigest())
                chunk += 1
                if last:
                    break
            archive.readline(), archive.readline()


def read_archives(manifest: DataFrame, chunk_bytes: int = CHUNK, keep_data: bool = True) -> DataFrame:
    """The records of all archives as chunk rows, with payload bytes and digest up to and with each chunk.

    With ``keep_data`` off, payloads are read and digested but not returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("archive").to_pylist():
                held, size = [], 0
                for row in archive_chunks(uri, chunk_bytes, keep_data):
                    held.append(row)
                    size += len(row[5] or b"") + 500
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), CHUNKS)], schema=CHUNKS)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), CHUNKS)], schema=CHUNKS)

    kinds = "record_id long, url string, record_type string, refers_to long, chunk int, data binary, last boolean, bytes_so_far long, digest_so_far string"
    return manifest.repartition(max(1, manifest.count())).mapInArrow(run, kinds)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what each record holds."""
    ship_package(spark)
    folder = new_run_dir(spark, "warc")
    manifest = write_archives(payload_chunks(records(read(spark, root, "pages", "page_id", "url", "html"))), folder)
    return read_archives(manifest, keep_data=False).where("last").select(
        F.col("record_id").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"), "record_type", "refers_to"
    )

"""Web pages as WARC archives: a sharded writer and its reader.

Pages are sorted into ranges of their ids, and every task writes its range to
archives of limited compressed size.  A page whose content another page has too
is written once, and the others refer to it.

The same pages always give the same archives, byte for byte.  A task writes under
a temporary name and renames the finished archive, so a repeated task puts the
same file in the same place.  The manifest names the archives that count; what
a lost task leaves behind is not in it.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Compressed size at which a task closes an archive and starts the next.
ARCHIVE_BYTES = 1 << 30
#: Parts into which pages of equal content are dealt when they look for the page they refer to.
SALTS = 32
#: Bytes of pages that the reader passes on at once.
BATCH_BYTES = 16 << 20
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
SAME_CONTENT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "archive string, records long, bytes long, sha256 string"
RECORDS = "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"


def base32_sha1(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}').urn}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record; with ``refers_to`` it names the page of equal content instead of holding the payload."""
    digest, revisit = base32_sha1(payload), refers_to is not None
    block = HTTP.format(len(payload)).encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        # White space and control characters would end the header.
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "WARC-Profile": SAME_CONTENT if revisit else None,
        "WARC-Refers-To": record_id(refers_to, digest) if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "X-Page-ID": page_id,
        "X-Payload-Length": len(payload),
        "X-Refers-To-Page-ID": refers_to,
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def records(file: BinaryIO) -> Iterator[tuple]:
    """Page id, URL, type, payload, its size and digest, and the page referred to, of every record."""
    while file.readline():
        fields = {}
        while line := file.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        payload = file.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")[2]
        file.read(4)
        revisit, digest = fields["WARC-Type"] == "revisit", fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if not revisit and base32_sha1(payload) != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        page_id, refers_to = (int(fields[name]) if name in fields else None for name in ("X-Page-ID", "X-Refers-To-Page-ID"))
        yield (page_id, fields.get("WARC-Target-URI"), fields["WARC-Type"], None if revisit else payload,
               int(fields["X-Payload-Length"]), digest, refers_to)


def with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Pages and, one row before each that repeats another's content, the page it refers to.

    Only ids and digests are compared; contents are sorted once, with everything else.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    ids = pages.where(F.octet_length("payload") >= min_bytes).select("page_id", "content")
    originals = (ids.groupBy("content").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
                 .select("content", "refers_to", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    revisits = (ids.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int")).join(originals, ["content", "salt"])
                .where(F.coalesce(F.col("page_id") < F.col("refers_to"), F.col("refers_to").isNotNull())))
    return pages.unionByName(revisits.select("page_id", "content", "refers_to"), allowMissingColumns=True)


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES, min_revisit_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` of all pages as WARC archives in a new folder and return its manifest.

    Of pages with equal content of at least ``min_revisit_bytes``, the one with
    the largest id is a ``response`` and the others are ``revisit`` records that
    refer to it.  ``date`` is the capture date of all records.

    A NULL ``html`` counts as empty; a NULL ``url`` leaves its field out.  Pages
    without an id refer to one with an id where there is one.  Of repeated rows
    with the largest id, each is a response.  No pages give an empty manifest.
    The folder may be on any storage that executors reach by the same path.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        system.create_dir(root)
        task = TaskContext.get()
        number, original, stream = 0, (None, None, None), None

        def close() -> pa.RecordBatch:
            stream.close()
            system.move(f"{root}/.{name}.{task.taskAttemptId()}", f"{root}/{name}")
            return pa.RecordBatch.from_pylist([{"archive": name, "records": count, "bytes": size, "sha256": digest.hexdigest()}])

        for batch in batches:
            for row in batch.to_pylist():
                key = row["page_id"], row["content"]
                if row["payload"] is None:
                    original = *key, row["refers_to"]
                    continue
                if stream is None:
                    name = f"pages-{task.partitionId():05d}-{number:05d}.warc.gz"
                    stream = system.open_output_stream(f"{root}/.{name}.{task.taskAttemptId()}", compression=None)
                    count, size, digest = 0, 0, hashlib.sha256()
                data = record(row["page_id"], row["url"], row["payload"], original[2] if original[:2] == key else None, date)
                stream.write(data)
                digest.update(data)
                count, size = count + 1, size + len(data)
                if size >= archive_bytes:
                    yield close()
                    number, stream = number + 1, None
        if stream is not None:
            yield close()

    in_order = (with_originals(pages, min_revisit_bytes).repartitionByRange("page_id", "content")
                .sortWithinPartitions("page_id", "content", F.col("payload").isNotNull(), "url"))
    in_order.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return in_order.sparkSession.read.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives that the manifest of ``folder`` names.

    Returns ``page_id, url, record_type, payload, payload_bytes, payload_digest``
    (SHA-1 in base 32) and ``refers_to``.  Revisits have no payload, but its size and digest.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            with system.open_input_stream(f"{root}/{name}", compression=None) as stream, gzip.open(stream) as file:
                rows, size = [], 0
                for row in records(file):
                    rows.append(row)
                    size += len(row[3] or b"") + 200
                    if size > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                yield batch_of(rows)

    manifest = spark.read.parquet(f"{folder}/manifest").select("archive")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(read, RECORDS)


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    kinds = pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["page_id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"])

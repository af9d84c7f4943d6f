"""WARC archives with a two-level capture index.

Captures are dealt out by ranges of their reversed-host URL key and sorted, so each task writes one
archive and its part of the index in key order. An archive holds one gzip member for each record.
The index lists captures (key, page, file, offset, length) in compressed blocks of
``BLOCK_LINES``; the directory keeps only the first key and the place of each block. A lookup
searches the directory by halving, reads the one or few blocks that can hold the key, and then only
the records found, all by byte ranges.

Files go through Arrow's file systems, so any folder that executors share will do. A task writes
under a name of its own and the directory names only files of tasks that succeeded: a lost or
repeated task leaves an unused file, never a wrong one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fleetstate.llm.batches import small_batches
from fleetstate.llm.storage import stored

BLOCK_LINES = 1000
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = "2024-03-01T00:00:00Z"

DIRECTORY = ("first_key string, last_key string, captures bigint, file string, start bigint, length bigint, "
             "record_bytes bigint")
#: Bytes of compressed records that one task reads back.
READ_BYTES = 4 << 20
CAPTURES = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, "
            "record_type string, refers_to bigint")


def url_key(url: str | None) -> str:
    """Reversed host, then the path and query: ``https://www.a.org/b?c`` is ``org,a)/b?c``."""
    try:
        parts = urlsplit((url or "").strip())
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return (url or "").strip().lower()
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return (",".join(reversed(host.split("."))) + port + ")" + path).lower()


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response with its payload, or a revisit that names the response with the same payload."""
    head = HTTP_HEAD.format(len(payload)).encode()
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id), "WARC-Date": CAPTURED,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value != "")
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """A record's fields as a row of ``CAPTURES``; a response's payload is checked by its digest."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(next(line.split(b":")[1] for line in http.split(b"\r\n")
                    if line.lower().startswith(b"content-length:")))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload": payload}


def with_revisits(pages: DataFrame, id_column: str, html_column: str,
                  least_bytes: int = 0) -> DataFrame:
    """Adds ``refers_to``: the largest page id with the same payload, null for that page itself.

    Payloads of under ``least_bytes`` bytes are never revisits. They are told by digests and ids;
    the pages themselves are shuffled only if the revisits are too many to broadcast.
    """
    payload = F.coalesce(F.col(html_column).cast("string"), F.lit(""))
    keyed = pages.withColumn("_digest", F.sha1(payload.cast("binary")))
    keys = keyed.filter(F.octet_length(payload) >= least_bytes) \
        .select(F.col(id_column).alias("_page"), "_digest")
    shared = keys.groupBy("_digest").agg(F.max("_page").alias("refers_to"),
                                         F.min("_page").alias("_least")) \
        .filter("_least < refers_to").drop("_least")
    revisits = stored(keys.join(shared, "_digest").filter("_page < refers_to").distinct()
                      .withColumnRenamed("_digest", "_same"), "revisits")
    return keyed.join(revisits, (keyed[id_column] == revisits["_page"])
                      & (keyed["_digest"] == revisits["_same"]), "left") \
        .drop("_page", "_same", "_digest")


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id",
                   url_column: str = "url", html_column: str = "html",
                   partitions: int | None = None) -> DataFrame:
    """Write every page as a WARC record under ``folder`` and return the block directory.

    Null urls and pages are stored as empty ones. Rows without a page id can't be referred to and
    are left out. The directory is written to ``folder`` too, as Parquet.
    """
    spark = pages.sparkSession
    small_batches(spark)

    @F.arrow_udf(StringType())
    def key(urls: pa.Array) -> pa.Array:
        return pa.array([url_key(x.as_py()) for x in urls], pa.string())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        first = next(rows, None)
        if first is None:
            return
        store, root = fs.FileSystem.from_uri(folder)
        name = uuid.uuid4().hex
        archive, index = f"{name}.warc.gz", f"{name}.cdx.gz"
        blocks, lines, at, index_at = [], [], 0, 0

        def end_block(out) -> None:
            nonlocal index_at
            packed = gzip.compress("".join(json.dumps(x) + "\n" for x in lines).encode(), 6)
            out.write(packed)
            blocks.append({"first_key": lines[0][0], "last_key": lines[-1][0], "captures": len(lines),
                           "file": index, "start": index_at, "length": len(packed),
                           "record_bytes": sum(line[-1] for line in lines)})
            index_at += len(packed)
            lines.clear()

        with store.open_output_stream(f"{root}/{archive}", compression=None) as records, \
                store.open_output_stream(f"{root}/{index}", compression=None) as captures:
            while first is not None:
                page = first
                packed = gzip.compress(record(page["page_id"], page["url"],
                                              (page["html"] or "").encode(), page["refers_to"]), 3)
                records.write(packed)
                lines.append((page["key"], page["page_id"], archive, at, len(packed)))
                at += len(packed)
                if len(lines) == BLOCK_LINES:
                    end_block(captures)
                first = next(rows, None)
            if lines:
                end_block(captures)
        yield pa.RecordBatch.from_pylist(blocks)

    fs_, root = fs.FileSystem.from_uri(folder)
    fs_.create_dir(root, recursive=True)
    rows = with_revisits(pages.select(F.col(id_column).cast("bigint").alias("page_id"),
                                      F.col(url_column).cast("string").alias("url"),
                                      F.col(html_column).cast("string").alias("html"))
                         .filter("page_id is not null"), "page_id", "html") \
        .withColumn("key", key("url"))
    dealt = rows.repartitionByRange(partitions, "key", "page_id") if partitions \
        else rows.repartitionByRange("key", "page_id")
    dealt.sortWithinPartitions("key", "page_id").mapInArrow(write, DIRECTORY) \
        .write.parquet(f"{folder}/directory")
    return spark.read.schema(DIRECTORY).parquet(f"{folder}/directory")


def _read_range(store: fs.FileSystem, path: str, start: int, length: int) -> bytes:
    with store.open_input_file(path) as file:
        return file.read_at(length, start)


def _block_lines(store: fs.FileSystem, root: str, block: dict) -> list[list]:
    raw = gzip.decompress(_read_range(store, f"{root}/{block['file']}", block["start"], block["length"]))
    return [json.loads(line) for line in raw.splitlines()]


def read_captures(directory: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives, found through the index: a row of ``CAPTURES`` for each.

    Blocks are dealt evenly to tasks, as many as the size of their records asks for.
    """
    names = [x.split()[0] for x in CAPTURES.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for block in batch.to_pylist():
                lines = _block_lines(store, root, block)
                with store.open_input_file(f"{root}/{lines[0][2]}") as archive:
                    rows = [parse_record(gzip.decompress(archive.read_at(length, start)))
                            for _, _, _, start, length in lines]
                yield pa.RecordBatch.from_pylist([{n: row[n] for n in names} for row in rows], SCHEMA)

    size = directory.agg(F.sum("record_bytes")).first()[0] or 0
    return directory.repartition(-(-size // READ_BYTES) or 1).mapInArrow(read, CAPTURES)


SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64())])


class CaptureIndex:
    """Looks up single URLs; holds only the sparse directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        blocks = spark.read.schema(DIRECTORY).parquet(f"{folder}/directory")
        self.blocks = [row.asDict() for row in blocks.orderBy("first_key", "last_key").collect()]
        self.first = [b["first_key"] for b in self.blocks]
        self.last = [b["last_key"] for b in self.blocks]

    def lookup(self, url: str) -> list[dict]:
        """All captures of the URL, payloads included (a revisit's is empty)."""
        key, found = url_key(url), []
        for block in self.blocks[bisect_left(self.last, key):bisect_right(self.first, key)]:
            lines = _block_lines(self.store, self.root, block)
            keys = [line[0] for line in lines]
            for _, _, archive, start, length in lines[bisect_left(keys, key):bisect_right(keys, key)]:
                raw = _read_range(self.store, f"{self.root}/{archive}", start, length)
                found.append(parse_record(gzip.decompress(raw)))
        return found

"""Web pages as WARC archives, written and read in bounded chunks.

A payload travels as rows of record identifier, chunk number and at most
``CHUNK_BYTES`` bytes, so no task holds a whole oversized record.  The digest
is carried along from chunk to chunk; the writer checks it against the record's
header at the last one, the reader reports it with each chunk.

Of pages with equal payloads, the one with the largest id is stored as a
response and the others as revisits that refer to it.  Null and empty payloads
are payloads of 0 bytes and equal each other.  Page ids must be unique; a null
or unprintable address is written in escaped form; an empty table gives no
archives; other columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.storage import arrow_batches_by_size, new_file, open_file, parallel_tasks
from reelflow.session import checkpointed, scratch_path

CHUNK_BYTES = 1024 * 1024
# An archive is closed at the first record border after this many compressed bytes.
ARCHIVE_BYTES = 1024 * 1024 * 1024
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, chunk long, data binary, "
                 "bytes_so_far long, digest_so_far string, payload_bytes long, payload_digest string, last boolean")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record_plan(pages: DataFrame) -> DataFrame:
    """For ``id`` and ``payload``: the payload's size and SHA-1, and the id of its response."""
    keys = pages.select("id", F.octet_length("payload").cast("long").alias("size"), F.sha1("payload").alias("sha1"),
                        F.xxhash64("payload").alias("check"))
    same = ["sha1", "size", "check"]
    return keys.join(keys.groupBy(*same).agg(F.max("id").alias("response")), same).select("id", "size", "sha1", "response")


def payload_chunks(pages: DataFrame) -> DataFrame:
    """The chunk table: rows of each record in order, with its plan; revisits have one row without data."""
    planned = pages.join(record_plan(pages), "id")
    data = F.when(F.col("id") == F.col("response"), F.col("payload"))
    last = F.when(data.isNotNull() & (F.col("size") > 0), F.floor((F.col("size") - 1) / CHUNK_BYTES)).otherwise(0)
    return planned.withColumn("data", data).withColumn("last", last.cast("int")) \
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), "last"))) \
        .select("id", "uri", "size", "sha1", "response", "chunk", (F.col("chunk") == F.col("last")).alias("last"),
                F.substring("data", F.col("chunk") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)).alias("data"))


def _record_id(page: int) -> str:
    return f"<urn:x-page:{page}>"


def _head(row: dict, http: bytes, date: str) -> bytes:
    revisit = row["id"] != row["response"]
    uri = quote(row["uri"], safe="!#$%&'()*+,/:;=?@[]~") if row["uri"] else _record_id(row["id"])[1:-1]
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(row['id'])}",
             f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
             f"WARC-Payload-Digest: sha1:{_base32(bytes.fromhex(row['sha1']))}", f"X-Payload-Length: {row['size']}",
             "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + (0 if revisit else row['size'])}"]
    if revisit:
        lines += [f"WARC-Refers-To: {_record_id(row['response'])}", f"WARC-Profile: {_REVISIT}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url",
                   payload_col: str = "html", date: datetime | None = None) -> DataFrame:
    """Write a record per page to archives under ``folder``; returns the stored list of files."""
    arrow_batches_by_size(pages.sparkSession)
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    table = pages.select(pages[id_col].cast("long").alias("id"), pages[uri_col].alias("uri"),
                         F.coalesce(pages[payload_col].cast("binary"), F.lit(b"")).alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = out = packer = digest = None
        records = written = 0
        closed: list[tuple[str, int]] = []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, out = new_file(folder, ".warc.gz")
                if row["chunk"] == 0:
                    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                            f"Content-Length: {row['size']}\r\n\r\n").encode()
                    packer, digest = zlib.compressobj(1, wbits=31), hashlib.sha1()
                    written += out.write(packer.compress(_head(row, http, stamp))) or 0
                if row["data"] is not None:
                    digest.update(row["data"])
                    written += out.write(packer.compress(row["data"])) or 0
                if row["last"]:
                    if row["data"] is not None and digest.hexdigest() != row["sha1"]:
                        raise ValueError(f"page {row['id']}: the chunks don't add up to the payload")
                    written += out.write(packer.compress(b"\r\n\r\n") + packer.flush()) or 0
                    records += 1
                    if written >= ARCHIVE_BYTES:
                        out.close()
                        closed.append((name, records))
                        out, records, written = None, 0, 0
        if out is not None:
            out.close()
            closed.append((name, records))
        if closed:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*closed)], ["file", "records"])

    return checkpointed(payload_chunks(table).mapInArrow(write, "file string, records long"), "archives")


def _records(stream) -> Iterator[dict]:
    """Chunk rows of every record in an open archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("no WARC record where one should start")
        head = _fields(stream)
        left = int(head["content-length"])
        status = stream.readline()
        http = _fields(stream, count := [len(status)])
        left -= count[0]
        row = {"record_id": head["warc-record-id"], "record_type": head["warc-type"],
               "target_uri": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to"),
               "payload_digest": head["warc-payload-digest"].removeprefix("sha1:"),
               "payload_bytes": int(head.get("x-payload-length") or http.get("content-length") or left)}
        if row["record_type"] == "revisit":
            yield row | {"chunk": 0, "data": None, "bytes_so_far": 0, "digest_so_far": None, "last": True}
        else:
            digest, so_far, chunk = hashlib.sha1(), 0, 0
            while True:
                data = stream.read(min(CHUNK_BYTES, left))
                if left and not data:
                    raise ValueError("the archive ends within a record")
                digest.update(data)
                so_far, left = so_far + len(data), left - len(data)
                yield row | {"chunk": chunk, "data": data, "bytes_so_far": so_far,
                             "digest_so_far": _base32(digest.digest()), "last": not left}
                chunk += 1
                if not left:
                    break
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a record is longer than its header says")


def _fields(stream, count: list[int] | None = None) -> dict[str, str]:
    """Header fields up to the empty line, by small name; ``count`` sums the bytes read."""
    found = {}
    while True:
        line = stream.readline()
        if count:
            count[0] += len(line)
        if line in (b"\r\n", b""):
            return found
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """The chunk table of the archives in ``files``, with sizes and digests so far and as declared."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in _CHUNK_SCHEMA.split(", ")]
        kinds = {"chunk": pa.int64(), "data": pa.binary(), "bytes_so_far": pa.int64(), "payload_bytes": pa.int64(),
                 "last": pa.bool_()}
        schema = pa.schema([(name, kinds.get(name, pa.string())) for name in names])
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with open_file(folder, name) as file, gzip.GzipFile(fileobj=file) as stream:
                    for row in _records(stream):
                        rows.append(row)
                        size += 1000 + len(row["data"] or b"")
                        if size >= 8 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = parallel_tasks(files.sparkSession)
    return files.select("file").repartition(tasks, "file").mapInArrow(read, _CHUNK_SCHEMA)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages, read the archives back and return what they say of each page."""
    folder = scratch_path(pages.sparkSession, "warc")
    chunks = read_archives(write_archives(pages, folder), folder)
    response = F.col("record_type") == "response"

    def page(column: str):
        return F.regexp_extract(column, r"(-?\d+)>$", 1).try_cast("long")

    return chunks.filter("last").select(
        page("record_id").alias("page_id"), F.when(response, F.col("bytes_so_far")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(response, F.col("digest_so_far")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))

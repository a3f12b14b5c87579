"""Token ids of a corpus as framed binary records with an offset index.

Record layout, all numbers little-endian:

    length of the payload   8 bytes
    checksum of the length  4 bytes
    payload                 document id (8 bytes), then the token ids
    checksum of the payload 4 bytes

Checksums are CRC-32, rotated and shifted by a constant so that a checksum of
data that itself holds checksums stays useful.  Ids take 2 bytes where the
vocabulary allows it, else 4.  The index, a Parquet table, has the file, offset
and size of each record, so a training job can read records in any order.

Records lie in ascending order of document id, over files and within each.
Null and empty texts give a record with the end id only; repeated document ids
give a record each, in any order among themselves; an empty table gives an
empty index.  Other columns are ignored.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.storage import keyed_text, new_file, open_file, parallel_tasks
from reelflow.llm.tokens import default_tokenizer, token_encoder
from reelflow.session import checkpointed, scratch_path

_KEY_BYTES = 8
# Pieces of text whose ids each worker keeps; with fewer, more are encoded again in each batch.
_REMEMBERED = 800_000
_INDEX_SCHEMA = ("doc_id long, file string, offset long, size long, id_bytes int, n_tokens long, "
                 "tokens_before long")
# Neighbouring records are fetched in one read up to this many bytes.
_READ_BYTES = 8 * 1024 * 1024


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload,
                     struct.pack("<I", masked_checksum(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one framed record; raises if any part was damaged."""
    length, length_checksum = struct.unpack_from("<QI", record)
    payload = record[12:-4]
    if (length_checksum != masked_checksum(record[:8]) or length != len(payload)
            or struct.unpack("<I", record[-4:])[0] != masked_checksum(payload)):
        raise ValueError("damaged token record")
    return payload


def write_token_records(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2,
                        id_bytes: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, write the records under ``folder`` and return the stored index.

    ``id_bytes`` is 2 for vocabularies up to 65,536 ids and 4 beyond; an id that does not fit fails.
    """
    path = tokenizer or default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, width, end = token_encoder(path, _REMEMBERED), np.dtype(f"<u{id_bytes}"), np.array([end_id], "<u4").tobytes()
        name = out = None
        offset = before = 0
        for batch in batches:
            if out is None:
                name, out = new_file(folder, ".tokens")
            rows = []
            keys = batch.column("id").to_pylist()
            for key, encoded in zip(keys, encoder.encode(batch.column("text").to_pylist())):
                ids = np.frombuffer(encoded + end, "<u4")
                if id_bytes < 4 and ids.max() >> (8 * id_bytes):
                    raise ValueError(f"a token id needs more than {id_bytes} bytes")
                record = frame(struct.pack("<q", key) + ids.astype(width).tobytes())
                out.write(record)
                rows.append((key, name, offset, len(record), id_bytes, len(ids), before))
                offset += len(record)
                before += len(ids)
            yield _batch(rows)
        if out is not None:
            out.close()

    ordered = (keyed_text(docs, id_col, text_col).repartitionByRange("id").sortWithinPartitions("id"))
    return checkpointed(ordered.mapInArrow(write, _INDEX_SCHEMA), "token-index")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in _INDEX_SCHEMA.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


def with_start(index: DataFrame) -> DataFrame:
    """The index with ``start``: token ids of all records before each one, over all files."""
    files = index.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
                                      F.sum("n_tokens").alias("file_tokens"))
    # One row for each file, so a single ordered sum stays small however large the corpus is.
    earlier = Window.orderBy("first_id", "last_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("file_tokens").over(earlier), F.lit(0)).alias("file_start"))
    return (index.join(F.broadcast(starts), "file")
            .withColumn("start", F.col("file_start") + F.col("tokens_before")).drop("file_start"))


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records an index names, in its order within each partition.

    Returns the index with ``token_ids``: the ids as little-endian unsigned 32-bit numbers.
    """
    from pyspark.sql import types as T

    schema = T.StructType([*index.schema.fields, T.StructField("token_ids", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict[str, object] = {}
        for batch in batches:
            places = list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "size", "id_bytes"))))
            first = 0
            while first < len(places):
                last, size = first, places[first][2]
                while (last + 1 < len(places) and size < _READ_BYTES and places[last + 1][0] == places[first][0]
                       and places[last + 1][1] == places[last][1] + places[last][2]):
                    last += 1
                    size += places[last][2]
                name, start = places[first][:2]
                if name not in opened:
                    for file in opened.values():
                        file.close()
                    opened = {name: open_file(folder, name)}
                data, ids = opened[name].read_at(size, start), []
                for _, offset, length, width in places[first:last + 1]:
                    payload = unframe(data[offset - start:offset - start + length])
                    ids.append(np.frombuffer(payload, f"<u{width}", offset=_KEY_BYTES).astype("<u4").tobytes())
                part = batch.slice(first, last + 1 - first)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())],
                                                 [*part.schema.names, "token_ids"])
                first = last + 1
        for file in opened.values():
            file.close()

    return index.mapInArrow(read, schema)


def token_record_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write a corpus as token records, read the files back and return where each document's ids lie.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the checksum of its own
    ids as little-endian unsigned 32-bit numbers, end id included.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "token-records")
    index = with_start(write_token_records(docs, folder, tokenizer))
    spread = index.repartition(parallel_tasks(spark), "file", F.floor(F.col("offset") / _READ_BYTES)) \
        .sortWithinPartitions("file", "offset")
    return read_token_records(spread, folder).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"), "file", "offset", "size")

"""Token ids as length-delimited binary records, with an index of offsets for shuffled reads.

One record, numbers little-endian:

    length of the data      unsigned 64-bit
    checksum of the length  unsigned 32-bit
    data                    document id (signed 64-bit), then the token ids (unsigned 16-bit,
                            or 32-bit where the writer was told so)
    checksum of the data    unsigned 32-bit
    newline                 one byte, a mark to resynchronise at

A checksum is the CRC-32, rotated right by 15 bits, plus 0xa282ead8: a stored
checksum is then never mistaken for that of data that hold it.  Spark's text
writer puts the bytes in place, so every file system that Spark knows will do
and a lost task leaves no half-written file.  Files hold ascending, disjoint
ranges of document ids.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revmart.llm.bpe import encode_texts, text_parts, tokenizer_from_json
from revmart.llm.rows import bound_batches

FILE_BYTES = 16 << 20
_INDEX_ARROW = pa.schema(
    [("file", pa.string()), ("doc_id", pa.int64()), ("offset", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
)
_INDEX = "file string, doc_id bigint, offset bigint, n_tokens bigint, ids_crc32 bigint"


class DamagedRecord(ValueError):
    """A record whose lengths, checksums or end mark do not fit."""


def masked_checksum(data: bytes) -> int:
    """CRC-32 of ``data``, rotated and shifted by a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """One record without its newline, which the writer adds."""
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), data, struct.pack("<I", masked_checksum(data))))


def unframe(blob: bytes | memoryview, offset: int) -> tuple[memoryview, int]:
    """The data of the record at ``offset``, and the offset of the next one."""
    view = memoryview(blob)
    if offset + 12 > len(view):
        raise DamagedRecord(f"no record at {offset}")
    length, check = struct.unpack_from("<QI", view, offset)
    end = offset + 12 + length
    if check != masked_checksum(view[offset : offset + 8]) or end + 5 > len(view) or view[end + 4] != 10:
        raise DamagedRecord(f"bad length at {offset}")
    data = view[offset + 12 : end]
    if struct.unpack_from("<I", view, end)[0] != masked_checksum(data):
        raise DamagedRecord(f"bad data at {offset}")
    return data, end + 5


def _record_column(doc_id: Column, text: Column, tokenizer_path: str, end_id: int | None, id_bytes: int) -> Column:
    kind = f"<u{id_bytes}"
    tail = [] if end_id is None else [end_id]

    @F.pandas_udf("binary")
    def record(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for ids, texts in batches:
            for part in text_parts(texts):
                out = []
                for doc, found in zip(ids[part], encode_texts(texts[part], tokenizer_from_json, tokenizer_path)):
                    if len(found) and int(found.max()) >> 8 * id_bytes:
                        raise ValueError(f"token id {found.max()} does not fit in {id_bytes} bytes")
                    tokens = np.concatenate([found, tail]).astype(kind)
                    out.append(frame(struct.pack("<q", doc) + tokens.tobytes()))
                yield pd.Series(out)

    return record(doc_id, text)


def write_records(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int | None = 0, id_bytes: int = 2, file_bytes: int = FILE_BYTES
) -> None:
    """Encode every whole text and write one record per document, in ascending order of ``doc_id``.

    Null texts count as empty.  Rows without a ``doc_id`` are written first, under the smallest
    64-bit number; rows that share a ``doc_id`` each get a record, in the order of their texts' hashes.
    ``file_bytes`` is the text that a file holds on average; ``end_id`` closes each document.
    """
    bound_batches()
    docs = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = ["doc_id", F.xxhash64("text")]
    rows = docs.repartitionByRange(max(1, -(-total // file_bytes)), *order).sortWithinPartitions(*order)
    record = _record_column(F.col("doc_id"), F.col("text"), tokenizer_path, end_id, id_bytes)
    rows.select(record.cast("string").alias("value")).write.text(folder)


def _scan(batches: Iterator[pa.RecordBatch], id_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, blob in zip(batch.column(0).to_pylist(), batch.column(1)):
            blob, offset, rows = blob.as_buffer(), 0, []
            while offset < len(blob):
                data, after = unframe(blob, offset)
                tokens = np.frombuffer(data[8:], dtype=f"<u{id_bytes}").astype("<u4")
                rows.append((path, struct.unpack_from("<q", data)[0], offset, len(tokens), zlib.crc32(tokens)))
                offset = after
            yield pa.RecordBatch.from_pylist([dict(zip(_INDEX_ARROW.names, row)) for row in rows], schema=_INDEX_ARROW)


def build_index(spark: SparkSession, folder: str, id_bytes: int = 2) -> DataFrame:
    """Read all record files, verify every checksum, and list each record's file, offset and contents' checksum."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    return files.mapInArrow(partial(_scan, id_bytes=id_bytes), _INDEX)


def with_starts(index: DataFrame) -> DataFrame:
    """The index with ``start``, the number of token ids in all records before each one."""
    part = F.regexp_extract("file", r"part-(\d+)", 1).cast("int")
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start")
    )
    inside = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    return (
        index.withColumn("start", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(files, "file")
        .withColumn("start", F.col("start") + F.col("file_start"))
        .drop("file_start")
    )


def read_tokens(spark: SparkSession, wanted: DataFrame, id_bytes: int = 2) -> DataFrame:
    """(doc_id, token_ids) of the index rows in ``wanted``, each file being opened once."""
    places = wanted.groupBy("file").agg(F.collect_list("offset").alias("offsets"))
    paths = [r.file for r in places.select("file").toLocalIterator()]
    if not paths:
        return spark.createDataFrame([], "doc_id bigint, token_ids array<int>")
    files = spark.read.format("binaryFile").load(paths).join(places, F.col("path") == F.col("file"))

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for blob, offsets in zip(batch["content"], batch["offsets"]):
                data = [unframe(blob, int(o))[0] for o in offsets]
                yield pd.DataFrame(
                    {
                        "doc_id": [struct.unpack_from("<q", d)[0] for d in data],
                        "token_ids": [np.frombuffer(d[8:], dtype=f"<u{id_bytes}").astype(np.int32) for d in data],
                    }
                )

    return files.select("content", "offsets").mapInPandas(pick, "doc_id bigint, token_ids array<int>")

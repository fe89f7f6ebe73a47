"""Reading a landing folder of CSV drops into the landing tables.

Every job in this package works on two tables describing a landing area:
``drop_files`` (one row per file) and ``order_lines`` (one row per data line,
fields already split).  This module builds both from the files themselves,
with Spark's ``binaryFile`` source: each file is fingerprinted with MD5, its
first record kept as the header, its modification time taken as the delivery
time.  Quoted fields may hold commas, doubled quotes and line breaks, and one bad
byte or an open quote spoils a file as a whole.  Files up to ``LARGE`` bytes are each
parsed by one task; larger ones, which that source could not read from 2 GB on, in
blocks side by side (``csv_blocks``).  Names starting with ``_`` or ``.`` are
hidden from Spark's file listing and are not listed; they are never sales
files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revmart.functions.findings import SALES_COLUMNS
from revmart.session import written
from revmart.sources.csv_blocks import records_of_large_files
from revmart.sources.csv_records import csv_records

LINES_AT_ONCE = 10_000
#: Bytes above which a file is read in blocks.
LARGE = 128 << 20

_EPOCH = dt.datetime(1970, 1, 1)
_PARSED = (
    "file_id bigint, path string, delivered_at timestamp_ntz, size_bytes bigint, content_md5 string, "
    "line_no bigint, fields array<string>"
)
_PARSED_ARROW = pa.schema(
    [
        ("file_id", pa.int64()),
        ("path", pa.string()),
        ("delivered_at", pa.timestamp("us")),
        ("size_bytes", pa.int64()),
        ("content_md5", pa.string()),
        ("line_no", pa.int64()),
        ("fields", pa.list_(pa.string())),
    ]
)


def _utc_wall_time(ts: Column) -> Column:
    """An instant as a zone-less UTC wall-clock time, whatever the session time zone."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit(_EPOCH).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def _files(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root.rstrip("/"))


def _relative(path: Column, root: str) -> Column:
    return F.regexp_replace(path, r"^.*?" + _escape(root.rstrip("/")) + "/", "").alias("path")


def large_csv_files(spark: SparkSession, root: str, above: int = LARGE) -> DataFrame:
    """Records of the files above ``above`` bytes under ``root``, read in blocks."""
    facts = _files(spark, root).where(F.col("length") > above).select(
        F.xxhash64("_metadata.file_path").alias("file"),
        _relative(F.col("path"), root),
        _utc_wall_time(F.col("modificationTime")).alias("delivered_at"),
        F.col("length").alias("size_bytes"),
    )
    return records_of_large_files(facts, root, above)


def csv_files(spark: SparkSession, root: str, up_to: int = LARGE) -> DataFrame:
    """Files of at most ``up_to`` bytes under ``root``: path relative to it, delivered_at (UTC) and content."""
    source = _files(spark, root)
    read = source.where(F.col("length") <= up_to).select(
        _relative(F.col("path"), root),
        _utc_wall_time(F.col("modificationTime")).alias("delivered_at"),
        "content",
    )
    # The source skips zero-byte files, but they are drops too (an empty daily
    # file is a parse failure and still counts as delivered).  They come from
    # the file listing Spark already holds; with no content or readable time,
    # they are stamped with the time they were listed.
    listed = spark.createDataFrame([(unquote(p),) for p in source.inputFiles()], "path string").select(
        _relative(F.regexp_replace(F.col("path"), "^file:///", "file:/"), root)
    )
    empty = listed.join(source.select(_relative(F.col("path"), root)), "path", "left_anti").select(
        "path",
        _utc_wall_time(F.current_timestamp()).alias("delivered_at"),
        F.lit(b"").cast("binary").alias("content"),
    )
    return read.unionByName(empty)


def _is_whole(content: bytes) -> bool:
    try:
        return sum(1 for _ in csv_records(content)) > 0
    except ValueError:
        return False


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Line 0 of each file has its facts and header, the others its records. A damaged file has one line and no header."""
    for batch in batches:
        facts = batch.drop_columns(["content"])
        for i, content in enumerate(batch.column("content")):
            content, file = content.as_py(), facts.slice(i, 1).to_pylist()[0]
            if _is_whole(content):
                lines = enumerate(csv_records(content))
            else:
                lines = iter([(0, None), (1, [""])] if content else [(0, None)])
            while part := list(islice(lines, LINES_AT_ONCE)):
                rows = [(file if n == 0 else {"file_id": file["file_id"]}) | {"line_no": n, "fields": x} for n, x in part]
                yield pa.RecordBatch.from_pylist(rows, schema=_PARSED_ARROW)


def landing_tables(files: DataFrame, large: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Build ``(drop_files, order_lines)`` from ``files`` (path, delivered_at, content) and the records of ``large`` files.

    Each file is read once; the result is kept in the checkpoint folder.
    ``file_id`` is a 64-bit hash of the path.  A file that is no valid CSV text has a null header and one line of one
    field, wider than its header, so that every job takes it for unreadable.
    """
    content = F.coalesce("content", F.lit(b""))
    parsed = files.select(
        F.xxhash64("path").alias("file_id"),
        "path",
        F.col("delivered_at").cast("timestamp_ntz").alias("delivered_at"),
        F.length(content).cast("bigint").alias("size_bytes"),
        F.md5(content).alias("content_md5"),
        content.alias("content"),
    ).mapInArrow(_parse, _PARSED)
    if large is not None:
        parsed = parsed.unionByName(large.withColumn("file_id", F.xxhash64("path")))
    parsed = written(parsed, "csv-records")
    fields = F.col("fields")
    drop_files = parsed.where("line_no = 0").select(
        "file_id",
        F.regexp_extract("path", r"^landing/feed_([0-9]+)/", 1).try_cast("bigint").alias("feed_id"),
        "path",
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        "delivered_at",
        "size_bytes",
        "content_md5",
        # A comma within a name would count as two names.
        F.array_join(F.transform(fields, lambda name: F.translate(name, ",", " ")), ",").alias("header_line"),
    )
    order_lines = parsed.where("line_no > 0").select(
        "file_id",
        "line_no",
        *[F.nullif(F.get(fields, F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(SALES_COLUMNS)],
        F.size(fields).alias("n_fields"),
        F.slice(fields, F.lit(len(SALES_COLUMNS) + 1), F.size(fields)).alias("extra_fields"),
    )
    return drop_files, order_lines


def read_csv_landing(spark: SparkSession, root: str, large: int = LARGE) -> tuple[DataFrame, DataFrame]:
    """Build ``(drop_files, order_lines)`` from every file under ``root``.

    Paths are relative to ``root`` (so a daily file reads
    ``landing/feed_<id>/...`` when ``root`` is the folder holding
    ``landing``).  Files above ``large`` bytes are read in blocks.
    """
    return landing_tables(csv_files(spark, root, large), large_csv_files(spark, root, large))


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)

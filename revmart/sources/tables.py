"""Readers for the landing-area tables.

A landing area is described by six Parquet tables:

* ``feeds`` - one row per sending system and its active period;
* ``drop_files`` - the file listing: path, name, delivery time, size,
  content MD5 and raw header line of every file present;
* ``order_lines`` - each data line of each file, already split into fields
  (all text), with its 1-based line number and any fields past the tenth;
* ``product_catalog`` - the known products;
* ``file_registry`` - files loaded by earlier runs, one row per feed and name;
* ``quality_log`` - findings written by earlier runs.

Drops that were never split into fields come as ``csv_files``: path and bytes of each file.

Every table is read under a fixed schema so that types never depend on
inference, and Parquet column pruning and filter push-down reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_STR = T.StringType()

FEEDS = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("feed_name", _STR),
        T.StructField("channel", _STR),
        T.StructField("active_from", T.DateType()),
        T.StructField("active_to", T.DateType()),
    ]
)

DROP_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("feed_id", T.LongType()),
        T.StructField("path", _STR),
        T.StructField("file_name", _STR),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content_md5", _STR),
        T.StructField("header_line", _STR),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        *[
            T.StructField(c, _STR)
            for c in [
                "order_id",
                "order_timestamp",
                "customer_id",
                "product_id",
                "product_name",
                "category",
                "qty",
                "unit_price",
                "discount_pct",
                "region",
            ]
        ],
        T.StructField("n_fields", T.IntegerType()),
        T.StructField("extra_fields", T.ArrayType(_STR)),
    ]
)

PRODUCT_CATALOG = T.StructType(
    [
        T.StructField("product_id", _STR),
        T.StructField("product_name", _STR),
        T.StructField("category", _STR),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("launched_on", T.DateType()),
        T.StructField("discontinued_on", T.DateType()),
    ]
)

FILE_REGISTRY = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("file_name", _STR),
        T.StructField("file_hash", _STR),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

QUALITY_LOG = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("check", _STR),
        T.StructField("status", _STR),
        T.StructField("detail", _STR),
        T.StructField("file", _STR),
        T.StructField("feed_id", T.LongType()),
    ]
)

CSV_FILES = T.StructType([T.StructField("path", _STR), T.StructField("content", T.BinaryType())])

SCHEMAS = {
    "feeds": FEEDS,
    "drop_files": DROP_FILES,
    "order_lines": ORDER_LINES,
    "product_catalog": PRODUCT_CATALOG,
    "file_registry": FILE_REGISTRY,
    "quality_log": QUALITY_LOG,
    "csv_files": CSV_FILES,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table ``<root>/<name>.parquet`` under its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Landing:
    """Lazy handles on the six tables of one landing area."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def feeds(self) -> DataFrame:
        return self.table("feeds")

    @property
    def drop_files(self) -> DataFrame:
        return self.table("drop_files")

    @property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def product_catalog(self) -> DataFrame:
        return self.table("product_catalog")

    @property
    def file_registry(self) -> DataFrame:
        return self.table("file_registry")

    @property
    def quality_log(self) -> DataFrame:
        return self.table("quality_log")

    @property
    def csv_files(self) -> DataFrame:
        return self.table("csv_files")

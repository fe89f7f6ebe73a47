"""File discovery, registry matching and arrival order.

These operators work on the file listing (one row per file), never on the
lines, so they stay small next to the scans they feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmart.functions.parsing import date_from_file_name, split_header

DEFAULT_NOW = dt.datetime(2025, 5, 10, 0, 0)

# A daily sales file sits directly in a feed folder or in its late_arrivals/
# subfolder and has a lower-case .csv extension.
SALES_FILE_PATH = r"^landing/feed_[0-9]+/(late_arrivals/)?[^/]+\.csv$"

LATE_FOLDER = "late_arrivals"


def discover_files(drop_files: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """List the daily sales files a run at ``now`` would see.

    Keeps files delivered by ``now`` whose path is ``landing/feed_<id>/<name>.csv``
    or ``landing/feed_<id>/late_arrivals/<name>.csv``; other folders, other
    extensions and marker files are ignored.  Adds the folder, the content
    hash as ``file_hash``, the date in the file name and the stripped header
    names.
    """
    return drop_files.where(
        (F.col("delivered_at") <= F.lit(now).cast("timestamp_ntz")) & F.col("path").rlike(SALES_FILE_PATH)
    ).select(
        "file_id",
        "feed_id",
        "path",
        "file_name",
        F.when(F.col("path").contains(f"/{LATE_FOLDER}/"), F.lit(LATE_FOLDER)).otherwise(F.lit("main")).alias("folder"),
        "delivered_at",
        "size_bytes",
        F.col("content_md5").alias("file_hash"),
        date_from_file_name(F.col("file_name")).alias("file_date"),
        split_header(F.col("header_line")).alias("header_names"),
    )


def with_registry_status(discovered: DataFrame, registry: DataFrame) -> DataFrame:
    """Match discovered files against the registry.

    Adds ``registered`` (a registry row has the same feed, name and hash),
    ``registered_batch`` (the batch that loaded that content) and ``reason``
    (``'changed'`` when the feed and name are registered with another hash,
    ``'new'`` otherwise; null for registered files).
    """
    loaded = registry.groupBy("feed_id", "file_name", "file_hash").agg(F.min("batch_id").alias("registered_batch"))
    known = registry.select("feed_id", "file_name").distinct().withColumn("_known", F.lit(True))
    out = discovered.join(loaded, ["feed_id", "file_name", "file_hash"], "left").join(
        known, ["feed_id", "file_name"], "left"
    )
    registered = F.col("registered_batch").isNotNull()
    return out.withColumn("registered", registered).withColumn(
        "reason",
        F.when(registered, F.lit(None).cast("string"))
        .when(F.col("_known"), F.lit("changed"))
        .otherwise(F.lit("new")),
    ).drop("_known")


def pending_files(discovered: DataFrame, registry: DataFrame) -> DataFrame:
    """Files a run must load: discovered files whose feed, name and hash are not registered.

    Empty and unreadable files are included; later steps decide what to do
    with them.
    """
    return with_registry_status(discovered, registry).where(~F.col("registered")).select(
        "file_id", "feed_id", "path", "file_name", "file_hash", "reason"
    )


def arrival_key(registered: Column, registered_batch: Column, path: Column) -> Column:
    """Sort key giving the order in which files count as having arrived.

    Files already registered with their current content come first, by the
    batch that loaded them and then by path; all others follow by path, so a
    feed's late_arrivals/ copy precedes its main-folder file of the same name.
    """
    return F.struct(
        F.when(registered, 0).otherwise(1).alias("tier"),
        F.when(registered, registered_batch).otherwise(F.lit(0).cast("bigint")).alias("batch"),
        path.alias("path"),
    )

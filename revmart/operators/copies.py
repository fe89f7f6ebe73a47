"""Groups of redelivered, copied and renamed files.

Two files are linked when their contents are equal (same MD5) or when they
share a feed and file name; groups are the connected components of those
links.  Each file is linked only to the first file with its content and to the
first with its feed and name, so there are at most two links per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.functions.components import connected_components


def _links_to_first(files: DataFrame, *key: str) -> DataFrame:
    first = files.groupBy(*key).agg(F.min("file_id").alias("first_id"))
    return files.join(first, [*key]).select("file_id", "first_id")


def connected_file_groups(files: DataFrame) -> DataFrame:
    """Label every file with the smallest file id of its connected component.

    ``files`` has ``file_id``, ``content_md5``, ``feed_id`` and ``file_name``.
    Returns ``file_id`` and ``group_id``.
    """
    links = _links_to_first(files, "content_md5").union(_links_to_first(files, "feed_id", "file_name"))
    groups = connected_components(links, "file_id", "first_id")
    return files.join(groups, files["file_id"] == groups["node"], "left").select(
        "file_id", F.coalesce("component", "file_id").alias("group_id")
    )


def file_copy_groups(discovered: DataFrame) -> DataFrame:
    """Files in a group of two or more linked files, with group size and distinct contents."""
    files = discovered.select("file_id", F.col("file_hash").alias("content_md5"), "feed_id", "file_name")
    groups = connected_file_groups(files).join(files, "file_id")
    sizes = groups.groupBy("group_id").agg(
        F.count(F.lit(1)).cast("int").alias("group_size"),
        F.countDistinct("content_md5").cast("int").alias("distinct_contents"),
    )
    return (
        groups.join(sizes, "group_id")
        .where(F.col("group_size") >= 2)
        .select("file_id", "group_id", "group_size", "distinct_contents")
    )

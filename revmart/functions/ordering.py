"""Distributed ordering helpers.

A rank over a whole table normally needs a window without ``partitionBy``,
which moves every row into one task.  ``rank_rows`` instead range-partitions
the rows, numbers them inside each range and adds the size of all earlier
ranges, so the work stays spread over the cluster; only one count per range
travels to a small side table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmart.session import checkpoint_root


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number following ``order`` over the whole frame.

    ``order`` must give a total order (include tie-breakers) for the numbers
    to be deterministic.  The result is sorted by the new column.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    # Written once, so that the per-range sizes and the numbering read the
    # very same partitions.
    checkpoint_root(spark)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order))).checkpoint()
    sizes = local.groupBy("_range").agg(F.max("_local").alias("_n"))
    # One row per range: a running total over at most `n` rows.
    offsets = sizes.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    out = local.join(F.broadcast(offsets), "_range").withColumn(
        name, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local")).cast("int")
    )
    return out.drop("_range", "_local", "_before").orderBy(name)

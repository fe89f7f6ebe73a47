"""Even shards of ordered key ranges, from sampled splitters.

Rows are sampled in proportion to their size.  Quantiles of the sample cut the
keys into many small ranges, which Spark sorts side by side.  The exact sizes of
the ranges then say where each shard ends; a range that reaches over such a
place is divided there, between two rows.  Every shard thus holds neighbouring
keys, and its size is off the mean by no more than the largest row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmart.session import checkpoint_root

SAMPLES_PER_RANGE = 20


def sample_splitters(rows: DataFrame, ranges: int) -> list[tuple]:
    """Up to ``ranges - 1`` (key, tie) pairs that cut the rows into ranges of about equal size and count.

    ``rows`` has key, tie and size.  The chance of a row to be drawn is the mean of its shares in all bytes and in all
    rows, times the number of samples wanted, so neither large nor numerous rows pile up in one range.
    """
    total, n = rows.agg(F.sum("size"), F.count("*")).first()
    if not n or ranges < 2:
        return []
    chance = (F.col("size") / F.lit(total) + F.lit(1.0 / n)) / 2 * (ranges * SAMPLES_PER_RANGE)
    drawn = F.pmod(F.xxhash64("tie", F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    order = Window.orderBy(F.col("key").asc_nulls_first(), "tie")
    sample = rows.where(drawn < chance).select("key", "tie", F.ntile(ranges).over(order).alias("part"))
    firsts = sample.groupBy("part").agg(F.min(F.struct(F.col("key").isNotNull(), "key", "tie")).alias("at")).where("part > 1")
    return [(r.at["key"], r.at["tie"]) for r in firsts.orderBy("part").collect()]


def range_of(key: Column, tie: Column, splitters: list[tuple]) -> Column:
    """Number of splitters at or below (key, tie), by binary search; null keys come first."""

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        at, order = splitters[mid]
        below = key.isNull() & (tie < order) if at is None else key.isNull() | (key < at) | ((key == at) & (tie < order))
        return F.when(below, search(lo, mid)).otherwise(search(mid + 1, hi))

    return search(0, len(splitters))


def shard_by_size(rows: DataFrame, key: str, size: str, shards: int, ranges_per_shard: int = 8) -> DataFrame:
    """``rows`` with ``shard`` (int from 0) and ``slot`` (bigint, the place in the shard from 0).

    Shards follow the order of ``key``; rows with equal keys may fall on both sides of a boundary, so a
    frequent key does no harm.  Null keys come first, and a null size counts as 0.
    Earlier columns named shard or slot are replaced.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.select(
        F.struct("*").alias("row"),
        F.col(key).alias("key"),
        F.xxhash64(F.monotonically_increasing_id()).alias("tie"),
        F.coalesce(F.col(size).cast("bigint"), F.lit(0)).alias("size"),
    ).checkpoint()
    splitters = sample_splitters(rows, shards * ranges_per_shard)
    inside = Window.partitionBy("range").orderBy(F.col("key").asc_nulls_first(), "tie")
    placed = (
        rows.withColumn("range", range_of(F.col("key"), F.col("tie"), splitters))
        .withColumn("before", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("place", F.row_number().over(inside) - 1)
    ).checkpoint()
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    starts = sums.select(
        "range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("size_start"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_start")
    )
    total = rows.agg(F.sum("size")).first()[0] or 1
    middle = (F.col("size_start") + F.col("before") + F.col("size") / 2) / F.lit(total)
    cut = placed.join(F.broadcast(starts), "range").select(
        "row", (F.col("n_start") + F.col("place")).alias("place"), F.least(F.floor(middle * shards), F.lit(shards - 1)).cast("int").alias("shard")
    )
    firsts = cut.groupBy("shard").agg(F.min("place").alias("first"))
    kept = [c for c in rows.schema["row"].dataType.names if c.lower() not in ("shard", "slot")]
    return cut.join(F.broadcast(firsts), "shard").select(
        *(F.col("row").getField(c).alias(c) for c in kept), "shard", (F.col("place") - F.col("first")).alias("slot")
    )

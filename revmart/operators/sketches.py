"""Approximate aggregates for large volumes.

Both use mergeable sketches (HyperLogLog++ and a quantile summary) that
Spark builds per partition and merges, so a popular product or day costs
a fixed amount of memory rather than a set of all its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile accuracy: the rank error is at most n / ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_unique_customers(stg: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct non-null customers per sale date, with the exact row count."""
    return (
        stg.groupBy(F.col("order_timestamp").cast("date").alias("sale_date"))
        .agg(
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_unique_customers"),
            F.count(F.lit(1)).cast("bigint").alias("rows"),
        )
    )


def product_price_quantiles(stg: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile unit price per product, with the exact row count."""
    q = F.percentile_approx(F.col("unit_price").cast("double"), [0.5, 0.95], accuracy)
    return (
        stg.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), q.alias("_q"))
        .select("product_id", "n_rows", F.col("_q")[0].alias("p50_price"), F.col("_q")[1].alias("p95_price"))
    )

"""Revenue marts: daily, product and region.

Money is summed as exact decimals and rounded after aggregating (halves
away from zero), then presented as doubles.  All three are single
``groupBy`` aggregations; Spark's partial aggregation keeps a hot day,
product or region from concentrating rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.functions.money import rounded
from revmart.operators.staging import STG_CTES_SQL, rounded_mean_sql, scaled_int_sql, with_revenue


def _order_count(order_ids_unique: bool):
    # Raw sales keep one row per order id, so a plain count equals the
    # distinct count there and avoids a second distinct aggregation.
    return F.count("order_id") if order_ids_unique else F.countDistinct("order_id")


def fct_daily_revenue(stg: DataFrame, order_ids_unique: bool = False) -> DataFrame:
    """Daily revenue by order date (not file date).

    Per sale date: distinct orders, distinct non-null customers, net and gross
    revenue rounded to cents, and the mean net value of the day's lines.
    Set ``order_ids_unique`` when each order id occurs on at most one row, as
    in rebuilt raw sales.
    """
    return (
        with_revenue(stg)
        .groupBy("sale_date")
        .agg(
            _order_count(order_ids_unique).cast("bigint").alias("order_count"),
            F.countDistinct("customer_id").cast("bigint").alias("unique_customers"),
            rounded(F.sum("net")).alias("net_revenue"),
            rounded(F.sum("gross")).alias("gross_revenue"),
            rounded(F.avg("net")).alias("avg_order_value"),
        )
    )


def fct_product_summary(stg: DataFrame, order_ids_unique: bool = False) -> DataFrame:
    """Per product id, name and category as exact text (a renamed product gives several rows)."""
    return (
        with_revenue(stg)
        .groupBy("product_id", "product_name", "category")
        .agg(
            _order_count(order_ids_unique).cast("bigint").alias("order_count"),
            F.sum("qty").cast("bigint").alias("total_units_sold"),
            rounded(F.sum("net")).alias("net_revenue"),
            rounded(F.avg("unit_price")).alias("avg_unit_price"),
            rounded(F.avg("discount_pct") * 100, 1).alias("avg_discount_pct"),
        )
    )


def fct_region_summary(stg: DataFrame, order_ids_unique: bool = False) -> DataFrame:
    """Per region value, null included: distinct orders and net revenue, by order count descending."""
    return (
        with_revenue(stg)
        .groupBy("region")
        .agg(
            _order_count(order_ids_unique).cast("bigint").alias("order_count"),
            rounded(F.sum("net")).alias("net_revenue"),
        )
        .orderBy(F.desc("order_count"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), checked against the DataFrame code by the tests.
# Means are computed in exact integer arithmetic.

FCT_DAILY_REVENUE_SQL = (
    "WITH "
    + STG_CTES_SQL
    + f"""
SELECT sale_date,
    CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
    CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
    CAST(round(sum(net), 2) AS DOUBLE) AS net_revenue,
    CAST(round(sum(gross), 2) AS DOUBLE) AS gross_revenue,
    {rounded_mean_sql(f"sum({scaled_int_sql('net')})", "count(*)", 8, 2)} AS avg_order_value
FROM stg_lines GROUP BY sale_date"""
)

FCT_PRODUCT_SUMMARY_SQL = (
    "WITH "
    + STG_CTES_SQL
    + f"""
SELECT product_id, product_name, category,
    CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
    CAST(sum(qty) AS BIGINT) AS total_units_sold,
    CAST(round(sum(net), 2) AS DOUBLE) AS net_revenue,
    {rounded_mean_sql(f"sum({scaled_int_sql('unit_price')})", "count(*)", 4, 2)} AS avg_unit_price,
    {rounded_mean_sql(f"sum({scaled_int_sql('discount_pct')})", "count(*)", 2, 1)} AS avg_discount_pct
FROM stg_lines GROUP BY product_id, product_name, category"""
)

FCT_REGION_SUMMARY_SQL = (
    "WITH "
    + STG_CTES_SQL
    + """
SELECT region, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, CAST(round(sum(net), 2) AS DOUBLE) AS net_revenue
FROM stg_lines GROUP BY region"""
)

def mart_ctes_sql(stg_ctes: str = STG_CTES_SQL) -> str:
    """Mart CTEs (``daily_mart``, ``product_mart``, ``region_mart``) over given staging CTEs."""
    return (
        stg_ctes
        + f""",
daily_mart AS (
    SELECT sale_date,
        CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
        CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
        CAST(round(sum(net), 2) AS DOUBLE) AS net_revenue,
        CAST(round(sum(gross), 2) AS DOUBLE) AS gross_revenue,
        {rounded_mean_sql(f"sum({scaled_int_sql('net')})", "count(*)", 8, 2)} AS avg_order_value
    FROM stg_lines GROUP BY sale_date
),
product_mart AS (
    SELECT product_id, product_name, category,
        CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
        CAST(sum(qty) AS BIGINT) AS total_units_sold,
        CAST(round(sum(net), 2) AS DOUBLE) AS net_revenue,
        {rounded_mean_sql(f"sum({scaled_int_sql('unit_price')})", "count(*)", 4, 2)} AS avg_unit_price,
        {rounded_mean_sql(f"sum({scaled_int_sql('discount_pct')})", "count(*)", 2, 1)} AS avg_discount_pct
    FROM stg_lines GROUP BY product_id, product_name, category
),
region_mart AS (
    SELECT region, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
        CAST(round(sum(net), 2) AS DOUBLE) AS net_revenue
    FROM stg_lines GROUP BY region
)"""
    )


MART_CTES_SQL = mart_ctes_sql()

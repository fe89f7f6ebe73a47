"""Dashboard and investigation reports over the marts.

Mart amounts are stored as 2-decimal doubles; reports that add them up read
them back as exact decimals first, so totals never drift by float error.
Whole-table totals are scalar subqueries, never an unpartitioned window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmart.functions.money import mart_amount, rounded, rounded_ratio, share_pct
from revmart.functions.ordering import rank_rows
from revmart.operators.marts import MART_CTES_SQL
from revmart.operators.staging import cents_sql, round_div_sql, with_revenue


def revenue_kpis(daily: DataFrame) -> DataFrame:
    """Headline figures from the daily mart, one row.

    ``total_customers`` sums the daily distinct counts, so a customer buying
    on three days counts three times; ``avg_order_value`` is the unweighted
    mean of the days' means.
    """
    return daily.agg(
        F.sum(mart_amount(F.col("net_revenue"))).cast("double").alias("total_revenue"),
        F.sum("order_count").cast("bigint").alias("total_orders"),
        F.sum("unique_customers").cast("bigint").alias("total_customers"),
        rounded_ratio(F.sum(mart_amount(F.col("avg_order_value"))), F.count("avg_order_value"), 2).alias(
            "avg_order_value"
        ),
    )


def category_mix(products: DataFrame) -> DataFrame:
    """Product mart rolled up to category: revenue, units and share of all revenue."""
    per_cat = products.groupBy("category").agg(
        F.sum(mart_amount(F.col("net_revenue"))).alias("_rev"),
        F.sum("total_units_sold").cast("bigint").alias("units"),
    )
    total = products.select(F.sum(mart_amount(F.col("net_revenue")))).scalar()
    return per_cat.select(
        "category",
        F.col("_rev").cast("double").alias("revenue"),
        "units",
        share_pct(F.col("_rev"), total).alias("share_pct"),
    )


def region_performance(regions: DataFrame) -> DataFrame:
    """Each region's share of revenue and its distance from the mean regional revenue."""
    net = mart_amount(F.col("net_revenue"))
    total = regions.select(F.sum(net)).scalar()
    n = regions.select(F.count(F.lit(1))).scalar()
    return regions.select(
        "region",
        "net_revenue",
        share_pct(net, total).alias("share_pct"),
        # net - total / n, computed as (net * n - total) / n to stay exact.
        rounded_ratio(net * n - total, n, 2).alias("diff_from_mean"),
    )


def daily_revenue_series(daily: DataFrame) -> DataFrame:
    """The daily mart in date order; days without sales stay absent."""
    return daily.orderBy("sale_date")


def region_ranking(regions: DataFrame) -> DataFrame:
    """Regions ranked by net revenue, highest first; ties by region, nulls last."""
    ranked = rank_rows(regions, [F.desc("net_revenue"), F.asc_nulls_last("region")])
    return ranked.select("rank", "region", "order_count", "net_revenue")


def _product_order():
    return [
        F.desc("net_revenue"),
        F.asc_nulls_last("product_id"),
        F.asc_nulls_last("product_name"),
        F.asc_nulls_last("category"),
    ]


def product_ranking(products: DataFrame) -> DataFrame:
    """The whole product mart ranked by net revenue, highest first."""
    ranked = rank_rows(products, _product_order())
    return ranked.select(
        "rank",
        "product_id",
        "product_name",
        "category",
        "order_count",
        "total_units_sold",
        "net_revenue",
        "avg_unit_price",
        "avg_discount_pct",
    )


def top_products(products: DataFrame, n: int = 12) -> DataFrame:
    """The first ``n`` rows of the product ranking, for the dashboard's bar chart.

    A distributed top-k (``orderBy().limit()``) picks the rows; only those
    ``n`` rows are then numbered.
    """
    top = products.orderBy(*_product_order()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_product_order())).cast("int"))
    return ranked.select("rank", "product_name", "net_revenue", "total_units_sold", "avg_discount_pct").orderBy("rank")


def top_order_lines(stg: DataFrame, day: dt.date, n: int = 20) -> DataFrame:
    """The day's ``n`` largest staged lines by net revenue rounded to cents."""
    rows = (
        with_revenue(stg)
        .where(F.col("sale_date") == F.lit(day))
        .withColumn("_line", F.round(F.col("net"), 2))
    )
    order = [F.desc("_line"), F.asc("order_id"), F.asc("file_id"), F.asc("line_no")]
    top = rows.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank",
        "order_id",
        "qty",
        F.col("unit_price").cast("double").alias("unit_price"),
        F.col("discount_pct").cast("double").alias("discount_pct"),
        F.col("_line").cast("double").alias("line_revenue"),
    ).orderBy("rank")


def day_revenue(daily: DataFrame, day: dt.date) -> DataFrame:
    """Net revenue recorded for one sale date (no row when there were no sales)."""
    return daily.where(F.col("sale_date") == F.lit(day)).select("sale_date", "net_revenue")


def period_over_period(daily: DataFrame, period: str = "day") -> DataFrame:
    """Revenue per day, week (Monday start) or month, with change from the previous period.

    The previous period is the immediately preceding calendar period; when
    it had no sales its revenue is null (gaps are not skipped).  Matching
    uses an equi-join on the period start, not an ordered window.
    """
    if period == "day":
        start = F.col("sale_date")
        step = {"days": 1}
    elif period == "week":
        start = F.date_trunc("week", F.col("sale_date")).cast("date")
        step = {"days": 7}
    elif period == "month":
        start = F.trunc(F.col("sale_date"), "month")
        step = {"months": 1}
    else:
        raise ValueError(f"period must be 'day', 'week' or 'month', not {period!r}")

    def prev_of(c):
        if "months" in step:
            return F.add_months(c, -step["months"])
        return F.date_sub(c, step["days"])

    per = daily.groupBy(start.alias("period_start")).agg(F.sum(mart_amount(F.col("net_revenue"))).alias("_net"))
    prev = per.select(F.col("period_start").alias("_ps"), F.col("_net").alias("_prev"))
    joined = per.join(prev, prev_of(F.col("period_start")) == F.col("_ps"), "left")
    change = F.col("_net") - F.col("_prev")
    return joined.select(
        "period_start",
        F.col("_net").cast("double").alias("net_revenue"),
        F.col("_prev").cast("double").alias("prev_net_revenue"),
        change.cast("double").alias("change"),
        share_pct(change, F.col("_prev")).alias("change_pct"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), checked against the DataFrame code by the tests.
# Shares and means are exact integer arithmetic on cents.

_M = MART_CTES_SQL
_c = cents_sql
_rd = round_div_sql

REVENUE_KPIS_SQL = f"""WITH {_M}
SELECT CAST(sum({_c('net_revenue')}) AS DOUBLE) / 100 AS total_revenue,
    CAST(sum(order_count) AS BIGINT) AS total_orders,
    CAST(sum(unique_customers) AS BIGINT) AS total_customers,
    CAST({_rd(f"sum({_c('avg_order_value')})", 'count(*)')} AS DOUBLE) / 100 AS avg_order_value
FROM daily_mart"""

CATEGORY_MIX_SQL = f"""WITH {_M},
cat AS (SELECT category, sum({_c('net_revenue')}) AS rev, CAST(sum(total_units_sold) AS BIGINT) AS units FROM product_mart GROUP BY category),
tot AS (SELECT sum(rev) AS total FROM cat)
SELECT category, CAST(rev AS DOUBLE) / 100 AS revenue, units,
    CAST({_rd('rev * 10000', 'total')} AS DOUBLE) / 100 AS share_pct
FROM cat, tot"""

REGION_PERFORMANCE_SQL = f"""WITH {_M},
tot AS (SELECT sum({_c('net_revenue')}) AS total, count(*) AS n FROM region_mart)
SELECT region, net_revenue,
    CAST({_rd(f"{_c('net_revenue')} * 10000", 'total')} AS DOUBLE) / 100 AS share_pct,
    CAST({_rd(f"{_c('net_revenue')} * n - total", 'n')} AS DOUBLE) / 100 AS diff_from_mean
FROM region_mart, tot"""

DAILY_REVENUE_SERIES_SQL = f"""WITH {_M}
SELECT * FROM daily_mart ORDER BY sale_date"""

REGION_RANKING_SQL = f"""WITH {_M}
SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC, region ASC NULLS LAST) AS INTEGER) AS rank,
    region, order_count, net_revenue
FROM region_mart ORDER BY rank"""

_PRODUCT_ORDER = "net_revenue DESC, product_id ASC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST"

PRODUCT_RANKING_SQL = f"""WITH {_M}
SELECT CAST(row_number() OVER (ORDER BY {_PRODUCT_ORDER}) AS INTEGER) AS rank,
    product_id, product_name, category, order_count, total_units_sold, net_revenue, avg_unit_price, avg_discount_pct
FROM product_mart ORDER BY rank"""

TOP_PRODUCTS_SQL = f"""WITH {_M}
SELECT rank, product_name, net_revenue, total_units_sold, avg_discount_pct FROM (
    SELECT CAST(row_number() OVER (ORDER BY {_PRODUCT_ORDER}) AS INTEGER) AS rank, *
    FROM product_mart
) WHERE rank <= 12 ORDER BY rank"""

TOP_ORDER_LINES_SQL = f"""WITH {_M}
SELECT rank, order_id, qty, unit_price, discount_pct, line_revenue FROM (
    SELECT CAST(row_number() OVER (ORDER BY round(net, 2) DESC, order_id, file_id, line_no) AS INTEGER) AS rank,
        order_id, qty, CAST(unit_price AS DOUBLE) AS unit_price, CAST(discount_pct AS DOUBLE) AS discount_pct,
        CAST(round(net, 2) AS DOUBLE) AS line_revenue
    FROM stg_lines WHERE sale_date = DATE '2025-03-15'
) WHERE rank <= 20 ORDER BY rank"""

DAY_REVENUE_SQL = f"""WITH {_M}
SELECT sale_date, net_revenue FROM daily_mart WHERE sale_date = DATE '2025-03-15'"""

PERIOD_OVER_PERIOD_SQL = f"""WITH {_M},
per AS (SELECT sale_date AS period_start, {_c('net_revenue')} AS net FROM daily_mart)
SELECT p.period_start, CAST(p.net AS DOUBLE) / 100 AS net_revenue,
    CAST(q.net AS DOUBLE) / 100 AS prev_net_revenue,
    CAST(p.net - q.net AS DOUBLE) / 100 AS change,
    CAST({_rd('(p.net - q.net) * 10000', 'q.net')} AS DOUBLE) / 100 AS change_pct
FROM per p LEFT JOIN per q ON q.period_start = p.period_start - INTERVAL 1 DAY"""

"""Report operators on small hand-made marts (made-up figures for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from revmart.functions.ordering import rank_rows
from revmart.operators import reports

DAILY = "sale_date date, order_count bigint, unique_customers bigint, net_revenue double, gross_revenue double, avg_order_value double"


def daily(spark, rows):
    return spark.createDataFrame(
        [(d, 1, 1, n, n, n) for d, n in rows],
        DAILY,
    )


def test_period_over_period_by_week_and_month(spark):
    d = dt.date
    mart = daily(
        spark,
        [(d(2025, 3, 3), 10.0), (d(2025, 3, 9), 5.05), (d(2025, 3, 10), 20.0), (d(2025, 3, 31), 1.0), (d(2025, 4, 1), 3.0)],
    )
    weeks = {r.period_start: r for r in reports.period_over_period(mart, "week").collect()}
    assert weeks[d(2025, 3, 3)].net_revenue == 15.05 and weeks[d(2025, 3, 3)].prev_net_revenue is None
    assert weeks[d(2025, 3, 10)].prev_net_revenue == 15.05
    assert weeks[d(2025, 3, 10)].change_pct == 32.89
    # the week of 2025-03-24 had no sales: the next week has no previous figure
    assert weeks[d(2025, 3, 31)].prev_net_revenue is None
    months = {r.period_start: r for r in reports.period_over_period(mart, "month").collect()}
    assert months[d(2025, 3, 1)].net_revenue == 36.05
    assert abs(months[d(2025, 4, 1)].change - (-33.05)) < 1e-9
    assert months[d(2025, 4, 1)].change_pct == -91.68


def test_day_over_day_zero_previous(spark):
    d = dt.date
    mart = daily(spark, [(d(2025, 3, 1), 0.0), (d(2025, 3, 2), 4.0)])
    rows = {r.period_start: r for r in reports.period_over_period(mart).collect()}
    assert rows[d(2025, 3, 2)].prev_net_revenue == 0.0 and rows[d(2025, 3, 2)].change_pct is None


def test_rank_rows_is_a_contiguous_total_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"), (F.col("id") % 3).alias("g"))
    ranked = rank_rows(df, [F.desc("k"), F.asc("g")], partitions=7).collect()
    assert [r["rank"] for r in ranked] == list(range(1, 1001))
    keys = [(r.k, r.g) for r in ranked]
    assert keys == sorted(keys, key=lambda t: (-t[0], t[1]))


def test_kpis_on_empty_mart(spark):
    empty = spark.createDataFrame([], DAILY)
    row = reports.revenue_kpis(empty).first()
    assert row.total_revenue is None and row.total_orders is None and row.avg_order_value is None

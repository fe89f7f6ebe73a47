"""Discovery, alignment, deduplication and checks on a tiny hand-made landing area."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import duck
from landing_fixture import build
from revmart import jobs
from revmart.operators import marts, staging
from revmart.plans import inventory


@pytest.fixture(scope="module")
def root(spark):
    return build(spark)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_discovery_keeps_daily_csvs_only(spark, root):
    got = rows(jobs.discover_files(spark, root), "file_id", "folder", "file_date")
    assert [g[0] for g in got] == [1, 2, 3, 4, 7, 8, 9, 10]
    assert dict((g[0], g[1]) for g in got)[3] == "late_arrivals"


def test_pending_reasons(spark, root):
    got = dict(rows(jobs.pending_files(spark, root), "file_id", "reason"))
    assert 1 not in got
    assert got[2] == "new"


def test_alignment_by_name_then_position(spark, root):
    scanned = jobs.scan_sales_files(spark, root)
    r = scanned.where((F.col("file_id") == 3) & (F.col("line_no") == 1)).first()
    assert (r.qty, r.unit_price) == ("2", "12.00")
    r = scanned.where((F.col("file_id") == 2) & (F.col("line_no") == 1)).first()
    assert r.qty == "1"
    assert scanned.where(F.col("file_id") == 8).count() == 0
    r = scanned.where(F.col("file_id") == 11).count()
    assert r == 0
    r = scanned.where((F.col("file_id") == 2) & (F.col("line_no") == 4)).first()
    assert r.unit_price is None


def test_raw_keeps_first_arrival(spark, root):
    raw = jobs.rebuild_raw_from_drops(spark, root)
    ids = [r.order_id for r in raw.collect()]
    assert len(ids) == len(set(ids))
    by_id = {r.order_id: (r.file_id, r.line_no) for r in raw.collect()}
    assert by_id["ORD000000000000001"] == (1, 1)
    assert by_id["ORD000000000000003"] == (1, 3)
    # late_arrivals/ sorts before the main folder of the same feed
    assert by_id["ORD000000000000008"] == (3, 1)
    assert by_id[None] == (1, 5)
    assert raw.where(F.col("file_id") == 9).count() == 0


def test_quality_findings(spark, root):
    found = rows(jobs.run_quality_checks(spark, root), "check", "status", "detail", "file")
    texts = {(c, s, d, f) for c, s, d, f in found}
    assert ("Parse", "FAIL", "Error tokenizing data. C error: Expected 10 fields in line 3, saw 11", "sales_2025-03-06.csv") in texts
    assert ("Schema Drift", "FAIL", "Extra={'quantity'} Missing={'qty'}", "sales_2025-03-02.csv") in texts
    assert ("Schema Drift", "FAIL", "Extra={'coupon'} Missing={}", "sales_2025-03-07.csv") in texts
    assert ("Schema Drift", "PASS", "Schema OK", "sales_2025-03-04.csv") in texts
    assert ("Null Spike", "FAIL", "unit_price has 20.0% nulls", "sales_2025-03-02.csv") in texts
    assert ("Row Count", "WARN", "Only 0 rows — suspiciously low", "sales_2025-03-08.csv") in texts
    assert ("Duplicates (cross-file)", "FAIL", "Removed 2 cross-file duplicate order_ids", "") in texts
    fresh = [t for t in texts if t[0] == "Freshness/Missing Files"]
    assert fresh == [("Freshness/Missing Files", "FAIL", "Missing dates: ['2025-03-03']", "")]


def test_cross_file_removals_name_the_kept_row(spark, root):
    got = rows(jobs.dedup_across_files(spark, root), "file_id", "line_no", "kept_file_id", "kept_line_no", "removed_total")
    assert got == [(2, 3, 1, 3, 2), (4, 1, 3, 1, 2)]


def test_quarantine(spark, root):
    got = rows(jobs.quarantine_files(spark, root), "file_id", "header_fields", "reason")
    assert got == [(9, 11, "column_count")]


def test_marts_match_reference_sql_on_fixture(spark, root):
    con = duck(root)
    for name, sql in [
        ("rebuild_raw_from_drops", inventory.RAW_SALES_SQL),
        ("stg_sales", staging.STG_SALES_SQL),
        ("fct_daily_revenue", marts.FCT_DAILY_REVENUE_SQL),
        ("fct_product_summary", marts.FCT_PRODUCT_SUMMARY_SQL),
    ]:
        assert_same_rows(getattr(jobs, name)(spark, root).collect(), con.sql(sql).fetchall())


def test_daily_mart_values(spark, root):
    got = {r.sale_date: r for r in jobs.fct_daily_revenue(spark, root).collect()}
    d1 = got[dt.date(2025, 3, 1)]
    # lines 1, 2 and 3 of file 1 and the null-id line 5 is dropped by staging
    assert (d1.order_count, d1.unique_customers) == (3, 2)
    assert d1.gross_revenue == 2 * 10 + 20 + 15
    assert d1.net_revenue == 18 + 20 + 12
    d4 = got[dt.date(2025, 3, 4)]
    # discount 1.5 gives negative net
    assert d4.net_revenue == 12.0 - 4.0

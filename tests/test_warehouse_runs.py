"""Runs that share a warehouse, start from another system's registry, or have nothing to load. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import landing_fixture
from revmart import jobs
from revmart.operators.quality import check_freshness
from revmart.operators.staging import validate_contract
from revmart.plans.ingest import commit_ingest, plan_ingest
from revmart.sources import warehouse
from revmart.sources.tables import SCHEMAS
from revmart.sources.warehouse import Warehouse

ORDER = ("2025-03-01T09:00:00", "C00001", "P001", "Lamp", "Home", "2", "10.00", "0.10", "North")


def _file(file_id, day, md5):
    name = f"sales_2025-03-{day:02d}.csv"
    return (file_id, 1, f"landing/feed_1/{name}", name, dt.datetime(2025, 3, day + 1, 1), 100, md5, landing_fixture.H10)


def _frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def _lines(spark, *orders):
    return _frame(spark, "order_lines", [landing_fixture.line(f, n, f"ORD{o:015d}", *ORDER) for f, n, o in orders])


def _load(spark, wh, batch, files, lines, prior):
    feeds = _frame(spark, "feeds", [(1, "export", "store", dt.date(2025, 3, 1), dt.date(2025, 3, 2))])
    plan = plan_ingest(feeds, _frame(spark, "drop_files", files), lines, wh.registry(), batch, prior_raw=prior)
    commit_ingest(plan, wh, batch)
    return plan


def _orders(wh):
    return sorted(int(r.order_id[3:]) for r in wh.raw_sales().select("order_id").collect())


def test_a_rerun_without_rows_leaves_nothing_of_a_stopped_run(spark, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp())
    commit = Warehouse.commit
    monkeypatch.setattr(Warehouse, "commit", lambda *_: None)  # the run stops before its last write
    _load(spark, wh, 1, [_file(1, 1, "a")], _lines(spark, (1, 1, 1), (1, 2, 1)), None)
    monkeypatch.setattr(Warehouse, "commit", commit)
    assert _orders(wh) == [] and wh.registry().count() == 0
    _load(spark, wh, 1, [], _lines(spark, (1, 1, 1)), None)
    assert _orders(wh) == [] and wh.registry().count() == wh.order_copies().count() == 0


def test_orders_of_files_registered_elsewhere_stay_out(spark):
    wh = Warehouse(spark, tempfile.mkdtemp())
    wh.seed(_frame(spark, "file_registry", [(1, "sales_2025-03-01.csv", "a", dt.datetime(2025, 3, 2), 1)]))
    lines = _lines(spark, (1, 1, 1), (2, 1, 2), (3, 1, 1), (3, 2, 3))
    _load(spark, wh, 2, [_file(1, 1, "a"), _file(2, 2, "b")], lines, None)
    _load(spark, wh, 3, [_file(1, 1, "a"), _file(2, 2, "b"), _file(3, 3, "c")], lines, wh.raw_sales())
    assert _orders(wh) == [2, 3]


def test_a_changed_file_counts_its_repeated_orders(spark):
    wh = Warehouse(spark, tempfile.mkdtemp())
    _load(spark, wh, 1, [_file(1, 1, "a")], _lines(spark, (1, 1, 1), (1, 2, 2)), None)
    plan = _load(spark, wh, 2, [_file(1, 1, "changed")], _lines(spark, (1, 1, 1), (1, 2, 2), (1, 3, 3)), wh.raw_sales())
    assert _orders(wh) == [1, 2, 3]
    assert plan.removals.count() == 2


@pytest.fixture(scope="module")
def nothing(spark):
    root = tempfile.mkdtemp()
    for name, schema in SCHEMAS.items():
        rows = [(1, "export", "store", dt.date(2025, 3, 1), dt.date(2025, 3, 2))] if name == "feeds" else []
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize(
    "job", ["ingest_daily_drops", "build_revenue_marts", "refresh_marts_incremental", "ingest_drops_stream", "daily_revenue_stream", "dq_alert_stream"]
)
def test_no_files(spark, nothing, job):
    assert getattr(jobs, job)(spark, nothing).collect() == []


def test_no_files_deadlines(spark, nothing):
    assert jobs.sla_monitor_stream(spark, nothing).count() == 2


def test_contract_of_missing_names_and_trailing_newlines(spark):
    rows = [(1, 1, "ORD000000000000001\n", "2025-03-01T09:00:00", "C00001\n", "P001", None, "Home", "2", "10.00", "0.10", "North")]
    names = ["order_id", "order_timestamp", "customer_id", "product_id", "product_name", "category", "qty", "unit_price", "discount_pct", "region"]
    raw = spark.createDataFrame(rows, "file_id bigint, line_no bigint, " + ", ".join(f"{n} string" for n in names))
    catalog = _frame(spark, "product_catalog", [("P001", "Lamp", "Home", 10.0, dt.date(2024, 1, 1), None)])
    assert validate_contract(raw, catalog).first().violations == ["customer_id_pattern", "missing_product_name", "order_id_pattern"]


def test_a_feed_that_starts_later_is_fresh(spark):
    feeds = _frame(spark, "feeds", [(7, "export", "store", dt.date(2025, 6, 1), None)])
    found = check_freshness(feeds, _frame(spark, "drop_files", [])).collect()
    assert [(r.status, r.detail, r.feed_id) for r in found] == [("PASS", "All 0 files present", 7)]


def test_reading_raw_sales_moves_no_rows(spark):
    wh = Warehouse(spark, tempfile.mkdtemp())
    _load(spark, wh, 0, [_file(1, 1, "a")], _lines(spark, (1, 1, 1), (1, 2, 2)), None)
    plan = wh.raw_sales()._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_marts_are_written_without_a_shuffle_where_tasks_fill_files(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "ROWS_PER_FILE", 10)
    wh, setting = Warehouse(spark, tempfile.mkdtemp()), "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    for version, days in (("1", "id % 4"), ("2", "id % 40")):  # ten rows, and one, per task and day
        written = wh.write_mart(spark.range(0, 120, 1, 3).selectExpr("id", f"nullif({days}, 3) as day"), "sales", version, "day", in_place=True)
        files = written.select("day", F.input_file_name().alias("file")).distinct().groupBy("day").count().collect()
        assert {r["count"] for r in files} == ({3} if version == "1" else {1})
        assert written.count() == 120 and sorted(r.id for r in written.where("day is null").collect())[:2] == [3, 7 if version == "1" else 43]
    assert spark.conf.get(setting) == before

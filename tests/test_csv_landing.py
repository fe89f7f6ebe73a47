"""Reading a folder of CSV drops into the landing tables, then loading it."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from revmart.operators import discovery, marts, staging
from revmart.plans.inventory import DropState
from revmart.sources.csv_landing import read_csv_landing
from revmart.sources.tables import FILE_REGISTRY

H = "order_id,order_timestamp,customer_id,product_id,product_name,category,qty,unit_price,discount_pct,region"


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_csv_folder_round_trip(spark, tmp_path):
    root = str(tmp_path)
    # Made-up drops for the test: a quoted name with a comma, a repeated id,
    # a late file that renames a column, an empty file and a marker file.
    write(
        root,
        "landing/feed_1/sales_2025-03-01.csv",
        H + "\n"
        'ORD000000000000001,2025-03-01T09:00:00,C00001,P001,"Lamp, large",Home,2,10.00,0.10,North\n'
        "ORD000000000000002,2025-03-01T10:00:00,C00002,P002,Pen,Stationery,1,5.00,,South\n"
        "ORD000000000000001,2025-03-01T11:00:00,C00001,P001,Lamp,Home,9,10.00,0,North\n",
    )
    write(
        root,
        "landing/feed_1/late_arrivals/sales_2025-03-02.csv",
        H.replace("qty", "quantity") + "\r\n" "ORD000000000000003,2025-03-02T09:00:00,C00003,P002,Pen,Stationery,4,5.00,0.5,East\r\n",
    )
    write(root, "landing/feed_1/sales_2025-03-03.csv", "")
    write(root, "landing/feed_1/_SUCCESS", "")
    drop_files, order_lines = read_csv_landing(spark, root)
    files = {r.path: r for r in drop_files.collect()}
    assert set(files) == {
        "landing/feed_1/sales_2025-03-01.csv",
        "landing/feed_1/late_arrivals/sales_2025-03-02.csv",
        "landing/feed_1/sales_2025-03-03.csv",
    }
    first = files["landing/feed_1/sales_2025-03-01.csv"]
    assert first.header_line == H and first.feed_id == 1 and first.file_name == "sales_2025-03-01.csv"
    empty = files["landing/feed_1/sales_2025-03-03.csv"]
    assert empty.header_line is None and empty.size_bytes == 0
    lines = {(r.file_id, r.line_no): r for r in order_lines.collect()}
    assert len(lines) == 4
    quoted = lines[(first.file_id, 1)]
    assert quoted.product_name == "Lamp, large" and quoted.n_fields == 10 and quoted.extra_fields == []
    assert lines[(first.file_id, 2)].discount_pct is None

    registry = spark.createDataFrame([], FILE_REGISTRY)
    state = DropState(drop_files, order_lines, registry, dt.datetime(2100, 1, 1))
    assert discovery.discover_files(drop_files, dt.datetime(2100, 1, 1)).count() == 3
    raw = state.raw()
    assert sorted(r.order_id for r in raw.collect()) == [
        "ORD000000000000001",
        "ORD000000000000002",
        "ORD000000000000003",
    ]
    kept = raw.where(F.col("order_id") == "ORD000000000000001").first()
    assert kept.qty == "2"
    daily = {r.sale_date: r.net_revenue for r in marts.fct_daily_revenue(staging.stg_sales(raw)).collect()}
    assert daily == {dt.date(2025, 3, 1): 23.0, dt.date(2025, 3, 2): 10.0}

"""A tiny landing area built in the tests, with the defects the loader must handle.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from revmart.sources.tables import SCHEMAS

H10 = "order_id,order_timestamp,customer_id,product_id,product_name,category,qty,unit_price,discount_pct,region"


def line(file_id, line_no, *fields, extra=()):
    f = list(fields) + [None] * (10 - len(fields))
    return (file_id, line_no, *f[:10], len(fields) + len(extra), list(extra))


def build(spark: SparkSession) -> str:
    """Write the six tables under a new folder and return it."""
    root = tempfile.mkdtemp(prefix="revmart-landing-")
    ts = dt.datetime
    feeds = [(1, "store export 1", "store", dt.date(2025, 3, 1), dt.date(2025, 3, 4))]
    files = [
        # id, feed, path, name, delivered, size, md5, header
        (1, 1, "landing/feed_1/sales_2025-03-01.csv", "sales_2025-03-01.csv", ts(2025, 3, 2, 1), 100, "h1", H10),
        (2, 1, "landing/feed_1/sales_2025-03-02.csv", "sales_2025-03-02.csv", ts(2025, 3, 3, 3), 100, "h2",
         H10.replace("qty", "quantity")),
        (3, 1, "landing/feed_1/late_arrivals/sales_2025-03-04.csv", "sales_2025-03-04.csv", ts(2025, 3, 7, 9), 100, "h3",
         "order_id,order_timestamp,customer_id,product_id,product_name,category,unit_price,qty,discount_pct,region"),
        (4, 1, "landing/feed_1/sales_2025-03-04.csv", "sales_2025-03-04.csv", ts(2025, 3, 5, 1), 100, "h4", " " + H10 + " "),
        (5, 1, "landing/feed_1/_SUCCESS", "_SUCCESS", ts(2025, 3, 5, 1), 0, "e0", None),
        (6, 1, "landing/feed_1/archive/sales_2025-03-01.csv", "sales_2025-03-01.csv", ts(2025, 3, 9), 100, "h1", H10),
        (7, 1, "landing/feed_1/sales_2025-03-05.csv", "sales_2025-03-05.csv", ts(2025, 3, 6, 1), 0, "e0", None),
        (8, 1, "landing/feed_1/sales_2025-03-06.csv", "sales_2025-03-06.csv", ts(2025, 3, 7, 1), 100, "h8", H10),
        (9, 1, "landing/feed_1/sales_2025-03-07.csv", "sales_2025-03-07.csv", ts(2025, 3, 8, 1), 100, "h9", H10 + ",coupon"),
        (10, 1, "landing/feed_1/sales_2025-03-08.csv", "sales_2025-03-08.csv", ts(2025, 3, 9, 1), 50, "h10", H10),
        (11, 1, "landing/feed_1/sales_2025-03-09.csv.tmp", "sales_2025-03-09.csv.tmp", ts(2025, 3, 10, 1), 100, "h11", H10),
    ]
    lines = [
        line(1, 1, "ORD000000000000001", "2025-03-01T09:00:00", "C00001", "P001", "Lamp", "Home", "2", "10.00", "0.10", "North"),
        line(1, 2, "ORD000000000000002", "2025-03-01T15:00:00", "C00002", "P001", "Lamp", "Home", "1", "20.00", None, "North"),
        line(1, 3, "ORD000000000000003", "2025-03-01T16:00:00", "C00001", "P002", "Pen", "Stationery", "3", "5.00", "0.20", "South"),
        line(1, 4, "ORD000000000000001", "2025-03-01T17:00:00", "C00001", "P001", "Lamp", "Home", "9", "10.00", "0.00", "North"),
        line(1, 5, None, "2025-03-01T18:00:00", "C00003", "P001", "Lamp", "Home", "1", "10.00", "0", "East"),
        line(1, 6, None, "2025-03-01T19:00:00", "C00003", "P001", "Lamp", "Home", "5", "10.00", "0", "East"),
        line(2, 1, "ORD000000000000004", "2025-03-02T08:00:00", "C00001", "P001", "Lamp", "Home", "1", "12.00", "0.00", "East"),
        line(2, 2, "ORD000000000000005", "2025-03-02T09:00:00", "C00003", "P002", "Pen", "Stationery", "4", "5.00", "0.50", "South"),
        line(2, 3, "ORD000000000000003", "2025-03-02T10:00:00", "C00001", "P002", "Pen", "Stationery", "7", "5.00", "0.00", "North"),
        line(2, 4, "ORD000000000000006", "2025-03-02T11:00:00", "C00002", "P002", "Pen", "Stationery", "1", "NA", "0.00", "West"),
        line(2, 5, "ORD000000000000007", "not-a-time", "C00002", "P001", "Lamp", "Home", "1", "12.00", "0.00", "West"),
        # reordered header: unit_price before qty
        line(3, 1, "ORD000000000000008", "2025-03-04T12:00:00", "C00002", "P001", "Lamp", "Home", "12.00", "2", "0.50", "South"),
        line(3, 2, "ORD000000000000009", "2025-03-03T12:00:00", "C00002", "P001", "Lamp", "Home", "12.00", "1", "0", "South"),
        line(4, 1, "ORD000000000000008", "2025-03-04T12:00:00", "C00002", "P001", "Lamp", "Home", "3", "99.00", "0", "South"),
        line(4, 2, "ORD000000000000010", "2025-03-04T13:00:00", "C00004", "P003", "Mug", "Home", "1", "8.00", "1.5", "North"),
        # a line wider than its header: the file is unreadable
        line(8, 1, "ORD000000000000011", "2025-03-06T10:00:00", "C00001", "P001", "Lamp", "Home", "1", "10", "0", "North"),
        line(8, 2, "ORD000000000000012", "2025-03-06T11:00:00", "C00001", "P001", "Lamp", "Home", "1", "10", "0", "North", extra=("x",)),
        # eleven header names: quarantined
        line(9, 1, "ORD000000000000013", "2025-03-07T10:00:00", "C00001", "P001", "Lamp", "Home", "1", "10", "0", "North", extra=("c",)),
        # nine fields on a ten-name header: padded, fine
        line(11, 1, "ORD000000000000014", "2025-03-09T10:00:00", "C00001", "P001", "Lamp", "Home", "1", "10", "0"),
    ]
    catalog = [
        ("P001", "Lamp", "Home", 10.0, dt.date(2024, 1, 1), None),
        ("P002", "Pen", "Stationery", 5.0, dt.date(2024, 1, 1), None),
        ("P003", "Cup", "Home", 8.0, dt.date(2024, 1, 1), None),
    ]
    registry = [(1, "sales_2025-03-01.csv", "h1", ts(2025, 3, 2, 4, 30), 1)]
    qlog = [
        (1, ts(2025, 3, 2, 4, 30), "Duplicates (intra-file)", "FAIL", "1 duplicate order_ids", "sales_2025-03-01.csv", 1),
        (1, ts(2025, 3, 2, 4, 30), "Schema Drift", "PASS", "Schema OK", "sales_2025-03-01.csv", 1),
        (1, ts(2025, 3, 2, 4, 30), "Duplicates (cross-file)", "PASS", "No cross-file duplicates", "", None),
    ]
    data = {
        "feeds": feeds,
        "drop_files": files,
        "order_lines": lines,
        "product_catalog": catalog,
        "file_registry": registry,
        "quality_log": qlog,
    }
    for name, rows in data.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root

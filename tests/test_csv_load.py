"""From a folder of CSV drops to marts. All rows are made up for the tests, damaged files included."""

from __future__ import annotations

import tempfile

import pytest

from landing_fixture import H10
from revmart.plans.csv_load import read_csv_files
from revmart.sources.csv_records import csv_records
from revmart.sources.tables import CSV_FILES


def _order(n: int, name: str = "Lamp", price: str = "10.00") -> str:
    return f"ORD{n:015d},2025-03-01T09:00:00,C00001,P001,{name},Home,2,{price},0.10,North\n"


FILES = {
    "feed_1/sales_2025-03-01.csv": "﻿" + H10 + "\r\n" + _order(1, '"Lamp, ""large""\r\nand red"') + "\n\n" + _order(2, '"NA"'),
    "feed_1/late_arrivals/sales_2025-03-01.csv": H10.replace("qty", '"quantity"') + "\n" + _order(2) + _order(3),
    "feed_1/sales_2025-03-02.csv": (H10 + "\n" + _order(4, "Café")).encode("latin-1"),
    "feed_1/sales_2025-03-03.csv": H10 + "\n" + _order(5) + _order(6, '"Lamp'),
    "feed_1/sales_2025-03-04.csv": "",
    "feed_1/sales_2025-03-05.csv": H10 + "\n",
    "feed_1/sales_2025-03-06.csv": H10 + "\n" + _order(7) + _order(7),
    "feed_1/sales_2025-03-07.csv": H10 + ",note\n" + _order(8),
    "feed_1/sales_2025-03-08.csv": H10 + "\n" + _order(9).replace("\n", ",more\n"),
    "feed_1/sales_2025-03-09.csv": "\n\r\n",
    "feed_1/archive/sales_2025-03-01.csv": H10 + "\n" + _order(10),
    "feed_2/sales_2025-03-01.csv": H10 + "\n" + f"ORD{11:015d},2025-03-01T09:00:00",
}


@pytest.fixture(scope="module")
def files(spark):
    rows = [(path, content if isinstance(content, bytes) else content.encode()) for path, content in FILES.items()]
    return spark.createDataFrame(rows, CSV_FILES)


def test_records_of_a_file():
    assert list(csv_records(b'a,"b\r\nc"\r\n\n"",x\ry\n"d""e",f"g')) == [["a", "b\r\nc"], ["", "x\ry"], ['d"e', 'f"g']]
    assert list(csv_records(b"")) == []
    long = b"x" * 200_000
    assert list(csv_records(long)) == [[long.decode()]]
    with pytest.raises(ValueError):
        list(csv_records(b'a,b\n"c,d\n'))
    with pytest.raises(ValueError):
        list(csv_records(b"a,\xff\n"))


def test_reading_keeps_quoted_text_and_leaves_out_damaged_files(files):
    rows = {(r.path[5:], r.record_no): r for r in read_csv_files(files).collect()}
    day = "/sales_2025-03-0"
    assert sorted(rows) == sorted(
        [
            (f"1{day}1.csv", 1), (f"1{day}1.csv", 2), (f"1/late_arrivals{day}1.csv", 1), (f"1/late_arrivals{day}1.csv", 2),
            (f"1{day}6.csv", 1), (f"1{day}6.csv", 2), (f"1{day}7.csv", 1), (f"2{day}1.csv", 1),
        ]
    )
    assert rows[f"1{day}1.csv", 1].product_name == 'Lamp, "large"\r\nand red'
    assert rows[f"1{day}1.csv", 2].product_name is None
    assert rows[f"1/late_arrivals{day}1.csv", 1].qty == "2"
    assert rows[f"2{day}1.csv", 1].customer_id is None

"""Parsing rules for raw sales text, on small hand-made values."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from revmart.functions import findings, parsing


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-03-01T10:05:06", dt.datetime(2025, 3, 1, 10, 5, 6)),
        ("2025-03-01 10:05:06", dt.datetime(2025, 3, 1, 10, 5, 6)),
        ("2025/03/01T10:05:06", dt.datetime(2025, 3, 1, 10, 5, 6)),
        ("2025-03-01T10:05", dt.datetime(2025, 3, 1, 10, 5)),
        ("2025-03-01", dt.datetime(2025, 3, 1)),
        ("  2025-03-01T10:05:06  ", dt.datetime(2025, 3, 1, 10, 5, 6)),
        ("2025-03-01T10:05:06.123456", dt.datetime(2025, 3, 1, 10, 5, 6, 123456)),
        ("2025-03-01T10:05:06Z", dt.datetime(2025, 3, 1, 10, 5, 6)),
        ("2025-03-01T23:30:00-05:00", dt.datetime(2025, 3, 1, 23, 30)),
        ("2025-03-01T23:30:00+05:00", dt.datetime(2025, 3, 1, 23, 30)),
        ("2025-03", None),
        ("2025", None),
        ("03/15/2025 10:00", None),
        ("2025-13-01T00:00:00", None),
        ("2025-02-30", None),
        ("2025-03-01T24:00:00", None),
        ("2025-03-01T10:00:60", None),
        ("2025-03/01", None),
        ("not-a-time", None),
        ("", None),
        (None, None),
    ],
)
def test_order_timestamp(spark, text, expected):
    assert one(spark, parsing.parse_order_timestamp, text) == expected


@pytest.mark.parametrize(
    "text, qty, price, discount",
    [
        ("3", 3, decimal.Decimal("3.0000"), decimal.Decimal("3.0000")),
        ("3.0", 3, decimal.Decimal("3.0000"), decimal.Decimal("3.0000")),
        ("2.5", 2, decimal.Decimal("2.5000"), decimal.Decimal("2.5000")),
        ("3.5", 4, decimal.Decimal("3.5000"), decimal.Decimal("3.5000")),
        (" 7 ", 7, decimal.Decimal("7.0000"), decimal.Decimal("7.0000")),
        ("-1", -1, decimal.Decimal("-1.0000"), decimal.Decimal("-1.0000")),
        ("+4", 4, decimal.Decimal("4.0000"), decimal.Decimal("4.0000")),
        ("0.12345", 0, decimal.Decimal("0.1235"), decimal.Decimal("0.1235")),
        ("1e1", None, None, decimal.Decimal("0.0000")),
        ("$12.00", None, None, decimal.Decimal("0.0000")),
        ("1,299.00", None, None, decimal.Decimal("0.0000")),
        ("two", None, None, decimal.Decimal("0.0000")),
        (".5", None, None, decimal.Decimal("0.0000")),
        ("5.", None, None, decimal.Decimal("0.0000")),
        (None, None, None, decimal.Decimal("0.0000")),
    ],
)
def test_numbers(spark, text, qty, price, discount):
    assert one(spark, parsing.parse_quantity, text) == qty
    assert one(spark, parsing.parse_unit_price, text) == price
    assert one(spark, parsing.parse_discount, text) == discount


def test_null_tokens(spark):
    rows = [(t,) for t in ["", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "None", "na", " NA", "0"]]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(parsing.null_tokens_to_null(F.col("v"))).collect()]
    assert got == [None] * 9 + ["na", " NA", "0"]


@pytest.mark.parametrize(
    "name, expected",
    [
        ("sales_2025-03-01.csv", dt.date(2025, 3, 1)),
        ("sales_2025-3-12.csv", None),
        ("sales_2025-03-16 (1).csv", None),
        ("sales_2025-02-30.csv", None),
        ("daily_sales_2025-03-01.csv", None),
        ("sales.csv", None),
    ],
)
def test_file_date(spark, name, expected):
    assert one(spark, parsing.date_from_file_name, name) == expected


def test_header_split(spark):
    df = spark.createDataFrame([(" a , b,c ",), (None,), ("",)], "h string")
    got = [r[0] for r in df.select(parsing.split_header(F.col("h"))).collect()]
    assert got == [["a", "b", "c"], [], [""]]


@pytest.mark.parametrize(
    "num, den, text",
    [(1, 16, "6.2"), (3, 16, "18.8"), (1, 3, "33.3"), (2, 3, "66.7"), (8, 100, "8.0"), (1, 2000, "0.0"), (3, 2000, "0.2"), (1, 1, "100.0")],
)
def test_percent_halves_to_even(spark, num, den, text):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    assert df.select(findings.percent_one_decimal(F.col("n"), F.col("d"))).first()[0] == text


def test_set_and_list_text(spark):
    df = spark.createDataFrame([(["b", "a"], []), ([], ["x"])], "a array<string>, b array<string>")
    got = df.select(findings.python_set_text(F.col("a")), findings.python_list_text(F.col("b"))).collect()
    assert [tuple(r) for r in got] == [("{'a', 'b'}", "[]"), ("{}", "['x']")]

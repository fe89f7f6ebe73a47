"""Helpers to compare a Spark result with rows from the reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def assert_same_rows(spark_rows, sql_rows, places: int = 6) -> None:
    """Compare two row collections as multisets, rounding floats to ``places``."""
    a, b = normalized(spark_rows, places), normalized(sql_rows, places)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(
            f"{sum(a.values())} vs {sum(b.values())} rows; only in Spark: {only_a}; only in SQL: {only_b}"
        )

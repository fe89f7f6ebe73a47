"""Property checks of the text rules against plain-Python models (generated values)."""

from __future__ import annotations

import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revmart.functions import findings, parsing

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def percent_model(num: int, den: int) -> str:
    q = (decimal.Decimal(num) * 100 / decimal.Decimal(den)).quantize(decimal.Decimal("0.1"), rounding=decimal.ROUND_HALF_EVEN)
    return f"{q:.1f}"


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10_000), st.integers(1, 10_000)), min_size=1, max_size=200))
def test_percent_matches_decimal_half_even(spark, pairs):
    pairs = [(min(n, d), d) for n, d in pairs]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(findings.percent_one_decimal(F.col("n"), F.col("d"))).collect()]
    assert got == [percent_model(n, d) for n, d in pairs]


_NUMBER = re.compile(r"^[ \t\r\n]*[+-]?[0-9]+(\.[0-9]+)?[ \t\r\n]*$")


def price_model(text: str | None):
    if text is None or not _NUMBER.match(text):
        return None
    value = decimal.Decimal(text.strip(" \t\r\n")).quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)
    return value if abs(value) < decimal.Decimal(10) ** 10 else None


def qty_model(text: str | None):
    if text is None or not _NUMBER.match(text):
        return None
    value = decimal.Decimal(text.strip(" \t\r\n")).quantize(decimal.Decimal("1"), rounding=decimal.ROUND_HALF_EVEN)
    return int(value) if -(2**31) <= value < 2**31 else None


number_text = st.one_of(
    st.from_regex(r"\A[ ]?[+-]?[0-9]{1,6}(\.[0-9]{1,6})?[ ]?\Z"),
    st.sampled_from(["1e3", "$5.00", "1,299.00", ".5", "5.", "two", "", " ", "NaN", "-", "+"]),
)


@SETTINGS
@given(st.lists(number_text, min_size=1, max_size=200))
def test_number_parsing_matches_decimal_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select(parsing.parse_unit_price(F.col("v")), parsing.parse_quantity(F.col("v"))).collect()
    assert [(r[0], r[1]) for r in got] == [(price_model(t), qty_model(t)) for t in texts]

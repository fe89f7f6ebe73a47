"""Exact money arithmetic.

Revenue is computed in decimals and rounded only after aggregating, so sums
do not depend on partitioning or on floating-point order.  ``round`` on a
decimal rounds halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_MONEY = "decimal(38,8)"
MART_MONEY = "decimal(38,2)"


def gross_revenue(qty: Column, unit_price: Column) -> Column:
    """qty x unit_price, exact."""
    return qty.cast("decimal(10,0)") * unit_price


def net_revenue(qty: Column, unit_price: Column, discount: Column) -> Column:
    """qty x unit_price x (1 - discount), exact; a discount above 1 gives a negative value."""
    return gross_revenue(qty, unit_price) * (F.lit(1).cast("decimal(1,0)") - discount)


def rounded(c: Column, places: int = 2) -> Column:
    """Round an exact decimal half away from zero and present it as a double."""
    return F.round(c, places).cast("double")


def mart_amount(c: Column) -> Column:
    """Read a 2-decimal amount stored as a double back as an exact decimal."""
    return c.cast(MART_MONEY)


def _whole(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def rounded_ratio(num: Column, den: Column, places: int) -> Column:
    """num / den rounded half away from zero to ``places``, exactly, as a double.

    ``num`` and ``den`` are exact amounts with at most 2 decimals.  Both are
    scaled to whole numbers and divided with integer division, so no
    intermediate rounding can move a result across a half-cent.  Null when
    ``den`` is 0 or null.
    """
    a = _whole(num * 100 * (10**places))
    b = _whole(den * 100)
    absa, absb = F.abs(a), F.abs(b)
    whole = F.call_function("div", absa * 2 + absb, absb * 2)
    negative = (a < 0) != (b < 0)
    signed = F.when(negative, -whole).otherwise(whole)
    return F.when(b != 0, (signed.cast("decimal(38,0)") / (10**places)).cast("double"))


def share_pct(part: Column, total: Column, places: int = 2) -> Column:
    """100 x part / total rounded half away from zero; null when total is 0 or null."""
    return rounded_ratio(part * 100, total, places)

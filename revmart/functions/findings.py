"""Data-quality finding names, schema and message formatting.

The check names and message texts are part of the interface: the audit and
dashboard queries match on them, and earlier loads wrote them to the quality
log in exactly this form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Check names as written to the quality log.
FRESHNESS = "Freshness/Missing Files"
PARSE = "Parse"
SCHEMA_DRIFT = "Schema Drift"
NULL_SPIKE = "Null Spike"
DUPLICATES_IN_FILE = "Duplicates (intra-file)"
ROW_COUNT = "Row Count"
DUPLICATES_ACROSS_FILES = "Duplicates (cross-file)"

# The ten sales columns, in file order.
SALES_COLUMNS = [
    "order_id",
    "order_timestamp",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "qty",
    "unit_price",
    "discount_pct",
    "region",
]

# Columns whose null share is watched per file.
NULL_WATCHED_COLUMNS = ["order_id", "unit_price", "qty"]

FINDING_COLUMNS = ["check", "status", "detail", "file", "feed_id"]


def finding(check: str, status: Column | str, detail: Column, file: Column, feed_id: Column) -> list[Column]:
    """The five columns of a finding, in log order."""
    status_col = F.lit(status) if isinstance(status, str) else status
    return [
        F.lit(check).alias("check"),
        status_col.alias("status"),
        detail.alias("detail"),
        file.alias("file"),
        feed_id.cast("bigint").alias("feed_id"),
    ]


def only_findings(df: DataFrame) -> DataFrame:
    """Keep just the five finding columns."""
    return df.select(*FINDING_COLUMNS)


def python_set_text(names: Column) -> Column:
    """Render an array of names like a printed Python set, sorted: {'a', 'b'} or {}."""
    quoted = F.transform(F.array_sort(F.array_distinct(names)), lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.when(F.size(names) == 0, F.lit("{}")).otherwise(
        F.concat(F.lit("{"), F.array_join(quoted, ", "), F.lit("}"))
    )


def python_list_text(values: Column) -> Column:
    """Render an array of strings like a printed Python list: ['a', 'b']."""
    quoted = F.transform(values, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def percent_one_decimal(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator as text with one decimal, halves to even.

    Computed in exact integer arithmetic on tenths of a percent, so a share
    such as 1/16 (6.25%) rounds to 6.2 and 3/16 (18.75%) to 18.8.
    """
    scaled = numerator.cast("long") * 1000
    den = denominator.cast("long")
    r = scaled % den
    q = ((scaled - r) / den).cast("long")
    bump = F.when(2 * r > den, 1).when((2 * r == den) & (q % 2 == 1), 1).otherwise(0)
    tenths = q + bump
    return F.format_string("%d.%d", ((tenths - tenths % 10) / 10).cast("long"), (tenths % 10).cast("int"))

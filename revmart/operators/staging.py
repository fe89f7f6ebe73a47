"""Typed staging of raw sales and row-level checks on it.

``stg_sales`` is the single place where raw text becomes typed values;
revenue, rejects and contract validation all reuse its parsers so that
every report agrees on what a row means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmart.functions.findings import SALES_COLUMNS
from revmart.functions.money import LINE_MONEY, gross_revenue, net_revenue
from revmart.functions.parsing import (
    is_number_text,
    parse_decimal,
    parse_discount,
    parse_number_double,
    parse_order_timestamp,
    parse_quantity,
    parse_unit_price,
)

STG_COLUMNS = [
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
    "_source_file",
    "file_id",
    "line_no",
]


def typed_sales(raw: DataFrame, keep: tuple = ()) -> DataFrame:
    """All raw rows with times and numbers parsed, null where they can't be, and a missing discount as 0."""
    return raw.select(
        "order_id",
        parse_order_timestamp(F.col("order_timestamp")).alias("order_timestamp"),
        "customer_id",
        "product_id",
        "product_name",
        "category",
        parse_quantity(F.col("qty")).alias("qty"),
        parse_unit_price(F.col("unit_price")).alias("unit_price"),
        parse_discount(F.col("discount_pct")).alias("discount_pct"),
        "region",
        "_source_file",
        "file_id",
        "line_no",
        *keep,
    )


def has_required_values() -> Column:
    """Whether staging keeps a typed row."""
    return (
        F.col("order_id").isNotNull()
        & F.col("qty").isNotNull()
        & F.col("unit_price").isNotNull()
        & F.col("order_timestamp").isNotNull()
    )


def stg_sales(raw: DataFrame, keep: tuple = ()) -> DataFrame:
    """Typed staging: parse times and numbers, default a missing discount to 0.

    Rows without an order id, quantity, price or valid order time are
    dropped.  Text columns are kept exactly as received.  Extra columns or
    expressions in ``keep`` are carried along.
    """
    return typed_sales(raw, keep).where(has_required_values())


def with_revenue(stg: DataFrame) -> DataFrame:
    """Add exact ``sale_date``, ``gross`` and ``net`` to staged rows."""
    return stg.withColumns(
        {
            "sale_date": F.col("order_timestamp").cast("date"),
            "gross": gross_revenue(F.col("qty"), F.col("unit_price")),
            "net": net_revenue(F.col("qty"), F.col("unit_price"), F.col("discount_pct")),
        }
    )


def line_revenue(stg: DataFrame) -> DataFrame:
    """Gross and net revenue of every staged line, exact and unrounded."""
    return with_revenue(stg).select(
        "file_id",
        "line_no",
        "order_id",
        "sale_date",
        F.col("gross").cast(LINE_MONEY).alias("gross_revenue"),
        F.col("net").cast(LINE_MONEY).alias("net_revenue"),
    )


def staging_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows that staging drops, each with the first reason that applies."""
    typed = typed_sales(raw)
    reason = (
        F.when(F.col("order_id").isNull(), F.lit("null_order_id"))
        .when(F.col("qty").isNull(), F.lit("null_qty"))
        .when(F.col("unit_price").isNull(), F.lit("null_unit_price"))
        .when(F.col("order_timestamp").isNull(), F.lit("bad_timestamp"))
    )
    return typed.select("file_id", "line_no", "order_id", reason.alias("reason")).where(F.col("reason").isNotNull())


_EDGE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def trim_strings(raw: DataFrame) -> DataFrame:
    """Strip leading and trailing spaces, tabs, CR and LF from the ten sales columns.

    Inner spaces and case are kept, nulls stay null and an all-blank value
    becomes ''.  Applying it twice equals applying it once.
    """
    return raw.withColumns({c: F.regexp_replace(F.col(c), _EDGE, "") for c in SALES_COLUMNS})


# Allowed values of the input contract.
CATEGORIES = ["Electronics", "Grocery", "Apparel", "Stationery", "Home"]
REGIONS = ["North", "South", "East", "West"]


def validate_contract(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every raw row's violations of the input contract, as sorted distinct codes.

    Codes: ``missing_<column>`` for each null field and, for present values,
    ``order_id_pattern``, ``customer_id_pattern``, ``timestamp``,
    ``unknown_product``, ``name_mismatch``, ``category``, ``region``,
    ``qty_range``, ``price_range`` and ``discount_range``.  Matching is exact.
    The catalogue is a lookup of known products; it is broadcast only after
    a bounded size check.
    """
    from revmart.sources.sizing import broadcast_if_small

    products = broadcast_if_small(
        catalog.select(F.col("product_id").alias("_cat_id"), F.col("product_name").alias("_cat_name")).dropDuplicates(
            ["_cat_id"]
        )
    )
    rows = raw.join(products, F.col("product_id") == F.col("_cat_id"), "left")

    def code(name: str, bad: Column) -> Column:
        return F.when(bad, F.lit(name))

    qty = parse_decimal(F.col("qty"), 38, 18)
    price = parse_decimal(F.col("unit_price"), 38, 18)
    disc = parse_decimal(F.col("discount_pct"), 38, 18)
    present = {c: F.col(c).isNotNull() for c in SALES_COLUMNS}
    codes = [code(f"missing_{c}", F.col(c).isNull()) for c in SALES_COLUMNS] + [
        code("order_id_pattern", present["order_id"] & ~F.col("order_id").rlike(r"\AORD[0-9]{15}\z")),
        code("customer_id_pattern", present["customer_id"] & ~F.col("customer_id").rlike(r"\AC[0-9]{5}\z")),
        code("timestamp", present["order_timestamp"] & parse_order_timestamp(F.col("order_timestamp")).isNull()),
        code("unknown_product", present["product_id"] & F.col("_cat_id").isNull()),
        code(
            "name_mismatch",
            present["product_id"]
            & present["product_name"]
            & F.col("_cat_id").isNotNull()
            & ~F.col("product_name").eqNullSafe(F.col("_cat_name")),
        ),
        code("category", present["category"] & ~F.col("category").isin(CATEGORIES)),
        code("region", present["region"] & ~F.col("region").isin(REGIONS)),
        code(
            "qty_range",
            present["qty"]
            & ~(is_number_text(F.col("qty")) & (qty == F.floor(qty)) & qty.between(1, 100)).eqNullSafe(F.lit(True)),
        ),
        code(
            "price_range",
            present["unit_price"]
            & ~(is_number_text(F.col("unit_price")) & price.between(0.01, 10000)).eqNullSafe(F.lit(True)),
        ),
        code(
            "discount_range",
            present["discount_pct"]
            & ~(is_number_text(F.col("discount_pct")) & disc.between(0, 1)).eqNullSafe(F.lit(True)),
        ),
    ]
    violations = F.array_sort(F.array_distinct(F.array_compact(F.array(*codes))))
    return rows.select("file_id", "line_no", "order_id", violations.alias("violations"))


PROFILED_COLUMNS = ["qty", "unit_price", "discount_pct"]


def profile_columns(scanned: DataFrame, files: DataFrame) -> DataFrame:
    """Per readable file and numeric column: counts, min, max and sample stddev.

    Values are parsed by the staging number rule without rounding; text that
    does not parse counts as null.  Files without lines still get rows, with
    zero counts and null statistics.
    """
    long = scanned.select(
        "file_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), parse_number_double(F.col(c)).alias("v"))
                    for c in PROFILED_COLUMNS
                ]
            )
        ).alias("_p"),
    ).select("file_id", "_p.column_name", "_p.v")
    stats = long.groupBy("file_id", "column_name").agg(
        F.count("v").alias("n_values"),
        F.count_if(F.col("v").isNull()).alias("n_null"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.when(F.count("v") >= 2, F.stddev_samp("v")).alias("stddev"),
    )
    grid = files.where("readable").select(
        "file_id", F.explode(F.array(*[F.lit(c) for c in PROFILED_COLUMNS])).alias("column_name")
    )
    return grid.join(stats, ["file_id", "column_name"], "left").select(
        "file_id",
        "column_name",
        F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
        F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"),
        "min_value",
        "max_value",
        "stddev",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), checked against the DataFrame code by the tests.

_WS = r"'^[ \t\r\n]+|[ \t\r\n]+$'"
_NUM = r"'[ \t\r\n]*[+-]?[0-9]+(\.[0-9]+)?[ \t\r\n]*'"
_TS = (
    r"'([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})"
    r"([T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.([0-9]+))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?'"
)


def _num_sql(col: str, cast: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {_NUM}) THEN TRY_CAST(regexp_replace({col}, {_WS}, '', 'g') AS {cast}) END"


def _ts_sql(col: str) -> str:
    s = f"regexp_replace({col}, {_WS}, '', 'g')"

    def g(i: int) -> str:
        return f"regexp_extract({s}, {_TS}, {i})"

    hh = f"coalesce(nullif({g(3)}, ''), '00')"
    mi = f"coalesce(nullif({g(4)}, ''), '00')"
    ss = f"coalesce(nullif({g(6)}, ''), '00')"
    frac = f"rpad(substr({g(8)}, 1, 6), 6, '0')"
    text = f"replace({g(1)}, '/', '-') || ' ' || {hh} || ':' || {mi} || ':' || {ss} || '.' || {frac}"
    return f"CASE WHEN regexp_full_match({s}, {_TS}) AND CAST({ss} AS INTEGER) < 60 THEN TRY_CAST({text} AS TIMESTAMP) END"


def scaled_int_sql(decimal_expr: str) -> str:
    """An exact decimal as the integer of its last digit (``1.25`` at scale 2 gives 125)."""
    return f"CAST(replace(CAST({decimal_expr} AS VARCHAR), '.', '') AS HUGEINT)"


def rounded_mean_sql(scaled_sum: str, n: str, in_scale: int, out_scale: int) -> str:
    """Mean of values summed at ``in_scale`` decimals, rounded half away from zero to ``out_scale``."""
    d = f"(CAST({n} AS HUGEINT) * CAST({10 ** (in_scale - out_scale)} AS HUGEINT))"
    q = (
        f"CASE WHEN {scaled_sum} >= 0 THEN (2 * {scaled_sum} + {d}) // (2 * {d}) "
        f"ELSE -((-2 * {scaled_sum} + {d}) // (2 * {d})) END"
    )
    return f"(CAST({q} AS DOUBLE) / {10 ** out_scale})"


def stg_ctes_sql(landing_ctes: str | None = None) -> str:
    """Staging CTEs (``stg_typed``, ``stg_sales``, ``stg_lines``) over given landing CTEs."""
    from revmart.plans.landing_sql import LANDING_CTES_SQL

    return (
        (landing_ctes or LANDING_CTES_SQL)
        + f""",
stg_typed AS (
    SELECT r.*,
        {_ts_sql("order_timestamp")} AS ts_p,
        TRY_CAST(round_even({_num_sql("qty", "DECIMAL(38,18)")}, 0) AS INTEGER) AS qty_p,
        {_num_sql("unit_price", "DECIMAL(14,4)")} AS price_p,
        coalesce({_num_sql("discount_pct", "DECIMAL(7,4)")}, CAST(0 AS DECIMAL(7,4))) AS disc_p
    FROM raw_sales r
),
stg_sales AS (
    SELECT order_id, ts_p AS order_timestamp, customer_id, product_id, product_name, category,
        qty_p AS qty, price_p AS unit_price, disc_p AS discount_pct, region, _source_file, file_id, line_no,
        pending, path
    FROM stg_typed
    WHERE order_id IS NOT NULL AND qty_p IS NOT NULL AND price_p IS NOT NULL AND ts_p IS NOT NULL
),
stg_lines AS (
    SELECT *, CAST(order_timestamp AS DATE) AS sale_date,
        CAST(CAST(qty AS DECIMAL(10,0)) * unit_price AS DECIMAL(38,8)) AS gross,
        CAST(CAST(qty AS DECIMAL(10,0)) * unit_price * (1 - discount_pct) AS DECIMAL(38,8)) AS net
    FROM stg_sales
)"""
    )


STG_CTES_SQL = stg_ctes_sql()

STG_SALES_SQL = (
    "WITH "
    + STG_CTES_SQL
    + """
SELECT order_id, order_timestamp, customer_id, product_id, product_name, category, qty, unit_price, discount_pct,
    region, _source_file, file_id, line_no
FROM stg_sales"""
)

LINE_REVENUE_SQL = (
    "WITH "
    + STG_CTES_SQL
    + """
SELECT file_id, line_no, order_id, sale_date, gross AS gross_revenue, net AS net_revenue FROM stg_lines"""
)

STAGING_REJECTS_SQL = (
    "WITH "
    + STG_CTES_SQL
    + """
SELECT file_id, line_no, order_id,
    CASE WHEN order_id IS NULL THEN 'null_order_id'
         WHEN qty_p IS NULL THEN 'null_qty'
         WHEN price_p IS NULL THEN 'null_unit_price'
         ELSE 'bad_timestamp' END AS reason
FROM stg_typed
WHERE order_id IS NULL OR qty_p IS NULL OR price_p IS NULL OR ts_p IS NULL"""
)


def round_div_sql(a: str, b: str) -> str:
    """a / b of two integer expressions, rounded half away from zero; NULL when b is 0."""
    return (
        f"(CASE WHEN ({b}) = 0 THEN NULL "
        f"WHEN (({a}) < 0) <> (({b}) < 0) THEN -((2 * abs({a}) + abs({b})) // (2 * abs({b}))) "
        f"ELSE (2 * abs({a}) + abs({b})) // (2 * abs({b})) END)"
    )


def cents_sql(x: str) -> str:
    """A 2-decimal amount as whole cents."""
    return f"CAST(round(CAST({x} AS DOUBLE) * 100) AS HUGEINT)"


TRIM_STRINGS_SQL = (
    "WITH "
    + STG_CTES_SQL
    + """
SELECT file_id, line_no, feed_id, path, _source_file, _file_hash, """
    + ", ".join(f"regexp_replace({c}, {_WS}, '', 'g') AS {c}" for c in SALES_COLUMNS)
    + """
FROM raw_sales"""
)


def _validate_sql() -> str:
    present = {c: f"{c} IS NOT NULL" for c in SALES_COLUMNS}

    def num(c: str) -> str:
        return _num_sql(c, "DECIMAL(38,18)")

    codes = [f"CASE WHEN {c} IS NULL THEN 'missing_{c}' END" for c in SALES_COLUMNS] + [
        f"CASE WHEN {present['order_id']} AND NOT regexp_full_match(order_id, 'ORD[0-9]{{15}}') THEN 'order_id_pattern' END",
        f"CASE WHEN {present['customer_id']} AND NOT regexp_full_match(customer_id, 'C[0-9]{{5}}') THEN 'customer_id_pattern' END",
        f"CASE WHEN {present['order_timestamp']} AND ({_ts_sql('order_timestamp')}) IS NULL THEN 'timestamp' END",
        f"CASE WHEN {present['product_id']} AND c.cat_id IS NULL THEN 'unknown_product' END",
        f"CASE WHEN {present['product_id']} AND c.cat_id IS NOT NULL AND {present['product_name']} AND product_name IS DISTINCT FROM c.cat_name THEN 'name_mismatch' END",
        f"CASE WHEN {present['category']} AND category NOT IN ('Electronics', 'Grocery', 'Apparel', 'Stationery', 'Home') THEN 'category' END",
        f"CASE WHEN {present['region']} AND region NOT IN ('North', 'South', 'East', 'West') THEN 'region' END",
        f"CASE WHEN {present['qty']} AND NOT coalesce(({num('qty')}) BETWEEN 1 AND 100 AND ({num('qty')}) = floor({num('qty')}), false) THEN 'qty_range' END",
        f"CASE WHEN {present['unit_price']} AND NOT coalesce(({num('unit_price')}) BETWEEN 0.01 AND 10000, false) THEN 'price_range' END",
        f"CASE WHEN {present['discount_pct']} AND NOT coalesce(({num('discount_pct')}) BETWEEN 0 AND 1, false) THEN 'discount_range' END",
    ]
    return (
        "WITH "
        + STG_CTES_SQL
        + """,
cat AS (SELECT product_id AS cat_id, min(product_name) AS cat_name FROM product_catalog GROUP BY product_id)
SELECT r.file_id, r.line_no, r.order_id,
    list_sort(list_distinct(list_filter(["""
        + ", ".join(codes)
        + """], lambda x: x IS NOT NULL))) AS violations
FROM raw_sales r LEFT JOIN cat c ON c.cat_id = r.product_id"""
    )


VALIDATE_CONTRACT_SQL = _validate_sql()

PROFILE_COLUMNS_SQL = (
    "WITH "
    + STG_CTES_SQL
    + """,
vals AS (
    SELECT file_id, 'qty' AS column_name, CAST("""
    + _num_sql("qty", "DECIMAL(38,18)")
    + """ AS DOUBLE) AS v FROM scanned
    UNION ALL SELECT file_id, 'unit_price', CAST("""
    + _num_sql("unit_price", "DECIMAL(38,18)")
    + """ AS DOUBLE) FROM scanned
    UNION ALL SELECT file_id, 'discount_pct', CAST("""
    + _num_sql("discount_pct", "DECIMAL(38,18)")
    + """ AS DOUBLE) FROM scanned
),
stats AS (
    SELECT file_id, column_name, count(v) AS n_values, count(*) - count(v) AS n_null, min(v) AS min_value,
        max(v) AS max_value, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev
    FROM vals GROUP BY file_id, column_name
),
grid AS (
    SELECT file_id, unnest(['qty', 'unit_price', 'discount_pct']) AS column_name FROM inventory WHERE readable
)
SELECT g.file_id, g.column_name, CAST(coalesce(s.n_values, 0) AS BIGINT) AS n_values,
    CAST(coalesce(s.n_null, 0) AS BIGINT) AS n_null, s.min_value, s.max_value, s.stddev
FROM grid g LEFT JOIN stats s ON s.file_id = g.file_id AND s.column_name = g.column_name"""
)

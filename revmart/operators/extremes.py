"""Prices and discounts that leave the range of all earlier days, such as a product's first 90 % discount."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmart.functions.money import rounded
from revmart.operators.staging import STG_CTES_SQL, with_revenue

MEASURES = ["unit_price", "discount_pct"]
_VALUE = "decimal(14,4)"


def new_price_discount_extremes(stg: DataFrame) -> DataFrame:
    """One row per product, sale date and measure where some row lies outside the range of the product's earlier days.

    Rows with one value are summed per day first, so what is compared over time is a product's distinct
    values, however many rows it has.  The first day of a product gives no row; null is one product.
    """
    measures = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast(_VALUE).alias("value")) for m in MEASURES)))
    rows = with_revenue(stg).select("product_id", "sale_date", "net", measures.alias("m")).select("product_id", "sale_date", "net", "m.*")
    key = ["product_id", "sale_date", "measure"]
    values = rows.groupBy(*key, "value").agg(F.count("*").alias("rows"), F.sum("net").alias("net"))
    earlier = Window.partitionBy("product_id", "measure").orderBy(F.unix_date("sale_date")).rangeBetween(Window.unboundedPreceding, -1)
    values = values.withColumns({"earlier_min": F.min("value").over(earlier), "earlier_max": F.max("value").over(earlier)})
    outside = (F.col("value") < F.col("earlier_min")) | (F.col("value") > F.col("earlier_max"))
    return (
        values.groupBy(*key, "earlier_min", "earlier_max")
        .agg(
            F.min("value").alias("day_min"),
            F.max("value").alias("day_max"),
            F.sum(F.when(outside, F.col("rows"))).alias("rows"),
            rounded(F.sum(F.when(outside, F.col("net")))).alias("net_revenue"),
        )
        .where(F.col("rows") > 0)
    )


# Reference SQL (DuckDB), checked by the tests.
NEW_PRICE_DISCOUNT_EXTREMES_SQL = f"""WITH {STG_CTES_SQL},
measured AS (
    SELECT product_id, sale_date, net, 'unit_price' AS measure, CAST(unit_price AS DECIMAL(14,4)) AS value FROM stg_lines
    UNION ALL
    SELECT product_id, sale_date, net, 'discount_pct', CAST(discount_pct AS DECIMAL(14,4)) FROM stg_lines
),
days AS (SELECT product_id, sale_date, measure, min(value) AS day_min, max(value) AS day_max FROM measured GROUP BY ALL),
ranges AS (
    SELECT *, min(day_min) OVER earlier AS earlier_min, max(day_max) OVER earlier AS earlier_max FROM days
    WINDOW earlier AS (PARTITION BY product_id, measure ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT r.product_id, r.sale_date, r.measure, earlier_min, earlier_max, day_min, day_max,
    count(*) AS rows, CAST(round(sum(m.net), 2) AS DOUBLE) AS net_revenue
FROM ranges r JOIN measured m
    ON m.product_id IS NOT DISTINCT FROM r.product_id AND m.sale_date = r.sale_date AND m.measure = r.measure
WHERE m.value < earlier_min OR m.value > earlier_max
GROUP BY ALL"""

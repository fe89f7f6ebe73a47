"""First-time and returning customers.

Daily customer counts add up to more customers than there are, since many come back.
Counting each customer as new on their first day only gives numbers that add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmart.functions.money import rounded
from revmart.operators.staging import STG_CTES_SQL, with_revenue


def new_and_returning_customers(stg: DataFrame) -> DataFrame:
    """Per sale date, new and returning customers and their revenue, and that of rows without a customer.

    Rows are summed per customer and day before customers are looked at over time, so a customer
    with very many rows is one row a day there.
    """
    days = with_revenue(stg).groupBy("sale_date", "customer_id").agg(F.sum("net").alias("net"))
    first = F.min("sale_date").over(Window.partitionBy("customer_id"))
    known = F.col("customer_id").isNotNull()
    kind = F.when(known & (F.col("sale_date") == first), "new").when(known, "returning").otherwise("unknown")
    # Rows without a customer are one row a day as well.
    days = days.withColumn("kind", kind)
    net = lambda k: F.coalesce(rounded(F.sum(F.when(F.col("kind") == k, F.col("net")))), F.lit(0.0)).alias(f"{k}_net")
    return days.groupBy("sale_date").agg(
        F.count_if(F.col("kind") == "new").alias("new_customers"),
        F.count_if(F.col("kind") == "returning").alias("returning_customers"),
        net("new"),
        net("returning"),
        net("unknown"),
    )


# Reference SQL (DuckDB), checked by the tests.
NEW_AND_RETURNING_CUSTOMERS_SQL = f"""WITH {STG_CTES_SQL},
firsts AS (SELECT customer_id, min(sale_date) AS first_date FROM stg_lines GROUP BY customer_id)
SELECT s.sale_date,
    count(DISTINCT s.customer_id) FILTER (WHERE s.sale_date = f.first_date) AS new_customers,
    count(DISTINCT s.customer_id) FILTER (WHERE s.sale_date > f.first_date) AS returning_customers,
    CAST(round(coalesce(sum(net) FILTER (WHERE s.sale_date = f.first_date), 0), 2) AS DOUBLE) AS new_net,
    CAST(round(coalesce(sum(net) FILTER (WHERE s.sale_date > f.first_date), 0), 2) AS DOUBLE) AS returning_net,
    CAST(round(coalesce(sum(net) FILTER (WHERE s.customer_id IS NULL), 0), 2) AS DOUBLE) AS unknown_net
FROM stg_lines s LEFT JOIN firsts f ON f.customer_id = s.customer_id
GROUP BY s.sale_date"""

"""First-wins deduplication of order ids.

"First" follows arrival order: a file-level sort key (see
``discovery.arrival_key``) and then the line number.  Keeping the first row
per key is written as ``row_number() == 1``; Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, which keeps only each key's first
row per map task, so a hot key (a popular id, or the null id) reaches the
shuffle as one row per task instead of being funnelled whole into one
task.  Aggregations below keep minima of small structs, which Spark also
combines on the map side.  Null order ids form one key.

Most order ids occur once.  Steps that look at repeated orders only find these
from the hashes of their ids first (``split_repeating``) and shuffle no other row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmart.functions.findings import SALES_COLUMNS
from revmart.operators.scan import RAW_COLUMNS
from revmart.session import checkpoint_root, written

#: Repeating keys, 8 bytes each, that are sent to every task; with more of them all rows are shuffled.
MOST_REPEATING = 4_000_000
#: Rows whose hashes one task compares.
ROWS_AT_ONCE = 1_000_000


def _repeating(rows: DataFrame, keys: list[str]) -> DataFrame | None:
    """Hashes that two or more rows share in ``keys``, ready to be sent to every task; None if there are too many."""
    checkpoint_root(rows.sparkSession)
    # Nearly all hashes differ: counted before equal ones meet, they would only fill the memory of the tasks that read.
    hashes = rows.select(F.xxhash64(*keys).alias("_hash")).repartition(rows.count() // ROWS_AT_ONCE + 1, "_hash")
    hashes = hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    hashes = hashes.select("_hash").checkpoint()
    return F.broadcast(hashes) if hashes.count() <= MOST_REPEATING else None


def split_repeating(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that no other row equals in ``keys``, and all others (with a few more of the former, whose hashes collide)."""
    hashes = _repeating(rows, keys)
    if hashes is None:
        return rows.limit(0), rows
    same = F.xxhash64(*keys) == F.col("_hash")
    return rows.join(hashes, same, "left_anti"), rows.join(hashes, same, "left_semi")


def _first_in_window(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row smallest in ``order`` (a total order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_within_file(rows: DataFrame) -> DataFrame:
    """Keep the first line (smallest ``line_no``) of each order id within each file.

    All null ids of a file form one group, so at most one of them survives.
    Values are unchanged.
    """
    return _first_in_window(rows, ["file_id", "order_id"], ["line_no"])


def first_row_per_order(rows: DataFrame, arrival: str = "_arrival") -> DataFrame:
    """Keep, for each order id over all files, the row that arrived first.

    ``rows`` carries a file-level ``arrival`` sort key.  Order is arrival key,
    then line number, then file id.  Taking the first per (file, id) and then
    the first per id gives the same rows as this single step, because the
    overall first row is also the first in its own file.

    Orders that come once pass without being sorted or shuffled.  The result is written once, so later steps
    neither scan the files again nor share generated code with the scan.
    """
    single, several = split_repeating(rows, ["order_id"])
    first = _first_in_window(several, ["order_id"], [arrival, "line_no", "file_id"])
    return written(single.unionByName(first), "first-rows")


def rebuild_raw(scanned: DataFrame, arrival: str = "_arrival") -> DataFrame:
    """Raw sales rebuilt from scanned rows: one row per order id, first arrival wins.

    ``scanned`` must already exclude unreadable and quarantined files.
    """
    first = first_row_per_order(scanned.select(*RAW_COLUMNS, arrival), arrival)
    return first.select(*RAW_COLUMNS)


def cross_file_removals(candidates: DataFrame, arrival: str = "_arrival", pending: str = "_pending") -> DataFrame:
    """Rows of pending files dropped because an earlier arrival holds their order id.

    ``candidates`` are rows of all loadable files after in-file
    deduplication, with an arrival key and a boolean marking rows of pending
    files.  Returns the removed pending rows with the id's kept row
    (``kept_file_id``, ``kept_line_no``) and ``removed_total``, the number of
    removed rows.
    """
    winners = candidates.groupBy("order_id").agg(
        F.min(F.struct(F.col(arrival), F.col("line_no"), F.col("file_id"))).alias("_w")
    ).select(
        F.col("order_id").alias("_wid"),
        F.col(f"_w.{arrival}").alias("_kept_arrival"),
        F.col("_w.file_id").alias("kept_file_id"),
        F.col("_w.line_no").alias("kept_line_no"),
    )
    removed = (
        candidates.where(F.col(pending))
        .join(winners, F.col("order_id").eqNullSafe(F.col("_wid")))
        .where(
            (F.col("file_id") != F.col("kept_file_id"))
            | (F.col("line_no") != F.col("kept_line_no"))
            | ~F.col(arrival).eqNullSafe(F.col("_kept_arrival"))  # the same line of an older content of the file
        )
        .select("file_id", "line_no", "order_id", "kept_file_id", "kept_line_no")
    )
    total = removed.select(F.count(F.lit(1)).cast("bigint")).scalar()
    return removed.withColumn("removed_total", total)


def duplicate_conflicts(rows: DataFrame, arrival: str = "_arrival") -> DataFrame:
    """Order ids held by two or more rows, with the winning row and whether copies differ.

    ``rows`` are scanned rows of loadable files with an arrival key.  For each
    non-null id: ``rows``, ``files`` (distinct files), the first row in arrival
    order, and ``values_differ`` - true when any other row differs from it in
    one of the nine other sales columns (nulls equal to nulls).
    """
    others = [c for c in SALES_COLUMNS if c != "order_id"]
    repeated = split_repeating(rows.where(F.col("order_id").isNotNull()), ["order_id"])[1]
    ids = written(repeated.select(arrival, "file_id", "line_no", *SALES_COLUMNS), "repeated-orders")
    first = ids.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("file_id").alias("files"),
        F.min(F.struct(F.col(arrival), F.col("line_no"), F.col("file_id"), *[F.col(c) for c in others])).alias("_w"),
    ).where(F.col("rows") >= 2)
    # Each distinct value tuple of an id is compared once with the id's winner,
    # so repeated identical copies cost one comparison.
    variants = ids.select("order_id", *others).distinct()
    differs = (
        variants.join(first.select("order_id", "_w"), "order_id")
        .groupBy("order_id")
        .agg(
            F.max(
                ~F.coalesce(
                    F.expr(" AND ".join(f"(`{c}` <=> _w.`{c}`)" for c in others)),
                    F.lit(False),
                )
            ).alias("values_differ")
        )
    )
    return first.join(differs, "order_id").select(
        "order_id",
        F.col("rows").cast("bigint"),
        F.col("files").cast("bigint"),
        F.col("_w.file_id").alias("kept_file_id"),
        F.col("_w.line_no").alias("kept_line_no"),
        "values_differ",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the landing tables, checked by the tests.


def _duplicate_conflicts_sql() -> str:
    from revmart.plans.landing_sql import LANDING_CTES_SQL

    others = [c for c in SALES_COLUMNS if c != "order_id"]
    differs = " OR ".join(f"s.{c} IS DISTINCT FROM k.{c}" for c in others)
    return f"""WITH {LANDING_CTES_SQL},
rows AS (SELECT * FROM scanned WHERE NOT bad_header AND order_id IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY CASE WHEN registered THEN 0 ELSE 1 END, CASE WHEN registered THEN registered_batch ELSE 0 END,
                 path, line_no, file_id
    ) AS rn
    FROM rows
),
kept AS (SELECT * FROM ranked WHERE rn = 1),
per AS (SELECT order_id, count(*) AS n, count(DISTINCT file_id) AS files FROM rows GROUP BY order_id HAVING count(*) >= 2)
SELECT p.order_id, CAST(p.n AS BIGINT) AS rows, CAST(p.files AS BIGINT) AS files,
    k.file_id AS kept_file_id, k.line_no AS kept_line_no,
    coalesce(bool_or({differs}), false) AS values_differ
FROM per p JOIN kept k ON k.order_id = p.order_id JOIN rows s ON s.order_id = p.order_id
GROUP BY p.order_id, p.n, p.files, k.file_id, k.line_no"""


DUPLICATE_CONFLICTS_SQL = _duplicate_conflicts_sql()

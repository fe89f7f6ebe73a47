"""From a folder of CSV drops to revenue marts, in one run.

``files`` is what ``sources.csv_landing.csv_files`` gives for a folder: path
(``feed_<id>/<name>.csv``, or the same under ``late_arrivals/``) and content of each file.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.functions.findings import SALES_COLUMNS
from revmart.functions.money import rounded
from revmart.operators.discovery import DEFAULT_NOW, discover_files
from revmart.operators.scan import RAW_COLUMNS, scan_sales_files, with_readability
from revmart.operators.staging import stg_sales, with_revenue
from revmart.plans.ingest import commit_ingest, plan_ingest
from revmart.plans.marts import build_revenue_marts
from revmart.sources.csv_landing import landing_tables
from revmart.sources.warehouse import STREAM_BATCHES, Warehouse

#: A file is held back when a larger share of its records repeats an order id.
MAX_DUP_RATE = 0.10
_AREA = "landing/"


def _tables(files: DataFrame, now: dt.datetime, large: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The landing tables of ``files`` and ``large`` ones; what is in the folder has been delivered."""

    def delivered(df: DataFrame) -> DataFrame:
        return df.withColumns({"path": F.concat(F.lit(_AREA), "path"), "delivered_at": F.lit(now)})

    return landing_tables(delivered(files), None if large is None else delivered(large))


def _path_in_folder():
    return F.substring("path", len(_AREA) + 1, 1 << 30).alias("path")


def read_csv_files(files: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """One row per record of every readable sales file: path, record_no and the ten sales columns as text."""
    drop_files, order_lines = _tables(files, now)
    found = with_readability(discover_files(drop_files, now), order_lines)
    return scan_sales_files(found, order_lines).select(_path_in_folder(), F.col("line_no").alias("record_no"), *SALES_COLUMNS)


def load_csv_files(
    files: DataFrame, warehouse: Warehouse, now: dt.datetime = DEFAULT_NOW, large: DataFrame | None = None
) -> DataFrame:
    """Load all new sales files into ``warehouse``, rebuild its marts, and report on every file.

    ``large`` takes the records of files too large for one task, as ``sources.csv_landing.large_csv_files`` gives them.

    Per file: path, outcome ('unreadable', 'column_count', 'empty', 'duplicate_rate' or 'loaded'), file_rows,
    added_rows (its records in raw sales) and net_revenue (of its staged records).  Files loaded by an earlier run
    with the same content are skipped and reported as loaded.  Each feed is expected daily from its first file's date to its last.
    """
    drop_files, order_lines = _tables(files, now, large)
    feeds = discover_files(drop_files, now).groupBy("feed_id").agg(
        F.min("file_date").alias("active_from"), F.max("file_date").alias("active_to")
    )
    registry = warehouse.registry()
    batch = int(registry.where(F.col("batch_id") < STREAM_BATCHES).agg(F.max("batch_id")).first()[0] or 0) + 1
    plan = plan_ingest(
        feeds, drop_files, order_lines, registry, batch, now, prior_raw=warehouse.raw_sales(), max_dup_rate=MAX_DUP_RATE,
        withdrawn=warehouse.withdrawn_files(),
    )
    commit_ingest(plan, warehouse, batch)

    raw = warehouse.raw_sales()
    build_revenue_marts(raw.select(*RAW_COLUMNS), warehouse)
    keys = ["path", "_file_hash"]
    added = raw.groupBy(*keys).agg(F.count("*").alias("added_rows"))
    revenue = with_revenue(stg_sales(raw, ("path", "_file_hash"))).groupBy(*keys).agg(rounded(F.sum("net")).alias("net_revenue"))
    outcome = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.size("header_names") != 10, "column_count")
        .when(F.col("n_lines") == 0, "empty")
        .when(F.col("quarantined"), "duplicate_rate")
        .otherwise("loaded")
    )
    report = (
        plan.inventory.withColumnRenamed("file_hash", "_file_hash")
        .join(added, keys, "left")
        .join(revenue, keys, "left")
        .select(
            _path_in_folder(),
            outcome.alias("outcome"),
            F.when(F.col("readable"), F.col("n_lines")).alias("file_rows"),
            F.coalesce("added_rows", F.lit(0)).cast("bigint").alias("added_rows"),
            F.coalesce("net_revenue", F.lit(0.0)).alias("net_revenue"),
        )
        .checkpoint()
    )
    loaded, rows = report.agg(F.count_if(F.col("outcome") == "loaded"), F.sum("added_rows")).first()
    logging.getLogger(__name__).info("%d files loaded, %d rows in raw sales", loaded, rows or 0)
    return report

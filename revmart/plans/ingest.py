"""The nightly load: checks, deduplication and the rows and registry it adds.

``plan_ingest`` reads the new files once, marks which of their rows are new
orders, and writes both to the shared checkpoint folder; everything a run
produces is derived from there.  ``commit_ingest`` writes it to a warehouse,
where it counts once the last write is done.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmart.operators import quality
from revmart.operators.dedup import dedup_within_file, split_repeating
from revmart.operators.discovery import DEFAULT_NOW
from revmart.operators.scan import RAW_COLUMNS, scan_sales_files
from revmart.plans.inventory import file_inventory
from revmart.session import checkpoint_root, written
from revmart.sources.sizing import broadcast_if_small
from revmart.sources.warehouse import COPIES, QUALITY, QUARANTINE, RAW, REGISTRY, Warehouse

REGISTRY_COLUMNS = ["feed_id", "file_name", "file_hash", "loaded_at", "batch_id"]


@dataclass(frozen=True)
class IngestPlan:
    """Everything one run produces, as lazy DataFrames."""

    inventory: DataFrame
    added_rows: DataFrame
    loaded_files: DataFrame
    registry_updates: DataFrame
    registry_increment: DataFrame
    quarantined: DataFrame
    removals: DataFrame
    findings: DataFrame


def file_findings(pending: DataFrame, stats: DataFrame, removed: DataFrame) -> DataFrame:
    """Findings on new files, passes included, and on their rows ``removed`` because an earlier file holds the order."""
    parts = [
        quality.check_parse(pending),
        quality.check_schema_drift(pending.where("readable")),
        quality.check_null_spike(stats).drop("column_name"),
        quality.check_file_duplicates(stats).drop("duplicates"),
        quality.check_row_count(stats).drop("row_count"),
        quality.cross_file_finding(removed),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_quality_checks(
    feeds: DataFrame,
    inventory: DataFrame,
    stats: DataFrame,
    removed: DataFrame,
    run_ts: dt.datetime,
    last_day: dt.date = quality.DEFAULT_LAST_DAY,
) -> DataFrame:
    """One run's findings: freshness over all discovered files, and ``file_findings`` of
    the pending ones.  Every row carries ``run_ts``."""
    out = quality.check_freshness(feeds, inventory, last_day).unionByName(file_findings(inventory.where("pending"), stats, removed))
    return out.select(F.lit(run_ts).cast("timestamp_ntz").alias("run_ts"), *out.columns)


def registry_increment(loaded: DataFrame, loaded_at: dt.datetime, batch_id: int) -> DataFrame:
    """Registry rows for a run's loaded files: one per feed and file name.

    ``loaded`` has ``feed_id``, ``file_name``, ``file_hash`` and ``path``; when
    two loaded files share a feed and name (main folder and late_arrivals/),
    the later path wins.
    """
    return (
        loaded.groupBy("feed_id", "file_name")
        .agg(F.max_by("file_hash", "path").alias("file_hash"))
        .select(
            "feed_id",
            "file_name",
            "file_hash",
            F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
    )


def upsert_file_registry(registry: DataFrame, loaded: DataFrame, loaded_at: dt.datetime, batch_id: int) -> DataFrame:
    """Merge a run's loaded files into the registry: one row per feed and file name.

    The run's rows replace older rows of the same key; keys not loaded keep
    their row; nothing is deleted.
    """
    new = registry_increment(loaded, loaded_at, batch_id)
    kept = registry.select(*REGISTRY_COLUMNS).dropDuplicates(["feed_id", "file_name"]).join(
        new.select("feed_id", "file_name"), ["feed_id", "file_name"], "left_anti"
    )
    return kept.unionByName(new)


def same_order(a: str, b: str):
    """Whether two columns name one order; null is one value."""
    return F.col(a).eqNullSafe(F.col(b))


def mark_new_orders(rows: DataFrame, loaded_ids: DataFrame | None = None) -> DataFrame:
    """The first row of each order in each file, with ``_new``: it is the first of all and no loaded row has its order id.

    ``rows`` are scanned rows of new files with ``_arrival``; ``loaded_ids`` has the column order_id.  Only rows of orders
    that come more than once are shuffled, and of loaded ids only those that occur in ``rows`` are looked up.
    """
    single, several = split_repeating(rows, ["order_id"])
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("_arrival", "line_no", "file_id")) == 1
    several = written(dedup_within_file(several).withColumn("_new", first), "repeated-orders")
    marked = single.withColumn("_new", F.lit(True)).union(several)
    if loaded_ids is None:
        return marked
    ids = broadcast_if_small(rows.select(F.col("order_id").alias("_id")).distinct())
    known = written(loaded_ids.join(ids, same_order("order_id", "_id"), "left_semi").select(F.col("order_id").alias("_id")).distinct(), "known-orders")
    marked = marked.join(broadcast_if_small(known.withColumn("_known", F.lit(True))), same_order("order_id", "_id"), "left")
    return marked.withColumn("_new", F.col("_new") & F.col("_known").isNull()).drop("_id", "_known")


def plan_ingest(
    feeds: DataFrame,
    drop_files: DataFrame,
    order_lines: DataFrame,
    registry: DataFrame,
    batch_id: int,
    now: dt.datetime = DEFAULT_NOW,
    run_ts: dt.datetime | None = None,
    loaded_at: dt.datetime | None = None,
    prior_raw: DataFrame | None = None,
    max_dup_rate: float | None = None,
    withdrawn: DataFrame | None = None,
) -> IngestPlan:
    """Plan one idempotent load at ``now`` against ``registry``.

    Files whose feed, name and hash are registered are skipped.  Pending files
    are checked; unreadable ones are logged and retried next run;
    quarantined ones (header without exactly ten names, or more repeated order
    ids than ``max_dup_rate``) are held back.  The added rows are the pending
    files' first rows of orders that are not loaded yet.

    An order is loaded if ``prior_raw``, the raw table so far, holds it, or a
    registered file that the raw table has no rows of, as after a start from
    another system's registry.  Files listed in ``withdrawn`` (feed_id,
    file_name, file_hash) are left out altogether.
    """
    run_ts = run_ts or now
    loaded_at = loaded_at or now
    checkpoint_root(drop_files.sparkSession)
    inv = file_inventory(drop_files, order_lines, registry, now)
    if withdrawn is not None:
        inv = inv.join(withdrawn, ["feed_id", "file_name", "file_hash"], "left_anti")
    inv = inv.checkpoint()
    fresh = written(scan_sales_files(inv.where("pending"), order_lines, ("_arrival",)), "new-rows")
    stats = quality.with_key_stats(inv.where("pending"), fresh).checkpoint()
    if max_dup_rate is not None:
        held = quality.quarantine_files(stats, max_dup_rate).select("file_id", F.lit(True).alias("_held"))
        inv = inv.join(held, "file_id", "left").withColumn("quarantined", F.col("quarantined") | F.col("_held").isNotNull())
        inv = inv.drop("_held").checkpoint()

    unseen = inv.where(~F.col("pending") & ~F.col("quarantined"))
    if prior_raw is not None:
        seen = prior_raw.select("path", F.col("_file_hash").alias("file_hash")).distinct()
        unseen = unseen.join(seen, ["path", "file_hash"], "left_anti")
    loaded_ids = scan_sales_files(unseen, order_lines).select("order_id")
    if prior_raw is not None:
        loaded_ids = loaded_ids.union(prior_raw.select("order_id"))
    loadable = fresh.join(inv.where(F.col("pending") & ~F.col("quarantined")).select("file_id"), "file_id", "left_semi")
    marked = written(mark_new_orders(loadable, loaded_ids), "marked-rows")

    batch = F.lit(batch_id).cast("bigint").alias("_batch_id")
    removed = marked.where(~F.col("_new")).select(*RAW_COLUMNS, batch)
    loaded = inv.where(
        F.col("pending") & F.col("readable") & ~F.col("quarantined") & (F.col("n_lines") > 0)
    ).select("file_id", "feed_id", "file_name", "file_hash", "path")
    return IngestPlan(
        inventory=inv,
        added_rows=marked.where("_new").select(*RAW_COLUMNS, batch),
        loaded_files=loaded,
        registry_updates=upsert_file_registry(registry, loaded, loaded_at, batch_id),
        registry_increment=registry_increment(loaded, loaded_at, batch_id),
        quarantined=quality.quarantine_files(stats, max_dup_rate).withColumn("_batch_id", batch),
        removals=removed,
        findings=run_quality_checks(feeds, inv, stats, removed, run_ts),
    )


def commit_ingest(plan: IngestPlan, warehouse: Warehouse, batch_id: int, run_id: int | None = None) -> None:
    """Write a planned run to ``warehouse``, where all of it counts from the last write on.

    A run that stops before leaves nothing that readers see, and a later run of
    the same batch replaces it whole.  ``run_id`` names the run in the quality
    log; give one where the log already holds a run numbered as this batch.
    """
    attempt = warehouse.new_attempt()
    warehouse.write(attempt, RAW, plan.added_rows, batch_id)
    warehouse.write(attempt, COPIES, plan.removals, batch_id)
    warehouse.write(attempt, QUARANTINE, plan.quarantined, batch_id)
    run = F.lit(batch_id if run_id is None else run_id).cast("bigint")
    warehouse.write(attempt, QUALITY, plan.findings.withColumn("run_id", run), batch_id)
    warehouse.write(attempt, REGISTRY, plan.registry_increment, batch_id)
    warehouse.commit(attempt, batch_id)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the registry a run leaves, checked by the tests:
# a run at 2025-05-10 00:00 whose batch id follows the registry's largest.


def _upsert_registry_sql() -> str:
    from revmart.plans.landing_sql import LANDING_CTES_SQL

    return f"""WITH {LANDING_CTES_SQL},
loaded AS (
    SELECT feed_id, file_name, arg_max(file_hash, path) AS file_hash FROM inventory
    WHERE NOT registered AND readable AND NOT bad_header AND n_lines > 0
    GROUP BY feed_id, file_name
),
next_batch AS (SELECT coalesce(max(batch_id), 0) + 1 AS b FROM file_registry),
kept AS (
    SELECT DISTINCT ON (feed_id, file_name) feed_id, file_name, file_hash, loaded_at, batch_id
    FROM file_registry r
    WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.feed_id = r.feed_id AND l.file_name = r.file_name)
)
SELECT * FROM kept
UNION ALL
SELECT feed_id, file_name, file_hash, TIMESTAMP '2025-05-10 00:00:00' AS loaded_at, (SELECT b FROM next_batch) AS batch_id
FROM loaded"""


UPSERT_FILE_REGISTRY_SQL = _upsert_registry_sql()


def _ingest_sql() -> str:
    from revmart.plans.landing_sql import LANDING_CTES_SQL, SALES_SQL_COLUMNS

    return f"""WITH {LANDING_CTES_SQL}
SELECT file_id, line_no, feed_id, path, _source_file, _file_hash, {", ".join(SALES_SQL_COLUMNS)},
    (SELECT coalesce(max(batch_id), 0) + 1 FROM file_registry) AS _batch_id
FROM raw_sales WHERE pending"""


INGEST_DAILY_DROPS_SQL = _ingest_sql()


def _run_quality_checks_sql() -> str:
    from revmart.operators import quality

    parts = [
        quality.CHECK_FRESHNESS_SQL,
        quality.CHECK_PARSE_SQL,
        quality.CHECK_SCHEMA_DRIFT_SQL,
        quality.CHECK_NULL_SPIKE_SQL,
        quality.CHECK_FILE_DUPLICATES_SQL,
        quality.CHECK_ROW_COUNT_SQL,
    ]
    unions = " UNION ALL ".join(
        f'SELECT "check", status, detail, file, feed_id FROM ({sql})' for sql in parts
    )
    cross = quality.DEDUP_ACROSS_FILES_SQL
    return f"""SELECT TIMESTAMP '2025-05-10 00:00:00' AS run_ts, * FROM (
    {unions}
    UNION ALL
    SELECT 'Duplicates (cross-file)', CASE WHEN count(*) > 0 THEN 'FAIL' ELSE 'PASS' END,
        CASE WHEN count(*) > 0 THEN 'Removed ' || count(*) || ' cross-file duplicate order_ids' ELSE 'No cross-file duplicates' END,
        '', CAST(NULL AS BIGINT)
    FROM ({cross})
)"""


RUN_QUALITY_CHECKS_SQL = _run_quality_checks_sql()

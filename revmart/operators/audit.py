"""Audit and investigation queries: the quality log, the registry and file lineage.

These answer "why did this number change?": which files fed a day, which
arrived late, what the checks said about them, and what a load added.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.functions.money import mart_amount, rounded
from revmart.operators.staging import with_revenue
from revmart.sources.sizing import broadcast_if_small

# Every YYYY-MM-DD substring of a name, overlapping ones included.
_DATE_IN_NAME = r"(?=([0-9]{4}-[0-9]{2}-[0-9]{2}))"


def recent_dq_issues(quality_log: DataFrame, days: int = 2) -> DataFrame:
    """FAIL and WARN findings logged within ``days`` x 24 hours of the latest run, newest first."""
    latest = quality_log.select(F.max("run_ts")).scalar()
    bound = latest - F.make_dt_interval(F.lit(days))
    return (
        quality_log.where(F.col("status").isin("FAIL", "WARN") & (F.col("run_ts") >= bound))
        .select("run_id", "run_ts", "check", "status", "detail", "file", "feed_id")
        .orderBy(F.desc("run_ts"))
    )


def file_arrivals(registry: DataFrame, day: dt.date) -> DataFrame:
    """Registered files whose name contains ``day`` as YYYY-MM-DD, in load order."""
    return (
        registry.where(F.col("file_name").contains(day.isoformat()))
        .select("feed_id", "file_name", "loaded_at", "batch_id")
        .orderBy("loaded_at", "feed_id", "file_name")
    )


def dedup_findings(quality_log: DataFrame) -> DataFrame:
    """Failed duplicate checks, whatever count their detail holds, newest first."""
    return (
        quality_log.where(F.col("check").contains("Dup") & (F.col("status") == "FAIL"))
        .select("run_ts", "check", "detail", "file", "feed_id")
        .orderBy(F.desc("run_ts"))
    )


def failures_by_file(quality_log: DataFrame) -> DataFrame:
    """FAIL rows of the quality log per (file, feed_id), over all runs."""
    return (
        quality_log.where(F.col("status") == "FAIL")
        .groupBy("file", "feed_id")
        .agg(F.count(F.lit(1)).alias("_fails"))
    )


def dq_failures_per_file(registry: DataFrame, quality_log: DataFrame) -> DataFrame:
    """For every registry row, the number of failed checks logged against that file."""
    fails = failures_by_file(quality_log)
    return registry.join(
        fails,
        (registry.file_name == fails.file) & (registry.feed_id == fails.feed_id),
        "left",
    ).select(
        registry.feed_id,
        registry.file_name,
        registry.loaded_at,
        F.coalesce(F.col("_fails"), F.lit(0)).cast("bigint").alias("dq_failures"),
    )


def dq_status(quality_log: DataFrame) -> DataFrame:
    """Distinct findings over all runs with the last run that reported each, failures first."""
    rank = F.when(F.col("status") == "FAIL", 0).when(F.col("status") == "WARN", 1).otherwise(2)
    return (
        quality_log.groupBy("check", "status", "detail", "file", "feed_id")
        .agg(F.max("run_ts").alias("last_run"))
        .orderBy(rank, F.asc("check"))
    )


def dq_status_counts(status: DataFrame) -> DataFrame:
    """Counts of distinct failing, warning and passing findings, one row."""
    return status.agg(
        F.count_if(F.col("status") == "FAIL").cast("bigint").alias("failures"),
        F.count_if(F.col("status") == "WARN").cast("bigint").alias("warnings"),
        F.count_if(F.col("status") == "PASS").cast("bigint").alias("passing"),
    )


def revenue_audit_trail(daily: DataFrame, registry: DataFrame, quality_log: DataFrame) -> DataFrame:
    """Each day's revenue next to the registered files whose name contains that date.

    The "name contains date" condition is turned into an equi-join: every
    date-shaped substring of each name is extracted, so no day is compared
    with every file.  A day matching several files appears once per file.
    """
    names = registry.select(
        "feed_id",
        "file_name",
        "loaded_at",
        F.explode(F.array_distinct(F.regexp_extract_all(F.col("file_name"), F.lit(_DATE_IN_NAME), 1))).alias("_d"),
    )
    fails = failures_by_file(quality_log)
    days = daily.select("sale_date", "net_revenue", "order_count", F.date_format("sale_date", "yyyy-MM-dd").alias("_d"))
    pairs = days.join(names, "_d")
    return pairs.join(
        fails, (pairs.file_name == fails.file) & (pairs.feed_id == fails.feed_id), "left"
    ).select(
        "sale_date",
        "net_revenue",
        "order_count",
        F.col("loaded_at").alias("file_loaded_at"),
        F.col("file_name").alias("source_file"),
        pairs.feed_id,
        F.coalesce(F.col("_fails"), F.lit(0)).cast("bigint").alias("dq_failures"),
    )


def file_row_counts(raw: DataFrame, registry: DataFrame, day: dt.date) -> DataFrame:
    """Raw rows per feed and source file whose name contains ``day``, with their load time.

    A main and a late file sharing a name form one group.  ``loaded_at`` is
    the latest registry load of that name whose hash is one of the group's
    files, null when none.
    """
    rows = raw.where(F.col("_source_file").contains(day.isoformat()))
    groups = rows.groupBy("feed_id", "_source_file").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    hashes = rows.select("feed_id", "_source_file", "_file_hash").distinct()
    loads = hashes.join(
        registry,
        (hashes.feed_id == registry.feed_id)
        & (hashes._source_file == registry.file_name)
        & (hashes._file_hash == registry.file_hash),
    ).groupBy(hashes.feed_id, hashes._source_file).agg(F.max("loaded_at").alias("loaded_at"))
    return groups.join(loads, ["feed_id", "_source_file"], "left").select(
        "feed_id", F.col("_source_file").alias("source_file"), "rows", "loaded_at"
    )


def sale_date_file_lineage(stg: DataFrame, discovered: DataFrame) -> DataFrame:
    """Staged rows and net revenue per sale date and source file.

    A day's rows may come from files named for other days (late rows).
    """
    per = (
        with_revenue(stg)
        .groupBy("sale_date", "file_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.sum("net").alias("_net"))
    )
    files = broadcast_if_small(
        discovered.select("file_id", "path", "file_date", (F.col("folder") == "late_arrivals").alias("in_late_folder"))
    )
    return per.join(files, "file_id", "left").select(
        "sale_date", "file_id", "path", "file_date", "in_late_folder", "rows", rounded(F.col("_net")).alias("net_revenue")
    )


def late_arrival_revenue(stg: DataFrame, discovered: DataFrame) -> DataFrame:
    """Per sale date: total net, net from late-folder files and net from rows sent in a later day's file."""
    files = broadcast_if_small(
        discovered.select("file_id", "file_date", (F.col("folder") == "late_arrivals").alias("_late_folder"))
    )
    rows = with_revenue(stg).join(files, "file_id", "left")
    zero = F.lit(0).cast("decimal(38,8)")
    late_row = F.col("file_date").isNotNull() & (F.col("sale_date") < F.col("file_date"))
    return rows.groupBy("sale_date").agg(
        rounded(F.sum("net")).alias("net_total"),
        rounded(F.coalesce(F.sum(F.when(F.col("_late_folder"), F.col("net"))), zero)).alias("net_late_folder"),
        rounded(F.coalesce(F.sum(F.when(late_row, F.col("net"))), zero)).alias("net_late_rows"),
    )


def product_name_conflicts(stg: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product ids sold under several names, a name unlike the catalogue's, or unknown ids."""
    per = (
        stg.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.array_sort(F.collect_set("product_name")).alias("names"),
            F.count(F.lit(1)).cast("bigint").alias("rows"),
        )
    )
    cat = broadcast_if_small(
        catalog.select("product_id", F.col("product_name").alias("catalog_name"), F.lit(True).alias("_known"))
        .dropDuplicates(["product_id"])
    )
    joined = per.join(cat, "product_id", "left")
    n_names = F.size("names")
    differs = F.exists("names", lambda x: ~x.eqNullSafe(F.col("catalog_name")))
    return joined.where((n_names > 1) | F.col("_known").isNull() | differs).select(
        "product_id", n_names.cast("int").alias("n_names"), "names", "catalog_name", "rows"
    )


def revenue_change_between_runs(raw_with_origin: DataFrame) -> DataFrame:
    """Per sale date, net revenue before and after the pending files are loaded.

    ``raw_with_origin`` is rebuilt raw sales with a ``pending`` flag (row from
    a file not yet registered).  Registered files arrive first, so the
    "before" rows are exactly the registered files' rows of the rebuild.
    ``added_files`` lists the pending files' paths contributing staged rows.
    """
    from revmart.operators.staging import stg_sales

    rows = with_revenue(
        stg_sales(raw_with_origin, keep=(F.col("pending").alias("_pending"), F.col("path").alias("_path")))
    )
    zero = F.lit(0).cast("decimal(38,8)")
    return rows.groupBy("sale_date").agg(
        rounded(F.coalesce(F.sum(F.when(~F.col("_pending"), F.col("net"))), zero)).alias("net_before"),
        rounded(F.sum("net")).alias("net_after"),
        F.array_sort(F.collect_set(F.when(F.col("_pending"), F.col("_path")))).alias("added_files"),
    ).select(
        "sale_date",
        "net_before",
        "net_after",
        (mart_amount(F.col("net_after")) - mart_amount(F.col("net_before"))).cast("double").alias("change"),
        "added_files",
    )


def reconcile_marts(raw: DataFrame, stg: DataFrame, rejects: DataFrame, daily: DataFrame, products: DataFrame, regions: DataFrame) -> DataFrame:
    """One line tying raw, staged and rejected rows to the revenue totals of each mart."""
    def total(df: DataFrame) -> object:
        return df.select(F.sum(mart_amount(F.col("net_revenue"))).cast("double")).scalar()

    return raw.agg(F.count(F.lit(1)).cast("bigint").alias("raw_rows")).select(
        "raw_rows",
        stg.select(F.count(F.lit(1)).cast("bigint")).scalar().alias("staged_rows"),
        rejects.select(F.count(F.lit(1)).cast("bigint")).scalar().alias("rejected_rows"),
        rounded(with_revenue(stg).select(F.sum("net")).scalar()).alias("staged_net"),
        total(daily).alias("daily_net"),
        total(products).alias("product_net"),
        total(regions).alias("region_net"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), checked against the DataFrame code by the tests.

_FAILS = """fails AS (
    SELECT file, feed_id, count(*) AS n FROM quality_log WHERE status = 'FAIL' GROUP BY file, feed_id
)"""

RECENT_DQ_ISSUES_SQL = """
SELECT run_id, run_ts, "check", status, detail, file, feed_id FROM quality_log
WHERE status IN ('FAIL', 'WARN') AND run_ts >= (SELECT max(run_ts) FROM quality_log) - INTERVAL 2 DAY
ORDER BY run_ts DESC"""

FILE_ARRIVALS_SQL = """
SELECT feed_id, file_name, loaded_at, batch_id FROM file_registry
WHERE contains(file_name, '2025-03-18') ORDER BY loaded_at, feed_id, file_name"""

DEDUP_FINDINGS_SQL = """
SELECT run_ts, "check", detail, file, feed_id FROM quality_log
WHERE contains("check", 'Dup') AND status = 'FAIL' ORDER BY run_ts DESC"""

DQ_FAILURES_PER_FILE_SQL = f"""WITH {_FAILS}
SELECT r.feed_id, r.file_name, r.loaded_at, CAST(coalesce(f.n, 0) AS BIGINT) AS dq_failures
FROM file_registry r LEFT JOIN fails f ON f.file = r.file_name AND f.feed_id = r.feed_id"""

_DQ_STATUS = """
SELECT "check", status, detail, file, feed_id, max(run_ts) AS last_run
FROM quality_log GROUP BY "check", status, detail, file, feed_id"""

DQ_STATUS_SQL = _DQ_STATUS + """
ORDER BY CASE status WHEN 'FAIL' THEN 0 WHEN 'WARN' THEN 1 ELSE 2 END, "check\""""

DQ_STATUS_COUNTS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE status = 'FAIL') AS BIGINT) AS failures,
    CAST(count(*) FILTER (WHERE status = 'WARN') AS BIGINT) AS warnings,
    CAST(count(*) FILTER (WHERE status = 'PASS') AS BIGINT) AS passing
FROM ({_DQ_STATUS}) s"""


def _with_marts(body: str) -> str:
    from revmart.operators.marts import MART_CTES_SQL

    return f"WITH {MART_CTES_SQL}, {body}"


REVENUE_AUDIT_TRAIL_SQL = _with_marts(
    f"""{_FAILS}
SELECT d.sale_date, d.net_revenue, d.order_count, r.loaded_at AS file_loaded_at, r.file_name AS source_file, r.feed_id,
    CAST(coalesce(f.n, 0) AS BIGINT) AS dq_failures
FROM daily_mart d
JOIN file_registry r ON contains(r.file_name, strftime(d.sale_date, '%Y-%m-%d'))
LEFT JOIN fails f ON f.file = r.file_name AND f.feed_id = r.feed_id"""
)

FILE_ROW_COUNTS_SQL = _with_marts(
    """day_rows AS (SELECT * FROM raw_sales WHERE contains(_source_file, '2025-03-15'))
SELECT g.feed_id, g._source_file AS source_file, CAST(count(*) AS BIGINT) AS rows,
    (SELECT max(r.loaded_at) FROM file_registry r
     WHERE r.feed_id = g.feed_id AND r.file_name = g._source_file
       AND r.file_hash IN (SELECT _file_hash FROM day_rows x WHERE x.feed_id = g.feed_id AND x._source_file = g._source_file)
    ) AS loaded_at
FROM day_rows g GROUP BY g.feed_id, g._source_file"""
)

SALE_DATE_FILE_LINEAGE_SQL = _with_marts(
    """per AS (SELECT sale_date, file_id, count(*) AS rows, sum(net) AS net FROM stg_lines GROUP BY sale_date, file_id)
SELECT p.sale_date, p.file_id, d.path, d.file_date, d.folder = 'late_arrivals' AS in_late_folder,
    CAST(p.rows AS BIGINT) AS rows, CAST(round(p.net, 2) AS DOUBLE) AS net_revenue
FROM per p LEFT JOIN discovered d ON d.file_id = p.file_id"""
)

LATE_ARRIVAL_REVENUE_SQL = _with_marts(
    """rows AS (SELECT s.sale_date, s.net, d.folder, d.file_date FROM stg_lines s LEFT JOIN discovered d ON d.file_id = s.file_id)
SELECT sale_date, CAST(round(sum(net), 2) AS DOUBLE) AS net_total,
    CAST(round(coalesce(sum(net) FILTER (WHERE folder = 'late_arrivals'), 0), 2) AS DOUBLE) AS net_late_folder,
    CAST(round(coalesce(sum(net) FILTER (WHERE file_date IS NOT NULL AND sale_date < file_date), 0), 2) AS DOUBLE) AS net_late_rows
FROM rows GROUP BY sale_date"""
)

PRODUCT_NAME_CONFLICTS_SQL = _with_marts(
    """per AS (
    SELECT product_id,
        coalesce(list_sort(list_distinct(list(product_name) FILTER (WHERE product_name IS NOT NULL))), []::VARCHAR[]) AS names,
        CAST(count(*) AS BIGINT) AS rows
    FROM stg_sales WHERE product_id IS NOT NULL GROUP BY product_id
),
cat AS (SELECT product_id, min(product_name) AS catalog_name FROM product_catalog GROUP BY product_id)
SELECT p.product_id, CAST(len(p.names) AS INTEGER) AS n_names, p.names, c.catalog_name, p.rows
FROM per p LEFT JOIN cat c ON c.product_id = p.product_id
WHERE len(p.names) > 1 OR c.product_id IS NULL
   OR len(list_filter(p.names, lambda x: x IS DISTINCT FROM c.catalog_name)) > 0"""
)

REVENUE_CHANGE_BETWEEN_RUNS_SQL = _with_marts(
    """per AS (
    SELECT sale_date,
        round(coalesce(sum(net) FILTER (WHERE NOT pending), 0), 2) AS before_net,
        round(sum(net), 2) AS after_net,
        coalesce(list_sort(list_distinct(list(path) FILTER (WHERE pending))), []::VARCHAR[]) AS added_files
    FROM stg_lines GROUP BY sale_date
)
SELECT sale_date, CAST(before_net AS DOUBLE) AS net_before, CAST(after_net AS DOUBLE) AS net_after,
    CAST(after_net - before_net AS DOUBLE) AS change, added_files
FROM per"""
)

RECONCILE_MARTS_SQL = _with_marts(
    """rej AS (SELECT count(*) AS n FROM stg_typed
    WHERE order_id IS NULL OR qty_p IS NULL OR price_p IS NULL OR ts_p IS NULL)
SELECT CAST((SELECT count(*) FROM raw_sales) AS BIGINT) AS raw_rows,
    CAST((SELECT count(*) FROM stg_sales) AS BIGINT) AS staged_rows,
    CAST((SELECT n FROM rej) AS BIGINT) AS rejected_rows,
    CAST((SELECT round(sum(net), 2) FROM stg_lines) AS DOUBLE) AS staged_net,
    CAST((SELECT sum(CAST(net_revenue AS DECIMAL(38,2))) FROM daily_mart) AS DOUBLE) AS daily_net,
    CAST((SELECT sum(CAST(net_revenue AS DECIMAL(38,2))) FROM product_mart) AS DOUBLE) AS product_net,
    CAST((SELECT sum(CAST(net_revenue AS DECIMAL(38,2))) FROM region_mart) AS DOUBLE) AS region_net"""
)


def feed_revenue_share(raw: DataFrame) -> DataFrame:
    """Per sale date and feed: staged rows, net revenue and the feed's share of the day.

    A feed whose share drops suddenly has usually stopped sending or sent a
    partial file.  Shares are exact ratios of cent amounts, rounded to two
    decimals half away from zero.
    """
    from revmart.functions.money import rounded_ratio
    from revmart.operators.staging import stg_sales

    per = (
        with_revenue(stg_sales(raw, keep=("feed_id",)))
        .groupBy("sale_date", "feed_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.round(F.sum("net"), 2).alias("_net"))
    )
    days = per.groupBy(F.col("sale_date").alias("_day")).agg(F.sum("_net").alias("_day_net"))
    return per.join(days, per.sale_date == days._day).select(
        "sale_date",
        "feed_id",
        "rows",
        F.col("_net").cast("double").alias("net_revenue"),
        rounded_ratio(F.col("_net") * 100, F.col("_day_net"), 2).alias("share_pct"),
    )


def late_row_lag(stg: DataFrame, discovered: DataFrame) -> DataFrame:
    """Per feed and lag in days: staged rows whose sale date lies that many days before their file's date.

    Lag 0 is a row sold on its file's day; positive lags are rows sent late;
    negative lags are rows dated after their file.  Rows of files without a
    date in their name are left out.
    """
    files = broadcast_if_small(discovered.select("file_id", "feed_id", "file_date"))
    rows = stg.join(files, "file_id").where(F.col("file_date").isNotNull())
    return rows.groupBy(
        "feed_id", F.datediff("file_date", F.col("order_timestamp").cast("date")).alias("lag_days")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def _feed_share_sql() -> str:
    from revmart.operators.staging import cents_sql, round_div_sql

    share = round_div_sql(f"{cents_sql('p.net')} * 10000", cents_sql("d.day_net"))
    return _with_marts(
        f"""per AS (
    SELECT s.sale_date, r.feed_id, count(*) AS rows, round(sum(s.net), 2) AS net
    FROM stg_lines s JOIN raw_sales r ON r.file_id = s.file_id AND r.line_no = s.line_no
    GROUP BY s.sale_date, r.feed_id
),
days AS (SELECT sale_date, sum(net) AS day_net FROM per GROUP BY sale_date)
SELECT p.sale_date, p.feed_id, CAST(p.rows AS BIGINT) AS rows, CAST(p.net AS DOUBLE) AS net_revenue,
    CAST({share} AS DOUBLE) / 100 AS share_pct
FROM per p JOIN days d ON d.sale_date = p.sale_date"""
    )


FEED_REVENUE_SHARE_SQL = _feed_share_sql()

LATE_ROW_LAG_SQL = _with_marts(
    """lagged AS (
    SELECT d.feed_id, datediff('day', s.sale_date, d.file_date) AS lag_days
    FROM stg_lines s JOIN discovered d ON d.file_id = s.file_id WHERE d.file_date IS NOT NULL
)
SELECT feed_id, CAST(lag_days AS INTEGER) AS lag_days, CAST(count(*) AS BIGINT) AS rows FROM lagged GROUP BY feed_id, lag_days"""
)

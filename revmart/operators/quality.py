"""Data-quality checks on delivered files.

Each check returns finding rows ``(check, status, detail, file, feed_id)``
plus, where useful, the measured value.  Per-file statistics come from one
aggregation of the lines by file, so all files are checked in a single job
rather than one job per file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.functions import findings as fnd
from revmart.functions.findings import NULL_WATCHED_COLUMNS, SALES_COLUMNS
from revmart.functions.parsing import file_date_text

DEFAULT_LAST_DAY = dt.date(2025, 4, 30)


def expected_dates(feeds: DataFrame, last_day: dt.date = DEFAULT_LAST_DAY) -> DataFrame:
    """One row per feed and day a file is expected: active_from to active_to (or ``last_day``)."""
    end = F.coalesce(F.col("active_to"), F.lit(last_day))
    return feeds.where(F.col("active_from") <= end).select(
        "feed_id", F.explode(F.sequence(F.col("active_from"), end)).alias("expected_date")
    )


def check_freshness(feeds: DataFrame, discovered: DataFrame, last_day: dt.date = DEFAULT_LAST_DAY) -> DataFrame:
    """Per feed, expected dates with no delivered file.

    A date is found when a discovered file of the feed has the date, as
    ``YYYY-MM-DD``, exactly after the first underscore of its name's stem.
    Registered files count: this looks at names only.  A feed without an expected day passes with 0 files.
    """
    expected = expected_dates(feeds, last_day)
    found = discovered.select("feed_id", file_date_text(F.col("file_name")).alias("_d")).distinct()
    per_day = expected.join(
        found, (expected.feed_id == found.feed_id) & (F.date_format("expected_date", "yyyy-MM-dd") == found._d), "left"
    ).select(expected.feed_id, "expected_date", found._d.isNotNull().alias("_found"))
    every_feed = feeds.select("feed_id").join(per_day, "feed_id", "left")
    summary = every_feed.groupBy("feed_id").agg(
        F.count("expected_date").alias("_n"),
        F.array_sort(
            F.collect_list(F.when(~F.col("_found"), F.date_format("expected_date", "yyyy-MM-dd")))
        ).alias("_missing"),
    )
    failed = F.size("_missing") > 0
    detail = F.when(failed, F.concat(F.lit("Missing dates: "), fnd.python_list_text(F.col("_missing")))).otherwise(
        F.format_string("All %d files present", F.col("_n"))
    )
    return summary.select(
        *fnd.finding(fnd.FRESHNESS, F.when(failed, "FAIL").otherwise("PASS"), detail, F.lit(""), F.col("feed_id"))
    )


def check_parse(files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Unreadable files: no bytes, or a line with more fields than the header has names.

    ``files`` carries readability (``scan.with_readability``).  Such files
    are logged and skipped whole; they are not registered, so the next run
    retries them.
    """
    h = F.size("header_names")
    detail = F.when(F.col("size_bytes") <= 0, F.lit("No columns to parse from file")).otherwise(
        F.format_string(
            "Error tokenizing data. C error: Expected %d fields in line %d, saw %d",
            h,
            (F.col("first_wide_line") + 1).cast("long"),
            F.col("widest_line_fields"),
        )
    )
    return files.where(~F.col("readable")).select(
        *fnd.finding(fnd.PARSE, "FAIL", detail, F.col("file_name"), F.col("feed_id")), *carry
    )


def check_schema_drift(files: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Compare stripped header names with the ten expected names (case-sensitive, any order)."""
    expected = F.array(*[F.lit(c) for c in SALES_COLUMNS])
    extra = F.array_except(F.col("header_names"), expected)
    missing = F.array_except(expected, F.col("header_names"))
    drift = (F.size(extra) > 0) | (F.size(missing) > 0)
    detail = F.when(
        drift,
        F.concat(
            F.lit("Extra="), fnd.python_set_text(extra), F.lit(" Missing="), fnd.python_set_text(missing)
        ),
    ).otherwise(F.lit("Schema OK"))
    return files.select(
        *fnd.finding(fnd.SCHEMA_DRIFT, F.when(drift, "FAIL").otherwise("PASS"), detail, F.col("file_name"), F.col("feed_id")),
        *carry,
    )


def file_key_stats(scanned: DataFrame) -> DataFrame:
    """Per file, before deduplication: lines, null counts of watched columns, distinct ids.

    ``distinct_ids`` counts all null ids as one value.
    """
    return scanned.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in NULL_WATCHED_COLUMNS],
        (F.countDistinct("order_id") + F.max(F.col("order_id").isNull().cast("int"))).alias("distinct_ids"),
    )


def with_key_stats(files: DataFrame, scanned: DataFrame) -> DataFrame:
    """Readable files with their per-file statistics; files without lines get zeros."""
    stats = file_key_stats(scanned)
    out = files.where("readable").join(stats, "file_id", "left")
    return out.withColumns(
        {
            "lines": F.coalesce("lines", F.lit(0)).cast("bigint"),
            "distinct_ids": F.coalesce("distinct_ids", F.lit(0)).cast("bigint"),
            **{f"nulls_{c}": F.coalesce(f"nulls_{c}", F.lit(0)).cast("bigint") for c in NULL_WATCHED_COLUMNS},
        }
    )


def check_null_spike(stats: DataFrame, fail_above: float = 0.05, carry: tuple[str, ...] = ()) -> DataFrame:
    """Null share of order_id, unit_price and qty per file, before deduplication.

    Only columns named in the file's header are checked.  A share above
    ``fail_above`` is FAIL, above zero WARN; zero gives no row.
    """
    per_col = stats.where(F.col("lines") > 0).select(
        "file_name",
        "feed_id",
        "lines",
        "header_names",
        *carry,
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(f"nulls_{c}").alias("nulls")) for c in NULL_WATCHED_COLUMNS]
            )
        ).alias("_c"),
    ).select("file_name", "feed_id", "lines", "header_names", "_c.column_name", "_c.nulls", *carry)
    checked = per_col.where(F.array_contains("header_names", F.col("column_name")) & (F.col("nulls") > 0))
    share_over = F.col("nulls").cast("decimal(20,0)") / F.col("lines").cast("decimal(20,0)") > F.lit(fail_above)
    detail = F.format_string(
        "%s has %s%% nulls", F.col("column_name"), fnd.percent_one_decimal(F.col("nulls"), F.col("lines"))
    )
    return checked.select(
        *fnd.finding(fnd.NULL_SPIKE, F.when(share_over, "FAIL").otherwise("WARN"), detail, F.col("file_name"), F.col("feed_id")),
        "column_name",
        *carry,
    )


def check_file_duplicates(stats: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Surplus rows repeating an order id within a file (null ids one key).

    Files whose header lacks ``order_id`` give no row; files without lines pass.
    """
    n = (F.col("lines") - F.col("distinct_ids")).cast("bigint")
    detail = F.when(n > 0, F.format_string("%d duplicate order_ids", n)).otherwise(F.lit("No intra-file dups"))
    return stats.where(F.array_contains("header_names", "order_id")).select(
        *fnd.finding(fnd.DUPLICATES_IN_FILE, F.when(n > 0, "FAIL").otherwise("PASS"), detail, F.col("file_name"), F.col("feed_id")),
        n.alias("duplicates"),
        *carry,
    )


def rows_after_dedup(stats: DataFrame):
    """Rows a file keeps after in-file deduplication (all lines when it has no order_id column)."""
    return F.when(F.array_contains("header_names", "order_id"), F.col("distinct_ids")).otherwise(F.col("lines"))


def check_row_count(stats: DataFrame, low: int = 100, high: int = 15000, carry: tuple[str, ...] = ()) -> DataFrame:
    """Warn on files whose row count after in-file deduplication is below ``low`` or above ``high``."""
    n = rows_after_dedup(stats).cast("bigint")
    detail = F.when(n < low, F.format_string("Only %d rows — suspiciously low", n)).otherwise(
        F.format_string("%d rows — suspiciously high", n)
    )
    return stats.where((n < low) | (n > high)).select(
        *fnd.finding(fnd.ROW_COUNT, "WARN", detail, F.col("file_name"), F.col("feed_id")),
        n.alias("row_count"),
        *carry,
    )


def cross_file_finding(removals: DataFrame) -> DataFrame:
    """The run-level finding for cross-file duplicates: one row, feed_id null."""
    total = removals.select(F.count(F.lit(1)).alias("n"))
    detail = F.when(F.col("n") > 0, F.format_string("Removed %d cross-file duplicate order_ids", F.col("n"))).otherwise(
        F.lit("No cross-file duplicates")
    )
    return total.select(
        *fnd.finding(
            fnd.DUPLICATES_ACROSS_FILES,
            F.when(F.col("n") > 0, "FAIL").otherwise("PASS"),
            detail,
            F.lit(""),
            F.lit(None),
        )
    )


def quarantine_files(stats: DataFrame, max_dup_rate: float | None = None) -> DataFrame:
    """Files held back: a header without exactly ten names or, when enabled, too many duplicates.

    ``dup_rate`` = (lines - distinct ids) / lines, null for a file without
    lines.  ``reason`` is ``'column_count'`` or ``'duplicate_rate'``.
    """
    header_fields = F.size("header_names").cast("int")
    dup_rate = F.when(
        F.col("lines") > 0, ((F.col("lines") - F.col("distinct_ids")) / F.col("lines")).cast("double")
    )
    reason = F.when(header_fields != 10, F.lit("column_count"))
    if max_dup_rate is not None:
        reason = reason.when(dup_rate > F.lit(max_dup_rate), F.lit("duplicate_rate"))
    return stats.select(
        "file_id",
        "feed_id",
        "path",
        header_fields.alias("header_fields"),
        dup_rate.alias("dup_rate"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the landing tables, checked by the tests.
# Pending files are discovered files whose feed, name and hash are not
# registered; runs use 2025-05-10 00:00 as "now" and 2025-04-30 as the last
# expected day.


def _landing(body: str) -> str:
    from revmart.plans.landing_sql import LANDING_CTES_SQL

    return f"WITH {LANDING_CTES_SQL}, {body}"


def _set_text_sql(lst: str) -> str:
    return (
        f"CASE WHEN len({lst}) = 0 THEN '{{}}' ELSE '{{' || array_to_string("
        f"list_transform(list_sort(list_distinct({lst})), lambda x: '''' || x || ''''), ', ') || '}}' END"
    )


def _tenths_text_sql(num: str, den: str) -> str:
    q = f"((1000 * ({num})) // ({den}))"
    r = f"((1000 * ({num})) % ({den}))"
    t = f"({q} + CASE WHEN 2 * {r} > ({den}) OR (2 * {r} = ({den}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"CAST({t} // 10 AS VARCHAR) || '.' || CAST({t} % 10 AS VARCHAR)"


_EXPECTED = "['order_id', 'order_timestamp', 'customer_id', 'product_id', 'product_name', 'category', 'qty', 'unit_price', 'discount_pct', 'region']"

_FILE_STATS = """pending AS (SELECT * FROM inventory WHERE NOT registered),
line_widths AS (
    SELECT p.file_id, min(l.line_no) FILTER (WHERE l.n_fields > len(p.header_names)) AS first_wide_line,
        max(l.n_fields) FILTER (WHERE l.n_fields > len(p.header_names)) AS widest
    FROM pending p JOIN order_lines l ON l.file_id = p.file_id GROUP BY p.file_id
),
stats AS (
    SELECT s.file_id, count(*) AS lines,
        count(*) FILTER (WHERE order_id IS NULL) AS nulls_order_id,
        count(*) FILTER (WHERE unit_price IS NULL) AS nulls_unit_price,
        count(*) FILTER (WHERE qty IS NULL) AS nulls_qty,
        count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS distinct_ids
    FROM scanned s GROUP BY s.file_id
),
pending_stats AS (
    SELECT p.*, coalesce(st.lines, 0) AS lines, coalesce(st.distinct_ids, 0) AS distinct_ids,
        coalesce(st.nulls_order_id, 0) AS nulls_order_id, coalesce(st.nulls_unit_price, 0) AS nulls_unit_price,
        coalesce(st.nulls_qty, 0) AS nulls_qty
    FROM pending p LEFT JOIN stats st ON st.file_id = p.file_id WHERE p.readable
)"""

_EXPECTED_DATES = """expected AS (
    SELECT feed_id, CAST(unnest(generate_series(active_from, coalesce(active_to, DATE '2025-04-30'), INTERVAL 1 DAY)) AS DATE) AS d
    FROM feeds WHERE active_from <= coalesce(active_to, DATE '2025-04-30')
)"""

CHECK_FRESHNESS_SQL = _landing(
    _EXPECTED_DATES
    + """,
found AS (SELECT DISTINCT feed_id, stem_rest FROM discovered),
per AS (
    SELECT e.feed_id, e.d, f.stem_rest IS NOT NULL AS ok
    FROM expected e LEFT JOIN found f ON f.feed_id = e.feed_id AND f.stem_rest = strftime(e.d, '%Y-%m-%d')
),
every_feed AS (SELECT feeds.feed_id, d, ok FROM feeds LEFT JOIN per ON per.feed_id = feeds.feed_id)
SELECT 'Freshness/Missing Files' AS "check",
    CASE WHEN bool_or(NOT ok) THEN 'FAIL' ELSE 'PASS' END AS status,
    CASE WHEN bool_or(NOT ok)
         THEN 'Missing dates: [' || string_agg('''' || strftime(d, '%Y-%m-%d') || '''', ', ' ORDER BY d) FILTER (WHERE NOT ok) || ']'
         ELSE 'All ' || count(d) || ' files present' END AS detail,
    '' AS file, feed_id
FROM every_feed GROUP BY feed_id"""
)

CHECK_PARSE_SQL = _landing(
    _FILE_STATS
    + """
SELECT 'Parse' AS "check", 'FAIL' AS status,
    CASE WHEN p.size_bytes <= 0 THEN 'No columns to parse from file'
         ELSE 'Error tokenizing data. C error: Expected ' || len(p.header_names) || ' fields in line '
              || (w.first_wide_line + 1) || ', saw ' || w.widest END AS detail,
    p.file_name AS file, p.feed_id
FROM pending p LEFT JOIN line_widths w ON w.file_id = p.file_id
WHERE NOT p.readable"""
)

CHECK_SCHEMA_DRIFT_SQL = _landing(
    _FILE_STATS
    + f""",
drift AS (
    SELECT file_name, feed_id,
        list_filter(header_names, lambda x: NOT list_contains({_EXPECTED}, x)) AS extra,
        list_filter({_EXPECTED}, lambda x: NOT list_contains(header_names, x)) AS missing
    FROM pending WHERE readable
)
SELECT 'Schema Drift' AS "check",
    CASE WHEN len(extra) > 0 OR len(missing) > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
    CASE WHEN len(extra) > 0 OR len(missing) > 0
         THEN 'Extra=' || {_set_text_sql('extra')} || ' Missing=' || {_set_text_sql('missing')}
         ELSE 'Schema OK' END AS detail,
    file_name AS file, feed_id
FROM drift"""
)

CHECK_NULL_SPIKE_SQL = _landing(
    _FILE_STATS
    + f""",
per_col AS (
    SELECT file_name, feed_id, header_names, lines, 'order_id' AS column_name, nulls_order_id AS nulls FROM pending_stats
    UNION ALL SELECT file_name, feed_id, header_names, lines, 'unit_price', nulls_unit_price FROM pending_stats
    UNION ALL SELECT file_name, feed_id, header_names, lines, 'qty', nulls_qty FROM pending_stats
)
SELECT 'Null Spike' AS "check",
    CASE WHEN nulls * 20 > lines THEN 'FAIL' ELSE 'WARN' END AS status,
    column_name || ' has ' || {_tenths_text_sql('nulls', 'lines')} || '% nulls' AS detail,
    file_name AS file, feed_id, column_name
FROM per_col WHERE lines > 0 AND nulls > 0 AND list_contains(header_names, column_name)"""
)

CHECK_FILE_DUPLICATES_SQL = _landing(
    _FILE_STATS
    + """
SELECT 'Duplicates (intra-file)' AS "check",
    CASE WHEN lines - distinct_ids > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
    CASE WHEN lines - distinct_ids > 0 THEN CAST(lines - distinct_ids AS VARCHAR) || ' duplicate order_ids'
         ELSE 'No intra-file dups' END AS detail,
    file_name AS file, feed_id, CAST(lines - distinct_ids AS BIGINT) AS duplicates
FROM pending_stats WHERE list_contains(header_names, 'order_id')"""
)

CHECK_ROW_COUNT_SQL = _landing(
    _FILE_STATS
    + """,
counted AS (
    SELECT *, CASE WHEN list_contains(header_names, 'order_id') THEN distinct_ids ELSE lines END AS n FROM pending_stats
)
SELECT 'Row Count' AS "check", 'WARN' AS status,
    CASE WHEN n < 100 THEN 'Only ' || n || ' rows — suspiciously low' ELSE n || ' rows — suspiciously high' END AS detail,
    file_name AS file, feed_id, CAST(n AS BIGINT) AS row_count
FROM counted WHERE n < 100 OR n > 15000"""
)

QUARANTINE_FILES_SQL = _landing(
    _FILE_STATS
    + """
SELECT file_id, feed_id, path, CAST(len(header_names) AS INTEGER) AS header_fields,
    CASE WHEN lines > 0 THEN CAST(lines - distinct_ids AS DOUBLE) / lines END AS dup_rate,
    'column_count' AS reason
FROM pending_stats WHERE len(header_names) <> 10"""
)

DEDUP_WITHIN_FILE_SQL = _landing(
    """ranked AS (SELECT *, row_number() OVER (PARTITION BY file_id, order_id ORDER BY line_no) AS rn FROM scanned)
SELECT file_id, line_no, feed_id, path, _source_file, _file_hash, order_id, order_timestamp, customer_id, product_id,
    product_name, category, qty, unit_price, discount_pct, region
FROM ranked WHERE rn = 1"""
)

DEDUP_ACROSS_FILES_SQL = _landing(
    """firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY file_id, order_id ORDER BY line_no) AS rn FROM scanned WHERE NOT bad_header
    ) WHERE rn = 1
),
ranked AS (
    SELECT *,
        first_value(file_id) OVER w AS kept_file_id,
        first_value(line_no) OVER w AS kept_line_no
    FROM firsts
    WINDOW w AS (
        PARTITION BY order_id
        ORDER BY CASE WHEN registered THEN 0 ELSE 1 END, CASE WHEN registered THEN registered_batch ELSE 0 END,
                 path, line_no, file_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
),
removed AS (
    SELECT file_id, line_no, order_id, kept_file_id, kept_line_no FROM ranked
    WHERE NOT registered AND (file_id <> kept_file_id OR line_no <> kept_line_no)
)
SELECT *, CAST(count(*) OVER () AS BIGINT) AS removed_total FROM removed"""
)

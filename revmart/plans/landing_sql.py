"""Reference SQL (DuckDB) for discovering, reading and deduplicating a landing area.

The common table expressions here restate, in SQL over the landing tables
(views named as the tables), what the DataFrame code computes: discovered
files, their registry status and readability, lines aligned by header and
the first arrival of each order id.  Runs use 2025-05-10 00:00 as "now".
The test-suite composes them into one reference query per job.
"""

from __future__ import annotations

_TRIM_SQL = r"regexp_replace({x}, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')"
SALES_SQL_COLUMNS = [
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
_NULL_TOKENS_SQL = "('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'nan', 'None')"


def _position_sql(i: int) -> str:
    matched = "m"
    return (
        f"CASE WHEN {matched}[{i}] > 0 THEN {matched}[{i}] "
        f"ELSE free[len(list_filter({matched}[1:{i}], lambda x: x = 0))] END"
    )


LANDING_CTES_SQL = (
    r"""
discovered AS (
    SELECT file_id, feed_id, path, file_name,
        CASE WHEN path LIKE '%/late_arrivals/%' THEN 'late_arrivals' ELSE 'main' END AS folder,
        delivered_at, size_bytes, content_md5 AS file_hash,
        CASE WHEN regexp_full_match(stem_rest, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(stem_rest AS DATE) END AS file_date,
        stem_rest,
        CASE WHEN header_line IS NULL THEN []::VARCHAR[]
             ELSE list_transform(string_split(header_line, ','), lambda x: """
    + _TRIM_SQL.format(x="x")
    + r""") END AS header_names
    FROM (
        SELECT *,
            CASE WHEN strpos(regexp_replace(file_name, '\.[^.]*$', ''), '_') > 0
                 THEN substr(regexp_replace(file_name, '\.[^.]*$', ''), strpos(regexp_replace(file_name, '\.[^.]*$', ''), '_') + 1)
            END AS stem_rest
        FROM drop_files
    ) f
    WHERE delivered_at <= TIMESTAMP '2025-05-10 00:00:00'
      AND regexp_full_match(path, 'landing/feed_[0-9]+/(late_arrivals/)?[^/]+\.csv')
),
file_lines AS (
    SELECT file_id, count(*) AS n_lines, max(n_fields) AS max_fields FROM order_lines GROUP BY file_id
),
inventory AS (
    SELECT d.*,
        reg.registered_batch,
        reg.registered_batch IS NOT NULL AS registered,
        coalesce(fl.n_lines, 0) AS n_lines,
        d.size_bytes > 0 AND coalesce(fl.max_fields, 0) <= len(d.header_names) AS readable,
        len(d.header_names) <> 10 AS bad_header,
        CASE WHEN reg.registered_batch IS NOT NULL THEN NULL
             WHEN EXISTS (SELECT 1 FROM file_registry k WHERE k.feed_id = d.feed_id AND k.file_name = d.file_name) THEN 'changed'
             ELSE 'new' END AS reason
    FROM discovered d
    LEFT JOIN (
        SELECT feed_id, file_name, file_hash, min(batch_id) AS registered_batch
        FROM file_registry GROUP BY ALL
    ) reg ON reg.feed_id = d.feed_id AND reg.file_name = d.file_name AND reg.file_hash = d.file_hash
    LEFT JOIN file_lines fl ON fl.file_id = d.file_id
),
aligned_files AS (
    SELECT *, list_filter(range(1, len(header_names) + 1), lambda x: NOT list_contains(m, x)) AS free
    FROM (
        SELECT *, ["""
    + ", ".join(f"coalesce(list_position(header_names, '{c}'), 0)" for c in SALES_SQL_COLUMNS)
    + r"""] AS m
        FROM inventory WHERE readable
    ) a
),
scanned AS (
    SELECT l.file_id, l.line_no, f.feed_id, f.path, f.file_name AS _source_file, f.file_hash AS _file_hash,
        """
    + ",\n        ".join(
        f"CASE WHEN v{i} IN {_NULL_TOKENS_SQL} THEN NULL ELSE v{i} END AS {c}" for i, c in enumerate(SALES_SQL_COLUMNS, 1)
    )
    + r""",
        f.registered, f.registered_batch, f.bad_header, f.delivered_at
    FROM (
        SELECT l.*, """
    + ", ".join(
        f"list_concat([{', '.join(SALES_SQL_COLUMNS)}], extra_fields)[p{i}] AS v{i}" for i in range(1, 11)
    )
    + r"""
        FROM order_lines l JOIN (SELECT file_id, """
    + ", ".join(f"{_position_sql(i)} AS p{i}" for i in range(1, 11))
    + r""" FROM aligned_files) pos ON pos.file_id = l.file_id
    ) l
    JOIN aligned_files f ON f.file_id = l.file_id
),
raw_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY CASE WHEN registered THEN 0 ELSE 1 END,
                 CASE WHEN registered THEN registered_batch ELSE 0 END,
                 path, line_no, file_id
    ) AS rn
    FROM scanned WHERE NOT bad_header
),
raw_sales AS (
    SELECT file_id, line_no, feed_id, path, _source_file, _file_hash, """
    + ", ".join(SALES_SQL_COLUMNS)
    + r""", NOT registered AS pending
    FROM raw_ranked WHERE rn = 1
)"""
)



# Arrival order of the registry-based runs, and of a stream that takes
# files as they are delivered with nothing registered.
_REGISTRY_ORDER = """ORDER BY CASE WHEN registered THEN 0 ELSE 1 END,
                 CASE WHEN registered THEN registered_batch ELSE 0 END,
                 path, line_no, file_id"""
_DELIVERY_ORDER = "ORDER BY delivered_at, path, line_no, file_id"

STREAM_LANDING_CTES_SQL = LANDING_CTES_SQL.replace(_REGISTRY_ORDER, _DELIVERY_ORDER)

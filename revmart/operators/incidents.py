"""Quality problems as incidents: since when a problem is reported, for how many runs, and whether it still is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dq_incidents(quality_log: DataFrame) -> DataFrame:
    """One row per unbroken series of a feed's runs that report the same problem.

    A problem is a check, file and feed with a FAIL or WARN row; findings without a feed form one group of their own.
    ``last_details`` are the distinct messages of the incident's last run.  Repeated log rows change nothing.
    """
    feed_runs = Window.partitionBy("feed_id")
    runs = quality_log.select("feed_id", "run_id").distinct().select(
        F.col("feed_id").alias("run_feed"),
        F.col("run_id").alias("run"),
        F.row_number().over(feed_runs.orderBy("run_id")).alias("run_no"),
        F.count("*").over(feed_runs).alias("feed_runs"),
    )
    problem = ["check", "file", "feed_id"]
    reported = (
        quality_log.where(F.col("status").isin("FAIL", "WARN"))
        .groupBy(*problem, "run_id")
        .agg(
            F.min("run_ts").alias("first_seen"),
            F.max("run_ts").alias("last_seen"),
            F.min("status").alias("status"),  # FAIL sorts before WARN
            F.array_sort(F.collect_set("detail")).alias("details"),
        )
        .join(runs, F.col("feed_id").eqNullSafe(F.col("run_feed")) & (F.col("run_id") == F.col("run")))
    )
    # Within a series, a run's number and its position among the reporting runs grow alike.
    position = F.row_number().over(Window.partitionBy(*problem).orderBy("run_id"))
    return (
        reported.withColumn("series", F.col("run_no") - position)
        .groupBy(*problem, "series")
        .agg(
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.count("*").alias("runs"),
            F.min("status").alias("worst_status"),
            F.max_by("details", "run_id").alias("last_details"),
            (F.max("run_no") == F.max("feed_runs")).alias("still_reported"),
        )
        .drop("series")
        .select(
            *problem, "first_run_id", "last_run_id", "first_seen", "last_seen", "runs", "worst_status", "last_details", "still_reported"
        )
    )


DQ_INCIDENTS_SQL = """
WITH runs AS (
    SELECT feed_id, run_id, row_number() OVER (PARTITION BY feed_id ORDER BY run_id) AS run_no,
        run_id = max(run_id) OVER (PARTITION BY feed_id) AS is_last
    FROM (SELECT DISTINCT feed_id, run_id FROM quality_log)
),
reported AS (
    SELECT q.*, r.is_last,
        r.run_no - dense_rank() OVER (PARTITION BY q."check", q.file, q.feed_id ORDER BY q.run_id) AS series
    FROM quality_log q JOIN runs r ON r.run_id = q.run_id AND r.feed_id IS NOT DISTINCT FROM q.feed_id
    WHERE q.status IN ('FAIL', 'WARN')
),
ended AS (
    SELECT *, max(run_id) OVER (PARTITION BY "check", file, feed_id, series) AS last_run_id FROM reported
)
SELECT "check", file, feed_id, min(run_id) AS first_run_id, last_run_id, min(run_ts) AS first_seen,
    max(run_ts) AS last_seen, count(DISTINCT run_id) AS runs,
    CASE WHEN bool_or(status = 'FAIL') THEN 'FAIL' ELSE 'WARN' END AS worst_status,
    list_sort(list(DISTINCT detail) FILTER (WHERE run_id = last_run_id)) AS last_details,
    bool_or(is_last) AS still_reported
FROM ended GROUP BY "check", file, feed_id, series, last_run_id
"""

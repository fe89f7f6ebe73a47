"""Replaying the nightly loads to see each day's revenue as every run reported it.

A run on day D starts at D+1 04:30 and loads the files delivered by then
that the registry does not hold.  Because raw sales keep the first arrival
of each order id and arrival order is (run, path, line), the raw table
after run R is exactly the overall first arrivals whose run is at most R:
a row that wins once keeps winning, and an id's first arrival is also its
earliest run.  A file skipped because an identical copy under the same
name was registered, or loaded again after the registry moved on, repeats
ids already present and adds nothing.

So the replay needs no loop over runs: tag every loadable file with its
first run, keep each order id's first row by (run, path, line), stage it,
sum revenue per (run, sale date), and take running totals per sale date.
Each window partition is one sale date with one row per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmart.functions.money import rounded
from revmart.operators.dedup import first_row_per_order
from revmart.operators.discovery import discover_files
from revmart.operators.scan import scan_sales_files, with_readability
from revmart.functions.parsing import parse_order_timestamp
from revmart.operators.staging import has_required_values, stg_sales, typed_sales, with_revenue
from revmart.session import checkpoint_root, written

FIRST_RUN = dt.date(2025, 3, 1)
LAST_RUN = dt.date(2025, 4, 30)
RUN_OFFSET = dt.timedelta(days=1, hours=4, minutes=30)


def first_run_date(delivered_at: Column, first: dt.date = FIRST_RUN) -> Column:
    """The first run day D (run at D+1 04:30) that sees a file delivered at ``delivered_at``."""
    t = delivered_at - F.make_dt_interval(F.lit(1), F.lit(4), F.lit(30))
    day = t.cast("date")
    at_midnight = t == day.cast("timestamp_ntz")
    d = F.when(at_midnight, day).otherwise(F.date_add(day, 1))
    return F.greatest(d, F.lit(first))


def replay_rows(drop_files: DataFrame, order_lines: DataFrame, first: dt.date = FIRST_RUN, last: dt.date = LAST_RUN) -> DataFrame:
    """Raw rows as the replayed runs keep them, each with the ``run_date`` that added it.

    Files are discovered as of the last run; each takes the first run that
    sees it.  Unreadable and quarantined files never load.
    """
    return first_row_per_order(_replay_scan(drop_files, order_lines, first, last))


def _replay_scan(drop_files: DataFrame, order_lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Scanned rows of every file the replay can load, tagged with its first run."""
    last_run_time = dt.datetime.combine(last, dt.time()) + RUN_OFFSET
    files = with_readability(discover_files(drop_files, last_run_time), order_lines)
    files = files.where(~(F.col("readable") & (F.size("header_names") != 10))).withColumn(
        "run_date", first_run_date(F.col("delivered_at"), first)
    )
    files = files.where(F.col("run_date") <= F.lit(last))
    checkpoint_root(files.sparkSession)
    files = files.withColumn("_arrival", F.struct(F.col("run_date"), F.col("path"))).checkpoint()
    return scan_sales_files(files, order_lines, ("_arrival", "run_date", "folder"))


def daily_revenue_as_of_runs(
    drop_files: DataFrame, order_lines: DataFrame, first: dt.date = FIRST_RUN, last: dt.date = LAST_RUN
) -> DataFrame:
    """Each day's net revenue and order count as known after every nightly run.

    One row per run date and sale date with staged rows by then.
    """
    return _reported_revenue(replay_rows(drop_files, order_lines, first, last), last)


def _reported_revenue(kept: DataFrame, last: dt.date) -> DataFrame:
    """Net revenue and order count per run and sale date, from the rows that the replayed runs keep."""
    staged = with_revenue(stg_sales(kept, keep=("run_date",)))
    per_run = staged.groupBy("run_date", "sale_date").agg(
        F.sum("net").alias("_net"), F.count(F.lit(1)).alias("_orders")
    )
    starts = per_run.groupBy("sale_date").agg(F.min("run_date").alias("_from"))
    grid = starts.select("sale_date", F.explode(F.sequence("_from", F.lit(last))).alias("run_date"))
    filled = grid.join(per_run, ["sale_date", "run_date"], "left")
    w = Window.partitionBy("sale_date").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "run_date",
        "sale_date",
        rounded(F.sum(F.coalesce("_net", F.lit(0).cast("decimal(38,8)"))).over(w)).alias("net_revenue"),
        F.sum(F.coalesce("_orders", F.lit(0))).over(w).cast("bigint").alias("order_count"),
    )


def explain_day_change(
    drop_files: DataFrame, order_lines: DataFrame, first: dt.date = FIRST_RUN, last: dt.date = LAST_RUN
) -> DataFrame:
    """Say in words why a day's reported revenue changed in a run.

    One row per run date and sale date whose revenue changed: the previous
    and new figure, and a sentence naming the files the run loaded for that
    day (late-folder files marked), how many of their rows were kept, how
    many were dropped as repeats of order ids already loaded, and how many
    staging excluded.
    """
    scanned = _replay_scan(drop_files, order_lines, first, last)
    first_rows = first_row_per_order(scanned)
    # Lines are summed up per file and sale date, delivered ones and kept ones; no two of them have to meet.
    key = ["run_date", "sale_date", "path", "folder"]
    dated = parse_order_timestamp(F.col("order_timestamp")).cast("date").alias("sale_date")
    delivered = scanned.select("run_date", "path", "folder", dated).groupBy(*key).agg(F.count(F.lit(1)).alias("lines"))
    typed = typed_sales(first_rows, ("run_date", "path", "folder"))
    kept = (
        typed.withColumn("sale_date", F.col("order_timestamp").cast("date"))
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("kept"), F.count_if(has_required_values()).alias("added"))
    )
    per_file = delivered.where("sale_date is not null").join(kept, key, "left").select(
        *key,
        F.coalesce("added", F.lit(0)).alias("added"),
        (F.col("lines") - F.coalesce("kept", F.lit(0))).alias("repeats"),
        F.coalesce(F.col("kept") - F.col("added"), F.lit(0)).alias("excluded"),
    )
    notes = per_file.groupBy("run_date", "sale_date").agg(
        F.array_sort(
            F.collect_list(
                F.format_string(
                    "%s%s: %d rows added, %d repeated order ids dropped, %d rows excluded by staging",
                    F.col("path"),
                    F.when(F.col("folder") == "late_arrivals", F.lit(" (late folder)")).otherwise(F.lit("")),
                    F.col("added"),
                    F.col("repeats"),
                    F.col("excluded"),
                )
            )
        ).alias("_notes")
    )
    series = _reported_revenue(first_rows, last)
    prev = series.select(
        F.date_add("run_date", 1).alias("run_date"), "sale_date", F.col("net_revenue").alias("previous_net_revenue")
    )
    changed = series.join(prev, ["run_date", "sale_date"], "left").where(
        ~F.col("net_revenue").eqNullSafe(F.col("previous_net_revenue"))
    )
    out = changed.join(notes, ["run_date", "sale_date"], "left")
    verb = F.when(F.col("previous_net_revenue").isNull(), F.lit("first reported")).otherwise(
        F.when(F.col("net_revenue") > F.col("previous_net_revenue"), F.lit("rose")).otherwise(F.lit("fell"))
    )
    text = F.format_string(
        "Revenue of %s %s to %.2f in the run of %s%s. %s",
        F.date_format("sale_date", "yyyy-MM-dd"),
        verb,
        F.col("net_revenue"),
        F.date_format("run_date", "yyyy-MM-dd"),
        F.when(
            F.col("previous_net_revenue").isNotNull(),
            F.format_string(" (from %.2f)", F.col("previous_net_revenue")),
        ).otherwise(F.lit("")),
        F.array_join(F.coalesce(F.col("_notes"), F.array().cast("array<string>")), "; "),
    )
    return out.select(
        "run_date",
        "sale_date",
        "previous_net_revenue",
        "net_revenue",
        (F.col("net_revenue") - F.coalesce(F.col("previous_net_revenue"), F.lit(0.0))).alias("change"),
        text.alias("explanation"),
    )


def explain_day_change_between(drop_files: DataFrame, order_lines: DataFrame, run_from: dt.date, run_to: dt.date) -> DataFrame:
    """Explain each day whose reported revenue changed between two nightly runs.

    One row per sale date: its revenue as reported by either run (null when the run had no sales of that day), and what
    the files loaded in between did to it: 'added' sales, 'duplicates removed' (an earlier row has the order id) and
    'nulls excluded' (an order id, quantity or price is missing or no number), each with the file's path.

    Lines are summed up per file and sale date first; all figures and reasons come from these sums.
    """
    scanned = _replay_scan(drop_files, order_lines, FIRST_RUN, run_to)
    scanned = written(scanned, "replayed-lines")
    dated = parse_order_timestamp(F.col("order_timestamp")).cast("date").alias("sale_date")
    delivered = scanned.select("path", "run_date", dated).groupBy("path", "run_date", "sale_date").agg(F.count("*").alias("lines"))
    staged = F.col("staged")
    kept = (
        with_revenue(typed_sales(first_row_per_order(scanned), ("path",)).withColumn("staged", has_required_values()))
        .groupBy("path", "sale_date")
        .agg(F.count("*").alias("kept"), F.count_if(staged).alias("added"), F.sum(F.when(staged, F.col("net"))).alias("net"))
    )
    files = delivered.where("sale_date is not null").join(kept, ["path", "sale_date"], "left")
    between = F.col("run_date") > F.lit(run_from)

    def reason(text: str, applies: Column) -> Column:
        return F.when(between & applies, F.concat(F.lit(f"{text} "), "path"))

    reasons = F.array_compact(
        F.array(
            reason("added", F.col("added") > 0),
            reason("duplicates removed", F.col("lines") > F.coalesce("kept", F.lit(0))),
            reason("nulls excluded", F.col("kept") > F.col("added")),
        )
    )
    days = files.groupBy("sale_date").agg(
        rounded(F.sum(F.when(~between, F.col("net")))).alias("net_from"),
        rounded(F.sum("net")).alias("net_to"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(reasons)))).alias("reasons"),
    )
    return days.where(~F.col("net_from").eqNullSafe(F.col("net_to"))).select(
        F.lit(run_from).alias("run_from"), F.lit(run_to).alias("run_to"), "sale_date", "net_from", "net_to", "reasons"
    )

"""Ready-made jobs over a landing area.

Each function takes a ``SparkSession`` and the folder holding the landing
tables (``feeds``, ``drop_files``, ``order_lines``, ``product_catalog``,
``file_registry``, ``quality_log`` as Parquet) and returns a DataFrame.  They
wire the operators together with the defaults a nightly run uses; call the
operators directly for other parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmart.operators import audit, customers, delivery, dedup, discovery, extremes, history, incidents, marts, quality, reports, staging
from revmart.plans.inventory import DropState
from revmart.session import scratch_path, written
from revmart.sources.tables import Landing
from revmart.sources.warehouse import COPIES, QUALITY, QUARANTINE, RAW, REGISTRY, STREAM_BATCHES, Warehouse

DEFAULT_DAY = dt.date(2025, 3, 15)
ARRIVALS_DAY = dt.date(2025, 3, 18)


def _state(spark: SparkSession, root: str) -> DropState:
    return DropState.from_landing(Landing(spark, root))


def _stg(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_sales(_state(spark, root).raw())


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return marts.fct_daily_revenue(_stg(spark, root), order_ids_unique=True)


def _products(spark: SparkSession, root: str) -> DataFrame:
    return marts.fct_product_summary(_stg(spark, root), order_ids_unique=True)


def _regions(spark: SparkSession, root: str) -> DataFrame:
    return marts.fct_region_summary(_stg(spark, root), order_ids_unique=True)


def _fresh_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def load_history(state: DropState, wh: Warehouse) -> None:
    """Fill a fresh warehouse from all drops: each order's first row, its later copies and the held files.

    Rows count for the batch that loaded their file; those of new files for the next one.
    """
    from revmart.operators.scan import RAW_COLUMNS
    from revmart.plans.ingest import mark_new_orders

    new = F.lit(_next_batch(state.registry)).cast("bigint")
    batch = F.when(F.col("pending"), new).otherwise(F.col("_arrival.batch")).alias("_batch_id")
    marked = mark_new_orders(state.loadable())
    held = quality.quarantine_files(_stats(state, "true")).join(state.inventory().select("file_id", "registered_batch"), "file_id")
    attempt = wh.new_attempt()
    wh.write(attempt, RAW, marked.where("_new").select(*RAW_COLUMNS, batch))
    wh.write(attempt, COPIES, marked.where(~F.col("_new")).select(*RAW_COLUMNS, batch))
    wh.write(attempt, QUARANTINE, held.withColumn("_batch_id", F.coalesce("registered_batch", new)))
    batches = state.registry.select(F.col("batch_id").cast("bigint")).distinct().collect()
    wh.commit(attempt, _next_batch(state.registry), *(r.batch_id for r in batches))


# --- discovery and reading -------------------------------------------------


def discover_files(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales files a run would see, with hash, folder, file date and header names."""
    return discovery.discover_files(Landing(spark, root).drop_files)


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Discovered files whose feed, name and hash are not in the registry."""
    landing = Landing(spark, root)
    return discovery.pending_files(discovery.discover_files(landing.drop_files), landing.file_registry)


def scan_sales_files(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every readable discovered file, aligned by header name, with lineage."""
    from revmart.operators.scan import RAW_COLUMNS

    return _state(spark, root).scanned().select(*RAW_COLUMNS)


def dedup_within_file(spark: SparkSession, root: str) -> DataFrame:
    """First line of each order id within each file."""
    from revmart.operators.scan import RAW_COLUMNS

    return dedup.dedup_within_file(_state(spark, root).scanned().select(*RAW_COLUMNS))


def rebuild_raw_from_drops(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales rebuilt from all drops: quarantine bad headers, first row per order id.

    Writes both to a fresh warehouse: rows and held files under the batch that loaded them, new ones under the next.
    """
    from revmart.operators.scan import RAW_COLUMNS

    wh = _fresh_warehouse(spark)
    load_history(_state(spark, root), wh)
    return wh.raw_sales().select(*RAW_COLUMNS)


# --- staging and marts -----------------------------------------------------


def stg_sales(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging of rebuilt raw sales."""
    return _stg(spark, root)


def line_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Exact gross and net revenue of every staged line."""
    return staging.line_revenue(_stg(spark, root))


def fct_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue mart by order date."""
    return _daily(spark, root)


def fct_product_summary(spark: SparkSession, root: str) -> DataFrame:
    """Product revenue mart per id, name and category."""
    return _products(spark, root)


def fct_region_summary(spark: SparkSession, root: str) -> DataFrame:
    """Region revenue mart, null region included."""
    return _regions(spark, root)


def product_day_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per product and selling day, the price at the day's first order time."""
    return history.product_day_snapshot(_stg(spark, root))


def dim_products_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 product history, one version per selling day."""
    return history.dim_products_scd2(history.product_day_snapshot(_stg(spark, root)))


def scd2_daily_average(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 product history priced at the whole day's mean."""
    return history.scd2_daily_average(_stg(spark, root))


def _compact_history(stg: DataFrame) -> DataFrame:
    return history.scd2_changes_only(history.dim_products_scd2(history.product_day_snapshot(stg)))


def scd2_changes_only(spark: SparkSession, root: str) -> DataFrame:
    """Compact product history: a version only when price, name or category changes."""
    return _compact_history(_stg(spark, root))


def sales_as_of_price(spark: SparkSession, root: str) -> DataFrame:
    """Each staged sale with the compact product version in force on its sale date."""
    stg = written(_stg(spark, root), "staged")
    return history.sales_as_of_price(stg, _compact_history(history.first_sales_of_days(stg)))


# --- row-level checks ------------------------------------------------------


def staging_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows staging drops, with the first reason."""
    return staging.staging_rejects(_state(spark, root).raw())


def validate_contract(spark: SparkSession, root: str) -> DataFrame:
    """Each raw row's input-contract violations."""
    return staging.validate_contract(_state(spark, root).raw(), Landing(spark, root).product_catalog)


def trim_strings(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with surrounding whitespace stripped from the sales columns."""
    return staging.trim_strings(_state(spark, root).raw())


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per readable file and numeric column: counts, min, max, stddev."""
    from revmart.operators.scan import scan_sales_files as scan

    state = _state(spark, root)
    inv = state.inventory()
    return staging.profile_columns(scan(inv, state.order_lines), inv)


def duplicate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Order ids delivered more than once, the winning row and whether copies differ."""
    return dedup.duplicate_conflicts(_state(spark, root).loadable())


# --- quality checks --------------------------------------------------------


def _stats(state: DropState, which: str) -> DataFrame:
    from revmart.operators.scan import scan_sales_files as scan

    files = state.inventory().where(which)
    return quality.with_key_stats(files.where("readable"), scan(files, state.order_lines))


def _pending_stats(spark: SparkSession, root: str) -> DataFrame:
    return _stats(_state(spark, root), "pending")


def check_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, expected sales dates with no delivered file."""
    landing = Landing(spark, root)
    return quality.check_freshness(landing.feeds, discovery.discover_files(landing.drop_files))


def check_parse(spark: SparkSession, root: str) -> DataFrame:
    """Pending files that cannot be read at all."""
    return quality.check_parse(_state(spark, root).inventory().where("pending"))


def check_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Header names of each pending readable file against the ten expected names."""
    return quality.check_schema_drift(_state(spark, root).inventory().where("pending AND readable"))


def check_null_spike(spark: SparkSession, root: str) -> DataFrame:
    """Null share of order_id, unit_price and qty per pending file."""
    return quality.check_null_spike(_pending_stats(spark, root))


def check_file_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Surplus rows repeating an order id within each pending file."""
    return quality.check_file_duplicates(_pending_stats(spark, root))


def check_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Pending files with too few or too many rows after in-file deduplication."""
    return quality.check_row_count(_pending_stats(spark, root))


def quarantine_files(spark: SparkSession, root: str) -> DataFrame:
    """Pending readable files held back for a wrong column count, as written to the quarantine of a fresh warehouse."""
    state = _state(spark, root)
    held, wh = quality.quarantine_files(_stats(state, "pending")), _fresh_warehouse(spark)
    attempt, batch = wh.new_attempt(), _next_batch(state.registry)
    wh.write(attempt, QUARANTINE, held, batch)
    wh.commit(attempt, batch)
    return wh.quarantine().select(*held.columns)


def dedup_across_files(spark: SparkSession, root: str) -> DataFrame:
    """Rows of pending files removed because an earlier arrival holds their order id."""
    # An order that comes once is removed nowhere: both steps need only the others.
    repeated = written(dedup.split_repeating(_state(spark, root).loadable(), ["order_id"])[1], "repeated-orders")
    return dedup.cross_file_removals(dedup.dedup_within_file(repeated).withColumnRenamed("pending", "_pending"))


def run_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """One run's findings over the pending files, stamped with the run time and appended to the quality log."""
    landing, wh = Landing(spark, root), _fresh_warehouse(spark)
    wh.seed(quality_log=landing.quality_log)
    findings, run = _plan(landing).findings, _next_run(landing)
    attempt = wh.new_attempt()
    wh.write(attempt, QUALITY, findings.withColumn("run_id", F.lit(run)), run)
    wh.commit(attempt, run)
    return wh.quality_log().where(F.col("run_id") == run).select(*findings.columns)


# --- loading ---------------------------------------------------------------


def _next_batch(registry: DataFrame) -> int:
    top = registry.where(F.col("batch_id") < STREAM_BATCHES).agg(F.max("batch_id")).first()[0]
    return int(top or 0) + 1


def _next_run(landing: Landing) -> int:
    """A number that neither a logged run nor a loaded batch has."""
    top = landing.quality_log.where(F.col("run_id") < STREAM_BATCHES).agg(F.max("run_id")).first()[0]
    return max(int(top or 0) + 1, _next_batch(landing.file_registry))


def _plan(landing: Landing):
    from revmart.plans.ingest import plan_ingest

    registry = landing.file_registry
    return plan_ingest(
        landing.feeds,
        landing.drop_files,
        landing.order_lines,
        registry,
        batch_id=_next_batch(registry),
    )


def upsert_file_registry(spark: SparkSession, root: str) -> DataFrame:
    """The registry of a warehouse after merging the files a run would load."""
    landing, wh = Landing(spark, root), _fresh_warehouse(spark)
    wh.seed(landing.file_registry)
    attempt, batch = wh.new_attempt(), _next_batch(landing.file_registry)
    wh.write(attempt, REGISTRY, _plan(landing).registry_increment, batch)
    wh.commit(attempt, batch)
    return wh.registry()


def ingest_daily_drops(spark: SparkSession, root: str) -> DataFrame:
    """Run the nightly load into a fresh warehouse seeded with the landing registry and log.

    Writes raw rows, quarantine, findings and the registry (last), and
    returns the raw rows this run added, read back from the warehouse.
    """
    from revmart.plans.ingest import commit_ingest

    landing = Landing(spark, root)
    wh = _fresh_warehouse(spark)
    wh.seed(landing.file_registry, landing.quality_log)
    batch = _next_batch(landing.file_registry)
    from revmart.plans.ingest import plan_ingest

    plan = plan_ingest(
        landing.feeds, landing.drop_files, landing.order_lines, wh.registry(), batch_id=batch
    )
    commit_ingest(plan, wh, batch, _next_run(landing))
    from revmart.operators.scan import RAW_COLUMNS

    return wh.raw_sales().where(F.col("_batch_id") == batch).select(*RAW_COLUMNS, "_batch_id")


def read_csv_folder(spark: SparkSession, root: str) -> DataFrame:
    """Records of all readable CSV drops, quoted fields included."""
    from revmart.plans.csv_load import read_csv_files

    return read_csv_files(Landing(spark, root).csv_files)


def load_csv_folder(spark: SparkSession, root: str) -> DataFrame:
    """Load all CSV drops into a fresh warehouse, marts included; what became of each file."""
    from revmart.plans.csv_load import load_csv_files

    return load_csv_files(Landing(spark, root).csv_files, _fresh_warehouse(spark))


def build_revenue_marts(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of staging and the marts into a fresh warehouse; returns the daily mart."""
    from revmart.plans.marts import build_revenue_marts as build

    wh = _fresh_warehouse(spark)
    return build(_state(spark, root).raw(), wh)


def refresh_marts_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Build marts from already-registered files, load the pending ones, refresh only what changed."""
    from revmart.plans.marts import build_revenue_marts as build
    from revmart.plans.marts import refresh_marts_incremental as refresh

    raw = _state(spark, root).raw_with_origin()
    wh = _fresh_warehouse(spark)
    build(raw.where(~F.col("pending")), wh)
    return refresh(raw.where(F.col("pending")), wh)


def withdraw_files(spark: SparkSession, root: str) -> DataFrame:
    """Take all files named sales_2025-03-11.csv out of a loaded warehouse; the daily mart afterwards."""
    from revmart.plans.marts import build_revenue_marts as build
    from revmart.plans.withdraw import WITHDRAWN_NAME
    from revmart.plans.withdraw import withdraw_files as withdraw

    state, wh = _state(spark, root), _fresh_warehouse(spark)
    load_history(state, wh)
    build(wh.raw_sales(), wh)
    return withdraw(wh, state.inventory().where(F.col("file_name") == WITHDRAWN_NAME).select("feed_id", "file_name", "file_hash"))


# --- reports ---------------------------------------------------------------


def revenue_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures from the daily mart."""
    return reports.revenue_kpis(_daily(spark, root))


def category_mix(spark: SparkSession, root: str) -> DataFrame:
    """Product mart rolled up to category with revenue shares."""
    return reports.category_mix(_products(spark, root))


def region_performance(spark: SparkSession, root: str) -> DataFrame:
    """Each region's revenue share and distance from the mean."""
    return reports.region_performance(_regions(spark, root))


def daily_revenue_series(spark: SparkSession, root: str) -> DataFrame:
    """The daily mart in date order."""
    return reports.daily_revenue_series(_daily(spark, root))


def region_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Regions ranked by net revenue."""
    return reports.region_ranking(_regions(spark, root))


def product_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All products ranked by net revenue."""
    return reports.product_ranking(_products(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The twelve products with the highest net revenue."""
    return reports.top_products(_products(spark, root))


def top_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """The twenty largest staged lines of 2025-03-15."""
    return reports.top_order_lines(_stg(spark, root), DEFAULT_DAY)


def day_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue of 2025-03-15."""
    return reports.day_revenue(_daily(spark, root), DEFAULT_DAY)


def period_over_period(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue with the change from the previous day."""
    return reports.period_over_period(_daily(spark, root), "day")


# --- audit -----------------------------------------------------------------


def recent_dq_issues(spark: SparkSession, root: str) -> DataFrame:
    """Failures and warnings of the last two days of runs."""
    return audit.recent_dq_issues(Landing(spark, root).quality_log)


def file_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Registered files named for 2025-03-18, in load order."""
    return audit.file_arrivals(Landing(spark, root).file_registry, ARRIVALS_DAY)


def dedup_findings(spark: SparkSession, root: str) -> DataFrame:
    """Failed duplicate checks, newest first."""
    return audit.dedup_findings(Landing(spark, root).quality_log)


def dq_failures_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Failed checks logged per registered file."""
    landing = Landing(spark, root)
    return audit.dq_failures_per_file(landing.file_registry, landing.quality_log)


def dq_status(spark: SparkSession, root: str) -> DataFrame:
    """Distinct findings with their last run, failures first."""
    return audit.dq_status(Landing(spark, root).quality_log)


def dq_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of distinct failing, warning and passing findings."""
    return audit.dq_status_counts(audit.dq_status(Landing(spark, root).quality_log))


def dq_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Quality problems with the runs that reported them, and whether the last run still did."""
    return incidents.dq_incidents(Landing(spark, root).quality_log)


def revenue_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """Each day's revenue next to the registered files named for it."""
    landing = Landing(spark, root)
    return audit.revenue_audit_trail(_daily(spark, root), landing.file_registry, landing.quality_log)


def file_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows and load time of files named for 2025-03-15."""
    return audit.file_row_counts(_state(spark, root).raw(), Landing(spark, root).file_registry, DEFAULT_DAY)


def sale_date_file_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows and net revenue per sale date and source file."""
    return audit.sale_date_file_lineage(_stg(spark, root), discovery.discover_files(Landing(spark, root).drop_files))


def late_arrival_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per sale date, revenue from late-folder files and from late rows."""
    return audit.late_arrival_revenue(_stg(spark, root), discovery.discover_files(Landing(spark, root).drop_files))


def product_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Product ids sold under conflicting or unknown names."""
    return audit.product_name_conflicts(_stg(spark, root), Landing(spark, root).product_catalog)


def revenue_change_between_runs(spark: SparkSession, root: str) -> DataFrame:
    """Per sale date, net revenue before and after loading the pending files."""
    return audit.revenue_change_between_runs(_state(spark, root).raw_with_origin())


def reconcile_marts(spark: SparkSession, root: str) -> DataFrame:
    """Raw, staged and rejected rows tied to each mart's revenue total."""
    raw = _state(spark, root).raw()
    stg = staging.stg_sales(raw)
    return audit.reconcile_marts(
        raw,
        stg,
        staging.staging_rejects(raw),
        marts.fct_daily_revenue(stg, True),
        marts.fct_product_summary(stg, True),
        marts.fct_region_summary(stg, True),
    )


def new_and_returning_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per sale date, first-time and returning customers with their revenue."""
    return customers.new_and_returning_customers(_stg(spark, root))


def new_price_discount_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a product's price or discount leaves the range of all its earlier days."""
    return extremes.new_price_discount_extremes(_stg(spark, root))


# --- delivery --------------------------------------------------------------


def check_delivery_sla(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and expected day: on time, late, failed or pending."""
    landing = Landing(spark, root)
    return delivery.check_delivery_sla(landing.feeds, discovery.discover_files(landing.drop_files))


def feed_health(spark: SparkSession, root: str) -> DataFrame:
    """One health line per feed."""
    landing = Landing(spark, root)
    state = _state(spark, root)
    inv = state.inventory()
    sla = delivery.check_delivery_sla(landing.feeds, discovery.discover_files(landing.drop_files))
    return delivery.feed_health(landing.feeds, inv, sla)


# --- history replay --------------------------------------------------------


def daily_revenue_as_of_runs(spark: SparkSession, root: str) -> DataFrame:
    """Each day's revenue as reported after every nightly run from 2025-03-01 to 2025-04-30."""
    from revmart.plans.replay import daily_revenue_as_of_runs as replay

    landing = Landing(spark, root)
    return replay(landing.drop_files, landing.order_lines)


def explain_day_change(spark: SparkSession, root: str) -> DataFrame:
    """Why each day's reported revenue changed from one nightly run to the next, in words."""
    from revmart.plans.replay import explain_day_change as explain

    landing = Landing(spark, root)
    return explain(landing.drop_files, landing.order_lines)


def explain_day_change_between(spark: SparkSession, root: str) -> DataFrame:
    """Why reported revenue changed between the nightly runs of 2025-03-10 and 2025-03-12, per sale date."""
    from revmart.plans.replay import explain_day_change_between as explain

    landing = Landing(spark, root)
    return explain(landing.drop_files, landing.order_lines, dt.date(2025, 3, 10), dt.date(2025, 3, 12))


# --- file groups and sketches ---------------------------------------------


def file_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Files linked by equal content or a shared feed and name, grouped transitively."""
    from revmart.operators.copies import file_copy_groups as groups

    return groups(discovery.discover_files(Landing(spark, root).drop_files))


def approx_unique_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per sale date."""
    from revmart.operators.sketches import approx_unique_customers as approx

    return approx(_stg(spark, root))


def product_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile unit price per product."""
    from revmart.operators.sketches import product_price_quantiles as quantiles

    return quantiles(_stg(spark, root))


# --- streaming -------------------------------------------------------------


def _listing_glob(root: str) -> str:
    # A file stream source takes a folder or a glob; the glob names the one file.
    return f"{root.rstrip('/')}/drop_files.parque[t]"


def _run_ingest_stream(spark: SparkSession, root: str):
    from revmart.streaming.landing import read_listing_stream, start_ingest_stream

    base = scratch_path(spark, "stream")
    wh = Warehouse(spark, f"{base}/warehouse")
    query = start_ingest_stream(
        read_listing_stream(spark, _listing_glob(root)),
        Landing(spark, root).order_lines,
        wh,
        f"{base}/checkpoints/ingest",
    )
    query.awaitTermination()
    return base, wh


def ingest_drops_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landing listing into a fresh warehouse; returns the loaded raw rows."""
    from revmart.operators.scan import RAW_COLUMNS

    _, wh = _run_ingest_stream(spark, root)
    return wh.raw_sales().select(*RAW_COLUMNS)


def daily_revenue_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed files into raw sales and keep the daily mart current from the raw stream."""
    from revmart.streaming.revenue import read_daily_mart, start_daily_revenue_stream

    base, wh = _run_ingest_stream(spark, root)
    if wh.commits().isEmpty():
        return read_daily_mart(spark, f"{base}/daily")
    query = start_daily_revenue_stream(
        wh,
        f"{base}/staged",
        f"{base}/daily",
        f"{base}/checkpoints/daily",
    )
    query.awaitTermination()
    return read_daily_mart(spark, f"{base}/daily")


def dq_alert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-file failures and warnings emitted as the landing listing streams in."""
    from revmart.streaming.landing import read_listing_stream
    from revmart.streaming.monitoring import read_alerts, start_alert_stream

    base = scratch_path(spark, "alerts")
    query = start_alert_stream(
        read_listing_stream(spark, _listing_glob(root)),
        Landing(spark, root).order_lines,
        f"{base}/alerts",
        f"{base}/checkpoint",
    )
    query.awaitTermination()
    return read_alerts(spark, f"{base}/alerts")


def sla_monitor_stream(spark: SparkSession, root: str) -> DataFrame:
    """Delivery deadlines per feed and day, tracked as the landing listing streams in."""
    from revmart.streaming.landing import read_listing_stream
    from revmart.streaming.monitoring import sla_view, start_sla_stream

    base = scratch_path(spark, "sla")
    query = start_sla_stream(read_listing_stream(spark, _listing_glob(root)), f"{base}/state", f"{base}/checkpoint")
    query.awaitTermination()
    return sla_view(spark, Landing(spark, root).feeds, f"{base}/state")


# --- feed monitoring -------------------------------------------------------


def feed_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Per sale date and feed, staged revenue and the feed's share of the day."""
    return audit.feed_revenue_share(_state(spark, root).raw())


def late_row_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, how many staged rows arrived how many days after their sale date."""
    return audit.late_row_lag(_stg(spark, root), discovery.discover_files(Landing(spark, root).drop_files))

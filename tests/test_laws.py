"""Laws the jobs must keep, checked on the small landing areas and the odd copy."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from revmart import jobs
from revmart.operators import discovery, marts, staging
from revmart.plans.ingest import commit_ingest, plan_ingest
from revmart.plans.inventory import DropState
from revmart.sources.tables import Landing
from revmart.sources.warehouse import Warehouse


def test_second_run_adds_nothing(spark, sf0001):
    landing = Landing(spark, sf0001)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="revmart-wh-"))
    wh.seed(landing.file_registry)
    first = plan_ingest(landing.feeds, landing.drop_files, landing.order_lines, wh.registry(), batch_id=100)
    commit_ingest(first, wh, 100)
    added = wh.raw_sales().where("_batch_id = 100").count()
    assert added > 0
    # a rerun of the same batch after a stop replaces its own partition
    commit_ingest(plan_ingest(landing.feeds, landing.drop_files, landing.order_lines, landing.file_registry, batch_id=100), wh, 100)
    assert wh.raw_sales().where("_batch_id = 100").count() == added
    second = plan_ingest(
        landing.feeds, landing.drop_files, landing.order_lines, wh.registry(), batch_id=101, prior_raw=wh.raw_sales()
    )
    assert second.added_rows.count() == 0


def test_ingest_rows_equal_pending_part_of_rebuild(spark, sf001):
    state = DropState.from_landing(Landing(spark, sf001))
    want = state.raw_with_origin().where("pending").drop("pending", "_arrival").collect()
    got = jobs.ingest_daily_drops(spark, sf001).drop("_batch_id").collect()
    assert_same_rows(got, want)


def test_incremental_refresh_equals_full_build(spark, sf001):
    incremental = jobs.refresh_marts_incremental(spark, sf001).collect()
    state = DropState.from_landing(Landing(spark, sf001))
    full = marts.fct_daily_revenue(staging.stg_sales(state.raw()), True).collect()
    assert_same_rows(incremental, full)


def test_stream_equals_batch_by_delivery_order(spark, sf001):
    landing = Landing(spark, sf001)
    files = discovery.discover_files(landing.drop_files, dt.datetime(9999, 1, 1)).withColumn(
        "registered", F.lit(False)
    )
    from revmart.operators.dedup import rebuild_raw
    from revmart.operators.scan import with_readability, scan_sales_files

    inv = with_readability(files, landing.order_lines)
    inv = inv.where(~(F.col("readable") & (F.size("header_names") != 10))).withColumn(
        "_arrival", F.struct("delivered_at", "path")
    )
    want = rebuild_raw(scan_sales_files(inv, landing.order_lines, ("_arrival",))).collect()
    got = jobs.ingest_drops_stream(spark, sf001).collect()
    assert_same_rows(got, want)


def test_scd2_intervals_are_contiguous(spark, odd):
    dim = jobs.dim_products_scd2(spark, odd).collect()
    compact = jobs.scd2_changes_only(spark, odd).collect()
    for rows in (dim, compact):
        per = defaultdict(list)
        for r in rows:
            per[r.product_id].append(r)
        for versions in per.values():
            versions.sort(key=lambda r: r.effective_date)
            assert sum(r.is_current for r in versions) == 1
            assert versions[-1].is_current and versions[-1].expiry_date == dt.date(9999, 12, 31)
            for a, b in zip(versions, versions[1:]):
                assert a.expiry_date == b.effective_date
    per = defaultdict(list)
    for r in compact:
        per[r.product_id].append(r)
    for versions in per.values():
        versions.sort(key=lambda r: r.effective_date)
        for a, b in zip(versions, versions[1:]):
            assert (a.avg_price, a.product_name, a.category) != (b.avg_price, b.product_name, b.category)


def test_as_of_join_keeps_every_sale(spark, sf0001):
    stg = jobs.stg_sales(spark, sf0001)
    got = jobs.sales_as_of_price(spark, sf0001)
    assert got.count() == stg.count()
    compact = {}
    for r in jobs.scd2_changes_only(spark, sf0001).collect():
        compact.setdefault(r.product_id, []).append(r)
    for r in got.collect():
        matches = [
            v for v in compact.get(r.product_id, []) if r.product_id is not None and v.effective_date <= r.sale_date < v.expiry_date
        ]
        want = matches[0].effective_date if matches else None
        assert r.version_effective_date == want


def test_replay_changes_only_with_loaded_rows(spark, sf0001):
    series = jobs.daily_revenue_as_of_runs(spark, sf0001).collect()
    by_day = defaultdict(dict)
    for r in series:
        by_day[r.sale_date][r.run_date] = (r.net_revenue, r.order_count)
    last = {r.sale_date: r for r in series if r.run_date == dt.date(2025, 4, 30)}
    full = {r.sale_date: r for r in marts.fct_daily_revenue(
        staging.stg_sales(jobs.rebuild_raw_from_drops(spark, sf0001)), True
    ).collect()}
    # after the last run every day with staged rows is present
    assert set(last) <= set(full)
    for runs in by_day.values():
        dates = sorted(runs)
        assert dates == [dates[0] + dt.timedelta(days=i) for i in range(len(dates))]
        counts = [runs[d][1] for d in dates]
        assert counts == sorted(counts)


def test_copy_groups_match_brute_force(spark, sf001):
    files = discovery.discover_files(Landing(spark, sf001).drop_files).select(
        "file_id", "file_hash", "feed_id", "file_name"
    ).collect()
    parent = {f.file_id: f.file_id for f in files}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in files:
        for b in files:
            if a.file_hash == b.file_hash or (a.feed_id, a.file_name) == (b.feed_id, b.file_name):
                ra, rb = find(a.file_id), find(b.file_id)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for f in files:
        groups[find(f.file_id)].append(f)
    want = []
    for members in groups.values():
        if len(members) >= 2:
            gid = min(m.file_id for m in members)
            want += [(m.file_id, gid, len(members), len({x.file_hash for x in members})) for m in members]
    got = [tuple(r) for r in jobs.file_copy_groups(spark, sf001).collect()]
    assert sorted(got) == sorted(want)


def test_sketches_within_bounds(spark, sf001):
    exact = {r.sale_date: r.unique_customers for r in jobs.fct_daily_revenue(spark, sf001).collect()}
    for r in jobs.approx_unique_customers(spark, sf001).collect():
        assert abs(r.approx_unique_customers - exact[r.sale_date]) <= 0.05 * exact[r.sale_date]
    prices = defaultdict(list)
    for r in jobs.stg_sales(spark, sf001).where("product_id IS NOT NULL").select("product_id", "unit_price").collect():
        prices[r.product_id].append(float(r.unit_price))
    import math

    for r in jobs.product_price_quantiles(spark, sf001).collect():
        values = sorted(prices[r.product_id])
        n = len(values)
        assert r.n_rows == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r.p50_price), (0.95, r.p95_price)):
            pos = math.ceil(q * n)
            lo, hi = max(1, pos - slack), min(n, pos + slack)
            assert v in values[lo - 1 : hi], (r.product_id, q, v)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_raw_rows_are_staged_or_rejected(spark, request, folder):
    root = request.getfixturevalue(folder)
    one = jobs.reconcile_marts(spark, root).first()
    assert one.raw_rows == one.staged_rows + one.rejected_rows
    assert abs(one.daily_net - one.staged_net) <= 0.005 * 400

"""Why reported figures changed, and since when problems are reported."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from landing_fixture import build
from revmart import jobs
from revmart.operators.incidents import dq_incidents
from revmart.plans import replay
from revmart.plans.replay import daily_revenue_as_of_runs, explain_day_change_between
from revmart.sources.tables import SCHEMAS, Landing


@pytest.fixture(scope="module")
def landing(spark):
    return Landing(spark, build(spark))


def march(day):
    return dt.date(2025, 3, day)


def test_reasons_of_changes_between_two_runs(landing):
    rows = explain_day_change_between(landing.drop_files, landing.order_lines, march(1), march(7)).collect()
    second, late, fourth = (f"landing/feed_1/{name}.csv" for name in ("sales_2025-03-02", "late_arrivals/sales_2025-03-04", "sales_2025-03-04"))
    assert {r.sale_date: r.reasons for r in rows} == {
        march(2): [f"added {second}", f"duplicates removed {second}", f"nulls excluded {second}"],
        march(3): [f"added {late}"],
        march(4): [f"added {fourth}", f"duplicates removed {late}"],
    }
    assert {(r.net_from, r.net_to) for r in rows if r.sale_date < march(4)} == {(None, 22.0), (None, 12.0)}


def test_changes_of_runs_are_told_from_one_replay(landing, monkeypatch):
    replays, first = [], replay.first_row_per_order
    monkeypatch.setattr(replay, "first_row_per_order", lambda rows: replays.append(rows) or first(rows))
    said = {(r.run_date, r.sale_date): r.explanation for r in replay.explain_day_change(landing.drop_files, landing.order_lines).collect()}
    assert said[march(2), march(2)] == (
        "Revenue of 2025-03-02 first reported to 22.00 in the run of 2025-03-02. landing/feed_1/sales_2025-03-02.csv: "
        "2 rows added, 1 repeated order ids dropped, 1 rows excluded by staging"
    )
    assert len(replays) == 1


def test_changes_equal_those_of_the_replayed_runs(spark, sf0001):
    landing = Landing(spark, sf0001)
    reported = daily_revenue_as_of_runs(landing.drop_files, landing.order_lines).where("run_date in ('2025-03-10', '2025-03-12')").collect()
    by_run = {run: {r.sale_date: r.net_revenue for r in reported if r.run_date == run} for run in (march(10), march(12))}
    before, after = by_run.values()
    rows = jobs.explain_day_change_between(spark, sf0001).collect()
    assert {r.sale_date: (r.net_from, r.net_to) for r in rows} == {
        day: (before.get(day), net) for day, net in after.items() if before.get(day) != net
    }
    assert rows and all(any(reason.startswith("added ") for reason in r.reasons) for r in rows)


def test_a_problem_that_returns_is_a_new_incident(spark):
    log = [(run, dt.datetime(2025, 3, run), "Parse", status, detail, "a.csv", 1) for run, status, detail in [
        (1, "WARN", "x"), (2, "FAIL", "z"), (2, "WARN", "y"), (3, "PASS", "ok"), (5, "FAIL", "x")]]
    log += [(4, dt.datetime(2025, 3, 4), "Parse", "FAIL", "x", "", None)]
    got = dq_incidents(spark.createDataFrame(log * 2, SCHEMAS["quality_log"])).orderBy("feed_id", "first_run_id").collect()
    assert [(r.feed_id, r.first_run_id, r.last_run_id, r.runs, r.worst_status, r.last_details, r.still_reported) for r in got] == [
        (None, 4, 4, 1, "FAIL", ["x"], True),
        (1, 1, 2, 2, "FAIL", ["y", "z"], False),
        (1, 5, 5, 1, "FAIL", ["x"], True),
    ]

"""Orders that come more than once are told from the others before rows are moved."""

import pytest

from revmart.operators import dedup
from revmart.plans.ingest import mark_new_orders

IDS = ["a", "b", "a", None, "c", None, "a"]


@pytest.fixture
def rows(spark):
    lines = [(i // 3, i, f"p{i // 3}", x, *[str(i % 2)] * 9) for i, x in enumerate(IDS)]
    others = [c for c in dedup.SALES_COLUMNS if c != "order_id"]
    return spark.createDataFrame(lines, ["file_id", "line_no", "_arrival", "order_id", *others])


def test_only_repeated_orders_are_compared(rows, monkeypatch):
    single, several = dedup.split_repeating(rows, ["order_id"])
    assert sorted(r.order_id for r in single.collect()) == ["b", "c"]
    assert sorted(r.line_no for r in several.collect()) == [0, 2, 3, 5, 6]
    want = [("a", 3, 2, 0, 0, False)]
    assert [tuple(r) for r in dedup.duplicate_conflicts(rows).collect()] == want
    monkeypatch.setattr(dedup, "MOST_REPEATING", 0)
    assert dedup.split_repeating(rows, ["order_id"])[0].isEmpty()
    assert [tuple(r) for r in dedup.duplicate_conflicts(rows).collect()] == want


@pytest.mark.parametrize("loaded, new", [(None, [0, 1, 3, 4]), (["b", None, "x"], [0, 4])])
def test_new_orders_are_marked(spark, rows, loaded, new):
    ids = loaded and spark.createDataFrame([(x,) for x in loaded], "order_id string")
    marked = mark_new_orders(rows, ids).collect()
    assert sorted(r.line_no for r in marked) == [0, 1, 3, 4, 6]
    assert sorted(r.line_no for r in marked if r._new) == new


def test_orders_that_come_once_are_not_sorted(rows, monkeypatch):
    sorted_rows, first = [], dedup._first_in_window
    monkeypatch.setattr(dedup, "_first_in_window", lambda some, *by: sorted_rows.append(some.count()) or first(some, *by))
    assert sorted(r.line_no for r in dedup.first_row_per_order(rows).collect()) == [0, 1, 3, 4]
    assert sorted_rows == [5]


def test_more_rows_make_more_tasks_not_larger_ones(rows, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_AT_ONCE", 2)
    found = dedup._repeating(rows, ["order_id"])
    assert found.count() == 2
    assert found.rdd.getNumPartitions() == 4

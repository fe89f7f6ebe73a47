"""Connected components against hand-made graphs."""

from __future__ import annotations

import random

from revmart.functions.components import connected_components


def _found(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_chain_star_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 300)]
    random.Random(1).shuffle(chain)
    star = [(7, i) for i in range(10, 60)]
    found = _found(spark, chain + star + [(5, 5), (None, 3), (-(2**62), 2**62)])
    want = {i: 100 for i in range(100, 301)} | {i: 7 for i in [7, *range(10, 60)]}
    assert found == want | {-(2**62): -(2**62), 2**62: -(2**62)}


def test_no_links(spark):
    assert _found(spark, []) == {}

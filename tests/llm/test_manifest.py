"""The dataset manifest against a plain recursive one, on rows made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from revmart.llm import manifest

H = lambda text: hashlib.sha256(text.encode()).hexdigest()


def _leaf(*fields):
    return H("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _tree(nodes):
    """Root, and for each leaf the siblings on its way up, as joined text."""
    ways, spots = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(spots):
            run = at // 3 * 3
            ways[i] += "".join(n for j, n in enumerate(nodes[run : run + 3], run) if j != at)
            spots[i] = at // 3
        nodes = [H("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], ways


def _expected(rows):
    groups = {}
    for key, group, text in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, _leaf(key, group, text)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for *_, leaf in sorted(groups[g])]) for g in order}
    root, tops = _tree([trees[g][0] for g in order])
    out = []
    for g, top in zip(order, tops):
        for (_, key, leaf), way in zip(sorted(groups[g]), trees[g][1]):
            out.append((leaf, trees[g][0], root, H(way + top)))
    return sorted(out)


@pytest.mark.parametrize("page_levels", [2, 7])
def test_proofs_equal_a_recursive_tree(spark, page_levels):
    sizes = {"a": 40, "é": 9, "lone": 1, None: 13, "": 4}
    rows = [(i * 7 % 101, g, f"text\n{i}") for g, n in sizes.items() for i in range(n)]
    rows += [(None, "a", None), (None, "a", "x"), (5, "é", "same"), (5, "é", "same")]
    docs = spark.createDataFrame(rows, "id bigint, place string, digest string")
    leaf = manifest.leaf_digest(F.col("id"), F.col("place"), F.col("digest"))
    changed = F.when(F.col("id") % 2 == 0, F.replace("digest", F.lit("\n"), F.lit(""))).otherwise(F.col("digest"))
    received = manifest.leaf_digest(F.col("id"), F.col("place"), changed)
    found = manifest.prove_rows(docs, "id", "place", leaf, received, page_levels).collect()  # few levels a page: several tiers
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == _expected(rows)
    whole = {r.leaf: r.verified for r in found}
    assert whole == {_leaf(*row): row[0] is None or row[0] % 2 == 1 or "\n" not in (row[2] or "") for row in rows}
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_empty_table_has_no_proofs(spark):
    docs = spark.createDataFrame([], "doc_id bigint, source string")
    assert manifest.prove_rows(docs, "doc_id", "source", manifest.leaf_digest(F.col("doc_id"))).count() == 0


def test_a_changed_sibling_changes_the_root():
    leaves = [hashlib.sha256(bytes([i])).digest() for i in range(3)]
    root = manifest.parent(b"".join(leaves))
    siblings, turns = manifest.descend(root, 1, 1, {root: b"".join(leaves)})
    assert siblings == leaves[0] + leaves[2] and manifest.fold(leaves[1], siblings, turns) == root
    assert manifest.fold(leaves[0], siblings, turns) != root

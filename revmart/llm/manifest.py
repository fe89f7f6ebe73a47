"""A Merkle manifest of a dataset: one digest stands for all rows, and short proofs show that a row belongs to it.

Rows are leaves.  Within each group (such as a source) the leaves stand in key order, and
every three neighbours are hashed into a parent until one digest is left.  The groups'
digests, in order of the groups, are hashed to the root in the same way.

The tree is stored by content: each digest leads to the digests of its children.  Seven
levels make a page, so that a tree of any size is built and read in few steps, each over
small groups of rows.  A proof is found by going down from the root: the digits of a leaf's
place, in base 3, say which child to follow, and the other children are collected.  The
segments of the way, read backwards, give the proof from the leaf up.

Digests are kept as 32 bytes and hashed as hexadecimal text.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmart.session import checkpoint_root, scratch_path

FANOUT = 3
#: Levels of the tree that one page holds: 2,187 leaves and 1,093 nodes above them.
PAGE_LEVELS = 7
DIGEST_BYTES = 32

PAGES = "part string, page bigint, n bigint, digest binary, nodes array<binary>, children array<binary>"
#: Siblings on the way up, joined; for each level one byte: 3 x own place in the run + number of siblings; the group's digest.
WAY = "siblings binary, turns binary, subroot binary"


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row's fields: each ``-`` if null, else its number of bytes, a colon and the value as text."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def parent(children: bytes) -> bytes:
    """Digest of one to three joined digests."""
    return hashlib.sha256(children.hex().encode()).digest()


def fold(digest: bytes, siblings: bytes, turns: bytes) -> bytes:
    """The digest reached from ``digest`` by hashing it with its siblings level by level."""
    at = 0
    for turn in turns:
        place, others = divmod(turn, FANOUT)
        run = siblings[at : at + others * DIGEST_BYTES]
        at += len(run)
        cut = place * DIGEST_BYTES
        digest = parent(run[:cut] + digest + run[cut:])
    return digest


def levels_of(n: int, most: int) -> int:
    """Levels that a page of a group with ``n`` nodes spans, where pages have ``most`` levels."""
    levels = 0
    while levels < most and FANOUT**levels < n:
        levels += 1
    return levels


def descend(digest: bytes, place: int, levels: int, children: dict[bytes, bytes]) -> tuple[bytes, bytes]:
    """The way from the node at ``place`` up to ``digest``, found from the top."""
    segments = []
    for level in reversed(range(levels)):
        run = children[digest]
        digit = place // FANOUT**level % FANOUT
        at = digit * DIGEST_BYTES
        digest = run[at : at + DIGEST_BYTES]
        segments.append((run[:at] + run[at + DIGEST_BYTES :], FANOUT * digit + len(run) // DIGEST_BYTES - 1))
    segments.reverse()
    return b"".join(s for s, _ in segments), bytes(t for _, t in segments)


def page_of(place: str, page_levels: int) -> Column:
    """Number of the page that a place of its group is on."""
    return F.floor(F.col(place) / FANOUT**page_levels).alias("page")


def numbered(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``rows`` with their ``place`` (from 0) in the group and the group's size ``n``; a group may be large.

    Rows equal in ``order`` are taken in any order.
    """
    checkpoint_root(rows.sparkSession)
    ranged = rows.repartitionByRange(F.col(group), *order).withColumn("range", F.spark_partition_id())
    inside = Window.partitionBy("range", group).orderBy(*order)
    placed = ranged.withColumn("within", F.row_number().over(inside).cast("bigint") - 1).checkpoint()
    whole = Window.partitionBy(group)
    starts = placed.groupBy(group, "range").agg(F.count("*").alias("size")).select(
        group,
        "range",
        (F.sum("size").over(whole.orderBy("range")) - F.col("size")).alias("start"),
        F.sum("size").over(whole).alias("n"),
    )
    return placed.join(starts, [group, "range"]).withColumn("place", F.col("start") + F.col("within")).drop("range", "within", "start")


def _pack(nodes: pa.Table, page_levels: int) -> pa.Table:
    """One page: neighbouring nodes of a group, hashed to one."""
    nodes = nodes.sort_by("place")
    n, row = nodes["n"][0].as_py(), nodes["digest"].to_pylist()
    known = {}
    for _ in range(levels_of(n, page_levels)):
        runs = [b"".join(row[i : i + FANOUT]) for i in range(0, len(row), FANOUT)]
        row = [parent(run) for run in runs]
        known |= zip(row, runs)
    page = {"part": nodes["part"][0].as_py(), "page": nodes["page"][0].as_py(), "n": n, "digest": row[0]}
    types = [("part", pa.string()), ("page", pa.int64()), ("n", pa.int64()), ("digest", pa.binary())]
    types += [("nodes", pa.list_(pa.binary())), ("children", pa.list_(pa.binary()))]
    return pa.Table.from_pylist([page | {"nodes": list(known), "children": list(known.values())}], pa.schema(types))


def write_pages(nodes: DataFrame, path: str, page_levels: int) -> list[DataFrame]:
    """Hash the nodes (part, place, n, digest) of each part to one digest; the written pages, lowest tier first.

    A page of the last tier of a part holds the part's digest; its ``n`` is no larger than a page.
    """
    spark, tiers, size = nodes.sparkSession, [], FANOUT**page_levels
    while True:
        paged = nodes.select("part", page_of("place", page_levels), "place", "n", "digest")
        folder = f"{path}/tier-{len(tiers)}"
        paged.groupBy("part", "page").applyInArrow(lambda nodes: _pack(nodes, page_levels), PAGES).write.parquet(folder)
        tiers.append(spark.read.schema(PAGES).parquet(folder))
        above = F.ceil(F.col("n") / size).alias("n")
        nodes = tiers[-1].where(F.col("n") > size).select("part", F.col("page").alias("place"), above, "digest")
        if nodes.isEmpty():
            return tiers


def _trace(claims: pa.Table, pages: pa.Table, keep: list[str], page_levels: int) -> pa.Table:
    """Claims on one page with their way to the root, and the digest that each claimed one leads to there."""
    ways, folded, subroot = [], [], None
    if claims.num_rows:
        page = pages.to_pylist()[0]
        children, levels = dict(zip(page["nodes"], page["children"])), levels_of(page["n"], page_levels)
        above, subroot = {}, page["subroot"]
        for place, claimed in zip(claims["place"].to_pylist(), claims["claimed"].to_pylist()):
            siblings, turns = descend(page["digest"], place % FANOUT**page_levels, levels, children)
            ways.append((siblings + page["siblings"], turns + page["turns"]))
            top = fold(claimed, siblings, turns)
            if top not in above:
                above = {top: fold(top, page["siblings"], page["turns"])}
            folded.append(above[top])
    out = claims.select(keep)
    columns = {"siblings": [s for s, _ in ways], "turns": [t for _, t in ways], "subroot": [subroot] * len(ways), "folded": folded}
    for name, values in columns.items():
        out = out.append_column(name, pa.array(values, pa.binary()))
    return out


def trace(claims: DataFrame, pages: DataFrame, page_levels: int) -> DataFrame:
    """``claims`` with the way from their place up to the root, and the root that their ``claimed`` digest gives.

    Claims have part, place and claimed; ``pages`` are those of the lowest tier, with the way above them.
    """
    keep = claims.columns
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in claims.schema)
    asked = claims.select("*", page_of("place", page_levels)).groupBy("part", "page")
    held = pages.groupBy("part", "page")
    return asked.cogroup(held).applyInArrow(lambda asked, held: _trace(asked, held, keep, page_levels), f"{schema}, {WAY}, folded binary")


def with_ways(tiers: list[DataFrame], tops: DataFrame, page_levels: int) -> DataFrame:
    """Pages of the lowest tier with the way from their digest to the root; ``tops`` has that of each part,
    and its digest."""
    above, size = None, FANOUT**page_levels
    for pages in reversed(tiers):
        found = pages.where(F.col("n") <= size).join(tops, "part")
        if above is not None:
            lower = pages.where(F.col("n") > size).withColumns({"place": F.col("page"), "claimed": F.col("digest"), "lower": F.col("page")})
            lower = trace(lower.drop("page"), above, page_levels).withColumn("page", F.col("lower"))
            found = found.unionByName(lower.select(*found.columns))
        above = found
    return above


def prove_rows(rows: DataFrame, key: str, group: str, leaf: Column, received: Column | None = None, page_levels: int = PAGE_LEVELS) -> DataFrame:
    """Build the manifest of ``rows`` and prove every row against it.

    ``leaf`` is the row's digest (see ``leaf_digest``) and ``received`` that of the copy to
    check, by default the same.  Returns ``key``, ``leaf``, ``subroot`` (the group's digest),
    ``root``, ``proof_sha256`` (digest of all siblings from the leaf up), ``folded_root`` (where
    the copy leads) and ``verified`` (that is the root), all digests as hexadecimal text.

    Leaves stand in order of the key, null keys first, then by digest; the null group comes
    first, others follow by their bytes.  Repeated rows are leaves of their own.  Without
    rows there is no root and no result.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    path = scratch_path(spark, "manifest")
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = rows.select(F.col(key).alias("key"), named.alias("part"), leaf.alias("digest"), (leaf if received is None else received).alias("claimed"))
    numbered(rows.checkpoint(), "part", [F.col("key").asc_nulls_first(), F.col("digest")]).write.parquet(f"{path}/leaves")
    leaves = spark.read.parquet(f"{path}/leaves")
    tiers = write_pages(leaves, f"{path}/groups", page_levels)

    subroots = reduce(DataFrame.union, tiers).where(F.col("n") <= FANOUT**page_levels)
    subroots = subroots.select(F.col("part").alias("group"), "digest", F.lit("").alias("part"))
    subroots = numbered(subroots, "part", [F.col("group")]).checkpoint()
    top = write_pages(subroots, f"{path}/root", page_levels)
    summit = top[-1].first()
    root = summit and summit["digest"].hex()
    nothing = spark.range(1).select(F.lit("").alias("part"), *(F.lit(b"").alias(c) for c in ("siblings", "turns", "subroot")))
    ways = trace(subroots.withColumn("claimed", F.col("digest")), with_ways(top, nothing, page_levels), page_levels)
    ways = ways.select(F.col("group").alias("part"), F.col("digest").alias("subroot"), "siblings", "turns").checkpoint()

    proofs = trace(leaves, with_ways(tiers, ways, page_levels), page_levels)
    text = lambda digest: F.lower(F.hex(digest))
    return proofs.select(
        F.col("key").alias(key),
        text("digest").alias("leaf"),
        text("subroot").alias("subroot"),
        F.lit(root).alias("root"),
        F.sha2(text("siblings"), 256).alias("proof_sha256"),
        text("folded").alias("folded_root"),
        (text("folded") == F.lit(root)).alias("verified"),
    )

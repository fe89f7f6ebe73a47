"""Near-duplicate embeddings: exact links by cosine, found on 8-bit numbers.

Each vector is scaled to length 1 and rounded to 8-bit whole numbers; the length
of its rounding error is kept.  Blocks of vectors meet in tiles, every pair of
blocks once.  A product of 8-bit rows is a cosine up to an error that follows
from the two rounding errors, so only pairs that may reach the threshold are
computed again in double precision.  No link is missed and none is false.

Equal vectors are compared once, by their first.  A tile returns how many links
each vector has and one link per vector that keeps its groups together, so the
output never grows with the square of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmart.functions.components import connected_components
from revmart.llm.rows import bound_batches
from revmart.session import checkpoint_root

MIN_COSINE = 0.95
BLOCK_ROWS = 2048
#: Rows of a tile that are multiplied at once, to bound memory.
STRIP_ROWS = 512
#: Blocks that a task reads together, and into how many groups few blocks are divided.
GROUP_BLOCKS = 16
LEAST_GROUPS = 16
PACKED = "block int, dims int, n bigint, ids binary, copies binary, units binary"


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, safe for very large and very small components."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit rows, their scales, and the length of what rounding took from each row."""
    scales = np.abs(units).max(axis=1) / 127
    rounded = np.rint(units / scales[:, None]).astype(np.int8)
    return rounded, scales, np.linalg.norm(units - rounded * scales[:, None], axis=1)


def linked_pairs(a: np.ndarray, b: np.ndarray, at_least: float) -> tuple[np.ndarray, np.ndarray]:
    """(row of a, row of b) of all pairs of unit vectors with a cosine of at least the threshold."""
    (qa, sa, ea), (qb, sb, eb) = quantise(a), quantise(b)
    wide = np.float32 if a.shape[1] <= 1000 else np.float64  # holds sums of products of 8-bit numbers exactly
    right, found = qb.astype(wide).T, []
    for i in range(0, len(a), STRIP_ROWS):
        rows = slice(i, i + STRIP_ROWS)
        rough = (qa[rows].astype(wide) @ right) * np.outer(sa[rows], sb)
        # |u.v - u'.v'| <= |u - u'| |v| + |u'| |v - v'|, and |u'| <= 1 + |u - u'|
        error = ea[rows, None] + (1 + ea[rows, None]) * eb[None] + 1e-6
        x, y = np.nonzero(rough + error >= at_least)
        for j in range(0, len(x), 1 << 16):
            p, q = x[j : j + (1 << 16)] + i, y[j : j + (1 << 16)]
            sure = np.einsum("ij,ij->i", a[p], b[q]) >= at_least
            found.append((p[sure], q[sure]))
    if not found:
        return np.empty(0, int), np.empty(0, int)
    return tuple(np.concatenate(x) for x in zip(*found))


def _groups(x: np.ndarray, y: np.ndarray, n: int) -> np.ndarray:
    """For each of n nodes the smallest node that it reaches over the links x-y."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        np.minimum.at(new, label[x], low)
        np.minimum.at(new, label[y], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _rows(blob: bytes, n: int) -> np.ndarray:
    return np.frombuffer(blob, np.float64).reshape(n, -1)


def _tile(tile: dict, at_least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of two blocks, or one with itself: ids with a link, the smallest id each one reaches, and its number of links."""
    ids, copies = np.frombuffer(tile["ids"], np.int64), np.frombuffer(tile["copies"], np.int64)
    units = _rows(tile["units"], tile["n"])
    if tile["other_ids"] is None:
        x, y = linked_pairs(units, units, at_least)
        x, y = x[x < y], y[x < y]
    else:
        x, y = linked_pairs(units, _rows(tile["other_units"], tile["other_n"]), at_least)
        y = y + len(ids)
        ids, copies = np.concatenate([ids, np.frombuffer(tile["other_ids"], np.int64)]), np.concatenate([copies, np.frombuffer(tile["other_copies"], np.int64)])
    n = len(ids)
    degree = np.bincount(x, copies[y], n) + np.bincount(y, copies[x], n)
    used = np.flatnonzero(degree)
    return ids[used], ids[_groups(x, y, n)[used]], degree[used].astype(np.int64)


def _tiles(at_least: float):
    """Links of all tiles of a task, summed up to one row per id."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [_tile(batch.slice(i, 1).to_pylist()[0], at_least) for batch in batches for i in range(batch.num_rows)]
        if found:
            ids, near, links = (np.concatenate(x) for x in zip(*found))
            nodes, at = np.unique(np.concatenate([ids, near]), return_inverse=True)
            x, y = at[: len(ids)], at[len(ids) :]
            sums = np.zeros(len(nodes), np.int64)
            np.add.at(sums, x, links)
            yield pa.RecordBatch.from_pydict({"id": nodes, "near": nodes[_groups(x, y, len(nodes))], "links": sums})

    return links


def _pack(block: pa.Table) -> pa.Table:
    units = unit_rows(np.stack(block["vector"].to_numpy()))
    row = {"n": len(units), "ids": block["id"].to_numpy().tobytes(), "copies": block["copies"].to_numpy().tobytes(), "units": units.tobytes()}
    return pa.table({"block": block["block"][:1], "dims": block["dims"][:1]} | {k: [v] for k, v in row.items()})


def meetings(packed: DataFrame) -> DataFrame:
    """Every pair of blocks with vectors of one length, and every block alone, each once; nothing is shuffled for it."""
    other = packed.select(*(F.col(c).alias(f"other_{c}") for c in packed.columns)).hint("shuffle_replicate_nl")
    same = F.col("block") == F.col("other_block")
    pairs = packed.join(other, (F.col("dims") == F.col("other_dims")) & (F.col("block") <= F.col("other_block")))
    return pairs.select("n", "ids", "copies", "units", "other_n", *(F.when(~same, F.col(c)).alias(c) for c in ("other_ids", "other_copies", "other_units")))


def link_embeddings(rows: DataFrame, id: str = "vec_id", vector: str = "embedding", at_least: float = MIN_COSINE) -> DataFrame:
    """Per row: id, n_links (other rows with a cosine of at least the threshold) and component_id (the smallest id reachable).

    Vectors that are null, empty, all zero or hold null or non-finite numbers link with nothing, nor do vectors of
    different lengths.  Rows with equal vectors are linked, also when they share an id.
    """
    checkpoint_root(rows.sparkSession)
    bound_batches()
    numbers = F.col(vector).cast("array<double>")
    sound = (F.size(numbers) > 0) & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    exact = F.transform(numbers, lambda x: x + F.lit(0.0))  # -0.0 becomes 0.0
    rows = rows.select(F.col(id).alias("id"), F.when(sound, exact).alias("vector"), F.monotonically_increasing_id().alias("row")).checkpoint()
    classes = rows.where("vector is not null").groupBy("vector").agg(F.min("row").alias("class"), F.count("*").alias("copies")).checkpoint()
    blocks = max(1, -(-classes.count() // BLOCK_ROWS))
    dealt = classes.select(F.col("class").alias("id"), "copies", "vector", F.size("vector").alias("dims"), F.pmod(F.xxhash64("class"), F.lit(blocks)).cast("int").alias("block"))
    packed = dealt.groupBy("block", "dims").applyInArrow(_pack, PACKED)
    # Every task reads two groups of blocks from the shared folder, so vectors are written once, however many blocks they meet.
    parts = max(min(blocks, LEAST_GROUPS), blocks // GROUP_BLOCKS)
    packed = packed.repartition(parts).checkpoint()
    found = meetings(packed).mapInArrow(_tiles(at_least), "id bigint, near bigint, links bigint").checkpoint()
    groups = connected_components(found, "id", "near")
    degree = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (
        classes.join(degree, F.col("class") == F.col("id"), "left")
        .join(groups, F.col("class") == F.col("node"), "left")
        .select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "class").alias("part"))
    )
    placed = rows.join(known, "vector", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("part", -1 - F.col("row")).alias("part")).checkpoint()
    least = placed.groupBy("part").agg(F.min("id").alias("component_id"))
    return placed.join(least, "part").select(F.col("id").alias(id), "n_links", "component_id")

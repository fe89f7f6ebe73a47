"""Benchmark passages in training text.

For every benchmark item a window of as many words slides over each text.
SimHash fingerprints of window and item are compared through several indexes,
one per block of bits: two fingerprints that differ in at most ``RADIUS`` of 64
bits agree in at least one of ``RADIUS + 1`` blocks, so none is missed.  Pairs
within the radius are then compared exactly, by the weighted share of common
five-word shingles; shingles that several items use weigh less.  Windows without
any shingle of any item have a similarity of 0 and get no fingerprint.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmart.llm.rows import bound_batches
from revmart.llm.words import SHINGLE_WORDS, hash_shingles, hash_words, text_slices

RADIUS = 11
MIN_SIMILARITY = 0.75
#: Text of the items that executors hold at once; a larger benchmark is searched in several parts.
PART_BYTES = 32 << 20

LEAKS = "array<struct<item_id:bigint,start_word:int,n_words:int,distance:int,similarity:double>>"
_BITS = np.arange(64, dtype=np.uint64)
_CUTS = np.linspace(0, 64, RADIUS + 2).astype(int)


def fingerprints(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` words from each start on; every word votes on every bit."""
    votes = np.zeros((len(words) + 1, 64), np.int32)
    np.cumsum((words[:, None] >> _BITS & np.uint64(1)).astype(np.int8) * 2 - 1, axis=0, out=votes[1:])
    return ((votes[starts + size] - votes[starts] > 0).astype(np.uint64) << _BITS).sum(1, dtype=np.uint64)


class BlockIndex:
    """Fingerprints sorted by each block of bits."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        self.blocks = [(np.argsort(b, kind="stable"), np.sort(b)) for b in self._cut(prints)]

    @staticmethod
    def _cut(prints: np.ndarray) -> Iterator[np.ndarray]:
        for a, b in zip(_CUTS[:-1], _CUTS[1:]):
            yield prints >> np.uint64(a) & np.uint64((1 << int(b - a)) - 1)

    def within_radius(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(asked row, held row, distance) of all pairs that differ in at most RADIUS bits."""
        pairs = []
        for block, (order, values) in zip(self._cut(asked), self.blocks):
            lo, hi = np.searchsorted(values, block), np.searchsorted(values, block, "right")
            rows = np.repeat(np.arange(len(asked)), hi - lo)
            held = order[np.arange(len(rows)) - np.repeat(np.cumsum(hi - lo) - hi, hi - lo)]
            near = np.bitwise_count(asked[rows] ^ self.prints[held]) <= RADIUS
            pairs.append(rows[near] * len(self.prints) + held[near])
        rows, held = np.divmod(np.unique(np.concatenate(pairs)), len(self.prints))
        return rows, held, np.bitwise_count(asked[rows] ^ self.prints[held])


class LeakFinder:
    """Benchmark items by length, ready to be searched for."""

    def __init__(self, items: list[tuple[int, str]]):
        words, first = hash_words(pa.array([text for _, text in items], pa.string()))
        self.of_size: dict[int, tuple[list, BlockIndex]] = {}
        by_size, holders = defaultdict(list), defaultdict(int)
        for (item, _), a, b in zip(items, first[:-1], first[1:]):
            if b > a:
                shingles = set(hash_shingles(words[a:b]).tolist())
                by_size[int(b - a)].append((item, words[a:b], shingles))
                for s in shingles:
                    holders[s] += 1
        self.weight = {s: 1 / n for s, n in holders.items()}
        for size, group in by_size.items():
            prints = np.concatenate([fingerprints(w, np.zeros(1, int), size) for _, w, _ in group])
            self.of_size[size] = ([(item, s) for item, _, s in group], BlockIndex(prints))
        self.known = {k: np.array(sorted(self._known(by_size, k)), np.uint64) for k in {min(s, SHINGLE_WORDS) for s in by_size}}

    @staticmethod
    def _known(by_size: dict, k: int) -> set[int]:
        return {s for size, group in by_size.items() if min(size, SHINGLE_WORDS) == k for *_, held in group for s in held}

    def similarity(self, a: set[int], b: set[int]) -> float:
        """Weight of the common shingles over that of all; shingles of no item weigh 1."""
        weigh = lambda found: sum(self.weight.get(s, 1.0) for s in found)
        return weigh(a & b) / weigh(a | b)

    def _hits(self, words: np.ndarray, k: int) -> np.ndarray:
        """Positions at which a k-word shingle of an item starts (across texts too; the windows sort that out)."""
        if len(words) < k or k not in self.known:
            return np.empty(0, int)
        found, known = hash_shingles(words, k), self.known[k]
        return np.flatnonzero(known[np.minimum(np.searchsorted(known, found), len(known) - 1)] == found)

    def _windows(self, hits: np.ndarray, size: int, first: np.ndarray) -> np.ndarray:
        """Starts of the windows within one text that hold a hit."""
        starts = np.unique((hits[:, None] - np.arange(size - min(size, SHINGLE_WORDS) + 1)).ravel())
        text = np.searchsorted(first, starts, "right") - 1
        inside = (starts >= 0) & (text < len(first) - 1)
        return starts[inside][first[text[inside] + 1] >= starts[inside] + size]

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, its best window for every item that it holds, by place."""
        out: list[list[dict]] = []
        for _, part in text_slices(texts):
            words, first = hash_words(part)
            best: dict[tuple[int, int], tuple] = {}
            hits = {k: self._hits(words, k) for k in self.known}
            for size, (items, index) in self.of_size.items():
                near = hits[min(size, SHINGLE_WORDS)]
                starts = self._windows(near, size, first) if len(near) else near
                if not len(starts):
                    continue
                used = np.zeros(len(words) + 1, np.int32)
                np.add.at(used, starts, 1)
                np.add.at(used, starts + size, -1)
                used = np.cumsum(used[:-1]) > 0
                prints = fingerprints(words[used], (np.cumsum(used) - 1)[starts], size)
                for row, held, distance in zip(*index.within_radius(prints)):
                    start, (item, shingles) = int(starts[row]), items[held]
                    alike = self.similarity(set(hash_shingles(words[start : start + size]).tolist()), shingles)
                    if alike >= MIN_SIMILARITY:
                        text = int(np.searchsorted(first, start, "right")) - 1
                        found = (alike, -(start - int(first[text])), size, int(distance))
                        best[text, item] = max(best.get((text, item), found), found)
            rows: list[list[dict]] = [[] for _ in range(len(part))]
            for (text, item), (alike, start, size, distance) in sorted(best.items(), key=lambda x: (-x[1][1], x[0])):
                rows[text].append({"item_id": item, "start_word": -start, "n_words": size, "distance": distance, "similarity": alike})
            out += rows
        return out


def leaks(text: Column, benchmark: DataFrame) -> Column:
    """The benchmark items (columns item_id, text) that each whole text holds, as an array; empty for clean texts.

    Null and empty texts hold nothing, and items without words are found nowhere.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where("item_id is not null and text is not null").distinct()
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES))
    found = [_leaks(text, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == i)) for i in range(parts)]
    return found[0] if parts == 1 else F.concat(*found)


def _leaks(text: Column, items: DataFrame) -> Column:
    bound_batches()
    held = items.sparkSession.sparkContext.broadcast([tuple(r) for r in items.orderBy("item_id", "text").collect()])

    @F.pandas_udf(LEAKS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = LeakFinder(held.value)
        for texts in batches:
            yield pd.Series(finder.search(pa.array(texts, pa.string())))

    return search(text)

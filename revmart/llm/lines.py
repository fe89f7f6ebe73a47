"""Repeated lines: find and drop lines that many documents share, and take documents back.

An exact table counts, for each line key, the documents that hold it.  Keys held
by ``min_docs`` documents or more are *common*: they also enter cuckoo filters,
one row per shard of the key space.  Reading a text asks the small filters first
and the exact table only for what they let pass.  Cuckoo filters can forget a
key, so withdrawing documents undoes their insertion exactly; a filter that has grown
is then made anew from the exact table.

A line's key is the line without ASCII white space at its ends, A-Z lower-cased.
Empty keys are never common.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmart.llm import jaccard
from revmart.llm.rows import bound_batches, with_results
from revmart.session import checkpoint_root, scratch_path
from revmart.sources.sizing import broadcast_if_small

MIN_DOCS = 10
SHARDS = 64
#: Probes of one shard are dealt over so many tasks, as one line may be in a third of all documents.
SLICES = 8
SPACES = b" \t\n\x0b\x0c\r"


class CuckooFilter:
    """16-bit fingerprints in buckets of four; chained tables, each twice the last, so that it never fills up."""

    KICKS = 200

    def __init__(self, blob: bytes | None = None):
        self.tables: list[np.ndarray] = []
        at = 0
        while blob and at < len(blob):
            n = int.from_bytes(blob[at : at + 8], "little")
            self.tables.append(np.frombuffer(blob, np.uint16, n * 4, at + 8).reshape(n, 4).copy())
            at += 8 + n * 8

    def to_bytes(self) -> bytes:
        return b"".join(len(t).to_bytes(8, "little") + t.tobytes() for t in self.tables)

    @staticmethod
    def _places(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.astype(np.uint64)
        prints = (keys >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = (keys & np.uint64(buckets - 1)).astype(np.int64)
        return prints, first, first ^ CuckooFilter._step(prints, buckets)

    @staticmethod
    def _step(prints: np.ndarray, buckets: int) -> np.ndarray:
        return (prints.astype(np.int64) * 0x5BD1E995 >> 8) & (buckets - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """True for every key that is held, and for about one in 8,000 others."""
        found = np.zeros(len(keys), dtype=bool)
        for table in self.tables:
            prints, a, b = self._places(keys, len(table))
            found |= (table[a] == prints[:, None]).any(1) | (table[b] == prints[:, None]).any(1)
        return found

    def _put(self, table: np.ndarray, key: int) -> bool:
        (mark,), (a,), (b,) = self._places(np.array([key], np.uint64), len(table))
        path = []
        for at in (a, b):
            if (free := np.flatnonzero(table[at] == 0)).size:
                table[at, free[0]] = mark
                return True
        at = b
        for i in range(self.KICKS):
            slot = i % 4
            path.append((at, slot, table[at, slot]))
            mark, table[at, slot] = table[at, slot], mark
            at = int(at ^ self._step(np.array([mark]), len(table))[0])
            if (free := np.flatnonzero(table[at] == 0)).size:
                table[at, free[0]] = mark
                return True
        for at, slot, old in reversed(path):  # leave the table as it was
            table[at, slot] = old
        return False

    def add(self, keys: np.ndarray) -> None:
        """Hold the keys, given as signed or unsigned 64-bit numbers."""
        for key in keys.astype(np.uint64):
            if not self.tables or not self._put(self.tables[-1], key):
                size = 2 * len(self.tables[-1]) if self.tables else 1 << max(2, int(len(keys) // 3).bit_length())
                self.tables.append(np.zeros((size, 4), np.uint16))
                self._put(self.tables[-1], key)

    def changed(self, keys: np.ndarray, was: np.ndarray, now: np.ndarray) -> CuckooFilter:
        """The filter after a change, for ``keys`` with whether each was held and is to be held now.

        If keys leave a filter of several tables, ``keys`` must be all it held: equal fingerprints of different tables
        can't be told apart, so the filter is made anew.
        """
        leaving = keys[was & ~now]
        if len(leaving) and len(self.tables) > 1:
            anew = CuckooFilter()
            anew.add(keys[now])
            return anew
        self.remove(leaving)
        self.add(keys[now & ~was])
        return self

    def remove(self, keys: np.ndarray) -> None:
        """Forget keys that were added, from a filter of one table; one that was not may take another's fingerprint with it."""
        for key in keys.astype(np.uint64):
            for table in self.tables:
                (mark,), (a,), (b,) = self._places(np.array([key], np.uint64), len(table))
                held = [(at, s) for at in (a, b) for s in np.flatnonzero(table[at] == mark)]
                if held:
                    table[held[0]] = 0
                    break


def line_keys(text: Column) -> Column:
    """``array<bigint>``: a 64-bit hash of each line's key, null for empty keys; one null for null and empty texts."""
    bound_batches()

    def key(line: bytes) -> int | None:
        line = line.strip(SPACES).lower()
        return xxhash.xxh3_64_intdigest(line) - 2**63 if line else None

    @F.pandas_udf("array<bigint>")
    def keys(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [key(line) for line in (t or b"").split(b"\n")])

    return keys(text.cast("binary"))


def _text_key(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text_key")


def count_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """The exact table (key, n_docs): how many rows of ``docs`` hold each line key. Empty keys are left out."""
    each = docs.select(F.explode(F.array_distinct(F.array_compact(line_keys(F.col(text))))).alias("key"))
    return each.groupBy("key").agg(F.count("*").alias("n_docs"))


class LineIndex:
    """The exact counts and the filters of common lines; each change gives a new index."""

    def __init__(self, counts: DataFrame, filters: DataFrame, min_docs: int = MIN_DOCS, shards: int = SHARDS):
        self.counts, self.filters, self.min_docs, self.shards = counts, filters, min_docs, shards

    @classmethod
    def empty(cls, spark, min_docs: int = MIN_DOCS, shards: int = SHARDS) -> LineIndex:
        return cls(
            spark.createDataFrame([], "key bigint, n_docs bigint"),
            spark.createDataFrame([], "shard int, filter binary"),
            min_docs,
            shards,
        )

    def _shard(self) -> Column:
        return F.pmod("key", F.lit(self.shards)).cast("int").alias("shard")

    def _changed(self, docs: DataFrame, text: str, sign: int) -> LineIndex:
        checkpoint_root(docs.sparkSession)
        moves = count_lines(docs, text).select("key", (F.col("n_docs") * sign).alias("change"), F.lit(0).alias("n_docs"))
        both = moves.unionByName(self.counts.select("key", F.lit(0).alias("change"), "n_docs"))
        sums = both.groupBy("key").agg(F.sum("n_docs").alias("before"), (F.sum("n_docs") + F.sum("change")).alias("n_docs"))
        sums = sums.where("before > 0 or n_docs > 0").checkpoint()
        was, now = F.col("before") >= self.min_docs, F.col("n_docs") >= self.min_docs
        # Counts only fall when documents leave; shards that lose keys then need all they held.
        touched = sums.where(was != now if sign > 0 else was).select(self._shard(), "key", was.alias("was"), now.alias("now"))

        def update(key, old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
            cuckoo = CuckooFilter(old["filter"].iloc[0] if len(old) else None)
            cuckoo = cuckoo.changed(new["key"].to_numpy(), new["was"].to_numpy(bool), new["now"].to_numpy(bool))
            return pd.DataFrame({"shard": [key[0]], "filter": [cuckoo.to_bytes()]})

        filters = self.filters.groupBy("shard").cogroup(touched.groupBy("shard")).applyInPandas(update, "shard int, filter binary")
        return LineIndex(sums.where("n_docs > 0").select("key", "n_docs"), filters.checkpoint(), self.min_docs, self.shards)

    def add(self, docs: DataFrame, text: str = "text") -> LineIndex:
        """The index after the lines of ``docs`` came in."""
        return self._changed(docs, text, 1)

    def remove(self, docs: DataFrame, text: str = "text") -> LineIndex:
        """The index as if ``docs``, added before, had never come in."""
        return self._changed(docs, text, -1)

    def common_lines(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """(text_key, dropped): for each text with common lines, their positions from 0."""
        texts = docs.select(_text_key(text), line_keys(F.col(text)).alias("keys")).dropDuplicates(["text_key"])
        lines = texts.select("text_key", F.posexplode("keys").alias("line", "key")).where("key is not null")
        probes = lines.select("text_key", "line", "key", self._shard(), F.pmod(F.xxhash64("text_key"), F.lit(SLICES)).cast("int").alias("slice"))
        filters = self.filters.withColumn("slice", F.explode(F.array(*map(F.lit, range(SLICES)))))

        def probe(held: pa.Table, asked: pa.Table) -> pa.Table:
            asked = asked.select(["text_key", "line", "key"])
            if not held.num_rows:
                return asked.slice(0, 0)
            return asked.filter(pa.array(CuckooFilter(held["filter"][0].as_py()).contains(asked["key"].to_numpy())))

        by = ("shard", "slice")
        passed = filters.groupBy(*by).cogroup(probes.groupBy(*by)).applyInArrow(probe, "text_key string, line int, key bigint")
        common = self.counts.where(F.col("n_docs") >= self.min_docs).select("key")
        return passed.join(common, "key").groupBy("text_key").agg(F.collect_set("line").alias("dropped"))

    def counting_copies_once(self, docs: DataFrame, text: str = "text") -> LineIndex:
        """The index for cleaning ``docs``, all that came in, with each group of near duplicates counted as one document.

        Only texts with common lines are compared; others have no say in which lines stay common.
        """
        spark = docs.sparkSession
        held = self.common_lines(docs, text).select(F.xxhash64("text_key").alias("id")).checkpoint()
        path = scratch_path(spark, "shared-lines")
        texts = docs.select(F.xxhash64(_text_key(text)).alias("id"), F.col(text).alias("text"))
        texts.join(broadcast_if_small(held), "id", "left_semi").write.parquet(path)
        texts = spark.read.parquet(path)
        groups = jaccard.near_duplicates(texts, "id").select("id", "component_id").distinct()
        keys = texts.select("id", F.explode(F.array_distinct(F.array_compact(line_keys(F.col("text"))))).alias("key")).distinct()
        counts = keys.join(groups, "id").select("key", "component_id").distinct().groupBy("key").agg(F.count("*").alias("n_docs"))
        return LineIndex(counts.checkpoint(), self.filters, self.min_docs, self.shards)

    def clean(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` without common lines, plus n_lines and n_dropped (these replace columns of the same name)."""
        rows = docs.select(F.struct("*").alias("row"), _text_key(text))
        # Written first, so that Spark may split the copies of one text over several tasks of the join.
        rows = rows.join(self.common_lines(docs, text).checkpoint().hint("shuffle_hash"), "text_key", "left")
        before = F.coalesce(F.col("row").getField(text), F.lit(""))
        lines = F.split(before, "\n", -1)
        after = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("dropped", i)), "\n")
        rows = rows.withColumn("after", F.when(F.col("dropped").isNotNull(), after))
        changed = F.col("after").isNotNull()
        return with_results(
            rows,
            "row",
            **{text: F.when(changed, F.col("after")).otherwise(F.col("row").getField(text))},
            n_lines=F.size(lines).cast("bigint"),
            n_dropped=F.when(changed, F.size("dropped")).otherwise(0).cast("bigint"),
        )


def drop_common_lines(docs: DataFrame, min_docs: int = MIN_DOCS, text: str = "text", copies_once: bool = False) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` of its own documents hold.

    With ``copies_once``, near duplicates count as one document, so that copies of a whole document keep its lines.
    """
    index = LineIndex.empty(docs.sparkSession, min_docs).add(docs, text)
    return (index.counting_copies_once(docs, text) if copies_once else index).clean(docs, text)

"""Katz back-off language model: counts in partitioned tables, log10 probabilities per text.

The probability of a token b after a token a is

*   for a pair seen in training: its Good-Turing discounted share of a's pairs;
*   otherwise b's own add-one share, times a's back-off weight, which makes the probabilities after a sum to
    exactly 1 over all words and one that stands for every unseen word.

All words and all pairs of words are counted, in tables of sorted 64-bit keys dealt over partitions.  A seen pair is kept
as the logarithm of what it adds to the second case.  So the score of a text is a plain sum over its words
and its seen pairs, and texts send each question to the one partition that knows the answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmart.llm.words import hash_words, mix, text_slices

#: Words and pairs that make up more than one in so many tokens are also sent to every task, which spares questions.
COMMON_SHARE = 65_000
#: Counts up to this one are discounted.
DISCOUNTED = 5
CHUNK_BYTES = 8 << 20
END = np.uint64(1)

WORDS, PAIRS = 0, 1
_COUNTS = "part int, keys binary, counts binary"
_PAIRS = "part int, before binary, keys binary, counts binary, others binary"
_TABLE = "kind int, part int, keys binary, counts binary, logs binary"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end after each, and the position of each text's first token."""
    words, first = hash_words(texts)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One 64-bit key for each pair of words."""
    return mix(mix(before) + words)


def _befores(words: np.ndarray) -> np.ndarray:
    """The token before each; a text's first token follows an end."""
    return np.roll(words, 1)


def _pack(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs."""
    return counts.astype(next(f"u{n}" for n in (1, 2, 4, 8) if int(counts.max(initial=0)) < 1 << 8 * n)).tobytes()


def _unpack(blob: bytes, n: int) -> np.ndarray:
    return np.frombuffer(blob, f"u{len(blob) // n}").astype(np.int64) if n else np.empty(0, np.int64)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted keys among sorted ones, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _parts(keys: np.ndarray, parts: int) -> np.ndarray:
    return (mix(keys) % np.uint64(parts)).astype(np.int64)


def _by_part(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """(part, positions of its keys), the positions in ascending order."""
    place = _parts(keys, parts)
    order = np.argsort(place, kind="stable")
    ends = np.searchsorted(place[order], np.arange(parts + 1))
    for part in np.flatnonzero(np.diff(ends)):
        yield int(part), order[ends[part] : ends[part + 1]]


def _table(rows: list[tuple], names: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "binary": pa.binary(), "bigint": pa.int64(), "double": pa.float64(), "array<bigint>": pa.list_(pa.int64())}
    fields = [pa.field(name, kinds[kind]) for name, kind in map(str.split, names.split(", "))]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, fields)], schema=pa.schema(fields))


def _hashes(cells: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(c.as_py(), np.uint64) for c in cells)])


def _numbers(cells: pa.ChunkedArray, keys: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *(_unpack(c.as_py(), len(k.as_py()) // 8) for c, k in zip(cells, keys))])


def _count_words(texts: DataFrame, parts: int) -> DataFrame:
    """One line per partition with all its words, sorted, and their counts."""

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in text_slices(batch.column(0), CHUNK_BYTES):
                keys, counts = np.unique(tokens(part)[0], return_counts=True)
                yield _table([(p, keys[at].tobytes(), _pack(counts[at])) for p, at in _by_part(keys, parts)], _COUNTS)

    def merge(lines: pa.Table) -> pa.Table:
        keys, place = np.unique(_hashes(lines["keys"]), return_inverse=True)
        counts = np.zeros(len(keys), np.int64)
        np.add.at(counts, place, _numbers(lines["counts"], lines["keys"]))
        return pa.Table.from_batches([_table([(lines["part"][0].as_py(), keys.tobytes(), _pack(counts))], _COUNTS)])

    return texts.mapInArrow(chunk, _COUNTS).groupBy("part").applyInArrow(merge, _COUNTS)


def _count_pairs(texts: DataFrame, words: DataFrame, parts: int) -> DataFrame:
    """Per partition of second words: first words, pair keys, counts of the pairs, and counts of the second words."""

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in text_slices(batch.column(0), CHUNK_BYTES):
                second = tokens(part)[0]
                first = _befores(second)
                _, one, counts = np.unique(pair_keys(first, second), return_index=True, return_counts=True)
                order = np.argsort(second[one])  # equal words side by side pack well
                first, second, counts = first[one[order]], second[one[order]], counts[order]
                yield _table([(p, first[at].tobytes(), second[at].tobytes(), _pack(counts[at]), None) for p, at in _by_part(second, parts)], _PAIRS)

    def merge(known: pa.Table, lines: pa.Table) -> pa.Table:
        first, second = _hashes(lines["before"]), _hashes(lines["keys"])
        keys, one, place = np.unique(pair_keys(first, second), return_index=True, return_inverse=True)
        counts = np.zeros(len(keys), np.int64)
        np.add.at(counts, place, _numbers(lines["counts"], lines["keys"]))
        others = _numbers(known["counts"], known["keys"])[_find(_hashes(known["keys"]), second[one])[0]]
        order = np.argsort(first[one])
        row = (known["part"][0].as_py(), first[one[order]].tobytes(), keys[order].tobytes(), _pack(counts[order]), _pack(others[order]))
        return pa.Table.from_batches([_table([row], _PAIRS)])

    return words.groupBy("part").cogroup(texts.mapInArrow(chunk, _PAIRS).groupBy("part")).applyInArrow(merge, _PAIRS)


def _weigh(words: DataFrame, pairs: DataFrame, parts: int, factors: np.ndarray, whole: int) -> DataFrame:
    """The model's tables: words with their back-off weights, and pairs with what they add, both where the first word is."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for line in range(batch.num_rows):
                one = pa.Table.from_batches([batch.slice(line, 1)])
                first, keys = _hashes(one["before"]), _hashes(one["keys"])
                counts, others = _numbers(one["counts"], one["keys"]), _numbers(one["others"], one["keys"])
                yield _table([(p, first[at].tobytes(), keys[at].tobytes(), _pack(counts[at]), _pack(others[at])) for p, at in _by_part(first, parts)], _PAIRS)

    def weigh(known: pa.Table, lines: pa.Table) -> pa.Table:
        part, words, n = known["part"][0].as_py(), _hashes(known["keys"]), _numbers(known["counts"], known["keys"])
        keys, counts, others = _hashes(lines["keys"]), _numbers(lines["counts"], lines["keys"]), _numbers(lines["others"], lines["keys"])
        at = _find(words, _hashes(lines["before"]))[0]
        held = factors[np.minimum(counts, DISCOUNTED + 1)] * counts
        kept, covered = np.bincount(at, held, len(words)), np.bincount(at, others + 1, len(words))
        total = np.where(kept < n - 1e-9, n, n + 1)  # without discounts, one more occurrence is left for the unseen
        backoff = np.log10(1 - kept / total) - np.log10((whole - covered) / whole)
        adds = np.log10(held / total[at]) - backoff[at] - np.log10((others + 1) / whole)
        order = np.argsort(keys)
        rows = [(WORDS, part, words.tobytes(), _pack(n), backoff.astype(np.float32).tobytes()), (PAIRS, part, keys[order].tobytes(), _pack(counts[order]), adds[order].astype(np.float32).tobytes())]
        return pa.Table.from_batches([_table(rows, _TABLE)])

    return words.groupBy("part").cogroup(pairs.mapInArrow(deal, _PAIRS).groupBy("part")).applyInArrow(weigh, _TABLE)


def _over_lines(table: DataFrame, schema: str, look: Callable[..., list[tuple]]) -> DataFrame:
    """Rows that ``look`` makes of each line's keys, counts and, where the table has them, logs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for line in batch.to_pylist():
                keys = np.frombuffer(line["keys"], np.uint64)
                logs = [np.frombuffer(line["logs"], np.float32)] if "logs" in line else []
                yield _table(look(keys, _unpack(line["counts"], len(keys)), *logs), schema)

    return table.mapInArrow(run, schema)


def discounts(count_of_counts: dict[int, int]) -> np.ndarray:
    """Factor for each count from 0 to DISCOUNTED + 1 (the last holds for all above).

    Good-Turing estimates, scaled so that exactly the share of pairs seen once is set free.  Where the counts of counts
    are too few or uneven to give factors between 0 and 1, half an occurrence is taken off each small count.
    """
    n = [count_of_counts.get(r, 0) for r in range(DISCOUNTED + 2)]
    plain = np.array([0.0, *((r - 0.5) / r for r in range(1, DISCOUNTED + 1)), 1.0])
    if not all(n[1:]):
        return plain
    cut = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
    found = [((r + 1) * n[r + 1] / (r * n[r]) - cut) / (1 - cut) if cut < 1 else 0 for r in range(1, DISCOUNTED + 1)]
    return np.array([0.0, *found, 1.0]) if all(0 < d < 1 for d in found) else plain


@dataclass(frozen=True)
class KatzModel:
    """The tables of a trained model, its totals, and the most frequent lines of the tables: (keys, counts, logs) of words and of pairs."""

    tables: DataFrame | None
    parts: int
    n_tokens: int
    n_words: int
    frequent: tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...]


def train(texts: DataFrame, folder: str) -> KatzModel:
    """Count the words and pairs of all ``texts`` (one text column) into Parquet tables in the new folder ``folder``."""
    spark, parts = texts.sparkSession, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    _count_words(texts, parts).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    total, distinct = _over_lines(words, "total bigint, words bigint", lambda k, c: [(int(c.sum()), len(k))]).agg(F.sum("total"), F.sum("words")).first()
    total, distinct = total or 0, distinct or 0

    _count_pairs(texts, words, parts).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    low = _over_lines(pairs, "r bigint, n bigint", lambda k, c: list(enumerate(np.bincount(np.minimum(c, DISCOUNTED + 2)).tolist())))
    factors = discounts({r: n for r, n in low.groupBy("r").agg(F.sum("n")).collect()})
    _weigh(words, pairs, parts, factors, total + distinct + 1).write.parquet(f"{folder}/model")
    tables = spark.read.parquet(f"{folder}/model")

    def often(keys: np.ndarray, counts: np.ndarray, logs: np.ndarray) -> list[tuple]:
        at = np.flatnonzero(counts * COMMON_SHARE >= total)
        return list(zip(keys[at].view(np.int64).tolist(), counts[at].tolist(), logs[at].tolist()))

    frequent = []
    for kind in (WORDS, PAIRS):
        found = sorted((k % 2**64, n, x) for k, n, x in _over_lines(tables.where(F.col("kind") == kind), "key bigint, n bigint, log double", often).collect())
        keys, counts, logs = zip(*found) if found else ((), (), ())
        frequent.append((np.array(keys, np.uint64), np.array(counts, np.int64), np.array(logs, np.float64)))
    return KatzModel(tables, parts, total, distinct, tuple(frequent))


_ASKED = "kind int, part int, chunk bigint, texts binary, sizes binary, keys binary, sums binary, ids array<bigint>"
_ANSWERS = "chunk bigint, texts binary, sums binary, ids array<bigint>"
_SCORES = "id bigint, n_tokens bigint, n_known bigint, base_score double, score double"


def _sums(kind: int, found: np.ndarray, counts: np.ndarray, logs: np.ndarray, add: Callable) -> np.ndarray:
    """(tokens, known, base, score) that words or pairs add to their texts; those not found count 0 times."""
    logs = np.where(found, logs, 0.0)
    if kind == PAIRS:
        nothing = add(np.zeros(len(found)))
        return np.stack([nothing, nothing, nothing, add(logs)])
    base = np.log10(np.where(found, counts, 0) + 1)
    return np.stack([add(np.ones(len(found))), add(found.astype(float)), add(base), add(base + logs)])


def _ask(held, parts: int):
    """Per chunk of texts: what is known at once, and questions to the tables. Sums are (tokens, known, base, score) per text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for batch in batches:
            for start, texts in text_slices(batch.column(2), CHUNK_BYTES):
                chunk, n = batch.column(0)[start].as_py(), len(texts)
                words, first = tokens(texts)
                owner, before = np.repeat(np.arange(n), np.diff(first)), _befores(words)
                sums = np.zeros((4, n))
                sums[2:] -= np.diff(first) * np.log10(model.n_tokens + model.n_words + 1)
                for kind, keys, place in ((WORDS, words, words), (PAIRS, pair_keys(before, words), before)):
                    known, counts, logs = model.frequent[kind]
                    at, sure = _find(known, keys)
                    sums += _sums(kind, sure[sure], counts[at[sure]], logs[at[sure]], lambda x: np.bincount(owner[sure], x, n))
                    keys, place, who = keys[~sure], place[~sure], owner[~sure]
                    rows = []
                    for part, at in _by_part(place, parts):
                        some, sizes = np.unique(who[at], return_counts=True)
                        rows.append((kind, part, chunk, some.astype(np.uint32).tobytes(), sizes.astype(np.uint32).tobytes(), keys[at].tobytes(), None, None))
                    yield _table(rows, _ASKED)
                everyone = np.arange(n, dtype=np.uint32).tobytes()
                yield _table([(None, -1 - chunk % parts, chunk, everyone, None, None, sums.tobytes(), batch.column(1).slice(start, n).to_pylist())], _ASKED)

    return run


def _answer(known: pa.Table, asked: pa.Table) -> pa.Table:
    rows = []
    keys, counts = _hashes(known["keys"]), _numbers(known["counts"], known["keys"])
    logs = np.frombuffer(known["logs"][0].as_py(), np.float32) if len(keys) else np.zeros(1)
    counts = counts if len(keys) else np.zeros(1, np.int64)
    for line in asked.to_pylist():
        if line["kind"] is None:
            rows.append(tuple(line[c] for c in ("chunk", "texts", "sums", "ids")))
            continue
        at, found = _find(keys, np.frombuffer(line["keys"], np.uint64))
        starts = np.concatenate([[0], np.cumsum(np.frombuffer(line["sizes"], np.uint32))[:-1]]).astype(np.int64)
        sums = _sums(line["kind"], found, counts[at], logs[at], lambda x: np.add.reduceat(x, starts))
        rows.append((line["chunk"], line["texts"], sums.tobytes(), None))
    return pa.Table.from_batches([_table(rows, _ANSWERS)])


def _gather(lines: pa.Table) -> pa.Table:
    """Add up the answers to a chunk of texts."""
    ids = next(x for x in lines["ids"].to_pylist() if x is not None)
    total = np.zeros((4, len(ids)))
    for texts, sums in zip(lines["texts"], lines["sums"]):
        total[:, np.frombuffer(texts.as_py(), np.uint32)] += np.frombuffer(sums.as_py(), np.float64).reshape(4, -1)
    whole = total[:2].round().astype(np.int64)
    return pa.table({"id": pa.array(ids, pa.int64()), "n_tokens": whole[0], "n_known": whole[1], "base_score": total[2], "score": total[3]})


def score(docs: DataFrame, model: KatzModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: id, n_tokens (words and one end), n_known (seen in training), base_score and score.

    ``score`` is the model's log10 probability of the whole text, ``base_score`` that of single words with add-one counts.
    Null texts count as empty: only their end is scored.
    """
    spark: SparkSession = docs.sparkSession
    held = spark.sparkContext.broadcast(replace(model, tables=None))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    asked = rows.mapInArrow(_ask(held, model.parts), _ASKED)
    answers = model.tables.groupBy("kind", "part").cogroup(asked.groupBy("kind", "part")).applyInArrow(_answer, _ANSWERS)
    return answers.groupBy("chunk").applyInArrow(_gather, _SCORES).withColumnRenamed("id", id)

"""Near-duplicate texts by the Jaccard similarity of their word shingles, exact at every size.

All shingles have one global order, that of their hashes.  It is cut into ranges, the fragments,
and each fragment is handled apart from the others:

1.  A text can only link where three quarters of its shingles occur elsewhere.
    Every fragment finds the shingles that repeat; per text their numbers are
    summed, and most texts are done.
2.  Equal sets stand for each other: one of them goes on.
3.  Links are looked for among texts that share one of their rarest shingles
    (so many that two similar sets cannot avoid sharing one).  Each fragment counts the
    common shingles of a pair of texts, and the partial counts are summed.

Step 3 first pairs each text with one other per shingle, merges what links, and
then pairs only texts of different groups.  Of those it takes the pairs whose first common shingle stands so early in
both texts that enough others can follow.  A group of n near copies thus costs about n comparisons, not n squared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmart.functions.components import connected_components
from revmart.llm.rows import bound_batches
from revmart.llm.words import hash_shingles, hash_words, mix, text_slices
from revmart.session import checkpoint_root
from revmart.sources.sizing import broadcast_if_small

#: Links need 100 * common >= PERCENT * all shingles of both sets.
PERCENT = 75
#: Bits of a shingle's hash.
HASH_BITS = 48
#: Fragments in which the common shingles of a pair are counted, as a power of two.
COUNT_BITS = 2
STAR_ROUNDS = 3
FREQUENT_SHARE = 1_000_000
CHUNK_BYTES = 8 << 20

_SHIPPED = "fragment int, rows binary, sizes binary, shingles binary, row bigint, n bigint, set_key bigint"
_SETS = "row bigint, n bigint, set_key bigint, shingles array<bigint>"
#: Text, in bytes, whose shingles one task compares; it takes some 15 times as much memory while it does.
FRAGMENT_BYTES = 12 << 20
#: Shingles in a batch of finished sets.
SHINGLES_AT_ONCE = 1 << 19


def _narrow(hashes: np.ndarray) -> bytes:
    """The low 48 bits of each hash, six bytes each."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _widen(blob: bytes) -> np.ndarray:
    out = np.zeros((len(blob) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(blob, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _fragment(shingles: np.ndarray, fragments: int) -> np.ndarray:
    """The range of the global order that holds each shingle."""
    return (shingles * np.uint64(fragments) >> np.uint64(HASH_BITS)).astype(np.int64)


def _ship(fragments: int):
    """Cut the shingle sets of a chunk of texts into fragments.

    A shingle that several texts of the chunk hold is known to repeat: it travels with a mark to where the sets of its texts
    are put together, and only two nameless entries go to its own fragment.  No fragment gets a frequent shingle
    more than twice from a chunk.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1), CHUNK_BYTES):
                rows = batch.column(0).slice(at, len(texts)).to_numpy()
                words, first = hash_words(texts)
                sets = [np.unique(hash_shingles(words[a:b]) & np.uint64((1 << HASH_BITS) - 1)) for a, b in zip(first[:-1], first[1:])]
                n = np.array([len(s) for s in sets], np.int64)
                keys = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                yield _batch({"row": rows, "n": n, "set_key": keys, "fragment": (rows % fragments).astype(np.int32)})
                held, owner = np.concatenate([np.empty(0, np.uint64), *sets]), np.repeat(np.arange(len(sets)), n)
                order = np.argsort(held, kind="stable")
                same = held[order][1:] == held[order][:-1]
                many = np.zeros(len(held), bool)
                many[order[1:]] |= same
                many[order[:-1]] |= same
                common = np.unique(held[many])
                yield from _cut(held[~many], owner[~many], _fragment(held[~many], fragments), rows, fragments, False)
                yield from _cut(held[many], owner[many], rows[owner[many]] % fragments, rows, fragments, True)
                twice = np.repeat(common, 2)
                yield from _cut(twice, None, _fragment(twice, fragments), rows, fragments, False)

    return cut


def _batch(columns: dict) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    kinds = {"fragment": pa.int32(), "rows": pa.binary(), "sizes": pa.binary(), "shingles": pa.binary()}
    fields = [name.split()[0] for name in _SHIPPED.split(", ")]
    arrays = [pa.array(columns[f], kinds.get(f, pa.int64())) if f in columns else pa.nulls(n, kinds.get(f, pa.int64())) for f in fields]
    return pa.RecordBatch.from_arrays(arrays, fields)


def _cut(held: np.ndarray, owner: np.ndarray | None, place: np.ndarray, rows: np.ndarray, fragments: int, known: bool) -> Iterator[pa.RecordBatch]:
    """One line per fragment: texts, how many shingles each has there, and the shingles. n = 1 marks those known to repeat."""
    if not len(held):
        return
    order = np.argsort(place, kind="stable")
    held, place = held[order], place[order]
    owner = None if owner is None else owner[order]
    ends = np.searchsorted(place, np.arange(fragments + 1))
    lines = {"fragment": [], "rows": [], "sizes": [], "shingles": [], "n": []}
    for f in np.flatnonzero(np.diff(ends)):
        part = slice(ends[f], ends[f + 1])
        who, sizes = (np.empty(0, int), np.empty(0, int)) if owner is None else np.unique(owner[part], return_counts=True)
        for name, value in zip(lines, (f, rows[who].tobytes(), sizes.astype(np.uint32).tobytes(), _narrow(held[part]), int(known))):
            lines[name].append(value)
    yield _batch(lines)


def _repeating(fragments: int):
    """Send each text's repeating shingles to where its set is put together; lines already on their way there stay as they are."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for batch in batches:
            known = batch.column("n").is_valid().to_numpy(zero_copy_only=False) & (batch.column("n").fill_null(0).to_numpy() > 0)
            known |= batch.column("row").is_valid().to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(known))
            for line in batch.filter(pa.array(~known)).to_pylist():
                who = np.repeat(np.frombuffer(line["rows"], np.int64), np.frombuffer(line["sizes"], np.uint32))
                held.append(_widen(line["shingles"]))
                rows.append(who if len(who) else np.full(len(held[-1]), -1))
        shingles, who = np.concatenate(held), np.concatenate(rows)
        del held, rows
        order = np.argsort(shingles)
        shingles, who = shingles[order], who[order]
        same = np.concatenate([[False], shingles[1:] == shingles[:-1], [False]])
        keep = (same[1:] | same[:-1])[: len(who)] & (who >= 0)
        texts, owner = np.unique(who[keep], return_inverse=True)
        # Shingles of one text lie side by side, as their sizes say.
        order = np.argsort(owner, kind="stable")
        owner = owner[order]
        yield from _cut(shingles[keep][order], owner, texts[owner] % fragments, texts, fragments, True)

    return find


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One line per text, with its repeating shingles if they are enough for a link."""
    texts, held, rows = [], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for batch in batches:
        own = batch.filter(batch.column("row").is_valid())
        texts.append(np.stack([own.column(c).to_numpy() for c in ("row", "n", "set_key")]))
        for line in batch.filter(batch.column("row").is_null()).select(["rows", "sizes", "shingles"]).to_pylist():
            rows.append(np.repeat(np.frombuffer(line["rows"], np.int64), np.frombuffer(line["sizes"], np.uint32)))
            held.append(_widen(line["shingles"]))
    if not texts:
        return
    row, n, set_key = np.concatenate(texts, axis=1)
    order = np.argsort(row)
    row, n, set_key = row[order], n[order], set_key[order]
    shingles, who = np.concatenate(held), np.concatenate(rows)
    del held, rows
    shingles = shingles[np.argsort(who, kind="stable")].view(np.int64)
    who.sort()
    starts, ends = np.searchsorted(who, row, "left"), np.searchsorted(who, row, "right")
    enough = (n > 0) & (100 * (ends - starts) >= PERCENT * n)
    at = 0
    while at < len(row):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SHINGLES_AT_ONCE, "right")))
        sets = pa.array([shingles[a:b] if e else None for a, b, e in zip(starts[at:to], ends[at:to], enough[at:to])], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*(pa.array(x[at:to]) for x in (row, n, set_key)), sets], [f.split()[0] for f in _SETS.split(", ")])
        at = to


def repeating_shingles(texts: DataFrame) -> DataFrame:
    """(row, n, set_key, shingles) for each (row, text): the size of its set, a hash of the set, and its repeating shingles.

    The shingles are null where too few repeat for any link.  Each fragment has a task to itself, and larger tables have more of them.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // FRAGMENT_BYTES))
    place = F.col("fragment")
    found = texts.mapInArrow(_ship(fragments), _SHIPPED).repartitionById(fragments, place).mapInArrow(_repeating(fragments), _SHIPPED)
    return found.repartitionById(fragments, place).mapInArrow(_put_together, _SETS)


def _least_common(n: Column) -> Column:
    """Common shingles that a set of n needs at least, to link with any other."""
    return F.ceil(n * PERCENT / 100)


def _common(both: Column) -> Column:
    """Common shingles that two sets need to link, if ``both`` is the sum of their sizes."""
    return F.ceil(both * PERCENT / (100 + PERCENT))


def _rarest(sets: DataFrame) -> DataFrame:
    """(shingle, row, n, own, place): for each set as many of its rarest shingles as similar sets cannot all miss.

    ``own`` is the number of shingles that no other text has.  They are the rarest, and ``place`` counts them first.

    The order is the same for all sets: by hash, then the frequent shingles, the most frequent last.  Frequent is what
    makes up more than one in ``FREQUENT_SHARE`` entries, so there are at most that many.
    """
    total = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    counts = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("sets"))
    often = counts.where(F.col("sets") * FREQUENT_SHARE > total).toPandas().sort_values(["sets", "shingle"])
    rank = np.argsort(often["shingle"].to_numpy(np.int64))
    held = sets.sparkSession.sparkContext.broadcast((often["shingle"].to_numpy(np.int64)[rank], rank + 1))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ranks = held.value
        for batch in batches:
            for row, n, found in zip(batch.column("row"), batch.column("n"), batch.column("shingles")):
                shingles = found.values.to_numpy()
                at = np.minimum(np.searchsorted(known, shingles), max(len(known) - 1, 0))
                late = np.where(known[at] == shingles, ranks[at], 0) if len(known) else np.zeros(len(shingles), int)
                # The last (least common number - 1) shingles cannot make a link by themselves.
                rare = shingles[np.lexsort((shingles, late))][: len(shingles) + 1 + -n.as_py() * PERCENT // 100]
                own = n.as_py() - len(shingles)
                same = [pa.repeat(pa.scalar(x, pa.int64()), len(rare)) for x in (row.as_py(), n.as_py(), own)]
                places = pa.array(np.arange(own + 1, own + 1 + len(rare)))
                yield pa.RecordBatch.from_arrays([pa.array(rare), *same, places], ["shingle", "row", "n", "own", "place"])

    return sets.select("row", "n", "shingles").mapInArrow(pick, "shingle bigint, row bigint, n bigint, own bigint, place bigint")


def _links(pairs: DataFrame, cut_sets: DataFrame) -> DataFrame:
    """The pairs (a, b, na, nb) that are similar enough; each fragment counts its common shingles, then they are summed."""
    ends = pairs.checkpoint().withColumn("row", F.explode(F.array("a", "b")))
    met = cut_sets.join(broadcast_if_small(ends), "row")
    partial = met.groupBy("a", "b", "na", "nb", "fragment").agg(F.collect_list("part").alias("parts"))
    common = F.size(F.array_intersect(F.col("parts")[0], F.col("parts")[1]))
    common = partial.select("a", "b", "na", "nb", common.alias("common")).groupBy("a", "b", "na", "nb").agg(F.sum("common").alias("common"))
    return common.where(100 * F.col("common") >= PERCENT * (F.col("na") + F.col("nb") - F.col("common"))).select("a", "b")


def _similar_sizes(pairs: DataFrame) -> DataFrame:
    return pairs.where((100 * F.col("na") >= PERCENT * F.col("nb")) & (100 * F.col("nb") >= PERCENT * F.col("na")))


def _grouped(rare: DataFrame, groups: DataFrame | None) -> DataFrame:
    if groups is None:
        return rare.withColumn("part", F.col("row"))
    return rare.join(groups, F.col("row") == F.col("node"), "left").select(*rare.columns, F.coalesce("component", "row").alias("part"))


def _star_pairs(rare: DataFrame, turn: int) -> DataFrame:
    """Each text with one centre of another group per rare shingle; of these the one it meets most often.

    First the centre is the text with the smallest share of shingles of its own, as an original has among its edited
    copies; in later turns it is any other.
    """
    rank = F.col("own") / F.col("n") if turn == 0 else F.xxhash64("row", F.lit(turn))
    centres = rare.groupBy("shingle").agg(F.min(F.struct(rank.alias("rank"), "row", "n", "part")).alias("centre"))
    met = rare.join(centres, "shingle").where("part != centre.part")
    pairs = _similar_sizes(met.select(F.col("row").alias("a"), F.col("centre.row").alias("b"), F.col("n").alias("na"), F.col("centre.n").alias("nb")))
    times = pairs.groupBy("a", "b", "na", "nb").agg(F.count("*").alias("times"))
    best = times.groupBy("a").agg(F.max_by(F.struct("b", "na", "nb"), F.struct("times", -F.col("b"))).alias("best"))
    return best.select("a", "best.*")


def _all_pairs(rare: DataFrame) -> DataFrame:
    """All pairs of different groups that may link, by the place of their first common shingle.

    Similar texts of na and nb shingles have at least ``common`` in both.  None of these comes before the first, so it stands
    no later than ``common`` places from the end of either text.  For the smaller text that is among its first seventh.
    """
    mixed = rare.groupBy("shingle").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo != hi").select("shingle")
    larger = rare.join(mixed, "shingle")
    smaller = larger.where(F.col("place") <= F.col("n") - _common(2 * F.col("n")) + 1)
    smaller = smaller.select("shingle", F.col("row").alias("a"), F.col("n").alias("na"), F.col("part").alias("part_a"), F.col("place").alias("place_a"))
    common = _common(F.col("na") + F.col("n"))
    met = smaller.join(larger, "shingle").where(
        (F.col("part_a") != F.col("part"))
        & ((F.col("na") < F.col("n")) | (F.col("na") == F.col("n")) & (F.col("a") < F.col("row")))
        & (F.col("place_a") + common <= F.col("na") + 1)
        & (F.col("place") + common <= F.col("n") + 1)
    )
    return _similar_sizes(met.select("a", F.col("row").alias("b"), "na", F.col("n").alias("nb"))).distinct()


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: id, n_shingles (the size of its set) and component_id (the smallest id reachable by links).

    A set holds the distinct five-word shingles, or all words as one shingle where there are fewer.  Null texts and
    texts without words have an empty set and link with nothing.  Rows may share an id or have none.
    """
    checkpoint_root(docs.sparkSession)
    bound_batches()
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"), F.col(id).alias("id"))
    sets = repeating_shingles(numbered.select("row", "text")).checkpoint()
    one = sets.where("n > 0").groupBy("n", "set_key").agg(F.min("row").alias("class"))
    classes = sets.select("row", "n", "set_key").join(one, ["n", "set_key"], "left").select("row", "n", F.coalesce("class", "row").alias("class")).checkpoint()
    firsts = sets.where("shingles is not null").select("row").join(classes.where("row = class"), "row").select("row").checkpoint()
    going = sets.where("shingles is not null").join(broadcast_if_small(firsts), "row", "left_semi").select("row", "n", "shingles")
    rare = _rarest(going).checkpoint()
    fragment = F.explode(F.array(*map(F.lit, range(1 << COUNT_BITS)))).alias("fragment")
    in_fragment = F.filter("shingles", lambda s: F.shiftright(s, HASH_BITS - COUNT_BITS) == F.col("fragment"))
    cut_sets = going.select("row", "shingles", fragment).select("row", "fragment", in_fragment.alias("part"))

    links, groups, found = None, None, True
    for turn in (*range(STAR_ROUNDS), None):
        if turn is not None and not found:
            continue
        grouped = _grouped(rare, groups)
        new = _links(_all_pairs(grouped) if turn is None else _star_pairs(grouped, turn), cut_sets).checkpoint()
        found = not new.isEmpty()
        # Groups change only if links came in, and finding them takes many small jobs.
        if found:
            links = new if links is None else links.union(new)
            groups = connected_components(links, "a", "b")

    placed = classes.withColumn("part", F.col("class"))
    if groups is not None:
        placed = classes.join(groups, F.col("class") == F.col("node"), "left").select("row", "n", F.coalesce("component", "class").alias("part"))
    ids = numbered.select("row", "id")
    placed = placed.join(ids, "row")
    least = placed.groupBy("part").agg(F.min("id").alias("component_id"))
    return placed.join(least, "part").select(F.col("id").alias(id), F.col("n").alias("n_shingles"), "component_id")


def one_of_each(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, unchanged; texts without words all stay."""
    names = docs.columns
    keyed = docs.select(F.struct("*").alias("whole"), F.xxhash64(*names).alias("key"), F.col(text).alias("text"))
    groups = near_duplicates(keyed, "key", "text")
    kept = groups.where("key = component_id").groupBy("key").agg(F.max("n_shingles").alias("n_shingles"))
    copies = Window.partitionBy("key").orderBy(F.lit(0))
    found = keyed.select("whole", "key").join(kept, "key").withColumn("copy", F.row_number().over(copies))
    return found.where("copy = 1 or n_shingles = 0").select("whole.*")

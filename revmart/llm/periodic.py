"""Periodic runs of words: stretches in which a text repeats one passage over and over.

A suffix automaton of the words links every stretch to the longest one that ends in more
places.  Words are then appended one by one.  The links from the new end to the root pass
all stretches that end there, and the path falls into segments by the place where they
ended last.  If that lies no further back than a segment's stretches are long, the two
occurrences meet: a square, twice the same words in a row.  After each word the path takes
the new end as its colour, as the access operation of a link-cut tree does.  The tree is
complete before the first access, so its heavy paths serve as the preferred ones, and each
keeps its segments on a stack.  A square is extended on both sides to the whole run.

Words that no run of the wanted length can hold are set aside first.  In a run of 24 words
or more that holds its period three times, any 8 words in a row come at least twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3
#: A run's groups of so many neighbouring words all occur again within it.
GROUP = 8

REPORT = (
    "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,"
    "best:struct<start:bigint,length:bigint,period:bigint>,collapsed:string>"
)

_ODD = np.uint64(0x9E3779B97F4A7C15)


def repeating_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the stretches that may hold runs: all their groups of ``GROUP`` words come at least twice."""
    starts = len(words) - GROUP + 1
    if len(words) < MIN_WORDS:
        return []
    groups = np.zeros(starts, np.uint64)
    for i in range(GROUP):
        groups = groups * _ODD + words[i : i + starts] + np.uint64(1)
    _, of, counts = np.unique(groups, return_inverse=True, return_counts=True)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], counts[of] > 1, [0]])))
    return [(a, b + GROUP - 1) for a, b in edges.reshape(-1, 2).tolist() if b - a > MIN_WORDS - GROUP]


class SuffixAutomaton:
    """States of all stretches of ``words``: ``length`` of the longest, ``link`` to the next shorter class, ``ends`` by prefix."""

    def __init__(self, words: list[int]):
        self.length, self.link, self.ends = length, link, ends = [0], [-1], []
        after: list[dict[int, int]] = [{}]
        last = 0
        for word in words:
            new, at = len(length), last
            length.append(length[last] + 1)
            after.append({})
            while at >= 0 and word not in after[at]:
                after[at][word] = new
                at = link[at]
            if at < 0:
                link.append(0)
            else:
                to = after[at][word]
                if length[to] == length[at] + 1:
                    link.append(to)
                else:
                    copy = len(length)
                    length.append(length[at] + 1)
                    after.append(after[to].copy())
                    link += [copy, link[to]]
                    link[to] = copy
                    while at >= 0 and after[at].get(word) == to:
                        after[at][word] = copy
                        at = link[at]
            ends.append(new)
            last = new

    def heavy_tops(self) -> list[int]:
        """For each state, the top of its heavy path: the way down that follows the child with most states."""
        order = np.argsort(self.length, kind="stable").tolist()
        link, below = self.link, [1] * len(order)
        for state in reversed(order[1:]):
            below[link[state]] += below[state]
        heavy, most = [-1] * len(order), [0] * len(order)
        for state in order[1:]:
            up = link[state]
            if below[state] > most[up]:
                heavy[up], most[up] = state, below[state]
        tops = list(range(len(order)))
        for state in order[1:]:
            if link[state] and heavy[link[state]] == state:
                tops[state] = tops[link[state]]
        return tops


def squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """(end, period) of squares, by end: for every run one at least, found where its second period is complete."""
    automaton = SuffixAutomaton(words)
    length, link, tops = automaton.length, automaton.link, automaton.heavy_tops()
    segments: list[list[tuple[int, int]]] = [[] for _ in length]  # on each heavy path: (longest stretch, last end), the top one last
    for end, state in enumerate(automaton.ends):
        while state > 0:
            path, longest = segments[tops[state]], length[state]
            while path and path[-1][0] <= longest:
                reach, before = path.pop()
                if end - before <= reach:
                    yield end, end - before
            if path and end - path[-1][1] <= longest:
                yield end, end - path[-1][1]
            path.append((longest, end))
            state = link[tops[state]]


def runs_within(words: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs of at least ``MIN_WORDS`` words and ``MIN_PERIODS`` periods."""
    found, until = [], {}
    for end, period in squares(words):
        if end <= until.get(period, -1):
            continue  # within the run that gave this period last
        start, stop = end - 2 * period + 1, end + 1
        while start and words[start - 1] == words[start - 1 + period]:
            start -= 1
        while stop < len(words) and words[stop] == words[stop - period]:
            stop += 1
        until[period] = stop - 1
        if stop - start >= max(MIN_WORDS, MIN_PERIODS * period):
            found.append((start, stop - start, period))
    return found


def periodic_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """The runs of a whole text by start, then period; starts are word numbers from 0."""
    if len(words) < MIN_WORDS:
        return []
    numbers: dict[bytes, int] = {}
    numbered = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
    found = []
    for a, b in repeating_stretches(numbered):
        found += [(a + start, length, period) for start, length, period in runs_within(numbered[a:b].tolist())]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def report(text: str | None) -> dict:
    """All runs of a text, the one with most periods (the first, then the shortest period, of equals) and the collapsed text."""
    words = (text or "").encode().split()
    runs = periodic_runs(words)
    as_row = lambda run: dict(zip(("start", "length", "period"), run))
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return {"runs": [as_row(r) for r in runs], "best": best and as_row(best), "collapsed": b" ".join(collapse(words, runs)).decode()}


def word_runs(text: Column) -> Column:
    """The report of each whole text as a struct: ``runs``, ``best`` (null without runs) and ``collapsed``.

    Words are parted by ASCII white space; null and empty texts have none, and collapse to empty text.
    """

    @F.pandas_udf(REPORT)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(list(map(report, texts)), columns=["runs", "best", "collapsed"])

    return scan(text)


def run_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of runs, its most repeated run, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is the run's length in periods, times 1000, rounded down; it is null, like the run's other
    columns, where there is none.
    """
    found = docs.select(F.col(key), word_runs(F.col(text)).alias("found"))
    best = F.col("found.best")
    line = lambda run: F.concat_ws(",", *(run[c].cast("string") for c in ("start", "length", "period")))
    listed = F.array_join(F.transform("found.runs", lambda run: F.concat(line(run), F.lit("\n"))), "")
    return found.select(
        key,
        F.size("found.runs").cast("bigint").alias("n_runs"),
        *(best[c].alias(c) for c in ("start", "length", "period")),
        ((1000 * best["length"] - 1000 * best["length"] % best["period"]) / best["period"]).cast("bigint").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )

"""Periodic runs against brute force, on word sequences made up for the test."""

from __future__ import annotations

import hashlib
import random

from revmart.llm import periodic


def _brute_force(words):
    n, found = len(words), []
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start : start + length]
            if length >= max(24, 3 * period) and all(stretch[p:] != stretch[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    rng = random.Random(1)
    total = 0
    for _ in range(400):
        words = []
        for _ in range(rng.randrange(1, 6)):
            passage = rng.choices(rng.choice([b"ab", b"abcdefgh"]), k=rng.randrange(1, 12))
            words += (passage * 40)[: rng.randrange(1, 90)]
        words = [bytes([w]) for w in words]
        want = _brute_force(words)
        assert periodic.periodic_runs(words) == want
        total += len(want)
    assert total > 300


def test_digests_of_documents(spark):
    long = "go " * 30_000
    texts = [None, "", " \n", "a b c\t" * 8 + "d", "a b " * 11, "é b " * 12, long, "x y z " * 8 + "x x y x y " * 8]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id bigint, text string, start int")
    rows = {r.doc_id: r for r in periodic.run_digests(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i in (0, 1, 2):
        assert tuple(rows[i])[1:] == (0, None, None, None, None, digest(""), digest(""))
    assert tuple(rows[3]) == (3, 1, 0, 24, 3, 8000, digest("0,24,3\n"), digest("a b c d"))
    assert rows[4].n_runs == 0 and rows[4].collapsed_sha256 == digest(" ".join(["a b"] * 11))
    assert tuple(rows[5])[1:6] == (1, 0, 24, 2, 12000)
    assert tuple(rows[6])[1:6] == (1, 0, 30_000, 1, 30_000_000) and rows[6].collapsed_sha256 == digest("go")
    assert rows[7].n_runs == 2 and periodic.run_digests(docs.limit(0)).count() == 0

"""Words and word shingles of whole text columns, hashed in bulk with numpy.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Equal words get equal 64-bit hashes on every machine and in every run; for
different words a collision is as unlikely as for any 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from revmart.llm.rows import free_reserves

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20
#: Bytes hashed at a time: each takes some 40 bytes of memory meanwhile.
HASHED_AT_ONCE = 1 << 18

_SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.isin(np.arange(256), list(_SPACES))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    codes[65:91] = codes[97:123]  # A-Z count as a-z
    codes[_IS_SPACE] = 0
    return codes


_CODES = _byte_codes()
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest run of bytes hashed at a time."""

    up = _powers(_BASE, 1)
    down = _powers(_INVERSE, 1)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return cls.up, cls.down


def text_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) pieces of about chunk_bytes each, never splitting a text."""
    offsets = np.concatenate([[0], np.cumsum(_lengths(texts))])
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1)
        yield start, texts.slice(start, end - start)
        start = end


def _lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the position of its first word.

    The second array has one more entry than there are texts. Null texts have no words.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.cumsum(_lengths(texts))
    n = int(ends[-1]) if len(ends) else 0
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    first = int(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset])
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first : first + n]
    solid = ~_IS_SPACE[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    cuts = ends[:-1][ends[:-1] < n]
    opens[cuts] = solid[cuts]  # a text never continues the word before it
    closes = solid.copy()
    closes[:-1] &= ~solid[1:] | opens[1:]
    start, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes, at = np.empty(len(start), np.uint64), 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(stop, start[at] + HASHED_AT_ONCE, "right")))
        hashes[at:to] = _hash_spans(data[start[at] : stop[to - 1]], start[at:to] - start[at], stop[at:to] - start[at])
        at = to
    return hashes, np.concatenate([[0], np.searchsorted(start, ends)])


def _hash_spans(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """One hash for the bytes of each span, wherever it lies."""
    up, down = _Powers.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[stop] - sums[start]) * down[start] + (stop - start).astype(np.uint64))


def hash_shingles(words: np.ndarray, k: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of the k words from each position on; of all words where there are fewer than k."""
    if not len(words):
        return words
    k = min(k, len(words))
    out = np.zeros(len(words) - k + 1, np.uint64)
    for i in range(k):
        out = out * _ODD + words[i : i + len(out)]
    return mix(out + np.uint64(k))


def shingle_sets(texts: pa.Array, k: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; none without words."""
    free_reserves()
    for _, part in text_slices(texts):
        words, first = hash_words(part)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(hash_shingles(words[a:b], k))

"""Byte-level BPE encoding and decoding of whole text columns.

Texts are cut into pieces that tokenise independently of each other: a run of
letters with the space before it, or what stands between two such runs.  They
repeat, so every worker keeps the ids of the first pieces it met twice and asks
the ``tokenizers`` library only for others.  A run of letters goes straight to the
library's merge step, as there is nothing left to split.
The result is that of encoding the whole text at once.

Byte-level vocabularies write each byte as one printable character; decoding
maps the characters back to bytes.  A character of several bytes may be split
over several tokens, so bytes are joined before they are read as UTF-8.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from revmart.llm.rows import bound_batches, free_reserves

#: Memory for the pieces that a worker remembers, and what each takes besides its characters and ids.
CACHE_BYTES = 48 << 20
PIECE_BYTES = 180
#: Marks for pieces met once, of which many never come again; as a power of two.
MARK_BITS = 21
#: Characters of text whose ids a worker holds before it hands them on.
CHARS_AT_ONCE = 1 << 20
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECE = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
#: Latin letters; a run of them is a piece of its own unless a letter of another kind continues it.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_WORD = re.compile(f" ?[{_LETTERS}]+")
_WORD_PIECE = re.compile(rf" ?[{_LETTERS}]++(?![ªµº]|[^\x00-ɏ])|\n(?=[{_LETTERS}])|{_PIECE.pattern}")
#: White space but for blanks and line feeds; texts with any are not cut.
_OTHER_SPACES = "\t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u180e\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u200b\u2028\u2029\u202f\u205f\u3000"


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next free one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


_BYTE_CHARACTERS = dict(enumerate(byte_characters()))
_BLANK = _BYTE_CHARACTERS[ord(" ")]


def _keeps_words_whole(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer merges the bytes of each run of letters, with the space before it, by themselves."""
    if tokenizer.normalizer or not tokenizer.pre_tokenizer or not isinstance(tokenizer.model, models.BPE):
        return False
    if not all(token.special for token in tokenizer.get_added_tokens_decoder().values()):
        return False
    found = [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str("Ab cé.de1\nf 'g")]
    return found == ["Ab", "ĠcÃ©", ".", "de", "1", "Ċ", "f", "Ġ'", "g"]


class _Pieces(dict):
    """Ids of pieces as bytes of unsigned 32-bit integers; the tokenizer is asked for those not held yet."""

    def __init__(self, tokenizer: Tokenizer, room: int, merge: Callable | None):
        self.tokenizer, self.room, self.merge = tokenizer, room, merge
        self.met = bytearray(1 << MARK_BITS)

    def __missing__(self, piece: str) -> bytes:
        if self.merge and _WORD.fullmatch(piece):
            name = piece.replace(" ", _BLANK) if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            ids = array("I", [token.id for token in self.merge(name)]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids).tobytes()
        mark = hash(piece) & (1 << MARK_BITS) - 1
        if not self.met[mark]:
            self.met[mark] = 1
        elif (size := PIECE_BYTES + len(piece) + len(ids)) <= self.room:
            self.room -= size
            self[piece] = ids
        return ids


class PieceEncoder:
    """Encodes texts with a tokenizer, remembering the ids of the first pieces that come again."""

    def __init__(self, tokenizer: Tokenizer, cache_bytes: int = CACHE_BYTES):
        merge = tokenizer.model.tokenize if _keeps_words_whole(tokenizer) else None
        self.known = _Pieces(tokenizer, cache_bytes, merge)
        self.split = (_WORD_PIECE if merge else _PIECE).findall

    def __call__(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Token ids of each text; none for null and empty texts."""
        pieces = ([x] if any(map(x.__contains__, _OTHER_SPACES)) else self.split(x) for x in (x or "" for x in texts))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, row)), dtype=np.uint32) for row in pieces]


def read_ranks(path: str) -> dict[bytes, int]:
    """A file of base64 tokens with their ranks, as a mapping from bytes to id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens whose merge gives ``token`` when only lower ranks may merge."""
    parts = [bytes([b]) for b in token]
    while len(parts) > 2:
        merged = [ranks.get(a + b, ranks[token]) for a, b in zip(parts, parts[1:])]
        at = merged.index(min(merged))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


@lru_cache(maxsize=2)
def tokenizer_from_ranks(path: str, pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """A tokenizer that merges by the ranks in the file, within each match of the pattern."""
    ranks, chars = read_ranks(path), byte_characters()
    name = lambda token: "".join(chars[b] for b in token)
    merges = [tuple(map(name, _last_merge(t, ranks))) for t, _ in sorted(ranks.items(), key=lambda x: x[1]) if len(t) > 1]
    out = Tokenizer(models.BPE({name(t): i for t, i in ranks.items()}, merges))
    out.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return out


@lru_cache(maxsize=2)
def tokenizer_from_json(path: str) -> Tokenizer:
    """A saved tokenizer that reads the strings of special tokens as ordinary text."""
    out = Tokenizer.from_file(path)
    out.encode_special_tokens = True
    return out


@lru_cache(maxsize=2)
def _encoder(load: Callable[[str], Tokenizer], path: str) -> PieceEncoder:
    # Spark runs a task on every core already; more threads only keep more memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(load(path))


def text_parts(texts: pd.Series) -> Iterator[slice]:
    """Positions of neighbouring texts with about ``CHARS_AT_ONCE`` characters together."""
    free_reserves()
    start = size = 0
    for i, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= CHARS_AT_ONCE or i == len(texts):
            yield slice(start, i)
            start, size = i, 0


def encode_texts(texts: Sequence[str | None], load: Callable[[str], Tokenizer], path: str) -> list[np.ndarray]:
    """Ids of each text by the tokenizer that ``load(path)`` gives; the worker keeps it between calls."""
    return _encoder(load, path)(texts)


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> np.ndarray:
    ranks = read_ranks(path)
    out = np.full(max(ranks.values()) + 1, b"", dtype=object)
    out[list(ranks.values())] = list(ranks)
    return out


def token_texts(ids: Sequence[int], path: str) -> list[str]:
    """The text that each token adds; a split character appears with the token that completes it."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    tokens = _token_bytes(path)[np.asarray(ids, dtype=np.int64)]
    return [decoder.decode(t, final=i == len(tokens) - 1) for i, t in enumerate(tokens)]


def encode_column(text: Column, ranks_path: str) -> Column:
    """``array<int>`` of token ids; empty for null and empty texts."""
    bound_batches()

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for part in text_parts(texts):
                found = encode_texts(texts[part], tokenizer_from_ranks, ranks_path)
                yield pd.Series([ids.astype(np.int32) for ids in found])

    return encode(text)


def round_trip(text: Column, ranks_path: str) -> Column:
    """A struct of each text's ``token_ids`` and the bytes ``decoded`` from these ids, by one worker."""
    bound_batches()

    @F.pandas_udf("token_ids array<int>, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokens = _token_bytes(ranks_path)
        for texts in batches:
            for part in text_parts(texts):
                found = [ids.astype(np.int32) for ids in encode_texts(texts[part], tokenizer_from_ranks, ranks_path)]
                yield pd.DataFrame({"token_ids": found, "decoded": [b"".join(tokens[ids]) for ids in found]})

    return both(text)


def token_ends(ids: Column, ranks_path: str) -> Column:
    """``array<int>``: for each token, the byte offset in the UTF-8 text at which it ends."""

    @F.pandas_udf("array<int>")
    def ends(rows: pd.Series) -> pd.Series:
        lengths = np.array([len(t) for t in _token_bytes(ranks_path)], dtype=np.int32)
        return rows.map(lambda x: None if x is None else np.cumsum(lengths[x], dtype=np.int32))

    return ends(ids)


def decode_column(ids: Column, ranks_path: str) -> Column:
    """The decoded bytes of an id array, as ``binary``; null stays null."""

    @F.pandas_udf("binary")
    def decode(rows: pd.Series) -> pd.Series:
        tokens = _token_bytes(ranks_path)
        return rows.map(lambda x: None if x is None else b"".join(tokens[x]))

    return decode(ids)


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every whole text in a column ``ids`` (replaced if there is one)."""
    return docs.withColumn(ids, encode_column(F.col(text), ranks_path))

"""Secrets in texts: known forms of credentials, and strings that no vocabulary packs well.

A subword vocabulary is made of what people write, so words, names and numbers take few
tokens for their length, while keys drawn at random take one for every character or two.
Long strings with a low number of characters per token are therefore reported next to the
credentials that a fixed form gives away.  Checksums and identifiers are random too, but
no secrets: strings that their own form or a label before them shows to be one, and values
the caller knows, are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from revmart.llm.bpe import SPLIT_PATTERN, read_ranks

#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "random"]
FORMS = KINDS[:3]

MIN_SECRET = 6
MIN_RANDOM = 20
#: Random hexadecimal digits reach 1.2 to 2.1 characters a token, random letters and digits 1.1 to 1.6, words 2 and more.
MAX_CHARS_PER_TOKEN = 1.9

SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_SOLID = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{MIN_RANDOM},}}")
_IDENTIFIER = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUID
    r"|[A-Za-z]+([_/-][A-Za-z]+)*[0-9]{0,4}"  # a name in words, with a number after it
    r"|[0-9_/=+-]+"  # numbers and rules
)
_DIGEST_LABEL = re.compile(r"(md5|sha-?(1|224|256|384|512)|blake[23][bs]?|crc32|checksum|digest|commit|etag|integrity)[\"']?[\x20:=-]*[\"']?$", re.IGNORECASE)


class SecretScanner:
    """Finds spans (kind, start, end) in texts; positions are characters from 0, the end is exclusive.

    ``known`` holds values that are no secrets, such as the checksums of a dataset's own files.
    """

    def __init__(self, ranks_path: str, known: frozenset[str] = frozenset()):
        self.vocabulary = tiktoken.Encoding(
            "secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={}
        )
        self.known = known

    def _is_random(self, text: str, start: int, end: int) -> bool:
        word = text[start:end]
        if word in self.known or _IDENTIFIER.fullmatch(word) or _DIGEST_LABEL.search(text[max(0, start - 24) : start]):
            return False
        return len(word) < MAX_CHARS_PER_TOKEN * len(self.vocabulary.encode_ordinary(word))

    def __call__(self, text: str | None) -> list[tuple[str, int, int]]:
        """All spans by start, then kind.  A random string that overlaps a known form is not listed again."""
        text = text or ""
        found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_SECRET]
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
        for m in _SOLID.finditer(text):
            start, end = m.span()
            if not any(a < end and start < b for _, a, b in found if _ != "random") and self._is_random(text, start, end):
                found.append(("random", start, end))
        return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


@lru_cache(maxsize=2)
def _scanner(ranks_path: str, known: frozenset[str]) -> SecretScanner:
    return SecretScanner(ranks_path, known)


def secrets(text: Column, ranks_path: str, known: frozenset[str] = frozenset()) -> Column:
    """The spans of each whole text, as an array; empty for null, empty and clean texts.

    ``ranks_path`` is a tiktoken rank file that every worker can read.
    """

    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = _scanner(ranks_path, known)
        for texts in batches:
            yield texts.map(lambda t: [dict(zip(("kind", "start", "end"), span)) for span in find(t)])

    return scan(text)


def spans_text(spans: Column, kinds: list[str] = KINDS) -> Column:
    """The spans of some kinds as text: ``kind:start:end``, joined by commas."""
    kept = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    """Number of spans of one kind, as ``bigint``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")

"""Cutting CSV text into records."""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator
from itertools import chain

#: Lone surrogates, which no text read from UTF-8 can hold.
_LONE_CR, _END = "\ud800", "\ud801"


def csv_records(content: bytes) -> Iterator[list[str]]:
    """The records of a CSV file, header first; lines without any text are skipped.

    Raises ``ValueError`` for bytes that are not UTF-8 and, at the end, for a quote that never closes.
    """
    csv.field_size_limit(sys.maxsize)
    # Only LF and CRLF end records; other CRs are data, which the csv module would refuse.
    text = re.sub("\r(?!\n)", _LONE_CR, content.decode("utf-8-sig"))
    for record in csv.reader(chain(io.StringIO(text, newline="\n"), [_END])):
        if record and record[-1].endswith(_END):
            if record == [_END]:
                return
            raise ValueError("a quoted field has no end")
        if record:
            yield [field.replace(_LONE_CR, "\r") for field in record] if _LONE_CR in text else record

"""Licence recognition by sentences.

Known sentences of licences and licence notices have identifiers.  The sentences
of a text become the sequence of the identifiers found; a licence is recognised
where its rule, an ordered list of identifiers, occurs in that sequence with no
other known sentence between.  Longer rules go first, and a sentence serves one
rule only.  Case, punctuation and line breaks don't matter.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Stands for a name of up to 200 characters within a sentence.
NAME = "<name>"

#: Sentence identifiers and the sentences, as the licences word them.
SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-warranty": 'The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement',
    "mit-released": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of <name> nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-notice": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-licensed": "Licensed under the Apache License, Version 2.0",
    "gpl-free": "This program is free software",
    "gpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl2-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version",
    "gpl3-work": "This work is licensed under the GNU General Public License, version 3",
    "lgpl-free": "This library is free software",
    "lgpl21-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc0-dedicated": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "cc0-waived": "To the extent possible under law, <name> has waived all copyright and related or neighboring rights to <name>",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0",
    "cc-by-4": "Licensed under CC BY 4.0",
    "cc-by-4-work": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-4-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc-4-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "all-rights": "All rights reserved",
}

#: Licences by SPDX name (or a plain word where there is none) and the sentences that make them, in order.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty"]),
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-notice", "apache-comply"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-licensed"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl3-terms"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl2-terms"]),
    ("GPL-3.0-only", ["gpl3-work"]),
    ("LGPL-2.1-or-later", ["lgpl-free", "lgpl21-terms"]),
    ("LGPL-3.0-or-later", ["lgpl-free", "lgpl3-terms"]),
    ("LGPL-2.1-or-later", ["gpl-free", "lgpl21-terms"]),
    ("LGPL-3.0-or-later", ["gpl-free", "lgpl3-terms"]),
    ("AGPL-3.0-or-later", ["gpl-free", "agpl3-terms"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-dedicated"]),
    ("CC0-1.0", ["cc0-waived"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-4.0", ["cc-by-4-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-work"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-work"]),
    ("all rights reserved", ["all-rights"]),
]

FOUND = "array<struct<license:string,sentences:array<string>,start:int,end:int>>"


class LicenseScanner:
    """Finds the rules' licences in texts; positions are characters from 0."""

    def __init__(self, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES):
        between = r"[\W_]+"
        known = sorted(sentences.items(), key=lambda x: -len(x[1]))
        self.names = [name for name, _ in known]

        def pattern(words: list[str]) -> str:
            return between.join(r"(?s:.{1,200}?)" if word == NAME else word for word in words)

        words = {name: re.findall(rf"{NAME}|\w+", sentence) for name, sentence in known}
        # A sentence starts a line or follows the end of another, and ends where one of these or the text does.
        self.openings = re.compile("|".join(sorted({pattern(w[:2]) for w in words.values()})), re.IGNORECASE)
        bodies = "|".join(f"({pattern(words[name])})" for name in self.names)
        self.sentence = re.compile(rf"(?:{bodies})(?=[^\w\s]*(?:\s*$|\s*\n)|\s*[.;:!?(])", re.IGNORECASE)
        self.start = re.compile(r"(?:^|[\n.;:!?])[\W_]*$")
        self.rules = sorted(rules, key=lambda r: -len(r[1]))

    def sentences_in(self, text: str) -> list[tuple[str, int, int]]:
        """(identifier, start, end) of the known sentences, in order."""
        found, at = [], 0
        while first := self.openings.search(text, at):
            at = first.start() + 1
            if self.start.search(text[max(0, first.start() - 20) : first.start()]) or not first.start():
                if match := self.sentence.match(text, first.start()):
                    found.append((self.names[match.lastindex - 1], match.start(), match.end()))
                    at = match.end()
        return found

    def __call__(self, text: str | None) -> list[dict]:
        """Licences in order of their first sentence; none for null and empty texts."""
        found = self.sentences_in(text or "")
        names, out, at = [name for name, _, _ in found], [], 0
        while at < len(names):
            for license, rule in self.rules:
                if names[at : at + len(rule)] == rule:
                    out.append({"license": license, "sentences": rule, "start": found[at][1], "end": found[at + len(rule) - 1][2]})
                    at += len(rule) - 1
                    break
            at += 1
        return out


def licenses(text: Column) -> Column:
    """The licences of each whole text, as an array that is empty where there are none."""

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(LicenseScanner())

    return scan(text)

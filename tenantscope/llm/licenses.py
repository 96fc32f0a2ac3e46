"""Finding licence texts and notices in documents.

Texts and templates are reduced to lower-case words. A run of lines is compared to
a template by the Dice coefficient of their word pairs: twice the shared pairs over
the sum of both. A run can reach the wanted coefficient only if its number of pairs
is within bounds given by the template's, so each run meets few templates, and runs
grow no longer than the longest template allows.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_DICE = 0.8
WORDS = re.compile(r"[^\W_]+(?:\.[0-9]+)*")

# Notices and short licence texts as their publishers word them.
TEMPLATES = {
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES
OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations
under the License.""",
    "MIT notice": "Released under the MIT License.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to
do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR
DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.""",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program
is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.""",
    "MPL-2.0 header": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "CC-BY-4.0 notice": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0 notice": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "All rights reserved": "All rights reserved.",
}
FOUND = "array<struct<license:string,dice:double,first_line:int,last_line:int>>"


def word_pairs(text: str) -> list[tuple[str, str]]:
    words = WORDS.findall(text.lower())
    return list(zip(words, words[1:]))


class Scanner:
    """Compares runs of lines to templates."""

    def __init__(self, templates: Mapping[str, str], least: float):
        self._least = least
        self._pairs = {name: Counter(word_pairs(t)) for name, t in templates.items()}
        self._size = {name: sum(c.values()) for name, c in self._pairs.items()}
        self._holding: dict[tuple[str, str], list[str]] = defaultdict(list)
        for name, pairs in self._pairs.items():
            for pair in pairs:
                self._holding[pair].append(name)
        self._words = {w for pair in self._holding for w in pair}

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """(licence, coefficient, first line, last line) for the best runs, which do not overlap; lines count from 0."""
        lines = text.split("\n")
        words = [WORDS.findall(line.lower()) for line in lines]
        holding = [{n for pair in zip(w, w[1:]) if pair in self._holding for n in self._holding[pair]} for w in words]
        found = []
        for first, names in enumerate(holding):
            for name in names:
                most = (2 - self._least) / self._least * self._size[name]
                run: list[str] = []
                for last in range(first, len(lines)):
                    run += words[last]
                    size = len(run) - 1
                    if size > most:
                        break
                    if name not in holding[last] or size < self._least / (2 - self._least) * self._size[name]:
                        continue
                    shared = (Counter(zip(run, run[1:])) & self._pairs[name]).total()
                    dice = 2 * shared / (size + self._size[name])
                    if dice >= self._least:
                        found.append((name, dice, first, last))
        best: list[tuple[str, float, int, int]] = []
        taken: set[int] = set()
        for hit in sorted(found, key=lambda h: (-h[1], h[2] - h[3], h[2], h[0])):
            run_lines = set(range(hit[2], hit[3] + 1))
            if not run_lines & taken:
                taken |= run_lines
                best.append(hit)
        return sorted(best, key=lambda h: h[2])


def licenses(text: Column, templates: Mapping[str, str] = TEMPLATES, least: float = LEAST_DICE) -> Column:
    """The licences found in a text column, as an array sorted by line; empty for null and empty texts."""
    known = dict(templates)

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        scanner = Scanner(known, least)
        fields = ("license", "dice", "first_line", "last_line")
        return pa.array([[dict(zip(fields, hit)) for hit in scanner.scan(t.as_py() or "")] for t in texts], pa.list_(pa.struct(
            [("license", pa.string()), ("dice", pa.float64()), ("first_line", pa.int32()), ("last_line", pa.int32())])))

    return scan(text)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``licenses``, which replaces a column of that name. Every row stays."""
    return docs.withColumn("licenses", licenses(F.col("text")))

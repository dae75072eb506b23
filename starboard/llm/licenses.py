"""Find license notices in documents by patience alignment.

The notice and the text are aligned on words that occur once in both; the
longest increasing run of such anchors is kept, and the gaps between them are
aligned in the same way.  The share of the notice's words that find a partner
is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from starboard.config import ship_package
from starboard.llm.hashing import slices

#: License notices as they are commonly printed in texts and file headers; a license
#: may have several wordings.  What stands in braces names the license or its version
#: and must be there word for word.
NOTICES: dict[str, str | list[str]] = {
    "Apache-2.0": "Licensed under the {Apache License}, Version {2.0}",
    "Apache-2.0-header": (
        "Licensed under the {Apache License}, Version {2.0} (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."),
    "MIT": "Released under the MIT License",
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software."),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and {this permission notice appear in all copies}."),
    "MPL-2.0": "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    "CC0-1.0": "under {CC0}",
    "CC0-1.0-title": "{CC0 1.0}",
    "CC0-1.0-text": (
        "To the extent possible under law, the author {has waived all copyright} and related or neighboring rights "
        "to this work"),
    "all-rights-reserved": "All rights reserved",
}

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met: Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer.")
_BSD_2 = _BSD + (
    " Redistributions {in binary form must reproduce} the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_4 = (
    " {All advertising materials} mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the copyright holder.")
_BSD_3 = (
    " {Neither the name} of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.")
# the first condition alone does not tell which of the licenses it is
NOTICES |= {"BSD": _BSD, "BSD-2-Clause": _BSD_2, "BSD-3-Clause": _BSD_2 + _BSD_3, "BSD-4-Clause": _BSD_2 + _BSD_4 + _BSD_3}

for _name, _title, _version in (
        ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
        ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")):
    _only = (f"you can redistribute it and/or modify it under the terms of the {{GNU {_title} Public License}} as "
             f"published by the Free Software Foundation, either {{version {_version} of the License}}")
    NOTICES |= {
        _name: f"This work is licensed under the {{GNU {_title} Public License}}, {{version {_version}}}",
        f"{_name}-title": f"{{GNU {_title} Public License version {_version}}}",
        f"{_name}-only-header": f"This program is free software: {_only}",
        f"{_name}-header": f"This program is free software: {_only}, or (at your option) any later version."}

for _name, _title in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NOTICES |= {f"CC-{_name}-{_version}": f"Licensed under {{CC {_name} {_version}}}",
                    f"CC-{_name}-{_version}-title": f"{{Creative Commons {_title} {_version}}}"}

#: What short notices call a license.  Names with a version are a notice by themselves.
TITLES = {
    "MIT": ("MIT License", "MIT"),
    "Apache-2.0": ("Apache License Version 2.0", "Apache License v2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "BSD-2-Clause": ("2-Clause BSD License", "BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("3-Clause BSD License", "BSD 3-Clause License", "New BSD License", "BSD-3-Clause"),
    "BSD": ("BSD License",),
    "ISC": ("ISC License", "ISC"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License Version 2.0", "MPL 2.0", "MPL-2.0"),
    "GPL-2.0": ("GPLv2", "GPL v2", "GPL-2.0", "GPL 2.0", "GNU GPL version 2", "GNU General Public License v2.0"),
    "GPL-3.0": ("GPLv3", "GPL v3", "GPL-3.0", "GPL 3.0", "GNU GPL version 3", "GNU General Public License v3.0"),
    "LGPL-2.1": ("LGPLv2.1", "LGPL v2.1", "LGPL-2.1", "LGPL 2.1", "GNU LGPL version 2.1"),
    "LGPL-3.0": ("LGPLv3", "LGPL v3", "LGPL-3.0", "LGPL 3.0", "GNU LGPL version 3"),
    "AGPL-3.0": ("AGPLv3", "AGPL v3", "AGPL-3.0", "AGPL 3.0", "GNU AGPL version 3"),
}
#: Licenses whose file tags say whether later versions are allowed too.
_GNU = ("GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")

for _name in (*TITLES, *_GNU, *(n for n in tuple(NOTICES) if n.startswith("CC") and n[-1] == "0")):
    _tags = [_name, f"{_name}-only", f"{_name}-or-later"] if _name in _GNU else [_name]
    _known = NOTICES.get(_name, [])
    NOTICES[_name] = [*([_known] if isinstance(_known, str) else _known),
                      *(f"{{SPDX-License-Identifier: {tag}}}" for tag in _tags)]
for _name, _titles in TITLES.items():
    for _title in _titles:
        NOTICES[_name] += [f"{{{verb} under {the}{_title}}}" for the in ("", "the ")
                           for verb in ("licensed", "released", "distributed", "available", "published")]
        if any(c.isdigit() for c in _title) and " License" in _title:
            NOTICES[_name].append(f"{{{_title}}}")

_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
_NAMED = re.compile(r"\{([^}]*)\}")


def _words(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


def increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by their first part, whose second parts increase."""
    tops: list[int] = []
    ends: list[int] = []
    back: list[int | None] = []
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        back.append(ends[pile - 1] if pile else None)
        tops[pile:pile + 1], ends[pile:pile + 1] = [b], [i]
    run, i = [], ends[-1] if ends else None
    while i is not None:
        run.append(pairs[i])
        i = back[i]
    return run[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, in order, by patience alignment."""
    out: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            out.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            out.append((i_end, j_end))
        in_a, in_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        place = {w: k for k, w in enumerate(b[j:j_end], j) if in_b[w] == 1}
        anchors = increasing([(k, place[w]) for k, w in enumerate(a[i:i_end], i) if in_a[w] == 1 and w in place])
        out += anchors
        for x, y in [*anchors, (i_end, j_end)] if anchors else []:
            todo.append((i, x, j, y))
            i, j = x + 1, y + 1
    return sorted(out)


class Scanner:
    """Finds the notices in a text.

    A notice is only looked for around the first words that it puts in braces,
    or else its rarest words, the ones that the fewest notices share, in a
    stretch of text twice as long as the notice.
    """

    def __init__(self, notices: dict[str, str | list[str]], min_coverage: float):
        wordings = [(name, text) for name, texts in notices.items() for text in ([texts] if isinstance(texts, str) else texts)]
        self._names = [name for name, _ in wordings]
        self._notices = [_words(text) for _, text in wordings]
        self._min = min_coverage
        self._named = [[_words(part) for part in _NAMED.findall(text)] for _, text in wordings]
        shared = Counter(w for words in self._notices for w in set(words))
        self._cues: dict[str, list[tuple[int, list[str]]]] = {}
        for notice, words in enumerate(self._notices):
            if self._named[notice]:
                self._cues.setdefault(self._named[notice][0][0], []).append((notice, self._named[notice][0]))
                continue
            # so many cues that a covered notice holds one of them
            for cue in sorted(set(words), key=lambda w: (shared[w], -len(w), w))[:int((1 - min_coverage) * len(words)) + 1]:
                self._cues.setdefault(cue, []).append((notice, [cue]))

    def _covered(self, notice: int, pairs: list[tuple[int, int]], words: list[str]) -> bool:
        """Whether enough of the notice is there, with all that names the license."""
        if len(pairs) < self._min * len(self._notices[notice]):
            return False
        stretch = f" {' '.join(words[pairs[0][1]:pairs[-1][1] + 1])} "
        return all(f" {' '.join(part)} " in stretch for part in self._named[notice])

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """``(notice, coverage, start, end)``, positions in characters; the notice with most words there wins an overlap."""
        tokens = list(_WORD.finditer(text))
        words = [t[0].lower() for t in tokens]
        tried: dict[int, int] = {}
        found = []
        for at, word in enumerate(words):
            for which, cue in self._cues.get(word, ()):
                notice = self._notices[which]
                if at < tried.get(which, 0) or words[at:at + len(cue)] != cue:
                    continue
                first = max(0, tried.get(which, 0), at - len(notice))
                near = words[first:at + len(notice)]
                pairs = align(notice, near)
                if self._covered(which, pairs, near):
                    # once the start is known, the end is not sought beyond the notice's length
                    start = first + pairs[0][1]
                    near = words[start:start + len(notice)]
                    closer = align(notice, near)
                    if self._covered(which, closer, near):
                        first, pairs = start, closer
                    last = first + pairs[-1][1]
                    found.append((len(pairs), len(pairs) / len(notice), first + pairs[0][1], last, self._names[which]))
                    tried[which] = last + 1
        kept: list[tuple[str, float, int, int]] = []
        for _, coverage, start, end, name in sorted(found, key=lambda f: (-f[0], -f[1], f[2])):
            if all(end < k[2] or k[3] < start for k in kept):
                kept.append((name, coverage, start, end))
        return sorted(((n, c, tokens[a].start(), tokens[b].end()) for n, c, a, b in kept), key=lambda f: f[2])


def find_licenses(docs: DataFrame, notices: dict[str, str | list[str]] | None = None, min_coverage: float = 0.9) -> DataFrame:
    """``doc_id, license, coverage, start, end``: one row per notice found in a text.

    At least ``min_coverage`` of the notice's words appear in the text in their
    order, and all that the notice puts in braces.  Positions count characters.
    Texts without a notice, NULL and empty texts give no row; repeated rows are
    each reported.
    """
    ship_package(docs.sparkSession)
    scanner = Scanner(notices or NOTICES, min_coverage)
    names = ["doc_id", "license", "coverage", "start", "end"]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            hits = [(i, *hit) for i, text in enumerate(batch.column("text").to_pylist()) for hit in scanner.scan(text)]
            columns = [list(c) for c in zip(*hits)] or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.float64()), *[pa.array(c, pa.int64()) for c in columns[3:]]], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.where("text is not null").select("doc_id", "text")
            .mapInArrow(scanned, f"doc_id {id_type}, license string, coverage double, start long, end long"))

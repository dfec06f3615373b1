"""Finding licence notices in documents by patience alignment.

Words that occur once in a stretch of text and once in a template are anchors; the longest chain
of anchors in the order of both is kept, and the gaps between them are aligned in the same way.
Coverage is the share of a template's words that are aligned. Only stretches that hold enough of
a template's words at all are aligned, which can't lose a notice.

Many notices differ in a word or two only: a name, a version, a condition. Such telling words must
be the same in the notice as in the template, all of them and no others, in the same order.

Words are runs of letters and digits, without regard to case and punctuation. Null and empty
texts hold no notices. Rows that repeat are scanned each.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm.tables import documents
from cartwheel.llm.wordhash import LOWER, slices, span_hashes, text_bytes, word_bounds

_CONDITIONS = {"": "", "-NC": "-NonCommercial", "-ND": "-NoDerivatives", "-SA": "-ShareAlike", "-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives"}
_GNU = [
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("AGPL-3.0", "Affero General", "3"),
    ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
]
# Whole texts of short licences.
_WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY "
    "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE "
    "OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
_MIT = (
    f"{_MIT_GRANT} (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
    "following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
) + _WARRANTY
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_2 = (
    f"{_BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_BSD_3 = (
    f"{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission."
)
_IDENTIFIERS = ["Apache-1.1", "Apache-2.0", "MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "MPL-1.1", "MPL-2.0", *(name for name, _, _ in _GNU)]
# Common licence notices, by SPDX identifier. "The BSD License" may be any of several, as may the
# sentence that all of them begin with.
TEMPLATES = [
    ("MIT", _MIT), ("BSD-2-Clause", _BSD_2), ("BSD-3-Clause", _BSD_3),
    *((name, f"SPDX-License-Identifier: {name}") for name in _IDENTIFIERS),
    *((name, f"GNU {title} Public License Version {version}") for name, title, version in _GNU),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    *((name, f"{how} the {title} License") for how in ("Released under", "Licensed under", "Released under the terms of", "Licensed under the terms of") for name, title in [
        ("MIT", "MIT"), ("ISC", "ISC"), ("LicenseRef-BSD", "BSD"), ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause"),
    ]),
    ("MIT", _MIT_GRANT),
    ("LicenseRef-BSD", _BSD),
    *((name, f"This work is licensed under the GNU {title} Public License, version {version}") for name, title, version in _GNU),
    *((name, f"it under the terms of the GNU {title} Public License as published by the Free Software Foundation, either version {version} of the License") for name, title, version in _GNU),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *((f"CC-BY{short}-{version}", text) for version in ("1.0", "2.0", "2.5", "3.0", "4.0") for short, long in _CONDITIONS.items() for text in (
        f"Licensed under CC BY{short} {version}", f"This work is licensed under a Creative Commons Attribution{long} {version} International License",
    )),
]
# Words that tell notices apart.
TELLING = (
    "spdx gpl lgpl agpl mpl apache mit isc bsd gnu affero lesser library mozilla eclipse cc creative commons attribution nc nd sa noncommercial noderivatives noderivs "
    "sharealike non commercial no derivatives derivs derivative share alike 0 1 2 3 4 5 6 7 8 9"
)
_BYTES = np.arange(256)
_BETWEEN = ~(((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128))


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and each text's bounds in them."""
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    starts, ends, rows = word_bounds(data, bounds, _BETWEEN)
    return span_hashes(data, starts, ends), rows


def _longest_chain(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of `places`, in order of the first number, that rises in the second."""
    tails, ends, before = [], [], [-1] * len(places)
    for k, (_, y) in enumerate(places):
        pile = bisect_left(tails, y)
        before[k] = ends[pile - 1] if pile else -1
        tails[pile : pile + 1], ends[pile : pile + 1] = [y], [k]
    chain, k = [], ends[-1] if ends else -1
    while k >= 0:
        chain.append(places[k])
        k = before[k]
    return chain[::-1]


def patience_align(text: Sequence[int], template: Sequence[int]) -> list[tuple[int, int]]:
    """Pairs of places, rising in both, at which the two hold the same word."""
    out, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, p, q = gaps.pop()
        while a < b and p < q and text[a] == template[p]:
            out.append((a, p))
            a, p = a + 1, p + 1
        while a < b and p < q and text[b - 1] == template[q - 1]:
            b, q = b - 1, q - 1
            out.append((b, q))
        if a == b or p == q:
            continue
        in_text, in_template = Counter(text[a:b]), Counter(template[p:q])
        where = {w: k for k, w in enumerate(template[p:q], p) if in_template[w] == 1 and in_text[w] == 1}
        anchors = _longest_chain([(k, where[w]) for k, w in enumerate(text[a:b], a) if w in where])
        out += anchors
        if anchors:
            edges = [(a - 1, p - 1), *anchors, (b, q)]
            gaps += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges, edges[1:])]
    return sorted(out)


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, coverage: float = 0.8) -> DataFrame:
    """Licence notices in `docs` (doc_id, text): doc_id, license, coverage of its best template,
    and the notice's first_word and last_word in the text (from 0). One row for every place that
    holds at least `coverage` of a template, and its telling words; of overlapping finds that of most words,
    then the fullest, then the tightest."""
    hashes, rows = plain_words(pa.array([text for _, text in templates]))
    telling = set(plain_words(pa.array([TELLING]))[0].tolist())
    tells = lambda words: [w for w in words.tolist() if w in telling]
    known = [(name, hashes[a:b], tells(hashes[a:b])) for (name, _), a, b in zip(templates, rows, rows[1:])]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = np.unique(hashes)
        for batch in batches:
            out = []
            for some in slices(batch, 1, 1 << 19):
                words, bounds = plain_words(some.column(1))
                if not len(words):
                    continue
                number = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                number = np.where(vocabulary[number] == words, number, -1)
                ids = some.column(0).to_pylist()
                finds: dict[int, list] = {}
                here = set(vocabulary[np.unique(number[number >= 0])].tolist())
                for name, template, told in known:
                    if not here.issuperset(told):
                        continue
                    wanted = np.zeros(len(vocabulary) + 1, bool)
                    wanted[np.searchsorted(vocabulary, template)] = True
                    size = len(template)
                    held = np.concatenate([[0], np.cumsum(wanted[number])])
                    # Windows longer than the template by two steps hold any notice whole that has up to a
                    # quarter of other words in it.
                    apart = max(size // 4, 1)
                    starts = np.arange(0, len(words), apart)
                    ends = np.minimum(starts + size + 2 * apart, len(words))
                    for a, b in zip(starts[full := held[ends] - held[starts] >= coverage * size].tolist(), ends[full].tolist()):
                        for doc in range(np.searchsorted(bounds, a, side="right") - 1, np.searchsorted(bounds, b, side="left")):
                            lo, hi = max(a, int(bounds[doc])), min(b, int(bounds[doc + 1]))
                            if hi - lo < coverage * size:
                                continue
                            pairs = patience_align(words[lo:hi].tolist(), template.tolist())
                            if len(pairs) >= coverage * size and (not told or tells(words[lo + pairs[0][0] : lo + pairs[-1][0] + 1]) == told):
                                first = lo - int(bounds[doc])
                                finds.setdefault(doc, []).append((len(pairs) / size, len(pairs), first + pairs[0][0], first + pairs[-1][0], name))
                for doc, found in finds.items():
                    taken: list[tuple[int, int]] = []
                    for share, _, first, last, name in sorted(found, key=lambda f: (-f[1], -f[0], f[3] - f[2], f[2:])):
                        if all(last < a or first > b for a, b in taken):
                            taken.append((first, last))
                            out.append((ids[doc], name, share, first, last))
            columns = list(zip(*out)) or [[]] * 5
            types = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "license", "coverage", "first_word", "last_word"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, license string, coverage double, first_word int, last_word int")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its place and coverage."""
    return find_licenses(documents(spark, sf_dir))

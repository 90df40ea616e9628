"""Finding licence notices in texts through a positional index of their rarest words."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import PUNCTUATION, pieces, words


#: Words by which a notice is told from others, besides those of its phrase: its rarest.
RAREST = 24
#: Hits that are compared with their notices at a time.
TOGETHER = 50_000


class Template(NamedTuple):
    """A licence's label, the words a notice of it must hold in a row, and how such a notice usually reads.

    ``also`` has further phrases that must stand in the notice, wherever it was edited.
    """

    label: str
    phrase: str
    notice: str
    also: tuple[str, ...] = ()


#: Usual notices of common licences.
TEMPLATES = (
    Template("gpl", "gnu general public license", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    Template("gpl", "gnu general public license", "This work is licensed under the GNU General Public License, version 3"),
    Template("lgpl", "gnu lesser general public license", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    Template("agpl", "gnu affero general public license", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    Template("apache", "apache license", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License"),
    Template("mit", "mit license", "Released under the MIT License"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Template("bsd", "redistribution and use in source and binary forms", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("mpl", "mozilla public license", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("isc", "permission to use copy modify and or distribute this software", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    Template("unlicense", "released into the public domain", "This is free and unencumbered software released into the public domain"),
    Template("cc-by", "cc by", "Licensed under CC BY 4.0"),
    Template("cc-by-nc", "cc by nc", "Licensed under CC BY-NC 4.0"),
    Template("cc-by-sa", "cc by sa", "Licensed under CC BY-SA 4.0"),
    Template("cc-by", "creative commons attribution", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
)


#: Whole texts of short licences.
TEXTS = (
    Template("mit", "free of charge to any person", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""", ("the software is provided as is",)),
    Template("bsd-3-clause", "redistributions of source code must retain", """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
""", ("neither the name of", "may be used to endorse or promote")),
    Template("zlib", "this software must not be misrepresented", """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution.
""", ("altered source versions must be plainly marked",)),
)


def _hashes(text: str) -> np.ndarray:
    return words(next(pieces(pa.array([text]))), PUNCTUATION, fold=True).hash


def _counted(vocabulary: np.ndarray):
    def run(batches):
        rows, having = 0, np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for piece in pieces(batch.column("text")):
                found = words(piece, PUNCTUATION, fold=True)
                rows += len(found.rows) - 1
                at = np.minimum(np.searchsorted(vocabulary, found.hash), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[at] == found.hash)
                row = np.searchsorted(found.rows, known, "right")
                having += np.bincount(np.unique(row * len(vocabulary) + at[known]) % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary) + 1)), pa.array(np.append(having, rows))], ["word", "n"])
    return run


def _filled(rows: list, fill: int, dtype=np.int64) -> np.ndarray:
    """Lists of different lengths as one matrix."""
    out = np.full((len(rows), max(map(len, rows), default=0)), fill, dtype)
    for k, row in enumerate(rows):
        out[k, : len(row)] = row
    return out


def _each(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of ``count`` numbers from ``first``: the run that each number belongs to, and the numbers."""
    run = np.repeat(np.arange(len(count)), count)
    return run, first[run] + np.arange(len(run)) - (np.cumsum(count) - count)[run]


class _Postings:
    """Phrases by their rarest word, and templates by their phrase and their rarest words, each with its place."""

    def __init__(self, templates: tuple[Template, ...], vocabulary: np.ndarray, idf: np.ndarray):
        numbers = lambda text: np.searchsorted(vocabulary, _hashes(text))
        phrases = sorted({p for t in templates for p in (t.phrase, *t.also)})
        said = [numbers(p) for p in phrases]
        place = np.array([int(np.argmax(idf[p])) for p in said])
        anchor = np.array([p[k] for p, k in zip(said, place, strict=True)])
        order = np.argsort(anchor, kind="stable")
        self.anchors, self.first, self.count = np.unique(anchor[order], return_index=True, return_counts=True)
        self.anchors = vocabulary[self.anchors]
        self.phrase, self.place = order, place
        self.words, self.length = _filled([vocabulary[p] for p in said], 0, np.uint64), np.array([len(p) for p in said])
        self.vocabulary = vocabulary

        lead = np.array([phrases.index(t.phrase) for t in templates])
        self.template = np.argsort(lead, kind="stable")
        self.leads = np.searchsorted(lead[self.template], np.arange(len(phrases) + 1))
        self.also = _filled([[phrases.index(p) for p in t.also] for t in templates], -1)
        rare, offsets, weights, starts, lengths = [], [], [], [], []
        for t, k in zip(templates, lead, strict=True):
            notice, n = numbers(t.notice), self.length[k]
            start = next(i for i in range(len(notice)) if np.array_equal(notice[i : i + n], said[k]))
            own = (np.arange(len(notice)) >= start) & (np.arange(len(notice)) < start + n)
            chosen = np.lexsort((-idf[notice], ~own))[: n + RAREST]
            rare.append(notice[chosen])
            offsets.append(chosen)
            weights.append(idf[notice[chosen]] / idf[notice[chosen]].sum())
            starts.append(start)
            lengths.append(len(notice))
        self.rare, self.offset, self.weight = _filled(rare, 0), _filled(offsets, 0), _filled(weights, 0, float)
        self.start, self.notice = np.array(starts), np.array(lengths)

    def phrases(self, text: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number, first word and row of each phrase in the texts."""
        found = np.minimum(np.searchsorted(self.anchors, text), len(self.anchors) - 1)
        at = np.flatnonzero(self.anchors[found] == text)
        run, posting = _each(self.first[found[at]], self.count[found[at]])
        phrase = self.phrase[posting]
        row = np.searchsorted(rows, at[run], "right") - 1
        begin = at[run] - self.place[phrase]
        fits = (begin >= rows[row]) & (begin + self.length[phrase] <= rows[row + 1])
        phrase, begin, row = phrase[fits], begin[fits], row[fits]
        for k in range(self.words.shape[1]):
            same = k >= self.length[phrase]
            same[~same] = text[begin[~same] + k] == self.words[phrase[~same], k]
            phrase, begin, row = phrase[same], begin[same], row[same]
        return phrase, begin, row

    def notices(self, text: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Row, template, first word of the phrase, and score of each notice in the texts."""
        phrase, begin, row = self.phrases(text, rows)
        run, k = _each(self.leads[phrase], self.leads[phrase + 1] - self.leads[phrase])
        template, at, row = self.template[k], begin[run], row[run]
        near = np.flatnonzero(np.repeat(np.bincount(row, minlength=len(rows) - 1) > 0, np.diff(rows)))
        number = np.minimum(np.searchsorted(self.vocabulary, text[near]), len(self.vocabulary) - 1)
        known = self.vocabulary[number] == text[near]
        n = max(1, len(text))
        held = np.sort(number[known] * n + near[known])
        said = np.sort(phrase * n + begin)

        def stands(keys, what, first, last, row):
            """Whether ``what`` is in the row's words from ``first`` to ``last``."""
            first, last = np.maximum(first, rows[row]), np.minimum(last, rows[row + 1] - 1)
            return (first <= last) & (np.searchsorted(keys, what * n + first) < np.searchsorted(keys, what * n + last, "right"))

        score, whole = np.zeros(len(at)), np.ones(len(at), bool)
        for part in np.split(np.arange(len(at)), range(TOGETHER, len(at), TOGETHER)):
            t, r = template[part], row[part, None]
            start = (at[part] - self.start[t])[:, None]
            length = self.notice[t][:, None]
            slack = length // 8  # lines added or left out move what follows
            middle = start + self.offset[t]
            score[part] = (self.weight[t] * stands(held, self.rare[t], middle - slack, middle + slack, r)).sum(1)
            also = self.also[t]
            whole[part] = ((also < 0) | stands(said, also, start - slack, start + length + slack, r)).all(1)
        return row[whole], template[whole], at[whole] - rows[row[whole]], np.round(score[whole], 9)


def _scanned(templates: tuple[Template, ...], postings: _Postings):
    def run(batches):
        for batch in batches:
            counts, by_row = [], [[] for _ in range(len(batch))]
            for piece in pieces(batch.column("text")):
                found = words(piece, PUNCTUATION, fold=True)
                counts.append(np.diff(found.rows))
                for row, number, at, score in sorted(zip(*(x.tolist() for x in postings.notices(found.hash, found.rows)), strict=True)):
                    by_row[piece.first + row].append({"label": templates[number].label, "phrase": templates[number].phrase, "word": at, "score": score})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                 pa.array(by_row, pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.string()), ("word", pa.int64()), ("score", pa.float64())])))],
                ["doc_id", "n_words", "hits"])
    return run


def licence_notices(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES + TEXTS) -> DataFrame:
    """Licence notices in each text.

    Returns one row per input row: ``doc_id``, ``n_words`` and ``hits``, an
    array of (label, phrase, word, score): each place where a template's key
    phrase stands word for word, counted in words from 0, if the template's
    further phrases stand around it.  ``score`` is the share of the notice's
    rarest words that stand near their places in the notice, words weighing by
    their rarity among all documents; lines that were edited lower it.

    A first pass counts in how many documents each licence word occurs.  The
    templates then become postings (word, template, place).  In the second pass
    each text's rare licence words are looked up in these, all at once, so the
    time does not grow with the number of templates but with the notices found.

    A null text counts as empty and has no hits.  Repeated rows get equal
    results; other columns are not read; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    vocabulary = np.unique(np.concatenate([_hashes(x) for t in templates for x in (t.phrase, t.notice, *t.also)]))
    counts = dict(texts.select("text").mapInArrow(_counted(vocabulary), "word long, n long")
                  .groupBy("word").agg(F.sum("n")).collect())  # a row per word of the templates
    total = counts.get(len(vocabulary), 0)
    idf = np.array([math.log((total + 1) / (counts.get(k, 0) + 0.5)) + 1e-3 for k in range(len(vocabulary))])
    hit = "array<struct<label: string, phrase: string, word: long, score: double>>"
    return texts.mapInArrow(_scanned(templates, _Postings(templates, vocabulary, idf)), f"doc_id {texts.schema[0].dataType.simpleString()}, n_words long, hits {hit}")

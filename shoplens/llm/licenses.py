"""Find licence notices: named phrases, and runs of words that contain a known notice.

Notices are sets of words.  A run of words matches when it holds the share
``containment`` of a notice's words, all words that tell the notice from
similar ones, and none that belong to another licence.

Notices and runs are joined as sets.  The words of all notices are ordered by how
often the whole corpus uses them.  A run that holds enough of a notice must hold
one of the notice's rarest words, so only the surroundings of these few
places are looked at (prefix filter), and only where the text is long enough
(length filter) and holds enough of the notice's commoner words near the place
(positional filter).  The remaining runs are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.words import PUNCTUATION, Words, pieces, split_words

#: Phrases that name a licence, and its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

class Notice(NamedTuple):
    """A licence notice in plain words, with words that a match must hold and words that it must not."""

    label: str
    text: str
    needed: str
    barred: str = ""


#: Well-known licence notices in full, then their opening words and short forms.
NOTICES = [
    Notice("gpl",
           "this program is free software you can redistribute it and or modify it under the terms of the gnu "
           "general public license as published by the free software foundation either version 3 of the license "
           "or at your option any later version this program is distributed in the hope that it will be useful "
           "but without any warranty without even the implied warranty of merchantability or fitness for a "
           "particular purpose see the gnu general public license for more details you should have received a "
           "copy of the gnu general public license along with this program if not see https www gnu org licenses",
           "gnu general", "lesser affero"),
    Notice("lgpl",
           "this library is free software you can redistribute it and or modify it under the terms of the gnu "
           "lesser general public license as published by the free software foundation either version 2 1 of the "
           "license or at your option any later version this library is distributed in the hope that it will be "
           "useful but without any warranty without even the implied warranty of merchantability or fitness for "
           "a particular purpose see the gnu lesser general public license for more details you should have "
           "received a copy of the gnu lesser general public license along with this library if not write to the "
           "free software",
           "gnu lesser"),
    Notice("apache",
           "licensed under the apache license version 2 0 the license you may not use this file except in "
           "compliance with the license you may obtain a copy of the license at http www apache org licenses "
           "license 2 0 unless required by applicable law or agreed to in writing software distributed under the "
           "license is distributed on an as is basis without warranties or conditions of any kind either express "
           "or implied see the license for the specific language governing permissions and limitations under the "
           "license",
           "apache"),
    Notice("mit",
           "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files the software to deal in the software without restriction including "
           "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
           "copies of the software and to permit persons to whom the software is furnished to do so subject to "
           "the following conditions the above copyright notice and this permission notice shall be included in "
           "all copies or substantial portions of the software the software is provided as is without warranty "
           "of any kind express or implied including but not limited to the warranties of merchantability "
           "fitness for a particular purpose and noninfringement in no event shall the authors or copyright "
           "holders be liable for any claim damages or other liability whether in an action of contract tort or "
           "otherwise arising from out of or in connection with the software or the use or other dealings in the "
           "software",
           "sublicense"),
    Notice("bsd",
           "redistribution and use in source and binary forms with or without modification are permitted "
           "provided that the following conditions are met 1 redistributions of source code must retain the "
           "above copyright notice this list of conditions and the following disclaimer 2 redistributions in "
           "binary form must reproduce the above copyright notice this list of conditions and the following "
           "disclaimer in the documentation and or other materials provided with the distribution 3 neither the "
           "name of the copyright holder nor the names of its contributors may be used to endorse or promote "
           "products derived from this software without specific prior written permission this software is "
           "provided by the copyright holders and contributors as is and any express or implied warranties "
           "including but not limited to the implied warranties of merchantability and fitness for a particular "
           "purpose are disclaimed in no event shall the copyright holders or contributors be liable for any "
           "direct indirect incidental special exemplary or consequential damages including but not limited to "
           "procurement of substitute goods or services loss of use data or profits or business interruption "
           "however caused and on any theory of liability whether in contract strict liability or tort including "
           "negligence or otherwise arising in any way out of the use of this software even if advised of the "
           "possibility of such damage",
           "redistributions binary"),
    Notice("mpl",
           "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the "
           "mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0",
           "mozilla"),
    Notice("unlicense",
           "this is free and unencumbered software released into the public domain anyone is free to copy modify "
           "publish use compile sell or distribute this software either in source code form or as a compiled "
           "binary for any purpose commercial or non commercial and by any means",
           "unencumbered"),
    Notice("gpl",
           "this program is free software you can redistribute it and or modify it under the terms of the gnu "
           "general public license",
           "gnu general", "lesser affero"),
    Notice("gpl",
           "this work is licensed under the gnu general public license",
           "gnu general", "lesser affero"),
    Notice("lgpl",
           "gnu lesser general public license",
           "gnu lesser"),
    Notice("apache",
           "licensed under the apache license version 2 0",
           "apache"),
    Notice("mit",
           "released under the mit license",
           "mit"),
    Notice("mit",
           "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission granted"),
    Notice("bsd",
           "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution binary"),
    Notice("mpl",
           "this source code form is subject to the terms of the mozilla public license",
           "mozilla"),
    Notice("cc-by",
           "licensed under a creative commons attribution license",
           "creative commons attribution", "noncommercial"),
    Notice("cc-by-nc",
           "licensed under a creative commons attribution noncommercial license",
           "creative commons noncommercial"),
    Notice("cc-by-nc",
           "licensed under cc by nc 4 0",
           "cc nc"),
    Notice("unlicense",
           "this is free and unencumbered software released into the public domain",
           "unencumbered"),
]
#: A notice is looked for in runs of words that are longer than itself by this factor.
SLACK = 1.25


def _hashes(text: str) -> np.ndarray:
    return split_words(pa.array([text]), PUNCTUATION).hashes


def _held(places: np.ndarray, words: np.ndarray, begins: np.ndarray, width: int, total: int) -> np.ndarray:
    """For each first word of a window: how many different words of those at ``places`` it holds."""
    order = np.lexsort((places, words))
    places, words, low = places[order], words[order], begins[order]
    low = np.maximum(low, places - width + 1)
    # A window that also holds the word's place before this one has counted it.
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    low[again] = np.maximum(low[again], places[again - 1] + 1)
    return np.cumsum(np.bincount(low, minlength=total + 1) - np.bincount(places + 1, minlength=total + 1))[:total]


class _Sought(NamedTuple):
    """A notice ready for the join; words are numbers into the list of known words."""

    label: str
    text: np.ndarray
    needed: np.ndarray
    barred: np.ndarray
    width: int
    #: Different words of the notice that a run must hold.
    least: int
    #: Per known word: its place among the notice's words, rarest first, or -1.
    position: np.ndarray


def known_words(notices: list[Notice]) -> np.ndarray:
    """Hashes of all words that the notices mention, ascending."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *(_hashes(t) for n in notices for t in n[1:])]))


def word_uses(docs: DataFrame, known: np.ndarray) -> np.ndarray:
    """How often all whole texts together use each known word."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for piece in pieces(batch):
                total += np.bincount(_known_places(split_words(piece.column(0), PUNCTUATION), known)[1], minlength=len(known))
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(known)), "uses": total})

    uses = np.zeros(len(known), np.int64)
    if len(known):
        for row in docs.select("text").mapInArrow(counted, "word long, uses long").groupBy("word").sum("uses").collect():
            uses[row[0]] = row[1]
    return uses


def _known_places(words: Words, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of known words, and which word stands there."""
    at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
    places = np.flatnonzero(known[at] == words.hashes)
    return places, at[places]


class Notices:
    """Joins runs of words with the notices that they hold enough of."""

    def __init__(self, notices: list[Notice], containment: float, known: np.ndarray, uses: np.ndarray):
        self.known = known
        rank = np.empty(len(known), np.int64)
        rank[np.lexsort((known, uses))] = np.arange(len(known))
        self.notices = []
        for notice in notices:
            text, needed, barred = (np.searchsorted(known, np.unique(_hashes(t))) for t in notice[1:])
            position = np.full(len(known), -1)
            position[text[np.argsort(rank[text])]] = np.arange(len(text))
            least = max(1, int(np.ceil(containment * len(text) - 1e-9)))
            self.notices.append(_Sought(notice.label, text, needed, barred, int(np.ceil(SLACK * len(_hashes(notice.text)))),
                                        least, position))

    def _stretches(self, sought: _Sought, places: np.ndarray, slots: np.ndarray, rows: np.ndarray,
                   bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-end word of all stretches that can hold a matching run."""
        position = sought.position[slots]
        prefix = len(sought.text) - sought.least + 1
        long = bounds[rows + 1] - bounds[rows] >= sought.least
        kept = []
        for i in np.unique(position[(position >= 0) & (position < prefix) & long]):
            # If this is the rarest shared word, all others shared come later in the order and stand near.
            others = places[position >= i]
            here = np.flatnonzero((position == i) & long)
            low = np.maximum(bounds[rows[here]], places[here] - sought.width + 1)
            high = np.minimum(bounds[rows[here] + 1], places[here] + sought.width)
            near = np.searchsorted(others, high) - np.searchsorted(others, low)
            enough = near >= sought.least
            kept.append(np.stack([low[enough], high[enough], rows[here][enough]]))
        if not kept:
            return places[:0], places[:0]
        low, high, row = np.concatenate(kept, axis=1)
        order = np.lexsort((high, low))
        low, high, row = low[order], high[order], row[order]
        new = np.ones(len(low), bool)
        new[1:] = (low[1:] > high[:-1]) | (row[1:] != row[:-1])
        return low[new], high[np.append(new[1:], True)] if len(low) else high

    def matches(self, words: Words) -> Iterator[tuple[int, str, int, int, float]]:
        """(first word, label, first and last word of the window, containment), the best of each run of windows."""
        if not len(self.known) or not len(words.hashes):
            return
        places, slots = _known_places(words, self.known)
        present = np.bincount(slots, minlength=len(self.known)) > 0
        bounds = np.searchsorted(words.rows, np.arange(len(words.offsets)))
        for sought in self.notices:
            if not present[sought.needed].all():
                continue
            low, high = self._stretches(sought, places, slots, words.rows[places], bounds)
            if not len(low):
                continue
            # Lay the stretches end to end and count in these only.
            base = np.concatenate([[0], np.cumsum(high - low)])
            stretch = np.searchsorted(low, places, "right") - 1
            inside = (stretch >= 0) & (places < high[stretch])
            stretch, held_slots = stretch[inside], slots[inside]
            moved, begins = places[inside] - low[stretch] + base[stretch], base[stretch]

            def held(some: np.ndarray) -> np.ndarray:
                flags = np.zeros(len(self.known), bool)
                flags[some] = True
                mine = flags[held_slots]
                return _held(moved[mine], held_slots[mine], begins[mine], sought.width, int(base[-1]))

            common = held(sought.text)
            good = np.flatnonzero((common >= sought.least) & (held(sought.needed) == len(sought.needed))
                                  & (held(sought.barred) == 0))
            stretch = np.searchsorted(base, good, "right") - 1
            first = good - base[stretch] + low[stretch]
            runs = np.flatnonzero((np.diff(first) > 1) | (np.diff(words.rows[first]) > 0)) + 1
            for run in np.split(np.arange(len(good)), runs) if len(good) else ():
                shared = common[good[run]]
                pick = run[len(run) - 1 - np.argmax(shared[::-1])]
                best = int(first[pick])
                end = min(best + sought.width, int(bounds[words.rows[best] + 1]))
                yield best, sought.label, best, end - 1, float(common[good[pick]] / len(sought.text))


def scan_licenses(docs: DataFrame, notices: list[Notice] | None = None, containment: float = 0.8) -> DataFrame:
    """Licence phrases and notices in every whole text.

    ``docs`` needs doc_id and text; other columns are ignored.  Notices
    are looked for in every run of words a little longer than themselves, line
    ends or not; the words' uses are counted over ``docs`` first.  Returns one row per input row: doc_id, n_words, n_base
    (places of the phrases), first_word and last_word (smallest and largest
    start of those places), base_labels, labels (notices' labels too), score
    (1 with a phrase, else the best containment, else 0) and matches (label,
    first and last word of the window, containment).  Null and empty texts
    have no words and no labels.
    """
    notices = NOTICES if notices is None else notices
    mentioned = known_words(notices)
    known = Notices(notices, containment, mentioned, word_uses(docs, mentioned))
    phrases = [(label, _hashes(phrase)) for phrase, label in PHRASES.items()]
    match_type = "array<struct<label:string,first_word:long,last_word:long,containment:double>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                words = split_words(piece.column("text"), PUNCTUATION)
                counts = words.counts()
                begins = np.concatenate([[0], np.cumsum(counts)])
                base: dict[int, list] = {}
                for label, phrase in phrases:
                    places = np.flatnonzero(words.hashes == phrase[0])
                    for j, word in enumerate(phrase[1:], 1):
                        places = places[places + j < len(words.hashes)]
                        places = places[(words.hashes[places + j] == word) & (words.rows[places + j] == words.rows[places])]
                    for place in places.tolist():
                        base.setdefault(int(words.rows[place]), []).append((place, label))
                blocks: dict[int, list] = {}
                for place, *match in known.matches(words):
                    blocks.setdefault(int(words.rows[place]), []).append(match)
                rows = []
                for row, doc_id in enumerate(piece.column("doc_id").to_pylist()):
                    places, found, begin = base.get(row, []), blocks.get(row, []), int(begins[row])
                    starts, named = [p - begin for p, _ in places], {label for _, label in places}
                    rows.append({
                        "doc_id": doc_id, "n_words": int(counts[row]), "n_base": len(places),
                        "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                        "base_labels": ",".join(sorted(named)),
                        "labels": ",".join(sorted(named | {m[0] for m in found})),
                        "score": 1.0 if places else max((m[3] for m in found), default=0.0),
                        "matches": [{"label": m[0], "first_word": m[1] - begin, "last_word": m[2] - begin,
                                     "containment": m[3]} for m in found]})
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()),
                        ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()),
                        ("labels", pa.string()), ("score", pa.float64()),
                        ("matches", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                                        ("last_word", pa.int64()), ("containment", pa.float64())])))])
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
             f"labels string, score double, matches {match_type}")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices of all documents."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))

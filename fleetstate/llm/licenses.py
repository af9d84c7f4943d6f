"""License scan: an exact set-similarity join of texts with license templates.

A template is a short license notice; it and a text are sets of words. A text matches a template if
it contains at least ``THRESHOLD`` of the template's words. Template words are put in one global
order, rarest in the corpus first. A text that contains enough of a template must contain a word of
its prefix (its first ``size - needed + 1`` words), so only texts with such a word are looked at; the
length filter drops texts with too few words, the positional filter those whose words left after
the first match can't reach the needed overlap. No match is lost. The templates are a fixed short list and travel with the task; the corpus isn't shuffled.

A match is only a candidate: the words may be scattered, and many licenses differ in one word. A
notice is a stretch of the text, at most ``STRETCH`` times as long as the template, that has enough of
its words, all of its telling words and no qualifier of another license. It may run over line breaks,
as notices are often wrapped. Each place of a telling word belongs to the notice that
fits best: the 2 of "Apache License, Version 2.0" isn't the version of the license named next to it.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, StringType

from fleetstate.llm.batches import small_batches
from fleetstate.llm.words import utf8

THRESHOLD = 0.8
STRETCH = 2

#: Phrases whose every place counts, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: License notices by label.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2"),
    ("gpl-3.0", "licensed under the General Public License, version 3"),
    ("gpl-2.0", "licensed under the General Public License, version 2"),
    ("gpl-3.0", "under the terms of the GNU General Public License as published by the Free Software "
                "Foundation, either version 3 of the License"),
    ("gpl-2.0", "under the terms of the GNU General Public License as published by the Free Software "
                "Foundation; either version 2 of the License"),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("lgpl", "licensed under the GNU Library General Public License"),
    ("agpl-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-4.0", "Licensed under CC BY 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nd-4.0", "Licensed under CC BY-ND 4.0"),
    ("cc-by-nc-sa-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("cc-by-nc-nd-4.0", "Licensed under CC BY-NC-ND 4.0"),
    ("cc0", "dedicated to the public domain under CC0"),
)

#: Words that make another license of the one named without them.
QUALIFIERS = frozenset((b"lesser", b"library", b"affero", b"nc", b"sa", b"nd"))
VERSIONS = frozenset((b"2", b"3", b"4"))
#: Words that a notice can't lack if its template has them.
TELLING = QUALIFIERS | VERSIONS | {b"gnu", b"apache", b"mit", b"mozilla", b"by", b"cc0"}
#: Words after which a number is a license's version.
BEFORE_VERSION = frozenset((b"version", b"versions", b"v", b"license", b"or", b"and", b"by", b"nc",
                            b"sa", b"nd"))

#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32
              for c in range(256))

RESULT = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
    ("score", pa.float64()), ("n_blocks", pa.int64()),
])


def template_words(templates=TEMPLATES) -> list[tuple[str, frozenset[bytes]]]:
    return [(label, frozenset(text.encode().translate(PLAIN).split()))
            for label, text in templates]


def word_frequencies(docs: DataFrame, text_column: str, templates=TEMPLATES) -> dict[bytes, int]:
    """In how many documents each template word occurs, over the whole table."""
    vocabulary = frozenset().union(*(words for _, words in template_words(templates)))

    @F.arrow_udf(ArrayType(StringType()))
    def present(raw: pa.Array) -> pa.Array:
        return pa.array([[w.decode() for w in vocabulary.intersection(
            x.as_py().translate(PLAIN).split())] for x in raw], pa.list_(pa.string()))

    counts = docs.select(F.explode(present(utf8(text_column))).alias("word")).groupBy("word").count()
    return {row["word"].encode(): row["count"] for row in counts.collect()}  # template words only


class TemplateIndex:
    """Templates with their words in global order, found by the words of their prefixes."""

    def __init__(self, frequencies: dict[bytes, int], threshold: float = THRESHOLD,
                 templates=TEMPLATES):
        parsed = template_words(templates)
        vocabulary = set().union(*(words for _, words in parsed))
        order = sorted(vocabulary, key=lambda w: (frequencies.get(w, 0), w))
        self.rank = {word: i for i, word in enumerate(order)}
        self.templates = []
        self.longest = [STRETCH * len(text.encode().translate(PLAIN).split())
                        for _, text in templates]
        self.by_word = defaultdict(list)
        for k, (label, words) in enumerate(parsed):
            ordered = sorted(words, key=self.rank.__getitem__)
            needed = math.ceil(threshold * len(ordered) - 1e-9)
            self.templates.append((label, words, needed))
            for i, word in enumerate(ordered[:len(ordered) - needed + 1]):
                self.by_word[word].append((k, i))
        self.prefix_words = frozenset(self.by_word)

    def candidates(self, block: set[bytes]) -> list[int]:
        """Numbers of the templates of which the block contains enough words."""
        found = []
        known = sorted(block & self.rank.keys(), key=self.rank.__getitem__)
        tried = set()
        for j, word in enumerate(known):
            for k, i in self.by_word.get(word, ()):
                _, words, needed = self.templates[k]
                if k in tried or len(block) < needed:
                    continue
                tried.add(k)  # the first common word: what is left on either side bounds the rest
                if 1 + min(len(words) - i - 1, len(known) - j - 1) < needed:
                    continue
                if len(words & block) >= needed:
                    found.append(k)
        return found

    def matches(self, block: set[bytes]) -> dict[str, float]:
        """Labels of the templates that the block contains, with the share of words contained."""
        found: dict[str, float] = {}
        for k in self.candidates(block):
            label, words, _ = self.templates[k]
            found[label] = max(len(words & block) / len(words), found.get(label, 0.0))
        return found

    def _stretches(self, k: int, text: list[bytes], taken: set[int]) -> list[tuple]:
        """``(missing share, other words, -words, places, k)`` of every stretch that fits template k."""
        _, words, needed = self.templates[k]
        telling = words & TELLING
        barred = QUALIFIERS - words
        last: dict[bytes, int] = {}
        found = []
        for at, word in enumerate(text):
            if word in barred:
                last.clear()
            if word not in words or at in taken \
                    or word in VERSIONS and (at == 0 or text[at - 1] not in BEFORE_VERSION):
                continue
            last[word] = at
            if len(last) < needed:
                continue
            near = {w: i for w, i in last.items() if i > at - self.longest[k]}
            if len(near) >= needed and telling <= near.keys():
                others = at + 1 - min(near.values()) - len(near)
                places = [near[w] for w in telling or near]
                found.append((1 - len(near) / len(words), others, -len(near), places, k))
        return found

    def notices(self, text: list[bytes]) -> list[tuple[str, float]]:
        """Label and share of the template's words for every license notice in a list of words."""
        candidates = [k for k in self.candidates(set(text))
                      if self.templates[k][1] & TELLING <= set(text)]
        found, taken, before = [], set(), -1
        while candidates and len(found) > before:  # again without the places taken: some fit elsewhere
            before = len(found)
            fits = sorted(x for k in candidates for x in self._stretches(k, text, taken))
            for missing, _, _, places, k in fits:
                if taken.isdisjoint(places):
                    taken.update(places)
                    found.append((self.templates[k][0], 1 - missing))
        return found


def phrase_places(plain: bytes, phrases=PHRASES) -> list[tuple[int, str]]:
    """(start in words, label) of every place where a phrase's words stand consecutively."""
    if not any(phrase.split()[-1].encode() in plain for phrase in phrases):
        return []
    joined = b" " + b" ".join(plain.split()) + b" "
    places = []
    for phrase, label in phrases.items():
        at = word = 0
        for m in re.finditer(b"(?= " + phrase.encode() + b" )", joined):
            word += joined.count(b" ", at, m.start())
            at = m.start()
            places.append((word, label))
    return places


def scan_text(raw: bytes, index: TemplateIndex) -> dict:
    """The scan's result for one text, as a row of ``RESULT``."""
    plain = raw.translate(PLAIN)
    words = plain.split()
    places = phrase_places(plain)
    base = {label for _, label in places}
    notices = [] if index.prefix_words.isdisjoint(words) else index.notices(words)
    found = {label for label, _ in notices}
    starts = [start for start, _ in places]
    return {
        "n_words": len(words), "n_base": len(places),
        "first_word": min(starts, default=None), "last_word": max(starts, default=None),
        "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | found)),
        "score": max((share for _, share in notices), default=1.0 if base else 0.0),
        "n_blocks": len(notices),
    }


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
         threshold: float = THRESHOLD, templates=TEMPLATES) -> DataFrame:
    """One row per row of ``docs``: base phrase places, license labels and the best containment.

    Null texts count as empty and get no labels. ``score`` is the largest share of a template
    found in a notice, 1 if only base phrases were found, else 0. ``n_blocks`` counts the
    notices. Columns besides the two named aren't read.
    """
    small_batches(docs.sparkSession)
    index = TemplateIndex(word_frequencies(docs, text_column, templates), threshold, templates)

    @F.arrow_udf(from_arrow_type(RESULT))
    def licenses(raw: pa.Array) -> pa.Array:
        return pa.array([scan_text(x.as_py(), index) for x in raw], RESULT)

    return docs.select(F.col(id_column), licenses(utf8(text_column)).alias("l")) \
        .select(id_column, "l.*")

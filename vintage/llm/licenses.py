"""Licence notices in texts, found through their rarest words.

Each key phrase is indexed by its two rarest words, as counted over the whole corpus,
with their places in the phrase.  A text is asked for these words only; where both
stand at the right distance, the phrase is compared word by word.  Around each
confirmed phrase the notices that contain it are laid over the text, and the share of
their weight found in place says how complete the notice is.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Mark:
    """A licence: the phrase that must stand in the text, and notices that contain it.

    ``least`` is the share of a notice, weighted by rarity, that must be in place; at 0
    the phrase suffices.
    """

    label: str
    phrase: str
    notices: tuple[str, ...] = ()
    least: float = 0.5


#: Phrases that decide by themselves.
PHRASES = (
    Mark("cc-by", "cc by", ("this work is licensed under cc by 4 0",), 0),
    Mark(
        "gpl",
        "general public license",
        (
            "this work is licensed under the gnu general public license version 3",
            "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
        ),
        0,
    ),
    Mark("reserved", "all rights reserved", (), 0),
)

#: Common licences, by the notices they ask to be shown.
NOTICES = (
    Mark("agpl", "affero general public license", ("under the terms of the gnu affero general public license",)),
    Mark("apache-2.0", "apache license version 2 0", ("licensed under the apache license version 2 0",)),
    Mark(
        "bsd",
        "redistribution and use in source and binary forms",
        ("redistribution and use in source and binary forms with or without modification are permitted",),
    ),
    Mark("cc-by-nc", "cc by nc", ("licensed under cc by nc 4 0",)),
    Mark("cc-by-nd", "cc by nd", ("licensed under cc by nd 4 0",)),
    Mark("cc-by-sa", "cc by sa", ("licensed under cc by sa 4 0",)),
    Mark("cc0", "cc0 1 0", ("cc0 1 0 universal",)),
    Mark("creative-commons", "creative commons", ("licensed under a creative commons attribution 4 0 international license",)),
    Mark(
        "isc",
        "permission to use copy modify and or distribute this software",
        ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",),
    ),
    Mark("lgpl", "lesser general public license", ("under the terms of the gnu lesser general public license",)),
    Mark("mit", "mit license", ("released under the mit license", "licensed under the mit license")),
    Mark(
        "mit",
        "permission is hereby granted free of charge",
        ("permission is hereby granted free of charge to any person obtaining a copy of this software",),
    ),
    Mark("mpl", "mozilla public license", ("subject to the terms of the mozilla public license v 2 0",)),
    Mark("public-domain", "released into the public domain", ("free and unencumbered software released into the public domain",)),
)

#: Lower case for A-Z; blanks for every other ASCII character that is no letter or digit.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words_of(text: bytes | None) -> list[bytes]:
    """Letters, digits and all characters beyond ASCII make words; A-Z become lower case."""
    return (text or b"").translate(_PLAIN).split()


def document_counts(docs: DataFrame, vocabulary: Iterable[bytes]) -> dict[bytes, int]:
    """In how many documents each word of a small ``vocabulary`` occurs."""
    wanted = frozenset(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = dict.fromkeys(wanted, 0)
        for batch in batches:
            for text in batch.column(0):
                for word in wanted.intersection(words_of(text.as_py())):
                    found[word] += 1
        yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long")
    return {bytes(row.word): row.n for row in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


@dataclass
class _Entry:
    """One key phrase in the index."""

    mark: int
    words: list[bytes]
    #: Its two rarest words (one for a phrase of one word), as places in the phrase.
    rare: list[int]
    #: Per notice: weight of each word by its distance from the phrase's first word.
    notices: list[list[tuple[int, bytes, float]]] = field(default_factory=list)


class Index:
    """Key phrases by their rarest words."""

    def __init__(self, marks: tuple[Mark, ...], n_docs: int, counts: dict[bytes, int]) -> None:
        def weight(word: bytes) -> float:
            return math.log((n_docs + 1) / (counts.get(word, 0) + 1)) + 1e-3

        self.marks = marks
        self.entries: dict[bytes, list[_Entry]] = {}
        self.watched: set[bytes] = set()
        for i, mark in enumerate(marks):
            words = words_of(mark.phrase.encode())
            rare = sorted(range(len(words)), key=lambda k: (-weight(words[k]), words[k], k))[:2]
            entry = _Entry(i, words, rare)
            for notice in mark.notices:
                whole = words_of(notice.encode())
                at = next(k for k in range(len(whole)) if whole[k : k + len(words)] == words)
                entry.notices.append([(k - at, word, weight(word)) for k, word in enumerate(whole)])
            self.entries.setdefault(words[rare[0]], []).append(entry)
            self.watched.update(words[k] for k in rare)

    def places(self, words: list[bytes]) -> list[tuple[int, str, float]]:
        """Start, label and share of the notice in place, for every mark found in a text."""
        if self.watched.isdisjoint(words):
            return []
        where: dict[bytes, list[int]] = {}
        for i, word in enumerate(words):
            if word in self.watched:
                where.setdefault(word, []).append(i)
        found = []
        for word in where.keys() & self.entries.keys():
            for entry in self.entries[word]:
                starts = set.intersection(*({i - k for i in where.get(entry.words[k], ())} for k in entry.rare))
                mark = self.marks[entry.mark]
                for start in starts:
                    if start >= 0 and words[start : start + len(entry.words)] == entry.words:
                        share = max((_share(words, start, notice) for notice in entry.notices), default=1.0)
                        if share >= mark.least:
                            found.append((start, mark.label, share))
        return sorted(found)


def _share(words: list[bytes], start: int, notice: list[tuple[int, bytes, float]]) -> float:
    """Weighted share of a notice's words that stand where the notice has them."""
    whole = sum(weight for _, _, weight in notice)
    held = sum(w for k, word, w in notice if 0 <= start + k < len(words) and words[start + k] == word)
    return min(held / whole, 1.0)


def build_index(docs: DataFrame, marks: tuple[Mark, ...] = PHRASES + NOTICES) -> Index:
    """An index whose rare words are the rarest over all of ``docs``."""
    phrases = [text for mark in marks for text in (mark.phrase, *mark.notices)]
    return Index(marks, docs.count(), document_counts(docs, {w for text in phrases for w in words_of(text.encode())}))


def scan(text: Column, index: Index) -> Column:
    """``n_words`` of a text and the ``places`` of marks in it, by start, then label.

    NULL and empty texts have no words and no places.  Copies of a phrase that overlap
    are all found.
    """

    def search(texts: pa.Array) -> pa.Array:
        sizes, places = [], []
        for value in texts:
            words = words_of(value.as_py())
            sizes.append(len(words))
            places.append([{"start": s, "label": label, "share": share} for s, label, share in index.places(words)])
        place = pa.struct([("start", pa.int64()), ("label", pa.string()), ("share", pa.float64())])
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(places, pa.list_(place))], names=["n_words", "places"])

    found = "struct<n_words: long, places: array<struct<start: long, label: string, share: double>>>"
    return F.arrow_udf(search, found)(text.cast("binary"))

"""Runs of words that repeat with a short period, such as a looped sentence.

A run of period q holds the same words q places on, so its two copies overlap by
all but q words.  Lags are taken in classes that double in width.  For each class,
every k-gram as long as the smallest overlap that a run of the class guarantees is
indexed, and each occurrence is paired with the next one in its document.  Such a
k-gram is at least as long as any period of the class, so inside a run the next
occurrence lies exactly one smallest period away: pairs grow with the text, not with
the square of a run, and no run is missed.  Pairs are then extended word by word
along their diagonal; a table of how far each lag has been covered keeps a run from
being extended again from each of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from vintage.llm.word_arrays import portions, split_words

#: A run has at least so many words and so many periods.
MIN_WORDS = 6
MIN_PERIODS = 4
#: Bytes of text that one task searches at a time; a longer text is searched alone.
PORTION = 8 << 20

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _repeated(keys: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A number per place for the keys that occur more than once, -1 elsewhere."""
    codes = pd.factorize(keys)[0]
    again = np.bincount(codes)[codes] > 1 if len(codes) else np.zeros(0, bool)
    out = np.full(size, -1, np.int64)
    out[at[again]] = codes[again]
    return out


def _joined(grams: np.ndarray, shift: int) -> np.ndarray:
    """Numbers of the longer k-grams made of one at a place and one ``shift`` on."""
    at = np.flatnonzero(grams[: max(len(grams) - shift, 0)] >= 0)
    at = at[grams[at + shift] >= 0]
    return _repeated(grams[at] * len(grams) + grams[at + shift], at, len(grams))


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning of two arrays."""
    end, done, step = min(len(a), len(b)), 0, 64
    while done < end:
        stop = min(done + step, end)
        differ = np.flatnonzero(a[done:stop] != b[done:stop])
        if len(differ):
            return done + int(differ[0])
        done, step = stop, step * 2
    return end


def find_runs(
    words: np.ndarray, longest: int, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS
) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in ``words``, by start, then period.

    ``words`` holds one number per word; numbers of different documents differ, and a
    number of its own ends each document.  ``longest`` is the most words of a document.
    ``min_periods`` is at least 3.
    """
    if min_periods < 3:
        raise ValueError("runs of fewer than three periods are not supported")
    found, below, upto = [], 0, 1
    grams, size = _repeated(words, np.arange(len(words)), len(words)), 1
    while min_periods * (below + 1) <= longest and (grams >= 0).any():
        k = min(max(min_words, min_periods * q) - q for q in range(below + 1, upto + 1))
        while 2 * size <= k:
            grams, size = _joined(grams, size), 2 * size
        seeds = _joined(grams, k - size) if k > size else grams
        at = np.flatnonzero(seeds >= 0)
        at = at[np.argsort(seeds[at], kind="stable")]
        paired = seeds[at[1:]] == seeds[at[:-1]]
        place, lag = at[:-1][paired], np.diff(at)[paired]
        within = (lag > below) & (lag <= upto)
        place, lag = place[within], lag[within]
        order = np.lexsort((place, lag))
        place, lag = place[order], lag[order]
        # A pair right behind one of the same lag lies inside what that one covers.
        opens = np.ones(len(place), bool)
        opens[1:] = (np.diff(place) != 1) | (np.diff(lag) != 0)
        covered: dict[int, int] = {}
        for i, q in zip(place[opens].tolist(), lag[opens].tolist()):
            if i < covered.get(q, 0):
                continue
            first = i - _common(words[:i][::-1], words[: i + q][::-1])
            last = i + k + _common(words[i + k :], words[i + k + q :])
            covered[q] = last
            if last + q - first >= max(min_words, min_periods * q):
                found.append((first, last + q - first, q))
        below, upto = upto, 2 * upto
    return sorted(found, key=lambda run: (run[0], run[2]))


def _search(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of each text."""
    words, counts = split_words(texts)
    n_docs, total = len(counts), len(words)
    known = words.dictionary_encode()
    ids = known.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    doc = np.repeat(np.arange(n_docs), counts)
    # One more place behind each document, with a number of its own.
    ends = np.cumsum(counts) + np.arange(n_docs)
    line = np.empty(total + n_docs, np.int64)
    line[np.arange(total) + doc] = doc * max(len(known.dictionary), 1) + ids
    line[ends] = -1 - np.arange(n_docs)
    runs = find_runs(line, int(counts.max(initial=0)))

    starts = ends - counts
    table = np.array(runs, np.int64).reshape(-1, 3)
    owner = np.searchsorted(ends, table[:, 0])
    # Words behind the first period of a run are dropped: mark where such stretches open and close.
    change = np.zeros(len(line) + 1, np.int64)
    np.add.at(change, table[:, 0] + table[:, 2], 1)
    np.add.at(change, table[:, 0] + table[:, 1], -1)
    kept = np.cumsum(change)[np.arange(total) + doc] == 0
    offsets = np.concatenate([[0], np.cumsum(np.bincount(doc[kept], minlength=n_docs))]).astype(np.int32)
    rest = pa.ListArray.from_arrays(pa.array(offsets), words if kept.all() else words.filter(pa.array(kept)))
    fields = [pa.array(table[:, 0] - starts[owner]), pa.array(table[:, 1]), pa.array(table[:, 2])]
    per_doc = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n_docs))]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(per_doc), pa.StructArray.from_arrays(fields, fields=list(_RUN)))
    return lists, pc.binary_join(rest, " ")


def with_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` for every ``text``; columns of these names are replaced.

    ``runs`` lists each stretch of at least ``MIN_WORDS`` words and ``MIN_PERIODS``
    periods that no neighbouring word extends: its first word (from 0), length and
    smallest period, by start, then period.  ``collapsed`` is the text with only the
    first period of each run, its words joined by one blank.  NULL, empty and blank
    texts have no runs and an empty ``collapsed``.
    """
    docs = docs.drop("runs", "collapsed")
    place = docs.columns.index("text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in portions(batch.column(place), PORTION):
                rows = batch.slice(start, len(texts))
                start += len(texts)
                runs, collapsed = _search(texts)
                yield pa.RecordBatch.from_arrays([*rows.columns, runs, collapsed], names=[*rows.schema.names, "runs", "collapsed"])

    added = StructType.fromDDL("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return docs.mapInArrow(search, StructType(docs.schema.fields + added.fields))

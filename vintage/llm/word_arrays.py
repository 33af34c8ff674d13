"""Words of whole Arrow batches, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and the number of words of each text.

    Words are runs of characters other than ASCII white space; NULL has none.
    """
    parts = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    words = parts.flatten()
    counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
    filled = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    if not filled.all():  # a text without words splits into one empty word
        counts[np.repeat(np.arange(len(counts)), counts)[~filled]] = 0
        words = words.filter(pa.array(filled))
    return words, counts


def portions(texts: pa.Array, most_bytes: int) -> Iterator[pa.Array]:
    """``texts`` in slices of about ``most_bytes``; a longer text has its own slice."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, before + most_bytes, side="right")), start + 1)
        yield texts.slice(start, stop - start)
        start = stop

"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space, in order; none for NULL.

    One literal blank as separator spares the split its regular expression.
    """
    blanks = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(blanks, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often and
    however deep inside other lambdas ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]


def windows(tokens: Column, length: int, item: Callable[..., Column]) -> Column:
    """``item(word, next word, ...)`` for every run of ``length`` neighbouring words.
    ``tokens`` must be a lambda variable or a stored column."""
    starts = F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - (length - 1), F.lit(0)))
    return F.transform(starts, lambda word, i: item(word, *(F.get(tokens, i + k) for k in range(1, length))))


def word_count(text: Column) -> Column:
    """Number of words, without building them: each becomes one letter."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+$", "")
    return F.length(F.regexp_replace(plain, r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++", "w")).cast("long")

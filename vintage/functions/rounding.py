"""Exact means and sums, rounded half away from zero.

A floating-point ``round(avg(x), n)`` depends on summation order, so it changes
with partitioning.  These aggregates sum each value exactly as the decimal it
prints as (``9.6`` is exactly 9.6) and round once per group.

NULLs are skipped and an all-NULL group gives NULL.  NaN and infinities count as in
a floating-point aggregate: one of them decides the result.  A finite value or a
total of 1e20 or more does not fit and fails the query, in any ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

EXACT = DecimalType(38, 18)
COUNT = DecimalType(19, 0)


def _must_fit(value: Column, expected: Column, what: str) -> Column:
    """``value``, or an error where it is NULL although a number is expected."""
    error = F.raise_error(F.lit(f"{what} of 1e20 or more cannot be summed exactly")).cast(EXACT)
    return F.coalesce(value, F.when(expected, error))


def exact_value(finite: Column) -> Column:
    """A finite double as the decimal it prints as; NULL stays NULL."""
    return _must_fit(finite.try_cast(EXACT), finite.isNotNull(), "a value")


def exact_result(total: Column, count: Column, places: int, mean: bool) -> Column:
    """An exact total, or the mean of ``count`` values, rounded half away from zero."""
    return F.round(total / count.cast(COUNT) if mean else total, places).cast("double")


def _aggregate(x: Column | str, places: int, mean: bool) -> Column:
    x = F.col(x) if isinstance(x, str) else x
    special = F.isnan(x) | (F.abs(x) == float("inf"))
    finite = F.when(~special, x)
    count = F.count(finite)
    total = F.try_sum(exact_value(finite))
    total = _must_fit(total, count > 0, "a total")
    return F.coalesce(F.sum(F.when(special, x)), exact_result(total, count, places, mean))


def exact_mean(x: Column | str, places: int) -> Column:
    return _aggregate(x, places, mean=True)


def exact_sum(x: Column | str, places: int) -> Column:
    return _aggregate(x, places, mean=False)

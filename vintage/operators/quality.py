"""Data-quality gates.

A gate report is a DataFrame ``(check, observed, total, passed)``, computed in as
few passes as possible: one aggregate for all row-level counts and one grouping
for key uniqueness.  ``enforce`` is the separate call that raises when any check
failed; every check is reported, not only the first failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintage.functions.payload import is_valid_json

REPORT_SCHEMA = "check string, observed bigint, total bigint, passed boolean"


class QualityGateError(RuntimeError):
    """Raised by ``enforce`` with the failed checks."""


def _report(counts: DataFrame, checks: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """``counts`` has one row with a ``total`` column and one column per check;
    ``checks`` lists (name, column, passed expression over observed/total)."""
    rows = [
        F.struct(
            F.lit(name).alias("check"),
            F.col(col).cast("bigint").alias("observed"),
            F.col("total").cast("bigint").alias("total"),
            passed.alias("passed"),
        )
        for name, col, passed in checks
    ]
    return counts.select(F.inline(F.array(*rows)))


def _is_zero(col: str) -> Column:
    return F.col(col) == 0


def out_of_range(x: Column, low: float = -90.0, high: float = 60.0) -> Column:
    """NaN or outside [low, high]; NULL is not out of range."""
    return F.coalesce(F.isnan(x) | ~x.between(low, high), F.lit(False))


def unique_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``dup_keys``, the key groups (NULLs grouping together) of more
    than one row, and ``total``, the row count.  Partial aggregation collapses
    repeats of a hot key before the shuffle."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
            F.count_if(F.col("n") > 1).alias("dup_keys"),
        )
    )


def silver_checks(
    silver: DataFrame,
    keys: Sequence[str] = ("city", "obs_time"),
    temperature: str = "temperature_c",
    max_null_share: float = 0.05,
    low: float = -90.0,
    high: float = 60.0,
) -> DataFrame:
    """Gates on a silver table: not_empty, unique_key, null_key,
    null_temperature (share strictly under ``max_null_share``) and
    temperature_range (NaN or outside [low, high]; NULL passes)."""
    t = F.col(temperature)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    row_counts = silver.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(null_key).alias("null_key"),
        F.count_if(t.isNull()).alias("null_temperature"),
        F.count_if(out_of_range(t, low, high)).alias("temperature_range"),
    )
    base = _report(
        row_counts,
        [
            ("not_empty", "total", F.col("total") > 0),
            ("null_key", "null_key", _is_zero("null_key")),
            (
                "null_temperature",
                "null_temperature",
                F.coalesce(F.try_divide(F.col("null_temperature"), F.col("total")) < max_null_share, F.lit(True)),
            ),
            ("temperature_range", "temperature_range", _is_zero("temperature_range")),
        ],
    )
    unique = _report(unique_key_violations(silver, keys), [("unique_key", "dup_keys", _is_zero("dup_keys"))])
    return base.unionByName(unique)


def gold_checks(gold: DataFrame, max_readings: int = 24) -> DataFrame:
    """Gates on a gold table: not_empty and no city-day over ``max_readings``."""
    counts = gold.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("readings") > max_readings).alias("too_many"),
    )
    return _report(
        counts,
        [
            ("not_empty", "total", F.col("total") > 0),
            (f"max_{max_readings}_readings", "too_many", _is_zero("too_many")),
        ],
    )


def write_constraint_violation(
    city: Column, obs_time: Column, payload: Column, max_city_chars: int = 64
) -> Column:
    """The first staging write constraint a row breaks, or NULL: 'null key',
    'city too long' (Unicode code points), 'null payload', 'invalid json'.
    Valid JSON that is not an object (null, an array) passes."""
    return (
        F.when(city.isNull() | obs_time.isNull(), F.lit("null key"))
        .when(F.char_length(city) > max_city_chars, F.lit("city too long"))
        .when(payload.isNull(), F.lit("null payload"))
        .when(~is_valid_json(payload), F.lit("invalid json"))
    )


def constraint_checks(df: DataFrame, max_city_chars: int = 64) -> DataFrame:
    """One gate, write_constraints: rows the staging table would reject."""
    bad = write_constraint_violation(F.col("city"), F.col("obs_time"), F.col("payload"), max_city_chars)
    counts = df.agg(F.count(F.lit(1)).alias("total"), F.count_if(bad.isNotNull()).alias("bad"))
    return _report(counts, [("write_constraints", "bad", _is_zero("bad"))])


def enforce(report: DataFrame) -> DataFrame:
    """Raise ``QualityGateError`` if any check failed; return the report otherwise.
    Only the report (a handful of rows) reaches the Spark driver."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = ", ".join(f"{r['check']} (observed {r['observed']} of {r['total']})" for r in failed)
        raise QualityGateError(f"quality gates failed: {detail}")
    return report

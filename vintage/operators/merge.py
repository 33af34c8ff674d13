"""Keyed merges.  None of them deletes: a row found only in the target survives.

``merge_newer``      version-guarded merge: a source row replaces a target row,
                     as a whole row, only when its version is strictly newer.
``merge_outcomes``   the same join, reporting what the merge would do per row.
``upsert_changed``   change-aware upsert: the source wins on every value, and the
                     change stamp moves only where a value differs (NULL-safely).

Rows with a NULL key can never match, so they bypass the join (target rows are
kept, source rows inserted); this keeps them out of the single join partition
that NULL keys would otherwise share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def _split_null_keys(target: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    return target.filter(~_any_null(keys)), target.filter(_any_null(keys))


def _keyed_structs(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return df.select(*keys, F.struct(*[F.col(c) for c in df.columns]).alias(name))


def _joined(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    t = _keyed_structs(target, keys, "_t")
    s = _keyed_structs(source.filter(~_any_null(keys)), keys, "_s")
    return t.join(s, on=list(keys), how="full")


def merge_newer(target: DataFrame, source: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Merge ``source`` (at most one row per key) into ``target``.

    A target row whose non-NULL key equals a source key is replaced when its
    version is non-NULL and strictly smaller than the source's; otherwise it
    stays.  Source keys with no target row are inserted; a NULL key matches
    nothing, so such a source row is inserted on every run.  Unmatched target
    rows, NULL keys and whole repeats included, stay.  NULL values in a winning
    source row overwrite.  Merging the same source twice changes nothing for
    complete keys.
    """
    cols = target.columns
    keyed, null_keyed = _split_null_keys(target, keys)
    source = source.select(*cols)
    j = _joined(keyed, source, keys)
    t_ver, s_ver = F.col(f"_t.{version}"), F.col(f"_s.{version}")
    take_source = F.col("_s").isNotNull() & (
        F.col("_t").isNull() | (t_ver.isNotNull() & (s_ver > t_ver))
    )
    merged = j.select(F.when(take_source, F.col("_s")).otherwise(F.col("_t")).alias("_r")).select(
        *[F.col(f"_r.{c}").alias(c) for c in cols]
    )
    return merged.unionByName(null_keyed).unionByName(source.filter(_any_null(keys)))


def merge_outcomes(target: DataFrame, source: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Per row of the merge: ``outcome`` is inserted, updated, stale or untouched,
    with the key columns.  NULL-key target rows are untouched."""
    cols = target.columns
    keyed, null_keyed = _split_null_keys(target, keys)
    j = _joined(keyed, source.select(*cols), keys)
    t_ver, s_ver = F.col(f"_t.{version}"), F.col(f"_s.{version}")
    outcome = (
        F.when(F.col("_t").isNull(), F.lit("inserted"))
        .when(F.col("_s").isNull(), F.lit("untouched"))
        .when(t_ver.isNotNull() & (s_ver > t_ver), F.lit("updated"))
        .otherwise(F.lit("stale"))
    )
    return (
        j.select(*keys, outcome.alias("outcome"))
        .unionByName(null_keyed.select(*keys, F.lit("untouched").alias("outcome")))
        .unionByName(source.filter(_any_null(keys)).select(*keys, F.lit("inserted").alias("outcome")))
    )


def upsert_changed(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    stamp: str,
    run_ts: Column,
    compare: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``keys``.

    A source key absent from the target is inserted with ``stamp = run_ts``.  A
    matched key takes every column in ``values`` from the source, and its stamp
    becomes ``run_ts`` only if some column in ``compare`` (default ``values``)
    differs NULL-safely; otherwise the stamp stays.  Target-only keys are kept.
    ``compare`` may name derived columns present on both sides, such as parsed
    payload fields, so that formatting differences do not count as changes.
    """
    compare = list(compare or values)
    out_cols = [*keys, *values, stamp]
    keyed, null_keyed = _split_null_keys(target, keys)
    carried = list(dict.fromkeys([*values, *compare]))
    t = keyed.select(*keys, F.struct(*carried, stamp).alias("_t"))
    s = source.select(*keys, F.struct(*carried).alias("_s"))
    j = t.join(s, on=list(keys), how="full")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(f"_t.{c}").eqNullSafe(F.col(f"_s.{c}"))
    new_stamp = (
        F.when(F.col("_s").isNull(), F.col(f"_t.{stamp}"))
        .when(F.col("_t").isNull(), run_ts)
        .when(same, F.col(f"_t.{stamp}"))
        .otherwise(run_ts)
    )
    picked = [
        F.when(F.col("_s").isNotNull(), F.col(f"_s.{c}")).otherwise(F.col(f"_t.{c}")).alias(c)
        for c in values
    ]
    result = j.select(*keys, *picked, new_stamp.cast(keyed.schema[stamp].dataType).alias(stamp))
    return result.unionByName(null_keyed.select(*out_cols))

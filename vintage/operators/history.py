"""Replaying a sequence of upserts per key, split within a key.

Applying versions one after another, where a version replaces the values and moves the
change stamp only if some value differs, ends with
* the values (and any carried columns) of the last version, and
* the stamp of the first version in the final unbroken run of versions whose values equal
  the final ones (NULL-safely, NaN equal to NaN).

The versions of a key are cut into consecutive parts, which separate tasks reduce to one
row each: the part's last version, the stamp that opened its final run, and whether that
run fills the part.  Neighbouring parts combine by these rows alone, so a key that holds a
third of all versions is spread over as many tasks as it has parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_hour(at: str) -> Column:
    """Cuts versions ordered by a time into those of the same hour; NULL comes first."""
    return F.struct(F.col(at).cast("date").alias("day"), F.hour(at).alias("hour"))


def replay_upserts(
    versions: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    stamp: str,
    carry: Sequence[str] = (),
    part: Column | None = None,
) -> DataFrame:
    """Final row per key after applying ``versions`` in ``order``.

    Returns ``keys``, ``values``, ``carry`` (taken from the last version) and ``stamp``
    (from the first version of the final run of equal values).  ``order`` must be unique
    within a key.  ``part`` must never fall along the order; without it a key stays whole.
    """
    keys, values, carry = list(keys), list(values), list(carry)
    v = versions.select(
        *keys,
        F.struct(F.lit(0) if part is None else part).alias("_part"),
        F.struct(*order).alias("_pos"),
        F.struct(*values).alias("_values"),
        F.struct(F.lit(0).alias("_"), *carry).alias("_carry"),
        F.col(stamp).alias("_stamp"),
    )
    before = F.lag("_values").over(Window.partitionBy(*keys, "_part").orderBy("_pos"))
    v = v.withColumn("_opens", ~before.eqNullSafe(F.col("_values")))
    parts = v.groupBy(*keys, "_part").agg(
        F.max_by(F.struct("_values", "_carry"), "_pos").alias("_last"),
        F.max_by(F.struct("_stamp"), F.when(F.col("_opens"), F.col("_pos"))).alias("_since"),
        (F.count_if("_opens") == 1).alias("_even"),
    )
    earlier = F.lag("_last._values").over(Window.partitionBy(*keys).orderBy("_part"))
    goes_on = F.col("_even") & earlier.eqNullSafe(F.col("_last._values"))
    parts = parts.withColumn("_goes_on", goes_on)
    final = parts.groupBy(*keys).agg(
        F.max_by("_last", "_part").alias("_last"),
        F.max_by("_since", F.when(~F.col("_goes_on"), F.col("_part"))).alias("_since"),
    )
    return final.select(
        *keys,
        *[F.col(f"_last._values.{c}") for c in values],
        *[F.col(f"_last._carry.{c}") for c in carry],
        F.col("_since._stamp").alias(stamp),
    )

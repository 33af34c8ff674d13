"""Validity periods: when each set of values of a reading was the current one."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.functions.payload import with_metrics
from vintage.operators.dedup import newest_per_key
from vintage.schemas import READING_KEY, SILVER_METRICS
from vintage.sources.tables import materialize, new_work_dir

#: Versions from which on a reading is spread over tasks.
MANY = 100_000


def with_neighbour(rows: DataFrame, keys: Sequence[str], at: str, values: Sequence[str] = (), after: bool = False) -> DataFrame:
    """``rows`` with ``_near``: ``at`` and ``values`` of the same key's row before it
    (or after it) in order of ``at``, NULL where there is none.

    ``at`` is a stamp that does not repeat within a key.  A key's rows are split by
    the hour of their stamp; the first row of an hour finds its neighbour among one
    summary row per key and hour.  A key with very many rows so spreads over tasks.
    """
    row = F.struct(at, *values)
    step, edge = (F.lead, F.min) if after else (F.lag, F.max)
    split = rows.withColumn("_hour", F.struct(F.col(at).cast("date").alias("day"), F.hour(at).alias("hour")))
    within = Window.partitionBy(*keys, "_hour").orderBy(at)
    across = Window.partitionBy(*keys).orderBy("_hour")
    hours = split.groupBy(*keys, "_hour").agg(edge(row).alias("_edge"))
    beyond = hours.select(
        *(F.col(k).alias(f"_of_{k}") for k in [*keys, "_hour"]), step("_edge").over(across).alias("_beyond")
    )
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in [*keys, "_hour"]))
    found = split.withColumn("_within", step(row).over(within)).join(beyond, same, "left")
    return found.select(*rows.columns, F.coalesce("_within", "_beyond").alias("_near"))


def _unchanged(before: str) -> Column:
    return reduce(and_, (F.col(m).eqNullSafe(F.col(f"{before}.{m}")) for m in SILVER_METRICS))


def _periods(versions: DataFrame) -> DataFrame:
    """Periods of readings that each have few enough versions for one task."""
    order = Window.partitionBy(*READING_KEY)
    previous = versions.withColumn("_near", F.lag(F.struct(*SILVER_METRICS)).over(order.orderBy("ingested_at")))
    starts = previous.where(F.col("_near").isNull() | ~_unchanged("_near")).drop("_near")
    starts = starts.withColumnRenamed("ingested_at", "valid_from")
    return starts.withColumn("valid_to", F.lead("valid_from").over(order.orderBy("valid_from")))


def _split_periods(versions: DataFrame, folder: str) -> DataFrame:
    """The same for readings with very many versions, each spread over tasks."""
    previous = with_neighbour(versions, READING_KEY, "ingested_at", SILVER_METRICS)
    starts = previous.where(F.col("_near").isNull() | ~_unchanged("_near")).drop("_near")
    starts = materialize(starts.withColumnRenamed("ingested_at", "valid_from"), f"{folder}/starts")
    following = with_neighbour(starts, READING_KEY, "valid_from", after=True)
    return following.select(*starts.columns, F.col("_near.valid_from").alias("valid_to"))


def reading_periods(landed: DataFrame) -> DataFrame:
    """One row per reading and period in which its four values did not change.

    ``valid_from`` is the stamp of the period's first version, ``valid_to`` the
    start of the reading's next period (NULL for the current one).  Of versions with
    the same stamp the greatest payload text counts.  NULL equals NULL and NaN equals
    NaN.  Versions without a stamp were never current and are left out.
    """
    spark = landed.sparkSession
    folder = new_work_dir(spark, "periods")
    stamped = landed.select(*READING_KEY, "ingested_at", "payload").where("ingested_at IS NOT NULL")
    versions = with_metrics(newest_per_key(stamped, [*READING_KEY, "ingested_at"], "payload"))
    versions = materialize(versions.select(*READING_KEY, *SILVER_METRICS, "ingested_at"), f"{folder}/versions", spark)
    many = versions.groupBy(*(F.col(k).alias(f"_of_{k}") for k in READING_KEY)).count().where(F.col("count") > MANY)
    many = materialize(many.drop("count"), f"{folder}/many", spark)
    if many.isEmpty():
        return _periods(versions)
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in READING_KEY))
    split = _split_periods(versions.join(many, same, "left_semi"), folder)
    return _periods(versions.join(many, same, "left_anti")).unionByName(split)

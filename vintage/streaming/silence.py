"""Stations that have gone silent, seen while landing files arrive.

Per station only its active spells are kept: stretches of arrivals without a silence
inside.  A new stamp can extend a spell, join two or start one, wherever it falls in
time, so late files correct earlier silences, and the order of the files has no effect.
A station has at most one row per silence, however often it reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from vintage.functions.timeparse import hours_between, micros_between, ntz
from vintage.sources.tables import read_or_empty
from vintage.streaming.batches import for_new_files

SPELLS = StructType([StructField("city", StringType()), StructField("first", TimestampNTZType()), StructField("last", TimestampNTZType())])
ALARMS = StructType([StructField("city", StringType()), StructField("silent_from", TimestampNTZType()), StructField("noticed_at", TimestampNTZType())])


def _longer(start: Column, end: Column, silence: dt.timedelta) -> Column:
    return micros_between(start, end) > silence // dt.timedelta(microseconds=1)


def join_spells(spells: DataFrame, silence: dt.timedelta) -> DataFrame:
    """Spells of a station that are no more than ``silence`` apart, made one."""
    before = Window.partitionBy("city").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(_longer(F.max("last").over(before), F.col("first"), silence), F.lit(True))
    upto = Window.partitionBy("city").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = spells.withColumn("_opens", opens.cast("int")).withColumn("_spell", F.sum("_opens").over(upto))
    return numbered.groupBy("city", "_spell").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_spell")


def arrivals(rows: DataFrame, silence: dt.timedelta) -> DataFrame:
    """The spells in a batch of rows.  Stamps within one stretch as long as a silence belong
    together, so every task first reduces a station to one row per stretch."""
    stretch = F.floor(micros_between(ntz(dt.datetime(1970, 1, 1)), F.col("ingested_at")) / (silence // dt.timedelta(microseconds=1)))
    rows = rows.where(F.col("city").isNotNull() & F.col("ingested_at").isNotNull())
    short = rows.groupBy("city", stretch.alias("_stretch")).agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"))
    return join_spells(short.drop("_stretch"), silence)


def _newest(spells: DataFrame) -> Column:
    newest = spells.agg(F.max("last")).first()[0]
    return F.lit(None).cast("timestamp_ntz") if newest is None else ntz(newest)


def silences(spells: DataFrame, silence: dt.timedelta) -> DataFrame:
    """Per city and silence: ``silent_from``, ``resumed_at`` (NULL while it lasts) and
    ``silent_hours``, up to the newest stamp of any station if it lasts."""
    after = F.lead("first").over(Window.partitionBy("city").orderBy("first"))
    found = spells.select("city", F.col("last").alias("silent_from"), after.alias("resumed_at"))
    end = F.coalesce("resumed_at", _newest(spells))
    found = found.where(_longer(F.col("silent_from"), end, silence))
    return found.select("city", "silent_from", "resumed_at", hours_between(F.col("silent_from"), end).alias("silent_hours"))


def watch(
    spark: SparkSession,
    landing: str,
    root: str,
    silence: dt.timedelta = dt.timedelta(hours=36),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in new files under ``landing`` and return every silence so far.

    After each micro-batch, stations that are silent at its newest stamp are added to
    ``<root>/alarms``, each silence once, also over restarts.
    """

    def take(rows: DataFrame, batch: int) -> None:
        known = _state_before(spark, root, batch)
        # Each micro-batch leaves a state of its own, so that a repeated one starts from
        # the same state again.
        joined = join_spells(known.unionByName(arrivals(rows, silence)), silence)
        joined.write.mode("overwrite").parquet(f"{root}/spells/batch={batch}")
        spells = _state_before(spark, root, batch + 1)
        lasting = silences(spells, silence).where("resumed_at IS NULL").select("city", "silent_from")
        told = read_or_empty(spark, f"{root}/alarms", _with_batch(ALARMS)).where(F.col("batch") < batch)
        new = lasting.join(told, ["city", "silent_from"], "left_anti").withColumn("noticed_at", _newest(spells))
        new.write.mode("overwrite").parquet(f"{root}/alarms/batch={batch}")

    for_new_files(spark, landing, f"{root}/checkpoint", take, max_files_per_trigger)
    return silences(_state_before(spark, root), silence)


def _with_batch(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("batch", LongType())])


def _state_before(spark: SparkSession, root: str, batch: int | None = None) -> DataFrame:
    """The spells that the last micro-batch, or the last one before ``batch``, left."""
    kept = read_or_empty(spark, f"{root}/spells", _with_batch(SPELLS))
    if batch is not None:
        kept = kept.where(F.col("batch") < batch)
    last = kept.agg(F.max("batch")).first()[0]
    return kept.where(F.col("batch") == F.lit(last)).select(*SPELLS.fieldNames())

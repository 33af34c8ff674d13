"""Keeping silver and gold current from the landing-file stream.

Each micro-batch (``foreachBatch``) adds its newest row per reading to the state table,
where a stored row gives way only to a greater ``(ingested_at, payload)`` pair, so batch
boundaries do not change the result and a re-run of a failed batch changes nothing.  With
a gold path, the rollup rows of the station-days that the batch touches are recomputed
from the state and replace those in gold.  Both tables are kept in parts, so a micro-batch
writes what it touches and leaves all else as it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vintage.functions.payload import with_metrics
from vintage.operators.rollup import daily_rollup
from vintage.schemas import GOLD, LANDING, READING_KEY, SERVING_KEY, SILVER
from vintage.sources.parts import Parts
from vintage.sources.tables import materialize
from vintage.streaming.ingest import landing_stream

#: The number of the state's change that a gold row was computed after.
CHANGE = "_change"


def _state(spark: SparkSession, path: str) -> Parts:
    return Parts(spark, path, LANDING, READING_KEY, "ingested_at", ["payload"])


def _gold(spark: SparkSession, path: str) -> Parts:
    return Parts(spark, path, StructType([*GOLD.fields, StructField(CHANGE, LongType())]), SERVING_KEY, CHANGE)


def merge_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    state_path: str,
    gold_path: str | None = None,
    run: str = "run",
) -> None:
    """Merge one micro-batch into the state table (and refresh gold)."""
    state = _state(spark, state_path)
    change, newest = state.add(batch, batch.count())
    if gold_path is None:
        return
    day = F.col("obs_time").cast("date")
    # Written out, so that Spark knows how small it is and need not shuffle the state.
    touched = newest.select(F.col("city").alias("_city"), day.alias("_day")).distinct()
    touched = materialize(touched, f"{state_path}.touched/{run}/{batch_id}-{change}", spark)
    same_day = F.col("city").eqNullSafe(F.col("_city")) & day.eqNullSafe(F.col("_day"))
    readings = state.newest(state.rows().join(touched, same_day, "left_semi"))
    _gold(spark, gold_path).add(daily_rollup(with_metrics(readings)).withColumn(CHANGE, F.lit(change).cast("long")))


def stream_merge(
    spark: SparkSession,
    landing_dir: str,
    state_path: str,
    checkpoint_dir: str,
    gold_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the stream over every unseen landing file, then stop."""
    stream = landing_stream(spark, landing_dir, checkpoint_dir, max_files_per_trigger=max_files_per_trigger)
    run = uuid.uuid4().hex[:12]
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: merge_batch(spark, df, bid, state_path, gold_path, run))
        .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/state")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_state_silver(spark: SparkSession, state_path: str) -> DataFrame:
    """The typed silver rows of a state table."""
    return with_metrics(_state(spark, state_path).read()).select(*SILVER.fieldNames())


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    return _gold(spark, gold_path).read().select(*GOLD.fieldNames())

"""Running a function on each new part of a landing table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def for_new_files(
    spark: SparkSession,
    path: str,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
) -> None:
    """Call ``handle(rows, batch)`` for the Parquet files under ``path`` that no earlier call
    with this ``checkpoint`` has handled, then stop.

    A micro-batch that a crash interrupted comes again with the same rows and number, so
    ``handle`` must replace what it wrote for that number.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = reader.parquet(path).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()

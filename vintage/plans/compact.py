"""Compaction of bronze: few files and no repeated rows, with every version kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.sources import snapshots

VERSION = ["city", "obs_time", "payload", "ingested_at"]


def compact_bronze(bronze: DataFrame, root: str) -> DataFrame:
    """Write ``bronze`` without repeats as the next snapshot under ``root``.

    Of equal versions the least ``_source_file`` stays.  Readers see the old table
    until the new snapshot is complete.  The rebalance lets Spark choose files of
    the advised size instead of one per shuffle partition.  The ingest stream
    remembers its landing files in its own checkpoint, so none is loaded again.
    """
    # Rows are dealt out before they are sorted, so no task sorts a whole input split.
    distinct = bronze.repartition(*VERSION).groupBy(*VERSION).agg(F.min("_source_file").alias("_source_file"))
    return snapshots.commit(distinct.hint("rebalance"), root)

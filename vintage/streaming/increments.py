"""What bronze gained since silver last took from it.

Bronze only grows, so silver need not compare all of it on every run.  A stream over
the bronze folder keeps, in its checkpoint, which bronze files it has read.  It turns
the new ones into one small table per micro-batch: the newest version of each reading
in them.  The merge takes the tables that no successful merge has taken before.  A run
stopped by a failed gate leaves its table for the next run, where a later correction
can outrank the bad reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vintage.operators.dedup import latest_readings, newest_per_key
from vintage.schemas import LANDING, READING_KEY
from vintage.sources import snapshots

_TAKEN = StructType([StructField("last_batch", LongType())])
_BATCHES = StructType([*LANDING.fields, StructField("batch", LongType())])


class Increments:
    """The tables of new readings kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def read(self, bronze: str) -> None:
        """Put the readings of every bronze file not read before into a table of their own."""

        def keep(rows: DataFrame, batch: int) -> None:
            # A repeated micro-batch has the same number and replaces what it left.
            newest = newest_per_key(rows, READING_KEY, "ingested_at", ["payload"])
            newest.write.mode("overwrite").parquet(f"{self.root}/tables/batch={batch}")

        stream = self.spark.readStream.schema(LANDING).parquet(bronze)
        query = stream.writeStream.foreachBatch(keep).option("checkpointLocation", f"{self.root}/checkpoint")
        query.trigger(availableNow=True).start().awaitTermination()

    def pending(self) -> tuple[DataFrame, int]:
        """Typed newest version of each reading that no merge has taken, and the number
        to ``take`` once they are merged."""
        taken = snapshots.current(self.spark, f"{self.root}/taken", _TAKEN).agg(F.max("last_batch")).first()[0]
        taken = -1 if taken is None else taken
        tables = self.spark.read.schema(_BATCHES).parquet(f"{self.root}/tables").where(F.col("batch") > taken)
        last = tables.agg(F.max("batch")).first()[0]
        return latest_readings(tables), taken if last is None else last

    def take(self, last: int) -> None:
        """Record that all tables up to ``last`` are merged."""
        snapshots.commit(self.spark.createDataFrame([(last,)], _TAKEN), f"{self.root}/taken")

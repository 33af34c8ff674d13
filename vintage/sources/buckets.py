"""Keyed tables split by day and by a hash of the station.

A change reads and rewrites only the buckets that it touches; all other files stay as they
are.  The buckets are Parquet partitions replaced by a dynamic partition overwrite, which
is not atomic over several of them: after a crash the same change is made again, which is
safe for upserts.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from vintage.sources.tables import materialize, new_work_dir, read_or_empty

DAY, BUCKET = "_day", "_bucket"


class Buckets:
    """The table at ``path``, split by the date of column ``day`` and ``count`` hashes of
    ``city``.  ``count`` is fixed for the life of a table."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, day: str, count: int = 1) -> None:
        self.spark, self.path, self.schema, self.day, self.count = spark, path, schema, day, count

    def read(self, only: Column | None = None) -> DataFrame:
        """All rows, or those of the buckets chosen by ``only``; none while there is no table."""
        kept = StructType([*self.schema.fields, StructField(DAY, DateType()), StructField(BUCKET, IntegerType())])
        rows = read_or_empty(self.spark, self.path, kept)
        return (rows if only is None else rows.where(only)).select(*self.schema.fieldNames())

    def _placed(self, rows: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64("city"), F.lit(self.count)).cast("int")
        return rows.withColumn(DAY, F.col(self.day).cast("date")).withColumn(BUCKET, bucket)

    def touched_by(self, rows: DataFrame) -> Column:
        """Which buckets ``rows`` fall into, as literals that prune partitions.  Only days and
        bucket numbers reach the Spark driver."""
        days = defaultdict(list)
        for day, bucket in self._placed(rows).select(DAY, BUCKET).distinct().collect():
            days[day].append(bucket)
        alike = defaultdict(list)
        for day, buckets in days.items():
            alike[tuple(sorted(buckets))].append(day)
        chosen = F.lit(False)
        for buckets, same in alike.items():
            known = F.coalesce(F.col(DAY).isin([d for d in same if d is not None]), F.lit(False))
            chosen = chosen | ((known | F.col(DAY).isNull() if None in same else known) & F.col(BUCKET).isin(*buckets))
        return chosen

    def placed_in(self, rows: DataFrame, only: Column) -> DataFrame:
        """Those of ``rows`` that belong to the buckets chosen by ``only``."""
        return self._placed(rows).where(only).select(*rows.columns)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the whole content of every bucket they fall into; returns the table."""
        # The rows may come from this table, so they are written elsewhere first.
        pending = materialize(self._placed(rows.select(*self.schema.fieldNames())), f"{new_work_dir(self.spark, 'buckets')}/rows", self.spark)
        writer = pending.hint("rebalance", DAY, BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(DAY, BUCKET).parquet(self.path)
        return self.read()

"""How long versions wait in staging before an export takes them.

Each micro-batch adds a small table: rows per landing file and arrival stamp.  These
counts can be summed over micro-batches in any order, and percentiles read from the sums
are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintage.functions.timeparse import micros_between
from vintage.streaming.batches import for_new_files


def batch_time(landing_file: Column) -> Column:
    """The run time in the name of a landing file, or NULL."""
    label = F.regexp_extract(landing_file, r"batch_(.*)\.parquet", 1)
    iso = F.regexp_replace(label, r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})$", "$1-$2-$3T$4:$5:$6")
    return F.when(label.rlike(r"^\d{8}T\d{6}$"), iso.try_cast("timestamp_ntz"))


def count_stamps(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count the stamps in new files under ``landing``; returns all counts kept under
    ``root``: ``landing_file``, ``ingested_at``, ``rows``."""

    def keep(rows: DataFrame, batch: int) -> None:
        counts = rows.groupBy("landing_file", "ingested_at").agg(F.count(F.lit(1)).alias("rows"))
        counts.write.mode("overwrite").parquet(f"{root}/counts/batch={batch}")

    for_new_files(spark, landing, f"{root}/checkpoint", keep, max_files_per_trigger)
    return spark.read.parquet(f"{root}/counts").drop("batch")


def export_lags(counts: DataFrame) -> DataFrame:
    """Per landing file: its time, rows, rows stamped after that time, and the median,
    95th percentile and maximum of the seconds from stamp to file."""
    at = batch_time(F.col("landing_file"))
    delays = counts.groupBy("landing_file", "ingested_at").agg(F.sum("rows").alias("rows"))
    delays = delays.withColumn("batch_at", at).withColumn("delay", micros_between(F.col("ingested_at"), F.col("batch_at")))
    file = Window.partitionBy("landing_file")
    known = F.when(F.col("delay").isNotNull(), F.col("rows"))
    delays = delays.withColumn("all", F.sum(known).over(file)).withColumn("upto", F.sum(known).over(file.orderBy("delay")))

    def seconds(delay: Column) -> Column:
        return delay / F.lit(1e6)

    def percentile(share: int) -> Column:
        return seconds(F.min(F.when(100 * F.col("upto") >= share * F.col("all"), F.col("delay"))))

    return delays.groupBy("landing_file").agg(
        F.first("batch_at").alias("batch_at"),
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("delay") < 0, F.col("rows"))), F.lit(0)).alias("early"),
        percentile(50).alias("p50_delay_s"),
        percentile(95).alias("p95_delay_s"),
        seconds(F.max("delay")).alias("max_delay_s"),
    )

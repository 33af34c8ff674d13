"""Temperature percentiles of any period from small summaries per station and day.

A summary is a KLL sketch.  Sketches of different days and stations merge into one that
answers percentiles of all their readings; with ``SIZE`` items kept, the rank of an answer
is off by well under 1 % of the readings, and up to that many readings by nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructField, StructType

from vintage.sources.buckets import Buckets

SIZE = 2000
SUMMARY = StructType(
    [StructField("city", StringType()), StructField("day", DateType()), StructField("n", LongType()), StructField("sketch", BinaryType())]
)


def summarize(readings: DataFrame) -> DataFrame:
    """One summary per city and day of ``temperature_c``; NULL and NaN don't count."""
    t = F.when(~F.isnan("temperature_c"), F.col("temperature_c"))
    return readings.groupBy("city", F.col("obs_time").cast("date").alias("day")).agg(
        F.count(t).alias("n"), F.kll_sketch_agg_double(t, F.lit(SIZE)).alias("sketch")
    )


def replace_days(summaries: Buckets, readings: DataFrame) -> DataFrame:
    """Put the summaries of the station-days in ``readings``, which must be whole, in place
    of earlier ones; returns the table."""
    new = summarize(readings)
    touched = summaries.touched_by(new)
    kept = summaries.read(touched).join(new.select("city", "day"), ["city", "day"], "left_anti")
    return summaries.replace(kept.select(*new.columns).unionByName(new))


def quantiles(summaries: DataFrame, by: list[Column], shares: dict[str, float]) -> DataFrame:
    """Number of readings ``n`` and the named quantiles of each group of summaries."""
    merged = summaries.where("n > 0").groupBy(*by).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SIZE)).alias("_sketch"))
    found = [F.kll_sketch_get_quantile_double("_sketch", F.lit(q)).alias(name) for name, q in shares.items()]
    return merged.select("*", *found).drop("_sketch")

"""Row-level rules that flag faulty readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintage.operators.quality import out_of_range


def off_hour(t: Column) -> Column:
    """True when a time has non-zero minutes, seconds or fractions of a second."""
    return (F.minute(t) != 0) | (F.date_part(F.lit("SECOND"), t) != 0)


def quarantine(readings: DataFrame) -> DataFrame:
    """Typed readings with ``quarantined`` and ``reason``, the first rule broken:
    'null key', 'not on the hour', 'future' (hour after its stamp) or
    'temperature out of range' (NaN or outside -90..60).  NULL temperature is fine."""
    reason = (
        F.when(F.col("city").isNull() | F.col("obs_time").isNull(), F.lit("null key"))
        .when(off_hour(F.col("obs_time")), F.lit("not on the hour"))
        .when(F.col("obs_time") > F.col("ingested_at"), F.lit("future"))
        .when(out_of_range(F.col("temperature_c")), F.lit("temperature out of range"))
    )
    return readings.withColumn("reason", reason).select(
        *readings.columns, F.col("reason").isNotNull().alias("quarantined"), "reason"
    )


def off_grid(landed: DataFrame) -> DataFrame:
    """Landed versions whose hour is not whole ('off hour') or lies after their
    own stamp ('future'); a row meeting both is 'off hour'."""
    problem = (
        F.when(off_hour(F.col("obs_time")), F.lit("off hour"))
        .when(F.col("obs_time") > F.col("ingested_at"), F.lit("future"))
    )
    return (
        landed.select("city", "obs_time", "ingested_at", "landing_file", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def zscore_flags(readings: DataFrame, threshold: float = 4.0, low: float = -90.0, high: float = 60.0) -> DataFrame:
    """Readings whose temperature is extreme for their station.

    Per city, the mean and population standard deviation of plausible
    temperatures (not NULL, not NaN, within [low, high]); a reading is flagged
    when the deviation is above 0 and |t - mean| / deviation > threshold.
    The per-city statistics are one row per city, aggregated map-side first, and
    joined back on city; Spark broadcasts them when they are small.
    """
    t = F.col("temperature_c")
    plausible = readings.filter(t.isNotNull() & ~F.isnan(t) & t.between(low, high))
    stats = plausible.groupBy("city").agg(
        F.avg(t).alias("_mean"), F.stddev_pop(t).alias("_sd")
    ).filter(F.col("_sd") > 0)
    z = (t - F.col("_mean")) / F.col("_sd")
    return (
        plausible.select("city", "obs_time", "temperature_c")
        .join(stats, "city")
        .select("city", "obs_time", "temperature_c", z.alias("z"))
        .filter(F.abs(F.col("z")) > threshold)
    )

"""Approximate summaries for dashboards and skew planning.

They are Spark's sketch aggregates (t-digest-like quantile summaries and
HyperLogLog++), which merge partial results from every map task, so a station
holding a third of all rows costs one small sketch per task, not one huge group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintage.functions.timeparse import hours_between

# percentile_approx accuracy: rank error at most n / ACCURACY, far inside 1%.
ACCURACY = 10000
# Relative standard deviation for distinct counts: 1%, so 5% is five sigma.
DISTINCT_RSD = 0.01


def quantiles(x: Column, qs: list[float]) -> Column:
    return F.percentile_approx(x, qs, ACCURACY)


def daily_temperature_quantiles(readings: DataFrame) -> DataFrame:
    """Per station-day: n plausible values (not NULL, not NaN) and approximate
    10th, 50th and 90th percentiles; days with n = 0 give NULLs."""
    t = F.col("temperature_c")
    valid = t.isNotNull() & ~F.isnan(t)
    g = readings.groupBy("city", F.col("obs_time").cast("date").alias("obs_date")).agg(
        F.count_if(valid).alias("n"), quantiles(F.when(valid, t), [0.1, 0.5, 0.9]).alias("_q")
    )
    return g.select(
        "city", "obs_date", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10_temp_c", "p50_temp_c", "p90_temp_c"])]
    )


def arrival_lag_quantiles(landed: DataFrame) -> DataFrame:
    """Per station: rows and approximate 50th, 90th and 99th percentile hours
    from the observed hour to the version's stamp."""
    lag = hours_between(F.col("obs_time"), F.col("ingested_at"))
    g = landed.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"), quantiles(lag.cast("double"), [0.5, 0.9, 0.99]).alias("_q")
    )
    return g.select(
        "city", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50_lag_h", "p90_lag_h", "p99_lag_h"])]
    )


def distinct_readings_per_file(landed: DataFrame) -> DataFrame:
    """Per landing file: exact rows and an estimate of distinct (city, obs_time),
    never above the row count."""
    g = landed.groupBy("landing_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.xxhash64("city", "obs_time"), DISTINCT_RSD).alias("_approx"),
    )
    return g.select("landing_file", "rows", F.least("_approx", "rows").cast("bigint").alias("approx_readings"))


def heavy_stations(landed: DataFrame, total_rows: int, min_share: float = 0.01) -> DataFrame:
    """Stations holding at least ``min_share`` of ``total_rows``, with their row
    counts.  Counting per station is one hash aggregate combined map-side, so the
    counts are exact at the cost of an approximate one."""
    g = landed.groupBy("city").agg(F.count(F.lit(1)).alias("approx_rows"))
    return g.filter(F.col("approx_rows") >= F.lit(min_share * total_rows))

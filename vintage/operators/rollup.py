"""Daily rollup: one row per city and UTC date of the readings' hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintage.functions.rounding import exact_mean, exact_sum
from vintage.schemas import GOLD_VALUES


def rollup_aggregates(
    temperature: Column, humidity: Column, precipitation: Column, wind: Column, present: Column | None = None
) -> list[Column]:
    """The gold aggregates over the given metric columns, in gold column order.

    ``present`` marks the rows that count as readings (all rows when None); the
    metric columns must be NULL on rows that are not present.
    """
    readings = F.count(F.lit(1)) if present is None else F.count_if(present)
    return [
        exact_mean(temperature, 2),
        F.min(temperature),
        F.max(temperature),
        exact_mean(humidity, 1),
        exact_sum(precipitation, 2),
        exact_mean(wind, 2),
        readings,
    ]


def report_order(gold: DataFrame) -> DataFrame:
    """Gold in report order: by city, then date."""
    return gold.orderBy("city", "obs_date")


def daily_rollup(silver: DataFrame, time_col: str = "obs_time") -> DataFrame:
    """Gold rows from silver readings.

    Means of temperature (2 places), humidity (1) and wind (2), the precipitation
    total (2), unrounded temperature extremes, and ``readings`` = rows in the group
    (NULL metrics and repeats included).  Sums and means are exact (see
    ``vintage.functions.rounding``).  Partial days are kept and missing days are
    not filled in; a NULL hour forms a NULL-date group.  Times are NTZ, so the
    date does not depend on the session time zone.  Spark aggregates each group
    partially before the shuffle.
    """
    aggs = rollup_aggregates(
        F.col("temperature_c"), F.col("humidity_pct"), F.col("precipitation_mm"), F.col("wind_speed_kmh")
    )
    names = list(GOLD_VALUES) + ["readings"]
    return silver.groupBy(F.col("city"), F.col(time_col).cast("date").alias("obs_date")).agg(
        *[a.alias(n) for a, n in zip(aggs, names)]
    )

"""Correcting temperature forecasts by what was observed after earlier ones.

Forecasts of single hours scatter, while a day as a whole is forecast well.  So each
forecast is moved towards the level of all hours in its own response plus the usual course
of a day.  How far is learned from earlier forecasts and what was then observed.  A
correction uses only the response itself and what was known before the training ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Readings that a station-day needs to tell the course of a day.
FULL_DAY = 20
LOWEST, HIGHEST = -90.0, 60.0


def plausible(temperature: Column) -> Column:
    """The temperature, or NULL for NaN and values that no station can report."""
    return F.when(temperature.between(LOWEST, HIGHEST), temperature)


def course_of_day(observed: DataFrame) -> DataFrame:
    """Per hour of the day, ``course``: how far ``observed_c`` usually is from its day's mean."""
    day = Window.partitionBy("city", F.col("obs_time").cast("date"))
    apart = observed.select(
        F.hour("obs_time").alias("hour"),
        (F.col("observed_c") - F.avg("observed_c").over(day)).alias("apart"),
        F.count("observed_c").over(day).alias("readings"),
    )
    return apart.where(F.col("readings") >= FULL_DAY).groupBy("hour").agg(F.avg("apart").alias("course"))


def with_smoothed(forecasts: DataFrame, course: DataFrame) -> DataFrame:
    """``forecasts`` with ``smoothed_c``: the level of their response plus the course of the
    day, or the forecast itself for an hour without a known course."""
    joined = forecasts.withColumn("hour", F.hour("obs_time")).join(F.broadcast(course), "hour", "left")  # at most 24 rows
    level = F.avg(F.col("forecast_c") - F.col("course")).over(Window.partitionBy("response_id"))
    return joined.withColumn("smoothed_c", F.coalesce(level + F.col("course"), "forecast_c")).drop("hour", "course")


def learned_weight(pairs: DataFrame) -> float:
    """The share of the way to ``smoothed_c`` that brings past forecasts closest to what was
    observed, by least squares; 0 without pairs."""
    way, error = F.col("smoothed_c") - F.col("forecast_c"), F.col("observed_c") - F.col("forecast_c")
    share = pairs.agg(F.try_divide(F.sum(way * error), F.sum(way * way))).first()[0]
    return min(max(share or 0.0, 0.0), 1.0)


def correct_forecasts(earlier: DataFrame, known: DataFrame, later: DataFrame) -> DataFrame:
    """``later`` forecasts with ``corrected_c``, learned from ``earlier`` ones.

    Forecasts have ``response_id``, ``city``, ``obs_time`` and ``forecast_c``; ``known`` holds
    what was observed by the end of the training (``city``, ``obs_time``, ``observed_c``).
    """
    course = course_of_day(known)
    weight = learned_weight(with_smoothed(earlier, course).join(known, ["city", "obs_time"]))
    moved = F.col("forecast_c") + weight * (F.col("smoothed_c") - F.col("forecast_c"))
    corrected = F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), moved))
    return with_smoothed(later, course).withColumn("corrected_c", corrected).drop("smoothed_c")

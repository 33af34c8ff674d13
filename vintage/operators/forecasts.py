"""Forecasts held against what was observed later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.functions.rounding import exact_mean
from vintage.functions.timeparse import hours_between
from vintage.operators.dedup import latest_readings
from vintage.schemas import PAYLOAD_KEYS, SILVER_METRICS

#: Wide enough for a metric as written; the difference of two keeps all places.
WRITTEN = "decimal(37,18)"


def observations(landed: DataFrame) -> DataFrame:
    """Newest version of every reading among those stamped at or after their hour.
    Earlier stamps mark forecasts that were stored as readings."""
    return latest_readings(landed.where(F.col("ingested_at") >= F.col("obs_time")))


def forecast_errors(forecasts: DataFrame, observed: DataFrame) -> DataFrame:
    """Per city, metric and lead time in whole hours: ``pairs`` of a forecast and an
    observation, their mean difference ``bias`` and ``mean_abs_error``.

    NULL and NaN make no pair, nor do temperatures outside -90 to 60 degrees.
    """
    seen = observed.select("city", "obs_time", *(F.col(m).alias(f"_{m}") for m in SILVER_METRICS))
    lead = F.ceil(hours_between(F.col("requested_at"), F.col("obs_time"))).cast("int")
    metrics = F.array(
        *(
            F.struct(F.lit(m).alias("metric"), F.col(k).alias("forecast"), F.col(f"_{m}").alias("observed"))
            for k, m in zip(PAYLOAD_KEYS, SILVER_METRICS)
        )
    )
    pairs = forecasts.join(seen, ["city", "obs_time"]).select("city", lead.alias("lead_hours"), F.inline(metrics))
    for value in (F.col("forecast"), F.col("observed")):
        pairs = pairs.where(~F.isnan(value) & ((F.col("metric") != "temperature_c") | value.between(-90, 60)))
    pairs = pairs.where("forecast IS NOT NULL AND observed IS NOT NULL")
    error = (F.col("forecast").cast(WRITTEN) - F.col("observed").cast(WRITTEN)).cast("double")
    return pairs.withColumn("_error", error).groupBy("city", "metric", "lead_hours").agg(
        F.count("*").alias("pairs"),
        exact_mean("_error", 2).alias("bias"),
        exact_mean(F.abs("_error"), 2).alias("mean_abs_error"),
    )

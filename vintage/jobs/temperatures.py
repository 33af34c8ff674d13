"""Temperature jobs: corrected forecasts, percentiles over long periods, neighbours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.functions.timeparse import ntz
from vintage.jobs import sqlparts as q
from vintage.jobs.fetch import kept_responses
from vintage.operators import corrections, extract, neighbours, summaries
from vintage.operators.dedup import latest_readings
from vintage.operators.forecasts import observations
from vintage.sources.buckets import Buckets
from vintage.sources.tables import materialize, new_work_dir, read_table

TRAINING_ENDS = dt.datetime(2025, 3, 1)


def forecast_correction_model(spark: SparkSession, base: str) -> DataFrame:
    """Temperature forecasts requested from March 2025 on, corrected by what was learned from
    earlier ones, beside what was observed."""
    ends = ntz(TRAINING_ENDS)
    hours = extract.forecast_hours(kept_responses(spark, base))
    hours = hours.select("response_id", "city", "requested_at", "obs_time", corrections.plausible(F.col("temperature_2m")).alias("forecast_c"))
    root = new_work_dir(spark, "forecasts")
    hours = materialize(hours.where("forecast_c IS NOT NULL"), f"{root}/hours", spark)

    def observed(landed: DataFrame) -> DataFrame:
        found = observations(landed).select("city", "obs_time", corrections.plausible(F.col("temperature_c")).alias("observed_c"))
        return found.where("observed_c IS NOT NULL")

    landed = read_table(spark, base, "landed_readings")
    known = materialize(observed(landed.where(F.col("ingested_at") < ends)), f"{root}/known", spark)
    later = corrections.correct_forecasts(hours.where(F.col("requested_at") < ends), known, hours.where(F.col("requested_at") >= ends))
    columns = ["response_id", "city", "obs_time", "forecast_c", "corrected_c", "observed_c"]
    return later.join(observed(landed), ["city", "obs_time"], "left").select(*columns)


def monthly_temperature_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """5th, 50th and 95th percentile temperature per station and month, and over all stations
    (``city`` NULL), from one small summary per station and day."""
    table = Buckets(spark, f"{new_work_dir(spark, 'summaries')}/days", summaries.SUMMARY, day="day")
    days = summaries.replace_days(table, latest_readings(read_table(spark, base, "landed_readings")))
    month = F.trunc("day", "month").alias("month")
    shares = {"p05_temp_c": 0.05, "p50_temp_c": 0.5, "p95_temp_c": 0.95}
    stations = summaries.quantiles(days, [F.col("city"), month], shares)
    network = summaries.quantiles(days, [month], shares).withColumn("city", F.lit(None).cast("string"))
    return stations.unionByName(network.select(*stations.columns))


def neighbour_check(spark: SparkSession, base: str) -> DataFrame:
    """Newest readings held against up to five stations nearby at the same hour; those more
    than 8 degrees from what the neighbours suggest are suspect."""
    readings = latest_readings(read_table(spark, base, "landed_readings")).where(F.col("temperature_c").between(-90, 60))
    readings = materialize(readings.select("city", "obs_time", "temperature_c"), f"{new_work_dir(spark, 'readings')}/newest", spark)
    return neighbours.disagreeing(readings, neighbours.nearest(spark, read_table(spark, base, "locations")))


# Medians are kept as doubled and quadrupled decimals, so that no division rounds.
NEIGHBOUR_CHECK_SQL = f"""
WITH l AS (SELECT city, radians(latitude) AS lat, radians(longitude) AS lon FROM locations
           WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
p AS (SELECT a.city, b.city AS other, 2 * 6371 * asin(least(1, sqrt(
        pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS km
      FROM l a JOIN l b ON a.city <> b.city),
nb AS (SELECT city, other FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY km, other) AS rn FROM p WHERE km <= 1000) WHERE rn <= 5),
r AS (SELECT city, obs_time, temperature_c, CAST(temperature_c AS DECIMAL(24,8)) AS t FROM {q.latest("landed_readings")}
      WHERE temperature_c BETWEEN -90 AND 60),
m AS (SELECT r.city, r.obs_time, r.temperature_c, r.t, CAST(count(*) AS INTEGER) AS neighbours, list_sort(list(o.t)) AS v
      FROM r JOIN nb ON nb.city = r.city JOIN r o ON o.city = nb.other AND o.obs_time = r.obs_time GROUP BY ALL),
d AS (SELECT *, v[(neighbours + 1) // 2] + v[neighbours // 2 + 1] AS median2 FROM m),
u AS (SELECT city, w[(len(w) + 1) // 2] + w[len(w) // 2 + 1] AS usual4 FROM (SELECT city, list_sort(list(2 * t - median2)) AS w FROM d GROUP BY city))
SELECT d.city, obs_time, temperature_c, neighbours, CAST(2 * median2 + usual4 AS DOUBLE) / 4 AS expected_c,
  abs(4 * t - 2 * median2 - usual4) > 32 AS suspect
FROM d JOIN u ON u.city = d.city
"""

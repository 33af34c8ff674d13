"""From stations to hourly readings: requests, response decoding and unzipping.

A forecast response carries one ``time`` array and four parallel metric arrays.
Everything here is built-in expressions over arrays (higher-order functions and
``posexplode``), so responses never leave the JVM.  A response is *usable* when
its status is 200 and its body is JSON with an ``hourly`` object; a usable
response *fails* when a time string is malformed (even a future one) or a
metric array is missing or too short for an hour that is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintage.functions.payload import STORED_KEY_ORDER, encode_payload, json_value
from vintage.functions.timeparse import parse_hour
from vintage.schemas import PAYLOAD_KEYS

# Request parameters sent for every station.
HOURLY = ",".join(PAYLOAD_KEYS)
PAST_DAYS = 1
FORECAST_DAYS = 1
TIMEZONE = "UTC"
MAX_CITY_CHARS = 64


def build_requests(locations: DataFrame) -> DataFrame:
    """One forecast request per station: coordinates, the four hourly metrics,
    one past and one forecast day, in UTC.  NULL coordinates stay NULL."""
    return locations.select(
        "city",
        "latitude",
        "longitude",
        F.lit(HOURLY).alias("hourly"),
        F.lit(PAST_DAYS).cast("int").alias("past_days"),
        F.lit(FORECAST_DAYS).cast("int").alias("forecast_days"),
        F.lit(TIMEZONE).alias("timezone"),
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Decode response bodies once: ``ok``, ``error`` and the five hourly arrays.

    ``error`` is 'timeout' (NULL status), 'http <status>', or 'bad body' (a 200
    whose body is not JSON or has no ``hourly`` object).  Arrays are NULL unless
    ok; a missing array is NULL.  ``n_time`` is the length of ``time``.
    """
    v = json_value(F.col("body"))
    hourly_is_object = F.try_variant_get(v, "$.hourly", "map<string,variant>").isNotNull()
    status = F.col("http_status")
    ok = F.coalesce((status == 200) & hourly_is_object, F.lit(False))
    error = (
        F.when(status.isNull(), F.lit("timeout"))
        .when(status != 200, F.concat(F.lit("http "), status.cast("string")))
        .when(~ok, F.lit("bad body"))
    )
    arrays = [F.when(ok, F.try_variant_get(v, "$.hourly.time", "array<string>")).alias("time")] + [
        F.when(ok, F.try_variant_get(v, f"$.hourly.{k}", "array<double>")).alias(k) for k in PAYLOAD_KEYS
    ]
    return responses.select(
        "response_id",
        "city",
        "requested_at",
        ok.alias("ok"),
        error.alias("error"),
        *arrays,
    ).withColumn("n_time", F.size("time").cast("int"))


def _coverage_failure(times: Column, cutoff: Column) -> Column:
    """True when a time string is malformed, or a kept hour (at or before the
    cut-off) has no element at its index in one of the four metric arrays.

    The lambdas only touch the array element, its index and the cut-off: an
    outer expression inside a lambda would be evaluated once per element.
    """
    parsed = F.transform(times, lambda t: parse_hour(t))
    malformed = F.exists(parsed, lambda t: t.isNull())
    last_kept = F.array_max(F.transform(parsed, lambda t, i: F.when(t <= cutoff, i)))
    shortest = F.least(*[F.coalesce(F.size(F.col(k)), F.lit(0)) for k in PAYLOAD_KEYS])
    return F.coalesce(malformed | F.coalesce(last_kept >= shortest, F.lit(False)), F.lit(False))


def keep_responses(decoded: DataFrame, path: str) -> DataFrame:
    """Write decoded responses once and read them back.  Every later step (the
    good/failed split, the status report, unzipping) reads this table, so no
    body is parsed twice and a re-run task never re-fetches or re-decodes."""
    decoded.write.mode("errorifexists").parquet(path)
    return decoded.sparkSession.read.parquet(path)


def response_outcomes(decoded: DataFrame) -> DataFrame:
    """Per decoded response: ``failed`` (unusable, malformed times or short
    arrays) and ``rows``, the number of hours at or before ``requested_at``."""
    failed = ~F.col("ok") | _coverage_failure(F.col("time"), F.col("requested_at"))
    kept = F.size(F.filter(F.col("time"), lambda t: parse_hour(t) <= F.col("requested_at")))
    return decoded.withColumn("failed", failed).withColumn(
        "rows", F.when(F.col("failed"), F.lit(0)).otherwise(F.coalesce(kept, F.lit(0))).cast("bigint")
    )


def _hours(decoded: DataFrame, failed: Column | None = None) -> DataFrame:
    """One row per time of every response that does not fail, whatever the hour:
    ``obs_time`` from the i-th time, each metric from the i-th element of its array."""
    bad = ~F.col("ok") | _coverage_failure(F.col("time"), F.col("requested_at"))
    if failed is not None:
        bad = bad | failed
    exploded = decoded.filter(~bad).select(
        "response_id", "city", "requested_at", *PAYLOAD_KEYS, F.posexplode("time").alias("_i", "_t")
    )
    return exploded.withColumn("obs_time", parse_hour(F.col("_t")))


def _values(hours: DataFrame) -> DataFrame:
    return hours.select(
        "response_id",
        "city",
        "requested_at",
        "obs_time",
        *[F.get(F.col(k), F.col("_i")).alias(k) for k in PAYLOAD_KEYS],
    )


def unzip_series(decoded: DataFrame, failed: Column | None = None) -> DataFrame:
    """One reading row per kept hour of every response that does not fail; hours
    after ``requested_at`` are dropped (equal is kept), extra array elements are
    ignored.  ``failed`` may add conditions that discard a whole response (such as
    an unknown station)."""
    return _values(_hours(decoded, failed).filter(F.col("obs_time") <= F.col("requested_at")))


def forecast_hours(decoded: DataFrame) -> DataFrame:
    """The hours that ``unzip_series`` drops: those after ``requested_at``.  A metric
    array that ends before such an hour gives NULL."""
    return _values(_hours(decoded).filter(F.col("obs_time") > F.col("requested_at")))


def with_payload(readings: DataFrame, key_order=STORED_KEY_ORDER) -> DataFrame:
    """Add ``payload``: a JSON object with exactly the four metric keys, null
    values written as null."""
    return readings.withColumn("payload", encode_payload({k: F.col(k) for k in PAYLOAD_KEYS}, key_order))


def station_failure(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Per response: ``station_failed``, true when the city is not a known
    station, a coordinate is NULL, or the city is longer than 64 characters.
    Stations are joined on city (one row per station)."""
    known = locations.select(
        "city", (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("_has_coords")
    )
    j = responses.join(known, "city", "left")
    bad = (
        F.coalesce(~F.col("_has_coords"), F.lit(True))
        | (F.char_length("city") > MAX_CITY_CHARS)
    )
    return j.withColumn("station_failed", bad).drop("_has_coords")

"""Fetch and stage jobs: stations to requests, responses to readings, staging upserts.

Responses are the replayed API responses table (one row per request).  A live
fetch writes its responses to such a table first (see ``vintage.sources.fetch``),
so a retried task never repeats a request and every job below reads each
response once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.functions.payload import is_valid_json, with_metrics
from vintage.functions.timeparse import ntz
from vintage.jobs import sqlparts as q
from vintage.operators import extract
from vintage.operators.dedup import newest_per_key
from vintage.operators.forecasts import forecast_errors, observations
from vintage.operators.history import by_hour, replay_upserts
from vintage.operators.merge import upsert_changed
from vintage.operators.quality import write_constraint_violation
from vintage.schemas import PAYLOAD_KEYS, SILVER_METRICS
from vintage.sources.tables import materialize, new_work_dir, read_table

KEYS = ["city", "obs_time"]
RUN_DAY = "2025-02-10"
STAGING_RUN_TS = "2025-04-01 00:00:00"


def build_requests(spark: SparkSession, base: str) -> DataFrame:
    """One forecast request per station."""
    return extract.build_requests(read_table(spark, base, "locations"))


BUILD_REQUESTS_SQL = (
    "SELECT city, latitude, longitude, "
    "'temperature_2m,relative_humidity_2m,precipitation,wind_speed_10m' AS hourly, "
    "CAST(1 AS INTEGER) AS past_days, CAST(1 AS INTEGER) AS forecast_days, 'UTC' AS timezone FROM locations"
)


def parse_responses(spark: SparkSession, base: str) -> DataFrame:
    """Every response decoded into its hourly arrays, marked usable or failed,
    and kept once (written) before anything splits good from failed."""
    return kept_responses(spark, base)


def kept_responses(spark: SparkSession, base: str, responses: DataFrame | None = None) -> DataFrame:
    """Decoded responses written once to a new work folder and read back."""
    decoded = extract.decode_responses(responses if responses is not None else read_table(spark, base, "api_responses"))
    return extract.keep_responses(decoded, f"{new_work_dir(spark, 'responses')}/decoded")


PARSE_RESPONSES_SQL = q.decoded_responses()


def unzip_series(spark: SparkSession, base: str) -> DataFrame:
    """One reading per kept hour of every usable, well-formed response.  The rows
    are written with their four-key payload (NULL values written as null) and
    returned with the four values."""
    rows = extract.with_payload(extract.unzip_series(kept_responses(spark, base)))
    written = materialize(rows, f"{new_work_dir(spark, 'unzipped')}/readings")
    return written.select("response_id", "city", "obs_time", *PAYLOAD_KEYS)


UNZIP_SERIES_SQL = (
    "SELECT response_id, city, obs_time, temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m "
    f"FROM ({q.unzipped()})"
)


def _status(spark: SparkSession, base: str) -> DataFrame:
    decoded = extract.response_outcomes(kept_responses(spark, base))
    with_station = extract.station_failure(read_table(spark, base, "locations"), decoded)
    return with_station.withColumn("failed", F.col("failed") | F.col("station_failed")).withColumn(
        "rows", F.when(F.col("failed"), F.lit(0)).otherwise(F.col("rows")).cast("bigint")
    )


def extract_status(spark: SparkSession, base: str) -> DataFrame:
    """Per response: whether the fetch failed and how many readings it produced;
    ``any_failed`` marks every response of a request day on which some failed
    (that day's run ends in failure although other stations are kept)."""
    status = _status(spark, base).withColumn("_day", F.col("requested_at").cast("date"))
    days = status.groupBy("_day").agg(F.max("failed").alias("any_failed"))
    return status.join(days, "_day").select("response_id", "city", "requested_at", "failed", "rows", "any_failed")


EXTRACT_STATUS_SQL = f"""
WITH d AS ({q.decoded_responses()}),
h AS (SELECT response_id, bool_or(bad) AS bad, count(*) FILTER (WHERE ts <= requested_at) AS kept
      FROM ({q.exploded_hours()}) GROUP BY 1),
s AS (SELECT d.response_id, d.city, d.requested_at,
        NOT d.ok OR coalesce(h.bad, false) OR l.city IS NULL OR l.latitude IS NULL OR l.longitude IS NULL
          OR length(d.city) > 64 AS failed,
        coalesce(h.kept, 0) AS kept
      FROM d LEFT JOIN h USING (response_id) LEFT JOIN locations l ON l.city = d.city)
SELECT response_id, city, requested_at, failed, CASE WHEN failed THEN 0 ELSE kept END AS rows,
  bool_or(failed) OVER (PARTITION BY CAST(requested_at AS DATE)) AS any_failed
FROM s
"""


def fetch_failure_report(spark: SparkSession, base: str) -> DataFrame:
    """Per station and month, requests by outcome: ok, timeouts, HTTP errors and
    bad bodies (a 200 whose body is missing or not JSON)."""
    r = read_table(spark, base, "api_responses")
    status = F.col("http_status")
    valid = F.coalesce(is_valid_json(F.col("body")), F.lit(False))
    return r.groupBy("city", F.trunc(F.col("requested_at").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if((status == 200) & valid).alias("ok"),
        F.count_if(status.isNull()).alias("timeouts"),
        F.count_if(status.isNotNull() & (status != 200)).alias("http_errors"),
        F.count_if((status == 200) & ~valid).alias("bad_bodies"),
    )


FETCH_FAILURE_REPORT_SQL = """
SELECT city, CAST(date_trunc('month', requested_at) AS DATE) AS month, count(*) AS requests,
  count(*) FILTER (WHERE http_status = 200 AND json_valid(body)) AS ok,
  count(*) FILTER (WHERE http_status IS NULL) AS timeouts,
  count(*) FILTER (WHERE http_status <> 200) AS http_errors,
  count(*) FILTER (WHERE http_status = 200 AND (body IS NULL OR NOT json_valid(body))) AS bad_bodies
FROM api_responses GROUP BY 1, 2
"""


def _successful_rows(spark: SparkSession, base: str) -> DataFrame:
    """Kept hours of every response that succeeds under the staging run's rules
    (known station with coordinates, city within 64 characters, usable body,
    well-formed times, values present for every kept hour)."""
    decoded = kept_responses(spark, base)
    stations = extract.station_failure(read_table(spark, base, "locations"), decoded)
    return extract.unzip_series(stations, failed=F.col("station_failed"))


def responses_to_version_log(spark: SparkSession, base: str) -> DataFrame:
    """A version log backfilled from all responses: one payload row per
    response and kept hour, stamped with the request time."""
    rows = extract.with_payload(extract.unzip_series(kept_responses(spark, base)))
    return rows.select("response_id", "city", "obs_time", "payload", F.col("requested_at").alias("ingested_at"))


def staging_replay_history(spark: SparkSession, base: str) -> DataFrame:
    """Staging rebuilt from every successful response applied in request order."""
    rows = materialize(
        _successful_rows(spark, base).withColumn("ingested_at", F.col("requested_at")),
        f"{new_work_dir(spark, 'replay')}/versions",
    )
    final = replay_upserts(
        rows,
        KEYS,
        ["requested_at", "response_id"],
        list(PAYLOAD_KEYS),
        "ingested_at",
        part=by_hour("requested_at"),
    )
    return final.select("city", "obs_time", *PAYLOAD_KEYS, "ingested_at")


STAGING_UPSERT_SQL = f"""
WITH b AS (SELECT * FROM landed_readings WHERE landing_file = (SELECT max(landing_file) FROM landed_readings)
             AND city IS NOT NULL AND obs_time IS NOT NULL AND length(city) <= 64),
s AS (SELECT city, obs_time, payload, {q.metrics()} FROM (
        SELECT *, row_number() OVER (PARTITION BY city, obs_time ORDER BY ingested_at DESC, payload DESC) AS rn FROM b)
      WHERE rn = 1),
t AS (SELECT city, obs_time, payload, ingested_at, {q.metrics()} FROM staged_readings)
SELECT coalesce(s.city, t.city) AS city, coalesce(s.obs_time, t.obs_time) AS obs_time,
  CASE WHEN s.city IS NOT NULL THEN s.payload ELSE t.payload END AS payload,
  CASE WHEN t.city IS NULL THEN TIMESTAMP '{STAGING_RUN_TS}'
       WHEN s.city IS NULL THEN t.ingested_at
       WHEN s.temperature_c IS NOT DISTINCT FROM t.temperature_c AND s.humidity_pct IS NOT DISTINCT FROM t.humidity_pct
        AND s.precipitation_mm IS NOT DISTINCT FROM t.precipitation_mm AND s.wind_speed_kmh IS NOT DISTINCT FROM t.wind_speed_kmh
       THEN t.ingested_at ELSE TIMESTAMP '{STAGING_RUN_TS}' END AS ingested_at
FROM t FULL OUTER JOIN s ON s.city = t.city AND s.obs_time = t.obs_time
"""


_SAME = " AND ".join(f"{k} IS NOT DISTINCT FROM f_{k}" for k in q.METRIC_KEYS)
_FINAL = ", ".join(f"last_value({k}) OVER w AS f_{k}" for k in q.METRIC_KEYS)

# Sequential by construction: per reading, the versions in request order, the
# last position whose values differ from the final ones, and the first request
# after it.
STAGING_REPLAY_HISTORY_SQL = f"""
WITH u AS (
  SELECT z.* FROM ({q.unzipped()}) z JOIN locations l ON l.city = z.city
  WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL AND length(z.city) <= 64),
o AS (SELECT *, row_number() OVER (PARTITION BY city, obs_time ORDER BY requested_at, response_id) AS idx, {_FINAL}
      FROM u WINDOW w AS (PARTITION BY city, obs_time ORDER BY requested_at, response_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
d AS (SELECT *, max(CASE WHEN NOT ({_SAME}) THEN idx END) OVER (PARTITION BY city, obs_time) AS last_diff FROM o)
SELECT city, obs_time, {", ".join(f"any_value(f_{k}) AS {k}" for k in q.METRIC_KEYS)},
  min(requested_at) FILTER (WHERE idx > coalesce(last_diff, 0)) AS ingested_at
FROM d GROUP BY city, obs_time
"""


def extract_and_stage(spark: SparkSession, base: str, run_day: str = RUN_DAY) -> DataFrame:
    """One daily fetch: responses requested on ``run_day`` turned into hourly
    readings and upserted into staging in request order.  A failed response
    contributes nothing.  Staging is written as a new snapshot and a
    per-station report beside it; the failures are reported rather than
    raised, since some station fails on most days.  Returns every staging row
    after the run."""
    from vintage.schemas import STAGING
    from vintage.sources.buckets import Buckets
    from vintage.plans.stage import extract_and_stage as run

    root = new_work_dir(spark, "fetch-run")
    day = read_table(spark, base, "api_responses").filter(
        F.col("requested_at").cast("date") == F.lit(run_day).cast("date")
    )
    staging = Buckets(spark, f"{root}/staged_readings", STAGING, day="obs_time")
    staging.replace(read_table(spark, base, "staged_readings"))
    return run(
        spark,
        kept_responses(spark, base, day),
        read_table(spark, base, "locations"),
        staging,
        f"{root}/fetch_report",
        raise_on_failure=False,
    )


def staging_upsert(spark: SparkSession, base: str, run_ts: str = STAGING_RUN_TS) -> DataFrame:
    """Upsert the newest landing batch into staging; the change stamp moves only
    where the parsed payload values differ.  Rows breaking a staging constraint
    (NULL key, city over 64 characters) are rejected first."""
    landed = read_table(spark, base, "landed_readings")
    last_file = landed.agg(F.max("landing_file")).first()[0]
    batch = landed.filter(F.col("landing_file") == F.lit(last_file))
    rejected = write_constraint_violation(F.col("city"), F.col("obs_time"), F.lit("{}"))
    batch = batch.filter(rejected.isNull())
    source = newest_per_key(batch.select(*KEYS, "payload", "ingested_at"), KEYS, "ingested_at", ["payload"])
    target = read_table(spark, base, "staged_readings").select(*KEYS, "payload", "ingested_at")
    out = upsert_changed(
        with_metrics(target),
        with_metrics(source.select(*KEYS, "payload")),
        KEYS,
        ["payload"],
        "ingested_at",
        ntz(run_ts),
        compare=list(SILVER_METRICS),
    )
    return out.select(*KEYS, "payload", "ingested_at")


def forecast_verification(spark: SparkSession, base: str) -> DataFrame:
    """How far forecasts were off, per station, metric and lead time."""
    forecasts = extract.forecast_hours(kept_responses(spark, base))
    return forecast_errors(forecasts, observations(read_table(spark, base, "landed_readings")))


_FORECAST_PAIRS = " UNION ALL ".join(
    f"SELECT city, '{m}' AS metric, lead_hours, {k}[i] AS forecast, {m} AS observed FROM j"
    for k, m in zip(PAYLOAD_KEYS, SILVER_METRICS)
)
FORECAST_VERIFICATION_SQL = f"""
WITH f AS (SELECT *, ts AS obs_time, CAST(ceil(date_diff('microsecond', requested_at, ts) / 3600000000.0) AS INTEGER) AS lead_hours
           FROM ({q.exploded_hours()}) WHERE NOT bad AND ts > requested_at),
o AS {q.latest('(SELECT * FROM landed_readings WHERE ingested_at >= obs_time)')},
j AS (SELECT f.*, {", ".join(f"o.{m}" for m in SILVER_METRICS)} FROM f JOIN o ON f.city = o.city AND f.obs_time = o.obs_time),
p AS (SELECT *, CAST(CAST(forecast AS DECIMAL(24,8)) - CAST(observed AS DECIMAL(24,8)) AS DOUBLE) AS error
      FROM ({_FORECAST_PAIRS})
      WHERE NOT isnan(forecast) AND NOT isnan(observed)
        AND (metric <> 'temperature_c' OR (forecast BETWEEN -90 AND 60 AND observed BETWEEN -90 AND 60)))
SELECT city, metric, lead_hours, count(*) AS pairs, {q.mean('error', 2)} AS bias, {q.mean('abs(error)', 2)} AS mean_abs_error
FROM p GROUP BY city, metric, lead_hours
"""

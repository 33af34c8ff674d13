"""Silver jobs: typed versions, the newest version per reading, merges and gates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.functions.payload import with_metrics
from vintage.schemas import SILVER_METRICS
from vintage.functions.timeparse import ntz
from vintage.jobs import sqlparts as q
from vintage.operators import quality
from vintage.operators.dedup import latest_readings, newest_per_key, parse_versions
from vintage.operators.merge import merge_newer as merge_newer_op
from vintage.operators.merge import merge_outcomes
from vintage.sources.tables import new_work_dir, read_table

KEYS = ["city", "obs_time"]
AS_OF = "2025-02-15 00:00:00"


def parse_payload(spark: SparkSession, base: str) -> DataFrame:
    """Every landed version with its payload parsed to the four typed metrics."""
    return parse_versions(read_table(spark, base, "landed_readings"))


PARSE_PAYLOAD_SQL = f"SELECT city, obs_time, {q.metrics()}, ingested_at FROM landed_readings"


def latest_per_key(spark: SparkSession, base: str) -> DataFrame:
    """The newest version of every reading in the landed version log, typed."""
    return latest_readings(read_table(spark, base, "landed_readings"))


LATEST_PER_KEY_SQL = f"SELECT * FROM {q.latest('landed_readings')}"


def silver_as_of(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Silver as it was known at ``as_of``: newest version stamped at or before it."""
    landed = read_table(spark, base, "landed_readings").filter(F.col("ingested_at") <= ntz(as_of))
    return latest_readings(landed)


SILVER_AS_OF_SQL = (
    f"SELECT * FROM {q.latest(f'(SELECT * FROM landed_readings WHERE ingested_at <= TIMESTAMP {AS_OF!r})')}"
)


def merge_newer(spark: SparkSession, base: str) -> DataFrame:
    """Newest landed versions merged into silver, replacing only strictly newer."""
    target = read_table(spark, base, "silver_readings")
    source = latest_readings(read_table(spark, base, "landed_readings"))
    return merge_newer_op(target, source, KEYS, "ingested_at")


MERGE_NEWER_SQL = q.merge_newer(f"SELECT * FROM {q.latest('landed_readings')}")


def merge_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    """Dry run of the silver merge: per city, readings inserted, updated, rejected
    as stale and left untouched."""
    target = read_table(spark, base, "silver_readings")
    source = latest_readings(read_table(spark, base, "landed_readings"))
    o = merge_outcomes(target, source, KEYS, "ingested_at")
    return o.groupBy("city").agg(
        *[F.count_if(F.col("outcome") == x).alias(x) for x in ("inserted", "updated", "stale", "untouched")]
    )


MERGE_OUTCOME_COUNTS_SQL = f"""
WITH s AS {q.latest('landed_readings')},
t AS (
  SELECT t.city, t.ingested_at, s.ingested_at AS s_ingested_at, s.city IS NOT NULL AS matched
  FROM silver_readings t LEFT JOIN s ON t.city = s.city AND t.obs_time = s.obs_time),
o AS (
  SELECT city, CASE WHEN NOT matched THEN 'untouched'
    WHEN ingested_at IS NOT NULL AND s_ingested_at > ingested_at THEN 'updated' ELSE 'stale' END AS outcome
  FROM t
  UNION ALL
  SELECT city, 'inserted' FROM s WHERE NOT EXISTS (
    SELECT 1 FROM silver_readings x WHERE x.city = s.city AND x.obs_time = s.obs_time))
SELECT city, count(*) FILTER (WHERE outcome = 'inserted') AS inserted,
  count(*) FILTER (WHERE outcome = 'updated') AS updated,
  count(*) FILTER (WHERE outcome = 'stale') AS stale,
  count(*) FILTER (WHERE outcome = 'untouched') AS untouched
FROM o GROUP BY city
"""


def merge_batches_in_order(spark: SparkSession, base: str) -> DataFrame:
    """Silver after applying each landing file in order as its own newest-wins merge.

    Replaying file by file would take one merge (one job) per file.  The same
    result in one pass: the newest row of each key within each file; across files
    the greatest stamp wins and, since only a strictly newer stamp replaces, the
    earliest file among equal stamps keeps its row; that winner then merges into
    silver once.  Every step is an aggregate combined map-side or an equi-join,
    so a hot key is never sorted in one task.
    """
    landed = read_table(spark, base, "landed_readings").select(
        "city", "obs_time", "payload", "ingested_at", "landing_file"
    )
    per_file = newest_per_key(landed, ["city", "obs_time", "landing_file"], "ingested_at", ["payload"])
    newest_at = per_file.groupBy("city", "obs_time").agg(F.max("ingested_at").alias("ingested_at"))
    at_newest = per_file.join(newest_at, ["city", "obs_time", "ingested_at"])
    winners = at_newest.groupBy("city", "obs_time", "ingested_at").agg(
        F.min(F.struct("landing_file", "payload")).getField("payload").alias("payload")
    )
    source = with_metrics(winners).select("city", "obs_time", *SILVER_METRICS, "ingested_at")
    return merge_newer_op(read_table(spark, base, "silver_readings"), source, KEYS, "ingested_at")


MERGE_BATCHES_IN_ORDER_SQL = q.merge_newer(f"""
SELECT city, obs_time, {q.metrics()}, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY city, obs_time ORDER BY ingested_at DESC, landing_file) AS rk FROM (
    SELECT *, row_number() OVER (PARTITION BY city, obs_time, landing_file ORDER BY ingested_at DESC, payload DESC) AS rf
    FROM landed_readings) WHERE rf = 1) WHERE rk = 1
""")


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Reading keys occurring more than once in silver (NULLs group together)."""
    silver = read_table(spark, base, "silver_readings")
    return silver.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


DUPLICATE_KEYS_SQL = "SELECT city, obs_time, count(*) AS n FROM silver_readings GROUP BY ALL HAVING count(*) > 1"


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Every gate in one report: silver gates and the staging write constraints
    over the landed rows."""
    silver = read_table(spark, base, "silver_readings")
    landed = read_table(spark, base, "landed_readings")
    return quality.silver_checks(silver).unionByName(quality.constraint_checks(landed))


QUALITY_REPORT_SQL = (
    q.silver_gates("SELECT * FROM silver_readings")
    + """
UNION ALL
SELECT 'write_constraints', count(*) FILTER (WHERE city IS NULL OR obs_time IS NULL OR payload IS NULL
  OR length(city) > 64 OR NOT json_valid(payload)), count(*),
  count(*) FILTER (WHERE city IS NULL OR obs_time IS NULL OR payload IS NULL
  OR length(city) > 64 OR NOT json_valid(payload)) = 0 FROM landed_readings
"""
)


def staging_write_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Landed rows the staging table would reject, with the first reason.  They
    are kept in their own quarantine table; the passing rows are written as the
    rows that continue to the upsert.  Returns the quarantine table."""
    from vintage.plans.refresh import split_by_reason

    landed = read_table(spark, base, "landed_readings")
    reason = quality.write_constraint_violation(F.col("city"), F.col("obs_time"), F.col("payload"))
    root = new_work_dir(spark, "staging-constraints")
    _, rejected = split_by_reason(landed.withColumn("reason", reason), f"{root}/passing", f"{root}/quarantine")
    return rejected


STAGING_WRITE_CONSTRAINTS_SQL = """
SELECT * FROM (SELECT city, obs_time, payload, ingested_at, landing_file,
  CASE WHEN city IS NULL OR obs_time IS NULL THEN 'null key' WHEN length(city) > 64 THEN 'city too long'
       WHEN payload IS NULL THEN 'null payload' WHEN NOT json_valid(payload) THEN 'invalid json' END AS reason
  FROM landed_readings) WHERE reason IS NOT NULL
"""


def quarantine_bad_readings(spark: SparkSession, base: str) -> DataFrame:
    """Newest readings split into clean and quarantined, with the first rule broken."""
    from vintage.operators.anomalies import quarantine
    from vintage.plans.refresh import split_by_reason

    classified = quarantine(latest_readings(read_table(spark, base, "landed_readings")))
    root = new_work_dir(spark, "quarantine")
    clean, held = split_by_reason(classified, f"{root}/clean", f"{root}/quarantined")
    return clean.unionByName(held)


QUARANTINE_BAD_READINGS_SQL = f"""
SELECT city, obs_time, temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh, ingested_at,
  reason IS NOT NULL AS quarantined, reason FROM (
  SELECT *, CASE WHEN city IS NULL OR obs_time IS NULL THEN 'null key'
    WHEN date_trunc('hour', obs_time) <> obs_time THEN 'not on the hour'
    WHEN obs_time > ingested_at THEN 'future'
    WHEN isnan(temperature_c) OR temperature_c < -90 OR temperature_c > 60 THEN 'temperature out of range'
  END AS reason FROM {q.latest('landed_readings')})
"""


def temperature_nowcast_model(spark: SparkSession, base: str) -> DataFrame:
    """Per-station nowcast of temperature from hour of day and the previous hour,
    fitted on plausible silver readings, predicting every missing or suspect hour."""
    from vintage.operators.nowcast import nowcast

    return nowcast(read_table(spark, base, "silver_readings"))

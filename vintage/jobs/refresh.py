"""Refresh jobs: merging the landed versions into silver behind the gates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.jobs import sqlparts as q
from vintage.operators.dedup import latest_readings
from vintage.plans import refresh, repair, withdraw
from vintage.schemas import SILVER
from vintage.sources.tables import new_work_dir, read_table, table_path


def _published_copy(spark: SparkSession, base: str, root: str) -> str:
    """Publish ``silver_readings`` as a date-partitioned silver table under ``root``."""
    path = f"{root}/silver"
    refresh.replace_silver(spark, read_table(spark, base, "silver_readings"), path)
    return path


def silver_merge_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Parse the landed versions, keep each reading's newest, merge into silver
    only when strictly newer, gate the merged table and write it.

    The gate report is written beside the table (``<root>/silver_gates``).  The
    merged table is written even when a gate fails, as the refresh it replaces
    did; use ``guarded_silver_publish`` to keep failing data out.
    """
    root = new_work_dir(spark, "silver-refresh")
    published = _published_copy(spark, base, root)
    source = latest_readings(read_table(spark, base, "landed_readings"))
    _, report = refresh.merge_and_gate(spark, published, source, f"{root}/pending")
    report.write.parquet(f"{root}/silver_gates")
    refresh.publish_silver(spark, published, f"{root}/pending")
    return refresh.read_silver(spark, published).select(*SILVER.fieldNames())


SILVER_MERGE_REFRESH_SQL = q.merge_newer(f"SELECT * FROM {q.latest('landed_readings')}")


def guarded_silver_publish(spark: SparkSession, base: str) -> DataFrame:
    """Merge into a would-be silver, gate it, and replace the affected dates of
    the published silver only if every gate passes.  Returns the gate report."""
    root = new_work_dir(spark, "guarded-silver")
    published = _published_copy(spark, base, root)
    source = latest_readings(read_table(spark, base, "landed_readings"))
    _, report = refresh.merge_and_gate(spark, published, source, f"{root}/pending")
    report_path = f"{root}/silver_gates"
    report.write.parquet(report_path)
    saved = spark.read.parquet(report_path)
    if saved.filter("NOT passed").isEmpty():
        refresh.publish_silver(spark, published, f"{root}/pending")
    return saved


GUARDED_SILVER_PUBLISH_SQL = q.silver_gates(SILVER_MERGE_REFRESH_SQL)


def silver_repair(spark: SparkSession, base: str) -> DataFrame:
    """Silver chosen anew among its own rows and all landed versions, without NULL or
    repeated keys and impossible temperatures.  Gate results are recorded beside it."""
    silver, landed = (read_table(spark, base, name) for name in ("silver_readings", "landed_readings"))
    return repair.repair_silver(spark, silver, landed, new_work_dir(spark, "silver-repair"), enforce=False)


SILVER_REPAIR_SQL = f"""
WITH c AS (
  SELECT city, obs_time, temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh, ingested_at, 1 AS own, NULL AS payload
  FROM silver_readings
  UNION ALL SELECT city, obs_time, {q.metrics()}, ingested_at, 0, payload FROM landed_readings),
fit AS (SELECT * FROM c WHERE city IS NOT NULL AND obs_time = date_trunc('hour', obs_time)
        AND (temperature_c IS NULL OR NOT isnan(temperature_c) AND temperature_c >= -90 AND temperature_c <= 60))
SELECT * EXCLUDE (own, payload) FROM fit
QUALIFY row_number() OVER (PARTITION BY city, obs_time ORDER BY ingested_at DESC NULLS LAST, own DESC, payload DESC NULLS LAST,
  temperature_c DESC NULLS LAST, humidity_pct DESC NULLS LAST, precipitation_mm DESC NULLS LAST, wind_speed_kmh DESC NULLS LAST) = 1
"""


FAULTY_FILES = "batch_20250210T"


def withdraw_landing_files(spark: SparkSession, base: str, named: str = FAULTY_FILES) -> DataFrame:
    """Load all landing files, then take back those whose name contains ``named``; returns
    gold, which is as if they had never landed."""
    root = new_work_dir(spark, "withdrawal")
    withdraw.load_files(spark, table_path(base, "landed_readings"), root, enforce=False)
    return withdraw.withdraw_files(spark, root, F.col("landing_file").contains(named), enforce=False)


WITHDRAW_LANDING_FILES_SQL = q.rollup(
    q.latest(f"(SELECT * FROM landed_readings WHERE landing_file IS NULL OR NOT contains(landing_file, '{FAULTY_FILES}'))")
)

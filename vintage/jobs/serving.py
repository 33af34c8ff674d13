"""Serving jobs: gold conformed to serving types, upserted, reconciled, counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.jobs import sqlparts as q
from vintage.operators.rollup import daily_rollup
from vintage.plans import publish
from vintage.schemas import GOLD_VALUES, SERVING
from vintage.sources.buckets import Buckets
from vintage.sources.tables import new_work_dir, read_table

RUN_TS = "2025-04-01 00:00:00"


def _gold(spark: SparkSession, base: str) -> DataFrame:
    """Gold over silver rows with a complete key (the silver key gate stops the rest)."""
    silver = read_table(spark, base, "silver_readings").filter(
        F.col("city").isNotNull() & F.col("obs_time").isNotNull()
    )
    return daily_rollup(silver)


_GOLD_SQL = q.rollup("(SELECT * FROM silver_readings WHERE city IS NOT NULL AND obs_time IS NOT NULL)")


def serving_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Serving after upserting gold: source wins, stamp moves only on change."""
    return publish.upsert_serving(read_table(spark, base, "daily_serving"), _gold(spark, base), RUN_TS)


SERVING_UPSERT_SQL = f"""
WITH g AS ({_GOLD_SQL}), t AS (SELECT * FROM daily_serving)
SELECT coalesce(g.city, t.city) AS city, coalesce(g.obs_date, t.obs_date) AS obs_date,
  CASE WHEN g.city IS NOT NULL THEN g.avg_temp_c ELSE t.avg_temp_c END AS avg_temp_c,
  CASE WHEN g.city IS NOT NULL THEN g.min_temp_c ELSE t.min_temp_c END AS min_temp_c,
  CASE WHEN g.city IS NOT NULL THEN g.max_temp_c ELSE t.max_temp_c END AS max_temp_c,
  CASE WHEN g.city IS NOT NULL THEN g.avg_humidity_pct ELSE t.avg_humidity_pct END AS avg_humidity_pct,
  CASE WHEN g.city IS NOT NULL THEN g.total_precip_mm ELSE t.total_precip_mm END AS total_precip_mm,
  CASE WHEN g.city IS NOT NULL THEN g.avg_wind_kmh ELSE t.avg_wind_kmh END AS avg_wind_kmh,
  CASE WHEN g.city IS NOT NULL THEN CAST(g.readings AS INTEGER) ELSE t.readings END AS readings,
  CASE WHEN t.city IS NULL THEN TIMESTAMP '{RUN_TS}'
       WHEN g.city IS NULL THEN t.loaded_at
       WHEN g.avg_temp_c IS NOT DISTINCT FROM t.avg_temp_c AND g.min_temp_c IS NOT DISTINCT FROM t.min_temp_c
        AND g.max_temp_c IS NOT DISTINCT FROM t.max_temp_c AND g.avg_humidity_pct IS NOT DISTINCT FROM t.avg_humidity_pct
        AND g.total_precip_mm IS NOT DISTINCT FROM t.total_precip_mm AND g.avg_wind_kmh IS NOT DISTINCT FROM t.avg_wind_kmh
        AND CAST(g.readings AS INTEGER) IS NOT DISTINCT FROM t.readings THEN t.loaded_at
       ELSE TIMESTAMP '{RUN_TS}' END AS loaded_at
FROM g FULL OUTER JOIN t ON g.city = t.city AND g.obs_date = t.obs_date
"""


def serving_extract(spark: SparkSession, base: str) -> DataFrame:
    """Every gold row in the nine serving columns and types; an empty gold is an
    error.  Gold has rows exactly when silver has, so silver is what is checked.
    Nothing is collected."""
    silver = publish.require_rows(read_table(spark, base, "silver_readings"), "silver")
    return publish.conform(daily_rollup(silver))


SERVING_EXTRACT_SQL = (
    "SELECT city, obs_date, avg_temp_c, min_temp_c, max_temp_c, avg_humidity_pct, total_precip_mm, "
    f"avg_wind_kmh, CAST(readings AS INTEGER) AS readings FROM ({q.rollup('silver_readings')})"
)


def serving_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Serving rows that the current gold no longer backs."""
    gold_keys = (
        read_table(spark, base, "silver_readings")
        .filter(F.col("obs_time").isNotNull())
        .select("city", F.col("obs_time").cast("date").alias("obs_date"))
        .distinct()
    )
    serving = read_table(spark, base, "daily_serving")
    return serving.join(gold_keys, ["city", "obs_date"], "left_anti").select("city", "obs_date", "readings", "loaded_at")


SERVING_ORPHANS_SQL = """
SELECT city, obs_date, readings, loaded_at FROM daily_serving d WHERE NOT EXISTS (
  SELECT 1 FROM silver_readings s WHERE s.obs_time IS NOT NULL AND s.city = d.city AND CAST(s.obs_time AS DATE) = d.obs_date)
"""


def publish_preview(spark: SparkSession, base: str) -> DataFrame:
    """Dry run of the serving upsert: per city-day of gold or serving, whether
    publishing would insert it, update it (and how many of its seven values
    change), leave it the same, or keep a serving row that gold no longer has."""
    gold = publish.conform(_gold(spark, base))
    serving = read_table(spark, base, "daily_serving")
    values = [*GOLD_VALUES, "readings"]
    g = gold.select("city", "obs_date", F.struct(*values).alias("_g"))
    s = serving.select("city", "obs_date", F.struct(*values).alias("_s"))
    j = g.join(s, ["city", "obs_date"], "full")
    changed = sum(
        (~F.col(f"_g.{c}").eqNullSafe(F.col(f"_s.{c}"))).cast("int") for c in values
    )
    change = (
        F.when(F.col("_s").isNull(), F.lit("insert"))
        .when(F.col("_g").isNull(), F.lit("serving only"))
        .when(changed > 0, F.lit("update"))
        .otherwise(F.lit("same"))
    )
    return j.select(
        "city", "obs_date", change.alias("change"),
        F.when(F.col("_g").isNotNull() & F.col("_s").isNotNull(), changed).otherwise(F.lit(0)).cast("int").alias("changed_values"),
    )


PUBLISH_PREVIEW_SQL = f"""
WITH g AS ({_GOLD_SQL}), t AS (SELECT * FROM daily_serving),
j AS (SELECT coalesce(g.city, t.city) AS city, coalesce(g.obs_date, t.obs_date) AS obs_date,
  g.city IS NOT NULL AS in_g, t.city IS NOT NULL AS in_t,
  CAST(g.avg_temp_c IS DISTINCT FROM t.avg_temp_c AS INT) + CAST(g.min_temp_c IS DISTINCT FROM t.min_temp_c AS INT)
  + CAST(g.max_temp_c IS DISTINCT FROM t.max_temp_c AS INT) + CAST(g.avg_humidity_pct IS DISTINCT FROM t.avg_humidity_pct AS INT)
  + CAST(g.total_precip_mm IS DISTINCT FROM t.total_precip_mm AS INT) + CAST(g.avg_wind_kmh IS DISTINCT FROM t.avg_wind_kmh AS INT)
  + CAST(CAST(g.readings AS INTEGER) IS DISTINCT FROM t.readings AS INT) AS n
  FROM g FULL OUTER JOIN t ON g.city = t.city AND g.obs_date = t.obs_date)
SELECT city, obs_date,
  CASE WHEN NOT in_t THEN 'insert' WHEN NOT in_g THEN 'serving only' WHEN n > 0 THEN 'update' ELSE 'same' END AS change,
  CASE WHEN in_g AND in_t THEN n ELSE 0 END AS changed_values
FROM j
"""


def publish_serving(spark: SparkSession, base: str) -> DataFrame:
    """Publish gold into a serving table that starts as ``daily_serving``; returns the
    serving table after the run."""
    serving = Buckets(spark, f"{new_work_dir(spark, 'serving')}/daily_serving", SERVING, day="obs_date")
    serving.replace(read_table(spark, base, "daily_serving"))
    result, _ = publish.publish(spark, _gold(spark, base), serving, publish_ts())
    return result


def publish_ts():
    import datetime as dt

    return dt.datetime.fromisoformat(RUN_TS)


PUBLISH_SERVING_SQL = SERVING_UPSERT_SQL


def run_report(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of each stage's table, repeats and NULLs included."""
    stages = [("staging", "staged_readings"), ("bronze", "landed_readings"), ("silver", "silver_readings"), ("serving", "daily_serving")]
    parts = [
        read_table(spark, base, t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(s).alias("stage"), "rows")
        for s, t in stages
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RUN_REPORT_SQL = """
SELECT 'staging' AS stage, count(*) AS rows FROM staged_readings UNION ALL
SELECT 'bronze', count(*) FROM landed_readings UNION ALL
SELECT 'silver', count(*) FROM silver_readings UNION ALL
SELECT 'serving', count(*) FROM daily_serving
"""


def serving_staleness(spark: SparkSession, base: str) -> DataFrame:
    """Serving city-days that newer landed versions have overtaken: per serving
    row, the newest arrival stamp among the landed versions of that city-day,
    and whether it is later than the row's ``loaded_at`` (the day needs a
    refresh and re-publish)."""
    landed = read_table(spark, base, "landed_readings")
    newest = landed.groupBy("city", F.col("obs_time").cast("date").alias("obs_date")).agg(
        F.max("ingested_at").alias("newest_ingested_at")
    )
    serving = read_table(spark, base, "daily_serving").select("city", "obs_date", "loaded_at")
    j = serving.join(newest, ["city", "obs_date"], "left")
    return j.select(
        "city",
        "obs_date",
        "loaded_at",
        "newest_ingested_at",
        F.coalesce(F.col("newest_ingested_at") > F.col("loaded_at"), F.lit(False)).alias("stale"),
    )


SERVING_STALENESS_SQL = """
WITH n AS (SELECT city, CAST(obs_time AS DATE) AS obs_date, max(ingested_at) AS newest_ingested_at
           FROM landed_readings GROUP BY 1, 2)
SELECT s.city, s.obs_date, s.loaded_at, n.newest_ingested_at,
  coalesce(n.newest_ingested_at > s.loaded_at, false) AS stale
FROM daily_serving s LEFT JOIN n ON s.city = n.city AND s.obs_date = n.obs_date
"""

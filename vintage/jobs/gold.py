"""Gold jobs: daily rollups over the newest readings, as of now or a past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.functions.payload import with_metrics
from vintage.functions.timeparse import ntz
from vintage.jobs import sqlparts as q
from vintage.operators import daily_sums, quality
from vintage.operators.anomalies import off_hour
from vintage.operators.dedup import latest_readings
from vintage.operators.merge import merge_newer
from vintage.operators.rollup import daily_rollup as rollup
from vintage.operators.rollup import rollup_aggregates
from vintage.plans import refresh
from vintage.schemas import GOLD_VALUES, PAYLOAD_KEYS, READING_KEY
from vintage.sources.tables import materialize, new_work_dir, read_table

AS_OF = "2025-02-15 00:00:00"
LATER = "2025-03-15 00:00:00"
INCREMENT_AFTER = "2025-03-01 00:00:00"


def daily_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Each station's daily weather from the newest revision of every reading."""
    return rollup(latest_readings(read_table(spark, base, "landed_readings")))


DAILY_ROLLUP_SQL = q.rollup(q.latest("landed_readings"))


def gold_as_of(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """Daily weather as it was known at ``as_of``."""
    landed = read_table(spark, base, "landed_readings").filter(F.col("ingested_at") <= ntz(as_of))
    return rollup(latest_readings(landed))


GOLD_AS_OF_SQL = q.rollup(q.latest(f"(SELECT * FROM landed_readings WHERE ingested_at <= TIMESTAMP {AS_OF!r})"))


def gold_snapshot_diff(spark: SparkSession, base: str, old: str = AS_OF, new: str = LATER) -> DataFrame:
    """Station-days whose rollup differs between what was known at ``old`` and at
    ``new``: 'added', 'removed' or 'changed'.

    Both moments come from one pass: one aggregate keeps, per reading, the newest
    version as of each moment, and one grouping rolls both up side by side, so
    there is no second scan and no join of two rollups.
    """
    landed = read_table(spark, base, "landed_readings").filter(F.col("ingested_at") <= ntz(new))
    version = F.struct("ingested_at", "payload")
    per_key = landed.groupBy("city", "obs_time").agg(
        F.max(F.when(F.col("ingested_at") <= ntz(old), version)).alias("_old"),
        F.max(version).alias("_new"),
    )
    sides = {}
    for side in ("_old", "_new"):
        per_key = with_metrics(per_key, F.col(f"{side}.payload"), {k: f"{side}_{k}" for k in PAYLOAD_KEYS})
        metrics = [F.col(f"{side}_{k}") for k in PAYLOAD_KEYS]
        sides[side] = rollup_aggregates(*metrics, present=F.col(side).isNotNull())
    names = list(GOLD_VALUES) + ["readings"]
    g = per_key.groupBy(F.col("city"), F.col("obs_time").cast("date").alias("obs_date")).agg(
        *[a.alias(f"old_{n}") for a, n in zip(sides["_old"], names)],
        *[a.alias(f"new_{n}") for a, n in zip(sides["_new"], names)],
    )
    in_old, in_new = F.col("old_readings") > 0, F.col("new_readings") > 0
    same = F.lit(True)
    for n in names:
        same = same & F.col(f"old_{n}").eqNullSafe(F.col(f"new_{n}"))
    status = (
        F.when(~in_old, F.lit("added")).when(~in_new, F.lit("removed")).when(~same, F.lit("changed"))
    )
    return g.select(
        "city",
        "obs_date",
        status.alias("status"),
        F.when(in_old, F.col("old_avg_temp_c")).alias("old_avg_temp_c"),
        F.when(in_new, F.col("new_avg_temp_c")).alias("new_avg_temp_c"),
        F.when(in_old, F.col("old_readings")).alias("old_readings"),
        F.when(in_new, F.col("new_readings")).alias("new_readings"),
    ).filter(F.col("status").isNotNull())


def _as_of_rollup_sql(moment: str) -> str:
    return q.rollup(q.latest(f"(SELECT * FROM landed_readings WHERE ingested_at <= TIMESTAMP {moment!r})"))


GOLD_SNAPSHOT_DIFF_SQL = f"""
WITH o AS ({_as_of_rollup_sql(AS_OF)}), n AS ({_as_of_rollup_sql(LATER)}),
j AS (SELECT coalesce(n.city, o.city) AS city, coalesce(n.obs_date, o.obs_date) AS obs_date,
  CASE WHEN o.city IS NULL THEN 'added' WHEN n.city IS NULL THEN 'removed'
       WHEN o.avg_temp_c IS DISTINCT FROM n.avg_temp_c OR o.min_temp_c IS DISTINCT FROM n.min_temp_c
         OR o.max_temp_c IS DISTINCT FROM n.max_temp_c OR o.avg_humidity_pct IS DISTINCT FROM n.avg_humidity_pct
         OR o.total_precip_mm IS DISTINCT FROM n.total_precip_mm OR o.avg_wind_kmh IS DISTINCT FROM n.avg_wind_kmh
         OR o.readings IS DISTINCT FROM n.readings THEN 'changed' END AS status,
  o.avg_temp_c AS old_avg_temp_c, n.avg_temp_c AS new_avg_temp_c, o.readings AS old_readings, n.readings AS new_readings
  FROM o FULL OUTER JOIN n ON o.city = n.city AND o.obs_date = n.obs_date)
SELECT * FROM j WHERE status IS NOT NULL
"""


def corrected_daily_sums(spark: SparkSession, base: str, known_until: str = INCREMENT_AFTER) -> DataFrame:
    """Gold from kept daily sums: those of the readings known at ``known_until``, corrected by
    every version that arrived later instead of being summed again."""
    landed = read_table(spark, base, "landed_readings")
    root = new_work_dir(spark, "daily-sums")
    known = materialize(latest_readings(landed.where(F.col("ingested_at") <= ntz(known_until))), f"{root}/silver", spark)
    sums = materialize(daily_sums.summarise(known), f"{root}/sums", spark)
    later = materialize(latest_readings(landed.where(F.col("ingested_at") > ntz(known_until))), f"{root}/later", spark)
    merged = merge_newer(known, later, READING_KEY, "ingested_at")
    return daily_sums.gold_of(daily_sums.correct(sums, daily_sums.changes(known, later), merged))


CORRECTED_DAILY_SUMS_SQL = DAILY_ROLLUP_SQL


def gold_full_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Replace gold with the rollup of silver, gate it, and return the table."""
    silver = read_table(spark, base, "silver_readings")
    gold_path = f"{new_work_dir(spark, 'gold')}/gold"
    return refresh.replace_gold(spark, silver, gold_path)


GOLD_FULL_REFRESH_SQL = q.rollup("silver_readings")


def gold_gates(spark: SparkSession, base: str) -> DataFrame:
    """Gates on the rollup of silver: not empty, no city-day over 24 readings."""
    return quality.gold_checks(rollup(read_table(spark, base, "silver_readings")))


GOLD_GATES_SQL = f"""
WITH g AS ({q.rollup('silver_readings')})
SELECT 'not_empty' AS "check", count(*) AS observed, count(*) AS total, count(*) > 0 AS passed FROM g
UNION ALL SELECT 'max_24_readings', count(*) FILTER (WHERE readings > 24), count(*),
  count(*) FILTER (WHERE readings > 24) = 0 FROM g
"""


def affected_dates(spark: SparkSession, base: str, after: str = INCREMENT_AFTER) -> DataFrame:
    """Station-days whose gold row can change because the increment (landed rows
    stamped after ``after``) brings a new or strictly newer version."""
    silver = read_table(spark, base, "silver_readings")
    source = latest_readings(read_table(spark, base, "landed_readings").filter(F.col("ingested_at") > ntz(after)))
    # Only silver rows on the increment's own dates can be compared with it.
    candidates = refresh._dates_of(source)
    keys = refresh.affected_keys(silver.filter(F.col("obs_time").cast("date").isin(candidates)), source)
    return keys.groupBy(F.col("city"), F.col("obs_time").cast("date").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("keys")
    )


AFFECTED_DATES_SQL = f"""
WITH s AS {q.latest(f"(SELECT * FROM landed_readings WHERE ingested_at > TIMESTAMP {INCREMENT_AFTER!r})")}
SELECT city, CAST(obs_time AS DATE) AS obs_date, count(*) AS keys FROM s
WHERE NOT EXISTS (SELECT 1 FROM silver_readings t WHERE t.city = s.city AND t.obs_time = s.obs_time)
   OR EXISTS (SELECT 1 FROM silver_readings t WHERE t.city = s.city AND t.obs_time = s.obs_time
              AND t.ingested_at IS NOT NULL AND t.ingested_at < s.ingested_at)
GROUP BY 1, 2
"""


def incremental_gold_refresh(spark: SparkSession, base: str, after: str = INCREMENT_AFTER) -> DataFrame:
    """Gold after merging the increment (landed rows stamped after ``after``) into
    silver, recomputing only the affected dates of a date-partitioned gold.

    The gold gates are recorded beside the table rather than enforced: landed
    feeds carry half-hour readings, which can push a station-day past 24 rows.
    """
    silver = read_table(spark, base, "silver_readings")
    source = latest_readings(read_table(spark, base, "landed_readings").filter(F.col("ingested_at") > ntz(after)))
    root = new_work_dir(spark, "incremental-gold")
    return refresh.incremental_gold(spark, silver, source, f"{root}/silver", f"{root}/gold", enforce=False)


INCREMENTAL_GOLD_REFRESH_SQL = q.rollup(
    "("
    + q.merge_newer(
        "SELECT * FROM "
        + q.latest(f"(SELECT * FROM landed_readings WHERE ingested_at > TIMESTAMP {INCREMENT_AFTER!r})")
    )
    + ")"
)


def day_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per station-day of distinct readings: how many hours, how many on the hour,
    and whether the day is complete (24), short or over-full."""
    keys = read_table(spark, base, "landed_readings").select("city", "obs_time").distinct()
    g = keys.groupBy(F.col("city"), F.col("obs_time").cast("date").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(~off_hour(F.col("obs_time"))).alias("on_hour"),
    )
    status = (
        F.when(F.col("readings") == 24, F.lit("complete"))
        .when(F.col("readings") < 24, F.lit("short"))
        .otherwise(F.lit("over"))
    )
    return g.withColumn("status", status)


DAY_COMPLETENESS_SQL = """
SELECT city, obs_date, readings, on_hour,
  CASE WHEN readings = 24 THEN 'complete' WHEN readings < 24 THEN 'short' ELSE 'over' END AS status
FROM (SELECT city, CAST(obs_time AS DATE) AS obs_date, count(*) AS readings,
        count(*) FILTER (WHERE date_trunc('hour', obs_time) = obs_time) AS on_hour
      FROM (SELECT DISTINCT city, obs_time FROM landed_readings) GROUP BY 1, 2)
"""


def late_corrections(spark: SparkSession, base: str, hours: int = 24) -> DataFrame:
    """Per station-day of the newest readings: how many readings there are, how
    many of them took their final value more than ``hours`` after the hour (late
    corrections that change days already published), and their share."""
    from vintage.functions.timeparse import hours_between
    from vintage.operators.dedup import newest_per_key

    landed = read_table(spark, base, "landed_readings").select("city", "obs_time", "ingested_at", "payload")
    newest = newest_per_key(landed, ["city", "obs_time"], "ingested_at", ["payload"])
    late = hours_between(F.col("obs_time"), F.col("ingested_at")) > F.lit(float(hours))
    g = newest.groupBy(F.col("city"), F.col("obs_time").cast("date").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(late).alias("late_readings")
    )
    return g.withColumn("late_share", (F.col("late_readings") / F.col("readings")).cast("double"))


LATE_CORRECTIONS_SQL = """
WITH n AS (SELECT city, obs_time, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY city, obs_time ORDER BY ingested_at DESC, payload DESC) AS rn
  FROM landed_readings) WHERE rn = 1)
SELECT city, CAST(obs_time AS DATE) AS obs_date, count(*) AS readings,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(obs_time) > 24 * 3600000000) AS late_readings,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(obs_time) > 24 * 3600000000) / count(*) AS late_share
FROM n GROUP BY 1, 2
"""

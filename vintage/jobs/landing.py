"""Landing audits: what each export delivered, redeliveries, revisions and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.jobs import sqlparts as q
from vintage.operators import anomalies, approx, audit
from vintage.operators.dedup import latest_readings
from vintage.operators.periods import reading_periods
from vintage.plans.compact import compact_bronze
from vintage.schemas import SILVER_METRICS
from vintage.sources.tables import new_work_dir, read_table


def _landed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landed_readings")


def landing_batch_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per landing file: rows, distinct readings and cities, stamp range, label."""
    return audit.batch_counts(_landed(spark, base))


LANDING_BATCH_COUNTS_SQL = r"""
SELECT landing_file, regexp_extract(landing_file, 'batch_(.*)\.parquet$', 1) AS batch_label,
  count(*) AS rows, count(DISTINCT (city, obs_time)) AS readings, count(DISTINCT city) AS cities,
  min(ingested_at) AS min_ingested_at, max(ingested_at) AS max_ingested_at
FROM landed_readings GROUP BY landing_file
"""


def redelivered_rows(spark: SparkSession, base: str) -> DataFrame:
    """Landed rows delivered more than once, within or across files."""
    return audit.redelivered(_landed(spark, base))


REDELIVERED_ROWS_SQL = """
SELECT city, obs_time, payload, ingested_at, count(*) AS copies, count(DISTINCT landing_file) AS files
FROM landed_readings GROUP BY ALL HAVING count(*) > 1
"""


def cursor_skip_risk(spark: SparkSession, base: str) -> DataFrame:
    """Versions a strict high-water-mark export would miss."""
    return audit.cursor_skip_risk(_landed(spark, base))


CURSOR_SKIP_RISK_SQL = r"""
WITH f AS (
  SELECT landing_file, regexp_extract(landing_file, '^(.*)/batch_[^/]*$', 1) AS feed,
    regexp_extract(landing_file, 'batch_(.*)\.parquet$', 1) AS label, max(ingested_at) AS mx
  FROM landed_readings GROUP BY 1),
p AS (
  SELECT a.landing_file, (SELECT max(b.mx) FROM f b WHERE b.feed = a.feed
    AND (b.label < a.label OR (b.label = a.label AND b.landing_file < a.landing_file))) AS prior_max FROM f a)
SELECT l.landing_file, l.city, l.obs_time, l.ingested_at, p.prior_max
FROM landed_readings l JOIN p USING (landing_file) WHERE l.ingested_at <= p.prior_max
"""


def off_grid_readings(spark: SparkSession, base: str) -> DataFrame:
    """Landed versions off the whole hour, or stamped before their own hour."""
    return anomalies.off_grid(_landed(spark, base))


OFF_GRID_READINGS_SQL = """
SELECT city, obs_time, ingested_at, landing_file,
  CASE WHEN date_trunc('hour', obs_time) <> obs_time THEN 'off hour' ELSE 'future' END AS problem
FROM landed_readings WHERE date_trunc('hour', obs_time) <> obs_time OR obs_time > ingested_at
"""


def versions_per_station(spark: SparkSession, base: str) -> DataFrame:
    """Per station: rows, distinct hours and share of the version log."""
    landed = _landed(spark, base)
    return audit.station_volume(landed, landed.count())


VERSIONS_PER_STATION_SQL = """
SELECT city, count(*) AS rows, count(DISTINCT obs_time) AS readings,
  count(*) / (SELECT count(*) FROM landed_readings) AS share
FROM landed_readings GROUP BY city
"""


def payload_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct readings per payload anomaly class."""
    landed = audit.with_payload_class(_landed(spark, base).select("city", "obs_time", "payload"))
    per_reading = landed.groupBy("anomaly", "city", "obs_time").agg(F.count(F.lit(1)).alias("_n"))
    return per_reading.groupBy("anomaly").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("readings"))


_KEYS4 = ("temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m")
PAYLOAD_ANOMALIES_SQL = f"""
WITH c AS (SELECT city, obs_time, CASE
  WHEN payload IS NULL OR NOT json_valid(payload) THEN 'invalid json'
  WHEN json_type(payload) <> 'OBJECT' THEN 'not an object'
  WHEN NOT list_has_all(json_keys(payload), {list(_KEYS4)}) THEN 'missing key'
  WHEN {' OR '.join(f"json_type(payload, '$.{k}') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')" for k in _KEYS4)} THEN 'not a number'
  WHEN len(json_keys(payload)) > 4 THEN 'extra key'
  ELSE 'ok' END AS anomaly FROM landed_readings)
SELECT anomaly, count(*) AS rows, count(DISTINCT (city, obs_time)) AS readings FROM c GROUP BY anomaly
"""


def revision_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per reading: versions, first and last arrival, lag and temperature revision."""
    return audit.revision_summary(_landed(spark, base))


REVISION_SUMMARY_SQL = f"""
WITH v AS (SELECT DISTINCT city, obs_time, ingested_at, payload FROM landed_readings),
p AS (SELECT *, {q.metric('payload', 'temperature_2m')} AS t FROM v)
SELECT city, obs_time, count(*) AS versions, min(ingested_at) AS first_ingested_at,
  max(ingested_at) AS last_ingested_at,
  (epoch_us(max(ingested_at)) - epoch_us(obs_time)) / 3600000000.0 AS lag_hours,
  count(DISTINCT coalesce(CAST(t AS VARCHAR), 'null')) > 1 AS temp_revised
FROM p GROUP BY city, obs_time
"""


def revision_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Temperature change from each version to the next, per reading."""
    return audit.revision_deltas(_landed(spark, base))


REVISION_DELTAS_SQL = f"""
WITH v AS (SELECT DISTINCT city, obs_time, ingested_at, payload FROM landed_readings),
p AS (SELECT *, {q.metric('payload', 'temperature_2m')} AS t FROM v),
o AS (SELECT *, lag(ingested_at) OVER w AS prev_ingested_at, lag(t) OVER w AS prev_t,
        row_number() OVER w AS rn
      FROM p WINDOW w AS (PARTITION BY city, obs_time ORDER BY ingested_at, payload))
SELECT city, obs_time, ingested_at, prev_ingested_at, payload, t - prev_t AS temp_delta FROM o WHERE rn > 1
"""


def null_rate_by_station(spark: SparkSession, base: str) -> DataFrame:
    """Per station and metric, the share of newest readings with no value."""
    return audit.null_rates(latest_readings(_landed(spark, base)))


NULL_RATE_BY_STATION_SQL = f"""
WITH r AS {q.latest('landed_readings')}
SELECT city, m.metric, count(*) AS readings, count(*) FILTER (WHERE m.v IS NULL) AS nulls,
  count(*) FILTER (WHERE m.v IS NULL) / count(*) AS null_share
FROM r, LATERAL (VALUES ('temperature_c', temperature_c), ('humidity_pct', humidity_pct),
  ('precipitation_mm', precipitation_mm), ('wind_speed_kmh', wind_speed_kmh)) AS m(metric, v)
GROUP BY city, m.metric
"""


def temperature_anomaly_flags(spark: SparkSession, base: str) -> DataFrame:
    """Newest readings more than four standard deviations from their station's mean."""
    return anomalies.zscore_flags(latest_readings(_landed(spark, base)))


TEMPERATURE_ANOMALY_FLAGS_SQL = f"""
WITH r AS (SELECT * FROM {q.latest('landed_readings')}
           WHERE temperature_c IS NOT NULL AND NOT isnan(temperature_c) AND temperature_c BETWEEN -90 AND 60),
s AS (SELECT city, avg(temperature_c) AS mu, stddev_pop(temperature_c) AS sd FROM r GROUP BY city)
SELECT city, obs_time, temperature_c, (temperature_c - mu) / sd AS z
FROM r JOIN s USING (city) WHERE sd > 0 AND abs((temperature_c - mu) / sd) > 4
"""


def approx_daily_temperature_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 10th/50th/90th percentile temperature per station-day."""
    return approx.daily_temperature_quantiles(latest_readings(_landed(spark, base)))


def approx_arrival_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate percentiles of arrival lag per station."""
    return approx.arrival_lag_quantiles(_landed(spark, base))


def approx_distinct_readings_per_file(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct readings per landing file."""
    return approx.distinct_readings_per_file(_landed(spark, base))


def approx_heavy_stations(spark: SparkSession, base: str) -> DataFrame:
    """Stations that dominate the version log."""
    landed = _landed(spark, base)
    return approx.heavy_stations(landed, landed.count())


def export_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Staging keys never exported, or whose newest landed version differs."""
    from vintage.operators.dedup import newest_per_key

    landed = newest_per_key(
        _landed(spark, base).select("city", "obs_time", "ingested_at", "payload"),
        ["city", "obs_time"],
        "ingested_at",
        ["payload"],
    ).select("city", "obs_time", F.col("ingested_at").alias("landed_ingested_at"), F.col("payload").alias("_lp"))
    staged = read_table(spark, base, "staged_readings").select(
        "city", "obs_time", F.col("ingested_at").alias("staged_ingested_at"), F.col("payload").alias("_sp")
    )
    j = staged.join(landed, ["city", "obs_time"], "left")
    s, l = F.col("staged_ingested_at"), F.col("landed_ingested_at")
    status = (
        F.when(l.isNull(), F.lit("not exported"))
        .when(s > l, F.lit("behind"))
        .when(l > s, F.lit("ahead"))
        .when(F.col("_sp") != F.col("_lp"), F.lit("differs"))
    )
    return j.select("city", "obs_time", status.alias("status"), "staged_ingested_at", "landed_ingested_at").filter(
        F.col("status").isNotNull()
    )


EXPORT_RECONCILE_SQL = """
WITH l AS (SELECT city, obs_time, ingested_at, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY city, obs_time ORDER BY ingested_at DESC, payload DESC) AS rn
  FROM landed_readings) WHERE rn = 1)
SELECT * FROM (
  SELECT s.city, s.obs_time,
    CASE WHEN l.ingested_at IS NULL THEN 'not exported' WHEN s.ingested_at > l.ingested_at THEN 'behind'
         WHEN l.ingested_at > s.ingested_at THEN 'ahead' WHEN s.payload <> l.payload THEN 'differs' END AS status,
    s.ingested_at AS staged_ingested_at, l.ingested_at AS landed_ingested_at
  FROM staged_readings s LEFT JOIN l ON s.city = l.city AND s.obs_time = l.obs_time)
WHERE status IS NOT NULL
"""


def feed_health(spark: SparkSession, base: str) -> DataFrame:
    """Per landing feed: files, rows, rows that repeat an earlier copy, rows off
    the whole hour or stamped before their hour, and the share of rows a strict
    high-water-mark export would have missed."""
    landed = _landed(spark, base).withColumn("_feed", audit.feed(F.col("landing_file")))
    cols = ["city", "obs_time", "payload", "ingested_at"]
    copies = landed.groupBy("_feed", *cols).agg(F.count(F.lit(1)).alias("_n"))
    repeats = copies.groupBy("_feed").agg(F.sum(F.col("_n") - 1).alias("repeated_rows"))
    problems = anomalies.off_grid(_landed(spark, base)).groupBy(
        audit.feed(F.col("landing_file")).alias("_feed")
    ).agg(F.count(F.lit(1)).alias("off_grid_rows"))
    risky = audit.cursor_skip_risk(_landed(spark, base)).groupBy(
        audit.feed(F.col("landing_file")).alias("_feed")
    ).agg(F.count(F.lit(1)).alias("_risky"))
    per_file = landed.groupBy("_feed", "landing_file").agg(F.count(F.lit(1)).alias("_rows"))
    totals = per_file.groupBy("_feed").agg(F.count(F.lit(1)).alias("files"), F.sum("_rows").alias("rows"))
    out = totals.join(repeats, "_feed", "left").join(problems, "_feed", "left").join(risky, "_feed", "left")
    return out.select(
        F.col("_feed").alias("feed"),
        "files",
        "rows",
        F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.coalesce("off_grid_rows", F.lit(0)).cast("bigint").alias("off_grid_rows"),
        (F.coalesce("_risky", F.lit(0)) / F.col("rows")).cast("double").alias("skip_risk_share"),
    )


FEED_HEALTH_SQL = r"""
WITH l AS (SELECT *, regexp_extract(landing_file, '^(.*)/batch_[^/]*$', 1) AS feed,
             regexp_extract(landing_file, 'batch_(.*)\.parquet$', 1) AS label FROM landed_readings),
f AS (SELECT feed, landing_file, label, max(ingested_at) AS mx, count(*) AS n FROM l GROUP BY ALL),
p AS (SELECT a.landing_file, (SELECT max(b.mx) FROM f b WHERE b.feed = a.feed
    AND (b.label < a.label OR (b.label = a.label AND b.landing_file < a.landing_file))) AS prior_max FROM f a),
risky AS (SELECT l.feed, count(*) AS n FROM l JOIN p USING (landing_file) WHERE l.ingested_at <= p.prior_max GROUP BY 1),
rep AS (SELECT feed, sum(c - 1) AS n FROM (SELECT feed, city, obs_time, payload, ingested_at, count(*) AS c FROM l GROUP BY ALL) GROUP BY 1),
og AS (SELECT feed, count(*) AS n FROM l WHERE date_trunc('hour', obs_time) <> obs_time OR obs_time > ingested_at GROUP BY 1),
t AS (SELECT feed, count(*) AS files, sum(n) AS rows FROM f GROUP BY 1)
SELECT t.feed, t.files, t.rows, coalesce(rep.n, 0) AS repeated_rows, coalesce(og.n, 0) AS off_grid_rows,
  coalesce(risky.n, 0) / t.rows AS skip_risk_share
FROM t LEFT JOIN rep USING (feed) LEFT JOIN og USING (feed) LEFT JOIN risky USING (feed)
"""


def station_outages(spark: SparkSession, base: str, min_hours: int = 6) -> DataFrame:
    """Per station, runs of at least ``min_hours`` consecutive whole hours with no
    reading between its first and last one: feed outages, as opposed to the
    scattered gaps the nowcast fills.  The window runs over each station's
    distinct hours, which the calendar bounds whatever the number of versions."""
    from pyspark.sql.window import Window

    from vintage.functions.timeparse import hours_between

    hours = (
        _landed(spark, base)
        .filter(~anomalies.off_hour(F.col("obs_time")))
        .select("city", "obs_time")
        .distinct()
    )
    w = Window.partitionBy("city").orderBy("obs_time")
    nxt = hours.withColumn("_next", F.lead("obs_time").over(w))
    missing = (hours_between(F.col("obs_time"), F.col("_next")) - 1).cast("bigint")
    one_hour = F.make_dt_interval(F.lit(0), F.lit(1), F.lit(0), F.lit(0))
    return nxt.filter(missing >= min_hours).select(
        "city",
        (F.col("obs_time") + one_hour).alias("gap_start"),
        (F.col("_next") - one_hour).alias("gap_end"),
        missing.alias("missing_hours"),
    )


STATION_OUTAGES_SQL = """
WITH h AS (SELECT DISTINCT city, obs_time FROM landed_readings WHERE date_trunc('hour', obs_time) = obs_time),
n AS (SELECT city, obs_time, lead(obs_time) OVER (PARTITION BY city ORDER BY obs_time) AS nxt FROM h)
SELECT city, obs_time + INTERVAL 1 HOUR AS gap_start, nxt - INTERVAL 1 HOUR AS gap_end,
  CAST((epoch_us(nxt) - epoch_us(obs_time)) / 3600000000 - 1 AS BIGINT) AS missing_hours
FROM n WHERE nxt IS NOT NULL AND (epoch_us(nxt) - epoch_us(obs_time)) / 3600000000 - 1 >= 6
"""


def reading_history(spark: SparkSession, base: str) -> DataFrame:
    """Every reading with the periods in which its values were current."""
    return reading_periods(_landed(spark, base))


READING_HISTORY_SQL = f"""
WITH v AS (SELECT city, obs_time, ingested_at, max(payload) AS payload
           FROM landed_readings WHERE ingested_at IS NOT NULL GROUP BY ALL),
p AS (SELECT city, obs_time, {q.metrics()}, ingested_at FROM v),
c AS (SELECT *, row_number() OVER w = 1
        OR {" OR ".join(f"lag({m}) OVER w IS DISTINCT FROM {m}" for m in SILVER_METRICS)} AS starts
      FROM p WINDOW w AS (PARTITION BY city, obs_time ORDER BY ingested_at))
SELECT city, obs_time, {", ".join(SILVER_METRICS)}, ingested_at AS valid_from,
  lead(ingested_at) OVER (PARTITION BY city, obs_time ORDER BY ingested_at) AS valid_to
FROM c WHERE starts
"""


def bronze_compaction(spark: SparkSession, base: str) -> DataFrame:
    """Bronze rewritten into few files without repeats; every version stays."""
    bronze = _landed(spark, base).withColumnRenamed("landing_file", "_source_file")
    return compact_bronze(bronze, f"{new_work_dir(spark, 'compaction')}/bronze")


BRONZE_COMPACTION_SQL = """
SELECT city, obs_time, payload, ingested_at, min(landing_file) AS _source_file
FROM landed_readings GROUP BY city, obs_time, payload, ingested_at
"""

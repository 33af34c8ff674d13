"""Jobs that read the landing table as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintage.sources.tables import new_work_dir, table_path
from vintage.streaming import export_lag, silence


def stream_export_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per landing file, how long its versions had waited when the export took them, to
    size the export schedule."""
    counts = export_lag.count_stamps(spark, table_path(base, "landed_readings"), new_work_dir(spark, "export-lag"))
    return export_lag.export_lags(counts)


STREAM_EXPORT_LAG_SQL = """
WITH r AS (SELECT landing_file, ingested_at, try_strptime(regexp_extract(landing_file, 'batch_([0-9]{8}T[0-9]{6})[.]parquet', 1), '%Y%m%dT%H%M%S') AS batch_at
           FROM landed_readings),
d AS (SELECT *, date_diff('microsecond', ingested_at, batch_at) / 1000000.0 AS delay FROM r),
o AS (SELECT *, row_number() OVER (PARTITION BY landing_file ORDER BY delay) AS n, count(*) OVER (PARTITION BY landing_file) AS total FROM d)
SELECT landing_file, any_value(batch_at) AS batch_at, count(*) AS rows, count(*) FILTER (WHERE delay < 0) AS early,
  min(delay) FILTER (WHERE 100 * n >= 50 * total) AS p50_delay_s, min(delay) FILTER (WHERE 100 * n >= 95 * total) AS p95_delay_s,
  max(delay) AS max_delay_s
FROM o GROUP BY landing_file
"""


def silent_station_alarm(spark: SparkSession, base: str) -> DataFrame:
    """Every silence of more than 36 hours between two arrivals of a station, or since its
    last one."""
    return silence.watch(spark, table_path(base, "landed_readings"), new_work_dir(spark, "silence"))


SILENT_STATION_ALARM_SQL = """
WITH s AS (SELECT DISTINCT city, ingested_at FROM landed_readings),
g AS (SELECT city, ingested_at AS silent_from, lead(ingested_at) OVER (PARTITION BY city ORDER BY ingested_at) AS resumed_at,
        (SELECT max(ingested_at) FROM s) AS newest FROM s)
SELECT city, silent_from, resumed_at, date_diff('microsecond', silent_from, coalesce(resumed_at, newest)) / 3600000000.0 AS silent_hours
FROM g WHERE coalesce(resumed_at, newest) > silent_from + INTERVAL 36 HOUR
"""

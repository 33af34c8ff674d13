"""Export jobs: the cursor table, staging increments and landing batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vintage.plans import export
from vintage.schemas import LANDING
from vintage.sources import snapshots
from vintage.sources.tables import new_work_dir, read_table

PIPELINE = "weather_to_volume"
LOOKUP_NAMES = ("weather_to_volume", "never_run_job")
FIXED_MARK = dt.datetime(2025, 2, 20, 7, 0, 0)
FIRST_RUN = dt.datetime(2025, 2, 21, 8, 0, 0)
LAST_RUN = dt.datetime(2025, 4, 30, 8, 0, 0)


def read_mark(spark: SparkSession, base: str) -> DataFrame:
    """Marks of two export jobs, one of which has never run (1970-01-02)."""
    return export.marks(read_table(spark, base, "etl_watermark"), LOOKUP_NAMES)


READ_MARK_SQL = """
SELECT n.pipeline_name, coalesce(max(w.last_loaded_at), TIMESTAMP '1970-01-02 00:00:00') AS mark
FROM (VALUES ('weather_to_volume'), ('never_run_job')) AS n(pipeline_name)
LEFT JOIN etl_watermark w ON w.pipeline_name = n.pipeline_name GROUP BY n.pipeline_name
"""


def changes_since_mark(spark: SparkSession, base: str) -> DataFrame:
    """Staging rows changed strictly after a fixed mark, in stamp order."""
    staged = read_table(spark, base, "staged_readings")
    return export.changes_since(staged, FIXED_MARK).orderBy("ingested_at")


CHANGES_SINCE_MARK_SQL = """
SELECT city, obs_time, payload, ingested_at FROM staged_readings
WHERE ingested_at > TIMESTAMP '2025-02-20 07:00:00' ORDER BY ingested_at
"""


def advance_mark(spark: SparkSession, base: str) -> DataFrame:
    """The cursor table after exporting everything past the current mark."""
    cursor = read_table(spark, base, "etl_watermark")
    mark = export.read_mark(cursor, PIPELINE)
    batch = export.changes_since(read_table(spark, base, "staged_readings"), mark)
    return export.advance(cursor, PIPELINE, batch)


_MARK = "coalesce((SELECT max(last_loaded_at) FROM etl_watermark WHERE pipeline_name = 'weather_to_volume'), TIMESTAMP '1970-01-02')"

ADVANCE_MARK_SQL = f"""
WITH b AS (SELECT max(ingested_at) AS m FROM staged_readings WHERE ingested_at > {_MARK})
SELECT pipeline_name, last_loaded_at FROM etl_watermark WHERE pipeline_name <> 'weather_to_volume'
UNION ALL
SELECT 'weather_to_volume', coalesce((SELECT m FROM b),
  (SELECT max(last_loaded_at) FROM etl_watermark WHERE pipeline_name = 'weather_to_volume'))
WHERE coalesce((SELECT m FROM b), (SELECT max(last_loaded_at) FROM etl_watermark WHERE pipeline_name = 'weather_to_volume')) IS NOT NULL
"""


def incremental_export(spark: SparkSession, base: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Export staging rows past the mark as a new landing batch, then advance the
    mark.  Returns the batch as written (empty when nothing was new)."""
    root = new_work_dir(spark, "export")
    cursor_root = f"{root}/etl_watermark"
    snapshots.commit(read_table(spark, base, "etl_watermark"), cursor_root)
    staged = read_table(spark, base, "staged_readings")
    path, _ = export.export_increment(spark, staged, cursor_root, PIPELINE, f"{root}/landing", run_ts)
    if path is None:
        return spark.createDataFrame([], LANDING)
    return spark.read.schema(LANDING).parquet(path)


INCREMENTAL_EXPORT_SQL = f"SELECT city, obs_time, payload, ingested_at FROM staged_readings WHERE ingested_at > {_MARK}"


def export_missed_rows(spark: SparkSession, base: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Export the staging rows that the mark passed without exporting them, as a landing
    batch of their own.  Returns the batch as written (empty when no row was missed)."""
    mark = export.read_mark(read_table(spark, base, "etl_watermark"), PIPELINE)
    staged, landed = (read_table(spark, base, name) for name in ("staged_readings", "landed_readings"))
    path = export.export_missed(spark, staged, landed, mark, f"{new_work_dir(spark, 'export')}/landing", run_ts)
    return spark.createDataFrame([], LANDING) if path is None else spark.read.schema(LANDING).parquet(path)


EXPORT_MISSED_ROWS_SQL = f"""
SELECT city, obs_time, payload, ingested_at FROM staged_readings s WHERE ingested_at <= {_MARK} AND NOT EXISTS (
  SELECT 1 FROM landed_readings l WHERE l.city = s.city AND l.obs_time = s.obs_time AND l.ingested_at >= s.ingested_at)
"""


def export_schedule_replay(spark: SparkSession, base: str) -> DataFrame:
    """Daily 08:00 exports from 2025-02-21 to 2025-04-30 replayed over staging:
    rows and the mark after every export that found something."""
    cursor = read_table(spark, base, "etl_watermark")
    mark = export.read_mark(cursor, PIPELINE)
    staged = read_table(spark, base, "staged_readings")
    return export.daily_schedule_replay(staged, mark, FIRST_RUN, LAST_RUN)


# Sequential by construction: a recursive walk over the schedule, one run at a time.
EXPORT_SCHEDULE_REPLAY_SQL = f"""
WITH RECURSIVE runs AS (
  SELECT 0 AS k, CAST(NULL AS TIMESTAMP) AS run_at, {_MARK} AS mark, CAST(0 AS BIGINT) AS rows
  UNION ALL
  SELECT k + 1, TIMESTAMP '2025-02-21 08:00:00' + k * INTERVAL 1 DAY,
    coalesce((SELECT max(ingested_at) FROM staged_readings s WHERE s.ingested_at > mark
              AND s.ingested_at <= TIMESTAMP '2025-02-21 08:00:00' + k * INTERVAL 1 DAY), mark),
    (SELECT count(*) FROM staged_readings s WHERE s.ingested_at > mark
              AND s.ingested_at <= TIMESTAMP '2025-02-21 08:00:00' + k * INTERVAL 1 DAY)
  FROM runs WHERE k < 69)
SELECT run_at, rows, mark AS new_mark FROM runs WHERE k > 0 AND rows > 0
"""

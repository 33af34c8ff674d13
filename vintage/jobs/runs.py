"""The whole daily run, repeated over recorded days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintage.jobs import sqlparts as q
from vintage.plans.daily_run import replay_days
from vintage.schemas import GOLD_VALUES, PAYLOAD_KEYS, SILVER_METRICS
from vintage.sources.tables import new_work_dir, read_table


def repeated_daily_runs(spark: SparkSession, base: str) -> DataFrame:
    """Serving after the daily run was done for every recorded day, starting from nothing;
    ``loaded_at`` tells which run last changed a row."""
    root = new_work_dir(spark, "daily-state")
    return replay_days(spark, root, read_table(spark, base, "daily_fetches"), read_table(spark, base, "locations"))


_VALUES = [*GOLD_VALUES, "readings"]
_RENAMED = ", ".join(f"{k} AS {m}" for k, m in zip(PAYLOAD_KEYS, SILVER_METRICS))
REPEATED_DAILY_RUNS_SQL = f"""
WITH r AS (SELECT u.*, CAST(u.requested_at AS DATE) AS day FROM ({q.unzipped("daily_fetches")}) u JOIN locations l ON l.city = u.city
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND length(u.city) <= 64),
days AS (SELECT DISTINCT CAST(requested_at AS DATE) AS run FROM daily_fetches),
known AS (SELECT *, row_number() OVER (PARTITION BY run, city, obs_time ORDER BY requested_at DESC, response_id DESC) AS rn
          FROM days JOIN r ON day <= run),
gold AS ({q.rollup(f"(SELECT {{'city': city, 'run': run}} AS city, obs_time, {_RENAMED} FROM known WHERE rn = 1)")}),
steps AS (SELECT city.city AS city, city.run AS run, * EXCLUDE (city) FROM gold),
changes AS (SELECT *, lag(run) OVER w IS NULL OR {" OR ".join(f"{v} IS DISTINCT FROM lag({v}) OVER w" for v in _VALUES)} AS changed
            FROM steps WINDOW w AS (PARTITION BY city, obs_date ORDER BY run))
SELECT city, obs_date, {", ".join(f"arg_max_null({v}, run) AS {v}" for v in _VALUES)},
  max(run) FILTER (WHERE changed) + INTERVAL 8 HOUR AS loaded_at
FROM changes GROUP BY city, obs_date
"""

"""SQL fragments (DuckDB dialect) shared by the statements that describe the jobs."""

from __future__ import annotations


def metric(payload: str, key: str) -> str:
    """A payload metric by the parse rule: a JSON number gives its value, the
    string "NaN" gives NaN, anything else (or a non-object payload) NULL."""
    path = f"'$.\"{key}\"'"
    return (
        f"(CASE WHEN json_valid({payload}) AND json_type({payload}) = 'OBJECT' THEN "
        f"CASE WHEN json_type({payload}, {path}) IN ('DOUBLE','BIGINT','UBIGINT','INTEGER','HUGEINT') "
        f"THEN CAST(json_extract({payload}, {path}) AS DOUBLE) "
        f"WHEN json_type({payload}, {path}) = 'VARCHAR' AND json_extract_string({payload}, {path}) = 'NaN' "
        f"THEN CAST('NaN' AS DOUBLE) END END)"
    )


def metrics(payload: str = "payload") -> str:
    return (
        f"{metric(payload, 'temperature_2m')} AS temperature_c, "
        f"{metric(payload, 'relative_humidity_2m')} AS humidity_pct, "
        f"{metric(payload, 'precipitation')} AS precipitation_mm, "
        f"{metric(payload, 'wind_speed_10m')} AS wind_speed_kmh"
    )


def latest(source: str) -> str:
    """Newest version per (city, obs_time) of a version log, parsed."""
    return (
        f"(SELECT city, obs_time, {metrics()}, ingested_at FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY city, obs_time "
        f"ORDER BY ingested_at DESC NULLS LAST, payload DESC) AS rn FROM {source}) WHERE rn = 1)"
    )


_U = "100000000"


def _scaled(x: str) -> str:
    # Exact integer in units of 1e-8, NaN excluded.
    return f"CAST(CAST(CASE WHEN NOT isnan({x}) THEN {x} END AS DECIMAL(24,8)) * {_U} AS HUGEINT)"


def mean(x: str, places: int) -> str:
    m = 10**places
    s = f"sum({_scaled(x)})"
    n = f"count(CASE WHEN NOT isnan({x}) THEN 1 END)"
    return (
        f"(CASE WHEN count(CASE WHEN isnan({x}) THEN 1 END) > 0 THEN CAST('NaN' AS DOUBLE) "
        f"WHEN {n} = 0 THEN NULL ELSE "
        f"CAST(sign({s}) * ((2 * abs({s}) * {m} + {n} * {_U}) // (2 * {n} * {_U})) AS DOUBLE) / {m} END)"
    )


def total(x: str, places: int) -> str:
    m = 10**places
    s = f"sum({_scaled(x)})"
    return (
        f"(CASE WHEN count(CASE WHEN isnan({x}) THEN 1 END) > 0 THEN CAST('NaN' AS DOUBLE) "
        f"WHEN {s} IS NULL THEN NULL ELSE "
        f"CAST(sign({s}) * ((2 * abs({s}) * {m} + {_U}) // (2 * {_U})) AS DOUBLE) / {m} END)"
    )


def rollup(source: str) -> str:
    """Daily rollup of a silver-shaped relation."""
    return (
        f"SELECT city, CAST(obs_time AS DATE) AS obs_date, "
        f"{mean('temperature_c', 2)} AS avg_temp_c, min(temperature_c) AS min_temp_c, "
        f"max(temperature_c) AS max_temp_c, {mean('humidity_pct', 1)} AS avg_humidity_pct, "
        f"{total('precipitation_mm', 2)} AS total_precip_mm, {mean('wind_speed_kmh', 2)} AS avg_wind_kmh, "
        f"count(*) AS readings FROM {source} GROUP BY 1, 2"
    )


def merge_newer(source: str, target: str = "silver_readings") -> str:
    """Version-guarded merge of a newest-per-key ``source`` into ``target``."""
    return f"""
WITH s AS ({source}),
t AS (SELECT * FROM {target}),
kept AS (
  SELECT t.* FROM t WHERE t.city IS NULL OR t.obs_time IS NULL OR NOT EXISTS (
    SELECT 1 FROM s WHERE s.city = t.city AND s.obs_time = t.obs_time
      AND t.ingested_at IS NOT NULL AND s.ingested_at > t.ingested_at)),
replaced AS (
  SELECT s.* FROM t JOIN s ON s.city = t.city AND s.obs_time = t.obs_time
  WHERE t.ingested_at IS NOT NULL AND s.ingested_at > t.ingested_at),
inserted AS (
  SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.city = s.city AND t.obs_time = s.obs_time))
SELECT * FROM kept UNION ALL SELECT * FROM replaced UNION ALL SELECT * FROM inserted
"""


def silver_gates(relation: str) -> str:
    """The five silver gates over a relation, one row per check."""
    return f"""
WITH r AS ({relation}),
c AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE city IS NULL OR obs_time IS NULL) AS null_key,
  count(*) FILTER (WHERE temperature_c IS NULL) AS null_temperature,
  count(*) FILTER (WHERE isnan(temperature_c) OR temperature_c < -90 OR temperature_c > 60) AS temperature_range
  FROM r),
d AS (SELECT count(*) AS dups FROM (SELECT city, obs_time FROM r GROUP BY ALL HAVING count(*) > 1))
SELECT 'not_empty' AS "check", total AS observed, total, total > 0 AS passed FROM c
UNION ALL SELECT 'unique_key', dups, total, dups = 0 FROM c, d
UNION ALL SELECT 'null_key', null_key, total, null_key = 0 FROM c
UNION ALL SELECT 'null_temperature', null_temperature, total,
  coalesce(null_temperature / nullif(total, 0) < 0.05, true) FROM c
UNION ALL SELECT 'temperature_range', temperature_range, total, temperature_range = 0 FROM c
"""


METRIC_KEYS = ("temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m")


def decoded_responses(source: str = "api_responses") -> str:
    """Responses with ``ok``, ``error``, the five hourly arrays and ``n_time``."""
    arrays = ", ".join(
        f"CASE WHEN ok THEN TRY_CAST(json_extract(hourly, '$.{k}') AS DOUBLE[]) END AS {k}" for k in METRIC_KEYS
    )
    return f"""
SELECT response_id, city, requested_at, ok,
  CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status <> 200 THEN 'http ' || CAST(http_status AS VARCHAR)
       WHEN NOT ok THEN 'bad body' END AS error,
  CASE WHEN ok THEN TRY_CAST(json_extract(hourly, '$.time') AS VARCHAR[]) END AS time, {arrays},
  CAST(len(CASE WHEN ok THEN TRY_CAST(json_extract(hourly, '$.time') AS VARCHAR[]) END) AS INTEGER) AS n_time
FROM (SELECT *, coalesce(http_status = 200 AND json_type(hourly) = 'OBJECT', false) AS ok
      FROM (SELECT *, json_extract(TRY_CAST(body AS JSON), '$.hourly') AS hourly FROM {source}))
"""


def exploded_hours(source: str = "api_responses") -> str:
    """One row per time element of every usable response, with its parsed hour,
    and per response ``bad``: a malformed time, or a kept hour beyond a metric
    array."""
    short = " OR ".join(f"i > coalesce(len({k}), 0)" for k in METRIC_KEYS)
    return f"""
WITH d AS ({decoded_responses(source)}),
x AS (SELECT *, CASE WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}')
                     THEN try_strptime(t, '%Y-%m-%dT%H:%M') END AS ts
      FROM (SELECT d.*, unnest(time) AS t, generate_subscripts(time, 1) AS i FROM d WHERE ok))
SELECT *, bool_or(ts IS NULL OR (ts <= requested_at AND ({short}))) OVER (PARTITION BY response_id) AS bad FROM x
"""


def unzipped(source: str = "api_responses") -> str:
    values = ", ".join(f"{k}[i] AS {k}" for k in METRIC_KEYS)
    return f"SELECT response_id, city, requested_at, ts AS obs_time, {values} FROM ({exploded_hours(source)}) WHERE NOT bad AND ts <= requested_at"

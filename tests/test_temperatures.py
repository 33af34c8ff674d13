"""Corrected forecasts and percentiles from summaries."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from vintage.jobs import temperatures
from vintage.operators import corrections, neighbours, summaries
from vintage.operators.dedup import latest_readings
from vintage.sources.buckets import Buckets
from vintage.sources.tables import read_table


def test_corrected_forecasts_are_closer(spark, data_dir):
    rows = temperatures.forecast_correction_model(spark, f"{data_dir}/sf0.01").collect()
    assert all(-90 <= r.corrected_c <= 60 for r in rows)
    seen = [r for r in rows if r.observed_c is not None]
    before, after = (sum(abs(getattr(r, c) - r.observed_c) for r in seen) for c in ("forecast_c", "corrected_c"))
    assert len(seen) > 100 and after < 0.9 * before


def test_known_observations_are_worked_out_once(spark, small):
    plan = temperatures.forecast_correction_model(spark, small)._jdf.queryExecution().optimizedPlan()
    scans = [line for line in plan.toString().split("\n") if "Relation [" in line and "payload" in line]
    assert len(scans) == 1  # for what was observed in the end; the rest is read as written


def test_nothing_learned_passes_forecasts_through(spark):
    schema = "response_id long, city string, obs_time timestamp_ntz, forecast_c double"
    later = spark.createDataFrame([(1, "A", dt.datetime(2020, 1, 1, h), float(h)) for h in range(5)], schema)
    none = spark.createDataFrame([], "city string, obs_time timestamp_ntz, observed_c double")
    found = corrections.correct_forecasts(later.limit(0), none, later).collect()
    assert sorted(r.corrected_c for r in found) == [0.0, 1.0, 2.0, 3.0, 4.0]


def _within(values, q, found):
    """Whether the rank of ``found`` is off by at most 1 % of the values."""
    n = len(values)
    below, upto = sum(v < found for v in values), sum(v <= found for v in values)
    return found in values and below <= q * n + 0.01 * n and upto >= q * n - 0.01 * n


def test_monthly_quantiles_keep_their_bound(spark, small):
    readings = latest_readings(read_table(spark, small, "landed_readings")).where("temperature_c IS NOT NULL AND NOT isnan(temperature_c)")
    values = {}
    for r in readings.select("city", F.trunc("obs_time", "month").alias("m"), "temperature_c").collect():
        for city in (r.city, None):
            values.setdefault((city, r.m), []).append(r.temperature_c)
    found = temperatures.monthly_temperature_quantiles(spark, small).collect()
    assert {(r.city, r.month) for r in found} == set(values) and len(found) == len(values)
    for r in found:
        mine = values[r.city, r.month]
        assert r.n == len(mine)
        assert all(_within(mine, q, v) for q, v in ((0.05, r.p05_temp_c), (0.5, r.p50_temp_c), (0.95, r.p95_temp_c)))


def test_a_corrected_day_replaces_only_its_own_summary(spark, tmp_path):
    rng = random.Random(1)
    schema = "city string, obs_time timestamp_ntz, temperature_c double"
    rows = [(c, dt.datetime(2020, 1, d, h), rng.random()) for c in "AB" for d in (1, 2) for h in range(24)]
    table = Buckets(spark, f"{tmp_path}/days", summaries.SUMMARY, day="day")
    before = {(r.city, r.day): r for r in summaries.replace_days(table, spark.createDataFrame(rows, schema)).collect()}
    corrected = [(c, t, 5.0) for c, t, _ in rows if c == "A" and t.day == 2][:7]
    after = {(r.city, r.day): r for r in summaries.replace_days(table, spark.createDataFrame(corrected, schema)).collect()}
    day = ("A", dt.date(2020, 1, 2))
    nothing = spark.createDataFrame([("C", dt.datetime(2020, 1, 2), None)], schema)
    assert summaries.quantiles(summaries.summarize(nothing), [F.col("city")], {"q": 0.5}).count() == 0
    assert after.pop(day).n == 7 and before.pop(day).n == 24 and after == before


def test_nearest_stations_match_comparing_all(spark):
    """Crowded and empty regions, the date line, the poles, ties and invalid places."""
    rng = random.Random(7)
    places = [(f"c{i}", 50 + rng.random(), 10 + rng.random()) for i in range(60)]
    places += [(f"w{i}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(150)]
    places += [("e1", 0.0, 179.9), ("e2", 0.0, -179.9), ("n1", 89.9, 0.0), ("n2", 89.9, 180.0), ("t1", 0.0, 178.9), ("t2", 0.0, -179.1)]
    places += [("bad", 91.0, 0.0), ("none", None, 0.0), ("same1", 50.5, 10.5), ("same2", 50.5, 10.5)]

    def km(a, b):
        (la, lo), (lb, lp) = (tuple(map(math.radians, p[1:])) for p in (a, b))
        half = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(half)))

    valid = [p for p in places if p[0] not in ("bad", "none")]
    expected = set()
    for a in valid:
        near = sorted((round(km(a, b), 6), b[0]) for b in valid if b is not a and km(a, b) <= 1000)
        expected |= {(a[0], name) for _, name in near[:5]}
    table = spark.createDataFrame(places, "city string, latitude double, longitude double")
    assert {tuple(r) for r in neighbours.nearest(spark, table).collect()} == expected

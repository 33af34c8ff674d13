"""The daily run: each stage's count agrees with what the stage before it handed
over, and later runs continue from the tables the earlier ones left."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from vintage.jobs import fetch
from vintage.operators.quality import QualityGateError
from vintage.plans import daily_run
from vintage.plans.stage import FetchFailedError
from vintage.sources.fetch import ReplayTransport
from vintage.sources.tables import read_table


def test_daily_run_counts_agree(spark, small):
    report = {r["stage"]: r["rows"] for r in daily_run.daily_run_end_to_end(spark, small).collect()}
    assert set(report) == {"fetch_failures", "staging", "landing_batch", "bronze", "silver", "gold", "serving"}

    responses = read_table(spark, small, "api_responses")
    run_day = responses.agg(F.max(F.col("requested_at").cast("date"))).first()[0]
    run_day_rows = fetch.extract_and_stage(spark, small, run_day.isoformat())
    assert report["staging"] == run_day_rows.count()

    # The landing batch is every staged row past the mark; bronze holds exactly that batch.
    mark = (
        read_table(spark, small, "etl_watermark")
        .filter(F.col("pipeline_name") == "weather_to_volume")
        .agg(F.max("last_loaded_at"))
        .first()[0]
    )
    assert report["landing_batch"] == run_day_rows.filter(F.col("ingested_at") > F.lit(mark)).count()
    assert report["bronze"] == report["landing_batch"]
    # Serving keeps every earlier row and adds only city-days it did not have.
    assert report["serving"] >= read_table(spark, small, "daily_serving").count()
    assert report["gold"] > 0 and report["silver"] >= read_table(spark, small, "silver_readings").count()


def _answers(**hours):
    """Responses made up for the test: per station, the temperature of each hour."""
    return ReplayTransport(
        {
            (float(ord(city)), 0.0): (200, json.dumps({"hourly": {
                "time": [f"2020-01-01T{h:02d}:00" for h in range(len(temps))], "temperature_2m": temps,
                "relative_humidity_2m": [50.0] * len(temps), "precipitation": [0.0] * len(temps),
                "wind_speed_10m": [1.0] * len(temps)}}))
            for city, temps in hours.items()
        }
    )


def _rows(spark, root):
    from vintage.plans import refresh

    gold = spark.read.parquet(f"{root}/gold").select("city", "avg_temp_c", "readings")
    tables = (refresh.read_silver(spark, f"{root}/silver"), gold, daily_run.serving_table(spark, root).read())
    return [sorted(map(tuple, t.collect())) for t in tables]


def test_later_runs_continue_from_the_kept_tables(spark, tmp_path):
    root = f"{tmp_path}/state"
    stations = spark.createDataFrame([("A", 65.0, 0.0), ("B", 66.0, 0.0)], "city string, latitude double, longitude double")

    def run(transport):
        report = daily_run.fetch_and_run(spark, root, stations, transport, tasks=2)
        return {r["stage"]: r["rows"] for r in report.collect()}

    first = run(_answers(A=[1.0, 2.0], B=[5.0]))
    assert (first["landing_batch"], first["bronze"], first["silver"], first["gold"]) == (3, 3, 3, 2)

    # One value changed and one hour is new: only those two are exported and loaded.
    second = run(_answers(A=[1.0, 4.0, 7.0], B=[5.0]))
    assert (second["landing_batch"], second["bronze"], second["silver"]) == (2, 5, 4)
    before = _rows(spark, root)
    assert before[1] == [("A", 4.0, 3), ("B", 5.0, 1)]

    third = run(_answers(A=[1.0, 4.0, 7.0], B=[5.0]))
    assert third == second | {"landing_batch": 0}
    assert _rows(spark, root) == before

    # Silver took from bronze only what each run had added to it.
    taken = spark.read.parquet(f"{root}/new_readings/tables").groupBy("batch").count()
    assert sorted(map(tuple, taken.collect())) == [(0, 3), (1, 2)]

    # A failed gate stops the run with silver, gold and serving as they were.
    with pytest.raises(QualityGateError):
        run(_answers(A=[99.0], B=[5.0]))
    assert _rows(spark, root) == before

    # The next run takes up the reading that was stopped, by now corrected.
    run(_answers(A=[3.0], B=[5.0]))
    assert _rows(spark, root)[1] == [("A", 4.67, 3), ("B", 5.0, 1)]


def test_a_failed_station_stops_the_run_after_the_others_are_staged(spark, tmp_path):
    stations = spark.createDataFrame([("A", 65.0, 0.0), ("B", 66.0, 0.0)], "city string, latitude double, longitude double")
    with pytest.raises(FetchFailedError):
        daily_run.fetch_and_run(spark, f"{tmp_path}/s", stations, _answers(A=[1.0]), run_ts=dt.datetime(2020, 1, 2))
    assert [r["city"] for r in daily_run.staging_table(spark, f"{tmp_path}/s").read().collect()] == ["A"]


def test_a_response_without_times_is_a_failure(spark, tmp_path):
    stations = spark.createDataFrame([("A", 65.0, 0.0)], "city string, latitude double, longitude double")
    answer = ReplayTransport({(65.0, 0.0): (200, '{"hourly": {"temperature_2m": [1.0]}}')})  # made up for the test
    with pytest.raises(FetchFailedError):
        daily_run.fetch_and_run(spark, f"{tmp_path}/s", stations, answer)

"""Streams over small landing folders built by the tests."""

import datetime as dt

from vintage.operators.dedup import latest_readings
from vintage.operators.rollup import daily_rollup
from vintage.schemas import LANDING
from vintage.streaming import merge_stream


def _batch(spark, path, rows):
    spark.createDataFrame(rows, LANDING).coalesce(1).write.parquet(path)


def _payload(t):
    return '{"precipitation": 0.0, "temperature_2m": %s, "wind_speed_10m": 1.0, "relative_humidity_2m": 50}' % t


H = dt.datetime(2025, 1, 1, 10)
A1 = dt.datetime(2025, 1, 1, 12)
A2 = dt.datetime(2025, 1, 2, 12)


def test_stream_merge_equals_batch(spark, tmp_path):
    root = str(tmp_path)
    land = f"{root}/landing"
    rows1 = [("A", H, _payload(1), A1), ("B", H, _payload(5), A1), ("A", H + dt.timedelta(days=1), _payload(3), A1)]
    # A later file carrying an older version, and a tie on the stamp with a greater payload.
    rows2 = [("A", H, _payload(0), dt.datetime(2025, 1, 1, 11)), ("B", H, _payload(6), A1), ("C", H, "null", A2)]
    _batch(spark, f"{land}/f/batch_1", rows1)
    merge_stream.stream_merge(spark, land, f"{root}/silver", f"{root}/cp", f"{root}/gold", max_files_per_trigger=1)
    _batch(spark, f"{land}/f/batch_2", rows2)
    merge_stream.stream_merge(spark, land, f"{root}/silver", f"{root}/cp", f"{root}/gold", max_files_per_trigger=1)
    everything = spark.createDataFrame(rows1 + rows2, LANDING)
    want = sorted(map(tuple, latest_readings(everything).collect()), key=str)
    got = sorted(map(tuple, merge_stream.read_state_silver(spark, f"{root}/silver").collect()), key=str)
    assert got == want
    want_gold = sorted(map(tuple, daily_rollup(latest_readings(everything)).collect()), key=str)
    got_gold = sorted(map(tuple, merge_stream.read_gold(spark, f"{root}/gold").collect()), key=str)
    assert got_gold == want_gold


def test_readings_without_an_hour_survive_later_batches(spark, tmp_path):
    import datetime as dt

    from vintage.schemas import LANDING
    from vintage.streaming import merge_stream

    def merge(batch_id, *rows):
        stamped = [(city, hour, f'{{"temperature_2m": {t}}}', dt.datetime(2020, 1, 5 + batch_id)) for city, hour, t in rows]
        merge_stream.merge_batch(spark, spark.createDataFrame(stamped, LANDING), batch_id, f"{tmp_path}/state", f"{tmp_path}/gold")

    merge(0, ("A", None, 1.0))
    merge(1, ("B", None, 2.0), ("B", dt.datetime(2020, 1, 1), 3.0))
    silver = merge_stream.read_state_silver(spark, f"{tmp_path}/state").collect()
    assert sorted(r["temperature_c"] for r in silver) == [1.0, 2.0, 3.0]
    assert sorted(r["avg_temp_c"] for r in merge_stream.read_gold(spark, f"{tmp_path}/gold").collect()) == [1.0, 2.0, 3.0]


def test_a_micro_batch_writes_only_what_it_touches(spark, tmp_path):
    """Many small batches of new hours: rows are written again only when parts are joined."""
    batches, hours = 17, 20

    def merge(i):
        rows = [("A", H + dt.timedelta(hours=hours * i + k), _payload(i), A2) for k in range(hours)]
        rows += [("B", H, _payload(i), A1 + dt.timedelta(minutes=i))]
        merge_stream.merge_batch(spark, spark.createDataFrame(rows, LANDING), i, f"{tmp_path}/state", f"{tmp_path}/gold")

    for i in range(batches):
        merge(i)
    merge(batches - 1)  # a repeated batch changes nothing
    written = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/state").count()
    assert written <= 2 * (batches + 1) * (hours + 1)
    silver = merge_stream.read_state_silver(spark, f"{tmp_path}/state")
    assert silver.count() == batches * hours + 1
    assert silver.where("city = 'B'").first()["temperature_c"] == batches - 1
    want = sorted(map(tuple, daily_rollup(silver).collect()), key=str)
    assert sorted(map(tuple, merge_stream.read_gold(spark, f"{tmp_path}/gold").collect()), key=str) == want
    regold = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/gold").where("city = 'A'").count()
    assert regold <= 2 * (batches + 1) * 2


def test_a_large_change_is_dealt_to_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    """Made-up readings, two versions of each."""
    from vintage.sources import parts

    monkeypatch.setattr(parts, "TASK_ROWS", 50)
    hours = spark.range(500).selectExpr("concat('A', id % 3) AS city", "timestamp_ntz'2025-01-01' + make_interval(0, 0, 0, 0, CAST(id AS INT)) AS obs_time")
    versions = spark.sql("SELECT CAST(id AS STRING) AS payload, timestamp_ntz'2025-02-01' + make_interval(0, 0, 0, CAST(id AS INT)) AS ingested_at FROM range(2)")
    batch = hours.crossJoin(versions).select(*LANDING.fieldNames())
    merge_stream.merge_batch(spark, batch, 0, f"{tmp_path}/state")
    written = list((tmp_path / "state").glob("*/part-*.parquet"))
    assert len(written) > 15
    rows = spark.read.parquet(*map(str, written)).collect()
    assert len(rows) == 500 and {r.payload for r in rows} == {"1"}

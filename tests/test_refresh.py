import datetime as dt

import pytest
from pyspark.sql import functions as F

from vintage.operators import quality
from vintage.operators.dedup import latest_readings
from vintage.plans import refresh
from vintage.schemas import SILVER
from vintage.sources.tables import read_table


def _report(df):
    return sorted(tuple(r) for r in df.collect())


def test_stored_statistics_give_whole_table_gates(spark, odd, tmp_path):
    published = f"{tmp_path}/silver"
    refresh.replace_silver(spark, read_table(spark, odd, "silver_readings"), published)
    landed = read_table(spark, odd, "landed_readings")
    cut = F.lit("2025-02-15 00:00:00").cast("timestamp_ntz")
    first = latest_readings(landed.filter(F.col("ingested_at") <= cut))
    second = latest_readings(landed.filter(F.col("ingested_at") > cut))

    would_be, report = refresh.merge_and_gate(spark, published, first, f"{tmp_path}/p1")
    assert _report(report) == _report(quality.silver_checks(would_be.drop("obs_date")))
    refresh.publish_silver(spark, published, f"{tmp_path}/p1")

    # The second refresh takes untouched dates' counts from the stored statistics.
    would_be, report = refresh.merge_and_gate(spark, published, second, f"{tmp_path}/p2")
    assert _report(report) == _report(quality.silver_checks(would_be.drop("obs_date")))
    refresh.publish_silver(spark, published, f"{tmp_path}/p2")
    full = refresh.read_silver(spark, published).drop("obs_date")
    assert _report(report) == _report(quality.silver_checks(full))


def _silver(spark, *readings):
    """Rows of (city, hour or None, temperature), all stamped with the given minute."""
    at = dt.datetime(2020, 1, 9)
    rows = [(c, t, v, 1.0, 1.0, 1.0, at + dt.timedelta(minutes=m)) for c, t, v, m in readings]
    return spark.createDataFrame(rows, SILVER)


def test_gates_see_what_an_incremental_gold_refresh_wrote(spark, tmp_path):
    day = [dt.datetime(2020, 1, d) for d in (1, 2, 3)]
    silver_path, gold_path = f"{tmp_path}/silver", f"{tmp_path}/gold"
    start = _silver(spark, ("A", day[0], 1.0, 0), ("A", None, 2.0, 0))
    _, report = refresh.merge_and_gate(spark, silver_path, start, f"{tmp_path}/p0")
    refresh.publish_silver(spark, silver_path, f"{tmp_path}/p0")

    # Too hot, and one reading without an hour, which joins the one already there.
    hot = _silver(spark, ("A", day[0], 99.0, 1), ("B", day[1], 99.0, 1), ("B", None, 3.0, 1))
    gold = refresh.incremental_gold(spark, start, hot, silver_path, gold_path)
    assert {(r["city"], r["obs_date"] and r["obs_date"].day, r["avg_temp_c"]) for r in gold.collect()} == {
        ("A", 1, 99.0), ("B", 2, 99.0), ("A", None, 2.0), ("B", None, 3.0)
    }
    would_be, report = refresh.merge_and_gate(spark, silver_path, _silver(spark, ("C", day[2], 1.0, 2)), f"{tmp_path}/p1")
    assert would_be.count() == 5
    assert _report(report) == _report(quality.silver_checks(would_be.drop("obs_date")))
    assert {r["check"]: r["observed"] for r in report.collect()}["temperature_range"] == 2


def test_counts_are_taken_again_after_an_unfinished_publish(spark, tmp_path, monkeypatch):
    day, path = dt.datetime(2020, 1, 1), f"{tmp_path}/silver"
    refresh.merge_and_gate(spark, path, _silver(spark, ("A", day, 1.0, 0)), f"{tmp_path}/p0")
    refresh.publish_silver(spark, path, f"{tmp_path}/p0")
    refresh.merge_and_gate(spark, path, _silver(spark, ("B", day, 99.0, 0)), f"{tmp_path}/p1")
    write = refresh.write_partitioned

    def write_then_stop(*args, **kwargs):
        write(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(refresh, "write_partitioned", write_then_stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.publish_silver(spark, path, f"{tmp_path}/p1")
    would_be, report = refresh.merge_and_gate(spark, path, _silver(spark, ("C", dt.datetime(2020, 1, 2), 1.0, 0)), f"{tmp_path}/p2")
    assert _report(report) == _report(quality.silver_checks(would_be.drop("obs_date")))


def test_failed_gold_gates_keep_the_earlier_gold(spark, tmp_path):
    day = dt.datetime(2020, 1, 1)
    refresh.replace_gold(spark, _silver(spark, ("A", day, 1.0, 0)), f"{tmp_path}/gold")
    with pytest.raises(quality.QualityGateError):
        refresh.replace_gold(spark, _silver(spark, *[("A", day, 2.0, 0)] * 25), f"{tmp_path}/gold")
    assert [r["avg_temp_c"] for r in spark.read.parquet(f"{tmp_path}/gold").collect()] == [1.0]


def test_an_empty_gold_is_not_published(spark, tmp_path):
    from vintage.operators.rollup import daily_rollup
    from vintage.plans import publish
    from vintage.schemas import SERVING
    from vintage.sources.buckets import Buckets
    from vintage.sources.tables import path_exists

    with pytest.raises(publish.EmptyGoldError):
        publish.publish(spark, daily_rollup(_silver(spark)), Buckets(spark, f"{tmp_path}/serving", SERVING, "obs_date"))
    assert not path_exists(spark, f"{tmp_path}/serving")

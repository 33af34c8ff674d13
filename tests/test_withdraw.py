"""Withdrawing faulty landing files."""

import os

from helpers import ts
from pyspark.sql import functions as F

from vintage.compare import normalize
from vintage.operators.dedup import latest_readings
from vintage.operators.rollup import daily_rollup
from vintage.plans import withdraw


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.startswith("part-")}


def test_withdrawn_files_leave_no_trace_and_can_land_again(spark, tmp_path):
    def land(rows):
        made = [(c, ts(t), '{"temperature_2m": %s}' % v, ts(i), f) for c, t, v, i, f in rows]
        schema = "city string, obs_time timestamp_ntz, payload string, ingested_at timestamp_ntz, landing_file string"
        spark.createDataFrame(made, schema).coalesce(1).write.mode("append").parquet(landing)

    def gold_is(rows):
        expected = daily_rollup(latest_readings(rows))
        return normalize(map(tuple, withdraw.read_gold(spark, root).collect())) == normalize(map(tuple, expected.collect()))

    landing, root = f"{tmp_path}/landing", f"{tmp_path}/tables"
    faulty = [
        ("A", "2025-01-01T00:00", 50, "2025-01-02T00:00", "bad1"),  # hides an older version
        ("A", "2025-01-03T00:00", 51, "2025-01-04T00:00", "bad1"),  # the only reading of its date
        ("B", "2025-01-01T00:00", 3, "2025-01-01T05:00", "bad2"),  # delivered by a good file too
    ]
    land([("A", "2025-01-01T00:00", 1, "2025-01-01T05:00", "good"), ("B", "2025-01-01T00:00", 3, "2025-01-01T05:00", "good"),
          ("A", "2025-01-02T00:00", 2, "2025-01-02T05:00", "good"), *faulty])
    withdraw.load_files(spark, landing, root)
    everything = spark.read.parquet(landing)
    assert gold_is(everything)
    other_day = {p: t for p, t in files(root).items() if "obs_date=2025-01-02" in p}

    bad = F.col("landing_file").startswith("bad")
    for _ in range(2):  # a second withdrawal changes nothing
        withdraw.withdraw_files(spark, root, bad)
        assert gold_is(everything.where(~bad))
        assert withdraw.read_bronze(spark, root).count() == 3 and withdraw.read_silver(spark, root).count() == 3
        assert spark.read.parquet(f"{root}/withdrawn").count() == 3
    assert {p: t for p, t in files(root).items() if "obs_date=2025-01-02" in p} == other_day and len(other_day) == 3

    withdraw.load_files(spark, landing, root)  # loads no file again
    assert gold_is(everything.where(~bad))
    land([(*row[:4], "again") for row in faulty])
    withdraw.load_files(spark, landing, root)
    assert gold_is(everything)

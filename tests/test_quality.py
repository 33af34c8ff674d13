from pyspark.sql import functions as F

from vintage.operators import quality
from tests.helpers import silver_df


def _report(df):
    return {r["check"]: (r["observed"], r["total"], r["passed"]) for r in df.collect()}


def _rows(n, temp=1.0, city="A"):
    return [(city, "2024-01-01 %02d:%02d" % (i // 60, i % 60), temp, 1.0, 0.0, 1.0, "2024-01-02 00:00") for i in range(n)]


def test_null_rate_boundary(spark):
    ok = _rows(20) + [("A", "2024-01-02 00:00", None, 1.0, 0.0, 1.0, None)]
    bad = _rows(19) + [("A", "2024-01-02 00:00", None, 1.0, 0.0, 1.0, None)]
    assert _report(quality.silver_checks(silver_df(spark, ok)))["null_temperature"] == (1, 21, True)
    assert _report(quality.silver_checks(silver_df(spark, bad)))["null_temperature"] == (1, 20, False)


def test_range_and_keys(spark):
    nan = float("nan")
    good = [("A", "2024-01-01 00:00", -90.0, 1.0, 0.0, 1.0, None), ("A", "2024-01-01 01:00", 60.0, 1.0, 0.0, 1.0, None),
            ("A", "2024-01-01 02:00", None, 1.0, 0.0, 1.0, None)]
    r = _report(quality.silver_checks(silver_df(spark, good)))
    assert r["temperature_range"] == (0, 3, True) and r["unique_key"] == (0, 3, True) and r["null_key"] == (0, 3, True)
    bad = [("A", "2024-01-01 00:00", -90.1, 1.0, 0.0, 1.0, None), ("A", "2024-01-01 01:00", 60.1, 1.0, 0.0, 1.0, None),
           ("A", "2024-01-01 02:00", nan, 1.0, 0.0, 1.0, None), ("B", "2024-01-01 02:00", 1.0, 1.0, 0.0, 1.0, None),
           ("B", "2024-01-01 02:00", 1.0, 1.0, 0.0, 1.0, None), ("B", "2024-01-01 02:00", 1.0, 1.0, 0.0, 1.0, None),
           (None, "2024-01-01 02:00", 1.0, 1.0, 0.0, 1.0, None), ("C", None, 1.0, 1.0, 0.0, 1.0, None)]
    r = _report(quality.silver_checks(silver_df(spark, bad)))
    assert r["temperature_range"] == (3, 8, False)
    assert r["unique_key"] == (1, 8, False)
    assert r["null_key"] == (2, 8, False)
    assert r["not_empty"] == (8, 8, True)


def test_empty_and_enforce(spark):
    r = quality.silver_checks(silver_df(spark, []))
    assert _report(r)["not_empty"] == (0, 0, False)
    try:
        quality.enforce(r)
    except quality.QualityGateError as e:
        assert "not_empty" in str(e)
    else:
        raise AssertionError("enforce did not raise")


def test_gold_cap(spark):
    gold = spark.createDataFrame([("A", 24), ("B", 25), ("C", 1)], "city string, readings bigint")
    r = _report(quality.gold_checks(gold))
    assert r == {"not_empty": (3, 3, True), "max_24_readings": (1, 3, False)}


def test_write_constraints(spark):
    rows = [("x" * 64, "2024-01-01 00:00:00", "{}"), ("é" * 65, "2024-01-01 00:00:00", "{}"),
            (None, "2024-01-01 00:00:00", "{}"), ("a", None, "{}"), ("a", "2024-01-01 00:00:00", None),
            ("a", "2024-01-01 00:00:00", "{bad"), ("a", "2024-01-01 00:00:00", "null"), ("a", "2024-01-01 00:00:00", "[1]")]
    df = spark.createDataFrame(rows, "city string, t string, payload string").withColumn("obs_time", F.col("t").cast("timestamp_ntz"))
    got = [r["r"] for r in df.select(quality.write_constraint_violation(F.col("city"), F.col("obs_time"), F.col("payload")).alias("r")).collect()]
    assert got == [None, "city too long", "null key", "null key", "null payload", "invalid json", None, None]

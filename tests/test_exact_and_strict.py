"""Exact aggregates at the edges, strict JSON, and writes after a crash."""

import math

import pytest
from pyspark.sql import functions as F

from vintage.functions.payload import is_valid_json, parse_payload
from vintage.functions.rounding import exact_mean, exact_sum
from vintage.sources import snapshots


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "values,mean,total",
    [
        ([1.0, 1e16], 5e15 + 0.5, 1e16 + 1),
        ([1.0, math.inf], math.inf, math.inf),
        ([math.inf, -math.inf], math.nan, math.nan),
        ([1.0, math.nan, None], math.nan, math.nan),
        ([0.004999999], 0.0, 0.0),
        ([0.005, None], 0.01, 0.01),
        ([-0.005], -0.01, -0.01),
        ([9999999.0] * 10_000, 9999999.0, 99999990000.0),
        ([None], None, None),
    ],
)
def test_every_value_counts_exactly(spark, ansi, values, mean, total):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        row = spark.createDataFrame([(v,) for v in values], "x double").agg(exact_mean("x", 2), exact_sum("x", 2)).first()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    for found, expected in zip(row, (mean, total)):
        assert found == expected or (expected is not None and math.isnan(expected) and math.isnan(found))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_values_that_do_not_fit_fail(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="1e20"):
            spark.createDataFrame([(1.0,), (1e30,)], "x double").agg(exact_mean("x", 2)).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize(
    "text,valid,value",
    [
        ('{"temperature_2m": 1}', True, 1.0),
        ('{"temperature_2m": "NaN"}', True, math.nan),
        ("{'temperature_2m': 1}", False, None),
        ('{"temperature_2m": 1} junk', False, None),
        ('{"temperature_2m": 1}, 2', False, None),
        ('{"temperature_2m": NaN}', False, None),
        ('{"temperature_2m": 1, "precipitation": Infinity}', False, None),
        ('{"temperature_2m": 1, "_note": "NaN, Infinity"}', True, 1.0),
        ('{"temperature_2m": 1, "temperature_2m": 2}', True, 2.0),
        ('{"temperature_2m": 1}, {"temperature_2m": 2}', False, None),
        ("", False, None),
        ("null", True, None),
        ("[1]", True, None),
    ],
)
def test_only_valid_json_is_read(spark, text, valid, value):
    row = spark.createDataFrame([(text,)], "p string")
    row = row.select(is_valid_json(F.col("p")).alias("ok"), parse_payload("p")["temperature_2m"].alias("t")).first()
    assert row.ok == valid
    assert row.t == value or (value is not None and math.isnan(value) and math.isnan(row.t))


def test_an_unfinished_snapshot_does_not_block_the_next(spark, tmp_path):
    root = str(tmp_path)
    snapshots.commit(spark.range(1), root)
    (tmp_path / "v000002" / "_temporary").mkdir(parents=True)
    assert snapshots.current(spark, root, spark.range(0).schema).count() == 1
    snapshots.commit(spark.range(3), root)
    assert snapshots.current(spark, root, spark.range(0).schema).count() == 3

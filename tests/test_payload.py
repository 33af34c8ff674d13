import json

from pyspark.sql import functions as F

from vintage.functions.payload import encode_payload, parse_payload, with_metrics
from vintage.operators.audit import with_payload_class
from vintage.schemas import PAYLOAD_KEYS


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    out = df.select("p", parse_payload(F.col("p")).alias("s")).select("p", "s.*").collect()
    return {r["p"]: tuple(r[k] for k in PAYLOAD_KEYS) for r in out}


def test_numbers_and_nan_only(spark):
    got = _parse(
        spark,
        [
            '{"temperature_2m": 1, "relative_humidity_2m": 2.5, "precipitation": null, "wind_speed_10m": "3"}',
            '{"temperature_2m": "NaN"}',
            '{"temperature_2m": "Infinity", "wind_speed_10m": true}',
            '{"Temperature_2m": 1, "temperature_2m_x": 2}',
            '{"temperature_2m": {"v": 1}, "precipitation": [1]}',
        ],
    )
    assert got['{"temperature_2m": 1, "relative_humidity_2m": 2.5, "precipitation": null, "wind_speed_10m": "3"}'] == (
        1.0,
        2.5,
        None,
        None,
    )
    t = got['{"temperature_2m": "NaN"}'][0]
    assert t != t
    assert got['{"temperature_2m": "Infinity", "wind_speed_10m": true}'] == (None, None, None, None)
    assert got['{"Temperature_2m": 1, "temperature_2m_x": 2}'] == (None, None, None, None)
    assert got['{"temperature_2m": {"v": 1}, "precipitation": [1]}'] == (None, None, None, None)


def test_non_objects_give_nulls(spark):
    texts = ["{bad", "[1]", "null", "", '{"temperature_2m": 1, "precip', '[{"temperature_2m": 1}]']
    got = _parse(spark, texts)
    for t in texts:
        assert got[t] == (None, None, None, None), t


def test_with_metrics_parses_once(spark):
    df = spark.createDataFrame([('{"temperature_2m": 9.6}',)], "payload string")
    plan = with_metrics(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_conditions_on_metrics_parse_nothing_again(spark):
    df = spark.createDataFrame([('{"temperature_2m": 9.6}',), ('{"temperature_2m": 99}',), (None,)], "payload string")
    fit = with_metrics(df).where("temperature_c BETWEEN -90 AND 60 AND NOT isnan(temperature_c)")
    assert fit._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    assert [r.temperature_c for r in fit.collect()] == [9.6]


def test_encode_keeps_null_keys(spark):
    df = spark.createDataFrame([(1.5, None, 0.0, 2.0)], ", ".join(f"{k} double" for k in PAYLOAD_KEYS))
    text = df.select(encode_payload({k: F.col(k) for k in PAYLOAD_KEYS}).alias("j")).first()["j"]
    assert json.loads(text) == {"temperature_2m": 1.5, "relative_humidity_2m": None, "precipitation": 0.0, "wind_speed_10m": 2.0}


def test_payload_classes(spark):
    full = '{"temperature_2m": 1, "relative_humidity_2m": 2, "precipitation": null, "wind_speed_10m": 3.5}'
    cases = {
        "{oops": "invalid json",
        "null": "not an object",
        "[1, 2]": "not an object",
        '{"temperature_2m": 1}': "missing key",
        '{"Temperature_2m": 1, "relative_humidity_2m": 2, "precipitation": 0, "wind_speed_10m": 3}': "missing key",
        full.replace("3.5", '"3.5"'): "not a number",
        full.replace("null", '"NaN"'): "not a number",
        full[:-1] + ', "snowfall": 0}': "extra key",
        full: "ok",
    }
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r["p"]: r["c"] for r in with_payload_class(df, "p", "c").collect()}
    assert got == cases

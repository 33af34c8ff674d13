import datetime as dt

from pyspark.sql import functions as F

from vintage.functions.timeparse import batch_label, parse_hour
from vintage.operators.rollup import daily_rollup, report_order
from vintage.plans.export import payload_text
from vintage.sources.tables import register_tables


def test_tables_as_views(spark, small):
    register_tables(spark, small, ["silver_readings"])
    n = spark.sql("SELECT count(*) AS n FROM silver_readings WHERE temperature_c IS NOT NULL").first()["n"]
    assert n == spark.read.parquet(f"{small}/silver_readings.parquet").filter("temperature_c IS NOT NULL").count()


def test_binary_payloads_become_text(spark):
    df = spark.createDataFrame([(bytearray('{"temperature_2m": 1.5, "city": "Zürich"}'.encode()),)], "payload binary")
    assert payload_text(df).first()["payload"] == '{"temperature_2m": 1.5, "city": "Zürich"}'
    text = spark.createDataFrame([("x",)], "payload string")
    assert payload_text(text).schema == text.schema


def test_report_order(spark, small):
    gold = report_order(daily_rollup(spark.read.parquet(f"{small}/silver_readings.parquet")))
    keys = [(r["city"] is None, r["city"] or "", r["obs_date"] or dt.date.min) for r in gold.collect()]
    spark_order = [(k[0], k[1], k[2]) for k in keys]
    assert [k for k in spark_order if not k[0]] == sorted(k for k in spark_order if not k[0])


def test_batch_label_and_hour_parsing(spark):
    assert batch_label(dt.datetime(2025, 3, 1, 7, 5, 9)) == "20250301T070509"
    df = spark.createDataFrame([("2025-03-09T02:30",), ("2025-02-29T00:00",), ("2025-01-01",), ("",), (None,)], "t string")
    got = [r["h"] for r in df.select(parse_hour(F.col("t")).alias("h")).collect()]
    # 02:30 on a daylight-saving change day is a valid UTC wall-clock time.
    assert got == [dt.datetime(2025, 3, 9, 2, 30), None, None, None, None]

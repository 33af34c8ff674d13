"""A station, and a single reading, holding a third of all rows."""

import datetime as dt

from pyspark.sql import functions as F

from vintage.operators import quality
from vintage.operators.dedup import latest_readings
from vintage.operators.rollup import daily_rollup
from vintage.schemas import LANDING

H = dt.datetime(2025, 1, 1, 5)


def _landed(spark):
    base = spark.range(0, 30000).select(
        F.concat(F.lit("S"), (F.col("id") % 100).cast("string")).alias("city"),
        (F.lit(H).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), (F.col("id") % 24).cast("int"))).alias("obs_time"),
        F.format_string('{"temperature_2m": %d}', (F.col("id") % 40).cast("int")).alias("payload"),
        (F.lit(H).cast("timestamp_ntz") + F.make_dt_interval(F.lit(1), F.lit(0), F.lit(0), (F.col("id") % 50).cast("double"))).alias("ingested_at"),
    )
    # The hot reading: 10,000 whole copies of one version and 5,000 distinct versions.
    copies = spark.range(0, 10000).select(
        F.lit("Hot (ZHOT)").alias("city"), F.lit(H).cast("timestamp_ntz").alias("obs_time"),
        F.lit('{"temperature_2m": 1.5}').alias("payload"), F.lit(H).cast("timestamp_ntz").alias("ingested_at"),
    )
    versions = spark.range(0, 5000).select(
        F.lit("Hot (ZHOT)").alias("city"), F.lit(H).cast("timestamp_ntz").alias("obs_time"),
        F.format_string('{"temperature_2m": %d.5}', (F.col("id") % 7).cast("int")).alias("payload"),
        (F.lit(H).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), (F.col("id") % 90).cast("int"))).alias("ingested_at"),
    )
    return base.unionByName(copies).unionByName(versions).select(*LANDING.fieldNames())


def test_hot_reading_resolves_to_one_row(spark):
    landed = _landed(spark).repartition(16)
    latest = latest_readings(landed)
    hot = latest.filter(F.col("city") == "Hot (ZHOT)").collect()
    assert len(hot) == 1
    # The newest stamp is 89 minutes past the hour; among equal stamps the greatest payload text wins.
    assert hot[0]["ingested_at"] == H + dt.timedelta(minutes=89)
    want = max(f'{{"temperature_2m": {i % 7}.5}}' for i in range(5000) if i % 90 == 89)
    assert hot[0]["temperature_c"] == float(want.split(": ")[1][:-1])
    day = daily_rollup(latest).filter(F.col("city") == "Hot (ZHOT)").first()
    assert day["readings"] == 1
    report = {r["check"]: r["observed"] for r in quality.silver_checks(latest).collect()}
    assert report["unique_key"] == 0


def test_copies_collapse_before_the_shuffle(spark):
    plan = latest_readings(_landed(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning(city")

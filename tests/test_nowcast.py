import datetime as dt
import math
import random

from pyspark.sql import functions as F

from vintage.operators import nowcast
from vintage.schemas import SILVER


def _series(n_hours, seed=3):
    """A made-up station: a daily cycle plus slowly wandering noise, with odd rows
    (NULL, NaN and a -999 sentinel) mixed in."""
    rnd = random.Random(seed)
    start = dt.datetime(2025, 1, 1)
    rows, noise = [], 0.0
    for i in range(n_hours):
        t = start + dt.timedelta(hours=i)
        noise = 0.8 * noise + rnd.gauss(0, 0.7)
        temp = 10 + 6 * math.sin(2 * math.pi * (t.hour - 9) / 24) + noise
        rows.append(("Testhaven (ZTST)", t, round(temp, 1), 50.0, 0.0, 5.0, t + dt.timedelta(hours=2)))
    rows[5] = rows[5][:2] + (None,) + rows[5][3:]
    rows[6] = rows[6][:2] + (float("nan"),) + rows[6][3:]
    rows[7] = rows[7][:2] + (-999.0,) + rows[7][3:]
    return rows


def test_held_out_hours_beat_the_station_mean(spark):
    rows = _series(24 * 40)
    df = spark.createDataFrame(rows, SILVER)
    cut = dt.datetime(2025, 2, 1)
    train = nowcast.plausible(df.filter(F.col("obs_time") < F.lit(cut)))
    held = nowcast.plausible(df.filter(F.col("obs_time") >= F.lit(cut)))
    coef = nowcast.fit(train)
    known = nowcast.plausible(df)
    # Each held-out hour is predicted from the hour before it, as a nowcast would.
    targets = held.select("city", "obs_time", F.col("temperature_c").alias("actual"))
    pred = nowcast.predict(targets, known, coef).collect()
    mean = sum(r[2] for r in rows if r[1] < cut and r[2] is not None and -90 <= r[2] <= 60) / len(
        [r for r in rows if r[1] < cut and r[2] is not None and -90 <= r[2] <= 60]
    )
    rmse = math.sqrt(sum((r["predicted_c"] - r["actual"]) ** 2 for r in pred) / len(pred))
    base = math.sqrt(sum((mean - r["actual"]) ** 2 for r in pred) / len(pred))
    assert len(pred) == 24 * 9
    assert all(r["model"] == "lag" for r in pred)
    assert rmse < 0.5 * base


def test_gaps_and_suspects(spark):
    rows = _series(30)
    rows = [r for i, r in enumerate(rows) if i not in (10, 11)]
    got = nowcast.nowcast(spark.createDataFrame(rows, SILVER)).collect()
    reasons = sorted((r["obs_time"].hour, r["reason"]) for r in got)
    assert reasons == [(5, "suspect"), (6, "suspect"), (7, "suspect"), (10, "missing"), (11, "missing")]
    by_hour = {r["obs_time"].hour: r for r in got}
    assert by_hour[10]["model"] == "lag" and by_hour[11]["model"] == "hour_of_day"
    assert all(r["predicted_c"] is not None and -90 < r["predicted_c"] < 60 for r in got)


def test_real_silver_held_out(spark, small):
    from vintage.sources.tables import read_table

    silver = read_table(spark, small, "silver_readings")
    known = nowcast.plausible(silver)
    cut = F.lit("2025-02-20 00:00:00").cast("timestamp_ntz")
    train = known.filter(F.col("obs_time") < cut)
    held = known.filter(F.col("obs_time") >= cut).select("city", "obs_time", F.col("temperature_c").alias("actual"))
    pred = nowcast.predict(held, known, nowcast.fit(train)).filter(F.col("model") == "lag")
    means = train.groupBy("city").agg(F.avg("temperature_c").alias("m"))
    err = pred.join(means, "city").agg(
        F.sqrt(F.avg((F.col("predicted_c") - F.col("actual")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("m") - F.col("actual")) ** 2)).alias("baseline"),
    ).first()
    assert err["model"] < err["baseline"]

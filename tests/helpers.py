"""Small builders shared by the tests."""

import datetime as dt
import math

from vintage.schemas import SILVER


def ts(text):
    return dt.datetime.fromisoformat(text)


def silver_df(spark, rows):
    """rows: (city, obs_time text or None, temperature, humidity, precipitation, wind, ingested_at text or None)."""
    data = [
        (c, ts(t) if t else None, a, b, p, w, ts(i) if i else None) for c, t, a, b, p, w, i in rows
    ]
    return spark.createDataFrame(data, SILVER)


def rows_of(df, *cols):
    cols = cols or df.columns
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=lambda r: tuple((x is None, str(x)) for x in r))


def same_float(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) < 1e-9

"""Per-station temperature nowcast: hour of day plus the previous hour.

For each station a linear model ``t = b0 + b1 sin(wh) + b2 cos(wh) + b3 sin(2wh)
+ b4 cos(2wh) + b5 t_prev`` (w = 2 pi / 24, h the hour of day) is fitted by
least squares with a small ridge term.  A second model without ``t_prev``
covers hours whose previous hour is unknown.

Fitting never moves readings: Spark aggregates the normal-equation sums
(X'X and X'y) per station, combined map-side, so a station with a third of all
rows costs one partial sum per task.  Only the per-station 6x6 solve runs in
numpy, inside ``mapInPandas`` over one row per station.  Predictions are
built-in expressions over the joined coefficients.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintage.operators.quality import out_of_range

RIDGE = 1e-3


def _hour() -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(1), F.lit(0), F.lit(0))


def hour_floor(t: Column) -> Column:
    """The whole hour at or before an NTZ time (no time zone involved)."""
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(t), F.date_part(F.lit("SECOND"), t))


def _harmonics(t: Column) -> list[Column]:
    h = F.hour(t) + F.minute(t) / F.lit(60.0)
    w = 2 * math.pi / 24
    return [F.lit(1.0), F.sin(h * w), F.cos(h * w), F.sin(h * 2 * w), F.cos(h * 2 * w)]


def plausible(readings: DataFrame) -> DataFrame:
    """One reading per key with a usable temperature (not NULL, not NaN, within
    -90..60); repeated keys keep their newest version."""
    t = F.col("temperature_c")
    usable = readings.filter(
        F.col("city").isNotNull() & F.col("obs_time").isNotNull() & t.isNotNull() & ~out_of_range(t)
    )
    newest = usable.groupBy("city", "obs_time").agg(F.max_by("temperature_c", "ingested_at").alias("temperature_c"))
    return newest.filter(F.col("temperature_c").isNotNull())


def with_previous(targets: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``t_prev``: the known temperature one hour earlier (NULL if absent).
    An equi-join on (city, hour - 1h), so gaps in the series are handled."""
    prev = known.select("city", (F.col("obs_time") + _hour()).alias("obs_time"), F.col("temperature_c").alias("t_prev"))
    return targets.join(prev, ["city", "obs_time"], "left")


def _stats(frame: DataFrame, features: list[Column], y: Column, prefix: str) -> list[Column]:
    k = len(features)
    out = [F.count(F.lit(1)).alias(f"{prefix}n")]
    for i in range(k):
        for j in range(i, k):
            out.append(F.sum(features[i] * features[j]).alias(f"{prefix}xx_{i}_{j}"))
        out.append(F.sum(features[i] * y).alias(f"{prefix}xy_{i}"))
    return out


def _solver(k_lag: int, k_base: int):
    def solve_one(row, prefix, k):
        xtx = np.zeros((k, k))
        xty = np.zeros(k)
        for i in range(k):
            xty[i] = row[f"{prefix}xy_{i}"] or 0.0
            for j in range(i, k):
                v = row[f"{prefix}xx_{i}_{j}"] or 0.0
                xtx[i, j] = xtx[j, i] = v
        if not row[f"{prefix}n"]:
            return None
        return np.linalg.solve(xtx + RIDGE * np.eye(k), xty).tolist()

    def solve(batches):
        for pdf in batches:
            lag = [solve_one(r, "l_", k_lag) for _, r in pdf.iterrows()]
            base = [solve_one(r, "b_", k_base) for _, r in pdf.iterrows()]
            yield pd.DataFrame({"city": pdf["city"], "lag_coef": lag, "base_coef": base, "n_train": pdf["b_n"]})

    return solve


def fit(known: DataFrame) -> DataFrame:
    """Per-station coefficients: ``lag_coef`` (with the previous hour) and
    ``base_coef`` (hour of day only), and ``n_train``."""
    train = with_previous(known, known)
    base_x = _harmonics(F.col("obs_time"))
    lag_x = base_x + [F.col("t_prev")]
    y = F.col("temperature_c")
    has_prev = F.col("t_prev").isNotNull()
    lag_x_masked = [F.when(has_prev, x) for x in lag_x]
    stats = train.groupBy("city").agg(
        *_stats(train, lag_x_masked, F.when(has_prev, y), "l_"),
        *_stats(train, base_x, y, "b_"),
    )
    # The lag sums only use rows with a previous hour; their count is the sum
    # of the constant feature squared.
    stats = stats.withColumn("l_n", F.coalesce(F.col("l_xx_0_0"), F.lit(0.0)).cast("bigint"))
    schema = "city string, lag_coef array<double>, base_coef array<double>, n_train bigint"
    return stats.mapInPandas(_solver(len(lag_x), len(base_x)), schema)


def predict(targets: DataFrame, known: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Add ``predicted_c`` and ``model`` ('lag' or 'hour_of_day') to rows with
    ``city`` and ``obs_time``."""
    rows = with_previous(targets, known).join(coefficients, "city", "left")
    base_x = _harmonics(F.col("obs_time"))
    lag_x = base_x + [F.col("t_prev")]

    def dot(coef: str, xs: list[Column]) -> Column:
        total = F.lit(0.0)
        for i, x in enumerate(xs):
            total = total + F.col(coef)[i] * x
        return total

    use_lag = F.col("t_prev").isNotNull() & F.col("lag_coef").isNotNull()
    predicted = F.when(use_lag, dot("lag_coef", lag_x)).otherwise(dot("base_coef", base_x))
    model = F.when(use_lag, F.lit("lag")).when(F.col("base_coef").isNotNull(), F.lit("hour_of_day"))
    return rows.withColumn("predicted_c", predicted).withColumn("model", model).drop(
        "t_prev", "lag_coef", "base_coef", "n_train"
    )


def gaps_and_suspects(readings: DataFrame) -> DataFrame:
    """Hours to predict per station: whole hours between its first and last
    reading that have no reading ('missing'), and readings whose temperature is
    NULL, NaN or outside -90..60 ('suspect').  ``temperature_c`` is the observed
    value (NULL for missing hours)."""
    keyed = readings.filter(F.col("city").isNotNull() & F.col("obs_time").isNotNull())
    t = F.col("temperature_c")
    suspect = keyed.filter(t.isNull() | out_of_range(t)).select(
        "city", "obs_time", "temperature_c", F.lit("suspect").alias("reason")
    )
    span = keyed.groupBy("city").agg(
        F.min("obs_time").alias("_lo"),
        F.max("obs_time").alias("_hi"),
    )
    hours = span.select("city", F.explode(F.sequence(hour_floor(F.col("_lo")), "_hi", _hour())).alias("obs_time"))
    present = keyed.select("city", "obs_time").distinct()
    missing = hours.join(present, ["city", "obs_time"], "left_anti").select(
        "city", "obs_time", F.lit(None).cast("double").alias("temperature_c"), F.lit("missing").alias("reason")
    )
    return suspect.unionByName(missing)


def nowcast(readings: DataFrame) -> DataFrame:
    """Predictions for every missing or suspect hour of silver-shaped readings."""
    known = plausible(readings)
    return predict(gaps_and_suspects(readings), known, fit(known))

"""Daily sums that take corrections.

A station-day is kept as exact totals and counts instead of rounded means.  When a newer
version replaces a reading, the old values are taken off and the new ones added, so its
other readings are not read again.  Only an extreme that was taken off, without a value at
least as extreme in its place, is looked up among the day's readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintage.functions.rounding import exact_result, exact_value
from vintage.schemas import READING_KEY, SILVER_METRICS

DAY = ["city", "obs_date"]
#: Gold column, the metric it comes from, its decimal places, and whether it is a mean.
RESULTS = (
    ("avg_temp_c", "temperature_c", 2, True),
    ("avg_humidity_pct", "humidity_pct", 1, True),
    ("total_precip_mm", "precipitation_mm", 2, False),
    ("avg_wind_kmh", "wind_speed_kmh", 2, True),
)
_INF = float("inf")


def changes(silver: DataFrame, incoming: DataFrame) -> DataFrame:
    """What merging ``incoming`` (one row per reading) into ``silver`` changes: every reading
    that enters, with ``added`` true, and every one that it replaces, with ``added`` false.

    An incoming reading enters when silver has none of its key or a strictly older one.
    """
    old = silver.select(*READING_KEY, F.struct("ingested_at", *SILVER_METRICS).alias("old"))
    pairs = incoming.join(old, list(READING_KEY), "left")
    enters = F.col("old").isNull() | (F.col("old.ingested_at") < F.col("ingested_at"))
    sides = F.array(
        F.struct(F.lit(True).alias("added"), *SILVER_METRICS),
        F.when(F.col("old").isNotNull(), F.struct(F.lit(False).alias("added"), *[F.col(f"old.{m}").alias(m) for m in SILVER_METRICS])),
    )
    sides = F.filter(sides, F.isnotnull)
    return pairs.where(enters).select(*READING_KEY, F.inline(sides))


def _parts(metric: str) -> Column:
    x, sign = F.col(metric), F.when(F.col("added"), 1).otherwise(-1)
    value = exact_value(F.when(~F.isnan(x) & (F.abs(x) < _INF), x))
    counted = {"n": value.isNotNull(), "nan": F.isnan(x), "up": x == _INF, "down": x == -_INF}
    return F.struct(
        F.coalesce(F.sum(F.when(F.col("added"), value).otherwise(-value)), F.lit(0)).cast("decimal(38,18)").alias("total"),
        *[F.coalesce(F.sum(F.when(test, sign)), F.lit(0)).alias(name) for name, test in counted.items()],
    ).alias(metric)


def _per_day(changed: DataFrame) -> DataFrame:
    """``changed`` readings summed per station-day, with the extremes that came and went."""
    t = F.col("temperature_c")
    came, went = F.when(F.col("added"), t), F.when(~F.col("added"), t)
    return changed.groupBy("city", F.col("obs_time").cast("date").alias("obs_date")).agg(
        *map(_parts, SILVER_METRICS),
        F.min(came).alias("low"), F.max(came).alias("high"),
        F.sum(F.when(F.col("added"), 1).otherwise(-1)).alias("readings"),
        F.min(went).alias("gone_low"), F.max(went).alias("gone_high"),
    )


def summarise(readings: DataFrame) -> DataFrame:
    """The sums of every station-day of ``readings``, from nothing."""
    return _per_day(readings.withColumn("added", F.lit(True))).drop("gone_low", "gone_high")


def correct(sums: DataFrame, changed: DataFrame, readings: DataFrame) -> DataFrame:
    """``sums`` after the ``changes``; ``readings`` are those after the change, and are read
    only for station-days that lost an extreme."""
    delta = _per_day(changed)
    own = [F.lit(None).cast("double").alias(c) for c in ("came_low", "came_high", "gone_low", "gone_high")]
    new = [F.lit(None).cast("double").alias(c) for c in ("low", "high")]
    kept = [*DAY, *SILVER_METRICS, "readings"]
    both = sums.select(*kept, "low", "high", *own).unionByName(
        delta.select(*kept, *new, F.col("low").alias("came_low"), F.col("high").alias("came_high"), "gone_low", "gone_high")
    )
    added = both.groupBy(*DAY).agg(
        *[F.struct(*[F.sum(f"{m}.{p}").cast("decimal(38,18)" if p == "total" else "bigint").alias(p)
                     for p in ("total", "n", "nan", "up", "down")]).alias(m) for m in SILVER_METRICS],
        F.sum("readings").alias("readings"),
        *[F.min(c).alias(c) for c in ("low", "came_low", "gone_low")],
        *[F.max(c).alias(c) for c in ("high", "came_high", "gone_high")],
    )
    lost_low = (F.col("gone_low") <= F.col("low")) & F.coalesce(F.col("came_low") > F.col("gone_low"), F.lit(True))
    lost_high = (F.col("gone_high") >= F.col("high")) & F.coalesce(F.col("came_high") < F.col("gone_high"), F.lit(True))
    added = added.withColumn("lost", F.coalesce(lost_low, F.lit(False)) | F.coalesce(lost_high, F.lit(False)))
    of_day = readings.select("city", F.col("obs_time").cast("date").alias("obs_date"), "temperature_c")
    again = of_day.join(added.where("lost").select(*DAY), DAY, "left_semi").groupBy(*DAY)
    found = again.agg(F.min("temperature_c").alias("found_low"), F.max("temperature_c").alias("found_high"))
    return added.join(found, DAY, "left").select(
        *DAY, *SILVER_METRICS,
        F.when(F.col("lost"), F.col("found_low")).otherwise(F.least("low", "came_low")).alias("low"),
        F.when(F.col("lost"), F.col("found_high")).otherwise(F.greatest("high", "came_high")).alias("high"),
        "readings",
    )


def gold_of(sums: DataFrame) -> DataFrame:
    """The daily rollup that ``sums`` stand for."""

    def result(metric: str, places: int, mean: bool) -> Column:
        part = {p: F.col(f"{metric}.{p}") for p in ("total", "n", "nan", "up", "down")}
        undefined = (part["nan"] > 0) | ((part["up"] > 0) & (part["down"] > 0))
        return (
            F.when(undefined, float("nan")).when(part["up"] > 0, _INF).when(part["down"] > 0, -_INF)
            .when(part["n"] > 0, exact_result(part["total"], part["n"], places, mean))
        )

    by_name = {name: result(*how).alias(name) for name, *how in RESULTS}
    return sums.select(
        *DAY, by_name["avg_temp_c"], F.col("low").alias("min_temp_c"), F.col("high").alias("max_temp_c"),
        by_name["avg_humidity_pct"], by_name["total_precip_mm"], by_name["avg_wind_kmh"], "readings",
    )

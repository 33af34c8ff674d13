"""Readings that disagree with nearby stations at the same hour.

Stations are placed on a unit sphere in space, cut into cubes as wide as the search radius,
so that all neighbours lie in the cubes around a station's own, at the poles and the date
line too.  The search starts with a small radius; only stations that find too few
neighbours go on to a wider one, so crowded regions are never compared all with all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vintage.sources.tables import materialize, new_work_dir

EARTH_KM = 6371.0
#: Holds a temperature as written; the mean of two keeps all places.
WRITTEN = "decimal(24,14)"


def _cell(angle_lat: Column, angle_lon: Column, width: float) -> list[Column]:
    """The cube that a point on the unit sphere lies in."""
    x, y, z = F.cos(angle_lat) * F.cos(angle_lon), F.cos(angle_lat) * F.sin(angle_lon), F.sin(angle_lat)
    return [F.floor(v / F.lit(width)).alias(name) for v, name in ((x, "_x"), (y, "_y"), (z, "_z"))]


def _km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def nearest(spark: SparkSession, locations: DataFrame, most: int = 5, within_km: float = 1000.0, steps: int = 3) -> DataFrame:
    """Up to ``most`` other locations nearest to each within ``within_km``: ``city`` and
    ``neighbour``; equally near ones by name.  Locations without valid coordinates take no
    part."""
    folder = new_work_dir(spark, "neighbours")
    placed = locations.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    placed = placed.select("city", F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon"))
    placed = materialize(placed, f"{folder}/placed", spark)
    searching, found = placed, []
    for step in range(steps - 1, -1, -1):
        radius = within_km / 4**step
        width = 2 * math.sin(radius / EARTH_KM / 2) * 1.000001  # the straight line under the arc
        around = F.array(*(F.struct(*(F.lit(d).alias(n) for d, n in zip(ds, "abc"))) for ds in _steps()))
        asking = searching.select("city", "lat", "lon", *_cell(F.col("lat"), F.col("lon"), width), F.explode(around).alias("_d"))
        asking = asking.select(
            "city", "lat", "lon", *((F.col(c) + F.col(f"_d.{d}")).alias(c) for c, d in zip(("_x", "_y", "_z"), "abc"))
        )
        others = placed.select(
            F.col("city").alias("neighbour"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), *_cell(F.col("lat"), F.col("lon"), width)
        )
        km = _km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"))
        pairs = asking.join(others, ["_x", "_y", "_z"]).where(F.col("city") != F.col("neighbour")).withColumn("km", km)
        rank = F.row_number().over(Window.partitionBy("city").orderBy("km", "neighbour"))
        ranked = pairs.where(F.col("km") <= radius).withColumn("_rank", rank).where(F.col("_rank") <= most)
        ranked = materialize(ranked.select("city", "neighbour"), f"{folder}/{step}", spark)
        enough = ranked.groupBy("city").count().where(F.col("count") >= (most if step else 0)).select("city")
        found.append(ranked.join(enough, "city", "left_semi"))
        searching = searching.join(enough, "city", "left_anti")
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result


def _steps() -> list[tuple[int, int, int]]:
    return [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]


def disagreeing(readings: DataFrame, neighbours: DataFrame, limit: float = 8.0) -> DataFrame:
    """Every reading that some neighbour has a reading beside, with the number of those.

    ``expected_c`` is the neighbours' median plus what the station usually differs from it
    by (a median again); ``suspect`` readings are more than ``limit`` away from that.
    """
    exact = readings.select("city", "obs_time", "temperature_c", F.col("temperature_c").cast(WRITTEN).alias("t"))
    beside = exact.select(F.col("city").alias("neighbour"), "obs_time", F.col("t").alias("_t"))
    seen = neighbours.join(beside, "neighbour").groupBy("city", "obs_time").agg(F.sort_array(F.collect_list("_t")).alias("_v"))
    n = F.size("_v")
    middle = F.get("_v", F.floor((n - 1) / 2).cast("int")) + F.get("_v", F.floor(n / 2).cast("int"))
    joined = exact.join(seen.select("city", "obs_time", n.alias("neighbours"), _half(middle).alias("median")), ["city", "obs_time"])
    joined = joined.withColumn("apart", F.col("t") - F.col("median"))
    lower, upper = (F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY apart {way})").cast(WRITTEN) for way in ("ASC", "DESC"))
    usual = joined.groupBy("city").agg(lower.alias("lower"), upper.alias("upper"))
    usual = usual.select("city", _half(F.col("lower") + F.col("upper")).alias("usual"))
    expected = F.col("median") + F.col("usual")
    return joined.join(usual, "city").select(
        "city",
        "obs_time",
        "temperature_c",
        "neighbours",
        expected.cast("double").alias("expected_c"),
        (F.abs(F.col("t") - expected) > F.lit(limit).cast(WRITTEN)).alias("suspect"),
    )


def _half(value: Column) -> Column:
    return (value * F.lit("0.5").cast("decimal(1,1)")).cast(WRITTEN)

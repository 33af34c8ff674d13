"""Audits of the landed version log: batches, redeliveries, revisions, payload drift.

Distinct counts are computed by grouping in stages (finest key first), so every
stage aggregates partially before its shuffle and a hot key or file never
ships its repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vintage.functions.payload import json_value, parse_payload
from vintage.functions.timeparse import hours_between
from vintage.schemas import PAYLOAD_KEYS

FEED_PATTERN = r"^(.*)/batch_[^/]*$"
LABEL_PATTERN = r"batch_(.*)\.parquet$"


def batch_label(landing_file: Column) -> Column:
    """The text between 'batch_' and '.parquet' in a landing file name."""
    return F.regexp_extract(landing_file, LABEL_PATTERN, 1)


def feed(landing_file: Column) -> Column:
    """The folder part of a landing file name before '/batch_'."""
    return F.regexp_extract(landing_file, FEED_PATTERN, 1)


def batch_counts(landed: DataFrame) -> DataFrame:
    """Per landing file: rows, distinct readings, distinct cities and stamp range."""
    per_reading = landed.groupBy("landing_file", "city", "obs_time").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ingested_at").alias("_lo"), F.max("ingested_at").alias("_hi")
    )
    per_city = per_reading.groupBy("landing_file", "city").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_r"), F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi")
    )
    return per_city.groupBy("landing_file").agg(
        F.sum("_n").alias("rows"),
        F.sum("_r").alias("readings"),
        F.count(F.lit(1)).alias("cities"),
        F.min("_lo").alias("min_ingested_at"),
        F.max("_hi").alias("max_ingested_at"),
    ).select(
        "landing_file",
        batch_label(F.col("landing_file")).alias("batch_label"),
        "rows",
        "readings",
        "cities",
        "min_ingested_at",
        "max_ingested_at",
    )


def redelivered(landed: DataFrame) -> DataFrame:
    """Whole rows delivered more than once: copies and the files they came in."""
    cols = ["city", "obs_time", "payload", "ingested_at"]
    per_file = landed.groupBy(*cols, "landing_file").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_file.groupBy(*cols)
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("files"))
        .filter(F.col("copies") > 1)
    )


def cursor_skip_risk(landed: DataFrame) -> DataFrame:
    """Rows a strict high-water-mark export would miss: stamped at or below the
    largest stamp of an earlier file (by batch label) of the same feed.

    The running maximum runs over one row per file, not per landed row; the
    per-file result joins back on the file name.
    """
    files = landed.groupBy("landing_file").agg(F.max("ingested_at").alias("_file_max"))
    files = files.withColumn("_feed", feed(F.col("landing_file"))).withColumn(
        "_label", batch_label(F.col("landing_file"))
    )
    w = Window.partitionBy("_feed").orderBy("_label", "landing_file").rowsBetween(Window.unboundedPreceding, -1)
    prior = files.withColumn("prior_max", F.max("_file_max").over(w)).select("landing_file", "prior_max")
    return (
        landed.join(prior, "landing_file")
        .filter(F.col("ingested_at") <= F.col("prior_max"))
        .select("landing_file", "city", "obs_time", "ingested_at", "prior_max")
    )


def station_volume(landed: DataFrame, total_rows: int) -> DataFrame:
    """Per city: rows, distinct hours and share of all ``total_rows``."""
    per_hour = landed.groupBy("city", "obs_time").agg(F.count(F.lit(1)).alias("_n"))
    return per_hour.groupBy("city").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("readings")
    ).withColumn("share", F.try_divide(F.col("rows"), F.lit(float(total_rows))))


def _numeric_type(t: Column) -> Column:
    return t.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")


def payload_class(parsed: Column) -> Column:
    """The first anomaly of a payload, given as parsed JSON (a VARIANT, NULL when
    the text is not JSON): 'invalid json', 'not an object', 'missing key', 'not
    a number', 'extra key', else 'ok'.  Keys compare case-sensitively."""
    members = F.try_variant_get(parsed, "$", "map<string,variant>")
    keys = F.map_keys(members)
    expected = F.array(*[F.lit(k) for k in PAYLOAD_KEYS])
    missing = F.size(F.array_except(expected, keys)) > 0
    not_number = F.lit(False)
    for k in PAYLOAD_KEYS:
        v = F.try_variant_get(parsed, f"$.{k}", "variant")
        not_number = not_number | ~(F.is_variant_null(v) | _numeric_type(F.schema_of_variant(v)))
    extra = F.size(F.array_except(keys, expected)) > 0
    return (
        F.when(parsed.isNull(), F.lit("invalid json"))
        .when(members.isNull(), F.lit("not an object"))
        .when(missing, F.lit("missing key"))
        .when(not_number, F.lit("not a number"))
        .when(extra, F.lit("extra key"))
        .otherwise(F.lit("ok"))
    )


def with_payload_class(df: DataFrame, payload: str = "payload", name: str = "anomaly") -> DataFrame:
    """``df`` plus the payload's anomaly class.  The text is parsed once into a
    column and classified in the next projection, so the parse is not repeated
    for every check."""
    parsed = df.withColumn("_parsed_json", json_value(F.col(payload)))
    return parsed.select(*[F.col(c) for c in df.columns], payload_class(F.col("_parsed_json")).alias(name))


def revision_summary(landed: DataFrame) -> DataFrame:
    """Per reading: distinct versions, first and last stamp, hours from the hour
    to the last stamp, and whether the parsed temperature was ever revised
    (NULL and NaN each count as a value)."""
    versions = landed.select("city", "obs_time", "ingested_at", "payload").distinct()
    t = parse_payload(F.col("payload")).getField("temperature_2m")
    g = versions.withColumn("_t", t).groupBy("city", "obs_time").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count("_t").alias("_valued"),
        F.min("_t").alias("_lo"),
        F.max("_t").alias("_hi"),
    )
    revised = ((F.col("_valued") > 0) & (F.col("_valued") < F.col("versions"))) | ~F.col("_lo").eqNullSafe(
        F.col("_hi")
    )
    lag = hours_between(F.col("obs_time"), F.col("last_ingested_at"))
    return g.select(
        "city",
        "obs_time",
        "versions",
        "first_ingested_at",
        "last_ingested_at",
        lag.cast("double").alias("lag_hours"),
        revised.alias("temp_revised"),
    )


def revision_deltas(landed: DataFrame) -> DataFrame:
    """For every version with a predecessor (by stamp, then payload text), the
    temperature change from the predecessor.

    A reading's versions are split by arrival hour, so a reading with a huge
    number of versions spreads over many tasks: the predecessor is found within
    the hour by a window, and for an hour's first version it is the last version
    of the reading's previous non-empty hour, found from one summary row per
    reading and hour.
    """
    keys = ["city", "obs_time"]
    versions = landed.select(*keys, "ingested_at", "payload").distinct()
    t = parse_payload(F.col("payload")).getField("temperature_2m")
    hour = F.col("ingested_at") - F.make_dt_interval(
        F.lit(0), F.lit(0), F.minute("ingested_at"), F.date_part(F.lit("SECOND"), F.col("ingested_at"))
    )
    base = versions.withColumn("_t", t).withColumn("_bucket", hour)
    within = Window.partitionBy(*keys, "_bucket").orderBy("ingested_at", "payload")
    windowed = (
        base.withColumn("_lag_at", F.lag("ingested_at").over(within))
        .withColumn("_lag_t", F.lag("_t").over(within))
        .withColumn("_first", F.row_number().over(within) == 1)
    )
    last = base.groupBy(*keys, "_bucket").agg(F.max(F.struct("ingested_at", "payload", "_t")).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last.withColumn("_before", F.lag("_last").over(across)).select(*keys, "_bucket", "_before")
    j = windowed.join(carried, [*keys, "_bucket"], "left")
    first = F.col("_first")
    prev_at = F.when(first, F.col("_before.ingested_at")).otherwise(F.col("_lag_at"))
    prev_t = F.when(first, F.col("_before._t")).otherwise(F.col("_lag_t"))
    return j.filter(~first | F.col("_before").isNotNull()).select(
        *keys,
        "ingested_at",
        prev_at.alias("prev_ingested_at"),
        "payload",
        (F.col("_t") - prev_t).alias("temp_delta"),
    )


def null_rates(readings: DataFrame) -> DataFrame:
    """Per city and silver metric: readings, NULL values (NaN is a value) and share."""
    metrics = ["temperature_c", "humidity_pct", "precipitation_mm", "wind_speed_kmh"]
    g = readings.groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"), *[F.count_if(F.col(m).isNull()).alias(m) for m in metrics]
    )
    rows = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("nulls")) for m in metrics]
    )
    return g.select("city", "readings", F.inline(rows)).select(
        "city", "metric", "readings", "nulls", F.try_divide(F.col("nulls"), F.col("readings")).cast("double").alias("null_share")
    )

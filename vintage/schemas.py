"""Table schemas and the payload field mapping shared by every stage."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The four hourly metrics requested from the forecast API, in request order,
# each paired with the silver column it becomes.
METRICS = (
    ("temperature_2m", "temperature_c"),
    ("relative_humidity_2m", "humidity_pct"),
    ("precipitation", "precipitation_mm"),
    ("wind_speed_10m", "wind_speed_kmh"),
)
PAYLOAD_KEYS = tuple(k for k, _ in METRICS)
SILVER_METRICS = tuple(c for _, c in METRICS)

READING_KEY = ("city", "obs_time")
SERVING_KEY = ("city", "obs_date")

PAYLOAD = StructType([StructField(k, DoubleType()) for k in PAYLOAD_KEYS])

STAGING = StructType(
    [
        StructField("city", StringType()),
        StructField("obs_time", TimestampNTZType()),
        StructField("payload", StringType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)

LANDING = STAGING

BRONZE = StructType(
    STAGING.fields
    + [
        StructField("_source_file", StringType()),
        StructField("_loaded_at", TimestampNTZType()),
    ]
)

SILVER = StructType(
    [
        StructField("city", StringType()),
        StructField("obs_time", TimestampNTZType()),
    ]
    + [StructField(c, DoubleType()) for c in SILVER_METRICS]
    + [StructField("ingested_at", TimestampNTZType())]
)

GOLD_VALUES = (
    "avg_temp_c",
    "min_temp_c",
    "max_temp_c",
    "avg_humidity_pct",
    "total_precip_mm",
    "avg_wind_kmh",
)

GOLD = StructType(
    [
        StructField("city", StringType()),
        StructField("obs_date", DateType()),
    ]
    + [StructField(c, DoubleType()) for c in GOLD_VALUES]
    + [StructField("readings", LongType())]
)

SERVING_COLUMNS = ("city", "obs_date") + GOLD_VALUES + ("readings",)

SERVING = StructType(
    [
        StructField("city", StringType()),
        StructField("obs_date", DateType()),
    ]
    + [StructField(c, DoubleType()) for c in GOLD_VALUES]
    + [
        StructField("readings", IntegerType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

CURSOR = StructType(
    [
        StructField("pipeline_name", StringType()),
        StructField("last_loaded_at", TimestampNTZType()),
    ]
)

LOCATIONS = StructType(
    [
        StructField("city", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
)

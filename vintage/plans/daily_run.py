"""The whole daily run over kept tables: fetch and stage, export past the mark,
refresh bronze, silver and gold, then publish to serving.

Every table lives under one state folder, which the next run continues from:

    staged_readings, daily_serving                   split by day, rewritten where touched
    etl_watermark                                    numbered snapshots
    landing, bronze, silver, gold, checkpoints       Parquet folders

A second run therefore exports only rows past the mark and loads each landing
file once; a run without new readings changes no table's rows.  By default the
run stops at the first failure (a failed station, once the others are staged, or
a failed gate), and the next run takes up what it left.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.functions.timeparse import utc_now
from vintage.operators import extract
from vintage.plans import export, publish, refresh
from vintage.plans.stage import extract_and_stage
from vintage.schemas import CURSOR, SERVING, SILVER, STAGING
from vintage.sources import snapshots
from vintage.sources.buckets import Buckets
from vintage.sources.fetch import RecordedResponses, fetch_responses, land_responses
from vintage.sources.tables import new_work_dir, path_exists, read_table

PIPELINE = "weather_to_volume"


def staging_table(spark: SparkSession, root: str) -> Buckets:
    return Buckets(spark, f"{root}/staged_readings", STAGING, day="obs_time")


def serving_table(spark: SparkSession, root: str) -> Buckets:
    return Buckets(spark, f"{root}/daily_serving", SERVING, day="obs_date")


def start_state(spark: SparkSession, base: str, root: str) -> None:
    """Begin a state folder from the tables under ``base`` instead of empty ones."""
    staging_table(spark, root).replace(read_table(spark, base, "staged_readings"))
    serving_table(spark, root).replace(read_table(spark, base, "daily_serving"))
    snapshots.commit(read_table(spark, base, "etl_watermark").select(*CURSOR.fieldNames()), f"{root}/etl_watermark")
    refresh.replace_silver(spark, read_table(spark, base, "silver_readings"), f"{root}/silver")


def daily_run(
    spark: SparkSession,
    root: str,
    responses: DataFrame,
    locations: DataFrame,
    run_ts: dt.datetime | None = None,
    enforce: bool = True,
) -> DataFrame:
    """One run over the tables under ``root`` (created when absent) with the day's
    landed ``responses``.  With ``enforce`` off, failed stations and gates are
    recorded and the run goes on.  Returns one row per stage with the rows of its
    table; ``landing_batch`` counts the rows exported by this run."""
    run_ts = run_ts or utc_now()
    work = new_work_dir(spark, "daily-run")
    decoded = extract.keep_responses(extract.decode_responses(responses), f"{work}/decoded")
    staged = extract_and_stage(
        spark, decoded, locations, staging_table(spark, root), f"{work}/fetch_report", raise_on_failure=enforce
    )

    landing = f"{root}/landing"
    batch, _ = export.export_increment(spark, staged, f"{root}/etl_watermark", PIPELINE, landing, run_ts)

    if path_exists(spark, landing):
        refresh.landing_to_silver(spark, landing, root, enforce)
    silver = refresh.read_silver(spark, f"{root}/silver").select(*SILVER.fieldNames())
    gold = refresh.replace_gold(spark, silver, f"{root}/gold", enforce)

    # City-days without a complete key cannot be upserted; the silver gates report them.
    keyed_gold = gold.filter(F.col("city").isNotNull() & F.col("obs_date").isNotNull())
    serving, _ = publish.publish(spark, keyed_gold, serving_table(spark, root), run_ts)

    tables = {
        "fetch_failures": spark.read.parquet(f"{work}/fetch_report").filter("failed"),
        "staging": staged,
        "landing_batch": spark.read.parquet(batch) if batch else staged.limit(0),
        "bronze": spark.read.parquet(f"{root}/bronze") if path_exists(spark, f"{root}/bronze") else staged.limit(0),
        "silver": silver,
        "gold": gold,
        "serving": serving,
    }
    report = None
    for stage, table in tables.items():
        rows = table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "rows")
        report = rows if report is None else report.unionByName(rows)
    return report


def fetch_and_run(
    spark: SparkSession,
    root: str,
    locations: DataFrame,
    transport: Callable[[dict], tuple[int | None, str | None]] | RecordedResponses,
    tasks: int = 8,
    run_ts: dt.datetime | None = None,
    enforce: bool = True,
) -> DataFrame:
    """Request every station's forecast through ``transport``, land the responses
    under ``<root>/responses`` and do the daily run with them."""
    run_ts = run_ts or utc_now()
    requests = extract.build_requests(locations)
    if isinstance(transport, RecordedResponses):
        fetched = transport.answer(requests)
    else:
        fetched = fetch_responses(requests, transport, tasks, run_id=int(run_ts.timestamp()))
    folder = export.batch_folder(spark, f"{root}/responses", run_ts)
    return daily_run(spark, root, land_responses(fetched, folder), locations, run_ts, enforce)


def daily_run_end_to_end(spark: SparkSession, base: str) -> DataFrame:
    """The daily run for the last request day in the responses, over a new state
    folder that starts from the given tables.  Failures are recorded, not
    enforced: some stations fail, and the given silver has NULL and repeated keys."""
    root = new_work_dir(spark, "daily-state")
    start_state(spark, base, root)
    responses = read_table(spark, base, "api_responses")
    day = F.col("requested_at").cast("date")
    last = responses.agg(F.max(day).alias("day"), F.max("requested_at").alias("at")).first()
    return daily_run(
        spark, root, responses.filter(day == F.lit(last["day"])), read_table(spark, base, "locations"), last["at"], enforce=False
    )


def replay_days(
    spark: SparkSession, root: str, responses: DataFrame, locations: DataFrame, time_of_day: dt.time = dt.time(8)
) -> DataFrame:
    """One daily run for each day on which ``responses`` were recorded, in order, over the
    tables kept under ``root``, then one more a day later that finds nothing new.

    Failed stations and gates are recorded and don't stop a run.  Returns serving.
    """
    day = F.col("requested_at").cast("date")
    days = sorted(row[0] for row in responses.select(day).distinct().collect())
    for date in [*days, *(last + dt.timedelta(days=1) for last in days[-1:])]:
        recorded = RecordedResponses(responses.where(day == F.lit(date)))
        fetch_and_run(spark, root, locations, recorded, run_ts=dt.datetime.combine(date, time_of_day), enforce=False)
    return serving_table(spark, root).read()

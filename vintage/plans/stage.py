"""Staging: applying fetched readings to the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.functions.payload import STORED_KEY_ORDER, encode_payload, with_metrics
from vintage.operators.history import by_hour, replay_upserts
from vintage.sources.buckets import Buckets
from vintage.sources.tables import materialize
from vintage.schemas import PAYLOAD_KEYS

KEYS = ["city", "obs_time"]


def stage_responses(staged: DataFrame, rows: DataFrame, scratch: str | None = None) -> DataFrame:
    """Apply fetched readings (``city, obs_time, requested_at, response_id`` and
    the four metrics) to ``staged`` (``city, obs_time, payload, ingested_at``) as
    successive upserts in request order.

    New keys get ``ingested_at = requested_at``.  An existing key takes the new
    payload, and its stamp becomes the request time only if a parsed value
    differs NULL-safely.  Only the staging rows of keys the fetch touched are
    shuffled with the new readings; the rest pass through unchanged.  With
    ``scratch``, the versions to replay are written there once, since the
    replay reads them several times.
    """
    incoming = rows.select(
        *KEYS,
        *PAYLOAD_KEYS,
        encode_payload({k: F.col(k) for k in PAYLOAD_KEYS}, STORED_KEY_ORDER).alias("payload"),
        F.col("requested_at").alias("ingested_at"),
        F.lit(1).alias("_src"),
        F.col("requested_at").alias("_at"),
        F.col("response_id").alias("_rid"),
    )
    touched_keys = incoming.select(*KEYS).distinct()
    staged = staged.select(*KEYS, "payload", "ingested_at")
    touched = staged.join(touched_keys, KEYS, "left_semi")
    untouched = staged.join(touched_keys, KEYS, "left_anti")
    seeds = with_metrics(touched, names={k: k for k in PAYLOAD_KEYS}).select(
        *KEYS,
        *PAYLOAD_KEYS,
        "payload",
        "ingested_at",
        F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp_ntz").alias("_at"),
        F.lit(None).cast("bigint").alias("_rid"),
    )
    versions = seeds.unionByName(incoming)
    if scratch is not None:
        versions = materialize(versions, scratch)
    final = replay_upserts(
        versions,
        KEYS,
        ["_src", "_at", "_rid"],
        list(PAYLOAD_KEYS),
        "ingested_at",
        carry=["payload"],
        part=by_hour("_at"),
    )
    return untouched.unionByName(final.select(*KEYS, "payload", "ingested_at"))


class FetchFailedError(RuntimeError):
    """Raised at the end of a fetch run in which some station failed; the other
    stations' readings are already staged."""


def extract_and_stage(
    spark,
    decoded: DataFrame,
    locations: DataFrame,
    staging: Buckets,
    report_path: str,
    raise_on_failure: bool = True,
) -> DataFrame:
    """One fetch run: decoded responses to hourly readings, upserted into the
    ``staging`` table, of which only the days they cover are read and rewritten.

    Stations are independent: a failed response contributes nothing and the
    others are staged.  A per-station report (rows, or the failure) is written
    to ``report_path``; if any station failed the run raises at the end, after
    staging is written, unless ``raise_on_failure`` is off.  Returns staging.
    """
    from vintage.operators import extract

    stations = extract.station_failure(locations, extract.response_outcomes(decoded))
    rows = extract.unzip_series(stations, failed=F.col("station_failed"))
    no_times = F.col("ok") & F.col("time").isNull()
    rows = materialize(rows, f"{report_path}.readings", spark)
    touched = staging.touched_by(rows)
    result = staging.replace(stage_responses(staging.read(touched), rows, scratch=f"{report_path}.versions"))
    failed = F.col("failed") | F.col("station_failed") | no_times
    reason = (
        F.when(F.col("station_failed"), F.lit("unknown station, missing coordinates or city too long"))
        .when(F.col("error").isNotNull(), F.col("error"))
        .when(no_times, F.lit("no time array"))
        .when(F.col("failed"), F.lit("malformed time or short metric array"))
    )
    report = stations.select(
        "response_id", "city", "requested_at", failed.alias("failed"),
        F.when(failed, F.lit(0)).otherwise(F.col("rows")).cast("bigint").alias("rows"), reason.alias("reason"),
    )
    report.write.mode("errorifexists").parquet(report_path)
    n_failed = spark.read.parquet(report_path).filter("failed").count()
    if n_failed and raise_on_failure:
        raise FetchFailedError(f"{n_failed} station fetches failed; see {report_path}")
    return result

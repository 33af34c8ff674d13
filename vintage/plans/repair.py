"""Repairing a silver table from the versions that bronze still holds.

Silver with NULL keys, repeated keys or impossible temperatures fails every strict
refresh, and no merge can mend it, because merges never delete.  A repair chooses each
reading anew among silver's own rows and all landed versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.functions.payload import with_metrics
from vintage.operators import quality
from vintage.operators.anomalies import off_hour
from vintage.schemas import READING_KEY, SILVER, SILVER_METRICS
from vintage.sources import snapshots
from vintage.sources.tables import materialize, new_work_dir


def unfit_reason() -> Column:
    """Why a reading can be in no silver table, or NULL.  A NULL temperature is fit."""
    return (
        F.when(F.col("city").isNull() | F.col("obs_time").isNull(), F.lit("null key"))
        .when(off_hour(F.col("obs_time")), F.lit("not on the hour"))
        .when(quality.out_of_range(F.col("temperature_c")), F.lit("temperature out of range"))
    )


def candidates(silver: DataFrame, landed: DataFrame) -> DataFrame:
    """Silver's rows and every landed version, typed, with ``from_silver``, the landed
    ``payload`` and the ``reason`` that makes a row unfit."""
    own = silver.select(*SILVER.fieldNames(), F.lit(None).cast("string").alias("payload"), F.lit(True).alias("from_silver"))
    versions = with_metrics(landed.select("city", "obs_time", "payload", "ingested_at"))
    rows = own.unionByName(versions.withColumn("from_silver", F.lit(False)))
    return rows.withColumn("reason", unfit_reason())


def best_fit(rows: DataFrame) -> DataFrame:
    """The newest fit candidate of each reading, so that an impossible newest version gives
    way to the last possible one.  On equal stamps a silver row comes before a landed one,
    and the greatest payload, or the greatest metrics in their order, decides the rest."""
    order = F.struct("ingested_at", "from_silver", "payload", *SILVER_METRICS)
    best = rows.where(F.col("reason").isNull()).groupBy(*READING_KEY).agg(F.max(order).alias("best"))
    return best.select(*READING_KEY, *[F.col(f"best.{c}").alias(c) for c in (*SILVER_METRICS, "ingested_at")])


def repair_silver(spark: SparkSession, silver: DataFrame, landed: DataFrame, root: str, enforce: bool = True) -> DataFrame:
    """Write the repaired table as the next snapshot under ``<root>/silver`` and return it.

    Unfit candidates go to ``<root>/quarantine`` with their reason, and the results of all
    silver gates to ``<root>/silver_gates``.  With ``enforce`` a failed gate raises and the
    earlier snapshot stays the current one, as it does until the new one is complete.
    """
    rows = candidates(silver, landed)
    snapshots.commit(rows.where(F.col("reason").isNotNull()), f"{root}/quarantine")
    repaired = materialize(best_fit(rows), f"{new_work_dir(spark, 'repair')}/silver", spark)
    report = snapshots.commit(quality.silver_checks(repaired), f"{root}/silver_gates")
    if enforce:
        quality.enforce(report)
    return snapshots.commit(repaired, f"{root}/silver")

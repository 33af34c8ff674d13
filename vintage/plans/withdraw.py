"""Tables from which landing files can be taken back.

Bronze, silver and gold lie under one root, split by the date of the reading, and silver is
always the newest version of what bronze holds.  Loading new landing files and withdrawing
faulty ones both rebuild only the dates they touch.  The loading stream remembers its files
in its checkpoint, so a withdrawn file is not loaded again.  Gold is written before silver
and bronze last, so a stopped withdrawal finds the same rows again when it is repeated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from vintage.operators import quality
from vintage.operators.dedup import latest_readings
from vintage.operators.rollup import daily_rollup
from vintage.plans.refresh import DATE, on_dates
from vintage.schemas import GOLD, LANDING, SILVER
from vintage.sources import snapshots
from vintage.sources.tables import materialize, new_work_dir, read_or_empty
from vintage.streaming.batches import for_new_files

BATCH = "load_batch"
_DATE = StructField(DATE, DateType())
_BRONZE = StructType([*LANDING.fields, StructField("landing_file", StringType()), StructField(BATCH, LongType()), _DATE])


def _folder(names: Iterable[str], values: Iterable) -> str:
    return "/".join(f"{n}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for n, v in zip(names, values))


def _replace_parts(rows: DataFrame, path: str, by: list[str], touched: Iterable[tuple]) -> None:
    """Make ``rows`` the whole content of the ``touched`` partitions at ``path``.  An overwrite
    leaves partitions without new rows as they are, so those are overwritten with no rows."""
    writer = rows.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*by).parquet(path)
    filled = {tuple(row) for row in rows.select(*by).distinct().collect()}
    for part in set(touched) - filled:
        rows.drop(*by).limit(0).write.mode("overwrite").parquet(f"{path}/{_folder(by, part)}")


def _rebuild(spark: SparkSession, root: str, bronze: DataFrame, dates: list, enforce: bool) -> None:
    """Silver and gold of ``dates`` from ``bronze``, which holds all rows of those dates."""
    scratch = new_work_dir(spark, "rebuilt")
    newest = latest_readings(bronze).withColumn(DATE, F.col("obs_time").cast("date"))
    silver = materialize(newest, f"{scratch}/silver", spark)
    gold = materialize(daily_rollup(silver), f"{scratch}/gold", spark)
    others = read_gold(spark, root).where(~on_dates(F.col(DATE), dates))
    report = snapshots.commit(quality.gold_checks(others.unionByName(gold)), f"{root}/gold_gates")
    if enforce:
        quality.enforce(report)
    touched = [(day,) for day in dates]
    _replace_parts(gold, f"{root}/gold", [DATE], touched)
    _replace_parts(silver, f"{root}/silver", [DATE], touched)


def read_bronze(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, f"{root}/bronze", _BRONZE)


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, f"{root}/silver", StructType([*SILVER.fields, _DATE])).select(*SILVER.fieldNames())


def read_gold(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, f"{root}/gold", GOLD).select(*GOLD.fieldNames())


def load_files(spark: SparkSession, landing: str, root: str, enforce: bool = True) -> None:
    """Load what is new in the landing table at ``landing`` (rows name their ``landing_file``)
    and refresh the dates it touches."""

    def load(rows: DataFrame, batch: int) -> None:
        # A repeated micro-batch has the same number and replaces what it left.
        placed = rows.withColumn(BATCH, F.lit(batch).cast("long")).withColumn(DATE, F.col("obs_time").cast("date"))
        placed = placed.select(*_BRONZE.fieldNames())
        _replace_parts(placed, f"{root}/bronze", [BATCH, DATE], [])
        dates = [row[0] for row in placed.select(DATE).distinct().collect()]
        _rebuild(spark, root, read_bronze(spark, root).where(on_dates(F.col(DATE), dates)), dates, enforce)

    for_new_files(spark, landing, f"{root}/checkpoint", load)


def withdraw_files(spark: SparkSession, root: str, faulty: Column, enforce: bool = True) -> DataFrame:
    """Take back the rows for which ``faulty``, a condition on ``landing_file``, holds.

    They are kept under ``<root>/withdrawn`` with their file (twice, if a stopped withdrawal
    was repeated).  A row that another file delivered too stays.  Gold's gate results are the
    newest snapshot under ``<root>/gold_gates``; with ``enforce`` a failed gate raises before
    any table changes.  Returns gold.
    """
    bronze = read_bronze(spark, root)
    taken = materialize(bronze.where(faulty), f"{new_work_dir(spark, 'withdrawn')}/rows", spark)
    touched = [tuple(row) for row in taken.select(BATCH, DATE).distinct().collect()]
    if touched:
        dates = list({day for _, day in touched})
        remaining = bronze.where(on_dates(F.col(DATE), dates) & ~F.coalesce(faulty, F.lit(False)))
        remaining = materialize(remaining, f"{new_work_dir(spark, 'remaining')}/rows", spark)
        _rebuild(spark, root, remaining, dates, enforce)
        taken.write.mode("append").parquet(f"{root}/withdrawn")
        changed = remaining.where(F.col(BATCH).isin(list({batch for batch, _ in touched})))
        _replace_parts(changed, f"{root}/bronze", [BATCH, DATE], touched)
    return read_gold(spark, root)

"""Incremental export: staging rows past a high-water mark become a landing batch.

The mark is a cursor over arrival stamps (``ingested_at``), not an event-time
watermark.  The export is at least once: the batch is written first, and only
then is the mark advanced to the largest stamp *in the written batch* (a lazy
re-read could see newer rows and skip them).  A crash between the two steps
exports the same rows again next time; deduplication downstream absorbs them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import BinaryType

from vintage.functions.timeparse import batch_label, ntz, utc_now
from vintage.schemas import CURSOR, LANDING
from vintage.sources import snapshots
from vintage.sources.tables import materialize, new_work_dir, path_exists

DEFAULT_MARK = dt.datetime(1970, 1, 2)
STAMP = "ingested_at"


def marks(cursor: DataFrame, pipelines: Sequence[str], default: dt.datetime = DEFAULT_MARK) -> DataFrame:
    """One row per requested pipeline name with its mark, or ``default`` when the
    cursor table has no row of that exact name."""
    spark = cursor.sparkSession
    names = spark.createDataFrame([(p,) for p in pipelines], "pipeline_name string")
    found = cursor.groupBy("pipeline_name").agg(F.max("last_loaded_at").alias("_m"))
    return names.join(found, "pipeline_name", "left").select(
        "pipeline_name", F.coalesce(F.col("_m"), ntz(default)).alias("mark")
    )


def read_mark(cursor: DataFrame, pipeline: str, default: dt.datetime = DEFAULT_MARK) -> dt.datetime:
    """The mark of one pipeline as a value (only this value reaches the Spark driver)."""
    row = cursor.filter(F.col("pipeline_name") == F.lit(pipeline)).agg(F.max("last_loaded_at")).first()
    return row[0] if row and row[0] is not None else default


def payload_text(df: DataFrame, col: str = "payload") -> DataFrame:
    """A payload read as bytes (as some database drivers return JSON columns)
    decoded as UTF-8; text passes through."""
    if isinstance(df.schema[col].dataType, BinaryType):
        return df.withColumn(col, F.decode(F.col(col), "UTF-8"))
    return df


def changes_since(staged: DataFrame, mark: dt.datetime) -> DataFrame:
    """Rows stamped strictly after ``mark``; the mark is a literal, so the filter
    reaches the Parquet scan (row-group skipping on ``ingested_at``)."""
    return payload_text(staged.filter(F.col(STAMP) > ntz(mark))).select(*LANDING.fieldNames())


def advance(cursor: DataFrame, pipeline: str, batch: DataFrame) -> DataFrame:
    """The cursor table after exporting ``batch``: the pipeline's mark becomes the
    batch's largest stamp (inserted if absent); an empty batch changes nothing;
    other pipelines keep their rows."""
    new = batch.agg(F.max(STAMP).alias("_new")).select(F.lit(pipeline).alias("pipeline_name"), "_new")
    mine = cursor.filter(F.col("pipeline_name") == F.lit(pipeline))
    others = cursor.filter(~(F.col("pipeline_name") == F.lit(pipeline)) | F.col("pipeline_name").isNull())
    updated = mine.join(new, "pipeline_name", "full").select(
        "pipeline_name", F.coalesce(F.col("_new"), F.col("last_loaded_at")).alias("last_loaded_at")
    ).filter(F.col("last_loaded_at").isNotNull())
    return others.select(*CURSOR.fieldNames()).unionByName(updated)


def batch_folder(spark: SparkSession, landing_dir: str, run_ts: dt.datetime) -> str:
    """A new landing folder named by the UTC run time; a second run in the same
    second gets a numbered suffix rather than overwriting the first batch."""
    path = f"{landing_dir.rstrip('/')}/batch_{batch_label(run_ts)}"
    n = 1
    candidate = path
    while path_exists(spark, candidate):
        n += 1
        candidate = f"{path}-{n}"
    return candidate


def write_batch(spark: SparkSession, increment: DataFrame, landing_dir: str, run_ts: dt.datetime) -> str | None:
    """Write the increment as a new landing folder, each task's rows in stamp
    order.  Returns its path, or None (writing nothing) when it is empty."""
    if increment.isEmpty():
        return None
    path = batch_folder(spark, landing_dir, run_ts)
    increment.sortWithinPartitions(STAMP).write.mode("errorifexists").parquet(path)
    return path


def export_increment(
    spark: SparkSession,
    staged: DataFrame,
    cursor_root: str,
    pipeline: str,
    landing_dir: str,
    run_ts: dt.datetime | None = None,
    advance_mark: bool = True,
) -> tuple[str | None, DataFrame]:
    """One export run.  Returns the batch path (None when nothing was new) and the
    cursor table after the run.  With ``advance_mark=False`` the run stops after
    the write, as a crash there would."""
    run_ts = run_ts or utc_now()
    cursor = snapshots.current(spark, cursor_root, CURSOR)
    mark = read_mark(cursor, pipeline)
    path = write_batch(spark, changes_since(staged, mark), landing_dir, run_ts)
    if path is None or not advance_mark:
        return path, cursor
    written = spark.read.schema(LANDING).parquet(path)
    return path, snapshots.commit(advance(cursor, pipeline, written), cursor_root)


def missed_rows(staged: DataFrame, landed: DataFrame, mark: dt.datetime) -> DataFrame:
    """Staging rows at or below ``mark`` of which ``landed`` has no equal or later version.

    Such rows were committed to staging after an export had passed their stamp.  Only the
    newest landed stamp of each reading takes part in the join."""
    passed = payload_text(staged.filter(F.col(STAMP) <= ntz(mark))).select(*LANDING.fieldNames())
    newest = landed.groupBy("city", "obs_time").agg(F.max(STAMP).alias("_landed"))
    behind = F.col("_landed").isNull() | (F.col("_landed") < F.col(STAMP))
    return passed.join(newest, ["city", "obs_time"], "left").filter(behind).select(*LANDING.fieldNames())


def export_missed(
    spark: SparkSession, staged: DataFrame, landed: DataFrame, mark: dt.datetime, landing_dir: str, run_ts: dt.datetime | None = None
) -> str | None:
    """Write the missed rows as a landing batch of their own and return its path, or None
    (writing nothing) when no row was missed.  No mark moves, so the regular export goes on
    as before."""
    missed = materialize(missed_rows(staged, landed, mark), f"{new_work_dir(spark, 'missed')}/rows", spark)
    return write_batch(spark, missed, landing_dir, run_ts or utc_now())


def daily_schedule_replay(
    staged: DataFrame, initial_mark: dt.datetime, first_run: dt.datetime, last_run: dt.datetime
) -> DataFrame:
    """Batches of a daily schedule of exports (every day from ``first_run`` to
    ``last_run`` at the same time of day), each taking the rows past the previous
    mark and at or before its run time.

    Since the mark after a run is the largest stamp at or before that run, every
    row above the initial mark lands in the first run at or after its stamp.  So
    the replay is a bucketing of rows by run time, computed per row, followed
    by one aggregate; there is no job per run and no join.  Rows after the last
    run are in no export.  Returns ``run_at, rows, new_mark`` for every run that
    exported something.
    """
    tod = first_run - first_run.replace(hour=0, minute=0, second=0, microsecond=0)
    offset = F.make_dt_interval(
        F.lit(0), F.lit(tod.seconds // 3600), F.lit(tod.seconds // 60 % 60), F.lit(tod.seconds % 60 + tod.microseconds / 1e6)
    )
    shifted = F.col(STAMP) - offset
    day = shifted.cast("date")
    run_day = F.when(shifted == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))
    run_at = F.greatest(run_day.cast("timestamp_ntz") + offset, ntz(first_run))
    rows = staged.filter(F.col(STAMP) > ntz(initial_mark)).select(STAMP, run_at.alias("run_at"))
    return (
        rows.filter(F.col("run_at") <= ntz(last_run))
        .groupBy("run_at")
        .agg(F.count(F.lit(1)).alias("rows"), F.max(STAMP).alias("new_mark"))
    )


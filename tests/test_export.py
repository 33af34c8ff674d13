import datetime as dt

from pyspark.sql import functions as F

from vintage.plans import export
from vintage.schemas import CURSOR, STAGING
from vintage.sources import snapshots


def _staged(spark, stamps):
    rows = [("A", dt.datetime(2025, 1, 1) + dt.timedelta(hours=i), "{}", s) for i, s in enumerate(stamps)]
    return spark.createDataFrame(rows, STAGING)


def test_mark_defaults_and_exact_names(spark):
    cursor = spark.createDataFrame([("job", dt.datetime(2025, 1, 1)), ("Job ", dt.datetime(2025, 2, 1))], CURSOR)
    assert export.read_mark(cursor, "job") == dt.datetime(2025, 1, 1)
    assert export.read_mark(cursor, "other") == dt.datetime(1970, 1, 2)
    got = {r["pipeline_name"]: r["mark"] for r in export.marks(cursor, ["job", "never"]).collect()}
    assert got == {"job": dt.datetime(2025, 1, 1), "never": dt.datetime(1970, 1, 2)}


def test_strictly_after_the_mark(spark):
    mark = dt.datetime(2025, 1, 1, 7)
    staged = _staged(spark, [mark, mark + dt.timedelta(microseconds=1), mark - dt.timedelta(seconds=1)])
    got = [r["ingested_at"] for r in export.changes_since(staged, mark).collect()]
    assert got == [mark + dt.timedelta(microseconds=1)]


def test_export_writes_then_advances(spark, tmp_path):
    root = str(tmp_path)
    snapshots.commit(spark.createDataFrame([("job", dt.datetime(2025, 1, 1)), ("other", dt.datetime(2024, 1, 1))], CURSOR), f"{root}/cursor")
    staged = _staged(spark, [dt.datetime(2024, 12, 31), dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 3)])
    run = dt.datetime(2025, 1, 4, 8)
    path, cursor = export.export_increment(spark, staged, f"{root}/cursor", "job", f"{root}/landing", run)
    assert path.endswith("batch_20250104T080000")
    assert spark.read.parquet(path).count() == 2
    marks = {r["pipeline_name"]: r["last_loaded_at"] for r in cursor.collect()}
    assert marks == {"job": dt.datetime(2025, 1, 3), "other": dt.datetime(2024, 1, 1)}
    # Nothing new: nothing written, the mark stays.
    again, cursor2 = export.export_increment(spark, staged, f"{root}/cursor", "job", f"{root}/landing", run)
    assert again is None
    assert {r["pipeline_name"]: r["last_loaded_at"] for r in cursor2.collect()} == marks
    # A crash after the write: the re-run writes a second folder, none overwritten.
    more = _staged(spark, [dt.datetime(2025, 1, 5)])
    first, _ = export.export_increment(spark, more, f"{root}/cursor", "job", f"{root}/landing", run, advance_mark=False)
    second, cursor3 = export.export_increment(spark, more, f"{root}/cursor", "job", f"{root}/landing", run)
    assert first != second and spark.read.parquet(first).count() == spark.read.parquet(second).count() == 1
    assert {r["pipeline_name"]: r["last_loaded_at"] for r in cursor3.collect()}["job"] == dt.datetime(2025, 1, 5)


def test_daily_schedule_matches_sequential_runs(spark):
    import random

    rnd = random.Random(5)
    start = dt.datetime(2025, 1, 1)
    stamps = [start + dt.timedelta(seconds=rnd.randrange(0, 12 * 86400)) for _ in range(300)]
    stamps += [dt.datetime(2025, 1, 3, 8), dt.datetime(2025, 1, 3, 8, 0, 0, 1)]
    staged = _staged(spark, stamps).withColumn("obs_time", F.col("ingested_at"))
    first, last = dt.datetime(2025, 1, 2, 8), dt.datetime(2025, 1, 10, 8)
    mark0 = dt.datetime(2025, 1, 1, 12)
    got = {r["run_at"]: (r["rows"], r["new_mark"]) for r in export.daily_schedule_replay(staged, mark0, first, last).collect()}
    want, mark, run = {}, mark0, first
    while run <= last:
        batch = [s for s in stamps if mark < s <= run]
        if batch:
            want[run] = (len(batch), max(batch))
            mark = max(batch)
        run += dt.timedelta(days=1)
    assert got == want

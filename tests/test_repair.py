"""Repairing silver, and exporting what the mark passed."""

from helpers import silver_df, ts

from vintage.plans import export, repair
from vintage.schemas import LANDING, SILVER

PAYLOAD = '{"temperature_2m": %s, "relative_humidity_2m": 50, "precipitation": 0, "wind_speed_10m": 5}'


def landing(spark, rows):
    return spark.createDataFrame([(c, ts(t), p, ts(i)) for c, t, p, i in rows], LANDING)


def test_last_possible_version_replaces_an_impossible_one(spark, tmp_path):
    silver = silver_df(
        spark,
        [
            ("A", "2025-01-01T00:00", 400.0, 1.0, 0.0, 1.0, "2025-01-01T05:00"),
            ("B", "2025-01-01T00:00", 7.0, 1.0, 0.0, 1.0, "2025-01-01T05:00"),
            ("B", "2025-01-01T00:00", 8.0, 1.0, 0.0, 1.0, "2025-01-01T05:00"),
            ("B", None, 8.0, 1.0, 0.0, 1.0, "2025-01-01T05:00"),
            ("C", "2025-01-01T00:30", 8.0, 1.0, 0.0, 1.0, None),
        ],
    )
    landed = landing(
        spark,
        [
            ("A", "2025-01-01T00:00", PAYLOAD % 3, "2025-01-01T03:00"),
            ("A", "2025-01-01T00:00", PAYLOAD % 2, "2025-01-01T02:00"),
            ("B", "2025-01-01T00:00", PAYLOAD % 9, "2025-01-01T05:00"),
        ],
    )
    root = str(tmp_path)
    repaired = repair.repair_silver(spark, silver, landed, root)
    assert {(r.city, r.temperature_c) for r in repaired.collect()} == {("A", 3.0), ("B", 8.0)}
    held = spark.read.parquet(f"{root}/quarantine/v000001")
    assert sorted(r.reason for r in held.collect()) == ["not on the hour", "null key", "temperature out of range"]
    assert spark.read.parquet(f"{root}/silver_gates/v000001").count() == 5
    again = repair.repair_silver(spark, repaired, landed, root)
    assert sorted(again.collect()) == sorted(repaired.select(*SILVER.fieldNames()).collect())


def test_missed_rows_are_exported_once(spark, tmp_path):
    staged = landing(
        spark,
        [
            ("A", "2025-01-01T00:00", "late", "2025-01-01T03:00"),
            ("A", "2025-01-01T01:00", "landed", "2025-01-01T03:00"),
            ("A", "2025-01-01T02:00", "newer than landed", "2025-01-01T03:00"),
            ("A", "2025-01-01T03:00", "past the mark", "2025-01-01T09:00"),
        ],
    )
    landed = landing(
        spark,
        [("A", "2025-01-01T01:00", "landed", "2025-01-01T03:00"), ("A", "2025-01-01T02:00", "old", "2025-01-01T02:00")],
    )
    mark = ts("2025-01-01T05:00")
    path = export.export_missed(spark, staged, landed, mark, str(tmp_path))
    batch = spark.read.schema(LANDING).parquet(path)
    assert {r.payload for r in batch.collect()} == {"late", "newer than landed"}
    assert export.export_missed(spark, staged, landed.union(batch), mark, str(tmp_path)) is None
    assert len(list(tmp_path.iterdir())) == 1

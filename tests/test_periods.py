"""Validity periods of made-up versions."""

from tests.helpers import ts
from vintage.operators import periods as operator
from vintage.operators.dedup import latest_readings
from vintage.operators.periods import reading_periods

HOUR = ts("2025-01-01 00:00:00")


def landed(spark, rows):
    return spark.createDataFrame(
        [("A", HOUR, p, ts(at) if at else None) for p, at in rows],
        "city string, obs_time timestamp_ntz, payload string, ingested_at timestamp_ntz",
    )


def test_periods_merge_equal_neighbours_and_reopen_after_a_change(spark):
    rows = [
        ('{"temperature_2m": 1.0}', "2025-01-01 01:00:00"),
        ('{"temperature_2m": 1}', "2025-01-01 03:00:00"),
        ('{"temperature_2m": "NaN"}', "2025-01-01 03:10:00"),
        ('{"temperature_2m": "NaN"}', "2025-01-02 09:00:00"),
        ('{"temperature_2m": 1.0}', "2025-01-03 09:00:00"),
        ('{"temperature_2m": 5.0}', None),
    ]
    found = reading_periods(landed(spark, rows + rows[:2])).orderBy("valid_from").collect()
    assert [(str(r.temperature_c), r.valid_from, r.valid_to) for r in found] == [
        ("1.0", ts("2025-01-01 01:00:00"), ts("2025-01-01 03:10:00")),
        ("nan", ts("2025-01-01 03:10:00"), ts("2025-01-03 09:00:00")),
        ("1.0", ts("2025-01-03 09:00:00"), None),
    ]


def test_periods_give_any_past_state(spark, small):
    log = spark.read.parquet(f"{small}/landed_readings.parquet")
    periods = reading_periods(log)
    for moment in ("2025-01-20 12:00:00", "2025-03-05 07:30:00"):
        then = periods.where(f"valid_from <= '{moment}' AND (valid_to > '{moment}' OR valid_to IS NULL)")
        then = then.drop("valid_from", "valid_to")
        expected = latest_readings(log.where(f"ingested_at <= '{moment}'")).drop("ingested_at")
        assert then.exceptAll(expected).isEmpty() and expected.exceptAll(then).isEmpty()


def test_readings_with_many_versions_are_split_and_others_are_not(spark, small, monkeypatch):
    log = spark.read.parquet(f"{small}/landed_readings.parquet")
    split = []
    neighbour = operator.with_neighbour
    monkeypatch.setattr(operator, "with_neighbour", lambda rows, *a, **k: split.append(rows.count()) or neighbour(rows, *a, **k))
    whole = reading_periods(log)
    assert split == []
    monkeypatch.setattr(operator, "MANY", 5)
    parts = reading_periods(log)
    assert 0 < split[0] < log.count()
    assert whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()

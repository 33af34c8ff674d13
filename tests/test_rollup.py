import math

from vintage.operators.rollup import daily_rollup
from tests.helpers import silver_df, same_float

# The rollup example: two cities, partial days, NULL metrics.
ROWS = [
    ("A", "2024-01-01 00:00", 10.0, 50.0, 0.1, 5.0, "2024-01-02 00:00"),
    ("A", "2024-01-01 01:00", None, 51.0, 0.2, 6.0, "2024-01-02 00:00"),
    ("A", "2024-01-01 02:00", -2.5, None, None, 6.0, "2024-01-02 00:00"),
    ("A", "2024-01-01 23:00", 4.0, 53.0, 0.0, 7.5, "2024-01-02 00:00"),
    ("A", "2024-01-02 00:00", None, None, None, None, "2024-01-02 00:00"),
    ("B", "2024-01-01 00:00", -0.1, 40.0, 0.0, 0.1, "2024-01-02 00:00"),
    ("B", "2024-01-01 01:00", -0.1, 40.0, 0.0, 0.1, "2024-01-02 00:00"),
    ("B", "2024-01-01 02:00", -0.1, 40.0, 0.0, 0.1, "2024-01-02 00:00"),
    ("B", "2024-01-01 03:00", -0.2, 41.0, 0.0, 0.2, "2024-01-02 00:00"),
]

EXPECTED = {
    ("A", "2024-01-01"): (3.83, -2.5, 10.0, 51.3, 0.3, 6.13, 4),
    ("A", "2024-01-02"): (None, None, None, None, None, None, 1),
    ("B", "2024-01-01"): (-0.13, -0.2, -0.1, 40.3, 0.0, 0.13, 4),
}


def _by_key(df):
    return {(r["city"], r["obs_date"].isoformat()): tuple(r)[2:] for r in df.collect()}


def test_rollup_example(spark):
    got = _by_key(daily_rollup(silver_df(spark, ROWS)))
    assert set(got) == set(EXPECTED)
    for k, want in EXPECTED.items():
        assert all(same_float(a, b) if isinstance(b, float) or b is None else a == b for a, b in zip(got[k], want)), k


def test_halves_round_away_from_zero_exactly(spark):
    # 1.005 as a double is just below 1.005; the exact decimal mean rounds up.
    rows = [("C", "2024-01-01 00:00", 1.0, 1.0, 1.005, 1.0, None), ("C", "2024-01-01 01:00", 1.01, 1.0, 0.0, 1.0, None)]
    got = _by_key(daily_rollup(silver_df(spark, rows)))[("C", "2024-01-01")]
    assert got[0] == 1.01  # mean of 1.0 and 1.01 = 1.005 -> 1.01
    assert got[4] == 1.01  # total 1.005 -> 1.01
    neg = [("D", "2024-01-01 00:00", -1.0, 1.0, 0.0, 1.0, None), ("D", "2024-01-01 01:00", -1.01, 1.0, 0.0, 1.0, None)]
    assert _by_key(daily_rollup(silver_df(spark, neg)))[("D", "2024-01-01")][0] == -1.01


def test_nan_makes_mean_sum_and_max_nan(spark):
    nan = float("nan")
    rows = [("E", "2024-01-01 00:00", nan, 1.0, nan, 1.0, None), ("E", "2024-01-01 01:00", 2.0, 1.0, 1.0, 1.0, None)]
    got = _by_key(daily_rollup(silver_df(spark, rows)))[("E", "2024-01-01")]
    assert math.isnan(got[0]) and got[1] == 2.0 and math.isnan(got[2]) and math.isnan(got[4])


def test_partitioning_does_not_change_results(spark):
    import random

    rnd = random.Random(7)
    rows = [
        ("S%d" % (i % 3), "2024-01-%02d %02d:00" % (1 + i % 5, i % 24), round(rnd.uniform(-30, 40), 1), 50.0, round(rnd.uniform(0, 3), 1), 5.0, None)
        for i in range(400)
    ]
    df = silver_df(spark, rows)
    a = sorted(map(tuple, daily_rollup(df.repartition(1)).collect()))
    b = sorted(map(tuple, daily_rollup(df.repartition(13)).collect()))
    assert a == b


def test_large_values_stay_exact(spark):
    from decimal import ROUND_HALF_UP, Decimal

    values = [12345678.125, -20000000.5, 1e15, 3.3, -0.005, 0.01]
    rows = [("L", "2024-01-01 %02d:00" % i, v, v, v, v, None) for i, v in enumerate(values)]
    got = _by_key(daily_rollup(silver_df(spark, rows)))[("L", "2024-01-01")]
    exact = sum(Decimal(repr(v)) for v in values)
    mean = (exact / len(values)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert got[0] == float(mean)
    assert got[3] == float((exact / len(values)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
    assert got[4] == float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))

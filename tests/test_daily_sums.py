"""Corrected daily sums against a full rollup, after random corrections."""

import random

from helpers import silver_df

from vintage.compare import normalize
from vintage.operators import daily_sums
from vintage.operators.merge import merge_newer
from vintage.operators.rollup import daily_rollup

VALUES = [None, -5.0, 0.1, 0.2, 7.25, 7.25, 30.0, 1e-7, float("nan"), float("inf"), float("-inf")]


def version(rng, hour, step):
    values = [rng.choice(VALUES if rng.random() < 0.2 else VALUES[:8]) for _ in range(4)]
    return (rng.choice("AB"), f"2025-01-0{1 + hour // 12}T{hour % 12:02d}:00", *values, f"2025-02-0{step}T00:00")


def test_equal_to_a_full_rollup_after_random_corrections(spark, tmp_path):
    rng = random.Random(3)

    def batch(step, size):
        rows = {row[:2]: row for row in (version(rng, rng.randrange(36), step) for _ in range(size))}
        return silver_df(spark, list(rows.values()))

    silver = batch(2, 40)
    sums = daily_sums.summarise(silver)
    for step in (3, 1, 4):  # the second batch is older than what it meets
        incoming = batch(step, 25)
        merged = merge_newer(silver, incoming, ["city", "obs_time"], "ingested_at")
        corrected = daily_sums.correct(sums, daily_sums.changes(silver, incoming), merged)
        corrected.write.parquet(f"{tmp_path}/sums{step}")
        merged.write.parquet(f"{tmp_path}/silver{step}")
        sums, silver = (spark.read.parquet(f"{tmp_path}/{name}{step}") for name in ("sums", "silver"))
        found, expected = daily_sums.gold_of(sums), daily_rollup(silver)
        assert found.columns == expected.columns
        assert normalize(map(tuple, found.collect())) == normalize(map(tuple, expected.collect()))

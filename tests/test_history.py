"""Upsert replay in one pass against a step-by-step replay."""

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from tests import brute
from vintage.operators.history import by_hour, replay_upserts

VALUE = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, float("nan")]))
STEP = st.tuples(st.sampled_from(["a", "b", "c"]), VALUE, VALUE)


@settings(max_examples=25, deadline=None)
@given(st.lists(STEP, min_size=1, max_size=30), st.sampled_from([0, 1, 4]))
def test_replay_matches_step_by_step(spark, steps, size):
    rows = [(k, i, x, y, 100 + i) for i, (k, x, y) in enumerate(steps)]
    df = spark.createDataFrame(rows, "k string, o bigint, x double, y double, stamp bigint")
    part = None if size == 0 else F.floor(F.col("o") / size)
    replayed = replay_upserts(df, ["k"], ["o"], ["x", "y"], "stamp", part=part)
    got = {r["k"]: ((r["x"], r["y"]), r["stamp"]) for r in replayed.collect()}
    want = {}
    for k in {r[0] for r in rows}:
        hist = [((x, y), stamp, None) for kk, _, x, y, stamp in rows if kk == k]
        want[k] = brute.replay(hist)[:2]
    assert set(got) == set(want)
    for k in want:
        assert brute.same_values(got[k][0], want[k][0]) and got[k][1] == want[k][1]


def test_a_hot_reading_is_spread_over_tasks(spark):
    """A third of all versions belong to one reading, requested every minute for a week."""
    versions = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), "id")).alias("k"),
        F.timestamp_add("MINUTE", F.col("id").cast("int"), F.lit("2025-01-01").cast("timestamp_ntz")).alias("at"),
        F.lit(1.0).alias("x"),
    )
    parts = versions.where("k = 'hot'").groupBy(by_hour("at")).count()
    assert parts.count() == 500 and parts.agg(F.max("count")).first()[0] == 20
    final = replay_upserts(versions, ["k"], ["at"], ["x"], "at", part=by_hour("at")).where("k = 'hot'").first()
    assert str(final["at"]) == "2025-01-01 00:00:00"

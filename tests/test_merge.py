from pyspark.sql import functions as F

from vintage.operators.merge import merge_newer, merge_outcomes, upsert_changed

SCHEMA = "k string, v bigint, ver bigint"


def _merge(spark, target, source):
    t = spark.createDataFrame(target, SCHEMA)
    s = spark.createDataFrame(source, SCHEMA)
    return merge_newer(t, s, ["k"], "ver")


def test_version_guarded_merge_cases(spark):
    target = [("untouched", 1, 1), ("newer", 1, 1), ("tie", 1, 1), ("older", 1, 2), ("null value", 1, 1),
              ("null source version", 1, 1), ("null target version", 1, None), (None, 1, 1)]
    source = [("new", 1, 1), ("newer", 2, 2), ("tie", 2, 1), ("older", 2, 1), ("null value", None, 2),
              ("null source version", 2, None), ("null target version", 2, 2), (None, 2, 2)]
    got = sorted(map(tuple, _merge(spark, target, source).collect()), key=str)
    want = sorted([("new", 1, 1), ("untouched", 1, 1), ("newer", 2, 2), ("tie", 1, 1), ("older", 1, 2),
                   ("null value", None, 2), ("null source version", 1, 1), ("null target version", 1, None),
                   (None, 1, 1), (None, 2, 2)], key=str)
    # A NULL key matches nothing: the target's row stays and the source's is inserted.
    assert got == want


def test_merge_is_idempotent(spark):
    t = spark.createDataFrame([("a", 1, 1), ("b", 1, 5), (None, 3, 3), (None, 3, 3)], SCHEMA)
    s = spark.createDataFrame([("a", 2, 2), ("c", 9, 1), ("b", 7, 4)], SCHEMA)
    once = merge_newer(t, s, ["k"], "ver")
    twice = merge_newer(once, s, ["k"], "ver")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert len([r for r in once.collect() if r["k"] is None]) == 2


def test_outcomes(spark):
    t = spark.createDataFrame([("a", 1, 1), ("b", 1, 5), ("c", 1, None), ("d", 1, 1), (None, 1, 1)], SCHEMA)
    s = spark.createDataFrame([("a", 2, 2), ("b", 7, 4), ("c", 1, 3), ("e", 1, 1)], SCHEMA)
    got = {r["k"]: r["outcome"] for r in merge_outcomes(t, s, ["k"], "ver").collect()}
    assert got == {"a": "updated", "b": "stale", "c": "stale", "d": "untouched", None: "untouched", "e": "inserted"}
    assert sorted(r["outcome"] for r in merge_outcomes(t, s.union(spark.createDataFrame([(None, 1, 1)], SCHEMA)), ["k"], "ver").collect() if r["k"] is None) == ["inserted", "untouched"]


def test_change_aware_upsert_cases(spark):
    schema = "k string, v bigint, stamp bigint"
    target = spark.createDataFrame([("keep", 1, 1), ("same", 1, 1), ("change", 1, 1), ("to null", 1, 1), ("null null", None, 1)], schema)
    source = spark.createDataFrame([("new", 1), ("same", 1), ("change", 2), ("to null", None), ("null null", None)], "k string, v bigint")
    got = {r["k"]: (r["v"], r["stamp"]) for r in upsert_changed(target, source, ["k"], ["v"], "stamp", F.lit(9)).collect()}
    assert got == {"new": (1, 9), "keep": (1, 1), "same": (1, 1), "change": (2, 9), "to null": (None, 9), "null null": (None, 1)}

"""Tables in buckets: a change leaves the files of all other buckets alone."""

import datetime as dt
import os

from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from vintage.sources.buckets import Buckets

SCHEMA = StructType([StructField("city", StringType()), StructField("at", TimestampNTZType()), StructField("x", IntegerType())])


def _files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.startswith("part-")}


def test_only_touched_buckets_are_rewritten(spark, tmp_path):
    table = Buckets(spark, f"{tmp_path}/t", SCHEMA, "at", count=3)
    assert table.read().count() == 0
    days = [dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2), None]
    rows = [(c, d, 0) for c in ["a", "b", "c", "d", "e", None] for d in days]
    assert table.replace(spark.createDataFrame(rows, SCHEMA)).count() == len(rows)
    before = _files(table.path)

    new = spark.createDataFrame([("a", days[1], 1), ("b", None, 1)], SCHEMA)
    touched = table.touched_by(new)
    old = table.read(touched)
    assert 0 < old.count() < len(rows)
    assert table.placed_in(new, touched).count() == 2
    changed = old.join(new.select("city"), "city", "left_anti").unionByName(new)
    table.replace(changed)
    after = _files(table.path)
    assert len(before - after) == 2 and len(before & after) == len(before) - 2

    # A change of nothing touches nothing.
    table.replace(table.read(table.touched_by(new.limit(0))))
    assert _files(table.path) == after

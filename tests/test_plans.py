"""The physical plans keep the properties the jobs rely on at scale."""

import datetime as dt

from vintage.jobs import gold, landing, silver
from vintage.operators.dedup import latest_readings
from vintage.plans import export
from vintage.sources.tables import read_table


def _plan(df):
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + "\n" + qe.sparkPlan().toString()


def test_mark_filter_reaches_the_scan(spark, small):
    staged = read_table(spark, small, "staged_readings")
    plan = _plan(export.changes_since(staged, dt.datetime(2025, 2, 20, 7)))
    assert "PushedFilters: [IsNotNull(ingested_at), GreaterThan(ingested_at," in plan


def test_parse_reads_only_needed_columns(spark, small):
    plan = _plan(silver.parse_payload(spark, small))
    assert "ReadSchema: struct<city:string,obs_time:timestamp_ntz,payload:string,ingested_at:timestamp_ntz>" in plan
    assert "landing_file" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_newest_per_key_aggregates_before_the_shuffle(spark, small):
    plan = _plan(latest_readings(read_table(spark, small, "landed_readings")))
    # A partial aggregate below the exchange collapses a hot key on the map side.
    assert "partial_max" in plan
    assert plan.index("partial_max") > plan.index("Exchange")


def test_rollup_is_two_shuffles_and_no_python(spark, small):
    qe = gold.daily_rollup(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert qe.count("Exchange hashpartitioning") == 2
    for df in [gold.daily_rollup(spark, small), silver.merge_newer(spark, small), landing.revision_summary(spark, small),
               gold.gold_snapshot_diff(spark, small), silver.quality_report(spark, small)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_snapshot_diff_reads_the_log_once(spark, small):
    plan = gold.gold_snapshot_diff(spark, small)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == 1

"""Properties the jobs keep whatever the input order, batching or session zone."""



from hypothesis import given, settings
from hypothesis import strategies as st

from vintage.compare import normalize
from vintage.jobs import gold
from vintage.operators.merge import merge_newer

SCHEMA = "k string, v bigint, ver bigint"


def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir):
    from vintage.jobs import landing

    # sf0.01 holds readings whose arrival spans the March daylight-saving change.
    base = f"{data_dir}/sf0.01"
    jobs = [gold.daily_rollup, landing.revision_summary, landing.approx_arrival_lag_quantiles, gold.day_completeness]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = [normalize(job(spark, base).collect()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == [normalize(job(spark, base).collect()) for job in jobs]


ROWS = st.lists(st.tuples(st.sampled_from("abcd"), st.integers(0, 9), st.integers(0, 50)), max_size=25, unique_by=lambda r: (r[0], r[2]))


@settings(max_examples=20, deadline=None)
@given(ROWS, ROWS, ROWS)
def test_two_increments_equal_one_merge(spark, target, first, second):
    """With distinct versions per key, merging two increments one after the other
    equals merging the newest of both at once."""
    def newest(rows):
        best = {}
        for k, v, ver in rows:
            if k not in best or ver > best[k][2]:
                best[k] = (k, v, ver)
        return list(best.values())

    t = spark.createDataFrame(newest(target), SCHEMA)
    a, b = spark.createDataFrame(newest(first), SCHEMA), spark.createDataFrame(newest(second), SCHEMA)
    both = spark.createDataFrame(newest(newest(first) + newest(second)), SCHEMA)
    stepwise = merge_newer(merge_newer(t, a, ["k"], "ver"), b, ["k"], "ver")
    once = merge_newer(t, both, ["k"], "ver")
    assert sorted(map(tuple, stepwise.collect())) == sorted(map(tuple, once.collect()))


def test_failed_gate_leaves_published_silver_untouched(spark, small, tmp_path):
    from pyspark.sql import functions as F

    from vintage.operators.dedup import latest_readings
    from vintage.plans import refresh
    from vintage.sources.tables import read_table

    published = f"{tmp_path}/silver"
    silver = read_table(spark, small, "silver_readings")
    refresh.write_partitioned(refresh._with_date(silver), published)
    before = sorted(map(tuple, refresh.read_silver(spark, published).collect()), key=str)
    source = latest_readings(read_table(spark, small, "landed_readings")).withColumn("temperature_c", F.lit(99.0))
    _, report = refresh.merge_and_gate(spark, published, source, f"{tmp_path}/pending")
    assert report.filter("check = 'temperature_range' AND NOT passed").count() == 1
    after = sorted(map(tuple, refresh.read_silver(spark, published).collect()), key=str)
    assert before == after


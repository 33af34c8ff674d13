"""Refreshing silver and gold tables stored as Parquet, partitioned by date.

Plain Parquet has no MERGE and no rollback, so a refresh
1. computes the would-be rows of the affected dates and writes them to a new
   scratch folder (this also cuts the lineage),
2. runs the gates on the whole would-be table (scratch rows plus untouched
   dates), and only then
3. overwrites the affected date partitions of the published table
   (dynamic partition overwrite), leaving every other date untouched.
A row's date comes from its key, so a merge never moves a row between
partitions.  The overwrite is not atomic across partitions; a failed run is
repaired by replaying the scratch rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.operators import quality
from vintage.operators.merge import merge_newer
from vintage.operators.rollup import daily_rollup
from vintage.schemas import GOLD, LANDING, SILVER
from pyspark.sql.types import DateType, LongType, StructField, StructType
from vintage.sources import snapshots
from vintage.sources.tables import materialize, new_work_dir, path_exists, read_or_empty
from vintage.streaming.increments import Increments
from vintage.streaming.ingest import ingest_files

KEYS = ["city", "obs_time"]
DATE = "obs_date"


def _with_date(df: DataFrame) -> DataFrame:
    return df.withColumn(DATE, F.col("obs_time").cast("date"))


def write_partitioned(df: DataFrame, path: str, dates_only: bool = False) -> None:
    """Write a table partitioned by ``obs_date``.  With ``dates_only``, replace
    only the date partitions present in ``df``; otherwise replace the table.

    Rows are gathered by date for few files, but adaptive execution may split a
    large date over several tasks."""
    (
        df.hint("rebalance", DATE)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dates_only else "static")
        .partitionBy(DATE)
        .parquet(path)
    )


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """The silver table at ``path`` (empty if absent), with its ``obs_date``."""
    return read_or_empty(spark, path, StructType(SILVER.fields + [StructField(DATE, DateType())]))


def replace_silver(spark: SparkSession, silver: DataFrame, path: str) -> None:
    """Write ``silver`` as the whole date-partitioned table at ``path``."""
    _forget_counts(spark, path)
    write_partitioned(_with_date(silver), path)


def replace_gold(spark: SparkSession, silver: DataFrame, gold_path: str, enforce: bool = True) -> DataFrame:
    """Full refresh: roll ``silver`` up, gate the result (not empty, at most 24
    readings a day), make it the gold table at ``gold_path`` and return that.

    The gate report is kept as the newest snapshot under ``<gold_path>_gates``.
    With ``enforce`` a failed gate raises and the earlier gold stays; without it
    the failure is only recorded there.
    """
    rows = materialize(daily_rollup(silver), f"{new_work_dir(spark, 'gold')}/gold", spark)
    _record_gates(quality.gold_checks(rows), f"{gold_path}_gates", enforce)
    write_partitioned(rows, gold_path)
    return spark.read.parquet(gold_path).select(*GOLD.fieldNames())


def _record_gates(report: DataFrame, root: str, enforce: bool) -> None:
    report = snapshots.commit(report, root)
    if enforce:
        quality.enforce(report)


def split_by_reason(rows: DataFrame, clean_path: str, held_path: str) -> tuple[DataFrame, DataFrame]:
    """Write rows without a ``reason`` to ``clean_path`` (they continue to the
    next step) and rows with one to ``held_path`` (kept with their reason), in
    one pass over the input; returns both tables read back."""
    spark = rows.sparkSession
    both = materialize(rows.withColumn("_held", F.col("reason").isNotNull()), f"{held_path}.split", spark)
    clean = materialize(both.filter(~F.col("_held")).drop("_held"), clean_path, spark)
    held = materialize(both.filter(F.col("_held")).drop("_held"), held_path, spark)
    return clean, held


def affected_keys(silver: DataFrame, source: DataFrame) -> DataFrame:
    """Source keys the merge will change: no silver row with that key, or one
    whose stamp is non-NULL and strictly older.  One row per key."""
    s = source.select(*KEYS, F.col("ingested_at").alias("_s_at"))
    return _affected(s, silver)


def _dates_of(df: DataFrame) -> list:
    days = [r[0] for r in df.select(F.col("obs_time").cast("date")).distinct().collect()]
    return sorted(days, key=lambda day: (day is None, day))


def affected_dates(silver: DataFrame, source: DataFrame) -> list:
    """The dates of the keys the merge will change, as values (None for keys
    without an hour, which share a partition of their own).  A set of
    calendar days, bounded by the span of the data rather than its volume, so it
    is safe to bring to the Spark driver; as a literal list it prunes date
    partitions when the plan is made.  Silver is first cut to the increment's
    own dates, so only those partitions take part in the key comparison."""
    candidates = _dates_of(source)
    if not candidates:
        return []
    day = F.col(DATE) if DATE in silver.columns else F.col("obs_time").cast("date")
    silver = silver.filter(on_dates(day, candidates))
    return _dates_of(affected_keys(silver, source))


def on_dates(day: Column, dates: list) -> Column:
    """Whether ``day`` is among ``dates``, which may hold None; never NULL."""
    known = [d for d in dates if d is not None]
    found = day.isNotNull() & day.isin(known) if known else F.lit(False)
    return found | day.isNull() if None in dates else found


def _affected(s: DataFrame, silver: DataFrame) -> DataFrame:
    t = silver.filter(F.col("city").isNotNull() & F.col("obs_time").isNotNull()).select(
        *KEYS, F.lit(True).alias("_present"), F.col("ingested_at").alias("_t_at")
    )
    j = s.join(t, KEYS, "left")
    older = F.col("_t_at").isNotNull() & (F.col("_t_at") < F.col("_s_at"))
    return (
        j.groupBy(*KEYS)
        .agg(F.max(F.col("_present").isNull() | older).alias("_affected"))
        .filter("_affected")
        .select(*KEYS)
    )


def incremental_gold(
    spark: SparkSession,
    silver: DataFrame,
    source: DataFrame,
    silver_path: str,
    gold_path: str,
    enforce: bool = True,
) -> DataFrame:
    """Merge ``source`` (newest version per key) into silver and refresh gold,
    rewriting only the affected dates of both tables.

    Tables at ``silver_path`` and ``gold_path`` are created by a full refresh
    from ``silver`` when absent.  Gold gates run on the whole would-be gold
    before anything is overwritten; their report is the newest snapshot under
    ``<gold_path>_gates``.  With ``enforce`` a failed gate raises and nothing is
    overwritten; without it the failure is recorded and the refresh proceeds.
    Gold is written before silver: after a crash between the two, silver still
    lacks the increment, so the next run finds the same dates again.
    Returns the gold table.
    """
    if not path_exists(spark, silver_path):
        replace_silver(spark, silver, silver_path)
    if not path_exists(spark, gold_path):
        write_partitioned(daily_rollup(silver), gold_path)
    scratch = new_work_dir(spark, "incremental-gold")
    dates, merged = _merge_affected(spark, silver_path, source, f"{scratch}/silver")
    regold = materialize(daily_rollup(merged), f"{scratch}/gold", spark)

    gold = spark.read.parquet(gold_path)
    would_be = gold.filter(~on_dates(F.col(DATE), dates)).unionByName(regold.select(*gold.columns))
    _record_gates(quality.gold_checks(would_be), f"{gold_path}_gates", enforce)

    write_partitioned(regold, gold_path, dates_only=True)
    publish_silver(spark, silver_path, f"{scratch}/silver")
    return spark.read.parquet(gold_path).select(*GOLD.fieldNames())


STATS_COLUMNS = ["rows", "null_key", "null_temperature", "temperature_range", "dup_keys"]


def date_stats(silver: DataFrame) -> DataFrame:
    """Per date partition, the counts behind the silver gates: rows, NULL keys,
    NULL temperatures, out-of-range temperatures, and repeated keys.  A key's
    hour fixes its date, so repeated keys never span partitions and the
    whole-table gates are sums of these rows."""
    t = F.col("temperature_c")
    rows = silver.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("city").isNull() | F.col("obs_time").isNull()).alias("null_key"),
        F.count_if(t.isNull()).alias("null_temperature"),
        F.count_if(quality.out_of_range(t)).alias("temperature_range"),
    )
    dups = (
        silver.groupBy(DATE, "city", "obs_time")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(DATE)
        .agg(F.count_if(F.col("_n") > 1).alias("dup_keys"))
    )
    return rows.join(dups, DATE, "full").select(DATE, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in STATS_COLUMNS])


def report_from_stats(stats: DataFrame, max_null_share: float = 0.05) -> DataFrame:
    """The silver gate report from per-date counts."""
    sums = stats.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in STATS_COLUMNS]).withColumnRenamed("rows", "total")
    checks = [
        ("not_empty", "total", F.col("total") > 0),
        ("unique_key", "dup_keys", F.col("dup_keys") == 0),
        ("null_key", "null_key", F.col("null_key") == 0),
        (
            "null_temperature",
            "null_temperature",
            F.coalesce(F.try_divide(F.col("null_temperature"), F.col("total")) < max_null_share, F.lit(True)),
        ),
        ("temperature_range", "temperature_range", F.col("temperature_range") == 0),
    ]
    return quality._report(sums, checks)


def stats_root(published_path: str) -> str:
    return f"{published_path.rstrip('/')}_stats"


_STATS_SCHEMA = StructType(
    [StructField(DATE, DateType())] + [StructField(c, LongType()) for c in STATS_COLUMNS]
)


def _kept_counts(spark: SparkSession, published_path: str) -> DataFrame:
    """Per-date gate counts of the published silver, taken from the table itself
    when none are kept or a write of the table did not finish."""
    kept = snapshots.current(spark, stats_root(published_path), _STATS_SCHEMA)
    return date_stats(read_silver(spark, published_path)) if kept.isEmpty() else kept


def _forget_counts(spark: SparkSession, published_path: str) -> None:
    """Make an empty snapshot the newest counts, so that none outlive the rows
    they were taken from."""
    if path_exists(spark, stats_root(published_path)):
        snapshots.commit(spark.createDataFrame([], _STATS_SCHEMA), stats_root(published_path))


def _merge_affected(
    spark: SparkSession, published_path: str, source: DataFrame, scratch_path: str
) -> tuple[list, DataFrame]:
    """Merge ``source`` into the affected dates of the published silver, writing
    their rows to ``scratch_path`` and the per-date gate counts of the whole
    would-be table to ``<scratch_path>.stats``.  Returns the dates and the rows."""
    published = read_silver(spark, published_path)
    source = materialize(source.select(*SILVER.fieldNames()), f"{scratch_path}.source", spark)
    dates = affected_dates(published, source)
    target = published.filter(on_dates(F.col(DATE), dates)).drop(DATE)
    incoming = source.filter(on_dates(F.col("obs_time").cast("date"), dates))
    merged = materialize(_with_date(merge_newer(target, incoming, KEYS, "ingested_at")), scratch_path, spark)
    kept = _kept_counts(spark, published_path).filter(~on_dates(F.col(DATE), dates))
    materialize(kept.unionByName(date_stats(merged)), f"{scratch_path}.stats", spark)
    return dates, merged


def merge_and_gate(
    spark: SparkSession, published_path: str, source: DataFrame, scratch_path: str
) -> tuple[DataFrame, DataFrame]:
    """Merge ``source`` into the silver table at ``published_path`` (created empty
    when absent) as a would-be table, and gate the whole would-be table.

    The affected dates' merged rows are written to ``scratch_path``; nothing is
    published here.  The counts of untouched dates come from the statistics kept
    beside the published table (computed once when missing), so only the
    affected dates are scanned.  Returns ``(would_be, report)``.
    """
    dates, merged = _merge_affected(spark, published_path, source, scratch_path)
    untouched = read_silver(spark, published_path).filter(~on_dates(F.col(DATE), dates))
    would_be = untouched.unionByName(merged.select(*untouched.columns))
    return would_be, report_from_stats(spark.read.parquet(f"{scratch_path}.stats"))


def publish_silver(spark: SparkSession, published_path: str, scratch_path: str) -> None:
    """Overwrite the affected dates of the published silver with the scratch rows,
    then record the would-be table's per-date gate counts as the published
    table's statistics.  The earlier counts are dropped first, so a crash in
    between leaves none rather than wrong ones."""
    pending = spark.read.parquet(scratch_path)
    if not pending.isEmpty():
        _forget_counts(spark, published_path)
        write_partitioned(pending, published_path, dates_only=True)
    snapshots.commit(spark.read.parquet(f"{scratch_path}.stats"), stats_root(published_path))


def landing_to_silver(
    spark: SparkSession,
    landing: str,
    root: str,
    enforce: bool = True,
    max_files_per_trigger: int | None = None,
    source_root: str | None = None,
) -> DataFrame:
    """Load every unseen landing file into ``<root>/bronze`` and merge the newest of
    the readings that bronze gained into ``<root>/silver`` behind the silver gates.

    The gate report is the newest snapshot under ``<root>/silver_gates``.  With
    ``enforce`` a failed gate raises and silver stays as it was.  Readings count as
    merged only once silver is written, so a run that stopped after loading is made
    up for by the next.  Returns the silver table."""
    bronze, silver = f"{root}/bronze", f"{root}/silver"
    ingest_files(spark, landing, bronze, f"{root}/checkpoints/bronze", LANDING, max_files_per_trigger, source_root)
    increments = Increments(spark, f"{root}/new_readings")
    increments.read(bronze)
    gained, last = increments.pending()
    pending = f"{new_work_dir(spark, 'silver')}/silver"
    _, report = merge_and_gate(spark, silver, gained, pending)
    _record_gates(report, f"{silver}_gates", enforce)
    publish_silver(spark, silver, pending)
    increments.take(last)
    return read_silver(spark, silver).select(*SILVER.fieldNames())


def landing_to_gold(spark: SparkSession, landing: str, root: str, enforce: bool = True, **files) -> DataFrame:
    """New landing files through bronze and silver (see ``landing_to_silver``) to a
    rebuilt ``<root>/gold``; with ``enforce`` the first failed gate stops the run.
    Returns the gold table."""
    silver = landing_to_silver(spark, landing, root, enforce, **files)
    return replace_gold(spark, silver, f"{root}/gold", enforce)

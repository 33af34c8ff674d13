"""Each job against the SQL statement that says what it returns, run by DuckDB
over the same tables: the small scale and the table copy with nulls, repeated
rows and repeated keys."""

import pytest

from vintage.compare import diff
from vintage.jobs import export, fetch, gold, landing, refresh, runs, serving, silver, streams, temperatures

PAIRS = [
    (export.read_mark, export.READ_MARK_SQL),
    (export.changes_since_mark, export.CHANGES_SINCE_MARK_SQL),
    (export.advance_mark, export.ADVANCE_MARK_SQL),
    (export.export_schedule_replay, export.EXPORT_SCHEDULE_REPLAY_SQL),
    (export.incremental_export, export.INCREMENTAL_EXPORT_SQL),
    (export.export_missed_rows, export.EXPORT_MISSED_ROWS_SQL),
    (refresh.silver_repair, refresh.SILVER_REPAIR_SQL),
    (refresh.withdraw_landing_files, refresh.WITHDRAW_LANDING_FILES_SQL),
    (landing.landing_batch_counts, landing.LANDING_BATCH_COUNTS_SQL),
    (landing.redelivered_rows, landing.REDELIVERED_ROWS_SQL),
    (landing.cursor_skip_risk, landing.CURSOR_SKIP_RISK_SQL),
    (landing.off_grid_readings, landing.OFF_GRID_READINGS_SQL),
    (landing.versions_per_station, landing.VERSIONS_PER_STATION_SQL),
    (landing.revision_summary, landing.REVISION_SUMMARY_SQL),
    (landing.revision_deltas, landing.REVISION_DELTAS_SQL),
    (landing.null_rate_by_station, landing.NULL_RATE_BY_STATION_SQL),
    (landing.temperature_anomaly_flags, landing.TEMPERATURE_ANOMALY_FLAGS_SQL),
    (landing.export_reconcile, landing.EXPORT_RECONCILE_SQL),
    (fetch.build_requests, fetch.BUILD_REQUESTS_SQL),
    (fetch.fetch_failure_report, fetch.FETCH_FAILURE_REPORT_SQL),
    (fetch.parse_responses, fetch.PARSE_RESPONSES_SQL),
    (fetch.unzip_series, fetch.UNZIP_SERIES_SQL),
    (fetch.extract_status, fetch.EXTRACT_STATUS_SQL),
    (fetch.staging_upsert, fetch.STAGING_UPSERT_SQL),
    (fetch.staging_replay_history, fetch.STAGING_REPLAY_HISTORY_SQL),
    (landing.payload_anomalies, landing.PAYLOAD_ANOMALIES_SQL),
    (silver.merge_batches_in_order, silver.MERGE_BATCHES_IN_ORDER_SQL),
    (silver.parse_payload, silver.PARSE_PAYLOAD_SQL),
    (silver.latest_per_key, silver.LATEST_PER_KEY_SQL),
    (silver.silver_as_of, silver.SILVER_AS_OF_SQL),
    (silver.merge_newer, silver.MERGE_NEWER_SQL),
    (silver.merge_outcome_counts, silver.MERGE_OUTCOME_COUNTS_SQL),
    (silver.duplicate_keys, silver.DUPLICATE_KEYS_SQL),
    (silver.quality_report, silver.QUALITY_REPORT_SQL),
    (silver.staging_write_constraints, silver.STAGING_WRITE_CONSTRAINTS_SQL),
    (silver.quarantine_bad_readings, silver.QUARANTINE_BAD_READINGS_SQL),
    (refresh.silver_merge_refresh, refresh.SILVER_MERGE_REFRESH_SQL),
    (refresh.guarded_silver_publish, refresh.GUARDED_SILVER_PUBLISH_SQL),
    (gold.daily_rollup, gold.DAILY_ROLLUP_SQL),
    (gold.corrected_daily_sums, gold.CORRECTED_DAILY_SUMS_SQL),
    (gold.gold_as_of, gold.GOLD_AS_OF_SQL),
    (gold.gold_snapshot_diff, gold.GOLD_SNAPSHOT_DIFF_SQL),
    (gold.gold_full_refresh, gold.GOLD_FULL_REFRESH_SQL),
    (gold.gold_gates, gold.GOLD_GATES_SQL),
    (gold.affected_dates, gold.AFFECTED_DATES_SQL),
    (gold.incremental_gold_refresh, gold.INCREMENTAL_GOLD_REFRESH_SQL),
    (gold.day_completeness, gold.DAY_COMPLETENESS_SQL),
    (gold.late_corrections, gold.LATE_CORRECTIONS_SQL),
    (serving.serving_upsert, serving.SERVING_UPSERT_SQL),
    (serving.serving_extract, serving.SERVING_EXTRACT_SQL),
    (serving.serving_orphans, serving.SERVING_ORPHANS_SQL),
    (serving.publish_serving, serving.PUBLISH_SERVING_SQL),
    (serving.publish_preview, serving.PUBLISH_PREVIEW_SQL),
    (serving.serving_staleness, serving.SERVING_STALENESS_SQL),
    (landing.feed_health, landing.FEED_HEALTH_SQL),
    (landing.station_outages, landing.STATION_OUTAGES_SQL),
    (serving.run_report, serving.RUN_REPORT_SQL),
    (landing.reading_history, landing.READING_HISTORY_SQL),
    (landing.bronze_compaction, landing.BRONZE_COMPACTION_SQL),
    (fetch.forecast_verification, fetch.FORECAST_VERIFICATION_SQL),
    (runs.repeated_daily_runs, runs.REPEATED_DAILY_RUNS_SQL),
    (streams.stream_export_lag, streams.STREAM_EXPORT_LAG_SQL),
    (streams.silent_station_alarm, streams.SILENT_STATION_ALARM_SQL),
    (temperatures.neighbour_check, temperatures.NEIGHBOUR_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_dir, scale, job, sql):
    base = f"{data_dir}/{scale}"
    assert diff(job(spark, base), base, sql) == []

"""Queries against the reference SQL that states their result, on generated tables and the odd-rows copy."""

import os

import pytest

from msglake.plans import delivery, lake, monitoring, raw
from tests.frames import duck, same_rows

CASES = [
    (monitoring.alarm_ingest_errors, monitoring.INGEST_ERRORS_ALARM_SQL, ("metric_samples",)),
    (monitoring.alarm_ingest_throttles, monitoring.INGEST_THROTTLES_ALARM_SQL, ("metric_samples",)),
    (monitoring.alarm_duration_p95, monitoring.INGEST_DURATION_P95_ALARM_SQL, ("metric_samples",)),
    (monitoring.alarm_queue_depth, monitoring.QUEUE_DEPTH_ALARM_SQL, ("metric_samples",)),
    (monitoring.alarm_oldest_age, monitoring.OLDEST_AGE_ALARM_SQL, ("metric_samples",)),
    (monitoring.alarm_dlq_depth, monitoring.DLQ_DEPTH_ALARM_SQL, ("metric_samples",)),
    (monitoring.alarm_transitions, monitoring.ALARM_TRANSITIONS_SQL, ("metric_samples",)),
    (monitoring.alarm_evaluation_run, monitoring.RULES_EVALUATION_SQL, ("metric_samples", "alarm_rules")),
    (monitoring.ingest_health_series, monitoring.INGEST_HEALTH_SQL, ("metric_samples",)),
    (monitoring.queue_backlog_series, monitoring.QUEUE_BACKLOG_SQL, ("metric_samples",)),
    (monitoring.job_failure_match, monitoring.JOB_FAILURES_SQL, ("job_state_events",)),
    (monitoring.job_failure_context, monitoring.FAILURE_CONTEXT_SQL, ("job_state_events", "loader_log_lines")),
    (monitoring.loader_log_search, monitoring.LOADER_LOG_SEARCH_SQL, ("loader_log_lines",)),
    (monitoring.loader_run_history, monitoring.LOADER_RUN_HISTORY_SQL, ("loader_log_lines",)),
    (monitoring.retention_expire_logs, monitoring.LOG_RETENTION_SQL, ("ingest_log_events",)),
    (delivery.dead_letter_route, delivery.DEAD_LETTER_LABELS_SQL, ("receive_attempts",)),
    (delivery.retention_expire_queue, delivery.QUEUE_RETENTION_SQL, ("receive_attempts",)),
    (delivery.retention_expire_dead_letters, delivery.DEAD_LETTER_RETENTION_SQL, ("receive_attempts",)),
    (raw.touched_days_since, raw.TOUCHED_DAYS_SQL, ("raw_message_lines",)),
    (lake.curated_parquet_scan, lake.CURATED_SCAN_SQL, ("curated_messages_prior",)),
    (lake.partition_purge, lake.CURATED_AFTER_PURGE_SQL, ("curated_messages_prior",)),
    (lake.partition_repair, lake.RAW_PARTITIONS_SQL, ("raw_message_lines",)),
    (lake.partition_list, lake.RAW_DAYS_SQL, ("raw_message_lines",)),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, folder, job, sql, tables):
    tables_dir = os.path.join(data_dir, folder)
    if not os.path.isdir(tables_dir):
        tables_dir = os.path.join(os.path.dirname(data_dir.rstrip("/")), folder)
    same_rows(job(spark, tables_dir), duck(tables_dir, sql, tables))

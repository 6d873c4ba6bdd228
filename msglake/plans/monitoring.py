"""Monitoring jobs: alarms, transitions, dashboard series, log widgets and the alarm topic feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.config import LakeConfig, configure_session, run_lake
from msglake.operators import backtest, incidents, logs, monitor
from msglake.operators.delivery import LOG_RETENTION_S, expire
from msglake.sources.tables import read_table


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, tables_dir, "metric_samples")


def alarm_ingest_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of Errors of the ingest function per five-minute period, alarming at 1."""
    return monitor.evaluate_alarm(_samples(spark, tables_dir), monitor.INGEST_ERRORS)


def alarm_ingest_throttles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of Throttles of the ingest function per five-minute period, alarming at 1."""
    return monitor.evaluate_alarm(_samples(spark, tables_dir), monitor.INGEST_THROTTLES)


def alarm_duration_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discrete p95 of the ingest function's Duration per period, alarming at 45,000 ms."""
    return monitor.evaluate_alarm(_samples(spark, tables_dir), monitor.INGEST_DURATION_P95)


def alarm_duration_p95_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duration alarm with a mergeable approximate p95."""
    return monitor.evaluate_alarm(_samples(spark, tables_dir), monitor.INGEST_DURATION_P95, approx=True)


def alarm_queue_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean visible messages on the main queue per period, alarming at 10."""
    return monitor.evaluate_alarm(_samples(spark, tables_dir), monitor.QUEUE_VISIBLE)


def alarm_oldest_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum age of the oldest message on the main queue per period, alarming at 300 s."""
    return monitor.evaluate_alarm(_samples(spark, tables_dir), monitor.QUEUE_OLDEST_AGE)


def alarm_dlq_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean visible messages on the dead-letter queue per period, alarming at 1."""
    return monitor.evaluate_alarm(_samples(spark, tables_dir), monitor.DLQ_VISIBLE)


def shipped_alarm_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States of the six shipped alarms in one evaluation."""
    return monitor.evaluate_rules(spark, _samples(spark, tables_dir), monitor.rules_frame(spark))


def alarm_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALARM and OK notifications of the six shipped alarms."""
    return monitor.transitions(shipped_alarm_states(spark, tables_dir))


def evaluation_run(spark: SparkSession, samples: DataFrame, rules: DataFrame, lake: LakeConfig) -> DataFrame:
    """Evaluates every rule, writes the states and their transitions, returns the states.

    The states are written first; transitions are computed from the written
    table, so both tables always agree.
    """
    states_path = lake.path("monitoring", "alarm-states")
    monitor.evaluate_rules(spark, samples, rules).write.mode("overwrite").parquet(states_path)
    states = spark.read.parquet(states_path)
    changes = None
    for (period,) in rules.select("period_s").distinct().collect():
        own = rules.where(F.col("period_s") == period).select(F.col("alarm_name").alias("alarm"))
        part = monitor.transitions(states.join(own, "alarm", "left_semi"), period)
        changes = part if changes is None else changes.union(part)
    (monitor.transitions(states) if changes is None else changes).write.mode("overwrite").parquet(lake.path("monitoring", "alarm-transitions"))
    return states


def alarm_evaluation_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alarm of the rules table evaluated over the metric samples."""
    samples = _samples(spark, tables_dir)
    rules = read_table(spark, tables_dir, "alarm_rules")
    return evaluation_run(spark, samples, rules, run_lake(spark, "alarms"))


def alarm_settings_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each alarm of the rules table would have fired under changed settings."""
    return backtest.backtest(spark, _samples(spark, tables_dir), read_table(spark, tables_dir, "alarm_rules"))


def alarm_incident_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every time an alarm of the rules table was active, with its peak and the errors logged meanwhile."""
    rules = read_table(spark, tables_dir, "alarm_rules")
    states = monitor.evaluate_rules(spark, _samples(spark, tables_dir), rules)
    log_rows = read_table(spark, tables_dir, "ingest_log_events")
    report = None
    for (period,) in rules.select("period_s").distinct().orderBy("period_s").collect():  # usually one
        own = rules.where(F.col("period_s") == period).select(F.col("alarm_name").alias("alarm"))
        part = incidents.incident_report(states.join(own, "alarm", "left_semi"), log_rows, period)
        report = part if report is None else report.unionByName(part)
    return incidents.incident_report(states, log_rows, monitor.PERIOD_S) if report is None else report


def ingest_health_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invocations, errors, throttles and p95 duration of the ingest function per period."""
    return monitor.ingest_health(_samples(spark, tables_dir))


def queue_backlog_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible, in-flight, oldest age and dead-letter visible per period."""
    return monitor.queue_backlog(_samples(spark, tables_dir))


def _job_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, tables_dir, "job_state_events")


def job_failure_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loader job events reporting a failure, timeout or stop."""
    return logs.job_failures(_job_events(spark, tables_dir))


def job_failure_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loader failure with its run's line count, last line and first traceback."""
    lines = read_table(spark, tables_dir, "loader_log_lines")
    return logs.failure_context(logs.job_failures(_job_events(spark, tables_dir)), lines)


def loader_log_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 newest loader lines mentioning the job or a partition refresh."""
    configure_session(spark)
    return logs.loader_search(read_table(spark, tables_dir, "loader_log_lines"))


def ingest_log_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 newest ingest log rows with level, message, error and record count."""
    configure_session(spark)
    return logs.ingest_tail(read_table(spark, tables_dir, "ingest_log_events"))


def ingest_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest log lines as typed application, platform or text rows."""
    configure_session(spark)
    return logs.parse_ingest_logs(read_table(spark, tables_dir, "ingest_log_events"))


def loader_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per loader run: start, end, days refreshed, outcome."""
    configure_session(spark)
    return logs.run_history(read_table(spark, tables_dir, "loader_log_lines"))


def publish_feed(spark: SparkSession, feed: DataFrame, lake: LakeConfig) -> DataFrame:
    """Writes the notifications in time order (a range-partitioned sort) and reads them back."""
    path = lake.path("notifications", "alarm-topic")
    feed.orderBy("at", "kind", "subject", "state").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def alarm_topic_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm transitions of the six alarms and loader failure events, as one feed."""
    feed = logs.topic_feed(alarm_transitions(spark, tables_dir), job_failure_match(spark, tables_dir))
    return publish_feed(spark, feed, run_lake(spark, "feed"))


def retention_expire_logs(spark: SparkSession, tables_dir: str, as_of: str = "2026-05-31 00:00:00") -> DataFrame:
    """Ingest log rows within the log group's fourteen-day retention."""
    configure_session(spark)
    return expire(read_table(spark, tables_dir, "ingest_log_events"), "ts", LOG_RETENTION_S, as_of)



# Reference SQL (DuckDB, session time zone UTC, input tables as views under
# their names) stating what the monitoring queries return.

def _alarm_sql(rule: monitor.AlarmRule) -> str:
    stat = {"Sum": "sum(value)", "Average": "avg(value)", "Maximum": "max(value)",
            "p95": "min(value) FILTER (WHERE cd >= 0.95)"}[rule.statistic]
    return f"""
WITH s AS (
  SELECT DISTINCT * FROM metric_samples
  WHERE namespace = '{rule.namespace}' AND metric_name = '{rule.metric_name}'
    AND dimension_value = '{rule.dimension_value}'),
p AS (
  SELECT to_timestamp((epoch_us(ts) // {rule.period_s * 1_000_000}) * {rule.period_s}) AS window_start, value FROM s),
c AS (
  SELECT *, cume_dist() OVER (PARTITION BY window_start ORDER BY value) AS cd FROM p)
SELECT '{rule.name}' AS alarm, window_start, CAST({stat} AS DOUBLE) AS value,
       CASE WHEN {stat} >= {rule.threshold} THEN 'ALARM' ELSE 'OK' END AS state
FROM c GROUP BY window_start"""


INGEST_ERRORS_ALARM_SQL = _alarm_sql(monitor.INGEST_ERRORS)
INGEST_THROTTLES_ALARM_SQL = _alarm_sql(monitor.INGEST_THROTTLES)
INGEST_DURATION_P95_ALARM_SQL = _alarm_sql(monitor.INGEST_DURATION_P95)
QUEUE_DEPTH_ALARM_SQL = _alarm_sql(monitor.QUEUE_VISIBLE)
OLDEST_AGE_ALARM_SQL = _alarm_sql(monitor.QUEUE_OLDEST_AGE)
DLQ_DEPTH_ALARM_SQL = _alarm_sql(monitor.DLQ_VISIBLE)

ALARM_TRANSITIONS_SQL = f"""
WITH states AS ({" UNION ALL ".join(f"SELECT * FROM ({_alarm_sql(r)})" for r in monitor.SHIPPED_ALARMS)}),
br AS (SELECT DISTINCT alarm, window_start FROM states WHERE state = 'ALARM'),
isl AS (
  SELECT alarm, window_start,
         epoch_us(window_start) // 300000000 - row_number() OVER (PARTITION BY alarm ORDER BY window_start) AS g
  FROM br),
runs AS (SELECT alarm, min(window_start) AS s, max(window_start) AS e FROM isl GROUP BY alarm, g)
SELECT alarm, s + INTERVAL 300 SECOND AS changed_at, 'ALARM' AS state FROM runs
UNION ALL
SELECT alarm, e + INTERVAL 600 SECOND AS changed_at, 'OK' AS state FROM runs"""

RULES_EVALUATION_SQL = """
WITH s AS (SELECT DISTINCT * FROM metric_samples),
m AS (
  SELECT r.alarm_name, r.statistic, r.threshold, s.value,
         to_timestamp((epoch_us(s.ts) // (r.period_s * 1000000)) * r.period_s) AS window_start
  FROM s JOIN alarm_rules r USING (namespace, metric_name, dimension_name, dimension_value)),
c AS (SELECT *, cume_dist() OVER (PARTITION BY alarm_name, window_start ORDER BY value) AS cd FROM m),
g AS (
  SELECT alarm_name, window_start, statistic, threshold,
         CASE statistic WHEN 'Sum' THEN sum(value) WHEN 'Average' THEN avg(value)
              WHEN 'Maximum' THEN max(value) WHEN 'Minimum' THEN min(value)
              ELSE min(value) FILTER (WHERE cd >= TRY_CAST(substr(statistic, 2) AS DOUBLE) / 100) END AS value
  FROM c GROUP BY alarm_name, window_start, statistic, threshold)
SELECT alarm_name AS alarm, window_start, CAST(value AS DOUBLE) AS value,
       CASE WHEN value >= threshold THEN 'ALARM' ELSE 'OK' END AS state
FROM g"""

INGEST_HEALTH_SQL = f"""
WITH s AS (
  SELECT DISTINCT * FROM metric_samples
  WHERE namespace = 'AWS/Lambda' AND dimension_value = '{monitor.INGEST_FUNCTION}'
    AND metric_name IN ('Invocations', 'Errors', 'Throttles', 'Duration')),
p AS (SELECT to_timestamp((epoch_us(ts) // 300000000) * 300) AS window_start, metric_name, value FROM s),
d AS (
  SELECT window_start, value, cume_dist() OVER (PARTITION BY window_start ORDER BY value) AS cd
  FROM p WHERE metric_name = 'Duration'),
q AS (SELECT window_start, min(value) FILTER (WHERE cd >= 0.95) AS duration_p95 FROM d GROUP BY window_start),
a AS (
  SELECT window_start,
         sum(value) FILTER (WHERE metric_name = 'Invocations') AS invocations,
         sum(value) FILTER (WHERE metric_name = 'Errors') AS errors,
         sum(value) FILTER (WHERE metric_name = 'Throttles') AS throttles
  FROM p GROUP BY window_start)
SELECT a.window_start, CAST(invocations AS DOUBLE) AS invocations, CAST(errors AS DOUBLE) AS errors,
       CAST(throttles AS DOUBLE) AS throttles, CAST(q.duration_p95 AS DOUBLE) AS duration_p95
FROM a LEFT JOIN q USING (window_start)"""

QUEUE_BACKLOG_SQL = f"""
WITH s AS (
  SELECT DISTINCT * FROM metric_samples
  WHERE namespace = 'AWS/SQS' AND (
    (dimension_value = '{monitor.MAIN_QUEUE}' AND metric_name IN (
      'ApproximateNumberOfMessagesVisible', 'ApproximateNumberOfMessagesNotVisible', 'ApproximateAgeOfOldestMessage'))
    OR (dimension_value = '{monitor.DEAD_LETTER_QUEUE}' AND metric_name = 'ApproximateNumberOfMessagesVisible'))),
p AS (SELECT to_timestamp((epoch_us(ts) // 300000000) * 300) AS window_start, * FROM s)
SELECT window_start,
  CAST(avg(value) FILTER (WHERE dimension_value = '{monitor.MAIN_QUEUE}'
       AND metric_name = 'ApproximateNumberOfMessagesVisible') AS DOUBLE) AS visible,
  CAST(avg(value) FILTER (WHERE dimension_value = '{monitor.MAIN_QUEUE}'
       AND metric_name = 'ApproximateNumberOfMessagesNotVisible') AS DOUBLE) AS in_flight,
  CAST(max(value) FILTER (WHERE dimension_value = '{monitor.MAIN_QUEUE}'
       AND metric_name = 'ApproximateAgeOfOldestMessage') AS DOUBLE) AS oldest_age,
  CAST(avg(value) FILTER (WHERE dimension_value = '{monitor.DEAD_LETTER_QUEUE}') AS DOUBLE) AS dlq_visible
FROM p GROUP BY window_start"""

JOB_FAILURES_SQL = f"""
SELECT DISTINCT id, time, detail.jobName AS job_name, detail.jobRunId AS job_run_id, detail.state AS state
FROM job_state_events
WHERE source = '{logs.JOB_EVENT_SOURCE}' AND detail_type = '{logs.JOB_EVENT_DETAIL_TYPE}'
  AND detail.jobName = '{logs.LOADER_JOB}' AND detail.state IN ('FAILED', 'TIMEOUT', 'STOPPED')"""

LOADER_RUN_HISTORY_SQL = """
SELECT log_stream AS run_id, min(ts) AS started_at, max(ts) AS ended_at,
  CAST(count(DISTINCT substr(message, 39)) FILTER (
       WHERE starts_with(message, 'Refreshing curated partition for date=')) AS BIGINT) AS days_refreshed,
  CASE WHEN bool_or(starts_with(message, 'Traceback')) THEN 'failed'
       WHEN bool_or(message = 'Curated load completed successfully.') THEN 'succeeded'
       WHEN bool_or(message = 'No raw partitions found. Nothing to load into curated.') THEN 'nothing_to_load'
       ELSE 'unfinished' END AS outcome
FROM loader_log_lines GROUP BY log_stream"""

LOG_RETENTION_SQL = """
SELECT * FROM ingest_log_events
WHERE ts > TIMESTAMPTZ '2026-05-31 00:00:00+00' - INTERVAL 1209600 SECOND"""

FAILURE_CONTEXT_SQL = f"""
WITH f AS ({JOB_FAILURES_SQL}),
l AS (
  SELECT log_stream, count(*) AS line_count,
         last(message ORDER BY ts, message) AS last_line,
         first(message ORDER BY ts, message) FILTER (WHERE starts_with(message, 'Traceback')) AS error_line
  FROM loader_log_lines WHERE log_stream IN (SELECT job_run_id FROM f) GROUP BY log_stream)
SELECT f.id, f.time, f.job_run_id, f.state, CAST(coalesce(l.line_count, 0) AS BIGINT) AS line_count,
       l.last_line, l.error_line
FROM f LEFT JOIN l ON f.job_run_id = l.log_stream"""

LOADER_LOG_SEARCH_SQL = f"""
SELECT ts, message FROM loader_log_lines
WHERE contains(message, '{logs.LOADER_JOB}') OR contains(message, '{logs.REFRESH_MARK}')
ORDER BY ts DESC, log_stream, message LIMIT 50"""

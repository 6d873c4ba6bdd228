"""Declared schemas of the lake's frames and tables. Nothing is inferred."""

from pyspark.sql import types as T

# Payload fields the raw and curated tables expose.
PAYLOAD_FIELDS = ("id", "mensagem", "autor")

PAYLOAD = T.StructType([T.StructField(f, T.StringType()) for f in PAYLOAD_FIELDS])

INBOUND_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("function_name", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("event", T.StringType()),
])

RAW = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("ingestion_ts", T.StringType()),
    T.StructField("payload", PAYLOAD),
    T.StructField("date", T.StringType()),
])

# The raw layer on disk: one JSON line per row, the day only in the folder.
RAW_LINES = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("date", T.StringType()),
])

CURATED = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("ingestion_ts", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("mensagem", T.StringType()),
    T.StructField("autor", T.StringType()),
    T.StructField("date", T.StringType()),
])

CURATED_DDL = ("event_id STRING, ingestion_ts TIMESTAMP, id STRING, mensagem STRING, "
               "autor STRING, date STRING")

ALARM_STATES = T.StructType([
    T.StructField("alarm", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("state", T.StringType()),
])

TRANSITIONS = T.StructType([
    T.StructField("alarm", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("state", T.StringType()),
])

# Input tables, read with declared schemas.
RAW_MESSAGE_LINES = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

METRIC_SAMPLES = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("dimension_name", T.StringType()),
    T.StructField("dimension_value", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
])

INGEST_LOG_EVENTS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("log_stream", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("message", T.StringType()),
])

LOADER_LOG_LINES = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("log_stream", T.StringType()),
    T.StructField("message", T.StringType()),
])

JOB_STATE_EVENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("detail_type", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("detail", T.StructType([T.StructField(f, T.StringType())
                                          for f in ("jobName", "jobRunId", "state", "severity", "message")])),
])

RECEIVE_ATTEMPTS = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("attempted_at", T.TimestampType()),
    T.StructField("ok", T.BooleanType()),
])

ALARM_RULES = T.StructType([
    T.StructField("alarm_name", T.StringType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("dimension_name", T.StringType()),
    T.StructField("dimension_value", T.StringType()),
    T.StructField("statistic", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("period_s", T.IntegerType()),
    T.StructField("evaluation_periods", T.IntegerType()),
    T.StructField("comparison", T.StringType()),
    T.StructField("treat_missing_data", T.StringType()),
])

TABLES = {
    "inbound_batches": INBOUND_BATCHES,
    "raw_message_lines": RAW_MESSAGE_LINES,
    "curated_messages_prior": CURATED,
    "metric_samples": METRIC_SAMPLES,
    "ingest_log_events": INGEST_LOG_EVENTS,
    "loader_log_lines": LOADER_LOG_LINES,
    "job_state_events": JOB_STATE_EVENTS,
    "receive_attempts": RECEIVE_ATTEMPTS,
    "alarm_rules": ALARM_RULES,
}

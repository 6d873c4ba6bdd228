"""Log and job-event tables: failure rule, log searches, parsed log rows and run history.

Two log sources are covered: the ingest function's structured JSON lines
(application events and platform reports, mixed with plain-text
tracebacks) and the scheduled loader's plain-text output, one log stream per
run. Job state events carry the loader's run id, which joins them to the
run's lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msglake.functions.json import is_object_text, strict_json

LOADER_JOB = "lake-curated-loader"

# The loader failure rule: event source, detail type and the states that count as a failure.
JOB_EVENT_SOURCE = "aws.glue"
JOB_EVENT_DETAIL_TYPE = "Glue Job State Change"
FAILURE_STATES = ("FAILED", "TIMEOUT", "STOPPED")

# Lines the loader prints.
REFRESH_PREFIX = "Refreshing curated partition for date="
REFRESH_MARK = "Refreshing curated partition"
LOAD_DONE = "Curated load completed successfully."
NOTHING_TO_LOAD = "No raw partitions found. Nothing to load into curated."
TRACEBACK = "Traceback"


def job_failures(events: DataFrame, job_name: str = LOADER_JOB) -> DataFrame:
    """Job state events reporting that ``job_name`` failed, timed out or was stopped.

    Every test is exact and case-sensitive; a null detail or field never
    matches. Repeated deliveries of one event (same id) count once.
    Columns: id, time, job_name, job_run_id, state.
    """
    return failure_events(events, job_name).dropDuplicates(["id"])


def failure_events(events: DataFrame, job_name: str = LOADER_JOB) -> DataFrame:
    """The failure rule alone, every delivery kept; a stream de-duplicates within its watermark."""
    d = F.col("detail")
    match = ((F.col("source") == JOB_EVENT_SOURCE) & (F.col("detail_type") == JOB_EVENT_DETAIL_TYPE)
             & (d["jobName"] == job_name) & d["state"].isin(*FAILURE_STATES))
    return (events.where(F.coalesce(match, F.lit(False)))
            .select("id", "time", d["jobName"].alias("job_name"), d["jobRunId"].alias("job_run_id"),
                    d["state"].alias("state")))


def loader_search(lines: DataFrame, job_name: str = LOADER_JOB, n: int = 50) -> DataFrame:
    """The newest ``n`` loader lines mentioning the job name or a partition refresh.

    Both are literal, case-sensitive substring tests anywhere in the
    message. Newest first; ties by log_stream, then message.
    """
    hit = F.contains(F.col("message"), F.lit(job_name)) | F.contains(F.col("message"), F.lit(REFRESH_MARK))
    return (lines.where(hit)
            .orderBy(F.col("ts").desc(), F.col("log_stream").asc(), F.col("message").asc())
            .limit(n).select("ts", "message"))


def _app_field(v: Column, name: str, typ: str = "string") -> Column:
    return F.try_variant_get(v, f"$.{name}", typ)


def ingest_tail(logs: DataFrame, n: int = 50) -> DataFrame:
    """The newest ``n`` ingest log rows with level, message, error and record count.

    The top ``n`` is taken first on the stored columns; only those rows are
    parsed. Fields come from a JSON-object line, else null.
    """
    top = (logs.orderBy(F.col("ts").desc(), F.col("log_stream").asc(), F.col("message").asc())
           .limit(n))
    v = F.when(is_object_text(F.col("message")), strict_json(F.col("message")))
    return top.select(
        "ts",
        _app_field(v, "level").alias("level"),
        _app_field(v, "message").alias("message"),
        _app_field(v, "error").alias("error"),
        _app_field(v, "record_count", "bigint").alias("record_count"))


def parse_ingest_logs(logs: DataFrame) -> DataFrame:
    """Typed rows of ingest log lines: application events, platform reports or plain text.

    ``kind`` is app for a JSON object with a ``level`` key, platform for one
    with a ``type`` key, text otherwise. Fields that do not apply are null;
    ``duration_ms`` is only read from ``platform.report`` lines.
    """
    v = F.when(is_object_text(F.col("message")), strict_json(F.col("message")))
    has_level = F.try_variant_get(v, "$.level", "variant").isNotNull()
    has_type = F.try_variant_get(v, "$.type", "variant").isNotNull()
    kind = F.when(has_level, "app").when(has_type, "platform").otherwise("text")
    parsed = logs.select("ts", "log_stream", "request_id", v.alias("_v"), kind.alias("kind"))
    v = F.col("_v")
    app = F.col("kind") == "app"
    plat = F.col("kind") == "platform"
    ptype = F.when(plat, _app_field(v, "type"))
    return parsed.select(
        "ts", "log_stream", "request_id", "kind",
        F.when(app, _app_field(v, "level")).alias("level"),
        F.when(app, _app_field(v, "message")).alias("msg"),
        F.when(app, _app_field(v, "record_count", "bigint")).alias("record_count"),
        F.when(app, _app_field(v, "message_id")).alias("message_id"),
        F.when(app, _app_field(v, "s3_key")).alias("s3_key"),
        F.when(app, _app_field(v, "error")).alias("error"),
        ptype.alias("platform_type"),
        F.when(ptype == "platform.report", F.try_variant_get(v, "$.record.metrics.durationMs", "double"))
         .alias("duration_ms"))


def run_history(lines: DataFrame) -> DataFrame:
    """One row per loader run (log stream): start, end, days refreshed and outcome.

    Outcome: failed on a traceback, else succeeded on the completion line,
    else nothing_to_load, else unfinished.
    """
    msg = F.col("message")
    day = F.when(msg.startswith(REFRESH_PREFIX), F.substring(msg, len(REFRESH_PREFIX) + 1, 1 << 30))
    g = lines.groupBy(F.col("log_stream").alias("run_id")).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        F.count_distinct(day).alias("days_refreshed"),
        F.bool_or(msg.startswith(TRACEBACK)).alias("_failed"),
        F.bool_or(msg == LOAD_DONE).alias("_done"),
        F.bool_or(msg == NOTHING_TO_LOAD).alias("_empty"))
    outcome = (F.when(F.col("_failed"), "failed").when(F.col("_done"), "succeeded")
               .when(F.col("_empty"), "nothing_to_load").otherwise("unfinished"))
    return g.select("run_id", "started_at", "ended_at", "days_refreshed", outcome.alias("outcome"))


def failure_context(failures: DataFrame, lines: DataFrame) -> DataFrame:
    """Each failure event with what its run printed: line count, last line and first error.

    Lines are first narrowed to the failed runs (a semi-join on the run id)
    and summed up per run, so only one row per run meets the events.
    """
    runs = failures.select(F.col("job_run_id").alias("log_stream")).where(F.col("log_stream").isNotNull()).distinct()
    mine = lines.join(runs, "log_stream", "left_semi")
    is_err = F.col("message").startswith(TRACEBACK)
    per_run = mine.groupBy("log_stream").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.max(F.struct("ts", "message"))["message"].alias("last_line"),
        F.min(F.when(is_err, F.struct("ts", "message")))["message"].alias("error_line"))
    joined = failures.join(per_run, failures["job_run_id"] == per_run["log_stream"], "left")
    return joined.select(
        "id", "time", "job_run_id", "state",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        "last_line", "error_line")


def topic_feed(alarm_transitions: DataFrame, failures: DataFrame) -> DataFrame:
    """Everything the alarm topic publishes: alarm transitions and loader failure events."""
    alarms = alarm_transitions.select(
        F.lit("alarm").alias("kind"), F.col("alarm").alias("subject"), "state",
        F.col("changed_at").alias("at"), F.lit(None).cast("string").alias("run_id"))
    jobs = failures.select(
        F.lit("job").alias("kind"), F.col("job_name").alias("subject"), "state",
        F.col("time").alias("at"), F.col("job_run_id").alias("run_id"))
    return alarms.unionByName(jobs)

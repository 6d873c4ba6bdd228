"""Late input is kept, values stay exact, and stored text reads back. All rows are made up for the tests."""

import datetime as dt
import json

import pytest

from msglake.config import run_lake, work_dir
from msglake.functions.timefmt import parse_instant
from msglake.operators import logs, monitor
from msglake.operators.profile import payload_shapes
from msglake.plans.ingest import ingest_run, read_raw_back
from msglake.plans.lake import last_refresh_time
from msglake.sources.export import export_query
from msglake.sources.raw import parse_raw_lines
from msglake.streaming import delivery, ingest, monitoring

DRAIN = {"availableNow": True}
T0 = dt.datetime(2026, 5, 20, 12)
BATCHES = "batch_id bigint, received_at timestamp, function_name string, request_id string, event string"


def _batch(i, at, *bodies):
    records = [{"messageId": f"m{i}-{k}", "body": b} for k, b in enumerate(bodies)]
    return i, at, "fn", f"r{i}", json.dumps({"Records": records})


def _one_by_one(spark, parts, schema, start):
    folder = work_dir(spark, "late-input")
    for rows in parts:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)
        start(spark.readStream.schema(schema).parquet(folder)).awaitTermination()


def test_a_batch_days_late_is_stored_and_a_repeat_is_not(spark):
    lake = run_lake(spark, "t-late-batch")
    late = _batch(3, T0 - dt.timedelta(days=5), '{"id":"3"}')
    first = _batch(1, T0, '{"id":"1"}')
    _one_by_one(spark, [[first], [_batch(2, T0, '{"id":"2"}')], [late, first]], BATCHES,
                lambda s: ingest.ingest_stream(s, lake, trigger=DRAIN))
    assert sorted(r.payload.id for r in read_raw_back(spark, lake).collect()) == ["1", "2", "3"]


def test_a_failure_days_late_raises_its_alert_once(spark):
    from msglake.schemas import JOB_STATE_EVENTS
    lake = run_lake(spark, "t-late-alert")

    def event(i, at):
        return (i, at, logs.JOB_EVENT_SOURCE, logs.JOB_EVENT_DETAIL_TYPE, "0", "x", (logs.LOADER_JOB, f"jr_{i}", "FAILED", "", ""))

    late = event(2, T0 - dt.timedelta(days=3))
    _one_by_one(spark, [[event(1, T0)], [late], [late]], JOB_STATE_EVENTS,
                lambda s: monitoring.failure_alert_stream(s, lake, trigger=DRAIN))
    assert sorted(r.id for r in spark.read.parquet(lake.path("notifications", "job-failure-alerts")).collect()) == [1, 2]


def test_attempts_hours_late_still_lead_to_the_dead_letters(spark):
    from msglake.schemas import RECEIVE_ATTEMPTS
    lake = run_lake(spark, "t-late-attempt")
    late = [("late", a, T0 - dt.timedelta(hours=3, minutes=-a), False) for a in range(1, 6)]
    _one_by_one(spark, [[("other", 1, T0, True)], late[:3], late[3:]], RECEIVE_ATTEMPTS,
                lambda s: delivery.dead_letter_stream(s, lake, trigger=DRAIN))
    assert [(r.message_id, r.attempts) for r in delivery.read_dead_letters(spark, lake).collect()] == [("late", 5)]


def test_payloads_pass_unchanged(spark):
    lake = run_lake(spark, "t-exact")
    digits = "1" * 42
    bodies = [f'{{"id":{digits}}}', '{"id":1e400}', '{"id":"a","id":"b"}', '{"id":\r\n "x\\ny"}']
    ingest_run(spark, spark.createDataFrame([_batch(1, T0, *bodies)], BATCHES), lake)
    lines = [r.value for r in spark.read.option("lineSep", "\n").text(lake.raw_path).collect()]
    payloads = {line.split('"payload":', 1)[1][:-1] for line in lines}
    assert payloads == {bodies[0], bodies[1], bodies[2], '{"id":   "x\\ny"}'}


def test_only_full_times_are_instants(spark):
    texts = ["10:00", "2026", "2026-05-17", "2026-05-17T10:00:00+00:00", "2026-05-17 10:00:00.5", "2026-05-17T12:00:00+02:00"]
    got = [r.t for r in spark.createDataFrame([(t,) for t in texts], "s string").select(parse_instant(monitor.F.col("s")).alias("t")).collect()]
    assert [t is not None for t in got] == [False, False, False, True, True, True]
    assert got[3] == got[5]


def test_a_carriage_return_does_not_end_a_line(spark):
    lake = run_lake(spark, "t-return")
    line = '{"event_id":"e",\r"ingestion_ts":"2026-05-17T10:00:00+00:00","payload":{"id":"1"}}'
    spark.createDataFrame([(line, "20260517")], "value string, date string").write.option("lineSep", "\n").partitionBy("date").text(lake.raw_path)
    assert [(r.event_id, r.payload.id) for r in read_raw_back(spark, lake).collect()] == [("e", "1")]


def test_null_marker_text_survives_an_export(spark):
    lake = run_lake(spark, "t-export")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{lake.database}`")
    texts = ["\\N", "\\\\N", None, "", "N", "\\"]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").createOrReplaceTempView("texts")
    _, back = export_query(spark, "SELECT * FROM texts", lake)
    assert [r.t for r in back.orderBy("i").collect()] == texts


def test_an_empty_object_has_no_key(spark):
    lines = [('{"payload":{}}', "d", "o1"), ('{"payload":{"id":1}}', "d", "o2"), ('{"payload":[1]}', "d", "o3")]
    parsed = parse_raw_lines(spark.createDataFrame(lines, "line string, date string, object_key string"))
    got = {(r.payload_type, r.key) for r in payload_shapes(parsed).collect()}
    assert got == {("object", "id"), ("array", None)}


def test_settings_that_are_not_supported_are_refused(spark):
    rules = monitor.rules_frame(spark, (monitor.INGEST_ERRORS,)).withColumn("comparison", monitor.F.lit("LessThanThreshold"))
    with pytest.raises(ValueError, match="comparison"):
        monitor.rule_statistics(rules)


def test_a_new_lake_has_no_last_refresh(spark):
    assert last_refresh_time(spark, run_lake(spark, "t-no-refresh")) is None

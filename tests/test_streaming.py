"""Standing queries over files the test writes in time order, stopped and restarted halfway.

Every attempt and job event below is made up for the test.
"""

import datetime as dt
import random

from msglake.config import run_lake, work_dir
from msglake.operators import delivery as dl
from msglake.operators import logs
from msglake.schemas import JOB_STATE_EVENTS, RECEIVE_ATTEMPTS
from msglake.streaming import delivery, monitoring

DRAIN = {"availableNow": True}


def _run_in_two_halves(spark, chunks, schema, start):
    folder = work_dir(spark, "stream-input")
    for part in (chunks[: len(chunks) // 2], chunks[len(chunks) // 2:]):
        for rows in part:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        q = start(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder))
        q.awaitTermination()
        assert q.exception() is None


def test_dead_letter_stream_matches_the_batch_labels(spark):
    rnd = random.Random(11)
    t0 = dt.datetime(2026, 5, 20)
    rows = []
    for m in range(40):
        first = t0 + dt.timedelta(minutes=rnd.randint(0, 600))
        for a in range(1, rnd.randint(1, 7) + 1):
            ok = rnd.random() < 0.08
            rows.append((f"msg-{m}", a, first + dt.timedelta(minutes=a, microseconds=rnd.randint(0, 999999)), ok))
    rows.sort(key=lambda r: r[2])
    chunks = [rows[i * len(rows) // 4:(i + 1) * len(rows) // 4] for i in range(4)]
    chunks[2] = chunks[2] + chunks[1][:3]
    lake = run_lake(spark, "t-dead-stream")
    _run_in_two_halves(spark, chunks, RECEIVE_ATTEMPTS,
                       lambda s: delivery.dead_letter_stream(s, lake, trigger=DRAIN))
    got = sorted(tuple(r) for r in delivery.read_dead_letters(spark, lake).collect())
    batch = dl.route_dead_letters(spark.createDataFrame(rows, RECEIVE_ATTEMPTS))
    want = sorted(tuple(r) for r in batch.where("status = 'dead'").drop("status").collect())
    assert got == want and want


def test_failure_alerts_raise_each_event_once(spark):
    t0 = dt.datetime(2026, 5, 20)

    def ev(i, state, job=logs.LOADER_JOB, source=logs.JOB_EVENT_SOURCE):
        return (i, t0 + dt.timedelta(minutes=i), source, logs.JOB_EVENT_DETAIL_TYPE, "000000000000", "xx-east-1",
                (job, f"jr_{i}", state, "ERROR", "made up"))

    chunks = [[ev(1, "FAILED"), ev(2, "SUCCEEDED")],
              [ev(3, "TIMEOUT"), ev(1, "FAILED"), ev(4, "failed")],
              [ev(5, "STOPPED", job=logs.LOADER_JOB + "-v2"), ev(6, "STOPPED")],
              [ev(6, "STOPPED"), ev(7, "FAILED", source="aws.other")]]
    lake = run_lake(spark, "t-alert-stream")
    _run_in_two_halves(spark, chunks, JOB_STATE_EVENTS,
                       lambda s: monitoring.failure_alert_stream(s, lake, trigger=DRAIN))
    got = sorted((r.id, r.state) for r in spark.read.parquet(lake.path("notifications", "job-failure-alerts")).collect())
    assert got == [(1, "FAILED"), (3, "TIMEOUT"), (6, "STOPPED")]


def test_alarm_stream_emits_a_period_once_it_is_closed(spark):
    from msglake.operators import monitor
    from msglake.schemas import METRIC_SAMPLES

    t0 = dt.datetime(2026, 5, 20, 12, 0)

    def s(minutes, value, metric="Errors"):
        return (t0 + dt.timedelta(minutes=minutes), "AWS/Lambda", metric, "FunctionName", monitor.INGEST_FUNCTION,
                float(value), "Count")

    chunks = [[s(0, 1), s(1, 0), s(1, 0)],     # period 12:00, a repeated sample counts once
              [s(6, 0), s(14, 0)],             # 12:14 does not close 12:05 (needs 12:20)
              [s(15, 2)],                      # 12:15 closes 12:00 (end 12:05 + 10 min)
              [s(21, 0)]]                      # 12:21 closes 12:05; 12:10, 12:15 and 12:20 stay open
    rules = monitor.rules_frame(spark, (monitor.INGEST_ERRORS,))
    lake = run_lake(spark, "t-alarm-stream")
    _run_in_two_halves(spark, chunks, METRIC_SAMPLES,
                       lambda st: monitoring.alarm_stream(st, rules, lake, trigger=DRAIN))
    got = sorted((r.window_start, r.value, r.state)
                 for r in spark.read.parquet(lake.path("monitoring", "alarm-states")).collect())
    assert got == [(t0, 1.0, "ALARM"), (t0 + dt.timedelta(minutes=5), 0.0, "OK")]

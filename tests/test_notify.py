"""Live alarm notifications against the batch transitions. All samples are made up for the test."""

import datetime as dt
import random

from msglake.config import run_lake, work_dir
from msglake.operators import monitor, notify
from msglake.streaming.monitoring import notification_stream

T0 = dt.datetime(2026, 5, 1)


def _sample(minute, value, rule=monitor.INGEST_ERRORS):
    return (T0 + dt.timedelta(minutes=minute), rule.namespace, rule.metric_name, rule.dimension_name, rule.dimension_value, float(value), "Count")


def test_closing_periods_in_any_steps_gives_the_same_changes():
    rnd = random.Random(4)
    for _ in range(300):
        values = {300 * p: [rnd.choice([0.0, 0.0, 1.0])] for p in range(30) if rnd.random() < 0.7}
        changes, last, active = [], None, False
        for p in range(31):  # a plain walk over every period, a missing one doesn't breach
            breach = values.get(300 * p, [0.0])[0] >= 1
            if breach != active:
                changes.append((300 * (p + 1), "ALARM" if breach else "OK"))
                active = breach
        got, until, todo = [], 0, dict(values)
        while until < 300 * 31:
            until = min(300 * 31, until + rnd.randint(1, 1500))
            last, new = notify.close_periods(last, todo, until, 300, lambda v: v[0] >= 1)
            got += new
        assert got == changes


def test_a_silent_alarm_clears_once_and_survives_a_restart(spark):
    lake, inbox = run_lake(spark, "t-notify"), work_dir(spark, "t-notify-inbox")
    rules = monitor.rules_frame(spark)
    schema = "ts timestamp, namespace string, metric_name string, dimension_name string, dimension_value string, value double, unit string"

    def arrive(rows):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(inbox)
        q = notification_stream(spark.readStream.schema(schema).parquet(inbox), rules, lake, trigger={"availableNow": True})
        q.awaitTermination()
        assert q.exception() is None
        rows = spark.read.schema(notify.NOTIFICATIONS).parquet(lake.path("notifications", "alarm-changes")).collect()
        return sorted((int((r.changed_at - T0).total_seconds() // 60), r.alarm, r.state) for r in rows)

    errors = monitor.INGEST_ERRORS.name
    assert arrive([_sample(1, 1), _sample(1, 1), _sample(14, 0, monitor.QUEUE_VISIBLE)]) == []
    assert arrive([_sample(15, 0, monitor.QUEUE_VISIBLE)]) == [(5, errors, "ALARM")]
    # The errors series stays silent; another series moves time on, by one sample short of due and then to it.
    assert arrive([_sample(19, 0, monitor.QUEUE_VISIBLE)]) == [(5, errors, "ALARM")]
    assert arrive([_sample(20, 0, monitor.QUEUE_VISIBLE)]) == [(5, errors, "ALARM"), (10, errors, "OK")]
    assert arrive([_sample(90, 0, monitor.QUEUE_VISIBLE)]) == [(5, errors, "ALARM"), (10, errors, "OK")]

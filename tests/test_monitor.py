"""Alarm states and transitions against a brute-force walk over periods built here."""

import datetime as dt
import random

from msglake.operators import monitor
from msglake.schemas import METRIC_SAMPLES


def _walk(breaching: set, period=300):
    out = []
    state = "OK"
    if not breaching:
        return out
    lo, hi = min(breaching), max(breaching) + 2 * period
    t = lo
    while t <= hi:
        now = "ALARM" if t in breaching else "OK"
        if now != state:
            out.append((t + period, now))
            state = now
        t += period
    return out


def test_transitions_match_a_walk(spark):
    rnd = random.Random(3)
    base = int(dt.datetime(2026, 5, 1).timestamp()) // 300 * 300
    rows, breaching = [], set()
    for i in range(80):
        if rnd.random() < 0.6:
            v = rnd.choice([0.0, 1.0, 2.0])
            rows.append(("a", dt.datetime.fromtimestamp(base + i * 300, dt.timezone.utc).replace(tzinfo=None),
                         v, "ALARM" if v >= 1 else "OK"))
            if v >= 1:
                breaching.add(base + i * 300)
    states = spark.createDataFrame(rows, "alarm string, window_start timestamp, value double, state string")
    got = sorted((int(r.changed_at.replace(tzinfo=dt.timezone.utc).timestamp()), r.state)
                 for r in monitor.transitions(states).collect())
    assert got == _walk(breaching)


def test_sample_on_an_edge_opens_the_later_period(spark):
    t = dt.datetime(2026, 5, 1, 12, 5, 0)
    rows = [(t, "AWS/Lambda", "Errors", "FunctionName", monitor.INGEST_FUNCTION, 1.0, "Count"),
            (t - dt.timedelta(microseconds=1), "AWS/Lambda", "Errors", "FunctionName", monitor.INGEST_FUNCTION, 0.0,
             "Count"),
            (t, "AWS/Lambda", "Errors", "FunctionName", monitor.INGEST_FUNCTION, 1.0, "Count")]
    got = sorted((r.window_start, r.value, r.state)
                 for r in monitor.evaluate_alarm(spark.createDataFrame(rows, METRIC_SAMPLES),
                                                 monitor.INGEST_ERRORS).collect())
    assert got == [(dt.datetime(2026, 5, 1, 12, 0), 0.0, "OK"), (dt.datetime(2026, 5, 1, 12, 5), 1.0, "ALARM")]


def test_discrete_p95_is_the_smallest_value_covering_95_percent(spark):
    t = dt.datetime(2026, 5, 1, 12, 0, 1)
    values = list(range(1, 41))
    rows = [(t + dt.timedelta(seconds=i), "AWS/Lambda", "Duration", "FunctionName", monitor.INGEST_FUNCTION,
             float(v), "Milliseconds") for i, v in enumerate(values)]
    r = monitor.evaluate_alarm(spark.createDataFrame(rows, METRIC_SAMPLES), monitor.INGEST_DURATION_P95).first()
    assert r.value == 38.0

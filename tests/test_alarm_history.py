"""Settings backtest and incident report against plain walks over made-up samples and log lines."""

import datetime as dt
import json
import random
from collections import Counter

import pytest

from msglake.operators import backtest, incidents, monitor

T0 = dt.datetime(2026, 5, 1)
SAMPLES = "ts timestamp, namespace string, metric_name string, dimension_name string, dimension_value string, value double, unit string"
RULE = monitor.INGEST_ERRORS


@pytest.fixture(scope="module")
def values():
    """Value per period of one series with gaps; the first and last period belong to another series only."""
    rnd = random.Random(8)
    return {p: rnd.choice([0.0, 0.5, 1.0, 2.0, 3.0]) for p in range(1, 60) if rnd.random() < 0.75}


@pytest.fixture(scope="module")
def samples(spark, values):
    rows = [(T0 + dt.timedelta(minutes=5 * p), "AWS/Lambda", "Errors", "FunctionName", RULE.dimension_value, v, "Count") for p, v in values.items()]
    rows += [(T0 + dt.timedelta(minutes=m), "other", "x", "y", "z", 1.0, "Count") for m in (0, 5 * 62)]
    return spark.createDataFrame(rows + rows[:3], SAMPLES)


def test_backtest_equals_a_plain_walk(spark, samples, values):
    got = {tuple(r[1:5]): (r.alarms, r.alarm_periods) for r in backtest.backtest(spark, samples, monitor.rules_frame(spark, (RULE,))).collect()}
    want = {}
    for factor in (0.5, 1.0, 2.0):
        for comparison in ("GreaterThanOrEqualToThreshold", "GreaterThanThreshold"):
            for n in (1, 2, 3):
                for missing in ("notBreaching", "breaching"):
                    def breach(p):
                        if p not in values:
                            return missing == "breaching"
                        limit = RULE.threshold * factor
                        return values[p] > limit or (values[p] == limit and "OrEqual" in comparison)
                    alarm = [p >= n - 1 and all(breach(p - k) for k in range(n)) for p in range(63)]
                    starts = sum(a and not b for a, b in zip(alarm, [False, *alarm]))
                    want[(factor, comparison, n, missing)] = (starts, sum(alarm))
    assert got == want


def test_backtest_refuses_settings_it_does_not_know(spark, samples):
    rules = monitor.rules_frame(spark, (RULE,))
    for setting in ({"comparisons": ("LessThanThreshold",)}, {"treat_missing_data": ("ignore",)}, {"evaluation_periods": (0,)}):
        with pytest.raises(ValueError, match=next(iter(setting.values()))[0].__str__()):
            backtest.backtest(spark, samples, rules, **setting)
    assert {r.alarms for r in backtest.backtest(spark, samples.limit(0), rules).collect()} == {0}


def test_incidents_count_the_errors_of_their_time(spark, samples, values):
    rnd = random.Random(2)
    lines = [(T0 + dt.timedelta(seconds=rnd.randrange(0, 63 * 300)), f"s{i}", None,
              json.dumps({"level": rnd.choice(["ERROR", "error", "INFO"]), "error": rnd.choice(["a", "b", None])})) for i in range(400)]
    lines += [(T0, "s", None, "Traceback: ERROR"), *lines[:20]]
    logs = spark.createDataFrame(lines, "ts timestamp, log_stream string, request_id string, message string")
    states = monitor.evaluate_rules(spark, samples, monitor.rules_frame(spark, (RULE,)))
    report = incidents.incident_report(states, logs, 300)
    assert "NestedLoop" not in report._jdf.queryExecution().toString()
    want, p = [], 0
    while p < 63:
        end = p
        while values.get(end, 0) >= 1:
            end += 1
        if end > p:
            start, stop = (T0 + dt.timedelta(minutes=5 * q) for q in (p, end))
            errors = [json.loads(m)["error"] for t, _, _, m in set(lines) if start <= t < stop and '"level": "ERROR"' in m]
            top = min(Counter(e for e in errors if e).items(), key=lambda x: (-x[1], x[0]), default=(None,))[0]
            want.append((RULE.name, start, stop, max(values[q] for q in range(p, end)), len(errors), top))
        p = end + 1
    assert sorted(map(tuple, report.collect())) == want

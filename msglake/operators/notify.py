"""Live alarm notifications from a stream of metric samples.

Each alarm keeps the samples of its open periods and whether it is active in
keyed streaming state. A period is judged when the watermark passes its end. The
watermark follows the samples of all series, and an event-time timer wakes the
alarm then, so one whose own series fell silent still clears.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from msglake.operators.monitor import ALARM, OK, SAMPLE_COLUMNS, rule_statistics

NOTIFICATIONS = "alarm string, changed_at timestamp, state string"
# Start of the last period that breached (null: the alarm is not active), and the open samples as JSON.
_STATE = "last long, samples string"


def statistic_of(statistic: str, values: list[float]) -> float:
    """One period's statistic, as ``monitor.statistic_expr`` computes it over stored samples."""
    if statistic.startswith("p"):
        return sorted(values)[max(0, math.ceil(float(statistic[1:]) / 100 * len(values) - 1e-9) - 1)]
    return {"Sum": sum, "Average": lambda v: sum(v) / len(v), "Maximum": max, "Minimum": min, "SampleCount": len}[statistic](values)


def close_periods(last: int | None, values: dict[int, list[float]], until: int, period: int, breaches) -> tuple[int | None, list[tuple[int, str]]]:
    """Judges all periods that end by ``until``, in order, and takes them out of ``values`` (by period start).

    Times are whole numbers of one unit. Returns the start of the last breaching
    period while the alarm is active, and the changes: (time, new state). A period
    without samples doesn't breach.
    """
    changes = []
    for start in sorted(s for s in values if s + period <= until):
        if last is not None and start > last + period:
            changes.append((last + 2 * period, OK))
            last = None
        if breaches(values.pop(start)):
            if last is None:
                changes.append((start + period, ALARM))
            last = start
        elif last is not None:
            changes.append((start + period, OK))
            last = None
    if last is not None and last + 2 * period <= until:
        changes.append((last + 2 * period, OK))
        last = None
    return last, changes


def _notify(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    alarm, statistic, threshold, period_s = key
    period, now = int(period_s) * 1_000_000, max(0, state.getCurrentWatermarkMs()) * 1000
    last, stored = state.get if state.exists else (None, "[]")
    last = None if last is None or pd.isna(last) else int(last)
    samples = {tuple(s) for s in json.loads(stored)}
    for batch in batches:
        for ts, value, unit in zip(batch["micros"], batch["value"], batch["unit"]):
            if ts - ts % period + period > now:  # else its period was judged already
                samples.add((int(ts), float(value), unit))
    values: dict[int, list[float]] = {}
    for ts, value, _ in sorted(samples, key=str):
        values.setdefault(ts - ts % period, []).append(value)
    last, changes = close_periods(last, values, now, period, lambda v: statistic_of(statistic, v) >= threshold)
    due = [start + period for start in values] + ([last + 2 * period] if last is not None else [])
    if due:
        state.update((last, json.dumps([s for s in samples if s[0] - s[0] % period in values])))
        state.setTimeoutTimestamp(min(due) // 1000 - 1)  # fires once the watermark is beyond it
    elif state.exists:
        state.remove()
    if changes:
        yield pd.DataFrame({"alarm": alarm, "changed_at": pd.to_datetime([c[0] for c in changes], unit="us"), "state": [c[1] for c in changes]})


def notifications(samples: DataFrame, rules: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """One row whenever an alarm starts or clears, from a stream of samples.

    A change at a period's end is sent once a sample of any series has arrived
    that is ``lateness`` younger. Identical samples count once; samples older than
    that are ignored. Raises ValueError for rules with unsupported settings.
    """
    for statistic in rule_statistics(rules):
        statistic_of(statistic, [0.0])
    keys = ["namespace", "metric_name", "dimension_name", "dimension_value"]
    rule = ["alarm_name", "statistic", "threshold", "period_s"]
    matched = (samples.select(*SAMPLE_COLUMNS).withWatermark("ts", lateness)
               .join(rules.select(*keys, *rule), keys).select(*rule, "ts", F.unix_micros("ts").alias("micros"), "value", "unit"))
    return matched.groupBy(*rule).applyInPandasWithState(_notify, NOTIFICATIONS, _STATE, "append", GroupStateTimeout.EventTimeTimeout)

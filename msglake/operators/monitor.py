"""Monitoring tables: five-minute metric statistics, threshold alarms and their transitions.

The lake is watched by six threshold alarms and two dashboard series, all
over long-format metric samples ``(ts, namespace, metric_name,
dimension_name, dimension_value, value, unit)``. Everything here is a
filter, a grouping on ``(alarm, period)`` and a comparison, so the work
partitions by period and aggregates partially before any shuffle (sums,
means and maxima combine map-side; a discrete percentile keeps one count per
distinct value). The same functions accept a streaming frame.

Periods are aligned to the epoch and half-open, ``[start, start + period)``:
a sample exactly on an edge opens the later period.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALARM = "ALARM"
OK = "OK"

INGEST_FUNCTION = "lake-ingest-fn"
MAIN_QUEUE = "lake-inbound-queue"
DEAD_LETTER_QUEUE = "lake-inbound-queue-dlq"
PERIOD_S = 300

SAMPLE_COLUMNS = ("ts", "namespace", "metric_name", "dimension_name", "dimension_value", "value", "unit")


@dataclass(frozen=True)
class AlarmRule:
    """One threshold alarm: a statistic of one metric series per period, compared with ``>=``."""

    name: str
    namespace: str
    metric_name: str
    dimension_name: str
    dimension_value: str
    statistic: str
    threshold: float
    period_s: int = PERIOD_S


# The six alarms of the deployed lake: name, namespace, metric, dimension, statistic, threshold.
# Every one uses a 300 s period, one evaluation period, an inclusive threshold, and treats a
# period without data as not breaching.
INGEST_ERRORS = AlarmRule("ingest-errors", "AWS/Lambda", "Errors", "FunctionName", INGEST_FUNCTION, "Sum", 1.0)
INGEST_THROTTLES = AlarmRule("ingest-throttles", "AWS/Lambda", "Throttles", "FunctionName", INGEST_FUNCTION, "Sum", 1.0)
INGEST_DURATION_P95 = AlarmRule("ingest-duration-p95", "AWS/Lambda", "Duration", "FunctionName", INGEST_FUNCTION,
                                "p95", 45000.0)
QUEUE_VISIBLE = AlarmRule("queue-visible-messages", "AWS/SQS", "ApproximateNumberOfMessagesVisible", "QueueName",
                          MAIN_QUEUE, "Average", 10.0)
QUEUE_OLDEST_AGE = AlarmRule("queue-oldest-message-age", "AWS/SQS", "ApproximateAgeOfOldestMessage", "QueueName",
                             MAIN_QUEUE, "Maximum", 300.0)
DLQ_VISIBLE = AlarmRule("dlq-visible-messages", "AWS/SQS", "ApproximateNumberOfMessagesVisible", "QueueName",
                        DEAD_LETTER_QUEUE, "Average", 1.0)

SHIPPED_ALARMS = (INGEST_ERRORS, INGEST_THROTTLES, INGEST_DURATION_P95, QUEUE_VISIBLE, QUEUE_OLDEST_AGE, DLQ_VISIBLE)

_PCT = re.compile(r"^p(\d{1,2}(?:\.\d+)?)$")

# Relative accuracy of the approximate percentile sketch: 1 / 10,000 of the
# group's count, well inside a 1% rank error.
APPROX_ACCURACY = 10000


def rules_frame(spark: SparkSession, rules: tuple[AlarmRule, ...] = SHIPPED_ALARMS) -> DataFrame:
    """Alarm rules as a frame with the columns of the rules table."""
    return spark.createDataFrame(
        [(r.name, r.namespace, r.metric_name, r.dimension_name, r.dimension_value, r.statistic,
          float(r.threshold), int(r.period_s)) for r in rules],
        "alarm_name string, namespace string, metric_name string, dimension_name string, "
        "dimension_value string, statistic string, threshold double, period_s int")


def period_of(ts: Column | str, period_s: int) -> Column:
    """Start of the epoch-aligned period holding ``ts``; an edge opens the later period."""
    return F.window(ts, f"{int(period_s)} seconds").start


def _percentile_of(statistic: str) -> float | None:
    m = _PCT.match(statistic)
    return float(m.group(1)) / 100.0 if m else None


def statistic_expr(statistic: str, value: str = "value", approx: bool = False) -> Column:
    """Aggregate expression of one named statistic: Sum, Average, Maximum, Minimum, SampleCount or pNN.

    ``pNN`` is the discrete percentile: the smallest sample value v such that
    at least NN% of the period's samples are <= v. With ``approx`` it is a
    mergeable sketch instead, for periods too large to count exactly.
    """
    v = F.col(value)
    if statistic == "Sum":
        return F.sum(v)
    if statistic == "Average":
        return F.avg(v)
    if statistic == "Maximum":
        return F.max(v)
    if statistic == "Minimum":
        return F.min(v)
    if statistic == "SampleCount":
        return F.count(v).cast("double")
    p = _percentile_of(statistic)
    if p is None:
        raise ValueError(f"unsupported statistic {statistic!r}")
    if approx:
        return F.percentile_approx(v, F.lit(p), F.lit(APPROX_ACCURACY)).cast("double")
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{value}`)").cast("double")


def _filtered_statistic(statistic: str, stat_col: str, approx: bool) -> Column:
    """The statistic over the rows whose rule asks for it (null for other rules)."""
    keep = F.col(stat_col) == F.lit(statistic)
    if statistic in ("Sum", "Average", "Maximum", "Minimum"):
        fn = {"Sum": F.sum, "Average": F.avg, "Maximum": F.max, "Minimum": F.min}[statistic]
        return fn(F.when(keep, F.col("value")))
    if statistic == "SampleCount":
        return F.count(F.when(keep, F.col("value"))).cast("double")
    p = _percentile_of(statistic)
    if p is None:
        raise ValueError(f"unsupported statistic {statistic!r}")
    if approx:
        return F.percentile_approx(F.when(keep, F.col("value")), F.lit(p), F.lit(APPROX_ACCURACY)).cast("double")
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY value) "
                  f"FILTER (WHERE `{stat_col}` = '{statistic}')").cast("double")


def matched_samples(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Samples of each rule's series with the rule's fields and the period they fall in.

    Identical sample rows count once. The rules table is tiny configuration;
    the equi-join lets the planner broadcast it under its own size limit.
    """
    keys = ["namespace", "metric_name", "dimension_name", "dimension_value"]
    r = rules.select(*keys, "alarm_name", "statistic", "threshold", F.col("period_s").cast("int").alias("period_s"))
    s = samples.select(*SAMPLE_COLUMNS).dropDuplicates()
    joined = s.join(r, keys, "inner")
    width = F.col("period_s").cast("bigint") * F.lit(1_000_000)
    micros = F.unix_micros(F.col("ts"))
    return joined.withColumn("window_start", F.timestamp_micros(micros - F.pmod(micros, width)))


def _rule_states(matched: DataFrame, stats: list[str], period: Column, approx: bool,
                 windowed: bool = False) -> DataFrame:
    """One grouping on (alarm, period): the rule's statistic, compared with its threshold.

    ``period`` is a start time, or an event-time window when ``windowed``.
    """
    aggs = [_filtered_statistic(s, "statistic", approx).alias(f"_s{i}") for i, s in enumerate(stats)]
    g = matched.groupBy("alarm_name", period.alias("_period"), "statistic", "threshold").agg(*aggs)
    value = F.lit(None).cast("double")
    for i, s in enumerate(stats):
        value = F.when(F.col("statistic") == s, F.col(f"_s{i}").cast("double")).otherwise(value)
    window_start = F.col("_period.start") if windowed else F.col("_period")
    return g.select(
        F.col("alarm_name").alias("alarm"), window_start.alias("window_start"), value.alias("value"),
        F.when(value >= F.col("threshold"), F.lit(ALARM)).otherwise(F.lit(OK)).alias("state"))


# The settings that states and transitions are computed by.
_SUPPORTED = {"comparison": "GreaterThanOrEqualToThreshold", "evaluation_periods": 1, "treat_missing_data": "notBreaching"}


def rule_statistics(rules: DataFrame) -> list[str]:
    """Distinct statistic names of the rules; rules are configuration, so only names travel.

    Raises ValueError for a rule with another comparison, number of periods or
    treatment of missing data than those supported.
    """
    for setting, value in _SUPPORTED.items():
        if setting in rules.columns and (other := rules.where(F.col(setting) != value).select("alarm_name").first()):
            raise ValueError(f"alarm {other.alarm_name}: {setting} must be {value}")
    return sorted({r.statistic for r in rules.select("statistic").distinct().collect()})


def rule_period(rules: DataFrame) -> int:
    """The one period every rule uses; a standing evaluation groups on one event-time window."""
    periods = {int(r.period_s) for r in rules.select("period_s").distinct().collect()}
    if len(periods) != 1:
        raise ValueError(f"rules must share one period to be evaluated as a stream, got {sorted(periods)}")
    return periods.pop()


def evaluate_rules(spark: SparkSession, samples: DataFrame, rules: DataFrame, approx: bool = False) -> DataFrame:
    """Alarm states of every rule: one row per alarm and period holding samples.

    Columns: alarm, window_start, value, state. ``state`` is ALARM when the
    value reaches the threshold (inclusive), else OK. Periods without
    samples give no row and count as not breaching.
    """
    return _rule_states(matched_samples(samples, rules), rule_statistics(rules), F.col("window_start"), approx)


def evaluate_rules_stream(samples: DataFrame, rules: DataFrame, lateness: str = "10 minutes",
                          approx: bool = False) -> DataFrame:
    """The same states over a stream of samples, each period emitted once it is closed.

    A period closes when a sample at or after its end plus ``lateness`` has
    arrived (the watermark passes its end); its row is final. Identical
    samples count once, and the de-duplication state is dropped with the
    watermark, so state stays bounded by ``lateness``.
    """
    period = rule_period(rules)
    keys = ["namespace", "metric_name", "dimension_name", "dimension_value"]
    r = rules.select(*keys, "alarm_name", "statistic", "threshold")
    s = samples.withWatermark("ts", lateness).dropDuplicates(list(SAMPLE_COLUMNS))
    m = s.join(r, keys, "inner")
    return _rule_states(m, rule_statistics(rules), F.window("ts", f"{period} seconds"), approx, windowed=True)


def rule_samples(samples: DataFrame, rule: AlarmRule) -> DataFrame:
    """The distinct samples of one rule's series, with their period."""
    s = samples.where(
        (F.col("namespace") == rule.namespace) & (F.col("metric_name") == rule.metric_name)
        & (F.col("dimension_name") == rule.dimension_name) & (F.col("dimension_value") == rule.dimension_value))
    return s.select(*SAMPLE_COLUMNS).dropDuplicates().withColumn("window_start", period_of("ts", rule.period_s))


def evaluate_alarm(samples: DataFrame, rule: AlarmRule, approx: bool = False) -> DataFrame:
    """States of one alarm: alarm, window_start, value, state."""
    g = rule_samples(samples, rule).groupBy("window_start").agg(
        statistic_expr(rule.statistic, approx=approx).cast("double").alias("value"))
    return g.select(
        F.lit(rule.name).alias("alarm"), "window_start", "value",
        F.when(F.col("value") >= F.lit(float(rule.threshold)), F.lit(ALARM)).otherwise(F.lit(OK)).alias("state"))


def transitions(states: DataFrame, period_s: int = PERIOD_S) -> DataFrame:
    """ALARM and OK notifications from alarm states.

    Each alarm starts in OK. A run is a maximal set of breaching periods each
    starting one period after the previous; a period without samples is OK,
    so a gap ends a run. A run gives ALARM at the end of its first period and
    OK at the end of the period after its last one.

    Runs are found by anti-joins of breaching periods with their neighbours,
    keyed by (alarm, period): no window holds an alarm's whole history.
    """
    width = F.expr(f"INTERVAL {int(period_s)} SECONDS")
    br = states.where(F.col("state") == ALARM).select("alarm", "window_start").distinct()
    prev = br.select("alarm", (F.col("window_start") + width).alias("window_start"))
    nxt = br.select("alarm", (F.col("window_start") - width).alias("window_start"))
    starts = br.join(prev, ["alarm", "window_start"], "left_anti").select(
        "alarm", (F.col("window_start") + width).alias("changed_at"), F.lit(ALARM).alias("state"))
    ends = br.join(nxt, ["alarm", "window_start"], "left_anti").select(
        "alarm", (F.col("window_start") + width + width).alias("changed_at"), F.lit(OK).alias("state"))
    return starts.unionByName(ends)


def _series(samples: DataFrame, namespace: str) -> DataFrame:
    s = samples.where(F.col("namespace") == namespace).select(*SAMPLE_COLUMNS).dropDuplicates()
    return s.withColumn("window_start", period_of("ts", PERIOD_S))


def _metric(metric: str, dim_value: str | None = None) -> Column:
    cond = F.col("metric_name") == metric
    if dim_value is not None:
        cond = cond & (F.col("dimension_value") == dim_value)
    return cond


def ingest_health(samples: DataFrame, function_name: str = INGEST_FUNCTION) -> DataFrame:
    """Per period: invocations, errors and throttles (sums) and the discrete p95 duration.

    A metric with no sample in the period gives null.
    """
    metrics = ["Invocations", "Errors", "Throttles", "Duration"]
    s = _series(samples, "AWS/Lambda").where(
        (F.col("dimension_name") == "FunctionName") & (F.col("dimension_value") == function_name)
        & F.col("metric_name").isin(metrics))
    return s.groupBy("window_start").agg(
        F.sum(F.when(_metric("Invocations"), F.col("value"))).alias("invocations"),
        F.sum(F.when(_metric("Errors"), F.col("value"))).alias("errors"),
        F.sum(F.when(_metric("Throttles"), F.col("value"))).alias("throttles"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY value) "
               "FILTER (WHERE metric_name = 'Duration')").cast("double").alias("duration_p95"))


def queue_backlog(samples: DataFrame, queue: str = MAIN_QUEUE, dlq: str = DEAD_LETTER_QUEUE) -> DataFrame:
    """Per period: mean visible, mean in flight, maximum oldest age, mean dead-letter visible."""
    metrics = ["ApproximateNumberOfMessagesVisible", "ApproximateNumberOfMessagesNotVisible",
               "ApproximateAgeOfOldestMessage"]
    s = _series(samples, "AWS/SQS").where(
        (F.col("dimension_name") == "QueueName") & F.col("dimension_value").isin(queue, dlq)
        & F.col("metric_name").isin(metrics))
    v = F.col("value")
    return s.groupBy("window_start").agg(
        F.avg(F.when(_metric("ApproximateNumberOfMessagesVisible", queue), v)).alias("visible"),
        F.avg(F.when(_metric("ApproximateNumberOfMessagesNotVisible", queue), v)).alias("in_flight"),
        F.max(F.when(_metric("ApproximateAgeOfOldestMessage", queue), v)).alias("oldest_age"),
        F.avg(F.when(_metric("ApproximateNumberOfMessagesVisible", dlq), v)).alias("dlq_visible"),
    ).where(F.coalesce("visible", "in_flight", "oldest_age", "dlq_visible").isNotNull())


def _health_backlog_aggs(function_name: str, queue: str, dlq: str) -> list[Column]:
    """Aggregates of both dashboard series over samples flagged ``_h`` (function) or ``_b`` (queues)."""
    v = F.col("value")
    h, b = F.col("_h"), F.col("_b")
    return [
        F.sum(F.when(h & _metric("Invocations"), v)).alias("invocations"),
        F.sum(F.when(h & _metric("Errors"), v)).alias("errors"),
        F.sum(F.when(h & _metric("Throttles"), v)).alias("throttles"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY value) "
               "FILTER (WHERE _h AND metric_name = 'Duration')").cast("double").alias("duration_p95"),
        F.avg(F.when(b & _metric("ApproximateNumberOfMessagesVisible", queue), v)).alias("visible"),
        F.avg(F.when(b & _metric("ApproximateNumberOfMessagesNotVisible", queue), v)).alias("in_flight"),
        F.max(F.when(b & _metric("ApproximateAgeOfOldestMessage", queue), v)).alias("oldest_age"),
        F.avg(F.when(b & _metric("ApproximateNumberOfMessagesVisible", dlq), v)).alias("dlq_visible"),
    ]


def _flag_series(samples: DataFrame, function_name: str, queue: str, dlq: str) -> DataFrame:
    h = ((F.col("namespace") == "AWS/Lambda") & (F.col("dimension_name") == "FunctionName")
         & (F.col("dimension_value") == function_name)
         & F.col("metric_name").isin("Invocations", "Errors", "Throttles", "Duration"))
    b = ((F.col("namespace") == "AWS/SQS") & (F.col("dimension_name") == "QueueName")
         & (((F.col("dimension_value") == queue) & F.col("metric_name").isin(
             "ApproximateNumberOfMessagesVisible", "ApproximateNumberOfMessagesNotVisible",
             "ApproximateAgeOfOldestMessage"))
            | ((F.col("dimension_value") == dlq) & (F.col("metric_name") == "ApproximateNumberOfMessagesVisible"))))
    return samples.withColumns({"_h": F.coalesce(h, F.lit(False)), "_b": F.coalesce(b, F.lit(False))}).where("_h OR _b")


def health_and_backlog(samples: DataFrame, function_name: str = INGEST_FUNCTION, queue: str = MAIN_QUEUE,
                       dlq: str = DEAD_LETTER_QUEUE) -> DataFrame:
    """Both dashboard series side by side, per period, in one grouping.

    Equal to ``ingest_health`` fully joined with ``queue_backlog`` on the
    period: a column is null where its series has no sample in the period.
    """
    s = _flag_series(samples.select(*SAMPLE_COLUMNS).dropDuplicates(), function_name, queue, dlq)
    return (s.groupBy(period_of("ts", PERIOD_S).alias("window_start"))
            .agg(*_health_backlog_aggs(function_name, queue, dlq)))


def health_and_backlog_stream(samples: DataFrame, lateness: str = "10 minutes",
                              function_name: str = INGEST_FUNCTION, queue: str = MAIN_QUEUE,
                              dlq: str = DEAD_LETTER_QUEUE) -> DataFrame:
    """``health_and_backlog`` over a stream; a period is emitted once, when the watermark passes its end."""
    s = samples.withWatermark("ts", lateness).dropDuplicates(list(SAMPLE_COLUMNS))
    s = _flag_series(s, function_name, queue, dlq)
    g = s.groupBy(F.window("ts", f"{PERIOD_S} seconds").alias("_w")).agg(
        *_health_backlog_aggs(function_name, queue, dlq))
    return g.select(F.col("_w.start").alias("window_start"), *[c for c in g.columns if c != "_w"])

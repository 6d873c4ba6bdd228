"""Alarm incidents with what the ingest function logged while they lasted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msglake.operators.logs import parse_ingest_logs
from msglake.operators.monitor import ALARM, transitions


def incidents(states: DataFrame, period_s: int) -> DataFrame:
    """Maximal runs of ALARM periods: alarm, started_at and ended_at.

    Each start is paired with the next change of its alarm, so a window holds
    two rows per incident, not the alarm's periods.
    """
    width = F.expr(f"INTERVAL {int(period_s)} SECONDS")
    following = F.lead("changed_at").over(Window.partitionBy("alarm").orderBy("changed_at"))
    return (transitions(states, period_s).withColumn("next", following).where(F.col("state") == ALARM)
            .select("alarm", (F.col("changed_at") - width).alias("started_at"), (F.col("next") - width).alias("ended_at")))


def incident_report(states: DataFrame, logs: DataFrame, period_s: int) -> DataFrame:
    """Each incident with its peak value and the errors logged meanwhile.

    An incident is made of whole periods, so log rows, summed up per period and
    error text, meet incidents in an equality join on the period. A row counts
    for every incident it falls in; identical rows count once. ``top_error`` is
    the most frequent error text, of equally frequent ones the least.
    """
    micros = int(period_s) * 1_000_000
    found = incidents(states, period_s)
    lasted = found.select("*", F.explode(F.expr(
        f"sequence(unix_micros(started_at), unix_micros(ended_at) - 1, {micros}L)")).alias("period"))
    own = states.select("alarm", F.unix_micros("window_start").alias("period"), "value")
    peaks = lasted.join(own, ["alarm", "period"]).groupBy("alarm", "started_at").agg(F.max("value").alias("peak"))
    at = F.unix_micros("ts")
    errors = (parse_ingest_logs(logs.select("ts", "log_stream", "request_id", "message").distinct()).where("level = 'ERROR'")
              .groupBy((at - F.pmod(at, F.lit(micros))).alias("period"), "error").agg(F.count("*").alias("rows")))
    texts = lasted.join(errors, "period").groupBy("alarm", "started_at", "error").agg(F.sum("rows").alias("rows"))
    counts = texts.groupBy("alarm", "started_at").agg(
        F.sum("rows").alias("error_rows"),
        F.min(F.when(F.col("error").isNotNull(), F.struct((-F.col("rows")).alias("n"), "error")))["error"].alias("top_error"))
    return (found.join(peaks, ["alarm", "started_at"], "left").join(counts, ["alarm", "started_at"], "left")
            .select("alarm", "started_at", "ended_at", "peak", F.coalesce("error_rows", F.lit(0)).alias("error_rows"), "top_error"))

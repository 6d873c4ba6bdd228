"""Replaying metric history under changed alarm settings.

All settings are tried in one pass. A period's breaches under every mix of
threshold, comparison and treatment of missing data are the bits of one number,
and each period hands its number to the periods after it. So runs of several
periods come from one grouping on (alarm, period), without a window over an
alarm's whole history.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.operators.monitor import evaluate_rules

COMPARISONS = {"GreaterThanOrEqualToThreshold": lambda v, t: v >= t, "GreaterThanThreshold": lambda v, t: v > t}
MISSING_DATA = {"notBreaching": False, "breaching": True}


def backtest(spark: SparkSession, samples: DataFrame, rules: DataFrame, factors: tuple[float, ...] = (0.5, 1.0, 2.0),
             comparisons: tuple[str, ...] = tuple(COMPARISONS), evaluation_periods: tuple[int, ...] = (1, 2, 3),
             treat_missing_data: tuple[str, ...] = tuple(MISSING_DATA)) -> DataFrame:
    """How often each rule would have raised its alarm under every combination of settings.

    ``factors`` multiply the rule's threshold; the other settings replace its
    own. Periods run without gaps from the earliest sample of any series to the
    latest. A period is in ALARM if it and the ``evaluation_periods`` - 1 before
    it breach. Returns per rule and combination ``alarms``, the runs of ALARM
    periods, and ``alarm_periods``. Raises ValueError for settings it doesn't know.
    """
    for name, given, known in (("comparison", comparisons, COMPARISONS), ("treat_missing_data", treat_missing_data, MISSING_DATA)):
        if other := [g for g in given if g not in known]:
            raise ValueError(f"{name} {other[0]!r} is not supported, only {', '.join(known)}")
    if other := [n for n in evaluation_periods if n != int(n) or n < 1]:
        raise ValueError(f"evaluation_periods must be whole numbers from 1 on, not {other[0]!r}")
    mixes = list(product(factors, comparisons, treat_missing_data))
    if len(mixes) > 60:
        raise ValueError(f"at most 60 mixes of factor, comparison and treat_missing_data, not {len(mixes)}")

    own = rules.select(*[c for c in rules.columns if c not in ("comparison", "evaluation_periods", "treat_missing_data")])
    values = evaluate_rules(spark, samples, own).select("alarm", "window_start", "value")
    first, last = samples.agg(F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))).first()
    width = F.col("period_s").cast("bigint") * 1_000_000
    periods = own.select(F.col("alarm_name").alias("alarm"), "threshold", width.alias("width"), F.explode(F.when(
        F.lit(first is not None), F.sequence(F.lit(first) - F.pmod(F.lit(first), width), F.lit(last), width))).alias("at"))
    known = periods.withColumn("window_start", F.timestamp_micros("at")).join(values, ["alarm", "window_start"], "left")

    def bit(k: int, breach) -> F.Column:
        return F.when(breach, F.lit(1 << k)).otherwise(F.lit(0)).cast("bigint")

    flags = reduce(lambda a, b: a.bitwiseOR(b), (
        bit(k, F.when(F.col("value").isNull(), F.lit(MISSING_DATA[missing]))
            .otherwise(COMPARISONS[comparison](F.col("value"), F.col("threshold") * factor)))
        for k, (factor, comparison, missing) in enumerate(mixes)))
    longest = max(evaluation_periods)
    # Each period sees its own flags and those of the ``longest`` periods before it.
    seen = (known.select("alarm", "at", "width", flags.alias("flags"))
            .select("alarm", "flags", F.explode(F.sequence(F.lit(0), F.lit(longest))).alias("back"), "at", "width")
            .groupBy("alarm", (F.col("at") + F.col("back") * F.col("width")).alias("at"))
            .agg(*[F.max(F.when(F.col("back") == b, F.col("flags"))).alias(f"f{b}") for b in range(longest + 1)])
            .where("f0 is not null"))

    def in_alarm(n: int, back: int) -> F.Column:
        return reduce(lambda a, b: a.bitwiseAND(b), (F.coalesce(F.col(f"f{back + b}"), F.lit(0)) for b in range(n)))

    sums, rows = [], []
    for n in evaluation_periods:
        now, begins = in_alarm(n, 0), in_alarm(n, 0).bitwiseAND(F.bitwise_not(in_alarm(n, 1)))
        for k, (factor, comparison, missing) in enumerate(mixes):
            sums += [F.count_if(F.getbit(begins, F.lit(k)) == 1).alias(f"a{n}_{k}"), F.count_if(F.getbit(now, F.lit(k)) == 1).alias(f"p{n}_{k}")]
            rows.append(F.struct(F.lit(float(factor)).alias("factor"), F.lit(comparison).alias("comparison"), F.lit(int(n)).alias("evaluation_periods"),
                                 F.lit(missing).alias("treat_missing_data"), F.coalesce(f"a{n}_{k}", F.lit(0)).alias("alarms"),
                                 F.coalesce(f"p{n}_{k}", F.lit(0)).alias("alarm_periods")))
    counts = seen.groupBy("alarm").agg(*sums)
    return (own.select(F.col("alarm_name").alias("alarm")).join(counts, "alarm", "left")
            .select("alarm", F.inline(F.array(*rows))))

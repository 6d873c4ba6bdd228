"""Queue delivery tables: dead letters, retention, redeliveries and ingest outcome series.

The queue itself is not simulated. Its behaviour is restated over recorded
facts: receive attempts, and the delivery batches the ingest function was
handed. Every result is a grouping on the message id or on a five-minute
period, aggregated partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msglake.functions.timefmt import day_key
from msglake.operators.monitor import PERIOD_S, period_of

MAX_RECEIVES = 5

DELIVERED = "delivered"
PENDING = "pending"
DEAD = "dead"

# Retention of each store, in seconds: the main queue keeps messages 4 days,
# the dead-letter queue and the ingest log group 14 days.
QUEUE_RETENTION_S = 4 * 24 * 3600
DEAD_LETTER_RETENTION_S = 14 * 24 * 3600
LOG_RETENTION_S = 14 * 24 * 3600

APPROX_ACCURACY = 10000


def route_dead_letters(attempts: DataFrame, max_receives: int = MAX_RECEIVES) -> DataFrame:
    """Labels each message delivered, pending or dead from its recorded receives.

    attempts is the greatest attempt number (a gap does not lower it);
    delivered if any attempt has ``ok`` true (null is not a success); else dead
    once attempts reach ``max_receives``; else pending. Repeated identical
    attempt rows change none of these, so no de-duplication pass is needed.
    """
    g = attempts.groupBy("message_id").agg(
        F.max("attempt").cast("bigint").alias("attempts"),
        F.max("attempted_at").alias("last_attempt_at"),
        F.coalesce(F.bool_or(F.col("ok") == F.lit(True)), F.lit(False)).alias("_ok"))
    status = (F.when(F.col("_ok"), F.lit(DELIVERED))
              .when(F.col("attempts") >= F.lit(max_receives), F.lit(DEAD))
              .otherwise(F.lit(PENDING)))
    return g.select("message_id", "attempts", "last_attempt_at", status.alias("status"))


def expire(df: DataFrame, ts_col: str, ttl_s: int, as_of) -> DataFrame:
    """Rows still within retention: ``ts`` strictly after ``as_of - ttl``; a row at the limit expires.

    ``as_of`` is a timestamp or its text, read in the session time zone (UTC).
    """
    limit = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(ttl_s)} SECONDS")
    return df.where(F.col(ts_col) > limit)


def redeliveries(outcome_rows: DataFrame) -> DataFrame:
    """Message ids delivered in more than one record, with receive counts and outcomes."""
    rec = outcome_rows.where(F.col("message_id").isNotNull() & F.col("pos").isNotNull())
    g = rec.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.max("receive_count").cast("int").alias("max_receive_count"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count_if(F.col("error").isNull()).alias("stored"),
        F.count_if(F.col("error").isNotNull()).alias("rejected"))
    return g.where(F.col("deliveries") > 1)


def dead_letters_from_records(outcome_rows: DataFrame, max_receives: int = MAX_RECEIVES) -> DataFrame:
    """Messages the queue dead-letters: received ``max_receives`` times, never decoded.

    The last body and error are those of the record in the latest batch,
    ties by the greater position.
    """
    rec = outcome_rows.where(F.col("message_id").isNotNull() & F.col("pos").isNotNull())
    g = rec.groupBy("message_id").agg(
        F.max("receive_count").cast("int").alias("receives"),
        F.count(F.lit(1)).alias("deliveries"),
        F.bool_or(F.col("error").isNull()).alias("_stored"),
        F.max(F.struct("received_at", "pos", "error", "body")).alias("_last"))
    dead = (F.col("receives") >= F.lit(max_receives)) & ~F.col("_stored")
    return g.where(dead).select(
        "message_id", "receives", "deliveries",
        F.col("_last.received_at").alias("last_received_at"),
        F.col("_last.error").alias("last_error"),
        F.col("_last.body").alias("last_body"))


def outcome_series(outcome_rows: DataFrame) -> DataFrame:
    """Per five-minute period of receipt: batches, records, stored and rejected.

    ``outcome_rows`` holds each distinct batch at least once (an empty batch
    as one row with a null ``pos``), so a batch is counted by its first row
    and no distinct count is needed.
    """
    w = period_of("received_at", PERIOD_S)
    rec = F.col("pos").isNotNull()
    return outcome_rows.groupBy(w.alias("window_start")).agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("batches"),
        F.count_if(rec).alias("records"),
        F.count_if(rec & F.col("error").isNull()).alias("stored"),
        F.count_if(rec & F.col("error").isNotNull()).alias("rejected"))


def receive_delay_percentiles(records: DataFrame) -> DataFrame:
    """Per five-minute period of receipt: records and approximate p50 and p95 queue delay in seconds.

    The percentiles are mergeable sketches with a rank error far below 1%.
    Records without a sent time are left out.
    """
    r = records.where(F.col("sent_at").isNotNull()).withColumn(
        "delay_s", (F.unix_micros("received_at") - F.unix_micros("sent_at")).cast("double") / F.lit(1e6))
    pct = F.percentile_approx("delay_s", F.array(F.lit(0.5), F.lit(0.95)), F.lit(APPROX_ACCURACY))
    g = r.groupBy(period_of("received_at", PERIOD_S).alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"), pct.alias("_p"))
    return g.select("window_start", "records", F.col("_p")[0].cast("double").alias("p50_s"),
                    F.col("_p")[1].cast("double").alias("p95_s"))


def reject_summary(outcome_rows: DataFrame) -> DataFrame:
    """Per UTC day of receipt and error code: rejected records, distinct message ids and share of the day.

    One grouping on (day, error) with stored records under a null error, whose
    message ids are not told apart; the day totals are sums over its few rows per day.
    """
    rejected = F.col("error").isNotNull()
    rec = outcome_rows.where(F.col("pos").isNotNull()).withColumn("day", day_key(F.col("received_at")))
    g = rec.groupBy("day", "error").agg(
        F.count(F.lit(1)).alias("rejected"),
        F.count_distinct(F.when(rejected, F.col("message_id"))).alias("distinct_messages"))
    share = F.col("rejected") / F.sum("rejected").over(Window.partitionBy("day"))
    return (g.withColumn("share", share.cast("double")).where(rejected)
            .select("day", "error", "rejected", "distinct_messages", "share"))


DEAD_LETTER_LOG = "message_id string, attempts bigint, last_attempt_at timestamp, status string, revision bigint"


def receive_summary(attempts: DataFrame) -> DataFrame:
    """Per message, its highest attempt, last receive and whether any succeeded; summaries can be summarised again."""
    return attempts.groupBy("message_id").agg(
        F.max("attempt").cast("bigint").alias("attempt"), F.max("attempted_at").alias("attempted_at"),
        F.coalesce(F.bool_or("ok"), F.lit(False)).alias("ok"))


def dead_letter_changes(summaries: DataFrame, revision: int, max_receives: int = MAX_RECEIVES) -> DataFrame:
    """Dead-letter revisions of messages that have used up their receives.

    ``dead`` if none succeeded, else ``delivered``, which withdraws an earlier
    row. ``dead_letter_table`` reads the latest revision of each message.
    """
    return (receive_summary(summaries).where(F.col("attempt") >= max_receives)
            .select("message_id", F.col("attempt").alias("attempts"), F.col("attempted_at").alias("last_attempt_at"),
                    F.when(F.col("ok"), "delivered").otherwise(DEAD).alias("status"),
                    F.lit(revision).cast("bigint").alias("revision")))


def dead_letter_table(revisions: DataFrame) -> DataFrame:
    """Messages whose latest revision is dead: message_id, attempts, last_attempt_at."""
    latest = revisions.groupBy("message_id").agg(
        F.max_by(F.struct("attempts", "last_attempt_at", "status"), "revision").alias("_r"))
    return latest.where(F.col("_r.status") == DEAD).select(
        "message_id", F.col("_r.attempts").alias("attempts"), F.col("_r.last_attempt_at").alias("last_attempt_at"))

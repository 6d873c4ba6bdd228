"""Delivery jobs: dead-letter routing, retention, redeliveries and ingest outcome series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.config import LakeConfig, configure_session, run_lake
from msglake.operators import delivery as dl
from msglake.plans.ingest import delivery_records, record_outcomes
from msglake.sources.tables import read_table

DEFAULT_AS_OF = "2026-05-31 00:00:00"


def _attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, tables_dir, "receive_attempts")


def write_dead_letters(spark: SparkSession, dead: DataFrame, lake: LakeConfig, name: str = "messages") -> DataFrame:
    """Appends dead messages to the dead-letter table and reads it back."""
    path = lake.dead_letter_path(name)
    dead.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def route(spark: SparkSession, attempts: DataFrame, lake: LakeConfig,
          max_receives: int = dl.MAX_RECEIVES) -> DataFrame:
    """Labels every message and writes the dead ones to the dead-letter table; returns all labels."""
    labels = dl.route_dead_letters(attempts, max_receives)
    path = lake.state_path("dead-letter-labels")
    labels.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    write_dead_letters(spark, written.where(F.col("status") == dl.DEAD).drop("status"), lake)
    return written


def dead_letter_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message labelled delivered, pending or dead from its recorded receives."""
    return route(spark, _attempts(spark, tables_dir), run_lake(spark, "dead-letters"))


def retention_expire_queue(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recorded receives within the main queue's four-day retention."""
    return dl.expire(_attempts(spark, tables_dir), "attempted_at", dl.QUEUE_RETENTION_S, as_of)


def retention_expire_dead_letters(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Dead messages within the dead-letter queue's fourteen-day retention."""
    dead = dl.route_dead_letters(_attempts(spark, tables_dir)).where(F.col("status") == dl.DEAD).drop("status")
    return dl.expire(dead, "last_attempt_at", dl.DEAD_LETTER_RETENTION_S, as_of)


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids delivered more than once, with receive counts and outcomes."""
    return dl.redeliveries(record_outcomes(spark, tables_dir))


def dead_letters_from_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages received five times and never decoded, written to a dead-letter table."""
    dead = dl.dead_letters_from_records(record_outcomes(spark, tables_dir))
    return write_dead_letters(spark, dead, run_lake(spark, "dead-letters"), "from-batches")


def ingest_outcome_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches, records, stored and rejected per five-minute period of receipt."""
    return dl.outcome_series(record_outcomes(spark, tables_dir, keep_empty=True))


def queue_age_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50 and p95 queue delay per five-minute period of receipt."""
    return dl.receive_delay_percentiles(delivery_records(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per UTC day and error code, with their share of the day."""
    return dl.reject_summary(record_outcomes(spark, tables_dir))


# Reference SQL (DuckDB, session time zone UTC, input tables as views under
# their names) stating what the delivery queries return.

DEAD_LETTER_LABELS_SQL = f"""
SELECT message_id, CAST(max(attempt) AS BIGINT) AS attempts, max(attempted_at) AS last_attempt_at,
  CASE WHEN coalesce(bool_or(ok), false) THEN 'delivered'
       WHEN max(attempt) >= {dl.MAX_RECEIVES} THEN 'dead' ELSE 'pending' END AS status
FROM receive_attempts GROUP BY message_id"""

QUEUE_RETENTION_SQL = f"""
SELECT * FROM receive_attempts
WHERE attempted_at > TIMESTAMPTZ '{DEFAULT_AS_OF}+00' - INTERVAL {dl.QUEUE_RETENTION_S} SECOND"""

DEAD_LETTER_RETENTION_SQL = f"""
SELECT message_id, attempts, last_attempt_at FROM ({DEAD_LETTER_LABELS_SQL})
WHERE status = 'dead'
  AND last_attempt_at > TIMESTAMPTZ '{DEFAULT_AS_OF}+00' - INTERVAL {dl.DEAD_LETTER_RETENTION_S} SECOND"""

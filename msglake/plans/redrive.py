"""Redriving dead letters: messages the queue gave up on go through ingest once more.

After an outage many dead messages are fine and only need another try. A run

1. decodes and stamps all dead messages and writes that as its plan;
2. appends those that decode to the raw layer;
3. notes them as redriven, which takes them out of the dead-letter table.

The plan fixes every event id, so a run that stopped between the steps is
finished by the next one: it lands only what raw doesn't have yet. No message is
lost or stored twice, and the dead-letter table itself is only ever added to.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.config import LakeConfig, configure_session, run_lake
from msglake.operators import catalog
from msglake.operators import ingest as ing
from msglake.plans.delivery import route
from msglake.plans.ingest import delivery_records
from msglake.sources.raw import parse_raw_lines, raw_rows, read_raw_lines, write_raw
from msglake.sources.tables import read_table

_DEAD = "message_id string, attempts bigint, last_attempt_at timestamp"
_REDRIVEN = "message_id string, last_attempt_at timestamp, run string"
_PLAN = ("message_id string, last_attempt_at timestamp, outcome string, error string, event_id string, "
         "ingestion_ts string, date string, payload string, run string")

STORED, REJECTED, NO_BODY = "stored", "rejected", "no_body"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that may not have been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as reason:
        if reason.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def dead_letters(spark: SparkSession, lake: LakeConfig, name: str = "messages") -> DataFrame:
    """The dead-letter table without what was redriven since its last receive: message_id, attempts, last_attempt_at."""
    latest = _table(spark, lake.dead_letter_path(name), _DEAD).groupBy("message_id").agg(
        F.max("attempts").alias("attempts"), F.max("last_attempt_at").alias("last_attempt_at"))
    redriven = _table(spark, lake.dead_letter_path(f"{name}-redriven"), _REDRIVEN).groupBy("message_id").agg(
        F.max("last_attempt_at").alias("until"))
    return (latest.join(redriven, "message_id", "left").where("until is null or last_attempt_at > until")
            .select("message_id", "attempts", "last_attempt_at"))


def _planned(dead: DataFrame, records: DataFrame, clock: Column) -> DataFrame:
    """Every dead message with the outcome of ingesting its latest record."""
    last = (records.join(dead.select("message_id"), "message_id", "left_semi").groupBy("message_id")
            .agg(F.max(F.struct("received_at", "batch_id", "pos", "body", "receive_count")).alias("r"))
            .select("message_id", "r.*"))
    tried = ing.outcomes(last, clock=clock)
    outcome = F.when(F.col("batch_id").isNull(), NO_BODY).when(F.col("error").isNotNull(), REJECTED).otherwise(STORED)
    return dead.join(tried, "message_id", "left").select(
        "message_id", "last_attempt_at", outcome.alias("outcome"), "error", "event_id", "ingestion_ts", "date", "payload")


def _stored_rows(spark: SparkSession, lake: LakeConfig, plan: DataFrame) -> DataFrame:
    """The raw rows of the days that a plan stores to."""
    days = [r.date for r in plan.where(F.col("date").isNotNull()).select("date").distinct().collect()]
    return raw_rows(parse_raw_lines(read_raw_lines(spark, lake.raw_path, days=catalog.day_folders(spark, lake.raw_path, days))))


def _finish(spark: SparkSession, lake: LakeConfig, run: str, name: str, resumed: bool) -> None:
    """Steps 2 and 3 of a run whose plan is written. Can be repeated."""
    plan = _table(spark, lake.state_path(f"redrive-{name}"), _PLAN).where(F.col("run") == run)
    stored = plan.where(F.col("outcome") == STORED)
    landing = stored
    if resumed:
        landing = stored.join(_stored_rows(spark, lake, stored).select("event_id"), "event_id", "left_anti")
    write_raw(landing, lake.raw_path)
    (stored.select("message_id", "last_attempt_at").write.mode("overwrite")
     .parquet(f"{lake.dead_letter_path(f'{name}-redriven')}/run={run}"))
    spark.createDataFrame([(run,)], "run string").write.mode("append").parquet(lake.state_path(f"redrive-{name}-finished"))


def redrive(spark: SparkSession, lake: LakeConfig, records: DataFrame, clock: Column | None = None, name: str = "messages") -> DataFrame:
    """Ingests the dead-letter table's messages again, each with the body of its latest record in ``records``.

    ``records`` are exploded delivery batches; ``clock`` is the ingestion time
    (default: now). Returns one row per dead message: message_id, outcome (stored,
    rejected, or no_body if there is no record), error, and as read back from raw
    event_id, id, mensagem and autor. Only stored messages leave the table.
    """
    plans = lake.state_path(f"redrive-{name}")
    started = {r.run for r in _table(spark, plans, _PLAN).select("run").distinct().collect()}
    finished = {r.run for r in _table(spark, lake.state_path(f"redrive-{name}-finished"), "run string").collect()}
    for run in sorted(started - finished):
        _finish(spark, lake, run, name, resumed=True)

    run = uuid.uuid4().hex
    clock = F.current_timestamp() if clock is None else clock
    _planned(dead_letters(spark, lake, name), records, clock).write.parquet(f"{plans}/run={run}")
    _finish(spark, lake, run, name, resumed=False)
    plan = _table(spark, plans, _PLAN).where(F.col("run") == run).select("message_id", "outcome", "error", "event_id")
    raw = _stored_rows(spark, lake, _table(spark, plans, _PLAN).where(F.col("run") == run))
    return plan.join(raw.select("event_id", "payload.*"), "event_id", "left").select(
        "message_id", "outcome", "error", "event_id", "id", "mensagem", "autor")


def dead_letter_redrive(spark: SparkSession, tables_dir: str, clock: str = "2026-05-31 00:00:00") -> DataFrame:
    """What became of the messages the queue gave up on when each was ingested once more."""
    configure_session(spark)
    lake = run_lake(spark, "redrive")
    route(spark, read_table(spark, tables_dir, "batch_receive_attempts"), lake)
    return redrive(spark, lake, delivery_records(spark, tables_dir), F.lit(clock).cast("timestamp"))

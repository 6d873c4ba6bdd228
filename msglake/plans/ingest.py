"""Ingest jobs: delivery batches in, raw JSON layer, rejects, failure reports and logs out.

``ingest_run`` is the whole ingest step over any set of delivery batches (a
table or one micro-batch of a stream). The stamped outcome of every record
is written once to a run table in the lake; the raw lines, the quarantine,
the failure reports and the log rows are all derived from that written
table. Random ids are therefore drawn once, and a lost executor recomputes
nothing that another sink has already seen.

The other functions are the ingest tables over the ``inbound_batches``
table of a folder of input tables, each taking ``(spark, tables_dir)``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.config import LakeConfig, configure_session, run_lake
from msglake.operators import ingest as ing
from msglake.sources.raw import parse_raw_lines, raw_rows, read_raw_lines, stored_payload, write_raw
from msglake.sources.tables import read_table

OUTCOME_COLUMNS = ("batch_id", "pos", "message_id", "error", "payload", "event_id", "ingestion_ts", "date")


def batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, tables_dir, "inbound_batches")


def delivery_records(spark: SparkSession, tables_dir: str, keep_empty: bool = False) -> DataFrame:
    """One row per queue record of the distinct delivery batches."""
    return ing.explode_batches(ing.distinct_batches(batches(spark, tables_dir)), keep_empty=keep_empty)


def record_outcomes(spark: SparkSession, tables_dir: str, keep_empty: bool = False,
                    clock: Column | None = None) -> DataFrame:
    """Every record decoded and, when accepted, stamped (clock: the batch's receipt by default)."""
    recs = delivery_records(spark, tables_dir, keep_empty=keep_empty)
    return ing.outcomes(recs, clock=F.col("received_at") if clock is None else clock)


def _batch_log_rows(distinct: DataFrame) -> DataFrame:
    recs = F.from_json(F.col("event"), "struct<Records: array<string>>")["Records"]
    return distinct.select("batch_id", F.col("received_at").alias("ts"),
                           F.coalesce(F.size(recs), F.lit(0)).cast("bigint").alias("record_count"))


def ingest_run(spark: SparkSession, batch_rows: DataFrame, lake: LakeConfig, clock: Column | None = None,
               ids: Column | None = None, run_id: str | None = None, dedupe: bool = True) -> DataFrame:
    """Ingests delivery batches into the lake and returns the outcome of every record.

    Steps: explode the distinct batches into records, decode and unwrap each
    body, split off rejects, stamp accepted records from one clock reading
    (default: the batch's receipt time), then

    * append stored records to the raw layer as ``{event_id, ingestion_ts,
      payload}`` lines under ``date=yyyyMMdd`` folders,
    * append rejects (id, body, error code) to the quarantine table,
    * append one failure report per batch,
    * append the structured log rows.

    Redelivered messages are processed again and get new ids.
    """
    configure_session(spark)
    run_id = run_id or uuid.uuid4().hex
    distinct = ing.distinct_batches(batch_rows) if dedupe else batch_rows
    recs = ing.explode_batches(distinct, keep_empty=True)
    clock = F.col("received_at") if clock is None else clock
    outcome = ing.outcomes(recs, clock=clock, ids=ids)
    run_table = lake.state_path(f"ingest-runs/run={run_id}")
    own = f"run_id={run_id}"  # a repeated run replaces what it wrote beside the raw layer
    # A stored record's payload lands in raw; only a reject keeps its body, for the quarantine.
    (outcome.withColumn("body", F.when(F.col("error").isNotNull(), F.col("body")))
     .write.mode("overwrite").parquet(run_table))
    written = spark.read.parquet(run_table)

    records = written.where(F.col("pos").isNotNull())
    stored = records.where(F.col("error").isNull())
    write_raw(stored, lake.raw_path)
    (records.where(F.col("error").isNotNull())
     .select("batch_id", "pos", "message_id", "received_at", "body", "error")
     .write.mode("overwrite").parquet(f"{lake.quarantine_path('records')}/{own}"))
    (ing.failure_report(written)
     .write.mode("overwrite").parquet(f"{lake.path('reports', 'batch-failures')}/{own}"))
    # Per-batch counts come from the run table (one row per record, one for an empty batch),
    # so the delivery batches are read and de-duplicated only once.
    per_batch = written.groupBy("batch_id").agg(
        F.min("received_at").alias("ts"), F.count("pos").cast("bigint").alias("record_count"))
    log_rows = ing.log_events(
        per_batch,
        records.select("batch_id", "pos", F.col("received_at").alias("ts"), "message_id", "error", "event_id"),
        raw_prefix=lake.raw_prefix)
    log_rows.write.mode("overwrite").json(f"{lake.path('logs', 'ingest')}/{own}")
    return records.select(*OUTCOME_COLUMNS)


def read_raw_back(spark: SparkSession, lake: LakeConfig) -> DataFrame:
    """The raw layer read from its files through the fixed schema."""
    return raw_rows(parse_raw_lines(read_raw_lines(spark, lake.raw_path)))


def latest(raw: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest raw rows by ingestion time text, payload fields lifted.

    Null times come last; ties by event id. Planned as a top-k, not a full sort.
    """
    return (raw.orderBy(F.col("ingestion_ts").desc_nulls_last(), F.col("event_id").asc_nulls_last())
            .limit(n)
            .select("event_id", "ingestion_ts", F.col("payload.id").alias("id"),
                    F.col("payload.mensagem").alias("mensagem"), F.col("payload.autor").alias("autor"), "date"))


# Tables over the inbound batches of a folder of input tables.

def queue_batch_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per queue record: position, message id, body as delivered, receive count and sent time."""
    return delivery_records(spark, tables_dir)


def body_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every body parsed as one strict JSON value; null, empty and invalid bodies flagged."""
    d = ing.decode_bodies(delivery_records(spark, tables_dir))
    return d.select("batch_id", "pos", "message_id", F.col("body_variant").isNotNull().alias("valid"),
                    F.when(F.col("body_variant").isNotNull(), F.col("body")).alias("body_json"))


def envelope_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payload of every record, or a stable error code."""
    d = ing.decode_records(delivery_records(spark, tables_dir))
    return d.select("batch_id", "pos", "message_id", "payload_json", "error")


def record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records, written to a quarantine table and read back."""
    lake = run_lake(spark, "quarantine")
    d = ing.decode_records(delivery_records(spark, tables_dir))
    _, rejected = ing.quarantine(d)
    path = lake.quarantine_path("records")
    rejected.select("batch_id", "pos", "message_id", "received_at", "body", "error").write.parquet(path)
    return spark.read.parquet(path)


def ingest_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records with a fresh id, ISO-8601 UTC ingestion time and day key (clock: batch receipt)."""
    d = ing.decode_records(delivery_records(spark, tables_dir))
    accepted, _ = ing.quarantine(d)
    s = ing.stamp(accepted, clock=F.col("received_at"))
    return s.select("batch_id", "pos", "message_id", "event_id", "ingestion_ts", "date", "payload_json")


def ingest_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ingest run into a fresh lake; the outcome of every record."""
    return ingest_run(spark, batches(spark, tables_dir), run_lake(spark, "ingest"))


def ingest_and_latest(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Ingest every batch into a fresh raw layer, read it back and return the newest ``n`` messages."""
    lake = run_lake(spark, "ingest")
    ingest_run(spark, batches(spark, tables_dir), lake)
    return latest(read_raw_back(spark, lake), n)


def batch_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct batch, the failed message ids in input order."""
    return ing.failure_report(record_outcomes(spark, tables_dir, keep_empty=True))


def ingest_log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structured log rows of an ingest run over every batch."""
    distinct = ing.distinct_batches(batches(spark, tables_dir))
    out = ing.outcomes(ing.explode_batches(distinct), clock=F.col("received_at"))
    return ing.log_events(
        _batch_log_rows(distinct),
        out.select("batch_id", "pos", F.col("received_at").alias("ts"), "message_id", "error", "event_id"))


def raw_json_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamped records appended to a fresh raw layer, read back line by line."""
    lake = run_lake(spark, "sink")
    d = ing.decode_records(delivery_records(spark, tables_dir))
    accepted, _ = ing.quarantine(d)
    stamped = ing.stamp(accepted, clock=F.col("received_at"))
    write_raw(stamped, lake.raw_path, payload_col="payload_json")
    lines = read_raw_lines(spark, lake.raw_path)
    v = F.parse_json(F.col("line"))
    return lines.select(
        "date", F.try_variant_get(v, "$.event_id", "string").alias("event_id"),
        F.try_variant_get(v, "$.ingestion_ts", "string").alias("ingestion_ts"),
        stored_payload(F.col("line")).alias("payload"))


def envelope_wrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows encoded as topic envelopes, for replay."""
    configure_session(spark)
    prior = read_table(spark, tables_dir, "curated_messages_prior")
    return ing.wrap_envelopes(prior, "event_id")


def curated_backfill_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows replayed through the ingest path with their original times, read back from raw."""
    configure_session(spark)
    lake = run_lake(spark, "replay")
    prior = read_table(spark, tables_dir, "curated_messages_prior")
    wrapped = ing.wrap_envelopes(prior, "event_id", keep=("ingestion_ts",))
    recs = wrapped.select(
        F.lit(0).cast("bigint").alias("batch_id"), F.lit(0).alias("pos"),
        F.col("ingestion_ts").alias("received_at"), "message_id", "body",
        F.lit(None).cast("int").alias("receive_count"), F.lit(None).cast("timestamp").alias("sent_at"))
    out = ing.outcomes(recs, clock=F.col("received_at"))
    run_table = lake.state_path("replay-run")
    out.write.parquet(run_table)
    stored = spark.read.parquet(run_table)
    rejected = stored.where(F.col("error").isNotNull()).limit(1).count()
    if rejected:
        raise RuntimeError("replay rejected a curated row")
    write_raw(stored, lake.raw_path)
    return latest_all(read_raw_back(spark, lake))


def latest_all(raw: DataFrame) -> DataFrame:
    """Raw rows with payload fields lifted."""
    return raw.select("event_id", "ingestion_ts", F.col("payload.id").alias("id"),
                      F.col("payload.mensagem").alias("mensagem"), F.col("payload.autor").alias("autor"), "date")

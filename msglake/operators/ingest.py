"""The ingest path: delivery batches to stamped records and rejects.

Everything here is a narrow projection over one batch row or one record,
except where a per-batch or per-day result is asked for. The order is

    explode_batches -> decode_bodies -> unwrap_envelopes -> quarantine -> stamp

and the same functions run on a static or a streaming frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msglake.functions.json import json_kind, strict_json
from msglake.functions.rows import rows_where
from msglake.functions.timefmt import compact_stamp, day_key, iso_utc

# Stable error codes of a rejected record.
INVALID_BODY = "invalid_body"
UNSUPPORTED_BODY = "unsupported_body"
INVALID_MESSAGE = "invalid_message"

# The envelope key that holds the payload as JSON text (case-sensitive).
ENVELOPE_KEY = "Message"

_EVENT_SCHEMA = "struct<Records: array<map<string,string>>>"
_ATTR_SCHEMA = "struct<ApproximateReceiveCount: string, SentTimestamp: string>"


def distinct_batches(batches: DataFrame) -> DataFrame:
    """Batches logged more than once (identical rows) count once.

    Copies are whole-row equal, so this is a plain distinct: a hash
    aggregation that drops repeats map-side before the shuffle.
    """
    return batches.distinct()


def explode_batches(batches: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per element of ``event.Records``, with its 0-based position.

    An absent ``Records`` gives no rows (or one row with a null ``pos`` when
    ``keep_empty``). An absent ``body`` reads as ``{}``; an explicit null body
    stays null. The body text is kept exactly as delivered.
    """
    ev = F.from_json(F.col("event"), _EVENT_SCHEMA)
    gen = F.posexplode_outer if keep_empty else F.posexplode
    exploded = batches.select(
        "batch_id", "received_at",
        gen(ev["Records"]).alias("pos", "rec"),
    )
    rec = F.col("rec")
    attrs = F.from_json(rec["attributes"], _ATTR_SCHEMA)
    return exploded.select(
        "batch_id",
        F.col("pos").cast("int").alias("pos"),
        "received_at",
        rec["messageId"].alias("message_id"),
        F.when(rec.isNull(), F.lit(None))
         .when(F.map_contains_key(rec, "body"), rec["body"])
         .otherwise(F.lit("{}")).alias("body"),
        attrs["ApproximateReceiveCount"].try_cast("int").alias("receive_count"),
        F.timestamp_millis(attrs["SentTimestamp"].try_cast("bigint")).alias("sent_at"),
    )


def decode_bodies(records: DataFrame) -> DataFrame:
    """Adds ``body_variant``: the body parsed as one strict JSON value, else null."""
    return records.withColumn("body_variant", strict_json(F.col("body")))


def _has_message_element(v: Column) -> Column:
    elems = F.try_variant_get(v, "$", "array<variant>")
    return F.coalesce(
        F.exists(elems, lambda x: (F.schema_of_variant(x) == "STRING")
                 & (F.try_variant_get(x, "$", "string") == ENVELOPE_KEY)),
        F.lit(False))


def unwrap_envelopes(decoded: DataFrame) -> DataFrame:
    """Takes the payload out of topic envelopes, one level deep.

    Adds ``payload`` (variant), its JSON text ``payload_json`` as delivered, and
    ``error``; either the error or the other two are null.
    A body with the key ``Message`` is an envelope whose payload is that text
    parsed again; anything else that is accepted is its own payload. The
    membership test follows the semantics of Python's ``in``: a key test on
    objects, an element test on arrays, a substring test on strings, and an
    error for numbers, booleans and null.
    """
    # Staged so that the Message lookup and its inner parse run once per record.
    v = F.col("body_variant")
    s1 = decoded.withColumns({
        "_kind": json_kind(F.col("body")),
        "_msg": F.try_variant_get(v, f"$.{ENVELOPE_KEY}", "variant"),
    })
    kind, msg = F.col("_kind"), F.col("_msg")
    s2 = s1.withColumn("_inner", F.when(msg.isNotNull(), strict_json(F.try_variant_get(msg, "$", "string"))))
    inner = F.col("_inner")
    msg_is_text = F.schema_of_variant(msg) == "STRING"
    text_value = F.try_variant_get(v, "$", "string")
    error = (F.when(v.isNull(), F.lit(INVALID_BODY))
             .when(kind.isin("number", "boolean", "null"), F.lit(UNSUPPORTED_BODY))
             .when((kind == "string") & F.contains(text_value, F.lit(ENVELOPE_KEY)), F.lit(UNSUPPORTED_BODY))
             .when((kind == "array") & _has_message_element(v), F.lit(UNSUPPORTED_BODY))
             .when((kind == "object") & msg.isNotNull() & ~(msg_is_text & inner.isNotNull()),
                   F.lit(INVALID_MESSAGE)))
    s3 = s2.withColumn("error", error)
    payload = (F.when(F.col("error").isNotNull(), F.lit(None))
               .when((kind == "object") & msg.isNotNull(), inner)
               .otherwise(v))
    # The text itself, as a variant rounds long numbers.
    text = (F.when(F.col("error").isNotNull(), F.lit(None))
            .when((kind == "object") & msg.isNotNull(), F.try_variant_get(msg, "$", "string"))
            .otherwise(F.col("body")))
    return s3.withColumns({"payload": payload, "payload_json": text}).drop("_kind", "_msg", "_inner")


def decode_records(records: DataFrame) -> DataFrame:
    """decode_bodies followed by unwrap_envelopes."""
    return unwrap_envelopes(decode_bodies(records))


def quarantine(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): a failing record never stops its neighbours."""
    return rows_where(decoded, F.col("error").isNull()), rows_where(decoded, F.col("error").isNotNull())


def stamp(accepted: DataFrame, clock: Column | None = None, ids: Column | None = None) -> DataFrame:
    """Adds ``event_id``, ``ingestion_ts`` (ISO-8601 UTC text) and ``date``.

    Both times come from one clock reading, ``clock`` (default: the current
    time, fixed per query). ``ids`` defaults to a fresh random UUID per row.
    No de-duplication: a redelivered message gets a second id.
    """
    clock = F.current_timestamp() if clock is None else clock
    ids = F.expr("uuid()") if ids is None else ids
    return (accepted
            .withColumn("_clock", clock)
            .withColumns({
                "event_id": ids,
                "ingestion_ts": iso_utc(F.col("_clock")),
                "date": day_key(F.col("_clock")),
            })
            .drop("_clock"))


def outcomes(records: DataFrame, clock: Column | None = None, ids: Column | None = None) -> DataFrame:
    """Every record with its decode outcome; stored ones stamped.

    Columns: batch_id, pos, received_at, message_id, body, receive_count,
    error, payload (JSON text), event_id, ingestion_ts, date. Rejected rows
    have null payload, event_id, ingestion_ts and date.
    """
    decoded = decode_records(records)
    clock = F.current_timestamp() if clock is None else clock
    ids = F.expr("uuid()") if ids is None else ids
    ok = F.col("error").isNull()
    stamped = decoded.withColumn("_clock", F.when(ok, clock))
    return stamped.select(
        "batch_id", "pos", "received_at", "message_id", "body", "receive_count", "error",
        F.col("payload_json").alias("payload"),
        F.when(ok, ids).alias("event_id"),
        F.when(ok, iso_utc(F.col("_clock"))).alias("ingestion_ts"),
        F.when(ok, day_key(F.col("_clock"))).alias("date"),
    )


def record_key(date: Column, ts: Column, event_id: Column, prefix: str = "raw/messages") -> Column:
    """Logical object key of a stored record: ``<prefix>/date=<day>/msg_<stamp>_<hex>.json``."""
    return F.format_string(f"{prefix.strip('/')}/date=%s/msg_%s_%s.json",
                           date, compact_stamp(ts), F.replace(event_id, F.lit("-"), F.lit("")))


def failure_report(outcome_rows: DataFrame) -> DataFrame:
    """Per batch, the failed message ids in input order.

    ``outcome_rows`` holds every batch at least once; batches without records
    carry a null ``pos``. A clean or empty batch gets an empty list; a null
    message id stays a null element.
    """
    failed = F.col("error").isNotNull() & F.col("pos").isNotNull()
    agg = outcome_rows.groupBy("batch_id").agg(
        F.sort_array(F.collect_list(F.when(failed, F.struct("pos", "message_id")))).alias("_f"))
    return agg.select(
        "batch_id",
        F.transform("_f", lambda s: s["message_id"]).alias("failed_ids"),
        F.size("_f").cast("int").alias("failed_count"),
    )


_LEVELS = {"DEBUG": 10, "INFO": 20, "WARNING": 30, "ERROR": 40, "CRITICAL": 50}


def log_events(batch_rows: DataFrame, outcome_rows: DataFrame, min_level: str = "INFO",
               raw_prefix: str = "raw/messages") -> DataFrame:
    """Structured log rows of an ingest run.

    ``batch_rows``: batch_id, ts, record_count (one row per batch).
    ``outcome_rows``: batch_id, pos, ts, message_id, error, event_id, date.
    """
    received = batch_rows.select(
        "batch_id", F.lit(None).cast("int").alias("pos"), "ts",
        F.lit("INFO").alias("level"), F.lit("Received batch.").alias("message"),
        F.col("record_count").cast("bigint").alias("record_count"),
        F.lit(None).cast("string").alias("message_id"),
        F.lit(None).cast("string").alias("s3_key"),
        F.lit(None).cast("string").alias("error"))
    ok = F.col("error").isNull()
    per_record = outcome_rows.select(
        "batch_id", "pos", "ts",
        F.when(ok, "INFO").otherwise("ERROR").alias("level"),
        F.when(ok, "Stored ingested event in S3.").otherwise("Failed to process record.").alias("message"),
        F.lit(None).cast("bigint").alias("record_count"),
        "message_id",
        F.when(ok, record_key(day_key(F.col("ts")), F.col("ts"), F.col("event_id"), raw_prefix)).alias("s3_key"),
        "error")
    rank = F.create_map(*[x for k, v in _LEVELS.items() for x in (F.lit(k), F.lit(v))])
    floor = _LEVELS[min_level.upper()]
    return received.unionByName(per_record).where(rank[F.col("level")] >= F.lit(floor))


def wrap_envelopes(rows: DataFrame, id_col: str, fields: tuple[str, ...] = ("id", "mensagem", "autor"),
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Encodes rows as topic envelopes: the inverse of ``unwrap_envelopes``.

    ``body`` is ``{"Type": "Notification", "Message": <JSON text of the
    fields>}``; null fields are left out. ``message_id`` is ``id_col``.
    """
    inner = F.to_json(F.struct(*[F.col(f) for f in fields]))
    body = F.to_json(F.struct(F.lit("Notification").alias("Type"), inner.alias(ENVELOPE_KEY)))
    return rows.select(F.col(id_col).alias("message_id"), body.alias("body"), *keep)

"""Raw-layer profiles: duplicate payloads, payload shapes and raw-to-curated reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglake.functions.json import variant_kind
from msglake.functions.rows import rows_where
from msglake.schemas import PAYLOAD_FIELDS


def payload_duplicates(parsed: DataFrame) -> DataFrame:
    """Payload ids stored under more than one event id.

    copies counts distinct event ids, days distinct dates; same_content is
    true when every copy has equal mensagem and autor (nulls equal).
    """
    p = rows_where(parsed, F.col("payload.id").isNotNull(), ["payload", "event_id", "date", "ingestion_ts"])
    g = p.groupBy(F.col("payload.id").alias("id")).agg(
        F.count_distinct("event_id").alias("copies"),
        F.count_distinct("date").alias("days"),
        F.min("ingestion_ts").alias("first_ingestion_ts"),
        F.max("ingestion_ts").alias("last_ingestion_ts"),
        F.count_distinct(F.struct(F.col("payload.mensagem"), F.col("payload.autor"))).alias("_contents"))
    return g.where(F.col("copies") > 1).select(
        "id", "copies", "days", "first_ingestion_ts", "last_ingestion_ts",
        (F.col("_contents") == 1).alias("same_content"))


def payload_shapes(parsed: DataFrame) -> DataFrame:
    """Which payload types and top-level keys arrive, per line, against the declared fields.

    Lines that are not one JSON object are skipped. An object payload gives
    one row per key (an empty object none); other types
    one row with a null key; no payload key gives type ``absent``.
    """
    pv = F.col("payload_v")
    ptype = F.coalesce(variant_kind(pv), F.lit("absent"))
    keys = F.when(ptype == "object", F.json_object_keys(F.to_json(pv))).otherwise(F.array(F.lit(None).cast("string")))
    rows = (rows_where(parsed, F.col("is_object"), ["object_key", "date", "payload_v"])
            .select("object_key", "date", ptype.alias("payload_type"), F.explode(keys).alias("key")))
    g = rows.groupBy("payload_type", "key").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("date").alias("days"))
    declared = (F.col("payload_type") == "object") & F.coalesce(F.col("key").isin(*PAYLOAD_FIELDS), F.lit(False))
    return g.select("payload_type", "key", "lines", "days", declared.alias("declared"))


def reconcile(raw_judged: DataFrame, curated: DataFrame) -> DataFrame:
    """Per day, raw good lines against curated rows: counts, missing and extra ids, status.

    Both sides are first counted per (date, event_id); one full outer join
    on that key (both sides already hash-partitioned on it) gives missing and
    extra ids, and a final grouping on date sums everything up.
    """
    r = raw_judged.groupBy("date", "event_id").agg(F.count_if(F.col("good")).alias("rn"), F.lit(True).alias("in_raw"))
    c = curated.groupBy("date", "event_id").agg(F.count(F.lit(1)).alias("cn"), F.lit(True).alias("in_cur"))
    j = r.join(c, ["date", "event_id"], "full")
    raw_id = F.col("event_id").isNotNull() & (F.col("rn") > 0)
    cur_id = F.col("event_id").isNotNull() & F.col("cn").isNotNull()
    g = j.groupBy("date").agg(
        F.coalesce(F.sum("rn"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum("cn"), F.lit(0)).cast("bigint").alias("curated_rows"),
        F.count_if(raw_id & ~F.coalesce(cur_id, F.lit(False))).alias("missing"),
        F.count_if(cur_id & ~F.coalesce(raw_id, F.lit(False))).alias("extra"),
        F.bool_or(F.coalesce(F.col("in_raw"), F.lit(False))).alias("_raw"),
        F.bool_or(F.coalesce(F.col("in_cur"), F.lit(False))).alias("_cur"))
    status = (F.when(~F.col("_cur"), "raw_only").when(~F.col("_raw"), "curated_only")
              .when((F.col("missing") == 0) & (F.col("extra") == 0) & (F.col("raw_rows") == F.col("curated_rows")),
                    "match")
              .otherwise("stale"))
    return g.select("date", "raw_rows", "curated_rows", "missing", "extra", status.alias("status"))

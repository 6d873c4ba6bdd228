"""The raw layer: single-line UTF-8 JSON under ``date=yyyyMMdd`` folders.

A stored line is ``{"event_id", "ingestion_ts", "payload"}``; the day lives
only in the folder name. The layer is read as text with ``date`` declared as
a string (so ``20260517`` never becomes a number and a day filter prunes
folders), and each line is parsed through the fixed schema by
``parse_raw_lines``. Reading lines as text and parsing them with a strict
parser keeps one definition of a good line for every job: scans, loads,
validation and profiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.functions.json import field_text, strict_json
from msglake.schemas import PAYLOAD_FIELDS, RAW_LINES

_FIRST = r"^[ \t\r\n]*(.)"
# A stored line ends at a newline only; a carriage return may stand between JSON tokens.
LINES = {"lineSep": "\n"}


def read_raw_lines(spark: SparkSession, raw_path: str, with_file: bool = False, days: dict[str, str] | None = None) -> DataFrame:
    """Lines of the raw layer: ``line``, ``date`` (and ``object_key``, ``written_at``).

    ``days``, the folders of some days, keeps the others from being listed.
    """
    reader = spark.read.schema(RAW_LINES).options(**LINES)
    if days is None:
        df = reader.text(raw_path)
    elif days:
        df = reader.option("basePath", raw_path).text(list(days.values()))
    else:
        df = spark.createDataFrame([], RAW_LINES)
        with_file = False
    cols = [F.col("value").alias("line"), F.col("date")]
    if with_file:
        cols += [F.col("_metadata.file_path").alias("object_key"),
                 F.col("_metadata.file_modification_time").alias("written_at")]
    return df.select(*cols)


def parse_raw_lines(lines: DataFrame, line_col: str = "line", fields: tuple[str, ...] = tuple(PAYLOAD_FIELDS)) -> DataFrame:
    """Reads each line through the fixed raw schema.

    Adds ``is_object`` (the line is exactly one JSON object), ``event_id``,
    ``ingestion_ts`` (text, unchanged), ``payload`` (struct of the declared
    ``fields``) and ``payload_v`` (the payload as a variant). Keys are
    case-sensitive and extra keys are ignored; a non-text value reads as its
    JSON text. A line that is not one JSON object gives null fields. The
    payload struct is null when the key is absent or JSON null, and a struct
    of nulls for a non-object payload.
    """
    # Each stage names what later stages use more than once, so every line is
    # parsed once and its payload looked up once (the planner keeps a costly
    # expression in its own projection when it is referenced repeatedly).
    line = F.col(line_col)
    others = [c for c in lines.columns if c != line_col]
    s1 = lines.select(*others, line, strict_json(line).alias("_v"))
    v = F.col("_v")
    is_obj = v.isNotNull() & (F.regexp_extract(line, _FIRST, 1) == "{")
    s2 = s1.select(*others, line, v, is_obj.alias("is_object"))
    pv = F.when(F.col("is_object"), F.try_variant_get(v, "$.payload", "variant"))
    s3 = s2.select(*others, line, v, "is_object", pv.alias("payload_v"))
    pv = F.col("payload_v")
    s4 = s3.select(*others, line, v, "is_object", pv, F.schema_of_variant(pv).alias("_pshape"))
    shape = F.col("_pshape")
    p_obj = shape.startswith("OBJECT")
    payload = (F.when(pv.isNull() | (shape == "VOID"), F.lit(None))
               .otherwise(F.struct(*[F.when(p_obj, field_text(pv, f, line, "$.payload")).alias(f) for f in fields])))
    return s4.select(
        *others, line, "is_object",
        F.when(F.col("is_object"), field_text(v, "event_id", line)).alias("event_id"),
        F.when(F.col("is_object"), field_text(v, "ingestion_ts", line)).alias("ingestion_ts"),
        payload.alias("payload"),
        pv,
    )


def raw_rows(parsed: DataFrame) -> DataFrame:
    """The raw table's columns: event_id, ingestion_ts, payload, date."""
    return parsed.select("event_id", "ingestion_ts", "payload", "date")


def scan_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table read from its folders through the fixed schema."""
    return raw_rows(parse_raw_lines(read_raw_lines(spark, raw_path)))


def land_lines(lines: DataFrame, raw_path: str, line_col: str = "line", mode: str = "append") -> None:
    """Writes stored lines byte for byte under their ``date=`` folders.

    Used to import a listing of stored lines (an export of another lake) and
    to rewrite a day. Rows are rebalanced by day so a large day splits.
    """
    (lines.select(F.col(line_col).alias("value"), "date")
     .hint("rebalance", "date")
     .write.mode(mode).partitionBy("date").options(**LINES).text(raw_path))


def stored_payload(line: Column) -> Column:
    """The payload's text in a line that ``write_raw`` wrote, character for character."""
    text = r'(?:null|"(?:[^"\\]|\\.)*+")'
    return F.regexp_extract(line, rf'^\{{"event_id":{text},"ingestion_ts":{text},"payload":(.*)\}}$', 1)


def write_raw(stamped: DataFrame, raw_path: str, payload_col: str = "payload") -> None:
    """Appends stamped records as ``{event_id, ingestion_ts, payload}`` lines.

    ``payload_col`` holds the payload as strict JSON text; it is written nested
    as it is, so numbers of any length keep their digits. Newlines, which
    strict JSON has between tokens only, become spaces.
    Rows are rebalanced by day first, so one large day is split across
    several writers instead of one.
    """
    stamps = F.to_json(F.struct("event_id", "ingestion_ts"), {"ignoreNullFields": "false"})
    payload = F.translate(F.col(payload_col), "\r\n", "  ")
    line = F.concat(F.expr("left(_stamps, length(_stamps) - 1)"), F.lit(',"payload":'), payload, F.lit("}"))
    stamped = stamped.withColumn("_stamps", stamps)
    (stamped.select(line.alias("value"), "date")
     .hint("rebalance", "date")
     .write.mode("append").partitionBy("date").options(**LINES).text(raw_path))

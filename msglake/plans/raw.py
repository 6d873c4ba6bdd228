"""Jobs over a listing of raw lines: scans, flattening, day summaries, validation and profiles.

The input is the raw layer as a table of stored lines ``(object_key, date,
written_at, line)``. A listing may name one object twice; each object
counts once, so every job starts from the listing de-duplicated on its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msglake.config import LakeConfig, configure_session, run_lake
from msglake.operators import curate, profile
from msglake.sources.raw import parse_raw_lines, raw_rows
from msglake.sources.tables import read_table

DEFAULT_SINCE = "2026-05-20 00:00:00"


def raw_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw listing, one row per object (repeats of an object are whole-row copies)."""
    configure_session(spark)
    return read_table(spark, tables_dir, "raw_message_lines").distinct()


def parsed_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each object's line read through the fixed raw schema and judged good or bad."""
    return curate.with_line_quality(parse_raw_lines(raw_objects(spark, tables_dir)))


def raw_json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table's rows: event_id, ingestion_ts text, payload struct and the folder's day."""
    return raw_rows(parse_raw_lines(raw_objects(spark, tables_dir)))


def curated_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed curated rows of the good raw lines."""
    return curate.flatten(parsed_objects(spark, tables_dir))


def curated_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw day, the good lines a refresh loads and the bad lines it sets aside."""
    return curate.day_counts(parsed_objects(spark, tables_dir))


def touched_days_since(spark: SparkSession, tables_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Raw days with files written strictly after ``since``."""
    return curate.touched_days(raw_objects(spark, tables_dir), since)


def payload_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload ids stored under more than one event id."""
    return profile.payload_duplicates(parse_raw_lines(raw_objects(spark, tables_dir)))


def validate_lines(spark: SparkSession, objects: DataFrame, lake: LakeConfig) -> DataFrame:
    """Every problem of every raw object, written to the quarantine table and read back."""
    problems = curate.line_problems(parse_raw_lines(objects))
    path = lake.quarantine_path("raw-line-problems")
    problems.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def raw_line_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems found in raw lines before a load, one row per object and problem."""
    return validate_lines(spark, raw_objects(spark, tables_dir), run_lake(spark, "validate"))


def raw_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload types and top-level keys arriving in the raw layer."""
    return profile.payload_shapes(parse_raw_lines(raw_objects(spark, tables_dir)))


def curated_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the raw layer against the curated layer: stale, missing and orphan days."""
    curated = read_table(spark, tables_dir, "curated_messages_prior")
    return profile.reconcile(parsed_objects(spark, tables_dir), curated)




# Reference SQL (DuckDB, session time zone UTC, input tables as views under
# their names) stating what the raw listing query returns.

TOUCHED_DAYS_SQL = f"""
WITH o AS (SELECT DISTINCT ON (object_key) * FROM raw_message_lines)
SELECT date, count(DISTINCT object_key) AS new_files, max(written_at) AS last_written_at
FROM o WHERE written_at > TIMESTAMPTZ '{DEFAULT_SINCE}+00' GROUP BY date"""

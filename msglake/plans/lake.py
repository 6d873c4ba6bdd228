"""Loader jobs over a lake: table creation, repair, partition listing, refreshes, purges and exports.

A lake is built from a folder of input tables: the raw listing
(``raw_message_lines``) is landed as JSON lines under ``date=`` folders of
the raw prefix, and the previous curated layer (``curated_messages_prior``)
as the date-partitioned curated Parquet table. Each job then runs the
loader step it is named for against the session catalog and returns the
table as it reads afterwards.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.config import LakeConfig, configure_session, run_lake
from msglake.operators import catalog, curate
from msglake.schemas import CURATED
from msglake.sources.curated import scan_curated, select_curated
from msglake.sources.export import export_query
from msglake.sources.raw import land_lines, parse_raw_lines, raw_rows, read_raw_lines
from msglake.sources.tables import read_table
from msglake.plans.raw import DEFAULT_SINCE, raw_objects
from msglake.plans.ingest import latest

DEFAULT_DAY = "20260517"
DEFAULT_PURGE_DAY = "20260425"
DEFAULT_EXPORT_SQL = "SELECT event_id, id, mensagem, autor, date FROM curated WHERE date = '20260517'"


def land_raw(spark: SparkSession, tables_dir: str, lake: LakeConfig) -> None:
    """Lands every distinct raw object's line under its ``date=`` folder of the lake."""
    land_lines(raw_objects(spark, tables_dir), lake.raw_path)


def land_curated(spark: SparkSession, tables_dir: str, lake: LakeConfig) -> None:
    """Writes the previous curated layer as the lake's curated Parquet table."""
    prior = read_table(spark, tables_dir, "curated_messages_prior")
    (select_curated(prior).hint("rebalance", "date")
     .write.mode("append").partitionBy("date").parquet(lake.curated_path))


def build_lake(spark: SparkSession, tables_dir: str, label: str, raw: bool = True,
               curated: bool = True) -> LakeConfig:
    """A fresh lake holding the raw layer and/or the previous curated layer, tables declared."""
    configure_session(spark)
    lake = run_lake(spark, label)
    if raw:
        land_raw(spark, tables_dir, lake)
    if curated:
        land_curated(spark, tables_dir, lake)
    catalog.create_tables(spark, lake)
    return lake


def curated_table(spark: SparkSession, lake: LakeConfig) -> DataFrame:
    """The curated table as the catalog reads it, after a repair."""
    catalog.repair(spark, lake.curated_fqn)
    return select_curated(spark.table(lake.curated_fqn))


def curated_parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated Parquet table read through its fixed schema, ``date`` as text."""
    lake = build_lake(spark, tables_dir, "curated-scan", raw=False)
    return scan_curated(spark, lake.curated_path)


def partition_filter(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Raw rows of one day by exact text equality on the day key; only that day's folder is read."""
    lake = build_lake(spark, tables_dir, "partition-filter", curated=False)
    lines = read_raw_lines(spark, lake.raw_path).where(F.col("date") == F.lit(day))
    return raw_rows(parse_raw_lines(lines))


def partition_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table's partitions after declaring it over landed folders and repairing it."""
    lake = build_lake(spark, tables_dir, "partition-repair", curated=False)
    catalog.repair(spark, lake.raw_fqn)
    return catalog.partitions(spark, lake.raw_fqn)


def partition_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table's partitions as bare day keys."""
    lake = build_lake(spark, tables_dir, "partition-list", curated=False)
    catalog.repair(spark, lake.raw_fqn)
    return catalog.partition_days(catalog.partitions(spark, lake.raw_fqn))


def partition_purge(spark: SparkSession, tables_dir: str, day: str = DEFAULT_PURGE_DAY) -> DataFrame:
    """The curated table after deleting one day's files and catalog entry."""
    catalog.check_day(day)
    lake = build_lake(spark, tables_dir, "partition-purge", raw=False)
    catalog.purge_partition(spark, lake, day)
    return curated_table(spark, lake)


def curated_refresh_partition(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                              bad_lines: str = "quarantine") -> DataFrame:
    """The curated table after replacing one day with that raw day's flattened rows."""
    catalog.check_day(day)
    lake = build_lake(spark, tables_dir, "refresh-partition")
    catalog.repair(spark, lake.raw_fqn)
    catalog.repair(spark, lake.curated_fqn)
    catalog.refresh_partition(spark, lake, day, bad_lines=bad_lines)
    return curated_table(spark, lake)


def curated_refresh_all(spark: SparkSession, tables_dir: str, bad_lines: str = "quarantine") -> DataFrame:
    """The curated table after a whole loader run over every raw day."""
    lake = build_lake(spark, tables_dir, "refresh-all")
    catalog.refresh_all(spark, lake, bad_lines=bad_lines)
    return curated_table(spark, lake)


def curated_field_add(spark: SparkSession, tables_dir: str, field: str = "canal") -> DataFrame:
    """The curated table after a whole load, then with one more payload field, filled for all days raw holds."""
    lake = build_lake(spark, tables_dir, "field-add")
    catalog.refresh_all(spark, lake, bad_lines="quarantine")
    catalog.add_field(spark, lake, field)
    table = spark.table(lake.curated_fqn)
    return table.select(*[c for c in table.columns if c != "date"], "date")


def curated_append_load(spark: SparkSession, tables_dir: str, bad_lines: str = "quarantine") -> DataFrame:
    """The curated table after appending every flattened raw row once."""
    lake = build_lake(spark, tables_dir, "append-load")
    catalog.append_load(spark, lake, bad_lines=bad_lines)
    return curated_table(spark, lake)


def refresh_touched(spark: SparkSession, lake: LakeConfig, listing: DataFrame, since) -> DataFrame:
    """Refreshes the curated days whose raw files were written after ``since``.

    Only the touched day keys reach the driver. The time of this run is
    recorded under the lake's state prefix as the next run's ``since``.
    Returns rows loaded per refreshed day.
    """
    run_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    days = [r.date for r in curate.touched_days(listing, since).select("date").collect()]
    summary = catalog.refresh_days(spark, lake, sorted(days), bad_lines="quarantine", run_id="refresh-touched")
    record_refresh(spark, lake, run_at, len(days))
    return summary


def last_refresh_time(spark: SparkSession, lake: LakeConfig):
    """The time the last incremental run started, or None before the first run."""
    try:
        runs = spark.read.parquet(lake.state_path("refresh-runs"))
    except AnalysisException as reason:
        if reason.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return runs.agg(F.max("run_at").alias("t")).first().t


def raw_listing(spark: SparkSession, lake: LakeConfig) -> DataFrame:
    """The raw layer's files with their day and the time they were written, from the listing alone."""
    files = spark.read.format("binaryFile").load(lake.raw_path)
    return files.select(F.col("path").alias("object_key"), F.regexp_extract("path", r"/date=([^/]*)/[^/]*$", 1).alias("date"),
                        F.col("modificationTime").alias("written_at"))


def scheduled_refresh(spark: SparkSession, lake: LakeConfig, run_at: _dt.datetime | None = None,
                      listing: DataFrame | None = None) -> DataFrame:
    """One run of the loader on its schedule: refreshes the days that received files since the last successful run.

    The first run refreshes every day of ``listing`` (object_key, date,
    written_at; default: the raw layer's files). ``run_at``, by default now, is
    taken before anything is listed and recorded as the next run's start only
    after all days are written, so the files of a failed run are loaded by the
    next. Returns per refreshed day run_at, since, date, and the curated day's
    rows_before and rows_after. Only day keys and their counts reach the driver.
    """
    run_at = run_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    since = last_refresh_time(spark, lake)
    listing = raw_listing(spark, lake) if listing is None else listing
    touched = listing.select("date") if since is None else curate.touched_days(listing, since)
    days = sorted(r.date for r in touched.select("date").distinct().collect())

    def rows() -> dict[str, int]:
        folders = list(catalog.day_folders(spark, lake.curated_path, days).values())
        if not folders:
            return {}
        stored = spark.read.schema(CURATED).option("basePath", lake.curated_path).parquet(*folders)
        return {r.date: r["count"] for r in stored.groupBy("date").count().collect()}

    before = rows()
    catalog.refresh_days(spark, lake, days, bad_lines="quarantine", run_id="refresh-scheduled")
    after = rows()
    record_refresh(spark, lake, run_at, len(days))
    return spark.createDataFrame([(run_at, since, d, before.get(d, 0), after.get(d, 0)) for d in days],
                                 "run_at timestamp, since timestamp, date string, rows_before bigint, rows_after bigint")


def record_refresh(spark: SparkSession, lake: LakeConfig, run_at: _dt.datetime, days: int) -> None:
    """Notes a successful incremental run in the lake's run log."""
    spark.createDataFrame([(run_at, days)], "run_at timestamp, days int").write.mode("append").parquet(lake.state_path("refresh-runs"))


def curated_refresh_touched(spark: SparkSession, tables_dir: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """The curated table after refreshing only the days touched since ``since``."""
    lake = build_lake(spark, tables_dir, "refresh-touched")
    refresh_touched(spark, lake, raw_objects(spark, tables_dir), since)
    return curated_table(spark, lake)


def latest_messages(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The analyst's check: the ``n`` newest raw messages, read through the repaired raw table."""
    lake = build_lake(spark, tables_dir, "latest", curated=False)
    catalog.repair(spark, lake.raw_fqn)
    table = spark.table(lake.raw_fqn).select(F.col("value").alias("line"), "date")
    return latest(raw_rows(parse_raw_lines(table)), n)


def export(spark: SparkSession, lake: LakeConfig, sql: str, run_id: str | None = None) -> tuple[str, DataFrame]:
    """Runs ``sql`` in the lake's database, where ``raw`` and ``curated`` name its tables."""
    catalog.repair(spark, lake.raw_fqn)
    catalog.repair(spark, lake.curated_fqn)
    spark.table(lake.curated_fqn).createOrReplaceTempView("curated")
    spark.table(lake.raw_fqn).createOrReplaceTempView("raw")
    return export_query(spark, sql, lake, run_id)


def query_result_export(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_EXPORT_SQL) -> DataFrame:
    """A statement's result saved as CSV under the results prefix and read back."""
    lake = build_lake(spark, tables_dir, "export", raw=False)
    _, back = export(spark, lake, sql)
    return back


def lake_tables_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per table and day as the catalog reads them after creating (twice) and repairing both tables.

    The second creation is a no-op: each table is created only if missing.
    """
    lake = build_lake(spark, tables_dir, "tables-create")
    catalog.create_tables(spark, lake)
    catalog.repair(spark, lake.raw_fqn)
    catalog.repair(spark, lake.curated_fqn)
    raw_days = spark.table(lake.raw_fqn).groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    cur_days = spark.table(lake.curated_fqn).groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    return (raw_days.select(F.lit(lake.raw_table).alias("table"), "date", "rows")
            .unionByName(cur_days.select(F.lit(lake.curated_table).alias("table"), "date", "rows")))


# Reference SQL (DuckDB, input tables as views under their names) stating
# what the catalog queries return.

CURATED_SCAN_SQL = "SELECT event_id, ingestion_ts, id, mensagem, autor, date FROM curated_messages_prior"

CURATED_AFTER_PURGE_SQL = f"""
SELECT event_id, ingestion_ts, id, mensagem, autor, date FROM curated_messages_prior
WHERE date <> '{DEFAULT_PURGE_DAY}'"""

RAW_PARTITIONS_SQL = "SELECT DISTINCT 'date=' || date AS partition FROM raw_message_lines"

RAW_DAYS_SQL = "SELECT DISTINCT date FROM raw_message_lines"

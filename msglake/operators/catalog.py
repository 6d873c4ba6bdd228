"""Lake tables in the session catalog and the loader's table maintenance.

The raw table is declared over the raw folders as a text table (one JSON
line per row) partitioned by ``date``; the curated table is Parquet
partitioned by ``date``. Both are external: they point at the lake's
prefixes, and each is created only if missing.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.config import LakeConfig
from msglake.operators import curate
from msglake.schemas import CURATED_DDL
from msglake.sources.raw import parse_raw_lines, read_raw_lines

_DAY = re.compile(r"^\d{8}$")
_FIELD = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_OWN = ("event_id", "ingestion_ts", "date")  # columns that don't come from the payload


class BadLinesError(RuntimeError):
    """Raised when a load meets bad raw lines and is told to fail on them."""


def check_day(day: str) -> str:
    """A day key must be eight digits, yyyyMMdd; anything else is refused."""
    if not isinstance(day, str) or not _DAY.match(day):
        raise ValueError(f"day must be eight digits yyyyMMdd, got {day!r}")
    return day


def _mkdirs(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_tables(spark: SparkSession, lake: LakeConfig) -> None:
    """Creates the database, the raw table and the curated table if missing.

    Their folders are created too: an external table over a missing folder
    cannot be repaired.
    """
    _mkdirs(spark, lake.raw_path)
    _mkdirs(spark, lake.curated_path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{lake.database}`")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {lake.raw_fqn} (value STRING, date STRING) "
              f"USING text OPTIONS (lineSep '\n') PARTITIONED BY (date) LOCATION {_sql_text(lake.raw_path)}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {lake.curated_fqn} ({CURATED_DDL}) "
              f"USING parquet PARTITIONED BY (date) LOCATION {_sql_text(lake.curated_path)}")


def payload_fields(spark: SparkSession, lake: LakeConfig) -> tuple[str, ...]:
    """The payload fields that the curated table declares, which every load lifts."""
    return tuple(c for c in spark.table(lake.curated_fqn).columns if c not in _OWN)


def add_field(spark: SparkSession, lake: LakeConfig, name: str, bad_lines: str = "quarantine") -> bool:
    """Declares one more payload field in both existing tables and fills it for all days that raw holds.

    Files of older days stay as they are and read as null; later loads lift the
    field like the others. Returns False, changing nothing, if the field is there.
    """
    if not _FIELD.match(name) or name in _OWN:
        raise ValueError(f"not a name for a payload field: {name!r}")
    fields = payload_fields(spark, lake)
    if name in fields:
        return False
    spark.sql(f"ALTER TABLE {lake.curated_fqn} ADD COLUMNS (`{name}` STRING)")
    # The raw table holds whole lines, so its fields are declared as a property.
    spark.sql(f"ALTER TABLE {lake.raw_fqn} SET TBLPROPERTIES ('payload.fields' = '{','.join((*fields, name))}')")
    refresh_all(spark, lake, bad_lines=bad_lines, run_id=f"field-{name}")
    return True


def day_folders(spark: SparkSession, path: str, days: list[str]) -> dict[str, str]:
    """The folders of those of the given days that hold files. No other day is listed."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = {}
    for day in days:
        folder = jvm.org.apache.hadoop.fs.Path(f"{path}/date={day}")
        store = folder.getFileSystem(conf)
        if store.exists(folder) and store.listStatusIterator(folder).hasNext():
            found[day] = f"{path}/date={day}"
    return found


def register_days(spark: SparkSession, table_fqn: str, days: list[str]) -> None:
    """Tells the catalog of the given days, whose folders exist, and drops cached file lists."""
    if days:
        spark.sql(f"ALTER TABLE {table_fqn} ADD IF NOT EXISTS " + " ".join(f"PARTITION (date = {_sql_text(d)})" for d in days))
    spark.catalog.refreshTable(table_fqn.replace("`", ""))


def repair(spark: SparkSession, table_fqn: str) -> None:
    """Registers ``date=`` folders the catalog has not seen and drops cached file lists."""
    spark.catalog.recoverPartitions(table_fqn.replace("`", ""))
    spark.catalog.refreshTable(table_fqn.replace("`", ""))


def partitions(spark: SparkSession, table_fqn: str) -> DataFrame:
    """The table's partitions as ``partition`` text, ``date=yyyyMMdd``."""
    return spark.sql(f"SHOW PARTITIONS {table_fqn}")


def partition_days(parts: DataFrame) -> DataFrame:
    """Bare day keys: the text after the first ``=``; blanks and a header line are dropped."""
    name = F.col(parts.columns[0])
    keep = name.isNotNull() & (F.trim(name) != "") & (F.trim(name) != "partition")
    return parts.where(keep).select(F.split(name, "=", 2)[1].alias("date"))


def listed_days(spark: SparkSession, table_fqn: str) -> list[str]:
    """Day keys on the driver. Only keys travel, one per partition."""
    return [r.date for r in partition_days(partitions(spark, table_fqn)).collect()]


def raw_parsed(spark: SparkSession, lake: LakeConfig, days: list[str] | None = None) -> DataFrame:
    """Raw lines of the given days (all when None), parsed and judged."""
    lines = read_raw_lines(spark, lake.raw_path, days=None if days is None else day_folders(spark, lake.raw_path, days))
    return curate.with_line_quality(parse_raw_lines(lines, fields=payload_fields(spark, lake)))


class _Load:
    """The judged raw lines of one load, written once to a staging table of the lake.

    Every later step reads this table instead of parsing raw again: the
    quarantine of bad lines, the per-day counts and the curated write. It is
    plain files on the lake's shared storage, so a lost executor costs a
    re-read, not a recomputation, and nothing is cached in executor memory.
    The staging folder belongs to the run and is removed by ``close``.
    """

    def __init__(self, spark: SparkSession, lake: LakeConfig, parsed: DataFrame, bad_lines: str, run_id: str):
        if bad_lines not in ("fail", "quarantine"):
            raise ValueError("bad_lines must be 'fail' or 'quarantine'")
        self.spark = spark
        self.fields = payload_fields(spark, lake)
        self.path = lake.state_path(f"loads/{run_id}-{uuid.uuid4().hex[:12]}")
        good = F.col("good")
        (parsed.select(
            "date", good.alias("good"), F.when(~good, F.col("line")).alias("line"),
            *[F.when(good, c).alias(n) for n, c in (
                ("event_id", F.col("event_id")), ("ingestion_ts", F.col("ts")),
                *[(f, F.col("payload")[f]) for f in self.fields])])
         .write.parquet(self.path))
        self.staged = spark.read.parquet(self.path)
        bad = self.staged.where(~F.col("good")).select("date", "line")
        if bad_lines == "fail":
            sample = bad.limit(1).collect()
            if sample:
                self.close()
                raise BadLinesError(f"bad raw line in date={sample[0].date}: {sample[0].line[:200]!r}")
        else:
            # A day that is loaded again replaces its bad lines.
            (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date")
             .parquet(lake.quarantine_path(f"raw-lines/{run_id}")))

    def rows(self) -> DataFrame:
        """Curated rows of the good lines."""
        return self.staged.where(F.col("good")).select("event_id", "ingestion_ts", *self.fields, "date")

    def summary(self) -> DataFrame:
        """Per day: good lines loaded and bad lines set aside (one row per day, kept on the driver)."""
        rows = self.staged.groupBy("date").agg(
            F.count_if(F.col("good")).cast("bigint").alias("row_count"),
            F.count_if(~F.col("good")).cast("bigint").alias("bad_lines")).collect()
        return self.spark.createDataFrame(rows, "date string, row_count bigint, bad_lines bigint")

    def close(self) -> None:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def refresh_partition(spark: SparkSession, lake: LakeConfig, day: str, bad_lines: str = "fail",
                      run_id: str = "refresh") -> int:
    """Replaces one curated day with that raw day's flattened rows.

    Repeatable, and other days are untouched. If raw has no such day (or no
    good line for it) the curated day is emptied. Returns the rows loaded.
    """
    day = check_day(day)
    load = _Load(spark, lake, raw_parsed(spark, lake, [day]), bad_lines, run_id)
    view = f"_msglake_refresh_{abs(hash((lake.root, day))) % 10**9}"
    load.rows().drop("date").createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE {lake.curated_fqn} PARTITION (date = {_sql_text(day)}) SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
    loaded = load.rows().count()
    load.close()
    register_days(spark, lake.curated_fqn, [])
    return loaded


def purge_partition(spark: SparkSession, lake: LakeConfig, day: str) -> bool:
    """Deletes one curated day's files and its catalog entry.

    A day that is not in the table is not an error and leaves nothing
    behind. Returns whether the day existed.
    """
    day = check_day(day)
    if not day_folders(spark, lake.curated_path, [day]):
        spark.sql(f"ALTER TABLE {lake.curated_fqn} DROP IF EXISTS PARTITION (date = {_sql_text(day)})")
        return False
    empty = spark.createDataFrame([], spark.table(lake.curated_fqn).drop("date").schema)
    view = f"_msglake_purge_{day}"
    empty.createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE {lake.curated_fqn} PARTITION (date = {_sql_text(day)}) SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
    spark.sql(f"ALTER TABLE {lake.curated_fqn} DROP IF EXISTS PARTITION (date = {_sql_text(day)})")
    spark.catalog.refreshTable(lake.curated_fqn.replace("`", ""))
    return True


def overwrite_days(spark: SparkSession, lake: LakeConfig, rows: DataFrame, days: list[str]) -> None:
    """Writes ``rows`` over the curated days they hold; listed days without rows are purged.

    One distributed write replaces every day at once (dynamic partition
    overwrite); days with no row left are then cleared by name.
    """
    (rows.hint("rebalance", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(lake.curated_path))
    written = {r.date for r in rows.select("date").distinct().collect()}
    for day in sorted(set(days) - written):
        purge_partition(spark, lake, day)
    register_days(spark, lake.curated_fqn, sorted(written))


def refresh_all(spark: SparkSession, lake: LakeConfig, bad_lines: str = "fail",
                run_id: str = "refresh-all") -> DataFrame:
    """The whole loader run. Returns rows loaded per raw day (date, row_count, bad_lines).

    Creates and repairs the tables, lists every raw day and replaces each of
    them in curated with its flattened good lines. Curated days absent from
    raw are kept as they are. With no raw days nothing is loaded.
    """
    create_tables(spark, lake)
    repair(spark, lake.raw_fqn)
    days = listed_days(spark, lake.raw_fqn)
    if not days:
        return spark.createDataFrame([], "date string, row_count bigint, bad_lines bigint")
    load = _Load(spark, lake, raw_parsed(spark, lake), bad_lines, run_id)
    summary = load.summary()
    overwrite_days(spark, lake, load.rows(), days)
    load.close()
    return summary


def refresh_days(spark: SparkSession, lake: LakeConfig, days: list[str], bad_lines: str = "quarantine",
                 run_id: str = "refresh-days") -> DataFrame:
    """Refreshes only the given days, each from all of its raw lines. No other day is listed or registered."""
    days = [check_day(d) for d in days]
    create_tables(spark, lake)
    if not days:
        return spark.createDataFrame([], "date string, row_count bigint, bad_lines bigint")
    register_days(spark, lake.raw_fqn, list(day_folders(spark, lake.raw_path, days)))
    load = _Load(spark, lake, raw_parsed(spark, lake, days), bad_lines, run_id)
    summary = load.summary()
    overwrite_days(spark, lake, load.rows(), days)
    load.close()
    return summary


def append_load(spark: SparkSession, lake: LakeConfig, bad_lines: str = "fail", run_id: str = "append") -> None:
    """Appends every good raw line to curated. Not idempotent: a second run doubles the rows."""
    create_tables(spark, lake)
    repair(spark, lake.raw_fqn)
    load = _Load(spark, lake, raw_parsed(spark, lake), bad_lines, run_id)
    (load.rows().hint("rebalance", "date")
     .write.mode("append").partitionBy("date").parquet(lake.curated_path))
    load.close()
    repair(spark, lake.curated_fqn)

"""Starting a query: trigger, checkpoint and query name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from msglake.config import LakeConfig
from msglake.functions.timefmt import day_key

# The loader's cadence in production.
CURATE_EVERY = {"processingTime": "15 minutes"}
CONTINUOUS = {"processingTime": "30 seconds"}


def checkpoint_of(lake: LakeConfig, name: str, checkpoint: str | None = None) -> str:
    """The query's checkpoint: given, or ``<state prefix>/checkpoints/<name>`` in the lake."""
    return checkpoint or lake.state_path(f"checkpoints/{name}")


def start(writer: DataStreamWriter, name: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Starts ``writer`` under ``name`` with its checkpoint; ``trigger`` as DataStreamWriter.trigger keywords."""
    w = writer.queryName(name).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or CONTINUOUS))
    return w.start()


def first_seen(rows: DataFrame, key: str, time_col: str, folder: str, run_id: str) -> DataFrame:
    """The rows of a micro-batch whose ``key`` no earlier run had, however late they are.

    Keys are kept under ``folder`` by run and day. Repeats have the time of the
    first, so only the days at hand are read. A replayed run leaves its own
    keys out and replaces them.
    """
    spark = rows.sparkSession
    keys = rows.select(key, F.coalesce(day_key(F.col(time_col)), F.lit("none")).alias("day")).distinct()
    keys.write.mode("overwrite").partitionBy("day").parquet(f"{folder}/run={run_id}")
    days = [r.day for r in keys.select("day").distinct().collect()]
    if not days:
        return rows
    schema = f"{key} {rows.schema[key].dataType.simpleString()}, run string, day string"
    before = spark.read.schema(schema).parquet(folder).where(F.col("day").isin(days) & (F.col("run") != run_id))
    return rows.join(before.select(key).distinct(), key, "left_anti").select(rows.columns)

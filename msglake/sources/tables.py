"""Input tables stored as Parquet, one file or folder per table, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msglake.schemas import TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` through its declared schema when one is known."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

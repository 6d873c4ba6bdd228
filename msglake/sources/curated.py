"""The curated layer: typed Parquet partitioned by ``date``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msglake.schemas import CURATED


def scan_curated(spark: SparkSession, curated_path: str) -> DataFrame:
    """Curated rows read with the fixed schema; a folder with no files gives no rows."""
    return spark.read.schema(CURATED).parquet(curated_path)


def select_curated(df: DataFrame) -> DataFrame:
    return df.select(*[f.name for f in CURATED.fields])

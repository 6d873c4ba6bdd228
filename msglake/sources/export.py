"""Saving a query result as CSV under the results prefix, so that it reads back exactly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.config import LakeConfig

# Options under which quotes, commas, newlines, padding, Unicode, empty text
# and nulls (distinct from empty text) all survive a write and a read.
CSV_WRITE = {"header": "true", "quote": '"', "escape": '"', "nullValue": "\\N",
             "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
CSV_READ = {"header": "true", "quote": '"', "escape": '"', "nullValue": "\\N",
            "emptyValue": "", "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8", "mode": "FAILFAST"}


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*(change(F.col(f"`{f.name}`")).alias(f.name) if f.dataType.typeName() == "string" else F.col(f"`{f.name}`")
                       for f in df.schema))


def _guard(text):
    """A text that could be taken for the null marker gets one backslash more."""
    return F.when(text.rlike(r"^\\+N$"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unguard(text):
    return F.when(text.rlike(r"^\\\\+N$"), F.substring(text, 2, 2_147_483_647)).otherwise(text)


def export_query(spark: SparkSession, sql: str, lake: LakeConfig, run_id: str | None = None) -> tuple[str, DataFrame]:
    """Runs ``sql`` in the lake's database and saves the result as CSV.

    Returns the result folder and the result read back. A failing statement
    raises with its reason before anything is written.
    """
    spark.catalog.setCurrentDatabase(lake.database)
    result = spark.sql(sql)
    schema = result.schema
    out = f"{lake.results_path}/{run_id or uuid.uuid4().hex}"
    _texts(result, _guard).write.mode("errorifexists").options(**CSV_WRITE).csv(out)
    back = spark.read.schema(schema).options(**CSV_READ).csv(out)
    return out, _texts(back, _unguard)

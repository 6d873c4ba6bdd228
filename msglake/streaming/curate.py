"""Keeping the curated layer current from the raw layer's new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msglake.config import LakeConfig
from msglake.operators import catalog
from msglake.schemas import RAW_LINES
from msglake.sources.raw import LINES
from msglake.streaming.common import CURATE_EVERY, checkpoint_of, start


def raw_file_stream(spark: SparkSession, lake: LakeConfig, max_files: int | None = None) -> DataFrame:
    """New raw files as they land: each line with the day of its folder."""
    reader = spark.readStream.schema(RAW_LINES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.options(**LINES).text(lake.raw_path)


def curate_stream(spark: SparkSession, lake: LakeConfig, new_lines: DataFrame | None = None,
                  checkpoint: str | None = None, trigger: dict | None = None, name: str = "curate",
                  bad_lines: str = "quarantine") -> StreamingQuery:
    """Refreshes every curated day whose raw files arrived since the last run.

    ``new_lines`` is a stream with a ``date`` column, by default the raw
    layer's new files. Each micro-batch collects only its distinct day keys
    and refreshes those days, each from all of its raw lines (late files
    refresh an old day again); untouched days keep their rows. Micro-batches
    of one query never overlap, so two refreshes never run at once; the
    default trigger is the loader's fifteen-minute cadence. The tables are
    created if missing and the catalog is repaired after each refresh.
    """
    catalog.create_tables(spark, lake)
    src = new_lines if new_lines is not None else raw_file_stream(spark, lake)
    ckpt = checkpoint_of(lake, name, checkpoint)

    def run(df: DataFrame, epoch_id: int) -> None:
        days = sorted(r.date for r in df.select("date").where(F.col("date").isNotNull()).distinct().collect())
        if days:
            catalog.refresh_days(df.sparkSession, lake, days, bad_lines=bad_lines, run_id=name)

    return start(src.select("date").writeStream.foreachBatch(run), name, ckpt, trigger or CURATE_EVERY)

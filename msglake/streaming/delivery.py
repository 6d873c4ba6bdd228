"""Standing dead-letter routing from recorded receive attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from msglake.config import LakeConfig
from msglake.operators import delivery as dl
from msglake.streaming.common import checkpoint_of, start

_SUMMARY = "message_id string, attempt bigint, attempted_at timestamp, ok boolean, run bigint"


def dead_letter_stream(attempts: DataFrame, lake: LakeConfig, max_receives: int = dl.MAX_RECEIVES,
                       checkpoint: str | None = None, trigger: dict | None = None,
                       name: str = "dead-letter-revisions") -> StreamingQuery:
    """Appends dead-letter revisions as messages use up their receives, however late an attempt arrives.

    Each micro-batch adds a summary per message to those kept so far and
    relabels the messages that it touches. A replay replaces its own rows.
    """
    kept = lake.state_path(f"receives/{name}")

    def run(df: DataFrame, epoch_id: int) -> None:
        dl.receive_summary(df).write.mode("overwrite").parquet(f"{kept}/run={epoch_id}")
        known = df.sparkSession.read.schema(_SUMMARY).parquet(kept).where(F.col("run") <= epoch_id)
        touched = known.where(F.col("run") == epoch_id).select("message_id")
        changes = dl.dead_letter_changes(known.join(touched, "message_id", "left_semi"), epoch_id, max_receives)
        changes.drop("revision").write.mode("overwrite").parquet(f"{lake.dead_letter_path(name)}/revision={epoch_id}")

    return start(attempts.writeStream.foreachBatch(run), name, checkpoint_of(lake, name, checkpoint), trigger)


def read_dead_letters(spark: SparkSession, lake: LakeConfig, name: str = "dead-letter-revisions") -> DataFrame:
    """The dead-letter table: the latest revision of every routed message that is still dead."""
    return dl.dead_letter_table(spark.read.schema(dl.DEAD_LETTER_LOG).parquet(lake.dead_letter_path(name)))

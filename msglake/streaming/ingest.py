"""Continuous ingest: delivery batches in, raw JSON lines, rejects, reports and logs out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from msglake.config import LakeConfig
from msglake.operators.ingest import distinct_batches
from msglake.plans.ingest import ingest_run
from msglake.streaming.common import checkpoint_of, first_seen, start


def ingest_stream(batches: DataFrame, lake: LakeConfig, checkpoint: str | None = None,
                  trigger: dict | None = None, name: str = "ingest") -> StreamingQuery:
    """Ingests every micro-batch of delivery batches into the lake.

    A batch logged again (same ``batch_id``) is ingested once; a late batch is
    ingested like any other. Each micro-batch is one ``ingest_run``: records are decoded,
    rejects set aside, accepted ones stamped from the batch's receipt time
    and appended to the raw layer under their day folders, with the
    quarantine, the failure reports and the log rows beside them.

    The run id is the micro-batch id, so the run table of a replayed
    micro-batch is rewritten, not doubled. Raw lines are appended, so a
    crash after the append and before the commit shows as that micro-batch
    landed twice with new event ids (at-least-once); a clean stop loses and
    doubles nothing.
    """
    ckpt = checkpoint_of(lake, name, checkpoint)

    def run(df: DataFrame, epoch_id: int) -> None:
        run_id = f"{name}-{epoch_id:010d}"
        new = first_seen(distinct_batches(df), "batch_id", "received_at", lake.state_path(f"seen/{name}"), run_id)
        ingest_run(df.sparkSession, new, lake, run_id=run_id, dedupe=False)

    return start(batches.writeStream.foreachBatch(run), name, ckpt, trigger)

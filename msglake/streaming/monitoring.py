"""Standing alarm evaluation, dashboard series and loader failure alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from msglake.config import LakeConfig
from msglake.operators import logs, monitor, notify
from msglake.streaming.common import checkpoint_of, first_seen, start

LATENESS = "10 minutes"


def alarm_stream(samples: DataFrame, rules: DataFrame, lake: LakeConfig, lateness: str = LATENESS,
                 checkpoint: str | None = None, trigger: dict | None = None,
                 name: str = "alarm-states") -> StreamingQuery:
    """Appends each closed period's alarm states to the alarm state table (exactly once)."""
    states = monitor.evaluate_rules_stream(samples, rules, lateness)
    w = states.writeStream.format("parquet").outputMode("append").option("path", lake.path("monitoring", name))
    return start(w, name, checkpoint_of(lake, name, checkpoint), trigger)


def notification_stream(samples: DataFrame, rules: DataFrame, lake: LakeConfig, lateness: str = LATENESS,
                        checkpoint: str | None = None, trigger: dict | None = None,
                        name: str = "alarm-changes") -> StreamingQuery:
    """Appends each start and end of an alarm to the notification table as it falls due (exactly once)."""
    changes = notify.notifications(samples, rules, lateness)
    w = changes.writeStream.format("parquet").outputMode("append").option("path", lake.path("notifications", name))
    return start(w, name, checkpoint_of(lake, name, checkpoint), trigger)


def health_stream(samples: DataFrame, lake: LakeConfig, lateness: str = LATENESS,
                  checkpoint: str | None = None, trigger: dict | None = None,
                  name: str = "ingest-health") -> StreamingQuery:
    """Appends each closed period's ingest health and queue backlog row to the dashboard table."""
    series = monitor.health_and_backlog_stream(samples, lateness)
    w = series.writeStream.format("parquet").outputMode("append").option("path", lake.path("monitoring", name))
    return start(w, name, checkpoint_of(lake, name, checkpoint), trigger)


def failure_alert_stream(events: DataFrame, lake: LakeConfig, job_name: str = logs.LOADER_JOB,
                         checkpoint: str | None = None, trigger: dict | None = None,
                         name: str = "job-failure-alerts") -> StreamingQuery:
    """Raises each matching job failure event once in the notification table.

    An event delivered again raises nothing, and a late one is raised like any
    other. Each micro-batch writes its own folder, so a replay replaces it.
    """
    def run(df: DataFrame, epoch_id: int) -> None:
        run_id = f"{epoch_id:010d}"
        alerts = logs.failure_events(df, job_name).dropDuplicates(["id"])
        new = first_seen(alerts, "id", "time", lake.state_path(f"seen/{name}"), run_id)
        new.write.mode("overwrite").parquet(f"{lake.path('notifications', name)}/run={run_id}")

    return start(events.writeStream.foreachBatch(run), name, checkpoint_of(lake, name, checkpoint), trigger)

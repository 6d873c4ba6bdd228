"""Invariants over the generated tables, and what the planner makes of the jobs."""

import json
import os

import pytest
from pyspark.sql import functions as F

from msglake.operators import catalog
from msglake.operators import ingest as ing
from msglake.plans import delivery, ingest, lake, monitoring, raw
from msglake.sources.curated import scan_curated


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_accepted_and_rejected_add_up_to_the_records(spark, tables):
    decoded = ing.decode_records(ingest.delivery_records(spark, tables))
    accepted, rejected = ing.quarantine(decoded)
    assert accepted.count() + rejected.count() == decoded.count()
    assert accepted.where(F.col("payload_json").isNull()).count() == 0
    assert rejected.where(F.col("error").isNull()).count() == 0


def test_unwrap_undoes_wrap(spark, tables):
    prior = spark.read.parquet(f"{tables}/curated_messages_prior.parquet")
    wrapped = ing.wrap_envelopes(prior, "event_id", keep=("id", "mensagem", "autor"))
    recs = wrapped.select(F.lit(1).cast("bigint").alias("batch_id"), F.lit(0).alias("pos"), "message_id", "body",
                          "id", "mensagem", "autor")
    out = ing.decode_records(recs).collect()
    assert out and all(r.error is None for r in out)
    for r in out:
        want = {k: v for k, v in (("id", r.id), ("mensagem", r.mensagem), ("autor", r.autor)) if v is not None}
        assert json.loads(r.payload_json) == want


def test_refreshing_twice_equals_refreshing_once(spark, tables):
    lk = lake.build_lake(spark, tables, "twice")
    catalog.refresh_all(spark, lk, bad_lines="quarantine", run_id="first")
    once = sorted(tuple(r) for r in scan_curated(spark, lk.curated_path).collect())
    catalog.refresh_all(spark, lk, bad_lines="quarantine", run_id="second")
    assert sorted(tuple(r) for r in scan_curated(spark, lk.curated_path).collect()) == once


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    raw.curated_flatten, raw.curated_day_counts, raw.raw_json_scan, raw.payload_duplicate_report,
    raw.raw_schema_drift, ingest.envelope_unwrap, ingest.batch_failure_report, delivery.reject_summary,
    delivery.redelivery_report, monitoring.alarm_evaluation_run, monitoring.alarm_transitions,
    monitoring.ingest_health_series, monitoring.loader_run_history, monitoring.job_failure_context,
], ids=lambda f: f.__name__)
def test_no_python_in_batch_plans(spark, tables, job):
    plan = _plan(job(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_one_day_read_prunes_folders(spark, tables):
    plan = _plan(lake.partition_filter(spark, tables))
    assert "PartitionFilters: [isnotnull(date" in plan and "(date" in plan


def test_newest_messages_are_a_top_k(spark, tables):
    plan = _plan(lake.latest_messages(spark, tables))
    assert "TakeOrderedAndProject" in plan

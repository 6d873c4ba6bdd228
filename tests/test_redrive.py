"""Redriving dead letters on a few messages made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from msglake.config import run_lake
from msglake.plans import redrive as rd
from msglake.plans.delivery import write_dead_letters
from msglake.sources.raw import scan_raw

T = dt.datetime(2026, 5, 20)
BODIES = {"good": '{"id": 1.50, "mensagem": "a", "autor": "b"}', "bad": "{not json", "null": None}


def _clock():
    return F.lit("2026-05-31 00:00:00").cast("timestamp")


def _lake(spark):
    lake = run_lake(spark, "t-redrive")
    dead = [(m, 5, T) for m in ("good", "bad", "null", "lost")]
    write_dead_letters(spark, spark.createDataFrame(dead, "message_id string, attempts bigint, last_attempt_at timestamp"), lake)
    rows = [(1, 0, T - dt.timedelta(days=1), "good", "{older and broken", 1)]  # only the latest record counts
    rows += [(2, i, T, m, body, 5) for i, (m, body) in enumerate(BODIES.items())] + [(3, 0, T, "alive", "{}", 1)]
    return lake, spark.createDataFrame(rows, "batch_id long, pos int, received_at timestamp, message_id string, body string, receive_count int")


def _left(spark, lake):
    return sorted(r.message_id for r in rd.dead_letters(spark, lake).collect())


def test_stored_messages_leave_and_the_others_stay(spark):
    lake, records = _lake(spark)
    rows = {r.message_id: r for r in rd.redrive(spark, lake, records, _clock()).collect()}
    assert {m: (r.outcome, r.error, r.id) for m, r in rows.items()} == {
        "good": ("stored", None, "1.50"), "bad": ("rejected", "invalid_body", None),
        "null": ("rejected", "invalid_body", None), "lost": ("no_body", None, None)}
    assert [(r.event_id, r.date) for r in scan_raw(spark, lake.raw_path).collect()] == [(rows["good"].event_id, "20260531")]
    assert _left(spark, lake) == ["bad", "lost", "null"]
    assert "stored" not in {r.outcome for r in rd.redrive(spark, lake, records, _clock()).collect()}
    assert scan_raw(spark, lake.raw_path).count() == 1


@pytest.mark.parametrize("landed", [False, True])
def test_a_run_that_stopped_is_finished_without_loss_or_double(spark, monkeypatch, landed):
    lake, records = _lake(spark)
    write = rd.write_raw

    def stop(*args):
        if landed:
            write(*args)
        raise OSError("made up: the driver died")

    with monkeypatch.context() as m:
        m.setattr(rd, "write_raw", stop)
        with pytest.raises(OSError):
            rd.redrive(spark, lake, records, _clock())
    assert _left(spark, lake) == ["bad", "good", "lost", "null"]
    again = {r.message_id: r.outcome for r in rd.redrive(spark, lake, records, _clock()).collect()}
    assert again == {"bad": "rejected", "null": "rejected", "lost": "no_body"}
    assert scan_raw(spark, lake.raw_path).count() == 1
    assert _left(spark, lake) == ["bad", "lost", "null"]


def test_a_message_that_dies_again_comes_back(spark):
    lake, records = _lake(spark)
    rd.redrive(spark, lake, records, _clock())
    write_dead_letters(spark, spark.createDataFrame([("good", 5, T + dt.timedelta(days=1))],
                                                    "message_id string, attempts bigint, last_attempt_at timestamp"), lake)
    assert "good" in _left(spark, lake)

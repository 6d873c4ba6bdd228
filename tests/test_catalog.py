"""Loader steps on a small lake built here: refreshes, appends and purges.

Every line and curated row below is made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from msglake.config import run_lake
from msglake.operators import catalog
from msglake.plans.lake import last_refresh_time, scheduled_refresh
from msglake.schemas import CURATED
from msglake.sources.curated import scan_curated
from msglake.sources.raw import land_lines


def _line(i, day):
    return json.dumps({"event_id": f"e{day}-{i}", "ingestion_ts": f"{day[:4]}-{day[4:6]}-{day[6:]}T10:00:0{i}+00:00",
                       "payload": {"id": f"p{i}", "mensagem": "olá", "autor": "a"}})


def _lake(spark, label, raw_days=("20260510", "20260511", "20260512"), bad_day=None):
    lake = run_lake(spark, label)
    rows = [(_line(i, d), d) for d in raw_days for i in range(3)]
    if bad_day:
        rows.append(("{not json", bad_day))
    land_lines(spark.createDataFrame(rows, "line string, date string"), lake.raw_path)
    prior = [(f"old-{d}", dt.datetime(2026, 5, 1), "x", "y", "z", d) for d in ("20260509", "20260510", "20260512")]
    spark.createDataFrame(prior, CURATED).write.partitionBy("date").parquet(lake.curated_path)
    catalog.create_tables(spark, lake)
    catalog.repair(spark, lake.curated_fqn)
    return lake


def _by_day(spark, lake):
    df = scan_curated(spark, lake.curated_path)
    return {r.date: sorted(r.ids) for r in df.groupBy("date").agg(F.collect_list("event_id").alias("ids")).collect()}


def test_refresh_partition_is_repeatable_and_local(spark):
    lake = _lake(spark, "t-refresh-one")
    for _ in range(2):
        assert catalog.refresh_partition(spark, lake, "20260510") == 3
    got = _by_day(spark, lake)
    assert got["20260510"] == [f"e20260510-{i}" for i in range(3)]
    assert got["20260509"] == ["old-20260509"] and got["20260512"] == ["old-20260512"]
    assert "20260511" not in got


def test_refresh_days_touches_only_those_days(spark):
    lake = _lake(spark, "t-refresh-days")
    catalog.refresh_days(spark, lake, ["20260511"])
    got = _by_day(spark, lake)
    assert got["20260511"] == [f"e20260511-{i}" for i in range(3)]
    assert got["20260510"] == ["old-20260510"] and got["20260512"] == ["old-20260512"]


def test_refresh_all_keeps_days_missing_from_raw_and_counts(spark):
    lake = _lake(spark, "t-refresh-all", bad_day="20260511")
    summary = {r.date: (r.row_count, r.bad_lines)
               for r in catalog.refresh_all(spark, lake, bad_lines="quarantine").collect()}
    assert summary == {"20260510": (3, 0), "20260511": (3, 1), "20260512": (3, 0)}
    got = _by_day(spark, lake)
    assert got["20260509"] == ["old-20260509"]
    assert all(len(got[d]) == 3 for d in ("20260510", "20260511", "20260512"))
    assert spark.read.parquet(lake.quarantine_path("raw-lines/refresh-all")).count() == 1


def test_bad_line_fails_the_load_before_anything_changes(spark):
    lake = _lake(spark, "t-refresh-fail", bad_day="20260510")
    with pytest.raises(catalog.BadLinesError):
        catalog.refresh_all(spark, lake, bad_lines="fail")
    assert _by_day(spark, lake)["20260510"] == ["old-20260510"]


def test_append_twice_doubles(spark):
    lake = _lake(spark, "t-append")
    catalog.append_load(spark, lake)
    catalog.append_load(spark, lake)
    assert len(_by_day(spark, lake)["20260511"]) == 6


def test_purge_missing_day_is_not_an_error(spark):
    lake = _lake(spark, "t-purge")
    assert catalog.purge_partition(spark, lake, "20260301") is False
    assert catalog.purge_partition(spark, lake, "20260509") is True
    assert "20260509" not in _by_day(spark, lake)
    assert "20260509" not in catalog.listed_days(spark, lake.curated_fqn)
    with pytest.raises(ValueError):
        catalog.purge_partition(spark, lake, "2026-05-09")


def test_scheduled_runs_load_what_a_failed_run_left(spark, monkeypatch):
    lake = _lake(spark, "t-scheduled", raw_days=("20260510", "20260511"), bad_day="20260511")

    def listing(*files):
        return spark.createDataFrame([(f"{d}/{i}", d, dt.datetime(2026, 5, t)) for i, (d, t) in enumerate(files)],
                                     "object_key string, date string, written_at timestamp")

    seen = [("20260510", 10), ("20260511", 11)]
    first = scheduled_refresh(spark, lake, dt.datetime(2026, 5, 12), listing(*seen)).collect()
    assert [(r.since, r.date, r.rows_before, r.rows_after) for r in first] == [(None, "20260510", 1, 3), (None, "20260511", 0, 3)]

    # A late file lands in an old day, and the run that should load it fails.
    land_lines(spark.createDataFrame([(_line(7, "20260510"), "20260510")], "line string, date string"), lake.raw_path)
    seen.append(("20260510", 13))
    with monkeypatch.context() as m:
        m.setattr(catalog, "overwrite_days", lambda *a: (_ for _ in ()).throw(OSError("made up: the store is full")))
        with pytest.raises(OSError):
            scheduled_refresh(spark, lake, dt.datetime(2026, 5, 14), listing(*seen))
    assert last_refresh_time(spark, lake) == dt.datetime(2026, 5, 12)

    again = scheduled_refresh(spark, lake, dt.datetime(2026, 5, 15), listing(*seen)).collect()
    assert [(r.since, r.date, r.rows_before, r.rows_after) for r in again] == [(dt.datetime(2026, 5, 12), "20260510", 3, 4)]
    assert scheduled_refresh(spark, lake, dt.datetime(2026, 5, 16), listing(*seen)).count() == 0
    assert last_refresh_time(spark, lake) == dt.datetime(2026, 5, 16)
    assert _by_day(spark, lake)["20260512"] == ["old-20260512"]


def test_loading_a_day_again_replaces_its_bad_lines(spark):
    lake = _lake(spark, "t-bad-again", bad_day="20260511")
    for _ in range(2):
        catalog.refresh_days(spark, lake, ["20260510", "20260511"])
    assert spark.read.parquet(lake.quarantine_path("raw-lines/refresh-days")).count() == 1


def test_a_refresh_lists_only_its_day(spark):
    lake = _lake(spark, "t-one-folder")
    parsed = catalog.raw_parsed(spark, lake, ["20260511", "20260601"])
    assert {f.rsplit("/", 2)[1] for f in parsed.inputFiles()} == {"date=20260511"}


def test_an_added_field_is_filled_for_all_raw_days_and_by_later_loads(spark):
    lake = _lake(spark, "t-field")
    extra = '{"event_id": "n", "ingestion_ts": null, "payload": {"id": "p", "canal": 1.50}}'
    land_lines(spark.createDataFrame([(extra, "20260511")], "line string, date string"), lake.raw_path)
    catalog.refresh_all(spark, lake)
    before = sorted(map(tuple, spark.table(lake.curated_fqn).collect()), key=str)
    assert catalog.add_field(spark, lake, "canal") is True
    assert catalog.add_field(spark, lake, "canal") is False

    def table():
        return spark.table(lake.curated_fqn)

    assert sorted(map(tuple, table().drop("canal").collect()), key=str) == before
    assert [(r.event_id, r.canal) for r in table().where("canal is not null").collect()] == [("n", "1.50")]
    assert "20260509" in {r.date for r in table().collect()}  # only the older load has this day
    late = extra.replace('"n"', '"m"').replace("1.50", '"web"')
    land_lines(spark.createDataFrame([(late, "20260512")], "line string, date string"), lake.raw_path)
    catalog.refresh_partition(spark, lake, "20260512")
    assert {(r.event_id, r.canal) for r in table().where("canal is not null").collect()} == {("n", "1.50"), ("m", "web")}
    assert catalog.purge_partition(spark, lake, "20260512") is True
    with pytest.raises(ValueError):
        catalog.add_field(spark, lake, "date")

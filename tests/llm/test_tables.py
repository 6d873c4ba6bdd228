"""Operators on vectors, pages and addresses. All rows are made up for the tests."""

import datetime as dt
import hashlib
import io

import numpy as np
import pyarrow as pa
import pytest

from msglake.llm import metricjoin, urlfilter, warc


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 8))
    x = np.concatenate([centres[rng.integers(0, 40, 300)] + 0.12 * rng.standard_normal((300, 8)), centres[:1].repeat(5, 0)])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    root = np.arange(len(x))
    for _ in range(len(x)):
        root = np.array([root[near[i]].min() for i in range(len(x))])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None, 1.0])]
    was, metricjoin._CELL = metricjoin._CELL, 40  # several cells
    try:
        got = {r.vec_id: (r.n_links, r.component_id) for r in
               metricjoin.similar_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    finally:
        metricjoin._CELL = was
    assert got == {i: (near[i].sum() - 1, root[i]) for i in range(len(x))} | {i: (0, i) for i in range(900, 904)}


def test_groups_of_near_vectors_stay_in_their_own_cells(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((30, 64))
    near = np.repeat(centres, 10, axis=0) + 0.15 * rng.standard_normal((300, 64))
    x = np.concatenate([near, rng.standard_normal((60, 64))]).astype(np.float32)  # the last ones are near nothing
    unit = metricjoin._matrix(pa.array(x.tolist()))
    leaders = metricjoin._leaders(unit, 0.47)
    row, _, home = metricjoin._cells(unit, leaders[:30], metricjoin._distances(leaders[:30], leaders[:30]), 0.317, 0.47)
    assert metricjoin._in_company(unit, 0.47) > 0.8 and home.sum() == len(x) and len(row) < 1.1 * len(x)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    was, metricjoin._CELL = metricjoin._CELL, 50
    try:
        got = metricjoin.similar_vectors(spark, spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>"))
        assert {r.vec_id: r.n_links for r in got.collect()} == dict(enumerate(links))
    finally:
        metricjoin._CELL = was


def test_archives_round_trip(spark):
    html = {1: None, 2: "", 3: "é" * 60, 4: "x" * 99, 5: "x" * 99, 7: "é" * 60, 6: "y" * 400_000, 8: "é" * 60}
    pages = spark.createDataFrame([(i, "http://a.example/ b" if i % 2 else None, h) for i, h in html.items()],
                                  "page_id long, url string, html string")
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.round_trip(spark, pages).collect()}
    data = {i: (h or "").encode() for i, h in html.items()}
    assert got == {i: (len(d), hashlib.sha256(d).hexdigest(), *(("revisit", 3) if i in (7, 8) else ("response", None)))
                   for i, d in data.items()}


def test_a_damaged_archive_is_noticed():
    good = warc.record(1, "http://a.example/", b"text", hashlib.sha256(b"text").hexdigest(), None, "2026-01-01T00:00:00Z")
    wrong = warc.record(2, None, b"text", hashlib.sha256(b"other").hexdigest(), None, "2026-01-01T00:00:00Z")
    assert [p for *_, p in warc.read_records(io.BytesIO(good * 2), keep_payload=True)] == [b"text"] * 2
    for data in (good + wrong, good[:-12]):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(data)))


def test_verdicts_follow_the_lists_of_the_time(spark):
    def day(n):
        return dt.datetime(2026, 1, n)
    entries = spark.createDataFrame([("Bad.example", "block", day(5)), ("bad.example", "remove", day(10)), ("bad.example/ok/", "allow", day(6)),
                                     ("x.example", "allow", day(1)), ("x.example", "block", day(1)), (None, "block", day(1)),
                                     ("y.example", "odd", day(1))], "pattern string, action string, since timestamp")
    rows = [(1, "http://bad.example/a", day(4), False), (2, "http://www.BAD.example/a", day(5), True), (3, "http://bad.example/ok/a?b", day(7), False),
            (4, "http://bad.example/okay", day(7), True), (5, "http://bad.example", day(10), False), (6, "http://x.example:80/", day(2), True),
            (7, None, day(2), False), (8, "http://x.example", None, False), (9, "http://notbad.example/", day(7), False)]
    got = urlfilter.evaluate(spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, fetched_at timestamp"), entries)
    assert {r.page_id: r.blocked for r in got.collect()} == {r[0]: r[3] for r in rows}

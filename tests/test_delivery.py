"""Dead-letter labels and retention against a brute-force statement on attempts built here."""

import datetime as dt
import random

from msglake.operators import delivery as dl
from msglake.schemas import RECEIVE_ATTEMPTS


def _attempts(seed=7, n=60):
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 5, 20)
    rows = []
    for m in range(n):
        k = rnd.randint(1, 8)
        for a in rnd.sample(range(1, 9), k):
            ok = rnd.choice([False, False, False, None, True]) if rnd.random() < 0.5 else False
            rows.append((f"msg-{m}", a, t0 + dt.timedelta(minutes=m * 10 + a), ok))
    rows += rows[:5]
    return rows


def test_route_matches_brute_force(spark):
    rows = _attempts()
    got = {r.message_id: (r.attempts, r.last_attempt_at, r.status)
           for r in dl.route_dead_letters(spark.createDataFrame(rows, RECEIVE_ATTEMPTS)).collect()}
    want = {}
    for m in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == m]
        attempts = max(r[1] for r in mine)
        status = ("delivered" if any(r[3] is True for r in mine)
                  else "dead" if attempts >= 5 else "pending")
        want[m] = (attempts, max(r[2] for r in mine), status)
    assert got == want


def test_expire_drops_the_row_at_the_limit(spark):
    as_of = dt.datetime(2026, 5, 31)
    limit = as_of - dt.timedelta(seconds=dl.QUEUE_RETENTION_S)
    rows = [("a", 1, limit, False), ("b", 1, limit + dt.timedelta(microseconds=1), True), ("b", 1, limit, None)]
    kept = dl.expire(spark.createDataFrame(rows, RECEIVE_ATTEMPTS), "attempted_at", dl.QUEUE_RETENTION_S,
                     "2026-05-31 00:00:00").collect()
    assert [(r.message_id, r.attempted_at) for r in kept] == [("b", limit + dt.timedelta(microseconds=1))]


def _records(spark):
    """Made-up outcomes: a message received twice, one without an id, an empty batch, and a day without rejects."""
    day = dt.datetime(2026, 5, 17, 23, 59, 59)
    later = day + dt.timedelta(seconds=1)
    return spark.createDataFrame([
        ("a", 0, 1, day, "invalid_body"), ("a", 1, 2, day, "invalid_body"), (None, 2, 1, day, "invalid_body"),
        ("b", 3, 1, day, "not_an_object"), ("c", 4, 1, day, None), ("c", 5, 3, later, None), (None, None, None, day, None),
    ], "message_id string, pos int, receive_count int, received_at timestamp, error string")


def test_reject_summary_counts_records_messages_and_shares(spark):
    found = {tuple(r) for r in dl.reject_summary(_records(spark)).collect()}
    assert found == {("20260517", "invalid_body", 3, 1, 0.6), ("20260517", "not_an_object", 1, 1, 0.2)}


def test_redeliveries_list_messages_received_again(spark):
    found = {r["message_id"]: (r["deliveries"], r["max_receive_count"], r["stored"], r["rejected"])
             for r in dl.redeliveries(_records(spark)).collect()}
    assert found == {"a": (2, 2, 0, 2), "c": (2, 3, 2, 0)}

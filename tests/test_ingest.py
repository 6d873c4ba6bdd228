"""Ingest operators on delivery batches built here, odd records included.

Every batch, message id and body below is made up for the test.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from msglake.functions.json import strict_json
from msglake.operators import ingest as ing
from msglake.schemas import INBOUND_BATCHES

T0 = dt.datetime(2026, 5, 17, 12, 0, 0)


def _batch(batch_id, records, at=T0):
    return (batch_id, at, "fn", f"req-{batch_id}", json.dumps({"Records": records}))


def test_strict_json_rejects_trailing_data_nan_and_quotes(spark):
    texts = ['{"a": 1}', '{"a":1} x', "NaN", "'a'", "[1,]", '  {"a": 1}  ', '"text"', "null", "", "1e3",
             '{"a": 1, "a": 2}', "Infinity", "[1, 2]", "tru"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", strict_json(F.col("t")).isNotNull().alias("ok")).collect())
    assert got == {'{"a": 1}': True, '{"a":1} x': False, "NaN": False, "'a'": False, "[1,]": False,
                   '  {"a": 1}  ': True, '"text"': True, "null": True, "": False, "1e3": True,
                   '{"a": 1, "a": 2}': True, "Infinity": False, "[1, 2]": True, "tru": False}
    last = df.where(F.col("t") == '{"a": 1, "a": 2}').select(F.to_json(strict_json(F.col("t")))).first()[0]
    assert json.loads(last) == {"a": 2}


def test_explode_keeps_positions_bodies_and_attributes(spark):
    rows = [
        _batch(1, [{"messageId": "m1", "body": "  {\"x\": \"ação\"} ",
                    "attributes": {"ApproximateReceiveCount": "3", "SentTimestamp": "1779019200000"}},
                   {"messageId": "m2"},
                   {"messageId": "m3", "body": None}]),
        _batch(1, [{"messageId": "m1", "body": "{}"}]),
        (2, T0, "fn", "req-2", json.dumps({"other": 1})),
        _batch(3, []),
    ]
    batches = spark.createDataFrame(rows, INBOUND_BATCHES)
    recs = ing.explode_batches(batches.dropDuplicates(["batch_id"]).where("batch_id != 1 OR request_id = 'req-1'"))
    got = {(r.batch_id, r.pos): r for r in recs.collect()}
    assert set(got) <= {(1, 0), (1, 1), (1, 2)}
    one = ing.explode_batches(spark.createDataFrame(rows[:1], INBOUND_BATCHES))
    by_pos = {r.pos: r for r in one.collect()}
    assert by_pos[0].body == "  {\"x\": \"ação\"} "
    assert by_pos[0].receive_count == 3
    assert by_pos[0].sent_at == dt.datetime(2026, 5, 17, 12, 0, 0)
    assert by_pos[1].body == "{}"
    assert by_pos[2].body is None
    empty = ing.explode_batches(spark.createDataFrame(rows[2:], INBOUND_BATCHES), keep_empty=True).collect()
    assert sorted((r.batch_id, r.pos) for r in empty) == [(2, None), (3, None)]


def _unwrap(spark, bodies):
    recs = [{"messageId": f"m{i}", "body": b} for i, b in enumerate(bodies)]
    batches = spark.createDataFrame([_batch(7, recs)], INBOUND_BATCHES)
    out = ing.decode_records(ing.explode_batches(batches)).orderBy("pos").collect()
    return [(r.error, None if r.payload_json is None else json.loads(r.payload_json)) for r in out]


def test_unwrap_classifies_every_body(spark):
    bodies = [
        json.dumps({"Type": "Notification", "Message": json.dumps({"id": "a", "autor": "b"})}),
        json.dumps({"id": "plain"}),
        json.dumps({"Message": {"id": "not text"}}),
        json.dumps({"Message": "not json"}),
        json.dumps({"message": "lower case is no envelope"}),
        "42", "true", "null",
        json.dumps("a string with Message inside"),
        json.dumps("a plain string"),
        json.dumps(["Message", 1]),
        json.dumps(["x", 1]),
        "{bad json",
        "",
        None,
        json.dumps({"Message": json.dumps({"Message": json.dumps({"deep": 1})})}),
    ]
    got = _unwrap(spark, bodies)
    assert got == [
        (None, {"id": "a", "autor": "b"}),
        (None, {"id": "plain"}),
        ("invalid_message", None),
        ("invalid_message", None),
        (None, {"message": "lower case is no envelope"}),
        ("unsupported_body", None), ("unsupported_body", None), ("unsupported_body", None),
        ("unsupported_body", None),
        (None, "a plain string"),
        ("unsupported_body", None),
        (None, ["x", 1]),
        ("invalid_body", None), ("invalid_body", None), ("invalid_body", None),
        (None, {"Message": json.dumps({"deep": 1})}),
    ]


def test_failure_report_lists_failed_ids_in_order(spark):
    rows = [
        _batch(1, [{"messageId": "a", "body": "{}"}, {"messageId": "b", "body": "x"},
                   {"body": "y"}, {"messageId": "d", "body": "1"}]),
        _batch(2, [{"messageId": "e", "body": "{}"}]),
        _batch(3, []),
    ]
    batches = spark.createDataFrame(rows, INBOUND_BATCHES)
    out = ing.outcomes(ing.explode_batches(batches, keep_empty=True), clock=F.col("received_at"))
    rep = {r.batch_id: (r.failed_ids, r.failed_count) for r in ing.failure_report(out).collect()}
    assert rep == {1: (["b", None, "d"], 3), 2: ([], 0), 3: ([], 0)}


def test_stamp_uses_one_clock_reading(spark):
    rows = [_batch(1, [{"messageId": "a", "body": "{}"}], at=dt.datetime(2026, 5, 17, 23, 59, 59, 5))]
    batches = spark.createDataFrame(rows, INBOUND_BATCHES)
    out = ing.outcomes(ing.explode_batches(batches), clock=F.col("received_at")).first()
    assert out.ingestion_ts == "2026-05-17T23:59:59.000005+00:00"
    assert out.date == "20260517"
    assert len(out.event_id) == 36


# The decode truth table: each body, and the payload stored or the error code it gets.
TRUTH = [
    ("", "invalid_body", None),
    ("{invalid-json", "invalid_body", None),
    ("{'a':1}", "invalid_body", None),
    ('{"a":1,}', "invalid_body", None),
    ('{"a":1} x', "invalid_body", None),
    ('{"a":1}{"b":2}', "invalid_body", None),
    ('{"a":1}]', "invalid_body", None),
    ('{"id":"1","extra":2}', None, {"id": "1", "extra": 2}),
    ('{"message":"{}"}', None, {"message": "{}"}),
    ('{"a":1,"a":2}', None, {"a": 2}),
    ('{"Message":"{\\"id\\":\\"1\\"}"}', None, {"id": "1"}),
    ('{"Message":"{\\"Message\\":\\"x\\"}"}', None, {"Message": "x"}),
    ('{"Message":"42"}', None, 42),
    ('{"Message":"null"}', None, None),
    ('{"Message":"plain text"}', "invalid_message", None),
    ('{"Message":""}', "invalid_message", None),
    ('{"Message":{"id":"1"}}', "invalid_message", None),
    ('{"Message":42}', "invalid_message", None),
    ('{"Message":null}', "invalid_message", None),
    ("42", "unsupported_body", None),
    ("true", "unsupported_body", None),
    ("null", "unsupported_body", None),
    ('"hi"', None, "hi"),
    ("[1]", None, [1]),
    ('["a Message"]', None, ["a Message"]),
    ('"a Message"', "unsupported_body", None),
    ('["Message"]', "unsupported_body", None),
    ('{"a":NaN}', "invalid_body", None),
]


def test_decode_truth_table(spark):
    recs = [{"messageId": f"m{i}", "body": b} for i, (b, _, _) in enumerate(TRUTH)]
    recs += [{"messageId": "absent"}, {"messageId": "null", "body": None}]
    batches = spark.createDataFrame([_batch(9, recs)], INBOUND_BATCHES)
    out = {r.pos: r for r in ing.decode_records(ing.explode_batches(batches)).collect()}
    for i, (body, error, payload) in enumerate(TRUTH):
        r = out[i]
        assert r.error == error, (body, r.error)
        if error is None:
            assert r.payload_json is not None and json.loads(r.payload_json) == payload, (body, r.payload_json)
        else:
            assert r.payload_json is None, body
    absent, null = out[len(TRUTH)], out[len(TRUTH) + 1]
    assert absent.error is None and json.loads(absent.payload_json) == {}
    assert null.error == "invalid_body" and null.payload_json is None


def test_batch_without_records_logs_a_count_of_zero(spark):
    rows = [(5, T0, "fn", "req-5", json.dumps({"other": 1})),
            _batch(6, [{"messageId": "a", "body": "{}"}, {"messageId": "b", "body": "x"}])]
    batches = spark.createDataFrame(rows, INBOUND_BATCHES)
    out = ing.outcomes(ing.explode_batches(batches), clock=F.col("received_at"))
    recs = F.from_json(F.col("event"), "struct<Records: array<string>>")["Records"]
    per_batch = batches.select("batch_id", F.col("received_at").alias("ts"),
                               F.coalesce(F.size(recs), F.lit(0)).alias("record_count"))
    log = ing.log_events(per_batch, out.select("batch_id", "pos", F.col("received_at").alias("ts"), "message_id",
                                               "error", "event_id"))
    got = sorted((r.batch_id, r.level, r.message, r.record_count, r.message_id) for r in log.collect())
    assert got == [(5, "INFO", "Received batch.", 0, None),
                   (6, "ERROR", "Failed to process record.", None, "b"),
                   (6, "INFO", "Received batch.", 2, None),
                   (6, "INFO", "Stored ingested event in S3.", None, "a")]
    stored = [r for r in log.collect() if r.message_id == "a"][0]
    assert stored.s3_key.startswith("raw/messages/date=20260517/msg_20260517T120000Z_")


def test_midnight_starts_a_new_day_without_a_fraction(spark):
    times = [dt.datetime(2026, 5, 17, 23, 59, 59, 999999), dt.datetime(2026, 5, 18)]
    rows = [_batch(i, [{"messageId": f"m{i}", "body": "{}"}], at=t) for i, t in enumerate(times)]
    out = ing.outcomes(ing.explode_batches(spark.createDataFrame(rows, INBOUND_BATCHES)), clock=F.col("received_at"))
    got = sorted((r.date, r.ingestion_ts) for r in out.collect())
    assert got == [("20260517", "2026-05-17T23:59:59.999999+00:00"), ("20260518", "2026-05-18T00:00:00+00:00")]

"""Payload fields keep the text of their values. Every line is made up for the test."""

import json

from pyspark.sql import functions as F

from msglake.sources.raw import parse_raw_lines

NUMBERS = ["123456789012345678901234567890123456789012", "1.50", "1e2", "-0.0", "10E+2", "42", "9223372036854775808",
           "0.10000000000000000000000000000000000000000001"]


def test_field_texts_keep_every_digit(spark):
    long_text = 'quote \\" and 1.50 \\n ' * 5000  # escapes of a long string, as they stand in JSON
    lines = [f'{{"event_id": {n}, "payload": {{"mensagem": "{long_text}", "id" : {n}, "autor": [ {n}, {{"a": {n}}} ]}}}}' for n in NUMBERS]
    rows = parse_raw_lines(spark.createDataFrame([(v, "20260510") for v in lines], "line string, date string")).select(
        "line", "event_id", F.col("payload.*")).collect()
    assert len(rows) == len(lines)
    for r in rows:
        # The standard parser, told to leave numbers as they are written.
        want = json.loads(r.line, parse_float=str, parse_int=str)
        number = want["event_id"]
        assert (r.event_id, r.id, r.mensagem) == (number, number, want["payload"]["mensagem"])
        assert r.autor == f'[{number},{{"a":{number}}}]'

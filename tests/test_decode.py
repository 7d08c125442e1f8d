"""Payload decoding: one row per message, each field typed or NULL on its own."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.functions.decode import parse_payload
from eventlake.operators.bronze import decode
from eventlake.schemas import LISTEN_EVENTS, TOPIC_MESSAGE, struct
from tests.plans import plan_text

AB = struct("a BIGINT, b STRING")


def _parse(spark, payloads, schema: StructType = AB):
    df = spark.createDataFrame([(p,) for p in payloads], "v string")
    return [tuple(r.j) if r.j is not None else None for r in df.select(parse_payload("v", schema).alias("j")).collect()]


def test_fields_match_by_exact_name_and_type(spark):
    got = _parse(
        spark,
        [
            '{"a":1,"b":"x","z":9}',
            '{"b":"x"}',
            '{"A":1,"b":"x"}',
            '{"a":"","b":"x"}',
            '{"a":"7","b":"x"}',
            '{"a":1.5,"b":12}',
        ],
    )
    assert got == [(1, "x"), (None, "x"), (None, "x"), (None, "x"), (None, "x"), (None, "12")]


def test_unreadable_payloads_give_all_null(spark):
    got = _parse(spark, ["not json", '{"a":1,"b":', '[{"a":1}]', "", None])
    assert all(r is None or r == (None, None) for r in got)


def test_text_after_the_object_makes_a_payload_unreadable(spark):
    # Made-up payloads that close the array they are read in, one of them with a mark of its own.
    tails = ["]", "] text", "],[{\"a\":2}", ",{\"a\":2}", " x", ",{\"__end\":1}]"]
    got = _parse(spark, ['{"a":1}' + t for t in tails])
    assert all(r is None or r == (None, None) for r in got)
    assert _parse(spark, [' {"a":1,"b":"],[{"} ']) == [(1, "],[{")]


def test_booleans_numbers_and_escapes(spark):
    schema = struct("ts BIGINT, success BOOLEAN, duration DOUBLE, song STRING")
    got = _parse(
        spark,
        [
            '{"ts":"1735516800000","success":"true","duration":"251.52","song":"Ma\\u00f1ana"}',
            '{"ts":1735516800000,"success":true,"duration":251,"song":true}',
        ],
        schema,
    )
    assert got == [(None, None, None, "Mañana"), (1735516800000, True, 251.0, "true")]


def test_decode_keeps_every_message(spark):
    # Made-up broker messages, including a NULL, an empty, a truncated and a
    # non-UTF-8 payload.
    payloads = [
        b'{"artist":"A","song":"S","duration":200.5,"ts":1735516800000,"userId":7,"level":"free"}',
        b'{"artist":"A","song":"S","duration":200.5,"ts":1735516800000,"userId":7,"level":"free"}',
        None,
        b"",
        b'{"artist":"A","so',
        b'{"song":"caf\xe9","userId":8}',
        b'{"UserId":9,"song":"x"}',
    ]
    rows = [(None, p, "listen_events", 0, i, None, 0) for i, p in enumerate(payloads)]
    raw = spark.createDataFrame(rows, TOPIC_MESSAGE)
    bronze = decode(raw, "listen_events")
    assert bronze.columns == LISTEN_EVENTS.fieldNames()
    got = bronze.select("song", "userId", "duration").collect()
    assert len(got) == len(payloads)
    assert [tuple(r) for r in got[:2]] == [("S", 7, 200.5), ("S", 7, 200.5)]
    assert all(tuple(r) == (None, None, None) for r in got[2:5])
    assert got[5].userId == 8
    assert got[6].userId is None and got[6].song == "x"


def test_decode_is_a_projection_without_shuffle(spark):
    raw = spark.createDataFrame([], TOPIC_MESSAGE)
    plan = plan_text(decode(raw.filter(F.col("topic") == "listen_events"), "listen_events"))
    assert "Exchange" not in plan


def test_fractions_in_text_fields_take_the_readers_rendering(spark):
    got = _parse(spark, ['{"b":1.50}', '{"b":10000000.0}', '{"b":-0}'])
    assert got == [(None, "1.5"), (None, "1.0E7"), (None, "0")]


def test_text_that_is_not_json_gives_all_null(spark):
    # Made-up payloads that a lenient reader accepts.
    schema = struct("d DOUBLE, n BIGINT")
    assert _parse(spark, ['{"d":"NaN","n":1}', '{"d":"Infinity","n":1}'], schema) == [(None, 1), (None, 1)]
    lenient = ['{"d":NaN,"n":1}', "{'n':1}", '{"n":1} trailing', '{"n":1}{"n":2}', '{"n":1},{"n":2}']
    assert all(r is None or r == (None, None) for r in _parse(spark, lenient, schema))

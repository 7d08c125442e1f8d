"""Feed validation counts, checked against a brute-force count over hand-labelled messages."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from eventlake.operators.quality import count_repeats, log_quality, topic_payload_quality
from eventlake.schemas import TOPIC_MESSAGE
from tests.plans import plan_text

# Made-up messages: (topic, partition, offset, key, value, unparsed, no_user).
MESSAGES = [
    ("auth_events", 0, 1, b"7", b'{"ts":1,"userId":7,"success":true}', False, False),
    ("auth_events", 0, 2, b"7", b'{"ts":1,"userId":7,"success":true}', False, False),
    ("auth_events", 0, 3, b"7", b'{"ts":1,"userId":7,"success":true}', False, False),
    ("auth_events", 1, 1, b"7", b'{"ts":1,"userId":7,"success":true}', False, False),
    ("auth_events", 0, 4, b"8", b'{"ts":1,"userId":7,"success":true}', False, False),
    ("auth_events", 0, 5, None, None, True, True),
    ("auth_events", 0, 6, None, None, True, True),
    ("auth_events", 0, 7, None, b"", True, True),
    ("auth_events", 0, 8, None, b"not json", True, True),
    ("auth_events", 0, 9, None, b"[1,2]", True, True),
    ("auth_events", 0, 10, None, b'{"artist":"only a listen field"}', True, True),
    ("auth_events", 0, 11, b"9", b'{"userId":"9","level":"free"}', False, True),
    ("auth_events", 0, 12, b"9", b'{"UserId":9,"level":"free"}', False, True),
    ("listen_events", 0, 1, None, b'{"artist":"only a listen field"}', False, True),
    ("listen_events", 0, 2, b"5", b'{"song":"s","userId":5}', False, False),
    ("listen_events", 2, 9, b"5", b'{"song":"s","userId":5}', False, False),
    ("listen_events", 2, 3, b"5", b'{"song":"s","userId":5}', False, False),
    ("page_view_events", 0, 1, b"5", b'{"ts":1,"userId":5,"page":"Home"}', False, False),
    ("status_change_events", 0, 1, b"5", b'{"ts":1,"userId":5,"level":"paid"}', False, False),
]


def brute_force():
    out = defaultdict(lambda: [0, 0, 0, 0])
    for topic, part, off, key, value, unparsed, no_user in MESSAGES:
        row = out[topic]
        row[0] += 1
        row[1] += unparsed
        row[2] += no_user
        row[3] += any(
            t == topic and p == part and o < off and k == key and v == value
            for t, p, o, k, v, *_ in MESSAGES
        )
    return {t: tuple(v) for t, v in out.items()}


def test_counts_match_brute_force(spark):
    rows = [(k, v, t, p, o, None, 0) for t, p, o, k, v, *_ in MESSAGES]
    feed = spark.createDataFrame(rows, TOPIC_MESSAGE).repartition(3)
    got = {r.topic: (r.messages, r.unparsed, r.no_user, r.repeated) for r in topic_payload_quality(feed).collect()}
    assert got == brute_force()
    assert got["auth_events"][3] == 3
    assert got["listen_events"][3] == 1


def test_counts_on_the_feed_match_brute_force(spark, data_root):
    import pyarrow.parquet as pq

    from eventlake.jobs.activity import topic_payload_quality as job
    from eventlake.schemas import TOPICS
    from tests.test_bronze_ingest import brute_force_decode

    for folder in ["sf0.01", "odd"]:
        tables = f"{data_root}/{folder}"
        feed = pq.read_table(f"{tables}/topic_messages.parquet").to_pylist()
        seen = defaultdict(list)
        for m in feed:
            seen[(m["topic"], m["partition"], m["key"], m["value"])].append(m["offset"])
        want = defaultdict(lambda: [0, 0, 0, 0])
        for m in feed:
            schema = TOPICS[m["topic"]]
            decoded = dict(zip(schema.fieldNames(), brute_force_decode(m["value"], schema)))
            row = want[m["topic"]]
            row[0] += 1
            row[1] += all(v is None for v in decoded.values())
            row[2] += decoded["userId"] is None
            row[3] += min(seen[(m["topic"], m["partition"], m["key"], m["value"])]) < m["offset"]
        got = {r.topic: [r.messages, r.unparsed, r.no_user, r.repeated] for r in job(spark, tables).collect()}
        assert got == dict(want), folder


def test_ingest_lag_matches_brute_force(spark, data_root):
    import datetime as dt

    import pyarrow.parquet as pq

    from eventlake.jobs.activity import ingest_lag
    from eventlake.schemas import TOPICS
    from tests.test_bronze_ingest import brute_force_decode

    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    for folder in ["sf0.01", "odd"]:
        tables = f"{data_root}/{folder}"
        want = defaultdict(int)
        for m in pq.read_table(f"{tables}/topic_messages.parquet").to_pylist():
            schema = TOPICS[m["topic"]]
            ts = dict(zip(schema.fieldNames(), brute_force_decode(m["value"], schema)))["ts"]
            broker = (m["timestamp"] - epoch) // dt.timedelta(milliseconds=1)
            if ts is None or not -9223372036854 <= ts // 1000 <= 9223372036854:
                bucket = "no event time"
            elif broker - ts < 0:
                bucket = "before event"
            elif broker - ts < 60_000:
                bucket = "under 1 minute"
            elif broker - ts < 3_600_000:
                bucket = "under 1 hour"
            elif broker - ts < 86_400_000:
                bucket = "under 1 day"
            else:
                bucket = "1 day or more"
            want[(m["topic"], bucket)] += 1
        got = {(r.topic, r.lag): r.messages for r in ingest_lag(spark, tables).collect()}
        assert got == dict(want), folder


def test_each_payload_is_parsed_once(spark):
    feed = spark.createDataFrame([], TOPIC_MESSAGE)
    plan = topic_payload_quality(feed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_copies_are_counted_before_the_shuffle(spark):
    rows = spark.range(30_000).select(F.lit("log").alias("log"), F.when(F.col("id") < 10_000, -1).otherwise(F.col("id")).alias("x"))
    counted = count_repeats(rows, ["log"], ["x"])
    assert counted.first().repeated == 9_999
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan[plan.rindex("Exchange") :]


def test_exact_repeats_are_counted_without_holding_whole_rows(spark):
    # Made-up rows that only look alike: a separator inside a text, a NULL beside its stand-in, and equal zeros.
    rows = [("a\0b", "c", 1.0), ("a", "b\0c", 1.0), (None, "\1", 1.0), ("\1", None, 1.0), ("z", "z", 0.0), ("z", "z", -0.0), (None, None, None), (None, None, None)]
    log = spark.createDataFrame([(1, 1, 1, "free", *row) for row in rows], "userId bigint, sessionId bigint, ts bigint, level string, song string, artist string, duration double")
    figures = log_quality({"plays": log})
    assert figures.first()["rows"] == 8 and figures.first()["repeated"] == 2
    keys = [line for line in plan_text(figures).splitlines() if line.startswith("Keys") and "__row" in line]
    assert keys and not any("song" in line for line in keys)

"""A dozen hand-made events that exercise each semantic rule of silver and gold."""

from __future__ import annotations

import datetime as dt

import pytest

from eventlake.functions.time import event_time
from eventlake.operators import activity, dashboards, gold, silver
from eventlake.schemas import AUTH_EVENTS, LISTEN_EVENTS, PAGE_VIEW_EVENTS

from pyspark.sql import functions as F

T = 1735516800000  # Monday 2024-12-30 00:00:00 UTC, in ISO week 1 of 2025
D = 86400000


AUTH_EVENTS_TYPES = [(f.name, f.dataType.simpleString()) for f in AUTH_EVENTS.fields]


def _rows(schema, rows):
    names = schema.fieldNames()
    return [tuple(r.get(n) for n in names) for r in rows]


@pytest.fixture(scope="module")
def logs(spark):
    # Made-up events for the test, each row exercising one rule.
    auth = [
        dict(ts=T, userId=1, sessionId=10, level="free", success=True, registration=T - D),
        dict(ts=T + 10 * D, userId=1, sessionId=11, level="paid", success=False, registration=T - D),
        dict(ts=T + 5000, userId=2, sessionId=20, level=None, success=True),
        dict(ts=T + 300, userId=None, sessionId=99, level="free", success=False),
    ]
    listen = [
        dict(ts=T + 100, userId=1, sessionId=10, level="free", song="X", artist="A", duration=100.0),
        dict(ts=T + 10 * D + 60000, userId=1, sessionId=11, level="paid", song="X", artist="B", duration=200.0),
        dict(ts=T + 7000, userId=3, sessionId=30, level="free", song="Y", artist="A", duration=300.0),
        dict(ts=T + 9000, userId=1, sessionId=None, level="free", song="X", artist="A", duration=110.0),
        dict(ts=T - 364 * D, userId=3, sessionId=31, level="free", song="Y", artist="A", duration=50.0),
    ]
    page = [
        dict(ts=T + 200, userId=1, sessionId=10, level="free", status=200),
        dict(ts=T + 20000, userId=2, sessionId=None, level=None, status=404),
        dict(ts=T + 30000, userId=None, sessionId=99, level="free", status=307),
    ]
    return {
        "auth": spark.createDataFrame(_rows(AUTH_EVENTS, auth), AUTH_EVENTS),
        "listen": spark.createDataFrame(_rows(LISTEN_EVENTS, listen), LISTEN_EVENTS),
        "page": spark.createDataFrame(_rows(PAGE_VIEW_EVENTS, page), PAGE_VIEW_EVENTS),
    }


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_user_dimension_keeps_first_level(logs):
    got = {(r.userId, r.level) for r in silver.dim_user(logs["auth"]).collect()}
    assert got == {(1, "free"), (2, None)}
    distinct = {(r.userId, r.level) for r in silver.dim_user_distinct(logs["auth"]).collect()}
    assert distinct == {(1, "free"), (1, "paid"), (2, None)}


def test_song_dimension(logs):
    assert rows(silver.dim_song(logs["listen"])) == sorted(
        [("X", "A", 100.0), ("X", "B", 200.0), ("Y", "A", 50.0)], key=repr
    )
    assert silver.dim_song_distinct(logs["listen"]).count() == 5


def test_time_dimensions(logs):
    assert silver.dim_time(logs["auth"], logs["listen"], logs["page"]).count() == 10
    assert silver.dim_time_all(logs["auth"], logs["listen"], logs["page"]).count() == 12


def _facts(logs):
    return (
        silver.fact_auth_events(logs["auth"]),
        silver.fact_listen_events(logs["listen"]),
        silver.fact_page_view_events(logs["page"]),
    )


def test_daily_counts_three_ways(logs):
    auth, listen, page = _facts(logs)
    time = silver.dim_time(logs["auth"], logs["listen"], logs["page"])
    time_all = silver.dim_time_all(logs["auth"], logs["listen"], logs["page"])
    base = [(1, 2025, 1, 9, 1), (3, 2024, 12, 30, 1), (3, 2024, 1, 1, 1)]

    def expect(shared_second_count):
        return sorted(base + [(1, 2024, 12, 30, shared_second_count)], key=repr)

    assert rows(gold.daily_user_listen_counts(listen, time)) == expect(3)
    assert rows(gold.daily_user_listen_counts_direct(listen)) == expect(2)
    assert rows(gold.daily_user_listen_counts_all(listen, time_all)) == expect(4)


def test_listen_marts(logs):
    auth, listen, page = _facts(logs)
    assert rows(gold.weekday_mean_listening_time(listen)) == [(1, 140.0), (2, 200.0)]
    assert rows(gold.top_songs_by_play_count(listen)) == [("X", 2), ("Y", 2)]
    users = silver.dim_user(logs["auth"])
    assert rows(gold.free_vs_paid_users_comparison(listen, users)) == [("free", 3)]
    distinct = silver.dim_user_distinct(logs["auth"])
    assert rows(gold.free_vs_paid_users_comparison_distinct(listen, distinct)) == [("free", 3), ("paid", 3)]


def test_login_marts(logs):
    auth, listen, page = _facts(logs)
    users = silver.dim_user(logs["auth"])
    assert rows(gold.mean_session_time(auth)) == [(1, 0.5), (2, 1.0)]
    assert rows(gold.conversion_rates(auth)) == [(1, 1, 1, 0.5), (2, 0, 0, None)]
    assert rows(gold.event_status_grouping(page)) == [(200, 1), (404, 0)]
    assert rows(gold.new_user_week1_behavior(auth, users)) == [(1, 2)]


def test_behaviour_metrics(logs):
    users = silver.dim_user(logs["auth"])
    assert rows(activity.first_week_activity(logs["auth"], users)) == [(1, 1)]
    assert rows(activity.upgraded_users(logs["auth"])) == [(1, T + 10 * D)]
    assert rows(activity.session_duration(logs["auth"], logs["listen"], logs["page"])) == [
        (1, 2, 30.1),
        (2, 1, 0.0),
        (3, 2, 0.0),
    ]
    assert rows(activity.listeners_by_level(logs["listen"])) == [("free", 2), ("paid", 1)]


def test_dashboards(logs):
    auth, listen, page = _facts(logs)
    time = silver.dim_time(logs["auth"], logs["listen"], logs["page"])
    series = [tuple(r) for r in dashboards.daily_listens_series(gold.daily_user_listen_counts(listen, time)).collect()]
    assert series == [
        (1, dt.date(2024, 12, 30), 3),
        (1, dt.date(2025, 1, 9), 1),
        (3, dt.date(2024, 1, 1), 1),
        (3, dt.date(2024, 12, 30), 1),
    ]
    days = [tuple(r) for r in dashboards.listening_time_by_day_of_week(listen).collect()]
    # 2024-12-30 and 2024-01-01 are Mondays; 2025-01-09 is a Thursday.
    assert days == [(1, 140.0), (4, 200.0)]


def test_top_songs_ties_and_null_title(spark):
    counts = spark.createDataFrame(
        [("b", 5), (None, 5), ("a", 5), ("z", 9)] + [(f"s{i:02d}", 1) for i in range(20)],
        "song string, play_count bigint",
    )
    got = [tuple(r) for r in dashboards.top_songs(counts, 10).collect()]
    assert got[:4] == [("z", 9), ("a", 5), ("b", 5), (None, 5)]
    assert len(got) == 10


def test_calendar_parts_ignore_session_time_zone(spark, logs):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {
            (r.ts, r.year, r.month, r.day, r.hour, r.minute)
            for r in silver.dim_time(logs["auth"], logs["listen"], logs["page"]).collect()
        }
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (T, 2024, 12, 30, 0, 0) in got
    assert (T + 10 * D + 60000, 2025, 1, 9, 0, 1) in got


def test_format_epoch_is_utc_text(spark):
    from eventlake.functions.time import format_epoch

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(T // 1000 + 3661,), (59,), (None,)], "s bigint")
        got = [r[0] for r in df.select(format_epoch("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == ["2024-12-30 01:01:01", "1970-01-01 00:00:59", None]


def test_out_of_range_time_gives_null_not_a_failure(spark):
    rows = [(10**18, 1, 5, "free", True), (-(10**18), 1, 5, "free", True), (T, 1, 5, "free", True)]
    auth = spark.createDataFrame(
        [dict(ts=t, userId=u, sessionId=s, level=lv, success=ok, registration=-(2**63) + 1) for t, u, s, lv, ok in rows],
        "ts bigint, userId bigint, sessionId bigint, level string, success boolean, registration bigint",
    )
    full = auth.select(*[F.col(c) if c in auth.columns else F.lit(None).cast(t).alias(c) for c, t in AUTH_EVENTS_TYPES])
    facts = silver.fact_auth_events(full).collect()
    assert sorted(r.ts_ts is None for r in facts) == [False, True, True]
    assert silver.dim_time(full, full.limit(0), full.limit(0)).count() == 3
    # Time differences that overflow a 64-bit integer drop the pair instead of failing.
    assert activity.first_week_activity(full, silver.dim_user(full)).count() == 0
    assert gold.new_user_week1_behavior(silver.fact_auth_events(full), silver.dim_user(full)).count() == 0


def test_times_sent_in_microseconds_keep_their_place(spark):
    micros = 1_700_000_000_123_456
    plays = spark.createDataFrame([(micros, 1, 5)], "ts bigint, userId bigint, sessionId bigint")
    facts = plays.withColumn("ts_ts", event_time("ts"))
    assert facts.select(F.unix_seconds("ts_ts")).first()[0] == micros // 1000
    days = gold.daily_user_listen_counts(facts, facts.select("ts", "ts_ts")).collect()
    assert [(r.userId, r.year, r.listen_count) for r in days] == [(1, 55840, 1)]

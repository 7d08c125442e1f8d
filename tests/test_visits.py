"""Visits from streams: late and repeated events, restarts, and the timer of a live run, on made-up events."""

from __future__ import annotations

import random
import time
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame

from eventlake.lake import Lake
from eventlake.streaming.reconcile import daily_matches, paired, start_matching, unmatched_events
from eventlake.streaming.visits import COUNTS, PARTS, QUIET_MS, distinct_events, read_visits, start_visits

EVENT = "userId bigint, ts bigint, sessionId bigint"
DAY = 86_400_000


def arrive(spark, folder: str, events: dict[str, list]) -> None:
    for log, rows in events.items():
        spark.createDataFrame(rows, EVENT).coalesce(1).write.mode("append").parquet(f"{folder}/{log}")


def streams(spark, folder: str) -> dict[str, DataFrame]:
    return {log: spark.readStream.schema(EVENT).parquet(f"{folder}/{log}") for log in COUNTS}


def expected(events: dict[str, list], quiet_ms: int) -> list[tuple]:
    seen = sorted((user, ts, log) for log, rows in events.items() for user, ts, _ in set(rows) if user is not None and ts is not None)
    visits: list[list] = []
    for user, ts, log in seen:
        if not visits or visits[-1][0] != user or ts - visits[-1][2] > quiet_ms:
            visits.append([user, ts, ts, 0, 0, 0])
        visits[-1][2] = ts
        visits[-1][3 + list(COUNTS).index(log)] += 1
    return sorted(map(tuple, visits))


def test_late_events_and_a_restart_change_nothing(spark, scratch):
    rng = random.Random(11)
    event = lambda: (rng.choice([1, 2, 3, None]), rng.choice([None, 1400 * DAY + rng.randrange(0, 2 * DAY, QUIET_MS // 2)]), rng.randrange(3))
    events = {log: [event() for _ in range(120)] for log in COUNTS}
    lake = Lake(scratch)
    for first, last in ((0, 70), (60, 120), (0, 10)):  # the second part comes late in the same days and repeats rows
        arrive(spark, f"{scratch}/in", {log: rows[first:last] for log, rows in events.items()})
        start_visits(streams(spark, f"{scratch}/in"), lake, available_now=True, state_partitions=2).awaitTermination(120)
    got = read_visits(spark, lake).select("userId", "started_at", "ended_at", *COUNTS.values())
    assert sorted(map(tuple, got.collect())) == expected(events, QUIET_MS)


def test_many_users_share_a_few_states(spark, scratch):
    rng = random.Random(13)
    events = {log: [(rng.randrange(900), 1400 * DAY + rng.randrange(DAY), i) for i in range(1500)] for log in COUNTS}
    arrive(spark, f"{scratch}/in", events)
    states = distinct_events([spark.createDataFrame(rows, EVENT) for rows in events.values()]).select("part", "day").distinct()
    assert states.count() <= PARTS
    lake = Lake(scratch)
    start_visits(streams(spark, f"{scratch}/in"), lake, available_now=True, state_partitions=2).awaitTermination(120)
    got = read_visits(spark, lake).select("userId", "started_at", "ended_at", *COUNTS.values())
    assert sorted(map(tuple, got.collect())) == expected(events, QUIET_MS)


def test_a_live_run_reports_a_visit_after_the_quiet_period(spark, scratch):
    lake, quiet_ms = Lake(scratch), 4000
    arrive(spark, f"{scratch}/in", {log: [(7, 1400 * DAY + i, i)] for i, log in enumerate(COUNTS)})
    query = start_visits(streams(spark, f"{scratch}/in"), lake, quiet_ms, state_partitions=1)
    try:
        found, deadline = [], time.monotonic() + 90
        while not found and time.monotonic() < deadline:
            time.sleep(1)
            if query.recentProgress:
                try:
                    found = read_visits(spark, lake, quiet_ms).collect()
                except Exception as missing:  # the table begins with the first finished batch
                    assert "PATH_NOT_FOUND" in str(missing)
        assert [tuple(r) for r in found] == [(7, 1400 * DAY, 1400 * DAY + 2, 1, 1, 1)]
    finally:
        query.stop()


def test_partners_that_come_in_different_runs_are_matched(spark, scratch):
    rng = random.Random(12)
    event = lambda: (rng.choice([1, 2, None]), rng.choice([None, 1400 * DAY + rng.randrange(0, 30_000, 400)]), rng.randrange(9), rng.choice(["NextSong", "NextSong", "Home"]))
    logs = {log: [event() for _ in range(90)] for log in ("listen_events", "page_view_events")}
    lake, schema = Lake(scratch), f"{EVENT}, page string"
    for parts in ((0, 50, 0, 10), (40, 90, 5, 60), (0, 5, 60, 90)):
        for i, (log, rows) in enumerate(logs.items()):
            spark.createDataFrame(rows[parts[2 * i] : parts[2 * i + 1]], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in/{log}")
        source = [spark.readStream.schema(schema).parquet(f"{scratch}/in/{log}") for log in logs]
        start_matching(*source, lake, available_now=True, state_partitions=2).awaitTermination(120)
    plays, requests = (Counter((u, t // 1000) for u, t, _, page in set(rows) if u and t and (page == "NextSong" or log == "listen_events")) for log, rows in logs.items())
    assert [tuple(r)[1:] for r in daily_matches(spark, lake).collect()] == [((plays & requests).total(), (plays - requests).total(), (requests - plays).total())]
    left = {(r["userId"], r["second"]): (r["plays_only"], r["requests_only"]) for r in unmatched_events(spark, lake).collect()}
    assert left == {k: ((plays - requests)[k], (requests - plays)[k]) for k in (plays - requests) + (requests - plays)}


def test_partners_belong_to_one_user():
    events = np.array([[1, 5, 1, 0], [2, 5, 0, 1], [1, 5, 0, 1], [2, 6, 1, 0]])  # user, second, plays, requests
    left, pairs = paired(events)
    assert pairs == 1 and left.tolist() == [[2, 5, 0, 1], [2, 6, 1, 0]]

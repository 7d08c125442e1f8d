"""Frequent page paths and distinct users by range, on made-up events."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from eventlake.operators import active_users, paths

DAY = 86_400_000


def test_frequent_paths_equal_counting_every_path(spark):
    rng = random.Random(13)
    rows = [(s % 7, s, (1400 + s % 3 + i // 6) * DAY + i * 1000, i, rng.choice("AAABBCD")) for s in range(40) for i in range(rng.randrange(12))]
    rows += [(1, None, 1400 * DAY, 0, "A"), (1, 1, None, 0, "A"), (1, 1, 1400 * DAY, 0, None), *rows[:20]]
    views = spark.createDataFrame(rows, "userId bigint, sessionId bigint, ts bigint, itemInSession bigint, page string")
    sessions = defaultdict(list)
    for user, session, _, _, page in sorted(r for r in set(rows) if None not in r):
        if not sessions[user, session] or sessions[user, session][-1] != page:
            sessions[user, session].append(page)
    having = defaultdict(set)
    for key, steps in sessions.items():
        for i in range(len(steps)):
            for j in range(i + 2, len(steps) + 1):
                having[tuple(steps[i:j])].add(key)
    for percent in (4, 20):
        got = {tuple(r["path"]): r["sessions"] for r in paths.frequent_page_paths(views, percent).collect()}
        assert got == {p: len(own) for p, own in having.items() if len(own) * 100 >= percent * len(sessions)}
    assert paths.frequent_page_paths(views.limit(0)).count() == 0


def test_users_of_a_range_count_once(spark):
    rng = random.Random(14)
    rows = [(rng.randrange(30_000), (1400 + rng.choice([0, 1, 2, 5, 9, 30])) * DAY + rng.randrange(DAY)) for _ in range(60_000)]
    logs = [spark.createDataFrame(part, "userId bigint, ts bigint") for part in (rows[:40_000] + [(None, 5), (5, None)], rows[30_000:])]
    summaries = active_users.daily_summaries(*logs)
    exact = lambda first, last: len({u for u, t in rows if first <= t // DAY <= last})
    got = {(r["date"] - dt.date(1970, 1, 1)).days: (r["active_7d"], r["active_28d"]) for r in active_users.rolling_active_users(summaries).collect()}
    assert got.keys() == {t // DAY for _, t in rows}
    for day, (week, month) in got.items():
        assert abs(week / exact(day - 6, day) - 1) < 0.05 and abs(month / exact(day - 27, day) - 1) < 0.05
    assert abs(active_users.users_between(summaries, "1973-11-02", "1973-11-03").first()[0] / exact(1401, 1402) - 1) < 0.05

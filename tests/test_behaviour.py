"""Bots, paths, periods and compaction on small made-up events."""

from __future__ import annotations

from eventlake.lake import Lake
from eventlake.operators import behaviour
from eventlake.plans.compaction import compact_log

DAY = 86_400_000
PLAYS = "userId bigint, song string, artist string"


def test_a_bot_is_listed_and_a_busy_user_is_not(spark):
    ordinary = [(user, f"song {i}", "a") for user in range(1, 8) for i in range(10)]
    busy = [(8, f"song {i}", "a") for i in range(900)]
    bot = [(9, f"song {i % 4000}", "a") for i in range(6000)]
    fan = [(10, "song 1", "a")] * 40
    plays = spark.createDataFrame(ordinary + busy + bot + fan, PLAYS)
    views = spark.createDataFrame([(1,), (11,)], "userId bigint")
    found = {r.userId: (r.plays, r.page_views, r.many_plays, r.many_page_views, r.repeats_song) for r in behaviour.bot_accounts(plays, views).collect()}
    assert found == {9: (6000, 0, True, False, False), 10: (40, 0, False, False, True)}
    assert behaviour.bot_accounts(plays.limit(0), views.limit(0)).count() == 0


def test_a_session_over_several_days_is_one_path(spark):
    rows = [(1, 1, 1400 * DAY, 1, "Home"), (1, 1, 1400 * DAY, 1, "Home"), (1, 1, 1400 * DAY + 5, 2, "Help"), (1, 1, 1403 * DAY, 3, "Home"), (1, 2, 1403 * DAY, 3, "Help")]
    views = spark.createDataFrame(rows, "userId bigint, sessionId bigint, ts bigint, itemInSession bigint, page string")
    got = {(r.page, r.next_page): (r.transitions, r.share) for r in behaviour.page_transitions(views).collect()}
    assert got == {("Home", "Help"): (1, 0.5), ("Help", "Home"): (1, 0.5), ("Home", None): (1, 0.5), ("Help", None): (1, 0.5)}


def test_periods_alternate_and_leave_no_gap(spark):
    events = [(1400, "free"), (1401, " FREE "), (1405, "paid"), (1405, "free"), (1406, "Paid"), (1410, "free"), (1411, "trial")]
    log = spark.createDataFrame([(7, day * DAY, level) for day, level in events], "userId bigint, ts bigint, level string")
    got = sorted((r.valid_from // DAY, r.level, r.valid_to and r.valid_to // DAY) for r in behaviour.subscription_periods(log, log).collect())
    assert got == [(1400, "free", 1406), (1406, "paid", 1410), (1410, "free", None)]


def test_compaction_keeps_rows_in_few_files(spark, scratch):
    log = spark.createDataFrame([(i % 3 * DAY if i % 4 else None, i % 5) for i in range(300)], "ts bigint, userId bigint").repartition(40)
    log.write.parquet(f"{scratch}/many")
    many = spark.read.parquet(f"{scratch}/many")
    stored = compact_log(many, Lake(scratch).bronze("few"))
    assert stored.select("ts", "userId").exceptAll(log).count() == 0 and stored.count() == 300
    assert len(stored.inputFiles()) == 4 < len(many.inputFiles())

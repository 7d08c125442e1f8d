"""Related songs, levels in force, ratings and load on small made-up plays."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from eventlake.operators import asof, concurrency, related
from tests.plans import shuffled_bytes

DAY = 86_400_000
PLAYS = "userId bigint, sessionId bigint, song string, artist string"


def closest(rows, k):
    """The k best partners of every song, from all pairs."""
    sessions = {}
    for user, session, song, artist in rows:
        if None not in (user, session, song, artist):
            sessions.setdefault((song, artist), set()).add((user, session))
    for name, own in sessions.items():
        found = [(-len(own & s) / len(own | s), -len(own & s), other) for other, s in sessions.items() if other != name and own & s]
        yield from ((*name, i + 1, *other, -shared, -similarity) for i, (similarity, shared, other) in enumerate(sorted(found)[:k]))


@pytest.mark.parametrize("large_session", [3, 8, 1000])
def test_related_songs_equal_all_pairs(spark, large_session):
    rng = random.Random(large_session)
    songs = [(f"s{i % 31}", f"a{i % 2}") for i in range(60)]
    rows = [(s % 5, s, *rng.choice(songs[: rng.choice([8, 60])])) for s in range(25) for _ in range(rng.randrange(1, 14))]
    rows += [(9, s, *song) for s in (100, 101) for song in songs[s % 2 * 10 :]] + [(9, 102, f"only {i}", "bot") for i in range(30)]
    rows += [(1, None, "s1", "a1"), (None, 3, "s1", "a1"), (1, 3, None, "a1"), (1, 3, "s1", None), (8, 200, "alone", "x")]
    got = related.related_songs(spark.createDataFrame(rows, PLAYS), k=4, large_session=large_session).collect()
    assert sorted(map(tuple, got)) == sorted(closest(rows, 4))


def some_plays(seed):
    rng = random.Random(seed)
    songs = [(f"s{i % 23}", f"a{i % 2}") for i in range(46)]
    rows = [(s % 6, s, *rng.choice(songs[: rng.choice([5, 46])])) for s in range(30) for _ in range(rng.randrange(1, 12))]
    return rows + rows[:20] + [(2, None, "s1", "a1"), (3, None, "unknown", "x"), (None, 3, "s1", "a1"), (1, 3, None, "a1"), (1, 3, "s1", None)]


@pytest.mark.parametrize("common_song", [1, 6])
def test_common_songs_are_divided_without_loss(spark, common_song):
    rows = some_plays(common_song)
    got = related.related_songs(spark.createDataFrame(rows, PLAYS), k=4, common_song=common_song).collect()
    assert sorted(map(tuple, got)) == sorted(closest(rows, 4))


@pytest.mark.parametrize("large_session", [5, 1000])
def test_recommended_songs_equal_all_sums(spark, large_session):
    rows = some_plays(large_session)
    heard, partners, want = {}, {}, []
    for user, _, *song in rows:
        if None not in (user, *song):
            heard.setdefault(user, set()).add(tuple(song))
    for song, artist, _, other, by, _, similarity in closest(rows, 3):
        partners.setdefault((song, artist), []).append(((other, by), similarity))
    for user, own in heard.items():
        scores = {}
        for other, similarity in (x for song in own for x in partners.get(song, [])):
            scores[other] = scores.get(other, 0) + similarity
        best = sorted((-round(score, 9), other) for other, score in scores.items() if other not in own)[:4]
        want += [(user, i + 1, *other, -score) for i, (score, other) in enumerate(best)]
    got = related.recommended_songs(spark.createDataFrame(rows, PLAYS), k=4, related=3, large_session=large_session).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_pairs_of_songs_are_not_shuffled_one_by_one(spark):
    rng = random.Random(5)
    rows = [(s, s, f"song {i}", "a") for s in range(40) for i in rng.sample(range(1000), 100)]
    got = related.related_songs(spark.createDataFrame(rows, PLAYS), k=2)
    assert len(got.collect()) == 2 * len({r[2] for r in rows})
    # 198,000 pairs, of which nearly all are different, take 48 bytes each.
    assert shuffled_bytes(got) < 3_000_000


def test_a_session_with_very_many_songs_is_not_paired_up(spark):
    bot = spark.range(60_000).select(F.lit(1).cast("bigint").alias("userId"), F.lit(1).cast("bigint").alias("sessionId"), F.format_string("song %06d", "id").alias("song"), F.lit("a").alias("artist"))
    got = related.related_songs(bot, k=3)
    assert got.count() == 180_000
    assert [r["related_song"] for r in got.where("song = 'song 000001'").orderBy("rank").collect()] == ["song 000000", "song 000002", "song 000003"]


def test_the_latest_change_counts_across_days(spark):
    rng = random.Random(8)
    changes = {(k, rng.randrange(0, 40 * DAY, DAY // 4)): f"v{i}" for i in range(60) for k in [rng.randrange(3)]}
    rows = [(rng.randrange(4), rng.choice([None, rng.randrange(0, 45 * DAY, DAY // 4)])) for _ in range(500)]
    got = asof.as_of(spark.createDataFrame(rows, "k int, ts bigint"), spark.createDataFrame([(*k, v) for k, v in changes.items()], "k int, ts bigint, v string"), ["k"], "v")

    def latest(key, ts):
        times = [t for k, t in changes if k == key and ts is not None and t <= ts]
        return changes[key, max(times)] if times else None

    order = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got.collect()), key=order) == sorted(((*r, latest(*r)) for r in rows), key=order)


def test_plays_running_at_once(spark):
    rng = random.Random(9)
    base = 1400 * DAY
    rows = [(base + rng.randrange(0, 3 * DAY, 30_000), rng.choice([0.5, 200.0, 4000.0, 90_000.0])) for _ in range(150)] + [(base + 6 * DAY, 0.001), (None, 5.0), (base, None), (base, float("nan")), (base, float("inf")), (base, 0.0)]
    plays = {r for r in rows if r[0] and r[1] and 0.001 <= r[1] < 1e9}
    at = sorted({t for t, _ in plays} | {t // DAY * DAY for t, _ in plays})
    running = [(t, sum(b <= t < b + int(d * 1000) for b, d in plays)) for t in at]
    want = {day: max((n, -t) for t, n in own) for day, own in groupby(running, lambda x: x[0] // DAY)}
    got = concurrency.peak_concurrent_plays(spark.createDataFrame(rows + rows[:9], "ts bigint, duration double")).collect()
    assert {r["peak_at"] // DAY: (r["peak_plays"], -r["peak_at"]) for r in got} == want

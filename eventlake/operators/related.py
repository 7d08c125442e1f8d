"""Songs that are played in the same sessions, exactly, and what that suggests to each user.

Two songs are as similar as the share of sessions with either that have both. Each song of an ordinary
session gets the list of that session's songs, so that the partners of a song are counted and compared where its lists
arrive, and only the few that can be among the best travel on. That would be quadratic for a bot's session with
a large part of the catalogue, so such sessions are kept apart, and each song keeps the set of them
it is in. Songs with equal sets and equally many sessions are one class: by those sessions alone they are equally
similar to any other song. Pairs of classes therefore stand for all pairs of their songs, and of each class only
its first few songs can be among the best. One such session has no more classes than different
numbers of sessions occur, so its pairs of classes are fewer than twice the plays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.sources.scratch import stored

SONG = ["song", "artist"]
SESSION = ["userId", "sessionId"]
#: Songs from which on a session counts as large. It lists up to half its square in pairs before that.
LARGE_SESSION = 1000
#: Sessions from which on a song counts as common, and the number of tasks that then share its partners.
COMMON_SONG, COMMON_SHARES = 1_000_000, 64
#: List entries that one task unfolds and counts.
TASK_ENTRIES = 2_000_000


def _similarity(shared: Column, n: Column, m: Column) -> Column:
    return shared / (n + m - shared)


def _best(rows: DataFrame, of: list[str], order: list[Column], k: int) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*of).orderBy(*order))).where(F.col("rank") <= k)


def _spread(rows: DataFrame, by: list[str], entries: int) -> DataFrame:
    """``rows`` partitioned by ``by`` so that a task unfolds few enough of their list ``entries`` to count them in memory."""
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, entries // TASK_ENTRIES), *by)


def _numbered(listen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The songs (song, artist, id, n: sessions), and (userId, sessionId, id) of what was played, each once.

    Ids count up by ``n``, then by name. Of the songs that share equally many sessions with another, those with the lowest ids
    are therefore its best partners.
    """
    plays = stored(listen.select(*SESSION, *SONG).dropna(subset=["userId", *SONG]).distinct(), "plays")
    songs = plays.groupBy(*SONG).agg(F.count("sessionId").alias("n")).orderBy("n", *SONG)
    songs = stored(songs.withColumn("place", F.monotonically_increasing_id()), "songs")
    # Numbers without gaps fit into an INT, which halves the lists of songs. The upper bits of a place are its partition.
    part = F.shiftright("place", 33).alias("part")
    before = F.sum("songs").over(Window.orderBy("part")) - F.col("songs")
    starts = songs.groupBy(part).agg(F.count(F.lit(1)).alias("songs")).select("part", before.alias("start"))
    number = (F.col("start") + F.col("place") - F.shiftleft("part", 33)).cast("int").alias("id")
    songs = stored(songs.select("*", part).join(F.broadcast(starts), "part").select(*SONG, number, "n"), "numbered-songs")
    return songs, stored(plays.join(songs.drop("n"), SONG).select(*SESSION, "id"), "played-songs")


def _shared_sessions(played: DataFrame, entries: int, common: int, k: int | None) -> DataFrame:
    """(id, other, shared) of all songs that share a session, both ways round; with ``k`` only those that can be among the ``k`` best.

    Songs with ids from ``common`` on are in so many sessions that their partners are divided among several tasks.
    """
    lists = played.groupBy(*SESSION).agg(F.sort_array(F.collect_list("id")).alias("songs")).where(F.size("songs") > 1)
    whole = F.col("id") < common
    lists = lists.select("songs", F.explode("songs").alias("id"))
    lists = lists.select("id", F.explode(F.when(whole, F.array("songs")).otherwise(F.transform("songs", lambda x: F.array(x)))).alias("others"))
    lists = lists.withColumn("share", F.when(whole, 0).otherwise(F.col("others")[0] % COMMON_SHARES))
    pairs = _spread(lists, ["id", "share"], entries).select("id", "share", F.explode("others").alias("other")).where("id != other")
    counts = pairs.groupBy("id", "share", "other").agg(F.count(F.lit(1)).alias("shared"))
    return (counts if k is None else _best(counts, ["id", "share", "shared"], [F.col("other")], k)).select("id", "other", "shared")


def _by_large_sessions(members: DataFrame, k: int) -> DataFrame:
    """(id, n, other, m, shared): each song's best partners by the large sessions alone.

    ``members`` has (id, n, sessions), the large sessions that a song is in. Of each class ``k + 1`` songs are enough, as one may
    be the song itself, and so are ``k + 1`` classes.
    """
    kind = ["sessions", "n"]
    by_id = Window.partitionBy(*kind).orderBy("id")
    heads = members.withColumn("at", F.row_number().over(by_id)).where(F.col("at") <= k + 1)
    classes = stored(heads.groupBy(*kind).agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("class", F.monotonically_increasing_id()), "song-classes")
    there = classes.select("class", F.explode("sessions").alias("session"))
    met = there.join(there.withColumnRenamed("class", "near"), "session").groupBy("class", "near").agg(F.count(F.lit(1)).alias("shared"))
    near = classes.select(F.col("class").alias("near"), F.col("n").alias("m"), F.col("ids").alias("others"))
    met = met.join(classes.select("class", "n"), "class").join(near, "near").withColumn("similarity", _similarity(F.col("shared"), F.col("n"), F.col("m")))
    best = _best(met, ["class"], [F.desc("similarity"), F.desc("shared"), F.col("others")[0]], k + 1)
    songs = _best(best.drop("rank").withColumn("other", F.explode("others")), ["class"], [F.desc("similarity"), F.desc("shared"), F.col("other")], k + 1)
    lists = stored(songs.groupBy("class").agg(F.collect_list(F.struct("other", "m", "shared")).alias("found")).join(classes, "class").select(*kind, "found"), "class-partners")
    return members.join(lists, kind).select("id", "n", F.explode("found").alias("x")).select("id", "n", "x.*").where("id != other")


def _ranked_pairs(listen: DataFrame, k: int, large_session: int, common_song: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The songs, what was played, and (id, rank, other, shared, similarity) of each song's ``k`` best partners."""
    songs, heard = _numbered(listen)
    played = heard.where("sessionId IS NOT NULL")
    sizes = played.groupBy(*SESSION).agg(F.count(F.lit(1)).alias("songs"))
    ordinary = F.when(F.col("songs") <= large_session, F.col("songs") * F.col("songs"))
    entries, largest = sizes.agg(F.coalesce(F.sum(ordinary), F.lit(0)), F.coalesce(F.max("songs"), F.lit(0))).first()
    common = songs.agg(F.count_if(F.col("n") < common_song)).first()[0]
    if largest <= large_session:
        pairs = _shared_sessions(played, entries, common, k)
    else:
        large = stored(sizes.where(F.col("songs") > large_session).select(*SESSION, F.monotonically_increasing_id().alias("session")), "large-sessions")
        pairs = _shared_sessions(played.join(large, SESSION, "left_anti"), entries, common, None)
        members = played.join(large, SESSION).groupBy("id").agg(F.sort_array(F.collect_list("session")).alias("sessions"))
        members = stored(members.join(songs.select("id", "n"), "id"), "songs-of-large-sessions")
        of = lambda key, name: members.select(F.col("id").alias(key), F.col("sessions").alias(name))
        also = F.coalesce(F.size(F.array_intersect("left_in", "right_in")), F.lit(0))
        pairs = pairs.join(of("id", "left_in"), "id", "left").join(of("other", "right_in"), "other", "left").select("id", "other", (F.col("shared") + F.when(F.col("left_in").isNotNull() & F.col("right_in").isNotNull(), also).otherwise(0)).alias("shared"))
        pairs = pairs.unionByName(_by_large_sessions(members, k).select("id", "other", "shared")).groupBy("id", "other").agg(F.max("shared").alias("shared"))
        pairs = _best(pairs, ["id", "shared"], [F.col("other")], k)
    pairs = pairs.select("id", "other", "shared").join(songs.select(F.col("id").alias("other"), F.col("n").alias("m")), "other").join(songs.select("id", "n"), "id")
    pairs = pairs.withColumn("similarity", _similarity(F.col("shared"), F.col("n"), F.col("m")))
    best = _best(pairs, ["id"], [F.desc("similarity"), F.desc("shared"), F.col("other")], k)
    return songs, heard, best.select("id", "rank", "other", "shared", "similarity")


def related_songs(listen: DataFrame, k: int = 10, large_session: int = LARGE_SESSION, common_song: int = COMMON_SONG) -> DataFrame:
    """For each song its ``k`` most similar ones by shared sessions, with rank, shared sessions and similarity.

    Plays without user, session, song or artist are left out. Ties rank by more shared sessions, then by name.
    """
    songs, _, best = _ranked_pairs(listen, k, large_session, common_song)
    own = songs.select("id", *SONG)
    other = songs.select(F.col("id").alias("other"), F.col("song").alias("related_song"), F.col("artist").alias("related_artist"))
    return best.join(own, "id").join(other, "other").select(*SONG, "rank", "related_song", "related_artist", F.col("shared").alias("shared_sessions"), "similarity")


def recommended_songs(listen: DataFrame, k: int = 10, related: int = 10, large_session: int = LARGE_SESSION, common_song: int = COMMON_SONG) -> DataFrame:
    """For each user the ``k`` songs not played yet that their songs' ``related`` partners speak for most.

    A song's score is the sum of the similarities with which the user's songs list it.
    """
    songs, heard, best = _ranked_pairs(listen, related, large_session, common_song)
    partners = best.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", "other", "similarity"))).alias("best"))
    partners = stored(partners.select("id", F.col("best.other").alias("others"), F.col("best.similarity").alias("similarities")), "related-songs")
    heard = stored(heard.select("userId", "id").distinct(), "heard-songs")
    # A song without partners is nobody's partner, so it needs no mark as played.
    lists = _spread(heard.join(partners, "id"), ["userId"], heard.count() * (related + 1))
    own = F.struct(F.col("id").alias("others"), F.lit(None).cast("double").alias("similarities"))
    listed = lists.select("userId", F.explode(F.array_append(F.arrays_zip("others", "similarities"), own)).alias("x")).select("userId", F.col("x.others").alias("id"), F.col("x.similarities").alias("similarity"))
    # Rounded, as the order of adding can change the last digits.
    scores = listed.groupBy("userId", "id").agg(F.round(F.sum("similarity"), 9).alias("score"), F.count_if(F.col("similarity").isNull()).alias("played"))
    place = F.rank().over(Window.partitionBy("userId").orderBy(F.desc("score")))
    top = scores.where("played = 0").withColumn("place", place).where(F.col("place") <= k)
    return _best(top.join(songs, "id"), ["userId"], [F.desc("score"), *map(F.col, SONG)], k).select("userId", "rank", *SONG, "score")

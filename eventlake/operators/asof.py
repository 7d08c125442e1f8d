"""What was in force when an event happened: the latest change at or before it, per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.behaviour import epoch_day, milliseconds, subscription_periods

SESSION = ["userId", "sessionId"]
RATINGS = {"thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "playlist_adds": "Add to Playlist"}


def as_of(rows: DataFrame, changes: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``rows`` with the column ``value`` of the latest row of ``changes`` with the same keys and a ``ts`` at or before theirs.

    ``changes`` has the keys, ``ts`` and ``value``, none of them NULL, and one row per keys and ``ts``. ``value`` is NULL where nothing
    changed before, or ``ts`` is NULL. Rows and changes are merged in time order, per key and day, so neither a key with
    many changes nor one with a large share of the rows costs more than its rows. What a day starts with comes from the key's
    earlier days.
    """
    keys = list(keys)
    by_day = [*keys, "__day"]
    # A row that comes with a change of the same time follows it.
    rows_then = rows.select("*", F.lit(True).alias("__is_row"))
    merged = changes.select(*keys, "ts", F.col(value).alias("__set"), F.lit(False).alias("__is_row")).unionByName(rows_then, allowMissingColumns=True)
    merged = merged.withColumn("__day", epoch_day("ts"))
    so_far = Window.partitionBy(*by_day).orderBy("ts", "__is_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = merged.withColumn("__now", F.last("__set", ignorenulls=True).over(so_far)).where("__is_row")
    last_of_day = F.max_by("__set", F.when(~F.col("__is_row"), F.col("ts")))
    before = Window.partitionBy(*keys).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = merged.groupBy(*by_day).agg(last_of_day.alias("__last")).select(*by_day, F.last("__last", ignorenulls=True).over(before).alias("__before"))
    return placed.join(days, by_day, "left").select(*rows.columns, F.when(F.col("ts").isNotNull(), F.coalesce("__now", "__before")).alias(value))


def plays_with_level(listen: DataFrame, *logs: DataFrame) -> DataFrame:
    """Every play of a known user with the subscription level in force at its time, as ``subscription_periods`` of ``logs`` has it."""
    plays = listen.where("userId IS NOT NULL").select(milliseconds().alias("ts"), "userId", "sessionId", "song", "artist", "duration")
    periods = subscription_periods(*logs).select("userId", F.col("valid_from").alias("ts"), "level")
    return as_of(plays, periods, ["userId"], "level")


def song_ratings(listen: DataFrame, page_views: DataFrame) -> DataFrame:
    """Thumbs up, thumbs down and playlist additions per song being played in the session when they were given.

    Of plays at one time the one with the largest (itemInSession, song, artist) counts. Ratings without a play before them
    count under NULL. Repeated rows of a log are one event.
    """
    events = lambda log: log.where("userId IS NOT NULL AND sessionId IS NOT NULL AND ts IS NOT NULL").distinct().withColumn("ts", milliseconds())
    latest = F.max(F.struct("itemInSession", "song", "artist")).alias("playing")
    plays = events(listen).groupBy(*SESSION, "ts").agg(latest)
    ratings = events(page_views.where(F.col("page").isin(*RATINGS.values()))).select(*SESSION, "ts", "page")
    counts: list[Column] = [F.count_if(F.col("page") == page).alias(name) for name, page in RATINGS.items()]
    return as_of(ratings, plays, SESSION, "playing").groupBy("playing.song", "playing.artist").agg(*counts)

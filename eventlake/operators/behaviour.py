"""How accounts behave over time: paths between pages, levels in force, weekly retention and bots.

These read the bronze logs as they are. A ``ts`` sent in epoch seconds is brought to
milliseconds, and levels are read whatever their case or surrounding spaces.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000
# Epoch seconds up to the year 5138; read as milliseconds they would lie before March 1973.
LAST_SECOND_VALUE = 99_999_999_999
# An account is far above the rest from these multiples of the median account.
MANY_TIMES = 500
REPEAT_TIMES = 5


def milliseconds(ts: str = "ts") -> Column:
    """``ts`` in epoch milliseconds, also where it was sent in seconds."""
    return F.when(F.col(ts).between(0, LAST_SECOND_VALUE), F.col(ts) * F.lit(1000)).otherwise(F.col(ts))


def known_level(level: str = "level") -> Column:
    """'free' or 'paid', or NULL for any other text."""
    text = F.lower(F.trim(F.col(level)))
    return F.when(text.isin("free", "paid"), text)


def epoch_day(ms: Column | str) -> Column:
    """Days from 1970-01-01 to the UTC date of a time in milliseconds."""
    return F.floor((F.col(ms) if isinstance(ms, str) else ms) / F.lit(DAY_MS))


def with_next(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the never-NULL ``value`` of the next row with the same keys, NULL on the last.

    ``order`` starts with the time ``ts``. Rows are ordered per key and day, so that a key with a large share
    of the rows is dealt over many tasks. Only a day's last row looks further: to the first row
    of the key's next day that has one.
    """
    by_day = [*keys, "__day"]
    within = Window.partitionBy(*by_day).orderBy(*order)
    placed = rows.withColumn("__day", epoch_day("ts")).select(
        "*", value.alias("__value"), F.lead(value).over(within).alias("__next"), F.row_number().over(within).alias("__at")
    )
    days = placed.where(F.col("__at") == 1).select(
        *by_day, F.lead("__value").over(Window.partitionBy(*keys).orderBy("__day")).alias("__next_day")
    )
    return placed.join(days, by_day, "left").select(*rows.columns, F.coalesce("__next", "__next_day").alias(name))


def page_transitions(page_views: DataFrame) -> DataFrame:
    """Per page and the page requested after it in the same session: how often, and its share.

    ``next_page`` is NULL where the session ends. Repeated rows are one request.
    """
    session = ["userId", "sessionId"]
    requests = page_views.dropna(subset=[*session, "ts", "page"]).distinct().select(*session, milliseconds().alias("ts"), "itemInSession", "page")
    order = [F.col("ts"), F.col("itemInSession").asc_nulls_first(), F.col("page")]
    steps = with_next(requests, session, order, F.col("page"), "next_page")
    counts = steps.groupBy("page", "next_page").agg(F.count(F.lit(1)).alias("transitions"))
    of_page = F.sum("transitions").over(Window.partitionBy("page"))
    return counts.withColumn("share", F.col("transitions") / of_page)


def subscription_periods(*logs: DataFrame) -> DataFrame:
    """Per user, the unbroken periods on one level: from its first event to the next period's.

    All events of a user at one time are one moment; a moment seen on both levels says nothing.
    """
    seen = [log.select("userId", milliseconds().alias("ts"), known_level().alias("level")).dropna() for log in logs]
    moments = (
        reduce(DataFrame.unionByName, seen)
        .groupBy("userId", "ts")
        .agg(F.min("level").alias("level"), F.max("level").alias("__other"))
        .where(F.col("level") == F.col("__other"))
        .drop("__other")
    )
    moment = F.struct("ts", "level")
    steps = with_next(moments, ["userId"], [F.col("ts")], moment, "next")
    changes = steps.where(F.col("next.level") != F.col("level")).select("userId", "next")
    starts = moments.groupBy("userId").agg(F.min(moment).alias("next")).unionByName(changes)
    valid_to = F.lead("next.ts").over(Window.partitionBy("userId").orderBy("next.ts"))
    return starts.select("userId", "next.level", F.col("next.ts").alias("valid_from"), valid_to.alias("valid_to"))


def weekly_retention(*logs: DataFrame) -> DataFrame:
    """Per week of first activity and number of weeks since: the users still active, and their share.

    Weeks start on Monday, in UTC. A week without any active user of the cohort has no row.
    """
    day = epoch_day(milliseconds())
    monday = day - F.pmod(day + F.lit(3), F.lit(7))  # 1970-01-01 was a Thursday
    seen = [log.select("userId", monday.alias("week")).dropna() for log in logs]
    weeks = reduce(DataFrame.unionByName, seen).distinct()
    first = F.min("week").over(Window.partitionBy("userId"))
    active = weeks.select("week", first.alias("cohort")).groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("active_users"))
    cohort_users = F.max(F.when(F.col("week") == F.col("cohort"), F.col("active_users"))).over(Window.partitionBy("cohort"))
    return active.select(
        F.date_from_unix_date(F.col("cohort").try_cast("int")).alias("cohort_week"),
        ((F.col("week") - F.col("cohort")) / F.lit(7)).cast("int").alias("weeks_later"),
        "active_users",
        cohort_users.alias("cohort_users"),
        (F.col("active_users") / cohort_users).alias("retention"),
    )


def bot_accounts(listen: DataFrame, page_views: DataFrame) -> DataFrame:
    """Accounts far above the median one in plays or page views, or in repeating one song.

    ``many_plays`` and ``many_page_views`` mean more than 500 times the median of the accounts that
    have any. ``repeats_song`` means at least the median plays, and a share of the most played song above
    5 times the median share. The medians are exact; what they hold in memory are the distinct
    values, which are few because most accounts have similar counts.
    """
    is_song = F.col("song").isNotNull() & F.col("artist").isNotNull()
    songs = listen.where("userId IS NOT NULL").groupBy("userId", "song", "artist").agg(F.count(F.lit(1)).alias("__n"))
    plays = songs.groupBy("userId").agg(
        F.sum("__n").alias("plays"), F.coalesce(F.max(F.when(is_song, F.col("__n"))), F.lit(0)).alias("__top")
    )
    views = page_views.where("userId IS NOT NULL").groupBy("userId").agg(F.count(F.lit(1)).alias("page_views"))
    accounts = plays.join(views, "userId", "full").select(
        "userId", "plays", "page_views", (F.col("__top") / F.col("plays")).alias("repeat_rate")
    )
    measures = ["plays", "page_views", "repeat_rate"]
    median = accounts.agg(F.struct(*[F.median(c).alias(c) for c in measures]).alias("median")).scalar()
    above = lambda c, times: F.coalesce(F.col(c) > F.lit(times) * median[c], F.lit(False))
    flagged = accounts.select(
        "userId",
        F.coalesce("plays", F.lit(0)).alias("plays"),
        F.coalesce("page_views", F.lit(0)).alias("page_views"),
        "repeat_rate",
        above("plays", MANY_TIMES).alias("many_plays"),
        above("page_views", MANY_TIMES).alias("many_page_views"),
        (above("repeat_rate", REPEAT_TIMES) & F.coalesce(F.col("plays") >= median["plays"], F.lit(False))).alias("repeats_song"),
    )
    return flagged.where("many_plays OR many_page_views OR repeats_song")

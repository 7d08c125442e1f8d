"""Gold: the marts, recomputed in full from silver on every refresh.

Each mart keeps the name, columns and values of the metric it is known by, even
where the name promises something else (``weekday`` is the ISO week number,
``avg_session_time`` is the login success ratio, ``user_count`` counts plays).
Event counts use ``count(sessionId)``, so events without a session add 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.time import calendar_parts, epoch_seconds, iso_week
from eventlake.operators.skew import salted_join


def daily_user_listen_counts(fact_listen: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Plays per user and day, counted through the time dimension.

    The time dimension has one row per millisecond but is joined on the second,
    so a play counts once for every time row of its second. Joining the number of plays
    per user and second with the number of time rows per second gives the same counts
    without the many-to-many pairs, and a very active user is one row per second.
    A time row's calendar parts are those of its second.
    """
    seconds = dim_time.groupBy("ts_ts").agg(F.count(F.lit(1)).alias("__time_rows"))
    plays = fact_listen.groupBy("userId", "ts_ts").agg(F.count("sessionId").alias("__plays"))
    parts = calendar_parts("ts_ts")
    return plays.join(seconds, "ts_ts").groupBy(
        "userId", parts["year"].alias("year"), parts["month"].alias("month"), parts["day"].alias("day")
    ).agg(F.sum(F.col("__plays") * F.col("__time_rows")).alias("listen_count"))


def daily_user_listen_counts_direct(fact_listen: DataFrame) -> DataFrame:
    """Plays per user and UTC day, each play counted once, with or without a session."""
    parts = calendar_parts("ts_ts")
    return fact_listen.groupBy(
        "userId", parts["year"].alias("year"), parts["month"].alias("month"), parts["day"].alias("day")
    ).agg(F.count(F.lit(1)).alias("listen_count"))


def daily_user_listen_counts_all(fact_listen: DataFrame, dim_time_all: DataFrame) -> DataFrame:
    """As ``daily_user_listen_counts``, through the time dimension of all events."""
    return daily_user_listen_counts(fact_listen, dim_time_all)


def weekday_mean_listening_time(fact_listen: DataFrame) -> DataFrame:
    """Mean track duration per ISO week number, weeks of different years merged."""
    return fact_listen.groupBy(iso_week("ts_ts").alias("weekday")).agg(
        F.avg("duration").alias("mean_listening_time")
    )


def top_songs_by_play_count(fact_listen: DataFrame) -> DataFrame:
    """Plays with a session per song title, all artists of a title merged; unranked."""
    return fact_listen.groupBy("song").agg(F.count("sessionId").alias("play_count"))


def _plays_per_level(fact_listen: DataFrame, users: DataFrame) -> DataFrame:
    # Plays are summed per user before the join, so the join sees one row per
    # user instead of one per play, and a very active user is one row.
    plays = fact_listen.groupBy("userId").agg(F.count(F.lit(1)).alias("__plays"))
    return (
        plays.join(users.select("userId", "level"), "userId")
        .groupBy("level")
        .agg(F.sum("__plays").alias("user_count"))
    )


def free_vs_paid_users_comparison(fact_listen: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Plays per user-dimension level; users without a login row are dropped."""
    return _plays_per_level(fact_listen, dim_user)


def free_vs_paid_users_comparison_distinct(
    fact_listen: DataFrame, dim_user_distinct: DataFrame
) -> DataFrame:
    """Plays per level, counted once for every attribute row of the user."""
    return _plays_per_level(fact_listen, dim_user_distinct)


def mean_session_time(fact_auth: DataFrame) -> DataFrame:
    """Per user, the share of login attempts that succeeded."""
    return fact_auth.groupBy("userId").agg(
        F.avg(F.col("success").cast("int")).alias("avg_session_time")
    )


def conversion_rates(fact_auth: DataFrame) -> DataFrame:
    """Per user, login events on exactly 'free' and 'paid', and the paid share."""
    counts = fact_auth.groupBy("userId").agg(
        F.count_if(F.col("level") == F.lit("free")).alias("free_count"),
        F.count_if(F.col("level") == F.lit("paid")).alias("paid_count"),
    )
    rate = F.try_divide(
        F.col("paid_count").cast("double"), (F.col("free_count") + F.col("paid_count")).cast("double")
    )
    return counts.withColumn("conversion_rate", rate)


def event_status_grouping(fact_page: DataFrame) -> DataFrame:
    """Page requests with a session per HTTP status."""
    return fact_page.groupBy("status").agg(F.count("sessionId").alias("event_count"))


def new_user_week1_behavior(fact_auth: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Login events with ``(epoch seconds of ts_ts - registration) / 86400 <= 7``.

    ``registration`` is in milliseconds, so nearly every pair passes; the metric
    is kept as it is known. A user with a large share of the logins is spread
    over many tasks in the join.
    """
    pairs = salted_join(
        fact_auth.select("userId", "ts_ts", "sessionId"), dim_user.select("userId", "registration"), ["userId"]
    )
    days = F.try_subtract(epoch_seconds("ts_ts"), F.col("registration")) / F.lit(86400)
    return (
        pairs.filter(days <= F.lit(7))
        .groupBy("userId")
        .agg(F.count("sessionId").alias("new_user_behavior"))
    )


def gold_marts(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight marts, keyed by name, over the seven silver tables."""
    listen = silver["fact_listen_events"]
    auth = silver["fact_auth_events"]
    return {
        "daily_user_listen_counts": daily_user_listen_counts(listen, silver["dim_time"]),
        "weekday_mean_listening_time": weekday_mean_listening_time(listen),
        "top_songs_by_play_count": top_songs_by_play_count(listen),
        "free_vs_paid_users_comparison": free_vs_paid_users_comparison(listen, silver["dim_user"]),
        "mean_session_time": mean_session_time(auth),
        "conversion_rates": conversion_rates(auth),
        "event_status_grouping": event_status_grouping(silver["fact_page_view_events"]),
        "new_user_week1_behavior": new_user_week1_behavior(auth, silver["dim_user"]),
    }

"""Behaviour metrics that measure what the legacy marts' names promise.

``first_week_activity`` compares times in one unit, ``session_duration``
measures sessions, ``listeners_by_level`` counts people at the level they played
on, and ``upgraded_users`` follows the order of logins. ``level_changes`` reads
the status-change log, ``daily_active_users`` counts people per day and
``hourly_listening`` plays and listeners per hour of day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.time import calendar_parts, event_time, utc_date
from eventlake.operators.silver import identified
from eventlake.operators.skew import salted_join

WEEK_MS = 7 * 86400 * 1000


def first_week_activity(auth: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Login events with ``0 <= ts - registration <= 7 days``, both in milliseconds."""
    gap = F.try_subtract(F.col("ts"), F.col("registration"))
    logins = identified(auth).select("userId", "ts")
    return (
        salted_join(logins, dim_user.select("userId", "registration"), ["userId"])
        .filter((gap >= F.lit(0)) & (gap <= F.lit(WEEK_MS)))
        .groupBy("userId")
        .agg(F.count(F.lit(1)).alias("first_week_events"))
    )


def session_duration(*logs: DataFrame) -> DataFrame:
    """Per user, the number of sessions and their mean first-to-last length in seconds.

    A session is one (userId, sessionId). Its bounds are combined map-side, so a
    long session costs one row per task before the shuffle.
    """
    events = None
    for log in logs:
        part = log.select("userId", "sessionId", "ts").filter(
            F.col("userId").isNotNull() & F.col("sessionId").isNotNull() & F.col("ts").isNotNull()
        )
        events = part if events is None else events.unionByName(part)
    sessions = events.groupBy("userId", "sessionId").agg(
        F.try_subtract(F.max("ts"), F.min("ts")).alias("__length_ms")
    )
    return sessions.groupBy("userId").agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.avg("__length_ms") / F.lit(1000.0)).alias("mean_session_seconds"),
    )


def listeners_by_level(listen: DataFrame) -> DataFrame:
    """Distinct listening users per level at play time, level text as stored."""
    return (
        identified(listen)
        .groupBy("level")
        .agg(F.countDistinct("userId").alias("listeners"))
    )


def upgraded_users(auth: DataFrame) -> DataFrame:
    """Users with a 'paid' login after their first 'free' one, and when that came."""
    rows = auth.filter(
        F.col("userId").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("level").isin("free", "paid")
    ).select("userId", "ts", "level")
    first_free = (
        rows.filter(F.col("level") == F.lit("free"))
        .groupBy("userId")
        .agg(F.min("ts").alias("__first_free"))
    )
    paid = rows.filter(F.col("level") == F.lit("paid")).select("userId", "ts")
    return (
        salted_join(paid, first_free, ["userId"])
        .filter(F.col("ts") > F.col("__first_free"))
        .groupBy("userId")
        .agg(F.min("ts").alias("upgraded_at"))
    )


def level_changes(status_change: DataFrame) -> DataFrame:
    """Subscription changes per UTC month and new level, with the users who made them.

    Reads the status-change log, one row per change by a known user; the level is
    the text as stored. Changes with no time form the group with NULL year and month.
    """
    parts = calendar_parts(event_time("ts"))
    return (
        identified(status_change)
        .groupBy(parts["year"].alias("year"), parts["month"].alias("month"), "level")
        .agg(F.count(F.lit(1)).alias("changes"), F.countDistinct("userId").alias("users"))
    )


def daily_active_users(*logs: DataFrame) -> DataFrame:
    """Distinct known users per UTC date across the given logs; no time gives a NULL date."""
    seen = None
    for log in logs:
        part = identified(log).select("userId", utc_date(event_time("ts")).alias("date"))
        seen = part if seen is None else seen.unionByName(part)
    return seen.groupBy("date").agg(F.countDistinct("userId").alias("active_users"))


def hourly_listening(fact_listen: DataFrame) -> DataFrame:
    """Plays and distinct listeners per UTC hour of day; plays with no time form the NULL hour."""
    hour = calendar_parts("ts_ts")["hour"].alias("hour")
    return fact_listen.groupBy(hour).agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("userId").alias("listeners")
    )

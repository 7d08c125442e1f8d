"""Dashboard datasets: the tables behind the three charts, ordered for display."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.time import day_of_week


def daily_listens_series(daily_counts: DataFrame) -> DataFrame:
    """Each user's daily play counts as a dated series, by user then date."""
    return daily_counts.select(
        "userId",
        F.make_date("year", "month", "day").alias("date"),
        "listen_count",
    ).orderBy(F.col("userId").asc(), F.col("date").asc())


def top_songs(play_counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most played titles; ties by title, a NULL title last."""
    return play_counts.orderBy(F.col("play_count").desc(), F.col("song").asc_nulls_last()).limit(n)


def listening_time_by_day_of_week(fact_listen: DataFrame) -> DataFrame:
    """Mean track duration per day of the week, Monday = 1, NULL last."""
    return (
        fact_listen.groupBy(day_of_week("ts_ts").alias("day_of_week"))
        .agg(F.avg("duration").alias("mean_listening_time"))
        .orderBy(F.col("day_of_week").asc_nulls_last())
    )

"""Mart jobs: each builds silver from the bronze logs in a folder, computes one
mart, stores it under a fresh lake (replacing earlier contents) and returns the
stored rows. Variants that are not stored marts return the computed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.jobs.common import bronze, new_lake, store_mart
from eventlake.operators import gold, silver
from eventlake.plans.refresh import refresh_gold, refresh_silver


def _listen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.fact_listen_events(bronze(spark, tables_dir)["listen_events"])


def _auth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.fact_auth_events(bronze(spark, tables_dir)["auth_events"])


def _dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    logs = bronze(spark, tables_dir)
    return silver.dim_time(logs["auth_events"], logs["listen_events"], logs["page_view_events"])


def _dim_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.dim_user(bronze(spark, tables_dir)["auth_events"])


def _store(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return store_mart(df, name, new_lake(spark, name))


def daily_user_listen_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per user and day through the time dimension, stored as a mart."""
    mart = gold.daily_user_listen_counts(_listen(spark, tables_dir), _dim_time(spark, tables_dir))
    return _store(spark, "daily_user_listen_counts", mart)


def weekday_mean_listening_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean track duration per ISO week number, stored as a mart."""
    return _store(
        spark, "weekday_mean_listening_time", gold.weekday_mean_listening_time(_listen(spark, tables_dir))
    )


def top_songs_by_play_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per song title, unranked, stored as a mart."""
    return _store(
        spark, "top_songs_by_play_count", gold.top_songs_by_play_count(_listen(spark, tables_dir))
    )


def free_vs_paid_users_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per first-seen user level, stored as a mart."""
    mart = gold.free_vs_paid_users_comparison(_listen(spark, tables_dir), _dim_user(spark, tables_dir))
    return _store(spark, "free_vs_paid_users_comparison", mart)


def mean_session_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the login success ratio, stored as a mart."""
    return _store(spark, "mean_session_time", gold.mean_session_time(_auth(spark, tables_dir)))


def conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, free and paid logins and the paid share, stored as a mart."""
    return _store(spark, "conversion_rates", gold.conversion_rates(_auth(spark, tables_dir)))


def event_status_grouping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page requests per HTTP status, stored as a mart."""
    page = silver.fact_page_view_events(bronze(spark, tables_dir)["page_view_events"])
    return _store(spark, "event_status_grouping", gold.event_status_grouping(page))


def new_user_week1_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, logins passing the legacy first-week filter, stored as a mart."""
    mart = gold.new_user_week1_behavior(_auth(spark, tables_dir), _dim_user(spark, tables_dir))
    return _store(spark, "new_user_week1_behavior", mart)


def daily_user_listen_counts_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per user and UTC day, each play counted once."""
    return gold.daily_user_listen_counts_direct(_listen(spark, tables_dir))


def daily_user_listen_counts_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per user and day through the time dimension of all events."""
    logs = bronze(spark, tables_dir)
    time_all = silver.dim_time_all(logs["auth_events"], logs["listen_events"], logs["page_view_events"])
    return gold.daily_user_listen_counts_all(_listen(spark, tables_dir), time_all)


def free_vs_paid_users_comparison_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per level, once for every distinct attribute row of the user."""
    users = silver.dim_user_distinct(bronze(spark, tables_dir)["auth_events"])
    return gold.free_vs_paid_users_comparison_distinct(_listen(spark, tables_dir), users)


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store silver from the folder's logs, then recompute and store the eight marts."""
    lake = new_lake(spark, "gold_refresh")
    refresh_silver(bronze(spark, tables_dir), lake)
    return refresh_gold(spark, lake)


__all__ = [
    "conversion_rates",
    "daily_user_listen_counts",
    "daily_user_listen_counts_all",
    "daily_user_listen_counts_direct",
    "event_status_grouping",
    "free_vs_paid_users_comparison",
    "free_vs_paid_users_comparison_distinct",
    "gold_refresh",
    "mean_session_time",
    "new_user_week1_behavior",
    "top_songs_by_play_count",
    "weekday_mean_listening_time",
]

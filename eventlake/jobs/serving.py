"""Serving jobs: catalog names over stored tables, dashboard datasets, and the
whole flow from the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.jobs.common import bronze, log_paths, new_lake, store_mart, table_path
from eventlake.jobs.marts import daily_user_listen_counts, top_songs_by_play_count
from eventlake.operators import dashboards, silver
from eventlake.operators.gold import daily_user_listen_counts as daily_counts
from eventlake.plans.catalog import register_bronze_sources as register_sources
from eventlake.plans.catalog import serve_daily_user_listen_counts as serve_daily_counts
from eventlake.plans.catalog import serve_gold_marts as serve_marts
from eventlake.plans.full_refresh import full_refresh
from eventlake.plans.refresh import refresh_gold, refresh_silver
from eventlake.schemas import TOPICS
from eventlake.sources.topics import read_topic_archive


def register_bronze_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the auth, listen and page-view logs as catalog tables; report rows by name."""
    return register_sources(spark, log_paths(tables_dir))


def serve_daily_user_listen_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily counts mart and serve its files under the declared types."""
    logs = bronze(spark, tables_dir)
    mart = daily_counts(
        silver.fact_listen_events(logs["listen_events"]),
        silver.dim_time(logs["auth_events"], logs["listen_events"], logs["page_view_events"]),
    )
    lake = new_lake(spark, "serve_daily_user_listen_counts")
    store_mart(mart, "daily_user_listen_counts", lake)
    return serve_daily_counts(spark, lake.gold("daily_user_listen_counts"))


def serve_gold_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the eight marts and name each for SQL over its own files; report rows by name."""
    lake = new_lake(spark, "serve_gold_marts")
    refresh_silver(bronze(spark, tables_dir), lake)
    refresh_gold(spark, lake)
    return serve_marts(spark, lake)


def daily_listens_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's daily play counts from the stored mart, as an ordered dated series."""
    return dashboards.daily_listens_series(daily_user_listen_counts(spark, tables_dir))


def top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most played titles from the stored play-count mart."""
    return dashboards.top_songs(top_songs_by_play_count(spark, tables_dir), 10)


def listening_time_by_day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean track duration per day of the week, Monday first."""
    listen = silver.fact_listen_events(bronze(spark, tables_dir)["listen_events"])
    return dashboards.listening_time_by_day_of_week(listen)


def full_refresh_from_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the archived feed's four topics, then build silver and gold; report all 19 tables."""
    feed = table_path(tables_dir, "topic_messages")
    messages = {topic: read_topic_archive(spark, feed, topic) for topic in TOPICS}
    return full_refresh(messages, new_lake(spark, "full_refresh_from_topics"))

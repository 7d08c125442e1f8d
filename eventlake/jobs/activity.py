"""Behaviour-metric and feed-validation jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.jobs.common import bronze, table_path
from eventlake.operators import activity, silver
from eventlake.operators.quality import ingest_lag as feed_lag
from eventlake.operators.quality import log_quality as bronze_log_quality
from eventlake.operators.quality import topic_payload_quality as payload_quality
from eventlake.schemas import STATUS_CHANGE_EVENTS, TOPICS
from eventlake.sources.tables import read_table
from eventlake.sources.topics import read_topic_archive


def first_week_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, logins within seven days of registration, both in milliseconds."""
    auth = bronze(spark, tables_dir)["auth_events"]
    return activity.first_week_activity(auth, silver.dim_user(auth))


def session_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, sessions and their mean first-to-last length in seconds."""
    logs = bronze(spark, tables_dir)
    return activity.session_duration(logs["auth_events"], logs["listen_events"], logs["page_view_events"])


def listeners_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listening users per level at play time."""
    return activity.listeners_by_level(bronze(spark, tables_dir)["listen_events"])


def upgraded_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with a paid login after a free one, and the first such paid login."""
    return activity.upgraded_users(bronze(spark, tables_dir)["auth_events"])


def level_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription changes per UTC month and new level, from the status-change log."""
    log = read_table(spark, table_path(tables_dir, "status_change_events"), STATUS_CHANGE_EVENTS)
    return activity.level_changes(log)


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct known users per UTC date across logins, plays and page requests."""
    logs = bronze(spark, tables_dir)
    return activity.daily_active_users(logs["auth_events"], logs["listen_events"], logs["page_view_events"])


def hourly_listening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and distinct listeners per UTC hour of day."""
    return activity.hourly_listening(silver.fact_listen_events(bronze(spark, tables_dir)["listen_events"]))


def topic_payload_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic of the archived feed: messages, undecodable, userless and repeated payloads."""
    feed = table_path(tables_dir, "topic_messages")
    return payload_quality(read_topic_archive(spark, feed, streaming=False))


def log_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bronze log: rows missing user, session or time, 1970 times, odd levels, exact repeats."""
    logs = {name: read_table(spark, table_path(tables_dir, name), schema) for name, schema in TOPICS.items()}
    return bronze_log_quality(logs)


def ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic of the archived feed, messages by how late they reached the broker."""
    feed = table_path(tables_dir, "topic_messages")
    return feed_lag(read_topic_archive(spark, feed, streaming=False))

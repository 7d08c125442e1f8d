"""Jobs on how accounts behave, the cleaned log, and compaction, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.jobs.common import new_lake, table_path
from eventlake.operators import active_users, behaviour, cleaning, paths
from eventlake.plans.compaction import compact_logs
from eventlake.plans.refresh import write_tables
from eventlake.schemas import TOPICS
from eventlake.sources.sinks import overwrite_table
from eventlake.sources.tables import read_path, read_table


def _logs(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, table_path(tables_dir, name), schema) for name, schema in TOPICS.items()}


def bot_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with far more plays or page views than the rest, or that keep repeating one song."""
    logs = _logs(spark, tables_dir)
    return behaviour.bot_accounts(logs["listen_events"], logs["page_view_events"])


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which page follows which within a session, and how often."""
    return behaviour.page_transitions(_logs(spark, tables_dir)["page_view_events"])


def subscription_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's unbroken periods on the free and the paid level."""
    return behaviour.subscription_periods(*_logs(spark, tables_dir).values())


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of each weekly cohort still active in later weeks."""
    logs = _logs(spark, tables_dir)
    return behaviour.weekly_retention(logs["auth_events"], logs["listen_events"], logs["page_view_events"])


def clean_activity_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the cleaned log of all four logs and the unusable events beside it; return the cleaned log."""
    logs, lake = _logs(spark, tables_dir), new_lake(spark, "clean_activity_log")
    cleaned = lake.silver("activity")
    write_tables(
        {
            "activity": (cleaning.clean_events(logs), cleaned),
            "unusable_events": (cleaning.unusable_events(logs), lake.silver("unusable_events")),
        }
    )
    return read_path(spark, cleaned)


def compact_bronze_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the four logs anew in few files per event date; report the rows of each date."""
    return compact_logs(_logs(spark, tables_dir), new_lake(spark, "compact_bronze_logs"))


def frequent_page_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page paths of any length that at least one session in a hundred has."""
    return paths.frequent_page_paths(_logs(spark, tables_dir)["page_view_events"])


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary of each date's users; return the users of the last 7 and 28 days from the summaries."""
    logs, summaries = _logs(spark, tables_dir), new_lake(spark, "rolling_active_users").gold("daily_user_summaries")
    overwrite_table(active_users.daily_summaries(logs["auth_events"], logs["listen_events"], logs["page_view_events"]), summaries)
    return active_users.rolling_active_users(read_path(spark, summaries))

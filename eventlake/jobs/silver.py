"""Silver jobs over the bronze logs in a folder: each fact and dimension, the
batch refresh that stores all seven, and the SQL route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.jobs.common import bronze, new_lake
from eventlake.operators import silver
from eventlake.plans.refresh import refresh_silver
from eventlake.plans.sql_models import refresh_sql_models


def fact_auth_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login attempts by known users, with their whole UTC second."""
    return silver.fact_auth_events(bronze(spark, tables_dir)["auth_events"])


def fact_listen_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays by known users, with their whole UTC second."""
    return silver.fact_listen_events(bronze(spark, tables_dir)["listen_events"])


def fact_page_view_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page requests by known users, with their whole UTC second."""
    return silver.fact_page_view_events(bronze(spark, tables_dir)["page_view_events"])


def dim_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user, at its first-seen login attributes."""
    return silver.dim_user(bronze(spark, tables_dir)["auth_events"])


def dim_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (song, artist) with the duration first seen."""
    return silver.dim_song(bronze(spark, tables_dir)["listen_events"])


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (city, state, zip) with the coordinates first seen."""
    return silver.dim_location(bronze(spark, tables_dir)["auth_events"])


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct event millisecond of the three facts."""
    logs = bronze(spark, tables_dir)
    return silver.dim_time(logs["auth_events"], logs["listen_events"], logs["page_view_events"])


def dim_user_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct combination of user attributes."""
    return silver.dim_user_distinct(bronze(spark, tables_dir)["auth_events"])


def dim_song_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct (song, artist, duration)."""
    return silver.dim_song_distinct(bronze(spark, tables_dir)["listen_events"])


def dim_location_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct place and coordinate pair."""
    return silver.dim_location_distinct(bronze(spark, tables_dir)["auth_events"])


def dim_time_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct event millisecond of the three logs, anonymous included."""
    logs = bronze(spark, tables_dir)
    return silver.dim_time_all(logs["auth_events"], logs["listen_events"], logs["page_view_events"])


def silver_batch_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the seven silver tables in a fresh lake; report their rows."""
    return refresh_silver(bronze(spark, tables_dir), new_lake(spark, "silver_batch_refresh"))


def sql_models_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the staging views and store the mart tables of the SQL route."""
    return refresh_sql_models(bronze(spark, tables_dir), new_lake(spark, "sql_models_refresh"))

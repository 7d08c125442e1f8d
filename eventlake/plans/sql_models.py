"""The SQL route: staging views over the bronze logs, then marts as catalog tables.

The models are plain Spark SQL files under ``models/``; each staging model reads
the bronze logs by view name and each mart reads staging models by name, so
Catalyst inlines the views and plans every mart from the bronze scans. This
route's dimensions are the distinct-row variants, and its time dimension keeps
anonymous events, so two marts differ from the batch layer's.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from eventlake.lake import Lake
from eventlake.plans.refresh import DEFAULT_PARALLELISM, run_concurrently
from eventlake.plans.report import table_rows
from eventlake.sources.sinks import publish_table, publish_view
from eventlake.sources.tables import read_model

STAGING_MODELS = [
    "fact_auth_events",
    "fact_listen_events",
    "fact_page_view_events",
    "dim_user",
    "dim_song",
    "dim_location",
    "dim_time",
]
MART_MODELS = [
    "daily_user_listen_counts",
    "weekday_mean_listening_time",
    "top_songs_by_play_count",
    "free_vs_paid_users_comparison",
    "mean_session_time",
    "conversion_rates",
    "event_status_grouping",
    "new_user_week1_behavior",
]


def model_sql(kind: str, name: str) -> str:
    """The SQL text of one model; ``kind`` is ``staging`` or ``marts``."""
    return resources.files("eventlake.plans").joinpath(f"models/{kind}/{name}.sql").read_text()


def publish_staging(bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Name the bronze logs ``bronze_<log>`` and publish the staging models as views."""
    spark = next(iter(bronze.values())).sparkSession
    for name, df in bronze.items():
        publish_view(df, f"bronze_{name}")
    views = {}
    for name in STAGING_MODELS:
        publish_view(spark.sql(model_sql("staging", name)), name)
        views[name] = spark.table(name)
    return views


def build_marts(
    spark: SparkSession, lake: Lake, database: str = "gold", parallelism: int = DEFAULT_PARALLELISM
) -> dict[str, str]:
    """Store each mart model as a table in ``database``, replacing earlier contents; name the tables.

    The marts only read staging views, so they are built as concurrent jobs.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    paths = {name: lake.gold(name) for name in MART_MODELS}
    run_concurrently(
        [
            lambda name=name: publish_table(spark.sql(model_sql("marts", name)), name, paths[name], database)
            for name in MART_MODELS
        ],
        parallelism,
    )
    return {name: f"{database}.{name}" for name in MART_MODELS}


def refresh_sql_models(bronze: dict[str, DataFrame], lake: Lake, database: str = "gold") -> DataFrame:
    """Run the whole SQL route; report the rows of each staging view and mart."""
    spark = next(iter(bronze.values())).sparkSession
    views = publish_staging(bronze)
    marts = build_marts(spark, lake, database)
    return table_rows(views | {name: read_model(spark, table) for name, table in marts.items()})

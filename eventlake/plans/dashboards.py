"""Dashboard refresh: the three chart datasets, from stored gold and silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.lake import Lake
from eventlake.operators import dashboards
from eventlake.plans.refresh import DEFAULT_PARALLELISM, write_tables
from eventlake.plans.report import stored_rows
from eventlake.schemas import GOLD, SILVER
from eventlake.sources.tables import read_table

DASHBOARDS = "dashboards"


def dashboard_tables(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """The chart datasets over the lake's stored marts and play facts."""
    daily = read_table(spark, lake.gold("daily_user_listen_counts"), GOLD["daily_user_listen_counts"])
    plays = read_table(spark, lake.gold("top_songs_by_play_count"), GOLD["top_songs_by_play_count"])
    facts = read_table(spark, lake.silver("fact_listen_events"), SILVER["fact_listen_events"])
    return {
        "daily_listens_series": dashboards.daily_listens_series(daily),
        "top_songs": dashboards.top_songs(plays, 10),
        "listening_time_by_day_of_week": dashboards.listening_time_by_day_of_week(facts),
    }


def refresh_dashboards(spark: SparkSession, lake: Lake, parallelism: int = DEFAULT_PARALLELISM) -> DataFrame:
    """Store the chart datasets under ``<root>/dashboards``; report the rows stored."""
    tables = dashboard_tables(spark, lake)
    write_tables({n: (df, lake.table(DASHBOARDS, n)) for n, df in tables.items()}, parallelism)
    return stored_rows(spark, {n: lake.table(DASHBOARDS, n) for n in tables})

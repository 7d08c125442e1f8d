"""Jobs that follow the logs as streams and sum them up, run until the data present is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.jobs.common import log_paths, new_lake, state_partitions
from eventlake.sources.sinks import overwrite_table
from eventlake.streaming.reconcile import daily_matches, start_matching, unmatched_events
from eventlake.streaming.runner import await_all
from eventlake.streaming.silver import bronze_streams
from eventlake.streaming.visits import read_visits, start_visits


def stream_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits, with their logins, plays and page requests."""
    lake = new_lake(spark, "stream_visits")
    streams = bronze_streams(spark, log_paths(tables_dir))
    await_all([start_visits(streams, lake, available_now=True, state_partitions=state_partitions(spark))])
    return read_visits(spark, lake)


def reconcile_play_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date the plays with and without their page request; those without are stored beside it."""
    lake = new_lake(spark, "reconcile_play_logs")
    streams = bronze_streams(spark, log_paths(tables_dir))
    await_all([start_matching(streams["listen_events"], streams["page_view_events"], lake, available_now=True, state_partitions=state_partitions(spark))])
    overwrite_table(unmatched_events(spark, lake), lake.silver("unmatched_events"))
    return daily_matches(spark, lake)

"""Streaming jobs: topic ingests from an archived feed, and silver tables kept
current by tailing the bronze logs. Each runs bounded (available-now) into a
fresh lake and returns what its sink committed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.jobs.common import log_paths, new_lake, state_partitions, table_path
from eventlake.lake import Lake
from eventlake.operators import silver
from eventlake.plans.report import stored_rows
from eventlake.schemas import SILVER, TOPICS
from eventlake.sources.sinks import append_stream
from eventlake.sources.tables import read_stream, read_table
from eventlake.sources.topics import read_topic_archive
from eventlake.streaming.ingest import start_ingest
from eventlake.streaming.runner import await_all
from eventlake.streaming.silver import SILVER_INPUTS, bronze_streams, run_silver


def ingest_topic(spark: SparkSession, feed_path: str, topic: str, lake: Lake) -> DataFrame:
    """Consume ``topic``'s archived messages into ``lake``'s bronze log; read it back."""
    query = start_ingest(read_topic_archive(spark, feed_path, topic), topic, lake, available_now=True)
    await_all([query])
    return read_table(spark, lake.bronze(topic), TOPICS[topic])


def _ingest(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    feed = table_path(tables_dir, "topic_messages")
    return ingest_topic(spark, feed, topic, new_lake(spark, f"ingest_{topic}"))


def bronze_auth_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the auth_events topic into its bronze log."""
    return _ingest(spark, tables_dir, "auth_events")


def bronze_listen_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the listen_events topic into its bronze log."""
    return _ingest(spark, tables_dir, "listen_events")


def bronze_page_view_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the page_view_events topic into its bronze log."""
    return _ingest(spark, tables_dir, "page_view_events")


def bronze_status_change_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the status_change_events topic into its bronze log."""
    return _ingest(spark, tables_dir, "status_change_events")


def stream_silver_table(stream: DataFrame, name: str, lake: Lake) -> DataFrame:
    """Append a streaming silver table to ``lake`` until its input is consumed; read it back."""
    query = append_stream(
        stream,
        lake.silver(name),
        lake.checkpoint("silver", name),
        available_now=True,
        state_partitions=state_partitions(stream.sparkSession),
    )
    await_all([query])
    return read_table(stream.sparkSession, lake.silver(name), SILVER[name])


def _tail(spark: SparkSession, tables_dir: str, log: str) -> DataFrame:
    return read_stream(spark, table_path(tables_dir, log), SILVER_INPUTS[log])


def _stream(spark: SparkSession, name: str, stream: DataFrame) -> DataFrame:
    return stream_silver_table(stream, name, new_lake(spark, f"stream_{name}"))


def stream_fact_auth_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_auth_events kept current from the auth_events log."""
    return _stream(spark, "fact_auth_events", silver.fact_auth_events(_tail(spark, tables_dir, "auth_events")))


def stream_fact_listen_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_listen_events kept current from the listen_events log."""
    return _stream(
        spark, "fact_listen_events", silver.fact_listen_events(_tail(spark, tables_dir, "listen_events"))
    )


def stream_fact_page_view_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_page_view_events kept current from the page_view_events log."""
    return _stream(
        spark,
        "fact_page_view_events",
        silver.fact_page_view_events(_tail(spark, tables_dir, "page_view_events")),
    )


def stream_dim_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dim_user kept current: the first row to arrive for each user."""
    return _stream(spark, "dim_user", silver.dim_user(_tail(spark, tables_dir, "auth_events")))


def stream_dim_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dim_song kept current: the first row to arrive for each (song, artist)."""
    return _stream(spark, "dim_song", silver.dim_song(_tail(spark, tables_dir, "listen_events")))


def stream_dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dim_location kept current: the first row to arrive for each place."""
    return _stream(spark, "dim_location", silver.dim_location(_tail(spark, tables_dir, "auth_events")))


def stream_dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dim_time kept current: three logs merged into one set of seen milliseconds."""
    streams = bronze_streams(spark, log_paths(tables_dir))
    stream = silver.dim_time(streams["auth_events"], streams["listen_events"], streams["page_view_events"])
    return _stream(spark, "dim_time", stream)


def silver_stream_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the seven silver queries until the logs are consumed; report each sink's rows."""
    lake = new_lake(spark, "silver_stream_refresh")
    run_silver(spark, log_paths(tables_dir), lake, available_now=True, state_partitions=state_partitions(spark))
    return stored_rows(spark, {name: lake.silver(name) for name in SILVER})

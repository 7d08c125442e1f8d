"""Jobs on what is listened to: related songs, suggestions, ratings, levels and load, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.jobs.common import table_path
from eventlake.operators import asof, concurrency, related
from eventlake.schemas import TOPICS
from eventlake.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, name), TOPICS[name])


def related_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every song the ten songs most often played in the same sessions."""
    return related.related_songs(_log(spark, tables_dir, "listen_events"))


def recommended_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every user ten songs not played yet that are related to the ones played."""
    return related.recommended_songs(_log(spark, tables_dir, "listen_events"))


def plays_with_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every play with the subscription level its user had at that time."""
    return asof.plays_with_level(_log(spark, tables_dir, "listen_events"), *[_log(spark, tables_dir, name) for name in TOPICS])


def song_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thumbs up, thumbs down and playlist additions per song."""
    return asof.song_ratings(_log(spark, tables_dir, "listen_events"), _log(spark, tables_dir, "page_view_events"))


def peak_concurrent_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date the most plays that ran at the same time, and when."""
    return concurrency.peak_concurrent_plays(_log(spark, tables_dir, "listen_events"))

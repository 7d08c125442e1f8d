"""Shared plumbing of the jobs: where a folder's tables are, where a run writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.lake import Lake, run_lake
from eventlake.plans.refresh import read_bronze
from eventlake.schemas import GOLD
from eventlake.sources.sinks import overwrite_table
from eventlake.sources.tables import read_table

LOGS = ["auth_events", "listen_events", "page_view_events", "status_change_events"]


def table_path(tables_dir: str, name: str) -> str:
    """A table of an exported folder: one Parquet file per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def log_paths(tables_dir: str) -> dict[str, str]:
    return {name: table_path(tables_dir, name) for name in LOGS}


def bronze(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three bronze logs silver reads, from a folder of tables."""
    return read_bronze(spark, log_paths(tables_dir))


def state_partitions(spark: SparkSession) -> int:
    """State partitions for the jobs' streams: one per core the session has.

    The number is fixed at a query's first start, so it is sized to the cluster
    rather than left at the shuffle default.
    """
    return spark.sparkContext.defaultParallelism


def new_lake(spark: SparkSession, job: str) -> Lake:
    return run_lake(spark, job)


def store_mart(df: DataFrame, name: str, lake: Lake) -> DataFrame:
    """Replace the mart's files with ``df`` and read back what was stored."""
    overwrite_table(df, lake.gold(name))
    schema = GOLD.get(name)
    if schema is None:
        return df.sparkSession.read.parquet(lake.gold(name))
    return read_table(df.sparkSession, lake.gold(name), schema)

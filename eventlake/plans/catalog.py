"""Naming stored tables for SQL: the bronze sources, and marts under serving types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.lake import Lake
from eventlake.plans.report import table_rows
from eventlake.schemas import GOLD
from eventlake.sources.sinks import serve_table
from eventlake.sources.tables import read_model, register_tables

# The bronze logs the SQL models name as sources; the status-change log is not one.
SOURCE_LOGS = ["auth_events", "listen_events", "page_view_events"]

# Declared serving types of the daily counts mart.
DAILY_COUNTS_SERVING = {
    "userId": "UInt32",
    "year": "UInt16",
    "month": "UInt8",
    "day": "UInt8",
    "listen_count": "UInt32",
}


def register_bronze_sources(
    spark: SparkSession, paths: dict[str, str], database: str | None = None
) -> DataFrame:
    """Register the three source logs as external tables; report rows read by name."""
    names = register_tables(spark, {n: paths[n] for n in SOURCE_LOGS}, database)
    return table_rows({n: read_model(spark, q) for n, q in zip(SOURCE_LOGS, names)})


def serve_daily_user_listen_counts(spark: SparkSession, path: str) -> DataFrame:
    """Serve the stored daily counts mart under its declared unsigned types."""
    return serve_table(spark, "serve_daily_user_listen_counts", path, DAILY_COUNTS_SERVING)


def serve_gold_marts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Name the eight stored marts for SQL, each over its own files; report the rows read by name.

    The daily counts have their declared unsigned types, the other marts the types they are stored in.
    """
    served = {}
    for name, schema in GOLD.items():
        stored = {field.name: field.dataType.simpleString() for field in schema.fields}
        declared = DAILY_COUNTS_SERVING if name == "daily_user_listen_counts" else stored
        served[name] = serve_table(spark, name, lake.gold(name), declared)
    return table_rows(served)

"""The silver layer as seven continuous queries over the bronze logs.

Facts are stateless projections. The dimensions deduplicate with no watermark:
state holds every key ever seen, so a late row for a new key is still emitted
and a row for a known key never is. ``dim_time`` merges the three logs into one
deduplication state. The number of state partitions is fixed by
``spark.sql.shuffle.partitions`` at the first start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlake.lake import Lake
from eventlake.operators import silver
from eventlake.schemas import AUTH_EVENTS, LISTEN_EVENTS, PAGE_VIEW_EVENTS
from eventlake.sources.sinks import append_stream
from eventlake.sources.tables import read_stream
from eventlake.streaming.runner import await_all, await_any

SILVER_INPUTS = {
    "auth_events": AUTH_EVENTS,
    "listen_events": LISTEN_EVENTS,
    "page_view_events": PAGE_VIEW_EVENTS,
}


def bronze_streams(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Tail the three bronze logs the silver layer reads, under their declared schemas."""
    return {name: read_stream(spark, paths[name], schema) for name, schema in SILVER_INPUTS.items()}


def silver_streams(streams: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven silver tables as streaming DataFrames."""
    return silver.silver_tables(
        streams["auth_events"], streams["listen_events"], streams["page_view_events"]
    )


def start_silver(
    tables: dict[str, DataFrame],
    lake: Lake,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start one append-only Parquet sink per silver table, each with its own checkpoint."""
    return [
        append_stream(
            df,
            lake.silver(name),
            lake.checkpoint("silver", name),
            available_now=available_now,
            state_partitions=state_partitions,
        )
        for name, df in tables.items()
    ]


def run_silver(
    spark: SparkSession,
    paths: dict[str, str],
    lake: Lake,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Run the seven silver queries over the bronze logs at ``paths``.

    Continuously, the layer ends as soon as any query ends, and a failure in one
    stops the rest. With ``available_now`` each query consumes what is present
    and the call returns once all seven have committed it.
    """
    tables = silver_streams(bronze_streams(spark, paths))
    queries = start_silver(tables, lake, available_now, state_partitions)
    if available_now:
        await_all(queries)
    else:
        await_any(queries)
    return queries

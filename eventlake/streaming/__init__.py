"""Structured Streaming: topic ingest and the continuous silver layer."""

from eventlake.streaming.ingest import ingest_available, start_ingest
from eventlake.streaming.runner import await_all, await_any
from eventlake.streaming.silver import bronze_streams, run_silver, silver_streams, start_silver

__all__ = [
    "await_all",
    "await_any",
    "bronze_streams",
    "ingest_available",
    "run_silver",
    "silver_streams",
    "start_ingest",
    "start_silver",
]

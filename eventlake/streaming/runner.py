"""Running streaming queries: continuously, or bounded to the data present."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for every query to end; raise the first failure."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        error = query.exception()
        if error is not None:
            raise error


def await_any(queries: Sequence[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Block until any of ``queries`` ends, then stop the others.

    A layer of several sinks runs as long as all of them do: when one ends or
    fails, the rest are stopped, and a failure is raised. Only these queries are
    watched, not others of the session.
    """
    while all(query.isActive for query in queries):
        for query in queries:
            if query.awaitTermination(poll_seconds):
                break
    for query in queries:
        if query.isActive:
            query.stop()
    for query in queries:
        error = query.exception()
        if error is not None:
            raise error

"""Bronze ingest: tail a topic and append its decoded messages to the topic's log.

One query per topic. The checkpoint records the consumed offsets, and the file
sink's commit log records each written batch, so a stopped query restarts where
it left off without losing or repeating a message. There is no shuffle: each
message is decoded where it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventlake.lake import Lake
from eventlake.operators.bronze import decode
from eventlake.sources.sinks import append_stream
from eventlake.streaming.runner import await_all


def start_ingest(
    messages: DataFrame, topic: str, lake: Lake, available_now: bool = False
) -> StreamingQuery:
    """Start appending ``topic``'s decoded messages to ``lake``'s bronze log.

    ``messages`` is a stream of broker messages of that topic, from a Kafka
    subscription or an archived feed.
    """
    return append_stream(
        decode(messages, topic),
        lake.bronze(topic),
        lake.checkpoint("bronze", topic),
        available_now=available_now,
    )


def ingest_available(messages_by_topic: dict[str, DataFrame], lake: Lake) -> None:
    """Consume every message available now, for each topic, and stop."""
    queries = [
        start_ingest(messages, topic, lake, available_now=True)
        for topic, messages in messages_by_topic.items()
    ]
    await_all(queries)

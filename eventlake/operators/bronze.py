"""Bronze: each topic message becomes one typed row of its topic's log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.decode import parse_payload
from eventlake.schemas import TOPICS


def decode(raw: DataFrame, topic: str) -> DataFrame:
    """Decode the ``value`` of each message against ``topic``'s schema.

    Works on a batch or a stream. Nothing is filtered: repeated, NULL and
    malformed payloads each give one row. Key, offset and broker time are not kept.
    """
    schema = TOPICS[topic]
    return raw.select(parse_payload("value", schema).alias("data")).select(
        *[F.col("data")[f.name].alias(f.name) for f in schema.fields]
    )


def bronze_auth_events(raw: DataFrame) -> DataFrame:
    """Login attempts: 16 columns."""
    return decode(raw, "auth_events")


def bronze_listen_events(raw: DataFrame) -> DataFrame:
    """Song plays: 19 columns."""
    return decode(raw, "listen_events")


def bronze_page_view_events(raw: DataFrame) -> DataFrame:
    """Page requests: 19 columns."""
    return decode(raw, "page_view_events")


def bronze_status_change_events(raw: DataFrame) -> DataFrame:
    """Subscription changes: 16 columns."""
    return decode(raw, "status_change_events")

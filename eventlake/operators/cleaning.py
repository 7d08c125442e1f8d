"""One cleaned log of what known users did, and the events that cannot be used."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.operators.behaviour import known_level, milliseconds

USABLE = "userId IS NOT NULL AND ts IS NOT NULL"
# Columns that only some of the logs have, with their types.
OF_SOME_LOGS = {"song": "string", "artist": "string", "page": "string", "success": "boolean"}


def _if_present(log: DataFrame, name: str, kind: str) -> Column:
    return (F.col(name) if name in log.columns else F.lit(None).cast(kind)).alias(name)


def clean_events(logs: dict[str, DataFrame]) -> DataFrame:
    """Events of all logs with a user and a time, without re-delivered rows.

    Rows equal in every column of their log are one event. Times are in milliseconds, levels
    'free', 'paid' or NULL.
    """
    return reduce(
        DataFrame.unionByName,
        [
            log.where(USABLE).distinct().select(
                F.lit(name).alias("log"), milliseconds().alias("ts"), "userId", "sessionId", "itemInSession",
                known_level().alias("level"), *[_if_present(log, c, kind) for c, kind in OF_SOME_LOGS.items()],
            )
            for name, log in logs.items()
        ],
    )


def unusable_events(logs: dict[str, DataFrame]) -> DataFrame:
    """The events without a user or a time, as they came, with their log's name and all logs' columns."""
    parts = [log.where(f"NOT ({USABLE})").distinct().select(F.lit(name).alias("log"), "*") for name, log in logs.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

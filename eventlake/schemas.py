"""The only definition of every table schema in the lake.

The four topics carry one JSON object per message. Each topic's bronze log keeps
exactly the fields below, in this order; every field is nullable. All four end
with the same thirteen user and place fields (``TAIL``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(spec: str) -> list[StructField]:
    """Parse ``"name TYPE, name TYPE"`` into nullable struct fields."""
    types = {
        "BIGINT": LongType(),
        "INT": IntegerType(),
        "DOUBLE": DoubleType(),
        "STRING": StringType(),
        "BOOLEAN": BooleanType(),
        "TIMESTAMP": TimestampType(),
        "BINARY": BinaryType(),
    }
    out = []
    for part in spec.split(","):
        name, kind = part.split()
        out.append(StructField(name, types[kind], True))
    return out


def struct(spec: str) -> StructType:
    return StructType(_fields(spec))


# The thirteen fields every topic ends with.
TAIL = (
    "level STRING, itemInSession BIGINT, city STRING, zip STRING, state STRING, userAgent STRING, "
    "lon DOUBLE, lat DOUBLE, userId BIGINT, lastName STRING, firstName STRING, gender STRING, "
    "registration BIGINT"
)

AUTH_EVENTS = struct(f"ts BIGINT, sessionId BIGINT, {TAIL}, success BOOLEAN")
LISTEN_EVENTS = struct(
    f"artist STRING, song STRING, duration DOUBLE, ts BIGINT, sessionId BIGINT, auth STRING, {TAIL}"
)
PAGE_VIEW_EVENTS = struct(
    f"ts BIGINT, sessionId BIGINT, page STRING, auth STRING, method STRING, status BIGINT, {TAIL}"
)
STATUS_CHANGE_EVENTS = struct(f"ts BIGINT, sessionId BIGINT, auth STRING, {TAIL}")

# Topic name -> schema of its JSON payload, which is also its bronze log's schema.
TOPICS: dict[str, StructType] = {
    "auth_events": AUTH_EVENTS,
    "listen_events": LISTEN_EVENTS,
    "page_view_events": PAGE_VIEW_EVENTS,
    "status_change_events": STATUS_CHANGE_EVENTS,
}

# A message as a Kafka consumer sees it (and as an archived feed stores it).
TOPIC_MESSAGE = struct(
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

# Silver tables.
FACT_AUTH_EVENTS = struct(
    "ts BIGINT, ts_ts TIMESTAMP, userId BIGINT, sessionId BIGINT, level STRING, success BOOLEAN"
)
FACT_LISTEN_EVENTS = struct(
    "ts BIGINT, ts_ts TIMESTAMP, userId BIGINT, sessionId BIGINT, song STRING, artist STRING, "
    "duration DOUBLE, level STRING"
)
FACT_PAGE_VIEW_EVENTS = struct(
    "ts BIGINT, ts_ts TIMESTAMP, userId BIGINT, sessionId BIGINT, page STRING, method STRING, "
    "status BIGINT, level STRING"
)
DIM_USER = struct(
    "userId BIGINT, firstName STRING, lastName STRING, gender STRING, level STRING, registration BIGINT"
)
DIM_SONG = struct("song STRING, artist STRING, duration DOUBLE")
DIM_LOCATION = struct("city STRING, state STRING, zip STRING, lon DOUBLE, lat DOUBLE")
DIM_TIME = struct(
    "ts BIGINT, ts_ts TIMESTAMP, year INT, month INT, day INT, hour INT, minute INT"
)

SILVER: dict[str, StructType] = {
    "fact_auth_events": FACT_AUTH_EVENTS,
    "fact_listen_events": FACT_LISTEN_EVENTS,
    "fact_page_view_events": FACT_PAGE_VIEW_EVENTS,
    "dim_user": DIM_USER,
    "dim_song": DIM_SONG,
    "dim_location": DIM_LOCATION,
    "dim_time": DIM_TIME,
}

# Gold marts.
GOLD: dict[str, StructType] = {
    "daily_user_listen_counts": struct(
        "userId BIGINT, year INT, month INT, day INT, listen_count BIGINT"
    ),
    "weekday_mean_listening_time": struct("weekday INT, mean_listening_time DOUBLE"),
    "top_songs_by_play_count": struct("song STRING, play_count BIGINT"),
    "free_vs_paid_users_comparison": struct("level STRING, user_count BIGINT"),
    "mean_session_time": struct("userId BIGINT, avg_session_time DOUBLE"),
    "conversion_rates": struct(
        "userId BIGINT, free_count BIGINT, paid_count BIGINT, conversion_rate DOUBLE"
    ),
    "event_status_grouping": struct("status BIGINT, event_count BIGINT"),
    "new_user_week1_behavior": struct("userId BIGINT, new_user_behavior BIGINT"),
}

# Written-table report, as every refresh returns it.
TABLE_REPORT = struct("table_name STRING, row_count BIGINT")

"""Silver: facts and dimensions over the bronze logs.

Every function accepts a batch DataFrame or a stream. Facts are stateless, so
both routes give the same rows. Dimensions keep one row per key: a fixed choice
in batch, the first arrival in a stream. The ``*_distinct`` and ``dim_time_all``
variants are the dimensions as the SQL models define them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.time import calendar_parts, with_event_time
from eventlake.operators.dedup import dedup_stream, distinct_rows, first_per_key
from eventlake.schemas import (
    DIM_LOCATION,
    DIM_SONG,
    DIM_TIME,
    DIM_USER,
    FACT_AUTH_EVENTS,
    FACT_LISTEN_EVENTS,
    FACT_PAGE_VIEW_EVENTS,
)

DIM_USER_COLUMNS = DIM_USER.fieldNames()
DIM_SONG_COLUMNS = DIM_SONG.fieldNames()
DIM_LOCATION_COLUMNS = DIM_LOCATION.fieldNames()


def identified(df: DataFrame) -> DataFrame:
    """Events with a known user; the only cleaning rule of the silver layer."""
    return df.filter(F.col("userId").isNotNull())


def _fact(log: DataFrame, columns: list[str]) -> DataFrame:
    return with_event_time(identified(log)).select(*columns)


def fact_auth_events(auth: DataFrame) -> DataFrame:
    """One row per login attempt by a known user."""
    return _fact(auth, FACT_AUTH_EVENTS.fieldNames())


def fact_listen_events(listen: DataFrame) -> DataFrame:
    """One row per play by a known user."""
    return _fact(listen, FACT_LISTEN_EVENTS.fieldNames())


def fact_page_view_events(page: DataFrame) -> DataFrame:
    """One row per page request by a known user."""
    return _fact(page, FACT_PAGE_VIEW_EVENTS.fieldNames())


def _dimension(log: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    rows = identified(log)
    if rows.isStreaming:
        # The event's own columns spread a hot key, whose attributes hardly vary.
        event = ["ts", "sessionId", "itemInSession"]
        return dedup_stream(rows.select(*dict.fromkeys([*columns, *event])), keys, columns)
    return first_per_key(rows, keys, columns)


def dim_user(auth: DataFrame) -> DataFrame:
    """One row per userId from login events, frozen at its first-seen attributes."""
    return _dimension(auth, ["userId"], DIM_USER_COLUMNS)


def dim_song(listen: DataFrame) -> DataFrame:
    """One row per (song, artist) among plays by known users, with a duration."""
    return _dimension(listen, ["song", "artist"], DIM_SONG_COLUMNS)


def dim_location(auth: DataFrame) -> DataFrame:
    """One row per (city, state, zip) from login events, with coordinates."""
    return _dimension(auth, ["city", "state", "zip"], DIM_LOCATION_COLUMNS)


def _time_rows(seen: DataFrame) -> DataFrame:
    parts = calendar_parts("ts_ts")
    return seen.select("ts", "ts_ts", *[parts[c].alias(c) for c in DIM_TIME.fieldNames()[2:]])


def _event_times(*logs: DataFrame) -> DataFrame:
    union = None
    for log in logs:
        ts = log.select(F.col("ts"))
        union = ts if union is None else union.unionByName(ts)
    return union


def dim_time(auth: DataFrame, listen: DataFrame, page: DataFrame) -> DataFrame:
    """One row per distinct event millisecond in the three facts, with calendar parts.

    The three inputs share one deduplication: a ``ts`` seen in any of them is
    emitted once. A stream deduplicates in one step, as the key is the whole row.
    """
    seen = _event_times(identified(auth), identified(listen), identified(page))
    if seen.isStreaming:
        return _time_rows(with_event_time(dedup_stream(seen, ["ts"], spread=1)))
    return _time_rows(with_event_time(seen.distinct()))


def dim_user_distinct(auth: DataFrame) -> DataFrame:
    """One row per distinct combination of user attributes."""
    return distinct_rows(identified(auth), DIM_USER_COLUMNS)


def dim_song_distinct(listen: DataFrame) -> DataFrame:
    """One row per distinct (song, artist, duration)."""
    return distinct_rows(identified(listen), DIM_SONG_COLUMNS)


def dim_location_distinct(auth: DataFrame) -> DataFrame:
    """One row per distinct place and coordinate pair."""
    return distinct_rows(identified(auth), DIM_LOCATION_COLUMNS)


def dim_time_all(auth: DataFrame, listen: DataFrame, page: DataFrame) -> DataFrame:
    """Every distinct event millisecond of the three logs, anonymous events included."""
    return _time_rows(with_event_time(_event_times(auth, listen, page).distinct()))


def silver_tables(auth: DataFrame, listen: DataFrame, page: DataFrame) -> dict[str, DataFrame]:
    """The seven silver tables, keyed by name, over three bronze logs."""
    return {
        "fact_auth_events": fact_auth_events(auth),
        "fact_listen_events": fact_listen_events(listen),
        "fact_page_view_events": fact_page_view_events(page),
        "dim_user": dim_user(auth),
        "dim_song": dim_song(listen),
        "dim_location": dim_location(auth),
        "dim_time": dim_time(auth, listen, page),
    }

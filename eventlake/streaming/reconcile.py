"""Plays matched with their page requests while both logs come in.

A play and a request of one user in one second are partners. The state holds only the seconds
with events that have none yet, so it shrinks as partners arrive, hours later or in any order. As for the visits, the day of
a part of the users is one state. Every change is appended to a table, as a number to add: new pairs, and events that began or
ceased to miss their partner. Readers sum them up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlake.lake import Lake
from eventlake.sources.sinks import append_stream
from eventlake.streaming.visits import distinct_events

COUNTS = ["matched", "plays_only", "requests_only"]
CHANGES = f"userId bigint, day bigint, second bigint, {', '.join(f'{c} bigint' for c in COUNTS)}"


def summed(rows: np.ndarray) -> np.ndarray:
    """Rows (user, second, plays, requests) of one day, added up by user and second."""
    if not len(rows):
        return rows
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    first = np.flatnonzero(np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
    return np.column_stack([rows[first, :2], np.add.reduceat(rows[:, 2:], first)])


def paired(events: np.ndarray) -> tuple[np.ndarray, int]:
    """Events (user, second, plays, requests) matched: those left without a partner, and the number of pairs."""
    events = summed(events)
    pairs = events[:, 2:].min(axis=1)
    events[:, 2:] -= pairs[:, None]
    return events[events[:, 2:].any(axis=1)], int(pairs.sum())


def _match(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (known,) = state.get if state.exists else (b"",)
    before = waiting = np.frombuffer(known, np.int64).reshape(-1, 4)
    matched = 0
    for batch in batches:
        is_play = batch["log"].to_numpy(np.int64) == 0
        own = np.column_stack([batch["userId"].to_numpy(np.int64), batch["ts"].to_numpy(np.int64) // 1000, is_play, ~is_play])
        waiting, pairs = paired(np.concatenate([waiting, own]))
        matched += pairs
    state.update((waiting.tobytes(),))
    changes = summed(np.concatenate([waiting, before * [1, 1, -1, -1]]))
    changes = changes[changes[:, 2:].any(axis=1)]
    # The first row has the pairs, the others the seconds whose events without a partner have changed.
    rows = np.concatenate([[[0, 0, matched, 0, 0]], np.insert(changes, 2, 0, axis=1)])
    found = pd.DataFrame(rows, columns=["userId", "second", *COUNTS]).assign(day=key[1])
    for name in ("userId", "second"):
        found[name] = found[name].astype("Int64").mask(np.arange(len(found)) == 0)
    yield found[["userId", "day", "second", *COUNTS]]


def start_matching(listen: DataFrame, page_views: DataFrame, lake: Lake, available_now: bool = False, state_partitions: int | None = None) -> StreamingQuery:
    """Match the streams of plays and of page requests for 'NextSong'; a restart goes on from the checkpoint."""
    events = distinct_events([listen, page_views.where("page = 'NextSong'")])
    changes = events.groupBy("part", "day").applyInPandasWithState(_match, CHANGES, "waiting binary", "append", GroupStateTimeout.NoTimeout)
    return append_stream(changes, lake.silver("play_matches"), lake.checkpoint("silver", "play_matches"), available_now=available_now, state_partitions=state_partitions, count_keys=False)


def _changes(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.schema(CHANGES).parquet(lake.silver("play_matches"))


def unmatched_events(spark: SparkSession, lake: Lake) -> DataFrame:
    """The user, day and second of plays and requests without a partner, with how many of each."""
    left = _changes(spark, lake).where("second IS NOT NULL").groupBy("userId", "day", "second").agg(*[F.sum(c).alias(c) for c in COUNTS[1:]])
    return left.where("plays_only > 0 OR requests_only > 0")


def daily_matches(spark: SparkSession, lake: Lake) -> DataFrame:
    """Per UTC date the pairs, the plays without a request and the requests without a play."""
    days = _changes(spark, lake).groupBy("day").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return days.select(F.date_from_unix_date(F.col("day").try_cast("int")).alias("date"), *COUNTS)

"""Visits followed live: each is summed up once its user has been quiet for half an hour.

A stateful stream keeps each user's visits of a day: begin, end and number of events. New events extend, join or
add visits, however late they come. What is known is appended to a table as a new version of that
user's day; readers take the latest version. A timer reports the newest visit when nothing follows it.

The users are dealt into a fixed number of parts, and a part's day is one state, worked on as one array. So the calls and
states stay as many as the days have parts, however many users there are.

Repeated rows are dropped first, by a digest of the whole row that is remembered for good, like the keys of the
streamed dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventlake.functions.digest import row_digest
from eventlake.lake import Lake
from eventlake.operators.behaviour import epoch_day, milliseconds
from eventlake.sources.sinks import append_stream

QUIET_MS = 1_800_000
#: Parts that the users are dealt into. State is kept by them, so a checkpoint belongs to one number.
PARTS = 64
COUNTS = {"auth_events": "logins", "listen_events": "plays", "page_view_events": "page_views"}
VISIT = ["started_at", "ended_at", *COUNTS.values()]
VERSIONS = f"userId bigint, day bigint, version bigint, {', '.join(f'{c} bigint' for c in VISIT)}"
#: What the state has of a visit: also when its last event came in, and whether it has been reported as it is.
KNOWN = ["userId", *VISIT, "seen", "shown"]


def joined(visits: np.ndarray, quiet_ms: int) -> np.ndarray:
    """Visits of a day (rows of KNOWN) that begin at most ``quiet_ms`` after another's end of the same user become one with it.

    The users' days are laid on one line, one after the other and more than ``quiet_ms`` apart. The result has its order.
    """
    start = visits[:, 1].min()
    offset = np.unique(visits[:, 0], return_inverse=True)[1] * (visits[:, 2].max() - start + quiet_ms + 1) - start
    begin = visits[:, 1] + offset
    order = np.argsort(begin, kind="stable")
    visits, begin, latest_end = visits[order], begin[order], np.maximum.accumulate((visits[:, 2] + offset)[order])
    first = np.flatnonzero(np.concatenate([[True], begin[1:] - latest_end[:-1] > quiet_ms]))
    most = np.maximum.reduceat(visits, first)
    sums = np.add.reduceat(visits[:, 3:-2], first)
    return np.column_stack([visits[first, :2], most[:, 2], sums, most[:, -2], np.minimum.reduceat(visits[:, -1], first)])


def _follow(quiet_ms: int, report_open: bool):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        version, known = state.get if state.exists else (0, b"")
        visits = np.frombuffer(known, np.int64).reshape(-1, len(KNOWN)).copy()
        now = state.getCurrentProcessingTimeMs()
        for batch in batches:
            ts, log = batch["ts"].to_numpy(np.int64), batch["log"].to_numpy(np.int64)
            own = [batch["userId"].to_numpy(np.int64), ts, ts, *[log == i for i in range(len(COUNTS))], np.full(len(ts), now), np.zeros(len(ts))]
            visits = joined(np.concatenate([visits, np.column_stack([c.astype(np.int64) for c in own])]), quiet_ms)
        user, seen, shown = visits[:, 0], visits[:, -2], visits[:, -1]
        # A user's newest visit can go on until nothing has followed for the quiet period.
        newest = np.append(user[1:] != user[:-1], True)
        going_on = newest & (shown == 0) & (now - seen < quiet_ms) & (not report_open)
        changed = np.isin(user, user[~going_on & (shown == 0)])
        report = visits[changed & ~going_on]
        visits[~going_on, -1] = 1
        state.update((version + 1, visits.tobytes()))
        if going_on.any():
            state.setTimeoutDuration(max(1, int(seen[going_on].min()) + quiet_ms - now))
        if len(report):
            yield pd.DataFrame(report[:, :-2], columns=KNOWN[:-2]).assign(day=key[1], version=version + 1)[["userId", "day", "version", *VISIT]]

    return update


def distinct_events(logs: list[DataFrame]) -> DataFrame:
    """(log, userId, part, day, ts) of the streams' events with a user and a time, repeated rows once; ``log`` is a position in ``logs``."""
    events = []
    for i, log in enumerate(logs):
        known = log.where("userId IS NOT NULL AND ts IS NOT NULL")
        events.append(known.select(F.lit(i).alias("log"), "userId", milliseconds().alias("ts"), row_digest(log, F.lit(i)).alias("row")))
    distinct = reduce(DataFrame.unionByName, events).dropDuplicates(["row"])
    return distinct.select("log", "userId", F.pmod(F.hash("userId"), F.lit(PARTS)).alias("part"), epoch_day("ts").alias("day"), "ts")


def latest_versions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows last reported for each user and day."""
    versions = spark.read.schema(schema).parquet(path)
    latest = versions.groupBy("userId", "day").agg(F.max("version").alias("version"))
    return versions.join(latest, ["userId", "day", "version"])


def visit_versions(logs: dict[str, DataFrame], quiet_ms: int = QUIET_MS, report_open: bool = False) -> DataFrame:
    """The stream of reported visits, by user and day, from streams of the logs in COUNTS.

    With ``report_open`` the newest visits are reported at once too, without timers, which suits a run that ends with
    the data; a later event then corrects them.
    """
    timer = GroupStateTimeout.NoTimeout if report_open else GroupStateTimeout.ProcessingTimeTimeout
    return distinct_events([logs[name] for name in COUNTS]).groupBy("part", "day").applyInPandasWithState(
        _follow(quiet_ms, report_open), VERSIONS, "version bigint, visits binary", "append", timer
    )


def start_visits(logs: dict[str, DataFrame], lake: Lake, quiet_ms: int = QUIET_MS, available_now: bool = False, state_partitions: int | None = None) -> StreamingQuery:
    """Append what ``visit_versions`` reports to the lake; a restart goes on from the checkpoint.

    Timers would keep a run with ``available_now`` from ending, so it has none. State with timers cannot be read without,
    so a lake is either followed continuously or brought up to date by bounded runs.
    """
    versions = visit_versions(logs, quiet_ms, report_open=available_now)
    return append_stream(versions, lake.silver("visit_versions"), lake.checkpoint("silver", "visit_versions"), available_now=available_now, state_partitions=state_partitions, count_keys=False)


def read_visits(spark: SparkSession, lake: Lake, quiet_ms: int = QUIET_MS) -> DataFrame:
    """The visits as last reported, one row each. Those that run past midnight are put together from their days."""
    parts = latest_versions(spark, lake.silver("visit_versions"), VERSIONS)
    before = Window.partitionBy("userId").orderBy("started_at").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("started_at") - F.max("ended_at").over(before) > quiet_ms, F.lit(True))
    so_far = Window.partitionBy("userId").orderBy("started_at")
    numbered = parts.withColumn("begins", begins).withColumn("visit", F.count_if(F.col("begins")).over(so_far))
    return numbered.groupBy("userId", "visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *[F.sum(c).alias(c) for c in COUNTS.values()]
    ).drop("visit")

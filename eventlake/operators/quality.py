"""Validation: what the raw feed and the bronze logs hold before they are modelled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.functions.decode import all_fields_null, parse_payload
from eventlake.functions.digest import row_digest
from eventlake.functions.time import event_time
from eventlake.schemas import TOPICS, struct

EVENT_TIME_ONLY = struct("ts BIGINT")
# The fields of all topics; a field has the same type in every topic that has it.
ANY_TOPIC = StructType(list({f.name: f for schema in TOPICS.values() for f in schema.fields}.values()))


def count_repeats(df: DataFrame, scope: list[str], compared: list[str]) -> DataFrame:
    """Per ``scope`` group, rows equal in ``compared`` to another row of the group,
    counting all but one row of each set of equals; NULL equals NULL.

    Copies are counted where they are read, before the shuffle, so a row repeated
    very often reaches the next task as one row per task.
    """
    sets = df.groupBy(*scope, *compared).agg(F.count(F.lit(1)).alias("__copies"))
    return sets.groupBy(*scope).agg(F.sum(F.col("__copies") - F.lit(1)).alias("repeated"))


def _repeats(messages: DataFrame) -> DataFrame:
    """Per topic, messages whose key and value repeat a message at a lower offset."""
    per_partition = count_repeats(messages, ["topic", "partition"], ["key", "value"])
    return per_partition.groupBy("topic").agg(F.sum("repeated").alias("repeated"))


def topic_payload_quality(messages: DataFrame) -> DataFrame:
    """Per topic: messages, undecodable payloads, payloads without a user, repeats.

    Each payload is parsed once, against the fields of all topics together; only those of
    the message's own topic count. A topic without a known schema has nothing to decode.
    """
    parsed = messages.select("topic", parse_payload("value", ANY_TOPIC).alias("__p"))
    empty, no_user = F.lit(True), ~F.col("topic").isin(*TOPICS) | F.col("__p.userId").isNull()
    for topic, schema in TOPICS.items():
        empty = F.when(F.col("topic") == topic, all_fields_null(F.col("__p"), schema)).otherwise(empty)
    counts = parsed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(empty).alias("unparsed"),
        F.count_if(no_user).alias("no_user"),
    )
    return (
        counts.join(_repeats(messages), "topic", "left")
        .select(
            "topic",
            "messages",
            "unparsed",
            "no_user",
            F.coalesce(F.col("repeated"), F.lit(0)).cast("bigint").alias("repeated"),
        )
    )


# ts values from 1970-01-01 up to 1971-01-01 in epoch milliseconds: times sent in seconds land here.
YEAR_1970_MS = 31536000000


def _log_checks(log: DataFrame) -> DataFrame:
    """One row with the figures of a log, all from one count of its distinct rows.

    Rows are told apart by their digest, with the checks they meet as the bits of a number, so that a task holds a few dozen
    bytes for each and not the whole row.
    """
    copies = F.col("__copies")
    checks = {
        "no_user": F.col("userId").isNull(),
        "no_session": F.col("sessionId").isNull(),
        "no_time": F.col("ts").isNull(),
        "ts_in_1970": (F.col("ts") >= F.lit(0)) & (F.col("ts") < F.lit(YEAR_1970_MS)),
        "odd_level": ~F.col("level").isin("free", "paid"),
    }
    met = reduce(Column.bitwiseOR, [F.when(check, F.lit(1 << i)).otherwise(F.lit(0)) for i, check in enumerate(checks.values())])
    distinct = log.select(row_digest(log).alias("__row"), met.alias("__met")).groupBy("__row", "__met").agg(F.count(F.lit(1)).alias("__copies"))
    sums = {"rows": F.sum(copies)} | {name: F.sum(F.when(F.col("__met").bitwiseAND(F.lit(1 << i)) != 0, copies)) for i, name in enumerate(checks)}
    sums["repeated"] = F.sum(copies - F.lit(1))
    return distinct.agg(*[F.coalesce(value, F.lit(0)).cast("bigint").alias(name) for name, value in sums.items()])


def log_quality(logs: dict[str, DataFrame]) -> DataFrame:
    """Per bronze log: rows, rows without user, session or time, times in 1970,
    levels other than exactly 'free', 'paid' or NULL, and exact repeats."""
    parts = [_log_checks(log).select(F.lit(name).alias("log"), "*") for name, log in logs.items()]
    return reduce(DataFrame.unionByName, parts)


# Lag of a message behind its event: bucket label and upper bound in milliseconds, in order.
LAG_BUCKETS = [("under 1 minute", 60_000), ("under 1 hour", 3_600_000), ("under 1 day", 86_400_000)]


def ingest_lag(messages: DataFrame) -> DataFrame:
    """Per topic, messages by how long after their event time they reached the broker.

    The lag is the broker timestamp minus the decoded event ``ts``, in
    milliseconds. Buckets: ``no event time`` (undecodable, missing or out-of-range
    ``ts``), ``before event`` (negative lag), then the buckets of ``LAG_BUCKETS``,
    and ``1 day or more``. A stream with a watermark would drop the late buckets.
    """
    # Every topic carries ts as BIGINT, and fields decode independently, so a
    # ts-only schema gives the same value as the topic's full schema.
    parsed_ts = parse_payload("value", EVENT_TIME_ONLY)["ts"]
    event_ms = F.when(F.col("topic").isin(*TOPICS), parsed_ts)
    broker_ms = F.unix_millis(F.col("timestamp"))
    lag = F.try_subtract(broker_ms, event_ms)
    known = event_ms.isNotNull() & event_time(event_ms).isNotNull() & lag.isNotNull()
    bucket = F.when(~known, F.lit("no event time")).when(lag < 0, F.lit("before event"))
    for label, bound in LAG_BUCKETS:
        bucket = bucket.when(lag < F.lit(bound), F.lit(label))
    bucket = bucket.otherwise(F.lit("1 day or more"))
    return messages.groupBy("topic", bucket.alias("lag")).agg(F.count(F.lit(1)).alias("messages"))

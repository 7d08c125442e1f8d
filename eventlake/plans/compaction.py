"""Compaction: logs that grew as many small files, stored anew by event date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.lake import Lake
from eventlake.operators.behaviour import epoch_day

EVENT_DATE = "event_date"


def compact_log(log: DataFrame, path: str) -> DataFrame:
    """Store ``log`` at the new folder ``path``, divided by UTC event date, and read it back.

    Rebalancing gathers a date's rows in few files and splits a date that is too large for
    one. Events without a time go under a NULL date. The old files are only read, so an
    interrupted run leaves them as they were.
    """
    dated = log.withColumn(EVENT_DATE, F.date_from_unix_date(epoch_day("ts").try_cast("int")))
    dated.hint("rebalance", F.col(EVENT_DATE)).write.partitionBy(EVENT_DATE).parquet(path)
    return log.sparkSession.read.schema(dated.schema).parquet(path)


def compact_logs(logs: dict[str, DataFrame], lake: Lake) -> DataFrame:
    """Compact each log into the new ``lake``; report the rows stored per log and event date."""
    stored = {name: compact_log(log, lake.bronze(name)) for name, log in logs.items()}
    counts = [
        df.groupBy(EVENT_DATE).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), EVENT_DATE, "row_count")
        for name, df in stored.items()
    ]
    return reduce(DataFrame.unionByName, counts)

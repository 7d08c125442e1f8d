"""Sinks: append-only Parquet streams, replaced batch tables, views and served tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNT_KEYS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def append_stream(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    name: str | None = None,
    available_now: bool = False,
    state_partitions: int | None = None,
    count_keys: bool = True,
) -> StreamingQuery:
    """Append each micro-batch of a stream to a Parquet folder.

    The checkpoint holds the consumed source offsets and any state; the file
    sink's commit log makes a restart resume without writing a row twice.
    With ``available_now`` the query consumes what is present and stops.

    A stateful query keeps its state in as many partitions as
    ``spark.sql.shuffle.partitions`` says at its first start; later starts reuse
    that number from the checkpoint. ``state_partitions`` sets it for this query
    alone: the query takes its own copy of the session settings when it starts.
    State is kept in RocksDB on executor disks and not in the JVM heap, because the
    dimensions remember every key; a query restarted from an older checkpoint keeps its store.
    Without ``count_keys`` its progress doesn't tell how many there are, which saves a lookup for each new one.
    """
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    settings = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE, COUNT_KEYS: str(count_keys).lower()}
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    conf = stream.sparkSession.conf
    previous = {key: conf.get(key, None) for key in settings}
    for key, value in settings.items():
        conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace a table's Parquet files with the rows of ``df``."""
    df.write.mode("overwrite").parquet(path)


def publish_view(df: DataFrame, name: str) -> None:
    """Name a DataFrame as a session view for SQL."""
    df.createOrReplaceTempView(name)


def publish_table(df: DataFrame, name: str, path: str, database: str = "gold") -> str:
    """Materialize ``df`` as a catalog table ``database.name`` stored under ``path``.

    Each call writes a folder of its own there and then points the table at it. If the write fails,
    the table still serves its earlier rows. Earlier folders are left for readers that still use them.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    qualified = f"{database}.{name}"
    exists = spark.catalog.tableExists(qualified)
    if exists and spark.catalog.getTable(qualified).tableType != "EXTERNAL":
        raise ValueError(f"{qualified} exists and is not an external table")
    folder = f"{path.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    if exists:
        spark.sql(f"DROP TABLE {qualified}")
    spark.catalog.createTable(qualified, path=folder, source="parquet", schema=df.schema)
    return qualified


# Unsigned serving types -> (next wider signed Spark type, smallest, largest value).
UNSIGNED_TYPES = {
    "UInt8": ("SMALLINT", 0, 255),
    "UInt16": ("INT", 0, 65535),
    "UInt32": ("BIGINT", 0, 4294967295),
    "UInt64": ("DECIMAL(20,0)", 0, 18446744073709551615),
}


def serve_table(spark: SparkSession, name: str, path: str, columns: dict[str, str]) -> DataFrame:
    """Expose a table's files for SQL under declared column types, without copying.

    The view ``name`` serves each column of ``columns`` under its declared type: an unsigned
    type is served as the next wider signed one, and a value outside its declared range
    raises an error. The view looks the files up whenever it is used, so it follows a table that is replaced.
    """
    selects = []
    for column, declared in columns.items():
        if declared in UNSIGNED_TYPES:
            served, low, high = UNSIGNED_TYPES[declared]
            selects.append(
                f"CASE WHEN `{column}` IS NULL OR `{column}` BETWEEN {low} AND {high} "
                f"THEN CAST(`{column}` AS {served}) "
                f"ELSE raise_error('{column} outside {declared}') END AS `{column}`"
            )
        else:
            selects.append(f"CAST(`{column}` AS {declared}) AS `{column}`")
    files = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS SELECT {', '.join(selects)} FROM parquet.`{files}`")
    return spark.table(name)

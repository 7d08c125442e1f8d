"""Topic sources: the live broker feed, or an archived copy of it.

Both give the broker's message columns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``), so the decoding
that follows does not care which one it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.schemas import TOPIC_MESSAGE
from eventlake.sources.tables import stream_path


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "earliest",
    **options: str,
) -> DataFrame:
    """Subscribe to one Kafka topic as a stream, from ``starting`` on first start.

    Later starts resume from the offsets in the query's checkpoint. Needs the
    Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def read_topic_archive(
    spark: SparkSession, path: str, topic: str | None = None, streaming: bool = True, **options: str
) -> DataFrame:
    """Read messages archived as Parquet with the broker's columns.

    As a stream, files added to the folder later are picked up by the next
    micro-batch, and a checkpoint records which files were consumed; ``options``
    go to the file source (``maxFilesPerTrigger`` bounds a batch). The topic
    filter is pushed into the Parquet scan.
    """
    if streaming:
        reader = spark.readStream.schema(TOPIC_MESSAGE)
        for key, value in options.items():
            reader = reader.option(key, value)
        df = reader.parquet(stream_path(path))
    else:
        df = spark.read.schema(TOPIC_MESSAGE).parquet(path)
    if topic is not None:
        df = df.filter(F.col("topic") == F.lit(topic))
    return df

"""Table reads: batch scans, streams over Parquet folders, and the catalog."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_path(path: str) -> str:
    """A path a file stream can tail.

    A file stream lists a folder, or the files a glob matches. A path naming a
    single Parquet file is turned into a glob that matches that file alone.
    """
    head, tail = posixpath.split(path.rstrip("/"))
    if tail.endswith(".parquet") and not any(ch in tail for ch in "*?[{"):
        return f"{head}/{{{tail}}}"
    return path


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Batch scan of a Parquet table under a declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of a Parquet table with the schema found in its files."""
    return spark.read.parquet(path)


def read_stream(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """Tail a Parquet table as a stream; files committed later arrive in later batches."""
    reader = spark.readStream.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.parquet(stream_path(path))


def read_model(spark: SparkSession, name: str) -> DataFrame:
    """Read a table or view by its catalog name."""
    return spark.table(name)


def register_tables(
    spark: SparkSession, paths: dict[str, str], database: str | None = None
) -> list[str]:
    """Name Parquet folders as external catalog tables, without copying data.

    The schema comes from the files. A name already held by an external table is
    pointed at the new location; a managed table of that name is left alone and
    reported as an error, since replacing it would delete its data.
    """
    names = []
    for name, path in paths.items():
        qualified = f"{database}.{name}" if database else name
        # A temporary view of the name would shadow the table; it holds no data.
        if not database and spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType == "TEMPORARY":
                spark.catalog.dropTempView(name)
        if spark.catalog.tableExists(qualified):
            if spark.catalog.getTable(qualified).tableType != "EXTERNAL":
                raise ValueError(f"{qualified} exists and is not an external table")
            spark.sql(f"DROP TABLE {qualified}")
        spark.catalog.createTable(qualified, path=path, source="parquet")
        names.append(qualified)
    return names

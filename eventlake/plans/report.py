"""Reports of what a refresh stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stored_rows(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per table: its name and the number of rows stored at its path."""
    report = None
    for name, path in paths.items():
        counted = spark.read.parquet(path).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
        row = counted.select(F.lit(name).alias("table_name"), F.col("row_count"))
        report = row if report is None else report.unionByName(row)
    return report


def table_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table or view: its name and row count."""
    report = None
    for name, df in tables.items():
        counted = df.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
        row = counted.select(F.lit(name).alias("table_name"), F.col("row_count"))
        report = row if report is None else report.unionByName(row)
    return report

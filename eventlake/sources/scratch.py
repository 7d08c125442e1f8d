"""Intermediate results in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlake.lake import run_lake


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    What is read back is computed once, has no lineage to repeat after a lost executor, and carries no
    partitioning, so that adaptive execution can split a hot key in the joins that follow.
    """
    spark = df.sparkSession
    path = run_lake(spark, name).table("scratch", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

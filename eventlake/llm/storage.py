"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, functions as F

from eventlake.lake import shared_folder


def new_folder(spark, name: str) -> str:
    """A path of its own for one run, under the shared checkpoint folder."""
    return f"{shared_folder(spark).rstrip('/')}/eventlake/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    The lineage ends here: whatever is lost later is read again from the files, not
    computed again. The table read back has no partitioning, so a join that follows
    shuffles both sides and adaptive execution can split its hot keys.
    """
    spark = df.sparkSession
    folder = new_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


#: A key of each row's own; document ids can be missing or shared.
ROW = "__row"


def with_row_keys(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the column ROW, stored so that a row keeps its key however often it is read."""
    return stored(df.withColumn(ROW, F.monotonically_increasing_id()), name)

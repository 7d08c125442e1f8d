"""Where the lake's tables and stream checkpoints live.

Every table is one unpartitioned Parquet folder ``<root>/<layer>/<table>``; a
stream writing it keeps its checkpoint in ``<root>/<layer>/checkpoints/<table>``.
``root`` can be any Hadoop-compatible URI (``hdfs://``, ``s3a://``, a local path).
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"


@dataclass(frozen=True)
class Lake:
    root: str

    def table(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def checkpoint(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/checkpoints/{name}"

    def bronze(self, name: str) -> str:
        return self.table(BRONZE, name)

    def silver(self, name: str) -> str:
        return self.table(SILVER, name)

    def gold(self, name: str) -> str:
        return self.table(GOLD, name)

    def child(self, name: str) -> Lake:
        return Lake(f"{self.root.rstrip('/')}/{name}")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    A local session with no such setting gets a fresh temporary folder, which is
    then also made the session's checkpoint folder. On a cluster the setting is
    required, because a machine-local folder is not visible to every executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="eventlake-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_lake(spark: SparkSession, name: str) -> Lake:
    """A new, empty lake for one run of a job, under the shared folder."""
    return Lake(f"{shared_folder(spark).rstrip('/')}/eventlake/{name}-{uuid.uuid4().hex[:12]}")

"""The whole flow from the raw feed: four ingests, silver, then gold.

The ingests run as bounded streams with checkpoints; silver is computed only
after every ingest has committed, and gold only after silver is stored, so no
mart sees a fact before its dimension row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlake.lake import Lake
from eventlake.plans.refresh import read_bronze, refresh_gold, refresh_silver
from eventlake.plans.report import stored_rows
from eventlake.schemas import TOPICS
from eventlake.streaming.ingest import ingest_available


def full_refresh(messages_by_topic: dict[str, DataFrame], lake: Lake) -> DataFrame:
    """Ingest every topic, rebuild silver from three logs and gold from silver.

    ``messages_by_topic`` maps each topic to a stream of its broker messages.
    Reports every written table: four logs, seven silver tables, eight marts.
    """
    spark = next(iter(messages_by_topic.values())).sparkSession
    ingest_available(messages_by_topic, lake)
    bronze = read_bronze(spark, {t: lake.bronze(t) for t in TOPICS})
    silver_report = refresh_silver(bronze, lake)
    gold_report = refresh_gold(spark, lake)
    bronze_report = stored_rows(spark, {t: lake.bronze(t) for t in TOPICS})
    return bronze_report.unionByName(silver_report).unionByName(gold_report)

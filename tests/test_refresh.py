"""Batch refreshes replace their tables, and a rerun stores the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlake.lake import Lake
from eventlake.plans.full_refresh import full_refresh
from eventlake.plans.refresh import read_bronze, refresh_gold, refresh_silver
from eventlake.schemas import GOLD, SILVER, TOPICS
from eventlake.sources.topics import read_topic_archive
from tests.compare import normalize


def _stored(spark, path, schema):
    return normalize([tuple(r) for r in spark.read.schema(schema).parquet(path).collect()])


def _paths(tables_dir):
    return {n: f"{tables_dir}/{n}.parquet" for n in ["auth_events", "listen_events", "page_view_events"]}


def test_silver_and_gold_reruns_store_the_same_rows(spark, sf0001, scratch):
    lake = Lake(scratch)
    first_silver = {r.table_name: r.row_count for r in refresh_silver(read_bronze(spark, _paths(sf0001)), lake).collect()}
    silver_rows = {n: _stored(spark, lake.silver(n), s) for n, s in SILVER.items()}
    first_gold = {r.table_name: r.row_count for r in refresh_gold(spark, lake).collect()}
    gold_rows = {n: _stored(spark, lake.gold(n), s) for n, s in GOLD.items()}
    assert set(first_silver) == set(SILVER) and set(first_gold) == set(GOLD)
    assert {n: len(v) for n, v in silver_rows.items()} == first_silver
    assert {n: len(v) for n, v in gold_rows.items()} == first_gold

    again_silver = refresh_silver(read_bronze(spark, _paths(sf0001)), lake).collect()
    again_gold = refresh_gold(spark, lake).collect()
    assert {r.table_name: r.row_count for r in again_silver} == first_silver
    assert {r.table_name: r.row_count for r in again_gold} == first_gold
    assert {n: _stored(spark, lake.silver(n), s) for n, s in SILVER.items()} == silver_rows
    assert {n: _stored(spark, lake.gold(n), s) for n, s in GOLD.items()} == gold_rows


def test_full_refresh_reports_nineteen_tables(spark, sf0001, scratch):
    feed = f"{sf0001}/topic_messages.parquet"
    report = full_refresh({t: read_topic_archive(spark, feed, t) for t in TOPICS}, Lake(scratch))
    counts = {r.table_name: r.row_count for r in report.collect()}
    assert len(counts) == 19
    per_topic = {
        r.topic: r["count"] for r in spark.read.parquet(feed).groupBy("topic").count().collect()
    }
    for topic in TOPICS:
        assert counts[topic] == per_topic.get(topic, 0)
    messages = spark.read.parquet(feed)
    listen_with_user = (
        messages.filter(F.col("topic") == "listen_events")
        .select(F.get_json_object(F.col("value").cast("string"), "$.userId").alias("u"))
        .count()
    )
    assert counts["fact_listen_events"] <= listen_with_user

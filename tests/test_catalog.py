"""Catalog names over stored files: sources, served marts and the SQL route."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlake.lake import Lake
from eventlake.plans.catalog import register_bronze_sources, serve_daily_user_listen_counts, serve_gold_marts
from eventlake.schemas import GOLD
from eventlake.sources.sinks import overwrite_table, publish_table


def test_sources_are_external_tables_over_the_files(spark, sf0001):
    paths = {n: f"{sf0001}/{n}.parquet" for n in ["auth_events", "listen_events", "page_view_events"]}
    report = {r.table_name: r.row_count for r in register_bronze_sources(spark, paths).collect()}
    for name, path in paths.items():
        assert report[name] == spark.read.parquet(path).count()
        assert spark.catalog.getTable(name).tableType == "EXTERNAL"
    assert not spark.catalog.tableExists("status_change_events")


def test_a_managed_table_is_never_replaced(spark, sf0001):
    spark.sql("CREATE DATABASE IF NOT EXISTS guarded")
    spark.sql("CREATE TABLE IF NOT EXISTS guarded.auth_events (x INT) USING parquet")
    with pytest.raises(ValueError):
        register_bronze_sources(
            spark, {n: f"{sf0001}/{n}.parquet" for n in ["auth_events", "listen_events", "page_view_events"]}, "guarded"
        )


def test_served_mart_types_and_range_check(spark, scratch):
    path = f"{scratch}/daily"
    good = spark.createDataFrame([(1, 2025, 1, 9, 3)], GOLD["daily_user_listen_counts"])
    good.write.parquet(path)
    served = serve_daily_user_listen_counts(spark, path)
    assert [f.dataType.simpleString() for f in served.schema.fields] == ["bigint", "int", "smallint", "smallint", "bigint"]
    assert [tuple(r) for r in served.collect()] == [(1, 2025, 1, 9, 3)]
    bad = f"{scratch}/bad"
    spark.createDataFrame([(1, 2025, 300, 9, 3)], GOLD["daily_user_listen_counts"]).write.parquet(bad)
    with pytest.raises(Exception):
        serve_daily_user_listen_counts(spark, bad).collect()


def test_published_table_lives_at_its_path(spark, scratch):
    df = spark.range(3).withColumnRenamed("id", "n")
    name = publish_table(df, "numbers", f"{scratch}/numbers", "gold_test")
    assert spark.table(name).count() == 3
    assert spark.catalog.getTable(name).tableType == "EXTERNAL"
    publish_table(df.limit(1), "numbers", f"{scratch}/numbers", "gold_test")
    assert spark.table(name).count() == 1
    with pytest.raises(Exception):
        publish_table(df.select(F.raise_error(F.lit("broken")).alias("n")), "numbers", f"{scratch}/numbers", "gold_test")
    assert spark.table(name).count() == 1


def test_served_marts_follow_a_replacement(spark, scratch):
    lake = Lake(scratch)
    for name, schema in GOLD.items():
        spark.createDataFrame([], schema).write.parquet(lake.gold(name))
    assert {r.table_name: r.row_count for r in serve_gold_marts(spark, lake).collect()} == dict.fromkeys(GOLD, 0)
    overwrite_table(spark.createDataFrame([("a song", 3)], GOLD["top_songs_by_play_count"]), lake.gold("top_songs_by_play_count"))
    assert [tuple(r) for r in spark.table("top_songs_by_play_count").collect()] == [("a song", 3)]


def test_registration_replaces_an_earlier_registration_and_a_view(spark, sf0001, sf001):
    from eventlake.sources.tables import register_tables

    spark.range(1).createOrReplaceTempView("listen_events")
    register_tables(spark, {"listen_events": f"{sf0001}/listen_events.parquet"})
    assert spark.table("listen_events").count() == spark.read.parquet(f"{sf0001}/listen_events.parquet").count()
    register_tables(spark, {"listen_events": f"{sf001}/listen_events.parquet"})
    assert spark.table("listen_events").count() == spark.read.parquet(f"{sf001}/listen_events.parquet").count()
    assert spark.read.parquet(f"{sf0001}/listen_events.parquet").count() > 0

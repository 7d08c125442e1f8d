"""Streams: restarts resume without loss or repeats, and streamed tables equal batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlake.lake import Lake
from eventlake.operators import silver
from eventlake.operators.dedup import dedup_stream
from eventlake.plans.refresh import read_bronze, refresh_silver
from eventlake.schemas import LISTEN_EVENTS, SILVER, TOPIC_MESSAGE, TOPICS, struct
from eventlake.sources.sinks import append_stream
from eventlake.sources.tables import read_stream, read_table
from eventlake.sources.topics import read_topic_archive
from eventlake.streaming.ingest import start_ingest
from eventlake.streaming.runner import await_all
from eventlake.streaming.silver import SILVER_INPUTS, run_silver
from tests.compare import normalize

KV = struct("key BIGINT, value STRING, ts BIGINT")


def _run(stream, path, checkpoint):
    await_all([append_stream(stream, path, checkpoint, available_now=True)])


def _sink(spark, path, schema):
    return normalize([tuple(r) for r in spark.read.schema(schema).parquet(path).collect()])


def test_dedup_stream_restart(spark, scratch):
    source, sink, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"

    def run():
        stream = dedup_stream(read_stream(spark, source, KV), ["key"]).select("key", "value")
        _run(stream, sink, ck)

    schema_out = struct("key BIGINT, value STRING")
    spark.createDataFrame([(1, "first", 1000), (None, "n1", 1000), (None, "n1", 1000)], KV).write.mode("append").parquet(source)
    run()
    assert _sink(spark, sink, schema_out) == normalize([(1, "first"), (None, "n1")])
    spark.createDataFrame([(1, "older", 5), (2, "late", 5)], KV).write.mode("append").parquet(source)
    run()
    assert _sink(spark, sink, schema_out) == normalize([(1, "first"), (None, "n1"), (2, "late")])
    run()
    assert _sink(spark, sink, schema_out) == normalize([(1, "first"), (None, "n1"), (2, "late")])


def test_ingest_restart_equals_one_run(spark, sf0001, scratch):
    feed = spark.read.parquet(f"{sf0001}/topic_messages.parquet")
    cut = F.col("offset") < F.lit(feed.filter(F.col("topic") == "listen_events").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY offset)")).first()[0])
    staged = f"{scratch}/feed"
    restarted, whole = Lake(f"{scratch}/a"), Lake(f"{scratch}/b")

    def ingest(lake, path):
        await_all([start_ingest(read_topic_archive(spark, path, "listen_events"), "listen_events", lake, available_now=True)])

    feed.filter(cut).write.mode("append").parquet(staged)
    ingest(restarted, staged)
    first = spark.read.parquet(restarted.bronze("listen_events")).count()
    feed.filter(~cut).write.mode("append").parquet(staged)
    ingest(restarted, staged)
    ingest(restarted, staged)
    ingest(whole, f"{sf0001}/topic_messages.parquet")
    got = _sink(spark, restarted.bronze("listen_events"), LISTEN_EVENTS)
    assert 0 < first < len(got)
    assert got == _sink(spark, whole.bronze("listen_events"), LISTEN_EVENTS)
    assert len(got) == feed.filter(F.col("topic") == "listen_events").count()


def test_stream_facts_do_not_depend_on_batches(spark, sf0001, scratch):
    log = spark.read.schema(LISTEN_EVENTS).parquet(f"{sf0001}/listen_events.parquet")
    staged, sink, ck = f"{scratch}/log", f"{scratch}/fact", f"{scratch}/ck"
    for part in range(3):
        log.filter(F.pmod(F.xxhash64(*log.columns), F.lit(3)) == part).write.mode("append").parquet(staged)
        _run(silver.fact_listen_events(read_stream(spark, staged, LISTEN_EVENTS)), sink, ck)
    batch = normalize([tuple(r) for r in silver.fact_listen_events(log).collect()])
    assert _sink(spark, sink, SILVER["fact_listen_events"]) == batch


def test_late_rows_in_stream_dimension(spark, scratch):
    schema = LISTEN_EVENTS
    names = schema.fieldNames()

    def play(song, artist, duration, ts, user=1):
        row = dict(song=song, artist=artist, duration=duration, ts=ts, userId=user)
        return tuple(row.get(n) for n in names)

    staged, sink, ck = f"{scratch}/log", f"{scratch}/dim", f"{scratch}/ck"
    spark.createDataFrame([play("s", "a", 1.0, 2000)], schema).write.mode("append").parquet(staged)
    _run(silver.dim_song(read_stream(spark, staged, schema)), sink, ck)
    # An older row of a known key, and an older row of a new key.
    spark.createDataFrame([play("s", "a", 9.0, 10), play("t", "a", 3.0, 10)], schema).write.mode("append").parquet(staged)
    _run(silver.dim_song(read_stream(spark, staged, schema)), sink, ck)
    assert _sink(spark, sink, SILVER["dim_song"]) == normalize([("s", "a", 1.0), ("t", "a", 3.0)])


def test_silver_streams_equal_batch(spark, sf0001, scratch):
    paths = {n: f"{sf0001}/{n}.parquet" for n in ["auth_events", "listen_events", "page_view_events"]}
    lake = Lake(scratch)
    bronze = read_bronze(spark, paths)
    run_silver(spark, paths, lake, available_now=True)
    with pytest.raises(ValueError, match="written by a stream"):
        refresh_silver(bronze, lake)
    run_silver(spark, paths, lake, available_now=True)
    batch = silver.silver_tables(bronze["auth_events"], bronze["listen_events"], bronze["page_view_events"])
    for name in ["fact_auth_events", "fact_listen_events", "fact_page_view_events", "dim_time"]:
        assert _sink(spark, lake.silver(name), SILVER[name]) == normalize([tuple(r) for r in batch[name].collect()]), name
    keys = {"dim_user": ["userId"], "dim_song": ["song", "artist"], "dim_location": ["city", "state", "zip"]}
    inputs = {"dim_user": "auth_events", "dim_song": "listen_events", "dim_location": "auth_events"}
    for name, key in keys.items():
        streamed = read_table(spark, lake.silver(name), SILVER[name])
        assert streamed.count() == streamed.select(*key).distinct().count() == batch[name].count(), name
        source = silver.identified(bronze[inputs[name]]).select(*SILVER[name].fieldNames())
        assert streamed.exceptAll(source).count() == 0, name


def test_dimension_state_in_rocksdb(spark, sf0001, scratch):
    stream = silver.dim_user(read_stream(spark, f"{sf0001}/auth_events.parquet", SILVER_INPUTS["auth_events"]))
    _run(stream, f"{scratch}/dim", f"{scratch}/ck")
    assert "RocksDB" in open(f"{scratch}/ck/offsets/0").read()
    got = spark.read.parquet(f"{scratch}/dim")
    assert got.count() == got.select("userId").distinct().count() > 0


def test_layer_stops_when_one_query_ends(spark, sf0001, scratch):
    from eventlake.streaming.runner import await_any
    from eventlake.streaming.silver import bronze_streams, silver_streams, start_silver

    paths = {n: f"{sf0001}/{n}.parquet" for n in ["auth_events", "listen_events", "page_view_events"]}
    tables = silver_streams(bronze_streams(spark, paths))
    lake = Lake(scratch)
    bounded = start_silver({"fact_auth_events": tables["fact_auth_events"]}, lake, available_now=True)
    continuous = start_silver({"dim_time": tables["dim_time"]}, lake.child("c"), available_now=False)
    await_any(bounded + continuous)
    assert not any(q.isActive for q in bounded + continuous)


def test_streamed_time_keeps_each_millisecond_once(spark, sf0001, scratch):
    paths = {n: f"{sf0001}/{n}.parquet" for n in ["auth_events", "listen_events", "page_view_events"]}
    streams = {n: read_stream(spark, p, SILVER_INPUTS[n]) for n, p in paths.items()}
    stream = silver.dim_time(streams["auth_events"], streams["listen_events"], streams["page_view_events"])
    _run(stream, f"{scratch}/dim", f"{scratch}/ck")
    got = spark.read.schema(SILVER["dim_time"]).parquet(f"{scratch}/dim")
    assert got.count() == got.select("ts").distinct().count()
    bronze = read_bronze(spark, paths)
    batch = silver.dim_time(bronze["auth_events"], bronze["listen_events"], bronze["page_view_events"])
    assert got.exceptAll(batch).count() == 0


def test_hot_key_is_deduplicated_in_two_steps(spark, scratch):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id")).alias("key"),
        F.lit("same").alias("value"),
        F.col("id").alias("ts"),
    )
    rows.write.parquet(f"{scratch}/in")
    stream = dedup_stream(read_stream(spark, f"{scratch}/in", KV), ["key"], ["key", "value"])
    query = append_stream(stream, f"{scratch}/out", f"{scratch}/ck", available_now=True)
    await_all([query])
    operators = [op["operatorName"] for p in query.recentProgress for op in p["stateOperators"]]
    assert operators.count("dedupe") == 2
    # 2000 keys, of which the hot one is held once per salt value in the first step.
    assert {op["numRowsTotal"] for p in query.recentProgress for op in p["stateOperators"]} == {2000, 2007}
    got = spark.read.parquet(f"{scratch}/out")
    assert got.count() == got.select("key").distinct().count() == rows.select("key").distinct().count()
    assert got.exceptAll(rows.select("key", "value")).count() == 0


def test_ingest_one_file_per_batch_equals_one_batch(spark, sf0001, scratch):
    feed = spark.read.parquet(f"{sf0001}/topic_messages.parquet")
    staged = f"{scratch}/feed"
    feed.repartition(3).write.parquet(staged)
    small, whole = Lake(f"{scratch}/a"), Lake(f"{scratch}/b")
    stream = read_topic_archive(spark, staged, "auth_events", maxFilesPerTrigger="1")
    query = start_ingest(stream, "auth_events", small, available_now=True)
    await_all([query])
    assert len([p for p in query.recentProgress if p["numInputRows"] > 0]) >= 2
    await_all([start_ingest(read_topic_archive(spark, staged, "auth_events"), "auth_events", whole, available_now=True)])
    schema = TOPICS["auth_events"]
    assert _sink(spark, small.bronze("auth_events"), schema) == _sink(spark, whole.bronze("auth_events"), schema)


def test_state_partitions_apply_to_one_query(spark, sf0001, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    stream = silver.dim_user(read_stream(spark, f"{sf0001}/auth_events.parquet", SILVER_INPUTS["auth_events"]))
    query = append_stream(stream, f"{scratch}/dim", f"{scratch}/ck", available_now=True, state_partitions=3)
    await_all([query])
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    # Each deduplication step keeps its state in three partitions.
    assert {op["numStateStoreInstances"] for p in query.recentProgress for op in p["stateOperators"]} == {3}


def test_kafka_source_has_the_broker_columns(spark):
    from eventlake.sources.topics import read_topic

    try:
        stream = read_topic(spark, "localhost:9092", "listen_events")
    except Exception as error:
        # Without the Kafka connector on the classpath the source cannot be found.
        assert "kafka" in str(error).lower()
        return
    assert stream.isStreaming
    assert stream.columns[: len(TOPIC_MESSAGE.fieldNames())] == TOPIC_MESSAGE.fieldNames()

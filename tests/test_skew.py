"""A key holding a third of the rows: grouping combines it map-side, and a join
with one row per user spreads that key's rows over every task."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlake.operators import activity, gold, silver
from eventlake.operators.skew import salted_join
from eventlake.schemas import AUTH_EVENTS
from tests.plans import plan_text

HOT_USER = 7


def _skewed_logins(spark, n=30000):
    # Made-up logins: a third belong to one account, the rest to 2000 others.
    ids = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(HOT_USER)).otherwise(F.col("id") % 2000 + 100).alias("userId"),
        (F.lit(1735516800000) + F.col("id") * 1000).alias("ts"),
        F.col("id").alias("sessionId"),
        F.when(F.col("id") % 2 == 0, F.lit("free")).otherwise(F.lit("paid")).alias("level"),
        (F.col("id") % 5 != 0).alias("success"),
        F.lit(1735430400000).alias("registration"),
    )
    return ids.select(
        *[F.col(f.name) if f.name in ids.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in AUTH_EVENTS.fields]
    ).repartition(16)


def test_hot_user_is_split_in_the_join(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        auth = _skewed_logins(spark)
        facts, users = silver.fact_auth_events(auth), silver.dim_user(auth)
        counts = {r.userId: r.new_user_behavior for r in gold.new_user_week1_behavior(facts, users).collect()}
        pairs = salted_join(facts.select("userId", "ts_ts"), users.select("userId", "registration"), ["userId"])
        hot_tasks = pairs.filter(F.col("userId") == HOT_USER).select(F.spark_partition_id()).distinct().count()
        plain = facts.select("userId").join(users.select("userId"), "userId")
        plain_tasks = plain.filter(F.col("userId") == HOT_USER).select(F.spark_partition_id()).distinct().count()
        assert pairs.count() == plain.count() == 30000
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert counts[HOT_USER] == 10000
    assert sum(counts.values()) == 30000
    assert plain_tasks == 1
    assert hot_tasks >= int(spark.conf.get("spark.sql.shuffle.partitions")) // 2


def test_salted_semi_join_keeps_exact_rows(spark):
    rows = spark.range(5000).select((F.col("id") % 3 == 0).cast("int").alias("k"), F.col("id"))
    keys = spark.createDataFrame([(0,), (1,), (9,)], "k int")
    got = sorted(r.id for r in salted_join(rows, keys, ["k"], "left_semi").collect())
    assert got == list(range(5000))
    none = spark.createDataFrame([(9,)], "k int")
    assert salted_join(rows, none, ["k"], "left_semi").count() == 0


def test_hot_user_is_combined_before_the_shuffle(spark):
    auth = _skewed_logins(spark)
    for df in [silver.dim_user(auth), gold.conversion_rates(silver.fact_auth_events(auth)), activity.listeners_by_level(auth)]:
        plan = plan_text(df, "simple")
        exchange = plan.index("Exchange")
        assert "partial_" in plan[exchange:]


def test_hot_key_set_is_the_same_on_every_evaluation(spark):
    from eventlake.operators.skew import hot_keys

    # Every key ties on its count, so only the tie-break decides the set.
    rows = spark.range(20000).select((F.col("id") % 5000).alias("k")).repartition(13, F.rand(seed=3))
    first = sorted(r.k for r in hot_keys(rows, ["k"], 100).collect())
    again = sorted(r.k for r in hot_keys(rows.repartition(7), ["k"], 100).collect())
    assert first == again == list(range(100))


def test_salt_range_follows_each_keys_share(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Made-up rows: key 1 holds ten times the rows of key 2; the rest are single.
        rows = spark.range(12000).select(
            F.when(F.col("id") < 10000, F.lit(1)).when(F.col("id") < 11000, F.lit(2)).otherwise(F.col("id")).alias("k"),
            F.col("id"),
        )
        per_key = rows.select("k").distinct().withColumn("label", F.col("k") * 10)
        joined = salted_join(rows, per_key, ["k"], buckets=8)
        placed = joined.filter(F.col("k").isin(1, 2)).select("k", F.spark_partition_id().alias("task")).distinct()
        tasks = {r.k: r["count"] for r in placed.groupBy("k").count().collect()}
        assert joined.count() == 12000
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert tasks[1] > tasks[2] == 1


# Made-up keys: a few heavy keys, some light ones and NULLs.
KEY_LISTS = st.lists(
    st.one_of(st.sampled_from([1, 2, 3]), st.integers(min_value=4, max_value=60), st.none()), min_size=1, max_size=400
)


@settings(max_examples=5, deadline=None)
@given(KEY_LISTS, st.lists(st.one_of(st.integers(min_value=1, max_value=70), st.none()), max_size=40), st.integers(2, 9))
def test_salted_join_equals_plain_join(spark, row_keys, table_keys, buckets):
    from collections import Counter

    rows = spark.createDataFrame([(k, i) for i, k in enumerate(row_keys)], "k int, id int")
    per_key = spark.createDataFrame([(k, k) for k in set(table_keys)], "k int, label int")
    for how in ["inner", "left_semi"]:
        salted = Counter(tuple(r) for r in salted_join(rows, per_key, ["k"], how, buckets=buckets).collect())
        plain = Counter(tuple(r) for r in rows.join(per_key, ["k"], how).collect())
        assert salted == plain, how

"""Properties: results do not depend on input partitioning, and the marts agree
with each other the way their definitions say they must."""

from __future__ import annotations

import json
import math
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlake.operators import gold, silver
from eventlake.operators.bronze import decode
from eventlake.plans.refresh import read_bronze
from eventlake.schemas import LISTEN_EVENTS, TOPIC_MESSAGE
from tests.compare import normalize
from tests.test_bronze_ingest import brute_force_decode


def _logs(spark, tables_dir):
    return read_bronze(spark, {n: f"{tables_dir}/{n}.parquet" for n in ["auth_events", "listen_events", "page_view_events"]})


def _marts(logs):
    tables = silver.silver_tables(logs["auth_events"], logs["listen_events"], logs["page_view_events"])
    return {**tables, **gold.gold_marts(tables)}


def test_results_do_not_depend_on_partitioning(spark, odd):
    logs = _logs(spark, odd)
    shuffled = {
        name: df.repartition(7, F.rand(seed=11)).sortWithinPartitions(F.rand(seed=5)) for name, df in logs.items()
    }
    plain, mixed = _marts(logs), _marts(shuffled)
    for name in plain:
        assert normalize([tuple(r) for r in plain[name].collect()]) == normalize(
            [tuple(r) for r in mixed[name].collect()]
        ), name


def test_marts_agree_with_each_other(spark, sf001):
    logs = _logs(spark, sf001)
    auth, listen, page = logs["auth_events"], logs["listen_events"], logs["page_view_events"]
    facts = silver.fact_listen_events(listen)
    key = ["userId", "year", "month", "day"]
    through = gold.daily_user_listen_counts(facts, silver.dim_time(auth, listen, page))
    through_all = gold.daily_user_listen_counts_all(facts, silver.dim_time_all(auth, listen, page))
    smaller = through.alias("a").join(through_all.alias("b"), key, "left").filter(
        F.col("b.listen_count").isNull() | (F.col("b.listen_count") < F.col("a.listen_count"))
    )
    assert smaller.count() == 0

    with_session = facts.filter(F.col("sessionId").isNotNull()).count()
    assert gold.top_songs_by_play_count(facts).agg(F.sum("play_count")).first()[0] == with_session
    direct = gold.daily_user_listen_counts_direct(facts).agg(F.sum("listen_count")).first()[0]
    assert direct == facts.count()

    fact_auth = silver.fact_auth_events(auth)
    rates = gold.conversion_rates(fact_auth)
    assert rates.filter((F.col("conversion_rate") < 0) | (F.col("conversion_rate") > 1)).count() == 0
    ratios = gold.mean_session_time(fact_auth)
    assert ratios.filter((F.col("avg_session_time") < 0) | (F.col("avg_session_time") > 1)).count() == 0

    dims = [
        (silver.dim_user(auth), silver.dim_user_distinct(auth)),
        (silver.dim_song(listen), silver.dim_song_distinct(listen)),
        (silver.dim_location(auth), silver.dim_location_distinct(auth)),
        (silver.dim_time(auth, listen, page), silver.dim_time_all(auth, listen, page)),
    ]
    for first, distinct in dims:
        assert first.exceptAll(distinct).count() == 0


def test_first_week_filter_passes_complete_logins(spark, sf001):
    logs = _logs(spark, sf001)
    auth = logs["auth_events"]
    users = silver.dim_user(auth)
    complete = users.filter(F.col("registration").isNotNull()).select("userId")
    facts = silver.fact_auth_events(auth).join(complete, "userId", "left_semi")
    if facts.filter(F.col("ts").isNull() | F.col("sessionId").isNull() | F.col("level").isNull()).count() == 0:
        counts = {r.userId: r.new_user_behavior for r in gold.new_user_week1_behavior(facts, users).collect()}
        rates = {r.userId: r.free_count + r.paid_count for r in gold.conversion_rates(facts).collect()}
        assert all(counts[u] >= rates[u] for u in counts)
    else:
        counts = gold.new_user_week1_behavior(facts, users)
        assert counts.filter(F.col("new_user_behavior") < 0).count() == 0


# Made-up payloads: objects whose fields take any JSON type, plus raw junk. A
# fraction read into a text field comes back as the JSON reader renders it, so
# text fields get fractions that every renderer writes the same way.
TEXT_FIELDS = ["artist", "song", "level", "extra"]
NUMBER_FIELDS = ["duration", "ts", "sessionId", "userId", "UserId"]
COMMON_VALUES = [
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.text(max_size=12),
    st.lists(st.integers(), max_size=2),
    st.dictionaries(st.sampled_from(["a", "b"]), st.integers(), max_size=2),
]
TEXT_VALUES = st.one_of(*COMMON_VALUES, st.integers(-(10**6), 10**6).map(lambda i: i / 4))
NUMBER_VALUES = st.one_of(*COMMON_VALUES, st.floats(allow_nan=False, allow_infinity=False, width=64))


def _payload(draw_pairs):
    return json.dumps(dict(draw_pairs), ensure_ascii=False).encode("utf-8")


OBJECTS = st.lists(
    st.one_of(
        st.tuples(st.sampled_from(TEXT_FIELDS), TEXT_VALUES),
        st.tuples(st.sampled_from(NUMBER_FIELDS), NUMBER_VALUES),
    ),
    max_size=6,
).map(_payload)
PAYLOADS = st.one_of(OBJECTS, st.binary(max_size=20), st.none())


def _norm(row):
    return tuple(
        "NaN" if isinstance(v, float) and math.isnan(v) else (round(v, 9) if isinstance(v, float) else v) for v in row
    )


@settings(max_examples=4, deadline=None)
@given(st.lists(PAYLOADS, min_size=50, max_size=120))
def test_decode_matches_brute_force_on_generated_payloads(spark, payloads):
    rows = [(None, p, "listen_events", 0, i, None, 0) for i, p in enumerate(payloads)]
    raw = spark.createDataFrame(rows, TOPIC_MESSAGE)
    got = Counter(_norm(tuple(r)) for r in decode(raw, "listen_events").collect())
    want = Counter(_norm(brute_force_decode(p, LISTEN_EVENTS)) for p in payloads)
    assert got == want


# Made-up rows: small value ranges so keys, times and tie-breaking columns collide.
PICK_ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 3)),
        st.one_of(st.none(), st.integers(0, 4)),
        st.one_of(st.none(), st.sampled_from(["a", "b", "B", "é", "é"])),
        st.one_of(st.none(), st.floats(-2, 2, allow_nan=False).map(lambda x: round(x, 1))),
    ),
    min_size=1,
    max_size=80,
)


def _pick_by_rule(rows):
    """Per key: lowest ts (NULL last), then the other columns ascending, NULL first."""
    def rank(row):
        _, ts, text, number = row
        return (
            ts is None,
            ts if ts is not None else 0,
            text is not None,
            text.encode("utf-8") if text is not None else b"",
            number is not None,
            number if number is not None else 0.0,
        )

    best = {}
    for row in rows:
        key = row[0]
        if key not in best or rank(row) < rank(best[key]):
            best[key] = row
    return sorted(((k, r[2], r[3]) for k, r in best.items()), key=repr)


@settings(max_examples=8, deadline=None)
@given(PICK_ROWS)
def test_first_row_per_key_follows_the_rule(spark, rows):
    from eventlake.operators.dedup import first_per_key

    df = spark.createDataFrame(rows, "k int, ts bigint, text string, number double").repartition(3)
    got = sorted((tuple(r) for r in first_per_key(df, ["k"], ["k", "text", "number"]).collect()), key=repr)
    assert got == _pick_by_rule(rows)


# Made-up plays and time rows packed into a few seconds, so seconds hold many milliseconds.
PLAYS = st.lists(
    st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.integers(0, 5999))),
    min_size=1,
    max_size=60,
)
EXTRA_TIMES = st.lists(st.one_of(st.none(), st.integers(0, 5999)), max_size=60)


@settings(max_examples=8, deadline=None)
@given(PLAYS, EXTRA_TIMES)
def test_weighted_time_join_equals_the_pair_join(spark, plays, extra_times):
    base = 1735516800000 - 2000  # two seconds before a day boundary
    listen_rows = [
        {"userId": u, "sessionId": s, "ts": None if t is None else base + t} for u, s, t in plays
    ]
    listen = spark.createDataFrame(
        [tuple(r.get(n) for n in LISTEN_EVENTS.fieldNames()) for r in listen_rows], LISTEN_EVENTS
    )
    facts = silver.fact_listen_events(listen)
    times = facts.select("ts").unionByName(
        spark.createDataFrame([(None if t is None else base + t,) for t in extra_times], "ts bigint")
    )
    time_rows = silver.dim_time(times.withColumn("userId", F.lit(1)), listen.limit(0), listen.limit(0))
    weighted = gold.daily_user_listen_counts(facts, time_rows)
    pairs = (
        facts.join(time_rows.drop("ts"), "ts_ts")
        .groupBy("userId", "year", "month", "day")
        .agg(F.count("sessionId").alias("listen_count"))
    )
    assert normalize([tuple(r) for r in weighted.collect()]) == normalize([tuple(r) for r in pairs.collect()])

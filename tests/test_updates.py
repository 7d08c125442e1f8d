"""Marts updated run by run equal those computed from all messages at once."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from eventlake.lake import Lake
from eventlake.operators.bronze import decode
from eventlake.operators.gold import gold_marts
from eventlake.operators.silver import silver_tables
from eventlake.plans.updates import MartUpdates
from eventlake.schemas import GOLD, TOPIC_MESSAGE
from tests.compare import normalize


def at_once(messages):
    logs = [decode(messages.where(F.col("topic") == t), t) for t in ("auth_events", "listen_events", "page_view_events")]
    return gold_marts(silver_tables(*logs))


def check(updates, messages):
    for name, mart in at_once(messages).items():
        got = updates.mart(name)
        assert got.columns == mart.columns == GOLD[name].fieldNames()
        assert normalize(map(tuple, got.collect())) == normalize(map(tuple, mart.collect())), name


def made_up(rng, n):
    """Made-up messages of a few users over 40 days, in random order and with gaps."""
    topics = ["auth_events", "listen_events", "page_view_events"]
    for i in range(n):
        ts = rng.choice([None, 1_735_689_600_000 + rng.randrange(40) * 86_400_000 + rng.randrange(3) * 500, 1_735_689_600])
        event = {"ts": ts, "userId": rng.choice([None, 1, 2, 3, 4, 5]), "sessionId": rng.choice([None, 7, 8]), "level": rng.choice(["free", "paid", "Free", None]), "registration": rng.choice([None, 1_735_000_000, 1_736_900_000, 1_700_000_000_000]), "success": rng.choice([True, False, None]), "song": rng.choice(["a", "b", None]), "duration": rng.choice([100.5, 200.25, None]), "status": rng.choice([200, 404, None])}
        yield None, json.dumps(event).encode() if i % 11 else b"{", rng.choice(topics), 0, i, None, 0


def test_each_run_ends_with_the_marts_of_all_messages_so_far(spark, scratch):
    rng = random.Random(10)
    parts = [spark.createDataFrame(list(made_up(rng, n)), TOPIC_MESSAGE) for n in (120, 0, 5, 60)]
    updates, so_far = MartUpdates(spark, Lake(scratch), key_parts=3), None
    for run, part in enumerate(parts):
        so_far = part if so_far is None else so_far.union(part)
        assert updates.apply(run, part)
        if run == 2:
            check(updates, so_far)
    assert not updates.apply(3, parts[3]) and not updates.apply(1, parts[0])
    check(updates, so_far)


def test_a_run_reads_only_the_parts_that_its_messages_fall_in(spark, scratch):
    event = lambda day, user: (None, json.dumps({"ts": 1_735_689_600_000 + day * 86_400_000, "userId": user, "sessionId": 1, "song": f"s{user}"}).encode(), "listen_events", 0, 0, None, 0)
    updates = MartUpdates(spark, Lake(scratch))
    updates.apply(1, spark.createDataFrame([event(d, u) for d in range(5) for u in range(5)], TOPIC_MESSAGE))
    before = updates._places()[1]
    updates.apply(2, spark.createDataFrame([event(2, 3)], TOPIC_MESSAGE))
    after = updates._places()[1]
    changed = {name: sum(after[k] != before[k] for k in before if k[0] == name) for name, _ in before}
    assert changed["plays_per_second"] == changed["daily_user_listen_counts"] == changed["songs"] == changed["users"] == 1
    assert updates.mart("daily_user_listen_counts").where("listen_count = 2").count() == 1

"""The audit of filters against applying them one after the other, on rows made up here."""

from __future__ import annotations

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from eventlake.llm import filter_audit


def applied(rows, filters):
    """The audit, by removing rows order by order and step by step."""
    for part in {r["part"] or "" for r in rows}:
        own = [r for r in rows if (r["part"] or "") == part]
        counts, shapley = {}, dict.fromkeys(filters, 0)
        for order in permutations(filters):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if r[f]], [r for r in left if not r[f]]
                failing = [r for r in own if r[f]]
                alone = [r for r in failing if sum(bool(r[g]) for g in filters) == 1]
                shapley[f] += len(gone)
                counts["".join(order), step] = len(left), len(gone), len(failing) - len(gone), len(alone), sum(bool(r["good"]) for r in gone), sum(bool(r["toxic"]) for r in gone)
        yield from ((part, order, step, *c, shapley[order[step - 1]]) for (order, step), c in counts.items())


@pytest.mark.parametrize("filters", ["P", "PQ", "WXYZ"])
def test_counts_equal_those_of_applying_every_order(spark, filters):
    rng = random.Random(6)
    flag = lambda: rng.choice([True, False, False, None])
    rows = [{"part": rng.choice(["a", "b", "", None]), **{f: flag() for f in filters}, "good": flag(), "toxic": flag()} for _ in range(300)]
    table = spark.createDataFrame(rows, "part string, " + ", ".join(f"{f} boolean" for f in filters) + ", good boolean, toxic boolean")
    audit = filter_audit.removal_audit(table, list(filters), "part", "good", "toxic")
    assert sorted(map(tuple, audit.collect())) == sorted(applied(rows, filters))
    assert filter_audit.removal_audit(table.limit(0), list(filters), "part", "good", "toxic").count() == 0


def test_too_many_filters_are_refused(spark):
    with pytest.raises(ValueError):
        filter_audit.removal_audit(spark.range(1), list("ABCDEFGH"), "id", "id", "id")


def test_what_fails_each_filter(spark):
    varied = " ".join(f"word{i}" for i in range(60))
    texts = {None: "A", "": "A", varied: "", "same " * 60: "B", varied.upper(): "C", varied + " #": "D", varied + " #": "D", "x\ty\n" * 20: "AB", " ".join(["ÀÉ"] * 40 + [f"é{i}" for i in range(100)]): ""}
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    text = F.coalesce("text", F.lit(""))
    found = table.select("text", F.concat(*[F.when(c, F.lit(k)).otherwise("") for k, c in filter_audit.text_filters(text).items()]).alias("fails")).collect()
    assert {r["text"]: r["fails"] for r in found} == texts


def test_only_later_copies_are_repeats(spark):
    rows = [(1, "a"), (2, "a"), (2, "b"), (2, "b"), (3, "b"), (None, "a"), (None, "c")]
    found = filter_audit.with_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), "later", "doc_id", "text")
    assert sorted((r["doc_id"] or 0, r["text"], r["later"]) for r in found.collect()) == [(0, "a", True), (0, "c", False), (1, "a", False), (2, "a", True), (2, "b", False), (2, "b", False), (3, "b", True)]

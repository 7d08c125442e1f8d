"""Ranked search against scoring every document, on texts made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from eventlake.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def scored(docs, items, k):
    held = [(i, Counter(terms(text))) for i, text in docs]
    n = sum(1 for _, c in held if c)
    total = sum(sum(c.values()) for _, c in held)
    having = Counter(t for _, c in held for t in c)
    for item, text in items:
        found = []
        for doc, c in held:
            norm = 25 + 75 * sum(c.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in terms(text) if c[t])
            if score > 0:
                found.append((-score, math.inf if doc is None else doc))
        yield from ((item, rank + 1, None if doc == math.inf else doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k]))


def test_ranks_equal_those_of_scoring_every_document(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "日本", "It's", "<b>", "A1"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.randrange(60)))) for i in range(700)]
    docs += [(700, None), (701, ""), (702, "?!"), (None, "w1 w2 w3"), (3, docs[3][1]), (703, "w5 " * 100_000), *((800 + i, docs[9][1]) for i in range(40))]
    items = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.randrange(1, 30)))) for i in range(40)] + [(40, None), (41, "..."), (42, "unheard"), (43, "w1 w1 w1")]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, score int").repartition(3)
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    got = lambda: sorted(map(tuple, search.ranked(table, asked, k=7).collect()))
    assert got() == sorted(scored(docs, items, 7))
    monkeypatch.setattr(search, "QUERIES", 10)  # the items in several passes
    assert got() == sorted(scored(docs, items, 7))
    assert search.ranked(table.limit(0), asked).count() == search.ranked(table, asked.limit(0)).count() == 0


def test_the_search_stops_before_the_lists_end():
    import numpy as np

    n = 20_000
    times = np.ones(2 * n, np.int32)
    times[: 2 * 100] = 50  # a hundred documents stand out in both lists
    ranking = search.Ranking([], np.array([700, 900]), n, 2 * n)
    lists = search.ImpactLists(ranking, np.arange(n), np.full(n, 2), np.full(n, 2), np.tile(np.array([0, 1]), n), times)
    reads = []
    lists.places = type("Counted", (), {"__getitem__": lambda self, at, own=lists.places: reads.append(len(at)) or own[at]})()
    none = np.empty(0, np.int64)
    scores, ids = lists.search(np.array([0, 1]), np.array([1, 1]), 10, (none, none))
    assert ids.tolist() == list(range(10)) and len(set(scores.tolist())) == 1
    assert sum(reads) < n / 10

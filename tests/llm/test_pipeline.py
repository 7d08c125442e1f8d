"""The whole pipeline on documents made up here, with ids that are missing, shared or repeated."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from eventlake.llm.encoding import tokenizer_path


def test_no_text_without_a_copy_is_lost_and_no_copy_stays(spark, scratch):
    rng = random.Random(17)
    text = lambda: " ".join(rng.choice("bcdfghklmnprst") + rng.choice("aeiou") + rng.choice("lmnrst") + rng.choice(["", "en", "ing", "a"]) for _ in range(90))
    a, b, c, d, e, leaked, item = (text() for _ in range(7))
    words = leaked.split()
    leaked = " ".join([*words[:40], *item.split()[:45], *words[40:]])
    benchmark = " ".join(item.split()[:45])
    others = [(i, text()) for i in range(10, 60)]
    # Two texts share id 2, one of them a copy; copies and a benchmark passage come without an id.
    rows = [(1, a), (2, a), (2, b), (None, c), (None, c), (None, leaked), (3, d), (3, d), (None, e), (4, "too short"), (5, None), *others]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows], schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(10, 40)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    firsts = sorted(tuple(tokenizer.encode(t, add_special_tokens=False).ids[:32]) for t in [a, b, c, d, e, *(t for _, t in others)])
    found = [tuple(np.frombuffer(r["ids"], "<u4")[:32].tolist()) for r in packed if r["start"] == 0]
    # Copies lose all their lines first; the empty texts that are left are copies of each other, so one stays.
    assert sorted(found) == [(2,), *firsts]

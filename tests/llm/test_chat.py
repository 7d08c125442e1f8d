"""Reply trees and the chat template, on conversations made up here."""

from __future__ import annotations

import random

import pytest

from eventlake.llm.chat import ChatTemplate, chosen_paths, formatted, in_turn

SCHEMA = "tree bigint, message bigint, parent bigint, score double, role string, text string, rank int"


def paths(rows, best):
    """(mean score, leaf, messages) of the best paths of each tree, by walking every leaf's parents."""
    found = {}
    by_id = {(t, m): (p, s) for t, m, p, s, *_ in rows}
    for tree, leaf in by_id:
        if any(t == tree and p == leaf for (t, _), (p, _) in by_id.items()):
            continue
        walk, at = [], leaf
        while (tree, at) in by_id:
            walk.append(at)
            at = by_id[tree, at][0]
        mean = sum(by_id[tree, m][1] for m in walk) / len(walk)
        found.setdefault(tree, []).append((-mean, leaf, walk[::-1]))
    return {(t, leaf): (i + 1, walk) for t, own in found.items() for i, (_, leaf, walk) in enumerate(sorted(own)[:best])}


@pytest.mark.parametrize("best", [1, 2, None])
def test_paths_equal_a_walk_up_from_every_leaf(spark, best):
    rng = random.Random(3)
    rows = []
    for tree in range(6):
        for m in range(40):
            parent = None if m == 0 or rng.random() < 0.03 else rng.randrange(max(0, m - 3), m)
            rows.append((tree, m, parent, float(rng.randrange(5)), "user", f"{tree}-{m}", 0))
    rows.append((9, 1, 77, 1.0, "user", "answers a missing message", 0))
    got = {}
    for r in chosen_paths(spark.createDataFrame(rows + rows[:20], SCHEMA), best=best).collect():
        got.setdefault((r["tree"], r["leaf"], r["rank"]), []).append((r["place"], r["text"]))
    want = {(t, leaf, rank): [(i + 1, f"{t}-{m}" if t < 9 else "answers a missing message") for i, m in enumerate(walk)] for (t, leaf), (rank, walk) in paths(rows, best).items()}
    assert {k: sorted(v) for k, v in got.items()} == want


def test_circles_and_messages_without_ids_are_left_out(spark):
    rows = [(1, 1, 2, 0.0, "user", "a", 0), (1, 2, 1, 0.0, "user", "b", 0), (1, 3, 2, 0.0, "user", "c", 0), (2, 1, None, None, None, None, 0), (None, 1, None, 0.0, "user", "d", 0), (2, None, 1, 0.0, "user", "e", 0)]
    messages = spark.createDataFrame(rows, SCHEMA)
    assert [(r["tree"], r["formatted"]) for r in formatted(chosen_paths(messages)).collect()] == [(2, "<|start|><|message|><|end|>")]
    assert formatted(chosen_paths(messages.limit(0))).count() == 0


def test_texts_come_back_whatever_they_hold():
    template, rng = ChatTemplate(), random.Random(4)
    # Made-up texts that imitate the template's marks, whole, broken up and already escaped.
    pieces = [template.start, template.middle, template.end, "<s>", "</s>", "[INST]", "[/INST]", "<|im_end|>", "<", "[", "\\", "|end|>", "é", "\n", "s>", "a"]
    controls = {template.start, template.middle, template.end, *template.reserved}
    for _ in range(3000):
        turns = [("assistant" if rng.random() < 0.5 else "".join(rng.choices(pieces, k=2)), "".join(rng.choices(pieces, k=rng.randrange(9)))) for _ in range(3)]
        text, spans = template.format(turns)
        assert template.read(text) == turns
        assert [template.unescape(text[a:b]) for a, b in spans] == [said for role, said in turns if role == "assistant"]
        assert not any(c in template.escape(said) for _, said in turns for c in controls)


def test_a_template_that_cannot_be_read_back_is_refused():
    for marks in ({"end": "<|end<|"}, {"end": "\\end"}, {"middle": ""}):
        with pytest.raises(ValueError):
            ChatTemplate(**marks)


def test_every_row_is_a_turn(spark):
    rows = [(5, 1, "assistant", "b"), (5, 0, "user", "a"), (5, 1, "assistant", "b"), (5, None, None, None), (6, 0, "assistant", "x" * 200_000)]
    conversations = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r["tree"]: r for r in formatted(chosen_paths(in_turn(conversations))).collect()}
    assert ChatTemplate().read(got[5]["formatted"]) == [("", ""), ("user", "a"), ("assistant", "b"), ("assistant", "b")]
    assert len(got[5]["loss_spans"]) == 2 and got[6]["loss_spans"][0]["end"] - got[6]["loss_spans"][0]["start"] == 200_000

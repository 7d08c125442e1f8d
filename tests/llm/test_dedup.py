"""Deduplication and decontamination against brute-force versions, on rows made up here."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import xxhash

from eventlake.llm import decontamination, lines, simhash, spans

SCHEMA = "doc_id bigint, text string"


def without_copies(texts: list[str], min_words: int) -> list[str]:
    """Every run of lines is compared with every earlier one."""
    split = [t.split("\n") for t in texts]
    gone, seen = [set() for _ in texts], set()
    for d, doc in enumerate(split):
        full = [i for i, line in enumerate(doc) if line.strip()]
        for a in range(len(full)):
            own = set()
            for b in range(a + 1, len(full) + 1):
                run = tuple(doc[i].strip() for i in full[a:b])
                if sum(len(x.split()) for x in run) >= min_words:
                    if run in seen:
                        gone[d].update(range(full[a], full[b - 1] + 1))
                    own.add(run)
            seen |= own
    return ["\n".join(x for i, x in enumerate(doc) if i not in gone[d]) for d, doc in enumerate(split)]


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(5)
    choices = ["one", "two words", "", "now three words", "this line has five words", "a", "  one "]
    texts = ["\n".join(rng.choices(choices, k=rng.randint(1, 9))) for _ in range(60)]
    found = lines.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert [r["text"] for r in sorted(found)] == without_copies(texts, 5)


def test_a_long_text_of_repeated_lines_keeps_its_first_copy(spark):
    block = [f"line {i} of the long report" for i in range(40_000)]
    docs = spark.createDataFrame([(1, "\n".join(block)), (2, "\n".join(["a new start here"] + block + ["", "the end"]))], SCHEMA)
    found = sorted(lines.without_repeated_lines(docs).collect())
    assert [r["text"] for r in found] == ["\n".join(block), "a new start here\n\nthe end"]
    assert [r["lines_removed"] for r in found] == [0, 40_000]


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("anchor_rows", [2048, 8, 2])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, anchor_rows):
    monkeypatch.setattr(simhash, "ANCHOR_ROWS", anchor_rows)
    rng = random.Random(6)
    base = [[f"w{rng.randrange(900)}" for _ in range(150)] for _ in range(8)]
    texts = [None, "", " \n", "Two words", "two WORDS"]
    for _ in range(150):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    found = sorted(simhash.near_duplicates(docs).collect())
    assert [r["fingerprint"] % (1 << 64) for r in found] == prints
    assert [r["component_id"] for r in found] == group
    assert {r["doc_id"] for r in simhash.one_of_each(docs).collect()} == set(group)


def sentence(rng: random.Random) -> str:
    return " ".join(f"w{rng.randrange(9000)}" for _ in range(12)) + "."


def test_repeated_passages_leave_all_but_the_first_copy(spark):
    rng = random.Random(7)
    own = [[sentence(rng) for _ in range(4)] for _ in range(3)]
    passage = [sentence(rng) for _ in range(5)]
    texts = [" ".join(own[0] + passage), " ".join(own[1][:2] + passage + own[1][2:]), " ".join(own[2])]
    found = sorted(spans.without_repeated_spans(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect())
    assert [r["text"].split() for r in found] == [texts[0].split(), " ".join(own[1]).split(), texts[2].split()]


def without_repeated_runs(texts: list[list[str]], min_words: int) -> list[list[str]]:
    """Every run of sentences is compared with every earlier one; a text of fewer words is one run."""
    gone, seen = [set() for _ in texts], set()
    for d, doc in enumerate(texts):
        short = len(" ".join(doc).split()) < min_words
        for a in range(1 if short else len(doc)):
            own = set()
            for b in range(len(doc) if short else a + 1, len(doc) + 1):
                run = tuple(doc[a:b])
                if short or len(" ".join(run).split()) >= min_words:
                    if run in seen:
                        gone[d].update(range(a, b))
                    own.add(run)
            seen |= own
    return [[s for i, s in enumerate(doc) if i not in gone[d]] for d, doc in enumerate(texts)]


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(13)
    choices = [" ".join(f"w{rng.randrange(9000)}" for _ in range(n)) + "." for n in (1, 3, 5, 8, 8, 12, 19, 20, 25, 40)]
    texts = [[choices[8], choices[3]], [choices[8], choices[3]], [choices[1]], [choices[1]]]
    texts += [rng.choices(choices, k=rng.randint(1, 7)) for _ in range(120)]
    found = sorted(spans.without_repeated_spans(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], SCHEMA)).collect())
    assert [r["text"].split() for r in found] == [" ".join(t).split() for t in without_repeated_runs(texts, 20)]


def test_benchmark_items_are_found_and_clean_documents_stay(spark):
    rng = random.Random(8)
    items = [" ".join(f"b{rng.randrange(9000)}" for _ in range(40)) for _ in range(20)]
    changed = items[3].split()
    changed[20] = "other"
    clean = [" ".join(sentence(rng) for _ in range(10)) for _ in range(20)]
    texts = [f"{clean[0]} {items[2]} {clean[1]}", f"{clean[2]} {' '.join(changed).upper()}", items[5], *clean[3:], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    benchmark = spark.createDataFrame([*enumerate(items), (None, None), (99, "too short")], "item_id bigint, text string")
    found = decontamination.contaminated(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 2), (1, 3), (2, 5)}
    assert {r["doc_id"] for r in decontamination.clean_documents(docs, benchmark).collect()} == set(range(3, len(texts)))


def edited(words: list[str], edits: int, rng: random.Random) -> list[str]:
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([["new"], [], [words[at], "new"], [words[at]] * 2])
    return words


def test_edited_benchmark_items_equal_brute_force():
    rng = random.Random(14)
    items = [[f"b{rng.randrange(9000)}" for _ in range(n)] for n in range(9, 60)]
    texts = []
    for item in items:
        for edits in (2, 3) * 8:
            texts.append((sentence(rng) + " " + " ".join(edited(item, edits, rng)) + " " + sentence(rng)).encode())
    changed = list(items[38 - 9])
    changed[0] = changed[24] = "new"
    texts.append(" ".join(changed).encode())
    grams = lambda words: [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    wanted = set()
    for t, text in enumerate(texts):
        there = grams(decontamination.words_of(text))
        for i, item in enumerate(items):
            own = Counter(grams([w.encode() for w in item]))
            if own.keys() & set(there):
                size = own.total()
                most = max((own & Counter(there[max(0, s - 5) : max(0, s + size + 5)])).total() for s in range(-size, len(there)))
                if most / size >= 0.8:
                    wanted.add((t, i))
    index = decontamination.Index.of([(i, " ".join(x)) for i, x in enumerate(items)], 0.8)
    assert (len(texts) - 1, 38 - 9) in wanted and len(wanted) > 100
    assert {(t, i) for t, i, _, _ in index.matches(texts, 0.8)} == wanted

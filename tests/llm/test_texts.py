"""Language, quality and page text on small rows made up here, and all operators on odd rows."""

from __future__ import annotations

import itertools
import random

import pytest

from eventlake.llm import decontamination, extraction, language, lines, packing, quality, simhash, spans, token_counts
from eventlake.llm.encoding import tokenizer_path

WORDS = {"en": "the house of this river with many people and their water", "de": "das haus und der fluss mit vielen leuten wasser nicht", "es": "la casa del río con mucha gente y su agua para"}
PAGE = """<html><head><title>T</title><script>var x = "<p>no</p>";</script></head><body><nav><a href="/">Home</a></nav>
<article><h1>A &amp; B</h1><p>The first   paragraph has quite a few words to say about its subject.</p><p>Short one.</p></article>
<div class="comments"><p>I liked this.</p></div><footer>All rights reserved.</footer></body></html>"""


def test_language_of_held_out_texts(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(WORDS[lang].split(), k=12)), lang) for i in range(400) for lang in [rng.choice(list(WORDS))]]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 + 3", "en")], "doc_id bigint, text string, lang string")
    found = {r["doc_id"]: r for r in language.identified(docs).collect()}
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    held = [found[i]["lang_pred"] == lang for i, _, lang in rows if found[i]["held_out"]]
    assert len(held) > 50 and sum(held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_statistics_equal_plain_counts(spark):
    rng = random.Random(10)
    texts = [None, "", *("".join(rng.choices(["a", "b", "é", "#", " ", "\n", "\t"], k=rng.randrange(80))) for _ in range(80))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in quality.with_statistics(docs).collect():
        text, own = texts[r["doc_id"]] or "", r["statistics"]
        words, seen = text.split(), [x for x in text.split("\n") if x.strip()]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (own["n_words"], own["word_chars"], own["n_symbols"]) == (len(words), sum(map(len, words)), text.count("#"))
        assert (own["n_dup_lines"], own["n_repeat_words"]) == (len(seen) - len(set(seen)), len(repeated))


def test_learned_rules_reject_what_is_labelled_bad(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        words = [f"w{rng.randrange(5000)}" for _ in range(80)]
        rows.append((i, " ".join(w + "#$%" if i % 4 == 0 else w for w in words)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)], "doc_id bigint, quality int")
    assert {r["doc_id"] for r in quality.judged(docs, labels).where("kept").collect()} == {i for i in range(400) if i % 4}


def test_rules_are_learned_from_one_bad_text_in_a_hundred(spark):
    rng = random.Random(12)
    rows = []
    for i in range(3000):
        words = [f"w{rng.randrange(5000)}" for _ in range(60)]
        rows.append((i, " ".join(w + "#$" if i % 100 == 0 and k % 5 == 0 else w for k, w in enumerate(words))))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 100 != 0)) for i in range(3000)], "doc_id bigint, quality int")
    assert {r["doc_id"] for r in quality.judged(docs, labels).where("kept").collect()} == {i for i in range(3000) if i % 100}


def test_a_rule_that_is_not_kept_does_not_end_the_list(spark):
    def row(i: int, symbols: bool, long_words: bool, bad: bool) -> dict:
        n = 100 + 10 * i
        chars = n * (10 if long_words else 5)
        return {"n_words": n, "word_chars": chars, "n_symbols": chars // 5 * symbols, "n_dup_lines": 0, "n_repeat_words": 0, "n_lines": n // 10, "n_distinct_words": n, "bad": bad}

    # Symbols speak for bad rows most often, but are wrong too often; long words are always right.
    rows = [row(i, i < 100, 100 <= i < 140, i < 60 or 100 <= i < 140) for i in range(1200)]
    rules = quality.learn_rules(spark.createDataFrame(rows).select(*quality.STATISTICS, "bad"))
    assert [r.terms for r in rules] == [(("word_length", True, 10.0),)]


def test_page_text():
    assert extraction.main_text(PAGE) == "A & B The first paragraph has quite a few words to say about its subject. Short one."
    assert extraction.main_text("") == extraction.main_text("<nav>Home</nav>") == ""


FIRST = "The river rose for three days before anybody in the lower town thought of moving the boats."
SECOND = "By the end of the week the water had reached the old market, and the shops stayed closed."


@pytest.mark.parametrize(
    "page",
    [
        "<body><div class='content with-sidebar'>{}</div></body>",
        "<body class='post sidebar-right'><div>{}</div></body>",
        "<body><form action='/'><nav><a href='/'>Home</a></nav><div>{}</div><input></form></body>",
        "<body><article><section id='social-policy'>{}</section></article></body>",
        "<body><div class='layout-sidebar-right'><main>{}</main><div class='sidebar'><p>Read this too.</p></div></div></body>",
        "<body><article>{}<div class='ad-slot'>" + FIRST + "</div></article><div id='comment-list'><p>" + FIRST + "</p><form>Reply</form></div></body>",
    ],
)
def test_layout_names_do_not_hide_the_article(page):
    assert extraction.main_text(page.format(f"<p>{FIRST}</p><p>{SECOND}</p>")) == f"{FIRST} {SECOND}"


def test_the_cut_overrules_single_blocks():
    source = f"<nav>Home</nav><div><p>{FIRST}</p><p>But why</p><p>{SECOND}</p></div><div><p>Terms</p><p>Contact</p></div>"
    blocks = extraction.blocks_of(source)
    assert [b.text for b in blocks if b.score() > 0] == [FIRST, SECOND]
    assert extraction.main_text(source) == f"{FIRST} But why {SECOND}"


def test_content_side_is_the_cheapest_labelling():
    rng = random.Random(15)
    for _ in range(150):
        scores = [rng.choice([-2.5, -1.0, -0.4, 0.3, 1.1, 2.2]) + rng.random() / 100 for _ in range(7)]
        edges = [(a, b, rng.random()) for a in range(7) for b in range(a) if rng.random() < 0.4]

        def cost(kept):
            return sum(abs(s) for s, k in zip(scores, kept) if (s > 0) != k) + sum(c for a, b, c in edges if kept[a] != kept[b])

        least = min(cost(kept) for kept in itertools.product([False, True], repeat=7))
        assert abs(cost(extraction.content_side(scores, edges)) - least) < 1e-6


@pytest.mark.parametrize("empty", [False, True])
def test_odd_rows_keep_their_number(spark, empty):
    rows = [(None, None), (None, "text"), (1, None), (2, ""), (3, "same row"), (3, "same row"), (3, "other text"), (4, "long " * 50_000)]
    clash = "name string, first int, last int, removed int, words int, statistics int, anchor int, fingerprint int, doc string, lang string, html string, url string, page_id bigint"
    docs = spark.createDataFrame([] if empty else [(*r, "x", *[1] * 7, "y", "en", r[1], None, r[0]) for r in rows], f"doc_id bigint, text string, {clash}")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    count = 0 if empty else len(rows)
    results = [lines.without_repeated_lines(docs), spans.without_repeated_spans(docs), simhash.near_duplicates(docs), language.identified(docs), quality.judged(docs, labels), extraction.extract(docs), token_counts.prefix_counts(docs, tokenizer_path())]
    assert [len(r.collect()) for r in results] == [count] * len(results)
    assert packing.pack(docs, tokenizer_path()).where("start = 0").count() == count
    assert decontamination.clean_documents(docs, spark.createDataFrame([], "item_id bigint, text string")).count() == count

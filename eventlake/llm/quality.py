"""Quality rules: text statistics, and a decision list learned from labelled documents.

Everything here is DataFrame expressions; the learner sees only counts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from eventlake.llm.storage import stored

#: Characters between words; the pieces of text between them are words.
GAPS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: The statistics on which rules are learned, each a share or a mean, so that length alone decides nothing.
FEATURES = {
    "symbol_share": lambda: F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
    "word_length": lambda: F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    "repeated_share": lambda: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    "distinct_share": lambda: F.col("n_distinct_words") / F.greatest("n_words", F.lit(1)),
    "duplicate_lines": lambda: F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    "line_words": lambda: F.col("n_words") / F.greatest("n_lines", F.lit(1)),
}
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words"]


def _each_replaced(text: Column, characters: str, by: str) -> Column:
    return reduce(lambda t, x: F.replace(t, F.lit(x), F.lit(by)), characters, text)


def _words_in_repeated_windows(hashes: Column) -> Column:
    """Words that lie in a window of three words found twice or more, from the windows' hashes in text order."""
    # As (hash, place) in order, equal windows are neighbours.
    windows = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))
    # Arrays pass through a one-element transform, which evaluates them once.
    bound = lambda value, f: F.transform(F.array(value), f)[0]
    same = lambda s, x, i: F.coalesce(x["hash"] == F.get(s, i)["hash"], F.lit(False))
    repeated = bound(windows, lambda s: F.filter(s, lambda x, i: same(s, x, i - 1) | same(s, x, i + 1)))
    places = F.sort_array(F.transform(repeated, lambda x: x["place"]))
    # Each window adds the words that the one before it does not cover.
    return F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, x: F.struct((a["n"] + F.least(F.lit(3), x + 3 - a["end"])).alias("n"), (x + 3).alias("end")),
        lambda a: a["n"],
    )


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with a struct column ``statistics`` of whole-text counts. A null text counts as empty."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    part = lambda name: F.col(f"_quality.{name}")
    words = F.array_remove(F.split(_each_replaced(text, GAPS[1:], " "), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.ltrim(x, F.lit(GAPS)) != "")
    rows = docs.withColumn("_quality", F.struct(words.alias("words"), lines.alias("lines")))
    hashes = F.transform(
        F.slice(part("words"), 1, F.greatest(F.size(part("words")) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(part("words"), i + 1), F.get(part("words"), i + 2))
    )
    rows = rows.withColumn("_quality", F.struct(part("words").alias("words"), part("lines").alias("lines"), hashes.alias("windows")))
    counts = {
        "n_words": F.size(part("words")),
        "word_chars": F.length(F.array_join(part("words"), "")),
        "n_symbols": F.octet_length(text) - F.octet_length(_each_replaced(text, SYMBOLS, "")),
        "n_dup_lines": F.size(part("lines")) - F.size(F.array_distinct(part("lines"))),
        "n_repeat_words": F.when(F.size(F.array_distinct(part("windows"))) == F.size(part("windows")), 0).otherwise(_words_in_repeated_windows(part("windows"))),
        "n_lines": F.size(part("lines")),
        "n_distinct_words": F.size(F.array_distinct(part("words"))),
    }
    return rows.withColumn("statistics", F.struct(*(v.cast("bigint").alias(k) for k, v in counts.items()))).drop("_quality")


def base_failed() -> Column:
    """Too short, or mostly repeated: fewer than 50 words, or over half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Rule:
    """Documents for which every (feature, at_least, threshold) holds are rejected."""

    terms: tuple[tuple[str, bool, float], ...]
    rejected: int
    wrongly: int

    def column(self) -> Column:
        found = F.lit(True)
        for feature, at_least, threshold in self.terms:
            found &= (FEATURES[feature]() >= threshold) if at_least else (FEATURES[feature]() < threshold)
        return found

    def __str__(self) -> str:
        return " and ".join(f"{f} {'>=' if up else '<'} {t:.4g}" for f, up, t in self.terms) + f" ({self.rejected} right, {self.wrongly} wrong)"


def learn_rules(labelled: DataFrame, *, cuts: int = 32, most_rules: int = 10, most_terms: int = 4, least_precision: float = 0.9, least_rejected: int = 5) -> list[Rule]:
    """A decision list for ``labelled`` rows (the statistics and a boolean ``bad``), by sequential covering.

    Each rule is grown on two thirds of the rows, term by term, by the gain in information;
    pruned to the terms that serve it best on the other third; and kept if at least
    ``least_precision`` of what it rejects there is bad. The rows that it covers then leave. After
    a rule that is not kept, the next one starts from another feature or direction, until none is left.

    Thresholds are quantiles of the bad rows and of the good rows, from the least value on, so that
    rare bad rows have as many as frequent ones. Spark counts the rows of every feature's bins; only those counts reach the driver. A null
    ``bad`` is no label. Without bad rows the list is empty.
    """
    names = list(FEATURES)
    rows = labelled.where(F.col("bad").isNotNull()).select("bad", F.array(*(f().cast("double") for f in FEATURES.values())).alias("x"), F.pmod(F.xxhash64(*STATISTICS, "bad"), F.lit(1 << 31)).alias("h"))
    quantiles = lambda of, i: F.percentile_approx(F.when(of, F.col("x")[i]), [k / cuts for k in range(cuts)], 10_000)
    sides = {"bad": F.col("bad"), "good": ~F.col("bad")}
    # A third of the bad rows and a third of the good ones are for pruning.
    thirds = [F.percentile_approx(F.when(of, F.col("h")), 1 / 3, 10_000).alias(side) for side, of in sides.items()]
    grid = rows.select(*thirds, *(quantiles(of, i).alias(f"{side}{i}") for i in range(len(names)) for side, of in sides.items())).first()
    edges = [sorted({*(grid[f"bad{i}"] or ()), *(grid[f"good{i}"] or ())}) for i in range(len(names))]
    # bin: how many of the feature's thresholds the row reaches.
    reached = lambda value, thresholds: F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: t <= value)) if thresholds else F.lit(0)
    bins = F.array(*(reached(F.col("x")[i], e) for i, e in enumerate(edges)))
    rows = stored(rows.select("bad", bins.alias("b"), (F.col("h") <= F.when(F.col("bad"), F.lit(grid["bad"])).otherwise(F.lit(grid["good"]))).alias("prune")), "rule-bins")

    meets = lambda term: F.col("b")[term[0]] >= term[2] if term[1] else F.col("b")[term[0]] < term[2]

    def all_of(terms) -> Column:
        found = F.lit(True)
        for term in terms:
            found &= meets(term)
        return found

    def counts(terms) -> list:
        found = rows.where(left & ~F.col("prune") & all_of(terms)).select("bad", F.posexplode("b").alias("f", "bin"))
        return found.groupBy("f", "bin").agg(F.count_if("bad").alias("p"), F.count_if(~F.col("bad")).alias("n")).collect()

    rules: list[Rule] = []
    left = F.lit(True)
    failed: set[tuple[int, bool]] = set()
    while len(rules) < most_rules:
        if not failed:
            if rows.where(left & F.col("prune") & F.col("bad")).count() < least_rejected:  # no rule could be kept
                break
            at_first = counts([])
        terms: list[tuple[int, bool, int]] = []
        while len(terms) < most_terms:
            best = _best_term(counts(terms), edges) if terms else _best_term(at_first, edges, failed)
            if best is None:
                break
            terms.append(best[0])
            if best[1] == 0:  # nothing good is left in the rule
                break
        if not terms:
            break
        tried = rows.where(left & F.col("prune")).select(
            *(c(all_of(terms[:k]) & F.col("bad").eqNullSafe(bad)).alias(f"{name}{k}") for k in range(1, len(terms) + 1) for c, bad, name in ((F.count_if, True, "p"), (F.count_if, False, "n")))
        ).first()
        score = lambda k: (tried[f"p{k}"] - tried[f"n{k}"]) / max(1, tried[f"p{k}"] + tried[f"n{k}"])
        size = max(range(1, len(terms) + 1), key=lambda k: (round(score(k), 3), -k))
        p, n = tried[f"p{size}"], tried[f"n{size}"]
        if p < least_rejected or p < least_precision * (p + n):
            failed.add(terms[0][:2])
            continue
        terms = terms[:size]
        rules.append(Rule(tuple((names[f], up, edges[f][at - 1]) for f, up, at in terms), p, n))
        left &= ~all_of(terms)
        failed = set()
    return rules


def _best_term(counted, edges, without=frozenset()) -> tuple[tuple[int, bool, int], int] | None:
    """The term with the highest gain, as (feature, at_least, bin), and the good rows it leaves.

    Terms whose (feature, at_least) is in ``without`` are passed over.
    """
    total_p, total_n = (sum(r[x] for r in counted if r["f"] == 0) for x in ("p", "n"))
    if not total_p or not total_n:
        return None
    base, best, most = math.log2(total_p / (total_p + total_n)), None, 1e-9
    for f, thresholds in enumerate(edges):
        by_bin = {r["bin"]: (r["p"], r["n"]) for r in counted if r["f"] == f}
        below_p = below_n = 0
        for at in range(1, len(thresholds) + 1):
            p, n = by_bin.get(at - 1, (0, 0))
            below_p, below_n = below_p + p, below_n + n
            for up, p, n in ((False, below_p, below_n), (True, total_p - below_p, total_n - below_n)):
                if p and (f, up) not in without and (gain := p * (math.log2(p / (p + n)) - base)) > most:
                    best, most = ((f, up, at), n), gain
    return best


def verdict(rules: list[Rule]) -> Column:
    """True for documents to keep: the rules in order, then keep."""
    found = None
    for rule in rules:
        found = F.when(rule.column(), False) if found is None else found.when(rule.column(), False)
    return F.lit(True) if found is None else found.otherwise(True)


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the statistics, ``base_failed`` and ``kept`` for every document.

    ``labels`` has doc_id and quality (1 good, 0 bad); all labelled documents are learned
    from. A null or empty text has no words and fails. Repeated rows get equal verdicts;
    other columns are ignored; without labels the base rules alone decide.
    """
    counted = stored(with_statistics(docs.select("doc_id", "text")).select("doc_id", "statistics.*"), "text-statistics")
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(F.col("quality") == 0).alias("bad"))
    rules = learn_rules(counted.where(~base_failed()).join(known, "doc_id"))
    return counted.select("*", base_failed().alias("base_failed"), (~base_failed() & verdict(rules)).alias("kept"))


def kept_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes the base rules and the learned list, with their columns unchanged."""
    found = with_statistics(docs.select(F.struct("*").alias("doc"), "doc_id", "text"))
    counted = stored(found.select("doc", "doc_id", "statistics.*"), "judged-documents")
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(F.col("quality") == 0).alias("bad"))
    rules = learn_rules(counted.drop("doc").where(~base_failed()).join(known, "doc_id"))
    return counted.where(~base_failed() & verdict(rules)).select("doc.*")

"""How filters interact: what each removes, and what others had removed before, in every order of applying them.

Spark counts the documents per part and set of failed filters. The rest is arithmetic on those few
counts. A matrix of masks has 0 where a set holds a filter and infinity elsewhere, a matrix
of positions has each filter's place in each order. Their min-plus product is the step at which a
set's documents go, in each order.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from eventlake.llm.storage import stored

#: With more filters there are too many orders to list: 8 have 40,320.
MOST_FILTERS = 7


def words(text: Column) -> Column:
    """The pieces of a text between ASCII white space."""
    spaced = reduce(lambda t, gap: F.replace(t, F.lit(gap), F.lit(" ")), "\t\n\x0b\x0c\r", text)
    return F.array_remove(F.split(spaced, " "), "")


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: too short (A), too repetitive (B), too many capitals (C), symbols (D)."""
    found = words(text)
    return {
        "A": F.size(found) < 50,
        "B": 100 * F.size(F.array_distinct(found)) < 65 * F.size(found),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and at which step (from 0) each set of failed filters is removed in each; ``filters`` for the empty set.

    Sets are numbered by their bits, the first filter being the lowest.
    """
    orders = np.array(list(permutations(range(filters))), np.int64).reshape(-1, filters)
    positions = np.argsort(orders, axis=1)
    fails = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    masks = np.where(fails == 1, 0, filters)
    steps = np.min(masks[None, :, :] + positions[:, None, :], axis=2, initial=filters)
    return orders, steps


def _audited(names: str, batches):
    orders, steps = removal_steps(len(names))
    n, sets = len(names), 1 << len(names)
    fails = (np.arange(sets)[:, None] >> np.arange(n) & 1).astype(np.int64)
    labels = np.repeat(["".join(names[i] for i in o) for o in orders], n)
    cell = np.arange(len(orders))[:, None] * (n + 1) + steps

    def removed(weights: np.ndarray) -> np.ndarray:
        """Per order and step, the weight that goes."""
        found = np.zeros(len(orders) * (n + 1), np.int64)
        np.add.at(found, cell, np.broadcast_to(weights, cell.shape))
        return found.reshape(-1, n + 1)[:, :n]

    for batch in batches:
        for part, counts in zip(batch["part"], batch["counts"]):
            rows = np.zeros((4, sets), np.int64)
            for c in counts:
                rows[:, c["failed"]] = c["failed"], c["documents"], c["good"], c["toxic"]
            gone = removed(rows[1])
            shapley = np.zeros(n, np.int64)
            np.add.at(shapley, orders, gone)
            yield pd.DataFrame({
                "part": part, "filter_order": labels, "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders)),
                "kept": (rows[1].sum() - gone.cumsum(axis=1)).ravel(), "removed": gone.ravel(),
                # Whoever fails a filter goes at its step or has gone before.
                "redundant": ((rows[1] @ fails)[orders] - gone).ravel(), "unique_fails": rows[1][1 << orders].ravel(),
                "good_lost": removed(rows[2]).ravel(), "toxic_lost": removed(rows[3]).ravel(), "shapley": shapley[orders].ravel(),
            })


def removal_audit(rows: DataFrame, filters: list[str], part: str, good: str, toxic: str) -> DataFrame:
    """One row per part, order of the filters and step, from boolean columns.

    ``filters`` are the columns, each with a name of one letter, that say which filters a row fails.
    kept and removed count rows after and at the step; redundant those that fail its filter but went
    before; unique_fails those that fail it alone; good_lost and toxic_lost the removed ones with that mark; shapley
    what the filter removes in all orders together. A null counts as not failed or not marked, a null part as
    the empty string. A table without rows gives none.
    """
    if len(filters) > MOST_FILTERS or any(len(f) != 1 for f in filters):
        raise ValueError(f"up to {MOST_FILTERS} filters with names of one letter")
    failed = reduce(lambda a, b: a + b, [F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)], F.lit(0))
    by_set = rows.groupBy(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failed.alias("failed")).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(F.col(good)).alias("good"), F.count_if(F.col(toxic)).alias("toxic")
    )
    per_part = by_set.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("counts"))
    numbers = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    names = "".join(filters)
    return per_part.mapInPandas(lambda batches: _audited(names, batches), "part string, filter_order string, step int, " + ", ".join(f"{n} bigint" for n in numbers))


def with_repeats(docs: DataFrame, name: str, id_column: str, digest: str) -> DataFrame:
    """``docs`` with a boolean column ``name``: whether a row with a smaller id has the same ``digest``. A null id counts as the largest.

    The smallest id of each digest is joined back by id, so a text with very many copies loads no single task.
    """
    own = F.coalesce(F.col(id_column), F.lit((1 << 63) - 1))
    firsts = docs.groupBy(F.col(digest).alias("__digest")).agg(F.min(own).alias("__first"), F.lit(True).alias("__is_first"))
    return docs.join(firsts, (own == F.col("__first")) & (F.col(digest) == F.col("__digest")), "left").withColumn(name, F.col("__is_first").isNull()).drop("__digest", "__first", "__is_first")


def audited_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of the filters A to D of ``text_filters`` and E, a repeat of an earlier text, per source.

    A null text is empty. Repeated rows with one id count each and are no repeats of each other. Labels are
    joined by id; of several for one id, any mark counts. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").alias("source"), *(c.alias(k) for k, c in text_filters(text).items()), F.unhex(F.sha2(text, 256)).alias("digest"))
    rows = with_repeats(stored(rows, "filter-failures"), "E", "doc_id", "digest").drop("digest")
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return removal_audit(rows.join(marks, "doc_id", "left"), list("ABCDE"), "source", "good", "toxic")

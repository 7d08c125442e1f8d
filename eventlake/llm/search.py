"""Ranked lexical search: each query's best documents by BM25 with whole-number scores.

The documents are read once and kept as the counts of the terms that the queries ask for. Each task
then turns its documents into one list per term, highest impact first, and searches them by the
Best Position Algorithm: it reads all lists of a query in step, looks each new document up in every
list, and marks the places where it stands there. Up to the first unmarked place of a list all
documents are known, so no unknown one can have more than the sum of the impacts there. The search ends
once that sum is below the k-th best score.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from eventlake.llm.encoding import text_groups
from eventlake.llm.storage import stored

#: Queries that one pass over the documents answers.
QUERIES = 5_000
#: Postings that a task searches at once; about 40 bytes each.
POSTINGS = 3_000_000
#: Stands for a missing document id, and sorts after all others.
NO_ID = np.iinfo(np.int64).max

# What each byte of a text becomes: ASCII letters in lower case, digits and all of a longer character stay, the rest separates terms.
_BYTES = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()], np.uint8)


def terms_of(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """All terms of all texts in order, and the terms per text. A term is a longest run of ASCII letters, digits and other characters beyond ASCII."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    letters = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer((offsets - offsets[0]).astype(np.int32)), pa.py_buffer(_BYTES[letters]))
    split = pc.ascii_split_whitespace(plain)
    words = split.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return words.filter(filled), np.diff(before[split.offsets.to_numpy() - split.offsets[0].as_py()])


def _counted(shared, batches):
    """Per document its id, its number of terms, and those that queries ask for with how often each occurs."""
    vocabulary = pa.array(shared.value, pa.string())
    for group in text_groups(batches):
        words, lengths = terms_of(group.column(1))
        term = pc.index_in(words, value_set=vocabulary)
        wanted = np.asarray(pc.is_valid(term))
        owner = np.repeat(np.arange(len(lengths)), lengths)[wanted]
        keys, times = np.unique(owner * len(vocabulary) + np.asarray(term.drop_null(), np.int64), return_counts=True)
        per_text = np.bincount(keys // max(1, len(vocabulary)), minlength=len(lengths))
        offsets = pa.array(np.concatenate([[0], np.cumsum(per_text)]), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (keys % max(1, len(vocabulary)), times)]
        yield pa.RecordBatch.from_arrays([group.column(0), pa.array(lengths, pa.int64()), *lists], names=["doc_id", "n_terms", "terms", "times"])


@dataclass(frozen=True)
class Ranking:
    """What all tasks need: the queries' terms with their number of occurrences, the terms' weights, and the corpus' size."""

    queries: list[tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray
    documents: int
    terms: int

    def impacts(self, term: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What one occurrence of each term in a query adds to the score of a document of ``length`` terms that holds it ``times`` times."""
        norm = 100 - 75 + (75 * length * self.documents) // self.terms
        return self.weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * norm))


class ImpactLists:
    """One list of documents per term, in the order of their ids for direct access and of their impact for reading."""

    def __init__(self, ranking: Ranking, ids: np.ndarray, lengths: np.ndarray, per_text: np.ndarray, terms: np.ndarray, times: np.ndarray):
        self.ids = ids
        docs = np.repeat(np.arange(len(ids), dtype=np.int32), per_text)
        impacts = ranking.impacts(terms, times.astype(np.int64), np.repeat(lengths, per_text))
        by_term = np.argsort(terms, kind="stable")
        self.docs, self.impacts, terms = docs[by_term], impacts[by_term], terms[by_term]
        self.starts = np.searchsorted(terms, np.arange(len(ranking.weights) + 1))
        self.best_first = np.lexsort((-self.impacts, terms))
        self.places = np.empty_like(self.best_first)
        self.places[self.best_first] = np.arange(len(terms))

    def search(self, terms: np.ndarray, times: np.ndarray, k: int, known: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The k best (scores, ids) among these documents and those ``known`` from elsewhere."""
        lists = [(int(self.starts[t]), int(self.starts[t + 1]), int(n)) for t, n in zip(terms, times) if self.starts[t] < self.starts[t + 1]]
        met = np.zeros(len(self.ids), bool)
        marked = [np.zeros(end - start, bool) for start, end, _ in lists]
        best = [0] * len(lists)  # the first unmarked place
        scores, ids = known
        read, step = 0, 4 * k
        while True:
            limit = sum(n * int(self.impacts[self.best_first[start + at]]) for (start, end, n), at in zip(lists, best) if start + at < end)
            if not limit or (len(scores) == k and limit < scores[-1]):
                return scores, ids
            met_now = np.unique(np.concatenate([self.docs[self.best_first[min(start + read, end) : min(start + read + step, end)]] for start, end, _ in lists]))
            met_now = met_now[~met[met_now]]
            met[met_now] = True
            found = np.zeros(len(met_now), np.int64)
            for i, (start, end, n) in enumerate(lists):
                at = np.searchsorted(self.docs[start:end], met_now)
                holds = self.docs[start + np.minimum(at, end - start - 1)] == met_now
                at = at[holds] + start
                found[holds] += n * self.impacts[at]
                marked[i][self.places[at] - start] = True
                rest = marked[i][best[i] :]
                best[i] += len(rest) if rest.all() else int(rest.argmin())
            scores, ids = top(np.concatenate([scores, found]), np.concatenate([ids, self.ids[met_now]]), k)
            read, step = read + step, 2 * step


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores above zero, equal ones by id."""
    if len(scores) > k:
        enough = scores >= max(1, np.partition(scores, -k)[-k])
        scores, ids = scores[enough], ids[enough]
    order = np.lexsort((ids, -scores))[:k]
    order = order[scores[order] > 0]
    return scores[order], ids[order]


def _searched(shared, k: int, batches):
    ranking: Ranking = shared.value
    nothing = np.empty(0, np.int64), np.empty(0, np.int64)
    found = [nothing] * len(ranking.queries)
    held, size = [], 0

    def search() -> None:
        table = pa.Table.from_batches(held).combine_chunks()
        ids, lengths, terms, times = (table.column(i).combine_chunks() for i in range(4))
        flat = [np.asarray(x.flatten()) for x in (terms, times)]
        lists = ImpactLists(ranking, np.asarray(ids.fill_null(NO_ID)), np.asarray(lengths), np.asarray(pc.list_value_length(terms)), *flat)
        for i, query in enumerate(ranking.queries):
            found[i] = lists.search(*query, k, found[i])

    for batch in batches:
        held.append(batch)
        size += len(batch.column(2).flatten())
        if size >= POSTINGS:
            search()
            held, size = [], 0
    if held:
        search()
    scores, ids = (np.concatenate([x[i] for x in found] or [nothing[0]]) for i in (0, 1))
    query = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
    yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], names=["query", "doc_id", "score"])


def ranked(docs: DataFrame, items: DataFrame, *, k: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """(item_id, rank, doc_id, score): for each row of ``items`` its ``k`` best documents with a score above 0.

    Scores are whole numbers: each occurrence of a term in the item adds the term's weight times its
    saturated count in the document. Equal scores rank by ascending id, a null id last. Null texts have no
    terms, and items without terms or matches have no rows. Repeated rows of ``docs`` are documents of
    their own; repeated items each get their ranks. Other columns are ignored.
    The documents are read once for every QUERIES items.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    items = items.select(F.col(item_column).cast("bigint").alias("item_id"), F.col("text").alias("text"))
    parts = max(1, -(-items.count() * 5 // (4 * QUERIES)))  # filled to four fifths, so that none exceeds QUERIES by chance
    result = None
    for part in range(parts):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        found = _ranked_block(rows, block, k)
        result = found if result is None else result.union(found)
    return result


def _ranked_block(rows: DataFrame, items: list, k: int) -> DataFrame:
    spark = rows.sparkSession
    words, lengths = terms_of(pa.array([i["text"] for i in items], pa.string()))
    ends = np.cumsum(lengths)
    asked = [Counter(words[end - n : end].to_pylist()) for end, n in zip(ends.tolist(), lengths.tolist())]
    vocabulary = sorted(set().union(*asked))
    number = {term: i for i, term in enumerate(vocabulary)}
    counted = stored(rows.mapInArrow(functools.partial(_counted, spark.sparkContext.broadcast(vocabulary)), "doc_id bigint, n_terms bigint, terms array<int>, times array<int>"), "term-counts")
    size = counted.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    # One row per term that the block's items ask for.
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    documents, terms = size[0], size[1] or 1
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    queries = [(np.array([number[t] for t in own], np.int64), np.array(list(own.values()), np.int64)) for own in asked]
    shared = spark.sparkContext.broadcast(Ranking(queries, weights, documents, terms))
    found = counted.where("n_terms > 0").mapInArrow(functools.partial(_searched, shared, k), "query int, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    names = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(items)], "query int, item_id bigint")
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")

"""Substring deduplication by sliding runs of sentences."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eventlake.llm.encoding import text_groups
from eventlake.llm.storage import stored

#: A sentence ends at a full stop, exclamation or question mark before white space, or at a line's end.
SENTENCE = re.compile(rb"[^\n]*?(?:[.!?]+(?=[\x20\x09-\x0D])|\n|\Z)", re.S)
KEY = ("doc_id", "text_hash")


def sentences(text: bytes) -> list[bytes]:
    """The text in pieces, which joined again are the text; white space stays before the sentence it precedes."""
    return [m for m in SENTENCE.findall(text) if m]


def spans(text: bytes, min_words: int) -> list[tuple[int, int, bytes]]:
    """For every sentence, the shortest runs of sentences with ``min_words`` words that start and that end there: (first, end, hash).

    Together they cover every longer run: a sentence too near its end to start a run within it lies
    in the one that ends there. They depend on nothing outside the run, so a passage gives the same
    runs wherever it stands. A text of fewer words is one run.
    """
    import xxhash

    own = [(i, s) for i, s in enumerate(x.split() for x in sentences(text)) if s]
    if not own:
        return []
    found, first, held = set(), 0, 0
    for last, (_, words) in enumerate(own):
        held += len(words)
        while held - len(own[first][1]) >= min_words:
            held -= len(own[first][1])
            first += 1
        if held >= min_words:
            found.add((first, last))
    end, held = 0, 0
    for first, (_, words) in enumerate(own):
        while held < min_words and end < len(own):
            held += len(own[end][1])
            end += 1
        if held < min_words:
            break
        found.add((first, end - 1))
        held -= len(words)
    digest = lambda a, b: xxhash.xxh3_128_digest(b" ".join(w for _, s in own[a : b + 1] for w in s))
    return [(own[a][0], own[b][0] + 1, digest(a, b)) for a, b in sorted(found or {(0, len(own) - 1)})]


def without_repeated_spans(docs: DataFrame, *, min_words: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the sentences covered by a run that occurs earlier, and ``removed_spans``.

    A run has ``min_words`` words or more, or is a whole text of fewer. ``removed_spans`` lists what was removed as (first sentence, end sentence). The first copy, by
    document id and place, stays. Every document stays, if need be with an empty text;
    texts without copies stay as they are, null ones too. Rows with equal id and text count as
    one document. Null ids come first. Other columns are kept; ``removed_spans`` replaces a column of that name.
    """

    def runs(batches):
        for group in (g for b in batches for g in text_groups([b], 2)):
            rows = [(i, *span) for i, text in enumerate(group.column(2)) if text.is_valid for span in spans(text.as_buffer().to_pybytes(), min_words)]
            index, first, end, name = zip(*rows) if rows else ((), (), (), ())
            own = pa.array(index, pa.int32())
            yield pa.RecordBatch.from_arrays([group.column(0).take(own), group.column(1).take(own), pa.array(first, pa.int32()), pa.array(end, pa.int32()), pa.array(name, pa.binary())], names=[*KEY, "first", "end", "name"])

    def cleaned(batches):
        for batch in batches:
            texts, lists = [], []
            for text, removed in zip(batch.column(1), batch.column(2)):
                pieces = sentences(text.as_buffer().to_pybytes()) if removed.is_valid else []
                keep = np.ones(len(pieces), bool)
                for span in (found := sorted((s["first"], s["end"]) for s in removed.as_py() or ())):
                    keep[span[0] : span[1]] = False
                texts.append(b"".join(p for p, k in zip(pieces, keep) if k).strip() if removed.is_valid else None if not text.is_valid else text.as_buffer().to_pybytes())
                lists.append([{"first": int(a), "end": int(b)} for a, b in _merged(found)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(lists, span_type)], names=["doc", "text", "removed_spans"])

    span_type = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
    keyed = docs.select(F.struct("*").alias("doc"), F.col(id_column).cast("bigint").alias("doc_id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    windows = stored(keyed.select(*KEY, "text").mapInArrow(runs, "doc_id bigint, text_hash bigint, first int, end int, name binary"), "sentence-runs")
    place = F.struct(*KEY, "first")
    names = windows.groupBy("name").agg(F.count("*").alias("copies"), F.min(place).alias("kept"))
    repeated = stored(names.where("copies > 1").select("name", "kept"), "repeated-runs")
    copies = windows.join(repeated, "name").where(~place.eqNullSafe(F.col("kept")))
    removed = copies.groupBy(*KEY).agg(F.collect_set(F.struct("first", "end")).alias("removed"))
    same = [keyed["text_hash"] == removed["text_hash"], keyed["doc_id"].eqNullSafe(removed["doc_id"])]
    joined = keyed.join(removed.hint("shuffle_hash"), same, "left").select("doc", "text", "removed")
    doc_type = joined.schema["doc"].dataType.simpleString()
    result = joined.mapInArrow(cleaned, f"doc {doc_type}, text string, removed_spans array<struct<first:int,end:int>>")
    return result.select(*(F.col("text").alias(c) if c == text_column else F.col("doc")[c].alias(c) for c in docs.columns if c != "removed_spans"), "removed_spans")


def _merged(found: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, end in found:
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((first, end))
    return merged

"""Benchmark decontamination: SimHash windows, multi-index lookup, and a check of the shingles.

Benchmark items and documents are covered by windows at every word, short enough that one of
an item's windows is whole in any copy that is similar enough. Window fingerprints are looked up by four
16-bit blocks: two that differ in at most three bits agree in at least one block, so none
within that radius is missed. What is found is then compared in full: the share of the
item's five-word shingles, counted as often as they occur, that the document has at that place.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eventlake.llm.encoding import text_groups
from eventlake.llm.storage import ROW, with_row_keys

SHINGLE = 5
RADIUS = 3
#: Window lengths in shingles; each is the sum of two before it.
LENGTHS = (1, 2, 3, 5)
#: Benchmark items that one pass over the documents looks for.
ITEMS = 20_000
#: Words compared in one go, and distinct words that a Python worker remembers.
WORDS, KNOWN = 8_000, 200_000
#: Letters A-Z are lowered and these marks dropped, so that punctuation does not hide a copy.
LOWERED = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
MARKS = b".,;:!?\"'()[]"


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        import xxhash

        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@functools.lru_cache(maxsize=1)
def _known_words() -> _WordHashes:
    return _WordHashes()


def words_of(text: bytes) -> list[bytes]:
    return text.translate(LOWERED, MARKS).split()


def shingles(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each run of five words."""
    known = _known_words()
    if len(known) > KNOWN:
        known.clear()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    count = max(0, len(words) - SHINGLE + 1)
    mixed = np.zeros(count, np.uint64)
    for k in range(SHINGLE):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + count]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


def window_fingerprints(hashes: np.ndarray, lengths) -> dict[int, np.ndarray]:
    """The SimHash of every window of each length: the majority of each bit over its shingles."""
    sums = {1: np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)}
    for shorter, n in zip(LENGTHS, LENGTHS[1:]):  # a window is two shorter ones, side by side
        count = max(0, len(hashes) - n + 1)
        sums[n] = sums[shorter][:count] + sums[n - shorter][shorter : shorter + count]
    return {n: np.packbits(sums[n] > n // 2, axis=1).reshape(-1).view(np.uint64) for n in lengths}


def window_length(item_shingles: int, least: float) -> int:
    """The longest window that is whole somewhere in every copy with ``least`` of the item's shingles.

    A word changed, added, dropped or doubled between two whole stretches puts at least four shingles
    there that are not the item's, or takes four of the item's away. The copy may lack ``missing``
    shingles and is looked for in a place with two shingles' lengths to spare, which bounds the breaks.
    """
    missing = int((1 - least) * item_shingles + 1e-9)
    breaks = (missing + 2 * SHINGLE) // (SHINGLE - 1)
    whole = -(-(item_shingles - missing) // (breaks + 1))
    return max(n for n in LENGTHS if n <= max(1, whole))


@dataclass
class Index:
    """The windows of a block of items, by length: fingerprints, item and place in the item, and for each 16-bit block their order and where each value starts in it."""

    ids: list[int | None] = field(default_factory=list)
    hashes: list[np.ndarray] = field(default_factory=list)
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)
    blocks: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = field(default_factory=dict)

    @classmethod
    def of(cls, items: list[tuple[int | None, str | None]], least: float) -> Index:
        index, found = cls(), {}
        for item_id, text in items:
            hashes = shingles(words_of((text or "").encode()))
            if not len(hashes):
                continue
            n = window_length(len(hashes), least)
            prints = window_fingerprints(hashes, [n])[n]
            found.setdefault(n, []).append((prints, np.full(len(prints), len(index.ids)), np.arange(len(prints))))
            index.ids.append(item_id)
            index.hashes.append(np.sort(hashes))
        for n, rows in found.items():
            index.windows[n] = prints, _, _ = tuple(map(np.concatenate, zip(*rows)))
            index.blocks[n] = []
            for values in prints.view(np.uint16).reshape(-1, 4).T:
                counts = np.bincount(values, minlength=1 << 16)
                index.blocks[n].append((counts > 0, np.argsort(values, kind="stable"), np.concatenate([[0], np.cumsum(counts)])))
        return index

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int]]:
        """(item, place in ``hashes`` where it would start) for all windows within the radius."""
        found: set[tuple[int, int]] = set()
        for n, prints in window_fingerprints(hashes, self.windows).items():
            own, owner, at = self.windows[n]
            for values, (used, order, starts) in zip(prints.view(np.uint16).reshape(-1, 4).T, self.blocks[n]):
                places = np.flatnonzero(used[values])
                first = starts[values[places]]
                counts = starts[values[places].astype(np.int64) + 1] - first
                # The windows that share the block's value, for each place in turn.
                window = order[np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)]
                place = np.repeat(places, counts)
                near = np.bitwise_count(own[window] ^ prints[place]) <= RADIUS
                found.update(zip(owner[window[near]].tolist(), (place[near] - at[window[near]]).tolist()))
        return found

    def similarity(self, item: int, hashes: np.ndarray, start: int) -> float:
        """The share of the item's shingles found where it would start, a shingle's length to either side allowed."""
        wanted = self.hashes[item]
        there = hashes[max(0, start - SHINGLE) : max(0, start + len(wanted) + SHINGLE)]
        values, counts = np.unique(wanted, return_counts=True)
        seen, times = np.unique(there, return_counts=True)
        both, a, b = np.intersect1d(values, seen, assume_unique=True, return_indices=True)
        return float(np.minimum(counts[a], times[b]).sum() / len(wanted))

    def matches(self, texts: list[bytes], least: float):
        """(text, item, similarity, first word) of the best place of each item found in each text."""
        group: list[int] = []
        parts: list[np.ndarray] = []
        size = 0
        for i, text in enumerate(texts):
            group.append(i)
            parts.append(shingles(words_of(text)))
            size += len(parts[-1])
            if size < WORDS and i < len(texts) - 1:
                continue
            starts = np.cumsum([0] + [len(p) for p in parts])
            best: dict[tuple[int, int], tuple[float, int]] = {}
            joined = np.concatenate(parts)
            for at in range(0, len(joined), 2 * WORDS):  # very long texts in overlapping parts
                for item, start in self.candidates(joined[at : at + 2 * WORDS + max(LENGTHS)]):
                    middle = at + start + len(self.hashes[item]) // 2
                    owner = int(np.clip(np.searchsorted(starts, middle, "right") - 1, 0, len(group) - 1))
                    for j in {max(0, owner - 1), owner, min(len(group) - 1, owner + 1)}:
                        own = at + start - int(starts[j])
                        if own + len(self.hashes[item]) > 0 and own < len(parts[j]) and (s := self.similarity(item, parts[j], own)) >= least:
                            best[group[j], item] = max(best.get((group[j], item), (0.0, 0)), (s, -max(0, own)))
            yield from ((i, item, s, -start) for (i, item), (s, start) in sorted(best.items()))
            group, parts, size = [], [], 0


def contaminated(docs: DataFrame, benchmark: DataFrame, *, least: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, item_id, similarity, first_word) for each benchmark item that a document holds.

    The documents are read once for every ITEMS items, whatever the benchmark's size. Null texts and
    texts or items of fewer than five words match nothing. Equal rows and equal items each give
    their rows. Other columns are ignored; ``first_word`` counts words in the document from 0.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col("item_id").cast("bigint"), "text")
    parts = max(1, -(-items.count() * 5 // (4 * ITEMS)))  # filled to four fifths, so that none exceeds ITEMS by chance
    result = None
    for part in range(parts):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        shared = docs.sparkSession.sparkContext.broadcast(Index.of([tuple(r) for r in block], least))
        found = rows.mapInArrow(functools.partial(_search, shared, least), "doc_id bigint, item_id bigint, similarity double, first_word bigint")
        result = found if result is None else result.union(found)
    return result


def _search(shared, least: float, batches):
    index = shared.value
    for group in text_groups(batches):
        texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in group.column(1)]
        if rows := list(index.matches(texts, least)):
            doc, item, similarity, first = zip(*rows)
            yield pa.RecordBatch.from_arrays([group.column(0).take(pa.array(doc)), pa.array([index.ids[i] for i in item], pa.int64()), pa.array(similarity), pa.array(first, pa.int64())], names=["doc_id", "item_id", "similarity", "first_word"])


def clean_documents(docs: DataFrame, benchmark: DataFrame, *, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, told apart by a key of their own, whatever their ids."""
    rows = with_row_keys(docs, "documents")
    found = contaminated(rows, benchmark, least=least, id_column=ROW).select(F.col("doc_id").alias(ROW)).distinct()
    return rows.join(found, ROW, "left_anti").select(*docs.columns)

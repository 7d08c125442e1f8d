"""Near-duplicates by SimHash: fingerprints meet at the anchors of a covering code.

Two fingerprints at most ``max_bits`` apart differ in at most half of that in one of their two
31-bit halves (two bits are left over). The anchors of a half are the words of the Hamming
code [31, 26]: every value is within one bit of exactly one of them. A half that is copied to
all anchors within one bit plus the threshold therefore meets every half within the threshold
at the anchor that covers it. Fingerprints are compared per anchor only.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eventlake.llm.components import components
from eventlake.llm.encoding import text_groups
from eventlake.llm.storage import ROW, stored, with_row_keys

HALF = (1 << 31) - 1
#: Fingerprints at one anchor that are compared as one group; a fuller anchor is divided by the bits outside its half.
ANCHOR_ROWS = 2048
#: Shingles whose bits are counted in one go.
BLOCK = 100_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The majority of each bit over the XXH64 (seed 42) of all word shingles, letters A-Z lowered."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    size = min(shingle_words, len(words))
    ends, starts = (starts[size:] - 1).tolist(), starts[: len(words) - size + 1].tolist()
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), BLOCK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at : at + BLOCK], ends[at : at + BLOCK])], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, fingerprint as a signed long); zero for a text without words or a null text."""

    def prints(batches):
        for group in text_groups(batches):
            values = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in group.column(1)]
            yield pa.RecordBatch.from_arrays([group.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(prints, "doc_id bigint, fingerprint bigint")


@functools.lru_cache
def _patterns(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """By syndrome, the changes of at most ``radius`` bits that lead to an anchor, and how many there are.

    Bit i (from 1) has syndrome i; a value whose set bits' syndromes XOR to zero is an anchor.
    """
    by_syndrome: list[list[int]] = [[] for _ in range(32)]
    for n in range(radius + 1):
        for bits in itertools.combinations(range(1, 32), n):
            by_syndrome[functools.reduce(int.__xor__, bits, 0)].append(sum(1 << (b - 1) for b in bits))
    counts = np.array([len(x) for x in by_syndrome])
    return np.array([x + [0] * (counts.max() - len(x)) for x in by_syndrome], np.int64), counts


def anchors_of(halves: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for every anchor within ``radius`` bits of the 31-bit values."""
    syndromes = np.zeros(len(halves), np.int64)
    for bit in range(1, 32):
        syndromes ^= (halves >> (bit - 1) & 1) * bit
    patterns, counts = _patterns(radius)
    used = np.arange(patterns.shape[1]) < counts[syndromes][:, None]
    return np.nonzero(used)[0], (halves[:, None] ^ patterns[syndromes])[used]


def _links_within(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all members that a chain of members ``max_bits`` apart connects: one less than members."""
    found, waiting = [], members.view(np.uint64)
    while len(waiting):
        front, waiting = [waiting[0]], waiting[1:]
        while front and len(waiting):
            own = front.pop()
            near = np.bitwise_count(waiting ^ own) <= max_bits
            if near.any():
                front += list(new := waiting[near])
                found += [(own, x) for x in new]
                waiting = waiting[~near]
    return found


def _links_per_anchor(batches, max_bits: int):
    """Links from rows (anchor, part, fingerprint) sorted by anchor and part; a group may run over batches."""
    held = None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            rows = [batch.column(i).to_numpy() for i in range(3)]
            held = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
        if held is None or not len(held[0]):
            continue
        anchor, part, prints = held
        starts = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])]))
        ends = np.append(starts[1:], len(anchor))
        if batch is not None:  # the last group may go on
            held, starts, ends = [x[starts[-1] :] for x in held], starts[:-1], ends[:-1]
        pairs = starts[ends - starts == 2]
        near = pairs[np.bitwise_count((prints[pairs] ^ prints[pairs + 1]).view(np.uint64)) <= max_bits]
        more = [x for a, b in zip(starts[ends - starts > 2], ends[ends - starts > 2]) for x in _links_within(prints[a:b], max_bits)]
        a, b = (np.concatenate([prints[near + i], np.array([x[i] for x in more], np.uint64).view(np.int64)]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _crowded(groups: DataFrame, name: str) -> DataFrame:
    """(anchor, parts) of the groups that are too large, with the parts to cut them into."""
    parts = F.ceil(2 * F.col("count") / ANCHOR_ROWS).cast("int")
    return stored(groups.groupBy("anchor").count().where(F.col("count") > ANCHOR_ROWS).select("anchor", parts.alias("parts")), name)


def _divided(at_anchors: DataFrame, crowded: DataFrame, max_bits: int) -> DataFrame:
    """The members of crowded anchors in groups that agree in a block of the 33 bits outside the anchor's half.

    With one block more than bits may differ, any two members to be linked agree in one of them.
    """
    low = F.col("anchor").bitwiseAND(1) == 0
    others = F.when(low, F.shiftrightunsigned("fingerprint", 31)).otherwise(F.col("fingerprint").bitwiseAND(HALF).bitwiseOR(F.shiftleft(F.shiftrightunsigned("fingerprint", 62), 31)))
    edges = [33 * i // (max_bits + 1) for i in range(max_bits + 2)]
    blocks = [F.xxhash64("anchor", F.lit(i), F.shiftright(others, a).bitwiseAND((1 << (b - a)) - 1)) for i, (a, b) in enumerate(itertools.pairwise(edges))]
    rows = at_anchors.join(crowded, "anchor", "left")
    return rows.select(F.explode(F.when(F.col("parts").isNull(), F.array("anchor")).otherwise(F.array(*blocks))).alias("anchor"), "fingerprint")


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) among distinct fingerprints, enough to connect all that lie ``max_bits`` apart."""
    radius = 1 + max_bits // 2

    def spread(batches):
        for batch in batches:
            prints = batch.column(0).to_numpy()
            for start in range(0, len(prints), 20_000):
                some = prints[start : start + 20_000]
                for half in (0, 1):
                    row, anchor = anchors_of(some >> (31 * half) & HALF, radius)
                    yield pa.RecordBatch.from_arrays([pa.array(anchor * 2 + half), pa.array(some[row])], names=["anchor", "fingerprint"])

    at_anchors = distinct.select("fingerprint").mapInArrow(spread, "anchor bigint, fingerprint bigint")
    full = _crowded(at_anchors, "full-anchors")
    if not full.isEmpty():
        at_anchors = _divided(at_anchors, full, max_bits)
        full = _crowded(at_anchors, "full-blocks")
    if full.isEmpty():
        dealt = at_anchors.select("anchor", F.lit(0).alias("part"), "fingerprint")
    else:
        # Many fingerprints of one large group of near copies. Every pair of its parts is compared, so each member goes to as many tasks as there are parts.
        own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
        other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
        rows = at_anchors.join(full, "anchor", "left").select("anchor", "fingerprint", "parts", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other"))
        dealt = rows.select("anchor", (F.least("own", "other") * F.coalesce("parts", F.lit(1)) + F.greatest("own", "other")).alias("part"), "fingerprint")
    grouped = dealt.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    return grouped.mapInArrow(lambda batches: _links_per_anchor(batches, max_bits), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, *, shingle_words: int = 3, max_bits: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked, directly or by others, at ``max_bits`` or fewer differing bits.

    ``component_id`` is the smallest document id of the component. Texts without words and null
    texts have fingerprint zero and are linked like any others. There is a row for each row of
    ``docs``; a null id never names a component, unless it has only null ids. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = components(fingerprint_links(distinct, max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = stored(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint-classes")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def as_digits(fingerprint: str):
    """A fingerprint column as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def one_of_each(docs: DataFrame, *, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of ``docs`` for each component, its first.

    Rows are told apart by a key of their own, so null and shared ids change nothing.
    """
    rows = with_row_keys(docs, "documents")
    gone = near_duplicates(rows, shingle_words=shingle_words, max_bits=max_bits, id_column=ROW).where("doc_id != component_id")
    return rows.join(gone.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(*docs.columns)

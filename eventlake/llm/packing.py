"""Packing documents into training sequences by power-of-two decomposition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eventlake.llm.encoding import encoder, text_groups, with_end

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """``tokens`` as full pieces of ``longest`` and then falling powers of two."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack(
    docs: DataFrame, tokenizer: str, *, sequence_tokens: int = 4096, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Split every document into pieces whose lengths are powers of two, one piece to a sequence.

    No sequence holds text of two documents and none needs padding. ``bucket`` is the
    sequence's length; batches are drawn from one bucket at a time. Each row has the
    piece's token ids as little-endian unsigned 32-bit integers, ``start`` (the
    document's ids before it) and ``doc_tokens``.

    A null or empty text is the end id alone. Repeated rows and repeated or null ids
    are packed like any others. Other columns are ignored. An empty table gives an empty one.
    ``sequence_tokens`` must be a power of two.
    """
    if sequence_tokens < 1 or sequence_tokens & (sequence_tokens - 1):
        raise ValueError("sequence_tokens must be a power of two")

    def pieces(batches):
        for group in text_groups(batches):
            ids, counts = with_end(*encoder(tokenizer).encode(group.column(1)), end_id)
            parts = [binary_lengths(n, sequence_tokens) for n in counts.tolist()]
            each = np.array([len(p) for p in parts])
            lengths = np.array([n for p in parts for n in p], np.int64)
            ends = np.cumsum(lengths)
            doc_starts = np.cumsum(counts) - counts
            offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    group.column(0).take(pa.array(np.repeat(np.arange(len(parts)), each))),
                    pa.array(ends - lengths - np.repeat(doc_starts, each)),
                    pa.array(lengths),
                    pa.array(np.repeat(counts, each)),
                    pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(pieces, PIECES)
    # A scan gives the same rows in the same order when a task runs again, and so the same numbers.
    return rows.select("*", F.col("length").alias("bucket"), F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))


def write_buckets(packed: DataFrame, folder: str, *, sequence_tokens: int = 4096) -> DataFrame:
    """Gather sequences of equal length in a Parquet folder of their own under ``folder``, and read them back.

    A reader that asks for one ``bucket`` opens its files only. Each length is dealt to as many
    tasks as its share of the longest length, as a document has at most one piece of each
    shorter length; so short sequences make few files and long ones no large task.
    """
    spark = packed.sparkSession
    tasks = F.ceil(F.col("length") * int(spark.conf.get("spark.sql.shuffle.partitions")) / sequence_tokens)
    dealt = packed.repartition("bucket", F.pmod(F.xxhash64("ids", "doc_id", "start"), tasks))
    dealt.write.partitionBy("bucket").parquet(folder)
    return spark.read.schema(packed.schema).parquet(folder).select(*packed.columns)


def packed_documents(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Each piece's place and a checksum of its ids, read back from the buckets written to ``folder``."""
    return write_buckets(pack(docs, tokenizer), folder).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket"
    )

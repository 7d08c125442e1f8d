"""Token ids in seekable files: one zstandard frame per document, with a table to find it.

A file holds, one after the other:

- a frame per document: its ids as little-endian unsigned 32-bit integers;
- a frame with the documents' ids (an Arrow stream of one column, in frame order);
- a skippable frame, the seek table in the public seekable format: per frame its compressed
  size, its size and the low 32 bits of the XXH64 of its contents, then the number of frames,
  a descriptor byte (128: with checksums) and the magic number 0x8F92EAB1.

Any zstandard program can decompress the whole; a reader of a few documents fetches the
table, the ids and those documents' frames.
"""

from __future__ import annotations

import struct
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, functions as F

from eventlake.llm.encoding import encoder, text_groups, with_end
from eventlake.llm.storage import stored

SKIPPABLE_MAGIC, SEEKABLE_MAGIC, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
MANIFEST = "shard int, file string, documents bigint, tokens bigint"


def _checksum(data: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _filesystem(path: str):
    """The file system of a path or URI (local, HDFS, S3 or GCS) and the path in it."""
    return pafs.FileSystem.from_uri(path if "://" in path else path.replace("file:", "file://", 1) if path.startswith("file:") else f"file://{path}")


class SeekableWriter:
    """Writes one file; it appears under its name only when complete."""

    def __init__(self, folder: str, name: str):
        self.fs, root = _filesystem(folder)
        self.fs.create_dir(root, recursive=True)
        self.final, self.draft = f"{root}/{name}", f"{root}/.{name}-{uuid.uuid4().hex}"
        self.out = self.fs.open_output_stream(self.draft)
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[pa.Array] = []

    def add(self, data: bytes) -> None:
        import zstandard

        packed = zstandard.ZstdCompressor(level=3).compress(data)
        self.out.write(packed)
        self.entries.append((len(packed), len(data), _checksum(data)))

    def close(self) -> None:
        column = pa.chunked_array(self.doc_ids, pa.int64())
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, pa.schema([("doc_id", pa.int64())])) as stream:
            stream.write_table(pa.table({"doc_id": column}))
        self.add(sink.getvalue().to_pybytes())
        table = np.array(self.entries, ENTRY).tobytes() + struct.pack("<IBI", len(self.entries), CHECKSUMS, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()
        self.fs.move(self.draft, self.final)


class SeekableReader:
    """Opens a file by its seek table; frames are read and checked one at a time."""

    def __init__(self, path: str):
        fs, inner = _filesystem(path)
        self.file = fs.open_input_file(inner)
        size = self.file.size()
        frames, flags, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC or flags != CHECKSUMS:
            raise ValueError(f"{path} has no seek table with checksums")
        self.entries = np.frombuffer(self.file.read_at(frames * ENTRY.itemsize, size - 9 - frames * ENTRY.itemsize), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.doc_ids = pa.ipc.open_stream(self.frame(frames - 1)).read_all().column("doc_id").combine_chunks()

    def frame(self, i: int) -> bytes:
        import zstandard

        data = zstandard.ZstdDecompressor().decompress(
            self.file.read_at(int(self.entries["packed"][i]), int(self.starts[i])), max_output_size=int(self.entries["size"][i])
        )
        if _checksum(data) != self.entries["checksum"][i]:
            raise ValueError(f"frame {i} is damaged")
        return data


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, *, end_id: int = 2, files: int | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and write the ids in ascending order of document id; returns one row per file.

    Files are numbered in that order. ``folder`` must be storage that all executors reach.
    A task that runs again replaces its own file with the same contents. A null text is
    empty (the end id alone), a null id comes first, repeated ids and rows are all kept in
    the order of their texts, other columns are ignored, and an empty table writes no documents.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    parts = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, F.col("doc_id"), F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))

    def write(batches):
        from pyspark import TaskContext

        shard = TaskContext.get().partitionId()
        name, documents, tokens, writer = f"tokens-{shard:06d}.zst", 0, 0, None
        for group in text_groups(batches):
            writer = writer or SeekableWriter(folder, name)
            ids, counts = with_end(*encoder(tokenizer).encode(group.column(1)), end_id)
            data, ends = memoryview(ids).cast("B"), np.cumsum(counts) * 4
            for start, end in zip((ends - counts * 4).tolist(), ends.tolist()):
                writer.add(data[start:end])
            writer.doc_ids.append(group.column(0))
            documents, tokens = documents + len(counts), tokens + len(ids)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([f"{folder}/{name}"]), pa.array([documents]), pa.array([tokens])], names=["shard", "file", "documents", "tokens"])

    return stored(ordered.mapInArrow(write, MANIFEST), "token-files")


def read_token_files(manifest: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents' ids from the files: doc_id, start (ids of all documents before it) and ids.

    With ``doc_ids``, only those documents' frames are fetched and decompressed.
    """
    from pyspark.sql import Window

    # One row per file, so the running sum is over a short table.
    placed = manifest.withColumn("before", F.coalesce(F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    wanted = None if doc_ids is None else pa.array(doc_ids, pa.int64())

    def read(batches):
        import pyarrow.compute as pc

        for batch in batches:
            for file, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                reader = SeekableReader(file)
                counts = reader.entries["size"][:-1].astype(np.int64) // 4
                starts = before + np.cumsum(counts) - counts
                chosen = np.arange(len(counts)) if wanted is None else np.flatnonzero(pc.is_in(reader.doc_ids, wanted).to_numpy(zero_copy_only=False))
                for at in range(0, len(chosen), 1000):
                    some = chosen[at : at + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [reader.doc_ids.take(pa.array(some)), pa.array(starts[some]), pa.array([reader.frame(i) for i in some.tolist()], pa.binary())], names=["doc_id", "start", "ids"]
                    )

    files = placed.select("file", "before").repartition(max(1, int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    return files.mapInArrow(read, "doc_id bigint, start bigint, ids binary")


def token_file_contents(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Write the files, read them back, and report each document's place, length and checksum."""
    back = read_token_files(write_token_files(docs, folder, tokenizer))
    return back.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

"""Packing, token files and prefix counts against the tokenizers library, on texts made up here."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventlake.llm import encoding, packing, token_counts, token_files
from eventlake.llm.encoding import tokenizer_path

TEXTS = [None, "", " \n\t", "A", "It's Größe, naïve! 42 <|x|> #tags...", "日本語 and русский", "many different words " * 900, "A"]


@pytest.fixture(scope="module")
def ids() -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, start int")


def test_pieces_join_to_the_documents(docs, ids):
    back: dict[int, list[int]] = {}
    for r in packing.pack(docs, tokenizer_path()).orderBy("doc_id", "start").collect():
        assert r["start"] == len(back.setdefault(r["doc_id"], []))
        assert r["length"] <= 4096 and r["length"].bit_count() == 1
        back[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert back == {i: [*x, 2] for i, x in enumerate(ids)}


def test_each_length_has_files_of_its_own(docs, ids, scratch):
    packed = packing.write_buckets(packing.pack(docs, tokenizer_path()), f"{scratch}/packed")
    lengths = [n for x in ids for n in packing.binary_lengths(len(x) + 1, 4096)]
    assert sorted(r["bucket"] for r in packed.collect()) == sorted(lengths)
    wanted = packed.where("bucket = 4")
    assert wanted.count() == lengths.count(4)
    assert {f.split("/")[-2] for f in wanted.select("_metadata.file_path").distinct().toPandas()["file_path"]} == {"bucket=4"}


def test_files_give_back_what_was_written(docs, ids, scratch):
    manifest = token_files.write_token_files(docs, scratch, tokenizer_path(), files=3)
    start = 0
    for r, own in zip(sorted(token_files.read_token_files(manifest).collect()), ids, strict=True):
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, [*own, 2])
        start += len(own) + 1
    assert [r["doc_id"] for r in token_files.read_token_files(manifest, [5]).collect()] == [5]


def test_a_damaged_frame_is_noticed(docs, scratch):
    path = token_files.write_token_files(docs, scratch, tokenizer_path(), files=1).first()["file"]
    reader = token_files.SeekableReader(path)
    reader.entries = reader.entries.copy()
    reader.entries["checksum"][3] ^= 1
    with pytest.raises(ValueError, match="frame 3"):
        reader.frame(3)


def test_every_prefix_has_its_exact_count(docs, ids):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for r in token_counts.prefix_counts(docs, tokenizer_path()).collect():
        text = TEXTS[r["doc_id"]] or ""
        assert (r["n_tokens"], r["n_bytes"]) == (len(ids[r["doc_id"]]), len(text.encode()))
        for end in range(0, min(len(text), 60) + 1):
            assert token_counts.tokens_at(r["prefix_changes"], end) == len(tokenizer.encode(text[:end], add_special_tokens=False).ids)


def test_prefixes_of_texts_without_spaces_are_counted_in_linear_time():
    tokenizer, counter = Tokenizer.from_file(tokenizer_path()), token_counts.PrefixCounter(tokenizer_path())
    rng = random.Random(15)
    # Made-up strings of what splits, joins or changes length when tokenized.
    parts = [*"aabeeinthsrvlmd'<|>.,!?09éÉİΣß日本の。\u3000\xa0\u0301", "<|endoftext|>", "'re", "'LL", "ing", "か\u3099"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(1500)]
    japanese = "".join(rng.choices("日本語の文章かなカナ漢字", k=50_000))
    texts.append(f"{japanese}'s\u3000{japanese}")
    changes, sizes = counter.count(pa.array(texts))
    for text, own in zip(texts, np.split(changes, np.cumsum(sizes)[:-1]), strict=True):
        ends = range(1, len(text) + 1) if len(text) < 200 else (1, 40_000, 50_001, 50_002, 50_003, len(text))
        assert [int(own[:e].sum(dtype=np.int64)) for e in ends] == [len(tokenizer.encode(text[:e], add_special_tokens=False).ids) for e in ends]


def test_ids_equal_those_of_whole_texts(docs, ids):
    tokenizer, own = Tokenizer.from_file(tokenizer_path()), encoding.encoder(tokenizer_path())
    rng = random.Random(16)
    # Made-up strings of what splits, joins or changes length when tokenized.
    parts = [*"abcETİIß.,.,!' 09\n\u0301\u0307", "CUMHURİYETİ.", "<|endoftext|>", "<|ENDOFTEXT|>", "'s"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(4000)]
    found, counts = own.encode(pa.array(texts))
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in np.split(found, np.cumsum(counts)[:-1])] == want


def test_packed_pieces_have_their_checksums_and_places(docs, ids, scratch):
    places: dict[int, list[tuple[int, int]]] = {}
    for r in packing.packed_documents(docs, tokenizer_path(), f"{scratch}/packed").collect():
        own = np.array([*ids[r["doc_id"]], 2], "<u4")
        assert (r["ids_crc32"], r["doc_tokens"]) == (zlib.crc32(own[r["start"] : r["start"] + r["length"]].tobytes()), len(own))
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in places.values():
        ends = np.cumsum([0] + [length for _, length in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 4096

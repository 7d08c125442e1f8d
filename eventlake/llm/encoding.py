"""Token ids of whole texts, by the tokenizers library, with repeated words encoded once."""

from __future__ import annotations

import functools
import os
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words remembered by one Python worker; beyond this many it starts afresh.
KNOWN_WORDS = 500_000
#: Bytes of text encoded in one go.
GROUP_BYTES = 8_000_000
#: Texts on which a tokenizer shows whether its words can be encoded one by one.
PROBES = ("Ab 1é, Zx.", "\tthe\x0b naïve\r\n\x0ctest,. of!! ###it's 42.", "Größe, ñandú. l'été")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> str:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the rest take the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class Encoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    A tokenizer that lowers case, drops white space and never joins what it separates gives
    a text the ids of its words, one after the other; each distinct word then goes through
    the library once. Any other tokenizer gets the whole texts.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = dict(enumerate(byte_letters()))
        self.known: dict[str, bytes] = {}
        self.by_word = all(self._by_word(pa.array([x]))[0].tolist() == self._whole([x])[0].tolist() for x in PROBES)

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.array([len(x) for x in found], np.int64)
        return np.fromiter((i for x in found for i in x), np.uint32, int(counts.sum())), counts

    def _learn(self, words: list[str]) -> None:
        # Plain letters are a word to any such tokenizer, so they go to its model directly.
        plain = [w for w in words if w.isalpha() and w == w.lower() and unicodedata.is_normalized("NFC", w)]
        tokenize, letters = self.tokenizer.model.tokenize, self.letters
        for w in plain:
            mapped = w if w.isascii() else w.encode().decode("latin-1").translate(letters)
            self.known[w] = array("I", [t.id for t in tokenize(mapped)]).tobytes()
        others = [w for w in words if w not in self.known]
        for w, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[w] = array("I", found.ids).tobytes()

    def _by_word(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        lowered = pc.ascii_lower(texts)
        if not any(pc.any(pc.match_substring(lowered, x)).as_py() for x in self.special):
            texts = lowered
        # A letter and the mark after it are separate words, so fewer distinct words are left. But the lower case of
        # this capital ends with a combining dot, which joins the mark.
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, r"([^\P{L}İ])([.,])", r"\1 \2"))
        words = split.values.dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        ids = pa.array([self.known[w] for w in distinct], pa.binary()).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int32, len(ids) + 1, ids.offset * 4) // 4 if len(ids) else np.zeros(1, np.int32)
        data = np.frombuffer(ids.buffers()[2], "<u4", int(ends[-1])) if ends[-1] else np.empty(0, "<u4")
        return data, np.diff(ends[split.offsets.to_numpy()].astype(np.int64))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has. A null text is empty."""
        texts = pc.fill_null(texts, "")
        return self._by_word(texts) if self.by_word else self._whole(texts.to_pylist())


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This worker's encoder; it lives as long as the worker, over many tasks."""
    return Encoder(path)


def text_groups(batches, column: int = 1) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches, cut where a group holds GROUP_BYTES of text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).cumsum(dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + GROUP_BYTES)))
            yield batch.slice(start, end - start)
            start = end


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each."""
    return np.insert(ids, np.cumsum(counts), end_id).astype("<u4", copy=False), counts + 1

"""Exact token counts of every prefix of a text, by dynamic programming over its prefixes.

In a byte-pair encoding a token sequence is what its text encodes to exactly if each pair of
neighbours is. So the encoding of a prefix is that of a shorter prefix plus one last token that
fits it, and its count is the shorter prefix's plus one. A vocabulary with word ends has two
encodings of a prefix: one that goes on within the word, and one that ends there. The
first carries the recurrence, the second gives the counts.

The counts are stored as one signed byte per character: the change that the character brings.
Their running sum answers how many tokens any prefix has, and where a budget is used up.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from array import array
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from eventlake.llm.encoding import byte_letters, text_groups

#: Entries that one Python worker remembers, of words and of their pieces; beyond, it forgets the older half.
KNOWN = 400_000
#: Prefixes encoded in one go.
PREFIXES = 256
#: White space beyond ASCII.
SPACES = "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: Pieces that fall apart without their last letter.
CONTRACTIONS = ("'re", "'ve", "'ll")


def recent(memory: dict) -> dict:
    """The memory, or its later half if it is full."""
    return memory if len(memory) <= KNOWN else dict(islice(memory.items(), len(memory) // 2, None))


class PrefixCounter:
    """Counts the tokens of prefixes for a byte-level BPE that lowers case, drops white space and marks word ends."""

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.end = model.get("end_of_word_suffix")
        splits = [x["pattern"]["Regex"] for x in (spec["pre_tokenizer"] or {}).get("pretokenizers", []) if x["type"] == "Split" and x["invert"]]
        if not self.end or len(splits) != 1:
            raise ValueError(f"{path} is not a byte-level vocabulary with word ends")
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = regex.compile(splits[0])
        self.vocabulary = model["vocab"]
        self.longest = max(map(len, self.vocabulary))
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        # What each token is merged from, and when.
        self.made = {a + b: (i, a, b) for (a, b), i in self.ranks.items()}
        self.whole: dict[str, bool] = {}
        self.fitting: dict[tuple[str, str], bool] = {}
        self.spaces = regex.compile(f"([{SPACES}]+)")
        # Between a letter or digit and a symbol that doesn't combine with it, a text can be cut without changing its tokens.
        # But the lower case of this capital ends with a mark, which joins symbols.
        self.cuts = regex.compile(r"(?<=[\p{L}\p{N}])(?<!İ)(?=[^\s\p{L}\p{N}\p{M}])")
        self.letters = dict(enumerate(byte_letters()))
        self.by_piece: dict[str, list[int]] = {}
        # Of the latest piece's prefixes: the last token within the word, and the counts if the word goes on or ends.
        self.symbols, self.last, self.inner, self.ended = "", [""], [0], [0]
        self.by_word: dict[str, bytes] = {}

    def _merged(self, symbols: list[str]) -> list[str]:
        """The symbols after all merges, lowest rank first."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 30), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == 1 << 30:
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2 :]]
        return symbols

    def _fits(self, before: str, token: str) -> bool:
        """Whether ``token`` stays itself after the token ``before`` (or at the start of a word)."""
        whole = self.whole.get(token)
        if whole is None:
            symbols = [*token[: -len(self.end) - 1], token[-len(self.end) - 1 :]] if token.endswith(self.end) else list(token)
            whole = self.whole[token] = self._merged(symbols) == [token]
        if not whole or not before:
            return whole
        if (known := self.fitting.get((before, token))) is None:
            known = self.fitting[before, token] = self._stay_apart(before, token)
        return known

    def _stay_apart(self, before: str, token: str) -> bool:
        """Whether no merge across the border of two tokens would have come before one within them.

        Their merges are undone from the last on; what then meets at the border must not merge earlier than that.
        """
        ranks, made, limit = self.ranks, self.made, 1 << 30
        while True:
            if ranks.get((before, token), limit) < limit:
                return False
            left, right = made.get(before), made.get(token)
            if left and (not right or left[0] > right[0]):
                limit, before = left[0], left[2]
            elif right:  # of equal merges the one further left comes first
                limit, token = right[0] + 1, right[1]
            else:
                return True

    def _piece(self, piece: str) -> list[int]:
        """Tokens of each character prefix of one word, each prefix being a word of its own."""
        if (known := self.by_piece.get(piece)) is not None:
            return known
        symbols = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        shared = 0  # what this piece has in common with the one before is known
        for x, y in zip(symbols, self.symbols):
            if x != y:
                break
            shared += 1
        last, inner, ended = self.last, self.inner, self.ended
        del last[shared + 1 :], inner[shared + 1 :], ended[shared + 1 :]
        self.symbols, vocabulary, suffix, fits = symbols, self.vocabulary, self.end, self._fits
        for end in range(shared + 1, len(symbols) + 1):
            go_on = stop = None
            for start in range(max(0, end - self.longest), end):
                token = symbols[start:end]
                if go_on is None and token in vocabulary and fits(last[start], token):
                    go_on = token, inner[start] + 1
                if stop is None and (token := token + suffix) in vocabulary and fits(last[start], token):
                    stop = inner[start] + 1
                if go_on and stop:
                    break
            last.append(go_on[0])
            inner.append(go_on[1])
            ended.append(stop)
        if symbols is piece:
            counts = ended[1:]
        else:
            ends = np.cumsum([len(c.encode()) for c in piece]).tolist()
            counts = [ended[e] for e in ends]
        self.by_piece[piece] = counts
        return counts

    def changes(self, word: str) -> bytes:
        """For each character of a word without ASCII white space, by how much it changes the count, as signed bytes."""
        if word.isascii() and word.isalpha():
            counts = self._piece(word.lower())
        else:
            counts = []
            for i, part in enumerate(self.spaces.split(word)):
                before = counts[-1] if counts else 0
                counts += [before] * len(part) if i % 2 else [before + n for n in self._unspaced(part)]
        return array("b", map(int.__sub__, counts, [0, *counts])).tobytes()

    def _unspaced(self, word: str) -> list[int]:
        """Tokens of each character prefix of a word without any white space."""
        lowered = word.lower()
        counts, before = [], 0
        if "<|" in word or len(lowered) != len(word) or not word.isprintable() or not (word.isascii() or self._plain(word)):
            # A further character can change how these are split, so each prefix is encoded, as far back as that reaches.
            for part in [word] if "<|" in word else self.cuts.split(word):
                counts += [before + n for n in self._encoded(part)]
                before = counts[-1] if counts else 0
            return counts
        for piece in self.pieces.findall(lowered):
            counts += [before + n for n in (self._encoded(piece) if piece in CONTRACTIONS else self._piece(piece))]
            before = counts[-1]
        return counts

    def _encoded(self, text: str) -> list[int]:
        """Tokens of each character prefix, from the library."""
        counts: list[int] = []
        for start in range(0, len(text), PREFIXES):
            prefixes = [text[: i + 1] for i in range(start, min(start + PREFIXES, len(text)))]
            counts += [len(e.ids) for e in self.tokenizer.encode_batch_fast(prefixes, add_special_tokens=False)]
        return counts

    def _plain(self, word: str) -> bool:
        return "Σ" not in word and unicodedata.is_normalized("NFC", word) and not any(unicodedata.combining(c) for c in word)

    def count(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The changes that all characters of the texts bring, one after the other, and the characters per text."""
        # Texts in lower case and with marks apart from the letter before have fewer distinct words, and the same tokens.
        lowered = pc.ascii_lower(texts)
        plain = texts if pc.any(pc.match_substring(lowered, "<|")).as_py() else lowered
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(plain, r"([a-zß-öø-ÿ])([.,])", r"\1 \2")).values.dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self.by_word, self.by_piece, self.fitting = recent(self.by_word), recent(self.by_piece), recent(self.fitting)
        # In order, words with a common beginning follow each other.
        for word in sorted(w for w in distinct if w not in self.by_word):
            self.by_word[word] = self.changes(word) if word else b""
        changes = pa.array([self.by_word[w] for w in distinct], pa.binary()).take(words.indices)
        data = np.frombuffer(changes.buffers()[2] or b"", np.int8)
        start, end = np.frombuffer(texts.buffers()[1], np.int32)[[texts.offset, texts.offset + len(texts)]]
        letters = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[start:end]
        first = (letters & 0xC0) != 0x80  # the first byte of each character
        gaps = (letters == 32) | ((letters >= 9) & (letters <= 13))
        found = np.zeros(int(first.sum()), np.int8)
        found[~gaps[first]] = data[: len(found) - int(gaps.sum())]
        return found, pc.utf8_length(texts).to_numpy().astype(np.int64)


@functools.lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """This worker's counter; it lives as long as the worker, over many tasks."""
    return PrefixCounter(path)


def prefix_counts(docs: DataFrame, tokenizer: str, *, budget: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens, ``within_budget`` and ``prefix_changes``.

    ``within_budget`` is the length in characters of the longest prefix whose prefixes all have at
    most ``budget`` tokens. The running sum of ``prefix_changes`` (signed bytes, one per character)
    is the exact count at each prefix, as the tokenizers library gives it without special
    tokens; see ``tokens_at``. A null text is empty; repeated rows and ids each get their row; other
    columns are ignored.
    """

    def counts(batches):
        for group in text_groups(batches):
            texts = pc.fill_null(group.column(1), "")
            changes, sizes = counter(tokenizer).count(texts)
            ends = np.cumsum(sizes)
            running = np.concatenate([[0], np.cumsum(changes, dtype=np.int64)])
            starts = ends - sizes
            totals = running[ends] - running[starts]
            fits = sizes.copy()
            for i in np.flatnonzero(totals > budget).tolist():
                fits[i] = np.argmax(running[starts[i] + 1 : ends[i] + 1] - running[starts[i]] > budget)
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            column = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(changes)])
            yield pa.RecordBatch.from_arrays([group.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(totals), pa.array(fits), column], names=["doc_id", "n_bytes", "n_tokens", "within_budget", "prefix_changes"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(counts, "doc_id bigint, n_bytes bigint, n_tokens bigint, within_budget bigint, prefix_changes binary")


def tokens_at(prefix_changes: bytes, characters: int) -> int:
    """The token count of the first ``characters`` characters, from a stored row."""
    return int(np.frombuffer(prefix_changes, np.int8, min(characters, len(prefix_changes))).sum(dtype=np.int64))


def document_token_counts(docs: DataFrame, tokenizer: str, *, limit: int = 2048) -> DataFrame:
    """Each document's size, token count, and whether it exceeds the limit."""
    return prefix_counts(docs, tokenizer, budget=limit).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "within_budget")

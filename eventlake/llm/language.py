"""Language identification: averaged hashed subword embeddings with a linear softmax.

A text is the average of the embeddings of its letter groups (2 to 4 characters, word edges
included), hashed into a fixed number of rows. Training is plain stochastic gradient descent
in numpy on a bounded sample, whose texts arrive as histograms over those rows. Because
both layers are linear, prediction needs only each row's share in the languages' scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from eventlake.llm.encoding import text_groups

BUCKETS = 1 << 13
#: Characters looked at in one go; a longer text is summed over its parts.
PART = 1 << 20
UNDETERMINED = "und"


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def histogram(text: str) -> np.ndarray:
    """How many letter groups of the text fall into each row."""
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), PART):
        lowered = text[start : start + PART].lower()
        codes = np.frombuffer(f" {lowered} ".encode("utf-32-le", "replace"), np.uint32)
        # Below 128 only letters count; beyond, nearly all characters are letters.
        letter = (codes >= 128) | ((codes >= 97) & (codes <= 122))
        codes = np.where(letter, codes, 0).astype(np.uint32)
        group = codes
        for size in (2, 3, 4):
            group = group[:-1] * np.uint32(0x01000193) + codes[size - 1 :]
            # Groups may begin and end at a gap, not span one.
            inner = np.ones(len(group), bool)
            for k in range(1, size - 1):
                inner &= letter[k : k + len(group)]
            used = group[inner]
            mixed = (used ^ (used >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * size)
            counts += np.bincount((mixed >> np.uint32(19)).astype(np.int64), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """``scores`` holds each row's share in each language's score; ``threshold`` is the least score to trust."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the calibrated probability that it is right."""
        if not text or not has_letter(text) or not self.languages:
            return UNDETERMINED, 0.0
        counts = histogram(text)
        chances = _softmax((counts @ self.scores / max(1, counts.sum()) + self.bias)[None] / self.temperature)[0]
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(histograms: np.ndarray, labels: np.ndarray, languages: list[str], *, dimensions: int = 16, epochs: int = 30, rate: float = 2.0, batch: int = 32, error: float = 0.01) -> LanguageModel:
    """Train on rows of counts; a tenth is held out to set the temperature and the rejection threshold.

    ``threshold`` is the lowest score from which at most ``error`` of the held-out rows are wrong.
    """
    rng = np.random.default_rng(7)
    x = histograms.astype(np.float32)
    x /= np.maximum(1, x.sum(axis=1, keepdims=True))
    held = rng.permutation(len(x)) % 10 == 0
    if held.all() or not held.any():
        held[:] = False
    train = np.flatnonzero(~held)
    embedding = rng.normal(0, 1, (x.shape[1], dimensions)).astype(np.float32)
    weights, bias = np.zeros((dimensions, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // batch)):
            own = x[rows]
            mean = own @ embedding
            wrong = _softmax(mean @ weights + bias)
            wrong[np.arange(len(rows)), labels[rows]] -= 1
            wrong /= len(rows)
            change = own.T @ (wrong @ weights.T)
            weights -= step * (mean.T @ wrong)
            bias -= step * wrong.sum(axis=0)
            embedding -= step * 50 * change  # a row's share in an average is small
    check = np.flatnonzero(held) if held.any() else train
    logits = x[check] @ embedding @ weights + bias
    doubt = 1 / (len(check) + 2)  # rows without an error don't make the model certain

    def likelihood(t: float) -> float:
        right = np.clip(_softmax(logits / t)[np.arange(len(check)), labels[check]], 1e-9, 1 - 1e-9)
        return float(((1 - doubt) * np.log(right) + doubt * np.log(1 - right)).mean())

    temperature = max(np.geomspace(0.05, 20, 60), key=likelihood)
    chances = _softmax(logits / temperature)
    best, right = chances.max(axis=1), chances.argmax(axis=1) == labels[check]
    order = np.argsort(-best)
    errors = np.cumsum(~right[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(errors <= error)
    threshold = float(best[order[good[-1]]]) if len(good) else 1.0
    return LanguageModel(tuple(languages), embedding @ weights, bias, float(temperature), threshold)


def train(docs: DataFrame, *, sample: int = 2000, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Fit a model on about ``sample`` documents, the same number of each language, chosen by a hash of their ids.

    Each gives two rows to learn from: its whole text, and eight of its words, for short texts. Rows
    without a language or text are left out. Without any labelled row the model knows no language.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 1.0)
    each, scale = max(1, sample // len(counts)), 1 << 30
    chosen: Column = F.lit(False)
    for lang, n in counts.items():
        chosen |= (F.col("lang") == lang) & (F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(scale)) < int(scale * min(1, 1.2 * each / n)))

    def examples(batches):
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                words = text.split()
                start = len(words) // 3
                for part in (text, " ".join(words[start : start + 8])):
                    if has_letter(part):
                        yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()]), pa.array([np.minimum(histogram(part), 65535).astype(np.uint16).tobytes()])], names=["lang", "counts"])

    found = rows.where(chosen).limit(2 * sample).select("text", "lang").mapInArrow(examples, "lang string, counts binary").collect()
    languages = sorted(counts)
    x = np.array([np.frombuffer(r["counts"], np.uint16) for r in found]).reshape(-1, BUCKETS)
    return fit(x, np.array([languages.index(r["lang"]) for r in found], np.int64), languages)


def with_language(docs: DataFrame, model: LanguageModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, accepted) for every row, from the whole text alone.

    ``lang_pred`` is "und" with score 0 for a null text or one without a letter. ``accepted`` is false where
    the score is below the calibrated threshold. Repeated rows each get their row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS rows, whatever the corpus

    def predicted(batches):
        own = shared.value
        for group in text_groups(batches):
            found = [own.predict(t.as_py()) for t in group.column(1)]
            lang, score = zip(*found)
            yield pa.RecordBatch.from_arrays([group.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array([x != UNDETERMINED and s >= own.threshold for x, s in found])], names=["doc_id", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(predicted, "doc_id bigint, lang_pred string, score double, accepted boolean")


def held_out() -> Column:
    """A quarter of all documents, by a checksum of their ids; never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def identified(docs: DataFrame) -> DataFrame:
    """Every document's predicted language, learned from the documents that are not held out."""
    model = train(docs.where(~held_out()))
    return with_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")

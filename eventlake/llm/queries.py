"""Each operator over its whole table: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from eventlake.llm import chat, decontamination, extraction, filter_audit, language, lines, packing, quality, search, simhash, spans, token_counts, token_files
from eventlake.llm.encoding import tokenizer_path
from eventlake.llm.storage import new_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies among the packed sequences."""
    return packing.packed_documents(_table(spark, tables_dir, "documents"), tokenizer_path(), new_folder(spark, "packed"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids written to seekable files and read back."""
    return token_files.token_file_contents(_table(spark, tables_dir, "documents"), new_folder(spark, "tokens"), tokenizer_path())


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the learned verdict on every document."""
    return quality.judged(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the documents that are not held out."""
    return language.identified(_table(spark, tables_dir, "documents"))


def deduplicated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the sentences of passages that occur earlier."""
    return spans.without_repeated_spans(_table(spark, tables_dir, "documents"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without later copies of repeated lines."""
    return lines.without_repeated_lines(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract(_table(spark, tables_dir, "pages"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", simhash.as_digits("fingerprint").alias("fingerprint"), "component_id")


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count and whether it exceeds 2048 tokens."""
    return token_counts.document_token_counts(_table(spark, tables_dir, "documents"), tokenizer_path(), limit=2048)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source in every order of applying them."""
    return filter_audit.audited_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.ranked(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), k=10)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted, and what its turns and its learned texts are when read back from that."""
    template = chat.ChatTemplate()
    written = chat.formatted(chat.chosen_paths(chat.in_turn(conversations)), template)

    def read(batches):
        for batch in batches:
            rows = []
            for conversation, text, spans in zip(batch["tree"], batch["formatted"], batch["loss_spans"]):
                turns = template.read(text)
                learned = "".join(template.unescape(text[s["start"] : s["end"]]) for s in spans)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((conversation, len(turns), sha256(said.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return written.mapInPandas(read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")

"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but the last return the
columns of ``documents``. What a stage returns is written to Parquet and read back as
the next one's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventlake.llm import decontamination, lines, packing, quality, simhash
from eventlake.llm.encoding import tokenizer_path
from eventlake.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rules and the decision list learned from ``labels``."""
    return quality.kept_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The same documents without later copies of repeated lines."""
    return lines.without_repeated_lines(docs).drop("lines_removed").withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints (three-word shingles) are linked at three bits or fewer."""
    return simhash.one_of_each(docs, shingle_words=3, max_bits=3).select(*docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids in sequences of one document each, with power-of-two lengths."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, over ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)

"""The corpus pipeline: from raw documents to token ids, one stored stage after the other.

Each stage takes the session, the documents that the one before it left, and the folder of input tables.

Defined results: documents without text or words are rejected by the quality rules; of equal documents one stays, unless
they have no doc_id; an empty table gives an empty result; columns other than those of documents end with the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm import bpe, decontaminate, line_dedup, ngram_join, quality
from viewlens.llm.tables import read, store, store_in_small_batches


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def line_deduplication(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones; those of which nothing is left go."""
    return line_dedup.drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word n-grams."""
    return ngram_join.keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.keep_clean(docs, read(spark, folder, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, their number, and the text that they decode to."""
    tokenizer = bpe.tokenizer_text("byte_bpe_50k.json")
    # Stored in between, so that no task needs one Python process to encode and another to decode at the same time.
    ids = store_in_small_batches(bpe.encode(docs, tokenizer), "corpus-ids")
    coded = store_in_small_batches(bpe.decode(ids, tokenizer), "corpus-texts")
    return coded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.col("decoded").alias("text"))


STAGES = [
    ("quality rules", quality_rules),
    ("line de-duplication", line_deduplication),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("BPE encoding", tokenization),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, folder), "corpus-pipeline")
    return docs

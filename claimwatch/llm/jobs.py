"""The corpus operators applied to a folder of ``<table>.parquet`` tables.

Each job is a function of ``(spark, base_dir)`` that returns its operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwatch.llm import (
    byte_bpe,
    chat,
    collocations,
    decontaminate,
    exact_dedup,
    language_id,
    line_dedup,
    near_dedup,
    packing,
    quality,
    substring_dedup,
)
from claimwatch.sources.tables import read_table


def exact_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"))


def contamination_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the words and benchmark items it repeats."""
    return decontaminate.contamination(read_table(spark, base_dir, "documents"),
                                       read_table(spark, base_dir, "benchmark"))


def chat_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every maximal conversation, rendered for training."""
    return chat.format_chats(read_table(spark, base_dir, "conversations"))


def tokenizer_definition(folder: str | None = None, file: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's vocabulary in ``folder``, or in the folder TOKENIZER_DIR names."""
    return byte_bpe.read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], file))


def token_digests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, its token count and digests of its ids and their decoding."""
    return byte_bpe.token_digests(read_table(spark, base_dir, "documents"), tokenizer_definition())


def language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth that no dictionary has seen, for measuring accuracy.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = read_table(spark, base_dir, "documents")
    dictionaries = language_id.language_dictionaries(documents.where(~held_out).select("text", "lang"))
    return language_id.identify_languages(documents, dictionaries).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def line_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without its later copies of repeated line runs."""
    documents = read_table(spark, base_dir, "documents")
    return line_dedup.remove_repeated_lines(documents).select("doc_id", "text")


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, its group of near copies and whether it stays."""
    return near_dedup.near_duplicates(read_table(spark, base_dir, "documents"))


def trusted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the documents labelled as good and harmless."""
    return read_table(spark, base_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, its perplexity and whether its language's threshold accepts it."""
    return quality.quality_scores(read_table(spark, base_dir, "documents"), trusted_documents(spark, base_dir))


def repeated_strings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how much of it repeats earlier text, and a digest of the rest."""
    return substring_dedup.repeated_strings(read_table(spark, base_dir, "documents"))


def packing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every piece of every document, its sequence and place there."""
    return packing.packed_documents(read_table(spark, base_dir, "documents"),
                                    tokenizer_definition(file="word_bpe_49k.json"))


def collocations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best phrases of each language, with their counts and scores."""
    return collocations.collocations(read_table(spark, base_dir, "documents"))

"""From raw documents to a clean, deduplicated, tokenizable corpus.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with the
columns of ``docs``; ``sf_dir`` holds the other tables (``labels``, ``benchmark``). Between
stages the documents are written as Parquet in the cluster's shared folder, so a stage
never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwatch.llm import byte_bpe, decontaminate, jobs, line_dedup, near_dedup, quality
from claimwatch.llm.workspace import Workspace
from claimwatch.sources.tables import read_table

# Documents that share this much of their five-word shingles are near copies.
NEAR_COPY_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity the limits of their language accept.

    A document without an id cannot be matched with its score and stays, as in later stages.
    """
    scores = quality.quality_scores(docs, jobs.trusted_documents(spark, sf_dir))
    return docs.join(scores.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs; those that were all copies go."""
    cut = line_dedup.remove_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where("text is not null and text != ''")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    copies = near_dedup.near_duplicates(docs, similar_percent=NEAR_COPY_PERCENT).where("not kept")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark window."""
    found = decontaminate.contamination(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, for training."""
    ids = byte_bpe.encoded(F.col("text"), jobs.tokenizer_definition())
    return docs.select("doc_id", ids.alias("tokens"))


STAGES = [
    ("quality", keep_good),
    ("line dedup", cut_repeated_lines),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, sf_dir), f"{number}-{name.replace(' ', '-')}")
    return docs

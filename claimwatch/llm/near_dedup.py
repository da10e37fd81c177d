"""Near-duplicate detection with one-permutation MinHash.

One hash of each shingle serves all bins of a document's signature; an empty bin borrows
from a filled one, chosen by hash, so that short documents compare as well as long ones.
Documents that agree in a band of bins share a bucket. Within a bucket only the most
central document is compared with the others, so a bucket of n documents costs n - 1
comparisons and not n squared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from claimwatch.functions.joins import bounded_broadcast
from claimwatch.llm.components import connected_components
from claimwatch.llm.shingles import mixed, shingle_sets, slices
from claimwatch.llm.workspace import Workspace

# Two documents that share 85% of their shingles miss each other in all bands less than
# once in a million times: (1 - 0.85 ** 5) ** 24.
BANDS, BAND_BINS = 24, 5
BINS = BANDS * BAND_BINS
SIMILAR_PERCENT = 85


def _filled(signatures: np.ndarray) -> np.ndarray:
    """Optimal densification: each empty bin takes the value of the first filled bin in an
    order of its own, which is the same for all documents."""
    empty = signatures == np.iinfo(np.uint64).max
    rows, bins = np.nonzero(empty & ~empty.all(axis=1, keepdims=True))
    attempt = 0
    filled = signatures.copy()
    while len(rows):
        attempt += 1
        lender = (mixed(bins.astype(np.uint64) + np.uint64(BINS * attempt)) % np.uint64(BINS)).astype(np.int64)
        found = ~empty[rows, lender]
        filled[rows[found], bins[found]] = signatures[rows[found], lender[found]]
        rows, bins = rows[~found], bins[~found]
    return filled


def _signatures(texts: pa.Array) -> pa.StructArray:
    rows, hashes = shingle_sets(texts)
    sizes = np.bincount(rows, minlength=len(texts))
    bins = ((hashes >> np.uint64(24)) % np.uint64(BINS)).astype(np.int64)
    signatures = np.full(len(texts) * BINS, np.iinfo(np.uint64).max)
    np.minimum.at(signatures, rows * BINS + bins, hashes)
    parts = _filled(signatures.reshape(-1, BINS)).reshape(-1, BANDS, BAND_BINS)
    bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for part in range(BAND_BINS):
        bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, part])
    digests = [np.zeros(len(texts), np.uint64) for _ in range(2)]
    np.add.at(digests[0], rows, hashes)
    np.add.at(digests[1], rows, mixed(hashes + np.uint64(1)))
    ends = np.arange(len(texts) + 1, dtype=np.int32) * BANDS
    return pa.StructArray.from_arrays(
        [pa.array(sizes), *[pa.array(d.view(np.int64)) for d in digests],
         pa.ListArray.from_arrays(ends, pa.array(bands.ravel().view(np.int64)))],
        ["n_shingles", "set_1", "set_2", "bands"])


@F.arrow_udf(StructType([StructField("n_shingles", LongType()), StructField("set_1", LongType()),
                         StructField("set_2", LongType()), StructField("bands", ArrayType(LongType()))]))
def signature(texts: pa.Array) -> pa.Array:
    """Size and 128-bit digest of each text's shingle set, and its band hashes."""
    parts = [_signatures(part) for part in slices(texts)]
    return pa.concat_arrays(parts) if parts else _signatures(texts)


@F.arrow_udf(LongType())
def shared_shingles(left: pa.Array, right: pa.Array) -> pa.Array:
    """The number of distinct shingles that two texts have in common."""
    counts, start = [np.zeros(0, np.int64)], 0
    for part in slices(left):
        other = right.slice(start, len(part))
        start += len(part)
        both = [shingle_sets(part), shingle_sets(other)]
        rows, hashes = (np.concatenate([one[i] for one in both]) for i in range(2))
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        twice = (rows[1:] == rows[:-1]) & (hashes[1:] == hashes[:-1])
        counts.append(np.bincount(rows[1:][twice], minlength=len(part)))
    return pa.array(np.concatenate(counts))


def _candidates(classes: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Pairs ``a, b`` of shingle sets to compare: in each bucket, its centre with the rest.

    Sets that often share their buckets with many others resemble what those have in
    common: of an original and its edited copies, the original is the most central, and
    every copy is linked with it even where two copies differ too much from each other.
    """
    placed = classes.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("company")).where("company > 1")
    members = work.save(placed.join(shared, "bucket"), "members")
    company = members.groupBy("id").agg(F.sum(F.log2("company")).alias("centrality"))
    members = members.join(company, "id")
    centres = members.groupBy("bucket").agg(F.max(F.struct(
        "centrality", (-F.col("id")).alias("negative_id"), "n_shingles")).alias("centre"))
    centre, size = -F.col("centre.negative_id"), F.col("centre.n_shingles")
    smaller, larger = F.least(size, "n_shingles"), F.greatest(size, "n_shingles")
    return members.join(centres, "bucket").where((centre != F.col("id")) & (100 * smaller >= percent * larger)).select(
        centre.alias("a"), F.col("id").alias("b")).distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar; ``texts`` has ``id, n_shingles, text``."""
    left, right = [texts.select(*[F.col(c).alias(f"{c}_{side}") for c in texts.columns]) for side in "ab"]
    common = F.col("common")
    return (pairs.join(right, F.col("b") == F.col("id_b")).join(left, F.col("a") == F.col("id_a"))
            .withColumn("common", shared_shingles("text_a", "text_b"))
            .where(100 * common >= percent * (F.col("n_shingles_a") + F.col("n_shingles_b") - common))
            .select("a", "b"))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when at least ``similar_percent`` of their distinct five-word
    shingles, taken together, are in both; every link is confirmed on the full sets. ``component_id`` is the smallest id reachable
    over links, and that document is kept. Documents with equal sets are one class, handled
    once. A null text, or one without words, has no shingles and is linked with nothing.
    Ids are taken to be unique, whole numbers; repeated rows are marked alike, and rows with
    a null id are never kept. Other columns are ignored.
    """
    work = Workspace(documents.sparkSession, "near-dedup")
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    signed = work.save(texts.select("doc_id", signature("text").alias("signature")).select("doc_id", "signature.*"), "signed")
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_1", "set_2").agg(
        F.min(F.struct(F.col("doc_id").alias("id"), "n_shingles", "bands")).alias("first")).select("set_1", "set_2", "first.*")
    classes = work.save(classes, "classes")
    pairs = work.save(_candidates(classes, similar_percent, work), "pairs")
    compared = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(
        classes.select("id", "n_shingles"), "id")
    texts = work.save(texts.withColumnRenamed("doc_id", "id").join(bounded_broadcast(compared), "id")
                      .dropDuplicates(["id"]), "texts")
    groups = connected_components(_confirmed(pairs, texts, similar_percent), work)
    found = classes.select("set_1", "set_2", "id").join(groups, "id", "left").select(
        "set_1", "set_2", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.join(found, ["set_1", "set_2"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))

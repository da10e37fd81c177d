import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from claimwatch.llm.exact_dedup import bucket_directory, exact_duplicates

TEXTS = ["a b", "a  b", "a\tb ", "", None, " ", "A b", "a b\n", "a b", "x" * 200_000, "x" * 200_000, "a b"]


def expected(texts):
    normal = [re.sub("[\x20\x09-\x0d]+", " ", text or "") for text in texts]
    groups = defaultdict(list)
    for i, text in enumerate(normal):
        groups[text].append(i)
    return [(i, groups[t][0], len(groups[t]), i == groups[t][0], hashlib.sha256(t.encode()).hexdigest())
            for i, t in enumerate(normal)]


def test_equals_brute_force_whatever_the_bucket_size(documents):
    for capacity in (1, 1_000):
        rows = exact_duplicates(documents(TEXTS), capacity=capacity).orderBy("doc_id").collect()
        assert [tuple(row) for row in rows] == expected(TEXTS)


def test_no_documents(documents):
    assert exact_duplicates(documents([])).count() == 0


def test_null_and_repeated_ids(spark):
    rows = spark.createDataFrame([(None, "a"), (5, "a"), (5, "a"), (None, "b")], "doc_id long, text string")
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(rows).collect()}
    assert found == {(None, 5, 3, False), (5, 5, 3, True), (None, None, 1, False)}


def test_directory_splits_only_overfull_buckets(spark):
    low = spark.range(100).select(F.col("id").alias("key"))
    high = spark.range(10).select((F.col("id") - 10).alias("key"))
    cells = bucket_directory(low.unionByName(high), capacity=50).collect()
    # All low keys share one cell, which stays overfull at the last depth.
    assert {row.depth for row in cells} == {1, 12}
    assert len({row.bucket for row in cells}) == 2

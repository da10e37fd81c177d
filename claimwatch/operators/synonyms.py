"""Drug synonym groups: validation, lookup and alternatives.

A synonym table lists ``(drug, drug_group)`` rows. Accepted entries are its distinct
rows with a non-null group, minus every name listed under two or more different
groups. Names match exactly: case and white space count.

The accepted table is a dimension (one row per known drug name). Lookups broadcast
it after counting it, and fall back to a shuffled join beyond the bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwatch.functions.joins import bounded_broadcast


def _group_lists(synonyms: DataFrame) -> DataFrame:
    """Each named drug with the set of its non-null groups: one shuffle on ``drug``."""
    return (synonyms.where(F.col("drug").isNotNull())
            .groupBy("drug").agg(F.collect_set("drug_group").alias("_groups"),
                                 F.max(F.col("drug_group").isNull()).alias("_has_null")))


def synonym_table_validation(synonyms: DataFrame) -> DataFrame:
    """Rejected ``(drug, drug_group)`` pairs with ``problem``.

    ``null_group`` for a null group; ``conflicting_groups`` for every pair of a name
    listed under two or more different non-null groups. Exact repeats count once.
    """
    lists = _group_lists(synonyms)
    nulls = (lists.where(F.col("_has_null"))
             .select("drug", F.lit(None).cast("string").alias("drug_group"),
                     F.lit("null_group").alias("problem")))
    conflicts = (lists.where(F.size("_groups") > 1)
                 .select("drug", F.explode("_groups").alias("drug_group"),
                         F.lit("conflicting_groups").alias("problem")))
    return nulls.unionByName(conflicts)


def accepted_synonyms(synonyms: DataFrame) -> DataFrame:
    """One row per accepted name: ``drug``, ``drug_group``."""
    return (_group_lists(synonyms).where(F.size("_groups") == 1)
            .select("drug", F.col("_groups")[0].alias("drug_group")))


def synonym_sets(synonyms: DataFrame) -> DataFrame:
    """Each accepted name with its group and the sorted set of the group's names."""
    accepted = accepted_synonyms(synonyms)
    sets = accepted.groupBy("drug_group").agg(
        F.array_sort(F.collect_set("drug")).alias("synonyms"))
    return accepted.join(sets, "drug_group").select("drug", "drug_group", "synonyms")


def drug_vocabulary(*synonym_tables: DataFrame) -> DataFrame:
    """Distinct accepted names of one or more synonym tables."""
    names = [accepted_synonyms(t).select("drug") for t in synonym_tables]
    union = names[0]
    for more in names[1:]:
        union = union.unionByName(more)
    return union.distinct()


def with_synonyms(df: DataFrame, synonyms: DataFrame, drug_col: str = "drug") -> DataFrame:
    """Add ``drug_group`` and ``synonyms`` by exact match on ``drug_col``.

    An unknown name gets a null group and the one-element set of itself; a null
    name gets null for both. Works on streams too (a stream-static join).
    """
    sets = bounded_broadcast(synonym_sets(synonyms).select(
        F.col("drug").alias("_drug"), "drug_group", F.col("synonyms").alias("_set")),
        bound=synonyms)
    joined = df.join(sets, F.col(drug_col) == F.col("_drug"), "left")
    return (joined.withColumn("synonyms", F.when(F.col(drug_col).isNotNull(),
                                                 F.coalesce(F.col("_set"),
                                                            F.array(F.col(drug_col)))))
            .drop("_drug", "_set"))


def with_alternatives(df: DataFrame, synonyms: DataFrame, drug_col: str = "drug") -> DataFrame:
    """Add ``drug_group`` and ``alternatives``: the group's other names, sorted.

    An unknown name, or the only name of its group, has no alternatives (an empty
    array); a null name gets null.
    """
    withs = with_synonyms(df, synonyms, drug_col)
    return (withs.withColumn("alternatives", F.array_remove("synonyms", F.col(drug_col)))
            .drop("synonyms"))


def _loose(name: Column) -> Column:
    """A name without outer spaces and with A-Z in lower case."""
    return F.translate(F.trim(name), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def coverage_gaps(orders: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Ordered names that are not accepted ones: ``drug, order_count, candidate_groups``.

    Duplicates under such a name go unseen. ``candidate_groups`` are the groups, sorted, of
    accepted names that differ from it only in outer spaces or the case of A-Z. Repeated
    rows of one order_id count once, and orders without a drug are ignored.
    """
    accepted = accepted_synonyms(synonyms)
    ordered = (orders.where(F.col("drug").isNotNull()).select("order_id", "drug").distinct()
               .groupBy("drug").agg(F.count("*").alias("order_count")))
    gaps = ordered.join(bounded_broadcast(accepted.select("drug"), bound=synonyms), "drug", "left_anti")
    candidates = accepted.groupBy(_loose(F.col("drug")).alias("_loose")).agg(
        F.array_sort(F.collect_set("drug_group")).alias("_groups"))
    return gaps.join(bounded_broadcast(candidates, bound=synonyms), _loose(F.col("drug")) == F.col("_loose"), "left").select(
        "drug", "order_count", F.coalesce("_groups", F.array().cast("array<string>")).alias("candidate_groups"))


def _shortened(name: Column, deletions: int) -> Column:
    """All texts that ``name`` gives when up to ``deletions`` of its characters are left out."""
    found = last = F.array(name)
    for _ in range(deletions):
        last = F.array_distinct(F.flatten(F.transform(last, lambda text: F.when(
            F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), lambda at: F.concat(
                F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))
        ).otherwise(F.array().cast("array<string>")))))
        found = F.array_union(found, last)
    return found


def misspelt_names(orders: DataFrame, synonyms: DataFrame, edits: int = 2) -> DataFrame:
    """Accepted names that an ordered but unknown name may stand for.

    Columns: ``drug, order_count, accepted_name, drug_group, edits``. One row for each accepted
    name that is at most ``edits`` insertions, deletions or replacements of a character away.
    Repeated rows of one order_id count once. Names that resemble no accepted one give no rows.

    Two names so close become equal when up to ``edits`` characters of each are left out. The
    join is therefore one on equal texts, of distinct names and not of orders, and only names
    that meet there are compared.
    """
    unknown = coverage_gaps(orders, synonyms).select("drug", "order_count")
    accepted = accepted_synonyms(synonyms).withColumnRenamed("drug", "accepted_name")
    met = unknown.withColumn("short", F.explode(_shortened(F.col("drug"), edits))).join(
        accepted.withColumn("short", F.explode(_shortened(F.col("accepted_name"), edits))), "short").drop("short").distinct()
    return met.withColumn("edits", F.levenshtein("drug", "accepted_name")).where(F.col("edits") <= edits)

import random

import pytest

from claimwatch.operators import synonyms as ops

SYNONYMS = [("Inderal", "inderal"), ("PROPRANOLOL", "inderal"), ("Inderal", "inderal"),
            ("Vicodin", "vicodin"), ("Norco", "vicodin"), ("Norco ", "vicodin"),
            ("Shared", "inderal"), ("Shared", "vicodin"), ("Loner", "loner"), ("Orphan", None)]


def syn(spark):
    return spark.createDataFrame(SYNONYMS, "drug string, drug_group string")


def test_validation_reports_null_and_conflicting_groups(spark):
    got = sorted(tuple(r) for r in ops.synonym_table_validation(syn(spark)).collect())
    assert got == [("Orphan", None, "null_group"), ("Shared", "inderal", "conflicting_groups"),
                   ("Shared", "vicodin", "conflicting_groups")]


def test_sets_are_exact_and_shared(spark):
    rows = {r.drug: (r.drug_group, tuple(r.synonyms)) for r in ops.synonym_sets(syn(spark)).collect()}
    assert set(rows) == {"Inderal", "PROPRANOLOL", "Vicodin", "Norco", "Norco ", "Loner"}
    assert rows["Norco"] == ("vicodin", ("Norco", "Norco ", "Vicodin"))
    assert rows["Vicodin"][1] == rows["Norco "][1]
    assert rows["Loner"] == ("loner", ("Loner",))


def test_lookup_is_case_sensitive_and_unknown_names_fall_back(spark):
    df = spark.createDataFrame([(1, "NORCO"), (2, "Norco"), (3, None), (4, "Aspirin")],
                               "order_id long, drug string")
    got = {r.order_id: (r.drug_group, None if r.synonyms is None else tuple(r.synonyms))
           for r in ops.with_synonyms(df, syn(spark)).collect()}
    assert got == {1: (None, ("NORCO",)), 2: ("vicodin", ("Norco", "Norco ", "Vicodin")),
                   3: (None, None), 4: (None, ("Aspirin",))}
    alts = {r.order_id: r.alternatives for r in ops.with_alternatives(df, syn(spark)).collect()}
    assert alts == {1: [], 2: ["Norco ", "Vicodin"], 3: None, 4: []}


def test_vocabulary_is_a_distinct_union(spark):
    extra = spark.createDataFrame([("Loner", "loner"), ("New", "n")], "drug string, drug_group string")
    got = sorted(r.drug for r in ops.drug_vocabulary(syn(spark), extra).collect())
    assert got == ["Inderal", "Loner", "New", "Norco", "Norco ", "PROPRANOLOL", "Vicodin"]


def edits_between(a, b):
    """The textbook recurrence for edit distance."""
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        before, row = row, [i]
        for j, right in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (left != right)))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_misspelt_names_equal_a_comparison_of_all(spark, edits):
    """One misspelt name has most of the orders."""
    chance = random.Random(edits)
    accepted, ordered = ({"".join(chance.choices("abé", k=chance.randrange(7))) for _ in range(60)} for _ in range(2))
    accepted.add("abba")
    orders = [(n, name) for n, name in enumerate(sorted(ordered))] + [(n, "abba!") for n in range(500, 900)] + [(900, None)]
    found = ops.misspelt_names(spark.createDataFrame([*orders, orders[0]], "order_id long, drug string"),
                               spark.createDataFrame([(a, "g") for a in accepted], "drug string, drug_group string"), edits)
    expected = {(o, a): edits_between(o, a) for o in {*ordered, "abba!"} - accepted for a in accepted}
    rows = found.collect()
    assert {(r.drug, r.accepted_name): r.edits for r in rows} == {pair: n for pair, n in expected.items() if n <= edits}
    assert len({(r.drug, r.accepted_name) for r in rows}) == len(rows)
    assert {r.order_count for r in rows if r.drug == "abba!"} == {400}

import random

import pytest

from claimwatch.llm.line_dedup import remove_repeated_lines


def expected(texts, run):
    seen, out = set(), []
    for text in texts:
        lines, cut = (text or "").split("\n"), set()
        for start in range(len(lines) - run + 1):
            window = tuple(lines[start:start + run])
            if text is not None and window in seen:
                cut.update(range(start, start + run))
            if text is not None:
                seen.add(window)
        out.append(None if text is None else "\n".join(line for i, line in enumerate(lines) if i not in cut))
    return out


@pytest.mark.parametrize("run", [1, 2, 3, 5, 8])
def test_equals_brute_force(documents, run):
    chance = random.Random(run)
    texts = ["\n".join(chance.choice("abc") for _ in range(chance.randrange(12))) for _ in range(25)]
    texts += [None, "", "x\n" * 3_000, texts[0], "\n\n\n"]
    docs = documents(texts)
    kept = remove_repeated_lines(docs, run_lines=run)
    assert kept.columns == docs.columns
    assert [row.text for row in kept.orderBy("doc_id").collect()] == expected(texts, run)


def test_a_repeated_line_needs_no_second_line(documents, made_up_text):
    long, short = made_up_text(1, 50), made_up_text(2, 2)
    kept = remove_repeated_lines(documents([f"a\n{long}\nb\n{short}", f"c\n{long}\nd\n{short}\n{long}", long]))
    assert [row.text for row in kept.orderBy("doc_id").collect()] == [f"a\n{long}\nb\n{short}", "c\nd", ""]


def test_lines_without_spaces_count_and_trivial_ones_do_not(documents):
    kept = remove_repeated_lines(documents(["a\n版权所有\nb\n\nc\n--- ---\nd\nYes.", "e\n版权所有\nf\n\ng\n--- ---\nh\nYes."]))
    assert kept.where("doc_id = 1").first().text == "e\nf\n\ng\n--- ---\nh\nYes."


def test_no_documents_and_null_ids(spark, documents):
    assert remove_repeated_lines(documents([])).count() == 0
    rows = spark.createDataFrame([(None, "a\nb"), (1, "a\nb"), (None, "a\nb")], "doc_id long, text string")
    assert remove_repeated_lines(rows).where("text = 'a\nb'").count() == 3

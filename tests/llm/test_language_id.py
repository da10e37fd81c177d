import os

from claimwatch.llm import jobs
from claimwatch.llm.language_id import identify_languages, language_dictionaries

SAMPLES = {"en": "the quick brown fox jumps over the lazy dog and then it sleeps in the sun ",
           "de": "der schnelle braune Fuchs springt über den faulen Hund und schläft in der Sonne ",
           "fr": "le rapide renard brun saute par-dessus le chien paresseux puis dort au soleil "}


def dictionaries(spark):
    rows = [(text, lang) for lang, text in SAMPLES.items()] + [(None, "en"), ("text", None), ("12", "xx")]
    return language_dictionaries(spark.createDataFrame(rows, "text string, lang string"))


def test_odd_texts(spark, documents):
    known = dictionaries(spark)
    assert sorted(known) == ["de", "en", "fr"]
    texts = ["The fox jumps OVER the dog", "der Hund schläft in der Sonne", None, "", "12 %", SAMPLES["fr"] * 3_000]
    rows = identify_languages(documents(texts), known).orderBy("doc_id").collect()
    assert [row.lang_pred for row in rows] == ["en", "de", "und", "und", "und", "fr"]
    assert all(0 <= row.score <= 1 for row in rows) and rows[2].score == 0


def test_narrow_margins_are_rejected_on_request(spark, documents):
    rows = identify_languages(documents(["the fox"]), dictionaries(spark), margin=0.99).collect()
    assert rows[0].lang_pred == "und"


def test_nothing_learned_and_no_documents(spark, documents):
    assert identify_languages(documents(["a"]), {}).first().lang_pred == "und"
    assert identify_languages(documents([]), dictionaries(spark)).count() == 0


def test_a_language_with_millions_of_texts(spark):
    texts = spark.range(9_000_000).selectExpr("concat('word ', id) AS text", "'en' AS lang")
    assert language_dictionaries(texts)["en"].count(b"word") == 200


def test_held_out_accuracy(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    held_out = jobs.language_job(spark, base).where("held_out").join(truth, "doc_id")
    assert held_out.where("lang = lang_pred").count() >= 0.95 * held_out.count()

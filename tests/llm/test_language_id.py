from pyspark.sql import functions as F

from lease_analytics.llm import language_id


def test_held_out_accuracy(spark, data_root):
    found = language_id.document_languages(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").filter("lang is not null and n_chars >= 100").select("doc_id", "lang")
    right = found.filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1))).first()
    assert right[1] > 100 and right[0] > 0.97


def test_texts_without_letters_and_clashing_columns(documents):
    german, finnish = "der schnelle braune fuchs springt", "nopea ruskea kettu hyppää yli"
    learned = documents([german] * 3, lang="de").union(documents([finnish], lang="fi")).union(documents([german, None], lang=None))
    profiles = language_id.learn_profiles(learned)
    assert sorted(profiles) == ["de", "fi"]
    texts = [None, "", "12 + 3 = 15 😀", german, finnish.upper(), (german + "\n") * 5000]
    rows = documents(texts).withColumn("score", F.lit("old")).withColumn("lang_pred", F.lit(1))
    found = sorted(language_id.identify(rows, profiles).collect(), key=lambda r: r["doc_id"])
    assert [r["lang_pred"] for r in found] == ["und"] * 3 + ["de", "fi", "de"]
    assert [r["score"] for r in found[:3]] == [0.0] * 3 and all(0 < r["score"] <= 1 for r in found[3:])
    assert {r["lang_pred"] for r in language_id.identify(documents([german]), {}).collect()} == {"und"}


def test_text_goes_to_python_once_and_stays_there(documents):
    found = language_id.identify(documents(["der schnelle fuchs"]).select("doc_id", "text"), {}, keep_text=False)
    assert found.columns == ["doc_id", "lang_pred", "score"] and found.collect()[0]["lang_pred"] == "und"

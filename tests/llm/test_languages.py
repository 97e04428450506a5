import os

from pyspark.sql import functions as F

from matchmart.llm.languages import fit, held_out, with_language


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    docs = docs.withColumn("held_out", held_out(F.col("doc_id")))
    net = fit(docs.where(~F.col("held_out")))
    rows = with_language(docs, net).where("held_out").select("lang", "lang_pred", "score").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_and_missing_labels(spark):
    docs = spark.createDataFrame([("the house and the dog " * 9, "en", 1), ("das haus und der hund " * 9, "de", 2),
                                  (None, "en", 3), ("", None, 4), ("12 34!", "de", 5), ("der hund " * 90_000, None, 6)],
                                 "text string, lang string, languages int")
    net = fit(docs)
    rows = {r.languages: (r.lang_pred, r.score > 0.5) for r in with_language(docs, net).collect()}
    assert rows == {1: ("en", True), 2: ("de", True), 3: ("und", False), 4: ("und", False), 5: ("und", False),
                    6: ("de", True)}
    assert with_language(docs.limit(0), net).count() == 0
    unlearned = with_language(docs, fit(docs.where("lang is null"))).collect()
    assert {r.lang_pred for r in unlearned} == {"und"}
    assert {r.languages for r in unlearned if r.score > 0} == {1, 2, 6}


def test_numbers_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "½ 12 ² _", "en", 0.5), (2, "½ a word", "en", 0.5)], "doc_id long, text string, lang string, score double")
    found = {r.doc_id: (r.lang_pred, r.score > 0) for r in with_language(docs, fit(docs)).collect()}
    assert found == {1: ("und", False), 2: ("en", True)}

"""Language identification: accuracy on texts that it didn't learn from."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm import language

WORDS = {"en": "the and of with that this from were which their people water".split(),
         "de": "der und mit nicht eine über auch werden für Straße können".split(),
         "ru": "это как что они было если когда вода люди может".split()}


@pytest.fixture(scope="module")
def texts(spark):
    rnd = random.Random(9)
    rows = [(i, " ".join(rnd.choices(WORDS[lang], k=rnd.randint(3, 60))), lang)
            for i in range(600) for lang in [rnd.choice(list(WORDS))]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_unseen_texts_and_calibration(texts):
    model = language.train_language_model(texts.where("doc_id % 3 > 0"), sample_texts=100)
    assert (model.weights == 0).mean() > 0.5
    found = language.identify_languages(texts, model).join(texts, "doc_id").where("doc_id % 3 = 0").toPandas()
    right = found.lang_pred == found.lang
    assert right.mean() > 0.97
    assert abs(found.score.mean() - right.mean()) < 0.1
    assert found.score.between(0, 1).all()


def test_copies_are_sampled_one_by_one(spark):
    for text in ("one text", "another text", "a third"):
        rows = spark.range(3000).select(F.col("id").alias("key"), F.lit(text).alias("text"), F.lit("en").alias("lang"))
        assert 200 < language.sample_rows(rows, {"en": 3000}, 300).count() < 400


def test_odd_texts(spark, texts):
    model = language.train_language_model(texts.union(spark.createDataFrame([(1, None, "en"), (2, "a", None)], texts.schema)))
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 _ ! ½ ² ① Ⅷ"), (4, "x"), (5, "der und " * 20_000)], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs.withColumn("score", F.lit(1)), model).collect()}
    assert [found[i] for i in (1, 2, 3, 5)] == ["und", "und", "und", "de"] and found[4] in WORDS
    none = language.train_language_model(texts.limit(0))
    assert language.identify_languages(texts.limit(3), none).where("lang_pred = 'und'").count() == 3
    assert language.identify_languages(texts.limit(0), model).count() == 0


def test_temperature_softens_overconfidence():
    rnd = np.random.default_rng(0)
    labels = rnd.integers(0, 2, 4000)
    answers = np.where(rnd.random(4000) < 0.8, labels, 1 - labels)
    logits = np.eye(2)[answers] * 20
    assert abs(language.softmax(logits / language.fit_temperature(logits, labels)).max(axis=1).mean() - 0.8) < 0.02


def test_the_weights_of_long_texts_are_added_once_per_slot():
    rnd = np.random.default_rng(2)
    model = language.LanguageModel(["a", "b"], rnd.normal(size=(1 << language.SLOT_BITS, 2)).astype(np.float32), np.array([0.5, 0.0]), 1.0)
    for text in ("x", "ab", "the same words again " * 500):
        each = model.weights[language.ngram_slots(text)].astype(np.float64).mean(axis=0) + model.bias
        assert np.allclose(model.logits(text), each, atol=1e-6)


def test_query_columns(spark, texts, scratch):
    texts.write.parquet(scratch + "/documents.parquet")
    rows = language.document_languages(spark, scratch).collect()
    assert rows[0].asDict().keys() == {"doc_id", "held_out", "lang_pred", "score"}
    assert {r.doc_id for r in rows if r.held_out} == {i for i in range(600) if zlib.crc32(str(i).encode()) % 4 == 2}

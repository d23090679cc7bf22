"""The corpus pipeline from end to end."""

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_each_stage_takes_effect(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_dir).checkpoint()
        assert kept.dtypes == docs.dtypes, name
        sizes.append(kept.count())
        docs = kept
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] == sizes[4] > sizes[0] // 2
    assert docs.where("text rlike '[a-z0-9]@[a-z0-9]+[.][a-z]'").count() == 0
    tokens = pipeline.run(spark, sf_dir)
    assert tokens.count() == sizes[-1]
    assert tokens.join(docs, "doc_id").where("decoded = text").count() == sizes[-1]


def test_odd_rows(spark, small_dir):
    # Made up for the test: null and blank texts, repeated rows and ids, clashing column names.
    prose = ("The committee met on Tuesday to discuss plans for the new library, which will stand near the river. "
             "Several members asked how the city would pay for it, and others wanted a garden behind the building.")
    other = ("Bread rises because yeast turns sugar into gas. Bakers knead the dough so that it stretches, let it rest "
             "for an hour, and put it into a very hot oven. Write to anna@example.org for the whole recipe.")
    rows = [(1, prose), (1, prose), (2, prose), (3, None), (4, ""), (None, other), (5, other), (5, None), (6, "too short")]
    docs = spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t), "x", 7) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, bits string, start int")
    for table in (docs, docs.limit(0)):
        kept = table
        for name, stage in pipeline.STAGES[:-1]:
            kept = stage(spark, kept, small_dir).checkpoint()
            assert kept.dtypes == docs.dtypes, name
        texts = [r.text for r in pipeline.STAGES[-1][1](spark, kept, small_dir).selectExpr("decoded as text").collect()]
        if table is docs:
            assert texts.count(prose) == 1 and any(t.startswith("Bread rises") and "anna@" not in t for t in texts)
        else:
            assert texts == []

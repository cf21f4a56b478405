"""The corpus pipeline from documents to tokens."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = [(-1, None, None, None, None), (-2, " 12 \n", "en", "src1", 5), (None, "A text without an id.", "en", None, 21)]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema)).checkpoint()
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder).checkpoint()
        results[name] = docs
        if name != "tokens":
            assert docs.dtypes == before.dtypes
    known, single, masked, mixed, tokens = results.values()
    assert known.count() == 1001
    texts = single.select("text").distinct().count()
    assert texts == single.count() and 800 < texts < 1001
    assert single.filter("doc_id is null").count() == 1
    assert masked.count() == single.count()
    assert masked.filter(F.col("text").rlike("AKIA[A-Z0-9]{16}|password=[0-9a-f]{6}")).count() == 0
    assert masked.join(single, ["doc_id", "text"], "left_semi").count() > 0.9 * texts
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert tokens.count() == mixed.count() and tokens.filter("not intact").count() == 0


def test_odd_tables(spark):
    """Columns named as the stages' own, repeated rows and ids, and no rows at all."""
    taken = ["lang_pred", "score", "_text", "_slot", "_part", "doc", "place", "component_id", "kept_id", "secrets"]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in taken)
    texts = [(1, "one two three four"), (2, "one two three four"), (2, "a text of its own"), (3, "some other words here"), (3, "some other words here")]
    rows = spark.createDataFrame([(i, t, "en", None, len(t), *taken) for i, t in texts], schema)
    for docs, expected in ((rows, [1, 2, 2, 3]), (rows.limit(0), [])):
        for name, stage in corpus_pipeline.STAGES:
            before, docs = docs, stage(spark, docs, "").checkpoint()
            if name == "tokens":
                continue
            assert docs.columns == before.columns
            assert all(tuple(r)[5:] == tuple(taken) for r in docs.collect())
            if name == "near_copies":
                assert sorted(r.doc_id for r in docs.collect()) == expected


def test_copy_with_two_changed_words_is_dropped(spark):
    words = [f"word{i}" for i in range(100)]
    changed = [f"new{i}" if i in (30, 60) else word for i, word in enumerate(words)]
    other = [f"new{i}" if i % 15 == 10 else word for i, word in enumerate(words)]
    rows = [(i, " ".join(text)) for i, text in enumerate((words, changed, other))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [0, 2]

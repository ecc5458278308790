from pyspark.sql import functions as F

import corpus_pipeline
from pitchmart.sources import read_source


def test_stages_keep_columns_and_clean_documents(spark, small):
    docs = read_source(spark, small, "documents")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small), "stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert pieces.select("doc_id").distinct().count() == counts[-1]


def test_similar_documents_leave_one(spark, documents):
    text = " ".join(f"w{i}" for i in range(100))
    docs = documents([(4, text), (2, text), (3, text + " more"), (1, "else"), (5, None), (6, None)])
    kept = corpus_pipeline.one_of_similar(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 5, 6]


def test_emptied_documents_go(spark, documents):
    docs = documents([(1, "a\nb\nc\nd"), (2, "a\nb\nc"), (3, "a\nb\nc\nnew"), (4, ""), (5, None)])
    kept = corpus_pipeline.without_repeated_lines(spark, docs, "")
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {
        1: ("a\nb\nc\nd", 7),
        3: ("new", 3),
        4: ("", 0),
        5: (None, None),
    }


def test_columns_that_steps_use_come_back_unchanged(spark, documents, monkeypatch):
    texts = ["one\ntwo\nthree\nfour", "one\ntwo\nthree", "new\none\ntwo\nthree"]
    docs = documents(list(enumerate(texts))).selectExpr("*", "'kept' AS score", "'kept' AS removed_lines", "'kept' AS row_id")
    cut = corpus_pipeline.without_repeated_lines(spark, docs, "")
    monkeypatch.setattr(corpus_pipeline.toxicity, "fit", lambda rows: None)
    monkeypatch.setattr(corpus_pipeline.toxicity, "for_training", lambda docs, labels: None)
    monkeypatch.setattr(corpus_pipeline, "read_source", lambda *_: None)
    score = lambda docs, model: docs.drop("score").withColumn("score", F.when(F.col("doc_id") == 2, 0.9).otherwise(0.1))
    monkeypatch.setattr(corpus_pipeline.toxicity, "score_toxicity", score)
    calm = corpus_pipeline.without_toxic(spark, docs, "")
    for got, expected in ((cut, {0: texts[0], 2: "new"}), (calm, {0: texts[0], 1: texts[1]})):
        assert got.columns == docs.columns
        rows = got.collect()
        assert {r.doc_id: r.text for r in rows} == expected
        assert {(r.score, r.removed_lines, r.row_id) for r in rows} == {("kept", "kept", "kept")}

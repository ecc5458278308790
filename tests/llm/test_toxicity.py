import random

import pytest
from pyspark.sql import functions as F

from pitchmart.llm import toxicity
from pitchmart.sources import read_source


def edits(word):
    """All words one edit away that keep the first letter."""
    letters = "abcdefghijklmnopqrstuvwxyz0"
    cuts = [(word[:i], word[i:]) for i in range(1, len(word) + 1)]
    return (
        {a + b[1:] for a, b in cuts if b}
        | {a + c + b[1:] for a, b in cuts if b for c in letters}
        | {a + c + b for a, b in cuts for c in letters}
    )


def test_automaton_finds_exactly_the_words_one_edit_away():
    terms = {"idiot$": 5.0, "stupid$": 6.0, "trash": 1.0}
    lexicon = toxicity.Lexicon(terms)
    rng = random.Random(1)
    for term in ("idiot", "stupid"):
        for word in edits(term):
            weight, edited = lexicon.find(word)
            assert weight == (terms[term + "$"] if len(word) >= 5 or word == term else 0), word
            assert edited == (word != term and len(word) >= 5)
    near = edits("idiot") | edits("stupid")
    for _ in range(3000):
        word = "".join(rng.choice("idotsup") for _ in range(rng.randrange(1, 8)))
        if word not in near:
            assert lexicon.find(word)[0] == 0, word
    assert lexicon.find("trashy") == (1.0, False)


def invented(n, seed):
    """Texts made up for the test: insults, the same words quoted, and harmless ones."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        body = [rng.choice(["tree", "river", "stone", "house", "cloud", "green"]) + rng.choice(["", "s"]) for _ in range(rng.randrange(5, 60))]
        kind = i % 4
        for _ in range(3 if kind < 2 else 0):
            term = rng.choice(["idiot", "stupid", "moron"])
            body.insert(rng.randrange(len(body)), f'"{term}"' if kind else term)
        rows.append((i, " ".join(body), int(kind == 0)))
    return rows


def test_quotation_is_told_from_abuse(spark):
    schema = "doc_id long, text string, toxic int"
    model = toxicity.fit(spark.createDataFrame(invented(1200, 1), schema))
    got = toxicity.score_toxicity(spark.createDataFrame(invented(400, 2), schema), model).collect()
    right = sum((r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in got)
    assert right >= 0.97 * len(got)
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "you m0ron, you stuped idi0t, st0pid!", "x")], "doc_id long, text string, score string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(odd, model).collect()}
    assert scores[1] == scores[2] < 0.5 < scores[3]


def test_accuracy_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = toxicity.document_toxicity(spark, folder).where("held_out").join(read_source(spark, folder, "labels"), "doc_id")
    hits, said, toxic = got.agg(F.sum(F.col("predicted") * F.col("toxic")), F.sum("predicted"), F.sum("toxic")).first()
    assert hits / said >= 0.95 and hits / toxic >= 0.8


@pytest.mark.parametrize("rows", [[], [("a", 1)], [("a", 0), (None, 1)]])
def test_too_few_labels(spark, rows):
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert 0 <= toxicity.score_toxicity(docs, model).first().score <= 1
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0

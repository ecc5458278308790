import random

import pytest

from pitchmart.llm import fingerprints


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def text_of(rng, words):
    return " ".join(rng.choice("abcdefghijklmnop") + str(rng.randrange(300)) for _ in range(words))


@pytest.fixture(scope="module")
def pairs():
    """Texts that share a beginning of varying length."""
    rng = random.Random(4)
    out = []
    for k in range(40):
        start = text_of(rng, 100 * (k % 10))
        out.append((k, f"{start} {text_of(rng, 300)}", f"{start} {text_of(rng, 50 * (k % 7) + 3)}"))
    return out


def test_estimates_are_near_exact_values(spark, pairs):
    df = fingerprints.fingerprinted(spark.createDataFrame(pairs, "id long, a string, b string"), {"a": "fa", "b": "fb"})
    got = df.select(
        "id",
        fingerprints.resemblance("fa", "fb").alias("resemblance"),
        fingerprints.containment("fb", "fa").alias("containment"),
        fingerprints.distinct_shingles("fa").alias("n"),
    )
    for row, (_, a, b) in zip(got.orderBy("id").collect(), pairs, strict=True):
        a, b = shingles(a), shingles(b)
        assert abs(row.resemblance - len(a & b) / len(a | b)) < 0.16
        assert abs(row.containment - len(a & b) / len(b)) < 0.3
        assert abs(row.n / len(a) - 1) < 0.35


def test_short_texts_are_exact(spark):
    rows = [(0, "A b c d e f", "a b c d e g"), (1, "one two", "ONE\ttwo "), (2, None, ""), (3, "one", None)]
    df = fingerprints.fingerprinted(spark.createDataFrame(rows, "id long, a string, b string"), {"a": "fa", "b": "fb"})
    got = df.select("id", fingerprints.resemblance("fa", "fb"), fingerprints.containment("fa", "fb"), fingerprints.distinct_shingles("fa"))
    assert [tuple(r)[1:] for r in got.orderBy("id").collect()] == [(1 / 3, 0.5, 2.0), (1.0, 1.0, 1.0), (1.0, 1.0, 0.0), (0.0, 0.0, 1.0)]


def test_merged_parts_equal_the_whole(spark, pairs):
    texts = [(k % 3 if k % 3 else None, t) for k, a, b in pairs for t in (a, b, a)] + [(9, ""), (9, None)]
    parts = fingerprints.fingerprinted(spark.createDataFrame(texts, "part long, text string").repartition(4), {"text": "fingerprint"})
    got = {r.part: list(r.fingerprint) for r in fingerprints.merged(parts, ["part"]).collect()}
    own = {}
    for r in parts.collect():
        own.setdefault(r.part, set()).update(r.fingerprint)
    assert got == {k: sorted(v)[: fingerprints.HASHES] for k, v in own.items()}
    assert got[9] == []


def test_clashing_columns_and_text_form(spark):
    df = spark.createDataFrame([(1, "a b c", "old"), (2, "a b c", "x"), (3, "", "x")], "id long, text string, fingerprint string")
    got = fingerprints.fingerprinted(df, {"text": "fingerprint"}).select("id", fingerprints.as_text("fingerprint").alias("f"))
    a, b, c = (r.f for r in got.orderBy("id").collect())
    assert a == b and len(a) == 8 and c == ""


def test_no_rows(spark):
    df = fingerprints.fingerprinted(spark.createDataFrame([], "text string"), {"text": "fingerprint"})
    assert df.count() == 0 and fingerprints.merged(df, ["text"]).count() == 0

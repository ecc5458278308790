import numpy as np
import pytest

from pitchmart.llm import hard_negatives


def brute_force(rows, anchors, positives=5, negatives=10):
    """Every score, sorted; the vectors are whole numbers, so scores are exact."""
    rows = {i: (label, np.array(v)) for i, label, v in rows}
    out = set()
    for a in anchors:
        label, vector = rows[a]
        scored = sorted((-int(v @ vector), i) for i, (_, v) in rows.items())
        near = [(i, -s) for s, i in scored if i != a and rows[i][0] == label][:positives]
        for p, score in near:
            fit = [(i, -s) for s, i in scored if rows[i][0] != label and 30 * score <= -100 * s <= 90 * score]
            out |= {(a, p, rank, i, score, s) for rank, (i, s) in enumerate(fit[:negatives], 1)}
    return out


def whole_vectors(seed, n, width, labels=4):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-60, 60, size=(6, width))
    rows = centres[rng.integers(0, 6, n)] + rng.integers(-40, 40, size=(n, width))
    # Some vectors repeat, so that scores tie.
    rows[n // 2 : n // 2 + n // 8] = rows[: n // 8]
    return [(i, int(rng.integers(0, labels)), [float(x) for x in r]) for i, r in enumerate(rows)]


SCHEMA = "vec_id long, label int, embedding array<double>"


@pytest.mark.parametrize("sparse", [0.0, 0.05, 1.1], ids=["whole blocks", "default", "single pairs"])
@pytest.mark.parametrize("width", [7, 32])
def test_matches_all_scores(spark, monkeypatch, sparse, width):
    monkeypatch.setattr(hard_negatives, "SPARSE", sparse)
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 64)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rows = whole_vectors(width, 500, width)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives.mine_hard_negatives(df, df.where("vec_id % 20 = 0")).collect()
    expected = brute_force(rows, range(0, 500, 20))
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_several_passes_over_the_vectors(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PASS_ANCHORS", 6)
    rows = whole_vectors(5, 300, 16)
    df = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.mine_hard_negatives(df, df.where("vec_id % 20 = 0")).collect()
    assert {tuple(r) for r in got} == brute_force(rows, range(0, 300, 20))


def test_bounds_hold_every_score():
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=(40, 30)), rng.normal(size=(50, 30)) * 5 + 1
    sides = (a, hard_negatives.summaries(a)), (b, hard_negatives.summaries(b))
    for low, high in ((-np.inf, np.inf), (3.0, 12.0), (-2.0, 0.0)):
        found = hard_negatives.scores_between(*sides, np.ones((40, 50), bool), np.full(40, low), np.full(40, high))
        scores = a @ b.T
        assert np.array_equal(~np.isnan(found), (scores >= low) & (scores <= high))


def test_unusable_and_repeated_rows(spark):
    good = [(0, 1, [10.0, 0.0]), (1, 1, [10.0, 1.0]), (2, 2, [5.0, 0.0]), (3, 2, [5.0])]
    odd = [(4, None, [5.0, 0.0]), (5, 2, None), (6, 2, [None, 5.0]), (7, 2, [float("nan"), 5.0]), (None, 2, [5.0, 0.0]), (2, 2, [5.0, 0.0])]
    df = spark.createDataFrame(good + odd, SCHEMA).selectExpr("*", "'x' AS score", "'y' AS summary")
    got = hard_negatives.mine_hard_negatives(df, df.where("vec_id = 0"))
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, 1, 1, 2, 100.0, 50.0), (0, 1, 2, 3, 100.0, 50.0)]


def test_no_rows(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(df, df).count() == 0
    df = spark.createDataFrame([(0, 1, [1.0])], SCHEMA)
    assert hard_negatives.mine_hard_negatives(df, df).count() == 0

import math

import numpy as np
import pytest

from pitchmart.llm import vector_cells


def brute_force(rows):
    """Cosine of every pair, and links followed to the smallest id."""
    good = {i: np.array(v, dtype=float) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in good.items()}
    pairs = {(a, b) for a in unit for b in unit if a != b and unit[a] @ unit[b] >= 0.9}
    label = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if label[a] > label[b]:
                label[a], changed = label[b], True
    return pairs, label


def vectors(seed, n, copies):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n, 24))
    near = base[rng.integers(0, n, copies)] + 0.2 * rng.normal(size=(copies, 24))
    return [[float(np.float32(x)) for x in v] for v in np.concatenate([base, near, base[:5], np.repeat(base[:1], 30, axis=0)])]


@pytest.mark.parametrize("block", [2048, 16])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_cells, "BLOCK_VECTORS", block)
    found = vectors(1, 60, 60)
    found += [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [x * 3 for x in found[7]]]
    rows = list(enumerate(found))
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, cells string")
    got = {r.vec_id: r for r in vector_cells.near_duplicate_vectors(df).collect()}
    pairs, label = brute_force(rows)
    assert {i: r.component_id for i, r in got.items()} == label
    assert {i: r.n_links for i, r in got.items()} == {i: sum(a == i for a, _ in pairs) for i in label}
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_recall_with_many_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_cells, "CELL_VECTORS", 40)
    rows = list(enumerate(vectors(2, 900, 600)))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_cells.near_duplicate_vectors(df).collect()
    pairs, _ = brute_force(rows)
    assert 0.97 * len(pairs) <= sum(r.n_links for r in got) <= len(pairs)


@pytest.mark.parametrize("cells", [50, 500, 2000])
def test_similar_vectors_meet_however_many_cells(cells):
    rng = np.random.default_rng(3)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1)[:, None]
    centres = vector_cells.fit_centres(unit(rng.normal(size=(10_000, 64))), cells, rounds=3)
    a, aside = unit(rng.normal(size=(3000, 64))), rng.normal(size=(3000, 64))
    b = 0.9 * a + math.sqrt(0.19) * unit(aside - (aside * a).sum(axis=1)[:, None] * a)
    in_a, in_b = (np.argsort(-(x @ centres.T), axis=1)[:, : vector_cells.visited_cells(cells)] for x in (a, b))
    meet = (in_b == in_a[:, :1]).any(axis=1) | (in_a == in_b[:, :1]).any(axis=1)
    assert meet.mean() >= 0.975


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_cells.near_duplicate_vectors(df).count() == 0
    df = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_cells.near_duplicate_vectors(df).collect()] == [(1, 0, 1, True)]

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchmart.llm import token_groups


def shingles(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        lowered = lowered.replace(blank, " ")
    found = [w for w in lowered.split(" ") if w]
    if not found:
        return frozenset()
    return frozenset(tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4)))


def components(sets):
    """Every pair compared, links followed to the smallest id."""
    label = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def family(rng, n, length, edits):
    """Copies of one text with up to ``edits`` words changed."""
    base = [f"w{rng.randrange(500)}" for _ in range(length)]
    out = []
    for _ in range(n):
        copy = list(base)
        for _ in range(rng.randrange(edits + 1)):
            copy[rng.randrange(length)] = f"n{rng.randrange(10**6)}"
        out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("block_docs", [1000, 12])
def test_components_match_all_pairs(documents, monkeypatch, block_docs):
    monkeypatch.setattr(token_groups, "BLOCK_DOCS", block_docs)
    rng = random.Random(4)
    texts = family(rng, 40, 120, 9) + family(rng, 15, 30, 2) + family(rng, 5, 400, 20)
    passage = " ".join(f"p{i}" for i in range(50))
    texts += [passage + " " + " ".join(f"u{rng.randrange(10**6)}" for _ in range(90)) for _ in range(20)]
    texts += [None, "", " \t\n", "One two", "one  TWO", "one two three", "É a b c d", "é a b c d", texts[0], texts[0].upper(), "x\x0by"]
    texts += [" ".join(["same"] * 3000), "same same same same same"]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = documents(rows).withColumn("cluster", F.lit("c")).withColumn("component_id", F.lit(0))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in token_groups.similar_documents(docs).collect()}
    sets = {i: shingles(t) for i, t in rows}
    label = components(sets)
    assert got == {i: (len(sets[i]), label[i]) for i in sets}


def test_links_between_members_of_two_groups():
    # Neither leader is similar to the other or to the other's member, but the members are linked.
    a, b = np.arange(0, 100, dtype=np.uint64), np.arange(11, 111, dtype=np.uint64)
    c, d = np.arange(21, 121, dtype=np.uint64), np.arange(32, 132, dtype=np.uint64)
    label = token_groups.linked([a, d, b, c])
    assert len(set(label)) == 1
    assert len(set(token_groups.linked([a, d, c[30:]]))) == 3


def test_empty_table(documents):
    assert token_groups.similar_documents(documents([])).count() == 0

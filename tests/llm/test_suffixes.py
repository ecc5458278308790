import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitchmart.llm import suffixes


def words(text):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())


def repeated(rows):
    """Words of each document that lie in a run of 50 which another document holds."""
    holders = {}
    for doc, text in rows:
        w = words(text)
        for i in range(len(w) - 49):
            holders.setdefault(tuple(w[i : i + 50]), set()).add(doc)
    out = {}
    for doc, text in rows:
        w = words(text)
        covered = set()
        for i in range(len(w) - 49):
            if len(holders[tuple(w[i : i + 50])]) > 1:
                covered.update(range(i, i + 50))
        if covered:
            out[doc] = covered
    return out


def sample(seed):
    rng = random.Random(seed)
    body = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passages = [body(n) for n in (49, 50, 51, 70, 300)]
    rows = []
    for i in range(120):
        text = body(rng.randrange(200))
        if i % 3:
            at = rng.randrange(len(text) + 1)
            text[at:at] = rng.choice(passages)
        rows.append((i, ", ".join(text)))
    inner = " ".join(body(60))
    return rows + [(200, None), (201, ""), (202, f"{inner} x {inner}"), (203, "la " * 3000), (204, " ".join(passages[4])), (205, " ".join(passages[4]))]


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_all_runs_of_words(documents, seed):
    rows = sample(seed)
    got = {}
    for r in suffixes.repeated_passages(documents(rows).withColumn("at", F.lit("x"))).collect():
        got.setdefault(r.doc_id, set()).update(range(r.first_word, r.first_word + r.n_words))
        assert r.other_id != r.doc_id
    assert got == repeated(rows)


def test_partners_beyond_the_neighbours(documents):
    """Pairs share 52 words, half of which 60 more documents share too."""
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(10**6)}"
    rows = []
    for _ in range(12):
        common = [word() for _ in range(27)]
        rest = [word() for _ in range(25)]
        rows += [[word() for _ in range(30)] + common + rest + [word() for _ in range(30)] for _ in range(2)]
        rows += [[word() for _ in range(40)] + common + [word() for _ in range(40)] for _ in range(60)]
    rng.shuffle(rows)
    rows = [(i, " ".join(r)) for i, r in enumerate(rows)]
    got = {}
    for r in suffixes.repeated_passages(documents(rows)).collect():
        got.setdefault(r.doc_id, set()).update(range(r.first_word, r.first_word + r.n_words))
    assert len(got) == 24 and got == repeated(rows)


def test_every_passage_stays_in_one_document(documents):
    rng = random.Random(8)
    a, b, c = ([f"w{rng.randrange(10**6)}" for _ in range(60)] for _ in range(3))
    own = lambda: [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(9))]
    rows = [(1, a), (50, a + b), (99, b), (120, a[30:] + b[:40]), (130, b + c), (140, c)]
    rows += [(200 + i, own() + c + own()) for i in range(60)]
    docs = documents([(i, " ".join(t)) for i, t in rows]).withColumn("passages", F.lit("x"))
    cut = suffixes.cut_passages(docs, suffixes.repeated_passages(docs)).collect()
    assert all(r.passages == "x" for r in cut)
    spans = lambda texts: [tuple(t[i : i + 50]) for t in texts for i in range(len(t) - 49)]
    before, after = Counter(spans(t for _, t in rows)), Counter(spans(r.text.split() for r in cut))
    assert {s for s, n in before.items() if n > 1} <= after.keys() and max(after.values()) == 1
    assert {r.doc_id: r.text for r in cut}[99] == ""


def test_later_copies_are_cut(documents):
    rng = random.Random(3)
    passage = " ".join(f"P{rng.randrange(10**6)}" for _ in range(80))
    docs = documents([(1, f"Début. {passage} end"), (2, f"É {passage}, fin."), (3, "other"), (4, None)])
    cut = suffixes.cut_passages(docs, suffixes.repeated_passages(docs))
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {1: f"Début. {passage} end", 2: "É , fin.", 3: "other", 4: None}


def test_empty_table(documents):
    assert suffixes.repeated_passages(documents([])).count() == 0

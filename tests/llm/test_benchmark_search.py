import random
import re

from pyspark.sql import functions as F

from pitchmart.llm import benchmark_search


def shingles(text):
    found = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_matches_all_pairs(documents, spark, monkeypatch):
    monkeypatch.setattr(benchmark_search, "BLOCK_ITEMS", 20)
    rng = random.Random(2)
    word = lambda: f"w{rng.randrange(4000)}"
    items = [(i, " ".join(word() for _ in range(rng.randrange(8, 70)))) for i in range(50)]
    items += [(50, None), (51, ""), (52, "only three words"), (53, items[3][1])]
    docs = []
    for i in range(200):
        body = [word() for _ in range(rng.randrange(0, 900))]
        if i % 2:
            item = rng.choice(items[:50])[1].split()
            for _ in range(rng.randrange(4)):
                item[rng.randrange(len(item))] = word()
            at = rng.randrange(len(body) + 1)
            body[at:at] = item
        docs.append((i, ", ".join(body).title()))
    docs += [(900, None), (901, ""), (902, "Only three, words!"), (903, " ".join(t for _, t in items[:50])), (904, "la " * 4000)]
    got = benchmark_search.contained_items(
        documents(docs).withColumn("item_id", F.lit("x")), spark.createDataFrame(items, "item_id long, text string")
    )
    expected = set()
    for doc, text in docs:
        have = shingles(text)
        for item, wanted in ((i, shingles(t)) for i, t in items):
            if wanted and len(wanted & have) >= 0.8 * len(wanted):
                expected.add((doc, item, len(wanted), len(wanted & have)))
    assert len(expected) > 80
    assert {tuple(r) for r in got.collect()} == expected


def test_empty_tables(documents, spark):
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert benchmark_search.contained_items(documents([]), items).count() == 0
    assert benchmark_search.contained_items(documents([(1, "a b")]), items.limit(0)).count() == 0

import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchmart.llm import sharding


def test_matrix_keeps_both_margins():
    sizes, capacities = [5, 0, 17, 1, 30], [14, 13, 13, 13]
    matrix = sharding.communication_matrix(sizes, capacities, seed=3)
    assert [sum(row) for row in matrix] == sizes
    assert [sum(col) for col in zip(*matrix)] == capacities
    assert all(x >= 0 for row in matrix for x in row)


def test_matrix_for_very_large_tables():
    sizes = [3_000_000_000, 4_000_000_001]
    matrix = sharding.communication_matrix(sizes, [3_500_000_001, 3_500_000_000], seed=3)
    assert [sum(row) for row in matrix] == sizes
    assert [sum(col) for col in zip(*matrix)] == [3_500_000_001, 3_500_000_000]
    assert abs(matrix[0][0] - 1_500_000_000) < 200_000


@pytest.mark.parametrize(("good", "bad", "n"), [(7, 5, 6), (7, 5, 9), (3, 200, 40), (150, 130, 120), (4, 0, 2), (0, 4, 2)])
def test_draws_from_large_populations_are_exact(monkeypatch, good, bad, n):
    monkeypatch.setattr(sharding, "DRAWN_BY_NUMPY", 0)
    rng, trials = np.random.default_rng(4), 20_000
    found = collections.Counter(sharding._draw(rng, good, bad, n) for _ in range(trials))
    for k in range(max(0, n - bad), min(n, good) + 1):
        chance = math.comb(good, k) * math.comb(bad, n - k) / math.comb(good + bad, n)
        assert abs(found.pop(k, 0) - trials * chance) <= 5 * (trials * chance * (1 - chance)) ** 0.5 + 1
    assert not found


@pytest.mark.parametrize("rows_per_cell", [1_000_000, 20])
def test_sizes_slots_and_rows(spark, monkeypatch, rows_per_cell):
    monkeypatch.setattr(sharding, "CELL_ROWS", rows_per_cell)
    df = spark.range(1003).select("id", F.when(F.col("id") % 5 > 0, F.col("id") % 7).alias("shard"), F.lit("x").alias("slot"), F.lit(None).cast("string").alias("n"))
    rows = sharding.shuffle_into_shards(df, 7, seed=5).collect()
    assert sorted(r.id for r in rows) == list(range(1003))
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [143] * 5 + [144] * 2
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_places_look_uniform(spark):
    rows = sharding.shuffle_into_shards(spark.range(4000), 4, seed=9).collect()
    # Of the first thousand rows, each shard and each half of a shard gets its share.
    early = [r for r in rows if r.id < 1000]
    counts = collections.Counter((r.shard, r.slot >= 500) for r in early)
    assert len(counts) == 8 and all(80 <= n <= 170 for n in counts.values())


def test_same_rows_same_places_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a")] * 30 + [(2, None)] * 3, "id long, text string")
    once = sorted(map(tuple, sharding.shuffle_into_shards(df, 4).collect()), key=str)
    again = sorted(map(tuple, sharding.shuffle_into_shards(df.repartition(5), 4).collect()), key=str)
    assert once == again and len(once) == 33


def test_fewer_rows_than_shards_and_none(spark):
    assert sorted(r.slot for r in sharding.shuffle_into_shards(spark.range(3), 16).collect()) == [0, 0, 0]
    assert sharding.shuffle_into_shards(spark.range(0), 16).count() == 0

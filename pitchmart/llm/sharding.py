"""Uniform shuffle of a table into shards of exactly planned sizes."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchmart.sources import read_source

from .storage import stored

# Rows that one task orders at a time.
CELL_ROWS = 1_000_000
# Numpy draws from smaller populations only.
DRAWN_BY_NUMPY = 1_000_000_000


def _log_factorial_rest(n: int) -> float:
    """What the logarithm of ``n!`` exceeds Stirling's formula by."""
    if n < 100:
        return math.lgamma(n + 1) - ((n + 0.5) * math.log(n) - n + 0.5 * math.log(2 * math.pi))
    return 1 / (12 * n) - 1 / (360 * n**3)


def _log_all_differ(n: int, k: int) -> float:
    """Logarithm of the chance that ``k`` draws with replacement from ``n`` rows all differ."""
    if k < 2:
        return 0.0
    if k == n:
        return _log_all_differ(n, n - 1) - math.log(n)
    return -(n - k + 0.5) * math.log1p(-k / n) - k + _log_factorial_rest(n) - _log_factorial_rest(n - k)


def _draw(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn without replacement are among ``good``.

    From large populations, rows are drawn with replacement and the count is kept
    with the chance that no row came twice, relative to the likeliest count.  That
    gives the same law, and about three of four counts or more are kept.
    """
    total = good + bad
    if total < DRAWN_BY_NUMPY:
        return int(rng.hypergeometric(good, bad, n)) if n else 0
    if 2 * n > total:
        return good - _draw(rng, good, bad, total - n)
    if not n or not good or not bad:
        return n if good and n else 0
    differ = lambda k: _log_all_differ(good, k) + _log_all_differ(bad, n - k)
    most = differ(good * (n - 1) // total + 1)
    while True:
        k = int(rng.binomial(n, good / total))
        if k <= good and n - k <= bad and math.log(1 - rng.random()) <= differ(k) - most:
            return k


def communication_matrix(sizes: list[int], capacities: list[int], seed: int) -> list[list[int]]:
    """How many rows each partition sends to each shard in a uniform shuffle.

    Row ``i`` sums to ``sizes[i]`` and column ``j`` to ``capacities[j]``.
    """
    rng = np.random.default_rng(seed)
    left, matrix = list(capacities), []
    for size in sizes:
        row, rest, pool = [], size, sum(left)
        for free in left:
            pool -= free
            take = _draw(rng, free, pool, rest)
            row.append(take)
            rest -= take
        left = [a - b for a, b in zip(left, row, strict=True)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot``, its place there (from 0, gapless).

    Every row is equally likely to take any place, and shard sizes differ by one
    row at most.  Rows are first dealt into cells of about a million by a hash.
    From the cell sizes, the matrix of row counts between cells and shards is
    drawn; each cell orders its rows at random and hands them out by that
    matrix, and each shard orders what it got again.  The same rows and seed
    always give the same places.  Rows equal in every column are
    interchangeable.  Columns named ``shard`` or ``slot`` are replaced; an empty
    table gives an empty result.
    """
    df = df.drop("shard", "slot")
    spark, columns = df.sparkSession, df.columns
    ticket = lambda salt: F.xxhash64(F.lit(f"{seed}/{salt}"), *[F.col(f"`{c}`") for c in columns])
    total = df.count()
    cells = max(1, -(-total // CELL_ROWS))
    dealt = df.withColumn("_cell", F.pmod(ticket("cell"), F.lit(cells)))
    sizes = dict(dealt.groupBy("_cell").count().collect())
    capacities = [total // shards + (j < total % shards) for j in range(shards)]
    order = sorted(sizes)
    matrix = communication_matrix([sizes[c] for c in order], capacities, seed)
    plan = spark.createDataFrame(
        [(c, np.cumsum(row).tolist()) for c, row in zip(order, matrix, strict=True)],
        "_cell long, _upto array<long>",
    )
    within = Window.partitionBy("_cell").orderBy(ticket("first"), ticket("tie"))
    sent = stored(
        dealt.withColumn("_rank", F.row_number().over(within))
        .join(plan, "_cell")
        .withColumn("shard", F.size(F.filter("_upto", lambda upto: upto < F.col("_rank"))))
        .withColumn("_bin", F.pmod(ticket("bin"), F.lit(-(-cells // shards))))
        .select(*[f"`{c}`" for c in columns], "shard", "_bin"),
        "sharded",
    )
    bins = sent.groupBy("shard", "_bin").agg(F.count("*").alias("_n"))
    starts = bins.select(
        "shard", "_bin", (F.sum("_n").over(Window.partitionBy("shard").orderBy("_bin")) - F.col("_n")).alias("_start")
    )
    place = F.row_number().over(Window.partitionBy("shard", "_bin").orderBy(ticket("second"), ticket("tie")))
    return (
        sent.withColumn("_place", place)
        .join(starts, ["shard", "_bin"])
        .select(*[f"`{c}`" for c in columns], "shard", (F.col("_start") + F.col("_place") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document in 16 shards of equal row counts, with a digest of its text."""
    text = F.coalesce("text", F.lit(""))
    digests = read_source(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shuffle_into_shards(digests, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

"""Near-duplicate vectors, found within the cells of a spherical k-means index.

Every vector has a home cell and is a guest in the cells of its next nearest
centres.  In each cell, home vectors are compared with all vectors there, a block
of products at a time.  A pair is found when either vector is a guest in the
other's home.  The more cells there are, the more of them a vector visits, so that
this holds for at least 98 of 100 pairs of random direction at a cosine of 0.9, and
for closer ones more often.  Measured with 64 numbers a vector: 0.996 with 50 cells,
0.992 with 200 and with 500, 0.988 with 1,500 and with 4,096.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchmart.sources import read_source

from .components import component_ids, with_roots
from .storage import stored

COSINE = 0.9
# Vectors that the centres are fitted on at most, and numbers in them.
SAMPLE_VECTORS, SAMPLE_NUMBERS = 20_000, 4_000_000
CELL_VECTORS, MOST_CELLS = 200, 4096
# Cells that each vector is in, its home included, where there are up to FEW_CELLS.
VISITED_CELLS, FEW_CELLS = 8, 50
BLOCK_VECTORS = 2048


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of length 1 in double precision; shorter ones end in zeros."""
    offsets = column.offsets.to_numpy()
    flat = column.values.to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(column), width))
    size = np.diff(offsets)
    at = np.repeat(np.arange(len(column)), size)
    rows[at, np.arange(offsets[0], offsets[-1]) - np.repeat(offsets[:-1], size)] = flat[offsets[0] : offsets[-1]]
    rows /= np.abs(rows).max(axis=1, initial=0)[:, None]
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def fit_centres(rows: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centres by spherical k-means; centres that lose all vectors stay."""
    centres = rows[np.random.default_rng(5).choice(len(rows), cells, replace=False)]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        used, first = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(rows[order], first, axis=0)
        length = np.linalg.norm(sums, axis=1)
        centres[used[length > 0]] = sums[length > 0] / length[length > 0, None]
    return centres


def visited_cells(cells: int) -> int:
    """How many cells each vector is in; doubles when cells become 16 times as many."""
    return min(cells, round(VISITED_CELLS * max(1.0, cells / FEW_CELLS) ** 0.25))


def _spanning(close: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and column reaches through true entries."""
    rows, columns = row_ids.copy(), column_ids.copy()
    far = np.iinfo(np.int64).max
    while True:
        new_rows = np.minimum(rows, np.where(close, columns, far).min(axis=1))
        new_columns = np.minimum(columns, np.where(close, new_rows[:, None], far).min(axis=0))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


_FOUND = "vec_id long, links long, other long"


def _compare(width: int, cells: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        home = table["home"].to_numpy()
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        rows = unit_rows(table["embedding"].combine_chunks(), width)
        visited = np.array(table["cells"].to_pylist(), dtype=np.int64).reshape(len(ids), -1)
        close = rows[home] @ rows[~home].T >= COSINE
        close &= ids[home][:, None] != ids[~home]
        keep_row, keep_column = close.any(axis=1), close.any(axis=0)
        close = close[keep_row][:, keep_column]
        a, b = np.flatnonzero(home)[keep_row], np.flatnonzero(~home)[keep_column]
        guest = np.zeros((len(a), cells), dtype=bool)
        guest[np.arange(len(a))[:, None], visited[a]] = True
        # A vector counts its links at home; those not found there are counted here.
        missed = close & ~guest[:, visited[b, 0]]
        if not close.size:
            return pa.table({c: pa.array([], pa.int64()) for c in ("vec_id", "links", "other")})
        roots = _spanning(close, ids[a], ids[b])
        return pa.table(
            {
                "vec_id": np.concatenate([ids[a], ids[b]]),
                "links": np.concatenate([close @ copies[b], copies[a] @ missed]),
                "other": np.concatenate(roots),
            }
        )

    return run


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors``.

    Vectors are linked at a cosine of at least 0.9.  ``component_id`` is the
    smallest id reachable by links, and the vector of that id is the one kept.
    Null, empty and zero vectors, and those with null or non-finite numbers, are
    linked with nothing.  A shorter vector counts as if zeros followed it.  Only
    ``vec_id`` and ``embedding`` are read.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").withColumn(
        "usable",
        F.coalesce(
            F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("embedding", lambda x: x != 0),
            F.lit(False),
        ),
    )
    # Equal vectors are one, however many copies there are.
    same = [F.xxhash64("embedding").alias("same_a"), F.xxhash64(F.lit(3), "embedding").alias("same_b")]
    distinct = stored(
        vectors.where("usable")
        .groupBy(*same)
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")),
        "vectors",
    )
    total, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    sample = (
        distinct.orderBy(F.xxhash64("vec_id")).limit(max(1, min(SAMPLE_VECTORS, SAMPLE_NUMBERS // width))).select("embedding")
    )
    kind = pa.list_(pa.float64())
    rows = unit_rows(pa.array([[float(x) for x in r[0]] for r in sample.collect()], kind), width)
    cells = min(len(rows), max(1, total // CELL_VECTORS), MOST_CELLS)
    centres = fit_centres(rows, cells) if cells else np.zeros((0, width))
    visits = visited_cells(cells)

    def assign(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(at, BLOCK_VECTORS)
                nearness = unit_rows(part["embedding"], width) @ centres.T
                order = np.argsort(-nearness, axis=1, kind="stable")[:, :visits].astype(np.int32)
                chosen = pa.ListArray.from_arrays(np.arange(len(order) + 1, dtype=np.int32) * visits, order.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, chosen], names=[*part.schema.names, "cells"])

    placed = stored(
        distinct.select("vec_id", "copies", "embedding").mapInArrow(
            assign, f"vec_id long, copies long, embedding {distinct.schema['embedding'].dataType.simpleString()}, cells array<int>"
        ),
        "cells",
    )
    member = placed.select("*", F.posexplode("cells").alias("rank", "cell"))
    # One row for each cell, of which there are at most MOST_CELLS.
    blocks = member.groupBy("cell").agg(
        F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"),
        F.ceil(F.count(F.when(F.col("rank") == 0, 1)) / BLOCK_VECTORS).alias("home_blocks"),
    )
    member = member.join(F.broadcast(blocks), "cell")
    own, columns = F.xxhash64("vec_id"), ["cell", "home_block", "block", "home", "vec_id", "copies", "cells", "embedding"]
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col(n), F.lit(1)) - 1))
    homes = (
        member.where("rank = 0")
        .withColumn("home_block", F.pmod(own, "home_blocks"))
        .withColumn("block", every("blocks"))
        .withColumn("home", F.lit(True))
    )
    guests = (
        member.where("home_blocks > 0")
        .withColumn("block", F.pmod(own, "blocks"))
        .withColumn("home_block", every("home_blocks"))
        .withColumn("home", F.lit(False))
    )
    found = stored(
        homes.select(columns)
        .union(guests.select(columns))
        .groupBy("cell", "home_block", "block")
        .applyInArrow(_compare(width, cells), _FOUND),
        "near",
    )
    components = with_roots(component_ids(found, "vec_id", "other"))
    result = (
        distinct.select("same_a", "same_b", "copies", F.col("vec_id").alias("class_id"))
        .join(found.groupBy(F.col("vec_id").alias("class_id")).agg(F.sum("links").alias("links")), "class_id", "left")
        .join(components, F.col("class_id") == F.col("node"), "left")
    )
    component = F.coalesce("component", "class_id", "vec_id")
    return (
        vectors.select("vec_id", *[F.when(F.col("usable"), c).alias(n) for c, n in zip(same, ("same_a", "same_b"), strict=True)])
        .join(result, ["same_a", "same_b"], "left")
        .select(
            "vec_id",
            F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            (F.col("vec_id") == component).alias("kept"),
        )
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates that each embedding belongs to."""
    return near_duplicate_vectors(read_source(spark, sf_dir, "embeddings"))

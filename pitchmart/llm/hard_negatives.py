"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Anchors are searched against all vectors.  Beside every vector lie summaries of
its segments: the mean of each run of components and how far they deviate from
it.  The product of two means, plus or minus the product of the deviations,
bounds what a segment adds to a score.  Coarse segments are looked at first,
then finer ones, and only vectors that may still count are scored exactly.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .whitening import dense_rows

# Segments that a vector is cut into, from coarse to fine.
SEGMENTS = (4, 16)
# Anchors that one pass over the vectors serves; they are sent to every task.
PASS_ANCHORS = 20_000
BLOCK_ANCHORS, BLOCK_VECTORS = 256, 4096
# Below this share of possible pairs, only those pairs are computed instead of the whole block.
SPARSE = 0.05


def summaries(rows: np.ndarray) -> np.ndarray:
    """Scaled mean and deviation of each segment, level by level, as one row for each vector.

    The scaling makes plain products bounds: a segment of ``n`` components adds
    ``n * mean * mean`` give or take the product of the centred lengths.
    """
    parts = []
    for count in SEGMENTS:
        length = -(-max(rows.shape[1], 1) // count)
        cut = np.zeros((len(rows), count * length))
        cut[:, : rows.shape[1]] = rows
        cut = cut.reshape(len(rows), count, length)
        mean = cut.mean(axis=2)
        parts += [mean * np.sqrt(length), np.linalg.norm(cut - mean[:, :, None], axis=2)]
    return np.concatenate(parts, axis=1)


def _products(a: np.ndarray, b: np.ndarray, possible: np.ndarray) -> np.ndarray:
    """``a @ b.T`` where ``possible``; other entries may hold anything."""
    if possible.mean() >= SPARSE:
        return a @ b.T
    out = np.zeros(possible.shape)
    at, to = np.nonzero(possible)
    out[at, to] = np.einsum("ij,ij->i", a[at], b[to])
    return out


def scores_between(
    anchors: tuple[np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray], possible: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Scores of possible pairs from ``low`` to ``high``, which each anchor has its own; NaN elsewhere.

    ``anchors`` and ``rows`` are vectors with their summaries.
    """
    at = 0
    for count in SEGMENTS:
        mean, deviation = slice(at, at + count), slice(at + count, at + 2 * count)
        middle = _products(anchors[1][:, mean], rows[1][:, mean], possible)
        # A little more than the bound, so that rounding never hides a score.
        spread = _products(anchors[1][:, deviation], rows[1][:, deviation], possible)
        spread += 1e-9 * (np.abs(middle) + spread)
        possible = possible & (middle + spread >= low[:, None]) & (middle - spread <= high[:, None])
        at += 2 * count
    exact = _products(anchors[0], rows[0], possible)
    return np.where(possible & (exact >= low[:, None]) & (exact <= high[:, None]), exact, np.nan)


class _Best:
    """The ``k`` best ``(score, id)`` of each slot so far; equal scores go by smaller id."""

    def __init__(self, slots: int, k: int):
        self.scores = np.full((slots, k), -np.inf)
        self.ids = np.full((slots, k), np.iinfo(np.int64).max)

    def add(self, slot: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[slot], scores), np.append(self.ids[slot], ids)
        order = np.lexsort((ids, -scores))[: self.scores.shape[1]]
        self.scores[slot], self.ids[slot] = scores[order], ids[order]

    @property
    def floor(self) -> np.ndarray:
        """What a score must reach to enter each slot."""
        return self.scores[:, -1]


class _Anchors:
    """A block of anchors, with the score ranges that each looks for."""

    def __init__(self, table: pa.Table, width: int, ranges: np.ndarray | None = None):
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.rows = dense_rows(table["embedding"].combine_chunks(), width)
        self.summaries = summaries(self.rows)
        # Without ranges, rows of the anchor's own label are sought.
        self.same = ranges is None
        self.ranges = np.tile([-np.inf, np.inf], (len(self.ids), 1, 1)) if ranges is None else ranges

    def search(self, batches, width: int, k: int):
        """The ``k`` best rows of each range among the rows of one task."""
        count = self.ranges.shape[1]
        best = _Best(len(self.ids) * count, k)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(at, BLOCK_VECTORS)
                ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
                rows = dense_rows(part["embedding"], width), dense_rows(part["summary"], self.summaries.shape[1])
                for first in range(0, len(self.ids), BLOCK_ANCHORS):
                    self._search_block(slice(first, first + BLOCK_ANCHORS), ids, labels, rows, best)
        slot, place = np.nonzero(np.isfinite(best.scores))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (self.ids[slot // count], slot % count, best.ids[slot, place], best.scores[slot, place])],
            names=["anchor_id", "range", "vec_id", "score"],
        )

    def _search_block(self, block: slice, ids, labels, rows, best: _Best) -> None:
        count = self.ranges.shape[1]
        alike = self.labels[block, None] == labels
        possible = alike & (self.ids[block, None] != ids) if self.same else ~alike
        lows, highs = self.ranges[block, :, 0], self.ranges[block, :, 1]
        lows = np.maximum(lows, best.floor.reshape(-1, count)[block])
        # A range that nothing can enter any more widens nothing.
        alive = lows <= highs
        low, high = np.where(alive, lows, np.inf).min(axis=1), np.where(alive, highs, -np.inf).max(axis=1)
        found = scores_between((self.rows[block], self.summaries[block]), rows, possible, low, high)
        for anchor in np.flatnonzero(~np.isnan(found).all(axis=1)):
            at = np.flatnonzero(~np.isnan(found[anchor]))
            scores = found[anchor, at]
            for j in np.flatnonzero(alive[anchor]):
                within = (scores >= lows[anchor, j]) & (scores <= highs[anchor, j])
                if within.any():
                    best.add((block.start + anchor) * count + j, scores[within], ids[at[within]])


_FOUND = "anchor_id long, range long, vec_id long, score double"


def _best_rows(vectors: DataFrame, anchors: _Anchors, width: int, k: int) -> DataFrame:
    """The ``k`` best rows of all for each anchor and range, with their rank from 1."""
    sent = vectors.sparkSession.sparkContext.broadcast(anchors)
    found = vectors.mapInArrow(lambda batches: sent.value.search(batches, width, k), _FOUND)
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _score_ranges(anchors: np.ndarray, table: pa.Table, k: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids and scores of each anchor's positives, and the whole scores that negatives may have."""
    ids, scores = np.zeros((len(anchors), k), dtype=np.int64), np.full((len(anchors), k), np.nan)
    order = np.argsort(anchors)
    at = order[np.searchsorted(anchors, table["anchor_id"].to_numpy(), sorter=order)], table["rank"].to_numpy() - 1
    ids[at], scores[at] = table["vec_id"].to_numpy(), table["score"].to_numpy()
    ranges = np.stack([least * scores / 100, most * scores / 100], axis=2)
    return ids, scores, np.where(np.isnan(ranges), [np.inf, -np.inf], ranges)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Both tables have ``vec_id``, ``label`` and ``embedding``; other columns are
    not read.  A score is the inner product with the anchor.  An anchor's
    positives are the highest-scoring other rows of its label.  For each of them,
    the highest-scoring rows of other labels follow whose score is ``least`` to
    ``most`` percent of the positive's.  Equal scores go by smaller id.

    Rows with a null id, label or vector, or with null or non-finite components,
    take no part.  Of rows that share an id, the one with the greatest label and
    vector counts.  A shorter vector counts as if zeros followed it.  An anchor
    without positives, and a positive without such negatives, has no rows.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def one_per_id(df: DataFrame) -> DataFrame:
        row = F.max(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")))
        df = df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
        return df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row.alias("row")).select("vec_id", "row.*")

    def summarised(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(at, BLOCK_VECTORS)
                found = summaries(dense_rows(part["embedding"], width))
                bounds = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(bounds, found.ravel())], names=[*part.schema.names, "summary"]
                )

    table = one_per_id(vectors)
    width = max(vectors.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0], 0)
    table = stored(table.mapInArrow(summarised, "vec_id long, label long, embedding array<double>, summary array<double>"), "vectors")
    anchors = stored(one_per_id(anchors), "anchors")
    passes = -(-anchors.count() // PASS_ANCHORS)
    results = []
    for k in range(passes):
        # Passes are of equal size on average.
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == k).toArrow()
        near = _best_rows(table, _Anchors(own, width), width, positives).toArrow()
        ids, scores, ranges = _score_ranges(own["vec_id"].to_numpy(), near, positives, least, most)
        found = _best_rows(table, _Anchors(own, width, ranges), width, negatives)
        known = pa.table(
            {
                "anchor_id": np.repeat(own["vec_id"].to_numpy(), positives),
                "range": np.tile(np.arange(positives), len(own)),
                "positive_id": ids.ravel(),
                "positive_score": scores.ravel(),
            }
        )
        found = found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        known = table.sparkSession.createDataFrame(known)
        results.append(stored(found.join(F.broadcast(known), ["anchor_id", "range"]).select(*_RESULT), "negatives"))
    if not results:
        return table.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double")
    return reduce(DataFrame.union, results)


_RESULT = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]

"""Documents that contain items of a benchmark, found by min-hash containment search.

An item is short and a document long, so the similarity of their whole shingle
sets says nothing.  Items are partitioned by size instead.  For the items of a
partition, a document is a row of windows as wide as the partition's largest
item; a window over a leaked item shares most of its shingles and therefore,
under most hash orders, its minimum.  Every window of every document takes part.
A document and item with a common minimum are candidates; whether the document
holds enough of the item's shingles is then counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchmart.sources import read_source

from . import wordarrays as words

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Hash orders.  Where 0.8 of an item is in a window, a minimum agrees in at least
# 0.55 of them, so all 32 fail with a chance below 1e-10.
ORDERS = 32
# A partition holds items up to this many times the size of its smallest.
SIZE_STEP = 1.25
# Items whose index goes to every task at a time; more are searched in further blocks.
BLOCK_ITEMS = 5_000

_rng = np.random.default_rng(11)
_FLIPS = _rng.integers(0, 1 << 63, ORDERS, dtype=np.uint64)


def _ordered(tokens: np.ndarray, order: np.ndarray | int) -> np.ndarray:
    return words.mix(tokens ^ _FLIPS[order])


def shingle_rows(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Shingles of each text in their order there, by ranges of rows.

    Words are runs of letters and digits, compared without regard to the case
    of A-Z, so other punctuation or line breaks hide nothing.
    """
    for first, end, data, bounds in words.blocks(texts):
        data = words.lower_ascii(data)
        starts, ends, before = words.word_spans(data, bounds, words.ALPHANUMERIC)
        yield first, end, *words.shingle_hashes(words.span_hashes(data, starts, ends), before, SHINGLE_WORDS)


class ItemIndex:
    """Minimum shingles of a block of items, by hash order and size partition."""

    def __init__(self, ids: list[int], texts: list[str | None]) -> None:
        self.ids, self.sets = [], []
        for first, _, tokens, before in shingle_rows(pa.array(texts, pa.string())):
            for i, (a, b) in enumerate(zip(before[:-1], before[1:], strict=True)):
                if b > a:
                    self.ids.append(ids[first + i])
                    self.sets.append(np.unique(tokens[a:b]))
        sizes = np.array([len(s) for s in self.sets], dtype=np.float64)
        step = np.ceil(np.log(np.maximum(sizes, 1)) / np.log(SIZE_STEP))
        width = np.floor(SIZE_STEP**step + 1e-9).astype(np.int64)
        rows = [
            (s[np.argmin(_ordered(s, order))], order, width[i], i) for i, s in enumerate(self.sets) for order in range(ORDERS)
        ]
        rows.sort(key=lambda r: r[0])
        self.token = np.array([r[0] for r in rows], dtype=np.uint64)
        self.order, self.width, self.item = (np.array([r[k] for r in rows], dtype=np.int64) for k in (1, 2, 3))
        # Most shingles of a corpus are in no item; one look-up rules them out.
        self.known = np.zeros(1 << 20, dtype=bool)
        self.known[self.token >> np.uint64(44)] = True

    def candidates(self, tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
        """``(text, item)`` pairs that agree on a window's minimum under some order."""
        at = np.flatnonzero(self.known[tokens >> np.uint64(44)])
        low = np.searchsorted(self.token, tokens[at], side="left")
        count = np.searchsorted(self.token, tokens[at], side="right") - low
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        at = np.repeat(at, count)
        text = np.searchsorted(before, at, side="right") - 1
        found = [np.zeros((0, 2), dtype=np.int64)]
        for width in np.unique(self.width[entry]):
            chosen = np.flatnonzero(self.width[entry] == width)
            # Bounded memory: so many places are looked at together.
            for part in np.array_split(chosen, len(chosen) * 2 * width // 4_000_000 + 1):
                place, order = at[part], self.order[entry[part]]
                first, last = before[text[part]], before[text[part] + 1] - 1
                own = _ordered(tokens[place], order)
                # Shingles to either side that no smaller one interrupts, within the text.
                reach = [np.zeros(len(part), dtype=np.int64) for _ in range(2)]
                for side, sign in enumerate((-1, 1)):
                    still = np.ones(len(part), dtype=bool)
                    for distance in range(1, width):
                        other = place + sign * distance
                        still &= (other >= first) & (other <= last)
                        if not still.any():
                            break
                        live = np.flatnonzero(still)
                        still[live] = _ordered(tokens[other[live]], order[live]) >= own[live]
                        reach[side] += still
                fits = reach[0] + reach[1] + 1 >= np.minimum(width, last - first + 1)
                found.append(np.stack([text[part][fits], self.item[entry[part]][fits]], axis=1))
        return np.unique(np.concatenate(found), axis=0)


_FOUND = "doc_id long, item_id long, item_shingles long, shared_shingles long"


def _search(index: ItemIndex):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, _, tokens, before in shingle_rows(batch["text"]):
                for text, item in index.candidates(tokens, before).tolist():
                    shared = int(np.isin(index.sets[item], tokens[before[text] : before[text + 1]]).sum())
                    if shared >= CONTAINMENT * len(index.sets[item]):
                        rows.append((first + text, index.ids[item], len(index.sets[item]), shared))
            columns = list(zip(*rows, strict=True)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(columns[0], pa.int64())), *(pa.array(c, pa.int64()) for c in columns[1:])],
                names=["doc_id", "item_id", "item_shingles", "shared_shingles"],
            )

    return scan


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, item_shingles, shared_shingles)`` for items that documents hold.

    A document holds an item when at least 0.8 of the item's distinct five-word
    shingles are in the document, anywhere.  Items of fewer than five words have
    one shingle, of all their words, and so match only texts of just these
    words.  Null and blank items and documents match nothing.  Only ``doc_id``
    and ``text`` of the documents and ``item_id`` and ``text`` of the items are
    read; repeated rows give repeated results.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    result = docs.sparkSession.createDataFrame([], _FOUND)
    blocks = -(-items.count() // BLOCK_ITEMS)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for block in range(blocks):
        rows = items.where(part == block).collect()
        index = ItemIndex([r.item_id for r in rows], [r.text for r in rows])
        result = result.union(docs.mapInArrow(_search(index), _FOUND))
    return result


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return contained_items(read_source(spark, sf_dir, "documents"), read_source(spark, sf_dir, "benchmark"))

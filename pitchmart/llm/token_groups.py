"""Groups of similar documents by word shingles, through a token-group matrix.

A document is the set of its five-word shingles, and two documents are linked
when their sets have a Jaccard similarity of at least 0.8.  The work is cut
down in four steps:

1. Documents with equal sets are one class, and only its smallest id goes on.
2. Banded min-hashes partition the classes into clusters of possibly similar
   documents.  A pair of similarity 0.8 misses every band with a chance of
   5e-7, and of 0.85 with 1e-10.
3. Within a cluster, documents form groups around a leader.  Each group keeps
   the union of its members' tokens (a row of the matrix).  The overlap with
   that union bounds how similar a document can be to any member, so only
   groups that can qualify are opened and compared exactly.
4. The links, one or two per document, are followed to whole components.

Large clusters are cut into blocks of bounded size.  Their most popular
document goes to every block, which links most of the cluster at once; only the
documents that it does not reach are compared with the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchmart.sources import read_source

from . import wordarrays as words
from .components import component_ids, with_roots
from .storage import stored

SHINGLE_WORDS = 5
# Linked when 100 * intersection >= SIMILARITY_PERCENT * union.
SIMILARITY_PERCENT = 80
BANDS, BAND_ROWS = 48, 6
# Bounds of the documents and shingles that one task compares at a time.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 2_000_000

_rng = np.random.default_rng(7)
_FLIPS = _rng.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32)
_FACTORS = _rng.integers(0, 1 << 31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Sorted distinct shingles of each text, by ranges of rows.

    Words stand between blanks and are compared without regard to the case of
    A-Z.  A text of fewer than five words has one shingle, of all its words.
    """
    for first, end, data, bounds in words.blocks(texts):
        data = words.lower_ascii(data)
        starts, ends, before = words.word_spans(data, bounds, words.BLANK_SEPARATED)
        hashes = words.span_hashes(data, starts, ends)
        yield first, end, *words.sorted_sets(*words.shingle_hashes(hashes, before, SHINGLE_WORDS))


def band_keys(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of ``BANDS`` keys for each set; similar sets share at least one."""
    x = (tokens >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(starts), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        key = np.full(len(starts), band, dtype=np.uint64)
        for k in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
            least = np.minimum.reduceat((x ^ _FLIPS[k]) * _FACTORS[k], starts)
            key = words.mix(key * np.uint64(0x9E3779B97F4A7C15) + least)
        keys[:, band] = key
    return keys


_SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, tokens, before in shingle_sets(batch["text"]):
            sizes = np.diff(before)
            full = sizes > 0
            sums = np.zeros((2, len(sizes)), dtype=np.uint64)
            lists = np.zeros(len(sizes) + 1, dtype=np.int32)
            np.cumsum(full * BANDS, out=lists[1:])
            keys = np.zeros(0, dtype=np.uint64)
            if full.any():
                starts = before[:-1][full]
                sums[0, full] = np.add.reduceat(tokens, starts)
                sums[1, full] = np.add.reduceat(words.mix(tokens), starts)
                keys = band_keys(tokens, starts).ravel()
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].slice(first, end - first),
                    pa.array(sizes),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(lists), pa.array(keys.view(np.int64))),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )


class _Forest:
    """Components of a few numbered items."""

    def __init__(self, n: int) -> None:
        self.label = np.arange(n)

    def join(self, item: int, others: np.ndarray) -> None:
        labels = np.unique(np.append(self.label[others], self.label[item]))
        if len(labels) > 1:
            self.label[np.isin(self.label, labels)] = labels[0]


def _can_reach(common: np.ndarray, size: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes with this many common tokens are similar enough."""
    return 100 * common >= SIMILARITY_PERCENT * (size + other - common)


def linked(sets: list[np.ndarray], queries: np.ndarray | None = None) -> np.ndarray:
    """Component label of each set, by links of sufficient similarity.

    Sets come in the order in which they should lead groups.  With ``queries``
    (flags), only links between a query and another set are looked for.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    forest = _Forest(len(sets))
    if len(sets) == 2:
        common = np.array([np.isin(sets[0], sets[1], assume_unique=True).sum()])
        if _can_reach(common, sizes[0], sizes[1])[0]:
            forest.join(0, np.array([1]))
        return forest.label
    column = np.unique(np.concatenate(sets), return_inverse=True)[1]
    flags = np.zeros(column.max() + 1, dtype=bool)

    def overlaps(members: np.ndarray) -> np.ndarray:
        """Tokens that each set shares with the union of the members' tokens."""
        tokens = [column[starts[m] : starts[m + 1]] for m in members]
        for t in tokens:
            flags[t] = True
        common = np.add.reduceat(flags[column], starts[:-1], dtype=np.int64)
        for t in tokens:
            flags[t] = False
        return common

    def possible(members: np.ndarray) -> np.ndarray:
        """Sets that may be similar to a member: a member has at least this size."""
        common = overlaps(members)
        least = np.maximum(sizes[members].min(), common)
        return _can_reach(common, sizes, least)

    def compare(item: int) -> np.ndarray:
        similar = np.flatnonzero(_can_reach(overlaps(np.array([item])), sizes, sizes[item]))
        forest.join(item, similar)
        return similar

    if queries is not None:
        targets = np.flatnonzero(~queries)
        for item in np.flatnonzero(queries & possible(targets)):
            compare(item)
        return forest.label
    group = np.full(len(sets), -1)
    for item in range(len(sets)):
        if group[item] < 0:
            similar = compare(item)
            group[similar[group[similar] < 0]] = item
    # Leaders have met every set.  What is left are links between other members
    # of groups that are still apart.
    followers = np.flatnonzero(group != np.arange(len(sets)))
    for leader in np.unique(group[followers]):
        members = followers[group[followers] == leader]
        open_to = possible(members) & (group != np.arange(len(sets)))
        for item in np.flatnonzero(open_to):
            if forest.label[item] != forest.label[leader]:
                compare(item)
    return forest.label


_LINK = "doc_id long, other long, reached boolean"


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each block; rows come sorted by block, and within it by rank."""

    def close() -> pa.RecordBatch:
        asks = np.array(queries)
        label = linked(sets, asks if asks.any() else None)
        out = np.array(ids)
        return pa.RecordBatch.from_arrays(
            [pa.array(out), pa.array(out[label]), pa.array(label == label[0])], names=["doc_id", "other", "reached"]
        )

    current, ids, queries, sets, done = None, [], [], [], []
    for batch in batches:
        keys = list(zip(*(batch[c].to_pylist() for c in ("cluster", "block", "asking")), strict=True))
        doc_ids, asked = batch["doc_id"].to_pylist(), batch["query"].to_pylist()
        for first, end, tokens, before in shingle_sets(batch["text"]):
            for row in range(first, end):
                if keys[row] != current:
                    if len(sets) > 1:
                        done.append(close())
                    current, ids, queries, sets = keys[row], [], [], []
                ids.append(doc_ids[row])
                queries.append(asked[row])
                sets.append(tokens[before[row - first] : before[row - first + 1]].copy())
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
            done = []
    if len(sets) > 1:
        yield close()


def _compare_blocks(members: DataFrame) -> DataFrame:
    """Bring the texts of each block together and link the documents there."""
    return (
        members.select("cluster", "block", "asking", "query", "rank", "doc_id", "text")
        .repartition("cluster", "block", "asking")
        .sortWithinPartitions("cluster", "block", "asking", F.desc("rank"), "doc_id")
        .mapInArrow(_links, _LINK)
    )


def similar_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs``.

    ``component_id`` is the smallest id that can be reached through links, the
    document itself included.  Null and blank texts have no shingles and are
    linked with nothing.  Only ``doc_id`` (a whole number) and ``text`` are
    read; rows that share an id share a component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = stored(docs.mapInArrow(_signatures, _SIGNATURE), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    classes = signatures.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("doc_id"))
    keys = (
        signatures.where("n_shingles > 0")
        .join(classes, [*same, "doc_id"], "left_semi")
        .select("doc_id", "n_shingles", F.explode("bands").alias("key"))
    )
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count("*").alias("sharing")).where("sharing > 1")
    hits = stored(
        keys.join(hubs, "key").groupBy("doc_id", "n_shingles", "hub").agg(F.sum("sharing").alias("sharing")), "hits"
    )
    clusters = with_roots(component_ids(hits, "doc_id", "hub"))
    # The document whose bands most others share leads its cluster.
    ranked = (
        hits.groupBy("doc_id", "n_shingles")
        .agg(F.sum("sharing").alias("rank"))
        .join(clusters, F.col("doc_id") == F.col("node"))
        .select("doc_id", "n_shingles", "rank", F.col("component").alias("cluster"))
    )
    sizes = ranked.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"),
        F.max(F.struct("rank", (-F.col("doc_id")).alias("id"))).alias("leader"),
    )
    # The plan grows with the documents, so their texts always meet it by a merge join.
    members = stored(
        ranked.join(sizes, "cluster")
        .select(
            "cluster",
            "blocks",
            "doc_id",
            "rank",
            F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"),
            (F.col("leader.id") == -F.col("doc_id")).alias("leads"),
        )
        .hint("merge")
        .join(docs, "doc_id"),
        "members",
    )
    all_blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    within = stored(
        _compare_blocks(
            members.withColumn("block", F.explode(F.when(F.col("leads"), all_blocks).otherwise(F.array("block")))).withColumns(
                {"asking": F.lit(-1).cast("long"), "query": F.lit(False)}
            )
        ),
        "links",
    )
    # In a cluster of several blocks, a document that its leader does not reach
    # may still be linked to one in another block.
    large = members.where("blocks > 1")
    queries = large.join(within.where("reached").select("doc_id"), "doc_id", "left_anti").withColumn("asking", F.col("block"))
    targets = large.join(queries.select("cluster", "asking").distinct(), "cluster")
    across = _compare_blocks(
        targets.withColumn("query", F.lit(False))
        .unionByName(queries.withColumn("block", F.explode(all_blocks)).withColumn("query", F.lit(True)))
        .where("block <> asking")
    )
    found = component_ids(within.union(across), "doc_id", "other")
    return (
        signatures.select("doc_id", *same)
        .join(classes.withColumnRenamed("doc_id", "class_id"), same, "left")
        .join(found, F.col("class_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))
    )


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of similar texts that each document belongs to."""
    return similar_documents(read_source(spark, sf_dir, "documents"))

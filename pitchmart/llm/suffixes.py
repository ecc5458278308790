"""Passages that repeat across documents, found with a sparse suffix array.

A suffix array of all texts would have an entry for every word.  This one only
keeps the suffixes that start at minimisers: places where the hash of the next
eight words is the smallest within a window.  Any two copies of a passage of 50
words have the same minimiser, so nothing of that length is missed.

The suffixes that may repeat are sorted by their words.  Copies then lie next to
each other, and a match with a neighbour is extended to both sides.  Where more
suffixes begin alike than are compared, the true partner may lie further away.
There, the hashes of all passages that a minimiser stands for are counted instead,
which finds every partner however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchmart.sources import read_source

from . import wordarrays as words
from .storage import stored

PASSAGE_WORDS = 50
SEED_WORDS = 8
# Seeds in a window: a passage of PASSAGE_WORDS holds one whole window.
WINDOW_SEEDS = PASSAGE_WORDS - SEED_WORDS + 1
# Words kept before a suffix's start; after it, PASSAGE_WORDS are.
LEFT_WORDS = WINDOW_SEEDS - 1
# Sorted suffixes to either side that a suffix is compared with; if more begin alike, hashes are counted.
NEIGHBOURS = 4


def _hashed(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, end, data, bounds in words.blocks(texts):
        data = words.lower_ascii(data)
        starts, ends, before = words.word_spans(data, bounds, words.ALPHANUMERIC)
        yield first, end, words.span_hashes(data, starts, ends), before


def minimisers(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the smallest value in each window of ``WINDOW_SEEDS``; of equal ones, the first.

    Also returns the first window that each place stands for, and their number.
    """
    place, width = np.arange(len(hashes)), 1
    while width < WINDOW_SEEDS:
        step = min(width, WINDOW_SEEDS - width)
        left, right = place[:-step], place[step:]
        place = np.where(hashes[left] <= hashes[right], left, right)
        width += step
    return np.unique(place, return_index=True, return_counts=True)


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, hashes, before in _hashed(batch["text"]):
            seeds, seeds_before = words.shingle_hashes(hashes, before, SEED_WORDS)
            rows, places, values, reaches, windows = [], [], [], [], []
            for text in np.flatnonzero(np.diff(before) >= PASSAGE_WORDS):
                own = seeds[seeds_before[text] : seeds_before[text + 1]]
                at, window, count = minimisers(own)
                rows.append(np.full(len(at), first + text))
                places.append(at)
                values.append(own[at])
                reaches.append(at - window)
                windows.append(count)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(np.concatenate(rows))),
                        *[pa.array(np.concatenate(x).astype(np.int32)) for x in (places, reaches, windows)],
                        pa.array(np.concatenate(values).view(np.int64)),
                    ],
                    names=["doc_id", "at", "reach", "windows", "seed"],
                )


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words after and before each chosen place, as two bytes per word; the latter backwards."""
    for batch in batches:
        for first, end, hashes, before in _hashed(batch["text"]):
            places = batch["places"].slice(first, end - first)
            count = places.value_lengths().to_numpy()
            places = places.flatten()
            at = places.field("at").to_numpy().astype(np.int64)
            text = np.repeat(np.arange(end - first), count)
            # Zero stands for the end of a text and never equals anything.
            short = np.append((hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1), np.uint16(0))
            start = before[text] + at
            after = start[:, None] + np.arange(PASSAGE_WORDS)
            ahead = start[:, None] - 1 - np.arange(LEFT_WORDS)
            after = np.where(after < before[text + 1][:, None], after, len(hashes))
            ahead = np.where(ahead >= before[text][:, None], ahead, len(hashes))
            pack = lambda index: pa.FixedSizeBinaryArray.from_buffers(
                pa.binary(2 * index.shape[1]), len(index), [None, pa.py_buffer(short[index].astype(">u2").tobytes())]
            ).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, end - first).take(pa.array(text)), *places.flatten(), pack(after), pack(ahead)],
                names=["doc_id", *_PLACE, "after", "ahead"],
            )


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of leading words that rows share."""
    same = (a == b) & (a != 0)
    return np.where(same.all(axis=1), a.shape[1], same.argmin(axis=1))


_PLACE = ["at", "reach", "windows"]
_SUFFIX = "doc_id long, at int, reach int, windows int, after binary, ahead binary"
_MATCH = "doc_id long, start int, stop int, other_id long, at int, reach int, windows int, after binary, ahead binary"
_MATCH_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int32()), ("stop", pa.int32()), ("other_id", pa.int64())]
    + [(c, pa.int32()) for c in _PLACE]
    + [("after", pa.binary()), ("ahead", pa.binary())]
)


def _with_nulls(columns: dict[str, pa.Array], rows: int) -> pa.RecordBatch:
    """A batch of ``_MATCH_SCHEMA``, null in the columns that are not given."""
    arrays = [pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(rows, f.type) for f in _MATCH_SCHEMA]
    return pa.RecordBatch.from_arrays(arrays, schema=_MATCH_SCHEMA)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(words.text_buffers(column)[0], dtype=">u2").reshape(len(column), width)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of sorted suffixes with their neighbours.

    A suffix that begins like the last of its neighbours may have partners beyond
    them and is also passed on as it is.  So are those at the ends of a
    partition, part of whose neighbours lie elsewhere.
    """
    held, crowded = None, np.zeros(0, dtype=bool)
    for batch in batches:
        rows, old = pa.Table.from_batches([batch]), len(crowded)
        rows = (rows if held is None else pa.concat_tables([held, rows])).combine_chunks()
        n = rows.num_rows
        crowded = np.append(crowded, np.zeros(n - old, dtype=bool))
        if held is None:
            crowded[:NEIGHBOURS] = True
        after, ahead = _matrix(rows["after"], PASSAGE_WORDS), _matrix(rows["ahead"], LEFT_WORDS)
        ids, at = rows["doc_id"].to_numpy(), rows["at"].to_numpy()
        for distance in range(1, NEIGHBOURS + 1):
            b = np.arange(max(old, distance), n)
            a = b - distance
            right, left = _common(after[a], after[b]), _common(ahead[a], ahead[b])
            if distance == NEIGHBOURS:
                alike = right >= SEED_WORDS
                crowded[a[alike]] = crowded[b[alike]] = True
            hit = (right + left >= PASSAGE_WORDS) & (ids[a] != ids[b])
            a, b, right, left = a[hit], b[hit], right[hit], left[hit]
            for own, other in ((a, b), (b, a)):
                if len(own):
                    yield _with_nulls(
                        {"doc_id": ids[own], "start": at[own] - left, "stop": at[own] + right, "other_id": ids[other]}, len(own)
                    )
        done = max(0, n - NEIGHBOURS)
        yield from _passed_on(rows.slice(0, done).filter(pa.array(crowded[:done])))
        held, crowded = rows.slice(done), crowded[done:]
    if held is not None:
        yield from _passed_on(held)


def _passed_on(rows: pa.Table) -> list[pa.RecordBatch]:
    return [_with_nulls(dict(zip(b.schema.names, b.columns, strict=True)), b.num_rows) for b in rows.to_batches() if b.num_rows]


# Suffixes whose words are hashed together.
BLOCK_SUFFIXES = 5000


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of every passage of ``PASSAGE_WORDS`` whose minimiser is one of the given suffixes."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_SUFFIXES):
            part = batch.slice(at, BLOCK_SUFFIXES)
            text = np.concatenate([_matrix(part["ahead"], LEFT_WORDS)[:, ::-1], _matrix(part["after"], PASSAGE_WORDS)], axis=1)
            count, reach = part["windows"].to_numpy(), part["reach"].to_numpy()
            row = np.repeat(np.arange(len(count)), count)
            window = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) - reach[row]
            first = 2 * (row * text.shape[1] + LEFT_WORDS + window)
            data = np.ascontiguousarray(text).view(np.uint8).ravel()
            hashes = words.span_hashes(data, first, first + 2 * PASSAGE_WORDS)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(row)), pa.array((part["at"].to_numpy()[row] + window).astype(np.int32)), pa.array(hashes.view(np.int64))],
                names=["doc_id", "start", "passage"],
            )


_SPAN = "doc_id long, first_word long, n_words long, other_id long"


def _runs(start: np.ndarray, stop: np.ndarray, size: int) -> np.ndarray:
    """Which places of a document start a passage that lies in one of the matches."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, start, 1)
    np.add.at(steps, stop - PASSAGE_WORDS + 1, -1)
    return np.cumsum(steps) > 0


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the overlapping matches of each document, apart for passages that it holds first."""
    for batch in batches:
        out = [np.zeros((4, 0), dtype=np.int64)]
        bounds = batch["matches"].offsets.to_numpy()
        start, stop, other = (c.to_numpy().astype(np.int64) for c in batch["matches"].values.flatten())
        for doc, low, high in zip(batch["doc_id"].to_numpy(), bounds[:-1], bounds[1:], strict=True):
            own = slice(low, high)
            size = stop[own].max()
            earlier = other[own] < doc
            later = _runs(start[own][earlier], stop[own][earlier], size)
            held_first = _runs(start[own][~earlier], stop[own][~earlier], size) & ~later
            for places, chosen in ((later, earlier), (held_first, ~earlier)):
                edges = np.flatnonzero(np.diff(np.concatenate([[False], places, [False]]))).reshape(-1, 2)
                if not len(edges):
                    continue
                # Each match counts for the first run that it reaches.
                run = np.searchsorted(edges[:, 1], start[own][chosen], side="right").clip(max=len(edges) - 1)
                least = np.full(len(edges), np.iinfo(np.int64).max)
                np.minimum.at(least, run, other[own][chosen])
                missing = least == np.iinfo(np.int64).max
                least[missing] = other[own][chosen].min()
                out.append(np.stack([np.full(len(edges), doc), edges[:, 0], edges[:, 1] - edges[:, 0] + PASSAGE_WORDS - 1, least]))
        columns = np.concatenate(out, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in _SPAN.split(", ")])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, first_word, n_words, other_id)``: passages that another document holds too.

    Passages have at least 50 words; words are runs of letters and digits, counted
    from 0 and compared without regard to the case of A-Z.  ``other_id`` is a
    document that holds a part of the passage.  Where it is smaller than
    ``doc_id``, all 50 words from any place of the passage stand in a document of
    a smaller id too; else this is the first document that holds them.  Passages
    of the two kinds may overlap.  Repeats within one document alone, and null or
    shorter texts, give nothing.  Only ``doc_id`` and ``text`` are read; rows that
    share an id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    seeds = stored(docs.mapInArrow(_seeds, "doc_id long, at int, reach int, windows int, seed long"), "seeds")
    shared = (
        seeds.groupBy("seed").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least <> most").select("seed")
    )
    # Written first, so that the join with a very common seed can be split over tasks.
    places = seeds.join(stored(shared, "shared"), "seed").groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct(*_PLACE))).alias("places"))
    # Places grow with the documents, so the texts always meet them by a merge join.
    suffixes = stored(docs.join(places.hint("merge"), "doc_id").mapInArrow(_suffixes, _SUFFIX), "suffixes")
    order = ["after", "doc_id", "at"]
    compared = stored(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, _MATCH), "matches")
    near = compared.where("after IS NULL").groupBy("doc_id", "start", "stop").agg(F.min("other_id").alias("least"), F.max("other_id").alias("most"))
    crowded = compared.where("after IS NOT NULL").select("doc_id", *_PLACE, "after", "ahead")
    passages = crowded.mapInArrow(_passages, "doc_id long, start int, passage long")
    holders = passages.groupBy("passage").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least <> most")
    counted = passages.join(stored(holders, "holders"), "passage").select("doc_id", "start", (F.col("start") + PASSAGE_WORDS).alias("stop"), "least", "most")
    # A smaller id decides, if there is one.
    other = F.when(F.col("least") < F.col("doc_id"), F.col("least")).otherwise(F.col("most"))
    return (
        near.union(counted)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop", other.alias("other_id")))).alias("matches"))
        .mapInArrow(_merge, _SPAN)
    )


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the passages that a document of a smaller id holds too.

    ``passages`` are those of :func:`repeated_passages`.  Words that also belong to
    a passage which the document is the first to hold stay, so every repeated
    passage remains in full in one document.  Null texts, and documents without
    later copies, stay as they are; all columns pass through.
    """
    columns, found = docs.columns, "passages"
    while found in columns:
        found += "_"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            passages = batch[found].to_pylist()
            for first, _, data, bounds in words.blocks(batch["text"]):
                starts, ends, before = words.word_spans(words.lower_ascii(data), bounds, words.ALPHANUMERIC)
                for text in range(len(bounds) - 1):
                    if not passages[first + text]:
                        continue
                    gone = np.zeros(before[text + 1] - before[text], dtype=bool)
                    for p in sorted(passages[first + text], key=lambda p: not p["later"]):
                        gone[p["first_word"] : p["first_word"] + p["n_words"]] = p["later"]
                    raw, origin = bytearray(data[bounds[text] : bounds[text + 1]]), bounds[text]
                    cuts = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2)
                    for low, high in cuts[::-1] + before[text]:
                        del raw[starts[low] - origin : ends[high - 1] - origin]
                    texts[first + text] = raw.decode("utf-8", "replace")
            kept = [pa.array(texts, pa.string()) if n == "text" else batch[n] for n in columns]
            yield pa.RecordBatch.from_arrays(kept, names=columns)

    later = (F.col("other_id") < F.col("doc_id")).alias("later")
    by_document = passages.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "n_words", later)).alias(found))
    by_document = by_document.where(F.exists(found, lambda p: p["later"])).withColumnRenamed("doc_id", "passage holder")
    joined = docs.join(by_document, F.col("doc_id") == F.col("passage holder"), "left")
    return joined.select(*[docs[c] for c in columns], found).mapInArrow(run, docs.schema)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents hold."""
    return repeated_passages(read_source(spark, sf_dir, "documents"))

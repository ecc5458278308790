"""Packing of tokenized documents into training sequences with a set mixture of sources.

Each source is a queue of tokens.  Deficit round-robin visits the queues again
and again: a visit adds the queue's quantum (its share of a sequence) to its
credit, the queue sends as many whole grains as the credit covers, and the rest
of the credit carries over.  So every sequence holds the sources in their target
proportions, and what one sequence falls short of, the next ones make up for.

After ``r`` rounds a queue has sent what ``r`` quanta cover.  That is a formula of
the queue's length and quantum alone, so each task can place its documents in
the common stream by itself: it only needs to know how many tokens of their
queue come before them.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchmart.sources import read_source

from . import wordarrays as words
from .storage import stored

SEQUENCE_TOKENS = 2048
# A queue sends multiples of this, except at its end.
GRAIN = 64
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Sources with a queue of their own, largest first, besides those with a set weight; smaller ones share queues.
OWN_QUEUES, SHARED_QUEUES = 1000, 24
# Words that a task remembers the tokens of before it starts afresh.
REMEMBERED_WORDS = 1_000_000

_BLANKS = words.byte_class(" \t\n\r")
_LETTERS = ~words.byte_class("abcdefghijklmnopqrstuvwxyz")
_MARKS = ~words.byte_class(",.;:!?")
_UNIT = 16  # bits after the point in quanta
# Words that the tokenizer's first steps leave as they are, and in one piece.
_SMALL_LETTERS = re.compile("[a-zß-öø-ÿ]+")
# Such words are tokenized together, as most of the time for a single one goes into the call.
_WORDS_A_CALL = 100


class WordTokenizer:
    """Token ids of texts, by a tokenizer that drops white space between words.

    Such a tokenizer treats each word by itself, so each distinct word goes
    through it once and the ids of a text are put together from its words.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # Small letters stay as they are and together, so these steps are left out.
        self.letters = Tokenizer.from_file(path)
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        # The last token of a word, and no other, carries the tokenizer's mark for a word's end.
        vocabulary, mark = self.letters.get_vocab(), self.letters.model.end_of_word_suffix
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True
        self._forget()

    def _forget(self) -> None:
        self.place: dict[int, int] = {}
        self.bounds = np.zeros(1 << 16, dtype=np.int64)
        self.pool = np.zeros(1 << 18, dtype=np.uint32)

    def _learn(self, hashes: list[int], texts: list[str]) -> np.ndarray:
        """Tokenize new words; returns the place of each."""
        letters = np.array([_SMALL_LETTERS.fullmatch(t) is not None for t in texts])
        order = np.argsort(letters, kind="stable")
        texts = [texts[i] for i in order.tolist()]
        others = len(texts) - int(letters.sum())
        groups = [" ".join(texts[i : i + _WORDS_A_CALL]) for i in range(others, len(texts), _WORDS_A_CALL)]
        encode = lambda by, some: [e.ids for e in by.encode_batch_fast(some, add_special_tokens=False)]
        found, together = encode(self.tokenizer, texts[:others]), encode(self.letters, groups)
        ids = np.fromiter(chain(chain.from_iterable(found), chain.from_iterable(together)), dtype=np.uint32)
        ends = np.cumsum([len(some) for some in found], dtype=np.int64)
        alone = int(ends[-1]) if others else 0
        known = len(self.place)
        ends = self.bounds[known] + np.concatenate([ends, alone + np.flatnonzero(self.closes[ids[alone:]]) + 1])
        while len(self.bounds) <= known + len(texts):
            self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
        while len(self.pool) < ends[-1]:
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.bounds[known] : ends[-1]] = ids
        self.bounds[known + 1 : known + 1 + len(texts)] = ends
        places = np.empty(len(texts), dtype=np.int64)
        places[order] = np.arange(known, known + len(texts))
        self.place.update(zip(hashes, places.tolist(), strict=True))
        return places

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, an end id after each, and how many lie before each text."""
        data = words.lower_ascii(data)
        starts, ends, before = words.word_spans(data, bounds, _BLANKS)
        # Marks after a letter are words of their own, so a word is the same before a comma.
        marks = _LETTERS[data[:-1]] & _MARKS[data[1:]]
        marks[bounds[(bounds > 0) & (bounds < len(data))] - 1] = False
        cut = np.flatnonzero(marks) + 1
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
        before = np.searchsorted(starts, bounds)
        hashes, first, which = np.unique(words.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.place) > REMEMBERED_WORDS:
            self._forget()
        known = self.place.get
        at = np.array([known(h, -1) for h in hashes.tolist()], dtype=np.int64)
        new = np.flatnonzero(at < 0)
        if len(new):
            raw = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            at[new] = self._learn(hashes[new].tolist(), [raw[a:b].decode("utf-8", "replace") for a, b in spans])
        at = at[which]
        begin, length = self.bounds[at], self.bounds[at + 1] - self.bounds[at]
        done = np.concatenate(([0], np.cumsum(length)))
        text = np.repeat(np.arange(len(before) - 1), np.diff(before))
        out = np.full(done[-1] + len(before) - 1, END_OF_DOCUMENT, dtype=np.uint32)
        within = np.arange(done[-1])
        out[within + np.repeat(text, length)] = self.pool[within + np.repeat(begin - done[:-1], length)]
        return out, done[before] + np.arange(len(before))


_TOKENIZERS: dict[str, WordTokenizer] = {}  # kept by a worker from task to task

_TOKENIZED = "doc_id long, source string, lot int, ahead long, tokens long, ids binary"


def tokenized(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of each document as little-endian 32-bit numbers, closed by an end id.

    ``lot`` names the task that read the document and ``ahead`` counts the tokens
    of the same source before it there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _TOKENIZERS:
            _TOKENIZERS[tokenizer] = WordTokenizer(tokenizer)
        encode, lot, sent = _TOKENIZERS[tokenizer].encode, TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for first, end, data, bounds in words.blocks(batch["text"]):
                ids, before = encode(data, bounds)
                sources, counts, ahead = batch["source"].slice(first, end - first), np.diff(before), []
                for source, n in zip(sources.to_pylist(), counts.tolist(), strict=True):
                    ahead.append(sent[source])
                    sent[source] += n
                stored_ids = pa.Array.from_buffers(
                    pa.binary(), end - first, [None, pa.py_buffer((before * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, end - first),
                        sources,
                        pa.array(np.full(end - first, lot, dtype=np.int32)),
                        pa.array(ahead, pa.int64()),
                        pa.array(counts),
                        stored_ids,
                    ],
                    names=["doc_id", "source", "lot", "ahead", "tokens", "ids"],
                )

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")
    ).mapInArrow(run, _TOKENIZED)


class RoundRobin:
    """Places in the common stream, from the queues' lengths and weights."""

    def __init__(self, lengths: list[int], weights: list[float]) -> None:
        self.length = np.array(lengths, dtype=np.int64)
        share = np.array(weights, dtype=np.float64)
        self.quantum = np.maximum(1, np.round(SEQUENCE_TOKENS * share / share.sum() * (1 << _UNIT))).astype(np.int64)

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens that each queue has sent after so many rounds: a row per entry, a column per queue."""
        credit = rounds[:, None] * self.quantum
        return np.where(credit >= self.length << _UNIT, self.length, (credit >> _UNIT) // GRAIN * GRAIN)

    def round_of(self, queue: np.ndarray, grain: np.ndarray) -> np.ndarray:
        """Round in which a queue sends its ``grain``-th grain, from 0."""
        need = np.minimum((grain + 1) * GRAIN, self.length[queue]) << _UNIT
        return -(-need // self.quantum[queue]) - 1

    def pieces(self, queue: np.ndarray, start: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut documents where their round or sequence ends.

        ``start`` is a document's first token in its queue.  Returns for each
        piece its document, first token in the document, length, and place in
        the stream.
        """
        first = start // GRAIN
        grains = (start + tokens - 1) // GRAIN - first + 1
        doc = np.repeat(np.arange(len(start)), grains)
        grain = np.arange(len(doc)) - np.repeat(np.cumsum(grains) - grains - first, grains)
        turn = self.round_of(queue[doc], grain)
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (doc[1:] != doc[:-1]) | (turn[1:] != turn[:-1])
        doc, turn, low = doc[new], turn[new], np.maximum(grain[new] * GRAIN, start[doc[new]])
        high = (start + tokens)[doc]
        same = doc[1:] == doc[:-1]
        high[:-1][same] = low[1:][same]
        place = np.empty(len(doc), dtype=np.int64)
        turns, row = np.unique(turn, return_inverse=True)
        step = max(1, 2_000_000 // len(self.length))
        order = np.argsort(row, kind="stable")
        edges = np.searchsorted(row[order], np.arange(0, len(turns) + step, step))
        for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            some = turns[k * step : (k + 1) * step]
            before, after = self.sent(some), self.sent(some + 1)
            ahead = before.sum(axis=1)[:, None] + np.cumsum(after - before, axis=1) - after
            at = order[a:b]
            place[at] = ahead[row[at] - k * step, queue[doc[at]]] + low[at]
        parts = (place + high - low - 1) // SEQUENCE_TOKENS - place // SEQUENCE_TOKENS + 1
        whole = np.repeat(np.arange(len(doc)), parts)
        nth = np.arange(len(whole)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = np.maximum(place[whole], (place[whole] // SEQUENCE_TOKENS + nth) * SEQUENCE_TOKENS)
        end = np.minimum(place[whole] + (high - low)[whole], (begin // SEQUENCE_TOKENS + 1) * SEQUENCE_TOKENS)
        return doc[whole], (low - start[doc])[whole] + begin - place[whole], end - begin, begin


_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _cut(robin: RoundRobin, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            queue, begin, tokens = (batch[c].to_numpy() for c in ("queue", "begin", "tokens"))
            doc, start, length, place = robin.pieces(queue, begin, tokens)
            ids, offsets = words.text_buffers(batch["ids"])
            view = memoryview(np.ascontiguousarray(ids))
            low = offsets[doc] + 4 * start
            spans = list(zip(low.tolist(), (low + 4 * length).tolist(), strict=True))
            columns = [
                batch["doc_id"].take(pa.array(doc)),
                pa.array(start),
                pa.array(length),
                pa.array([zlib.crc32(view[a:b]) for a, b in spans], pa.int64()),
                pa.array(tokens[doc]),
                pa.array(place // SEQUENCE_TOKENS),
                pa.array(place % SEQUENCE_TOKENS),
            ]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                columns.append(pa.array([bytes(view[a:b]) for a, b in spans], pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def pack(docs: DataFrame, tokenizer: str, mixture: dict[str, float] | None = None, with_ids: bool = False) -> DataFrame:
    """Pieces of documents, placed without gaps in sequences of 2048 tokens.

    ``mixture`` gives sources their weights; others, and all without it, weigh
    what they hold, so that all sources last to the end.  Only the last sequence
    is shorter.  A null or blank text is just its end id; documents without a
    source share a queue.  With ``with_ids``, the column ``ids`` holds each piece's
    tokens.  Only ``doc_id``, ``text`` and ``source`` are read; an empty table
    gives no pieces.
    """
    ready = stored(tokenized(docs, tokenizer), "tokenized")
    lots = ready.groupBy("source", "lot").agg(F.sum("tokens").alias("tokens"))
    totals = lots.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    own = [r.source for r in totals.orderBy(F.desc("tokens"), "source").limit(OWN_QUEUES).collect()]
    weighted = sorted((mixture or {}).keys() - own)
    if weighted:
        own += [r.source for r in totals.where(F.col("source").isin(weighted)).orderBy("source").collect()]
    spark = docs.sparkSession
    named = spark.createDataFrame([(s, i) for i, s in enumerate(own)], "source string, number int")
    shared = (F.pmod(F.xxhash64("source"), F.lit(SHARED_QUEUES)) + len(own)).cast("int")
    queues = totals.join(named, "source", "left").select("source", "tokens", F.coalesce("number", shared).alias("number"))
    # Queues are at most OWN_QUEUES + SHARED_QUEUES and the sources that the mixture names, whatever the number of sources.
    sizes = {r.number: r.tokens for r in queues.groupBy("number").agg(F.sum("tokens").alias("tokens")).collect()}
    if not sizes:
        return spark.createDataFrame([], _PIECE + ", ids binary" * with_ids)
    numbers = sorted(sizes)
    weight = {i: (mixture or {}).get(s) for i, s in enumerate(own)}
    total = sum(sizes.values())
    weights = [sizes[n] / total if weight.get(n) is None else weight[n] for n in numbers]
    robin = RoundRobin([sizes[n] for n in numbers], weights)
    position = spark.createDataFrame([(n, i) for i, n in enumerate(numbers)], "number int, queue long")
    earlier = F.sum("tokens").over(Window.partitionBy("queue").orderBy("source", "lot")) - F.col("tokens")
    bases = (
        lots.join(queues.drop("tokens"), "source").join(position, "number").select("source", "lot", "queue", earlier.alias("base"))
    )
    return (
        ready.join(bases, ["source", "lot"])
        .select("doc_id", "queue", (F.col("base") + F.col("ahead")).alias("begin"), "tokens", "ids")
        .mapInArrow(_cut(robin, with_ids), _PIECE + ", ids binary" * with_ids)
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the tokens of each sequence, from pieces with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda all_, part: F.concat(all_, part["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences, in the proportions that the corpus has."""
    return pack(read_source(spark, sf_dir, "documents"), tokenizer_path())

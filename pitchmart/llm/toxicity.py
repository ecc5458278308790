"""Toxicity of documents by a learned lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: words, and word beginnings, that
stand in many toxic texts and in few others.  Its terms form a trie.  A word of a
text is looked up by running a Levenshtein automaton for one edit through the
trie, so ``idi0t`` and ``stupd`` are found beside the terms themselves.

How much a term counts depends on the words around it: within quotation marks or
after a verb of saying, it is reported rather than used.  What these contexts
are worth is fitted, with everything else, on the labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchmart.sources import read_source

# Labelled documents that are chosen to fit a model on at most, and their characters.
TRAINING_DOCUMENTS, TRAINING_CHARACTERS = 6_000, 30_000_000
THRESHOLD = 0.7
TERMS = 2000
# Letters that a word beginning needs to be a term by itself, and that a word needs to be read with an edit.
STEM_LETTERS, FUZZY_LETTERS = (4, 8), 5
# Weight from which a whole word is also found when it is misspelled.
FUZZY_WEIGHT = 4.0
CONTEXT_WORDS = 4
_END = ""
_WORD = re.compile(r"[^\W_]+(?:[@$*!][^\W_]+)*")
_QUOTES = "\"'“”„«»‘’"
_REPORTS = frozenset("called calls quote quoted said saying says term word wrote".split())


def words_in_context(text: str | None) -> Iterator[tuple[str, bool]]:
    """Words of a text in small letters, and whether each is reported rather than used."""
    recent: list[str] = []
    text = text or ""
    for match in _WORD.finditer(text):
        word = match.group().lower()
        before, after = text[max(0, match.start() - 1) : match.start()], text[match.end() : match.end() + 1]
        quoted = bool(before and after) and before in _QUOTES and after in _QUOTES
        yield word, quoted or not _REPORTS.isdisjoint(recent)
        recent = [*recent[1 - CONTEXT_WORDS :], word]


def beginnings(word: str) -> Iterator[str]:
    """The whole word, marked by its end, and its beginnings that may be terms."""
    yield word + "$"
    for n in range(STEM_LETTERS[0], min(STEM_LETTERS[1], len(word) - 1) + 1):
        yield word[:n]


def learn_terms(texts: list[str | None], toxic: list[int]) -> dict[str, float]:
    """Terms and their weights: how much likelier a toxic text is to hold them, as a logarithm."""
    marked = [({w for w, reported in words_in_context(t) if not reported}, y) for t, y in zip(texts, toxic, strict=True)]
    positive = sum(y for _, y in marked)
    seen: Counter[str] = Counter()
    for found, y in marked:
        if y:
            seen.update({b for w in found for b in beginnings(w)})
    least = max(3, positive // 50)
    usable = {b for b, n in seen.items() if n >= least}
    other: Counter[str] = Counter()
    for found, y in marked:
        if not y:
            other.update(usable.intersection(b for w in found for b in beginnings(w)))
    negative = len(marked) - positive
    weight = {
        b: np.log((seen[b] + 0.5) / (positive + 1)) - np.log((other[b] + 0.5) / (negative + 1))
        for b in usable
        if seen[b] * (negative + 1) > 4 * (other[b] + 0.5) * (positive + 1)
    }
    kept: dict[str, float] = {}
    # The most telling terms first; one that an earlier, shorter term covers adds nothing.
    for b in sorted(weight, key=lambda b: (-seen[b] * weight[b], len(b), b))[:TERMS]:
        telling = b[-1] == "$" and weight[b] >= FUZZY_WEIGHT
        if telling or not any(b[:n] in kept for n in range(STEM_LETTERS[0], len(b))):
            kept[b] = float(weight[b])
    return kept


class Lexicon:
    """Terms in a trie; ``find`` gives a word's weight and whether it was misspelled."""

    def __init__(self, terms: dict[str, float]) -> None:
        self.trie, self.whole = {}, {}
        for term, weight in terms.items():
            for trie in (self.trie, self.whole) if term[-1] == "$" and weight >= FUZZY_WEIGHT else (self.trie,):
                node = trie
                for letter in term:
                    node = node.setdefault(letter, {})
                node[_END] = weight
        self.known: dict[str, tuple[float, bool]] = {}

    def find(self, word: str) -> tuple[float, bool]:
        if word not in self.known:
            if len(self.known) > 500_000:
                self.known.clear()
            exact = self._exact(word + "$")
            self.known[word] = (exact, False) if exact or len(word) < FUZZY_LETTERS else (self._near(word), True)
        return self.known[word]

    def _exact(self, word: str) -> float:
        node, best = self.trie, 0.0
        for letter in word:
            node = node.get(letter)
            if node is None:
                break
            best = max(best, node.get(_END, 0.0))
        return best

    def _near(self, word: str) -> float:
        """Largest weight of a telling whole word one edit away.

        The automaton's states are (letters read, edits left); the trie is only
        walked where a state is alive.  The first letter is taken as right.
        """
        start = self.whole.get(word[0])
        best, n, todo = 0.0, len(word), [(start, 1, 1)] if start else []
        while todo:
            node, at, edits = todo.pop()
            if at >= n - edits:
                end = node.get("$")
                if end and (at == n or edits):
                    best = max(best, end.get(_END, 0.0))
            if at < n and (same := node.get(word[at])):
                todo.append((same, at + 1, edits))
            if edits:
                if at < n:
                    todo.append((node, at + 1, 0))  # a letter too many
                for letter, after in node.items():
                    if letter not in (_END, "$"):
                        todo.append((after, at, 0))  # a letter left out
                        if at < n and letter != word[at]:
                            todo.append((after, at + 1, 0))  # a wrong letter
        return best


FEATURES = 7


def features(text: str | None, lexicon: Lexicon) -> list[float]:
    """What the terms of a text say, apart for plain, misspelled and reported ones."""
    plain = fuzzy = quoted = most = 0.0
    hits, found = 0, _WORD.findall((text or "").lower())
    count = len(found)
    # Most texts hold no term, so their words need no context.
    for word, reported in words_in_context(text) if any(lexicon.find(w)[0] for w in set(found)) else ():
        weight, edited = lexicon.find(word)
        if weight:
            if reported:
                quoted += weight
                continue
            hits += 1
            if edited:
                fuzzy += weight
            else:
                plain += weight
                most = max(most, weight)
    density = plain / np.sqrt(count + 10)
    return [np.log1p(plain), np.log1p(fuzzy), np.log1p(quoted), most, density, np.log1p(hits), np.log1p(count)]


def fit_logistic(rows: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method; the last one is the constant."""
    x = np.hstack([rows, np.ones((len(rows), 1))])
    ridge = np.array([1.0] * rows.shape[1] + [1e-2])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.logaddexp(0, z).sum() - z @ toxic + (ridge * w * w).sum() / 2)

    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - toxic) + ridge * weights)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-6:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass
class ToxicityModel:
    terms: dict[str, float]
    weights: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (1 or 0) of labelled documents.

    All rows are gathered, so they must be few: ``for_training`` chooses them.
    The terms are learned from one half and the context weights from the other,
    so that these see terms as new texts hold them; then the terms are learned
    again from all.  Without both toxic and other documents, all scores are those
    of an empty lexicon.
    """
    usable = labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select("text", F.col("toxic").cast("int").alias("toxic"))
    rows = sorted(usable.collect())
    texts, toxic = [r.text for r in rows], [r.toxic for r in rows]
    if len(set(toxic)) < 2:
        return ToxicityModel({}, np.array([0.0] * FEATURES + [-2.0 if not sum(toxic) else 2.0]))
    halves = [learn_terms(texts[i::2], toxic[i::2]) for i in (0, 1)]
    seen = [Lexicon(h) for h in halves[::-1]]
    x = np.array([features(t, seen[i % 2]) for i, t in enumerate(texts)])
    return ToxicityModel(learn_terms(texts, toxic), fit_logistic(x, np.array(toxic, dtype=float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that the text is toxic.

    Only ``text`` is read, the whole of it; a null text scores as an empty one.
    A column already named ``score`` is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model.terms)
        for batch in batches:
            rows = np.array([features(t.as_py(), lexicon) for t in batch["text"]]).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(rows))], names=[*batch.schema.names, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def for_training(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents to fit a model on, none of them held out for judging it.

    They are about 6,000 with together 30 million characters at most, chosen by a
    hash of their ids.  Only ids and lengths are shuffled to choose them; the texts
    stay where they are read.
    """
    lengths = docs.where(~held_out() & F.col("text").isNotNull()).select("doc_id", F.length("text").alias("characters"))
    usable = lengths.join(labels.where("toxic IS NOT NULL").select("doc_id", "toxic"), "doc_id")
    n, characters = usable.agg(F.count("*"), F.coalesce(F.sum("characters"), F.lit(0))).first()
    part = min(1.0, TRAINING_DOCUMENTS / max(n, 1), TRAINING_CHARACTERS / max(characters, 1))
    ticket = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    chosen = usable.where(ticket < int(part * (1 << 30)) + 1).select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def held_out():
    """A third of all ids, by a checksum, which no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that a third of them is held out from."""
    docs = read_source(spark, sf_dir, "documents")
    model = fit(for_training(docs, read_source(spark, sf_dir, "labels")))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )

"""Licence notices and licence expressions in documents.

One Aho-Corasick automaton finds all notice phrases and identifier tags in a
single pass over the words of a text.  The expression after a tag, such as
``(MIT OR GPL-2.0-only) AND CC-BY-4.0``, is put into postfix order by the
shunting-yard method and then evaluated to how freely the text may be reused.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchmart.sources import read_source

from . import wordarrays as words

# Phrases whose places are counted, and the label of each.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further notices, with the label that they add.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "all rights reserved": "reserved",
}
TAG = "spdx license identifier"
# How freely a text under each kind of licence may be reused, from 0 to 1.
FREEDOM = {
    "0bsd": 1.0, "apache": 0.9, "bsd": 0.9, "cc-by": 0.8, "cc0": 1.0, "isc": 0.9, "mit": 0.9, "unlicense": 1.0,
    "wtfpl": 1.0, "zlib": 0.9, "epl": 0.5, "lgpl": 0.5, "mpl": 0.5, "agpl": 0.1, "gpl": 0.2, "reserved": 0.0,
}
# An exception (``WITH``) takes away this part of what a licence forbids.
EXCEPTION_RELIEF = 0.5

_BINDING = {"or": 1, "and": 2, "with": 3}
_PART = re.compile(r"[()]|[a-z0-9.+:-]+")
# Identifiers of licences not listed above have a version, and those of exceptions and local licences a fixed part.
_IDENTIFIER = re.compile(r"[a-z].*-v?[0-9]|.+-exception|licenseref-.")
_WHITE = re.compile(rb"[ \t]*:?[ \t]*")


def family(identifier: str) -> str:
    """Kind of licence that an identifier such as ``gpl-2.0-or-later`` belongs to."""
    known = [k for k in FREEDOM if identifier == k or identifier.startswith(k + "-")]
    return max(known, key=len, default=identifier)


def names_license(part: str) -> bool:
    """Whether a word can be the identifier of a licence or exception, and not just prose."""
    return family(part) in FREEDOM or _IDENTIFIER.match(part) is not None


def postfix(expression: str) -> list[str]:
    """Parts of a licence expression in postfix order; empty where it isn't well formed.

    It ends before the first part that cannot follow, so text after an
    expression does no harm: ``MIT and see the notice file`` is just ``MIT``.
    """
    out, waiting, operand_next, depth = [], [], True, 0
    for part in _PART.findall(expression.lower()):
        part = part.rstrip(".:")
        operator = part in _BINDING
        if operand_next == (operator or part == ")") or part == ")" and not depth:
            break
        if part == "(":
            waiting.append(part)
            depth += 1
        elif part == ")":
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
            depth -= 1
        elif operator:
            while waiting and _BINDING.get(waiting[-1], 0) >= _BINDING[part]:
                out.append(waiting.pop())
            waiting.append(part)
            operand_next = True
        elif not names_license(part):
            if waiting and waiting[-1] in _BINDING:
                waiting.pop()
                operand_next = False
            break
        else:
            out.append(part)
            operand_next = False
    return [] if operand_next or depth else out + waiting[::-1]


def evaluate(parts: list[str]) -> tuple[float, set[str]]:
    """Freedom that a postfix expression gives, and the kinds of licence in it.

    Of alternatives the freest counts, of licences that hold together the
    strictest.  Unknown identifiers give no freedom.
    """
    stack: list[tuple[float, set[str]]] = []
    for part in parts:
        if part not in _BINDING:
            stack.append((FREEDOM.get(family(part), 0.0), {family(part)}))
            continue
        (b, right), (a, left) = stack.pop(), stack.pop()
        if part == "with":
            stack.append((a + (1 - a) * EXCEPTION_RELIEF, left))
        else:
            stack.append(((max if part == "or" else min)(a, b), left | right))
    return stack[0]


@cache
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *NOTICE_PHRASES, TAG]:
        found.add_word(phrase, phrase)
    found.make_automaton()
    return found


def _word_line(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> tuple[str, np.ndarray]:
    """All words with one blank after each, or a line end after a text's last, and where each starts."""
    length = ends - starts
    place = np.cumsum(length + 1) - length
    line = np.full(place[-1] + length[-1] + 1 if len(place) else 1, ord(" "), dtype=np.uint8)
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    line[np.repeat(place, length) + within] = data[np.repeat(starts, length) + within]
    last = before[1:][np.diff(before) > 0] - 1
    line[(place + length)[last]] = ord("\n")
    return line.tobytes().decode("latin-1"), place


def _expression_after(raw: bytes, at: int, end: int) -> str:
    """Text from ``at`` to the end of its line, without the colon of the tag."""
    at = _WHITE.match(raw, at, end).end()
    stop = raw.find(b"\n", at, end)
    return raw[at : end if stop < 0 else stop].decode("utf-8", "replace")


_RESULT = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double, freedom double"
)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _RESULT.split(", ")]
    for batch in batches:
        for first, end, data, bounds in words.blocks(batch["text"]):
            data = words.lower_ascii(data)
            starts, ends, before = words.word_spans(data, bounds, words.ALPHANUMERIC)
            line, place = _word_line(data, starts, ends, before)
            found: dict[int, list[tuple[int, str]]] = {}
            for stop, phrase in _automaton().iter(line):
                at = stop - len(phrase) + 1
                if line[at - 1] in " \n" and line[stop + 1] in " \n":
                    word = int(np.searchsorted(place, at))
                    text = int(np.searchsorted(before, word, side="right")) - 1
                    found.setdefault(text, []).append((word, phrase))
            n = end - first
            columns = {
                "n_words": np.diff(before).tolist(), "n_base": [0] * n, "first_word": [None] * n, "last_word": [None] * n,
                "base_labels": [""] * n, "labels": [""] * n, "score": [0.0] * n, "freedom": [None] * n,
            }
            raw = data.tobytes() if found else b""
            for text, hits in found.items():
                base = [word - int(before[text]) for word, phrase in hits if phrase in BASE_PHRASES]
                base_labels = {BASE_PHRASES[phrase] for _, phrase in hits if phrase in BASE_PHRASES}
                labels = base_labels | {NOTICE_PHRASES[phrase] for _, phrase in hits if phrase in NOTICE_PHRASES}
                freedom, evidence = [FREEDOM[label] for label in labels], len(hits)
                for word, phrase in hits:
                    if phrase == TAG:
                        parts = postfix(_expression_after(raw, int(ends[word + 2]), int(bounds[text + 1])))
                        if parts:
                            free, kinds = evaluate(parts)
                            labels, evidence = labels | kinds, evidence + 2
                            freedom.append(free)
                columns["n_base"][text] = len(base)
                if base:
                    columns["first_word"][text], columns["last_word"][text] = min(base), max(base)
                columns["base_labels"][text] = ",".join(sorted(base_labels))
                columns["labels"][text] = ",".join(sorted(labels))
                columns["score"][text] = 1 - 0.5**evidence if labels else 0.0
                columns["freedom"][text] = min(freedom, default=None)
            kinds = {"base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(), "freedom": pa.float64()}
            arrays = [pa.array(v, kinds.get(k, pa.int64())) for k, v in columns.items()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, n), *arrays], names=names)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of each document.

    ``n_base`` counts the places of the three base phrases, ``first_word`` and
    ``last_word`` are the first words of the first and last one, ``labels`` holds
    all kinds of licence found, ``score`` grows with the evidence for a licence,
    and ``freedom`` says how freely the strictest notice lets the text be reused
    (null without one).  Words are runs of letters, digits and characters
    outside ASCII; case and punctuation make no difference.  Null texts count as
    empty.  Only ``doc_id`` and ``text`` are read.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan, _RESULT)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return scan_licenses(read_source(spark, sf_dir, "documents"))

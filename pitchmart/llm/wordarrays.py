"""Words and word shingles of many texts at once, as numpy arrays.

Every function works on the bytes of an Arrow string column, so a task
tokenizes and hashes its texts without a Python loop over words.  Word
patterns that only name ASCII characters can be matched on UTF-8 bytes,
because the bytes of all other characters are 0x80 or above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text that are tokenized together.  Working memory is about 60 times
# this; a longer single text is handled alone, whole.
BLOCK_BYTES = 1 << 20

_RNG = np.random.default_rng(20240323)
_BYTE_CODES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def byte_class(separators: str) -> np.ndarray:
    """Table of 256 flags: True for bytes that belong to words.

    ``separators`` holds the ASCII characters that end a word.
    """
    table = np.ones(256, dtype=bool)
    table[list(separators.encode("ascii"))] = False
    return table


# Words between blanks: space, tab, line feed, vertical tab, form feed, carriage return.
BLANK_SEPARATED = byte_class(" \t\n\v\f\r")
# Words of digits, letters and all characters outside ASCII.
ALPHANUMERIC = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and ``len + 1`` offsets of a string column; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    item = np.int64 if wide else np.int32
    bounds = np.frombuffer(offsets, dtype=item)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into row ranges of about ``size`` bytes.

    Yields ``(first_row, end_row, bytes, offsets)``, with offsets from 0.
    """
    data, bounds = text_buffers(column)
    row, rows = 0, len(bounds) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1)
        yield row, end, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z made a-z; all others stay."""
    return _LOWER[data]


def word_spans(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of words before each text.

    Words never cross from one text into the next.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = table[data]
    rises = inside[1:] & ~inside[:-1]
    falls = inside[:-1] & ~inside[1:]
    # A text boundary inside a run of word bytes ends one word and starts the next.
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    cut = inner[inside[inner] & inside[inner + 1]]
    rises[cut] = True
    falls[cut] = True
    starts, ends = np.flatnonzero(rises), np.flatnonzero(falls)
    return starts, ends, np.searchsorted(starts, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.forward = self.backward = np.zeros(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n <= BLOCK_BYTES + 1:
            if len(self.forward) < n:
                self.forward = _powers(_BASE, BLOCK_BYTES + 1)
                self.backward = _powers(_BASE_INVERSE, BLOCK_BYTES + 1)
            return self.forward[:n], self.backward[:n]
        return _powers(_BASE, n), _powers(_BASE_INVERSE, n)


_POWERS = _PowerTable()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range; equal ranges have equal hashes.

    A running sum of byte codes times powers of an odd base gives the hash of
    every range from two look-ups.
    """
    forward, backward = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * forward[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * backward[starts])


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``width`` consecutive words of each text.

    ``first`` holds the number of words before each text.  Returns the hashes
    and the number of shingles before each text.  A text with fewer words has
    one shingle, of all its words; a text without words has none.
    """
    counts = np.diff(first)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    before = np.zeros(len(n) + 1, dtype=np.int64)
    np.cumsum(n, out=before[1:])
    out = np.zeros(before[-1], dtype=np.uint64)
    if not len(out):
        return out, before
    rolled = np.zeros(len(words), dtype=np.uint64)
    for k in range(min(width, len(words))):
        rolled[: len(words) - k] = rolled[: len(words) - k] * _WORD_BASE + words[k:]
    where = np.arange(before[-1]) - np.repeat(before[:-1] - first[:-1], n)
    out = rolled[where]
    for text in np.flatnonzero((counts > 0) & (counts < width)):
        value = np.uint64(0)
        for w in words[first[text] : first[text + 1]]:
            value = np.uint64((int(value) * int(_WORD_BASE) + int(w)) & 0xFFFFFFFFFFFFFFFF)
        out[before[text]] = value ^ np.uint64(counts[text])
    return mix(out), before


def sorted_sets(values: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text in ascending order, and how many lie before each text."""
    text = np.repeat(np.arange(len(before) - 1), np.diff(before))
    order = np.argsort(values)
    # Texts are few per block, so the second, stable sort is a radix sort.
    small = text.astype(np.uint16) if len(before) <= 1 << 16 else text
    order = order[np.argsort(small[order], kind="stable")]
    values, text = values[order], text[order]
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[keep], np.searchsorted(text[keep], np.arange(len(before)))

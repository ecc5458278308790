"""Fingerprints of documents: the smallest hashes of their word shingles.

Two fingerprints tell how much their texts have in common, how much of one lies
in the other, and how many distinct shingles a text has.  Fingerprints of parts
merge into the fingerprint of the whole, so those of a large collection can be
made file by file.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from .wordarrays import BLANK_SEPARATED, blocks, lower_ascii, shingle_hashes, sorted_sets, span_hashes, word_spans

SHINGLE_WORDS = 5
# Hashes kept: estimates are off by about 1 / sqrt(HASHES), 0.09 at most.
HASHES = 128
HASH_BITS = 48


def smallest_hashes(texts: pa.Array, size: int) -> pa.ListArray:
    """The ``size`` smallest distinct shingle hashes of each text, in ascending order."""
    counts, values = [], []
    for _, _, data, bounds in blocks(texts):
        data = lower_ascii(data)
        starts, ends, first = word_spans(data, bounds, BLANK_SEPARATED)
        hashes, before = shingle_hashes(span_hashes(data, starts, ends), first, SHINGLE_WORDS)
        hashes, before = sorted_sets(hashes >> np.uint64(64 - HASH_BITS), before)
        found = np.diff(before)
        place = np.arange(len(hashes)) - np.repeat(before[:-1], found)
        values.append(hashes[place < size])
        counts.append(np.minimum(found, size))
    bounds = np.cumsum(np.concatenate([[0], *counts]), dtype=np.int32)
    return pa.ListArray.from_arrays(bounds, np.concatenate([np.zeros(0, np.uint64), *values]).astype(np.int64))


def fingerprinted(docs: DataFrame, columns: dict[str, str], size: int = HASHES) -> DataFrame:
    """``docs`` with a fingerprint for each text column that ``columns`` maps to a new name.

    A fingerprint is an ascending array of at most ``size`` hashes.  Words lie
    between blanks and A-Z count as a-z; a shingle is five words, or all words of
    a shorter text.  Null texts, and those without words, have an empty
    fingerprint; equal texts have equal ones.  A column that has one of the new
    names already is replaced.
    """
    others = [c for c in docs.columns if c not in columns.values()]
    schema = docs.select(*others).schema
    for name in columns.values():
        schema = schema.add(name, ArrayType(LongType()))

    def apply(batches):
        for batch in batches:
            found = [smallest_hashes(batch[c], size) for c in columns]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in others], *found], names=schema.names)

    return docs.mapInArrow(apply, schema)


def _of_both(a: Column, b: Column, size: int) -> Column:
    """The smallest hashes of two texts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: str, b: str, size: int = HASHES) -> Column:
    """Shared shingles as a share of all shingles of two texts; 1 for two texts without words."""
    both = _of_both(F.col(a), F.col(b), size)
    shared = F.size(F.array_intersect(both, F.array_intersect(F.col(a), F.col(b))))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def distinct_shingles(a: str | Column, size: int = HASHES) -> Column:
    """Number of distinct shingles, exact below ``size``."""
    a = F.col(a) if isinstance(a, str) else a
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) * 2.0**HASH_BITS / F.element_at(a, size))


def containment(a: str, b: str, size: int = HASHES) -> Column:
    """Share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` has none."""
    shared = resemblance(a, b, size) * distinct_shingles(_of_both(F.col(a), F.col(b), size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def merged(parts: DataFrame, keys: Sequence[str], fingerprint: str = "fingerprint", size: int = HASHES) -> DataFrame:
    """One fingerprint for each group: that of all its texts together.

    Hashes are made distinct and cut to the smallest within each task before
    they are shuffled, so a group may hold any number of parts.  Groups whose
    texts have no words get an empty fingerprint; a null key is a group.
    """
    hashes = parts.select(*keys, F.explode_outer(fingerprint).alias("_hash")).distinct()
    order = Window.partitionBy(*keys).orderBy(F.col("_hash").asc_nulls_last())
    least = hashes.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= size)
    return least.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(fingerprint))


def as_text(fingerprint: str) -> Column:
    """A fingerprint in Base64, six bytes for each hash."""
    digits = F.transform(fingerprint, lambda x: F.lpad(F.hex(x), HASH_BITS // 4, "0"))
    return F.base64(F.unhex(F.array_join(digits, "")))

"""Write modes as pure functions ``(current, batch) -> next``.

Each returns the next table contents as a lazy DataFrame; persisting it is a
separate step (see :mod:`pitchmart.operators.catalog`).  Everything is
expressed with joins, windows and unions so that Catalyst plans the shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchmart.functions import iso_instant
from pitchmart.operators.cleanse import align_schema


def _tie_break(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    """Every item column, descending: equal rows tie, different rows never do."""
    return [
        F.col(f"`{f.name}`").desc_nulls_last()
        for f in df.schema.fields
        if f.name not in exclude and not f.name.startswith("_") and not isinstance(f.dataType, T.MapType)
    ]


def newest_per_key(
    df: DataFrame,
    key: str | Sequence[str] = "id",
    updated: str = "updatedAt",
    batch: str | None = None,
) -> DataFrame:
    """Keep one row per key: the newest version.

    Versions rank by ``batch`` (a later landing batch wins, when given), then by
    ``updated`` read as an ISO-8601 instant (NULL or unreadable is oldest), then
    by the remaining columns, descending, so exact repeats collapse and a tie of
    different rows resolves the same way in every job that uses this rule.  ``row_number() = 1`` lets Spark apply
    a partial per-partition limit before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = []
    if batch is not None:
        order.append(F.col(batch).desc_nulls_last())
    order.append(iso_instant(updated).desc_nulls_last())
    order.extend(_tie_break(df, exclude=keys + ([batch] if batch else [])))
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


# Bits of the map that marks keys: 16 MB, whatever the size of the table.
MARK_BITS = 27


def marked_apart(df: DataFrame, key: str, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose key is surely not among those hashed in ``hashes`` (column ``_hash``), and all others.

    The hashes (``xxhash64`` of the key) are marked in a bitmap of fixed size, against
    which the rows are then held without a shuffle.  A key that shares its bit with a
    marked one is taken for marked too.
    """
    # A bit's number counts from 1, as the bitmap functions do.
    bit = F.shiftrightunsigned(F.xxhash64(key), 64 - MARK_BITS) + 1
    marked = F.shiftrightunsigned("_hash", 64 - MARK_BITS) + 1
    marks = hashes.groupBy(F.bitmap_bucket_number(marked).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(marked)).alias("_marks")
    )
    rows = df.withColumns({"_bucket": F.bitmap_bucket_number(bit), "_bit": F.bitmap_bit_position(bit)})
    rows = rows.join(F.broadcast(marks), "_bucket", "left")
    byte = F.conv(F.hex(F.expr("substring(_marks, int(_bit div 8) + 1, 1)")), 16, 10).cast("int")
    is_marked = F.coalesce(byte.bitwiseAND(F.expr("shiftleft(1, int(_bit % 8))")) != 0, F.lit(False))
    return rows.where(~is_marked).select(*df.columns), rows.where(is_marked).select(*df.columns)


def repeated_apart(df: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Rows that are surely the only ones of their key, and all others.

    Most items land once, and need no shuffle to find their newest version.  Only
    hashes of the keys are shuffled to count them; those that repeat are marked (see
    :func:`marked_apart`), so the second part may hold single rows too, but the first
    never holds two of a key.  ``df`` is read three times and should come from files
    or a cache.
    """
    hashes = df.select(F.xxhash64(key).alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows"))
    return marked_apart(df, key, hashes.where("_rows > 1"))


def matched_rows(df: DataFrame, key: str, others: DataFrame, other_key: str) -> DataFrame:
    """Rows of ``df`` whose key is a value of ``other_key`` in ``others``: a semi join for when most rows match.

    Only 128-bit hashes of the keys are shuffled to find those without a match.  Rows
    that are surely not among them stay where they are; the rest are joined by key.
    Both tables are read several times and should come from files or a cache.
    """

    def hashes(rows: DataFrame, column: str) -> DataFrame:
        return rows.where(F.col(column).isNotNull()).select(
            F.xxhash64(column).alias("_hash"), F.xxhash64(F.lit(0), column).alias("_second")
        )

    missing = hashes(df, key).join(hashes(others, other_key).distinct(), ["_hash", "_second"], "left_anti")
    present, unsure = marked_apart(df.where(F.col(key).isNotNull()), key, missing)
    # The few keys in question are sought first, so that few of the others are shuffled.
    sought = marked_apart(others.select(F.col(other_key).alias(key)), key, missing)[1].distinct()
    return present.unionByName(unsure.join(sought, key, "left_semi"))


def upsert(target: DataFrame, batch: DataFrame, key: str = "id", updated: str = "updatedAt") -> DataFrame:
    """Merge a batch into a keyed table: the batch wins, nothing is deleted.

    A batch row replaces the stored row of its key in every column, NULLs
    included, even when it is older; unseen keys are inserted.  The batch is
    first reduced to one row per key by :func:`newest_per_key`, and conformed
    to the target's columns by :func:`align_schema`.
    """
    incoming = align_schema(newest_per_key(batch, key, updated), target.schema)
    kept = target.join(incoming.select(key), on=key, how="left_anti")
    return kept.unionByName(incoming)


def upsert_partitions(
    target: DataFrame, batch: DataFrame, part: str, part_of: Callable[[DataFrame], Column],
    key: str = "id", updated: str = "updatedAt", single: bool = False,
) -> DataFrame:
    """The next contents of the partitions of ``target`` that a batch touches.

    Same result as :func:`upsert`, restricted to the partitions that hold a
    batch row; every other partition is unchanged and need not be written.
    ``part_of`` computes the partition value of a new key.  A stored key stays in
    its partition whatever its new version says, so no partition loses its last
    row, which an overwrite of the partitions present would leave behind.
    ``single`` says that the batch holds one row per key, so its rows need not be
    gathered and ranked again.
    """
    visible = T.StructType([f for f in target.schema.fields if f.name != part])
    incoming = align_schema(batch if single else newest_per_key(batch, key, updated), visible)
    stored = target.select(key, F.col(part).alias("_stored_part"), F.lit(True).alias("_is_stored"))
    place = F.when(F.col("_is_stored"), F.col("_stored_part")).otherwise(part_of(incoming))
    incoming = incoming.join(stored, key, "left").withColumn(part, place).drop("_stored_part", "_is_stored")
    touched = incoming.select(F.col(part).alias("_touched")).distinct()
    affected = target.join(touched, target[part].eqNullSafe(F.col("_touched")), "left_semi")
    kept = affected.join(incoming.select(key), on=key, how="left_anti")
    return kept.unionByName(incoming.select(*target.columns))


def new_keys(batch: DataFrame, target: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not stored in ``target``.

    A plain left anti join: unlike ``NOT IN``, a NULL key in the target does
    not reject every row, and the join is free to sort-merge at scale.
    """
    keys = [key] if isinstance(key, str) else list(key)
    stored = target.select(*keys)
    return batch.join(stored, on=keys, how="left_anti")


def append_new(target: DataFrame | None, candidates: DataFrame, key: str) -> DataFrame:
    """Insert-only growth: the candidate rows whose key is not stored yet.

    On the first run (no target) every candidate is new.  Later runs never add
    a NULL key and never change a stored row.
    """
    if target is None:
        return candidates
    fresh = candidates.where(F.col(key).isNotNull())
    return new_keys(fresh, target.where(F.col(key).isNotNull()), key)


def current_version(history: DataFrame, valid_to: str = "dbt_valid_to") -> DataFrame:
    """The open version of each key of a type-2 history."""
    return history.where(F.col(valid_to).isNull())


def scd2_apply(
    history: DataFrame,
    snapshots: DataFrame,
    key: str,
    check_cols: Sequence[str],
    at: str,
    make_version: Callable[[DataFrame], DataFrame],
    valid_from: str = "dbt_valid_from",
    valid_to: str = "dbt_valid_to",
) -> DataFrame:
    """Apply one or more snapshot runs to a type-2 history, in time order.

    ``snapshots`` holds ``key``, the ``check_cols`` and the run time ``at``;
    several run times may be present.  Per key and run: no open version gives
    a new open version; an open version that differs NULL-safely in a checked
    column is closed at ``at`` and a new one opens; an equal one is untouched;
    a key absent from a run stays as it is; closed rows never change.

    Because versions only close when a successor opens, the result equals the
    runs applied one after another: within each key, a new version starts at
    every run whose values differ from the previous version.  That is one
    window over each key's runs, so the whole replay is a single shuffle.
    ``make_version`` turns ``(key, check_cols, at)`` rows into full history rows
    (surrogate key and audit columns).
    """
    cols = history.columns
    # One row per key and run; should a run hold different rows for a key,
    # the greatest values win, so reruns agree.
    per_run = Window.partitionBy(key, at).orderBy(*[F.col(c).desc_nulls_last() for c in check_cols])
    runs = (
        snapshots.select(key, at, *check_cols)
        .withColumn("_pick", F.row_number().over(per_run))
        .where("_pick = 1")
        .drop("_pick")
    )
    open_rows = history.where(F.col(valid_to).isNull())
    closed_rows = history.where(F.col(valid_to).isNotNull())

    seq = open_rows.select(
        key, *check_cols, F.col(valid_from).alias(at), F.lit(0).alias("_src"), F.struct(*cols).alias("_row")
    ).unionByName(
        runs.select(key, *check_cols, at, F.lit(1).alias("_src"), F.lit(None).alias("_row")),
        allowMissingColumns=True,
    )
    by_key = Window.partitionBy(key)
    seq = seq.withColumn("_open_from", F.max(F.when(F.col("_src") == 0, F.col(at))).over(by_key))
    # A run that is not later than the open version cannot change it.
    seq = seq.where((F.col("_src") == 0) | F.col("_open_from").isNull() | (F.col(at) > F.col("_open_from")))

    ordered = Window.partitionBy(key).orderBy(F.col(at), F.col("_src"))
    differs = F.lit(False)
    for c in check_cols:
        differs = differs | ~F.lag(F.col(c)).over(ordered).eqNullSafe(F.col(c))
    seq = seq.withColumn("_starts", (F.row_number().over(ordered) == 1) | differs)
    versions = seq.where("_starts").withColumn("_next", F.lead(F.col(at)).over(ordered))

    old_open = versions.where(F.col("_src") == 0).select(
        *[
            (F.col("_next") if c == valid_to else F.col(f"_row.`{c}`")).alias(c)
            for c in cols
        ]
    )
    opened = make_version(versions.where(F.col("_src") == 1).select(key, *check_cols, at, "_next"))
    opened = opened.withColumn(valid_to, F.col("_next")).select(*cols)
    return closed_rows.unionByName(old_open).unionByName(opened)

"""Raw layer: the state of each raw table after its landing batches.

Applying batches one by one in hour order, each upserting by id with the
batch winning, leaves for every id the newest row of the last batch that holds
it.  :func:`keyed_raw_rows` computes exactly that, shuffling only
items that landed more than once, which is how a full history of batches is replayed; :func:`pitchmart.plans.jobs.load_raw`
applies a single new batch to a stored table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchmart.functions import iso_instant, utc_day_label
from pitchmart.operators.catalog import Warehouse, raw_table_name, side_by_side
from pitchmart.operators.cleanse import drop_excluded, mask_email
from pitchmart.operators.incremental import newest_per_key, repeated_apart, upsert_partitions
from pitchmart.operators.places import Places
from pitchmart.sources.tables import BATCH_COLUMN, batches_through, read_source

KEYED_SOURCES = ("games", "situations", "sequences")

RAW = "raw"

# Hidden partition column of keyed raw tables: the UTC day an item was created.
# A stored id stays in its partition, so an upsert only rewrites the days its
# batch touches (mostly recent ones) instead of the whole table.
CREATED_DAY = "_created_day"


def created_day(df: DataFrame) -> Column:
    if "createdAt" not in df.columns:
        return F.lit(None).cast("string")
    return utc_day_label(iso_instant("createdAt"))


def store_keyed_rows(wh: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    """Write ``rows``, one per id, as the whole contents of a keyed raw table."""
    rows = rows.withColumn(CREATED_DAY, created_day(rows))
    if wh.exists(name):
        return wh.rewrite(rows, name)
    return wh.create(rows, name, layer=RAW, partition_by=[CREATED_DAY])


# The column of a raw table that names the item its rows belong to.
PARENT_COLUMNS = {"raw_situations": "gameId", "raw_sequences": "situationId"}


def keep_by_day(wh: Warehouse, name: str) -> None:
    """Partition a keyed raw table by creation day, unless it is already.

    A first build reads its tables whole and leaves them unpartitioned; the first run
    that adds to them arranges them.
    """
    stored = wh.read_all(name)
    if CREATED_DAY not in stored.columns:
        wh.partition(stored.withColumn(CREATED_DAY, created_day(stored)), name, [CREATED_DAY])


def raw_places(wh: Warehouse, name: str, key: str = "id") -> Places:
    """Index of the creation days in which a keyed raw table holds its items."""
    keep_by_day(wh, name)
    parent = PARENT_COLUMNS.get(name)
    return Places(wh, name, CREATED_DAY, key, parent if parent in wh.read(name).columns else None)


def upsert_keyed_rows(wh: Warehouse, name: str, rows: DataFrame, key: str = "id") -> DataFrame:
    """Create or upsert a keyed raw table from a batch, of which the newest row of each id counts."""
    return upsert_single_rows(wh, name, newest_per_key(rows, key), key)


def upsert_single_rows(wh: Warehouse, name: str, rows: DataFrame, key: str = "id") -> DataFrame:
    """Create or upsert a keyed raw table from one row per id, reading and rewriting only the days they touch."""
    if not wh.exists(name):
        return store_keyed_rows(wh, name, rows)
    places = raw_places(wh, name, key)
    rows = wh.staged(rows, f"{name}_batch")
    days = places.locate(rows, key).select("place").union(rows.select(created_day(rows))).distinct()
    days = [r.place for r in days.collect()]
    changed = upsert_partitions(places.partitions(days), rows, CREATED_DAY, created_day, key, single=True)
    wh.replace_partitions(changed, name)
    places.add(places.partitions(days).join(rows.select(key), key, "left_semi"))
    return wh.read(name)


def keyed_raw_rows(landed: DataFrame, key: str = "id") -> DataFrame:
    """Raw table contents after applying every batch in ``landed`` in hour order."""
    once, repeated = repeated_apart(drop_excluded(landed), key)
    return once.unionByName(newest_per_key(repeated, key=key, batch=BATCH_COLUMN)).drop(BATCH_COLUMN)


def users_raw_rows(landed: DataFrame) -> DataFrame:
    """Raw users after full-replace loads: the last extract, e-mail masked.

    Rows are not deduplicated.  The last extract's hour enters as a scalar
    subquery, so the filter is evaluated once and no join is needed.
    """
    last = landed.agg(F.max(BATCH_COLUMN)).scalar()
    return mask_email(drop_excluded(landed.where(F.col(BATCH_COLUMN) == last))).drop(BATCH_COLUMN)


def raw_rows(landed: DataFrame, source_name: str) -> DataFrame:
    if "user" in source_name.lower():
        return users_raw_rows(landed)
    return keyed_raw_rows(landed)


@dataclass
class RawTables:
    users: DataFrame
    games: DataFrame
    situations: DataFrame
    sequences: DataFrame

    @classmethod
    def replayed(cls, spark: SparkSession, root: str, through: str | None = None) -> "RawTables":
        """Raw tables as a replay of the landed batches (optionally up to an hour)."""
        frames = {}
        for name in ("users",) + KEYED_SOURCES:
            landed = read_source(spark, root, name)
            if through is not None:
                landed = batches_through(landed, through)
            frames[name] = raw_rows(landed, name)
        return cls(**frames)

    @classmethod
    def stored(cls, wh: Warehouse) -> "RawTables":
        return cls(**{n: wh.read(raw_table_name(n)) for n in ("users",) + KEYED_SOURCES})

    def store(self, wh: Warehouse) -> "RawTables":
        """Write every table as ``raw_<name>``, tagged ``layer=raw``."""

        def write(name: str) -> DataFrame:
            table, rows = raw_table_name(name), getattr(self, name)
            if name in KEYED_SOURCES and wh.exists(table) and CREATED_DAY in wh.read_all(table).columns:
                return store_keyed_rows(wh, table, rows)
            return wh.rewrite(rows, table, RAW)

        steps = {name: partial(write, name) for name in ("users",) + KEYED_SOURCES}
        return RawTables(**dict(zip(steps, side_by_side(wh.spark, list(steps.values())), strict=True)))


def load_replayed(spark: SparkSession, root: str, source_name: str, label: str) -> DataFrame:
    """Replay one source's batches into a fresh raw table and read it back."""
    wh = Warehouse.fresh(spark, label)
    rows = raw_rows(read_source(spark, root, source_name), source_name)
    if source_name in KEYED_SOURCES:
        return store_keyed_rows(wh, raw_table_name(source_name), rows)
    return wh.create(rows, raw_table_name(source_name), layer=RAW)


def raw_sequences_load(spark: SparkSession, root: str) -> DataFrame:
    """Raw pitch table after every sequences batch, upserted by id in hour order."""
    return load_replayed(spark, root, "sequences", "raw_sequences_load")


def raw_situations_load(spark: SparkSession, root: str) -> DataFrame:
    """Raw plate-appearance table after every situations batch."""
    return load_replayed(spark, root, "situations", "raw_situations_load")


def raw_games_load(spark: SparkSession, root: str) -> DataFrame:
    """Raw games table after every games batch."""
    return load_replayed(spark, root, "games", "raw_games_load")


def raw_users_load(spark: SparkSession, root: str) -> DataFrame:
    """Raw users table: the last full extract, e-mail masked."""
    return load_replayed(spark, root, "users", "raw_users_load")


# ---------------------------------------------------------------------------
# The same results stated as DuckDB SQL, over views named after the source tables.  Each raw
# table keeps, per id, the newest row of the last batch holding it; ties go to
# the greater remaining columns, the rule :func:`newest_per_key` applies.


def newest_rows_sql(table: str, columns: list[str], tie: list[str]) -> str:
    order = ", ".join(
        ["batch_hour DESC", "TRY_CAST(updatedAt AS TIMESTAMPTZ) DESC NULLS LAST"]
        + [f'"{c}" DESC NULLS LAST' for c in tie]
    )
    cols = ", ".join(f'"{c}"' for c in columns)
    return (
        f"SELECT {cols} FROM (SELECT {cols}, row_number() OVER (PARTITION BY id ORDER BY {order}) AS rn "
        f"FROM {table}) WHERE rn = 1"
    )


GAMES_COLUMNS = ["id", "owner", "date", "firstAttackTeam", "secondAttackTeam", "createdAt", "updatedAt"]
SITUATIONS_COLUMNS = [
    "id", "gameId", "owner", "title", "inning", "topOrBottom", "outCounts", "runner", "firstAttackTeamScore",
    "secondAttackTeamScore", "pitcher", "throw", "batter", "bat", "createdAt", "updatedAt",
]
SEQUENCES_COLUMNS = [
    "id", "situationId", "owner", "sequence", "strikes", "balls", "breakingBall", "pitchResult", "speed",
    "pitchXPosition", "pitchYPosition", "createdAt", "updatedAt",
]


def tie_columns(columns: list[str]) -> list[str]:
    return [c for c in columns if c != "id"]


RAW_GAMES_SQL = newest_rows_sql("games", GAMES_COLUMNS, tie_columns(GAMES_COLUMNS))
RAW_SITUATIONS_SQL = newest_rows_sql("situations", SITUATIONS_COLUMNS, tie_columns(SITUATIONS_COLUMNS))
RAW_SEQUENCES_SQL = newest_rows_sql("sequences", SEQUENCES_COLUMNS, tie_columns(SEQUENCES_COLUMNS))
RAW_USERS_SQL = (
    "SELECT owner, CASE WHEN email <> '' THEN sha256(email) ELSE '' END AS email, username, createdAt, updatedAt "
    "FROM users WHERE batch_hour = (SELECT max(batch_hour) FROM users)"
)

# Common table expressions naming the raw tables, for the SQL of later layers.
RAW_TABLES_CTE = (
    f"raw_games AS ({RAW_GAMES_SQL}), raw_situations AS ({RAW_SITUATIONS_SQL}), "
    f"raw_sequences AS ({RAW_SEQUENCES_SQL})"
)

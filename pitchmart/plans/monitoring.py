"""Landing and data-quality monitors over the source tables and raw layer."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from pitchmart.functions import hour_start, iso_instant
from pitchmart.operators.checks import union_all
from pitchmart.plans import build as B
from pitchmart.plans.raw import KEYED_SOURCES, RawTables
from pitchmart.sources.tables import BATCH_COLUMN, ID_COLUMN, SOURCES, read_source

LOOKBACK_SECONDS = 3600


def _late(updated: str = "updatedAt") -> F.Column:
    """Landed more than the lookback after its update, or with no readable time."""
    t = iso_instant(updated)
    cutoff = hour_start(BATCH_COLUMN) - F.expr(f"INTERVAL {LOOKBACK_SECONDS} SECONDS")
    return t.isNull() | (t < cutoff)


def landing_volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct ids and late rows per table and landing hour."""
    frames = []
    for name in SOURCES:
        df = read_source(spark, root, name)
        frames.append(
            df.groupBy(BATCH_COLUMN).agg(
                F.count(F.lit(1)).alias("rows"),
                F.countDistinct(ID_COLUMN[name]).alias("distinct_ids"),
                F.count(F.when(_late(), 1)).alias("late_rows"),
            ).select(F.lit(name).alias("table_name"), BATCH_COLUMN, "rows", "distinct_ids", "late_rows")
        )
    return union_all(frames)


def duplicate_landings(spark: SparkSession, root: str) -> DataFrame:
    """Ids landed more than once within one batch, with how many copies differ."""
    frames = []
    for name in SOURCES:
        df = read_source(spark, root, name)
        idc = ID_COLUMN[name]
        others = [c for c in df.columns if c not in (BATCH_COLUMN, idc)]
        # Exact copies first collapse map-side; the second level counts them.
        copies = df.groupBy(BATCH_COLUMN, idc, *others).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(
            copies.groupBy(BATCH_COLUMN, idc)
            .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where("rows > 1")
            .select(F.lit(name).alias("table_name"), BATCH_COLUMN, F.col(idc).alias("id"), "rows", "distinct_rows")
        )
    return union_all(frames)


def missed_by_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows that an hourly one-hour lookback extract would not see."""
    frames = []
    for name in KEYED_SOURCES:
        df = read_source(spark, root, name).select("id", "updatedAt", BATCH_COLUMN).where(_late())
        lag = F.floor(
            (F.unix_micros(hour_start(BATCH_COLUMN)) - F.unix_micros(iso_instant("updatedAt"))) / F.lit(3600 * 10**6)
        )
        frames.append(
            df.distinct().select(
                F.lit(name).alias("table_name"), "id", "updatedAt", BATCH_COLUMN, lag.cast("bigint").alias("lag_hours")
            )
        )
    return union_all(frames)


def orphan_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw plate appearances without a game and raw pitches without a plate appearance."""
    raw = RawTables.replayed(spark, root)
    sit = raw.situations.join(raw.games.select(F.col("id").alias("gameId")), "gameId", "left_anti").select(
        F.lit("situations").alias("table_name"), "id", F.col("gameId").alias("parent_id")
    )
    seq = raw.sequences.join(raw.situations.select(F.col("id").alias("situationId")), "situationId", "left_anti").select(
        F.lit("sequences").alias("table_name"), "id", F.col("situationId").alias("parent_id")
    )
    return sit.unionByName(seq)


def stale_overwrites(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows where the batch-wins upsert kept an older version than one landed."""
    raw = RawTables.replayed(spark, root)
    frames = []
    for name in KEYED_SOURCES:
        newest = read_source(spark, root, name).groupBy("id").agg(F.max(iso_instant("updatedAt")).alias("newest_at"))
        kept = getattr(raw, name).select("id", iso_instant("updatedAt").alias("kept_at"))
        frames.append(
            kept.join(newest, "id")
            .where(F.col("kept_at") < F.col("newest_at"))
            .select(F.lit(name).alias("table_name"), "id", "kept_at", "newest_at")
        )
    return union_all(frames)


@pandas_udf(StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """NFKC, trimmed, inner white-space runs collapsed to one space, case-folded."""

    def one(s):
        if s is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", s).split()).casefold()

    return names.map(one)


def _variants(dim: DataFrame, role: str, name_col: str) -> DataFrame:
    names = dim.where(F.col("owner").isNotNull() & F.col(name_col).isNotNull()).select(
        "owner", F.col(name_col).alias("_name")
    ).distinct()
    return (
        names.withColumn("normalized_name", normalize_name("_name"))
        .groupBy("owner", "normalized_name")
        .agg(F.sort_array(F.collect_set("_name")).alias("variants"))
        .withColumn("variant_count", F.size("variants").cast("int"))
        .where("variant_count > 1")
        .select(F.lit(role).alias("role"), "owner", "normalized_name", "variants", "variant_count")
    )


def player_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Players split into several dimension rows only by the spelling of their name.

    Only distinct (owner, name) pairs reach the Python normaliser, and the
    variants of one normalised name are a handful of spellings.
    """
    b = B.lazy_build(spark, root)
    return _variants(b.dim_pitcher, "pitcher", "pitcher_name").unionByName(
        _variants(b.dim_batter, "batter", "batter_name")
    )


def owner_email_history(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose e-mail or username changed, flagging returns to an old value.

    Versions group by their (email, username) value, NULL equal to NULL; an
    account reverted when some value is held by both its open and a closed
    version.  Two aggregations, no self-join.
    """
    from pitchmart.plans import warehouse as wm

    h = wm.dim_owner(read_source(spark, root, "users"))
    per_value = h.groupBy("owner_id", "email", "username").agg(
        F.max(F.col("dbt_valid_to").isNull()).alias("_open"),
        F.max(F.col("dbt_valid_to").isNotNull()).alias("_closed"),
        F.count(F.lit(1)).alias("_n"),
        F.min("dbt_valid_from").alias("_first"),
        F.max("dbt_valid_from").alias("_last"),
    )
    return (
        per_value.groupBy("owner_id")
        .agg(
            F.sum("_n").cast("bigint").alias("versions"),
            F.min("_first").alias("first_valid_from"),
            F.max("_last").alias("last_valid_from"),
            F.countDistinct("email").alias("distinct_emails"),
            F.max(F.col("_open") & F.col("_closed")).alias("reverted"),
        )
        .where("versions > 1")
    )


# ---------------------------------------------------------------------------
# The same results stated as DuckDB SQL, over views named after the source tables;
# the tests compare each query with its statement.

_T = "TRY_CAST(updatedAt AS TIMESTAMPTZ)"
_START = "strptime(batch_hour || '+0000', '%Y%m%d_%H%z')"
_LATE = f"({_T} IS NULL OR {_T} < {_START} - INTERVAL 1 HOUR)"

LANDING_VOLUME_BY_HOUR_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, batch_hour, count(*) AS rows, count(DISTINCT {ID_COLUMN[t]}) AS distinct_ids, "
    f"count(*) FILTER (WHERE {_LATE}) AS late_rows FROM {t} GROUP BY batch_hour"
    for t in SOURCES
)
MISSED_BY_LOOKBACK_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS table_name, id, updatedAt, batch_hour, "
    f"CAST(floor((epoch({_START}) - epoch({_T})) / 3600) AS BIGINT) AS lag_hours FROM {t} WHERE {_LATE}"
    for t in KEYED_SOURCES
)
DUPLICATE_LANDINGS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, batch_hour, {ID_COLUMN[t]} AS id, count(*) AS rows, "
    f"count(DISTINCT to_json(t)) AS distinct_rows FROM {t} AS t GROUP BY batch_hour, {ID_COLUMN[t]} "
    "HAVING count(*) > 1"
    for t in SOURCES
)
ORPHAN_REPORT_SQL = B.WAREHOUSE_CTE + (
    "SELECT 'situations' AS table_name, id, gameId AS parent_id FROM raw_situations s "
    "WHERE NOT EXISTS (SELECT 1 FROM raw_games g WHERE g.id = s.gameId) UNION ALL "
    "SELECT 'sequences', id, situationId FROM raw_sequences q "
    "WHERE NOT EXISTS (SELECT 1 FROM raw_situations s WHERE s.id = q.situationId)"
)
STALE_OVERWRITES_SQL = B.WAREHOUSE_CTE + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, k.id, CAST({_T} AS TIMESTAMP) AS kept_at, CAST(n.newest AS TIMESTAMP) AS newest_at "
    f"FROM raw_{t} k JOIN (SELECT id, max({_T}) AS newest FROM {t} GROUP BY id) n ON n.id = k.id "
    f"WHERE {_T} < n.newest"
    for t in KEYED_SOURCES
)
OWNER_EMAIL_HISTORY_SQL = B.WAREHOUSE_CTE + (
    "SELECT owner_id, count(*) AS versions, min(dbt_valid_from) AS first_valid_from, "
    "max(dbt_valid_from) AS last_valid_from, count(DISTINCT email) AS distinct_emails, "
    "coalesce(bool_or(dbt_valid_to IS NULL AND EXISTS (SELECT 1 FROM dim_owner c WHERE c.owner_id = o.owner_id "
    "AND c.dbt_valid_to IS NOT NULL AND c.email IS NOT DISTINCT FROM o.email "
    "AND c.username IS NOT DISTINCT FROM o.username)), false) AS reverted "
    "FROM dim_owner o GROUP BY owner_id HAVING count(*) > 1"
)

"""Queries exercising the ingest operators on the landed tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchmart.functions import format_hour_label, hour_label, parse_hour_label
from pitchmart.operators.catalog import Warehouse, raw_table_name
from pitchmart.operators.checks import union_all
from pitchmart.operators.cleanse import drop_excluded, mask_email
from pitchmart.operators.incremental import append_new, upsert
from pitchmart.plans import warehouse as wm
from pitchmart.plans.build import FIRST_BUILD_AS_OF, STAGING
from pitchmart.plans.raw import RawTables, keyed_raw_rows
from pitchmart.sources.landing import export_hours, read_hours
from pitchmart.sources.tables import BATCH_COLUMN, SOURCES, extract_incremental, read_source


def mask_email_query(spark: SparkSession, root: str) -> DataFrame:
    """Every users row with its e-mail pseudonymised."""
    return mask_email(read_source(spark, root, "users"))


def extract_incremental_query(
    spark: SparkSession, root: str, as_of: datetime = datetime(2024, 7, 1, 12, tzinfo=timezone.utc)
) -> DataFrame:
    """Pitch rows a one-hour lookback extract at ``as_of`` returns."""
    return extract_incremental(read_source(spark, root, "sequences"), as_of, timedelta(hours=1))


def upsert_batch(
    spark: SparkSession, root: str, first: str = "20240801_00", last: str = "20240831_23"
) -> DataFrame:
    """One upsert: a month of pitch batches, taken as one batch, onto the table before it.

    The result is written back over the stored table.
    """
    landed = read_source(spark, root, "sequences")
    wh = Warehouse.fresh(spark, "upsert_batch")
    name = raw_table_name("sequences")
    target = wh.create(keyed_raw_rows(landed.where(F.col(BATCH_COLUMN) < first)), name, layer="raw")
    batch = drop_excluded(landed.where((F.col(BATCH_COLUMN) >= first) & (F.col(BATCH_COLUMN) <= last))).drop(BATCH_COLUMN)
    return wh.rewrite(upsert(target, batch), name)


def append_new_pitchers(spark: SparkSession, root: str, before: str = "20240801_00") -> DataFrame:
    """Pitchers of the final raw tables whose key the dimension built before ``before`` lacks.

    The rows are appended to the stored dimension; the result is the appended rows.
    """
    wh = Warehouse.fresh(spark, "append_new_pitchers")

    def pitchers(raw: RawTables) -> DataFrame:
        return wm.dim_pitcher(wm.pitched_plate_appearances(raw.games, raw.situations, raw.sequences), FIRST_BUILD_AS_OF)

    target = wh.create(pitchers(RawTables.replayed(spark, root, through=_before(before))), "dim_pitcher", layer=STAGING)
    added = append_new(target, pitchers(RawTables.replayed(spark, root)), "pitcher_key")
    added_path = wh.scratch_path("append_new_pitchers")
    added.write.parquet(added_path)
    wh.append(spark.read.parquet(added_path), "dim_pitcher")
    return spark.read.parquet(added_path).select("pitcher_key", "owner", "pitcher_name", "throw", "pitcher_team")


def _before(hour: str) -> str:
    """The last hour label strictly before ``hour``."""
    return format_hour_label(parse_hour_label(hour) - timedelta(hours=1))


def scd2_snapshot_step(spark: SparkSession, root: str, hour: str = "20240701_03") -> DataFrame:
    """Owner history after one snapshot run of the ``hour`` extract, rewritten in place."""
    users = read_source(spark, root, "users")
    wh = Warehouse.fresh(spark, "scd2_snapshot_step")
    history = wh.create(wm.dim_owner(users.where(F.col(BATCH_COLUMN) < hour)), "dim_owner", layer=STAGING)
    current = wm.owner_snapshots(users.where(F.col(BATCH_COLUMN) == hour))
    return wh.rewrite(wm.snapshot_owners(history, current), "dim_owner")


def skip_empty_batches(
    spark: SparkSession, root: str, first: str = "20240701_00", last: str = "20240707_23"
) -> DataFrame:
    """Per source and hour in a range: landed rows, and whether a refresh skips the table.

    The hour grid is generated by Spark from the two bounds; per-hour counts
    come from one aggregation per table with the range pushed to the scan.
    """
    start, stop = parse_hour_label(first), parse_hour_label(last)
    grid = spark.range(int((stop - start).total_seconds() // 3600) + 1).select(
        hour_label(F.timestamp_seconds(F.lit(int(start.timestamp())) + F.col("id") * 3600)).alias(BATCH_COLUMN)
    )
    frames = []
    for name in SOURCES:
        counts = (
            read_source(spark, root, name)
            .where((F.col(BATCH_COLUMN) >= first) & (F.col(BATCH_COLUMN) <= last))
            .groupBy(BATCH_COLUMN)
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        frames.append(
            grid.join(counts, BATCH_COLUMN, "left").select(
                F.lit(name).alias("table_name"), BATCH_COLUMN, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
            )
        )
    return union_all(frames).withColumn("skipped", F.col("rows") == 0)


def export_hourly_json(spark: SparkSession, root: str) -> DataFrame:
    """Export every source as hourly JSON folders and count the records read back."""
    wh = Warehouse.fresh(spark, "export_hourly_json")
    landing = wh.scratch_path("landing")
    frames = []
    for name in SOURCES:
        source = read_source(spark, root, name)
        export_hours(source, landing, name)
        back = read_hours(spark, landing, name, source.schema)
        frames.append(
            back.groupBy(BATCH_COLUMN).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), BATCH_COLUMN, "rows"
            )
        )
    return union_all(frames)



# ---------------------------------------------------------------------------
# The same results stated as DuckDB SQL, over views named after the source tables;
# the tests compare each query with its statement.

MASK_EMAIL_SQL = (
    "SELECT owner, CASE WHEN email <> '' THEN sha256(email) ELSE '' END AS email, username, createdAt, updatedAt, "
    "batch_hour FROM users"
)
EXTRACT_INCREMENTAL_SQL = "SELECT * FROM sequences WHERE updatedAt >= '2024-07-01T11:00:00.000Z'"
SKIP_EMPTY_BATCHES_SQL = (
    "WITH hours AS (SELECT strftime(TIMESTAMP '2024-07-01 00:00:00' + i * INTERVAL 1 HOUR, '%Y%m%d_%H') AS batch_hour "
    "FROM range(168) r(i)) " + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, h.batch_hour, count(x.batch_hour) AS rows, count(x.batch_hour) = 0 AS skipped "
        f"FROM hours h LEFT JOIN {t} x ON x.batch_hour = h.batch_hour GROUP BY h.batch_hour"
        for t in SOURCES
    )
)
EXPORT_HOURLY_JSON_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, batch_hour, count(*) AS rows FROM {t} GROUP BY batch_hour" for t in SOURCES
)


def _upsert_batch_sql(first: str, last: str) -> str:
    from pitchmart.plans.raw import SEQUENCES_COLUMNS, newest_rows_sql, tie_columns

    cols = ", ".join(f'"{c}"' for c in SEQUENCES_COLUMNS)
    order = ", ".join(
        ["TRY_CAST(updatedAt AS TIMESTAMPTZ) DESC NULLS LAST"]
        + [f'"{c}" DESC NULLS LAST' for c in tie_columns(SEQUENCES_COLUMNS)]
    )
    target = newest_rows_sql(f"(SELECT * FROM sequences WHERE batch_hour < '{first}')", SEQUENCES_COLUMNS,
                             tie_columns(SEQUENCES_COLUMNS))
    batch = (
        f"SELECT {cols} FROM (SELECT {cols}, row_number() OVER (PARTITION BY id ORDER BY {order}) AS rn FROM sequences "
        f"WHERE batch_hour >= '{first}' AND batch_hour <= '{last}') WHERE rn = 1"
    )
    return (
        f"WITH t AS ({target}), b AS ({batch}) "
        "SELECT * FROM t WHERE id NOT IN (SELECT id FROM b) UNION ALL SELECT * FROM b"
    )


UPSERT_BATCH_SQL = _upsert_batch_sql("20240801_00", "20240831_23")


def _snapshot_step_sql(hour: str) -> str:
    """The history after runs up to ``hour`` equals the history built from those extracts at once."""
    from pitchmart.plans.build import DIM_OWNER_BODY

    return DIM_OWNER_BODY.replace("FROM users ", f"FROM (SELECT * FROM users WHERE batch_hour <= '{hour}') ")


SCD2_SNAPSHOT_STEP_SQL = _snapshot_step_sql("20240701_03")

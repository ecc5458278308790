"""Load jobs: one batch into a raw table, backfill, hourly refresh, weekly replay.

``load_raw`` is the per-batch loader: read and validate, drop unused nested
columns, mask e-mail, then create the raw table, replace it (accounts), or
upsert into it by id.  Re-applying a batch leaves the table as it was, so a
job that stops part-way can simply run again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchmart.functions import format_hour_label, iso_instant, parse_hour_label
from pitchmart.operators.catalog import Warehouse, raw_table_name, side_by_side
from pitchmart.operators.checks import row_count, union_all
from pitchmart.operators.cleanse import align_schema, drop_excluded, mask_email
from pitchmart.operators.incremental import marked_apart, new_keys, newest_per_key
from pitchmart.operators.places import OWN, PARENT, in_partitions
from pitchmart.plans import seeds as seedmod
from pitchmart.plans import warehouse as wm
from pitchmart.plans.build import STAGING, first_build, lazy_build, stored_build
from pitchmart.plans.raw import (
    CREATED_DAY,
    KEYED_SOURCES,
    RAW,
    RawTables,
    keep_by_day,
    keyed_raw_rows,
    raw_places,
    upsert_keyed_rows,
    upsert_single_rows,
    users_raw_rows,
)
from pitchmart.plans.owners import store_snapshots
from pitchmart.plans.replay import replay
from pitchmart.plans.stored_checks import StoredChecks
from pitchmart.plans.views import publish_events, publish_mart
from pitchmart.sources.landing import export_hour, stage_json_batch
from pitchmart.sources.tables import (
    BATCH_COLUMN,
    SOURCES,
    batches_between,
    batches_through,
    read_source,
    without_batch,
)

REFRESHED_TABLES = [
    "raw_users", "raw_games", "raw_situations", "raw_sequences", "dim_owner", "dim_pitcher", "dim_batter",
    "dim_game_day", "fact_pitching", "mart_pitching",
]

# Dimensions derived from plate appearances, which only ever gain rows.
GROWING_DIMENSIONS = {"dim_pitcher": wm.dim_pitcher, "dim_batter": wm.dim_batter, "dim_game_day": wm.dim_game_day}


def write_mode(source_name: str) -> str:
    """Accounts are full extracts and replace their table; the rest upsert."""
    return "overwrite" if "user" in source_name.lower() else "upsert"


def load_raw(wh: Warehouse, source_name: str, batch: DataFrame, mode: str | None = None, key: str = "id") -> DataFrame | None:
    """Apply one validated landing batch to ``raw_<source_name>``.

    Returns the table after the load, or ``None`` when the batch is empty and
    nothing was written.
    """
    if batch.isEmpty():
        return None
    mode = mode or write_mode(source_name)
    clean = mask_email(drop_excluded(without_batch(batch)))
    name = raw_table_name(source_name)
    if mode != "overwrite":
        return upsert_keyed_rows(wh, name, clean, key)
    if not wh.exists(name):
        return wh.create(clean, name, layer=RAW)
    return wh.rewrite(align_schema(clean, wh.read(name).schema), name)


def load_landed_file(
    wh: Warehouse, source_name: str, path: str, schema=None, multi_line: bool = True
) -> DataFrame | None:
    """Read one landed JSON batch (refusing it if corrupt) and load it."""
    staged = wh.scratch_path(f"landed_{uuid.uuid4().hex[:12]}")
    return load_raw(wh, source_name, stage_json_batch(wh.spark, path, staged, schema=schema, multi_line=multi_line))


# ---------------------------------------------------------------------------
# Backfill


def full_extract(landed: DataFrame, source_name: str, hour: str) -> DataFrame:
    """What a full scan of the operational table returned at ``hour``."""
    upto = batches_through(landed, hour)
    if write_mode(source_name) == "overwrite":
        last = upto.agg(F.max(BATCH_COLUMN)).scalar()
        return without_batch(upto.where(F.col(BATCH_COLUMN) == last))
    return newest_per_key(drop_excluded(upto), "id", batch=BATCH_COLUMN).drop(BATCH_COLUMN)


def land(wh: Warehouse, extract: DataFrame, landing: str, source_name: str, hour: str) -> DataFrame:
    """Export an extract as the JSON batch of ``hour`` and stage what landed, refusing corrupt records."""
    path = export_hour(extract, landing, source_name, hour)
    staged = wh.scratch_path(f"landed_{uuid.uuid4().hex[:12]}")
    return stage_json_batch(wh.spark, path, staged, schema=extract.schema, multi_line=False)


def backfill(spark: SparkSession, root: str, hour: str, landing: str, wh: Warehouse) -> dict[str, DataFrame]:
    """Export the full extract of every source at ``hour`` and load it into new raw tables."""
    out = {}
    for name in SOURCES:
        landed = read_source(spark, root, name)
        extract = full_extract(landed, name, hour)
        loaded = load_raw(wh, name, land(wh, extract, landing, name, hour))
        if loaded is not None:
            out[name] = loaded
    return out


def raw_backfill(spark: SparkSession, root: str, hour: str = "20240701_00") -> DataFrame:
    """Full load of all four sources as of ``hour``; one row per stored id."""
    wh = Warehouse.fresh(spark, "raw_backfill")
    tables = backfill(spark, root, hour, wh.scratch_path("landing"), wh)
    frames = []
    for name, df in tables.items():
        idc = "owner" if name == "users" else "id"
        frames.append(
            df.groupBy(F.col(idc).alias("id")).agg(
                F.max("updatedAt").alias("updatedAt"), F.count(F.lit(1)).alias("stored_rows")
            ).select(F.lit(name).alias("table_name"), "id", "updatedAt", "stored_rows")
        )
    return union_all(frames)


# ---------------------------------------------------------------------------
# Hourly refresh


@dataclass
class Changes:
    """What one run of the warehouse did: rows it added, and the days whose pitches it may have changed.

    ``days`` is ``None`` when that may be any day.
    """

    added: dict[str, DataFrame]
    days: list[str | None] | None


def affected_items(wh: Warehouse, landed: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Plate appearances that landed rows bear on (their own, their pitches' or their game's), and their pitches.

    Only the creation days that hold these items or their games are read from the
    raw tables.  Pitches keep their hidden creation day.
    """
    places = {n: raw_places(wh, raw_table_name(n)) for n in KEYED_SOURCES}
    own = [landed[n].select(F.col(c).alias("id")) for n, c in (("situations", "id"), ("sequences", "situationId")) if n in landed]
    near = [(rows, "id", OWN) for rows in own]
    bears = F.lit(False)
    if "games" in landed:
        near.append((landed["games"], "id", PARENT))
    situations = places["situations"].rows_near(*near)
    if own:
        ids = union_all(own).distinct().select("id", F.lit(True).alias("_own"))
        situations, bears = situations.join(ids, "id", "left"), bears | F.col("_own").isNotNull()
    if "games" in landed:
        games = landed["games"].select(F.col("id").alias("gameId"), F.lit(True).alias("_game")).distinct()
        situations, bears = situations.join(games, "gameId", "left"), bears | F.col("_game").isNotNull()
    situations = wh.staged(situations.where(bears).drop("_own", "_game"), "affected")
    pas = wm.plate_appearances(places["games"].rows_near((situations, "gameId", OWN)), situations)
    pitches = places["sequences"].rows_near((situations, "id", PARENT))
    return pas, pitches.join(situations.select(F.col("id").alias("situationId")), "situationId", "left_semi")


def append_rows(
    wh: Warehouse, rows: DataFrame, name: str, added: dict[str, DataFrame], partition_by: list[str] | None = None
) -> None:
    """Append rows to a staging table and note in ``added`` which ones they were."""
    if wh.exists(name):
        added[name] = wh.staged(rows, name)
        wh.append(added[name], name)
    else:
        wh.create(rows, name, STAGING, partition_by)
        added[name] = wh.read_all(name)


def extend_warehouse(wh: Warehouse, as_of: datetime, landed: dict[str, DataFrame]) -> Changes:
    """Extend the stored dimensions and fact at ``as_of`` by what ``landed`` brought.

    The raw tables must hold those rows already.  Seeds are written once; the
    owner history takes each users extract as one snapshot run; the three derived
    dimensions gain rows with unseen keys; the fact gains the pitches not stored
    yet whose plate appearance and game are there, with keys looked up now.  An
    unseen key or pitch can only come from a plate appearance that a landed row
    bears on, so after the first build only those are looked at.  The fact is
    partitioned like the raw pitches, so stored pitches are sought on their days.
    """
    spark = wh.spark
    missing = [name for name in seedmod.SEEDS if not wh.exists(name)]
    side_by_side(spark, [partial(wh.create, seedmod.SEEDS[name](spark), name, STAGING) for name in missing])
    seeds = {name: wh.read(name) for name in seedmod.SEEDS}
    store_snapshots(wh, wm.owner_snapshots(landed["users"]) if "users" in landed else None)
    if not all(wh.exists(raw_table_name(n)) for n in KEYED_SOURCES):
        return Changes({}, [])
    stored = {n: wh.read(n) if wh.exists(n) else None for n in GROWING_DIMENSIONS}
    first = not wh.exists("fact_pitching")
    if first:
        for n in KEYED_SOURCES:
            keep_by_day(wh, raw_table_name(n))
        games, situations, sequences = (wh.read_all(raw_table_name(n)) for n in KEYED_SOURCES)
        pas = wm.plate_appearances(games, situations)
    elif landed.keys() & set(KEYED_SOURCES):
        pas, sequences = affected_items(wh, landed)
        sequences = wh.staged(sequences, "pitches")
    else:
        return Changes({}, [])
    pas = pas.join(sequences.select(F.col("situationId").alias("situation_id")).distinct(), "situation_id", "left_semi")
    pas, added = wh.staged(pas, "plate_appearances"), {}
    side_by_side(spark, [
        partial(append_rows, wh, make(pas, as_of, stored[name]), name, added) for name, make in GROWING_DIMENSIONS.items()
    ])
    dims = wm.Dimensions.with_seeds(spark, *(wh.read(n) for n in GROWING_DIMENSIONS), wh.read("dim_owner"), seeds)
    pitches, days = wm.pitch_rows(sequences, CREATED_DAY), None
    if not first:
        fact = wh.read_all("fact_pitching")
        touched = sequences.select(CREATED_DAY)
        if "sequences" in landed:
            # A corrected pitch may have left its plate appearance for one that is not there.
            touched = touched.union(raw_places(wh, "raw_sequences").locate(landed["sequences"], "id").select("place"))
        days = [r[0] for r in touched.distinct().collect()]
        if CREATED_DAY in fact.columns:
            fact = in_partitions(fact, CREATED_DAY, days)
        pitches = new_keys(pitches, fact.select(F.col("pitching_id").alias("id")), "id")
    append_rows(wh, wm.fact_rows(pitches, pas, dims, as_of, CREATED_DAY), "fact_pitching", added, [CREATED_DAY])
    if first:
        publish_events(wh)
        publish_mart(wh)
    return Changes(added, days)


def apply_landings(wh: Warehouse, landed: dict[str, DataFrame], as_of: datetime) -> Changes:
    """One run of the warehouse: load landed rows (with ``batch_hour``) of any sources, then extend it.

    Sources without landings are left out of ``landed``; their raw tables stay as
    they are.  Applying the same landings again changes no stored row.
    """

    def load(name: str, rows: DataFrame) -> None:
        if name in KEYED_SOURCES:
            upsert_single_rows(wh, raw_table_name(name), keyed_raw_rows(rows))
        else:
            wh.rewrite(users_raw_rows(rows), raw_table_name(name), layer=RAW)

    side_by_side(wh.spark, [partial(load, name, rows) for name, rows in landed.items()])
    return extend_warehouse(wh, as_of, landed)


def refresh(
    spark: SparkSession, root: str, wh: Warehouse, landing: str, after: str | None, hour: str
) -> tuple[dict[str, int], Changes]:
    """One scheduled run at ``hour``: take each source's batches since the run at ``after``.

    Each extract is landed as JSON, loaded, and the warehouse extended.  A source
    without new rows is skipped, and stops nothing else.  Returns the rows taken and
    what the run changed.
    """
    taken, landed = {}, {}
    for name in SOURCES:
        extract = batches_between(read_source(spark, root, name), after, hour)
        taken[name] = extract.count()
        if taken[name]:
            landed[name] = land(wh, extract, landing, name, hour)
    return taken, apply_landings(wh, landed, parse_hour_label(hour))


def busy_run_hours(spark: SparkSession, root: str) -> list[str]:
    """The hour before the one with most landed pitches, that hour, the next two, and the last landing."""
    per_hour = read_source(spark, root, "sequences").groupBy(BATCH_COLUMN).count()
    busiest = per_hour.orderBy(F.desc("count"), BATCH_COLUMN).first()
    if busiest is None:
        return []
    around = [format_hour_label(parse_hour_label(busiest[0]) + timedelta(hours=h)) for h in (-1, 0, 1, 2)]
    last = union_all([read_source(spark, root, n).select(BATCH_COLUMN) for n in SOURCES]).agg(F.max(BATCH_COLUMN)).first()[0]
    return around + [last] * (last > around[-1])


def hourly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the hourly job through the busiest hours, and once more after an outage.

    The first run builds the warehouse from everything landed so far; the last
    one catches up on all batches that landed meanwhile.  Returns, per run and
    table, the landed rows taken (raw tables only) and the rows then stored.
    """
    wh = Warehouse.fresh(spark, "hourly_refresh")
    landing = wh.scratch_path("landing")
    after = None
    for hour in busy_run_hours(spark, root):
        taken, _ = refresh(spark, root, wh, landing, after, hour)
        counts = [
            row_count(wh.read(t)).select(
                F.lit(hour).alias("run_hour"), F.lit(t).alias("table_name"),
                F.lit(taken.get(t.removeprefix("raw_"))).cast("bigint").alias("landed_rows"),
                F.col("rows").alias("stored_rows"),
            )
            for t in REFRESHED_TABLES if wh.exists(t)
        ]
        wh.append(union_all(counts), "refresh_log")
        after = hour
    if after is None:
        return spark.createDataFrame([], "run_hour string, table_name string, landed_rows bigint, stored_rows bigint")
    return wh.read("refresh_log")


def refresh_checks(spark: SparkSession, root: str) -> DataFrame:
    """Run the hourly job through the same hours, with the nine data checks after every run."""
    wh = Warehouse.fresh(spark, "refresh_checks")
    landing, after = wh.scratch_path("landing"), None
    checks = StoredChecks(wh)
    for hour in busy_run_hours(spark, root):
        _, changes = refresh(spark, root, wh, landing, after, hour)
        checks.after_run(hour, changes.added, changes.days)
        after = hour
    return checks.results()


# ---------------------------------------------------------------------------
# Weekly replay of the warehouse


def run_hours(spark: SparkSession, root: str, final_hour: str = "20241201_00") -> list[str]:
    """Run times: every users extract hour, then ``final_hour``."""
    users = read_source(spark, root, "users").select(BATCH_COLUMN).distinct()
    hours = sorted(r[0] for r in users.collect())
    return hours + [final_hour]


def replay_runs(spark: SparkSession, root: str, wh: Warehouse, hours: list[str]) -> None:
    """Run the warehouse at each hour, one run after another, on what landed since the run before."""
    after = None
    for hour in hours:
        landed = {n: batches_between(read_source(spark, root, n), after, hour) for n in SOURCES}
        apply_landings(wh, {n: rows for n, rows in landed.items() if not rows.isEmpty()}, parse_hour_label(hour))
        after = hour


def weekly_warehouse(spark: SparkSession, root: str, label: str) -> Warehouse:
    """Stored dimensions and fact after runs at each users extract and a final run.

    Computed for all runs at once by :func:`pitchmart.plans.replay.replay`;
    :func:`replay_runs` performs them one by one, with the same tables as a result.
    """
    wh = Warehouse.fresh(spark, label)
    replay(spark, root, run_hours(spark, root), wh)
    return wh


def warehouse_incremental_runs(spark: SparkSession, root: str) -> DataFrame:
    """Insert-only fact after the weekly runs, stored with the dimensions it grew with."""
    return weekly_warehouse(spark, root, "warehouse_incremental_runs").read("fact_pitching")


def dimension_growth_runs(spark: SparkSession, root: str) -> DataFrame:
    """When the weekly runs first stored each dimension member, and how many rows hold its key."""
    wh = weekly_warehouse(spark, root, "dimension_growth_runs")
    keys = {"dim_pitcher": ("pitcher_key", "created_at"), "dim_batter": ("batter_key", "created_at"),
            "dim_game_day": ("game_day_key", "created_at"), "dim_owner": ("owner_key", "created_at_snapshot")}
    return union_all([
        wh.read(table).groupBy(F.col(key).cast("string").alias("dimension_key")).agg(
            F.count(F.lit(1)).alias("stored_rows"), F.min(stored_at).alias("first_stored_at")
        ).select(F.lit(table).alias("table_name"), "dimension_key", "stored_rows", "first_stored_at")
        for table, (key, stored_at) in keys.items()
    ])


COMPARED_COLUMNS = wm.FACT_KEYS + ["speed", "pitch_x_position", "pitch_y_position", "title"]


def suspected_drift(stored: DataFrame, rebuilt: DataFrame) -> list[DataFrame]:
    """Both facts without the pitches that surely agree in every compared column.

    Most pitches agree.  Hashes of their ids and values tell which ones may not, and
    only these are left to be joined and compared in full.  Both facts are read twice
    and should come from files.
    """

    def hashes(fact: DataFrame, name: str) -> DataFrame:
        # The hash of a row passes over NULLs, so it is told where they are.
        values = F.xxhash64(*COMPARED_COLUMNS, *[F.col(c).isNull() for c in COMPARED_COLUMNS])
        return fact.select(F.xxhash64("pitching_id").alias("_hash"), values.alias(name))

    differing = hashes(stored, "_a").join(hashes(rebuilt, "_b"), "_hash").where("_a <> _b").select("_hash")
    return [marked_apart(fact, "pitching_id", differing)[1] for fact in (stored, rebuilt)]


def fact_drift(spark: SparkSession, root: str) -> DataFrame:
    """Pitches whose insert-only fact row differs from a rebuild from final raw tables."""
    wh = weekly_warehouse(spark, root, "fact_drift")
    rebuilt = wh.staged(lazy_build(spark, root).fact, "rebuilt_fact")
    a, b = suspected_drift(wh.read("fact_pitching"), rebuilt)
    j = a.alias("a").join(b.alias("b"), "pitching_id")
    names = [F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in COMPARED_COLUMNS]
    changed = F.array_sort(F.array_compact(F.array(*names)))
    return j.select("pitching_id", changed.alias("changed_columns")).where(F.size("changed_columns") > 0)


def repaired_fact(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """The stored fact with the keys and values of a rebuild wherever they differ.

    ``action`` tells what became of each pitch: a row equal to the rebuild, or
    missing from it, is ``kept``; a differing one is ``repaired`` and keeps its
    audit columns; one that only the rebuild has is ``added``.
    """
    a, b = stored.withColumn("_stored", F.lit(True)).alias("a"), rebuilt.withColumn("_rebuilt", F.lit(True)).alias("b")
    differs = F.lit(False)
    for c in COMPARED_COLUMNS:
        differs = differs | ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    action = (
        F.when(F.col("_stored").isNull(), "added").when(F.col("_rebuilt").isNotNull() & differs, "repaired").otherwise("kept")
    )
    x = a.join(b, F.col("a.pitching_id") == F.col("b.pitching_id"), "full").withColumn("action", action)
    values = [F.when(F.col("action") == "kept", F.col(f"a.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in COMPARED_COLUMNS]
    audit = [F.when(F.col("action") == "added", F.col(f"b.{c}")).otherwise(F.col(f"a.{c}")).alias(c)
             for c in ("created_at", "created_by")]
    return x.select(F.coalesce("a.pitching_id", "b.pitching_id").alias("pitching_id"), *values, *audit, "action")


def fact_repair(spark: SparkSession, root: str) -> DataFrame:
    """Repair the weekly runs' fact after late corrections, and write it as ``fact_pitching``."""
    wh = weekly_warehouse(spark, root, "fact_repair")
    repaired = repaired_fact(wh.read("fact_pitching"), lazy_build(spark, root).fact)
    report = wh.create(repaired, "fact_repair_report")
    wh.rewrite(report, "fact_pitching")
    return report


# ---------------------------------------------------------------------------
# Restoring items that an old version overwrote


def restored_rows(landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Raw rows, with the newest landed version of each item that a stale batch overwrote.

    An item counts as overwritten when its raw row has a readable ``updatedAt``
    and a landed row has a later one.  Of landed rows with the latest instant, that of
    the last batch is taken.  All other raw rows stay.
    """
    landed = drop_excluded(landed)
    newest = landed.groupBy("id").agg(F.max(iso_instant("updatedAt")).alias("_newest"))
    stale = raw.join(newest, "id").where(iso_instant("updatedAt") < F.col("_newest")).select("id", "_newest")
    # Rows rank by batch once only those of the latest instant are left.
    best = landed.join(stale, "id").where(iso_instant("updatedAt") == F.col("_newest")).drop("_newest")
    best = newest_per_key(best, "id", batch=BATCH_COLUMN).select(*raw.columns)
    return raw.join(stale, "id", "left_anti").unionByName(best)


def restore_overwritten_items(spark: SparkSession, root: str) -> DataFrame:
    """Restore overwritten items in the raw tables, rebuild the warehouse, and mark the pitches this changed."""
    before = Warehouse.fresh(spark, "before_restoring")
    old = stored_build(spark, root, before).fact
    wh = Warehouse.fresh(spark, "restore_overwritten_items")
    stored = RawTables.stored(before)
    rows = {n: restored_rows(read_source(spark, root, n), getattr(stored, n)) for n in KEYED_SOURCES}
    raw = RawTables(users=stored.users, **rows).store(wh)
    fact = first_build(spark, raw, read_source(spark, root, "users"), wh=wh).fact
    differs = F.col("o.pitching_id").isNull()
    for c in COMPARED_COLUMNS:
        differs = differs | ~F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
    joined = fact.alias("n").join(old.alias("o"), F.col("n.pitching_id") == F.col("o.pitching_id"), "left")
    return joined.select("n.pitching_id", *[f"n.{c}" for c in COMPARED_COLUMNS], differs.alias("changed"))


# ---------------------------------------------------------------------------
# Erasure


def erase_owners(wh: Warehouse, departed: DataFrame) -> DataFrame:
    """Delete everything stored for the accounts in ``departed`` (column ``owner``).

    Returns, per account, the rows deleted from each table.  The report and the
    ids of the pitches to delete are written before any table changes.
    """
    run = uuid.uuid4().hex[:6]
    owned = {"games": ("raw_games", "owner"), "situations": ("raw_situations", "owner"),
             "sequences": ("raw_sequences", "owner"), "owner_versions": ("dim_owner", "owner_id"),
             "pitchers": ("dim_pitcher", "owner"), "batters": ("dim_batter", "owner")}
    events = wh.read("raw_pitching_event").select("owner", F.col("id").alias("pitching_id"))
    pitches = wh.staged(events.join(departed, "owner", "left_semi"), "departed_pitches")
    fact_rows = wh.read("fact_pitching").select("pitching_id").join(pitches, "pitching_id")

    found = [wh.read(t).select(F.col(c).alias("owner"), F.lit(n).alias("part")) for n, (t, c) in owned.items()]
    found.append(fact_rows.select("owner", F.lit("fact_rows").alias("part")))
    parts = [*owned, "fact_rows"]
    counts = union_all(found).groupBy("owner").agg(*[F.count_if(F.col("part") == p).alias(p) for p in parts])
    report = departed.join(counts, "owner", "left").fillna(0, parts).select("owner", *parts)
    report = wh.create(report, f"erasure_{run}")

    for table, column in owned.values():
        rows = wh.read_all(table)
        wh.rewrite(rows.join(report.select(F.col("owner").alias(column)), column, "left_anti"), table)
    wh.rewrite(wh.read_all("fact_pitching").join(pitches, "pitching_id", "left_anti"), "fact_pitching")
    return report


def departed_owners(users: DataFrame) -> DataFrame:
    """Accounts found in some extract but not in the last one."""
    last = users.agg(F.max(BATCH_COLUMN)).scalar()
    per_owner = users.groupBy("owner").agg(F.max(BATCH_COLUMN).alias("_seen"))
    return per_owner.where(F.col("_seen") < last).select("owner")


def erase_departed_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse, then erase the accounts that left the app from all its tables."""
    wh = Warehouse.fresh(spark, "erase_departed_accounts")
    stored_build(spark, root, wh)
    return erase_owners(wh, departed_owners(read_source(spark, root, "users")))


# ---------------------------------------------------------------------------
# The same result stated as DuckDB SQL, over views named after the source tables;
# the tests compare the query with it.


def _raw_backfill_sql(hour: str) -> str:
    from pitchmart.plans.raw import GAMES_COLUMNS, SEQUENCES_COLUMNS, SITUATIONS_COLUMNS, newest_rows_sql, tie_columns

    parts = [
        "SELECT 'users' AS table_name, owner AS id, max(updatedAt) AS updatedAt, count(*) AS stored_rows FROM users "
        f"WHERE batch_hour = (SELECT max(batch_hour) FROM users WHERE batch_hour <= '{hour}') GROUP BY owner"
    ]
    for name, cols in (("games", GAMES_COLUMNS), ("situations", SITUATIONS_COLUMNS), ("sequences", SEQUENCES_COLUMNS)):
        upto = f"(SELECT * FROM {name} WHERE batch_hour <= '{hour}')"
        parts.append(
            f"SELECT '{name}' AS table_name, id, updatedAt, CAST(1 AS BIGINT) AS stored_rows FROM ({newest_rows_sql(upto, cols, tie_columns(cols))})"
        )
    return " UNION ALL ".join(parts)


RAW_BACKFILL_SQL = _raw_backfill_sql("20240701_00")

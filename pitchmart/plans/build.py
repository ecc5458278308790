"""First build of the warehouse, and the per-table queries over it.

``first_build`` runs the models in dependency order: seeds, owner history,
the event view, the three derived dimensions, the fact, the mart view, then
the nine data checks.  Each stored table is re-read before the next model
uses it, so later plans start from files instead of repeating upstream work.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchmart.operators.catalog import Warehouse, side_by_side
from pitchmart.operators.checks import check_completeness, check_not_null, check_unique, row_count, union_all
from pitchmart.plans import seeds as seedmod
from pitchmart.plans import warehouse as wm
from pitchmart.plans.raw import RAW_TABLES_CTE, RawTables
from pitchmart.plans.views import publish_events, publish_mart
from pitchmart.sources.tables import read_source

log = logging.getLogger(__name__)

# Time stamped on every audit column of a first build.
FIRST_BUILD_AS_OF = datetime(2024, 11, 16, tzinfo=timezone.utc)

STAGING = "staging"

UNIQUE_CHECKS = [
    ("dim_batter", "batter_key"),
    ("dim_pitcher", "pitcher_key"),
    ("dim_game_day", "game_day_key"),
    ("fact_pitching", "pitching_id"),
]


@dataclass
class Build:
    seeds: dict[str, DataFrame]
    dim_owner: DataFrame
    events: DataFrame
    dim_pitcher: DataFrame
    dim_batter: DataFrame
    dim_game_day: DataFrame
    fact: DataFrame
    mart: DataFrame
    checks: dict[str, DataFrame] = field(default_factory=dict)

    def dims(self, spark: SparkSession) -> wm.Dimensions:
        return wm.Dimensions.with_seeds(
            spark, self.dim_pitcher, self.dim_batter, self.dim_game_day, self.dim_owner, self.seeds
        )

    def tables(self) -> dict[str, DataFrame]:
        out = dict(self.seeds)
        out.update(
            dim_owner=self.dim_owner, raw_pitching_event=self.events, dim_pitcher=self.dim_pitcher,
            dim_batter=self.dim_batter, dim_game_day=self.dim_game_day, fact_pitching=self.fact,
            mart_pitching=self.mart,
        )
        return out


def _keep(wh: Warehouse | None, df: DataFrame, name: str, scratch: Warehouse | None = None) -> DataFrame:
    if wh is not None:
        return wh.rewrite(df, name, layer=STAGING)
    return scratch.staged(df, name) if scratch is not None else df


def first_build(
    spark: SparkSession,
    raw: RawTables,
    users_landed: DataFrame,
    as_of: datetime = FIRST_BUILD_AS_OF,
    wh: Warehouse | None = None,
    scratch: Warehouse | None = None,
) -> Build:
    """Build seeds, dimensions, fact and mart from raw tables.

    With a warehouse, which must hold the raw tables, every table is written
    (tagged ``layer=staging``) and the event relation and the mart are published
    as catalog views; without one the result is a set of lazy DataFrames and the
    mart is planned at plate-appearance grain, without going through the fact.
    Plate appearances with a pitch, which all of these read, are written once to
    ``scratch`` (by default ``wh``), and so are the growing dimensions.  With either,
    the raw tables should be stored, as they are read several times.
    """
    scratch = scratch or wh
    pitched = wm.pitched_plate_appearances(raw.games, raw.situations, raw.sequences, stored=scratch is not None)
    if scratch is not None:
        pitched = scratch.staged(pitched, "pitched")
    # None of these tables reads another, so they are written at the same time.
    models = {name: partial(build, spark) for name, build in seedmod.SEEDS.items()} | {
        "dim_owner": partial(wm.dim_owner, users_landed),
        "dim_pitcher": partial(wm.dim_pitcher, pitched, as_of),
        "dim_batter": partial(wm.dim_batter, pitched, as_of),
        "dim_game_day": partial(wm.dim_game_day, pitched, as_of),
    }
    # Lookups read the growing dimensions several times; seeds are constant.
    made = side_by_side(spark, [
        partial(_keep, wh, model(), name, None if name in seedmod.SEEDS else scratch) for name, model in models.items()
    ])
    tables = dict(zip(models, made, strict=True))
    seeds = {name: tables[name] for name in seedmod.SEEDS}
    owner, pitcher, batter, game_day = (tables[n] for n in ("dim_owner", "dim_pitcher", "dim_batter", "dim_game_day"))
    dims = wm.Dimensions.with_seeds(spark, pitcher, batter, game_day, owner, seeds)
    fact = _keep(wh, wm.fact_pitching(raw.games, raw.situations, raw.sequences, dims, as_of, pas=pitched), "fact_pitching")
    if wh is not None:
        events, mart = publish_events(wh), publish_mart(wh)
    else:
        events = wm.raw_pitching_event(raw.games, raw.situations, raw.sequences)
        mart = wm.mart_from_plate_appearances(raw.sequences, pitched, dims)
    b = Build(seeds, owner, events, pitcher, batter, game_day, fact, mart)
    b.checks = run_checks(b, stored=wh is not None)
    return b


def run_checks(b: Build, stored: bool = False) -> dict[str, DataFrame]:
    frames = {"dim_batter": b.dim_batter, "dim_pitcher": b.dim_pitcher, "dim_game_day": b.dim_game_day,
              "fact_pitching": b.fact}
    unique = union_all([check_unique(frames[t], c, f"{t}.{c}", stored) for t, c in UNIQUE_CHECKS])
    not_null = union_all([check_not_null(frames[t], c, f"{t}.{c}") for t, c in UNIQUE_CHECKS])
    return {"unique": unique, "not_null": not_null, "completeness": check_completeness(b.events, b.mart)}


def lazy_build(spark: SparkSession, root: str) -> Build:
    """First build whose raw tables are stored and whose models stay lazy.

    Storing the raw tables sorts and ranks the landing history once, however
    many models a query then reads, and lets each of them prune its columns.
    """
    scratch = Warehouse.fresh(spark, "raw_history")
    raw = RawTables.replayed(spark, root).store(scratch)
    return first_build(spark, raw, read_source(spark, root, "users"), scratch=scratch)


def stored_build(spark: SparkSession, root: str, wh: Warehouse) -> Build:
    """First build with every table written to ``wh``."""
    raw = RawTables.replayed(spark, root).store(wh)
    return first_build(spark, raw, read_source(spark, root, "users"), wh=wh)


# ---------------------------------------------------------------------------
# Queries


def raw_pitching_event(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per pitch, published as the view ``raw_pitching_event``."""
    raw = RawTables.replayed(spark, root)
    events = wm.raw_pitching_event(raw.games, raw.situations, raw.sequences)
    events.createOrReplaceTempView("raw_pitching_event")
    return spark.table("raw_pitching_event")


def _single_table(spark: SparkSession, root: str, name: str, make) -> DataFrame:
    wh = Warehouse.fresh(spark, name)
    return wh.rewrite(make(RawTables.replayed(spark, root)), name, layer=STAGING)


def dim_pitcher(spark: SparkSession, root: str) -> DataFrame:
    """First build of the pitcher dimension, written as table ``dim_pitcher``."""
    return _single_table(
        spark, root, "dim_pitcher",
        lambda r: wm.dim_pitcher(wm.pitched_plate_appearances(r.games, r.situations, r.sequences), FIRST_BUILD_AS_OF),
    )


def dim_batter(spark: SparkSession, root: str) -> DataFrame:
    """First build of the batter dimension, written as table ``dim_batter``."""
    return _single_table(
        spark, root, "dim_batter",
        lambda r: wm.dim_batter(wm.pitched_plate_appearances(r.games, r.situations, r.sequences), FIRST_BUILD_AS_OF),
    )


def dim_game_day(spark: SparkSession, root: str) -> DataFrame:
    """First build of the game-day dimension, written as table ``dim_game_day``."""
    return _single_table(
        spark, root, "dim_game_day",
        lambda r: wm.dim_game_day(wm.pitched_plate_appearances(r.games, r.situations, r.sequences), FIRST_BUILD_AS_OF),
    )


def dim_owner(spark: SparkSession, root: str) -> DataFrame:
    """Owner history after every users extract, written as table ``dim_owner``."""
    wh = Warehouse.fresh(spark, "dim_owner")
    return wh.rewrite(wm.dim_owner(read_source(spark, root, "users")), "dim_owner", layer=STAGING)


def fact_pitching(spark: SparkSession, root: str) -> DataFrame:
    """First build of the fact, written with its dimensions."""
    return stored_build(spark, root, Warehouse.fresh(spark, "fact_pitching")).fact


def mart_pitching(spark: SparkSession, root: str) -> DataFrame:
    """The denormalised mart over a first build, published as view ``mart_pitching``."""
    return stored_build(spark, root, Warehouse.fresh(spark, "mart_pitching")).mart


def store_checks(wh: Warehouse, b: Build) -> list[str]:
    """Run the nine checks, keep their results as tables, and name those that failed.

    A check fails on a repeated key, on a NULL key, or when the mart keeps too few events.
    """
    unique = wh.rewrite(b.checks["unique"], "check_unique_keys")
    not_null = wh.rewrite(b.checks["not_null"], "check_not_null_keys")
    complete = wh.rewrite(b.checks["completeness"], "check_completeness")
    failed = union_all([
        unique.select(F.concat(F.lit("unique "), "check_name").alias("failed")).distinct(),
        not_null.where("null_rows > 0").select(F.concat(F.lit("not null "), "check_name").alias("failed")),
        complete.where("NOT passed").select(F.lit("completeness mart_pitching").alias("failed")),
    ])
    return sorted(r.failed for r in failed.collect())


def warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end first build; one row per built table with its row count.

    The nine checks run too: their results are kept as tables beside the others,
    and each failed check is reported as a warning.
    """
    wh = Warehouse.fresh(spark, "warehouse_build")
    b = stored_build(spark, root, wh)
    for name in store_checks(wh, b):
        log.warning("data check failed: %s (details in database %s)", name, wh.database)
    # The completeness check has counted the two views, which are joins of the largest tables.
    complete = wh.read("check_completeness")
    counted = {"raw_pitching_event": "event_rows", "mart_pitching": "mart_rows"}
    return union_all([
        (complete.select(F.col(counted[name]).alias("rows")) if name in counted else row_count(t)).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name, t in b.tables().items()
    ])


def published_warehouse(spark: SparkSession, root: str, database: str = "pitchmart") -> DataFrame:
    """Build the whole warehouse under fixed names, and list it as another session sees it.

    Building again replaces the contents of the same database.
    """
    wh = Warehouse(spark, database)
    stored_build(spark, root, wh)
    other = Warehouse(spark.newSession(), database)
    views = {r.viewName for r in other.spark.sql(f"SHOW VIEWS IN `{database}`").collect()}
    names = sorted(r.tableName for r in other.spark.sql(f"SHOW TABLES IN `{database}`").where("NOT isTemporary").collect())
    return union_all([
        row_count(other.read(n)).select(
            F.lit(n).alias("table_name"), F.lit("view" if n in views else "table").alias("kind"),
            F.lit(other.layer_of(n)).alias("layer"), "rows",
        )
        for n in names
    ])


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of the four warehouse keys over a first build."""
    return lazy_build(spark, root).checks["unique"]


def check_not_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the four warehouse keys over a first build."""
    return lazy_build(spark, root).checks["not_null"]


def check_completeness_query(spark: SparkSession, root: str) -> DataFrame:
    """Share of pitch events that reach the mart, against the 80 % floor."""
    return lazy_build(spark, root).checks["completeness"]


def fact_null_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many first-build fact rows lack each of the eleven keys."""
    from pitchmart.operators.checks import null_key_counts

    return null_key_counts(lazy_build(spark, root).fact, wm.FACT_KEYS)


def _seed_table(spark: SparkSession, name: str) -> DataFrame:
    wh = Warehouse.fresh(spark, name)
    return wh.rewrite(seedmod.SEEDS[name](spark), name, layer=STAGING)


def dim_inning(spark: SparkSession, root: str) -> DataFrame:
    """Static inning dimension, written as table ``dim_inning`` (layer=staging)."""
    return _seed_table(spark, "dim_inning")


def dim_out_counts(spark: SparkSession, root: str) -> DataFrame:
    """Static out-count dimension, written as table ``dim_out_counts``."""
    return _seed_table(spark, "dim_out_counts")


def dim_pitching_counts(spark: SparkSession, root: str) -> DataFrame:
    """Static ball-strike count dimension, written as table ``dim_pitching_counts``."""
    return _seed_table(spark, "dim_pitching_counts")


def dim_pitching_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Static pitch-number dimension, written as table ``dim_pitching_numbers``."""
    return _seed_table(spark, "dim_pitching_numbers")


def dim_pitching_results(spark: SparkSession, root: str) -> DataFrame:
    """Static pitch-result dimension, written as table ``dim_pitching_results``."""
    return _seed_table(spark, "dim_pitching_results")


def dim_pitching_types(spark: SparkSession, root: str) -> DataFrame:
    """Static pitch-type dimension, written as table ``dim_pitching_types``."""
    return _seed_table(spark, "dim_pitching_types")


def dim_runners(spark: SparkSession, root: str) -> DataFrame:
    """Static base-runner dimension, written as table ``dim_runners``."""
    return _seed_table(spark, "dim_runners")


# ---------------------------------------------------------------------------
# The same results stated as DuckDB SQL, over views named after the source tables;
# the tests compare each query with its statement.



_INT = "TRY_CAST(trunc({}) AS INTEGER)"
_AS_OF = "TIMESTAMP '2024-11-16 00:00:00'"
_SEED_AT = "TIMESTAMP '2025-05-19 06:42:13.306725'"

EVENTS_SQL_BODY = (
    "SELECT g.owner, s.pitcher, s.throw, g.firstAttackTeam AS first_attack_team, "
    "g.secondAttackTeam AS second_attack_team, "
    "CASE WHEN s.topOrBottom = 'top' THEN g.secondAttackTeam WHEN s.topOrBottom = 'bottom' THEN g.firstAttackTeam "
    "ELSE '' END AS team_for_pitcher, g.date, q.breakingBall AS breaking_ball, s.title, "
    f"{_INT.format('s.inning')} AS inning, s.topOrBottom AS top_or_bottom, {_INT.format('q.strikes')} AS strikes, "
    f"{_INT.format('q.balls')} AS balls, {_INT.format('s.outCounts')} AS out_counts, "
    f"{_INT.format('s.runner')} AS runner, {_INT.format('s.firstAttackTeamScore')} AS first_attack_team_score, "
    f"{_INT.format('s.secondAttackTeamScore')} AS second_attack_team_score, q.pitchResult AS pitch_result, "
    f"{_INT.format('q.sequence')} AS sequence, s.batter, s.bat, "
    "CASE WHEN s.topOrBottom = 'top' THEN g.firstAttackTeam WHEN s.topOrBottom = 'bottom' THEN g.secondAttackTeam "
    f"ELSE '' END AS team_for_batter, {_INT.format('q.speed')} AS speed, "
    f"{_INT.format('q.pitchXPosition')} AS pitch_x_position, {_INT.format('q.pitchYPosition')} AS pitch_y_position, "
    "q.id, q.updatedAt AS updated_at "
    "FROM raw_sequences q JOIN raw_situations s ON s.id = q.situationId JOIN raw_games g ON g.id = s.gameId"
)

_GAME_DAY = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(concat("
    "split_part(date, '-', 1), '-', lpad(split_part(date, '-', 2), 2, '0'), '-', "
    "lpad(split_part(date, '-', 3), 2, '0')) AS DATE) END"
)


def _audit(flag: str, author: str, at: str = _AS_OF) -> str:
    return f"'{flag}' AS is_missing, {at} AS created_at, '{author}' AS created_by, {at} AS updated_at, '{author}' AS updated_by"


def _values(rows: list[tuple], names: list[str]) -> str:
    def lit(v):
        return str(v) if isinstance(v, int) else "'" + str(v).replace("'", "''") + "'"

    body = ", ".join("(" + ", ".join(lit(v) for v in r) + ")" for r in rows)
    return f"SELECT * FROM (VALUES {body}) AS t({', '.join(names)})"


def _seed_sql(rows: list[tuple], names: list[str]) -> str:
    return (
        f"SELECT *, CASE WHEN {names[0]} = 0 THEN 'YES' ELSE 'NO' END AS is_missing, {_SEED_AT} AS created_at, "
        f"'dbt/seeds' AS created_by, {_SEED_AT} AS updated_at, 'dbt/seeds' AS updated_by "
        f"FROM ({_values(rows, names)})"
    )


SEED_SQL = {
    "dim_inning": _seed_sql(
        [(0, 0, "NODATA", "NODATA")]
        + [(2 * n - 1 + i, n, ja, en) for n in seedmod.INNINGS for i, (ja, en) in enumerate(seedmod.HALVES)],
        ["inning_key", "inning", "top_bottom", "top_bottom_english"],
    ),
    "dim_out_counts": _seed_sql([(0, -1)] + [(o + 1, o) for o in seedmod.OUT_COUNTS], ["out_count_key", "out_counts"]),
    "dim_pitching_counts": _seed_sql(
        [(0, -1, -1)] + [(4 * s + b + 1, s, b) for s in seedmod.STRIKES for b in seedmod.BALLS],
        ["count_key", "strikes", "balls"],
    ),
    "dim_pitching_numbers": _seed_sql(
        [(0, 0)] + [(n, n) for n in seedmod.PITCH_NUMBERS], ["pitching_number_key", "pitching_number"]
    ),
    "dim_pitching_results": _seed_sql(
        [seedmod.PITCH_RESULT_SENTINEL] + [(k, ja, k, en) for k, (en, ja) in enumerate(seedmod.PITCH_RESULTS, 1)],
        ["pitching_result_key", "pitching_result_name", "pitching_result_id", "result_english_name"],
    ),
    "dim_pitching_types": _seed_sql(
        [seedmod.PITCH_TYPE_SENTINEL] + [(k, ja, k, en) for k, (en, ja) in enumerate(seedmod.PITCH_TYPES, 1)],
        ["pitching_type_key", "pitching_type_name", "pitching_type_id", "pitching_type_english_name"],
    ),
    "dim_runners": _seed_sql(
        [seedmod.RUNNER_SENTINEL] + [(c + 1, c, label) for c, label in enumerate(seedmod.RUNNER_STATES)],
        ["runner_key", "runner_code", "runner_description"],
    ),
}

DIM_PITCHER_BODY = (
    "SELECT md5(concat_ws('||', owner, pitcher, throw, team_for_pitcher)) AS pitcher_key, owner, "
    f"pitcher AS pitcher_name, throw, team_for_pitcher AS pitcher_team, {_audit('NO', 'dbt/model')} "
    "FROM (SELECT DISTINCT owner, pitcher, throw, team_for_pitcher FROM events)"
)
DIM_BATTER_BODY = (
    "SELECT md5(concat_ws('||', owner, batter, bat, team_for_batter)) AS batter_key, owner, "
    f"batter AS batter_name, bat, team_for_batter AS batter_team, {_audit('NO', 'dbt/model')} "
    "FROM (SELECT DISTINCT owner, batter, bat, team_for_batter FROM events)"
)
DIM_GAME_DAY_BODY = (
    "SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS game_day_key, date, "
    f"CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, {_audit('いいえ', 'dbt/model')} "
    f"FROM (SELECT date, {_GAME_DAY} AS d FROM (SELECT DISTINCT date FROM events))"
)
DIM_OWNER_BODY = (
    "SELECT md5(concat_ws('||', owner_id, email, username)) AS owner_key, owner_id, email, username, "
    "t AS created_at_snapshot, 'dbt/snapshot' AS created_by, t AS updated_at_snapshot, 'dbt/snapshot' AS updated_by, "
    "'NO' AS is_missing, t AS dbt_valid_from, lead(t) OVER (PARTITION BY owner_id ORDER BY t) AS dbt_valid_to "
    "FROM (SELECT *, row_number() OVER w AS rn, lag(email) OVER w AS pe, lag(username) OVER w AS pu "
    "FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY owner_id, t ORDER BY email DESC NULLS LAST, "
    "username DESC NULLS LAST) AS pick FROM (SELECT owner AS owner_id, "
    "CASE WHEN email <> '' THEN sha256(email) ELSE '' END AS email, "
    "username, CAST(strptime(batch_hour, '%Y%m%d_%H') AS TIMESTAMP) AS t FROM users "
    "WHERE coalesce(email, '') <> '' OR coalesce(username, '') <> '')) WHERE pick = 1) "
    "WINDOW w AS (PARTITION BY owner_id ORDER BY t)) "
    "WHERE rn = 1 OR pe IS DISTINCT FROM email OR pu IS DISTINCT FROM username"
)
FACT_BODY = (
    "SELECT e.id AS pitching_id, p.pitcher_key, b.batter_key, o.owner_key, t.pitching_type_key, d.game_day_key, "
    "i.inning_key, c.count_key, oc.out_count_key, r.runner_key, pr.pitching_result_key, n.pitching_number_key, "
    f"e.speed, e.pitch_x_position, e.pitch_y_position, e.title, {_AS_OF} AS created_at, 'dbt/model' AS created_by "
    "FROM events e "
    "LEFT JOIN dim_pitcher p ON e.owner = p.owner AND e.pitcher = p.pitcher_name AND e.team_for_pitcher = p.pitcher_team "
    "AND e.throw IS NOT DISTINCT FROM p.throw "
    "LEFT JOIN dim_batter b ON e.owner = b.owner AND e.batter = b.batter_name AND e.bat = b.bat "
    "AND e.team_for_batter = b.batter_team "
    "LEFT JOIN (SELECT * FROM dim_owner WHERE dbt_valid_to IS NULL) o ON e.owner = o.owner_id "
    "LEFT JOIN dim_pitching_types t ON e.breaking_ball = t.pitching_type_english_name "
    "LEFT JOIN dim_game_day d ON e.date = d.date "
    "LEFT JOIN dim_inning i ON e.inning = i.inning AND e.top_or_bottom = i.top_bottom_english "
    "LEFT JOIN dim_pitching_counts c ON e.strikes = c.strikes AND e.balls = c.balls "
    "LEFT JOIN dim_out_counts oc ON e.out_counts = oc.out_counts "
    "LEFT JOIN dim_runners r ON e.runner = r.runner_code "
    "LEFT JOIN dim_pitching_results pr ON e.pitch_result = pr.result_english_name "
    "LEFT JOIN dim_pitching_numbers n ON e.sequence = n.pitching_number"
)
MART_BODY = (
    "SELECT o.owner_id, o.email, f.title, d.date, d.year, d.month, b.batter_name, b.bat, b.batter_team, "
    "p.pitcher_name, p.throw, p.pitcher_team, n.pitching_number, f.pitch_x_position, f.pitch_y_position, f.speed, "
    "t.pitching_type_name, pr.result_english_name, pr.pitching_result_name, i.inning, i.top_bottom, oc.out_counts, "
    "r.runner_code, r.runner_description FROM fact f "
    "JOIN dim_batter b ON f.batter_key = b.batter_key JOIN dim_pitcher p ON f.pitcher_key = p.pitcher_key "
    "JOIN dim_game_day d ON f.game_day_key = d.game_day_key "
    "JOIN (SELECT owner_key, any_value(owner_id) AS owner_id, any_value(email) AS email FROM dim_owner "
    "GROUP BY owner_key) o ON f.owner_key = o.owner_key "
    "JOIN dim_inning i ON f.inning_key = i.inning_key JOIN dim_out_counts oc ON f.out_count_key = oc.out_count_key "
    "JOIN dim_runners r ON f.runner_key = r.runner_key "
    "JOIN dim_pitching_types t ON f.pitching_type_key = t.pitching_type_key "
    "JOIN dim_pitching_results pr ON f.pitching_result_key = pr.pitching_result_key "
    "JOIN dim_pitching_numbers n ON f.pitching_number_key = n.pitching_number_key"
)

_SEEDS_CTE = ", ".join(f"{name} AS ({sql})" for name, sql in SEED_SQL.items())
WAREHOUSE_CTE = (
    f"WITH {RAW_TABLES_CTE}, events AS ({EVENTS_SQL_BODY}), {_SEEDS_CTE}, dim_pitcher AS ({DIM_PITCHER_BODY}), "
    f"dim_batter AS ({DIM_BATTER_BODY}), dim_game_day AS ({DIM_GAME_DAY_BODY}), dim_owner AS ({DIM_OWNER_BODY}), "
    f"fact AS ({FACT_BODY}), mart AS ({MART_BODY}) "
)

RAW_PITCHING_EVENT_SQL = WAREHOUSE_CTE + "SELECT * FROM events"
DIM_PITCHER_SQL = WAREHOUSE_CTE + "SELECT * FROM dim_pitcher"
DIM_BATTER_SQL = WAREHOUSE_CTE + "SELECT * FROM dim_batter"
DIM_GAME_DAY_SQL = WAREHOUSE_CTE + "SELECT * FROM dim_game_day"
DIM_OWNER_SQL = WAREHOUSE_CTE + "SELECT * FROM dim_owner"
FACT_PITCHING_SQL = WAREHOUSE_CTE + "SELECT * FROM fact"
MART_PITCHING_SQL = WAREHOUSE_CTE + "SELECT * FROM mart"
CHECK_COMPLETENESS_SQL = WAREHOUSE_CTE + (
    "SELECT e.n AS event_rows, m.n AS mart_rows, CASE WHEN e.n = 0 THEN NULL ELSE m.n / e.n END AS ratio, "
    "(e.n = 0 OR m.n / e.n >= 0.8) AS passed FROM (SELECT count(*) AS n FROM events) e, "
    "(SELECT count(*) AS n FROM mart) m"
)
CHECK_UNIQUE_KEYS_SQL = WAREHOUSE_CTE + " UNION ALL ".join(
    f"SELECT '{t}.{c}' AS check_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences FROM "
    f"{'fact' if t == 'fact_pitching' else t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE_CHECKS
)
CHECK_NOT_NULL_KEYS_SQL = WAREHOUSE_CTE + " UNION ALL ".join(
    f"SELECT '{t}.{c}' AS check_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM "
    f"{'fact' if t == 'fact_pitching' else t}"
    for t, c in UNIQUE_CHECKS
)
FACT_NULL_KEY_COUNTS_SQL = WAREHOUSE_CTE + " UNION ALL ".join(
    f"SELECT '{k}' AS key_name, count(*) FILTER (WHERE {k} IS NULL) AS null_rows, "
    f"CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE {k} IS NULL) / count(*) END AS share FROM fact"
    for k in wm.FACT_KEYS
)

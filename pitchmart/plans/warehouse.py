"""The dimensional model: pitch events, dimensions, fact and mart.

Plan shape.  Everything a dimension lookup needs except the pitch-level codes
is an attribute of the plate appearance or its game, so those lookups run at
plate-appearance grain (about a quarter of the pitch rows) and the pitch
table is shuffled once, by ``situationId``, to meet them.  The seven code
dimensions are constant and broadcast; the player, owner and game-day
dimensions grow with the data and are left to the planner (AQE turns them
into broadcasts only when their measured size is under the threshold).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchmart.functions import (
    batting_team,
    date_key,
    fielding_team,
    game_date,
    surrogate_key,
    to_int,
    uuid_bytes,
    uuid_text,
)
from pitchmart.operators.cleanse import identified_users, mask_email, with_audit
from pitchmart.operators.incremental import append_new, current_version, matched_rows, scd2_apply
from pitchmart.functions import hour_start
from pitchmart.plans import seeds as seedmod

MODEL_AUTHOR = "dbt/model"
SNAPSHOT_AUTHOR = "dbt/snapshot"

EVENT_COLUMNS = [
    "owner", "pitcher", "throw", "first_attack_team", "second_attack_team", "team_for_pitcher", "date",
    "breaking_ball", "title", "inning", "top_or_bottom", "strikes", "balls", "out_counts", "runner",
    "first_attack_team_score", "second_attack_team_score", "pitch_result", "sequence", "batter", "bat",
    "team_for_batter", "speed", "pitch_x_position", "pitch_y_position", "id", "updated_at",
]

FACT_KEYS = [
    "pitcher_key", "batter_key", "owner_key", "pitching_type_key", "game_day_key", "inning_key", "count_key",
    "out_count_key", "runner_key", "pitching_result_key", "pitching_number_key",
]

FACT_COLUMNS = ["pitching_id"] + FACT_KEYS + [
    "speed", "pitch_x_position", "pitch_y_position", "title", "created_at", "created_by",
]

MART_COLUMNS = [
    "owner_id", "email", "title", "date", "year", "month", "batter_name", "bat", "batter_team", "pitcher_name",
    "throw", "pitcher_team", "pitching_number", "pitch_x_position", "pitch_y_position", "speed",
    "pitching_type_name", "result_english_name", "pitching_result_name", "inning", "top_bottom", "out_counts",
    "runner_code", "runner_description",
]

OWNER_COLUMNS = [
    "owner_key", "owner_id", "email", "username", "created_at_snapshot", "created_by", "updated_at_snapshot",
    "updated_by", "is_missing", "dbt_valid_from", "dbt_valid_to",
]

SITUATION_LEVEL = [
    "situation_id", "game_id", "owner", "date", "first_attack_team", "second_attack_team", "pitcher", "throw",
    "title", "inning", "top_or_bottom", "out_counts", "runner", "first_attack_team_score",
    "second_attack_team_score", "batter", "bat", "team_for_pitcher", "team_for_batter",
]


# ---------------------------------------------------------------------------
# Events


def plate_appearances(games: DataFrame, situations: DataFrame) -> DataFrame:
    """Plate appearances that have a game, with the game's owner, date and teams.

    Typed as in the event relation, with the fielding and batting team derived
    from the half inning.  One row per raw situation whose game exists.
    """
    g = games.select(
        F.col("id").alias("game_id"),
        F.col("owner"),
        F.col("date"),
        F.col("firstAttackTeam").alias("first_attack_team"),
        F.col("secondAttackTeam").alias("second_attack_team"),
    )
    s = situations.select(
        F.col("id").alias("situation_id"),
        F.col("gameId").alias("game_id"),
        "pitcher",
        "throw",
        "title",
        to_int("inning").alias("inning"),
        F.col("topOrBottom").alias("top_or_bottom"),
        to_int("outCounts").alias("out_counts"),
        to_int("runner").alias("runner"),
        to_int("firstAttackTeamScore").alias("first_attack_team_score"),
        to_int("secondAttackTeamScore").alias("second_attack_team_score"),
        "batter",
        "bat",
    )
    joined = s.join(g, on="game_id", how="inner")
    return joined.select(
        *[c for c in SITUATION_LEVEL if c not in ("team_for_pitcher", "team_for_batter")],
        fielding_team("top_or_bottom", "first_attack_team", "second_attack_team").alias("team_for_pitcher"),
        batting_team("top_or_bottom", "first_attack_team", "second_attack_team").alias("team_for_batter"),
    )


def pitch_rows(sequences: DataFrame, *extra) -> DataFrame:
    """Pitch columns of the event relation, typed, plus the parent situation id."""
    return sequences.select(
        *extra,
        F.col("situationId").alias("situation_id"),
        F.col("breakingBall").alias("breaking_ball"),
        to_int("strikes").alias("strikes"),
        to_int("balls").alias("balls"),
        F.col("pitchResult").alias("pitch_result"),
        to_int("sequence").alias("sequence"),
        to_int("speed").alias("speed"),
        to_int("pitchXPosition").alias("pitch_x_position"),
        to_int("pitchYPosition").alias("pitch_y_position"),
        "id",
        F.col("updatedAt").alias("updated_at"),
    )


def linked_pitches(games: DataFrame, situations: DataFrame, sequences: DataFrame) -> DataFrame:
    """Pitches whose plate appearance and game both exist, with all their context.

    The event relation plus ``situation_id`` and ``game_id``.  The join shuffles
    the pitches by situation id; aggregations by ``situation_id`` downstream
    reuse that partitioning.
    """
    return pitch_rows(sequences).join(plate_appearances(games, situations), on="situation_id", how="inner")


def raw_pitching_event(games: DataFrame, situations: DataFrame, sequences: DataFrame) -> DataFrame:
    """One typed row per pitch: the inner join of games, situations and pitches."""
    return linked_pitches(games, situations, sequences).select(*EVENT_COLUMNS)


def pitched_plate_appearances(
    games: DataFrame, situations: DataFrame, sequences: DataFrame, stored: bool = False
) -> DataFrame:
    """Plate appearances with at least one pitch.

    Only the pitch table's ``situationId`` column is scanned, and it is reduced
    map-side to distinct ids before the shuffle.  Plate appearances meet these ids
    before they take on the columns of their game, so narrower rows are shuffled.
    ``stored`` says that the tables are cheap to read again; then only hashes are.
    """
    if stored:
        return plate_appearances(games, matched_rows(situations, "id", sequences, "situationId"))
    ids = sequences.select(F.col("situationId").alias("id")).distinct()
    return plate_appearances(games, situations.join(ids, on="id", how="left_semi"))


# ---------------------------------------------------------------------------
# Derived dimensions


def pitcher_rows(events: DataFrame) -> DataFrame:
    """Distinct pitchers by owner, name, throwing hand and fielding team."""
    return (
        events.select(
            "owner",
            F.col("pitcher").alias("pitcher_name"),
            "throw",
            F.col("team_for_pitcher").alias("pitcher_team"),
        )
        .distinct()
        .select(surrogate_key("owner", "pitcher_name", "throw", "pitcher_team").alias("pitcher_key"), "*")
    )


def batter_rows(events: DataFrame) -> DataFrame:
    """Distinct batters by owner, name, batting side and batting team."""
    return (
        events.select(
            "owner",
            F.col("batter").alias("batter_name"),
            "bat",
            F.col("team_for_batter").alias("batter_team"),
        )
        .distinct()
        .select(surrogate_key("owner", "batter_name", "bat", "batter_team").alias("batter_key"), "*")
    )


def game_day_rows(events: DataFrame) -> DataFrame:
    """Distinct raw game dates with their yyyyMMdd key, year and month."""
    d = events.select("date").distinct().withColumn("_day", game_date("date"))
    return d.select(
        date_key("_day").alias("game_day_key"),
        "date",
        F.year("_day").alias("year"),
        F.month("_day").alias("month"),
    )


def dim_pitcher(events: DataFrame, as_of: datetime, existing: DataFrame | None = None) -> DataFrame:
    """Pitcher dimension rows to add: all of them on a first build, else new keys."""
    candidates = with_audit(pitcher_rows(events), as_of, MODEL_AUTHOR)
    return append_new(existing, candidates, "pitcher_key")


def dim_batter(events: DataFrame, as_of: datetime, existing: DataFrame | None = None) -> DataFrame:
    candidates = with_audit(batter_rows(events), as_of, MODEL_AUTHOR)
    return append_new(existing, candidates, "batter_key")


def dim_game_day(events: DataFrame, as_of: datetime, existing: DataFrame | None = None) -> DataFrame:
    candidates = with_audit(game_day_rows(events), as_of, MODEL_AUTHOR, missing_flag="いいえ")
    return append_new(existing, candidates, "game_day_key")


# ---------------------------------------------------------------------------
# Owner history


def owner_snapshots(users: DataFrame, at: str = "batch_hour") -> DataFrame:
    """Snapshot input from users extracts: masked, identified, timed by extract.

    ``at`` names the landing-hour column that times each extract.
    """
    masked = identified_users(mask_email(users))
    return masked.select(
        F.col("owner").alias("owner_id"), "email", "username", hour_start(at).alias("snapshot_at")
    )


def owner_version(rows: DataFrame) -> DataFrame:
    """Full history rows for new versions of ``(owner_id, email, username, snapshot_at)``."""
    t = F.col("snapshot_at")
    return rows.select(
        surrogate_key("owner_id", "email", "username").alias("owner_key"),
        "owner_id",
        "email",
        "username",
        t.alias("created_at_snapshot"),
        F.lit(SNAPSHOT_AUTHOR).alias("created_by"),
        t.alias("updated_at_snapshot"),
        F.lit(SNAPSHOT_AUTHOR).alias("updated_by"),
        F.lit("NO").alias("is_missing"),
        t.alias("dbt_valid_from"),
        F.lit(None).cast("timestamp").alias("dbt_valid_to"),
        *[c for c in rows.columns if c.startswith("_")],
    )


def empty_owner_history(spark: SparkSession) -> DataFrame:
    schema = (
        "owner_key string, owner_id string, email string, username string, created_at_snapshot timestamp, "
        "created_by string, updated_at_snapshot timestamp, updated_by string, is_missing string, "
        "dbt_valid_from timestamp, dbt_valid_to timestamp"
    )
    return spark.createDataFrame([], schema)


def snapshot_owners(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Apply snapshot runs of ``owner_snapshots`` to an owner history."""
    return scd2_apply(
        history, snapshots, key="owner_id", check_cols=["email", "username"], at="snapshot_at",
        make_version=owner_version,
    ).select(*OWNER_COLUMNS)


def dim_owner(users: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Type-2 owner history after every extract in ``users``, in extract order."""
    base = history if history is not None else empty_owner_history(users.sparkSession)
    return snapshot_owners(base, owner_snapshots(users))


def distinct_owner_versions(history: DataFrame) -> DataFrame:
    """One history row per ``owner_key``, so a reverted e-mail does not repeat pitches."""
    return history.dropDuplicates(["owner_key"])


# ---------------------------------------------------------------------------
# Fact and mart


@dataclass
class Dimensions:
    pitcher: DataFrame
    batter: DataFrame
    game_day: DataFrame
    owner: DataFrame
    inning: DataFrame
    out_counts: DataFrame
    counts: DataFrame
    numbers: DataFrame
    results: DataFrame
    types: DataFrame
    runners: DataFrame

    @classmethod
    def with_seeds(cls, spark: SparkSession, pitcher, batter, game_day, owner, stored_seeds=None) -> "Dimensions":
        s = stored_seeds or seedmod.all_seeds(spark)
        return cls(
            pitcher=pitcher, batter=batter, game_day=game_day, owner=owner,
            inning=s["dim_inning"], out_counts=s["dim_out_counts"], counts=s["dim_pitching_counts"],
            numbers=s["dim_pitching_numbers"], results=s["dim_pitching_results"], types=s["dim_pitching_types"],
            runners=s["dim_runners"],
        )


def lookup_pitcher(x: DataFrame, dim: DataFrame) -> DataFrame:
    """``pitcher_key`` by owner, name, throwing hand and team; only ``throw`` is NULL-safe."""
    p = dim.select(
        F.col("owner").alias("_p_owner"), F.col("pitcher_name").alias("_p_name"),
        F.col("throw").alias("_p_throw"), F.col("pitcher_team").alias("_p_team"), "pitcher_key",
    )
    cond = (x.owner == p._p_owner) & (x.pitcher == p._p_name) & (x.team_for_pitcher == p._p_team) & x.throw.eqNullSafe(
        p._p_throw
    )
    return x.join(p, cond, "left").drop("_p_owner", "_p_name", "_p_throw", "_p_team")


def lookup_batter(x: DataFrame, dim: DataFrame) -> DataFrame:
    """``batter_key`` by owner, name, batting side and team; a NULL in any of them never matches."""
    b = dim.select(
        F.col("owner").alias("_b_owner"), F.col("batter_name").alias("_b_name"),
        F.col("bat").alias("_b_bat"), F.col("batter_team").alias("_b_team"), "batter_key",
    )
    cond = (x.owner == b._b_owner) & (x.batter == b._b_name) & (x.bat == b._b_bat) & (x.team_for_batter == b._b_team)
    return x.join(b, cond, "left").drop("_b_owner", "_b_name", "_b_bat", "_b_team")


def lookup_owner(x: DataFrame, history: DataFrame) -> DataFrame:
    """``owner_key`` of the owner version open now (not an as-of lookup)."""
    o = current_version(history).select(F.col("owner_id").alias("_o_owner"), "owner_key")
    return x.join(o, x.owner == o._o_owner, "left").drop("_o_owner")


def lookup_game_day(x: DataFrame, dim: DataFrame) -> DataFrame:
    """``game_day_key`` by the raw date text."""
    d = dim.select(F.col("date").alias("_d_date"), "game_day_key")
    return x.join(d, x.date == d._d_date, "left").drop("_d_date")


def lookup_inning(x: DataFrame, dim: DataFrame) -> DataFrame:
    """``inning_key`` by inning and English half label (broadcast seed)."""
    i = dim.select(F.col("inning").alias("_i_inning"), F.col("top_bottom_english").alias("_i_half"), "inning_key")
    return x.join(F.broadcast(i), (x.inning == i._i_inning) & (x.top_or_bottom == i._i_half), "left").drop(
        "_i_inning", "_i_half"
    )


def lookup_outs(x: DataFrame, dim: DataFrame) -> DataFrame:
    """``out_count_key`` by outs (broadcast seed)."""
    o = dim.select(F.col("out_counts").alias("_oc"), "out_count_key")
    return x.join(F.broadcast(o), x.out_counts == o._oc, "left").drop("_oc")


def lookup_runners(x: DataFrame, dim: DataFrame) -> DataFrame:
    """``runner_key`` by base-state code; 8 matches the sentinel (broadcast seed)."""
    r = dim.select(F.col("runner_code").alias("_rc"), "runner_key")
    return x.join(F.broadcast(r), x.runner == r._rc, "left").drop("_rc")


def lookup_pitch_type(x: DataFrame, dim: DataFrame) -> DataFrame:
    """``pitching_type_key`` by the English pitch type code, case-sensitive (broadcast seed)."""
    t = dim.select(F.col("pitching_type_english_name").alias("_t"), "pitching_type_key")
    return x.join(F.broadcast(t), x.breaking_ball == t._t, "left").drop("_t")


def lookup_count(x: DataFrame, dim: DataFrame) -> DataFrame:
    """``count_key`` by strikes and balls (broadcast seed)."""
    c = dim.select(F.col("strikes").alias("_cs"), F.col("balls").alias("_cb"), "count_key")
    return x.join(F.broadcast(c), (x.strikes == c._cs) & (x.balls == c._cb), "left").drop("_cs", "_cb")


def lookup_result(x: DataFrame, dim: DataFrame) -> DataFrame:
    """``pitching_result_key`` by the result code, case-sensitive (broadcast seed)."""
    r = dim.select(F.col("result_english_name").alias("_r"), "pitching_result_key")
    return x.join(F.broadcast(r), x.pitch_result == r._r, "left").drop("_r")


def lookup_pitch_number(x: DataFrame, dim: DataFrame) -> DataFrame:
    """``pitching_number_key`` by the pitch number (broadcast seed)."""
    n = dim.select(F.col("pitching_number").alias("_n"), "pitching_number_key")
    return x.join(F.broadcast(n), x.sequence == n._n, "left").drop("_n")


def situation_keys(pas: DataFrame, dims: Dimensions) -> DataFrame:
    """Dimension keys that depend only on the plate appearance and its game.

    Exact, case-sensitive lookups; a miss leaves the key NULL.  ``throw`` is
    the one NULL-safe comparison; a NULL in any other compared column never
    matches.
    """
    x = lookup_pitcher(pas, dims.pitcher)
    x = lookup_batter(x, dims.batter)
    x = lookup_owner(x, dims.owner)
    x = lookup_game_day(x, dims.game_day)
    x = lookup_inning(x, dims.inning)
    x = lookup_outs(x, dims.out_counts)
    x = lookup_runners(x, dims.runners)
    return x.select(
        "situation_id", "title", "pitcher_key", "batter_key", "owner_key", "game_day_key", "inning_key",
        "out_count_key", "runner_key",
    )


def pitch_keys(pitches: DataFrame, dims: Dimensions) -> DataFrame:
    """Add the keys of the four pitch-level code dimensions (all broadcast)."""
    x = lookup_pitch_type(pitches, dims.types)
    x = lookup_count(x, dims.counts)
    x = lookup_result(x, dims.results)
    return lookup_pitch_number(x, dims.numbers)


def fact_rows(pitches: DataFrame, pas: DataFrame, dims: Dimensions, as_of: datetime, *extra: str) -> DataFrame:
    """Fact rows for ``pitches`` (typed by :func:`pitch_rows`) that have a game.

    ``pas`` are the plate appearances from :func:`plate_appearances`.  One row
    per pitch; the pitch table is shuffled once, to meet its plate appearance.
    Pitch ids that are UUIDs, the widest column, travel as 16 bytes.
    Columns of ``pitches`` named in ``extra`` are kept.
    """
    packed = pitch_keys(pitches, dims).withColumn("_bytes", uuid_bytes("id"))
    packed = packed.withColumn("_is_uuid", F.coalesce(uuid_text("_bytes") == F.col("id"), F.lit(False)))
    packed = packed.withColumns({
        "_bytes": F.when(F.col("_is_uuid"), F.col("_bytes")), "id": F.when(~F.col("_is_uuid"), F.col("id")),
    })
    keyed = packed.drop("_is_uuid").join(situation_keys(pas, dims), on="situation_id", how="inner")
    pitch_id = F.when(F.col("_bytes").isNotNull(), uuid_text("_bytes")).otherwise(F.col("id"))
    out = keyed.select(pitch_id.alias("pitching_id"), *FACT_KEYS, "speed", "pitch_x_position",
                       "pitch_y_position", "title", *extra)
    return with_audit(out, as_of, MODEL_AUTHOR, updates=False).drop("is_missing").select(*FACT_COLUMNS, *extra)


def fact_pitching(
    games: DataFrame,
    situations: DataFrame,
    sequences: DataFrame,
    dims: Dimensions,
    as_of: datetime,
    existing: DataFrame | None = None,
    pas: DataFrame | None = None,
) -> DataFrame:
    """Fact rows to add: every event on a first build, else only unseen pitch ids.

    ``pas`` are the :func:`pitched_plate_appearances`, when they are stored already.
    """
    pitches = pitch_rows(sequences)
    if existing is not None:
        pitches = pitches.join(existing.select(F.col("pitching_id").alias("id")), on="id", how="left_anti")
    return fact_rows(pitches, plate_appearances(games, situations) if pas is None else pas, dims, as_of)


def mart_pitching(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """The fact joined to ten dimensions by surrogate key.

    Inner joins, so a NULL or unmatched key in any of the ten drops the pitch;
    a key held by two dimension rows repeats it.  The ball-strike count is not
    joined.  Owners are first reduced to one row per ``owner_key``.
    """
    b = dims.batter.select("batter_key", "batter_name", "bat", "batter_team")
    p = dims.pitcher.select("pitcher_key", "pitcher_name", "throw", "pitcher_team")
    d = dims.game_day.select("game_day_key", "date", "year", "month")
    o = distinct_owner_versions(dims.owner).select("owner_key", "owner_id", "email")
    inn = dims.inning.select("inning_key", "inning", "top_bottom")
    outs = dims.out_counts.select("out_count_key", "out_counts")
    run = dims.runners.select("runner_key", "runner_code", "runner_description")
    t = dims.types.select("pitching_type_key", "pitching_type_name")
    r = dims.results.select("pitching_result_key", "result_english_name", "pitching_result_name")
    n = dims.numbers.select("pitching_number_key", "pitching_number")

    x = fact.select(*FACT_KEYS, "speed", "pitch_x_position", "pitch_y_position", "title")
    x = x.join(b, "batter_key").join(p, "pitcher_key").join(d, "game_day_key").join(o, "owner_key")
    x = x.join(F.broadcast(inn), "inning_key").join(F.broadcast(outs), "out_count_key")
    x = x.join(F.broadcast(run), "runner_key").join(F.broadcast(t), "pitching_type_key")
    x = x.join(F.broadcast(r), "pitching_result_key").join(F.broadcast(n), "pitching_number_key")
    return x.select(*MART_COLUMNS)


def mart_from_plate_appearances(
    sequences: DataFrame, pas: DataFrame, dims: Dimensions
) -> DataFrame:
    """The first-build mart without materialising the fact first.

    Every dimension the mart joins, except the four pitch-level code tables,
    is keyed by a plate-appearance attribute, so those lookups and joins run
    at plate-appearance grain and the pitch table is shuffled once, to meet
    them.  Gives the same rows as :func:`mart_pitching` over the fact built
    from the same tables and dimensions.
    """
    b = dims.batter.select("batter_key", "batter_name", "bat", "batter_team")
    p = dims.pitcher.select("pitcher_key", "pitcher_name", "throw", "pitcher_team")
    d = dims.game_day.select("game_day_key", "date", "year", "month")
    o = distinct_owner_versions(dims.owner).select("owner_key", "owner_id", "email")
    inn = dims.inning.select("inning_key", "inning", "top_bottom")
    outs = dims.out_counts.select("out_count_key", "out_counts")
    run = dims.runners.select("runner_key", "runner_code", "runner_description")
    t = dims.types.select("pitching_type_key", "pitching_type_name")
    r = dims.results.select("pitching_result_key", "result_english_name", "pitching_result_name")
    n = dims.numbers.select("pitching_number_key", "pitching_number")

    x = situation_keys(pas, dims)
    x = x.join(b, "batter_key").join(p, "pitcher_key").join(d, "game_day_key").join(o, "owner_key")
    x = x.join(F.broadcast(inn), "inning_key").join(F.broadcast(outs), "out_count_key")
    x = x.join(F.broadcast(run), "runner_key").drop(
        "pitcher_key", "batter_key", "owner_key", "game_day_key", "inning_key", "out_count_key", "runner_key"
    )
    pitches = pitch_keys(pitch_rows(sequences), dims).select(
        "situation_id", "pitching_type_key", "pitching_result_key", "pitching_number_key", "speed",
        "pitch_x_position", "pitch_y_position",
    )
    y = pitches.join(F.broadcast(t), "pitching_type_key").join(F.broadcast(r), "pitching_result_key")
    y = y.join(F.broadcast(n), "pitching_number_key")
    return y.join(x, "situation_id").select(*MART_COLUMNS)

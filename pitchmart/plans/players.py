"""Players whom only spelling splits into several dimension rows, made one again."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchmart.operators.catalog import Warehouse
from pitchmart.plans.build import stored_build
from pitchmart.plans.monitoring import normalize_name

PLAYER = ["owner", "name", "hand", "team"]

# For each role: the dimension with its key and columns, and the columns of the events that name the player.
ROLES = {
    "pitcher": ("dim_pitcher", "pitcher_key", ["owner", "pitcher_name", "throw", "pitcher_team"],
                ["owner", "pitcher", "throw", "team_for_pitcher"]),
    "batter": ("dim_batter", "batter_key", ["owner", "batter_name", "bat", "batter_team"],
               ["owner", "batter", "bat", "team_for_batter"]),
}


def _named(rows: DataFrame, columns: list[str], *others: str) -> DataFrame:
    return rows.select(*others, *[F.col(c).alias(n) for c, n in zip(columns, PLAYER, strict=True)])


def _same_player(a: str, b: str):
    """The four values are equal, NULL to NULL."""
    return reduce(and_, [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in PLAYER])


def unified_players(dim: DataFrame, events: DataFrame, role: str) -> DataFrame:
    """``(role, owner, name, hand, team, pitches, own_key, player_key)`` for each row of a player dimension.

    Rows are one player when owner and hand are equal, and name and team are but
    for white space, width, case and Unicode form.  The row with the most pitches
    gives the player's key; on a tie the smallest name does, then team.  A row
    without owner or name stays alone.
    """
    _, key, columns, event_columns = ROLES[role]
    rows = _named(dim, columns, F.col(key).alias("own_key"))
    pitches = _named(events, event_columns).groupBy(*PLAYER).agg(F.count(F.lit(1)).alias("pitches"))
    rows = rows.alias("d").join(pitches.alias("e"), _same_player("d", "e"), "left").select("d.*", F.coalesce("pitches", F.lit(0)).alias("pitches"))
    rows = rows.withColumns({"plain_name": normalize_name("name"), "plain_team": normalize_name("team")})
    alone = F.col("owner").isNull() | F.col("name").isNull()
    player = Window.partitionBy(
        "owner", "hand", alone, *[F.when(alone, F.col(c)).otherwise(F.col(f"plain_{c}")) for c in ("name", "team")]
    ).orderBy(F.desc("pitches"), "name", "team")
    return rows.select(F.lit(role).alias("role"), *PLAYER, "pitches", "own_key", F.first("own_key").over(player).alias("player_key"))


def unify_players(wh: Warehouse) -> DataFrame:
    """Merge the players of a stored warehouse, and give their pitches one key.

    The player dimensions keep one row for each player; the fact keeps all rows.
    Returns every former dimension row with the key of its player.  A second run
    merges nothing.
    """
    events = wh.read("raw_pitching_event")
    found = [unified_players(wh.read(ROLES[role][0]), events, role) for role in ROLES]
    # Written before any table changes.
    report = wh.staged(found[0].unionByName(found[1]), "unified_players")
    fact = wh.read_all("fact_pitching")
    columns = fact.columns
    for role, (table, key, dim_columns, event_columns) in ROLES.items():
        players = report.where(F.col("role") == role)
        # Pitches are found by the player's values: two rows may share a key, but not these.
        moved = players.where(~F.col("own_key").eqNullSafe(F.col("player_key")))
        pitches = _named(events, event_columns, F.col("id").alias("pitching_id"))
        moved = pitches.alias("p").join(moved.alias("m"), _same_player("p", "m")).select("pitching_id", F.col("player_key").alias("_new_key"))
        fact = fact.join(moved, "pitching_id", "left")
        fact = fact.withColumn(key, F.when(F.col(key).isNotNull(), F.coalesce("_new_key", key))).drop("_new_key")
        dim = wh.read(table)
        values = [dim[c].eqNullSafe(players[n]) for c, n in zip(dim_columns, PLAYER, strict=True)]
        survivors = players.where(F.col("own_key").eqNullSafe(F.col("player_key")))
        wh.rewrite(dim.join(survivors, reduce(and_, values), "left_semi"), table)
    wh.rewrite(fact.select(*columns), "fact_pitching")
    return report


def unify_player_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse and merge the players whom only spelling splits."""
    wh = Warehouse.fresh(spark, "unify_player_spellings")
    stored_build(spark, root, wh)
    return unify_players(wh).select("role", *PLAYER, "pitches", "player_key")

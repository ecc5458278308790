"""Warehouse rules on small hand-built tables (all ids, names and e-mails are made up)."""

from pyspark.sql import functions as F

from pitchmart.plans import warehouse as wm
from pitchmart.plans.build import first_build
from pitchmart.plans.raw import RawTables

GAMES = "id string, owner string, date string, firstAttackTeam string, secondAttackTeam string"
SITUATIONS = (
    "id string, gameId string, title string, inning double, topOrBottom string, outCounts double, runner double, "
    "firstAttackTeamScore double, secondAttackTeamScore double, pitcher string, throw string, batter string, bat string"
)
SEQUENCES = (
    "id string, situationId string, sequence double, strikes double, balls double, breakingBall string, "
    "pitchResult string, speed double, pitchXPosition double, pitchYPosition double, updatedAt string"
)
USERS = "owner string, email string, username string, batch_hour string"


def _situation(sid, gid="g1", half="top", runner=0.0, throw="right", bat="left", pitcher="P", batter="B"):
    return (sid, gid, "1回表", 1.0, half, 0.0, runner, 0.0, 0.0, pitcher, throw, batter, bat)


def _pitch(pid, sid, balls=0.0, ball_type="slider", speed=131.75):
    return (pid, sid, 1.0, 0.0, balls, ball_type, "ball", speed, 10.0, 20.0, "2024-07-08T09:00:00.000Z")


def build(spark, games, situations, sequences, users):
    raw = RawTables(
        users=spark.createDataFrame(users, USERS).drop("batch_hour"),
        games=spark.createDataFrame(games, GAMES),
        situations=spark.createDataFrame(situations, SITUATIONS),
        sequences=spark.createDataFrame(sequences, SEQUENCES),
    )
    return first_build(spark, raw, spark.createDataFrame(users, USERS))


def _base_users():
    return [("o1", "a@x", "one", "20240701_03")]


def test_null_throw_matches_but_null_bat_leaves_the_mart(spark):
    b = build(
        spark,
        [("g1", "o1", "2024-07-08", "Home", "Away")],
        [_situation("s1", throw=None), _situation("s2", bat=None)],
        [_pitch("p1", "s1"), _pitch("p2", "s2")],
        _base_users(),
    )
    fact = {r.pitching_id: r for r in b.fact.collect()}
    assert fact["p1"].pitcher_key is not None and fact["p1"].batter_key is not None
    assert fact["p2"].batter_key is None
    assert b.dim_batter.where(F.col("bat").isNull()).count() == 1
    assert b.mart.count() == 1


def test_runner_sentinel_and_out_of_range_codes(spark):
    b = build(
        spark,
        [("g1", "o1", "2024-07-08", "Home", "Away")],
        [_situation("s8", runner=8.0), _situation("s9", runner=9.0)],
        [_pitch("p8", "s8"), _pitch("p9", "s9"), _pitch("p4", "s8", balls=4.0)],
        _base_users(),
    )
    fact = {r.pitching_id: r for r in b.fact.collect()}
    assert fact["p8"].runner_key == 0
    assert fact["p9"].runner_key is None
    assert fact["p4"].count_key is None
    mart_positions = sorted(r.runner_code for r in b.mart.collect())
    assert mart_positions == [8, 8]


def test_unknown_half_gives_empty_teams_and_no_inning(spark):
    b = build(
        spark,
        [("g1", "o1", "2024-07-08", "Home", "Away")],
        [_situation("s1", half="Top"), _situation("s2", half=None)],
        [_pitch("p1", "s1"), _pitch("p2", "s2")],
        _base_users(),
    )
    ev = b.events.collect()
    assert {(r.team_for_pitcher, r.team_for_batter) for r in ev} == {("", "")}
    assert {r.inning_key for r in b.fact.collect()} == {None}
    assert b.mart.count() == 0


def test_two_spellings_of_one_day_share_a_key(spark):
    b = build(
        spark,
        [("g1", "o1", "2024-07-08", "Home", "Away"), ("g2", "o1", "2024-7-8", "Home", "Away")],
        [_situation("s1", gid="g1"), _situation("s2", gid="g2")],
        [_pitch("p1", "s1"), _pitch("p2", "s2")],
        _base_users(),
    )
    keys = sorted((r.date, r.game_day_key) for r in b.dim_game_day.collect())
    assert keys == [("2024-07-08", 20240708), ("2024-7-8", 20240708)]
    assert b.checks["unique"].where("check_name = 'dim_game_day.game_day_key'").count() == 1
    # Each pitch joins both day rows of its key, so the mart repeats them.
    assert b.mart.count() == 4


def test_reverted_email_keeps_one_mart_row_per_pitch(spark):
    users = [
        ("o1", "a@x", "one", "20240701_03"),
        ("o1", "b@x", "one", "20240708_03"),
        ("o1", "a@x", "one", "20240715_03"),
    ]
    b = build(
        spark,
        [("g1", "o1", "2024-07-08", "Home", "Away")],
        [_situation("s1")],
        [_pitch("p1", "s1")],
        users,
    )
    assert b.dim_owner.count() == 3
    assert b.mart.count() == 1
    assert b.checks["completeness"].first().passed


def test_pitch_without_parents_vanishes(spark):
    b = build(
        spark,
        [("g1", "o1", "2024-07-08", "Home", "Away")],
        [_situation("s1"), _situation("s2", gid="missing")],
        [_pitch("p1", "s1"), _pitch("p2", "s2"), _pitch("p3", "nowhere")],
        _base_users(),
    )
    assert sorted(r.id for r in b.events.collect()) == ["p1"]
    assert b.fact.count() == 1

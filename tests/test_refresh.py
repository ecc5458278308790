"""Runs of the warehouse on landings that arrive over time."""

from datetime import datetime, timezone

from pitchmart.operators import Warehouse
from pitchmart.plans import build, jobs
from pitchmart.plans.raw import keyed_raw_rows
from pitchmart.sources import read_source

USERS = "owner string, email string, username string, createdAt string, updatedAt string, batch_hour string"
GAMES = ("id string, owner string, date string, firstAttackTeam string, secondAttackTeam string, createdAt string, "
         "updatedAt string, batch_hour string")
SITUATIONS = ("id string, gameId string, owner string, title string, inning double, topOrBottom string, outCounts double, "
              "runner double, firstAttackTeamScore double, secondAttackTeamScore double, pitcher string, throw string, "
              "batter string, bat string, createdAt string, updatedAt string, batch_hour string")
SEQUENCES = ("id string, situationId string, owner string, sequence double, strikes double, balls double, "
             "breakingBall string, pitchResult string, speed double, pitchXPosition double, pitchYPosition double, "
             "createdAt string, updatedAt string, batch_hour string")


# Made-up items of one account.
def user(hour, email="a@example.com", owner="o"):
    return (owner, email, "name", f"2024-07-0{hour}T00:00:00Z", f"2024-07-0{hour}T00:00:00Z", f"2024070{hour}_00")


def game(id, hour, owner="o"):
    return (id, owner, "2024-07-01", "A", "B", f"2024-07-0{hour}T00:00:00Z", f"2024-07-0{hour}T00:00:00Z", f"2024070{hour}_00")


def situation(id, game_id, hour, pitcher="P", owner="o"):
    at = f"2024-07-0{hour}T00:00:00Z"
    return (id, game_id, owner, "t", 1.0, "top", 0.0, 0.0, 0.0, 0.0, pitcher, "left", "Q", "right", at, at, f"2024070{hour}_00")


def pitch(id, situation_id, hour, speed=100.0, owner="o"):
    at = f"2024-07-0{hour}T00:00:00Z"
    return (id, situation_id, owner, 1.0, 0.0, 0.0, "slider", "ball", speed, 1.0, 1.0, at, at, f"2024070{hour}_00")


def apply(wh, day, **landed):
    schemas = {"users": USERS, "games": GAMES, "situations": SITUATIONS, "sequences": SEQUENCES}
    frames = {n: wh.spark.createDataFrame(rows, schemas[n]) for n, rows in landed.items()}
    return jobs.apply_landings(wh, frames, datetime(2024, 7, day, tzinfo=timezone.utc))


def run(wh, day, **landed):
    apply(wh, day, **landed)
    return {r.pitching_id: (r.created_at.day, r.speed) for r in wh.read("fact_pitching").collect()}


def test_a_pitch_enters_the_fact_when_its_last_parent_lands(spark):
    wh = Warehouse.fresh(spark, "test_late_parents")
    fact = run(wh, 1, users=[user(1)], games=[game("g1", 1)], situations=[situation("s1", "g1", 1)],
               sequences=[pitch("p1", "s1", 1), pitch("p2", "s2", 1)])
    assert fact == {"p1": (1, 100)}
    # The plate appearance of p2 lands, but not its game; p1 is corrected, which the fact does not follow.
    assert run(wh, 2, situations=[situation("s2", "g2", 2, "R")], sequences=[pitch("p1", "s1", 2, 90.0)]) == {"p1": (1, 100)}
    assert {r.speed for r in wh.read("raw_sequences").where("id = 'p1'").collect()} == {90.0}
    late = [game("g2", 3)]
    expected = {"p1": (1, 100), "p2": (3, 100)}
    assert run(wh, 3, games=late) == expected
    assert sorted(r.pitcher_name for r in wh.read("dim_pitcher").collect()) == ["P", "R"]
    # Applying the same landings again changes nothing.
    assert run(wh, 4, games=late) == expected
    assert wh.read("dim_pitcher").count() == 2 and wh.read("raw_games").count() == 2
    # The views can be read from another session.
    assert spark.newSession().table(wh.qualified("mart_pitching")).count() == 2


def test_hourly_runs_take_every_landing_once(spark, small):
    rows = jobs.hourly_refresh(spark, small).collect()
    for source in ("users", "games", "situations", "sequences"):
        taken = sum(r.landed_rows for r in rows if r.table_name == f"raw_{source}")
        assert taken == read_source(spark, small, source).count()
    last = max(r.run_hour for r in rows)
    stored = {r.table_name: r.stored_rows for r in rows if r.run_hour == last}
    assert stored["fact_pitching"] == build.raw_pitching_event(spark, small).count()


def test_checks_report_a_repeated_and_a_missing_key(spark):
    wh = Warehouse.fresh(spark, "test_checks")
    run(wh, 1, users=[user(1)], games=[game("g1", 1)], situations=[situation("s1", "g1", 1)], sequences=[pitch("p1", "s1", 1)])
    t = {n: wh.read(n) for n in ("dim_owner", "dim_pitcher", "dim_batter", "dim_game_day", "fact_pitching")}
    repeated = t["dim_pitcher"].unionByName(t["dim_pitcher"])
    missing = t["dim_batter"].selectExpr("CAST(NULL AS STRING) AS batter_key", "owner")
    b = build.Build({}, t["dim_owner"], wh.read("raw_pitching_event"), repeated, missing, t["dim_game_day"],
                    t["fact_pitching"], wh.read("mart_pitching"))
    b.checks = build.run_checks(b)
    assert build.store_checks(wh, b) == ["not null dim_batter.batter_key", "unique dim_pitcher.pitcher_key"]
    assert wh.read("check_unique_keys").count() == 1


def test_repair_follows_the_rebuild_and_keeps_audit_columns(spark):
    wh = Warehouse.fresh(spark, "test_repair")
    run(wh, 1, users=[user(1)], games=[game("g1", 1)], situations=[situation("s1", "g1", 1)],
        sequences=[pitch(p, "s1", 1) for p in ("same", "drifted", "gone")])
    stored = wh.read("fact_pitching")
    rebuilt = stored.where("pitching_id <> 'gone'").selectExpr(
        "* EXCEPT (speed, created_at)", "IF(pitching_id = 'drifted', NULL, speed) AS speed", "timestamp'2024-08-01' AS created_at"
    )
    rebuilt = rebuilt.unionByName(rebuilt.where("pitching_id = 'same'").selectExpr("* EXCEPT (pitching_id)", "'new' AS pitching_id"))
    repaired = jobs.repaired_fact(stored, rebuilt)
    got = {r.pitching_id: (r.action, r.speed, r.created_at.month) for r in repaired.collect()}
    assert got == {"same": ("kept", 100, 7), "drifted": ("repaired", None, 7), "gone": ("kept", 100, 7), "new": ("added", 100, 8)}
    assert {r.action for r in jobs.repaired_fact(repaired.drop("action"), rebuilt).collect()} == {"kept"}


def test_erasure_removes_an_account_from_every_table(spark):
    wh = Warehouse.fresh(spark, "test_erasure")
    run(wh, 1, users=[user(1), user(1, owner="x")], games=[game("g1", 1), game("g2", 2, "x")],
        situations=[situation("s1", "g1", 1), situation("s2", "g2", 2, owner="x")],
        sequences=[pitch("p1", "s1", 1), pitch("p2", "s2", 2, owner="x"), pitch("p3", "s2", 2, owner="x")])
    departed = spark.createDataFrame([("x",), ("never stored",)], "owner string")
    report = {tuple(r) for r in jobs.erase_owners(wh, departed).collect()}
    assert report == {("x", 1, 1, 2, 1, 1, 1, 2), ("never stored", 0, 0, 0, 0, 0, 0, 0)}
    for table in ("raw_games", "raw_situations", "raw_sequences", "dim_owner", "dim_pitcher", "dim_batter", "fact_pitching"):
        assert wh.read(table).count() == 1, table
    # Loads go on after an erasure.
    assert set(run(wh, 3, sequences=[pitch("p4", "s1", 3)])) == {"p1", "p4"}


def check(checks, hour, changes):
    """Targets that failed after a run, with their failures."""
    rows = checks.after_run(hour, changes.added, changes.days).collect()
    assert len(rows) == 9 and all(r.passed == (r.failures == 0) for r in rows)
    return {(r.check_type, r.target.split(".")[0]): r.failures for r in rows if not r.passed}


def test_overwritten_items_get_their_newest_version_back(spark):
    at = lambda day: None if day is None else f"2024-07-{day:02d}T00:00:00Z"
    # Made-up versions of items: id, day of the update, speed and landing hour.
    versions = [("stale", 5, 1.0, "20240705_00"), ("stale", 5, 2.0, "20240706_00"), ("stale", 3, 3.0, "20240707_00"),
                ("current", 3, 4.0, "20240705_00"), ("current", 4, 5.0, "20240706_00"),
                ("undated", 3, 6.0, "20240705_00"), ("undated", None, 7.0, "20240706_00")]
    landed = spark.createDataFrame([(i, at(d), v, h) for i, d, v, h in versions], "id string, updatedAt string, speed double, batch_hour string")
    raw = keyed_raw_rows(landed)
    assert {r.id: r.speed for r in raw.collect()} == {"stale": 3, "current": 5, "undated": 7}
    restored = jobs.restored_rows(landed, raw)
    assert restored.columns == raw.columns
    assert {r.id: r.speed for r in restored.collect()} == {"stale": 2, "current": 5, "undated": 7}
    assert jobs.restored_rows(landed, restored).exceptAll(restored).isEmpty()


def test_restoring_changes_only_what_was_overwritten(spark, small):
    rows = jobs.restore_overwritten_items(spark, small)
    drifted = rows.where("changed").count()
    assert 0 < drifted < rows.count() / 4
    assert rows.count() == rows.select("pitching_id").distinct().count()


def test_a_first_build_takes_later_landings(spark, small):
    """Its raw tables are arranged by creation day when the first run adds to them."""
    from pitchmart.operators.catalog import Warehouse
    from pitchmart.plans import build, jobs
    from pitchmart.sources import read_source

    wh = Warehouse.fresh(spark, "later_landings")
    build.stored_build(spark, small, wh)
    assert "_created_day" not in wh.read_all("raw_sequences").columns
    before = {n: sorted(map(str, wh.read(n).collect())) for n in ("raw_sequences", "raw_situations", "fact_pitching")}
    landed = {n: read_source(spark, small, n) for n in ("situations", "sequences")}
    jobs.apply_landings(wh, landed, build.FIRST_BUILD_AS_OF)
    assert "_created_day" in wh.read_all("raw_sequences").columns
    assert wh.layer_of("raw_sequences") == "raw"
    assert before == {n: sorted(map(str, wh.read(n).collect())) for n in before}


def test_landed_rows_are_ranked_once(spark, monkeypatch):
    from pitchmart.plans import raw

    ranked = []

    def ranking(rows, *args, **kwargs):
        ranked.append(rows)
        return newest_per_key(rows, *args, **kwargs)

    newest_per_key = raw.newest_per_key
    monkeypatch.setattr(raw, "newest_per_key", ranking)
    # Games made up for the test; the second batch replaces the first one's row.
    rows = [("g1", "2024-07-01T10:00:00Z", "a", "20240701_10"), ("g1", "2024-07-01T09:00:00Z", "b", "20240701_11")]
    schema = "id string, createdAt string, updatedAt string, owner string, batch_hour string"
    landed = spark.createDataFrame([(i, u, u, o, h) for i, u, o, h in rows], schema)
    wh = jobs.Warehouse.fresh(spark, "ranked_once")
    jobs.apply_landings(wh, {"games": landed}, datetime(2024, 7, 1, 12, tzinfo=timezone.utc))
    assert [r.owner for r in wh.read("raw_games").collect()] == ["b"]
    assert len(ranked) == 1


def test_single_rows_are_upserted_without_ranking(spark, monkeypatch):
    from pitchmart.operators import incremental
    from pitchmart.plans import raw

    # Games made up for the test.
    rows = lambda *games: spark.createDataFrame([(i, "2024-07-01T10:00:00Z", o) for i, o in games], "id string, createdAt string, owner string")
    wh = jobs.Warehouse.fresh(spark, "single_rows")
    raw.upsert_single_rows(wh, "raw_games", rows(("g1", "a"), ("g2", "b")))
    monkeypatch.setattr(incremental, "newest_per_key", None)
    raw.upsert_single_rows(wh, "raw_games", rows(("g1", "c"), ("g3", "d")))
    assert sorted((r.id, r.owner) for r in wh.read("raw_games").collect()) == [("g1", "c"), ("g2", "b"), ("g3", "d")]

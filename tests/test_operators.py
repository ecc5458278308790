from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchmart.operators import (
    Warehouse,
    align_schema,
    append_new,
    check_completeness,
    check_not_null,
    check_unique,
    newest_per_key,
    upsert,
)
from pitchmart.plans import warehouse as wm

SCHEMA = "id string, v string, updatedAt string"


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple((v is not None, v) for v in t))


def test_newest_per_key_prefers_latest_instant_and_collapses_repeats(spark):
    df = spark.createDataFrame(
        [
            ("1", "old", "2024-07-01T00:00:00.000Z"),
            ("1", "new", "2024-07-01T09:00:00.000+09:00"),  # same instant as 00:00Z, ties on time
            ("1", "newest", "2024-07-01T01:00:00Z"),
            ("2", "x", None),
            ("2", "y", "junk"),
            ("2", "z", "2024-01-01T00:00:00.000Z"),
            ("3", "r", "2024-01-01T00:00:00.000Z"),
            ("3", "r", "2024-01-01T00:00:00.000Z"),
        ],
        SCHEMA,
    )
    got = rows(newest_per_key(df), "id", "v")
    assert got == [("1", "newest"), ("2", "z"), ("3", "r")]


def test_newest_per_key_later_batch_wins_even_if_older(spark):
    df = spark.createDataFrame(
        [("1", "late-batch", "2020-01-01T00:00:00.000Z", "20240702_00"), ("1", "early", "2024-07-01T00:00:00.000Z", "20240701_00")],
        SCHEMA + ", batch_hour string",
    )
    assert rows(newest_per_key(df, batch="batch_hour"), "v") == [("late-batch",)]


def test_upsert_batch_wins_and_replays_are_idempotent(spark):
    target = spark.createDataFrame([("1", "a", "2024-07-02T00:00:00.000Z"), ("2", "b", "2024-07-01T00:00:00.000Z")], SCHEMA)
    batch = spark.createDataFrame(
        [("1", None, "2024-07-01T00:00:00.000Z"), ("3", "c", None), ("3", "c2", "2024-07-01T00:00:00.000Z")], SCHEMA
    )
    once = upsert(target, batch)
    assert sorted(rows(once, "id")) == [("1",), ("2",), ("3",)]
    assert dict(rows(once, "id", "v")) == {"1": None, "2": "b", "3": "c2"}
    assert rows(upsert(once, batch), "id", "v") == rows(once, "id", "v")


def test_align_schema_adds_typed_nulls_and_drops_extras(spark):
    target = T.StructType([T.StructField("id", T.StringType()), T.StructField("speed", T.DoubleType())])
    batch = spark.createDataFrame([("1", 2.0)], "id string, spin double")
    out = align_schema(batch, target)
    assert out.schema == target
    assert out.collect()[0].speed is None


def test_append_new_skips_stored_and_null_keys(spark):
    target = spark.createDataFrame([("1",), (None,)], "k string")
    batch = spark.createDataFrame([("1",), ("2",), (None,)], "k string")
    assert rows(append_new(target, batch, "k"), "k") == [("2",)]
    assert rows(append_new(None, batch, "k"), "k") == [(None,), ("1",), ("2",)]


def _users(spark, data):
    return spark.createDataFrame(data, "owner string, email string, username string, batch_hour string")


def test_owner_history_tracks_changes_reverts_and_absence(spark):
    # Made-up accounts: u1 changes e-mail A -> B -> A; u2 renames, then vanishes; u3 has no identity.
    data = [
        ("u1", "a@x", "one", "20240701_03"), ("u2", "b@x", "two", "20240701_03"), ("u3", "", None, "20240701_03"),
        ("u1", "b@x", "one", "20240708_03"), ("u2", "b@x", "deux", "20240708_03"),
        ("u1", "a@x", "one", "20240715_03"),
        ("u1", "a@x", "one", "20240722_03"),
    ]
    h = wm.dim_owner(_users(spark, data))
    got = sorted((r.owner_id, r.username, r.dbt_valid_from.day, r.dbt_valid_to.day if r.dbt_valid_to else None) for r in h.collect())
    assert got == [
        ("u1", "one", 1, 8), ("u1", "one", 8, 15), ("u1", "one", 15, None),
        ("u2", "deux", 8, None), ("u2", "two", 1, 8),
    ]
    assert h.where("dbt_valid_to IS NULL").groupBy("owner_id").count().where("count > 1").count() == 0


def test_owner_history_in_one_pass_equals_run_by_run(spark):
    data = [
        ("u1", "a@x", "one", "20240701_03"), ("u2", None, "two", "20240701_03"),
        ("u1", "b@x", "one", "20240708_03"), ("u2", None, "two", "20240708_03"), ("u4", "d@x", None, "20240708_03"),
        ("u1", "a@x", "one", "20240715_03"), ("u2", "", "two", "20240715_03"),
    ]
    users = _users(spark, data)
    bulk = wm.dim_owner(users)
    step = wm.empty_owner_history(spark)
    for hour in ["20240701_03", "20240708_03", "20240715_03", "20240715_03"]:
        step = spark.createDataFrame(
            wm.snapshot_owners(step, wm.owner_snapshots(users.where(F.col("batch_hour") == hour))).collect(), bulk.schema
        )
    assert sorted(map(tuple, bulk.collect())) == sorted(map(tuple, step.collect()))


def test_checks(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert [tuple(r) for r in check_unique(df, "k", "t.k").collect()] == [("t.k", "a", 2)]
    assert check_not_null(df, "k").first().null_rows == 2


@pytest.mark.parametrize("mart_rows,event_rows,passed", [(8, 10, True), (7, 10, False), (0, 0, True), (11, 10, True)])
def test_completeness_threshold(spark, mart_rows, event_rows, passed):
    events = spark.range(event_rows)
    mart = spark.range(mart_rows)
    assert check_completeness(events, mart).first().passed is passed


def test_partition_upsert_rewrites_only_touched_partitions(spark):
    from pitchmart.operators import upsert_partitions

    schema = "id string, v string, updatedAt string, _day string"
    target = spark.createDataFrame(
        [("1", "a", None, "d1"), ("2", "b", None, "d2"), ("3", "c", None, None), ("4", "d", None, "d4")], schema
    )
    batch = spark.createDataFrame([("2", "B", None, "d2"), ("5", "e", None, "d5"), ("3", "C", None, None)], schema).drop("_day")
    day_of = {"2": "d2", "5": "d5", "3": None}
    mapping = F.create_map(*[F.lit(x) for kv in day_of.items() for x in kv])

    def part_of(df):
        return F.element_at(mapping, F.col("id"))
    touched = upsert_partitions(target, batch, "_day", part_of)
    assert rows(touched, "id", "v", "_day") == [("2", "B", "d2"), ("3", "C", None), ("5", "e", "d5")]
    untouched = target.join(touched.select("_day").distinct(), target["_day"].eqNullSafe(touched["_day"]), "left_anti")
    whole = untouched.unionByName(touched).drop("_day")
    assert rows(whole, "id", "v") == rows(upsert(target.drop("_day"), batch), "id", "v")


def test_only_repeated_keys_are_ranked(spark):
    from pitchmart.operators.incremental import repeated_apart

    rows = [(f"k{i}", i) for i in range(3000)] + [(f"k{i}", -i) for i in range(0, 3000, 30)] + [(None, 1), (None, 2)]
    once, repeated = repeated_apart(spark.createDataFrame(rows, "id string, n int"))
    once, repeated = [tuple(r) for r in once.collect()], [tuple(r) for r in repeated.collect()]
    assert sorted(once + repeated, key=str) == sorted(rows, key=str)
    twice = {f"k{i}" for i in range(0, 3000, 30)} | {None}
    assert not twice & {k for k, _ in once}
    # Few single rows share a bit with a repeated key.
    assert len(repeated) <= 2 * len(twice) + 5


def test_plate_appearances_meet_their_pitches_before_their_game(spark):
    # Items made up for the test: s2 has no pitch, s3 has no game.
    games = spark.createDataFrame([("g1", "o", "2024-07-01", "A", "B")], "id string, owner string, date string, firstAttackTeam string, secondAttackTeam string")
    text = ["id", "gameId", "pitcher", "throw", "title", "topOrBottom", "batter", "bat"]
    numbers = ["inning", "outCounts", "runner", "firstAttackTeamScore", "secondAttackTeamScore"]
    schema = ", ".join([f"{c} string" for c in text] + [f"{c} double" for c in numbers])
    situations = spark.createDataFrame([(i, g, *[None] * 11) for i, g in (("s1", "g1"), ("s2", "g1"), ("s3", "g2"))], schema)
    pitches = spark.createDataFrame([("s1",), ("s1",), ("s3",), (None,)], "situationId string")
    found = wm.pitched_plate_appearances(games, situations, pitches)
    assert rows(found, "situation_id", "owner") == [("s1", "o")]
    plan = found._jdf.queryExecution().analyzed().toString()
    assert plan.index("Join Inner") < plan.index("Join LeftSemi")


def test_matched_rows_shuffle_only_keys_in_question(spark):
    from pitchmart.operators.incremental import matched_rows

    left = spark.createDataFrame([(f"k{i}", i) for i in range(500)] + [("k1", -1), (None, 0)], "id string, n int")
    right = spark.createDataFrame([(f"k{i}",) for i in range(0, 500) if i % 50] + [("k1",), ("x",), (None,)], "ref string")
    found = matched_rows(left, "id", right, "ref")
    assert rows(found, "id", "n") == rows(left.join(right.select(F.col("ref").alias("id")), "id", "left_semi"), "id", "n")


@pytest.mark.parametrize("stored", [False, True])
def test_repeated_values_of_a_stored_table(spark, stored):
    df = spark.createDataFrame([("a",), ("b",), ("a",), (None,), (None,), ("c",)], "k string")
    assert rows(check_unique(df, "k", "t.k", stored), "check_name", "value", "occurrences") == [("t.k", "a", 2)]


def test_uuids_read_back_from_their_bytes(spark):
    from pitchmart.functions import uuid_bytes, uuid_text

    ids = ["842c9f6d-0033-4400-8fa0-50dec045a495", "842C9F6D-0033-4400-8FA0-50DEC045A495", "p1", "", "abc", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string").withColumn("b", uuid_bytes("id"))
    same = {r.id: r.same for r in df.select("id", (uuid_text("b") == F.col("id")).alias("same")).collect()}
    assert [i for i, s in same.items() if s] == ids[:1]
    assert df.where(F.col("id") == ids[0]).select(F.length("b")).first()[0] == 16

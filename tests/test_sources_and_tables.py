import os

import pytest
from pyspark.sql import functions as F

from pitchmart.operators import Warehouse, raw_table_name
from pitchmart.plans.jobs import load_raw
from pitchmart.sources import  load_seed, write_csv


def test_raw_table_name():
    assert raw_table_name("Game-x.y") == "raw_Game_x_y"


def test_seed_csv_round_trip_and_malformed_row(spark, scratch):
    # Made-up account rows with awkward text: quotes, commas, line breaks, empty and NULL values.
    schema = "owner string, email string, username string"
    df = spark.createDataFrame(
        [("o1", "", None), ("o2", None, 'say "hi", ok'), ("o3", " A@x ", "line\nbreak"), ("o3", " A@x ", "line\nbreak")], schema
    )
    path = os.path.join(scratch, "users_csv")
    write_csv(df.coalesce(1), path)
    back = load_seed(spark, path, schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w", encoding="utf-8") as f:
        f.write("owner,email,username\no1,a@x\n")
    with pytest.raises(Exception):
        load_seed(spark, bad, schema).collect()


def test_load_raw_create_upsert_overwrite_and_skip(spark):
    wh = Warehouse.fresh(spark, "test_load_raw")
    cols = "id string, v string, updatedAt string, pk string"
    first = spark.createDataFrame([("1", "a", "2024-07-01T00:00:00.000Z", "x"), ("1", "a2", "2024-07-01T01:00:00.000Z", "x")], cols)
    t = load_raw(wh, "sequences", first)
    assert wh.layer_of("raw_sequences") == "raw"
    assert "pk" not in t.columns and [r.v for r in t.collect()] == ["a2"]
    second = spark.createDataFrame([("1", None, "2020-01-01T00:00:00.000Z", "x"), ("2", "b", None, "x")], cols)
    load_raw(wh, "sequences", second)
    again = load_raw(wh, "sequences", second)
    assert sorted((r.id, r.v) for r in again.collect()) == [("1", None), ("2", "b")]
    assert load_raw(wh, "sequences", second.limit(0)) is None
    assert wh.read("raw_sequences").count() == 2

    ucols = "owner string, email string, username string"
    load_raw(wh, "users", spark.createDataFrame([("o1", "a@x", "A"), ("o2", "", "B")], ucols))
    users = load_raw(wh, "users", spark.createDataFrame([("o1", "a@x", "A"), ("o1", "a@x", "A")], ucols))
    got = [(r.owner, r.email) for r in users.collect()]
    assert len(got) == 2 and {o for o, _ in got} == {"o1"}
    assert all(len(e) == 64 for _, e in got)
    assert wh.layer_of("raw_users") == "raw"


def test_a_new_version_with_another_creation_day_leaves_one_stored_row(spark):
    wh = Warehouse.fresh(spark, "test_moved_day")
    schema = "id string, speed double, createdAt string, updatedAt string"
    rows = lambda *r: spark.createDataFrame(list(r), schema)
    load_raw(wh, "sequences", rows(("1", 1.0, "2024-07-01T00:00:00Z", None), ("2", 2.0, "2024-07-02T00:00:00Z", None)))
    load_raw(wh, "sequences", rows(("1", 3.0, None, None)))
    stored = load_raw(wh, "sequences", rows(("2", 4.0, "2024-07-05T00:00:00Z", None)))
    assert sorted((r.id, r.speed) for r in stored.collect()) == [("1", 3.0), ("2", 4.0)]


def test_stored_keys_take_little_more_than_their_digits_need(spark, scratch):
    # Hexadecimal keys made up for the test: 32 characters that carry 16 bytes.
    keys = spark.range(0, 20_000, numPartitions=1).select(F.md5(F.col("id").cast("string")).alias("key"))
    wh = Warehouse.fresh(spark, "compressed")

    def stored_bytes(df):
        return sum(os.path.getsize(f.removeprefix("file:")) for f in df.inputFiles())

    first = stored_bytes(wh.create(keys, "keys"))
    appended = stored_bytes(wh.append(keys, "keys")) - first
    rewritten = stored_bytes(wh.rewrite(keys, "keys"))
    by_part = stored_bytes(wh.partition(keys.withColumn("_part", F.lit(1)), "keys", ["_part"]))
    replaced = stored_bytes(wh.replace_partitions(keys.withColumn("_part", F.lit(1)), "keys"))
    staged = stored_bytes(wh.staged(keys, "keys"))
    assert max(first, appended, rewritten, by_part, replaced, staged) < 20_000 * 24

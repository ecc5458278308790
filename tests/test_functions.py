from datetime import datetime, timezone

from pyspark.sql import functions as F

from pitchmart.functions import (
    batting_team,
    date_key,
    fielding_team,
    game_date,
    hour_label,
    hour_start,
    iso_cutoff,
    iso_instant,
    mask_email_value,
    surrogate_key,
    to_int,
)


def test_to_int_truncates_toward_zero_and_is_lenient(spark):
    df = spark.createDataFrame([("3.9",), ("-3.9",), ("3.0",), ("",), ("1e12",), (None,)], "x string")
    got = [r[0] for r in df.select(to_int("x")).collect()]
    assert got == [3, -3, 3, None, None, None]


def test_to_int_on_doubles(spark):
    df = spark.createDataFrame([(3.9,), (-3.9,), (1e12,), (None,)], "x double")
    assert [r[0] for r in df.select(to_int("x")).collect()] == [3, -3, None, None]


def test_team_rules_are_case_sensitive(spark):
    df = spark.createDataFrame([("top",), ("bottom",), ("Top",), (None,)], "h string")
    rows = df.select(fielding_team("h", F.lit("A"), F.lit("B")), batting_team("h", F.lit("A"), F.lit("B"))).collect()
    assert [tuple(r) for r in rows] == [("B", "A"), ("A", "B"), ("", ""), ("", "")]


def test_surrogate_key_skips_nulls(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    keys = {r[0] for r in df.select(surrogate_key("x", "y", "z")).collect()}
    assert keys == {"8e4350bbfbeaae12c71013d7e16e6603"}


def test_mask_email_digests(spark):
    df = spark.createDataFrame([("a@example.com",), ("",), (None,), (" ",)], "e string")
    got = [r[0] for r in df.select(mask_email_value("e")).collect()]
    assert got[0] == "08168cd80dfd534ab0f10af10f1303fe00af2d43ab5c1432360d137f8197e17a"
    assert got[1] == "" and got[2] == ""
    assert got[3].startswith("36a9e7f1") and got[3].endswith("b6145068")


def test_game_date_accepts_one_digit_parts_only_with_dashes(spark):
    df = spark.createDataFrame([("2024-07-08",), ("2024-7-8",), ("2024/07/08",), ("",), (None,), ("2024-02-30",)], "d string")
    got = [r[0] for r in df.select(date_key(game_date("d"))).collect()]
    assert got == [20240708, 20240708, None, None, None, None]


def test_iso_instant_reads_zone_and_offsets(spark):
    # Made-up update times in the three layouts the app writes, plus junk.
    df = spark.createDataFrame(
        [("2024-03-25T09:50:44.123Z",), ("2024-03-25T09:50:44Z",), ("2024-03-25T18:50:44.000+09:00",), ("x",)], "u string"
    )
    got = [r[0] for r in df.select(F.unix_micros(iso_instant("u"))).collect()]
    base = int(datetime(2024, 3, 25, 9, 50, 44, tzinfo=timezone.utc).timestamp()) * 10**6
    assert got == [base + 123000, base, base, None]


def test_cutoff_and_hour_labels(spark):
    assert iso_cutoff(datetime(2024, 7, 1, 12, tzinfo=timezone.utc)) == "2024-07-01T11:00:00.000Z"
    row = spark.range(1).select(hour_label(hour_start(F.lit("20240701_09"))).alias("h")).first()
    assert row.h == "20240701_09"


def test_iso_instants_of_all_lengths(spark):
    from pitchmart.functions import iso_instant

    same = ["2024-07-01T00:00Z", "2024-07-01T00:00:00Z", "2024-07-01T00:00:00.000000Z", "2024-07-01T09:00:00.0+0900", "2024-07-01T09:00+09:00"]
    df = spark.createDataFrame([(t,) for t in [*same, "2024-07-01T00:00:00.123456Z", "2024-07-01T00:00:00", "x"]], "t string")
    got = [r[0] for r in df.select(iso_instant("t").cast("double")).collect()]
    assert got == [1719792000.0] * 5 + [1719792000.123456, None, None]

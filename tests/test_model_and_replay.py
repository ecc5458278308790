import collections

from pyspark.sql import functions as F

from pitchmart.operators import Warehouse


def test_appended_pitchers_complete_the_candidate_keys(spark, small):
    from pyspark.sql import functions as F

    from pitchmart.plans import ingest
    from pitchmart.plans import warehouse as wm
    from pitchmart.plans.raw import RawTables

    def keys(raw):
        return {r.pitcher_key for r in wm.pitcher_rows(wm.pitched_plate_appearances(raw.games, raw.situations, raw.sequences)).collect()}

    before = keys(RawTables.replayed(spark, small, through="20240731_23"))
    after = keys(RawTables.replayed(spark, small))
    added = {r.pitcher_key for r in ingest.append_new_pitchers(spark, small).select(F.col("pitcher_key")).collect()}
    assert added.isdisjoint(before)
    assert before | added >= after
    assert added <= after


def test_only_pitches_that_may_have_drifted_are_compared(spark):
    from pitchmart.plans.jobs import COMPARED_COLUMNS, suspected_drift

    def fact(changes):
        values = [F.lit(None).cast("string").alias(c) for c in COMPARED_COLUMNS]
        df = spark.range(300).select(F.concat(F.lit("p"), "id").alias("pitching_id"), *values).withColumn("speed", F.lit("90"))
        for pitch, column, value in changes:
            df = df.withColumn(column, F.when(F.col("pitching_id") == pitch, F.lit(value)).otherwise(F.col(column)))
        return df

    # One pitch differs by its value, the other only by which of two columns is NULL.
    a = fact([("p7", "speed", "91"), ("p8", "pitcher_key", "k")])
    b = fact([("p8", "batter_key", "k")])
    for part in suspected_drift(a, b):
        assert {r.pitching_id for r in part.collect()} == {"p7", "p8"}


def test_queries_over_a_first_build_look_up_stored_dimensions(spark, small):
    from pitchmart.plans.build import lazy_build

    b = lazy_build(spark, small)
    for dim in (b.dim_pitcher, b.dim_batter, b.dim_game_day, b.dim_owner):
        assert {"_scratch" in f for f in dim.inputFiles()} == {True}


def test_share_of_all_pitches_is_taken_from_the_months(spark, small):
    from pitchmart.plans.analytics import mart_owner_pitch_totals

    totals = mart_owner_pitch_totals(spark, small)
    # The months are counted alike for the rows and for their total, so the shuffles are shared.
    assert totals._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [owner_id") == 2
    assert abs(sum(r.share for r in totals.collect()) - 1) < 1e-9

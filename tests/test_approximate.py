import math

from pyspark.sql import functions as F

from pitchmart.plans import analytics
from pitchmart.plans.raw import RawTables
from pitchmart.plans import warehouse as wm

PITCHER = ["owner", "pitcher", "throw", "team_for_pitcher"]


def _events(spark, root):
    raw = RawTables.replayed(spark, root)
    return wm.raw_pitching_event(raw.games, raw.situations, raw.sequences)


def test_distinct_batter_estimates_within_five_percent(spark, small):
    exact = (
        _events(spark, small)
        .withColumn("t", F.when(F.col("batter").isNotNull(), F.struct("batter", "bat", "team_for_batter")))
        .groupBy(*PITCHER)
        .agg(F.countDistinct("t").alias("exact"))
    )
    est = analytics.approx_distinct_batters(spark, small)
    joined = est.join(exact, [est[c].eqNullSafe(exact[c]) for c in PITCHER], "full_outer").collect()
    assert joined and all(r.exact is not None and r.batters_estimate is not None for r in joined)
    assert all(abs(r.batters_estimate - r.exact) <= 0.05 * r.exact for r in joined)


def test_speed_percentiles_rank_within_one_percent(spark, small):
    speeds = {}
    for r in _events(spark, small).where(F.col("speed").isNotNull()).select("breaking_ball", "speed").collect():
        speeds.setdefault(r.breaking_ball, []).append(r.speed)
    got = {r.breaking_ball: r for r in analytics.speed_percentiles(spark, small).collect()}
    assert set(got) == set(speeds)
    for code, values in speeds.items():
        values.sort()
        n = len(values)
        assert got[code].measured == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(p * n)
            v = getattr(got[code], col)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n

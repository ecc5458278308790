"""Pitch analytics over the raw tables and the mart.

Aggregations run map-side first, so a busy account only ever sends one
partial row per group and partition across the shuffle.  Per-plate-appearance
work groups by ``situation_id``, the key the event join already partitions
on, so it adds no exchange.  Shares against a grand total take the total as
a scalar subquery instead of a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchmart.functions import game_date, iso_instant, ratio
from pitchmart.plans import build as B
from pitchmart.plans import warehouse as wm
from pitchmart.plans.raw import RawTables

HITS = ("hit", "double", "triple", "homeRun")
WALKS = ("walk", "intentionalWalk", "deadBall")
STRIKEOUTS = ("strikeOut", "swingingStrikeOut", "calledStrikeOut", "swingAway")
# Swings that miss, and swings that touch the ball.  Other codes do not tell whether the batter swung.
WHIFFS = ("swing", "swingingStrikeOut")
CONTACT = (
    "foul", "infieldOut", "flightOut", "hit", "double", "triple", "homeRun", "sacrificeFly", "sacrificeBunt",
    "fildersChoice", "doublePlay", "error",
)

PITCHER = ["owner", "pitcher", "throw", "team_for_pitcher"]
BATTER = ["owner", "batter", "bat", "team_for_batter"]


def _linked(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.replayed(spark, root)
    return wm.linked_pitches(raw.games, raw.situations, raw.sequences)


def _events(spark: SparkSession, root: str) -> DataFrame:
    return _linked(spark, root).select(*wm.EVENT_COLUMNS)


def _in(c: str, codes: tuple[str, ...]):
    return F.col(c).isin(*codes)


# ---------------------------------------------------------------------------
# Plate appearances


def pa_outcomes(linked: DataFrame) -> DataFrame:
    """One row per plate appearance with at least one linked pitch.

    The last pitch is the greatest by (sequence with NULL first, pitch id).
    Situation-level attributes are functionally dependent on the id, so they
    ride along as grouping columns.
    """
    order = F.struct(
        F.col("sequence").isNotNull().alias("k0"), F.col("sequence").alias("k1"), F.col("id").alias("k2"),
        F.col("pitch_result").alias("r"),
    )
    attrs = [c for c in wm.SITUATION_LEVEL if c != "situation_id"]
    return linked.groupBy("situation_id", *attrs).agg(
        F.count(F.lit(1)).alias("pitches"),
        F.max(order).alias("_last"),
        F.max("speed").alias("max_speed"),
    ).select(
        "situation_id", *attrs, "pitches", "max_speed",
        F.col("_last.k1").alias("final_sequence"), F.col("_last.r").alias("final_result"),
    )


def plate_appearance_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Pitch count and last pitch result of every plate appearance."""
    return pa_outcomes(_linked(spark, root)).select(
        "situation_id", "game_id", F.col("pitches").cast("bigint").alias("pitches"),
        F.col("final_sequence").cast("int").alias("final_sequence"), "final_result",
    )


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def batter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Plate appearances, hits, walks and strikeouts per batter."""
    pa = pa_outcomes(_linked(spark, root))
    return pa.groupBy(*BATTER).agg(
        F.count(F.lit(1)).alias("plate_appearances"),
        _count_if(_in("final_result", HITS)).alias("hits"),
        _count_if(_in("final_result", WALKS)).alias("walks"),
        _count_if(_in("final_result", STRIKEOUTS)).alias("strikeouts"),
    )


def matchup_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pitches, plate appearances, hits and strikeouts per pitcher and batter."""
    pa = pa_outcomes(_linked(spark, root))
    return pa.groupBy("owner", "pitcher", "batter").agg(
        F.sum("pitches").cast("bigint").alias("pitches"),
        F.count(F.lit(1)).alias("plate_appearances"),
        _count_if(_in("final_result", HITS)).alias("hits"),
        _count_if(_in("final_result", STRIKEOUTS)).alias("strikeouts"),
    )


def pitcher_game_workload(spark: SparkSession, root: str) -> DataFrame:
    """Pitches, batters faced, top speed and innings per game and pitcher."""
    pa = pa_outcomes(_linked(spark, root))
    return pa.groupBy("game_id", "pitcher", "throw", "team_for_pitcher").agg(
        F.sum("pitches").cast("bigint").alias("pitches"),
        F.count(F.lit(1)).alias("plate_appearances"),
        F.max("max_speed").cast("int").alias("max_speed"),
        F.min("inning").cast("int").alias("first_inning"),
        F.max("inning").cast("int").alias("last_inning"),
    )


def pitcher_strikeout_rank(spark: SparkSession, root: str) -> DataFrame:
    """Pitchers of each account ranked by strikeouts; ties share a rank."""
    pa = pa_outcomes(_linked(spark, root))
    per_pitcher = pa.groupBy(*PITCHER).agg(_count_if(_in("final_result", STRIKEOUTS)).alias("strikeouts"))
    w = Window.partitionBy("owner").orderBy(F.desc("strikeouts"))
    return per_pitcher.withColumn("rank", F.rank().over(w).cast("int"))


def pitch_type_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of consecutive pitch-type pairs within a plate appearance, per account."""
    linked = _linked(spark, root)
    w = Window.partitionBy("situation_id").orderBy(F.asc_nulls_first("sequence"), F.asc("id"))
    pairs = linked.select(
        "owner", F.lag("breaking_ball").over(w).alias("from_type"), F.col("breaking_ball").alias("to_type"),
        F.row_number().over(w).alias("_n"),
    ).where("_n > 1")
    return pairs.groupBy("owner", "from_type", "to_type").agg(F.count(F.lit(1)).alias("transitions"))


def game_final_scores(spark: SparkSession, root: str) -> DataFrame:
    """Highest recorded score of each side per game, with its plate-appearance count."""
    raw = RawTables.replayed(spark, root)
    per_game = raw.situations.groupBy(F.col("gameId").alias("game_id")).agg(
        F.max("firstAttackTeamScore").alias("_f"), F.max("secondAttackTeamScore").alias("_s"),
        F.count(F.lit(1)).alias("plate_appearances"),
    )
    games = raw.games.select(
        F.col("id").alias("game_id"), F.col("firstAttackTeam").alias("first_attack_team"),
        F.col("secondAttackTeam").alias("second_attack_team"),
    )
    return games.join(per_game, "game_id").select(
        "game_id", "first_attack_team", "second_attack_team",
        F.col("_f").try_cast("int").alias("first_score"), F.col("_s").try_cast("int").alias("second_score"),
        "plate_appearances",
    )


def owner_monthly_usage(spark: SparkSession, root: str) -> DataFrame:
    """Games, plate appearances and pitches per account and game month."""
    pa = pa_outcomes(_linked(spark, root)).withColumn("_day", game_date("date"))
    return pa.groupBy("owner", F.year("_day").alias("year"), F.month("_day").alias("month")).agg(
        F.countDistinct("game_id").alias("games"),
        F.count(F.lit(1)).alias("plate_appearances"),
        F.sum("pitches").cast("bigint").alias("pitches"),
    )


# ---------------------------------------------------------------------------
# Pitch-level summaries of the event relation


def velocity_by_pitch_type(spark: SparkSession, root: str) -> DataFrame:
    """Average and top speed per pitcher and pitch type code."""
    ev = _events(spark, root)
    return ev.groupBy(*PITCHER, "breaking_ball").agg(
        F.count(F.lit(1)).alias("pitches"), F.count("speed").alias("measured"),
        F.avg("speed").alias("avg_speed"), F.max("speed").alias("max_speed"),
    )


def results_by_count(spark: SparkSession, root: str) -> DataFrame:
    """Pitch results in each ball-strike count, with their share of the count."""
    counts = _events(spark, root).groupBy("strikes", "balls", "pitch_result").agg(F.count(F.lit(1)).alias("pitches"))
    w = Window.partitionBy("strikes", "balls")
    return counts.withColumn("share", ratio("pitches", F.sum("pitches").over(w)))


def base_out_state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pitch volume and average speed per outs and base-runner state."""
    return _events(spark, root).groupBy("out_counts", "runner").agg(
        F.count(F.lit(1)).alias("pitches"), F.count("speed").alias("measured"), F.avg("speed").alias("avg_speed"),
    )


def top_fastest_pitches(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` fastest pitches of each account (a top-k report).

    ``row_number() <= k`` is planned with a partial per-partition limit before
    the shuffle, so the busiest account sends at most ``k`` rows per task.
    """
    ev = _events(spark, root).where(F.col("speed").isNotNull() & F.col("owner").isNotNull())
    w = Window.partitionBy("owner").orderBy(F.desc("speed"), F.asc("id"))
    return (
        ev.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("owner", F.col("rank").cast("int").alias("rank"), "id", "pitcher", "breaking_ball", "speed")
    )


def rolling_velocity_7d(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day rolling average speed per pitcher on each day they threw.

    Pitches are first reduced to one row per pitcher and day (sum and count of
    speeds), so the window only ever sees one row per day.
    """
    ev = _events(spark, root).withColumn("day", game_date("date")).where(F.col("day").isNotNull())
    daily = ev.groupBy(*PITCHER, "day").agg(
        F.count(F.lit(1)).alias("day_pitches"), F.sum("speed").alias("_sum"), F.count("speed").alias("_n"),
    )
    w = Window.partitionBy(*PITCHER).orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        *PITCHER, "day", "day_pitches",
        ratio(F.sum("_sum").over(w), F.sum("_n").over(w)).alias("avg_speed_7d"),
    )


def run_expectancy(spark: SparkSession, root: str) -> DataFrame:
    """Mean runs a team still scores in its half inning, by outs and base-runner state.

    The score after a half inning shows in its own plate appearances or in those
    of the half that follows, so each plate appearance looks at the greatest score
    of its team in both: one window per game, ordered by half inning.
    """
    raw = RawTables.replayed(spark, root)
    pas = wm.plate_appearances(raw.games, raw.situations)
    top, bottom = F.col("top_or_bottom") == "top", F.col("top_or_bottom") == "bottom"
    pas = pas.withColumn("_half", F.when(top, F.col("inning") * 2).when(bottom, F.col("inning") * 2 + 1))
    pas = pas.where(F.col("_half").isNotNull())
    to_next_half = Window.partitionBy("game_id").orderBy("_half").rangeBetween(0, 1)
    to_come = [F.max(c).over(to_next_half) - F.col(c) for c in ("first_attack_team_score", "second_attack_team_score")]
    runs = pas.withColumn("_runs", F.when(top, to_come[0]).otherwise(to_come[1]))
    return runs.where("_runs IS NOT NULL AND out_counts IS NOT NULL AND runner IS NOT NULL").groupBy(
        "out_counts", "runner"
    ).agg(F.count(F.lit(1)).alias("plate_appearances"), F.avg("_runs").alias("expected_runs"))


def batter_whiff_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each batter swings at each pitch type, and how often the swing misses."""
    whiff = _in("pitch_result", WHIFFS)
    counts = _events(spark, root).groupBy(*BATTER, "breaking_ball").agg(
        F.count(F.lit(1)).alias("pitches"), _count_if(whiff | _in("pitch_result", CONTACT)).alias("swings"),
        _count_if(whiff).alias("whiffs"),
    )
    return counts.select(
        "*", ratio("swings", "pitches").alias("swing_rate"), ratio("whiffs", "swings").alias("whiff_rate")
    )


def line_score(spark: SparkSession, root: str) -> DataFrame:
    """Runs and score of the batting team in every half inning of each game.

    Scores are noted before a plate appearance, so the last runs of a half inning
    first show in the opponent's next one: a team's score after a half inning is
    the greatest noted before the team bats again.
    """
    raw = RawTables.replayed(spark, root)
    pas = wm.plate_appearances(raw.games, raw.situations).where(
        F.col("inning").isNotNull() & F.col("top_or_bottom").isin("top", "bottom")
    )
    # A game has a few dozen half innings, so the windows run over small groups.
    half = F.struct("inning", F.col("top_or_bottom") == "bottom")
    halves = pas.groupBy("game_id", "inning", "top_or_bottom", F.col("team_for_batter").alias("team")).agg(
        F.max("first_attack_team_score").alias("top_score"), F.max("second_attack_team_score").alias("bottom_score")
    )
    in_game = Window.partitionBy("game_id")
    for side in ("top", "bottom"):
        # The side's turn at bat lasts until it bats again.
        turn = F.count_if(F.col("top_or_bottom") == side).over(in_game.orderBy(half))
        halves = halves.withColumn(f"{side}_turn", turn)
        so_far = F.max(f"{side}_score").over(in_game.orderBy(f"{side}_turn").rangeBetween(Window.unboundedPreceding, 0))
        halves = halves.withColumn(f"{side}_total", F.greatest(so_far, F.lit(0)))
    score = F.when(F.col("top_or_bottom") == "top", F.col("top_total")).otherwise(F.col("bottom_total"))
    before = F.lag("score", 1, 0).over(Window.partitionBy("game_id", "top_or_bottom").orderBy("inning"))
    return halves.withColumn("score", score).select(
        "game_id", "inning", "top_or_bottom", "team", (F.col("score") - before).alias("runs"), "score"
    )


def pitcher_fatigue(spark: SparkSession, root: str) -> DataFrame:
    """Speed that each pitcher gains over 100 pitches of a game, negative when it falls.

    Only pitches of one type in one game are compared with each other.
    """
    raw = RawTables.replayed(spark, root)
    pitches = wm.pitch_rows(raw.sequences, iso_instant("createdAt").alias("thrown_at"))
    x = pitches.join(wm.plate_appearances(raw.games, raw.situations), "situation_id")
    order = Window.partitionBy("game_id", *PITCHER).orderBy(F.col("thrown_at").asc_nulls_first(), "id")
    x = x.select(*PITCHER, "game_id", "breaking_ball", F.row_number().over(order).cast("double").alias("number"), "speed")
    speed = F.when(F.col("speed") > 0, F.col("speed").cast("double"))
    number = F.when(F.col("speed") > 0, F.col("number"))
    groups = x.groupBy(*PITCHER, "game_id", "breaking_ball").agg(
        F.count(F.lit(1)).alias("pitches"),
        F.count(speed).alias("measured"),
        F.covar_pop(number, speed).alias("together"),
        F.var_pop(number).alias("spread"),
    )
    weighted = lambda c: F.coalesce(F.sum(F.col(c) * F.col("measured")), F.lit(0.0))
    return groups.groupBy(*PITCHER).agg(
        F.count_distinct("game_id").alias("games"),
        F.sum("pitches").alias("pitches"),
        F.sum("measured").alias("measured"),
        F.when(weighted("spread") > 0, 100 * weighted("together") / weighted("spread")).alias("speed_change"),
    )


def approx_distinct_batters(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct batters faced per pitcher.

    The sketch lists its values while they are few, as for nearly every pitcher,
    and only grows to ``2 ** lg_k`` registers for those who faced thousands.
    """
    ev = _events(spark, root)
    tup = F.when(F.col("batter").isNotNull(), F.to_json(F.struct("batter", "bat", "team_for_batter")))
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(tup, lg_k)), F.lit(0))
    return ev.groupBy(*PITCHER).agg(estimate.cast("bigint").alias("batters_estimate"))


def speed_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile speed per pitch type code."""
    ev = _events(spark, root).where(F.col("speed").isNotNull())
    q = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    return ev.groupBy("breaking_ball").agg(F.count(F.lit(1)).alias("measured"), q.alias("_q")).select(
        "breaking_ball", "measured",
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


# ---------------------------------------------------------------------------
# Over the mart


def _mart(spark: SparkSession, root: str) -> DataFrame:
    return B.lazy_build(spark, root).mart


MART_PITCHER = ["owner_id", "pitcher_name", "throw", "pitcher_team"]


def pitch_mix_by_pitcher(spark: SparkSession, root: str) -> DataFrame:
    """Share of each pitch type in each pitcher's mart pitches."""
    per_type = _mart(spark, root).groupBy(*MART_PITCHER, "pitching_type_name").agg(
        F.count(F.lit(1)).alias("pitches")
    )
    w = Window.partitionBy(*MART_PITCHER)
    return per_type.withColumn("share", ratio("pitches", F.sum("pitches").over(w)))


def zone_heatmap(spark: SparkSession, root: str, cell: int = 20) -> DataFrame:
    """Pitch counts on a ``cell``-unit location grid per pitcher and pitch type."""
    m = _mart(spark, root).where(F.col("pitch_x_position").isNotNull() & F.col("pitch_y_position").isNotNull())
    return m.groupBy(
        *MART_PITCHER, "pitching_type_name",
        F.floor(F.col("pitch_x_position") / cell).cast("int").alias("x_bin"),
        F.floor(F.col("pitch_y_position") / cell).cast("int").alias("y_bin"),
    ).agg(F.count(F.lit(1)).alias("pitches"))


def mart_owner_pitch_totals(spark: SparkSession, root: str) -> DataFrame:
    """Mart pitches per account and game month, with the share of all mart rows."""
    months = _mart(spark, root).groupBy("owner_id", "year", "month").agg(F.count(F.lit(1)).alias("pitches"))
    # Taken from the months' counts, the total reads the same shuffled rows as they do.
    return months.withColumn("share", ratio("pitches", months.agg(F.sum("pitches")).scalar()))


# ---------------------------------------------------------------------------
# The same results stated as DuckDB SQL, over views named after the source tables;
# the tests compare each query with its statement.

_LINKED = (
    B.WAREHOUSE_CTE[:-1]
    + ", linked AS (SELECT e.*, q.situationId AS situation_id, s.gameId AS game_id FROM events e "
    "JOIN raw_sequences q ON q.id = e.id JOIN raw_situations s ON s.id = q.situationId), "
    "pa AS (SELECT situation_id, any_value(game_id) AS game_id, any_value(owner) AS owner, "
    "any_value(pitcher) AS pitcher, any_value(throw) AS throw, any_value(team_for_pitcher) AS team_for_pitcher, "
    "any_value(batter) AS batter, any_value(bat) AS bat, any_value(team_for_batter) AS team_for_batter, "
    "any_value(date) AS date, any_value(inning) AS inning, count(*) AS pitches, max(speed) AS max_speed, "
    "arg_max_null(sequence, (sequence IS NOT NULL, sequence, id)) AS final_sequence, "
    "arg_max_null(pitch_result, (sequence IS NOT NULL, sequence, id)) AS final_result FROM linked GROUP BY situation_id) "
)
_HITS = "('hit', 'double', 'triple', 'homeRun')"
_WALKS = "('walk', 'intentionalWalk', 'deadBall')"
_KS = "('strikeOut', 'swingingStrikeOut', 'calledStrikeOut', 'swingAway')"

PLATE_APPEARANCE_OUTCOMES_SQL = _LINKED + (
    "SELECT situation_id, game_id, pitches, final_sequence, final_result FROM pa"
)
BATTER_SUMMARY_SQL = _LINKED + (
    f"SELECT owner, batter, bat, team_for_batter, count(*) AS plate_appearances, "
    f"count(*) FILTER (WHERE final_result IN {_HITS}) AS hits, count(*) FILTER (WHERE final_result IN {_WALKS}) AS walks, "
    f"count(*) FILTER (WHERE final_result IN {_KS}) AS strikeouts FROM pa GROUP BY ALL"
)
MATCHUP_SUMMARY_SQL = _LINKED + (
    f"SELECT owner, pitcher, batter, CAST(sum(pitches) AS BIGINT) AS pitches, count(*) AS plate_appearances, "
    f"count(*) FILTER (WHERE final_result IN {_HITS}) AS hits, "
    f"count(*) FILTER (WHERE final_result IN {_KS}) AS strikeouts FROM pa GROUP BY ALL"
)
PITCHER_GAME_WORKLOAD_SQL = _LINKED + (
    "SELECT game_id, pitcher, throw, team_for_pitcher, CAST(sum(pitches) AS BIGINT) AS pitches, "
    "count(*) AS plate_appearances, max(max_speed) AS max_speed, min(inning) AS first_inning, "
    "max(inning) AS last_inning FROM pa GROUP BY ALL"
)
PITCHER_STRIKEOUT_RANK_SQL = _LINKED + (
    f"SELECT *, CAST(rank() OVER (PARTITION BY owner ORDER BY strikeouts DESC) AS INTEGER) AS rank FROM ("
    f"SELECT owner, pitcher, throw, team_for_pitcher, count(*) FILTER (WHERE final_result IN {_KS}) AS strikeouts "
    "FROM pa GROUP BY ALL)"
)
PITCH_TYPE_TRANSITIONS_SQL = _LINKED + (
    "SELECT owner, from_type, to_type, count(*) AS transitions FROM (SELECT owner, "
    "lag(breaking_ball) OVER w AS from_type, breaking_ball AS to_type, row_number() OVER w AS n FROM linked "
    "WINDOW w AS (PARTITION BY situation_id ORDER BY sequence ASC NULLS FIRST, id)) WHERE n > 1 GROUP BY ALL"
)
GAME_FINAL_SCORES_SQL = B.WAREHOUSE_CTE + (
    "SELECT g.id AS game_id, g.firstAttackTeam AS first_attack_team, g.secondAttackTeam AS second_attack_team, "
    "TRY_CAST(trunc(max(s.firstAttackTeamScore)) AS INTEGER) AS first_score, "
    "TRY_CAST(trunc(max(s.secondAttackTeamScore)) AS INTEGER) AS second_score, count(*) AS plate_appearances "
    "FROM raw_games g JOIN raw_situations s ON s.gameId = g.id GROUP BY ALL"
)
OWNER_MONTHLY_USAGE_SQL = _LINKED + (
    "SELECT owner, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, "
    "count(DISTINCT game_id) AS games, count(*) AS plate_appearances, CAST(sum(pitches) AS BIGINT) AS pitches "
    f"FROM (SELECT *, {B._GAME_DAY} AS d FROM pa) GROUP BY ALL"
)
VELOCITY_BY_PITCH_TYPE_SQL = B.WAREHOUSE_CTE + (
    "SELECT owner, pitcher, throw, team_for_pitcher, breaking_ball, count(*) AS pitches, count(speed) AS measured, "
    "avg(speed) AS avg_speed, max(speed) AS max_speed FROM events GROUP BY ALL"
)
RESULTS_BY_COUNT_SQL = B.WAREHOUSE_CTE + (
    "SELECT strikes, balls, pitch_result, n AS pitches, n / sum(n) OVER (PARTITION BY strikes, balls) AS share "
    "FROM (SELECT strikes, balls, pitch_result, count(*) AS n FROM events GROUP BY ALL)"
)
BASE_OUT_STATE_SUMMARY_SQL = B.WAREHOUSE_CTE + (
    "SELECT out_counts, runner, count(*) AS pitches, count(speed) AS measured, avg(speed) AS avg_speed "
    "FROM events GROUP BY ALL"
)
TOP_FASTEST_PITCHES_SQL = B.WAREHOUSE_CTE + (
    "SELECT owner, CAST(rank AS INTEGER) AS rank, id, pitcher, breaking_ball, speed FROM (SELECT *, "
    "row_number() OVER (PARTITION BY owner ORDER BY speed DESC, id) AS rank FROM events "
    "WHERE speed IS NOT NULL AND owner IS NOT NULL) WHERE rank <= 10"
)
ROLLING_VELOCITY_7D_SQL = B.WAREHOUSE_CTE + (
    "SELECT owner, pitcher, throw, team_for_pitcher, day, day_pitches, "
    "sum(s) OVER w / nullif(sum(c) OVER w, 0) AS avg_speed_7d FROM ("
    f"SELECT owner, pitcher, throw, team_for_pitcher, {B._GAME_DAY} AS day, count(*) AS day_pitches, "
    "sum(speed) AS s, count(speed) AS c FROM events GROUP BY ALL HAVING day IS NOT NULL) "
    "WINDOW w AS (PARTITION BY owner, pitcher, throw, team_for_pitcher ORDER BY day "
    "RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"
)
PITCH_MIX_BY_PITCHER_SQL = B.WAREHOUSE_CTE + (
    "SELECT *, pitches / sum(pitches) OVER (PARTITION BY owner_id, pitcher_name, throw, pitcher_team) AS share "
    "FROM (SELECT owner_id, pitcher_name, throw, pitcher_team, pitching_type_name, count(*) AS pitches "
    "FROM mart GROUP BY ALL)"
)
ZONE_HEATMAP_SQL = B.WAREHOUSE_CTE + (
    "SELECT owner_id, pitcher_name, throw, pitcher_team, pitching_type_name, "
    "CAST(floor(pitch_x_position / 20) AS INTEGER) AS x_bin, CAST(floor(pitch_y_position / 20) AS INTEGER) AS y_bin, "
    "count(*) AS pitches FROM mart WHERE pitch_x_position IS NOT NULL AND pitch_y_position IS NOT NULL GROUP BY ALL"
)
MART_OWNER_PITCH_TOTALS_SQL = B.WAREHOUSE_CTE + (
    "SELECT owner_id, year, month, count(*) AS pitches, count(*) / (SELECT count(*) FROM mart) AS share "
    "FROM mart GROUP BY ALL"
)

_RUNS_TO_COME = "max({c}) OVER (PARTITION BY game_id ORDER BY half RANGE BETWEEN CURRENT ROW AND 1 FOLLOWING) - {c}"
RUN_EXPECTANCY_SQL = B.WAREHOUSE_CTE + (
    ", pas AS (SELECT g.id AS game_id, s.topOrBottom AS side, TRY_CAST(trunc(s.inning) AS INTEGER) * 2 + "
    "CASE s.topOrBottom WHEN 'top' THEN 0 WHEN 'bottom' THEN 1 END AS half, "
    "TRY_CAST(trunc(s.outCounts) AS INTEGER) AS out_counts, TRY_CAST(trunc(s.runner) AS INTEGER) AS runner, "
    "TRY_CAST(trunc(s.firstAttackTeamScore) AS INTEGER) AS a, TRY_CAST(trunc(s.secondAttackTeamScore) AS INTEGER) AS b "
    "FROM raw_situations s JOIN raw_games g ON s.gameId = g.id) "
    "SELECT out_counts, runner, count(*) AS plate_appearances, avg(runs) AS expected_runs FROM (SELECT *, CASE side "
    f"WHEN 'top' THEN {_RUNS_TO_COME.format(c='a')} ELSE {_RUNS_TO_COME.format(c='b')} END AS runs "
    "FROM pas WHERE half IS NOT NULL) WHERE runs IS NOT NULL AND out_counts IS NOT NULL AND runner IS NOT NULL GROUP BY ALL"
)
BATTER_WHIFF_RATES_SQL = B.WAREHOUSE_CTE + (
    "SELECT *, swings / pitches AS swing_rate, whiffs / nullif(swings, 0) AS whiff_rate FROM (SELECT owner, batter, bat, "
    "team_for_batter, breaking_ball, count(*) AS pitches, "
    f"count(*) FILTER (WHERE pitch_result IN {WHIFFS + CONTACT}) AS swings, "
    f"count(*) FILTER (WHERE pitch_result IN {WHIFFS}) AS whiffs FROM events GROUP BY ALL)"
)

_HALVES = (
    "pa AS (SELECT g.id AS game_id, TRY_CAST(trunc(s.inning) AS INTEGER) AS inning, s.topOrBottom AS side, "
    "2 * TRY_CAST(trunc(s.inning) AS INTEGER) + CAST(s.topOrBottom = 'bottom' AS INTEGER) AS half, "
    "if(s.topOrBottom = 'top', g.firstAttackTeam, g.secondAttackTeam) AS team, "
    "TRY_CAST(trunc(s.firstAttackTeamScore) AS INTEGER) AS top_score, "
    "TRY_CAST(trunc(s.secondAttackTeamScore) AS INTEGER) AS bottom_score "
    "FROM raw_situations s JOIN raw_games g ON g.id = s.gameId WHERE s.inning IS NOT NULL AND s.topOrBottom IN ('top', 'bottom')), "
    "halves AS (SELECT DISTINCT game_id, inning, side, half, team FROM pa), "
    "turns AS (SELECT *, lead(half, 1, 1000) OVER (PARTITION BY game_id, side ORDER BY half) AS next_half FROM halves), "
    "scores AS (SELECT t.*, greatest(0, (SELECT max(if(t.side = 'top', p.top_score, p.bottom_score)) FROM pa p "
    "WHERE p.game_id = t.game_id AND p.half < t.next_half)) AS score FROM turns t) "
)
LINE_SCORE_SQL = B.WAREHOUSE_CTE.rstrip() + ", " + _HALVES + (
    "SELECT game_id, inning, side, team, score - lag(score, 1, 0) OVER (PARTITION BY game_id, side ORDER BY half), score FROM scores"
)
PITCHER_FATIGUE_SQL = B.WAREHOUSE_CTE.rstrip() + ", " + (
    "numbered AS (SELECT e.owner, e.pitcher, e.throw, e.team_for_pitcher, s.gameId AS game_id, e.breaking_ball, e.speed, "
    "row_number() OVER (PARTITION BY s.gameId, e.owner, e.pitcher, e.throw, e.team_for_pitcher "
    "ORDER BY TRY_CAST(q.createdAt AS TIMESTAMPTZ) NULLS FIRST, q.id) AS number "
    "FROM events e JOIN raw_sequences q ON q.id = e.id JOIN raw_situations s ON s.id = q.situationId), "
    "centred AS (SELECT *, number - avg(number) OVER w AS n, speed - avg(speed) OVER w AS v FROM numbered WHERE speed > 0 "
    "WINDOW w AS (PARTITION BY game_id, owner, pitcher, throw, team_for_pitcher, breaking_ball)), "
    "slopes AS (SELECT owner, pitcher, throw, team_for_pitcher, count(*) AS measured, "
    "100 * sum(n * v) / nullif(sum(n * n), 0) AS speed_change FROM centred GROUP BY ALL) "
    "SELECT a.owner, a.pitcher, a.throw, a.team_for_pitcher, count(DISTINCT a.game_id), count(*), "
    "coalesce(any_value(b.measured), 0), any_value(b.speed_change) FROM numbered a LEFT JOIN slopes b "
    "ON (a.owner, a.pitcher, a.throw, a.team_for_pitcher) IS NOT DISTINCT FROM (b.owner, b.pitcher, b.throw, b.team_for_pitcher) "
    "GROUP BY a.owner, a.pitcher, a.throw, a.team_for_pitcher"
)

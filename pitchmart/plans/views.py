"""The two catalog views of a stored warehouse, in Spark SQL.

``{db}`` stands for the database.  Being SQL over stored tables, the views
outlive the session that made them and always show the tables' latest contents.
They select the same rows as :func:`pitchmart.plans.warehouse.raw_pitching_event`
and :func:`pitchmart.plans.warehouse.mart_pitching`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchmart.operators.catalog import Warehouse


def _whole(column: str, name: str) -> str:
    return f"try_cast(try_cast({column} AS DOUBLE) AS INT) AS {name}"


def _team(top: str, bottom: str, name: str) -> str:
    return f"CASE s.topOrBottom WHEN 'top' THEN {top} WHEN 'bottom' THEN {bottom} ELSE '' END AS {name}"


# Plate appearances meet their game first, so that the many pitches are shuffled once.
RAW_PITCHING_EVENT_VIEW = f"""
SELECT g.owner, s.pitcher, s.throw, g.firstAttackTeam AS first_attack_team, g.secondAttackTeam AS second_attack_team,
  {_team("g.secondAttackTeam", "g.firstAttackTeam", "team_for_pitcher")},
  g.date, q.breakingBall AS breaking_ball, s.title, {_whole("s.inning", "inning")}, s.topOrBottom AS top_or_bottom,
  {_whole("q.strikes", "strikes")}, {_whole("q.balls", "balls")}, {_whole("s.outCounts", "out_counts")},
  {_whole("s.runner", "runner")}, {_whole("s.firstAttackTeamScore", "first_attack_team_score")},
  {_whole("s.secondAttackTeamScore", "second_attack_team_score")}, q.pitchResult AS pitch_result,
  {_whole("q.sequence", "sequence")}, s.batter, s.bat,
  {_team("g.firstAttackTeam", "g.secondAttackTeam", "team_for_batter")},
  {_whole("q.speed", "speed")}, {_whole("q.pitchXPosition", "pitch_x_position")},
  {_whole("q.pitchYPosition", "pitch_y_position")}, q.id, q.updatedAt AS updated_at
FROM {{db}}.raw_sequences q
JOIN ({{db}}.raw_situations s JOIN {{db}}.raw_games g ON s.gameId = g.id) ON q.situationId = s.id
"""

# An account that returns to an earlier e-mail has two history rows of one key; DISTINCT keeps its pitches single.
MART_PITCHING_VIEW = """
SELECT owner_id, email, title, date, year, month, batter_name, bat, batter_team, pitcher_name, throw, pitcher_team,
  pitching_number, pitch_x_position, pitch_y_position, speed, pitching_type_name, result_english_name,
  pitching_result_name, inning, top_bottom, out_counts, runner_code, runner_description
FROM (SELECT pitcher_key, batter_key, owner_key, pitching_type_key, game_day_key, inning_key, out_count_key, runner_key,
        pitching_result_key, pitching_number_key, speed, pitch_x_position, pitch_y_position, title
      FROM {db}.fact_pitching)
JOIN (SELECT batter_key, batter_name, bat, batter_team FROM {db}.dim_batter) USING (batter_key)
JOIN (SELECT pitcher_key, pitcher_name, throw, pitcher_team FROM {db}.dim_pitcher) USING (pitcher_key)
JOIN (SELECT game_day_key, date, year, month FROM {db}.dim_game_day) USING (game_day_key)
JOIN (SELECT DISTINCT owner_key, owner_id, email FROM {db}.dim_owner) USING (owner_key)
JOIN (SELECT inning_key, inning, top_bottom FROM {db}.dim_inning) USING (inning_key)
JOIN (SELECT out_count_key, out_counts FROM {db}.dim_out_counts) USING (out_count_key)
JOIN (SELECT runner_key, runner_code, runner_description FROM {db}.dim_runners) USING (runner_key)
JOIN (SELECT pitching_type_key, pitching_type_name FROM {db}.dim_pitching_types) USING (pitching_type_key)
JOIN (SELECT pitching_result_key, result_english_name, pitching_result_name FROM {db}.dim_pitching_results)
  USING (pitching_result_key)
JOIN (SELECT pitching_number_key, pitching_number FROM {db}.dim_pitching_numbers) USING (pitching_number_key)
"""


def publish_events(wh: Warehouse) -> DataFrame:
    return wh.publish_view("raw_pitching_event", RAW_PITCHING_EVENT_VIEW, layer="raw")


def publish_mart(wh: Warehouse) -> DataFrame:
    return wh.publish_view("mart_pitching", MART_PITCHING_VIEW, layer="mart")

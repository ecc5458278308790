"""Each query against its DuckDB SQL statement, run over the same tables."""

import collections
import datetime
import os

import duckdb
import pytest

from pitchmart.plans import analytics, build, ingest, jobs, monitoring, raw

CASES = {
    "raw_sequences_load": (raw.raw_sequences_load, raw.RAW_SEQUENCES_SQL),
    "raw_situations_load": (raw.raw_situations_load, raw.RAW_SITUATIONS_SQL),
    "raw_games_load": (raw.raw_games_load, raw.RAW_GAMES_SQL),
    "raw_users_load": (raw.raw_users_load, raw.RAW_USERS_SQL),
    "raw_pitching_event": (build.raw_pitching_event, build.RAW_PITCHING_EVENT_SQL),
    "dim_pitcher": (build.dim_pitcher, build.DIM_PITCHER_SQL),
    "dim_batter": (build.dim_batter, build.DIM_BATTER_SQL),
    "dim_game_day": (build.dim_game_day, build.DIM_GAME_DAY_SQL),
    "dim_owner": (build.dim_owner, build.DIM_OWNER_SQL),
    "fact_pitching": (build.fact_pitching, build.FACT_PITCHING_SQL),
    "mart_pitching": (build.mart_pitching, build.MART_PITCHING_SQL),
    "check_unique_keys": (build.check_unique_keys, build.CHECK_UNIQUE_KEYS_SQL),
    "check_not_null_keys": (build.check_not_null_keys, build.CHECK_NOT_NULL_KEYS_SQL),
    "check_completeness": (build.check_completeness_query, build.CHECK_COMPLETENESS_SQL),
    "fact_null_key_counts": (build.fact_null_key_counts, build.FACT_NULL_KEY_COUNTS_SQL),
    "dim_inning": (build.dim_inning, build.SEED_SQL["dim_inning"]),
    "dim_runners": (build.dim_runners, build.SEED_SQL["dim_runners"]),
    "dim_pitching_results": (build.dim_pitching_results, build.SEED_SQL["dim_pitching_results"]),
    "dim_pitching_types": (build.dim_pitching_types, build.SEED_SQL["dim_pitching_types"]),
    "dim_pitching_counts": (build.dim_pitching_counts, build.SEED_SQL["dim_pitching_counts"]),
    "dim_pitching_numbers": (build.dim_pitching_numbers, build.SEED_SQL["dim_pitching_numbers"]),
    "dim_out_counts": (build.dim_out_counts, build.SEED_SQL["dim_out_counts"]),
    "plate_appearance_outcomes": (analytics.plate_appearance_outcomes, analytics.PLATE_APPEARANCE_OUTCOMES_SQL),
    "batter_summary": (analytics.batter_summary, analytics.BATTER_SUMMARY_SQL),
    "matchup_summary": (analytics.matchup_summary, analytics.MATCHUP_SUMMARY_SQL),
    "pitcher_game_workload": (analytics.pitcher_game_workload, analytics.PITCHER_GAME_WORKLOAD_SQL),
    "pitcher_strikeout_rank": (analytics.pitcher_strikeout_rank, analytics.PITCHER_STRIKEOUT_RANK_SQL),
    "pitch_type_transitions": (analytics.pitch_type_transitions, analytics.PITCH_TYPE_TRANSITIONS_SQL),
    "game_final_scores": (analytics.game_final_scores, analytics.GAME_FINAL_SCORES_SQL),
    "owner_monthly_usage": (analytics.owner_monthly_usage, analytics.OWNER_MONTHLY_USAGE_SQL),
    "velocity_by_pitch_type": (analytics.velocity_by_pitch_type, analytics.VELOCITY_BY_PITCH_TYPE_SQL),
    "results_by_count": (analytics.results_by_count, analytics.RESULTS_BY_COUNT_SQL),
    "base_out_state_summary": (analytics.base_out_state_summary, analytics.BASE_OUT_STATE_SUMMARY_SQL),
    "run_expectancy": (analytics.run_expectancy, analytics.RUN_EXPECTANCY_SQL),
    "batter_whiff_rates": (analytics.batter_whiff_rates, analytics.BATTER_WHIFF_RATES_SQL),
    "line_score": (analytics.line_score, analytics.LINE_SCORE_SQL),
    "pitcher_fatigue": (analytics.pitcher_fatigue, analytics.PITCHER_FATIGUE_SQL),
    "top_fastest_pitches": (analytics.top_fastest_pitches, analytics.TOP_FASTEST_PITCHES_SQL),
    "rolling_velocity_7d": (analytics.rolling_velocity_7d, analytics.ROLLING_VELOCITY_7D_SQL),
    "pitch_mix_by_pitcher": (analytics.pitch_mix_by_pitcher, analytics.PITCH_MIX_BY_PITCHER_SQL),
    "zone_heatmap": (analytics.zone_heatmap, analytics.ZONE_HEATMAP_SQL),
    "mart_owner_pitch_totals": (analytics.mart_owner_pitch_totals, analytics.MART_OWNER_PITCH_TOTALS_SQL),
    "landing_volume_by_hour": (monitoring.landing_volume_by_hour, monitoring.LANDING_VOLUME_BY_HOUR_SQL),
    "missed_by_lookback": (monitoring.missed_by_lookback, monitoring.MISSED_BY_LOOKBACK_SQL),
    "duplicate_landings": (monitoring.duplicate_landings, monitoring.DUPLICATE_LANDINGS_SQL),
    "orphan_report": (monitoring.orphan_report, monitoring.ORPHAN_REPORT_SQL),
    "stale_overwrites": (monitoring.stale_overwrites, monitoring.STALE_OVERWRITES_SQL),
    "owner_email_history": (monitoring.owner_email_history, monitoring.OWNER_EMAIL_HISTORY_SQL),
    "mask_email": (ingest.mask_email_query, ingest.MASK_EMAIL_SQL),
    "extract_incremental": (ingest.extract_incremental_query, ingest.EXTRACT_INCREMENTAL_SQL),
    "skip_empty_batches": (ingest.skip_empty_batches, ingest.SKIP_EMPTY_BATCHES_SQL),
    "export_hourly_json": (ingest.export_hourly_json, ingest.EXPORT_HOURLY_JSON_SQL),
    "raw_backfill": (jobs.raw_backfill, jobs.RAW_BACKFILL_SQL),
    "upsert_batch": (ingest.upsert_batch, ingest.UPSERT_BATCH_SQL),
    "scd2_snapshot_step": (ingest.scd2_snapshot_step, ingest.SCD2_SNAPSHOT_STEP_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    root = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("users", "games", "situations", "sequences"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    yield root, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql(spark, tables, name):
    root, con = tables
    query, sql = CASES[name]
    got = _bag(query(spark, root).collect())
    want = _bag(con.execute(sql).fetchall())
    assert got == want

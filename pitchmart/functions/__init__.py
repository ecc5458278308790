"""Column functions: casts, team rules, keys, masking and time parsing."""

from pitchmart.functions.columns import (
    batting_team,
    date_key,
    fielding_team,
    format_hour_label,
    game_date,
    hour_label,
    hour_start,
    iso_cutoff,
    iso_instant,
    mask_email_value,
    parse_hour_label,
    ratio,
    surrogate_key,
    timestamp_lit,
    to_int,
    utc,
    utc_day_label,
    uuid_bytes,
    uuid_text,
)

__all__ = [
    "batting_team",
    "date_key",
    "fielding_team",
    "format_hour_label",
    "game_date",
    "hour_label",
    "hour_start",
    "iso_cutoff",
    "iso_instant",
    "mask_email_value",
    "parse_hour_label",
    "ratio",
    "surrogate_key",
    "timestamp_lit",
    "to_int",
    "utc",
    "utc_day_label",
    "uuid_bytes",
    "uuid_text",
]

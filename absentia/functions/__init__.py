"""Scalar Column functions; all run inside the JVM except the HTML tokeniser."""

from absentia.functions.columns import (
    FINALS_LABELS,
    days_between,
    full_name,
    is_ascii_digits,
    label_value,
    missed_round_flag,
    name_key,
    new_episode_flag,
    numeric_or_null,
    parse_long_date,
    percent_to_fraction,
    round_ordinal,
    rounds_missed,
    safe_ratio,
    season_of_date,
    start_timestamp,
    strip_whitespace,
    text_to_flag,
    utc_date,
)

__all__ = [
    "FINALS_LABELS",
    "days_between",
    "full_name",
    "is_ascii_digits",
    "label_value",
    "missed_round_flag",
    "name_key",
    "new_episode_flag",
    "numeric_or_null",
    "parse_long_date",
    "percent_to_fraction",
    "round_ordinal",
    "rounds_missed",
    "safe_ratio",
    "season_of_date",
    "start_timestamp",
    "strip_whitespace",
    "text_to_flag",
    "utc_date",
]

"""Fixed schemas of the stored tables.

The clean statistics layout is declared once as (column, type) pairs in
table order; the cleaning job, the cast audit and the sinks all read it.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

REPORT_SCHEMA = StructType([
    StructField("index", LongType()),
    StructField("player", StringType()),
    StructField("injury", StringType()),
    StructField("estimated_return_time", StringType()),
    StructField("updated_date", DateType()),
    StructField("upload_timestamp", TimestampType()),
])

PAGE_REPORT_SCHEMA = StructType([StructField("page_id", LongType())] + REPORT_SCHEMA.fields)

EPISODE_SCHEMA = StructType([
    StructField("injury_group", IntegerType()),
    StructField("player", StringType()),
    StructField("injury", StringType()),
    StructField("min_updated_date", DateType()),
    StructField("max_updated_date", DateType()),
])

ABSENCE_SCHEMA = StructType([
    StructField("player_full_name", StringType()),
    StructField("player_team", StringType()),
    StructField("last_match_date_before_injury", DateType()),
    StructField("return_date", DateType()),
    StructField("days_between_matches", IntegerType()),
    StructField("rounds_missed", IntegerType()),
    StructField("return_round", IntegerType()),
    StructField("season", IntegerType()),
])

ATTRIBUTION_SCHEMA = StructType([
    StructField("player", StringType()),
    StructField("player_team", StringType()),
    StructField("return_date", DateType()),
    StructField("last_match_date_before_injury", DateType()),
    StructField("return_round", IntegerType()),
    StructField("days_between_matches", IntegerType()),
    StructField("rounds_missed", IntegerType()),
    StructField("injury_group", IntegerType()),
    StructField("injury", StringType()),
    StructField("min_updated_date", DateType()),
    StructField("max_updated_date", DateType()),
])

CLUB_ATTRIBUTION_SCHEMA = StructType([StructField("player_id", StringType())] + ATTRIBUTION_SCHEMA.fields)

# Statistics that are whole numbers, in table order, between the derived
# efficiency column and the other doubles (see CLEAN_STATS_LAYOUT).
_COUNTS_A = ["player_height_cm", "player_weight_kg", "kicks", "marks", "handballs", "disposals",
             "effective_disposals"]
_COUNTS_B = [
    "goals", "behinds", "hitouts", "tackles", "rebounds", "inside_fifties", "clearances", "clangers",
    "free_kicks_for", "free_kicks_against", "brownlow_votes", "contested_possessions",
    "uncontested_possessions", "contested_marks", "marks_inside_fifty", "one_percenters", "bounces",
    "goal_assists", "time_on_ground_percentage", "afl_fantasy_score", "supercoach_score",
    "centre_clearances", "stoppage_clearances", "score_involvements", "metres_gained", "turnovers",
    "intercepts", "tackles_inside_fifty", "contest_def_losses", "contest_def_one_on_ones",
    "contest_off_one_on_ones", "contest_off_wins", "def_half_pressure_acts", "effective_kicks",
    "f50_ground_ball_gets", "ground_ball_gets", "hitouts_to_advantage",
]
_COUNTS_C = ["intercept_marks", "marks_on_lead", "pressure_acts"]
_COUNTS_D = ["ruck_contests", "score_launches", "shots_at_goal", "spoils"]

# The 69 typed columns of the clean statistics table, in order.
CLEAN_STATS_LAYOUT: list[tuple[str, object]] = (
    [("venue_name", StringType()), ("match_id", StringType()), ("match_date", DateType()),
     ("match_local_time", StringType()), ("match_start_timestamp", TimestampNTZType()),
     ("match_round", StringType()), ("match_weather_temp_c", IntegerType()),
     ("match_weather_type", StringType()), ("player_id", StringType()), ("player_first_name", StringType()),
     ("player_last_name", StringType()), ("player_full_name", StringType()), ("player_team", StringType())]
    + [(c, IntegerType()) for c in _COUNTS_A]
    + [("disposal_efficiency_percentage", DoubleType())]
    + [(c, IntegerType()) for c in _COUNTS_B]
    + [("hitout_win_percentage", DoubleType())]
    + [(c, IntegerType()) for c in _COUNTS_C]
    + [("rating_points", DoubleType())]
    + [(c, IntegerType()) for c in _COUNTS_D]
    + [("subbed", BooleanType()), ("player_position", StringType())]
)

CLEAN_STATS_SCHEMA = StructType([StructField(n, t) for n, t in CLEAN_STATS_LAYOUT])

# Derived in cleaning, so absent from the landing.
DERIVED_STATS_COLUMNS = ("match_start_timestamp", "player_full_name", "disposal_efficiency_percentage")

# Text columns cut to their first 255 characters when cleaned.
TRUNCATED_COLUMNS = ("venue_name", "match_id", "match_local_time", "player_position")
MAX_TEXT = 255

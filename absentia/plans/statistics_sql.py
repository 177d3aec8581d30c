"""Reference SQL (DuckDB dialect) for the text landing, the feed merge and the cast audit.

Each constant is a complete query over views named after the stored tables;
tests compare the Spark jobs with these as multisets.
"""

from pyspark.sql.types import DateType, DoubleType, IntegerType

from absentia.operators.cleaning import DATE_PATTERN, DOUBLE_PATTERN, INT_PATTERN, typed_columns
from absentia.schemas import CLEAN_STATS_LAYOUT, DERIVED_STATS_COLUMNS, REPORT_SCHEMA


# Feed types of the columns these queries show (all other listed columns are text).
_FEED_DOUBLE = {"hitout_win_percentage", "rating_points", "metres_gained", "kicks", "brownlow_votes",
                "player_jumper_number", "effective_disposals", "disposals"}
_FEED_BOOLEAN = {"subbed"}


def _text(c: str) -> str:
    """Feed value as landed text: whole doubles without a fraction, booleans upper case, dates ISO."""
    if c in _FEED_DOUBLE:
        return (f"CASE WHEN {c} = floor({c}) AND abs({c}) < 1e18 THEN CAST(CAST({c} AS BIGINT) AS VARCHAR) "
                f"ELSE CAST({c} AS VARCHAR) END")
    if c in _FEED_BOOLEAN:
        return f"upper(CAST({c} AS VARCHAR))"
    return f"CAST({c} AS VARCHAR)"


_SNAPSHOT = ["competition", "season", "match_id", "player_id", "match_date", "match_local_time", "match_round",
             "hitout_win_percentage", "rating_points", "subbed", "metres_gained", "player_jumper_number"]
_MERGED = ["competition", "season", "match_id", "player_id", "match_date", "kicks", "hitout_win_percentage",
           "rating_points", "metres_gained", "brownlow_votes", "subbed", "player_jumper_number"]

LOAD_STATS_SNAPSHOT_SQL = f"""
SELECT {", ".join(f"{_text(c)} AS {c}" for c in _SNAPSHOT)}
FROM season_feed WHERE season BETWEEN 2023 AND 2024"""

INCREMENTAL_STATS_LOAD_SQL = f"""
WITH feed_text AS (SELECT {", ".join(f"{_text(c)} AS {c}" for c in _MERGED)} FROM season_feed)
SELECT {", ".join(c if c != "player_jumper_number" else "CAST(NULL AS VARCHAR)" for c in _MERGED)}
FROM match_stats_raw l
WHERE NOT EXISTS (SELECT 1 FROM feed_text f WHERE f.match_id = l.match_id AND f.player_id = l.player_id)
UNION ALL
SELECT * FROM feed_text"""


def _valid(c: str, dtype) -> str:
    if isinstance(dtype, IntegerType):
        return f"(regexp_full_match({c}, '{INT_PATTERN[1:-1]}') AND TRY_CAST({c} AS INTEGER) IS NOT NULL)"
    if isinstance(dtype, DoubleType):
        return f"regexp_full_match({c}, '{DOUBLE_PATTERN[1:-1]}')"
    if isinstance(dtype, DateType):
        return f"(regexp_full_match({c}, '{DATE_PATTERN[1:-1]}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)"
    raise TypeError(dtype)


def _audit(c: str, dtype) -> str:
    blank = f"regexp_full_match({c}, '\\s*')"
    bad = f"({c} IS NOT NULL AND NOT {blank} AND NOT {_valid(c, dtype)})"
    return f"""SELECT '{c}', '{dtype.simpleString().upper()}', count(*) FILTER (WHERE {c} IS NULL),
       count(*) FILTER (WHERE {blank}), count(*) FILTER (WHERE {bad}), min({c}) FILTER (WHERE {bad})
FROM match_stats_raw"""


STATS_CAST_AUDIT_SQL = "\nUNION ALL\n".join(_audit(c, t) for c, t in typed_columns())


def _num(c: str, sql_type: str) -> str:
    """Typed value of landed text: NULL when missing or blank."""
    return f"CASE WHEN regexp_full_match({c}, '\\s*') THEN NULL ELSE TRY_CAST({c} AS {sql_type}) END"


_BAD_FIELDS = " + ".join(
    f"CASE WHEN {c} IS NOT NULL AND NOT regexp_full_match({c}, '\\s*') AND NOT {_valid(c, t)} THEN 1 ELSE 0 END"
    for c, t in typed_columns())


def _clean_view(source: str, lenient: bool = False) -> str:
    """The shown columns of the cleaned layout, computed from an all-text source relation.

    The lenient view leaves out ``kicks`` and adds ``bad_fields``, the row's malformed typed cells.
    """
    kicks = "" if lenient else f"{_num('kicks', 'INTEGER')} AS kicks,"
    extra = f",\n       CAST({_BAD_FIELDS} AS INTEGER) AS bad_fields" if lenient else ""
    return f"""
SELECT substr(match_id, 1, 255) AS match_id, player_id,
       TRY_CAST({_num("match_date", "DATE")} AS DATE) AS match_date,
       CASE WHEN {_num("match_date", "DATE")} IS NOT NULL THEN
         CASE WHEN match_local_time IS NULL OR regexp_full_match(match_local_time, '\\s*')
              THEN CAST(CAST(match_date AS DATE) AS TIMESTAMP)
              ELSE TRY_CAST(match_date || ' ' || match_local_time AS TIMESTAMP) END END AS match_start_timestamp,
       coalesce(player_first_name, '') || ' ' || coalesce(player_last_name, '') AS player_full_name,
       substr(venue_name, 1, 255) AS venue_name,
       {kicks}
       CASE WHEN {_num("disposals", "INTEGER")} <> 0 THEN CAST(round(
         CAST({_num("effective_disposals", "INTEGER")} AS DECIMAL(18, 0))
         / CAST({_num("disposals", "INTEGER")} AS DECIMAL(18, 0)), 4) AS DOUBLE) END AS disposal_efficiency_percentage,
       {_num("hitout_win_percentage", "DOUBLE")} / 100 AS hitout_win_percentage,
       {_num("rating_points", "DOUBLE")} AS rating_points,
       coalesce(upper(rtrim(subbed)) = 'TRUE', false) AS subbed,
       {_num("metres_gained", "INTEGER")} AS metres_gained{extra}
FROM {source}"""


CLEAN_PLAYER_STATS_SQL = _clean_view("match_stats_raw")

CLEAN_PLAYER_STATS_LENIENT_SQL = _clean_view("match_stats_raw", lenient=True)

_MERGED_SOURCE_COLUMNS = ["match_id", "player_id", "match_date", "match_local_time", "player_first_name",
                          "player_last_name", "venue_name", "kicks", "effective_disposals", "disposals",
                          "hitout_win_percentage", "rating_points", "subbed", "metres_gained"]

CURRENT_PLAYER_STATS_SQL = _clean_view(f"""(
  SELECT {", ".join(_MERGED_SOURCE_COLUMNS)} FROM match_stats_raw l
  WHERE NOT EXISTS (SELECT 1 FROM season_feed f
                    WHERE CAST(f.match_id AS VARCHAR) = l.match_id AND CAST(f.player_id AS VARCHAR) = l.player_id)
  UNION ALL
  SELECT {", ".join(f"{_text(c)} AS {c}" for c in _MERGED_SOURCE_COLUMNS)} FROM season_feed
)""")


def _profile_sql(table: str, schema) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{f.name}', '{f.dataType.simpleString()}', count(\"{f.name}\"), count(*) FROM {table}"
        for f in schema.fields)


REPORTS_PROFILE_SQL = _profile_sql("injury_reports", REPORT_SCHEMA)


def _feed_columns() -> list[str]:
    """Columns of the typed feed: the landed layout (derived columns excluded), four upstream extras, jumper."""
    landed = [n for n, _ in CLEAN_STATS_LAYOUT if n not in DERIVED_STATS_COLUMNS]
    return landed + ["match_home_team", "match_away_team", "competition", "season", "player_jumper_number"]


FEED_SCHEMA_BY_SEASON_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST(season AS INTEGER), '{c}', count(*), count({c}), count({c}) = 0 FROM season_feed GROUP BY season"
    for c in _feed_columns())

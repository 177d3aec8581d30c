"""Reference SQL (DuckDB dialect) for the episode, absence and attribution jobs.

Each constant is a complete query over views named after the stored tables
(``injury_reports``, ``match_stats_raw``, ``season_feed``).  Tests run them in
DuckDB and compare the result with the Spark job as a multiset.
"""

# Non-suspension reports with keys, the upload-order gap flag and the episode number.
_REPORT_LABELS = """
rep AS (
  SELECT *, lower(rtrim(player)) AS pk, lower(rtrim(injury)) AS ik
  FROM injury_reports
  WHERE injury IS NOT NULL AND lower(rtrim(injury)) <> 'suspension'
),
lagged_rep AS (
  SELECT *,
    lag(updated_date) OVER (PARTITION BY pk, ik ORDER BY upload_timestamp, updated_date) AS prev_updated_date,
    lead(updated_date) OVER (PARTITION BY pk, ik ORDER BY upload_timestamp, updated_date) AS next_updated_date,
    lag(upload_timestamp) OVER (PARTITION BY pk, ik ORDER BY upload_timestamp, updated_date) AS prev_upload
  FROM rep
),
flagged_rep AS (
  SELECT *,
    CAST(date_diff('day', prev_updated_date, updated_date) AS INTEGER) AS days_since_previous,
    CASE WHEN prev_updated_date IS NULL THEN 1
         WHEN date_diff('day', prev_updated_date, updated_date) >= 14 THEN 1 ELSE 0 END AS new_episode_flag
  FROM lagged_rep
),
grouped_rep AS (
  SELECT *,
    CAST(sum(new_episode_flag) OVER (PARTITION BY pk, ik ORDER BY updated_date, new_episode_flag DESC, upload_timestamp
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS injury_group
  FROM flagged_rep
),
epi AS (
  SELECT pk, ik, injury_group, min(player) AS player, min(injury) AS injury,
         min(updated_date) AS min_updated_date, max(updated_date) AS max_updated_date
  FROM grouped_rep GROUP BY pk, ik, injury_group
)"""

# Appearances: landed rows without a feed replacement plus the feed rows.
_APPEARANCES = """
feed AS (
  SELECT CAST(match_id AS VARCHAR) AS match_id, CAST(player_id AS VARCHAR) AS player_id, match_date,
         match_round, player_first_name, player_last_name, player_team, competition, venue_name,
         CAST(time_on_ground_percentage AS DOUBLE) AS time_on_ground_percentage, player_position
  FROM season_feed
),
apps AS (
  SELECT l.match_id, l.player_id, CAST(l.match_date AS DATE) AS match_date, l.match_round,
         l.player_first_name, l.player_last_name, l.player_team, l.competition, l.venue_name,
         TRY_CAST(l.time_on_ground_percentage AS DOUBLE) AS time_on_ground_percentage, l.player_position
  FROM match_stats_raw l
  WHERE NOT EXISTS (SELECT 1 FROM feed f WHERE f.match_id = l.match_id AND f.player_id = l.player_id)
  UNION ALL
  SELECT * FROM feed
),
named AS (
  SELECT *, coalesce(player_first_name, '') || ' ' || coalesce(player_last_name, '') AS player_full_name,
         CAST(year(match_date) AS INTEGER) AS season
  FROM apps
),
keyed AS (SELECT *, lower(rtrim(player_full_name)) AS pk FROM named),
last_round AS (
  SELECT season, max(CASE WHEN regexp_full_match(match_round, '[0-9]+') THEN CAST(match_round AS INTEGER) END) AS last_round
  FROM keyed GROUP BY season
),
ordinals AS (
  SELECT k.*, lr.last_round,
    CASE WHEN regexp_full_match(k.match_round, '[0-9]+') THEN CAST(k.match_round AS INTEGER)
         WHEN lower(rtrim(k.match_round)) = 'finals week 1' THEN lr.last_round + 1
         WHEN lower(rtrim(k.match_round)) = 'semi finals' THEN lr.last_round + 2
         WHEN lower(rtrim(k.match_round)) = 'preliminary finals' THEN lr.last_round + 3
         WHEN lower(rtrim(k.match_round)) = 'grand final' THEN lr.last_round + 4
         ELSE error('unknown round label: ' || coalesce(k.match_round, 'NULL')) END AS round_ordinal
  FROM keyed k LEFT JOIN last_round lr USING (season)
  WHERE k.match_date >= DATE '2023-01-01'
),
lagged_apps AS (
  SELECT *,
    lag(round_ordinal) OVER w AS prev_round,
    lag(match_date) OVER w AS prev_date
  FROM ordinals
  WINDOW w AS (PARTITION BY pk, season ORDER BY match_date, match_id, player_id, player_team)
),
absn AS (
  SELECT pk, player_full_name, player_team, prev_date AS last_match_date_before_injury, match_date AS return_date,
         CAST(date_diff('day', prev_date, match_date) AS INTEGER) AS days_between_matches,
         CAST(round_ordinal - prev_round + 1 AS INTEGER) AS rounds_missed,
         CAST(round_ordinal - prev_round - 1 AS INTEGER) AS rounds_skipped,
         CAST(round_ordinal AS INTEGER) AS return_round, season, competition
  FROM lagged_apps
  WHERE round_ordinal > prev_round + 1
)"""

_PAIRS = """
pairs AS (
  SELECT e.player, a.player_team, a.return_date, a.last_match_date_before_injury, a.return_round,
         a.days_between_matches, a.rounds_missed, e.injury_group, e.injury, e.min_updated_date, e.max_updated_date,
         a.pk, e.ik
  FROM absn a JOIN epi e
    ON a.pk = e.pk AND a.last_match_date_before_injury < e.min_updated_date AND a.return_date > e.max_updated_date
)"""

INJURY_EPISODES_SQL = f"""WITH {_REPORT_LABELS}
SELECT injury_group, player, injury, min_updated_date, max_updated_date FROM epi"""

MATCH_ABSENCES_SQL = f"""WITH {_APPEARANCES}
SELECT player_full_name, player_team, last_match_date_before_injury, return_date, days_between_matches,
       rounds_missed, return_round, season FROM absn"""

ABSENCES_SKIPPED_ROUNDS_SQL = f"""WITH {_APPEARANCES}
SELECT player_full_name, player_team, last_match_date_before_injury, return_date, days_between_matches,
       rounds_skipped AS rounds_missed, return_round, season FROM absn"""

INJURY_ATTRIBUTION_SQL = f"""WITH {_REPORT_LABELS}, {_APPEARANCES}, {_PAIRS}
SELECT player, player_team, return_date, last_match_date_before_injury, return_round, days_between_matches,
       rounds_missed, injury_group, injury, min_updated_date, max_updated_date FROM pairs"""

SEASON_LAST_ROUND_SQL = f"""WITH {_APPEARANCES}
SELECT season, last_round FROM last_round"""

NEXT_REPORT_DATE_SQL = f"""WITH {_REPORT_LABELS}
SELECT "index", player, injury, estimated_return_time, updated_date, upload_timestamp,
       prev_updated_date, next_updated_date FROM flagged_rep"""

REPORT_EPISODE_LABELS_SQL = f"""WITH {_REPORT_LABELS}
SELECT "index", player, injury, estimated_return_time, updated_date, upload_timestamp,
       days_since_previous, new_episode_flag, injury_group FROM grouped_rep"""

LATE_UPLOADED_REPORTS_SQL = f"""WITH {_REPORT_LABELS}
SELECT "index", player, injury, estimated_return_time, updated_date, upload_timestamp,
       days_since_previous, prev_upload FROM flagged_rep WHERE updated_date < prev_updated_date"""

REPORT_GAP_COUNTS_SQL = f"""WITH {_REPORT_LABELS}
SELECT days_since_previous AS gap_days, count(*) AS pairs FROM flagged_rep
WHERE days_since_previous IS NOT NULL GROUP BY days_since_previous"""

SUSPENSION_ATTRIBUTION_SQL = INJURY_ATTRIBUTION_SQL.replace(
    "WHERE injury IS NOT NULL AND lower(rtrim(injury)) <> 'suspension'",
    "WHERE lower(rtrim(injury)) = 'suspension'",
)

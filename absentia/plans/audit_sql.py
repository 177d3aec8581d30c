"""Reference SQL (DuckDB dialect) for appearance views, landing audits and page scans.

Each constant is a complete query over views named after the stored tables;
tests compare the Spark jobs with these as multisets.
"""

from absentia.plans.attribution_sql import _APPEARANCES

MATCH_DAY_GAPS_SQL = f"""WITH {_APPEARANCES}
SELECT match_id, player_id, player_full_name, match_date, lag(match_date) OVER w,
       CAST(date_diff('day', lag(match_date) OVER w, match_date) AS INTEGER)
FROM keyed WINDOW w AS (PARTITION BY pk ORDER BY match_date, match_id, player_id)"""

PREVIOUS_SEASON_SQL = f"""WITH {_APPEARANCES}
SELECT match_id, player_id, player_full_name, match_date, season,
       lag(season) OVER (PARTITION BY pk ORDER BY match_date, match_id, player_id)
FROM keyed WHERE match_date >= DATE '2023-01-01'"""

MATCH_ROUND_ORDINALS_SQL = f"""WITH {_APPEARANCES}
SELECT match_id, min(match_date), min(match_round), min(season), min(round_ordinal)
FROM ordinals GROUP BY match_id"""

APPEARANCE_STREAKS_SQL = f"""WITH {_APPEARANCES},
one AS (
  SELECT pk, match_id, min(player_full_name) AS player_full_name, min(match_date) AS match_date,
         min(season) AS season, min(round_ordinal) AS round_ordinal
  FROM ordinals GROUP BY pk, match_id
),
flagged AS (
  SELECT *, CASE WHEN lag(round_ordinal) OVER w IS NULL OR round_ordinal > lag(round_ordinal) OVER w + 1
                 THEN 1 ELSE 0 END AS starts
  FROM one WINDOW w AS (PARTITION BY pk, season ORDER BY match_date, match_id)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY pk, season ORDER BY match_date, match_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak
  FROM flagged
)
SELECT min(player_full_name), season, arg_min(round_ordinal, (match_date, match_id)),
       arg_max(round_ordinal, (match_date, match_id)), min(match_date), max(match_date), count(*)
FROM numbered GROUP BY pk, season, streak"""

UNKNOWN_ROUND_LABELS_SQL = f"""WITH {_APPEARANCES}
SELECT match_round, count(*), min(match_date), max(match_date)
FROM keyed
WHERE match_date >= DATE '2023-01-01' AND NOT coalesce(regexp_full_match(match_round, '[0-9]+'), false)
  AND lower(rtrim(match_round)) NOT IN ('finals week 1', 'semi finals', 'preliminary finals', 'grand final')
GROUP BY match_round"""

DISTINCT_ROUND_LABELS_SQL = """
SELECT match_round, count(*), coalesce(regexp_full_match(match_round, '[0-9]+'), false)
FROM match_stats_raw GROUP BY match_round"""

DUPLICATE_STAT_KEYS_SQL = """
SELECT match_id, player_id, sum(n) AS copies, count(*) AS distinct_versions FROM (
  SELECT *, count(*) AS n FROM match_stats_raw GROUP BY ALL
) GROUP BY match_id, player_id HAVING sum(n) >= 2"""

PAGE_CAPTURE_SCAN_SQL = r"""
SELECT page_id, url, captured_at,
       timezone('UTC', try_strptime(regexp_extract(url, '^https://archive\.example\.org/web/([0-9]{14})/', 1),
                                    '%Y%m%d%H%M%S')),
       contains(lower(html), '<table')
FROM injury_pages"""

DUPLICATE_CAPTURES_SQL = """
SELECT min(page_id), count(*), list_sort(list(page_id)), min(captured_at), max(captured_at)
FROM injury_pages GROUP BY html HAVING count(*) >= 2"""

SEASON_RANGE_SCAN_SQL = """
WITH busiest AS (
  SELECT competition FROM match_stats_raw GROUP BY competition ORDER BY count(*) DESC, competition LIMIT 1
)
SELECT competition, season, match_id, player_id, match_date, match_round, venue_name, player_first_name, kicks,
       rating_points, subbed, match_home_team
FROM match_stats_raw
WHERE competition = (SELECT competition FROM busiest) AND TRY_CAST(season AS INTEGER) BETWEEN 2021 AND 2022"""

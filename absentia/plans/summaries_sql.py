"""Reference SQL (DuckDB dialect) for the summaries, report audits and factor ranking.

Built on the episode, absence and pair CTEs of ``attribution_sql``; each
constant is a complete query over views named after the stored tables.
Tests compare the Spark jobs with these as multisets.
"""

from absentia.plans.attribution_sql import _APPEARANCES, _PAIRS, _REPORT_LABELS

_ALL = f"WITH {_REPORT_LABELS}, {_APPEARANCES}, {_PAIRS}"

_PAIR_ABSENCES = """,
pair_abs AS (
  SELECT pk, last_match_date_before_injury, return_date, min(player) AS player, min(player_team) AS player_team,
         min(return_round) AS return_round, min(days_between_matches) AS days_between_matches,
         min(rounds_missed) AS rounds_missed, count(*) AS n_episodes, list_sort(list_distinct(list(injury))) AS injuries
  FROM pairs GROUP BY pk, last_match_date_before_injury, return_date
)"""

ABSENCE_LEVEL_ATTRIBUTION_SQL = f"""{_ALL}{_PAIR_ABSENCES}
SELECT player, player_team, last_match_date_before_injury, return_date, return_round, days_between_matches,
       rounds_missed, n_episodes, injuries FROM pair_abs"""

MULTI_EPISODE_ABSENCES_SQL = f"""{_ALL}{_PAIR_ABSENCES}
SELECT player, return_date, last_match_date_before_injury, days_between_matches, n_episodes,
       CAST((n_episodes - 1) * days_between_matches AS BIGINT) AS overcount_days
FROM pair_abs WHERE n_episodes >= 2"""

UNEXPLAINED_ABSENCES_SQL = f"""{_ALL}
SELECT player_full_name, player_team, last_match_date_before_injury, return_date, days_between_matches,
       rounds_missed, return_round, season
FROM absn a WHERE NOT EXISTS (
  SELECT 1 FROM pairs p WHERE p.pk = a.pk AND p.last_match_date_before_injury = a.last_match_date_before_injury
    AND p.return_date = a.return_date)"""

UNMATCHED_EPISODES_SQL = f"""{_ALL}
SELECT injury_group, player, injury, min_updated_date, max_updated_date,
       CASE WHEN NOT EXISTS (SELECT 1 FROM absn a WHERE a.pk = e.pk) THEN 'no_absence_for_name'
            ELSE 'not_enclosed' END AS reason
FROM epi e WHERE NOT EXISTS (
  SELECT 1 FROM pairs p WHERE p.pk = e.pk AND p.ik = e.ik AND p.injury_group = e.injury_group)"""

RETURN_LAG_AFTER_LISTING_SQL = f"""{_ALL}
SELECT player, injury, injury_group, return_date,
       CAST(date_diff('day', last_match_date_before_injury, min_updated_date) AS INTEGER) AS report_delay_days,
       CAST(date_diff('day', max_updated_date, return_date) AS INTEGER) AS return_lag_days
FROM pairs"""

PLAYER_INJURY_HISTORY_SQL = f"""{_ALL}{_PAIR_ABSENCES},
per_player AS (
  SELECT pk, min(player) AS player, count(*) AS episodes, count(DISTINCT ik) AS injuries,
         min(min_updated_date) AS first_report, max(max_updated_date) AS last_report,
         CAST(sum(date_diff('day', min_updated_date, max_updated_date) + 1) AS BIGINT) AS report_days
  FROM epi GROUP BY pk
),
explained AS (SELECT pk, count(*) AS absences, sum(rounds_missed) AS rounds_missed FROM pair_abs GROUP BY pk)
SELECT player, episodes, injuries, first_report, last_report, report_days,
       CAST(coalesce(absences, 0) AS BIGINT), CAST(coalesce(rounds_missed, 0) AS BIGINT)
FROM per_player LEFT JOIN explained USING (pk)"""

RECURRENT_INJURIES_SQL = f"""WITH {_REPORT_LABELS},
numbered AS (SELECT * FROM epi WHERE injury_group >= 1),
gaps AS (
  SELECT e.*, date_diff('day', p.max_updated_date, e.min_updated_date) AS gap
  FROM numbered e LEFT JOIN numbered p ON p.pk = e.pk AND p.ik = e.ik AND p.injury_group = e.injury_group - 1
)
SELECT min(player), min(injury), count(*) AS episodes, min(min_updated_date), CAST(min(gap) AS INTEGER)
FROM gaps GROUP BY pk, ik HAVING count(*) >= 2"""

INJURY_TYPE_SUMMARY_SQL = f"""{_ALL},
per_injury AS (
  SELECT ik, min(injury) AS injury, count(*) AS episodes, count(DISTINCT pk) AS players,
         avg(date_diff('day', min_updated_date, max_updated_date) + 1) AS mean_listed_days
  FROM epi GROUP BY ik
),
abs_by_injury AS (
  SELECT ik, pk, last_match_date_before_injury, return_date, min(rounds_missed) AS rounds_missed
  FROM pairs GROUP BY ik, pk, last_match_date_before_injury, return_date
),
explained AS (SELECT ik, count(*) AS absences, avg(rounds_missed) AS mean_rounds_missed FROM abs_by_injury GROUP BY ik)
SELECT injury, episodes, players, mean_listed_days, CAST(coalesce(absences, 0) AS BIGINT), mean_rounds_missed
FROM per_injury LEFT JOIN explained USING (ik)"""

_FLAGGED_ABSENCES = """,
explained_ids AS (SELECT DISTINCT pk, last_match_date_before_injury, return_date FROM pairs),
flagged AS (
  SELECT a.*, x.pk IS NOT NULL AS explained
  FROM absn a LEFT JOIN explained_ids x
    ON x.pk = a.pk AND x.last_match_date_before_injury = a.last_match_date_before_injury
   AND x.return_date = a.return_date
)"""

TEAM_ABSENCE_SUMMARY_SQL = f"""{_ALL}{_FLAGGED_ABSENCES}
SELECT player_team, season, count(*) AS absences, CAST(sum(rounds_missed) AS BIGINT),
       CAST(sum(days_between_matches) AS BIGINT), count(*) FILTER (WHERE explained)
FROM flagged GROUP BY player_team, season"""

COMPETITION_INJURY_SUMMARY_SQL = f"""{_ALL}{_FLAGGED_ABSENCES},
apps_by AS (
  SELECT competition, CAST(year(match_date) AS INTEGER) AS season, count(DISTINCT (match_id, player_id)) AS n
  FROM named WHERE match_date >= DATE '2023-01-01' GROUP BY ALL
),
abs_by AS (
  SELECT competition, season, count(*) AS absences, count(*) FILTER (WHERE explained) AS explained
  FROM flagged GROUP BY ALL
)
SELECT coalesce(p.competition, a.competition), coalesce(p.season, a.season), coalesce(p.n, 0),
       coalesce(a.absences, 0), coalesce(a.explained, 0),
       CASE WHEN coalesce(a.absences, 0) > 0 THEN a.explained / a.absences END
FROM apps_by p FULL JOIN abs_by a ON p.competition = a.competition AND p.season = a.season"""


def _rate_sql(factor_expr: str, name: str) -> str:
    return f"""{_ALL},
valued AS (SELECT match_id, player_id, pk, match_date, {factor_expr} AS {name}
           FROM keyed WHERE match_date >= DATE '2023-01-01'),
apps_by AS (SELECT {name}, count(DISTINCT (match_id, player_id)) AS n FROM valued GROUP BY ALL),
explained_ids AS (SELECT DISTINCT pk, last_match_date_before_injury, return_date FROM pairs),
abs_by AS (
  SELECT v.{name}, count(DISTINCT (x.pk, x.last_match_date_before_injury, x.return_date)) AS absences
  FROM explained_ids x JOIN (SELECT DISTINCT pk, match_date, {name} FROM valued) v
    ON v.pk = x.pk AND v.match_date = x.last_match_date_before_injury
  GROUP BY ALL
)
SELECT p.{name}, p.n, coalesce(a.absences, 0), coalesce(a.absences, 0) / p.n
FROM apps_by p LEFT JOIN abs_by a ON p.{name} IS NOT DISTINCT FROM a.{name}"""


INJURY_RATE_BY_VENUE_SQL = _rate_sql("venue_name", "venue_name")
INJURY_RATE_BY_TIME_ON_GROUND_SQL = _rate_sql(
    "CAST(floor(time_on_ground_percentage / 10) * 10 AS INTEGER)", "band")

OVERLAPPING_EPISODES_SQL = f"""WITH {_REPORT_LABELS}
SELECT least(a.player, b.player),
       CASE WHEN a.injury <= b.injury THEN a.injury ELSE b.injury END,
       CASE WHEN a.injury <= b.injury THEN a.injury_group ELSE b.injury_group END,
       CASE WHEN a.injury <= b.injury THEN b.injury ELSE a.injury END,
       CASE WHEN a.injury <= b.injury THEN b.injury_group ELSE a.injury_group END,
       greatest(a.min_updated_date, b.min_updated_date), least(a.max_updated_date, b.max_updated_date)
FROM epi a JOIN epi b ON a.pk = b.pk AND a.ik < b.ik
 AND a.min_updated_date <= b.max_updated_date AND b.min_updated_date <= a.max_updated_date"""

REPORT_NAME_MISMATCHES_SQL = f"""WITH {_APPEARANCES}
SELECT min(player), count(*), min(updated_date), max(updated_date)
FROM injury_reports r
WHERE NOT EXISTS (SELECT 1 FROM keyed k WHERE k.match_date >= DATE '2023-01-01' AND k.pk = lower(rtrim(r.player)))
GROUP BY lower(rtrim(player))"""

DEDUP_REPORTS_SQL = """
SELECT player, injury, estimated_return_time, updated_date, min(upload_timestamp), max(upload_timestamp),
       count(DISTINCT upload_timestamp), count(*)
FROM injury_reports GROUP BY ALL"""

DUPLICATE_REPORT_AUDIT_SQL = """
WITH per_upload AS (
  SELECT upload_timestamp, count(*) AS n_rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM injury_reports r2
                                          WHERE r2.upload_timestamp = r.upload_timestamp)) AS exact_repeats
  FROM injury_reports r GROUP BY upload_timestamp
),
firsts AS (
  SELECT player, injury, estimated_return_time, updated_date, min(upload_timestamp) AS first_upload
  FROM injury_reports GROUP BY ALL
),
resc AS (
  SELECT r.upload_timestamp, count(*) FILTER (WHERE r.upload_timestamp > f.first_upload) AS rescraped
  FROM injury_reports r JOIN firsts f
    ON r.player IS NOT DISTINCT FROM f.player AND r.injury IS NOT DISTINCT FROM f.injury
   AND r.estimated_return_time IS NOT DISTINCT FROM f.estimated_return_time
   AND r.updated_date IS NOT DISTINCT FROM f.updated_date
  GROUP BY r.upload_timestamp
)
SELECT upload_timestamp, n_rows, exact_repeats, rescraped FROM per_upload JOIN resc USING (upload_timestamp)"""

CURRENT_INJURY_LIST_SQL = """
WITH known AS (
  SELECT *, row_number() OVER (
    PARTITION BY lower(rtrim(player)), lower(rtrim(injury))
    ORDER BY upload_timestamp DESC, updated_date DESC, estimated_return_time ASC NULLS LAST,
             "index", player, injury) AS rn
  FROM injury_reports WHERE upload_timestamp <= TIMESTAMPTZ '2024-06-30 00:00:00+00'
)
SELECT "index", player, injury, estimated_return_time, updated_date, upload_timestamp
FROM known WHERE rn = 1 AND updated_date >= DATE '2024-06-16'"""

WEEKLY_INJURY_LIST_SIZE_SQL = """
SELECT CAST(date_trunc('week', updated_date) AS DATE) AS week_start,
       count(DISTINCT lower(rtrim(player))) FILTER (
         WHERE injury IS NOT NULL AND lower(rtrim(injury)) <> 'suspension') AS injured,
       count(DISTINCT lower(rtrim(player))) FILTER (WHERE lower(rtrim(injury)) = 'suspension') AS suspended,
       count(*) AS reports
FROM injury_reports GROUP BY ALL"""

INJURY_FACTOR_IMPORTANCE_SQL = f"""{_ALL},
one AS (
  SELECT match_id, player_id, min(pk) AS pk, min(match_date) AS d, min(venue_name) AS venue_name,
         min(CAST(floor(time_on_ground_percentage / 10) * 10 AS INTEGER)) AS time_on_ground_band,
         min(player_position) AS player_position
  FROM keyed WHERE match_date >= DATE '2023-01-01' GROUP BY match_id, player_id
),
labelled AS (
  SELECT o.*,
         least((SELECT count(*) FROM epi e WHERE e.pk = o.pk AND e.max_updated_date < o.d), 3) AS prior_episodes,
         EXISTS (SELECT 1 FROM pairs p WHERE p.pk = o.pk AND p.last_match_date_before_injury = o.d) AS positive
  FROM one o
),
long AS (
  SELECT 'venue_name' AS factor, venue_name AS value, positive FROM labelled
  UNION ALL SELECT 'time_on_ground_percentage', CAST(time_on_ground_band AS VARCHAR), positive FROM labelled
  UNION ALL SELECT 'player_position', player_position, positive FROM labelled
  UNION ALL SELECT 'prior_episodes', CAST(prior_episodes AS VARCHAR), positive FROM labelled
),
counts AS (SELECT factor, value, count(*) AS n, count(*) FILTER (WHERE positive) AS pos FROM long GROUP BY ALL),
h AS (
  SELECT factor, n, pos, CAST(pos AS DOUBLE) / n AS p FROM counts
),
per_factor AS (
  SELECT factor, sum(n) AS total, sum(pos) AS total_pos,
         sum(n * (CASE WHEN p > 0 THEN -p * log2(p) ELSE 0 END
                  + CASE WHEN 1 - p > 0 THEN -(1 - p) * log2(1 - p) ELSE 0 END)) AS weighted
  FROM h GROUP BY factor
),
gain AS (
  SELECT factor, greatest(
    (CASE WHEN total_pos > 0 THEN -(total_pos / total) * log2(total_pos / total) ELSE 0 END
     + CASE WHEN total - total_pos > 0 THEN -(1 - total_pos / total) * log2(1 - total_pos / total) ELSE 0 END)
    - weighted / total, 0.0) AS information_gain
  FROM per_factor
)
SELECT factor, information_gain, CAST(row_number() OVER (ORDER BY information_gain DESC, factor) AS INTEGER)
FROM gain"""

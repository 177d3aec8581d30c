"""Reference SQL (DuckDB dialect) for injury outcomes and recovery curves."""

from absentia.plans.attribution_sql import _APPEARANCES, _REPORT_LABELS

_OUTCOMES = f"""WITH {_REPORT_LABELS}, {_APPEARANCES},
around AS (
  SELECT e.*,
    (SELECT max(match_date) FROM keyed k WHERE k.pk = e.pk AND k.match_date < e.min_updated_date) AS last_match_date,
    (SELECT min(match_date) FROM keyed k WHERE k.pk = e.pk AND k.match_date > e.max_updated_date) AS return_date,
    (SELECT count(DISTINCT match_id) FROM keyed k WHERE k.pk = e.pk
       AND k.match_date BETWEEN e.min_updated_date AND e.max_updated_date) AS matches_while_listed
  FROM epi e
),
teams AS (
  SELECT pk, match_date, competition, player_team FROM keyed
  QUALIFY row_number() OVER (PARTITION BY pk, match_date ORDER BY match_id DESC, player_id DESC) = 1
),
missed AS (
  SELECT a.pk, a.ik, a.injury_group, count(DISTINCT m.match_id) AS n
  FROM around a JOIN teams t ON t.pk = a.pk AND t.match_date = a.last_match_date
  JOIN keyed m ON m.competition = t.competition AND m.player_team = t.player_team AND m.match_date > a.last_match_date
    AND (a.return_date IS NULL OR m.match_date < a.return_date)
  WHERE NOT EXISTS (SELECT 1 FROM keyed o WHERE o.pk = a.pk AND o.match_id = m.match_id)
  GROUP BY ALL
),
outcomes AS (
  SELECT a.*, CAST(date_diff('day', last_match_date, return_date) AS INTEGER) AS days_out,
    CASE WHEN t.competition IS NOT NULL AND t.player_team IS NOT NULL THEN coalesce(n, 0) END AS matches_missed
  FROM around a LEFT JOIN teams t ON t.pk = a.pk AND t.match_date = a.last_match_date
  LEFT JOIN missed m ON m.pk = a.pk AND m.ik = a.ik AND m.injury_group = a.injury_group
)"""

INJURY_OUTCOMES_SQL = f"""{_OUTCOMES}
SELECT injury_group, player, injury, min_updated_date, max_updated_date, last_match_date, return_date, days_out,
       matches_while_listed, matches_missed
FROM outcomes"""

RETURN_TO_PLAY_CURVES_SQL = f"""{_OUTCOMES},
used AS (SELECT * FROM outcomes WHERE last_match_date IS NOT NULL AND matches_while_listed = 0),
spells AS (
  SELECT ik, pk, last_match_date, min(return_date) AS back,
    date_diff('day', last_match_date, coalesce(min(return_date), (SELECT max(match_date) FROM keyed))) AS days
  FROM used GROUP BY ik, pk, last_match_date
),
lengths AS (
  SELECT s.ik, s.days, count(*) AS returned,
    (SELECT count(*) FROM spells o WHERE o.ik = s.ik AND o.days >= s.days) AS at_risk
  FROM spells s WHERE back IS NOT NULL GROUP BY s.ik, s.days
)
SELECT (SELECT min(injury) FROM used u WHERE u.ik = l.ik) AS injury, CAST(days AS INTEGER) AS days, at_risk, returned,
  (SELECT product(1 - p.returned / p.at_risk) FROM lengths p WHERE p.ik = l.ik AND p.days <= l.days) AS share_out
FROM lengths l"""

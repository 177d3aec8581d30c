"""Summaries, report audits and rates against their reference SQL."""

from __future__ import annotations

import pytest

from absentia.plans import report_audits as R
from absentia.plans import summaries as M
from absentia.plans import summaries_sql as S
from tests.helpers import assert_same

CASES = [
    (M.absence_level_attribution, S.ABSENCE_LEVEL_ATTRIBUTION_SQL),
    (M.multi_episode_absences, S.MULTI_EPISODE_ABSENCES_SQL),
    (M.unexplained_absences, S.UNEXPLAINED_ABSENCES_SQL),
    (M.unmatched_episodes, S.UNMATCHED_EPISODES_SQL),
    (M.return_lag_after_listing, S.RETURN_LAG_AFTER_LISTING_SQL),
    (M.player_injury_history, S.PLAYER_INJURY_HISTORY_SQL),
    (M.recurrent_injuries, S.RECURRENT_INJURIES_SQL),
    (M.injury_type_summary, S.INJURY_TYPE_SUMMARY_SQL),
    (M.team_absence_summary, S.TEAM_ABSENCE_SUMMARY_SQL),
    (M.competition_injury_summary, S.COMPETITION_INJURY_SUMMARY_SQL),
    (M.injury_rate_by_venue, S.INJURY_RATE_BY_VENUE_SQL),
    (M.injury_rate_by_time_on_ground, S.INJURY_RATE_BY_TIME_ON_GROUND_SQL),
    (M.overlapping_episodes, S.OVERLAPPING_EPISODES_SQL),
    (M.report_name_mismatches, S.REPORT_NAME_MISMATCHES_SQL),
    (R.dedup_reports, S.DEDUP_REPORTS_SQL),
    (R.duplicate_report_audit, S.DUPLICATE_REPORT_AUDIT_SQL),
    (R.current_injury_list, S.CURRENT_INJURY_LIST_SQL),
    (R.weekly_injury_list_size, S.WEEKLY_INJURY_LIST_SIZE_SQL),
]
IDS = [fn.__name__ for fn, _ in CASES]


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_against_reference_sql(spark, sf_mid, fn, sql):
    assert_same(fn(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_factor_importance_against_reference_sql(spark, request, folder):
    from absentia.plans import factors

    tables = request.getfixturevalue(folder)
    assert_same(factors.injury_factor_importance(spark, tables), S.INJURY_FACTOR_IMPORTANCE_SQL, tables)

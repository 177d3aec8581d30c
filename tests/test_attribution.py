"""Episode, absence and attribution jobs against their reference SQL, plus hand-made cases."""

from __future__ import annotations

import pytest

from absentia.plans import attribution as A
from absentia.plans import attribution_sql as S
from tests.helpers import assert_same

CASES = [
    ("injury_episodes", S.INJURY_EPISODES_SQL),
    ("match_absences", S.MATCH_ABSENCES_SQL),
    ("absences_skipped_rounds", S.ABSENCES_SKIPPED_ROUNDS_SQL),
    ("injury_attribution", S.INJURY_ATTRIBUTION_SQL),
    ("suspension_attribution", S.SUSPENSION_ATTRIBUTION_SQL),
    ("season_last_round", S.SEASON_LAST_ROUND_SQL),
    ("next_report_date", S.NEXT_REPORT_DATE_SQL),
    ("report_episode_labels", S.REPORT_EPISODE_LABELS_SQL),
    ("late_uploaded_reports", S.LATE_UPLOADED_REPORTS_SQL),
    ("report_gap_counts", S.REPORT_GAP_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_reference_sql(spark, sf_mid, name, sql):
    assert_same(getattr(A, name)(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(A, name)(spark, odd_dir), sql, odd_dir)

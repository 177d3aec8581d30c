"""Outcomes of injuries, recovery curves and factor effects, on stored tables and on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from absentia.plans.attribution import injury_attribution
from absentia.plans.factor_effects import factor_effects, injury_factor_effects
from absentia.plans.outcomes import injury_outcomes, outcomes, recovery_curves, return_to_play_curves
from absentia.plans.outcomes_sql import INJURY_OUTCOMES_SQL, RETURN_TO_PLAY_CURVES_SQL
from tests.helpers import assert_same


def day(text: str | None) -> dt.date | None:
    return text and dt.date.fromisoformat(text)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job, sql", [(injury_outcomes, INJURY_OUTCOMES_SQL), (return_to_play_curves, RETURN_TO_PLAY_CURVES_SQL)])
def test_against_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), sql, tables)


def test_attributed_episodes_have_the_same_match_dates(spark, sf_mid):
    columns = ["player", "injury", "injury_group", F.col("last_match_date_before_injury").alias("last_match_date"), "return_date"]
    pairs = injury_attribution(spark, sf_mid).select(*columns).distinct()
    found = injury_outcomes(spark, sf_mid).select("player", "injury", "injury_group", "last_match_date", "return_date")
    assert pairs.count() > 0 == pairs.exceptAll(found).count()


def test_outcomes_by_hand(spark):
    # Ann's team plays weekly. She misses two matches in autumn, then the last one of the year and the first of the next.
    days = ["2023-03-01", "2023-03-08", "2023-03-15", "2023-03-22", "2023-08-30", "2024-03-01", "2024-03-08"]
    apps = [("bo", f"m{i}", "2", day(d), "Cup", "Reds") for i, d in enumerate(days)]
    apps += [("ann", f"m{i}", "1", day(days[i]), "Cup", "Reds") for i in (0, 3, 6)]
    apps += [("cy", "x", "3", day("2023-03-01"), "Cup", None), ("ann", "m0", "1", day(days[0]), "Cup", "Reds")]
    apps = spark.createDataFrame(apps, "player_key string, match_id string, player_id string, match_date date, "
                                       "competition string, player_team string")
    episodes = [("ann", "knee", 1, "2023-03-05", "2023-03-10"), ("ann", "knee", 2, "2023-04-01", "2023-12-01"),
                ("ann", "hip", 1, "2023-03-20", "2023-03-22"), ("bo", "knee", 1, "2024-03-09", "2024-03-10"),
                ("cy", "knee", 1, "2023-03-02", "2023-03-02"), ("di", "hip", 1, "2023-03-02", "2023-03-02")]
    episodes = spark.createDataFrame(
        [(p, i, n, p.title(), i.title(), day(a), day(b)) for p, i, n, a, b in episodes], "player_key string, injury_key string, "
        "injury_group int, player string, injury string, min_updated_date date, max_updated_date date")
    found = outcomes(episodes, apps)
    values = {(r["player_key"], r["injury_key"], r["injury_group"]): (
        r["last_match_date"], r["return_date"], r["days_out"], r["matches_while_listed"], r["matches_missed"]) for r in found.collect()}
    assert values == {
        ("ann", "knee", 1): (day("2023-03-01"), day("2023-03-22"), 21, 0, 2),
        ("ann", "knee", 2): (day("2023-03-22"), day("2024-03-08"), 352, 0, 2),
        ("ann", "hip", 1): (day("2023-03-01"), day("2024-03-08"), 373, 1, 4),
        ("bo", "knee", 1): (day("2024-03-08"), None, None, 0, 0),
        ("cy", "knee", 1): (day("2023-03-01"), None, None, 0, None),
        ("di", "hip", 1): (None, None, None, 0, None)}
    curve = [tuple(r) for r in recovery_curves(found, day("2024-03-08")).orderBy("days").collect()]
    assert curve == [("Knee", 21, 3, 1, pytest.approx(2 / 3)), ("Knee", 352, 2, 1, pytest.approx(1 / 3))]


def test_statistics_are_merged_once_and_stored(spark, odd_dir):
    assert not [f for f in injury_outcomes(spark, odd_dir).inputFiles() if "match_stats_raw" in f or "season_feed" in f]


def test_a_match_whose_rows_disagree_on_its_date_counts_once(spark):
    # Made up for the test: the name is shared by three players of match m, whose rows have three dates.
    apps = spark.createDataFrame([("ann", "m", str(i), day(f"2023-03-0{i}"), "Cup", "Reds") for i in (1, 3, 5)] + [
        ("ann", "n", "1", day("2023-03-03"), "Cup", "Reds"), ("ann", None, "1", day("2023-03-04"), "Cup", "Reds")],
        "player_key string, match_id string, player_id string, match_date date, competition string, player_team string")
    lists = [(1, "2023-03-01", "2023-03-05", 2), (2, "2023-03-02", "2023-03-04", 2), (3, "2023-03-04", "2023-03-06", 1),
             (4, "2023-03-04", "2023-03-04", 0), (5, "2023-03-02", "2023-03-06", 2), (6, None, None, 0)]
    episodes = spark.createDataFrame(
        [("ann", "knee", n, "Ann", "Knee", day(a), day(b)) for n, a, b, _ in lists], "player_key string, injury_key string, "
        "injury_group int, player string, injury string, min_updated_date date, max_updated_date date")
    found = {r["injury_group"]: r["matches_while_listed"] for r in outcomes(episodes, apps).collect()}
    assert found == {n: count for n, _, _, count in lists}


def test_effects_are_the_likeliest_ones(spark):
    rng = np.random.default_rng(4)
    venue, x = rng.integers(0, 3, 900), rng.integers(0, 6, (900, 2)).astype(float)
    y = rng.random(900) < 1 / (1 + np.exp(-(x @ [0.5, -0.3] + venue - 1)))
    rows = [(f"v{v}", *map(float, r), bool(p)) for v, r, p in zip(venue, x, y)]
    odd = [("never", 1.0, 1.0, False), ("always", 1.0, 2.0, True), (None, 1.0, 1.0, True), ("v1", None, 1.0, True)]
    schema = "venue string, a double, b double, positive boolean"
    found = factor_effects(spark.createDataFrame(rows + odd, schema), "venue", ["a", "b"]).collect()
    design, effect = np.column_stack([x, np.eye(3)[venue]]), np.zeros(5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ effect))
        information = design.T @ (design * (p * (1 - p))[:, None])
        effect = effect + np.linalg.solve(information, design.T @ (y - p))
    assert [(r["factor"], r["value"]) for r in found] == [("a", ""), ("b", ""), ("venue", "v0"), ("venue", "v1"), ("venue", "v2")]
    assert np.allclose([r["effect"] for r in found], effect, atol=1e-6)
    assert np.allclose([r["standard_error"] for r in found], np.sqrt(np.diag(np.linalg.inv(information))), atol=1e-6)
    assert factor_effects(spark.createDataFrame(odd, schema), "venue", ["a", "b"]).count() == 0


def test_effects_of_stored_tables(spark, odd_dir):
    found = injury_factor_effects(spark, odd_dir)
    assert {r["factor"] for r in found.collect()} == {"age", "time_on_ground_percentage", "prior_episodes", "venue_name"}

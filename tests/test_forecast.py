"""Survival curves and forecasts of open injuries."""

from __future__ import annotations

import datetime as dt
import os
from statistics import median

import pytest
from pyspark.sql import functions as F

from absentia.operators.survival import median_length, survival_curve
from absentia.plans import common
from absentia.plans.forecast import forecast_returns, open_injury_forecast, weekly_lists
from absentia.plans.report_audits import LIST_AS_OF, current_list
from absentia.schemas import REPORT_SCHEMA
from tests.conftest import data_root

DAY = dt.timedelta(days=1)


def test_curve_counts_unfinished_spells(spark):
    rows = [("knee", 3, True), ("knee", 3, True), ("knee", 5, False), ("knee", 8, True), ("knee", 9, False),
            ("hip", 4, False), ("toe", 2, True)]
    curve = survival_curve(spark.createDataFrame(rows, "injury string, days int, finished boolean"), "injury")
    found = {tuple(r)[:4]: r["share_out"] for r in curve.collect()}
    # Worked by hand: of five knees two end on day 3; on day 8 one of the two left ends.
    assert found == pytest.approx({("knee", 3, 5, 2): 0.6, ("knee", 8, 2, 1): 0.3, ("toe", 2, 1, 1): 0.0})
    assert {tuple(r) for r in median_length(curve, "injury").collect()} == {("knee", 8), ("toe", 2)}
    assert [tuple(r) for r in median_length(curve, "injury", 2).collect()] == [("knee", 8)]


def test_the_list_of_this_week_is_the_current_list(spark, odd_dir):
    reports = common.reports(spark, odd_dir).where("injury is not null and lower(rtrim(injury)) != 'suspension'")
    columns = ["player", "injury", "estimated_return_time", "updated_date"]
    lists = weekly_lists(reports, LIST_AS_OF, 3)
    for week in range(4):
        want = current_list(reports, LIST_AS_OF - 7 * week * DAY).select(*columns)
        got = lists.where(F.col("weeks_ago") == week).select(*columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []


def test_forecast_is_never_missing_nor_past(spark):
    now = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    # Reports made up for this test: one player is back already, one has no estimate, nobody has a past wait.
    rows = [(0, "Ann Lee", "Knee", "1 week", now.date() - 3 * DAY, now - 2 * DAY),
            (1, "Bo Diaz", "Hip", None, now.date() - 3 * DAY, now - 2 * DAY),
            (2, "Cy Ono", "Suspension", "1 week", now.date() - 3 * DAY, now - 2 * DAY)]
    matches = spark.createDataFrame([("ann lee", now.date() - DAY), ("bo diaz", now.date())],
                                    "player_key string, match_date date")
    found = forecast_returns(spark.createDataFrame(rows, REPORT_SCHEMA), matches, now).collect()
    assert [(r["player"], r["predicted_return_date"]) for r in found] == [("Bo Diaz", now.date())]


def test_forecast_beats_the_median_wait(spark):
    tables, today = os.path.join(data_root(), "sf0.1"), LIST_AS_OF.date()
    found = open_injury_forecast(spark, tables).withColumn("player_key", F.lower(F.rtrim("player")))
    matches = common.merged_appearances(spark, tables).select("player_key", "match_date").distinct()
    back = matches.where(F.col("match_date") >= F.lit(today)).groupBy("player_key").agg(F.min("match_date").alias("back"))
    rows = found.join(back, "player_key").collect()
    known = matches.where(F.col("match_date") < F.lit(today))
    reports = common.reports(spark, tables).where(
        (F.col("upload_timestamp") <= F.lit(LIST_AS_OF)) & (F.lower(F.rtrim("injury")) != "suspension"))
    waits = reports.withColumn("player_key", F.lower(F.rtrim("player"))).join(known, "player_key").where(
        "match_date > updated_date").groupBy("player_key", "injury", "updated_date", "upload_timestamp", "index").agg(
        F.min("match_date").alias("next")).select(F.datediff("next", "updated_date")).collect()
    usual = median(r[0] for r in waits) * DAY
    error = sum(abs(r["predicted_return_date"] - r["back"]).days for r in rows)
    constant = sum(abs(max(r["updated_date"] + usual, today) - r["back"]).days for r in rows)
    assert len(rows) >= 100 and error < 0.8 * constant

"""Jobs on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from absentia.operators.appearances import double_text
from absentia.plans import factors, report_audits


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Ann misses rounds 2 to 4 with a knee injury, then plays on; Bob plays every round and is never listed."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rounds = {1: "2023-03-01", 5: "2023-03-29", 6: "2023-04-05"}
    stats = [(f"1{r}", "1", d, str(r), "Ann", "Ash", "Reds") for r, d in rounds.items()]
    stats += [(f"1{r}", "2", f"2023-03-{7 * r - 6:02d}", str(r), "Bob", "Birch", "Reds") for r in range(1, 5)]
    columns = "match_id {0}, player_id {0}, match_date {1}, match_round string, player_first_name string, " \
              "player_last_name string, player_team string"
    spark.createDataFrame(stats, columns.format("string", "string")).write.parquet(f"{folder}/match_stats_raw.parquet")
    spark.createDataFrame([], columns.format("long", "date")).write.parquet(f"{folder}/season_feed.parquet")
    reports = [("Ann Ash", "Knee", "3 weeks", "2023-03-08"), ("ann ash ", "knee", "3 Weeks", "2023-03-08"),
               ("Ann Ash", "Knee", "1-2 weeks", "2023-03-15"), ("Ann Ash", "Knee", "TBC", "2023-03-29"),
               ("Ann Ash", "Suspension", "1 week", "2023-03-15"), ("Cat Cole", "Hip", None, "2023-03-15"),
               ("Cat Cole", "Hip", "1-2 week", "2023-03-22")]
    rows = [(i, *r[:3], day(r[3]), dt.datetime.fromisoformat(r[3])) for i, r in enumerate(reports)]
    spark.createDataFrame(rows, "index long, player string, injury string, estimated_return_time string, "
                                "updated_date date, upload_timestamp timestamp").where(
        "updated_date < '2023-03-29' or estimated_return_time = 'TBC'").write.parquet(f"{folder}/injury_reports.parquet")
    return folder


def test_waits_per_estimate(spark, tables):
    found = {r[0]: tuple(r[1:]) for r in report_audits.return_estimate_accuracy(spark, tables).collect()}
    assert found == {
        "3 Weeks": (1, 1, 21.0, 21, 1),  # two spellings of one report; back on 29 March
        "1-2 weeks": (1, 1, 14.0, 14, 1),
        "TBC": (1, 1, 7.0, None, None),  # the match on the day of the report doesn't count
        None: (1, 0, None, None, None),
        "1-2 week": (1, 0, None, None, None),
    }


def test_rate_by_earlier_episodes(spark, tables):
    # The last report is 14 days after the one before it, so it opens a second episode, on the day of the return.
    # The first episode ended before the matches of 29 March and 5 April, the second one before that of 5 April.
    found = {r[0]: tuple(r[1:]) for r in factors.injury_rate_by_history(spark, tables).collect()}
    assert found == {0: (5, 1, 0.2), 1: (1, 0, 0.0), 2: (1, 0, 0.0)}


def test_numbers_are_written_without_exponent(spark):
    numbers = {7.0: "7", -12.0: "-12", 43.5: "43.5", 12345678.5: "12345678.5", 0.0005: "0.0005", -0.00025: "-0.00025"}
    rows = spark.createDataFrame([(x,) for x in numbers], "x double").select("x", double_text(F.col("x")))
    assert dict(tuple(r) for r in rows.collect()) == numbers

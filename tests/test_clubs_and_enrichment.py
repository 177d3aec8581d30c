"""Clubs of page tables and injuries beside match statistics, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from absentia.functions.html import page_tables, titled_page_tables
from absentia.plans.club_attribution import club_checked_attribution
from absentia.plans.enrichment import match_stats_with_injuries, with_injuries
from absentia.plans.summaries import absence_level_attribution
from absentia.schemas import CLEAN_STATS_SCHEMA


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def table(*players: str, date: str = "March 15, 2023") -> str:
    rows = "".join(f"<tr><td>{p}</td><td>Knee</td><td>TBC</td></tr>" for p in players)
    return f"<table><tr><th>Player</th></tr>{rows}<tr><td>Updated: {date}</td></tr></table>"


def test_a_table_is_titled_by_the_last_heading_before_it():
    page = (f"{table('A')}<h2> <b>Reds</b> &amp; Co\n</h2><h3>News</h3>{table('B')}{table('C')}<h2>Blues"
            f"{table('D')}<H2></H2><table><tr><td><h2>Greens</h2>{table('E')}</td></tr></table>")
    assert [title for title, _ in titled_page_tables(page)] == [None, "Reds & Co", "Reds & Co", "Blues", "", "Greens"]
    assert [rows for _, rows in titled_page_tables(page)] == page_tables(page)
    assert titled_page_tables(None) == titled_page_tables("") == []


def test_namesakes_of_two_clubs_do_not_mix(spark, tmp_path):
    # Both are called Ann Ash. The one of the Reds misses rounds 2 to 4, the one of the Blues rounds 2 and 3; only the
    # Reds list an injury, and a list without a heading names her as well.
    matches = [("11", "1", "2023-03-01", "1", "Reds"), ("15", "1", "2023-03-29", "5", "reds "),
               ("21", "2", "2023-03-02", "1", "Blues"), ("24", "2", "2023-03-23", "4", "Blues")]
    columns = "match_id {0}, player_id {0}, match_date {1}, match_round string, player_team string, " \
              "player_first_name string, player_last_name string"
    stats = spark.createDataFrame([(*m, "Ann", "Ash") for m in matches + matches[:2]], columns.format("string", "string"))
    stats.write.parquet(f"{tmp_path}/match_stats_raw.parquet")
    spark.createDataFrame([], columns.format("long", "date")).write.parquet(f"{tmp_path}/season_feed.parquet")
    pages = [(1, table("Ann Ash", date="March 8, 2023") + f"<h2>REDS</h2>{table('ann ash', 'Ann ASH ')}<h2>Blues</h2>{table()}")]
    spark.createDataFrame(pages, "page_id long, html string").withColumns({
        "url": F.lit("https://lists.example.org"), "captured_at": F.lit("2023-03-16").cast("timestamp")}).write.parquet(
        f"{tmp_path}/injury_pages.parquet")
    found = [tuple(r) for r in club_checked_attribution(spark, str(tmp_path)).collect()]
    assert found == [("1", "Ann ASH", "reds ", day("2023-03-29"), day("2023-03-01"), 5, 28, 5, 1, "Knee",
                      day("2023-03-15"), day("2023-03-15"))]


def test_matches_are_marked_with_the_injuries_around_them(spark):
    explained = spark.createDataFrame(
        [("ann ash", day("2023-03-01"), day("2023-03-29"), 28, 5, ["Hip", "Knee"]),
         ("ann ash", day("2023-03-29"), day("2023-04-20"), 22, 4, ["Toe"])],
        "player_key string, last_match_date_before_injury date, return_date date, days_between_matches int, "
        "rounds_missed int, injuries array<string>")
    days = ["2023-03-01", "2023-03-01", "2023-03-29", "2023-04-20", "2023-04-27", None]
    stats = spark.createDataFrame([(name, d and day(d)) for name in ("Ann Ash ", "Bo") for d in days],
                                  "player_full_name string, match_date date")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in CLEAN_STATS_SCHEMA if f.name not in stats.columns]
    found = with_injuries(stats.select("*", *missing), explained).collect()
    marks = {(r["player_full_name"], str(r["match_date"])): tuple(r)[-5:] for r in found}
    nothing = (None,) * 5
    assert len(found) == 12 and {v for (name, _), v in marks.items() if name == "Bo"} == {nothing}
    assert [marks["Ann Ash ", str(d)] for d in days[1:]] == [
        (["Hip", "Knee"], day("2023-03-29"), 28, 5, None), (["Toe"], day("2023-04-20"), 22, 4, ["Hip", "Knee"]),
        (None, None, None, None, ["Toe"]), nothing, nothing]

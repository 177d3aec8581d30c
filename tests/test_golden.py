"""Hand-derived golden cases for attribution, extraction and cleaning.

Every name, page and statistic below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from absentia.operators import absences as ab
from absentia.operators import episodes as ep
from absentia.operators import html_tables as ht
from absentia.operators.cleaning import clean_stats
from absentia.operators.containment import ATTRIBUTION_COLUMNS, attribute
from absentia.schemas import REPORT_SCHEMA

D = dt.date.fromisoformat


def midnight(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


REPORTS = [
    ("Alex Reed", "Hamstring", "2023-03-21", "2023-03-22"),
    ("Alex Reed", "Hamstring", "2023-04-03", "2023-04-04"),
    ("Alex Reed", "Hamstring", "2023-04-17", "2023-04-18"),
    ("Alex Reed", "Hamstring", "2023-04-17", "2023-04-20"),
    ("Blake Moss", "Suspension", "2023-03-21", "2023-03-22"),
    ("Blake Moss", "suspension", "2023-03-22", "2023-03-23"),
    ("Blake Moss", None, "2023-03-23", "2023-03-24"),
    ("Blake Moss", "Knee", "2023-03-18", "2023-03-19"),
    ("Blake Moss", "Calf", "2023-04-01", "2023-04-02"),
    ("Casey Hart", "Ankle", "2023-08-22", "2023-08-23"),
    ("Casey Hart", "Illness", "2023-08-29", "2023-08-30"),
    ("Drew Lane", "Foot", "2022-08-02", "2022-08-03"),
    ("Drew Lane", "Shoulder", "2024-03-19", "2024-03-20"),
    ("Eden Frost", "Knee", "2023-08-29", "2023-08-30"),
]

APPEARANCES = [
    ("Alex Reed", "North", "2023-03-18", "1"), ("Alex Reed", "North", "2023-04-08", "4"),
    ("Alex Reed", "North", "2023-04-15", "5"), ("Alex Reed", "North", "2023-04-29", "7"),
    ("Blake Moss", "North", "2023-03-18", "1"), ("Blake Moss", "North", "2023-04-01", "3"),
    ("Casey Hart", "East", "2023-08-19", "23"), ("Casey Hart", "South", "2023-09-16", "Semi Finals"),
    ("Drew Lane", "West", "2022-07-30", "20"), ("Drew Lane", "West", "2022-08-13", "22"),
    ("Drew Lane", "West", "2023-03-18", "1"), ("Drew Lane", "West", "2024-04-13", "5"),
    ("Eden Frost", "West", "2023-08-26", "24"),
]

EXPECTED = [
    ("Alex Reed", "North", D("2023-04-08"), D("2023-03-18"), 4, 21, 4, 1, "Hamstring", D("2023-03-21"),
     D("2023-04-03")),
    ("Alex Reed", "North", D("2023-04-29"), D("2023-04-15"), 7, 14, 3, 2, "Hamstring", D("2023-04-17"),
     D("2023-04-17")),
    ("Casey Hart", "South", D("2023-09-16"), D("2023-08-19"), 26, 28, 4, 1, "Ankle", D("2023-08-22"),
     D("2023-08-22")),
    ("Casey Hart", "South", D("2023-09-16"), D("2023-08-19"), 26, 28, 4, 1, "Illness", D("2023-08-29"),
     D("2023-08-29")),
]


def test_attribution_golden_case(spark):
    reports = spark.createDataFrame(
        [(0, p, i, "TBC", D(d), midnight(u)) for p, i, d, u in REPORTS], REPORT_SCHEMA)
    apps = spark.createDataFrame(
        [(str(n), p, t, D(d), r) for n, (p, t, d, r) in enumerate(APPEARANCES, start=1)],
        "match_id string, player_full_name string, player_team string, match_date date, match_round string")
    episodes = ep.injury_episodes(reports)
    absences = ab.absences(apps)
    assert episodes.count() == 9
    assert absences.count() == 4
    got = sorted(tuple(r) for r in attribute(absences, episodes).select(*ATTRIBUTION_COLUMNS).collect())
    assert got == sorted(EXPECTED)


PAGE = """
<table>
  <tr><th>Player</th><th>Injury</th><th>Return</th></tr>
  <tr><td> <b>Alex</b> Reed&nbsp;</td><td>Hamstring</td><td>2-3 weeks</td></tr>
  <tr><td>Finn O&#39;Dell</td><td>Foot &amp; ankle</td><td></td><td>extra</td></tr>
  <tr><td colspan="3">Updated: March 21, 2023</td></tr>
</table>
<table><tr><th>Player</th></tr><tr><td>Updated: March 22, 2023</td></tr></table>
<table><tbody>
  <tr><td>Player</td><td>Injury</td><td>Return</td></tr>
  <tr><td>Blake Moss</td><td>Suspension</td><td>Round 3</td></tr>
  <tr><td>Updated: March 7, 2023</td></tr>
</tbody></table>
"""


def test_extraction_golden_case(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, "<html><p>Down for maintenance</p></html>")],
                                  "page_id long, html string")
    parsed = ht.with_tables(pages, keep=["page_id"])
    rows = ht.report_rows(parsed, ["page_id"], stamp=F.lit(None).cast("timestamp"))
    got = sorted(tuple(r) for r in rows.select("index", "player", "injury", "estimated_return_time",
                                               "updated_date").collect())
    assert got == [(0, "Alex Reed", "Hamstring", "2-3 weeks", D("2023-03-21")),
                   (1, "Finn O'Dell", "Foot & ankle", "", D("2023-03-21")),
                   (2, "Blake Moss", "Suspension", "Round 3", D("2023-03-07"))]
    assert ht.rejected_tables(parsed, ["page_id"]).count() == 0


@pytest.fixture(scope="module")
def landed_row(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/match_stats_raw.parquet").limit(1).cache()


def cleaned(landed_row, on_error="fail", **values):
    df = landed_row.withColumns({k: F.lit(v).cast("string") for k, v in values.items()})
    return clean_stats(df, on_error).first()


def test_cleaning_golden_cases(landed_row):
    assert cleaned(landed_row, effective_disposals="2", disposals="3")["disposal_efficiency_percentage"] == 0.6667
    assert cleaned(landed_row, effective_disposals="1", disposals="32")["disposal_efficiency_percentage"] == 0.0313
    assert cleaned(landed_row, disposals="0")["disposal_efficiency_percentage"] is None
    assert cleaned(landed_row, disposals=None)["disposal_efficiency_percentage"] is None
    row = cleaned(landed_row, hitout_win_percentage="62.5", time_on_ground_percentage="85")
    assert (row["hitout_win_percentage"], row["time_on_ground_percentage"]) == (0.625, 85)
    assert [cleaned(landed_row, subbed=s)["subbed"] for s in ("TRUE", "true", "FALSE", "yes", None)] == [
        True, True, False, False, False]
    assert cleaned(landed_row, player_first_name="Alex", player_last_name=None)["player_full_name"] == "Alex "
    row = cleaned(landed_row, match_date="2023-03-16", match_local_time="19:20:00")
    assert row["match_start_timestamp"] == dt.datetime(2023, 3, 16, 19, 20)
    row = cleaned(landed_row, match_date="2023-03-16", match_local_time=None)
    assert row["match_start_timestamp"] == dt.datetime(2023, 3, 16)
    assert cleaned(landed_row, kicks="")["kicks"] is None
    for bad in ("7.5", "n/a"):
        with pytest.raises(Exception, match="malformed int in kicks"):
            cleaned(landed_row, kicks=bad)
        assert cleaned(landed_row, "null", kicks=bad)["kicks"] is None
    assert cleaned(landed_row, venue_name="v" * 300)["venue_name"] == "v" * 255

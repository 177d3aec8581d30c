"""Table extraction: pages the test renders from known rows must extract back to those rows.

All page content below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from absentia.functions.html import page_tables
from absentia.operators import html_tables as ht
from absentia.sources.tables import archive_time

CAPTURED = dt.datetime(2023, 5, 9, 6, 30, tzinfo=dt.timezone.utc)


def club_table(rows, footer="Updated: May 9, 2023", header=True):
    head = "<tr><th>Player</th><th>Injury</th><th>Estimated Return</th></tr>" if header else ""
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    foot = f"<tr><td>{footer}</td></tr>" if footer is not None else ""
    return f"<table>{head}{body}{foot}</table>"


def pages_df(spark, htmls):
    rows = [(i + 1, f"https://club.example/injuries/{i}", h, CAPTURED) for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, captured_at timestamp")


def extracted(spark, htmls):
    parsed = ht.with_tables(pages_df(spark, htmls), keep=["page_id", "url", "captured_at"])
    reports = ht.report_rows(parsed, ["page_id", "captured_at"], stamp=F.col("captured_at"))
    rejects = ht.rejected_tables(parsed, ["page_id"])
    return reports, rejects


def test_tokeniser_flattens_markup_and_entities():
    html = ("<p>boilerplate</p><table><tr><th>h</th></tr><tr><td> <a href='x'>Tom</a> O&#39;Neil\n</td>"
            "<td><b>Knee</b><br>&amp; ankle</td><td>2-3&nbsp;weeks</td><td>extra</td></tr></table>")
    assert page_tables(html) == [[[], ["Tom O'Neil", "Knee& ankle", "2-3 weeks".strip(), "extra"]]]


def test_nested_table_rows_belong_to_the_nearest_table():
    inner = club_table([["A", "Knee", "TBC"]])
    html = f"<table><tr><td>{inner}</td></tr></table>"
    tables = page_tables(html)
    assert len(tables) == 2
    assert tables[1][1] == ["A", "Knee", "TBC"]


def test_round_trip_with_dirty_cells(spark):
    rows = [["Jack Smith", "Hamstring", "2-3 weeks"], ["Zoë Ng", "Knee", "Season"], ["Ana Li", "", "TBC"]]
    dirty = [["<b>Jack</b> Smith", "Hamstring\n", "2-3 weeks"], ["Zo&euml; Ng", "Knee", "Season"],
             ["Ana Li", "", "TBC"]]
    html = "<div>menu</div>" + club_table(dirty) + club_table([["Ben Fox", "Ankle", "1 week"]],
                                                              footer="Updated: June  12, 2023")
    reports, rejects = extracted(spark, [html])
    got = sorted(tuple(r) for r in reports.select("index", "player", "injury", "estimated_return_time",
                                                  "updated_date").collect())
    want = [(i, *r, dt.date(2023, 5, 9)) for i, r in enumerate(rows)] + [(3, "Ben Fox", "Ankle", "1 week",
                                                                          dt.date(2023, 6, 12))]
    assert got == sorted(want)
    assert rejects.count() == 0
    stamps = [r[0] for r in reports.select(F.unix_micros("upload_timestamp")).distinct().collect()]
    assert stamps == [int(CAPTURED.timestamp()) * 1_000_000]


@pytest.mark.parametrize("table,reason", [
    ("<table></table>", "no_rows"),
    ("<table><tr><th>only header</th></tr></table>", "no_footer_cell"),
    (club_table([["A", "B", "C"]], footer="Updated May 9, 2023"), "no_label"),
    (club_table([["A", "B"]]), "short_row"),
    (club_table([["A", "B", "C"]], footer="Updated: TBC"), "bad_date"),
    (club_table([["A", "B", "C"]], footer="Updated: 9 May, 2023"), "bad_date"),
])
def test_rejections(spark, table, reason):
    good = club_table([["Kept Row", "Knee", "TBC"]])
    reports, rejects = extracted(spark, [good + table])
    assert [tuple(r) for r in rejects.select("table_idx", "reason").collect()] == [(1, reason)]
    assert [r[0] for r in reports.select("player").collect()] == ["Kept Row"]


def test_empty_club_table_is_accepted_without_rows(spark):
    reports, rejects = extracted(spark, [club_table([], footer="Updated: TBC")])
    assert reports.count() == 0 and rejects.count() == 0


def test_archive_time_reads_the_url(spark):
    df = spark.createDataFrame([("https://archive.example.org/web/20230320101500/https://club.example/x",),
                                ("https://club.example/x",), ("https://archive.example.org/web/20231340101500/y",)],
                               "url string")
    got = [r[0] for r in df.select(F.unix_micros(archive_time("url"))).collect()]
    want = int(dt.datetime(2023, 3, 20, 10, 15, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got == [want, None, None]


def test_extraction_over_stored_pages(spark, sf_mid):
    from absentia.plans import extraction

    reports = extraction.extract_reports(spark, sf_mid)
    per_page = reports.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"), F.min("index").alias("lo"),
                                              F.max("index").alias("hi"))
    assert per_page.where((F.col("lo") != 0) | (F.col("hi") != F.col("n") - 1)).count() == 0
    footers = extraction.table_update_dates(spark, sf_mid)
    rejected = extraction.extraction_quarantine(spark, sf_mid)
    accepted_rows = footers.join(rejected, ["page_id", "table_idx"], "left_anti").agg(F.sum("body_rows")).first()[0]
    assert reports.count() == accepted_rows


def test_pages_reach_python_in_small_batches(spark):
    """Arrow batches hold ten thousand pages, and a worker would hold all their parsed tables at once."""
    pages = spark.createDataFrame([(1, "<table><tr><td>a</td></tr></table>")], "page_id long, html string")
    for parsed in (ht.with_tables(pages), ht.with_titled_tables(pages, ["page_id"]), ht.table_rows(pages)):
        plan = parsed._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_capture_lists_are_compared_without_a_broadcast(spark, sf_small):
    """Lists that repeat the same names are small as files and large in memory, too large for the driver."""
    from absentia.plans import extraction

    plan = extraction.list_changes_between_captures(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan

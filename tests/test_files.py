"""Saved pages in several encodings, and CSV files whose columns differ; all made up for the tests."""

from __future__ import annotations

import codecs
import datetime as dt
import gzip

import pytest

from absentia.plans.factors import injury_rate_by_age
from absentia.sources.page_files import decode_page, read_page_files


@pytest.mark.parametrize("content, text", [
    ("é".encode(), "é"),
    (b'<meta charset="windows-1252">\x80 \xe9 &#321;', '<meta charset="windows-1252">€ é &#321;'),
    (b"<meta http-equiv=x content='text/html; charset=ISO-8859-1'>\x93", "<meta http-equiv=x content='text/html; charset=ISO-8859-1'>“"),
    (b'<meta charset="utf-8">\xc3\xa9<meta charset="windows-1252">', '<meta charset="utf-8">é<meta charset="windows-1252">'),
    (codecs.BOM_UTF16_LE + '<meta charset="utf-8">Ł'.encode("utf-16-le"), '<meta charset="utf-8">Ł'),
    (codecs.BOM_UTF8 + '<meta charset="windows-1252">é'.encode(), '<meta charset="windows-1252">é'),
    (b"charset=no-such-one \xc3\xa9 \xff", "charset=no-such-one é �"),
    (b"", ""),
])
def test_a_mark_or_the_first_declaration_decides_the_encoding(content, text):
    assert decode_page(content) == text


def test_saved_pages_are_named_by_number_and_time(spark, tmp_path):
    for name in ("7_1700000000000001.html", "8_-5.html", "notes.html", "9_1.txt"):
        (tmp_path / name).write_bytes("Ō".encode())
    found = {r["page_id"]: r for r in read_page_files(spark, str(tmp_path)).selectExpr(
        "page_id", "html", "unix_micros(captured_at) as micros").collect()}
    assert {i: (r["html"], r["micros"]) for i, r in found.items()} == {7: ("Ō", 1700000000000001), 8: ("Ō", -5)}


def test_rate_by_age(spark, tmp_path):
    # Ann turns 20 between her two matches and misses rounds 2 and 3 with an injury; Bo isn't registered.
    columns = "match_id {0}, player_id {0}, match_date {1}, match_round string, player_first_name string, " \
              "player_last_name string, player_team string"
    rows = [("1", "1", "2023-03-01", "1", "Ann", "Ash", "Reds"), ("4", "1", "2023-03-22", "4", "Ann", "Ash", "Reds"),
            ("1", "2", "2023-03-01", "1", "Bo", "Birch", "Reds")]
    spark.createDataFrame(rows, columns.format("string", "string")).write.parquet(f"{tmp_path}/match_stats_raw.parquet")
    spark.createDataFrame([], columns.format("long", "date")).write.parquet(f"{tmp_path}/season_feed.parquet")
    spark.createDataFrame([(1, "Ann Ash", dt.date(2003, 3, 2))], "player_id long, player_name string, birth_date date"
                          ).write.parquet(f"{tmp_path}/player_register.parquet")
    report = (0, "Ann Ash", "Knee", "TBC", dt.date(2023, 3, 8), dt.datetime(2023, 3, 8))
    spark.createDataFrame([report], "index long, player string, injury string, estimated_return_time string, "
                                    "updated_date date, upload_timestamp timestamp").write.parquet(
        f"{tmp_path}/injury_reports.parquet")
    found = {tuple(r) for r in injury_rate_by_age(spark, str(tmp_path)).collect()}
    assert found == {(19, 1, 1, 1.0), (20, 1, 0, 0.0), (None, 1, 0, 0.0)}

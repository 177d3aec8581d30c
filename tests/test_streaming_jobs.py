"""Streaming jobs on arrivals the tests write: exactly-once output across restarts.

All reports and pages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from absentia.schemas import PAGE_REPORT_SCHEMA, REPORT_SCHEMA
from absentia.streaming import jobs

T0 = dt.datetime(2023, 3, 1, 9, 0, tzinfo=dt.timezone.utc)


def report(i, player, injury, day, hours):
    return (i, player, injury, "TBC", dt.date(2023, 3, day), T0 + dt.timedelta(hours=hours))


def test_dedup_stream_is_exactly_once_across_restarts(spark):
    folder = tempfile.mkdtemp(prefix="dedup-", dir="/tmp")
    first = [report(0, "Ann Lee", "Knee", 1, 0), report(0, "Ann Lee", "Knee", 1, 0), report(1, "Bo Diaz", None, 1, 0)]
    second = [report(0, "Ann Lee", "Knee", 1, 0), report(0, "Ann Lee", "Knee", 8, 170)]
    src, out, ck = f"{folder}/in", f"{folder}/out", f"{folder}/ck"
    for arrival in (first, second, []):
        if arrival:
            spark.createDataFrame(arrival, REPORT_SCHEMA).write.mode("append").parquet(src)
        jobs.dedup_report_stream(spark, src, out, ck, max_files=1)
    got = Counter(tuple(r) for r in spark.read.parquet(out).collect())
    want = Counter(set(tuple(r) for r in spark.createDataFrame(first + second, REPORT_SCHEMA).collect()))
    assert got == want


def test_episode_state_matches_batch_sessions(spark):
    folder = tempfile.mkdtemp(prefix="sessions-", dir="/tmp")
    rows = [report(0, "Ann Lee", "Knee", d, h) for h, d in enumerate([1, 8, 15, 29, 29, 30])]
    rows += [report(1, "Ann Lee ", "knee", 14, 40), report(2, "Bo Diaz", "Suspension", 3, 41)]
    src, log, ck = f"{folder}/in", f"{folder}/days", f"{folder}/ck"
    for part in (rows[:4], rows[4:]):
        spark.createDataFrame(part, REPORT_SCHEMA).write.mode("append").parquet(src)
        jobs.report_day_stream(spark, src, log, ck, max_files=1)
    got = sorted(tuple(r) for r in jobs.current_sessions(spark, log).collect())
    # Dates 1, 8, 14, 15 join (gaps of 13 days or less); 29 starts a new session (14 days later).
    assert got == [("Ann Lee", "Knee", dt.date(2023, 3, 1), dt.date(2023, 3, 15), 4),
                   ("Ann Lee", "Knee", dt.date(2023, 3, 29), dt.date(2023, 3, 30), 3)]


def test_ingest_stream_restart_adds_only_new_captures(spark):
    folder = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    table = ("<table><tr><th>Player</th></tr><tr><td>{p}</td><td>Knee</td><td>TBC</td></tr>"
             "<tr><td>Updated: March 1, 2023</td></tr></table>")
    pages = [(i, f"https://club.example/{i}", table.format(p=f"Player {i}"), T0) for i in range(4)]
    schema = "page_id long, url string, html string, captured_at timestamp"
    src, out, quarantine, ck = f"{folder}/in", f"{folder}/out", f"{folder}/q", f"{folder}/ck"
    for part in (pages[:2], pages[2:], []):
        if part:
            spark.createDataFrame(part, schema).write.mode("append").parquet(src)
        jobs.ingest_reports(spark, src, out, quarantine, ck, spark.createDataFrame([], schema).schema, max_files=1)
    got = sorted((r["page_id"], r["player"]) for r in jobs.read_batches(spark, out, PAGE_REPORT_SCHEMA).collect())
    assert got == [(i, f"Player {i}") for i in range(4)]

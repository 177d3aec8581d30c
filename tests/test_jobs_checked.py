"""Jobs without a reference-SQL twin, checked against exact or brute-force computations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from absentia.operators import episodes as ep
from absentia.plans import common
from absentia.plans import extraction as X
from absentia.plans import summaries as M
from absentia.session import run_dir
from absentia.sources.tables import is_archived, live_url


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_approx_players_within_five_percent(spark, sf_mid):
    est = {r["injury"]: (r["reports"], r["players_estimate"]) for r in M.approx_players_per_injury(spark, sf_mid).collect()}
    reports = ep.with_report_keys(ep.injury_only(common.reports(spark, sf_mid)))
    exact = {r["injury"]: (r["reports"], r["players"]) for r in reports.groupBy("injury_key").agg(
        F.min("injury").alias("injury"), F.count(F.lit(1)).alias("reports"),
        F.count_distinct("player_key").alias("players")).collect()}
    assert est.keys() == exact.keys()
    for k, (n, players) in exact.items():
        assert est[k][0] == n
        assert abs(est[k][1] - players) <= 0.05 * players


def _rank_ok(values, q, got):
    """``got`` is a value present in ``values`` whose rank is within 1% (rounded up) of q * len."""
    values = sorted(values)
    n = len(values)
    slack = math.ceil(0.01 * n)
    target = q * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and any(abs(r - target) <= slack for r in ranks)


def test_episode_length_quantiles(spark, sf_mid):
    eps = ep.injury_episodes(common.reports(spark, sf_mid)).select(
        "injury_key", (F.datediff("max_updated_date", "min_updated_date") + 1).alias("days")).collect()
    lengths = defaultdict(list)
    for r in eps:
        lengths[r["injury_key"]].append(r["days"])
    out = M.episode_length_quantiles(spark, sf_mid).collect()
    assert len(out) == len(lengths)
    for r in out:
        values = lengths[r["injury"].rstrip().lower()]
        assert r["episodes"] == len(values)
        assert _rank_ok(values, 0.5, r["p50_days"]) and _rank_ok(values, 0.9, r["p90_days"])


def test_absence_duration_quantiles(spark, sf_mid):
    per = M.absence_level_attribution(spark, sf_mid).select(F.year("return_date").alias("s"),
                                                            "days_between_matches").collect()
    days = defaultdict(list)
    for r in per:
        days[r["s"]].append(r["days_between_matches"])
    for r in M.absence_duration_quantiles(spark, sf_mid).collect():
        values = days[r["season"]]
        assert r["absences"] == len(values)
        for q, c in ((0.25, "p25_days"), (0.5, "p50_days"), (0.75, "p75_days")):
            assert _rank_ok(values, q, r[c])


def test_backfill_is_extraction_of_archived_pages(spark, sf_mid):
    extracted = X.extract_reports(spark, sf_mid)
    archived = common.pages(spark, sf_mid).where(is_archived("url")).select("page_id")
    want = extracted.join(archived, "page_id", "left_semi").drop("page_id")
    assert rows(X.backfill_reports(spark, sf_mid)) == rows(want)


def test_append_latest_adds_the_newest_live_captures(spark, sf_mid):
    pages = common.pages(spark, sf_mid).where(~is_archived("url")).select("page_id", "url", "captured_at").collect()
    newest = {}
    for p in pages:
        key = (p["captured_at"], p["page_id"])
        if p["url"] not in newest or key > newest[p["url"]][0]:
            newest[p["url"]] = (key, p["page_id"])
    ids = [v[1] for v in newest.values()]
    extracted = X.extract_reports(spark, sf_mid).where(F.col("page_id").isin(ids)).drop("page_id")
    want = rows(common.reports(spark, sf_mid)) + rows(extracted)
    assert rows(X.append_latest_reports(spark, sf_mid)) == want


def test_list_changes_match_brute_force(spark, sf_mid):
    run = X.extract(spark, common.pages(spark, sf_mid), run_dir(spark, "list-changes-check"))
    kept = {r["page_id"] for r in run.parsed.where(F.exists("tables", lambda t: t["reason"].isNull())).collect()}
    pages = common.pages(spark, sf_mid).select("page_id", live_url("url").alias("u"), "captured_at").collect()
    keys = defaultdict(dict)
    for r in run.reports.collect():
        k = (r["player"].rstrip().lower(), r["injury"].rstrip().lower() if r["injury"] is not None else None)
        spell = keys[r["page_id"]].get(k)
        cand = (r["player"], r["injury"])
        keys[r["page_id"]][k] = cand if spell is None else min(spell, cand, key=lambda x: (x[0], x[1] or ""))
    by_url = defaultdict(list)
    for p in pages:
        if p["page_id"] in kept:
            by_url[p["u"]].append((p["captured_at"], p["page_id"]))
    want = Counter()
    for u, caps in by_url.items():
        caps.sort()
        prev = {}
        for at, pid in caps:
            cur = keys.get(pid, {})
            for k in cur.keys() - prev.keys():
                want[(u, pid, cur[k][0], cur[k][1], "added")] += 1
            for k in prev.keys() - cur.keys():
                want[(u, pid, prev[k][0], prev[k][1], "removed")] += 1
            prev = cur
    got = Counter((r["page_url"], r["page_id"], r["player"], r["injury"], r["change"])
                  for r in X.list_changes_between_captures(spark, sf_mid).collect())
    assert got == want and sum(want.values()) > 0


def test_attribution_with_backfill_against_reference_sql(spark, sf_mid):
    from absentia.plans.attribution_sql import INJURY_ATTRIBUTION_SQL
    from tests.helpers import assert_same

    folder = run_dir(spark, "backfill-attribution-check")
    union = common.reports(spark, sf_mid).unionByName(X.extract_reports(spark, sf_mid).drop("page_id"))
    union.write.parquet(f"{folder}/injury_reports.parquet")
    for t in ("match_stats_raw", "season_feed"):
        spark.read.parquet(f"{sf_mid}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    assert_same(X.attribution_with_backfill(spark, sf_mid), INJURY_ATTRIBUTION_SQL, folder)


def test_preview_is_the_first_five_backfill_rows(spark, sf_mid):
    archived = common.pages(spark, sf_mid).where(is_archived("url")).select("page_id")
    all_rows = X.extract_reports(spark, sf_mid).join(archived, "page_id", "left_semi").collect()
    first = sorted(all_rows, key=lambda r: (r["upload_timestamp"], r["page_id"], r["index"]))[:5]
    assert [tuple(r) for r in X.preview_rows(spark, sf_mid).collect()] == [tuple(r) for r in first]


def test_report_staleness(spark, sf_mid):
    footers = X.table_update_dates(spark, sf_mid).where(F.col("updated_date").isNotNull()).collect()
    captured = {r["page_id"]: r["captured_at"] for r in common.pages(spark, sf_mid).select(
        "page_id", F.to_utc_timestamp("captured_at", "UTC").alias("captured_at")).collect()}
    want = Counter()
    for r in footers:
        cap = captured[r["page_id"]].date()
        want[(r["page_id"], r["table_idx"], r["updated_date"], cap, (cap - r["updated_date"]).days)] += 1
    assert rows(X.report_staleness(spark, sf_mid)) == want

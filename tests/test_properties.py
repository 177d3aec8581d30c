"""Properties of the operators, sink behaviour, and plan shape.

Interval joins are checked against brute-force pairs on small random inputs
the tests build, episodes against Spark's session windows, and sinks by
writing twice.  Every name and report in this file is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from absentia.operators import episodes as ep
from absentia.operators.containment import contains_join, overlap_self_join
from absentia.plans import attribution as A
from absentia.schemas import REPORT_SCHEMA
from absentia.sources.sinks import SchemaMismatch, append_table, create_table, replace_table

DAY0 = dt.date(2023, 1, 1)


def day(n: int) -> dt.date:
    return DAY0 + dt.timedelta(days=n)


def random_intervals(rng, n, keys, max_len):
    out = []
    for i in range(n):
        lo = rng.randrange(400)
        out.append((rng.choice(keys), i, day(lo), day(lo + rng.randrange(max_len))))
    return out


@pytest.mark.parametrize("seed,strict", [(1, True), (2, False), (3, True)])
def test_containment_join_equals_brute_force(spark, seed, strict):
    rng = random.Random(seed)
    outer = random_intervals(rng, 120, ["a", "b", "c"], 200)
    inner = random_intervals(rng, 160, ["a", "b", "d"], 40)
    o = spark.createDataFrame(outer, "k string, oid int, olo date, ohi date")
    i = spark.createDataFrame(inner, "k string, iid int, ilo date, ihi date")
    got = Counter((r["oid"], r["iid"]) for r in
                  contains_join(o, i, "k", ("olo", "ohi"), ("ilo", "ihi"), strict, bucket_days=7).collect())
    want = Counter()
    for k1, oid, olo, ohi in outer:
        for k2, iid, ilo, ihi in inner:
            inside = (olo < ilo and ohi > ihi) if strict else (olo <= ilo and ohi >= ihi)
            if k1 == k2 and inside:
                want[(oid, iid)] += 1
    assert got == want and sum(want.values()) > 0


def test_overlap_join_equals_brute_force(spark):
    rng = random.Random(9)
    rows = [(k, f"inj{rng.randrange(5)}", lo, hi) for k, _, lo, hi in random_intervals(rng, 150, ["a", "b"], 60)]
    rows = [(k, inj, i, lo, hi) for i, (k, inj, lo, hi) in enumerate(rows)]
    df = spark.createDataFrame(rows, "k string, inj string, id int, lo date, hi date")
    got = Counter((r["id_a"], r["id_b"], r["overlap_start"], r["overlap_end"])
                  for r in overlap_self_join(df, "k", "lo", "hi", "inj", bucket_days=10).collect())
    want = Counter()
    for k1, inj1, id1, lo1, hi1 in rows:
        for k2, inj2, id2, lo2, hi2 in rows:
            if k1 == k2 and inj1 < inj2 and max(lo1, lo2) <= min(hi1, hi2):
                want[(id1, id2, max(lo1, lo2), min(hi1, hi2))] += 1
    assert got == want and sum(want.values()) > 0


def test_in_order_episodes_equal_session_windows(spark):
    # Made-up reports uploaded in report-date order.
    rng = random.Random(4)
    rows, t = [], dt.datetime(2023, 1, 2, 9, 0)
    for player in ["Ann Lee", "Bo Diaz"]:
        d = 0
        for _ in range(25):
            d += rng.choice([0, 7, 7, 13, 14, 15, 30])
            t += dt.timedelta(hours=1)
            rows.append((0, player, "Knee", "TBC", day(d), t))
    reports = spark.createDataFrame(rows, REPORT_SCHEMA)
    got = Counter((r["player"], r["min_updated_date"], r["max_updated_date"])
                  for r in ep.injury_episodes(reports).collect())
    sessions = reports.groupBy("player", F.session_window(F.col("updated_date").cast("timestamp"), "13 days")).agg(
        F.min("updated_date").alias("lo"), F.max("updated_date").alias("hi"))
    want = Counter((r["player"], r["lo"], r["hi"]) for r in sessions.collect())
    assert got == want


def test_episodes_do_not_depend_on_partitioning(spark, odd_dir):
    reports = spark.read.parquet(f"{odd_dir}/injury_reports.parquet")
    base = Counter(tuple(r) for r in ep.injury_episodes(reports).select(*ep.EPISODE_COLUMNS).collect())
    shuffled = reports.repartition(7, F.rand(3)).orderBy(F.rand(5))
    again = Counter(tuple(r) for r in ep.injury_episodes(shuffled).select(*ep.EPISODE_COLUMNS).collect())
    assert base == again


def test_sinks(spark):
    folder = tempfile.mkdtemp(prefix="sinks-", dir="/tmp")
    rows = spark.createDataFrame([(0, "Ann Lee", "Knee", "TBC", DAY0, dt.datetime(2023, 1, 2))], REPORT_SCHEMA)
    append_table(rows, f"{folder}/append", REPORT_SCHEMA)
    append_table(rows, f"{folder}/append", REPORT_SCHEMA)
    assert spark.read.parquet(f"{folder}/append").count() == 2
    create_table(rows, f"{folder}/create")
    with pytest.raises(Exception):
        create_table(rows, f"{folder}/create")
    replace_table(rows, f"{folder}/replace", REPORT_SCHEMA)
    replace_table(rows, f"{folder}/replace", REPORT_SCHEMA)
    assert spark.read.parquet(f"{folder}/replace").count() == 1
    with pytest.raises(SchemaMismatch):
        append_table(rows.drop("index"), f"{folder}/append", REPORT_SCHEMA)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_attribution_plan_has_no_nested_loop(spark, sf_small):
    plan = _plan(A.attribution_pairs(spark, sf_small))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_season_last_round_is_not_a_window(spark, sf_small):
    plan = _plan(A.season_last_round(spark, sf_small))
    assert "Window" not in plan


def test_collapsed_copies_number_like_the_reference(spark):
    # Made-up reports: a copied report, a late upload of an older report, and a
    # second report opening an episode on the copied report's date.
    from absentia.plans.attribution_sql import INJURY_EPISODES_SQL
    from tests.helpers import assert_same

    t = [dt.datetime(2023, 3, d, 9, 0, tzinfo=dt.timezone.utc) for d in (2, 22, 23, 24, 25)]
    rows = [
        (0, "Ann Lee", "Knee", "TBC", day(59), t[0]),
        (0, "Ann Lee", "Knee", "TBC", day(79), t[1]),
        (0, "Ann Lee", "Knee", "TBC", day(79), t[1]),
        (1, "Ann Lee", "Knee", "TBC", day(59), t[2]),
        (0, "Ann Lee", "Knee ", "2 weeks", day(79), t[3]),
        (0, "Ann Lee", "Knee", "TBC", day(80), t[4]),
        (0, "Ann Lee", "Knee", "TBC", day(80), t[4]),
        (0, "Bo Diaz", None, "TBC", day(80), t[4]),
    ]
    folder = tempfile.mkdtemp(prefix="copies-", dir="/tmp")
    spark.createDataFrame(rows, REPORT_SCHEMA).write.parquet(f"{folder}/injury_reports.parquet")
    reports = spark.read.parquet(f"{folder}/injury_reports.parquet")
    assert_same(ep.injury_episodes(reports).select(*ep.EPISODE_COLUMNS), INJURY_EPISODES_SQL, folder)


def test_bucketed_previous_equals_lag(spark):
    from pyspark.sql import Window

    from absentia.operators.sequences import with_previous

    rng = random.Random(12)
    rows = [("hot" if rng.random() < 0.6 else rng.choice(["a", "b"]), i,
             dt.datetime(2023, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 60))) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, id int, ts timestamp")
    got = {r["id"]: r["prev_id"] for r in
           with_previous(df, "k", ["ts", "id"], "id", F.to_date("ts")).collect()}
    want = {r["id"]: r["p"] for r in
            df.select("id", F.lag("id").over(Window.partitionBy("k").orderBy("ts", "id")).alias("p")).collect()}
    assert got == want

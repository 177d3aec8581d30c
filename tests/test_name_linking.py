"""Name linking on made-up names, and connected components against a union-find brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from absentia.plans.name_linking import connected_components, link_names, match_key


def test_spelling_variants_link(spark):
    # Names below are invented for the test.
    reports = spark.createDataFrame(
        [("Tom O’Neil",), ("Zoe Ng ",), ("Jack SMITH",), ("Thomas Reid",), ("Nobody Here",), ("Sam Lee",)],
        "player string")
    apps = spark.createDataFrame(
        [("1", "Tom O'Neil"), ("2", "Zoë Ng"), ("3", "Jack Smith"), ("4", "Tom Reid"), ("5", "Sam Lee"),
         ("6", "Sam Lee")], "player_id string, player_full_name string")
    got = {r["player"]: (r["method"], r["player_id"], r["ambiguous"], tuple(r["candidate_ids"]))
           for r in link_names(spark, reports, apps).collect()}
    assert got["Tom O’Neil"] == ("exact", "1", False, ("1",))
    assert got["Zoe Ng "] == ("exact", "2", False, ("2",))
    assert got["Jack SMITH"] == ("exact", "3", False, ("3",))
    assert got["Thomas Reid"] == ("initial_surname", "4", False, ("4",))
    assert got["Nobody Here"] == ("none", None, False, ())
    assert got["Sam Lee"] == ("exact", None, True, ("5", "6"))


def test_match_key(spark):
    df = spark.createDataFrame([("  ÉLODIE   D’Arcy ",)], "n string")
    assert df.select(match_key("n")).first()[0] == "elodie d'arcy"


def test_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(f"v{rng.randrange(60)}", f"v{rng.randrange(60)}") for _ in range(70)]
    edges += [("a0", "a1"), ("a1", "a2"), ("a2", "a3"), ("a3", "a4")]  # a chain needs several rounds
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), set()).add(node)
    want = {frozenset(g) for g in groups.values()}
    df = spark.createDataFrame(edges, "a string, b string")
    comp = connected_components(spark, df).groupBy("component").agg(F.collect_set("node").alias("nodes"))
    got = {frozenset(r["nodes"]) for r in comp.collect()}
    assert got == want
    mins = comp.select("component", F.array_min("nodes").alias("m")).collect()
    assert all(r["component"] == r["m"] for r in mins)


def test_attribution_by_player_id(spark):
    # Made-up tables: a player whose report drops an accent, and two namesakes.
    import datetime as dt
    import tempfile

    from absentia.plans import attribution, name_linking

    folder = tempfile.mkdtemp(prefix="link-", dir="/tmp")
    landed = [
        ("1", "1", "2023-03-18", "1", "Zoë", "Ng", "North"), ("2", "1", "2023-04-08", "4", "Zoë", "Ng", "North"),
        ("1", "2", "2023-03-18", "1", "Sam", "Lee", "East"), ("3", "2", "2023-03-25", "2", "Sam", "Lee", "East"),
        ("1", "3", "2023-03-18", "1", "Sam", "Lee", "West"), ("2", "3", "2023-04-08", "4", "Sam", "Lee", "West"),
    ]
    spark.createDataFrame(landed, "match_id string, player_id string, match_date string, match_round string, "
                                  "player_first_name string, player_last_name string, player_team string") \
        .write.parquet(f"{folder}/match_stats_raw.parquet")
    spark.createDataFrame([(9, 9, dt.date(2022, 5, 1), "1", "Old", "Timer", "South")],
                          "match_id long, player_id long, match_date date, match_round string, "
                          "player_first_name string, player_last_name string, player_team string") \
        .write.parquet(f"{folder}/season_feed.parquet")
    t = dt.datetime(2023, 3, 26, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(0, "Zoe Ng", "Knee", "TBC", dt.date(2023, 3, 25), t),
                           (1, "Sam Lee", "Ankle", "TBC", dt.date(2023, 3, 25), t)],
                          "index long, player string, injury string, estimated_return_time string, "
                          "updated_date date, upload_timestamp timestamp") \
        .write.parquet(f"{folder}/injury_reports.parquet")
    by_id = [(r["player"], r["injury"], r["player_id"]) for r in
             name_linking.attribution_by_player_id(spark, folder).collect()]
    by_name = attribution.attribution_pairs(spark, folder).count()
    assert by_id == [("Zoe Ng", "Knee", "1")]
    assert by_name == 0

"""Vector clusters, repaired conversations and judged addresses against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from absentia.llm.clusters import LARGEST, cluster_vectors
from absentia.llm.conversations import digests, repair
from absentia.llm.url_filter import cascade, judge

VECTORS = "vec_id long, embedding array<float>, label int, cluster string"
TURNS = "conv_id long, turn long, role string, text string, edit string"


def plain_clusters(rows, size: int, k: int, rounds: int):
    kept = {i: [int(np.floor(64 * float(np.float32(x)))) for x in v] for i, v in rows
            if v and len(v) == size and all(x is not None and abs(x) < LARGEST / 64 for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        own = {i: nearest(v)[1] for i, v in kept.items()}
        for j in range(len(centroids)):
            members = [kept[i] for i in kept if own[i] == j]
            if members:
                centroids[j] = [sum(c) // len(members) for c in zip(*members)]
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (*reversed(nearest(v)), hashes[nearest(v)[1]]) for i, v in kept.items()}


def test_clusters_match_plain_arithmetic(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 16))
    rows = [(i, (centres[i % 5] + rng.normal(size=16) * 0.3).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(40)] + [(400, [0.0] * 16), (401, [0.0] * 16)]
    odd = [(500, None), (501, []), (502, [1.0] * 15), (503, [None] + [1.0] * 15), (504, [float("nan")] + [1.0] * 15),
           (505, [float("inf")] + [1.0] * 15), (506, [1e30] * 16)]
    table = spark.createDataFrame([(i, v, None, "x") for i, v in rows + odd], VECTORS).repartition(5)
    found = cluster_vectors(table, size=16, clusters=7).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid_sha256"]) for r in found} == plain_clusters(
        rows + odd, 16, 7, 3)
    assert len(found) == len(rows) and {r["inertia"] for r in found} == {sum(r["distance"] for r in found)}
    for cluster in {r["cluster"] for r in found}:
        own = [r for r in found if r["cluster"] == cluster]
        assert {r["cluster_inertia"] for r in own} == {sum(r["distance"] for r in own)}


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 4, 1, ""), (2, [-0.5] * 4, 1, "")], VECTORS)
    found = cluster_vectors(table, size=4).collect()
    assert len({r["cluster"] for r in found}) == 2 and {r["distance"] for r in found} == {0}
    assert cluster_vectors(table.limit(0), size=4).count() == 0


def fault(said, earlier) -> str:
    core = said[1].strip(" \t\n\x0b\x0c\r")
    return "" if not core else "=" if said in earlier else "." if core[-1] in ".!?" else "~"


def plain_repair(turns):
    """Every list of edits that can matter, kept as text for each list of roles so far."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}
    roles = {"u": "user", "a": "assistant"}
    best = {"": (0, "", ())}

    def insert(ways):
        for _ in range(2):
            for state, (cost, audit, out) in list(ways.items()):
                new = (cost + 3, audit + "I", (*out, (roles[after[state]], "")))
                ways[after[state]] = min(ways.get(after[state], new), new)
        return ways

    for i, (role, text) in enumerate(turns):
        kind, new = fault((role, text), turns[:i]), {}
        for state, (cost, audit, out) in insert(dict(best)).items():
            ways = [(state, (cost + 4, audit + "D", out))]
            if kind in (".", "~"):
                more = 3 * (kind == "~")
                if role[:1] == after[state] or role[:1] == "s" and not state:
                    ways.append((role[0], (cost + more, audit + "K", (*out, (role, text)))))
                ways.append((after[state], (cost + 3 + more, audit + "R", (*out, (roles[after[state]], text)))))
            for end, way in ways:
                new[end] = min(new.get(end, way), way)
        best = new
    cost, audit, out = min(way for state, way in insert(best).items() if state in ("", "a"))
    return cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


@pytest.mark.parametrize("block_bits", [1, 12])
def test_repairs_match_a_search_of_all_edits(spark, block_bits):
    rng = random.Random(11)
    # Chat turns made up for this test.
    talks = {conv: [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]),
                     rng.choice(["Yes.", "No!", "Why", "Well?", "So it is.", " \t", "", "a" * 40, "é. "]))
                    for _ in range(rng.randint(1, 12))] for conv in range(150)}
    talks[200] = [("user", "One."), ("assistant", "Two.")] * 3
    talks[201] = [("system", f"Rule {i}.") for i in range(6)]
    talks[202] = [("user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(300)]
    rows = [(conv, turn, *said, "x") for conv, talk in talks.items() for turn, said in enumerate(talk)]
    rng.shuffle(rows)
    repaired, about = repair(spark.createDataFrame(rows, TURNS), block_bits)
    found = {r["conv_id"]: r for r in digests(repaired).collect()}
    told = {r["conv_id"]: r for r in about.collect()}
    assert set(found) == set(told) == set(talks)
    for conv, talk in talks.items():
        assert (told[conv]["cost"], found[conv]["audit"], found[conv]["repaired_sha256"]) == plain_repair(talk), talk
        kinds = [fault(said, talk[:i]) for i, said in enumerate(talk)]
        assert [told[conv][c] for c in ("gaps", "blank", "duplicate", "truncated")] == [
            0, kinds.count(""), kinds.count("="), kinds.count("~")]
        initials = [role[0] for role, _ in talk]
        assert told[conv]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))


def test_conversations_with_nulls_gaps_and_no_rows(spark):
    rows = [(1, None, "user", "Hi.", ""), (1, 3, "assistant", "Yes.", ""), (1, 3, "assistant", "Yes.", ""),
            (1, 7, None, "Odd.", ""), (2, None, None, None, "")]
    repaired, about = repair(spark.createDataFrame(rows, TURNS))
    told = {r["conv_id"]: r.asDict() for r in about.collect()}
    assert told[1] == {"conv_id": 1, "gaps": 3, "blank": 0, "duplicate": 1, "truncated": 0, "illegal": 2, "cost": 8}
    assert told[2] == {"conv_id": 2, "gaps": 0, "blank": 1, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 4}
    assert {r["conv_id"]: r["audit"] for r in digests(repaired).collect()} == {1: "KKDD", 2: "D"}
    repaired, about = repair(spark.createDataFrame([], TURNS))
    assert digests(repaired).count() == about.count() == 0


RULES = [("net", "/", "allow"), ("bad.net", "", "block"), ("a.bad.net", "/ok", "allow"), ("net", "/x/long/path", "block"),
         ("Twice.net", "/", "allow"), ("twice.net", "/", "block"), ("", "/", "block"), (None, "/", "block")]


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fit = [(len(h + p), len(h), v == "block", h + p) for h, p, v in ((h and h.lower(), p, v) for h, p, v in RULES)
           if h and ("." + host).endswith("." + h) and path.startswith(p)]
    best = max(fit, default=None)
    return host, path, best and best[3], "block" if best and best[2] else "allow"


def test_addresses_match_plain_rules(spark):
    urls = [None, "", "net", "net/x", "http://", "://net/", "HTTP://BAD.net", "http://bad.net?x=/", "http://é.bad.net/é",
            "http://a.bad.net/ok?://b", "http://b.a.bad.net/okay#/", "http://notbad.net/", "http://net", "http://net/",
            "http://c.net/x/long/path/1", "http://bad.net/x/long/path/1", "http://twice.net/", "http://q.org/x",
            "http://net:80/", "http://" + "a." * 3000 + "net/" + "x" * 3000, "a\nb://net/\n", "http://.net/"]
    urls += [f"http://h{i}.{random.Random(i).choice(['net', 'bad.net', 'org'])}/{i}" for i in range(300)]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r["page_id"]: tuple(r)[1:] for r in judge(pages, rules).collect()}
    assert found == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert judge(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judge(pages, rules.limit(0), "block").collect()} == {"block"}


def test_cascade_is_exact_for_all_keys(spark):
    from absentia.llm.url_filter import holds

    universe = spark.range(30_000).selectExpr("cast(id as string) as key")
    levels = cascade(universe, universe.where("key % 7 = 0"), 3000)
    rows = universe.selectExpr("cast(key as long) as id", "xxhash64(key) as first", "xxhash64(key, 1) as second").toPandas()
    assert len(levels) > 2
    assert (holds(levels, rows["first"].to_numpy(), rows["second"].to_numpy()) == (rows["id"] % 7 == 0)).all()

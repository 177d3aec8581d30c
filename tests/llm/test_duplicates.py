"""Near duplicates and repeated passages against brute force, on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from absentia.llm import near_duplicates as near, repeated_text
from absentia.llm.common import among, without
from absentia.llm.embeddings import near_vectors
from absentia.llm.groups import connected_components
from absentia.llm.near_duplicates import near_duplicates
from absentia.llm.repeated_text import remove_repeats


def groups(n: int, links) -> list[int]:
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found[i] == 0 for i in range(61)) and all(found[i] == 100 for i in range(100, 160))


def test_rows_are_dropped_and_preselected_by_id(spark):
    ids = [*range(-50, 300), None, 7, 2**40]
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    gone = spark.createDataFrame([(i,) for i in range(0, 300, 3)] + [(2**40,), (12345,)], "doc_id long")
    want = [i for i in ids if i is None or i < 0 or i % 3 and i != 2**40]
    left = without(rows, gone, "doc_id")
    assert left.columns == rows.columns
    assert sorted(r["text"] for r in left.collect()) == sorted(f"t{i}" for i in want)
    found = [r["doc_id"] for r in among(rows, gone, "doc_id").collect()]
    assert set(range(0, 300, 3)) | {2**40} <= set(found) and len(found) < 120
    assert without(rows, gone.limit(0), "doc_id").count() == len(ids)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(5, 80))]
        for _ in range(6):
            copy = [rng.choice(words) if rng.random() < 0.02 else w for w in base]
            texts.append(" ".join(copy))
    texts += [None, "", " \t", "one", "ONE", "one two", texts[0].upper()]

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets = [shingles(t) for t in texts]
    links = [(i, j) for j in range(len(sets)) for i in range(j)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    want = {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, groups(len(sets), links)))}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("component_id", F.lit("x"))
    found = near_duplicates(docs, 3, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_no_pair_is_lost_in_a_crowd_of_texts_with_one_template(spark, monkeypatch):
    monkeypatch.setattr(near, "CROWD", 1)
    template, texts = " ".join(f"t{i}" for i in range(75)), []
    for i in range(200):
        # 110 of 136 words in common: 80.9 %.  The third text shares the template alone.
        shared = " ".join(f"s{i}_{k}" for k in range(35))
        texts += [f"{template} {shared} " + " ".join(f"{c}{i}_{k}" for k in range(13)) for c in "ab"]
        texts.append(f"{template} " + " ".join(f"c{i}_{k}" for k in range(45)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, 1, 80).collect()}
    assert found == {i: i - (i % 3 == 1) for i in range(600)}


def test_neighbours_are_those_with_an_equal_prefix_that_agree():
    signature = np.zeros((7, near.VALUES), np.uint8)
    signature[1] = 1
    signature[3, :10] = 1
    prefix = np.array([5, 5, 5, 5, 8, 9, 9])
    assert near.neighbours(prefix, signature, near.VALUES - 10).tolist() == [0, 1, 0, 0, 4, 5, 5]
    assert near.neighbours(prefix, signature, near.VALUES - 9).tolist() == [0, 1, 0, 3, 4, 5, 5]
    assert near.neighbours(prefix[:0], signature[:0], 1).tolist() == []


@pytest.mark.parametrize("percent, shared, own", [(80, 121, 15), (85, 115, 10)])
def test_candidates_hold_similar_texts_but_no_chains_of_others(spark, percent, shared, own):
    # Made-up texts.  Pairs are just similar enough; all others have a third of their words in common.
    texts = [" ".join([f"t{k}" for k in range(60)] + [f"{i}s{k}" for k in range(shared - 60)] + [f"{i}{c}{k}" for k in range(own)])
             for i in range(400) for c in "ab"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    links = near._candidates(near._sketches(docs, 1), docs, 1, percent).collect()
    found = {tuple(sorted((r["a"], r["b"]))) for r in links}
    pairs = {(i, i + 1) for i in range(0, 800, 2)}
    assert len(found & pairs) >= 0.995 * len(pairs)
    assert len(found - pairs) <= 4


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((20, 32))
    vectors = [(b + rng.standard_normal(32) * 0.2).tolist() for b in base for _ in range(6)]
    vectors += [vectors[0], [0.0] * 32, None, [float("nan")] * 32, [None] * 32, []]
    labels = [i // 12 for i in range(120)] + [0, 0, 0, 0, 0, 0]
    labels[5] = None
    rows = list(zip(range(len(vectors)), vectors, labels))
    good = [i for i, v, lab in rows if lab is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    unit = {i: np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in good}
    links = [(i, j) for j in good for i in good if i < j and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.93]
    n = np.bincount(np.array(links).ravel(), minlength=len(rows))
    want = {i: (n[i], c) for i, c in enumerate(groups(len(rows), links))}
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == want


def without_repeats(texts):
    """Bytes, removed bytes, spans and what is kept of each text, by comparing all strings of 100 bytes."""
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        hit = bytearray(len(data))
        for a in range(len(data) - 99):
            if data[a:a + 100] in seen:
                hit[a:a + 100] = b"\1" * 100
            seen.add(data[a:a + 100])
        spans = sum(h and (k == 0 or not hit[k - 1]) for k, h in enumerate(hit))
        want[i] = (len(data), sum(hit), spans, bytes(c for c, h in zip(data, hit) if not h))
    return want


def kept_parts(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeats(docs).collect()}


def test_repeats_match_brute_force(spark):
    rng = random.Random(4)
    base = "".join(rng.choice("abcdé 😀") for _ in range(600))
    texts = [None, "", "ab" * 200, base, base]
    for i in range(60):
        parts = [base[(a := rng.randint(0, 500)):a + rng.randint(0, 200)] + str(i) for _ in range(3)]
        texts.append("".join(parts))
    assert kept_parts(spark, texts) == without_repeats(texts)


def test_a_line_in_very_many_texts_is_not_sorted_in_one_task(spark, monkeypatch):
    rng = random.Random(8)
    line = "".join(rng.choice("abcdefgh ") for _ in range(130))
    texts = ["".join(rng.choice("ijklmé") for _ in range(90)) + line[rng.randint(0, 40):]
             + "".join(rng.choice("nopqr") for _ in range(90)) for _ in range(80)]
    sorted_together, compare = [], repeated_text._compare

    def watched(rows, length):
        sorted_together.extend(r["count"] for r in rows.groupBy("key").count().collect())
        return compare(rows, length)

    monkeypatch.setattr(repeated_text, "_compare", watched)
    monkeypatch.setattr(repeated_text, "CROWD", 10, raising=False)
    assert kept_parts(spark, texts) == without_repeats(texts)
    assert max(sorted_together, default=0) <= 10


@pytest.mark.parametrize("operator, schema", [
    (near_duplicates, "doc_id long, text string"), (remove_repeats, "doc_id long, text string"),
    (near_vectors, "vec_id long, embedding array<float>, label int")])
def test_empty_tables_give_empty_results(spark, operator, schema):
    assert operator(spark.createDataFrame([], schema)).count() == 0

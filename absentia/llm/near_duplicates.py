"""Near-duplicate texts by neighbours in sorted orders of MinHash signatures.

A text is the set of its word shingles.  Its MinHash values, read in several
orders, place it in as many sorted orders of signatures, where similar sets
share long prefixes.  Each text meets its neighbours with a common prefix, and
those whose whole signatures agree often enough are candidates.  Where a prefix
is shared by a crowd, such as texts made from one template, it tells too little;
there, texts are candidates if they share one of their rarest shingles, which
all similar enough sets do.  Candidates only say which texts have to meet: these
are then compared on their full sets, and the links found there decide.

Texts with equal sets are collapsed first and need no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from absentia.llm.common import among, store, text_chunks
from absentia.llm.groups import connected_components, forest, pair_blocks
from absentia.llm.text_arrays import Substrings, lower_ascii, mix, words
from absentia.sources.tables import read_table

#: MinHash values of a signature, and orders in which they are read.
VALUES = 64
ORDERS = 24
#: Length of a common prefix, and the texts that make a crowd.
DEPTH = 4
CROWD = 500
#: Chance that a pair of similar enough texts is no candidate although it shares a prefix.
MISS = 1e-7
#: Counters for how often shingles occur in crowds; shingles share them.
COUNTERS = 1 << 22
#: Texts compared at once.
BLOCK = 400

_rng = np.random.default_rng(11)
_MULTIPLIERS = _rng.integers(0, 1 << 31, VALUES).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_ADDENDS = _rng.integers(0, 1 << 32, VALUES).astype(np.uint32)
_PICKS = np.array([_rng.permutation(VALUES)[:DEPTH] for _ in range(ORDERS)])


def shingles(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles of ``size`` words in lower case (A-Z), sorted; and where each begins.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    data = lower_ascii(data)
    starts, ends, first = words(data, bounds)
    hashes, n = Substrings(data).hashes(starts, ends), np.diff(first)
    text = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(hashes)) - first[text] if len(hashes) else np.zeros(0, np.int64)
    rolled = np.zeros(len(hashes), np.uint64)
    for i in range(size):
        within = place + i < n[text]
        rolled[within] = mix(rolled[within] + hashes[np.flatnonzero(within) + i] + np.uint64(i))
    whole = (place + size <= n[text]) | (place == 0)
    rolled, text = rolled[whole], text[whole]
    order = np.lexsort((rolled, text))
    rolled, text = rolled[order], text[order]
    new = np.ones(len(rolled), bool)
    new[1:] = (rolled[1:] != rolled[:-1]) | (text[1:] != text[:-1])
    return rolled[new], np.searchsorted(text[new], np.arange(len(n) + 1))


def signatures(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values of non-empty sets, a row each."""
    short, at = (sets >> np.uint64(32)).astype(np.uint32), starts[:-1]
    return np.column_stack([np.minimum.reduceat(short * a + b, at) for a, b in zip(_MULTIPLIERS, _ADDENDS)])


def _prefixes(signature: np.ndarray) -> np.ndarray:
    """A hash of the first values of the signature in each order."""
    key = np.broadcast_to(np.arange(ORDERS, dtype=np.uint64) * np.uint64(97), (len(signature), ORDERS))
    for i in range(DEPTH):
        key = mix(key * np.uint64(31) + signature[:, _PICKS[:, i]].astype(np.uint64))
    return key.view(np.int64)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles``, two hashes of the whole set, a byte of each MinHash value, and the prefixes in each order."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in text_chunks(batch.column("text")):
                sets, starts = shingles(data, bounds, size)
                n = np.diff(starts)
                some = np.flatnonzero(n)
                total, mixed = np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64)
                near, signature = np.zeros((len(n), ORDERS), np.int64), np.zeros((len(n), VALUES), np.uint8)
                if len(some):
                    begins = np.append(starts[some], len(sets))
                    total[some] = np.add.reduceat(sets, begins[:-1])
                    mixed[some] = np.add.reduceat(mix(sets), begins[:-1])
                    values = signatures(sets, begins)
                    near[some], signature[some] = _prefixes(values), values.astype(np.uint8)
                packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(VALUES), len(n), [None, pa.py_buffer(signature)])
                lists = pa.FixedSizeListArray.from_arrays(pa.array(near.ravel()), ORDERS).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:last], pa.array(n), pa.array(total.view(np.int64)),
                     pa.array(mixed.view(np.int64)), packed.cast(pa.binary()), lists],
                    ["doc_id", "n_shingles", "total", "mixed", "signature", "near"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, total long, mixed long, signature binary, near array<long>")


def least_agreement(percent: int) -> int:
    """How many MinHash values of two sets with a similarity of ``percent`` % agree, but for a chance of :data:`MISS`."""
    p, below, least = percent / 100, 0.0, 0
    while least < VALUES:
        below += comb(VALUES, least) * p**least * (1 - p) ** (VALUES - least)
        if below > MISS:
            break
        least += 1
    return least


def neighbours(near: np.ndarray, signature: np.ndarray, least: int) -> np.ndarray:
    """For each row the first one that agreeing rows lead to; ``near``, sorted, holds equal prefixes side by side.

    Rows agree if they share the prefix and at least ``least`` values of their signatures.
    """
    links, step = [np.zeros((0, 2), np.int64)], 1
    rows = np.arange(len(near))
    while True:
        rows = rows[rows + step < len(near)]
        rows = rows[near[rows] == near[rows + step]]
        if not len(rows):
            return forest(len(near), np.concatenate(links))
        agree = rows[(signature[rows] == signature[rows + step]).sum(axis=1) >= least]
        links.append(np.column_stack([agree, agree + step]))
        step += 1


def _neighbour_links(places: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between agreeing neighbours among ``places(near, doc_id, signature)``, in all orders."""
    least = least_agreement(percent)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, ids, signature = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, VALUES), np.uint8)

        def linked(end: int) -> pa.RecordBatch:
            first = neighbours(near[:end], signature[:end], least)
            own = np.flatnonzero(first != np.arange(end))
            return pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(ids[first[own]])], ["a", "b"])

        for batch in batches:
            values = batch.column("signature").cast(pa.binary(VALUES))
            values = np.frombuffer(values.buffers()[1], np.uint8, len(values) * VALUES, values.offset * VALUES)
            near = np.concatenate([near, batch.column("near").to_numpy()])
            ids = np.concatenate([ids, batch.column("doc_id").to_numpy()])
            signature = np.concatenate([signature, values.reshape(-1, VALUES)])
            # The last prefix may go on in the next batch.
            end = int(np.searchsorted(near, near[-1])) if len(near) else 0
            yield linked(end)
            near, ids, signature = near[end:], ids[end:], signature[end:]
        yield linked(len(near))

    return places.repartition("near").sortWithinPartitions("near").mapInArrow(link, "a long, b long")


def rarest(sets: np.ndarray, starts: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """The rarest shingles of each set, by ``counts``: the shingle, its set, and if it is among the very rarest.

    Let two sets have a Jaccard similarity of ``percent`` % or more.  Then the first shingle they share, in order of
    rarity, is returned for both, and as one of the very rarest for the smaller set.  Shingles that occur once are
    left out.
    """
    n = np.diff(starts)
    of = np.repeat(np.arange(len(n)), n)
    count = counts[sets % np.uint64(len(counts))]
    order = np.lexsort((sets, count, of))
    place = np.arange(len(sets)) - starts[of]
    # Sets of n and of at most n shingles have at least the first number in common, the smaller one the second.
    common, common_small = -(-percent * n // 100), -(-2 * percent * n // (100 + percent))
    keep = (place <= (n - common)[of]) & (count[order] > 1)
    return sets[order][keep], of[keep], (place <= (n - common_small)[of])[keep]


def _crowd_candidates(docs: DataFrame, crowd: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` that lead from each text of ``crowd(doc_id)`` to all that are similar enough."""
    texts = among(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), crowd, "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, _, data, bounds in text_chunks(batch.column("text")):
                seen += np.bincount((shingles(data, bounds, size)[0] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["counter", "n"])

    found = texts.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).where("n > 1").select(
        F.col("counter").cast("int"), F.least("n", F.lit(65535)).cast("int").alias("n")).toArrow()
    counts = np.ones(COUNTERS, np.uint16)
    counts[found.column("counter").to_numpy()] = found.column("n").to_numpy()

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, _, data, bounds in text_chunks(batch.column("text")):
                shingle, text, very = rarest(*shingles(data, bounds, size), counts, percent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingle.view(np.int64)), pa.array(ids[first + text]), pa.array(very)], ["shingle", "doc_id", "very"])

    places = store(texts.mapInArrow(pick, "shingle long, doc_id long, very boolean").join(crowd, "doc_id", "left_semi"), "places")
    # A join on stored tables, so that a shingle of very many texts can be split.
    firsts = places.groupBy("shingle").agg(F.min(F.when(F.col("very"), F.col("doc_id"))).alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = store(firsts.where("n > 1 and first is not null").select("shingle", "first"), "firsts")
    return places.join(firsts, "shingle").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))


def _candidates(sketches: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` that lead from each text to all that are similar enough: among neighbours, and within crowds."""
    places = sketches.select("doc_id", "signature", F.explode("near").alias("near"))
    regions = store(places.groupBy("near").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "regions")
    quiet, crowded = regions.where(F.col("n") <= CROWD).select("near"), regions.where(F.col("n") > CROWD).select("near")
    links = _neighbour_links(among(places, quiet, "near").join(quiet, "near", "left_semi"), percent)
    if not crowded.isEmpty():
        places = among(places.select("doc_id", "near"), crowded, "near").join(crowded, "near", "left_semi")
        links = links.unionByName(_crowd_candidates(docs, store(places.select("doc_id").distinct(), "crowd"), size, percent))
    return links.where("a != b").distinct()


def similar_pairs(sets: np.ndarray, starts: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of sets whose Jaccard similarity is at least ``percent`` %, compared in full."""
    n = np.diff(starts)
    ids, codes = np.unique(sets, return_inverse=True)
    marked, found = np.zeros(len(ids), bool), []
    for i in range(len(n) - 1):
        own = codes[starts[i]:starts[i + 1]]
        marked[own] = True
        both = np.add.reduceat(marked[codes[starts[i + 1]:]], starts[i + 1:-1] - starts[i + 1], dtype=np.int64)
        marked[own] = False
        near = np.flatnonzero(100 * both >= percent * (n[i] + n[i + 1:] - both)) + i + 1
        found.append(np.column_stack([np.full(len(near), i), near]))
    return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs(doc_id, text)``, ids being integers.

    Two texts are linked if their sets of ``size``-word shingles have a Jaccard similarity of at least
    ``percent`` %.  ``component_id`` is the smallest id that links lead to, and ``kept`` marks the text that has
    it.  Null texts and texts without words have no shingles and are linked with nothing.  Rows that repeat an
    id stay repeated.  Other columns are ignored.
    """
    sketches = store(_sketches(docs, size), "sketches")
    same = ["n_shingles", "total", "mixed"]
    firsts = store(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "sets")
    distinct = sketches.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    clusters = connected_components(_candidates(distinct.dropDuplicates(["doc_id"]), docs, size, percent))
    sizes = store(clusters.groupBy("component").agg(F.count(F.lit(1)).alias("n")), "sizes")
    clusters = store(clusters.join(sizes, "component"), "clusters")
    texts = among(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), clusters, "id").join(clusters, "id")

    def compare(group: pa.Table) -> pa.Table:
        ids, order = np.unique(group.column("id").to_numpy(), return_index=True)
        parts = [shingles(data, bounds, size) for _, _, data, bounds in text_chunks(
            group.column("text").take(pa.array(order)).combine_chunks())]
        starts = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(s) for _, s in parts]))))
        links = similar_pairs(np.concatenate([s for s, _ in parts]), starts, percent)
        root = forest(len(ids), links)
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    links = pair_blocks(texts, F.col("n"), "id", BLOCK).select("component", "part", "id", "text").groupBy(
        "component", "part").applyInArrow(compare, "a long, b long")
    components = store(connected_components(links), "components")
    # Joins on stored tables, so that a set or component shared by very many texts can be split.
    firsts = store(firsts.join(components, firsts["first"] == components["id"], "left").select(
        *same, F.coalesce("component", "first").alias("component_id")), "sets")
    found = sketches.select("doc_id", *same).join(firsts, same, "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus, by three-word shingles at 85 %."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), 3, 85)

"""Near-duplicate embeddings by lattice hashing.

In each of several tables, a random projection takes the unit vectors to eight
dimensions, where the nearest point of the E8 lattice is a vector's home cell.
A vector is also entered in the cells nearest to its home, so vectors that a
cell border parts still meet.  Vectors that share a cell are compared by their
cosine in double precision; nothing is linked on the lattice alone.

Equal vectors are collapsed first.  Each pair is counted in the first cell
that both share, so pairs are never written out.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from absentia.llm.common import store
from absentia.llm.groups import connected_components, forest, pair_blocks
from absentia.llm.text_arrays import mix
from absentia.sources.tables import read_table

TABLES = 6
#: Neighbouring cells entered besides the home cell.
PROBES = 2
#: Distance in the lattice between vectors at the least cosine, on average over projections.
REACH = 0.6
#: Vectors compared at once, and pairs of them.
BLOCK = 1000
PAIRS = 1 << 20
#: What vectors that meet have in common; ``part`` cuts up cells that hold very many.
GROUP = ["label", "size", "cell", "part"]


def _roots() -> np.ndarray:
    """The 240 shortest steps between points of the lattice."""
    whole = [v for v in itertools.product((-1, 0, 1), repeat=8) if sum(map(abs, v)) == 2]
    half = [v for v in itertools.product((-0.5, 0.5), repeat=8) if sum(v) % 2 == 0]
    return np.array(whole + half)


ROOTS = _roots()


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice to each row of ``x``.

    The lattice is the integer vectors with an even sum, and the same moved by a half in every coordinate.
    """
    def even(y: np.ndarray) -> np.ndarray:
        out = np.rint(y)
        off = y - out
        odd = np.flatnonzero(out.sum(1) % 2)
        worst = np.abs(off[odd]).argmax(1)
        out[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        return out

    whole, half = even(x), even(x - 0.5) + 0.5
    nearer = ((x - half) ** 2).sum(1) < ((x - whole) ** 2).sum(1)
    return np.where(nearer[:, None], half, whole)


def cells(unit: np.ndarray, cosine: float, seed: int = 5) -> np.ndarray:
    """Hashes of the cells of unit vectors: vectors x tables x (1 + PROBES)."""
    n, size = unit.shape
    scale = REACH / np.sqrt(2 * (1 - cosine) * 8 / max(size, 8))
    rng, out = np.random.default_rng(seed), np.zeros((n, TABLES, 1 + PROBES), np.uint64)
    weights = np.arange(1, 9).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for table in range(TABLES):
        # Columns at right angles, as far as the vectors have room for them.
        axes = np.linalg.qr(rng.standard_normal((max(size, 8), 8)))[0][:size]
        x = unit @ axes * scale + rng.uniform(0, 2, 8)
        home = nearest_point(x)
        steps = ROOTS[np.argsort(-(x - home) @ ROOTS.T, axis=1, kind="stable")[:, :PROBES]]
        points = np.concatenate([home[:, None], home[:, None] + steps], 1)
        keys = np.rint(2 * points).astype(np.int64).astype(np.uint64)
        out[:, table] = mix((mix(keys + weights) * weights).sum(2, dtype=np.uint64) + np.uint64(table))
    return out


def _unit(column: pa.Array, size: int) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _first_shared(own: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of rows of ``own``, the least cell that both share in the first table where they share any."""
    none = np.iinfo(np.int64).max
    out, left = np.full(len(a), none), np.arange(len(a))
    for table in range(TABLES):
        x, y = own[a[left], table], own[b[left], table]
        least = np.where((x[:, :, None] == y[:, None]).any(2), x, none).min(1)
        out[left] = least
        left = left[least == none]
    return out


def _begins(rows: pa.Table) -> np.ndarray:
    """Where each group begins in sorted rows."""
    new = np.arange(rows.num_rows) == 0
    for name in GROUP:
        column = rows.column(name).combine_chunks()
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def _links(rows: pa.Table, cosine: float) -> Iterator[pa.RecordBatch]:
    """Links within whole groups of vectors of one size: each linked vector, the smallest one that it leads to,
    and how many vectors it was linked with.  Works through about ``PAIRS`` pairs at once."""
    starts = np.append(_begins(rows), rows.num_rows)
    rows = rows.combine_chunks()
    ids, copies, cell, home, block = (rows.column(c).to_numpy() for c in ("id", "copies", "cell", "home", "block"))
    unit = _unit(rows.column("embedding").combine_chunks(), rows.column("size")[0].as_py())
    own = rows.column("cells").combine_chunks().flatten().to_numpy().reshape(len(ids), TABLES, -1)
    near, n = [], 0
    for first, last in itertools.pairwise(starts):
        group = unit[first:last]
        near.append(np.argwhere(np.triu(group @ group.T >= cosine, 1)) + first)
        n += len(near[-1])
        if n < PAIRS and last < len(ids):
            continue
        a, b = np.concatenate(near).T
        # A pair counts in the first cell that both share, and there in one part.
        here = ((block[a] != block[b]) | home[a]) & (_first_shared(own, a, b) == cell[a])
        a, b, near, n = a[here], b[here], [], 0
        nodes, ends = np.unique(ids[np.concatenate((a, b))], return_inverse=True)
        x, y = ends[:len(a)], ends[len(a):]
        root = forest(len(nodes), np.column_stack([x, y]))
        linked = np.bincount(x, copies[b], len(nodes)) + np.bincount(y, copies[a], len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root]), pa.array(linked.astype(np.int64))],
                                         ["a", "b", "n"])


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Links within each group of sorted rows; a group that goes on in the next batch waits for it."""
    def found(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        for size in pc.unique(rows.column("size")):
            yield from _links(rows.filter(pc.equal(rows.column("size"), size)), cosine)

    waiting = []
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([*waiting, batch])
            last = int(_begins(rows)[-1])
            yield from found(rows.slice(0, last))
            waiting = rows.slice(last).to_batches()
    if waiting:
        yield from found(pa.Table.from_batches(waiting))


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors(vec_id, embedding, label)``.

    Vectors of equal, non-null label are linked if their cosine is at least ``cosine``.  ``n_links`` counts the
    vectors linked directly, ``component_id`` is the smallest id that links lead to.  Vectors that are null,
    empty, zero, or hold a null or non-finite value are linked with nothing, nor are those of different
    lengths.  Other columns are ignored; rows that repeat an id count as vectors of their own.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.col("embedding").cast("array<double>").alias("embedding"))
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = good & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    usable = rows.where(F.coalesce(good, F.lit(False)))
    key = F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.transform("embedding", lambda x: (x + 0.0).cast(
        "string"))), 256)
    usable = usable.withColumn("same", key)
    copies = store(usable.groupBy("same").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("label").cast("string").alias("label"),
        F.any_value("embedding").alias("embedding")), "vectors").withColumn("size", F.size("embedding"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                own = batch.take(pa.array(np.flatnonzero(sizes == size)))
                keys = cells(_unit(own.column("embedding"), size), cosine).reshape(own.num_rows, -1).view(np.int64)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), keys.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [*(own.column(c) for c in ("id", "copies", "label", "size")), own.column("embedding"),
                     lists.cast(pa.list_(pa.int64()))], ["id", "copies", "label", "size", "embedding", "cells"])

    placed = copies.select("id", "copies", "label", "size", "embedding").mapInArrow(
        place, "id long, copies long, label string, size int, embedding array<double>, cells array<long>")
    cell = GROUP[:-1]
    entries = placed.withColumn("cell", F.explode(F.array_distinct("cells")))
    shared = store(entries.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "cells")
    met = pair_blocks(entries.join(shared, cell), F.col("n"), "id", BLOCK).drop("n")
    links = store(met.repartition(*GROUP).sortWithinPartitions(*GROUP, "id").mapInArrow(
        partial(_compare, cosine=cosine), "a long, b long, n long"), "vector-links")
    components = connected_components(links)
    counts = links.groupBy("a").agg(F.sum("n").alias("others"))
    classes = copies.select("same", "id", "copies").join(counts.withColumnRenamed("a", "id"), "id", "left").join(
        components, "id", "left")
    classes = store(classes.select("same", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                   F.coalesce("component", "id").alias("component_id")), "vector-classes")
    every = rows.select("vec_id", F.when(F.coalesce(good, F.lit(False)), key).alias("same")).join(classes, "same", "left")
    component = F.coalesce("component_id", "vec_id")
    return every.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                        (component == F.col("vec_id")).alias("kept"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings with the same label."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))

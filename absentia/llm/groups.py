"""Groups of linked rows: connected components, and pairs within large groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from absentia.llm.common import store


def _smallest(edges: DataFrame, include_self: bool) -> DataFrame:
    """The smallest neighbour of each ``u``; stored, so that the join with it can split a much-linked ``u``."""
    least = F.min("v")
    return store(edges.groupBy("u").agg((F.least(F.col("u"), least) if include_self else least).alias("low")), "lows")


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for each id in ``links(a, b)``: the smallest id that can be reached from it.

    Alternates two steps until nothing changes: every node links its larger neighbours, then its smaller ones,
    to the smallest.  Components end as stars around their smallest id.  Both steps are an aggregate and a join
    over the links alone, and each round is written to the shared folder.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = store(edges, "links"), None
    while True:
        # Stars are done: then every node with a smaller neighbour has one, which has none itself.
        state = edges.agg(F.count(F.lit(1)), F.countDistinct("u"), F.sum(F.col("v").cast("decimal(38,0)"))).first()
        inner = state[0] and edges.select(F.col("v").alias("u")).join(edges.select("u"), "u", "left_semi").limit(1).count()
        if not inner and state[0] == state[1] or state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_smallest(both, True), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = store(large.where("u != v").distinct(), "links")
        small = large.join(_smallest(large, False), "u")
        small = small.select(F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                                               F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
        edges = store(small.select("e.u", "e.v").where("u != v").distinct(), "links")
    roots = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        roots.withColumn("component", F.col("id")))


def pair_blocks(rows: DataFrame, n: Column, key: str, block: int) -> DataFrame:
    """Cut groups of ``n`` rows into blocks of about ``block`` and give each pair of blocks its own ``part``.

    Any two rows of a group meet in at least one part, and no part has more than about two blocks of rows.  Rows
    of small groups are in one part only.  Rows of one block meet wherever their block meets another; ``home``
    marks the one part where such pairs count, for those who count them.
    """
    blocks = F.ceil(n / block)
    own = F.pmod(F.xxhash64(key), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    rows = rows.withColumn("_own", own).withColumn("_other", other)
    # With two blocks or more, a block meets itself wherever it meets another.
    rows = rows.where((blocks == 1) | (F.col("_own") != F.col("_other")))
    part = F.least("_own", "_other") * blocks + F.greatest("_own", "_other")
    home = F.col("_other") == F.when((F.col("_own") == 0) & (blocks > 1), 1).otherwise(0)
    return rows.withColumn("part", part).withColumn("home", home).withColumn("block", F.col("_own")).drop("_own", "_other")


def forest(n: int, links: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that ``links``, an array of pairs, connect it with."""
    root = np.arange(n)
    if not len(links):
        return root
    a, b = links.T
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = np.minimum(new, new[root])
        new = new[new]
        if (new == root).all():
            return root
        root = new

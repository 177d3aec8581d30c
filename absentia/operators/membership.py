"""Joins that move only the rows that may have a partner.

A join on keys shuffles and sorts whole rows.  Where rows are wide and few of
them have a partner, a bitmap of the other side's keys first tells which may;
the rest stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of one bitmap: 8 MB, a broadcast of bounded size however many keys there are.
FILTER_BITS = 1 << 26


def _marked(rows: DataFrame, members: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """``rows`` with the column ``flag``: true for each row whose ``keys`` are in ``members`` and for few others."""
    slot = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS))
    words = members.select(slot.alias("__slot")).groupBy(F.shiftright("__slot", 6).alias("__word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(__slot & 63 AS int)))").alias("__bits"))
    found = rows.withColumn("__slot", slot).withColumn("__word", F.shiftright("__slot", 6)).join(
        F.broadcast(words), "__word", "left")
    bit = F.getbit("__bits", F.col("__slot").bitwiseAND(F.lit(63)).cast("int"))
    return found.withColumn(flag, F.coalesce(bit == 1, F.lit(False))).drop("__slot", "__word", "__bits")


def without(rows: DataFrame, members: DataFrame, keys: list[str]) -> DataFrame:
    """The ``rows`` whose ``keys`` are not in ``members``, repeats included; types of the keys must be equal.

    The first key is looked up alone as well: it has fewer values, so its bitmap stays sparse when that of all keys
    fills up.  Then more rows are moved, which costs time but changes no result.
    """
    members = members.select(*keys)
    marked = _marked(_marked(rows, members, keys[:1], "__first"), members, keys, "__all")
    possible = F.col("__first") & F.col("__all")
    moved = marked.where(possible).join(members, keys, "left_anti")
    return marked.where(~possible).select(*rows.columns).unionByName(moved.select(*rows.columns))


def with_partners(rows: DataFrame, partners: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` left-joined with ``partners``, which have few of their ``keys``; types of the keys must be equal."""
    marked = _marked(rows, partners, keys, "__possible")
    moved = marked.where("__possible").drop("__possible").join(partners, keys, "left")
    return marked.where("not __possible").drop("__possible").unionByName(moved, allowMissingColumns=True)

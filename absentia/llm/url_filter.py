"""Judge addresses by lists of hosts and paths, with cascades of Bloom filters.

A Bloom filter of the listed keys also lets some others pass.  A second filter
holds those of them that the corpus has, a third the listed keys that the
second one lets pass, and so on until nothing is left over.  Together the
levels answer exactly for every key of the corpus, so pages are judged where
they are, without a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from absentia.llm.common import lower_ascii, store
from absentia.llm.text_arrays import mix
from absentia.sources.tables import read_table

#: Bits of one filter at most: 32 MB.  Enough for more than ten million listed keys.
MOST_BITS = 1 << 28
#: Share of other keys that each filter but the first may let pass.
LATER_RATE = 0.25

#: Rules of the stored pages: host, path, verdict.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


@dataclass
class Level:
    """One Bloom filter: ``bits`` in words of 64, of which each key sets ``hashes``, other ones at each ``depth``."""

    bits: np.ndarray
    hashes: int
    depth: int

    def has(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        words, bits = positions(first, second, len(self.bits), self.hashes, self.depth)
        return (self.bits[words] & bits != 0).all(0)


def positions(first: np.ndarray, second: np.ndarray, words: int, hashes: int, depth: int
              ) -> tuple[np.ndarray, np.ndarray]:
    """The words, and the bits in them, that keys with these two hashes set: hashes x keys."""
    steps = np.arange(hashes, dtype=np.uint64)[:, None] + np.uint64(64 * depth)
    spots = mix(first.view(np.uint64) + steps * (second.view(np.uint64) | np.uint64(1))) % np.uint64(64 * words)
    return (spots >> np.uint64(6)).astype(np.int64), np.uint64(1) << (spots & np.uint64(63))


def holds(levels: list[Level], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether the keys with these hashes are listed; exact for the keys that the cascade was built with."""
    found, left = np.zeros(len(first), bool), np.arange(len(first))
    for depth, level in enumerate(levels):
        hit = level.has(first[left], second[left])
        found[left[~hit]] = depth % 2 == 1
        left = left[hit]
    found[left] = len(levels) % 2 == 1
    return found


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("first"), F.xxhash64(key, F.lit(1)).alias("second")]


def _level(keys: DataFrame, n: int, rate: float, depth: int) -> Level:
    """A Bloom filter of the ``n`` rows of ``keys(first, second)`` that lets the share ``rate`` of others pass."""
    hashes = max(1, round(-math.log2(rate)))
    words = math.ceil(n * hashes / math.log(2) / 64)
    if words * 64 > MOST_BITS:
        raise ValueError(f"{n} listed keys need a filter of {words * 64} bits; {MOST_BITS} are allowed")

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, bit = positions(batch["first"].to_numpy(), batch["second"].to_numpy(), words, hashes, depth)
            yield pa.RecordBatch.from_arrays([pa.array(at.ravel()), pa.array(bit.ravel().view(np.int64))],
                                             ["word", "bits"])

    rows = keys.select("first", "second").mapInArrow(bits, "word long, bits long").groupBy("word").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    filled = np.zeros(words, np.uint64)
    filled[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return Level(filled, hashes, depth)


def _passing(keys: DataFrame, level: Level) -> DataFrame:
    """The rows of ``keys(key, first, second)`` that a filter lets pass."""
    shared = keys.sparkSession.sparkContext.broadcast(level)

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.has(batch["first"].to_numpy(), batch["second"].to_numpy())))

    return keys.select("key", "first", "second").mapInArrow(test, "key string, first long, second long")


def cascade(universe: DataFrame, listed: DataFrame, size: int) -> list[Level]:
    """Filters that tell exactly which keys of ``universe(key)`` are in ``listed(key)``.

    ``size`` is roughly how many keys the universe has; it may repeat keys and is read once.  Only keys that pass
    the first filter are moved: the listed ones and about as many others.
    """
    listed = store(listed.select("key").where("key is not null").distinct().select("key", *_hashes(F.col("key"))),
                   "listed")
    inside, outside, levels, n = listed, universe.select("key", *_hashes(F.col("key"))), [], listed.count()
    rate = min(0.5, n / max(size, 1))
    while n:
        levels.append(_level(inside, n, rate, len(levels)))
        passed = _passing(outside, levels[-1])
        if len(levels) == 1:
            passed = passed.distinct().join(listed.select("key"), "key", "left_anti")
        inside, outside = store(passed, "passed"), inside
        n, rate = inside.count(), LATER_RATE
    return levels


def address(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of an address; both empty if it is null or has no ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"^[\s\S]*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge each address of ``pages(page_id, url)`` by ``rules(host, path, verdict)``.

    A rule fits its host and all hosts below it, if the path starts with the rule's.  Of several the longest wins,
    host and path together, then the one with the longer host; where one host and path is both allowed and blocked,
    it is blocked.  Returns ``page_id, host, path, rule`` (host and path of the rule, or null) and ``verdict``, which
    is ``default`` where no rule fits.

    Null and odd addresses have an empty host and path, which no rule fits.  Rules without a host fit nothing.
    An empty table gives no rows, and other columns are ignored.
    """
    spark = pages.sparkSession
    rules = store(rules.where("host != ''").select(
        lower_ascii(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict"
    ).withColumn("key", F.concat("host", "path")), "rules")
    host, path = address(F.col("url"))
    found = pages.select("page_id", host.alias("host"), path.alias("path"))
    # As many lengths as the longest path of a rule has letters, at most.
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    if not lengths:
        return found.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - depth + 1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fit = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(fit, lambda n: F.struct(
        (F.length(h) + n).alias("length"), F.length(h).alias("host"), F.concat(h, F.left("path", n)).alias("key")))))
    found = found.withColumn("keys", F.transform(F.sort_array(keys, asc=False), lambda k: k["key"]))
    seen = found.select(F.explode("keys").alias("key"))
    blocked = rules.where("verdict = 'block'")
    shared = spark.sparkContext.broadcast((
        cascade(seen, rules, pages.count() * len(lengths)), cascade(rules.select("key"), blocked, rules.count())))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, bad = shared.value
        for batch in batches:
            keys, ends = batch["keys"].flatten(), np.cumsum(batch["sizes"].to_numpy())
            first, second = (batch[c].flatten().to_numpy() for c in ("first", "second"))
            hits = np.flatnonzero(holds(listed, first, second))
            # The first key of a page that is listed is its longest rule.
            page, at = np.unique(np.searchsorted(ends, hits, "right"), return_index=True)
            rule = np.full(batch.num_rows, -1)
            rule[page] = hits[at]
            block = np.zeros(batch.num_rows, bool)
            block[page] = holds(bad, first[hits[at]], second[hits[at]])
            verdict = np.where(rule < 0, default, np.where(block, "block", "allow"))
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["host"], batch["path"],
                 keys.take(pa.array(rule, mask=rule < 0)), pa.array(verdict, pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return found.select("*", F.size("keys").alias("sizes"), F.transform("keys", lambda k: F.xxhash64(k)).alias("first"), F.transform(
        "keys", lambda k: F.xxhash64(k, F.lit(1))).alias("second")).mapInArrow(
        test, f"page_id {id_type}, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the address of every stored page."""
    return judge(read_table(spark, tables_dir, "pages"),
                 spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string"))

"""Link injury-list names to statistics player ids across spelling variants.

Lists print names their own way: a curly apostrophe, dropped accents, a full
first name, an upper-case surname, a trailing space.  Linking works in three
steps, all as DataFrame operations:

1. **Normalise** each name to a match key: lower case, accents folded to
   their base letter, apostrophes straightened, spaces collapsed.
2. **Candidates**: a report name links to every player id whose key is equal;
   a name with no equal key falls back to ids with the same surname and first
   initial (``Tom`` / ``Thomas``).
3. **Stable grouping**: names and ids form a graph whose connected components
   are found by min-label propagation.  Each round is one join and one
   grouped minimum; rounds repeat until no label changes, and each round's
   labels are checkpointed to the shared folder so lineage stays short.

One output row per report name: its component, the candidate ids, and the
single linked id when exactly one candidate exists.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from absentia.operators import absences as ab
from absentia.operators import episodes as ep
from absentia.operators.containment import ATTRIBUTION_COLUMNS, attribute
from absentia.plans import common
from absentia.session import shared_dir


def _accent_table() -> tuple[str, str]:
    """Latin letters with diacritics (U+00C0 to U+024F) and the ASCII letter each decomposes to."""
    src, dst = [], []
    for code in range(0x00C0, 0x0250):
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()
# Apostrophe look-alikes printed by some lists: right and left single quotes, grave accent, prime.
APOSTROPHES = "’‘`′"


def match_key(c) -> Column:
    """Name key for linking: lower case, accents folded, apostrophes straight, single spaces, trimmed."""
    c = F.col(c) if isinstance(c, str) else c
    folded = F.lower(F.translate(c, ACCENTED, UNACCENTED))
    straight = F.translate(folded, APOSTROPHES, "'" * len(APOSTROPHES))
    return F.trim(F.regexp_replace(straight, r"\s+", " "))


def initial_surname(key: Column) -> Column:
    """First letter of the first word and the last word of a match key (``t|o'neil``)."""
    words = F.split(key, " ")
    return F.when(F.size(words) >= 2, F.concat(F.substring(key, 1, 1), F.lit("|"), F.element_at(words, -1)))


def candidate_edges(names: DataFrame, players: DataFrame) -> DataFrame:
    """``(name_key, player_id, method)``: equal names, else equal match keys, else initial and surname.

    ``players`` has a row for each spelling of each player.
    """
    plain = names.join(players.withColumnRenamed("spelling", "name_key"), "name_key").select("name_key", "player_id")
    others = names.join(plain.select("name_key").distinct(), "name_key", "left_anti")
    folded = others.join(players, "key").select("name_key", "player_id")
    exact = plain.unionByName(folded).withColumn("method", F.lit("exact"))
    unmatched = names.join(exact.select("name_key").distinct(), "name_key", "left_anti")
    loose = unmatched.withColumn("short", initial_surname(F.col("key"))).join(
        players.withColumn("short", initial_surname(F.col("key"))), "short"
    ).select("name_key", "player_id", F.lit("initial_surname").alias("method"))
    return exact.unionByName(loose).distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for an undirected edge list ``(a, b)`` of string nodes.

    Every node starts as its own label; each round a node takes the smallest
    label among itself and its neighbours.  The loop stops when a round
    changes nothing, which it always does in the end, as labels only fall.
    """
    shared_dir(spark)
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.checkpoint()
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        offers = both.join(labels.withColumnRenamed("node", "b").withColumnRenamed("label", "offer"), "b")
        best = offers.groupBy(F.col("a").alias("node")).agg(F.min("offer").alias("offer"))
        updated = labels.join(best, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"), (F.col("offer") < F.col("label"))
            .alias("changed")).checkpoint()
        labels = updated.select("node", "label")
        if updated.where(F.col("changed")).limit(1).count() == 0:
            return labels.withColumnRenamed("label", "component")


def link_names(spark: SparkSession, reports: DataFrame, apps: DataFrame) -> DataFrame:
    """Report names linked to statistics player ids; see the module notes for the rules."""
    names = reports.groupBy(F.lower(F.rtrim("player")).alias("name_key")).agg(
        F.min("player").alias("player"), F.count(F.lit(1)).alias("reports"))
    names = names.withColumn("key", match_key(F.col("player")))
    players = apps.select("player_id", F.col("player_full_name").alias("full_name")).distinct().select(
        "player_id", F.lower(F.rtrim("full_name")).alias("spelling"), match_key(F.col("full_name")).alias("key"))
    edges = candidate_edges(names.select("name_key", "key"), players)
    graph = edges.select(F.concat(F.lit("n:"), "name_key").alias("a"), F.concat(F.lit("p:"), "player_id").alias("b"))
    components = connected_components(spark, graph)
    per_name = edges.groupBy("name_key").agg(
        F.array_sort(F.collect_set("player_id")).alias("candidate_ids"), F.min("method").alias("method"))
    named = components.where(F.col("node").startswith("n:")).select(
        F.expr("substring(node, 3)").alias("name_key"), "component")
    out = names.join(per_name, "name_key", "left").join(named, "name_key", "left")
    n = F.coalesce(F.size("candidate_ids"), F.lit(0))
    return out.select(
        "player", "reports", F.col("key").alias("match_key"),
        F.coalesce("method", F.lit("none")).alias("method"),
        F.coalesce("candidate_ids", F.array().cast("array<string>")).alias("candidate_ids"),
        F.when(n == 1, F.get("candidate_ids", 0)).alias("player_id"),
        F.when(n > 1, F.lit(True)).otherwise(F.lit(False)).alias("ambiguous"),
        "component",
    )


def player_name_linking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report name with its linked statistics player id, candidates and component."""
    apps = common.merged_appearances(spark, tables_dir, ["player_id"])
    return link_names(spark, common.reports(spark, tables_dir), apps)


def attribution_by_player_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribution with statistics player ids as identity instead of names.

    Absences are found per player id; each episode is mapped to the single
    player id its report name links to (names linking to no id or to several
    are left out, as they cannot be placed).  Namesakes therefore no longer
    share absences, and spelling variants of a name still pair.  Columns: the
    eleven attribution columns plus ``player_id``.
    """
    reports = common.reports(spark, tables_dir)
    apps = common.absence_input(spark, tables_dir)
    recent = apps.where(F.col("match_date") >= F.lit(ab.DEFAULT_SINCE).cast("date"))
    links = link_names(spark, reports, recent).where(F.col("player_id").isNotNull()).select(
        F.lower(F.rtrim("player")).alias(ep.PLAYER_KEY), F.col("player_id").alias("linked_id"))
    episodes = ep.injury_episodes(reports).join(links, ep.PLAYER_KEY).drop(ep.PLAYER_KEY).withColumnRenamed(
        "linked_id", ep.PLAYER_KEY)
    by_id = apps.withColumn(ep.PLAYER_KEY, F.col("player_id"))
    pairs = attribute(ab.absences(by_id), episodes)
    return pairs.select(*ATTRIBUTION_COLUMNS, F.col(ep.PLAYER_KEY).alias("player_id"))

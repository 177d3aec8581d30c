"""Summaries over episodes, absences and their attribution pairs.

Every job starts from the same three lazy DataFrames (``Attribution``):
absences, episodes and the pairs that join them.  An absence is identified
by ``(player_key, last_match_date_before_injury, return_date)``; summaries
that count absences first reduce pairs to those identities, so an absence
explained by two episodes is counted once.

All counting is by grouped aggregation (partial aggregation before the
shuffle); distinct counts are rewritten by Spark into a two-level
aggregation keyed on the counted value, so a hot group does not pile up in
one task.  Approximate results use HyperLogLog++ and the Greenwald-Khanna
percentile sketch, which merge per partition and never collect a group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from absentia.functions.columns import name_key
from absentia.operators import absences as ab
from absentia.operators import episodes as ep
from absentia.operators.containment import attribute, overlap_self_join
from absentia.plans import common

ABSENCE_ID = ["player_key", "last_match_date_before_injury", "return_date"]


@dataclass
class Attribution:
    absences: DataFrame
    episodes: DataFrame
    pairs: DataFrame

    def pair_absences(self) -> DataFrame:
        """Distinct paired absences: the identity plus the absence's own figures and episode count."""
        return self.pairs.groupBy(*ABSENCE_ID).agg(
            F.min("player").alias("player"),
            F.min("player_team").alias("player_team"),
            F.min("return_round").alias("return_round"),
            F.min("days_between_matches").alias("days_between_matches"),
            F.min("rounds_missed").alias("rounds_missed"),
            F.count(F.lit(1)).alias("n_episodes"),
            F.array_sort(F.collect_set("injury")).alias("injuries"),
        )

    def explained_ids(self) -> DataFrame:
        return self.pairs.select(*ABSENCE_ID).distinct()


def build(spark: SparkSession, tables_dir: str, absence_extra: list[str] | None = None) -> Attribution:
    absences = ab.absences(common.absence_input(spark, tables_dir, extra=absence_extra), extra=absence_extra)
    episodes = ep.injury_episodes(common.reports(spark, tables_dir))
    return Attribution(absences, episodes, attribute(absences, episodes))


def listed_days(lo: str = "min_updated_date", hi: str = "max_updated_date"):
    return F.datediff(hi, lo) + F.lit(1)


# ---------------------------------------------------------------- per absence

def absence_level_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per explained absence, with its episode count and sorted distinct injury texts."""
    per = build(spark, tables_dir).pair_absences()
    return per.select("player", "player_team", "last_match_date_before_injury", "return_date", "return_round",
                      "days_between_matches", "rounds_missed", "n_episodes", "injuries")


def multi_episode_absences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absences explained by two or more episodes, and the days a per-pair sum would overcount."""
    per = build(spark, tables_dir).pair_absences().where(F.col("n_episodes") >= 2)
    return per.select("player", "return_date", "last_match_date_before_injury", "days_between_matches",
                      "n_episodes",
                      ((F.col("n_episodes") - 1) * F.col("days_between_matches")).cast("long").alias("overcount_days"))


def unexplained_absences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absences with no episode inside them (byes, non-selection, suspensions, unmatched names)."""
    att = build(spark, tables_dir)
    return att.absences.join(att.explained_ids(), ABSENCE_ID, "left_anti").select(*ab.ABSENCE_COLUMNS)


def unmatched_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes that explain no absence: no absence for the name, or none enclosing the episode."""
    att = build(spark, tables_dir)
    episode_id = ["player_key", "injury_key", "injury_group"]
    lonely = att.episodes.join(att.pairs.select(*episode_id).distinct(), episode_id, "left_anti")
    names = att.absences.select(F.col("player_key").alias("absent_key")).distinct()
    flagged = lonely.join(names, lonely["player_key"] == names["absent_key"], "left")
    return flagged.select(*ep.EPISODE_COLUMNS, F.when(F.col("absent_key").isNull(), F.lit("no_absence_for_name"))
                          .otherwise(F.lit("not_enclosed")).alias("reason"))


def return_lag_after_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: days from the last match to the first listing, and from the last listing to the return."""
    pairs = build(spark, tables_dir).pairs
    return pairs.select(
        "player", "injury", "injury_group", "return_date",
        F.datediff("min_updated_date", "last_match_date_before_injury").alias("report_delay_days"),
        F.datediff("return_date", "max_updated_date").alias("return_lag_days"),
    )


# ---------------------------------------------------------------- per player, injury, team

def player_injury_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player with episodes: episodes, distinct injuries, report span, and absences explained."""
    att = build(spark, tables_dir)
    per_player = att.episodes.groupBy("player_key").agg(
        F.min("player").alias("player"),
        F.count(F.lit(1)).alias("episodes"),
        F.count_distinct("injury_key").alias("injuries"),
        F.min("min_updated_date").alias("first_report"),
        F.max("max_updated_date").alias("last_report"),
        F.sum(listed_days()).cast("long").alias("report_days"),
    )
    explained = att.pair_absences().groupBy("player_key").agg(
        F.count(F.lit(1)).alias("absences"), F.sum("rounds_missed").cast("long").alias("rounds_missed")
    )
    joined = per_player.join(explained, "player_key", "left")
    return joined.select("player", "episodes", "injuries", "first_report", "last_report", "report_days",
                         F.coalesce("absences", F.lit(0)).cast("long").alias("absences"),
                         F.coalesce("rounds_missed", F.lit(0)).cast("long").alias("rounds_missed"))


def recurrent_injuries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same player and injury in two or more numbered episodes, with the shortest gap to a recurrence.

    Each episode is joined to the one numbered one lower on the exact key
    ``(player, injury, group)``, a one-to-one equi-join.
    """
    episodes = ep.injury_episodes(common.reports(spark, tables_dir)).where(F.col("injury_group") >= 1)
    key = ["player_key", "injury_key"]
    prev = episodes.select(*key, (F.col("injury_group") + 1).alias("injury_group"),
                           F.col("max_updated_date").alias("prev_max"))
    gaps = episodes.join(prev, key + ["injury_group"], "left")
    out = gaps.groupBy(*key).agg(
        F.min("player").alias("player"),
        F.min("injury").alias("injury"),
        F.count(F.lit(1)).alias("episodes"),
        F.min("min_updated_date").alias("first_date"),
        F.min(F.datediff("min_updated_date", "prev_max")).alias("min_gap_days"),
    )
    return out.where(F.col("episodes") >= 2).select("player", "injury", "episodes", "first_date", "min_gap_days")


def injury_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per injury: episodes, players, mean listed days, absences explained and their mean rounds missed."""
    att = build(spark, tables_dir)
    per_injury = att.episodes.groupBy("injury_key").agg(
        F.min("injury").alias("injury"),
        F.count(F.lit(1)).alias("episodes"),
        F.count_distinct("player_key").alias("players"),
        F.avg(listed_days()).alias("mean_listed_days"),
    )
    absences = att.pairs.groupBy("injury_key", *ABSENCE_ID).agg(F.min("rounds_missed").alias("rounds_missed"))
    explained = absences.groupBy("injury_key").agg(
        F.count(F.lit(1)).alias("absences"), F.avg("rounds_missed").alias("mean_rounds_missed")
    )
    joined = per_injury.join(explained, "injury_key", "left")
    return joined.select("injury", "episodes", "players", "mean_listed_days",
                         F.coalesce("absences", F.lit(0)).cast("long").alias("absences"), "mean_rounds_missed")


def _absences_with_explained(att: Attribution) -> DataFrame:
    ids = att.explained_ids().withColumn("explained", F.lit(True))
    return att.absences.join(ids, ABSENCE_ID, "left").withColumn("explained", F.coalesce("explained", F.lit(False)))


def team_absence_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per team (at the return) and season: absences, rounds missed, days, and how many are explained."""
    flagged = _absences_with_explained(build(spark, tables_dir))
    return flagged.groupBy("player_team", "season").agg(
        F.count(F.lit(1)).alias("absences"),
        F.sum("rounds_missed").cast("long").alias("rounds_missed"),
        F.sum("days_between_matches").cast("long").alias("days"),
        F.count_if("explained").alias("explained"),
    )


def competition_injury_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per competition and season from the cutoff on: appearances, absences, explained share."""
    att = build(spark, tables_dir, absence_extra=["competition"])
    apps = common.merged_appearances(spark, tables_dir, ["competition"], ab.DEFAULT_SINCE)
    appearances = apps.groupBy("competition", F.year("match_date").alias("season")).agg(
        F.count_distinct("match_id", "player_id").alias("appearances")
    )
    absences = _absences_with_explained(att).groupBy("competition", "season").agg(
        F.count(F.lit(1)).alias("absences"), F.count_if("explained").alias("explained")
    )
    joined = appearances.join(absences, ["competition", "season"], "full")
    n_abs = F.coalesce("absences", F.lit(0))
    return joined.select(
        "competition", F.col("season").cast("int").alias("season"),
        F.coalesce("appearances", F.lit(0)).cast("long").alias("appearances"),
        n_abs.cast("long").alias("absences"),
        F.coalesce("explained", F.lit(0)).cast("long").alias("explained"),
        F.when(n_abs > 0, F.coalesce("explained", F.lit(0)) / n_abs).alias("explained_share"),
    )


# ---------------------------------------------------------------- rates by a factor of the last match

def _rate_by(spark: SparkSession, tables_dir: str, factor, name: str, source: list[str]) -> DataFrame:
    """Appearances and explained absences per value of ``factor``, a Column over the ``source`` columns.

    An absence counts for every factor value among the player's appearances
    on its last match date; distinct absences are counted.
    """
    apps = common.merged_appearances(spark, tables_dir, ["player_id"] + source, ab.DEFAULT_SINCE)
    valued = apps.select("match_id", "player_id", "player_key", "match_date", factor.alias(name))
    return absence_rates(valued, build(spark, tables_dir).explained_ids(), name)


def absence_rates(valued: DataFrame, explained: DataFrame, name: str) -> DataFrame:
    """Per value of column ``name``: appearances, explained absences that follow one of them, and their ratio."""
    appearances = valued.groupBy(name).agg(F.count_distinct("match_id", "player_id").alias("appearances"))
    last_match = valued.select(F.col("player_key"), F.col("match_date").alias("last_match_date_before_injury"),
                               name).distinct()
    absent = explained.join(last_match, ["player_key", "last_match_date_before_injury"])
    absences = absent.groupBy(name).agg(F.count_distinct(*ABSENCE_ID).alias("absences"))
    # NULL is a factor value of its own, so the join is null-safe.
    joined = appearances.join(absences, appearances[name].eqNullSafe(absences[name]), "left")
    n = F.coalesce(absences["absences"], F.lit(0)).cast("long")
    return joined.select(appearances[name], "appearances", n.alias("absences"),
                         (n / F.col("appearances")).alias("rate"))


def injury_rate_by_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explained absences per appearance, by the venue of the last match before the absence."""
    return _rate_by(spark, tables_dir, F.col("venue_name"), "venue_name", ["venue_name"])


def injury_rate_by_time_on_ground(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explained absences per appearance, by ten-point time-on-ground band of the last match before."""
    tog = F.col("time_on_ground_percentage").try_cast("double")
    band = (F.floor(tog / F.lit(10)) * F.lit(10)).cast("int")
    return _rate_by(spark, tables_dir, band, "band", ["time_on_ground_percentage"])


# ---------------------------------------------------------------- episode and report views

def overlapping_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of one player's episodes of different injuries whose date ranges share a day."""
    episodes = ep.injury_episodes(common.reports(spark, tables_dir)).select(
        "player_key", "injury_key", "player", "injury", "injury_group", "min_updated_date", "max_updated_date"
    )
    pairs = overlap_self_join(episodes, "player_key", "min_updated_date", "max_updated_date", "injury_key")
    a_first = F.col("injury_a") <= F.col("injury_b")

    def pick(x: str, y: str):
        return F.when(a_first, F.col(x)).otherwise(F.col(y))

    return pairs.select(
        F.least("player_a", "player_b").alias("player"),
        pick("injury_a", "injury_b").alias("injury_a"), pick("injury_group_a", "injury_group_b").alias("group_a"),
        pick("injury_b", "injury_a").alias("injury_b"), pick("injury_group_b", "injury_group_a").alias("group_b"),
        "overlap_start", "overlap_end",
    )


def report_name_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report names with no appearance of an equal full name from the cutoff on."""
    reports = common.reports(spark, tables_dir).withColumn("player_key", name_key("player"))
    names = common.merged_appearances(spark, tables_dir, since=ab.DEFAULT_SINCE).select("player_key")
    missing = reports.join(names, "player_key", "left_anti")
    return missing.groupBy("player_key").agg(
        F.min("player").alias("player"), F.count(F.lit(1)).alias("reports"),
        F.min("updated_date").alias("first_date"), F.max("updated_date").alias("last_date"),
    ).select("player", "reports", "first_date", "last_date")


# ---------------------------------------------------------------- approximate summaries

def approx_players_per_injury(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per injury: exact report count and a HyperLogLog++ estimate of distinct players."""
    reports = ep.with_report_keys(ep.injury_only(common.reports(spark, tables_dir)))
    return reports.groupBy("injury_key").agg(
        F.min("injury").alias("injury"),
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct("player_key", rsd).cast("double").alias("players_estimate"),
    ).select("injury", "reports", "players_estimate")


def episode_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per injury: episode count and approximate median and 90th percentile of listed days."""
    episodes = ep.injury_episodes(common.reports(spark, tables_dir))
    q = F.percentile_approx(listed_days(), [0.5, 0.9], accuracy)
    out = episodes.groupBy("injury_key").agg(F.min("injury").alias("injury"), F.count(F.lit(1)).alias("episodes"),
                                             q.alias("q"))
    return out.select("injury", "episodes", F.col("q")[0].cast("int").alias("p50_days"),
                      F.col("q")[1].cast("int").alias("p90_days"))


def absence_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per return season: explained absences and approximate quartiles of days between matches."""
    per = build(spark, tables_dir).pair_absences()
    q = F.percentile_approx("days_between_matches", [0.25, 0.5, 0.75], accuracy)
    out = per.groupBy(F.year("return_date").alias("season")).agg(F.count(F.lit(1)).alias("absences"), q.alias("q"))
    return out.select(F.col("season").cast("int"), "absences", *[
        F.col("q")[i].cast("int").alias(f"p{p}_days") for i, p in enumerate((25, 50, 75))
    ])


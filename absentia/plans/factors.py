"""Injury factors of an appearance, and how well each separates injured from uninjured players.

An appearance (from the cutoff on, one per ``(match_id, player_id)``) is
*positive* when an explained absence starts after it: the player's name and
the match date equal an attribution pair's last match before the injury.

Factors: venue, ten-point time-on-ground band, position, and the number of
the player's injury episodes that ended before the match (capped at 3).
Episode counts come from one time-ordered pass per player over appearances
and episode ends interleaved (a running sum), not from a range join, so the
work per player grows with their history, never with its square.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from absentia.operators import absences as ab
from absentia.plans import common
from absentia.plans.summaries import absence_rates, build

FACTORS = ["venue_name", "time_on_ground_percentage", "player_position", "prior_episodes"]
PRIOR_CAP = 3


def time_on_ground_band(c: str = "time_on_ground_percentage"):
    return (F.floor(F.col(c).try_cast("double") / F.lit(10)) * F.lit(10)).cast("int")


def prior_episode_counts(apps: DataFrame, episodes: DataFrame, cap: int | None = None) -> DataFrame:
    """``apps`` with ``prior_episodes``: the player's episodes ending strictly before the match, at most ``cap``.

    Appearances sort before episode ends on the same day, so an episode
    ending on match day is not counted for that match.
    """
    events = apps.withColumns({"__d": F.col("match_date"), "__kind": F.lit(0)}).unionByName(
        episodes.select("player_key", F.col("max_updated_date").alias("__d"), F.lit(1).alias("__kind")),
        allowMissingColumns=True)
    w = (Window.partitionBy("player_key").orderBy("__d", "__kind", "match_id", "player_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = events.withColumn("__n", F.sum("__kind").over(w)).where(F.col("__kind") == 0)
    n = F.col("__n") if cap is None else F.least(F.col("__n"), F.lit(cap))
    return counted.withColumn("prior_episodes", n.cast("int")).drop(
        "__d", "__kind", "__n")


def labelled_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct post-cutoff appearances with the four factors and the positive label."""
    att = build(spark, tables_dir)
    apps = common.merged_appearances(spark, tables_dir,
                                     ["player_id", "venue_name", "time_on_ground_percentage", "player_position"],
                                     ab.DEFAULT_SINCE)
    one = apps.groupBy("match_id", "player_id").agg(
        F.min("player_key").alias("player_key"), F.min("match_date").alias("match_date"),
        F.min("venue_name").alias("venue_name"), F.min(time_on_ground_band()).alias("time_on_ground_percentage"),
        F.min("player_position").alias("player_position"),
    )
    with_prior = prior_episode_counts(one, att.episodes, PRIOR_CAP)
    positives = att.explained_ids().select("player_key", F.col("last_match_date_before_injury").alias("match_date"),
                                           F.lit(True).alias("positive")).distinct()
    labelled = with_prior.join(positives, ["player_key", "match_date"], "left")
    return labelled.withColumn("positive", F.coalesce("positive", F.lit(False)))


def injury_rate_by_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explained absences per appearance, by the number of injury episodes the player had before the match."""
    att = build(spark, tables_dir)
    apps = common.merged_appearances(spark, tables_dir, ["player_id"], ab.DEFAULT_SINCE).select(
        "match_id", "player_id", "player_key", "match_date").distinct()
    return absence_rates(prior_episode_counts(apps, att.episodes), att.explained_ids(), "prior_episodes")


def age_on(date, birth_date):
    """Full years from a date of birth; the birthday of 29 February is 1 March in other years."""
    def number(day):
        return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)

    return F.floor((number(date) - number(birth_date)) / 10_000).cast("int")


def injury_rate_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explained absences per appearance, by the player's age in full years at the last match before the absence.

    Players who aren't registered or have no date of birth there count under a NULL age.
    """
    apps = common.merged_appearances(spark, tables_dir, ["player_id"], ab.DEFAULT_SINCE)
    born = common.register(spark, tables_dir).select(F.col("player_id").cast("string"), "birth_date")
    aged = apps.join(born, "player_id", "left").select(
        "match_id", "player_id", "player_key", "match_date", age_on("match_date", "birth_date").alias("age"))
    return absence_rates(aged, build(spark, tables_dir).explained_ids(), "age")


def _entropy(p):
    """Binary entropy in bits of a probability column; 0 at 0 and 1."""
    def term(x):
        return F.when(x > 0, -x * F.log2(x)).otherwise(F.lit(0.0))
    return term(p) + term(F.lit(1.0) - p)


def information_gain(labelled: DataFrame, factors: list[str], label: str = "positive") -> DataFrame:
    """Per factor: entropy of ``label`` minus its entropy given the factor (bits); NULL is a value.

    The factors are unpivoted into ``(factor, value)`` rows and counted with
    one grouped aggregate, so only counts are shuffled.
    """
    long = labelled.select(label, F.explode(F.array(*[
        F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("value")) for f in factors
    ])).alias("fv")).select("fv.factor", "fv.value", label)
    counts = long.groupBy("factor", "value").agg(F.count(F.lit(1)).alias("n"),
                                                 F.count_if(F.col(label)).alias("pos"))
    per_factor = counts.groupBy("factor").agg(
        F.sum("n").alias("total"), F.sum("pos").alias("total_pos"),
        F.sum(F.col("n") * _entropy(F.col("pos") / F.col("n"))).alias("weighted"),
    )
    gain = _entropy(F.col("total_pos") / F.col("total")) - F.col("weighted") / F.col("total")
    scored = per_factor.select("factor", F.greatest(gain, F.lit(0.0)).alias("information_gain"))
    # Four rows: the rank is a window over the tiny result.
    rank = F.row_number().over(Window.orderBy(F.desc("information_gain"), "factor"))
    return scored.select("factor", "information_gain", rank.cast("int").alias("rank"))


def injury_factor_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factors ranked by information gain about an explained absence after the appearance."""
    return information_gain(labelled_appearances(spark, tables_dir), FACTORS)


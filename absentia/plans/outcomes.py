"""What became of every listed injury: how long its player stayed out, what it cost, and how such injuries heal.

Unlike the attribution, which explains returns within a season, this starts
from the injuries.  So those that outlast a season count as well, and so do
players who haven't come back yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from absentia.operators import episodes as ep
from absentia.operators.containment import contains_join
from absentia.operators.survival import survival_curve
from absentia.plans import common
from absentia.plans.forecast import with_matches_around
from absentia.sources.sinks import stage

OUTCOME_COLUMNS = [*ep.EPISODE_COLUMNS, "last_match_date", "return_date", "days_out", "matches_while_listed", "matches_missed"]
EPISODE_ID = [ep.PLAYER_KEY, ep.INJURY_KEY, "injury_group"]
TEAM = ["competition", "player_team"]


def matches_of_players(apps: DataFrame) -> DataFrame:
    """One row per player and match, with its ``dates`` in order; there are several only where rows disagree."""
    return apps.groupBy(ep.PLAYER_KEY, "match_id").agg(F.sort_array(F.collect_set("match_date")).alias("dates"))


def missed_matches(absences: DataFrame, apps: DataFrame, own: DataFrame) -> DataFrame:
    """``absences`` with ``matches_missed``: matches of the player's team during each in which the player didn't appear.

    ``absences`` has ``player_key, last_match_date, return_date``, one row each.  The team is that of the player's
    appearance on ``last_match_date``; of several, of the one with the largest ids.  Without a ``return_date`` all
    later matches count.  Without a team the number is NULL.  ``own`` is :func:`matches_of_players` of ``apps``.
    """
    latest = F.max(F.struct("match_id", "player_id", *TEAM))
    teams = apps.groupBy(ep.PLAYER_KEY, F.col("match_date").alias("last_match_date")).agg(latest.alias("team"))
    absences = absences.join(teams, [ep.PLAYER_KEY, "last_match_date"]).select(*absences.columns, *[f"team.{c}" for c in TEAM])
    # One row per team and match day bounds the join by the calendar, however many rows a match has.
    days = apps.groupBy(*TEAM, "match_date").agg(F.collect_set("match_id").alias("matches"), F.max("match_date").alias("day"))
    until = F.coalesce("return_date", F.date_add(F.lit(apps.agg(F.max("match_date")).first()[0]), 1))
    during = contains_join(absences.withColumn("until", until), days, TEAM, ("last_match_date", "until"), ("match_date", "day"))
    absence = [ep.PLAYER_KEY, "last_match_date"]
    # Not an anti join, which would leave out the dates: so the rows moved to group ``own`` serve here as well.
    missed = during.select(*absence, "return_date", F.explode("matches").alias("match_id")).distinct().join(
        own, [ep.PLAYER_KEY, "match_id"], "left").where("dates is null")
    counts = missed.groupBy(*absence, F.coalesce("return_date", F.lit("9999-12-31").cast("date")).alias("until")).agg(
        F.count(F.lit(1)).alias("n"))
    known = F.col("player_team").isNotNull() & F.col("competition").isNotNull()
    return absences.withColumn("until", F.coalesce("return_date", F.lit("9999-12-31").cast("date"))).join(
        counts, [*absence, "until"], "left").select(
        *absence, "return_date", F.when(known, F.coalesce("n", F.lit(0))).cast("long").alias("matches_missed"))


def counted_again(episodes: DataFrame, own: DataFrame) -> DataFrame:
    """Per episode, how often a match with several dates was counted again while the player was listed (``again``)."""
    n = F.size("dates") - 1
    again = own.where("match_id is not null and size(dates) > 1").select(ep.PLAYER_KEY, F.explode(F.arrays_zip(
        F.slice("dates", 1, n).alias("earlier"), F.slice("dates", 2, n).alias("later"))).alias("d")).select(ep.PLAYER_KEY, "d.*")
    return contains_join(episodes.select(*EPISODE_ID, "min_updated_date", "max_updated_date"), again, ep.PLAYER_KEY,
                         ("min_updated_date", "max_updated_date"), ("earlier", "later"), strict=False).groupBy(
        *EPISODE_ID).agg(F.count(F.lit(1)).alias("again"))


def outcomes(episodes: DataFrame, apps: DataFrame) -> DataFrame:
    """Every row of ``episodes`` with its player's matches around it and the matches they missed.

    Adds ``last_match_date`` before the first report, ``return_date`` after the last one in any season, the days
    between, ``matches_while_listed`` from the first report to the last, and ``matches_missed``.  What doesn't exist
    is NULL.  ``apps`` has one row or more per appearance and is read several times, so it should be a stored table.

    Matches while listed are the difference of two running counts, so a name that many players share costs no more
    than its matches, however long its injuries are listed.
    """
    played = apps.where("match_date is not null")
    own = matches_of_players(played)
    dates = own.select(ep.PLAYER_KEY, "match_id", F.explode("dates").alias("match_date")).groupBy(
        ep.PLAYER_KEY, "match_date").agg(F.count("match_id").alias("matches"))
    around = with_matches_around(episodes.withColumn("day", F.col("min_updated_date")), dates).withColumnsRenamed(
        {"before": "last_match_date", "matches": "matches_before"}).drop("next")
    around = with_matches_around(around.withColumn("day", F.date_add("max_updated_date", 1)), dates).withColumn(
        "return_date", F.when(F.col("day").isNotNull(), F.col("next"))).drop("before", "next", "day")
    around = stage(around, around.schema)

    absence = [ep.PLAYER_KEY, "last_match_date", "return_date"]
    missed = missed_matches(around.where("last_match_date is not null").select(*absence).distinct(), played, own)
    a, m = around.alias("a"), missed.alias("m")
    same = (F.col("a.player_key") == F.col("m.player_key")) & (F.col("a.last_match_date") == F.col("m.last_match_date"))
    found = a.join(m, same & F.col("a.return_date").eqNullSafe(F.col("m.return_date")), "left").select("a.*", "matches_missed")
    return found.join(counted_again(around, own), EPISODE_ID, "left").withColumns({
        "days_out": F.datediff("return_date", "last_match_date"),
        "matches_while_listed": F.col("matches") - F.col("matches_before") - F.coalesce("again", F.lit(0)),
    }).drop("matches", "matches_before", "again")


def recovery_curves(found: DataFrame, last_day) -> DataFrame:
    """Share of players still out after each number of days, per injury, from the result of :func:`outcomes`.

    Only injuries during which the player didn't play count.  Reports of one injury after the same match are one
    spell; players not back by ``last_day`` count as out until then.
    """
    out = found.where("last_match_date is not null and matches_while_listed = 0")
    spells = out.groupBy(ep.INJURY_KEY, ep.PLAYER_KEY, "last_match_date").agg(F.min("return_date").alias("return_date"))
    spells = spells.select(ep.INJURY_KEY, F.col("return_date").isNotNull().alias("finished"), F.datediff(
        F.coalesce("return_date", F.lit(last_day).cast("date")), "last_match_date").alias("days"))
    names = out.groupBy(ep.INJURY_KEY).agg(F.min("injury").alias("injury"))
    return survival_curve(spells, ep.INJURY_KEY).join(names, ep.INJURY_KEY).select(
        "injury", "days", "at_risk", "returned", "share_out")


def _appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The few columns needed of all appearances, merged once and stored."""
    apps = common.merged_appearances(spark, tables_dir, ["player_id", "competition"]).select(
        ep.PLAYER_KEY, "match_id", "player_id", "match_date", *TEAM)
    return stage(apps, apps.schema)


def injury_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long every listed injury kept its player out and how many matches it cost, over all seasons."""
    episodes = ep.injury_episodes(common.reports(spark, tables_dir))
    return outcomes(episodes, _appearances(spark, tables_dir)).select(*OUTCOME_COLUMNS)


def return_to_play_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per injury, the share of players still out after any number of days, from finished and unfinished spells."""
    apps = _appearances(spark, tables_dir)
    found = outcomes(ep.injury_episodes(common.reports(spark, tables_dir)), apps)
    return recovery_curves(found, apps.agg(F.max("match_date")).first()[0])

"""Episode, absence and attribution jobs over a tables folder.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; the
attribution job also replaces its stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from absentia.operators import absences as ab
from absentia.operators import episodes as ep
from absentia.operators.containment import ATTRIBUTION_COLUMNS, attribute
from absentia.plans import common
from absentia.schemas import ATTRIBUTION_SCHEMA
from absentia.session import run_dir
from absentia.sources.sinks import replace_table

REPORT_COLUMNS = ["index", "player", "injury", "estimated_return_time", "updated_date", "upload_timestamp"]


def episodes_of(reports: DataFrame) -> DataFrame:
    return ep.injury_episodes(reports)


def absences_of(apps: DataFrame, count: str = "inclusive") -> DataFrame:
    return ab.absences(apps, count=count)


def attribution_of(reports: DataFrame, apps: DataFrame) -> DataFrame:
    """Attribution pairs (eleven columns plus ``player_key``) from reports and appearances."""
    return attribute(absences_of(apps), episodes_of(reports))


def injury_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated injury-list reports collapsed into numbered, dated episodes."""
    return episodes_of(common.reports(spark, tables_dir)).select(*ep.EPISODE_COLUMNS)


def match_absences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns after skipped rounds: last match before, return match, days and rounds missed."""
    return absences_of(common.absence_input(spark, tables_dir)).select(*ab.ABSENCE_COLUMNS)


def absences_skipped_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absences counting only the rounds actually skipped (rounds 1 and 3 give 1)."""
    return absences_of(common.absence_input(spark, tables_dir), count="skipped").select(*ab.ABSENCE_COLUMNS)


def attribution_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribution pairs with ``player_key`` (not stored); the base of the summaries."""
    return attribution_of(common.reports(spark, tables_dir), common.absence_input(spark, tables_dir))


def injury_attribution(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Each absence paired with every injury episode strictly inside it; replaces the stored table."""
    target = target or f"{run_dir(spark, 'injury_attribution')}/der_injury_attribution"
    replace_table(attribution_pairs(spark, tables_dir).select(*ATTRIBUTION_COLUMNS), target, ATTRIBUTION_SCHEMA)
    return spark.read.parquet(target)


def suspension_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absences explained by suspensions instead of injuries, with the same rules."""
    sus = ep.suspension_episodes(common.reports(spark, tables_dir))
    apps = common.absence_input(spark, tables_dir)
    return attribute(absences_of(apps), sus).select(*ATTRIBUTION_COLUMNS)


def season_last_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest numbered round of each calendar year over all appearances."""
    apps = common.merged_appearances(spark, tables_dir)
    return ab.season_last_round(apps).select(F.col("season").cast("int"), "last_round")


def match_round_ordinals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric round of every post-cutoff match; finals follow the season's last round."""
    ordinals = ab.round_ordinals(common.absence_input(spark, tables_dir))
    per_match = ordinals.groupBy("match_id").agg(
        F.min("match_date").alias("match_date"),
        F.min("match_round").alias("match_round"),
        F.min("season").cast("int").alias("season"),
        F.min("round_ordinal").alias("round_ordinal"),
    )
    return per_match.select("match_id", "match_date", "match_round", "season", "round_ordinal")


def previous_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post-cutoff appearance with the season of the player's previous post-cutoff appearance."""
    apps = common.merged_appearances(spark, tables_dir, ["player_id"], ab.DEFAULT_SINCE)
    out = ab.previous_season(apps)
    return out.select("match_id", "player_id", "player_full_name", "match_date",
                      F.col("season").cast("int"), F.col("prev_season").cast("int"))


def match_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each appearance with the player's previous match date over the whole history."""
    apps = common.merged_appearances(spark, tables_dir, ["player_id"])
    return ab.previous_match(apps).select("match_id", "player_id", "player_full_name", "match_date",
                                          "prev_match_date", "days_between")


def appearance_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive rounds played per player and post-cutoff season."""
    rows = common.absence_input(spark, tables_dir)
    apps = rows.groupBy("player_key", "match_id").agg(
        *[F.min(c).alias(c) for c in rows.columns if c not in ("player_key", "match_id")])
    streaks = ab.appearance_streaks(apps)
    return streaks.select("player_full_name", F.col("season").cast("int"), "first_round", "last_round",
                          "first_date", "last_date", "matches")


def unknown_round_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post-cutoff round labels that are neither numbers nor finals names, which stop the absence job."""
    apps = common.merged_appearances(spark, tables_dir, since=ab.DEFAULT_SINCE)
    known = ab.round_ordinal("match_round", F.lit(0), on_error="null").isNotNull()
    return apps.where(~known).groupBy("match_round").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
    )


def _labelled_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    reports = ep.with_report_keys(ep.injury_only(common.reports(spark, tables_dir)))
    return ep.label_reports_collapsed(reports)


def next_report_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-suspension report with the previous and next report date in upload order."""
    return _labelled_reports(spark, tables_dir).select(*REPORT_COLUMNS, "prev_updated_date", "next_updated_date")


def report_episode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-suspension report with its day gap, new-episode flag and episode number."""
    return _labelled_reports(spark, tables_dir).select(
        *REPORT_COLUMNS, "days_since_previous", "new_episode_flag", "injury_group"
    )


def late_uploaded_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports uploaded after a newer report of the same player and injury."""
    labelled = _labelled_reports(spark, tables_dir)
    return labelled.where(F.col("updated_date") < F.col("prev_updated_date")).select(
        *REPORT_COLUMNS, "days_since_previous", "prev_upload"
    )


def report_gap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many consecutive report pairs are each number of days apart."""
    labelled = _labelled_reports(spark, tables_dir).where(F.col("days_since_previous").isNotNull())
    return labelled.groupBy(F.col("days_since_previous").alias("gap_days")).agg(F.count(F.lit(1)).alias("pairs"))

"""Audits of the append-only reports table: repetition, idempotent views, list snapshots.

Report content is ``(player, injury, estimated_return_time, updated_date)``
compared exactly, NULL equal to NULL: grouping keys treat NULLs as equal,
and joins on content use null-safe equality, which Spark still plans as an
equi-join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from absentia.functions.columns import name_key
from absentia.operators import episodes as ep
from absentia.plans import common
from absentia.schemas import REPORT_SCHEMA

CONTENT = ["player", "injury", "estimated_return_time", "updated_date"]
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]
LIST_AS_OF = dt.datetime(2024, 6, 30, tzinfo=dt.timezone.utc)
RECENT_DAYS = 14


def dedup_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct report content, with first and last upload, uploads and rows."""
    reports = common.reports(spark, tables_dir)
    return reports.groupBy(*CONTENT).agg(
        F.min("upload_timestamp").alias("first_upload"),
        F.max("upload_timestamp").alias("last_upload"),
        F.count_distinct("upload_timestamp").alias("uploads"),
        F.count(F.lit(1)).alias("rows"),
    )


def duplicate_report_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: rows, exact repeats within it, and rows whose content an earlier upload already had."""
    reports = common.reports(spark, tables_dir)
    per_row = reports.groupBy(*REPORT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_content = reports.groupBy(*CONTENT, "upload_timestamp").agg(F.count(F.lit(1)).alias("n"))
    first = reports.groupBy(*CONTENT).agg(F.min("upload_timestamp").alias("first_upload"))
    a, b = per_content.alias("a"), first.alias("b")
    cond = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in CONTENT]
    rescraped = a.join(b, cond).groupBy(F.col("a.upload_timestamp").alias("upload_timestamp")).agg(
        F.sum(F.when(F.col("a.upload_timestamp") > F.col("b.first_upload"), F.col("a.n")).otherwise(0))
        .alias("rescraped")
    )
    per_upload = per_row.groupBy("upload_timestamp").agg(
        F.sum("n").alias("rows"), (F.sum("n") - F.count(F.lit(1))).alias("exact_repeats")
    )
    return per_upload.join(rescraped, "upload_timestamp").select(
        "upload_timestamp", F.col("rows").cast("long"), F.col("exact_repeats").cast("long"),
        F.col("rescraped").cast("long"),
    )


def current_list(reports: DataFrame, as_of: dt.datetime, recent_days: int = RECENT_DAYS) -> DataFrame:
    """The injury list known at ``as_of``: per player and injury key the latest upload, if recent.

    Latest means largest upload time, then later report date, then smaller
    estimated return text (missing last).  The choice is a ``min_by`` over a
    sort key, which aggregates partially per partition instead of ranking
    whole groups in a window.
    """
    as_of_utc = as_of.astimezone(dt.timezone.utc)
    known = reports.where(F.col("upload_timestamp") <= F.lit(as_of_utc))
    keyed = known.withColumns({"pk": name_key("player"), "ik": name_key("injury")})
    order = F.struct(
        (-F.unix_micros("upload_timestamp")).alias("u"),
        (-F.unix_date("updated_date")).alias("d"),
        F.col("estimated_return_time").isNull().alias("e_null"),
        F.col("estimated_return_time").alias("e"),
        F.col("index").alias("i"), F.col("player").alias("p"), F.col("injury").alias("j"),
    )
    chosen = keyed.groupBy("pk", "ik").agg(F.min_by(F.struct(*REPORT_COLUMNS), order).alias("r")).select("r.*")
    cutoff = as_of_utc.date() - dt.timedelta(days=recent_days)
    return chosen.where(F.col("updated_date") >= F.lit(cutoff)).select(*REPORT_COLUMNS)


def current_injury_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The injury list as known at the end of June 2024 (UTC)."""
    return current_list(common.reports(spark, tables_dir), LIST_AS_OF)


def weekly_injury_list_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Monday-starting week of the report date: distinct injured and suspended players, and rows."""
    reports = ep.with_report_keys(common.reports(spark, tables_dir))
    suspended = F.col(ep.INJURY_KEY) == F.lit(ep.SUSPENSION)
    injured = F.col("injury").isNotNull() & ~suspended
    week = F.date_trunc("week", F.col("updated_date").cast("timestamp")).cast("date")
    return reports.groupBy(week.alias("week_start")).agg(
        F.count_distinct(F.when(injured, F.col(ep.PLAYER_KEY))).alias("injured"),
        F.count_distinct(F.when(suspended, F.col(ep.PLAYER_KEY))).alias("suspended"),
        F.count(F.lit(1)).alias("reports"),
    )


def return_estimate_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per estimated return time of the injury lists: how long players with it took to play again.

    A report's wait runs to the player's first match after its date.  Reports and matches are read in one pass per
    player from the latest date back, so the last match seen is the next one to come.
    """
    reports = ep.with_report_keys(ep.injury_only(common.reports(spark, tables_dir))).withColumn(
        "estimate_key", name_key("estimated_return_time"))
    reports = reports.groupBy(ep.PLAYER_KEY, ep.INJURY_KEY, "estimate_key", F.col("updated_date").alias("day")).agg(
        F.min("estimated_return_time").alias("estimated_return_time"))
    matches = common.merged_appearances(spark, tables_dir).select(ep.PLAYER_KEY, F.col("match_date").alias("day"))
    events = reports.withColumn("kind", F.lit(0)).unionByName(
        matches.distinct().withColumns({"kind": F.lit(1), "match": F.col("day")}), allowMissingColumns=True)
    # A match on the day of the report comes after it in this order, so it isn't taken for a later one.
    back = Window.partitionBy(ep.PLAYER_KEY).orderBy(F.desc("day"), "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    waits = events.withColumn("next", F.last("match", ignorenulls=True).over(back)).where("kind = 0").withColumn(
        "wait", F.datediff("next", "day"))
    weeks = F.regexp_extract("estimate_key", r"^(?:[0-9]+-(?=[0-9]+ weeks$))?([0-9]+) weeks?$", 1)
    waits = waits.withColumn("estimate_days", F.lit(7) * weeks.try_cast("int"))
    return waits.groupBy("estimate_key", "estimate_days").agg(
        F.min("estimated_return_time").alias("estimated_return_time"), F.count(F.lit(1)).alias("reports"),
        F.count("wait").alias("returned"), F.avg("wait").alias("mean_wait_days"),
        F.count_if(F.col("wait") <= F.col("estimate_days")).alias("within"),
    ).select("estimated_return_time", "reports", "returned", "mean_wait_days", "estimate_days",
             F.when(F.col("estimate_days").isNotNull(), F.col("within")).alias("within_estimate"))

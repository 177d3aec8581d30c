"""Forecasts of when the players now on the injury lists will play again.

The past lists tell how long it took: the list as it stood one week ago, two
weeks ago and so on, each with the days until its players' next matches.  A
player who hasn't played since counts as still out.  From these waits a
survival curve is drawn for each estimated return time that the lists print,
and its median, counted from today, is the forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from absentia.functions.columns import name_key
from absentia.operators import episodes as ep
from absentia.operators.survival import median_length, survival_curve
from absentia.plans import common
from absentia.plans.report_audits import LIST_AS_OF, RECENT_DAYS

#: Past lists to learn from; they should lie in one season, since the break between seasons is no injury.
WEEKS = 20
#: Waits that an estimate needs for a curve of its own.
LEAST_WAITS = 10
WEEK_MICROS = 7 * 86_400_000_000


def weekly_lists(reports: DataFrame, as_of: dt.datetime, weeks: int, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Injury lists as known at ``as_of`` and at the same time in each of the ``weeks`` weeks before.

    Each report stands on the lists from its upload to the next one of its player and injury, as long as it is at
    most ``recent_days`` old, so it is copied to few lists.  ``weeks_ago`` is 0 for the list at ``as_of``.
    """
    now = as_of.astimezone(dt.timezone.utc)
    today = F.lit(now.date())
    keys = [ep.PLAYER_KEY, ep.INJURY_KEY]
    shown = ["player", "injury", "estimated_return_time", "updated_date"]
    known = ep.with_report_keys(ep.injury_only(reports.where(F.col("upload_timestamp") <= F.lit(now))))
    order = F.struct(-F.unix_date("updated_date"), F.col("estimated_return_time").isNull(), "estimated_return_time",
                     "index", "player", "injury")
    uploads = known.groupBy(*keys, "upload_timestamp").agg(F.min_by(F.struct(*shown), order).alias("r"))

    def weeks_since(time) -> F.Column:
        return F.floor((F.unix_micros(F.lit(now)) - F.unix_micros(time)) / WEEK_MICROS).cast("int")

    following = F.lead("upload_timestamp").over(Window.partitionBy(*keys).orderBy("upload_timestamp"))
    rows = uploads.withColumn("following", following).select(*keys, "r.*", "upload_timestamp", "following")
    stale = F.ceil((F.datediff(today, "updated_date") - recent_days) / 7).cast("int")
    rows = rows.withColumns({
        "last": F.greatest(F.coalesce(weeks_since("following") + 1, F.lit(0)), stale, F.lit(0)),
        "first": F.least(weeks_since("upload_timestamp"), F.lit(weeks)),
    }).where("last <= first")
    return rows.select(ep.PLAYER_KEY, *shown, F.explode(F.sequence("last", "first")).alias("weeks_ago")).withColumn(
        "day", F.date_sub(today, 7 * F.col("weeks_ago")))


def with_matches_around(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``before``, the player's last match before ``day``, and ``next``, the first one from that day on.

    ``matches`` holds ``player_key`` and ``match_date``, and maybe the number of ``matches`` on that date: then their sum
    before ``day`` is added under that name.  Both sides pass once through each player's calendar.
    """
    counts = [c for c in matches.columns if c == "matches"]
    calendar = rows.unionByName(matches.distinct().select(ep.PLAYER_KEY, F.col("match_date").alias("day"), F.col(
        "match_date").alias("match"), *counts), allowMissingColumns=True)
    player = Window.partitionBy(ep.PLAYER_KEY)
    is_match = F.col("match").isNotNull()
    seen = F.last("match", ignorenulls=True)
    until_now = (Window.unboundedPreceding, Window.currentRow)
    return calendar.withColumns({
        **{c: F.coalesce(F.sum(c).over(player.orderBy("day", is_match).rowsBetween(*until_now)), F.lit(0)) for c in counts},
        "before": seen.over(player.orderBy("day", is_match).rowsBetween(*until_now)),
        "next": seen.over(player.orderBy(F.desc("day"), ~is_match).rowsBetween(*until_now)),
    }).where(~is_match).drop("match")


def forecast_returns(reports: DataFrame, matches: DataFrame, as_of: dt.datetime, weeks: int = WEEKS) -> DataFrame:
    """When each player on the list at ``as_of`` who hasn't played since the report will play again.

    Only reports uploaded by then and matches before that day are used.  Estimates seen too rarely, or after which
    most players stayed out, take the median of all; without any past wait the forecast is that day itself.
    """
    today = as_of.astimezone(dt.timezone.utc).date()
    lists = with_matches_around(weekly_lists(reports, as_of, weeks), matches.where(F.col("match_date") < F.lit(today)))
    out = lists.where(F.col("before").isNull() | (F.col("before") <= F.col("updated_date"))).withColumn(
        "estimate", F.concat(F.lit("="), F.coalesce(name_key("estimated_return_time"), F.lit(""))))
    waits = out.where("weeks_ago > 0").select(
        F.explode(F.array("estimate", F.lit("all"))).alias("estimate"), F.col("next").isNotNull().alias("finished"),
        F.coalesce(F.datediff("next", "day"), 7 * F.col("weeks_ago")).alias("days"))
    medians = median_length(survival_curve(waits, "estimate"), "estimate", LEAST_WAITS)
    shown = ["player", "injury", "estimated_return_time", "updated_date"]
    found = out.where("weeks_ago = 0").select(
        *shown, F.posexplode(F.array("estimate", F.lit("all"))).alias("choice", "estimate")).join(
        medians, "estimate", "left")
    first = F.min(F.when(F.col("median").isNotNull(), F.struct("choice", "median")))["median"]
    return found.groupBy(*shown).agg(first.alias("days")).select(
        *shown, F.date_add(F.lit(today), F.coalesce("days", F.lit(0))).alias("predicted_return_date"))


def open_injury_forecast(spark: SparkSession, tables_dir: str, as_of: dt.datetime = LIST_AS_OF) -> DataFrame:
    """Forecast return dates of the players injured at the end of June 2024 (UTC)."""
    matches = common.merged_appearances(spark, tables_dir).select(ep.PLAYER_KEY, "match_date")
    return forecast_returns(common.reports(spark, tables_dir), matches, as_of)

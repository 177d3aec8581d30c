"""The scheduled refresh over tables of the catalog: new reports, merged statistics, rebuilt results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from absentia.operators import appearances as ap
from absentia.operators.cleaning import clean_stats
from absentia.operators.containment import ATTRIBUTION_COLUMNS
from absentia.plans.attribution import REPORT_COLUMNS, attribution_of
from absentia.plans.extraction import extract, newest_live_captures
from absentia.schemas import ATTRIBUTION_SCHEMA, CLEAN_STATS_SCHEMA, REPORT_SCHEMA
from absentia.session import run_dir
from absentia.sources.catalog import append_to_table, swap_partitions, swap_table

SEASON = "season"


@dataclass(frozen=True)
class RefreshTables:
    """Names of the tables that a refresh reads and writes, each with its database where needed."""

    pages: str = "injury_pages"
    feed: str = "season_feed"
    reports: str = "injury_reports"
    landed: str = "match_stats_raw"
    clean: str = "player_statistics_clean"
    attribution: str = "injury_attribution"


def merge_into_landing(spark: SparkSession, landed: str, feed: DataFrame) -> DataFrame:
    """Merge the typed feed into the named text table, which is partitioned by season.

    A feed row replaces every landed row of its match and player; other rows stay.  Only the seasons of the feed and
    those whose rows it replaces are written.
    """
    current, text = spark.table(landed), ap.stringify(feed)
    seasons = text.select(SEASON).union(current.join(text.select(*ap.KEY), ap.KEY, "left_semi").select(SEASON))
    touched = [r[0] for r in seasons.distinct().collect()]  # one row a season
    merged = ap.merge_feed(current.where(current[SEASON].isin(touched)), text)
    return swap_partitions(merged, landed, SEASON, touched)


def refresh_tables(spark: SparkSession, names: RefreshTables = RefreshTables()) -> DataFrame:
    """Append the newest injury lists, merge the feed, rebuild the clean and the attribution table; returns the last.

    A second run appends the same lists again and leaves the other tables as they are.
    """
    newest = extract(spark, newest_live_captures(spark.table(names.pages)), run_dir(spark, "refresh")).reports
    append_to_table(newest.select(*REPORT_COLUMNS), names.reports, REPORT_SCHEMA)
    landed = merge_into_landing(spark, names.landed, spark.table(names.feed))
    clean = swap_table(clean_stats(landed), names.clean, CLEAN_STATS_SCHEMA)
    pairs = attribution_of(spark.table(names.reports), clean.select(
        "match_id", "player_id", "match_date", "match_round", "player_full_name", "player_team"))
    return swap_table(pairs.select(*ATTRIBUTION_COLUMNS), names.attribution, ATTRIBUTION_SCHEMA)

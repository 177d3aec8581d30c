"""Inputs shared by the jobs: reports and appearances read from a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from absentia.operators.absences import DEFAULT_SINCE, year_start
from absentia.operators.appearances import appearance_columns, appearances
from absentia.sources.tables import read_table

REPORTS = "injury_reports"
LANDED_STATS = "match_stats_raw"
FEED = "season_feed"
PAGES = "injury_pages"
REGISTER = "player_register"


def reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REPORTS)


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAGES)


def landed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDED_STATS)


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED)


def register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REGISTER)


def merged_appearances(spark: SparkSession, tables_dir: str, extra: list[str] | None = None,
                       since: str | None = None) -> DataFrame:
    """Landed statistics merged with the feed, restricted to the columns a job needs."""
    return appearances(landed_stats(spark, tables_dir), feed(spark, tables_dir), appearance_columns(extra), since)


def absence_input(spark: SparkSession, tables_dir: str, since: str = DEFAULT_SINCE,
                  extra: list[str] | None = None) -> DataFrame:
    """Appearances from the start of the cutoff's year, enough for absences and last rounds."""
    return merged_appearances(spark, tables_dir, ["player_id"] + (extra or []), year_start(since))

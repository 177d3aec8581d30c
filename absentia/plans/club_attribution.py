"""Attribution that tells namesakes apart by their clubs.

Injury lists name no player ids, but each table of a page stands under its
club's heading.  Episodes are kept per club, player and injury, match histories
per player id, and the two meet where the player returned for that club.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from absentia.functions.columns import name_key
from absentia.operators import absences as ab
from absentia.operators import episodes as ep
from absentia.operators import html_tables as ht
from absentia.operators.containment import ATTRIBUTION_COLUMNS, attribute
from absentia.plans import common
from absentia.schemas import CLUB_ATTRIBUTION_SCHEMA
from absentia.session import run_dir
from absentia.sources.sinks import replace_table
from absentia.sources.tables import spread

#: Stands between club and player; neither holds this control character.
BETWEEN = "\x1f"


def of_club(club, player) -> Column:
    """Player name with the club before it; NULL without a club."""
    return F.concat(name_key(club), F.lit(BETWEEN), player if isinstance(player, Column) else F.col(player))


def club_reports(pages: DataFrame, folder: str) -> DataFrame:
    """Reports of all page captures with their ``club``, stored in ``folder`` so that each page is parsed once."""
    keep = ["page_id", "captured_at"]
    parsed = ht.with_titled_tables(spread(pages.select(*keep, "html")), keep)
    ht.report_rows(parsed, keep, F.col("captured_at"), ["title"]).withColumnRenamed("title", "club").write.parquet(folder)
    return pages.sparkSession.read.parquet(folder)


def attribute_by_club(reports: DataFrame, apps: DataFrame) -> DataFrame:
    """Absences of each player id paired with the episodes that the club they returned for listed.

    ``reports`` carries ``club``.  Rows of ``apps`` that repeat a match and player id count once.
    """
    named = reports.where("club is not null").withColumn("player", of_club("club", "player"))
    episodes = ep.injury_episodes(named).withColumn("player", F.substring_index("player", BETWEEN, -1))
    history = apps.dropDuplicates(["match_id", "player_id"]).withColumn("player_key", F.col("player_id"))
    absences = ab.absences(history, extra=["player_id"]).withColumn(
        "player_key", of_club("player_team", name_key("player_full_name")))
    return attribute(absences, episodes, extra=["player_id"]).select("player_id", *ATTRIBUTION_COLUMNS)


def club_checked_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each absence paired with the injuries that the player's own club listed during it; replaces its table."""
    folder = run_dir(spark, "club_checked_attribution")
    reports = club_reports(common.pages(spark, tables_dir), f"{folder}/reports")
    pairs = attribute_by_club(reports, common.absence_input(spark, tables_dir))
    target = f"{folder}/injury_attribution_by_club"
    replace_table(pairs.select(*CLUB_ATTRIBUTION_SCHEMA.names), target, CLUB_ATTRIBUTION_SCHEMA)
    return spark.read.parquet(target)

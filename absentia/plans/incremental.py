"""The attribution table kept current load by load.

A load can change the results of few players: those it names, those whose
landed rows it replaces, and, if a season's last round moves, those who played
its finals.  Only they are computed again; everyone else's rows are copied, and
the table is replaced in one step.

A load that fails can be repeated, and repeating one that went through changes
nothing: reports are kept by load, the feed replaces rows by key, and the names
that a load affects are noted before anything is changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from absentia.functions.columns import full_name, is_ascii_digits, name_key
from absentia.operators import absences as ab
from absentia.operators import episodes as ep
from absentia.operators.containment import ATTRIBUTION_COLUMNS, attribute
from absentia.plans.catalog_refresh import merge_into_landing
from absentia.schemas import ATTRIBUTION_SCHEMA, REPORT_SCHEMA
from absentia.sources.catalog import append_to_table, swap_partitions, swap_table
from absentia.sources.sinks import open_partitions

LOAD = "load"
NAMES_SCHEMA = StructType([StructField("player_key", StringType()), StructField(LOAD, StringType())])
ROUNDS_SCHEMA = StructType([StructField("season", IntegerType()), StructField("last_round", IntegerType())])


@dataclass(frozen=True)
class AttributionTables:
    """Names of the tables that the loads keep, each with its database where needed."""

    landed: str = "match_stats_raw"
    reports: str = "injury_reports_by_load"
    affected: str = "affected_players"
    last_rounds: str = "season_last_rounds"
    attribution: str = "injury_attribution"


def start_loads(landed: DataFrame, names: AttributionTables) -> None:
    """Create the text landing, partitioned by season, and an empty table of reports."""
    with open_partitions(landed.sparkSession):
        landed.write.format("parquet").partitionBy("season").saveAsTable(names.landed)
    schema = StructType(REPORT_SCHEMA.fields + [StructField(LOAD, StringType())])
    landed.sparkSession.createDataFrame([], schema).write.format("parquet").partitionBy(LOAD).saveAsTable(names.reports)


def _appearances(landed: DataFrame) -> DataFrame:
    named = landed.where(F.col("match_date") >= ab.year_start(ab.DEFAULT_SINCE)).select(
        "match_id", "player_id", "match_round", "player_team", F.to_date("match_date", "yyyy-MM-dd").alias("match_date"),
        full_name("player_first_name", "player_last_name").alias("player_full_name"))
    return named.withColumn("player_key", name_key("player_full_name"))


def _note(players: DataFrame, names: AttributionTables, load: str) -> None:
    append_to_table(players.select("player_key").distinct().withColumn(LOAD, F.lit(load)), names.affected, NAMES_SCHEMA)


def take_in(spark: SparkSession, names: AttributionTables, load: str, reports: DataFrame, feed: DataFrame) -> DataFrame:
    """Take in the reports and feed rows of one load and bring the attribution table up to date; returns it.

    ``load`` tells loads apart; a repeated one replaces what it brought before.  Either input may be empty.
    """
    key = ["match_id", "player_id"]
    replaced = spark.table(names.landed).join(feed.select(*(F.col(c).cast("string") for c in key)), key, "left_semi")
    named = feed.select(name_key(full_name("player_first_name", "player_last_name")).alias("player_key")).union(
        reports.select(name_key("player")))
    _note(_appearances(replaced).select("player_key").union(named), names, load)

    swap_partitions(reports.select(*REPORT_SCHEMA.names, F.lit(load).alias(LOAD)), names.reports, LOAD, [load])
    merge_into_landing(spark, names.landed, feed)
    apps = _appearances(spark.table(names.landed))
    last_rounds = ab.season_last_round(apps).select(F.col("season").cast("int"), F.col("last_round").cast("int"))
    if spark.catalog.tableExists(names.attribution):
        moved = last_rounds.exceptAll(spark.table(names.last_rounds)).select("season").collect()  # one row a season
        finals = apps.where(~is_ascii_digits("match_round") & F.year("match_date").isin([r[0] for r in moved]))
        _note(finals, names, load)
        affected = spark.table(names.affected).where(F.col(LOAD) == load).select("player_key").distinct()
        old = spark.table(names.attribution)
        kept = old.withColumn("player_key", name_key("player")).join(affected, "player_key", "left_anti")
    else:
        affected = kept = None

    def concerned(rows: DataFrame) -> DataFrame:
        return rows if affected is None else rows.join(affected, "player_key", "left_semi")

    listed = concerned(ep.with_report_keys(spark.table(names.reports))).select(*REPORT_SCHEMA.names)
    absences = ab.absences(concerned(apps), last_rounds=last_rounds)
    pairs = attribute(absences, ep.injury_episodes(listed)).select(*ATTRIBUTION_COLUMNS)
    if kept is not None:
        pairs = pairs.unionByName(kept.select(*ATTRIBUTION_COLUMNS))
    current = swap_table(pairs, names.attribution, ATTRIBUTION_SCHEMA)
    swap_table(last_rounds, names.last_rounds, ROUNDS_SCHEMA)
    return current

"""Match statistics enriched with the injuries around each match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, IntegerType, StringType, StructField, StructType

from absentia.functions.columns import full_name, name_key
from absentia.operators.cleaning import clean_stats
from absentia.operators.membership import with_partners
from absentia.plans import common
from absentia.plans.statistics import merged_text
from absentia.plans.summaries import build
from absentia.schemas import CLEAN_STATS_SCHEMA
from absentia.session import run_dir
from absentia.sources.sinks import replace_table

INJURY_FIELDS = [
    StructField("injuries_after", ArrayType(StringType())),
    StructField("out_until", DateType()),
    StructField("days_out", IntegerType()),
    StructField("rounds_missed", IntegerType()),
    StructField("returned_from", ArrayType(StringType())),
]
ENRICHED_SCHEMA = StructType(CLEAN_STATS_SCHEMA.fields + INJURY_FIELDS)
ENRICHED_VIEW = ["match_id", "player_id", "match_date", "player_full_name", "venue_name", "time_on_ground_percentage",
                 *(f.name for f in INJURY_FIELDS)]


def with_injuries(stats: DataFrame, explained: DataFrame) -> DataFrame:
    """Mark every row of ``stats`` that came right before an explained absence or ended one; all rows stay.

    ``explained`` has one row per absence, as :meth:`absentia.plans.summaries.Attribution.pair_absences` gives them.
    Its marks are gathered per player and day first, so that one join serves both and never adds a row.  Few rows get
    any, so the others aren't moved.  ``match_date`` may be a date or its text.
    """
    before = explained.select(
        "player_key", F.col("last_match_date_before_injury").alias("match_date"), F.col("injuries").alias("injuries_after"),
        F.col("return_date").alias("out_until"), F.col("days_between_matches").alias("days_out"), "rounds_missed")
    after = explained.select("player_key", F.col("return_date").alias("match_date"), F.col("injuries").alias("returned_from"))
    marks = before.unionByName(after, allowMissingColumns=True).groupBy("player_key", "match_date").agg(
        *(F.max(f.name).alias(f.name) for f in INJURY_FIELDS))
    marks = marks.withColumn("match_date", F.col("match_date").cast(stats.schema["match_date"].dataType))
    keyed = stats.withColumn("player_key", name_key("player_full_name"))
    return with_partners(keyed, marks, ["player_key", "match_date"]).select(
        *stats.columns, *(f.name for f in INJURY_FIELDS))


def match_stats_with_injuries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed statistics of all seasons with the injuries that followed or preceded each match; replaces its table."""
    stats = merged_text(common.landed_stats(spark, tables_dir), common.feed(spark, tables_dir)).withColumn(
        "player_full_name", full_name("player_first_name", "player_last_name"))
    target = f"{run_dir(spark, 'match_stats_with_injuries')}/player_statistics_with_injuries"
    # Marked as text, so that each row is cast once.
    marked = with_injuries(stats, build(spark, tables_dir).pair_absences())
    replace_table(clean_stats(marked, keep=[f.name for f in INJURY_FIELDS]), target, ENRICHED_SCHEMA)
    return spark.read.parquet(target).select(*ENRICHED_VIEW)

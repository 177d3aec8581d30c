"""Gaps and islands over status reports: injury episodes.

A club re-publishes its list weekly, so one injury shows up on many reports.
Reports of one player and injury are read in upload order; a report dated at
least ``gap_days`` after the previous one opens a new episode.  Episode numbers
are the running count of those openings in report-date order, and an episode
is the date range of its reports.

Identity is the name key (case and trailing spaces ignored) of player and
injury; output shows the smallest original spelling.

Scale notes: copies of a report collapse in a partial (map-side) aggregate
before the first shuffle; the two windows then share one exchange on the
name keys, and the final grouping reuses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from absentia.functions.columns import name_key, new_episode_flag

PLAYER_KEY = "player_key"
INJURY_KEY = "injury_key"
SUSPENSION = "suspension"


def with_report_keys(reports: DataFrame, player: str = "player", injury: str = "injury") -> DataFrame:
    """Add ``player_key`` and ``injury_key`` comparison columns."""
    return reports.withColumns({PLAYER_KEY: name_key(player), INJURY_KEY: name_key(injury)})


def injury_only(reports: DataFrame, injury: str = "injury", exclude=(SUSPENSION,)) -> DataFrame:
    """Drop reports whose injury is missing or one of ``exclude`` (compared by key)."""
    key = name_key(injury)
    return reports.where(F.col(injury).isNotNull() & ~key.isin([e.lower() for e in exclude]))


def suspensions_only(reports: DataFrame, injury: str = "injury") -> DataFrame:
    """Keep only suspension reports (compared by key)."""
    return reports.where(name_key(injury) == F.lit(SUSPENSION))


def _upload_window():
    return Window.partitionBy(PLAYER_KEY, INJURY_KEY).orderBy("upload_timestamp", "updated_date")


def _group_window():
    return (
        Window.partitionBy(PLAYER_KEY, INJURY_KEY)
        .orderBy(F.col("updated_date"), F.col("new_episode_flag").desc(), F.col("upload_timestamp"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def flag_reports(reports: DataFrame, gap_days: int = 14) -> DataFrame:
    """Previous and next report date and upload in upload order, the day gap and the new-episode flag."""
    w_up = _upload_window()
    labelled = reports.withColumns({
        "prev_updated_date": F.lag("updated_date").over(w_up),
        "next_updated_date": F.lead("updated_date").over(w_up),
        "prev_upload": F.lag("upload_timestamp").over(w_up),
    })
    return labelled.withColumns({
        "days_since_previous": F.datediff("updated_date", "prev_updated_date"),
        "new_episode_flag": new_episode_flag("prev_updated_date", "updated_date", gap_days),
    })


def number_episodes(flagged: DataFrame) -> DataFrame:
    """``injury_group``: running sum of flags in report-date order, flag-1 rows first on ties."""
    return flagged.withColumn("injury_group", F.sum("new_episode_flag").over(_group_window()).cast("int"))


def label_reports(reports: DataFrame, gap_days: int = 14) -> DataFrame:
    """Per-report labels: previous and next date in upload order, day gap, flag and episode number.

    Input must already be filtered (see ``injury_only``) and carry the key
    columns (see ``with_report_keys``).  One output row per input row.
    """
    return number_episodes(flag_reports(reports, gap_days))


def episodes(reports: DataFrame, gap_days: int = 14, player: str = "player", injury: str = "injury") -> DataFrame:
    """Collapse filtered reports into episodes.

    Output: ``injury_group INT, player, injury, min_updated_date, max_updated_date``
    plus the two key columns.

    Reports sharing keys, upload time and date are collapsed first in a
    partial (map-side) aggregate that counts them, so a key repeated by many
    copies cannot pile up in one task: window partitions are bounded by the
    number of uploads.  The collapse is exact: in upload order the first
    copy takes the previous report's date, and every further copy follows its
    twin (gap 0, flag 0); in report-date order those flag-0 copies sort after
    the date's flag-1 reports, so they are kept as a second row before the
    episodes are numbered.
    """
    keyed = with_report_keys(reports, player, injury).groupBy(
        PLAYER_KEY, INJURY_KEY, "upload_timestamp", "updated_date").agg(
        F.min(player).alias("player"), F.min(injury).alias("injury"), F.count(F.lit(1)).alias("__copies"))
    flagged = flag_reports(keyed, gap_days)
    parts = F.when(F.col("__copies") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    split = flagged.withColumn("__part", F.explode(parts)).withColumn(
        "new_episode_flag", F.when(F.col("__part") == 0, F.col("new_episode_flag")).otherwise(F.lit(0)))
    numbered = number_episodes(split)
    return numbered.groupBy(PLAYER_KEY, INJURY_KEY, "injury_group").agg(
        F.min("player").alias("player"),
        F.min("injury").alias("injury"),
        F.min("updated_date").alias("min_updated_date"),
        F.max("updated_date").alias("max_updated_date"),
    )


def label_reports_collapsed(reports: DataFrame, gap_days: int = 14) -> DataFrame:
    """``label_reports`` with exact copies collapsed map-side first; same rows and labels.

    Each distinct row is labelled once with its copy count.  Its first copy
    keeps the labels; the later copies follow their twin in upload order
    (previous date and upload are the twin's, gap 0, flag 0, numbered among
    the date's flag-0 rows), and only the last copy sees the next report.
    """
    columns = reports.columns
    counted = reports.groupBy(*columns).agg(F.count(F.lit(1)).alias("__copies"))
    flagged = flag_reports(counted, gap_days)
    parts = F.when(F.col("__copies") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    split = flagged.withColumn("__part", F.explode(parts))
    later = F.col("__part") == 1
    split = split.withColumns({
        "next_updated_date": F.when(later | (F.col("__copies") == 1), F.col("next_updated_date"))
        .otherwise(F.col("updated_date")),
        "prev_updated_date": F.when(later, F.col("updated_date")).otherwise(F.col("prev_updated_date")),
        "prev_upload": F.when(later, F.col("upload_timestamp")).otherwise(F.col("prev_upload")),
        "days_since_previous": F.when(later, F.lit(0)).otherwise(F.col("days_since_previous")),
        "new_episode_flag": F.when(later, F.lit(0)).otherwise(F.col("new_episode_flag")),
    })
    numbered = number_episodes(split)
    # The second part stands for copies 2..n: repeat it n - 1 times; only the last sees the next report.
    repeat = F.when(later, F.col("__copies") - 1).otherwise(F.lit(1)).cast("int")
    out = numbered.select("*", F.posexplode(F.array_repeat(F.lit(0), repeat)).alias("__i", "__x"))
    last = ~later | (F.col("__i") == F.col("__copies") - 2)
    out = out.withColumn("next_updated_date", F.when(last, F.col("next_updated_date")).otherwise(F.col("updated_date")))
    return out.drop("__copies", "__part", "__i", "__x")


EPISODE_COLUMNS = ["injury_group", "player", "injury", "min_updated_date", "max_updated_date"]


def injury_episodes(reports: DataFrame, gap_days: int = 14, exclude=(SUSPENSION,)) -> DataFrame:
    """Episodes of every injury except ``exclude`` (suspensions by default), with key columns."""
    return episodes(injury_only(reports, exclude=exclude), gap_days)


def suspension_episodes(reports: DataFrame, gap_days: int = 14) -> DataFrame:
    """Episodes built only from suspension reports, with the same rules."""
    return episodes(suspensions_only(reports), gap_days)

"""Gaps in each player's match history: absences and the rounds they cover.

Input is a typed appearance DataFrame with ``player_full_name``,
``player_team``, ``match_date`` (DATE), ``match_id`` and ``match_round``.

* ``season_last_round``: the largest numbered round of each calendar year over
  every appearance.  It is a grouped aggregate (partial aggregation, then a
  tiny result of one row per year) rather than a window partitioned by year,
  which would put a whole season into one task.
* ``round_ordinals``: numbered rounds keep their number; finals labels follow
  the season's last round.  An unknown label stops the job.
* ``absences``: per player name key and season, in ``(match_date, match_id)``
  order, a match whose ordinal jumps by more than one is a return.  One window
  computes the previous ordinal and date, so one shuffle on the player key
  and season serves the whole job.

Absences never span seasons, and only matches on or after ``since`` are read;
the last round of a season is computed from every appearance of that year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from absentia.functions.columns import (
    is_ascii_digits,
    missed_round_flag,
    name_key,
    round_ordinal,
    rounds_missed,
    season_of_date,
)

DEFAULT_SINCE = "2023-01-01"

ABSENCE_COLUMNS = [
    "player_full_name", "player_team", "last_match_date_before_injury", "return_date",
    "days_between_matches", "rounds_missed", "return_round", "season",
]


def season_last_round(apps: DataFrame, date: str = "match_date", label: str = "match_round") -> DataFrame:
    """``(season INT, last_round INT)``: largest all-digit round label per calendar year; NULL if none."""
    return apps.groupBy(season_of_date(date).alias("season")).agg(
        F.max(F.when(is_ascii_digits(label), F.col(label).cast("int"))).alias("last_round")
    )


def year_start(since: str) -> str:
    return dt.date.fromisoformat(since).replace(month=1, day=1).isoformat()


def round_ordinals(apps: DataFrame, since: str = DEFAULT_SINCE, on_error: str = "fail",
                   last_rounds: DataFrame | None = None) -> DataFrame:
    """Appearances on or after ``since`` with ``season`` and ``round_ordinal``.

    ``apps`` should hold every appearance from the start of ``since``'s year
    (the season's last round needs them); earlier rows are ignored.  Pass
    ``last_rounds`` (see :func:`season_last_round`) when it holds fewer.
    """
    cutoff = dt.date.fromisoformat(since)
    this_year = apps.where(F.col("match_date") >= F.lit(dt.date.fromisoformat(year_start(since))))
    # One row per calendar year: bounded by the calendar, safe to broadcast.
    last_rounds = F.broadcast(season_last_round(this_year) if last_rounds is None else last_rounds)
    recent = this_year.where(F.col("match_date") >= F.lit(cutoff)).withColumn("season", season_of_date("match_date"))
    return recent.join(last_rounds, "season", "left").withColumn(
        "round_ordinal", round_ordinal("match_round", "last_round", on_error)
    )


def _player_season_window():
    return Window.partitionBy("player_key", "season").orderBy("match_date", "match_id", "player_id", "player_team")


def absences(apps: DataFrame, since: str = DEFAULT_SINCE, count: str = "inclusive", on_error: str = "fail",
             extra: list[str] | None = None, last_rounds: DataFrame | None = None) -> DataFrame:
    """Returns after skipped rounds, one row per return match.

    Columns: ``player_full_name, player_team, last_match_date_before_injury,
    return_date, days_between_matches, rounds_missed, return_round, season``
    plus ``player_key`` and any ``extra`` columns of the return appearance.
    ``count`` chooses the rounds-missed convention (see
    ``functions.rounds_missed``).
    """
    if "player_key" not in apps.columns:
        apps = apps.withColumn("player_key", name_key("player_full_name"))
    if "player_id" not in apps.columns:
        apps = apps.withColumn("player_id", F.lit(None).cast("string"))
    # Exact copies of an appearance never open or change a return, so they are
    # dropped in a partial (map-side) aggregate before the window's shuffle.
    ordered = round_ordinals(apps, since, on_error, last_rounds).dropDuplicates()
    w = _player_season_window()
    flagged = ordered.withColumns({
        "prev_round": F.lag("round_ordinal").over(w),
        "prev_date": F.lag("match_date").over(w),
    })
    returns = flagged.where(missed_round_flag("prev_round", "round_ordinal") == 1)
    return returns.select(
        "player_full_name",
        "player_team",
        F.col("prev_date").alias("last_match_date_before_injury"),
        F.col("match_date").alias("return_date"),
        F.datediff("match_date", "prev_date").alias("days_between_matches"),
        rounds_missed("prev_round", "round_ordinal", count).alias("rounds_missed"),
        F.col("round_ordinal").alias("return_round"),
        F.col("season").cast("int").alias("season"),
        "player_key",
        *(extra or []),
    )


COPIES = "__copies"


def collapse_copies(df: DataFrame) -> DataFrame:
    """Exact copies of a row collapsed to one row with their count, in a partial (map-side) aggregate."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def expand_copies(df: DataFrame, follow: dict) -> DataFrame:
    """Undo ``collapse_copies``: the first copy keeps its values, later copies take ``follow`` (name -> Column).

    Copies are adjacent in any order of their own columns, so each later copy's
    predecessor is its twin.
    """
    out = df.select("*", F.posexplode(F.array_repeat(F.lit(0), F.col(COPIES).cast("int"))).alias("__copy", "__x"))
    first = F.col("__copy") == 0
    out = out.withColumns({name: F.when(first, F.col(name)).otherwise(value) for name, value in follow.items()})
    return out.drop(COPIES, "__copy", "__x")


def previous_match(apps: DataFrame) -> DataFrame:
    """Every appearance with the player's previous match date over all history and the day gap.

    The window runs over distinct appearances (copies collapsed first), so a
    row repeated many times cannot pile up in one task.
    """
    if "player_key" not in apps.columns:
        apps = apps.withColumn("player_key", name_key("player_full_name"))
    distinct = collapse_copies(apps)
    w = Window.partitionBy("player_key").orderBy("match_date", "match_id", "player_id")
    prev = distinct.withColumn("prev_match_date", F.lag("match_date").over(w))
    prev = expand_copies(prev, {"prev_match_date": F.col("match_date")})
    return prev.withColumn("days_between", F.datediff("match_date", "prev_match_date"))


def previous_season(apps: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """Appearances on or after ``since`` with the season of the player's previous such appearance."""
    if "player_key" not in apps.columns:
        apps = apps.withColumn("player_key", name_key("player_full_name"))
    recent = apps.where(F.col("match_date") >= F.lit(dt.date.fromisoformat(since))).withColumn(
        "season", season_of_date("match_date")
    )
    distinct = collapse_copies(recent)
    w = Window.partitionBy("player_key").orderBy("match_date", "match_id", "player_id")
    prev = distinct.withColumn("prev_season", F.lag("season").over(w))
    return expand_copies(prev, {"prev_season": F.col("season")})


def appearance_streaks(apps: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """Runs of consecutive round ordinals per player and season (the islands between absences).

    Input rows are distinct ``(player name, match_id)`` appearances.
    """
    ordered = round_ordinals(apps, since)
    w = Window.partitionBy("player_key", "season").orderBy("match_date", "match_id")
    flagged = ordered.withColumn("prev_round", F.lag("round_ordinal").over(w)).withColumn(
        "starts", F.when(F.col("prev_round").isNull() | (F.col("round_ordinal") > F.col("prev_round") + 1), 1).otherwise(0)
    )
    numbered = flagged.withColumn(
        "streak", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("player_key", "season", "streak").agg(
        F.min("player_full_name").alias("player_full_name"),
        F.min_by("round_ordinal", F.struct("match_date", "match_id")).alias("first_round"),
        F.max_by("round_ordinal", F.struct("match_date", "match_id")).alias("last_round"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
        F.count(F.lit(1)).alias("matches"),
    )

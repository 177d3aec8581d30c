"""Injury episodes kept current from the stream of appended reports.

The state of each player and injury is the list of its distinct reports.  Every
batch adds what has arrived, in any order, and numbers the episodes of the
players it concerns anew by the rule of :func:`absentia.operators.episodes.episodes`,
so a late upload can open, stretch, merge or renumber episodes of any age.

What changes is written per batch.  Every :data:`BATCHES` batches a new
generation begins, which starts with the latest episodes of all players, so
readers go through the changes of one generation only.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from absentia.operators import episodes as ep
from absentia.schemas import REPORT_SCHEMA

#: Batches in one generation of changes.
BATCHES = 100

KEYS = [ep.PLAYER_KEY, ep.INJURY_KEY]
#: Reports of one player and injury: parallel lists, one entry for each upload time and date.
STATE = "uploads array<long>, days array<int>, copies array<int>, players array<string>, injuries array<string>"
#: Episodes of one player and injury: parallel lists, one entry for each episode.
EPISODES = "groups array<int>, first_days array<int>, last_days array<int>, names array<string>, texts array<string>"


def number_reports(reports: dict[tuple[int, int], tuple[int, str, str]], gap_days: int = 14) -> list[tuple]:
    """Episodes ``(number, first day, last day, player, injury)`` of one player and injury.

    ``reports`` has for each ``(upload, day)`` how many reports there are (2 stands for more) and their smallest
    spellings.
    """
    rows, before = [], None
    for upload, day in sorted(reports):
        new = before is None or day - before >= gap_days
        rows.append((day, not new, upload, reports[upload, day]))
        if reports[upload, day][0] > 1:  # a copy follows its twin, so it never opens an episode
            rows.append((day, True, upload, reports[upload, day]))
        before = day
    found, number = {}, 0
    for day, old, _, (_, player, injury) in sorted(rows):
        number += not old
        first, last, name, text = found.get(number, (day, day, player, injury))
        found[number] = min(first, day), max(last, day), min(name, player), min(text, injury)
    return [(number, *episode) for number, episode in found.items()]


def _revise(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known = {}
    if state.exists:
        uploads, days, *rest = state.get
        known = dict(zip(zip(uploads, days), zip(*rest)))
    for frame in frames:
        for upload, day, copies, player, injury in frame[["upload", "day", "copies", "player", "injury"]].itertuples(
                index=False, name=None):
            n, name, text = known.get((upload, day), (0, player, injury))
            known[upload, day] = min(2, n + copies), min(name, player), min(text, injury)
    state.update((*map(list, zip(*known)), *map(list, zip(*known.values()))))
    columns = [*KEYS, *(part.split()[0] for part in EPISODES.split(", "))]
    yield pd.DataFrame([[*key, *map(list, zip(*number_reports(known)))]], columns=columns)


def follow_episodes(spark: SparkSession, source: str, changes: str, checkpoint: str,
                    max_files: int | None = None) -> None:
    """Take in the report files that have arrived in ``source`` and write the episodes they change to ``changes``.

    Suspensions and reports without injury, date or upload time belong to no episode.  Each file counts once across
    restarts: a batch that was cut short is written again to its own folder.
    """
    reader = spark.readStream.schema(REPORT_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    reports = ep.with_report_keys(ep.injury_only(reader.parquet(source)))
    reports = reports.where("player is not null and updated_date is not null and upload_timestamp is not null")
    arrived = reports.select(*KEYS, F.unix_micros("upload_timestamp").alias("upload"),
                             F.unix_date("updated_date").alias("day"), F.lit(1).alias("copies"), "player", "injury")
    revised = arrived.groupBy(*KEYS).applyInPandasWithState(
        _revise, f"{ep.PLAYER_KEY} string, {ep.INJURY_KEY} string, {EPISODES}", STATE, "update",
        GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, number: int) -> None:
        generation = number // BATCHES
        if number and number % BATCHES == 0:
            batch = _latest(batch.withColumn("batch", F.lit(number)).unionByName(
                _generation(batch.sparkSession, changes, generation - 1)))
        batch.write.mode("overwrite").parquet(f"{changes}/generation={generation}/batch={number}")

    query = revised.writeStream.outputMode("update").foreachBatch(write).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _generation(spark: SparkSession, changes: str, generation: int) -> DataFrame:
    return spark.read.option("basePath", f"{changes}/generation={generation}").parquet(
        f"{changes}/generation={generation}")


def _latest(changes: DataFrame) -> DataFrame:
    columns = [c for c in changes.columns if c not in (*KEYS, "batch")]
    return changes.groupBy(*KEYS).agg(F.max_by(F.struct(*columns), "batch").alias("now")).select(*KEYS, "now.*")


def followed_episodes(spark: SparkSession, changes: str) -> DataFrame:
    """The episodes of all reports taken in so far, as :func:`absentia.plans.attribution.injury_episodes` gives them."""
    newest = spark.read.parquet(changes).agg(F.max("generation")).first()[0]
    each = F.explode(F.arrays_zip("groups", "names", "texts", "first_days", "last_days")).alias("e")
    return _latest(_generation(spark, changes, newest)).select(each).select(
        F.col("e.groups").alias("injury_group"), F.col("e.names").alias("player"), F.col("e.texts").alias("injury"),
        F.date_from_unix_date("e.first_days").alias("min_updated_date"),
        F.date_from_unix_date("e.last_days").alias("max_updated_date"))

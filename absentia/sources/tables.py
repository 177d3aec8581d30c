"""Scans of stored tables.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of files).  Scans are lazy; column pruning and filters
reach the Parquet reader through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_PREFIX = "https://archive.example.org/web/"
ARCHIVE_URL_PATTERN = r"^https://archive\.example\.org/web/([0-9]{14})"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored page captures ``(page_id, url, html, captured_at)`` from Parquet or JSON files."""
    return spark.read.format(fmt).load(path)


def archive_time(url) -> "F.Column":
    """Instant written into an archive url (``.../web/<yyyyMMddHHmmss>/...``), read in UTC.

    NULL when the url has no such part or the digits are not a valid time.
    """
    url = F.col(url) if isinstance(url, str) else url
    digits = F.regexp_extract(url, ARCHIVE_URL_PATTERN, 1)

    def part(start: int, length: int):
        return F.substring(digits, start, length).cast("int")

    return F.when(
        digits != "",
        F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2),
                             part(13, 2).cast("decimal(16,6)"), F.lit("UTC")),
    )


def is_archived(url) -> "F.Column":
    """True for archive captures: the prefix followed by 14 digits."""
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(url.rlike(ARCHIVE_URL_PATTERN), F.lit(False))


def live_url(url) -> "F.Column":
    """The page address without any archive prefix."""
    url = F.col(url) if isinstance(url, str) else url
    return F.regexp_replace(url, r"^https://archive\.example\.org/web/[0-9]+/", "")


def read_seasons(spark: SparkSession, path: str, competition: str | None, start: int, end: int,
                 season_col: str = "season", competition_col: str = "competition") -> DataFrame:
    """One competition's landed statistics for seasons ``start..end`` inclusive.

    Each season is read once; ``start > end`` is an error.  When the landing is
    partitioned by competition and season, only those folders are listed.
    """
    if start > end:
        raise ValueError(f"season range start {start} is after end {end}")
    df = spark.read.parquet(path)
    season = F.col(season_col)
    if dict(df.dtypes).get(season_col) == "string":
        # Text seasons: compare as text first so the filter reaches the scan,
        # then confirm on the integer value.
        cond = season.isin([str(s) for s in range(start, end + 1)]) & season.cast("int").between(start, end)
    else:
        cond = season.between(start, end)
    if competition is not None:
        cond = cond & (F.col(competition_col) == F.lit(competition))
    return df.where(cond)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when its scan yields fewer.

    A table stored as one large row group scans as a single task; before
    CPU-heavy per-row work (casting every column, parsing HTML) such a scan is
    spread across the cores.  For plain scans only: asking a frame with joins or
    aggregates for its partitions would run them.  A scan that already has enough partitions, as
    any large table does, is returned unchanged, so no shuffle is added there.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)

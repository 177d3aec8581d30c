"""Interval joins on a key: containment and overlap, and the attribution built on them.

Both joins are equi-joins on ``(key, bucket)`` with a residual range test.
Time is cut into fixed ``bucket_days`` buckets; an interval that must hold
or meet another is exploded over the buckets it covers, and the other side
joins on one bucket only, so every true pair is produced exactly once
without a ``distinct``.  Adding the bucket to the key means a key with many
intervals spread over time is split across tasks instead of comparing all
of its intervals with each other in one task; adaptive execution still
splits whatever skew remains.  A key is required: without one the plan
would degrade to a nested loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ATTRIBUTION_COLUMNS = [
    "player", "player_team", "return_date", "last_match_date_before_injury", "return_round",
    "days_between_matches", "rounds_missed", "injury_group", "injury", "min_updated_date", "max_updated_date",
]

DEFAULT_BUCKET_DAYS = 28
BUCKET = "__bucket"


def date_bucket(d: Column, bucket_days: int) -> Column:
    """Index of the ``bucket_days``-wide bucket holding date ``d`` (days since 1970-01-01, floored)."""
    return F.floor(F.unix_date(d) / F.lit(bucket_days)).cast("long")


def bucket_range(lo: Column, hi: Column, bucket_days: int) -> Column:
    """Every bucket index from ``lo``'s bucket to ``hi``'s bucket, as an array."""
    return F.sequence(date_bucket(lo, bucket_days), date_bucket(hi, bucket_days))


def contains_join(outer: DataFrame, inner: DataFrame, on: str | list[str], outer_bounds: tuple[str, str],
                  inner_bounds: tuple[str, str], strict: bool = True,
                  bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Inner join where ``outer.lo < inner.lo`` and ``outer.hi > inner.hi`` (``<=``/``>=`` when not strict).

    Bounds are DATE columns.  The outer side is exploded over the buckets of
    ``[lo, hi]``; the inner side joins on the bucket of its ``lo``, which a
    contained interval always shares with its container, so each pair
    appears once.  Column names other than the keys must not clash.
    """
    keys = [on] if isinstance(on, str) else list(on)
    olo, ohi = outer_bounds
    ilo, ihi = inner_bounds
    o = outer.withColumn(BUCKET, F.explode(bucket_range(F.col(olo), F.col(ohi), bucket_days))).alias("o")
    i = inner.withColumn(BUCKET, date_bucket(F.col(ilo), bucket_days)).alias("i")
    cond = [F.col(f"o.{k}") == F.col(f"i.{k}") for k in keys + [BUCKET]]
    a_lo, a_hi = F.col(f"o.{olo}"), F.col(f"o.{ohi}")
    b_lo, b_hi = F.col(f"i.{ilo}"), F.col(f"i.{ihi}")
    cond += [a_lo < b_lo, a_hi > b_hi] if strict else [a_lo <= b_lo, a_hi >= b_hi]
    joined = o.join(i, cond, "inner")
    inner_cols = [F.col(f"i.{c}") for c in inner.columns if c not in keys]
    return joined.select(*[F.col(f"o.{c}") for c in outer.columns], *inner_cols)


def overlap_self_join(df: DataFrame, key: str, lo: str, hi: str, distinct_by: str,
                      bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Unordered pairs of rows with equal ``key``, different ``distinct_by`` and closed date ranges that meet.

    Output columns are the input columns suffixed ``_a`` and ``_b`` (``a``
    has the smaller ``distinct_by``) plus ``overlap_start`` and
    ``overlap_end``.  Both rows are exploded over their buckets and a pair is
    kept only in the bucket of its overlap start, so it appears once.
    """
    exploded = df.withColumn(BUCKET, F.explode(bucket_range(F.col(lo), F.col(hi), bucket_days)))
    a = exploded.select(*[F.col(c).alias(f"{c}_a") for c in df.columns], F.col(BUCKET))
    b = exploded.select(*[F.col(c).alias(f"{c}_b") for c in df.columns], F.col(BUCKET))
    start = F.greatest(F.col(f"{lo}_a"), F.col(f"{lo}_b"))
    end = F.least(F.col(f"{hi}_a"), F.col(f"{hi}_b"))
    joined = a.join(b, [F.col(f"{key}_a") == F.col(f"{key}_b"), a[BUCKET] == b[BUCKET],
                        F.col(f"{distinct_by}_a") < F.col(f"{distinct_by}_b")], "inner")
    joined = joined.where((start <= end) & (a[BUCKET] == date_bucket(start, bucket_days)))
    return joined.select(*[f"{c}_a" for c in df.columns], *[f"{c}_b" for c in df.columns],
                         start.alias("overlap_start"), end.alias("overlap_end"))


def attribute(absences: DataFrame, episodes: DataFrame, strict: bool = True,
              bucket_days: int = DEFAULT_BUCKET_DAYS, extra: list[str] | None = None) -> DataFrame:
    """Pair each absence with every episode inside it (player keys equal).

    Eleven columns: the episode's player and injury, the absence's team,
    dates, rounds and days; plus ``player_key``, the ``extra`` columns of the
    absences and, when the episodes carry it, ``injury_key``.  An absence with two episodes gives two rows with the
    same duration; unpaired absences and episodes give nothing.
    """
    a = absences.select(
        "player_key", "player_team", "return_date", "last_match_date_before_injury", "return_round",
        "days_between_matches", "rounds_missed", *(extra or []),
    )
    keep = ["injury_key"] if "injury_key" in episodes.columns else []
    e = episodes.select("player_key", "player", "injury_group", "injury", "min_updated_date", "max_updated_date",
                        *keep)
    joined = contains_join(a, e, "player_key", ("last_match_date_before_injury", "return_date"),
                           ("min_updated_date", "max_updated_date"), strict, bucket_days)
    return joined.select(*ATTRIBUTION_COLUMNS, "player_key", *keep, *(extra or []))

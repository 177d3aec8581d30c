"""Appearances: landed text statistics merged with the typed feed.

The landing holds every player-match row as text.  The feed carries newer
seasons plus late and corrected rows of earlier ones; a feed row replaces every
landed row with the same ``(match_id, player_id)`` (ids compared as text),
while other repeats in the landing stay.

The merge is a left-anti join on the two ids plus a union; whole rows are
moved only where the feed may replace them (``operators.membership``).  Only the columns a
job asks for are read from either side, and an optional ``since`` date is
pushed into both scans; the anti join still sees every feed key, so a landed
row is removed even when its replacement is dated before ``since``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, StringType

from absentia.functions.columns import full_name, name_key
from absentia.operators.membership import without

KEY = ["match_id", "player_id"]


def double_text(c: Column, whole: Column | None = None) -> Column:
    """Text of a double: digits alone when whole ('7', '-12'), else in decimals ('43.5', '0.0005'), up to 18 of them.

    Spark's own text has an exponent for small and large numbers; only those from 1e20 on keep it here.  ``whole`` is
    the number rounded down, if it is at hand.
    """
    whole, size = F.floor(c) if whole is None else whole, F.abs(c)
    digits = c.try_cast("decimal(38,18)").cast("string")
    # Decimals take far longer than the two plain cases, which nearly all numbers are.
    return (F.when((size < 1e15) & (whole == c), whole.cast("string"))
            .when((size >= 0.01) & (size < 1e7), c.cast("string"))
            .otherwise(F.coalesce(F.regexp_replace(digits, r"\.?0+$", ""), c.cast("string"))))


def value_text(c: Column, dtype) -> Column:
    """Text form of one typed value, as landed tables store it."""
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, BooleanType):
        return F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE"))
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, DoubleType) or dtype.typeName() == "float":
        return double_text(c.cast("double"))
    return c.cast("string")


def stringify(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every column (or just ``columns``) turned to text, names and order kept; NULL stays NULL.

    Two projections, as in ``cleaning.clean_stats``, keep the generated code compact: the first rounds the doubles.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = columns if columns is not None else list(fields)
    whole = {n: f"__whole_{n}" for n in names if isinstance(fields[n], DoubleType)}
    rounded = df.select(*names, *[F.floor(n).alias(w) for n, w in whole.items()])
    return rounded.select([(double_text(F.col(n), F.col(whole[n])) if n in whole else value_text(F.col(n), fields[n])).alias(n)
                           for n in names])


def merge_feed(landed: DataFrame, feed_text: DataFrame) -> DataFrame:
    """Landed rows without a feed replacement, plus the feed rows (columns by name)."""
    return without(landed, feed_text, KEY).unionByName(feed_text, allowMissingColumns=True)


def appearances(landed: DataFrame, feed: DataFrame, columns: list[str], since: str | None = None) -> DataFrame:
    """Typed appearance rows built from the landing and the typed feed.

    Returns ``columns`` as text (except ``match_date``, which is a DATE) plus
    ``player_full_name`` and ``player_key``.  With ``since`` (``yyyy-MM-dd``)
    only matches on or after that date are kept, and the date test reaches
    both Parquet scans.
    """
    wanted = list(dict.fromkeys(KEY + ["match_date"] + columns))
    land = landed.select(*wanted)
    fed = feed.select(*wanted)
    feed_keys = feed.select(
        F.col("match_id").cast("string").alias("match_id"), F.col("player_id").cast("string").alias("player_id")
    )
    if since is not None:
        cutoff = dt.date.fromisoformat(since)
        # ISO text compares like the date it spells, so this reaches the scan.
        land = land.where(F.col("match_date") >= F.lit(cutoff.isoformat()))
        fed = fed.where(F.col("match_date") >= F.lit(cutoff))
    land = land.withColumn("match_date", F.to_date("match_date", "yyyy-MM-dd"))
    fed_fields = {f.name: f.dataType for f in fed.schema.fields}
    fed = fed.select([
        (F.col(n) if n == "match_date" else value_text(F.col(n), fed_fields[n])).alias(n) for n in wanted
    ])
    # Few columns: moving them costs less than looking up which rows may be replaced.
    merged = land.join(feed_keys, KEY, "left_anti").unionByName(fed)
    if since is not None:
        merged = merged.where(F.col("match_date") >= F.lit(dt.date.fromisoformat(since)))
    out = merged
    if "player_first_name" in wanted and "player_last_name" in wanted:
        out = out.withColumn("player_full_name", full_name("player_first_name", "player_last_name"))
        out = out.withColumn("player_key", name_key("player_full_name"))
    return out


def appearance_columns(extra: list[str] | None = None) -> list[str]:
    """Columns the absence jobs need, plus ``extra``."""
    base = ["match_round", "player_first_name", "player_last_name", "player_team"]
    return base + [c for c in (extra or []) if c not in base]

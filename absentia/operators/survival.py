"""Survival curves: how long spells last, learnt from unfinished ones too."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survival_curve(spells: DataFrame, by: str, length: str = "days", finished: str = "finished") -> DataFrame:
    """Share of spells longer than each length at which some finished (Kaplan-Meier estimate), per value of ``by``.

    An unfinished spell counts as at risk up to its length.  Returns ``by, days, at_risk, returned, share_out``.
    Spells are counted per length first, so the window sees one row a length, however many spells there are.
    """
    counts = spells.groupBy(by, F.col(length).alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(finished)).alias("returned"))
    longest_first = Window.partitionBy(by).orderBy(F.desc("days"))
    rows = counts.withColumn("at_risk", F.sum("n").over(longest_first)).where("returned > 0")
    left = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.partitionBy(by).orderBy("days"))
    return rows.select(by, "days", "at_risk", "returned", left.alias("share_out"))


def median_length(curve: DataFrame, by: str, least: int = 1) -> DataFrame:
    """Length after which at most half of the spells go on, for values of ``by`` with ``least`` spells or more.

    Values of which more than half outlast all observation have no row.
    """
    return curve.groupBy(by).agg(F.max("at_risk").alias("spells"), F.min(
        F.when(F.col("share_out") <= 0.5, F.col("days"))).alias("median")).where(
        (F.col("spells") >= least) & F.col("median").isNotNull()).select(by, "median")

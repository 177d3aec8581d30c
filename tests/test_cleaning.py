"""Cleaning and landing: typed feed -> text -> cleaned must give back the typed values."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from absentia.operators.appearances import stringify
from absentia.operators.cleaning import clean_stats
from absentia.plans import common
from absentia.schemas import CLEAN_STATS_LAYOUT, CLEAN_STATS_SCHEMA


def test_round_trip_of_the_feed(spark, sf_mid):
    feed = common.feed(spark, sf_mid)
    cleaned = clean_stats(stringify(feed))
    assert [(f.name, f.dataType) for f in cleaned.schema.fields] == [(f.name, f.dataType) for f in CLEAN_STATS_SCHEMA.fields]
    fields = dict((f.name, f.dataType) for f in feed.schema.fields)
    checks = []
    for name, dtype in CLEAN_STATS_LAYOUT:
        if name not in fields or name in ("hitout_win_percentage", "subbed"):
            continue
        want = F.col(f"f.{name}").cast(dtype)
        checks.append(F.count_if(~F.col(f"c.{name}").eqNullSafe(want)).alias(name))
    checks.append(F.count_if(~F.col("c.hitout_win_percentage").eqNullSafe(F.col("f.hitout_win_percentage") / 100))
                  .alias("hitout_win_percentage"))
    checks.append(F.count_if(~F.col("c.subbed").eqNullSafe(F.coalesce(F.col("f.subbed"), F.lit(False))))
                  .alias("subbed"))
    key = ["match_id", "player_id"]
    joined = cleaned.alias("c").join(feed.select(*[F.col(k).cast("string").alias(k) for k in key],
                                                 *[c for c in feed.columns if c not in key]).alias("f"), key)
    assert joined.count() == feed.count()
    mismatches = joined.agg(*checks).first().asDict()
    assert {k: v for k, v in mismatches.items() if v} == {}


def test_derived_columns(spark):
    # Made-up landed rows.
    raw = spark.createDataFrame(
        [("2023-04-01", "19:40:00", "Ann", None, "57", "800", "TRUE "), ("2023-04-02", None, None, "Lee", "3", "0", None)],
        "match_date string, match_local_time string, player_first_name string, player_last_name string, "
        "effective_disposals string, disposals string, subbed string")
    row = raw.select(
        F.concat(F.coalesce("player_first_name", F.lit("")), F.lit(" "),
                 F.coalesce("player_last_name", F.lit(""))).alias("name")).collect()
    assert [r[0] for r in row] == ["Ann ", " Lee"]
    from absentia.functions.columns import safe_ratio, text_to_flag
    out = raw.select(safe_ratio("effective_disposals", "disposals").alias("r"), text_to_flag("subbed").alias("s"))
    assert [tuple(r) for r in out.collect()] == [(0.0713, True), (None, False)]


def test_strict_cleaning_stops_on_malformed_text(spark, sf_small):
    landed = common.landed_stats(spark, sf_small).limit(1).withColumn("kicks", F.lit("7.0"))
    with pytest.raises(Exception, match="malformed int in kicks"):
        clean_stats(landed).collect()
    lenient = clean_stats(landed, on_error="null").select("kicks", "bad_fields").first()
    assert lenient["kicks"] is None and lenient["bad_fields"] >= 1


def test_stringify_formats(spark):
    df = spark.createDataFrame([(7.0, 43.5, -12.0, True, None)], "a double, b double, c double, d boolean, e double")
    assert tuple(stringify(df).first()) == ("7", "43.5", "-12", "TRUE", None)


def test_failed_rebuild_keeps_the_old_table(spark, sf_small, tmp_path):
    from pyspark.errors import PySparkException

    from absentia.plans.common import landed_stats
    from absentia.schemas import CLEAN_STATS_SCHEMA
    from absentia.sources.sinks import replace_table

    target = str(tmp_path / "clean")
    landed = landed_stats(spark, sf_small).limit(50)
    replace_table(clean_stats(landed), target, CLEAN_STATS_SCHEMA)
    # A made-up malformed number makes the second rebuild fail.
    with pytest.raises(PySparkException):
        replace_table(clean_stats(landed.withColumn("kicks", F.lit("many"))), target, CLEAN_STATS_SCHEMA)
    assert spark.read.parquet(target).count() == 50


def test_many_doubles_turn_to_text_in_methods_that_the_jvm_compiles(spark, capsys):
    numbers = {7.0: "7", -0.0: "0", 43.5: "43.5", 0.0005: "0.0005", 0.0028016378800466146: "0.002801637880046615",
               -12345678.25: "-12345678.25", 3e16: "30000000000000000"}
    rows = spark.createDataFrame([(x,) for x in numbers], "x double").select(*(F.col("x").alias(f"x{i}") for i in range(55)))
    text = stringify(rows)
    assert {tuple(r) for r in text.collect()} == {(t,) * 55 for t in numbers.values()}
    text.explain()  # a star marks steps that Spark puts into one method, here one far too large
    assert not re.search(r"\*\(\d+\) Project", capsys.readouterr().out)

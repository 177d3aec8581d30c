"""Named tables: replaced in one step, by table and by partition."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from absentia.plans.catalog_refresh import merge_into_landing
from absentia.sources.catalog import append_to_table, swap_partitions, swap_table
from absentia.sources.sinks import SchemaMismatch, create_table, open_partitions
from tests.helpers import rows_of


@pytest.fixture
def database(spark):
    name = f"db_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tempfile.mkdtemp(prefix='catalog-', dir='/tmp')}'")
    return name


def test_readers_see_the_old_or_the_new_table(spark, database):
    name, old, new = f"{database}.results", spark.range(10).toDF("n"), spark.range(5, 8).toDF("n")
    schema = StructType.fromDDL("n bigint")
    swap_table(old, name, schema)
    reader = spark.table(name).where("n >= 0")
    assert reader.count() == 10
    swap_table(new, name, schema)
    assert sorted(r[0] for r in spark.table(name).collect()) == [5, 6, 7]
    assert sorted(r[0] for r in reader.collect()) == list(range(10))
    # The new rows may be made from the old ones.
    swap_table(spark.table(name).selectExpr("n * 2 as n"), name, schema)
    assert sorted(r[0] for r in spark.table(name).collect()) == [10, 12, 14]
    with pytest.raises(Exception, match="stopped"):
        swap_table(new.select(F.raise_error(F.lit("stopped")).cast("long").alias("n")), name, schema)
    with pytest.raises(SchemaMismatch):
        swap_table(new.toDF("other"), name, schema)
    assert sorted(r[0] for r in spark.table(name).collect()) == [10, 12, 14]


def test_a_table_of_another_layout_is_replaced_and_rows_are_appended(spark, database):
    name, rows = f"{database}.results", spark.range(3).selectExpr("id as n", "cast(id as string) as t")
    schema = StructType.fromDDL("n bigint, t string")
    spark.range(4).write.saveAsTable(name)
    swap_table(rows, name, schema)
    append_to_table(rows.select("t", "n"), name, schema)
    assert sorted(map(tuple, spark.table(name).select("n", "t").collect())) == [
        (0, "0"), (0, "0"), (1, "1"), (1, "1"), (2, "2"), (2, "2")]


def test_only_the_seasons_of_a_load_are_replaced(spark, database):
    name = f"{database}.landed"
    rows = [("1", "a", "x", "2021"), ("1", "a", "x", "2021"), ("2", "a", "x", "2022"), ("3", "b", "x", "2023")]
    spark.createDataFrame(rows, "match_id string, player_id string, kicks string, season string").write.partitionBy(
        "season").saveAsTable(name)
    # The feed corrects the only match of 2022 to 2023 and brings a new column.
    feed = spark.createDataFrame([(2, "a", 7.0, 2023, 1.5), (9, "c", 3.0, 2024, None)],
                                 "match_id long, player_id string, kicks double, season int, extra double")
    for _ in range(2):
        merge_into_landing(spark, name, feed)
        found = spark.table(name).select("match_id", "player_id", "kicks", "season", "extra").collect()
        assert sorted(map(tuple, found), key=str) == [
            ("1", "a", "x", "2021", None), ("1", "a", "x", "2021", None), ("2", "a", "7", "2023", "1.5"),
            ("3", "b", "x", "2023", None), ("9", "c", "3", "2024", None)]
    assert {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()} == {"season=2021", "season=2023", "season=2024"}
    with pytest.raises(SchemaMismatch):
        swap_partitions(spark.table(name), name, "kicks", [])


def test_partitioned_writes_do_not_sort_whole_rows(spark, tmp_path):
    rows = spark.range(100).selectExpr("id", "cast(id % 40 as string) AS season")
    create_table(rows, f"{tmp_path}/landing", ["season"])  # more seasons than files held open
    assert rows_of(spark.read.parquet(f"{tmp_path}/landing").selectExpr("id", "cast(season as string)")) == rows_of(rows)

    name = f"seasons_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} (id BIGINT, season STRING) USING parquet PARTITIONED BY (season) LOCATION '{tmp_path}/t'")
    insert = f"EXPLAIN INSERT INTO {name} SELECT id, cast(id % 3 as string) FROM range(9)"
    with open_partitions(spark):
        assert "Sort" not in spark.sql(insert).first()[0]
    assert "Sort" in spark.sql(insert).first()[0]

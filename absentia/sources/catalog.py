"""Tables by name, read and written through the session's catalog.

A rebuilt table or season is written once, to a new folder beside the old one,
and the catalog is then pointed at it.  Readers see the old rows or the new
ones, never a part, and a rebuild that fails leaves the old rows in place.  Old
folders stay, so that queries already running can finish; remove them when no
reader is left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from absentia.sources.sinks import SchemaMismatch, conform, open_partitions


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _text(value: str) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _new_folder(spark: SparkSession, name: str) -> str:
    """A new folder for a version of table ``name``, in the folder of its database."""
    *database, table = name.split(".")
    home = spark.catalog.getDatabase(".".join(database) or spark.catalog.currentDatabase()).locationUri
    return f"{home.rstrip('/')}/{table}-{uuid.uuid4().hex[:12]}"


def _columns(schema: StructType) -> list[tuple]:
    return [(f.name, f.dataType) for f in schema.fields]


def append_to_table(df: DataFrame, name: str, schema: StructType) -> None:
    """Append rows to a named table, created if absent, after checking their columns; copies are kept."""
    conform(df, schema).write.format("parquet").mode("append").saveAsTable(name)


def swap_table(df: DataFrame, name: str, schema: StructType) -> DataFrame:
    """Replace all rows of the named table in one step, and return it.

    A missing table is created.  One with other columns or with partitions is dropped first, so that readers miss
    it for a moment.
    """
    spark, folder = df.sparkSession, _new_folder(df.sparkSession, name)
    conform(df, schema).write.parquet(folder)
    if spark.catalog.tableExists(name):
        same = _columns(spark.table(name).schema) == _columns(schema)
        if same and not any(c.isPartition for c in spark.catalog.listColumns(name)):
            spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION {_text(folder)}")
            return spark.table(name)
        spark.sql(f"DROP TABLE {_quoted(name)}")
    return spark.catalog.createTable(name, folder, "parquet", schema)


def swap_partitions(df: DataFrame, name: str, partition: str, values: list[str]) -> DataFrame:
    """Replace the partitions ``values`` of the named table by the rows of ``df``, each in one step.

    Of ``values``, those without rows in ``df`` are dropped; all other partitions stay untouched.  ``df`` may lack columns of the table (NULL) and may bring new ones, which are added to it.  The partition column
    should have few values, such as seasons: the catalog is told of one after the other.
    """
    spark, folder = df.sparkSession, _new_folder(df.sparkSession, name)
    if [c.name for c in spark.catalog.listColumns(name) if c.isPartition] != [partition]:
        raise SchemaMismatch(f"{name} is not partitioned by {partition} alone")
    known = set(spark.table(name).columns)
    new = [f for f in df.schema.fields if f.name not in known]
    if new:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {_quoted(name)} ADD COLUMNS ({columns})")
    with open_partitions(spark):
        df.write.partitionBy(partition).parquet(folder)
    files = spark.read.schema(df.schema).parquet(folder).select(
        F.col(partition).cast("string").alias("value"), F.col("_metadata.file_path").alias("file")).distinct()
    stored = files.select("value", F.regexp_replace("file", "/[^/]*$", "").alias("folder")).distinct()
    written = dict(tuple(r) for r in stored.collect())
    for value in values:
        where, part = f"PARTITION (`{partition}` = {_text(value)})", written.get(value)
        if part is None:
            spark.sql(f"ALTER TABLE {_quoted(name)} DROP IF EXISTS {where}")
            continue
        spark.sql(f"ALTER TABLE {_quoted(name)} ADD IF NOT EXISTS {where} LOCATION {_text(part)}")
        spark.sql(f"ALTER TABLE {_quoted(name)} {where} SET LOCATION {_text(part)}")
    return spark.table(name)

"""Sinks: append, create-only, replace, and JDBC.

Each sink checks column names against the declared schema before anything is
written, then conforms types with ``DataFrame.to`` (which refuses unsafe
casts such as text to integer).  Writes are plain Parquet; callers choose the
path.  A full refresh is computed before the old table is touched, but the
final copy is not atomic, so readers should not run during it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from absentia.session import run_dir


#: Files that a task may hold open while it writes a partitioned table; rows of further partitions are sorted.
OPEN_FILES = 32


@contextmanager
def open_partitions(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes inside keep one file open per partition, instead of sorting whole rows by partition first.

    Sorted wide rows take many times the room that they have in the table, and spill.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class SchemaMismatch(ValueError):
    """Raised before writing when a frame's columns do not match the target schema."""


def check_columns(df: DataFrame, schema: StructType) -> None:
    have, want = list(df.columns), [f.name for f in schema.fields]
    if sorted(have) != sorted(want):
        missing = [c for c in want if c not in have]
        extra = [c for c in have if c not in want]
        raise SchemaMismatch(f"columns differ from target schema; missing={missing} extra={extra}")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    check_columns(df, schema)
    return df.to(schema)


def append_table(df: DataFrame, path: str, schema: StructType, partition_by: list[str] | None = None) -> None:
    """Append rows with the declared types, creating the table if absent; duplicates are kept."""
    writer = conform(df, schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def create_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new table; fails if the target already exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with open_partitions(df.sparkSession):
        writer.parquet(path)


def replace_table(df: DataFrame, path: str, schema: StructType, partition_by: list[str] | None = None) -> None:
    """Full refresh with a fixed schema; a rebuild that fails leaves the old contents as they were.

    Where there is an old table, the new rows are computed and stored in full before it is touched.
    """
    try:
        create_table(conform(df, schema), path, partition_by)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        put_in_place(stage(df, schema), path, partition_by)


def create_or_stage(df: DataFrame, path: str, schema: StructType) -> tuple[DataFrame, bool]:
    """Store ``df`` at ``path``, or in a new folder if a table is there already; returns its rows, and whether they wait
    to be put in place."""
    try:
        create_table(conform(df, schema), path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        return stage(df, schema), True
    return df.sparkSession.read.schema(schema).parquet(path), False


def stage(df: DataFrame, schema: StructType) -> DataFrame:
    """Check ``df``, compute it into a new folder in the shared folder and read it back."""
    path = run_dir(df.sparkSession, "staged")
    conform(df, schema).write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def put_in_place(staged: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path`` with rows that :func:`stage` has stored."""
    # Static mode, so that partitions without new rows go as well.
    writer = staged.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    with open_partitions(df.sparkSession):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(path))


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batchsize: int = 2048,
               properties: dict | None = None) -> None:
    """Store a frame in a relational table; each partition inserts in batches of ``batchsize`` rows."""
    props = dict(properties or {})
    props["batchsize"] = str(batchsize)
    df.write.jdbc(url, table, mode=mode, properties=props)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              ranges: tuple[str, int, int, int] | None = None) -> DataFrame:
    """A relational table; ``ranges`` (numeric column, its lower and upper bound, number of parts) reads it in parallel."""
    if ranges is None:
        return spark.read.jdbc(url, table, properties=dict(properties or {}))
    column, low, high, parts = ranges
    return spark.read.jdbc(url, table, column=column, lowerBound=low, upperBound=high, numPartitions=parts,
                           properties=dict(properties or {}))

"""Text tables delivered as CSV files whose columns differ from file to file."""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Double quotes are doubled within quoted text, a backslash is an ordinary character, and spaces count.
FORMAT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: Plain files and compressed ones.
NAMES = "*.{csv,csv.gz}"
#: Stands for a missing value while reading, so that empty text isn't taken for one; no text is this character alone.
MISSING = "\ufffe"


def headers(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The files of each distinct header line.

    Only each file's first line leaves the tasks.
    """
    def first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = None
        for batch in batches:
            files, lines = batch.column("file").to_pylist(), batch.column("value")
            for i, file in enumerate(files):
                if file != seen:
                    seen = file
                    yield pa.RecordBatch.from_arrays([pa.array([file]), lines.slice(i, 1)], ["file", "header"])

    lines = spark.read.text(folder, pathGlobFilter=NAMES).where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file"), "value")
    found = lines.mapInArrow(first_lines, "file string, header string")
    return {r[0]: r[1] for r in found.groupBy("header").agg(F.collect_list("file")).collect()}


def read_csv_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the CSV files in ``folder``, gzipped or not, every column as text, matched by the names in each file's header.

    Columns of any file are kept; a file's rows have NULL in those it lacks.  Nothing between two commas is NULL,
    two double quotes are empty text, and spaces stay.  Files are read together per distinct header.
    """
    table = None
    for header, files in sorted(headers(spark, folder).items()):
        names = next(csv.reader([header]))
        part = spark.read.options(**FORMAT, multiLine=True, nullValue=MISSING).csv(
            files, schema=StructType([StructField(name, StringType()) for name in names]), header=True)
        table = part if table is None else table.unionByName(part, allowMissingColumns=True)
    if table is None:
        raise ValueError(f"{folder} has no CSV files")
    return table

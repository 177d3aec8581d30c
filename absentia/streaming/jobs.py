"""Structured Streaming jobs over folders of arriving files.

Every job reads a folder as a file stream, keeps its progress in a
checkpoint folder, and runs with ``trigger(availableNow=True)``: it
processes what has arrived and stops, so a scheduler can rerun it and a
restart continues from the checkpoint.  Run continuously, the same code
works with a processing-time trigger.

Exactly-once output comes from two mechanisms:

* the file sink records committed batches in its own log, so a replayed
  batch is not written twice;
* ``foreachBatch`` writers put each micro-batch into a folder named by its
  batch id and overwrite it, so a replay after a failure rewrites the same
  rows instead of adding them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from absentia.operators import episodes as ep
from absentia.operators import html_tables as ht
from absentia.operators.appearances import stringify
from absentia.schemas import PAGE_REPORT_SCHEMA, REPORT_SCHEMA
from absentia.sources.sinks import conform

PAGE_KEEP = ["page_id", "url", "captured_at"]
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]
PAGE_REPORT_COLUMNS = [f.name for f in PAGE_REPORT_SCHEMA.fields]
SESSION_GAP_DAYS = 13


def _file_stream(spark: SparkSession, source: str, schema: StructType, fmt: str = "parquet",
                 max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(source)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- page captures -> reports

def ingest_reports(spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str,
                   schema: StructType, max_files: int | None = None) -> None:
    """Extract every newly arrived capture file into reports and quarantined tables.

    Each micro-batch parses its pages once; reports (stamped with the
    capture time) go to ``target/batch=<id>`` and rejected tables to
    ``quarantine/batch=<id>``, both overwritten on replay.
    """
    pages = _file_stream(spark, source, schema, max_files=max_files).select(*PAGE_KEEP, "html")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = ht.with_tables(batch, keep=PAGE_KEEP).persist()
        reports = ht.report_rows(parsed, ["page_id", "captured_at"], stamp=F.col("captured_at"))
        conform(reports.select(*PAGE_REPORT_COLUMNS), PAGE_REPORT_SCHEMA).write.mode("overwrite").parquet(
            f"{target}/batch={batch_id}")
        ht.rejected_tables(parsed, ["page_id"]).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        parsed.unpersist()

    query = (pages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run(query)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All batch folders written by a ``foreachBatch`` job, without the batch column."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


# ---------------------------------------------------------------- reports -> distinct reports

def dedup_report_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                        max_files: int | None = None, watermark: str | None = None) -> None:
    """Append each report row the first time its six columns are seen (NULL equal to NULL).

    Seen rows are remembered in the state store keyed by the row.  Without
    ``watermark`` the state keeps every distinct row, which is exact in any
    arrival order; with it (for example ``'30 days'`` on the upload time)
    state older than the watermark is dropped, which is exact as long as
    repeats arrive within that delay.
    """
    reports = _file_stream(spark, source, REPORT_SCHEMA, max_files=max_files)
    if watermark:
        reports = reports.withWatermark("upload_timestamp", watermark)
    distinct = reports.dropDuplicates(REPORT_COLUMNS)
    query = (distinct.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    _run(query)


# ---------------------------------------------------------------- reports -> episode sessions

DAY_SCHEMA = StructType([
    StructField("player_key", StringType()), StructField("injury_key", StringType()),
    StructField("updated_date", DateType()), StructField("player", StringType()),
    StructField("injury", StringType()), StructField("reports", LongType()), StructField("batch_id", LongType()),
])


def report_day_stream(spark: SparkSession, source: str, changelog: str, checkpoint: str,
                      max_files: int | None = None) -> None:
    """Keep per player and injury key the reports of each day as streaming state.

    A streaming aggregate on ``(player_key, injury_key, updated_date)`` holds
    the running count and smallest spellings; in update mode each batch
    emits the days it changed, written to ``changelog/batch=<id>``.  State
    per key is bounded by the number of report days, not by report volume.
    """
    reports = ep.with_report_keys(ep.injury_only(_file_stream(spark, source, REPORT_SCHEMA, max_files=max_files)))
    days = reports.groupBy(ep.PLAYER_KEY, ep.INJURY_KEY, "updated_date").agg(
        F.min("player").alias("player"), F.min("injury").alias("injury"), F.count(F.lit(1)).alias("reports"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{changelog}/batch={batch_id}")

    query = (days.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)


def sessions_from_days(days: DataFrame, gap_days: int = SESSION_GAP_DAYS) -> DataFrame:
    """Sessions of report days per key: a day more than ``gap_days`` after the previous one starts a new one.

    ``days`` holds one row per key and day; a window over a key's days is
    bounded by the calendar.
    """
    key = [ep.PLAYER_KEY, ep.INJURY_KEY]
    w = Window.partitionBy(*key).orderBy("updated_date")
    prev = F.lag("updated_date").over(w)
    starts = F.when(prev.isNull() | (F.datediff("updated_date", prev) > gap_days), 1).otherwise(0)
    numbered = days.withColumn("starts", starts).withColumn(
        "session", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*key, "session").agg(
        F.min("player").alias("player"), F.min("injury").alias("injury"),
        F.min("updated_date").alias("start_date"), F.max("updated_date").alias("end_date"),
        F.sum("reports").cast("long").alias("reports"),
    ).select("player", "injury", "start_date", "end_date", "reports")


def current_sessions(spark: SparkSession, changelog: str, gap_days: int = SESSION_GAP_DAYS) -> DataFrame:
    """Episode sessions from the latest state of every report day in the changelog."""
    log = read_batches(spark, changelog, DAY_SCHEMA)
    key = [ep.PLAYER_KEY, ep.INJURY_KEY, "updated_date"]
    latest = log.groupBy(*key).agg(F.max_by(F.struct("player", "injury", "reports"), "batch_id").alias("s"))
    return sessions_from_days(latest.select(*key, "s.*"), gap_days)


# ---------------------------------------------------------------- feed files -> text landing

def land_feed_stream(spark: SparkSession, source: str, target: str, checkpoint: str, schema: StructType,
                     max_files: int | None = None) -> None:
    """Land each newly arrived feed file as all-text rows, once, through the file sink."""
    feed = _file_stream(spark, source, schema, max_files=max_files)
    query = (stringify(feed).writeStream.format("parquet").option("path", target)
             .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())
    _run(query)

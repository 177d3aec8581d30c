"""Page-capture jobs: extraction, backfill, scheduled append, and page audits.

Extraction parses each page once.  The parsed tables (a small nested array
per page; the html is dropped right after the parser) are written to a
staging table in the run folder, and reports and quarantine are both read
from it, so a page is never parsed twice and lineage is cut at a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from absentia.functions.columns import name_key, utc_date
from absentia.operators import html_tables as ht
from absentia.operators.sequences import with_previous
from absentia.plans import common
from absentia.plans.attribution import attribution_of
from absentia.operators.containment import ATTRIBUTION_COLUMNS
from absentia.schemas import PAGE_REPORT_SCHEMA, REPORT_SCHEMA
from absentia.session import run_dir
from absentia.sources.sinks import append_table, conform, replace_table
from absentia.sources.tables import archive_time, is_archived, live_url, spread

PAGE_KEEP = ["page_id", "url", "captured_at"]
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]
PAGE_REPORT_COLUMNS = [f.name for f in PAGE_REPORT_SCHEMA.fields]


class Extraction:
    """Stored results of one extraction run: typed reports and rejected tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @property
    def parsed(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/parsed")

    @property
    def reports(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/reports")

    @property
    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/quarantine")


def parse_pages(pages: DataFrame, path: str) -> None:
    """Parse every capture once and store ``page_id, url, captured_at, tables``."""
    ht.with_tables(spread(pages.select(*PAGE_KEEP, "html")), keep=PAGE_KEEP).write.mode("errorifexists").parquet(path)


def extract(spark: SparkSession, pages: DataFrame, folder: str) -> Extraction:
    """Extract reports from ``pages`` into ``folder``: parsed pages, reports and quarantine.

    Each report is stamped with its page's ``captured_at``; rejected tables go
    to the quarantine with ``page_id, table_idx, reason``.
    """
    parse_pages(pages, f"{folder}/parsed")
    run = Extraction(spark, folder)
    parsed = run.parsed
    reports = ht.report_rows(parsed, ["page_id", "captured_at"], stamp=F.col("captured_at"))
    replace_table(reports.select(*PAGE_REPORT_COLUMNS), f"{folder}/reports", PAGE_REPORT_SCHEMA)
    ht.rejected_tables(parsed, ["page_id"]).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return run


def extract_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed injury reports from every stored capture, one per body row of every valid table."""
    run = extract(spark, common.pages(spark, tables_dir), run_dir(spark, "extract_reports"))
    return run.reports


def extraction_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables that extraction rejects, with the first reason, written to a quarantine table."""
    run = extract(spark, common.pages(spark, tables_dir), run_dir(spark, "extraction_quarantine"))
    return run.quarantine


def backfill(spark: SparkSession, pages: DataFrame, target: str, staging: str) -> DataFrame:
    """Append reports from archived captures to a historic table (created if absent); returns it."""
    archived = pages.where(is_archived("url"))
    run = extract(spark, archived, staging)
    append_table(run.reports.select(*REPORT_COLUMNS), target, REPORT_SCHEMA)
    return spark.read.parquet(target)


def backfill_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The injury history rebuilt from archived captures and appended to a historic table."""
    folder = run_dir(spark, "backfill_reports")
    return backfill(spark, common.pages(spark, tables_dir), f"{folder}/historic_reports", f"{folder}/staging")


def newest_live_captures(pages: DataFrame) -> DataFrame:
    """The newest capture (ties: larger page_id) of each live url, html included."""
    live = pages.where(~is_archived("url"))
    newest = live.groupBy("url").agg(F.max_by("page_id", F.struct("captured_at", "page_id")).alias("page_id"))
    return live.join(newest.select("page_id"), "page_id", "left_semi")


def append_latest(spark: SparkSession, pages: DataFrame, reports_target: str, staging: str) -> DataFrame:
    """Scheduled entry point: extract the newest capture of each live page and append it.

    Column names are checked against the declared report schema before
    writing; nothing is de-duplicated, so running twice appends twice.
    Returns the reports table after the append.
    """
    run = extract(spark, newest_live_captures(pages), staging)
    append_table(run.reports.select(*REPORT_COLUMNS), reports_target, REPORT_SCHEMA)
    return spark.read.parquet(reports_target)


def append_latest_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the reports table to a new location and append the newest live captures to it.

    The copy stands in for the production reports table, which a scheduled run
    appends to in place; the copy is written by Spark, so it scales with the table.
    """
    folder = run_dir(spark, "append_latest_reports")
    target = f"{folder}/injury_reports"
    append_table(common.reports(spark, tables_dir).select(*REPORT_COLUMNS), target, REPORT_SCHEMA)
    return append_latest(spark, common.pages(spark, tables_dir), target, f"{folder}/staging")


def page_capture_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored captures with the capture time written in their archive url; html not returned."""
    pages = common.pages(spark, tables_dir)
    return pages.select(
        "page_id", "url", "captured_at", archive_time("url").alias("url_time"),
        F.col("html").rlike("(?i)<table").alias("has_table"),
    )


def html_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table row of every stored page with its td texts."""
    pages = spread(common.pages(spark, tables_dir).select("page_id", "html"))
    return ht.table_rows(pages, keep=["page_id"])


def _parsed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = spread(common.pages(spark, tables_dir).select(*PAGE_KEEP, "html"))
    return ht.with_tables(pages, keep=PAGE_KEEP)


def table_update_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each club table's footer text, label, parsed update date and body row count."""
    return ht.table_footers(_parsed_pages(spark, tables_dir), ["page_id"])


def report_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between each table's footer date and the capture's UTC date."""
    footers = ht.table_footers(_parsed_pages(spark, tables_dir), ["page_id", "captured_at"])
    dated = footers.where(F.col("updated_date").isNotNull())
    return dated.select(
        "page_id", "table_idx", "updated_date", utc_date("captured_at").alias("capture_date"),
        F.datediff(utc_date("captured_at"), F.col("updated_date")).alias("stale_days"),
    )


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five backfill rows in capture, page and row order."""
    pages = common.pages(spark, tables_dir)
    parsed = ht.with_tables(spread(pages.where(is_archived("url")).select(*PAGE_KEEP, "html")), keep=PAGE_KEEP)
    rows = ht.report_rows(parsed, ["page_id", "captured_at"], stamp=F.col("captured_at"))
    top = rows.orderBy("captured_at", "page_id", "index").limit(5)
    return conform(top.select(*PAGE_REPORT_COLUMNS), PAGE_REPORT_SCHEMA)


def duplicate_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of two or more captures with byte-identical html.

    Pages are grouped on a SHA-256 digest and the length of the html, so the
    shuffle moves 40 bytes per page instead of the page itself.
    """
    pages = common.pages(spark, tables_dir)
    digests = pages.select("page_id", "captured_at", F.sha2(F.col("html"), 256).alias("digest"),
                           F.length("html").alias("n_chars"))
    groups = digests.groupBy("digest", "n_chars").agg(
        F.min("page_id").alias("first_page_id"),
        F.count(F.lit(1)).alias("n_captures"),
        F.array_sort(F.collect_list("page_id")).alias("page_ids"),
        F.min("captured_at").alias("first_captured"),
        F.max("captured_at").alias("last_captured"),
    )
    return groups.where(F.col("n_captures") >= 2).select(
        "first_page_id", "n_captures", "page_ids", "first_captured", "last_captured"
    )


def list_changes_between_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who was added to or removed from each injury-list page between consecutive captures.

    Captures with no accepted table are skipped.  Only the narrow capture
    index ``(page_url, captured_at, page_id)`` is ordered, per page and
    capture day (``operators.sequences``), so a page captured far more often
    than others is not sorted in one task; the key sets are compared with
    joins on ``(page_id, player, injury)`` keys.  Both sides of these are
    shuffled: stored lists repeat the same names, so their files are small
    enough to be taken for tables that the driver could broadcast.
    """
    run = extract(spark, common.pages(spark, tables_dir), run_dir(spark, "list_changes"))
    parsed = run.parsed
    with_table = parsed.where(F.exists("tables", lambda t: t["reason"].isNull()))
    captures = with_table.select("page_id", "captured_at", live_url("url").alias("page_url"))
    captures = with_previous(captures, "page_url", ["captured_at", "page_id"], "page_id",
                             utc_date("captured_at"))

    keys = run.reports.groupBy("page_id", name_key("player").alias("pk"), name_key("injury").alias("ik")).agg(
        F.min("player").alias("player"), F.min("injury").alias("injury")
    )
    cur = keys.join(captures.hint("merge"), "page_id")
    prev_keys = keys.select(F.col("page_id").alias("prev_page_id"), "pk", "ik")
    added = cur.join(prev_keys.hint("merge"), ["prev_page_id", "pk", "ik"], "left_anti").withColumn("change", F.lit("added"))

    prev_rows = keys.select(F.col("page_id").alias("prev_page_id"), "pk", "ik", "player", "injury").join(
        captures.where(F.col("prev_page_id").isNotNull()).hint("merge"), "prev_page_id"
    )
    cur_keys = keys.select("page_id", "pk", "ik")
    removed = prev_rows.join(cur_keys.hint("merge"), ["page_id", "pk", "ik"], "left_anti").withColumn("change", F.lit("removed"))
    cols = ["page_url", "page_id", "captured_at", "player", "injury", "change"]
    return added.select(*cols).unionByName(removed.select(*cols))


def attribution_with_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribution from the live reports together with reports rebuilt from every stored capture."""
    run = extract(spark, common.pages(spark, tables_dir), run_dir(spark, "attribution_with_backfill"))
    reports = common.reports(spark, tables_dir).select(*REPORT_COLUMNS).unionByName(
        run.reports.select(*REPORT_COLUMNS)
    )
    return attribution_of(reports, common.absence_input(spark, tables_dir)).select(*ATTRIBUTION_COLUMNS)

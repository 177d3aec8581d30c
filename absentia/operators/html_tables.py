"""Table extraction over a DataFrame of page captures.

The HTML is tokenised once per page (``functions.html.html_tables``) into an
``array<array<array<string>>>`` of tables, rows and cells.  Everything after
that is Spark expressions over the nested arrays, evaluated per page before
anything is exploded, so extraction needs no shuffle:

* ``table_summaries`` describes each table: its rows, footer text, label,
  parsed update date and, when the table is rejected, the first reason;
* ``report_rows`` keeps the body rows of accepted tables and numbers them
  from 0 across the page in document order;
* ``rejected_tables`` lists the rest.

Rejection reasons, first that applies: ``no_rows`` (no ``tr``),
``no_footer_cell`` (last row has no ``td``), ``no_label`` (footer without
``': '``), ``short_row`` (a body row with under three cells), ``bad_date``
(body rows under a footer date that does not parse).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from absentia.functions.columns import label_value, parse_long_date
from absentia.functions.html import html_tables, titled_html_tables

REPORT_CELLS = ("player", "injury", "estimated_return_time")


def _summary(rows: Column, idx: Column) -> Column:
    n = F.size(rows)
    footer_cells = F.try_element_at(rows, F.lit(-1))
    footer = F.get(footer_cells, 0)
    label = label_value(footer)
    updated = parse_long_date(label)
    body = F.slice(rows, 2, F.greatest(n - 2, F.lit(0)))
    short = F.exists(body, lambda r: F.size(r) < 3)
    reason = (
        F.when(n == 0, F.lit("no_rows"))
        .when(F.coalesce(F.size(footer_cells), F.lit(0)) <= 0, F.lit("no_footer_cell"))
        .when(~F.coalesce(footer.contains(": "), F.lit(False)), F.lit("no_label"))
        .when(short, F.lit("short_row"))
        .when((n > 2) & updated.isNull(), F.lit("bad_date"))
    )
    return F.struct(
        idx.cast("int").alias("table_idx"),
        n.cast("int").alias("n_rows"),
        footer.alias("footer_text"),
        label.alias("label_value"),
        updated.alias("updated_date"),
        F.greatest(n - 2, F.lit(0)).cast("int").alias("body_rows"),
        body.alias("body"),
        reason.alias("reason"),
    )


def table_summaries(tables: Column) -> Column:
    """``array<struct>`` with one summary per table, in document order."""
    return F.transform(tables, lambda rows, i: _summary(rows, i))


def with_tables(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Page columns ``keep`` plus ``tables``: the parsed summaries; the html itself is dropped."""
    keep = keep if keep is not None else [c for c in pages.columns if c != html]
    return pages.select(*keep, table_summaries(html_tables(F.col(html))).alias("tables"))


def with_titled_tables(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """As ``with_tables``; each table also has its ``title``, the last heading before it in the page, or NULL."""
    parsed = pages.select(*keep, titled_html_tables(F.col(html)).alias("page"))
    return parsed.select(*keep, F.zip_with(table_summaries(F.col("page.tables")), F.col("page.titles"),
                                           lambda table, title: table.withField("title", title)).alias("tables"))


def table_rows(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """One row per ``tr`` of every table: ``table_idx, row_idx, n_rows, cells`` (``td`` texts only)."""
    keep = keep if keep is not None else [c for c in pages.columns if c != html]
    per_table = pages.select(*keep, F.posexplode(html_tables(F.col(html))).alias("table_idx", "rows"))
    per_row = per_table.select(
        *keep, F.col("table_idx").cast("int").alias("table_idx"), F.size("rows").cast("int").alias("n_rows"),
        F.posexplode("rows").alias("row_idx", "cells"),
    )
    return per_row.select(*keep, "table_idx", F.col("row_idx").cast("int").alias("row_idx"), "n_rows", "cells")


def table_footers(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per table with at least one row: footer text, label, update date, body row count."""
    t = parsed.select(*keep, F.explode("tables").alias("t")).where(F.col("t.n_rows") > 0)
    return t.select(*keep, "t.table_idx", "t.footer_text", "t.label_value", "t.updated_date", "t.body_rows")


def rejected_tables(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per rejected table with its reason."""
    bad = parsed.select(*keep, F.explode(F.filter("tables", lambda t: t["reason"].isNotNull())).alias("t"))
    return bad.select(*keep, "t.table_idx", "t.reason")


def report_rows(parsed: DataFrame, keep: list[str], stamp: Column | None = None,
                of_table: list[str] | None = None) -> DataFrame:
    """Body rows of accepted tables as typed reports.

    ``index`` numbers the page's kept rows from 0 in document order; cells 1
    to 3 become ``player, injury, estimated_return_time`` (extra cells are
    ignored); ``updated_date`` is the table's footer date; ``upload_timestamp``
    is ``stamp`` (default: ``current_timestamp()``).  ``of_table`` names fields of the table, such as its
    ``title``, that each of its rows gets as well.
    """
    of_table = of_table or []
    kept = F.filter("tables", lambda t: t["reason"].isNull())
    body = F.flatten(F.transform(
        kept, lambda t: F.transform(t["body"], lambda r: F.struct(
            r.alias("cells"), t["updated_date"].alias("d"), *[t[c].alias(c) for c in of_table]))
    ))
    rows = parsed.select(*keep, F.posexplode(body).alias("index", "r"))
    cells = [F.get(F.col("r.cells"), i).alias(name) for i, name in enumerate(REPORT_CELLS)]
    return rows.select(
        *keep, F.col("index").cast("long").alias("index"), *cells, F.col("r.d").alias("updated_date"),
        (stamp if stamp is not None else F.current_timestamp()).alias("upload_timestamp"),
        *[F.col(f"r.{c}") for c in of_table],
    )

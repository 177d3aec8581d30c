"""Tokenise the tables of an HTML page into nested lists of cell texts.

This is the only Python step in table extraction: it turns one page into
``tables -> rows -> cells`` and leaves every rule (header, footer, dates,
rejections) to Spark expressions.  It runs as a plain UDF: Spark hands over a
hundred pages at a time, where Arrow batches hold ten thousand, so a worker
needs the memory of a hundred parsed pages however many there are.

Rules:

* tables are numbered in the order their start tags appear;
* a ``tr`` belongs to the nearest (innermost) open table; a new ``tr``
  closes an open one, and a ``td`` outside any ``tr`` is ignored;
* a table's title is the last ``h2`` heading before its start tag;
* only ``td`` elements are cells (``th`` is skipped); a new ``td`` or ``th``
  closes an open ``td``;
* a cell's text is all text inside it, nested elements included, with
  entities decoded and outer Unicode whitespace stripped.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

from pyspark import cloudpickle
from pyspark.sql.functions import udf
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# array<array<array<string>>>: tables -> rows -> cell texts.
TABLES_TYPE = ArrayType(ArrayType(ArrayType(StringType())))
TITLED_TYPE = StructType([StructField("titles", ArrayType(StringType())), StructField("tables", TABLES_TYPE)])

# Ship this module's code with the UDF, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _TableCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[list[str]]]] = []
        self._stack: list[dict] = []  # open tables, innermost last
        self.titles: list[list[str] | None] = []  # of each table, the pieces of its heading
        self._heading: list[str] | None = None
        self._in_heading = False

    def _close_cell(self, table: dict) -> None:
        table["cell"] = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            rows: list = []
            self.tables.append(rows)
            self.titles.append(self._heading)
            self._in_heading = False
            self._stack.append({"rows": rows, "row": None, "cell": None})
            return
        if tag == "h2":
            self._heading, self._in_heading = [], True
        if not self._stack:
            return
        table = self._stack[-1]
        if tag == "tr":
            self._close_cell(table)
            table["row"] = []
            table["rows"].append(table["row"])
        elif tag == "td":
            self._close_cell(table)
            if table["row"] is None:  # a cell outside any row belongs to none
                return
            cell: list[str] = []
            table["row"].append(cell)
            table["cell"] = cell
        elif tag == "th":
            self._close_cell(table)

    def handle_endtag(self, tag):
        if tag == "h2":
            self._in_heading = False
        if not self._stack:
            return
        table = self._stack[-1]
        if tag == "table":
            self._stack.pop()
        elif tag == "tr":
            self._close_cell(table)
            table["row"] = None
        elif tag == "td":
            self._close_cell(table)

    def handle_data(self, data):
        if self._in_heading:
            self._heading.append(data)
        for table in self._stack:
            if table["cell"] is not None:
                table["cell"].append(data)


def titled_page_tables(html: str | None) -> list[tuple[str | None, list[list[str]]]]:
    """Title and ``rows -> cell texts`` of each table of one page; without a heading before it the title is None."""
    if not html:
        return []
    parser = _TableCollector()
    parser.feed(html)
    parser.close()
    return [(None if title is None else "".join(title).strip(), [["".join(cell).strip() for cell in row] for row in table])
            for title, table in zip(parser.titles, parser.tables)]


def page_tables(html: str | None) -> list[list[list[str]]]:
    """All tables of one page as ``tables -> rows -> cell texts``."""
    return [table for _, table in titled_page_tables(html)]


@udf(TABLES_TYPE, useArrow=False)
def html_tables(html: str | None) -> list[list[list[str]]]:
    """``page_tables`` of each page."""
    return page_tables(html)


@udf(TITLED_TYPE, useArrow=False)
def titled_html_tables(html: str | None) -> tuple[list[str | None], list[list[list[str]]]]:
    """Tables as in ``html_tables``, with the title of each, in one pass over the page."""
    page = titled_page_tables(html)
    return [title for title, _ in page], [table for _, table in page]

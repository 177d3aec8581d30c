"""Saved web pages: one file a page, each in the text encoding in which it was served."""

from __future__ import annotations

import codecs
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

#: Byte order marks, and the encodings they stand for.
MARKS = ((codecs.BOM_UTF8, "utf-8"), (codecs.BOM_UTF16_LE, "utf-16-le"), (codecs.BOM_UTF16_BE, "utf-16-be"))
_DECLARED = re.compile(rb"""charset\s*=\s*["']?\s*([A-Za-z0-9_.:-]+)""", re.I)
#: Encodings that browsers read as another one, which has characters where the declared one has control codes.
READ_AS = {"iso8859-1": "cp1252", "ascii": "cp1252"}
#: Page number and capture time, in microseconds since 1970, in a file's name.
FILE_NAME = r"([0-9]+)_(-?[0-9]+)\.html$"

# Ship this module's code with the UDF, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_page(content: bytes) -> str:
    """The text of a page: a byte order mark decides its encoding, else the first declaration in it, else UTF-8.

    Unknown encodings are read as UTF-8, and bytes that mean nothing become replacement characters.
    """
    for mark, encoding in MARKS:
        if content.startswith(mark):
            return content[len(mark):].decode(encoding, "replace")
    declared = _DECLARED.search(content)
    try:
        encoding = codecs.lookup(declared[1].decode("ascii")).name if declared else "utf-8"
        # A declaration that can be read byte by byte can't stand in a page of two-byte characters.
        return content.decode("utf-8" if encoding.startswith("utf-16") else READ_AS.get(encoding, encoding), "replace")
    except LookupError:
        return content.decode("utf-8", "replace")


@pandas_udf(StringType())
def page_text(content: pd.Series) -> pd.Series:
    """Vectorised ``decode_page``."""
    return content.map(decode_page)


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Pages ``(page_id, url, html, captured_at)`` saved in ``folder`` as ``<page_id>_<microseconds>.html``.

    ``url`` is the file's path.  Files of other names are left out.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.html").load(folder).where(
        F.col("path").rlike(FILE_NAME))
    return files.select(
        F.regexp_extract("path", FILE_NAME, 1).cast("long").alias("page_id"), F.col("path").alias("url"),
        page_text("content").alias("html"),
        F.timestamp_micros(F.regexp_extract("path", FILE_NAME, 2).cast("long")).alias("captured_at"))

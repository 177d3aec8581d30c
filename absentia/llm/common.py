"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from absentia.session import run_dir

#: Texts handled at once by the array code, in bytes; keeps its temporaries in cache-sized memory.
CHUNK_BYTES = 1 << 21

#: Bits of the filter that tells which rows may have a partner: 8 MB.
FILTER_BITS = 1 << 26

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: A word is a run of characters other than ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case; all other characters stay as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` or its lambdas refer to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def unused(df: DataFrame, name: str) -> str:
    """``name``, or with underscores added a name that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared folder and read it back.

    Cuts the lineage, so later steps neither repeat the work nor depend on the executors that did it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _possible(rows: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, str]:
    """``rows`` with a new column, and its name: true for each row whose ``key`` is in ``ids`` and for few others.

    The ids are folded into a bitmap of :data:`FILTER_BITS`, a broadcast of bounded size however many they are.
    """
    spot, word, bits, possible = (unused(rows, c) for c in ("_slot", "_word", "_bits", "_possible"))
    slot = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(FILTER_BITS))
    marks = ids.select(slot.alias("_slot")).groupBy(F.shiftright("_slot", 6).alias(word)).agg(
        F.expr("bit_or(shiftleft(1L, cast(_slot & 63 AS int)))").alias(bits))
    found = rows.withColumn(spot, slot).withColumn(word, F.shiftright(spot, 6)).join(F.broadcast(marks), word, "left")
    bit = F.getbit(bits, F.col(spot).bitwiseAND(F.lit(63)).cast("int"))
    return found.withColumn(possible, F.coalesce(bit == 1, F.lit(False))).drop(spot, word, bits), possible


def among(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` may be in ``ids``: all that are, and few others.

    Placed before a join with ``ids``, it saves moving the texts that find no partner.  Beyond some tens of millions
    of ids it lets more and more rows pass, which costs time but changes no result.
    """
    marked, possible = _possible(rows, ids, key)
    return marked.where(F.col(possible)).drop(possible)


def without(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is not in ``ids``; only rows that may be among them are moved to find out."""
    marked, possible = _possible(rows, ids, key)
    stay = marked.where(~F.col(possible))
    return stay.unionByName(marked.where(F.col(possible)).join(ids, key, "left_anti")).select(rows.columns)


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole texts of about ``limit`` bytes.

    Yields ``(first, last, data, bounds)``: text ``first + i`` is ``data[bounds[i]:bounds[i + 1]]`` in
    UTF-8; null texts are empty.  One text longer than ``limit`` is a run of its own.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last

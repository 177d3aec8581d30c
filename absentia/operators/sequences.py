"""Previous row per key without a window over a whole key.

A window partitioned by a key sorts every row of that key in one task; a key
holding a large share of the rows (one page captured far more often than the
others) would stall the job.  ``with_previous`` splits each key into time
buckets instead:

* within a ``(key, bucket)`` the previous row comes from a window over that
  bucket only;
* the first row of a bucket takes the last row of the key's previous
  non-empty bucket, found by a grouped ``max_by`` and a window over the key's
  buckets, whose count is bounded by the calendar.

The result equals a plain ``lag`` over the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, order: list[str], carry: str, bucket: Column,
                  out: str | None = None) -> DataFrame:
    """``df`` plus ``out`` (default ``prev_<carry>``): ``carry`` of the previous row per ``key`` in ``order``.

    ``bucket`` must not decrease along ``order`` within a key (a date of the
    first ordering column, for example); ``carry`` must never be NULL.
    """
    out = out or f"prev_{carry}"
    b = df.withColumn("__bucket", bucket)
    inside = b.withColumn("__prev_in", F.lag(carry).over(Window.partitionBy(key, "__bucket").orderBy(*order)))
    last = b.groupBy(key, "__bucket").agg(F.max_by(carry, F.struct(*order)).alias("__last"))
    last = last.withColumn("__prev_bucket", F.lag("__last").over(Window.partitionBy(key).orderBy("__bucket")))
    joined = inside.join(last.select(key, "__bucket", "__prev_bucket").hint("merge"), [key, "__bucket"], "left")
    return joined.withColumn(out, F.coalesce("__prev_in", "__prev_bucket")).drop("__bucket", "__prev_in",
                                                                                  "__prev_bucket")

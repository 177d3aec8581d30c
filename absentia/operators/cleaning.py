"""Schema-driven cleaning of all-text statistics, and the audits around it.

One declarative layout (``schemas.CLEAN_STATS_LAYOUT``) drives a single
``select``: every typed column is validated and cast in the same projection,
so cleaning is one narrow stage with no shuffle.

Casting rules:

* empty or whitespace-only text gives NULL;
* INT columns accept an optional sign and ASCII digits (in range);
* DOUBLE columns accept a decimal number (optional sign, digits, point,
  exponent);
* DATE columns accept ``yyyy-MM-dd`` naming a real day;
* anything else fails the job (``on_error='fail'``) or becomes NULL
  (``on_error='null'``), in which case ``bad_fields`` counts the cells lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType

from absentia.functions.columns import full_name, percent_to_fraction, safe_ratio, text_to_flag
from absentia.schemas import CLEAN_STATS_LAYOUT, DERIVED_STATS_COLUMNS, MAX_TEXT, TRUNCATED_COLUMNS

INT_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Columns whose cleaned value is the text value divided by 100.
PERCENT_COLUMNS = ("hitout_win_percentage",)


def is_blank(c: Column) -> Column:
    """Empty or whitespace-only text (not NULL)."""
    return c.isNotNull() & c.rlike(r"^\s*$")


def parse_typed(c: Column, dtype) -> Column:
    """Typed value of text ``c``; NULL when missing, blank or not valid for ``dtype``."""
    if isinstance(dtype, IntegerType):
        number = c.try_cast("int")
        # Nearly all text is just what the number prints as; only the rest needs the far slower look at its pattern.
        return F.when((number.cast("string") == c) | c.rlike(INT_PATTERN), number)
    if isinstance(dtype, DoubleType):
        return F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double"))
    if isinstance(dtype, DateType):
        return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
    raise TypeError(f"no text parser for {dtype}")


def is_bad(c: Column, dtype) -> Column:
    """Text that is present, not blank, and does not parse as ``dtype``."""
    return parse_typed(c, dtype).isNull() & c.isNotNull() & ~is_blank(c)


def _checked(raw: Column, parsed: Column, dtype, name: str, on_error: str) -> Column:
    if on_error == "null":
        return parsed
    if on_error != "fail":
        raise ValueError("on_error must be 'fail' or 'null'")
    bad = parsed.isNull() & raw.isNotNull() & ~is_blank(raw)
    message = F.concat(F.lit(f"malformed {dtype.simpleString()} in {name}: "), raw)
    return F.when(bad, F.raise_error(message).cast(dtype)).otherwise(parsed)


def typed_columns() -> list[tuple[str, object]]:
    """Landed columns that cleaning casts to a number or a date."""
    return [(n, t) for n, t in CLEAN_STATS_LAYOUT
            if n not in DERIVED_STATS_COLUMNS and not isinstance(t, StringType) and n != "subbed"]


def _parsed_name(name: str) -> str:
    return f"__parsed_{name}"


def clean_stats(raw: DataFrame, on_error: str = "fail", keep: list[str] | None = None) -> DataFrame:
    """All-text landed statistics -> the 69-column typed layout, row for row.

    Two projections: the first parses each typed column once, the second
    checks the parse and derives the computed columns from the parsed
    values.  Keeping them apart stops the optimizer from repeating every
    parse inside the checks, which keeps the generated code compact.
    With ``on_error='null'`` a ``bad_fields`` column counts each row's
    malformed cells.  The columns ``keep`` follow unchanged.
    """
    typed_types = dict(typed_columns())
    text_cols = [n for n, _ in CLEAN_STATS_LAYOUT if n not in DERIVED_STATS_COLUMNS]
    parsed = raw.select(*text_cols, *(keep or []), *[parse_typed(F.col(n), t).alias(_parsed_name(n)) for n, t in typed_columns()])
    typed = {n: _checked(F.col(n), F.col(_parsed_name(n)), t, n, on_error) for n, t in typed_types.items()}
    cols: list[Column] = []
    for name, dtype in CLEAN_STATS_LAYOUT:
        if name == "match_start_timestamp":
            value = F.when(F.col(_parsed_name("match_date")).isNotNull(), start_time_safe())
        elif name == "player_full_name":
            value = full_name("player_first_name", "player_last_name")
        elif name == "disposal_efficiency_percentage":
            value = safe_ratio(F.col(_parsed_name("effective_disposals")), F.col(_parsed_name("disposals")))
        elif name in PERCENT_COLUMNS:
            value = percent_to_fraction(typed[name])
        elif name == "subbed":
            value = text_to_flag("subbed")
        elif name in typed:
            value = typed[name]
        elif name in TRUNCATED_COLUMNS:
            value = F.substring(F.col(name), 1, MAX_TEXT)
        else:
            value = F.col(name)
        cols.append(value.cast(dtype).alias(name))
    if on_error == "null":
        bad = [F.when(F.col(_parsed_name(n)).isNull() & F.col(n).isNotNull() & ~is_blank(F.col(n)), 1).otherwise(0)
               for n in typed_types]
        cols.append(sum(bad[1:], bad[0]).cast("int").alias("bad_fields"))
    return parsed.select(*cols, *(keep or []))


def start_time_safe(date_text: str = "match_date", time_text: str = "match_local_time") -> Column:
    """Kick-off timestamp that is NULL (not an error) for malformed time text."""
    d, t = F.col(date_text), F.col(time_text)
    return F.when(d.isNotNull(), F.coalesce(
        F.when(t.isNull() | is_blank(t), F.try_to_date(d, "yyyy-MM-dd").cast("timestamp_ntz")),
        F.concat(d, F.lit(" "), t).try_cast("timestamp_ntz"),
    ))


def bad_cell_counts(raw: DataFrame) -> DataFrame:
    """Per typed column, how many cells fail their cast: ``(column_name, n_bad)``."""
    aggs = [F.count_if(is_bad(F.col(n), t)).alias(n) for n, t in typed_columns()]
    wide = raw.agg(*aggs)
    names = [n for n, _ in typed_columns()]
    return wide.unpivot([], names, "column_name", "n_bad")


def cast_audit(raw: DataFrame) -> DataFrame:
    """Per typed column: NULL, blank and malformed counts, and the smallest malformed value.

    One pass with one aggregate per column and statistic (partial
    aggregation, no shuffle of rows), then an unpivot of the single result row.
    """
    stats = []
    for n, t in typed_columns():
        c = F.col(n)
        stats.append(F.struct(
            F.lit(n).alias("column_name"),
            F.lit(t.simpleString().upper()).alias("target_type"),
            F.count_if(c.isNull()).alias("n_null"),
            F.count_if(is_blank(c)).alias("n_blank"),
            F.count_if(is_bad(c, t)).alias("n_bad"),
            F.min(F.when(is_bad(c, t), c)).alias("example_bad"),
        ).alias(n))
    one_row = raw.agg(*stats)
    return one_row.select(F.explode(F.array(*[F.col(n) for n, _ in typed_columns()])).alias("s")).select("s.*")

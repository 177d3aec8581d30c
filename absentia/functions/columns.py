"""Column -> Column building blocks.

Everything here is a native Spark expression, so it stays inside whole-stage
codegen.  Functions accept a column name or a ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Finals labels in playing order; a finals match is numbered after the last
# numbered round of its season, one step per label.
FINALS_LABELS = ("Finals Week 1", "Semi Finals", "Preliminary Finals", "Grand Final")

# Full English month names, as printed in injury-list footers.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c) -> Column:
    """Comparison key that ignores case and trailing spaces.

    Names and injury texts are matched this way everywhere: the published
    lists change case and sometimes carry a trailing space.
    """
    return F.lower(F.rtrim(_col(c)))


def strip_whitespace(c) -> Column:
    """Remove leading and trailing Unicode whitespace (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def label_value(c, sep: str = ": ") -> Column:
    """Second piece of ``c`` split on ``sep`` (not the whole remainder); NULL if absent."""
    return F.get(F.split(_col(c), sep), 1)


def full_name(first, last) -> Column:
    """First name, a space, last name; a missing part counts as empty text."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def parse_long_date(c) -> Column:
    """Parse text such as ``March 9, 2023`` into a date; NULL when it does not parse.

    Repeated spaces are collapsed first.  The month is a full English month
    name (any case), the day has one or two digits and the year four.
    """
    text = F.regexp_replace(_col(c), " {2,}", " ")
    pattern = r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$"
    month = F.array_position(
        F.array(*[F.lit(m.lower()) for m in MONTH_NAMES]),
        F.lower(F.regexp_extract(text, pattern, 1)),
    )
    iso = F.concat_ws(
        "-",
        F.regexp_extract(text, pattern, 3),
        F.lpad(month.cast("string"), 2, "0"),
        F.lpad(F.regexp_extract(text, pattern, 2), 2, "0"),
    )
    return F.when(text.rlike(pattern) & (month > 0), F.try_to_date(iso, "yyyy-MM-dd"))


def start_timestamp(date_text, time_text) -> Column:
    """Local kick-off as ``timestamp_ntz``: date plus time, midnight when the time is missing.

    NULL when the date is missing.  Malformed text fails the cast under ANSI
    mode, which is what a strict cleaning job wants.
    """
    d, t = _col(date_text), _col(time_text)
    blank_time = t.isNull() | (F.trim(t) == "")
    return (
        F.when(d.isNull() | (F.trim(d) == ""), F.lit(None).cast("timestamp_ntz"))
        .when(blank_time, d.cast("date").cast("timestamp_ntz"))
        .otherwise(F.concat(d, F.lit(" "), t).cast("timestamp_ntz"))
    )


def days_between(prev, cur) -> Column:
    """Signed whole days from ``prev`` to ``cur``."""
    return F.datediff(_col(cur), _col(prev))


def season_of_date(c) -> Column:
    """Season of a match: its calendar year."""
    return F.year(_col(c))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def safe_ratio(num, den, scale: int = 4) -> Column:
    """``num / den`` rounded half-up to ``scale`` places; NULL for a zero or missing denominator."""
    return F.round(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), scale)


def percent_to_fraction(c) -> Column:
    """A percentage such as 62.5 as the fraction 0.625 (unrounded)."""
    return _col(c).cast("double") / F.lit(100)


def text_to_flag(c, true_text: str = "TRUE") -> Column:
    """True exactly when the upper-cased, right-trimmed text equals ``true_text``; never NULL."""
    return F.coalesce(F.upper(F.rtrim(_col(c))) == F.lit(true_text), F.lit(False))


def is_ascii_digits(c) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return F.coalesce(_col(c).rlike("^[0-9]+$"), F.lit(False))


def numeric_or_null(c) -> Column:
    """Integer value of a label made only of ASCII digits, else NULL."""
    c = _col(c)
    return F.when(is_ascii_digits(c), c.cast("int"))


def round_ordinal(label, last_round, on_error: str = "fail") -> Column:
    """Numeric round of a match.

    A label of ASCII digits is its own number; the finals labels become
    ``last_round`` + 1, 2, 3, 4 (case and trailing spaces ignored).  Any other
    label raises, unless ``on_error='null'``.
    """
    label, last_round = _col(label), _col(last_round)
    key = name_key(label)
    expr = F.when(is_ascii_digits(label), label.cast("int"))
    for offset, name in enumerate(FINALS_LABELS, start=1):
        expr = expr.when(key == F.lit(name.lower()), (last_round + F.lit(offset)).cast("int"))
    if on_error == "null":
        return expr
    if on_error != "fail":
        raise ValueError("on_error must be 'fail' or 'null'")
    failure = F.raise_error(F.concat(F.lit("unknown round label: "), F.coalesce(label, F.lit("NULL"))))
    return expr.otherwise(failure.cast("int"))


def new_episode_flag(prev, cur, gap_days: int = 14) -> Column:
    """1 when there is no previous report or ``cur`` is at least ``gap_days`` after it, else 0."""
    prev, cur = _col(prev), _col(cur)
    return (
        F.when(prev.isNull(), F.lit(1))
        .when(F.datediff(cur, prev) >= F.lit(gap_days), F.lit(1))
        .otherwise(F.lit(0))
    )


def missed_round_flag(prev, cur) -> Column:
    """1 when the round jumps by more than one; 0 otherwise, NULL included."""
    return F.when(_col(cur) > _col(prev) + F.lit(1), F.lit(1)).otherwise(F.lit(0))


def rounds_missed(prev, cur, count: str = "inclusive") -> Column:
    """Rounds between two appearances.

    ``inclusive`` (the established report figure) is ``cur - prev + 1``, so
    playing rounds 1 and 3 gives 3; ``skipped`` is the true count, 1.
    """
    prev, cur = _col(prev), _col(cur)
    if count == "inclusive":
        return (cur - prev + F.lit(1)).cast("int")
    if count == "skipped":
        return (cur - prev - F.lit(1)).cast("int")
    raise ValueError("count must be 'inclusive' or 'skipped'")

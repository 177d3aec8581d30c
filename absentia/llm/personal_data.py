"""Find personal data: patterns propose spans, checksums and nearby words decide.

Email addresses, IP addresses, card numbers and international phone numbers
are taken whenever their pattern and checks hold.  Weaker patterns (account
numbers, national ids, local phone numbers, short card numbers) start with a
lower score; a passed checksum and a telling word shortly before the span
raise it, and only those that reach the threshold are reported.

All patterns are anchored to the start of a run of characters, so that a text
is read once whatever runs of digits or letters it holds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from absentia.llm.common import bind
from absentia.sources.tables import read_table

#: Characters before a span in which context words are looked for.
CONTEXT = 40
#: Least score of a reported span.
THRESHOLD = 0.7

#: Countries by the length of their account numbers, as the international register lists them.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items())

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """True if the digits of ``value`` pass the Luhn check."""
    def total(reverse: Column) -> Column:
        def add(acc: Column, i: Column) -> Column:
            d = F.substring(reverse, i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
            return acc + F.when(d > 9, d - 9).otherwise(d)
        return F.aggregate(F.sequence(F.lit(1), F.length(reverse)), F.lit(0), add)

    return bind(F.reverse(_digits(value)), total) % 10 == 0


def mod97(value: Column) -> Column:
    """True if ``value``, an account number with its country first, leaves 1 when divided by 97."""
    def rest(code: Column) -> Column:
        def add(acc: Column, i: Column) -> Column:
            c = F.ascii(F.substring(code, i, F.lit(1)))
            return F.when(c < 65, (acc * 10 + c - 48) % 97).otherwise((acc * 100 + c - 55) % 97)
        return F.aggregate(F.sequence(F.lit(1), F.length(code)), F.lit(0), add)

    code = F.regexp_replace(value, " ", "")
    return bind(F.concat(F.substr(code, F.lit(5)), F.substr(code, F.lit(1), F.lit(4))), rest) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs``: text without a match of this cheap pattern is skipped.  ``check``: must hold for a proposed
    value.  ``score``: of a value that passed; ``context``: words that raise it by ``boost``.
    """

    name: str
    pattern: str
    needs: str
    check: object = None
    score: float = 1.0
    context: str = ""
    boost: float = 0.4
    base: bool = field(default=True)


#: In the order in which their spans are listed.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]",
         lambda v: v.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])", r"[0-9][ -]?[0-9]", luhn),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", lambda v: F.length(_digits(v)).between(8, 15)),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}", mod97, score=0.8, base=False),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-[0-9]", score=0.4,
         context="ssn|social security|national id|tax id", base=False),
    Kind("local_phone", r"(?<![0-9+ ().-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])", "[0-9]{3}[ .-][0-9]{4}",
         score=0.4, context="phone|tel|call|mobile|cell|fax", base=False),
    Kind("short_card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,14}+(?![ -]?[0-9])", "[0-9][ -]?[0-9]{3}",
         luhn, score=0.5, context="card|visa|amex|credit", base=False),
)
BASE_KINDS = tuple(k.name for k in KINDS if k.base)

_SPAN = "struct<kind:string,start:int,end:int,score:double>"


def _spans(text: Column, kind: Kind) -> Column:
    """Spans of one kind.  What lies between the matches gives their places, counted in code points."""
    def place(matches: Column) -> Column:
        gaps = F.split(text, kind.pattern, -1)

        def step(acc: Column, pair: Column) -> Column:
            start = acc["end"] + F.length(pair["gap"])
            end = start + F.length(pair["value"])
            one = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
            return F.struct(end.alias("end"), F.concat(acc["found"], F.array(one)).alias("found"))

        empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
        pairs = F.zip_with(matches, gaps, lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
        return F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()),
                           F.struct(F.lit(0).alias("end"), empty.alias("found")), step, lambda acc: acc["found"])

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    found = F.when(text.rlike(kind.needs), bind(matches, lambda m: F.when(F.size(m) > 0, place(m))))
    if kind.check:
        found = F.filter(found, lambda s: kind.check(s["value"]))

    def scored(s: Column) -> Column:
        score = F.lit(kind.score)
        if kind.context:
            first = F.greatest(F.lit(0), s["start"] - CONTEXT)
            before = F.lower(F.substr(text, first + 1, s["start"] - first))
            score = score + F.when(before.rlike(rf"\b(?:{kind.context})\b"), kind.boost).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                        score.alias("score"))

    return F.coalesce(F.filter(F.transform(found, scored), lambda s: s["score"] >= THRESHOLD),
                      F.array().cast(f"array<{_SPAN}>"))


def find_personal_data(docs: DataFrame, column: str = "text", into: str = "spans") -> DataFrame:
    """``docs`` with ``spans``, or what ``into`` names: the personal data in ``column``, as ``(kind, start, end, score)``.

    Spans are counted in code points, ``end`` exclusive, sorted by kind as in :data:`KINDS` and then by place.
    Spans of one kind never overlap; those of different kinds may.  Null and empty texts have none.  Every row
    is treated alone, so repeated rows give equal results; an existing column of that name is replaced.
    """
    text = F.coalesce(F.col(column), F.lit(""))
    return docs.withColumn(into, F.concat(*[_spans(text, kind) for kind in KINDS]))


def redact(docs: DataFrame, column: str = "text", spans: str = "spans") -> DataFrame:
    """``docs(…, spans)`` with each span in ``column`` replaced by its kind in brackets, such as ``[EMAIL]``.

    Of overlapping spans the first is replaced whole and what the next one has beyond it as well.
    """
    text = F.col(column)
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(acc: Column, s: Column) -> Column:
        start = F.greatest(acc["end"], s["start"])
        label = F.when(s["end"] > acc["end"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
        between = F.substr(text, acc["end"] + 1, start - acc["end"])
        return F.struct(F.greatest(acc["end"], s["end"]).alias("end"), F.concat(acc["out"], between, label).alias("out"))

    whole = F.aggregate(order, F.struct(F.lit(0).alias("end"), F.lit("").alias("out")), step,
                        lambda acc: F.concat(acc["out"], F.substr(text, acc["end"] + 1)))
    return docs.withColumn(column, F.when(F.size(spans) > 0, whole).otherwise(text))


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in each document of the corpus."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    found = found.select("doc_id", "spans")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))

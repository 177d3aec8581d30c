"""Find benchmark passages in documents by winnowing.

A text's fingerprints are the smallest hash among the word k-grams of every
window of ``w`` consecutive k-grams.  Two texts that share ``k + w - 1`` words
share such a window and so a fingerprint: a join of fingerprints misses no
shared span of that length.  Each pair it finds is then extended on the words
themselves, so equal hashes alone never count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from absentia.llm.common import bind, lower_ascii, store
from absentia.sources.tables import read_table

#: What parts words: ASCII characters other than digits and letters.
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words that a document must share with an item in a row.
SPAN = 10
#: Words in a fingerprinted k-gram; the windows hold SPAN - GRAM + 1 of them.
GRAM = 6


def words_of(text: Column, lower=lower_ascii) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    # Splitting is several times faster than extracting the words by a pattern.
    return F.coalesce(F.array_remove(F.split(lower(text), BREAK), ""), F.array().cast("array<string>"))


def folded(text: Column) -> Column:
    """``text`` in lower case, alike for a word alone and within a text: a sigma at the end of a word is a plain one."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def runs(words: Column, length: int, make) -> Column:
    """``make(run)`` for each run of ``length`` consecutive words, in order."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1))
    return F.coalesce(F.transform(starts, lambda i: make(F.slice(words, i, length))), F.array())


def fingerprints(words: Column, gram: int, window: int) -> Column:
    """Distinct smallest k-gram hashes over all windows of ``window`` k-grams."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - gram + 1), lambda i: F.xxhash64(F.slice(words, i, gram)))
    least = hashes if window == 1 else bind(hashes, lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - window + 1), lambda i: F.array_min(F.slice(h, i, window))))
    return F.when(F.size(words) >= gram + window - 1, F.array_distinct(least)).otherwise(
        F.array().cast("array<bigint>"))


def contamination(docs: DataFrame, items: DataFrame, span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """For each row of ``docs(doc_id, text)``, the words that also stand in ``items(item_id, text)``.

    A document word is hit if it lies in ``span`` consecutive words of an item, or in all the words of an item
    that has fewer.  Returns ``doc_id, n_words, n_hit, n_items, item_ids`` (sorted as strings).

    Null and empty texts have no words, and items without words match nothing.  Rows that repeat a ``doc_id``
    are looked up together but counted each; items that repeat an ``item_id`` count once in ``n_items``.
    Without items nothing is hit.  Other columns are ignored.
    """
    own = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("item_words"))
    own = store(own.where("size(item_words) > 0 and item_id is not null").distinct().withColumn(
        "length", F.least(F.size("item_words"), F.lit(span))), "benchmark-items")
    # At most span - 1 lengths: an item shorter than a span has one fingerprint, the hash of all its words.
    short = sorted(r[0] for r in own.where(F.col("length") < span).select("length").distinct().collect())

    # Fingerprints lower all letters, which is much faster than lowering A-Z alone and can only add pairs.
    lowered = F.transform("item_words", folded)

    def marks(words: Column, lengths: list[int]) -> Column:
        parts = [fingerprints(words, gram, span - gram + 1)] + [fingerprints(words, n, 1) for n in lengths]
        return F.concat(*parts) if lengths else parts[0]

    item_marks = F.when(F.col("length") < span, F.array(F.xxhash64(lowered))).otherwise(
        bind(lowered, lambda w: marks(w, [])))
    keys = store(own.select(F.explode(item_marks).alias("mark"), F.xxhash64("item_id", "item_words").alias("item"))
                 .distinct(), "benchmark-marks")
    doc_marks = docs.select("doc_id", F.explode(
        bind(words_of(F.col("text"), folded), lambda w: marks(w, short))).alias("mark"))
    pairs = doc_marks.join(keys, "mark").select("doc_id", "item").distinct()
    near = pairs.join(own.withColumn("item", F.xxhash64("item_id", "item_words")), "item").groupBy("doc_id").agg(
        F.collect_list(F.struct("item_id", "item_words", "length")).alias("near"))

    # Extension: every place in the document where a whole run of the item's words stands.
    def places(words: Column, item: Column) -> Column:
        def among(length: int) -> Column:
            item_runs = runs(item["item_words"], length, lambda r: r)
            item_hashes = runs(item["item_words"], length, lambda r: F.xxhash64(r))
            at = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1))
            return bind(F.struct(item_runs.alias("runs"), item_hashes.alias("hashes")), lambda own: F.filter(
                at, lambda i: F.array_contains(own["hashes"], F.xxhash64(F.slice(words, i, length)))
                & F.array_contains(own["runs"], F.slice(words, i, length))))

        found = among(span)
        for n in short:
            found = F.when(item["length"] == n, among(n)).otherwise(found)
        return F.coalesce(found, F.array().cast("array<int>"))

    def hits(words: Column) -> Column:
        each = F.transform("near", lambda item: F.struct(
            item["item_id"].alias("item_id"), item["length"].alias("length"), places(words, item).alias("at")))
        return F.filter(each, lambda x: F.size(x["at"]) > 0)

    text = F.col("text")
    found = docs.select("doc_id", "text").join(near, "doc_id", "left").select(
        "doc_id", F.size(words_of(text, lambda t: t)).alias("n_words"),
        F.when(F.col("near").isNotNull(), bind(words_of(text), hits)).alias("found"))
    spans = F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda x: F.transform(
        x["at"], lambda i: F.struct(i.alias("start"), (i + x["length"]).alias("end")))))))
    covered = F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, x: F.struct(
        (a["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(a["end"], x["start"]))).alias("n"),
        F.greatest(a["end"], x["end"]).alias("end")), lambda a: a["n"])
    ids = F.array_sort(F.array_distinct(F.transform("found", lambda x: x["item_id"])))
    none = F.array().cast("array<string>")
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"),
                        F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"), F.coalesce(ids, none).alias("item_ids")
                        ).withColumn("n_items", F.size("item_ids").cast("long"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in each document of the corpus."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))

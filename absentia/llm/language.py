"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram's vector binds the
vectors of its letters, each rotated by its place; a text's vector bundles
(adds) those of its trigrams, and a language's prototype bundles those of its
training texts.  A text gets the language whose prototype has the largest
cosine with it.

Bundling is linear, so the product of a text with a prototype is the sum, over
its trigrams, of each one's product with that prototype.  These products are
computed once after training, and a text costs one table lookup a letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from absentia.llm.common import text_chunks
from absentia.llm.text_arrays import LETTERS, letter_trigrams
from absentia.sources.tables import read_table

DIMENSIONS = 2048
UNDETERMINED = "und"
_GRAMS = LETTERS ** 3


def held_out(key: Column, parts: int, part: int) -> Column:
    """True for rows kept out of training: the CRC-32 of the key as text leaves ``part`` when divided by ``parts``."""
    return F.crc32(key.cast("string").cast("binary")) % parts == part


def trigram_counts(docs: DataFrame) -> DataFrame:
    """How often each language's texts in ``docs(text, lang)`` hold each letter trigram: ``lang, gram, n``.

    Counts are summed within each batch and then by Spark; their number is bounded by languages times trigrams.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            names, codes = langs.dictionary, langs.indices.to_numpy()
            for first, last, data, bounds in text_chunks(batch.column("text")):
                grams, starts = letter_trigrams(data, bounds)
                keys = np.repeat(codes[first:last].astype(np.int64), np.diff(starts)) * _GRAMS + grams
                keys, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(keys // _GRAMS)), pa.array(keys % _GRAMS), pa.array(n)], ["lang", "gram", "n"])

    labelled = docs.select("text", "lang").where("text is not null and lang is not null")
    return labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def gram_vectors(grams: np.ndarray, dimensions: int = DIMENSIONS, seed: int = 1) -> np.ndarray:
    """The hyperdimensional vectors of letter trigrams."""
    letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (LETTERS, dimensions))
    a, b, c = grams // LETTERS ** 2, grams // LETTERS % LETTERS, grams % LETTERS
    return np.roll(letters, 2, 1)[a] * np.roll(letters, 1, 1)[b] * letters[c]


def train(counts: DataFrame, dimensions: int = DIMENSIONS) -> tuple[list[str], np.ndarray]:
    """Languages, and each trigram's product with their prototypes scaled to length 1.

    Prototypes bundle relative frequencies, so a language's weight doesn't depend on how much text it has.
    """
    table = counts.toPandas()
    langs = sorted(table["lang"].unique())
    products = np.zeros((_GRAMS, max(1, len(langs))), np.float32)
    if not langs:
        return [], products
    grams = np.sort(table["gram"].unique())
    share = np.zeros((len(langs), len(grams)), np.float32)
    share[np.searchsorted(langs, table["lang"]), np.searchsorted(grams, table["gram"])] = table["n"]
    share /= share.sum(1, keepdims=True)
    parts = range(0, len(grams), 4096)
    prototypes = sum(share[:, i:i + 4096] @ gram_vectors(grams[i:i + 4096], dimensions) for i in parts)
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-30)
    for i in parts:
        products[grams[i:i + 4096]] = gram_vectors(grams[i:i + 4096], dimensions) @ prototypes.T
    return langs, products


def identify(docs: DataFrame, langs: list[str], products: np.ndarray, dimensions: int = DIMENSIONS,
             into: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` from its column ``text``.

    ``into`` gives them other names; existing columns of these names are replaced.

    ``score`` is the cosine with the nearest prototype, at least 0.  A text's length is taken from its trigram
    counts, as vectors of different trigrams are nearly at right angles.  Null texts and texts without a
    letter, and all texts if nothing was learned, are ``und`` with score 0.  Ties go to the first language in
    order; repeated rows get equal results.
    """
    table = docs.sparkSession.sparkContext.broadcast(products)  # LETTERS ** 3 rows, whatever the corpus holds
    names = pa.array([*langs, UNDETERMINED])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = np.full(batch.num_rows, len(langs))
            score = np.zeros(batch.num_rows)
            for first, last, data, bounds in text_chunks(batch.column("text")):
                grams, starts = letter_trigrams(data, bounds)
                some = np.flatnonzero(np.diff(starts))
                if not len(some) or not langs:
                    continue
                text = np.repeat(np.arange(last - first), np.diff(starts))
                keys, n = np.unique(text * _GRAMS + grams, return_counts=True)
                edges = np.searchsorted(keys, some * _GRAMS)
                n = n.astype(np.float64)
                near = np.add.reduceat(table.value[keys % _GRAMS] * n[:, None], edges)
                length = np.sqrt(dimensions * np.add.reduceat(n * n, edges))
                best[first + some] = near.argmax(1)
                score[first + some] = np.clip(near.max(1) / length, 0, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, names.take(pa.array(best)), pa.array(score)],
                                             [*batch.schema.names, *into])

    docs = docs.drop(*into)
    return docs.mapInArrow(predict, StructType([*docs.schema, StructField(into[0], StringType()),
                                                StructField(into[1], DoubleType())]))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    test = held_out(F.col("doc_id"), 5, 0)
    langs, products = train(trigram_counts(docs.where(~test)))
    return identify(docs.select("doc_id", "text"), langs, products).select("doc_id", test.alias("held_out"), "lang_pred", "score")

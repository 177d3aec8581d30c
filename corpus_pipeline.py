"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)``, works on all documents that the
stage before it kept, and returns a DataFrame.  All but the last return the
columns of ``docs``.  :func:`run` writes each stage's result as Parquet to the
cluster's shared folder and reads it back for the next one.

Null texts are treated as empty.  An empty table gives an empty result in each
stage, and other columns are passed on unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from absentia.llm.common import store, unused, without
from absentia.llm.decontaminate import contamination
from absentia.llm.language import UNDETERMINED, identify, train, trigram_counts
from absentia.llm.mixing import mix_sources
from absentia.llm.near_duplicates import near_duplicates
from absentia.llm.personal_data import find_personal_data, redact
from absentia.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language at all, such as null texts and lists of numbers; fill in missing languages."""
    lang, score = unused(docs, "lang_pred"), unused(docs, "lang_score")
    found = identify(docs, *train(trigram_counts(docs)), into=(lang, score)).where(F.col(lang) != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", lang)).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = store(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "copies")
    return without(docs, copies, "doc_id")


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    found = contamination(docs, read_table(spark, tables_dir, "benchmark"))
    hit = store(found.where("n_hit > 0").select("doc_id").distinct(), "contaminated")
    return without(docs, hit, "doc_id")


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets and renew their length."""
    spans = unused(docs, "spans")
    clean = redact(find_personal_data(docs, into=spans), spans=spans)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mix_sources(docs)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("personal-data removal", without_personal_data),
    ("source mixing", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), "corpus")
    return docs

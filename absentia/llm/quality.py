"""Quality scores learned from weak labels.

Several simple heuristics vote on each text: good, bad or no opinion.
Expectation-maximisation over the counts of all vote patterns estimates how
far each heuristic can be trusted, and with that each pattern's probability of
being good.  These probabilities, not the votes, train a linear scorer on
hashed character trigrams and the measures behind the votes, which then scores
every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from absentia.llm.common import text_chunks
from absentia.llm.text_arrays import Substrings, words
from absentia.sources.tables import read_table

#: Most texts that the linear scorer is fitted to; the heuristics' accuracies come from all texts.
TRAIN_TEXTS = 6000
#: Buckets of hashed trigrams.
BUCKETS = 2048
#: Score from which a text counts as good.
THRESHOLD = 0.5

#: Most good texts to which a heuristic may object; its limits below are set with that in mind.
WRONGLY = 0.01

#: What each heuristic measures, up to which value it votes good and from which bad (the reverse if good > bad).
HEURISTICS = {
    "symbols": (0.01, 0.03),         # share of characters such as | # $ % & * ! < > { }
    "capitals": (0.20, 0.40),        # share of capitals among ASCII letters
    "repeats": (0.50, 0.65),         # share of words that stood before in the text
    "echoes": (0.05, 0.20),          # share of words equal to the word before
    "word_length": (12.0, 20.0),     # mean bytes of a word
    "letters": (0.85, 0.70),         # share of letters among visible characters
    "sentences": (0.015, 0.002),     # sentence ends for each word
}
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"|#$%&*!<>{}[]\\^~=_@", np.uint8))


def measures(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The heuristics' measures of each text, one column each; all 0 for empty texts."""
    def count(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags)))
        return np.diff(total[bounds]).astype(float)

    starts, ends, first = words(data, bounds)
    n = np.maximum(np.diff(first), 1).astype(float)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    hashes = Substrings(data).hashes(starts, ends)
    order = np.lexsort((hashes, text))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(text[order]) != 0) | (hashes[order][1:] != hashes[order][:-1])
    distinct = np.bincount(text[order][new], minlength=len(bounds) - 1)
    echo = np.zeros(len(text), bool)
    echo[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    upper = (data >= 65) & (data <= 90)
    plain = upper | (data >= 97) & (data <= 122)
    visible = np.maximum(np.bincount(text, ends - starts, len(bounds) - 1), 1)
    return np.column_stack([
        count(_SYMBOLS[data]) / visible, count(upper) / np.maximum(count(plain), 1),
        np.where(np.diff(first) > 0, 1 - distinct / n, 0), np.bincount(text, echo, len(bounds) - 1) / n,
        np.where(np.diff(first) > 0, visible / n, 0), count(plain | (data >= 128)) / visible,
        count((data == 46) | (data == 63)) / n])


def votes(found: np.ndarray, n_words: np.ndarray, least_words: int = 30) -> np.ndarray:
    """Votes of the heuristics: 1 good, -1 bad, 0 no opinion.  Short texts say nothing about repeats or sentences."""
    good, bad = np.array(list(HEURISTICS.values())).T
    sign = np.where(good < bad, 1, -1)
    out = (found * sign <= good * sign).astype(np.int8) - (found * sign >= bad * sign).astype(np.int8)
    rows, columns = n_words < least_words, [list(HEURISTICS).index(k) for k in ("repeats", "echoes", "sentences")]
    out[np.ix_(rows, columns)] = 0
    return out


def features(data: np.ndarray, bounds: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Hashed byte trigrams by the logarithm of their count, scaled to length 1, and the measures."""
    n = len(bounds) - 1
    grams = Substrings(data).grams(3)
    text = np.searchsorted(bounds, np.arange(len(grams)), "right") - 1
    whole = np.arange(len(grams)) + 3 <= bounds[text + 1]
    keys = text[whole] * BUCKETS + (grams[whole] % np.uint64(BUCKETS)).astype(np.int64)
    hashed = np.log1p(np.bincount(keys, minlength=n * BUCKETS).reshape(n, BUCKETS)).astype(np.float32)
    hashed /= np.maximum(np.linalg.norm(hashed, axis=1, keepdims=True), 1e-9)
    good, bad = np.array(list(HEURISTICS.values())).T
    scaled = np.clip((found - good) / (bad - good), -1, 2)
    return np.column_stack([hashed, scaled, np.ones(n)]).astype(np.float32)


def vote_patterns(docs: DataFrame) -> DataFrame:
    """How many texts of ``docs(text)`` got each combination of votes: ``pattern, n``.  At most 3 ** 7 rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in text_chunks(batch.column("text")):
                cast = votes(measures(data, bounds), np.diff(words(data, bounds)[2]))
                patterns, n = np.unique((cast + 1) @ 3 ** np.arange(cast.shape[1]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(patterns), pa.array(n)], ["pattern", "n"])

    return docs.select("text").mapInArrow(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n"))


def trust(patterns: np.ndarray, n: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Each vote pattern's probability of being good, by expectation-maximisation.

    A heuristic's votes are taken as independent given the truth, with a share of votes of each sort for good
    and for bad texts.  The first guess takes a text as good if no heuristic objects: texts go bad in different
    ways, and most heuristics see only one of them.
    """
    k = len(HEURISTICS)
    cast = patterns[:, None] // 3 ** np.arange(k) % 3
    good = np.where((cast == 0).any(1), 0.1, 0.9)
    onehot = np.eye(3)[cast]  # pattern, heuristic, vote
    for _ in range(rounds):
        shares = [np.einsum("p,phv->hv", n * w, onehot) + 1.0 for w in (good, 1 - good)]
        shares = [s / s.sum(1, keepdims=True) for s in shares]
        shares[0][:, 0] = np.minimum(shares[0][:, 0], WRONGLY)
        logs = [np.log(s) for s in shares]
        prior = np.log([(n * good).sum() + 1, (n * (1 - good)).sum() + 1])
        odds = prior[0] - prior[1] + np.einsum("phv,hv->p", onehot, logs[0] - logs[1])
        new = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        done = np.abs(new - good).max() < 1e-6
        good = new
        if done:
            break
    return good


def train(docs: DataFrame, limit: int = TRAIN_TEXTS) -> np.ndarray:
    """Weights of the linear scorer, fitted to at most ``limit`` texts picked by a hash of their id."""
    table = vote_patterns(docs).orderBy("pattern").toPandas()
    size = BUCKETS + len(HEURISTICS) + 1
    if not len(table):
        return np.zeros(size, np.float32)
    patterns = table["pattern"].to_numpy()
    good = trust(patterns, table["n"].to_numpy(float))
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("text").toArrow()
    x, y = [], []
    for batch in sample.combine_chunks().to_batches():
        for _, _, data, bounds in text_chunks(batch.column("text")):
            found = measures(data, bounds)
            cast = votes(found, np.diff(words(data, bounds)[2]))
            x.append(features(data, bounds, found))
            y.append(good[np.searchsorted(patterns, (cast + 1) @ 3 ** np.arange(cast.shape[1]))])
    x, y = np.concatenate(x), np.concatenate(y).astype(np.float32)
    weights, speed = np.zeros(size, np.float32), np.zeros(size, np.float32)
    # Both classes weigh the same, so a small share of bad texts is learned too.
    each = y / max(y.sum(), 1e-9) + (1 - y) / max((1 - y).sum(), 1e-9)
    for _ in range(300):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        speed = 0.9 * speed + x.T @ (each * (y - p)) - 1e-4 * weights
        weights = weights + 0.5 * speed
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score`` for each row of ``docs(doc_id, text)``: the probability that the text is good.

    Null texts and texts without words score 0.  Other columns are ignored; repeated rows get equal scores.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for first, last, data, bounds in text_chunks(batch.column("text")):
                linear = features(data, bounds, measures(data, bounds)) @ weights
                some = np.diff(words(data, bounds)[2]) > 0
                out[first:last] = np.where(some, 1 / (1 + np.exp(-np.clip(linear, -30, 30))), 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out)], ["doc_id", "score"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {key}, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, and whether to keep it."""
    docs = read_table(spark, tables_dir, "documents")
    return score_quality(docs, train(docs)).withColumn("kept", F.col("score") >= THRESHOLD)

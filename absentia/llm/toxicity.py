"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled texts: both hold the words
common to all of them, one also the words typical of toxic texts and the other
those typical of ordinary ones.  A text is cut into short windows; a window
that the toxic dictionary compresses better holds toxic wording.  The largest
gains of a text, weighed against the number of its windows, are turned into a
probability by a logistic curve that is calibrated on the labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from absentia.llm.language import held_out
from absentia.sources.tables import read_table

#: Most labelled texts of each class that the dictionaries and the curve are made from.
TRAIN_TOXIC = 2000
TRAIN_ORDINARY = 6000
#: Bytes in a window, at least; windows end with a word.
WINDOW = 64
#: Score from which a text counts as toxic.
THRESHOLD = 0.7
#: Most words that both dictionaries share.
COMMON_WORDS = 20_000

_WORD = re.compile(r"[^\W\d_]+")


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _contexts(texts: list[str]) -> Counter:
    """In how many different contexts (the word before) each word occurs; copies of a text add none."""
    pairs = set()
    for text in texts:
        found = _words(text)
        pairs.update(zip(["", *found], found))
    return Counter(word for _, word in pairs)


def _typical(own: Counter, other: Counter, n_own: int, n_other: int) -> list[str]:
    """Words clearly more frequent in ``own``, allowing for chance, most frequent first."""
    def surely(n: int, sign: int) -> float:
        return max(0.0, n + sign * 1.64 * n ** 0.5)

    found = [w for w, n in own.items() if n >= max(3, 0.01 * n_own)
             and surely(n, -1) / n_own > 4 * (surely(other[w], 1) + 1) / max(1, n_other)]
    return sorted(found, key=lambda w: (-own[w], w))


@dataclass(frozen=True)
class Model:
    """Two dictionaries, and the weights of the logistic curve from a text's :func:`gain` to its score."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = (1.0, 0.0, -4.0)

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters(
            window_log=20, hash_log=17, chain_log=17, search_log=5, min_match=4, target_length=32,
            strategy=zstandard.STRATEGY_LAZY2, write_content_size=0, write_checksum=0, write_dict_id=0)

        def one(content: bytes) -> zstandard.ZstdCompressor:
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)

        return one(self.toxic), one(self.ordinary)

    def score(self, gains: np.ndarray) -> np.ndarray:
        return _logistic(gains @ np.array(self.weights))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def gain(text: str | None, toxic: zstandard.ZstdCompressor,
         ordinary: zstandard.ZstdCompressor) -> tuple[float, float, float]:
    """What the toxic dictionary saves in a text, the logarithm of the text's windows, and 1.

    The saving is that of the best window in bytes plus half of the next best.  The more windows a text has,
    the larger is the saving to be expected by chance.
    """
    line = " ".join(_words(text)).encode()
    first = second = start = windows = 0
    while start < len(line):
        end = line.find(b" ", start + WINDOW)
        end = len(line) if end < 0 else end
        window = b" " + line[start:end] + b" "
        saved = len(ordinary.compress(window)) - len(toxic.compress(window))
        if saved > first:
            first, second = saved, first
        elif saved > second:
            second = saved
        start = end + 1
        windows += 1
    return first + second / 2, float(np.log1p(windows)), 1.0


def train(toxic: list[str], ordinary: list[str]) -> Model:
    """Make the dictionaries from texts of both classes and calibrate the curve on the same texts."""
    a, b = _contexts(toxic), _contexts(ordinary)
    n_a, n_b = max(1, len(toxic)), max(1, len(ordinary))
    own, other = _typical(a, b, n_a, n_b), _typical(b, a, n_b, n_a)
    typical = {*own, *other}
    common = [w for w, _ in sorted((a + b).items(), key=lambda x: (-x[1], x[0]))[:COMMON_WORDS] if w not in typical]
    shared = (" ".join(["", *reversed(common), ""])).encode()
    # The typical words lie before the common ones and fill equal room, so common text costs the same in both.
    parts = [(" ".join(["", *words, ""])).encode() for words in (own, other)]
    size = max(8, len(parts[0]))
    toxic_dict, ordinary_dict = (part[:size].rjust(size, b"\n") + shared for part in parts)
    model = Model(toxic_dict, ordinary_dict)
    if not toxic or not ordinary:
        return model
    pair = model.compressors()
    # A third of the texts is enough for a curve with two parameters.
    x = np.array([gain(t, *pair) for t in [*toxic[::3], *ordinary[::3]]])
    y = np.repeat([1.0, 0.0], [len(toxic[::3]), len(ordinary[::3])])
    return Model(toxic_dict, ordinary_dict, _calibrate(x, y))


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of the logistic curve, by Newton's method with a weak prior that keeps them finite."""
    weights = prior = np.array(Model.weights)
    for _ in range(50):
        p = _logistic(x @ weights)
        gradient = x.T @ (y - p) - 0.1 * (weights - prior)
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        step = np.linalg.solve(curvature, gradient)
        weights = weights + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(map(float, weights))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for each row of ``docs(doc_id, text)``.

    Null texts and texts without letters gain nothing and get the lowest score.  Other columns are ignored;
    repeated rows get equal scores.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = model.compressors()
        for batch in batches:
            gains = np.array([gain(text, *pair) for text in batch["text"]]).reshape(-1, 3)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(gains)})

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {key}, score double")


def labelled_sample(docs: DataFrame, labels: DataFrame, toxic: int, limit: int) -> list[str]:
    """Texts of at most ``limit`` documents with the label, picked by a hash of their id."""
    wanted = labels.where(F.col("toxic") == toxic).select("doc_id")
    # The ids are picked first, so that only the chosen texts are moved.
    chosen = wanted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return [r["text"] for r in docs.select("doc_id", "text").where("text is not null").join(
        F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()]


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labels."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    test = held_out(F.col("doc_id"), 3, 1)
    known = labels.where(~test)
    model = train(labelled_sample(docs, known, 1, TRAIN_TOXIC), labelled_sample(docs, known, 0, TRAIN_ORDINARY))
    return score_toxicity(docs, model).select("doc_id", test.alias("held_out"), "score",
                                              (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

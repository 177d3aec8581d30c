"""Remove long repeated passages, keeping the first copy, with suffix arrays.

A passage is removed if its bytes also stand earlier in the corpus: the
longest-previous-factor array of all texts says for every place how much of
what follows has occurred before.  One suffix array over the corpus can't be
built, so the texts are first cut into phrases that depend only on their
content: every window of ``LENGTH`` bytes belongs to the smallest-hashed k-gram
in it, and a phrase is a run of windows with the same one.  Equal windows
therefore always stand in phrases with equal k-grams, and suffixes have to be
sorted only among those.  Phrases that recur unchanged, as in copied texts, are
recognised by their hash and take no part in that.

A line that stands in very many texts, each time with other text around it,
gives more phrases with one k-gram than a task can sort.  The windows of such
phrases are told apart by their hashes instead, which any number of tasks can
share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from absentia.llm.common import among, store, text_chunks
from absentia.llm.text_arrays import Substrings, mix
from absentia.sources.tables import read_table

#: Bytes that must recur.
LENGTH = 100
#: Bytes in the k-grams that mark phrases.
GRAM = 20
#: Bytes of phrases whose suffixes are sorted together.
SORT_BYTES = 1 << 21
#: Phrases with one k-gram beyond which their windows are compared by hash.
CROWD = SORT_BYTES // LENGTH

_PHRASE = "key long, sub long, doc_id long, low long, high long, known boolean"


def phrases(data: np.ndarray, bounds: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """The phrases of some texts: hash of the k-gram, hash of the phrase, first and last window start in ``data``.

    The last phrase array says in which text each phrase lies.  Texts shorter than ``length`` have none.
    """
    lengths = np.diff(bounds)
    n_windows = np.maximum(lengths - length + 1, 0)
    text = np.repeat(np.arange(len(lengths)), n_windows)
    starts = np.arange(n_windows.sum()) + (bounds[:-1] - np.cumsum(n_windows) + n_windows)[text]
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    parts = Substrings(data)
    hashes = parts.grams(gram)
    bits = np.uint64(max(24, int(len(data)).bit_length()))
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)  # of equal k-grams, the first
    width, n_grams = 1, length - gram + 1
    while 2 * width <= n_grams:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < n_grams:
        least = np.minimum(least[:width - n_grams], least[n_grams - width:])
    at = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    low, high, at = starts[first], starts[np.append(first[1:], len(starts)) - 1], at[first]
    return (hashes[at].view(np.int64), mix(parts.hashes(low, high + length) + (at - low).astype(np.uint64)).view(np.int64),
            low, high, text[first])


def _phrase_table(docs: DataFrame, length: int) -> DataFrame:
    """Phrases of all texts.  Later copies within a batch are ``known`` to recur and keep only their place."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for begin, _, data, bounds in text_chunks(batch.column("text")):
                key, sub, low, high, text = phrases(data, bounds, length)
                doc, low, high = ids[begin + text], low - bounds[text], high - bounds[text]
                order = np.lexsort((low, doc, sub, key))
                again = np.zeros(len(order), bool)
                again[order[1:]] = (key[order[1:]] == key[order[:-1]]) & (sub[order[1:]] == sub[order[:-1]])
                new = ~again
                yield _batch(key[new], sub[new], doc[new], low[new], high[new], False)
                doc, low, high = join_ranges(doc[again], low[again], high[again])
                spread = mix(doc.astype(np.uint64) + low.astype(np.uint64)).view(np.int64)
                yield _batch(spread, np.zeros(len(doc), np.int64), doc, low, high, True)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, _PHRASE)


def _batch(key, sub, doc, low, high, known: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*map(pa.array, (key, sub, doc, low, high, np.full(len(key), known)))],
                                      ["key", "sub", "doc_id", "low", "high", "known"])


def join_ranges(doc: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join ranges of window starts that follow each other in one document."""
    order = np.lexsort((low, doc))
    doc, low, high = doc[order], low[order], high[order]
    new = np.flatnonzero(np.concatenate((np.ones(min(1, len(doc)), bool), (doc[1:] != doc[:-1]) | (low[1:] > high[:-1] + 1))))
    return doc[new], low[new], high[np.append(new[1:], len(doc)) - 1] if len(doc) else high


def repeats_earlier(texts: list[bytes], doc: np.ndarray, low: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Which windows of some phrases also stand at an earlier place, as ranges: document, first and last start.

    ``doc`` and ``low`` are the places of the phrases.  Suffixes are sorted by prefix doubling up to ``length``
    bytes.  Among suffixes that agree so far, in order of their place, the previous smaller place is the left
    neighbour; the longest previous factor reaches ``length`` where there is one.
    """
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    rank, width = data.astype(np.int64), 1
    while width < length:
        step = min(width, length - width)
        pairs = rank[:len(rank) - step] * (int(rank.max()) + 1) + rank[step:]
        rank = np.unique(pairs, return_inverse=True)[1] if width >= 4 else pairs
        width += step
    n_windows = sizes - length + 1
    phrase = np.repeat(np.arange(len(sizes)), n_windows)
    offset = np.arange(len(phrase)) - (np.cumsum(n_windows) - n_windows)[phrase]
    rank = rank[(np.cumsum(sizes) - sizes)[phrase] + offset]
    doc, place = doc[phrase], low[phrase] + offset
    suffixes = np.lexsort((place, doc, rank))
    earlier = suffixes[1:][rank[suffixes[1:]] == rank[suffixes[:-1]]]
    return join_ranges(doc[earlier], place[earlier], place[earlier])


def _compare(rows: DataFrame, length: int) -> DataFrame:
    """Ranges of windows that recur among phrases ``key, doc_id, low, bytes`` with equal keys."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(table: pa.Table) -> pa.RecordBatch:
            ranges = repeats_earlier(table.column("bytes").to_pylist(), table.column("doc_id").to_numpy(),
                                     table.column("low").to_numpy(), length)
            return pa.RecordBatch.from_arrays([*map(pa.array, ranges)], ["doc_id", "low", "high"])

        waiting, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            size += batch.num_rows * length
            if size < SORT_BYTES:
                continue
            # Rows come sorted by key; those of the last one may go on in the next batch.
            table = pa.Table.from_batches(waiting)
            keys = table.column("key").to_numpy()
            whole = int(np.argmax(keys == keys[-1]))
            if whole:
                yield found(table.slice(0, whole))
                waiting = table.slice(whole).to_batches()
                size = (len(keys) - whole) * length
        if waiting:
            yield found(pa.Table.from_batches(waiting))

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "doc_id long, low long, high long")


def _window_hashes(phrases: DataFrame, length: int) -> DataFrame:
    """``hash, doc_id, place`` of each window of the phrases ``doc_id, low, bytes``."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in text_chunks(batch.column("bytes").cast(pa.large_binary()).view(pa.large_string())):
                n_windows = np.diff(bounds) - length + 1
                phrase = np.repeat(np.arange(len(n_windows)), n_windows)
                offset = np.arange(len(phrase)) - (np.cumsum(n_windows) - n_windows)[phrase]
                hashes = Substrings(data).grams(length)[bounds[phrase] + offset]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(batch.column("doc_id").to_numpy()[first:last][phrase]),
                     pa.array(batch.column("low").to_numpy()[first:last][phrase] + offset)], ["hash", "doc_id", "place"])

    return phrases.select("doc_id", "low", "bytes").mapInArrow(windows, "hash long, doc_id long, place long")


def _compare_crowds(phrases: DataFrame, length: int) -> DataFrame:
    """What :func:`_compare` returns, for keys with any number of phrases: no task has to hold those of one key."""
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, place = (batch.column(name).to_numpy() for name in ("doc_id", "place"))
            yield pa.RecordBatch.from_arrays([*map(pa.array, join_ranges(doc, place, place))], ["doc_id", "low", "high"])

    phrases = store(phrases, "crowds")
    firsts = _window_hashes(phrases, length).groupBy("hash").agg(
        F.min(F.struct("doc_id", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
    # A join on a stored table, so that a window in very many phrases can be split.
    firsts = store(firsts.where("n > 1").select("hash", "first"), "firsts")
    again = _window_hashes(phrases, length).join(firsts, "hash").where(F.struct("doc_id", "place") > F.col("first"))
    return again.select("doc_id", "place").mapInArrow(ranges, "doc_id long, low long, high long")


def _with_bytes(docs: DataFrame, phrases: DataFrame, length: int) -> DataFrame:
    """``key, doc_id, low, bytes`` of the phrases ``key, doc_id, low, high``."""
    of_doc = phrases.groupBy("doc_id").agg(F.collect_list(F.struct("key", "low", "high")).alias("phrases"))
    cut = F.substring(F.col("text").cast("binary"), F.col("p.low").cast("int") + 1,
                      (F.col("p.high") - F.col("p.low")).cast("int") + length)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(of_doc, "doc_id").select(
        "doc_id", "text", F.explode("phrases").alias("p")).select("p.key", "doc_id", "p.low", cut.alias("bytes"))


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, low, high``: where in ``docs(doc_id, text)`` strings of ``length`` bytes begin that also begin earlier."""
    in_key = Window.partitionBy("key").orderBy("sub", "doc_id", "low")
    whole = in_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = _phrase_table(docs, length).withColumn("again", F.coalesce(F.lag("sub").over(in_key) == F.col("sub"), F.lit(
        False)) | F.col("known")).withColumn("several", F.first("sub").over(whole) != F.last("sub").over(whole))
    marked = store(marked.where("again or several").select("key", "doc_id", "low", "high", "again"), "phrases")
    open_ = marked.where("not again").select("key", "doc_id", "low", "high")
    crowds = store(open_.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD).select("key"), "keys")
    found = marked.where("again").select("doc_id", "low", "high")
    if not crowds.isEmpty():
        crowded = open_.join(crowds, "key", "left_semi")
        found = found.unionByName(_compare_crowds(_with_bytes(among(docs, crowded, "doc_id"), crowded, length), length))
        open_ = open_.join(crowds, "key", "left_anti")
    return found.unionByName(_compare(_with_bytes(docs, open_, length), length))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove from each text of ``docs(doc_id, text)`` what is covered by strings that also begin earlier.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` with the remaining bytes.  Earlier means a smaller id, or
    an earlier place in the same text.  Texts count as UTF-8; matches never cross texts and are judged on the
    input.  Null texts are empty, and texts shorter than ``length`` stay whole.  Ids must be unique integers.
    Other columns are ignored.
    """
    ranges = repeated_windows(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))
    joined = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(ranges, "doc_id", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column("text"), batch.column("ranges")):
                data = text.as_py().encode() if text.is_valid else b""
                kept, end, removed, spans = [], 0, 0, 0
                for low, high in sorted((r["low"], r["high"]) for r in found.as_py() or ()):
                    if low > end or not spans:
                        kept.append(data[end:low])
                        spans += 1
                        end = low
                    removed += max(0, high + length - end)
                    end = max(end, high + length)
                kept.append(data[end:])
                out.append((len(data), removed, spans, b"".join(kept)))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document once passages that stand earlier in the corpus are removed."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

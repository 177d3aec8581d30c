"""Mix sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled by a hash and laid end to end as one
stream of words, cut into equal blocks.  The mix is a sequence of slots: slot
``n`` maps the golden-ratio point ``frac(n * phi)`` through the cumulative
target weights to a source, and the slots of a source, in order, take its
blocks one after the other, starting over at the end.  Every stretch of the
sequence therefore holds the sources in nearly their target shares.

Ranks and running sums are built from bounded pieces (slots by number,
documents by hash), so no task ever holds a whole source.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from absentia.llm.common import SPACED_WORD, store
from absentia.sources.tables import read_table

#: The golden ratio's fraction, and that of the ratio times SPLIT, from 100 binary digits.
SPLIT = 1 << 20
GOLDEN = 0.6180339887498949
GOLDEN_SPLIT = ((isqrt(5 << 200) - (1 << 100)) * SPLIT % (1 << 101)) / (1 << 101)
#: Weights given to the sources in turn.
WEIGHTS = (5, 2, 1)
#: Words in the mix, as a multiple of the words in all documents.
SHARE = 1.5
#: Most times that any document is used.
MAX_REPEATS = 2
#: Words in a block; a source has at least MIN_BLOCKS blocks, so small ones meet their targets closely too.
BLOCK_WORDS = 512
MIN_BLOCKS = 256
#: Rows ranked within one task.
PIECE_ROWS = 10_000
#: Cells into which the range of the points is cut to look up their sources.
CELLS = 4096


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source of ``sizes(source, size)``, with its number, size, weight and target words.

    Sources are numbered by code point, null last, and weighted by ``weights`` in turn.  Together they get
    ``share`` times all words, by weight; a target stops at ``max_repeats`` times its source's size and the
    excess goes to the others by weight.  The level at which that settles is found in closed form from the
    sources in order of the level that fills them.
    """
    # One small row per source meets in these windows, never the documents.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("source_no", number)
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sources.withColumn("weight", F.get(turn, F.col("source_no") % len(weights)))
               .withColumn("most", (max_repeats * F.col("source_size")).cast("double"))
               .withColumn("fills_at", F.col("most") / F.col("weight")))
    by_level = Window.orderBy("fills_at", "source_no")
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    total = share * F.sum("source_size").over(everything)
    sources = sources.withColumn("level", (total - filled) / open_weight)
    settled = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "source_no", "level"))).over(
        everything)
    target = F.coalesce(F.least(F.col("most"), settled["level"] * F.col("weight")), F.col("most"))
    return sources.select("source_no", "source", "source_size", "n_docs", "weight", target.alias("target"))


def running_total(df: DataFrame, group: str, piece: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's earlier rows, by ``piece`` and then ``order``.

    Pieces are summed first and only their sums are accumulated over a group, so a task sorts one piece.
    """
    df = df.withColumn("_value", value)
    before = Window.partitionBy(group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(group, piece).agg(F.sum("_value").alias("_sum"))
    sums = sums.select(group, piece, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.join(sums, [group, piece])
            .withColumn(name, F.col("_before") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .drop("_value", "_before"))


def golden_point(slot: Column) -> Column:
    """The fraction of ``slot`` times the golden ratio, exact to nine digits or more up to 10**12 slots.

    The slot number is multiplied in two parts, as one large product would leave no digits to its fraction.
    """
    return (F.floor(slot / SPLIT) * F.lit(GOLDEN_SPLIT) % 1.0 + slot % SPLIT * F.lit(GOLDEN)) % 1.0


def schedule(sources: DataFrame, block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix as slots ``(slot, source_no, block, pass)``: in slot order, which block of which source comes next.

    ``sources`` is the result of :func:`source_targets`, with ``block_size`` added by :func:`with_blocks`.
    """
    spark = sources.sparkSession
    wanted = sources.where("source_size > 0").withColumn("slots", F.col("target") / F.col("block_size"))
    n_slots = wanted.agg(F.sum("slots")).first()[0] or 0.0
    total = F.sum("slots").over(Window.partitionBy())
    high = F.sum("slots").over(Window.orderBy("source_no")) / total
    ranges = wanted.withColumn("high", high).withColumn("low", F.col("high") - F.col("slots") / total)
    last_cell = F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1))
    cells = ranges.select("source_no", "low", "high", "n_blocks",
                          F.explode(F.sequence(F.greatest(F.lit(0), F.floor(F.col("low") * CELLS)), last_cell))
                          .alias("cell"))
    point = golden_point(F.col("id"))
    slots = spark.range(round(n_slots)).select(F.col("id").alias("slot"), point.alias("point"),
                                               F.floor(point * CELLS).alias("cell"),
                                               F.floor(F.col("id") / PIECE_ROWS).alias("piece"))
    slots = slots.join(cells, "cell").where("point >= low and point < high")
    ranked = running_total(slots, "source_no", "piece", ["slot"], F.lit(1).cast("long"), "rank")
    turn = F.floor(F.col("rank") / F.col("n_blocks"))
    return ranked.where(turn < max_repeats).select(
        "slot", "source_no", (F.col("rank") % F.col("n_blocks")).alias("block"), turn.alias("pass"))


def with_blocks(sources: DataFrame, block_words: int = BLOCK_WORDS, min_blocks: int = MIN_BLOCKS) -> DataFrame:
    """Add to each source the words of its blocks, ``block_size``, and their number, ``n_blocks``."""
    size = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.col("source_size") / min_blocks)))
    return (sources.withColumn("block_size", size.cast("long"))
            .withColumn("n_blocks", F.ceil(F.col("source_size") / F.col("block_size"))))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """How many words of each row of ``docs(doc_id, text, source)`` the mix takes, repeats counted.

    Returns ``doc_id, source, size, source_size, target, taken``.  A null source is a source of its own; null
    or blank texts have size 0 and nothing is taken from them; repeated rows count like others; an empty
    table gives an empty result.  Other columns are ignored.  The result depends only on the rows and
    ``seed``, not on how they are partitioned.
    """
    sizes = store(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    sources = store(with_blocks(source_targets(sizes, weights, share, max_repeats)), "mix-sources")
    n_docs = sources.agg(F.sum("n_docs")).first()[0] or 0
    pieces = 1 + n_docs // PIECE_ROWS
    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    placed = (sizes.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .drop("_source").withColumn("place", place).withColumn("piece", F.pmod("place", F.lit(pieces))))
    placed = running_total(placed, "source_no", "piece", ["place", "doc_id", "size"], F.col("size"), "start")
    taken_blocks = schedule(sources, max_repeats=max_repeats).groupBy("source_no", "block").agg(
        F.count(F.lit(1)).alias("times"))

    # A document lies in one block or in a few neighbouring ones.
    end, width = F.col("start") + F.col("size"), F.col("block_size")
    blocks = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / width), F.floor((end - 1) / width)))
    parts = placed.withColumn("block", F.explode_outer(blocks)).withColumn(
        "words", F.least(end, (F.col("block") + 1) * width) - F.greatest("start", F.col("block") * width))
    whole = ["source_no", "start", "doc_id", "source", "size", "source_size", "target"]
    copies = placed.where("size = 0").select("doc_id", "source", "size", "source_size", "target",
                                             F.lit(0).cast("long").alias("taken"))
    taken = (parts.where("size > 0").join(taken_blocks, ["source_no", "block"], "left").groupBy(*whole)
             .agg(F.coalesce(F.sum(F.col("words") * F.col("times")), F.lit(0)).cast("long").alias("taken")))
    return taken.select(copies.columns).unionByName(copies)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each document of the corpus."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")

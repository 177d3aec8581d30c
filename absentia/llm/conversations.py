"""Repair the structure of conversations with the cheapest edits.

A sound conversation starts with at most one system turn and then alternates
between user and assistant, ending with the assistant.  Turns are kept, given
another role, deleted or inserted; see :data:`PRICES`.  Of all cheapest ways
the one with the least list of edits, as text, is taken.

After each turn a conversation is in one of four states.  The best cost of
each state, counted forward from the start and backward from the end, meet in
the middle; the cheapest crossing divides the task in two, and so on down to
single turns.  Conversations are cut into blocks first, the crossings between
blocks are found from each block's sixteen costs, and blocks are then repaired
independently, so that a conversation of any length is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from absentia.llm.common import store

WHITE = " \t\n\x0b\x0c\r"
ROLES = ("", "system", "user", "assistant")
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The role that follows each state, other than an opening system turn.
NEXT = (USER, USER, ASSISTANT, USER)
#: Keep, give another role, delete, insert; a truncated turn that stays costs TRUNCATED more.
PRICES = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED = 3
#: Faults of a turn; the last two must be deleted.
SOUND, CUT_OFF, BLANK, REPEATED = range(4)
#: States this much dearer than the best can't be on a cheapest way: deleting a system turn and inserting two
#: turns, 10 in all, leads from any state to where any other one would have led.
HOPELESS = 12
#: Turns in a block: 2 to the power of this, at most.
BLOCK_BITS = 12
#: Missing turns at the end of a conversation, by its last state.
ENDING = ("", "II", "I", "")


@cache
def moves(kind: int) -> dict[tuple[int, int], tuple[int, str]]:
    """Cheapest cost and edits from state to state over one turn of ``kind`` (its role + 4 * its fault).

    Inserted turns come before the edit of the turn itself.
    """
    role, fault = kind % 4, kind // 4
    best = {}
    for start in range(4):
        state, before = start, ""
        for _ in range(3):
            ways = [("D", state, 0)]
            if fault < BLANK:
                extra = TRUNCATED * (fault == CUT_OFF)
                ways.append(("R", NEXT[state], extra))
                if role and role == NEXT[state] or role == SYSTEM and state == EMPTY:
                    ways.append(("K", role, extra))
            for edit, end, extra in ways:
                way = sum(PRICES[e] for e in before + edit) + extra, before + edit
                best[start, end] = min(way, best.get((start, end), way))
            state, before = NEXT[state], before + "I"
    return best


@lru_cache(1 << 16)
def _ahead(costs: tuple, kind: int) -> tuple[tuple, int]:
    """Costs after one more turn, and what was taken off them to keep them small.

    ``costs`` has for each state None or its cost and the rank of its edits among the states' edits as text.
    """
    found = [min(((costs[s][0] + way[0], costs[s][1], way[1]) for (s, end), way in moves(kind).items()
                  if end == state and costs[s]), default=None) for state in range(4)]
    least = min(way[0] for way in found if way)
    order = sorted(way[1:] for way in found if way)
    return tuple((way[0] - least, order.index(way[1:])) if way and way[0] < least + HOPELESS else None
                 for way in found), least


@lru_cache(1 << 16)
def _back(costs: tuple, kind: int) -> tuple:
    """Costs from each state to the end with one more turn before, less the least of them."""
    found = [min((way[0] + costs[end] for (start, end), way in moves(kind).items()
                  if start == state and costs[end] is not None), default=None) for state in range(4)]
    least = min(c for c in found if c is not None)
    return tuple(None if c is None else c - least for c in found)


def forward(kinds: bytes, start: int) -> tuple[tuple, int]:
    """Cost and rank of each state after all turns, beginning in ``start``, and what to add to the costs."""
    costs, total = tuple((0, 0) if s == start else None for s in range(4)), 0
    for kind in kinds:
        costs, least = _ahead(costs, kind)
        total += least
    return costs, total


def edits(kinds: bytes, start: int, end: int) -> list[str]:
    """The least of the cheapest edits of each turn that lead from state ``start`` to ``end``."""
    if len(kinds) == 1:
        return [moves(kinds[0])[start, end][1]]
    half = len(kinds) // 2
    before, after = forward(kinds[:half], start)[0], tuple(0 if s == end else None for s in range(4))
    for kind in reversed(kinds[half:]):
        after = _back(after, kind)
    meet = min((before[s][0] + after[s], before[s][1], s) for s in range(4) if before[s] and after[s] is not None)[2]
    return edits(kinds[:half], start, meet) + edits(kinds[half:], meet, end)


def _mapped(rows: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each partition, one after the other, as tuples."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

        found = []
        for row in work(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
            found.append(row)
            if len(found) == 4096:
                yield batch(found)
                found = []
        if found:
            yield batch(found)

    arrow = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(),
             "array<int>": pa.list_(pa.int32())}
    types = [arrow[part.split()[1]] for part in schema.split(", ")]
    return rows.mapInArrow(run, schema)


def _summaries(rows: Iterator[tuple]) -> Iterator[tuple]:
    """What each block tells about its conversation, and its costs and ranks from state to state."""
    for (conv, block), turns in groupby(rows, lambda r: r[:2]):
        _, _, at, kinds = zip(*turns)
        known = [t for t in at if t is not None]
        faults = [k // 4 for k in kinds]
        ways = []
        for start in range(4):
            costs, total = forward(bytes(kinds), start)
            ways += [v for way in costs for v in ((way[0] + total, way[1]) if way else (-1, -1))]
        yield (conv, block, len(set(known)), min(known, default=None), max(known, default=None), kinds[0] % 4,
               kinds[-1] % 4, sum(not _follows(a % 4, b % 4) for a, b in zip(kinds, kinds[1:])), faults.count(BLANK),
               faults.count(REPEATED), faults.count(CUT_OFF), ways)


def _follows(role: int, after: int) -> bool:
    return after >= USER and role > EMPTY and NEXT[role] == after


def _crossings(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The state in which each block of a conversation begins and ends, and with the last one what is true of all."""
    for conv, blocks in groupby(rows, lambda r: r[0]):
        costs, came, numbers = {EMPTY: (0, 0)}, [], []
        distinct = low = high = role = None
        counts = [0, 0, 0, 0]
        for _, block, turns, least, most, first, last, *own, ways in blocks:
            found = {}
            for end in range(4):
                options = [(c + ways[8 * s + 2 * end], rank, ways[8 * s + 2 * end + 1], s)
                           for s, (c, rank) in costs.items() if ways[8 * s + 2 * end] >= 0]
                if options:
                    found[end] = min(options)
            order = sorted(way[1:3] for way in found.values())
            costs = {end: (way[0], order.index(way[1:3])) for end, way in found.items()}
            came.append({end: way[3] for end, way in found.items()})
            numbers.append(block)
            if turns:
                distinct = (distinct or 0) + turns - (least == high)
                low, high = least if low is None else low, most
            counts = [a + b for a, b in zip(counts, own)]
            counts[0] += role is not None and not _follows(role, first)
            role = last
        cost, _, state = min((c + PRICES["I"] * len(ENDING[s]), rank, s) for s, (c, rank) in costs.items())
        gaps = high - low + 1 - distinct if distinct else 0
        about = (gaps, *counts[1:], counts[0], cost)
        for block, ways in zip(reversed(numbers), reversed(came)):
            yield (conv, block, ways[state], state, *about)
            state, about = ways[state], (None,) * len(about)


def _repairs(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The edits of each block, one row each; kept turns keep their role."""
    for (conv, _), turns in groupby(rows, lambda r: r[:2]):
        _, _, places, kinds, said, enter, leave, final = zip(*turns)
        state, steps = enter[0], edits(bytes(kinds), enter[0], leave[0])
        if final[0]:
            steps[-1] += ENDING[leave[0]]
        for place, kind, own, done in zip(places, kinds, said, steps):
            for step, edit in enumerate(done):
                if edit == "K":
                    state = kind % 4
                elif edit != "D":
                    state = NEXT[state]
                yield conv, place, step, edit, ROLES[state] if edit in "IR" else None, own if edit in "KR" else None


def repair(turns: DataFrame, block_bits: int = BLOCK_BITS) -> tuple[DataFrame, DataFrame]:
    """Repair each conversation of ``turns(conv_id, turn, role, text)``.

    Returns the repaired turns, ``conv_id, place, step, edit, role, text`` in the order of ``place`` and ``step``,
    deleted ones with null role and text, and per conversation its faults before the repair: ``gaps`` in the turn
    numbers, turns that are ``blank``, ``duplicate`` (same role and text earlier) or ``truncated`` (no end of a
    sentence), ``illegal`` neighbours, and the ``cost`` of the edits.

    Turns are taken by number, null first, then role and text.  Null roles and texts count as empty; conversation
    ids must not be null.  Roles are told by their first letter (s, u, a).  An empty table gives empty results.
    Other columns are ignored.
    """
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("said", F.unhex(F.sha2(F.concat(
        F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)))
    core = F.btrim("text", F.lit(WHITE))
    fault = F.when(core == "", BLANK).when(F.right(core, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(CUT_OFF)
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(EMPTY)
    # Texts stay behind: the order of turns with one number needs no more than their first letters and a hash.
    order = ["conv_id", "turn", "role", "opening", "said"]
    short = turns.select("conv_id", "turn", "role", F.left("text", F.lit(24)).alias("opening"), "said",
                         role.alias("initial"), fault.alias("fault"))
    placed = store(short.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.monotonically_increasing_id().alias("place"), "turn", "said", "initial", "fault"), "turns")
    repeated = placed.groupBy("conv_id", "said").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    kind = F.when((F.col("fault") != BLANK) & (F.col("place") > F.col("first")), REPEATED).otherwise(F.col("fault"))
    coded = store(placed.join(repeated.where("n > 1"), ["conv_id", "said"], "left").select(
        "conv_id", "place", "turn", (F.col("initial") + 4 * kind).alias("kind"), "said"), "turns")

    blocks = coded.withColumn("block", F.shiftright("place", block_bits))
    summaries = _mapped(
        blocks.repartition("block").sortWithinPartitions("place").select("conv_id", "block", "turn", "kind"), _summaries,
        "conv_id long, block long, turns long, low long, high long, first int, last int, illegal long, blank long, "
        "duplicate long, truncated long, ways array<int>")
    crossings = store(_mapped(
        summaries.repartition("conv_id").sortWithinPartitions("conv_id", "block"), _crossings,
        "conv_id long, block long, enter int, leave int, gaps long, blank long, duplicate long, truncated long, "
        "illegal long, cost long"), "crossings")
    # Only the last block of a conversation carries its cost.
    about = crossings.where("cost is not null").drop("block", "enter", "leave")
    joined = blocks.join(crossings, ["conv_id", "block"]).repartition("block").sortWithinPartitions("place").select(
        "conv_id", "block", "place", "kind", "said", "enter", "leave", F.col("cost").isNotNull().alias("final"))
    done = _mapped(joined, _repairs, "conv_id long, place long, step int, edit string, given string, said binary")
    # Repeats are deleted, so at most one turn of a conversation asks for each text.
    texts = turns.dropDuplicates(["conv_id", "said"]).select("conv_id", "said", "role", "text")
    stay = done.where("said is not null").join(texts, ["conv_id", "said"])
    columns = ["conv_id", "place", "step", "edit"]
    new = done.where("said is null").select(*columns, F.col("given").alias("role"), F.when(
        F.col("edit") == "I", "").alias("text"))
    return stay.select(*columns, F.coalesce("given", "role").alias("role"), "text").unionByName(new), about


def digests(repaired: DataFrame) -> DataFrame:
    """Per conversation the list of edits and a hash of its repaired turns, ``role:text`` in lines.

    Reads each conversation's turns in order and holds one at a time.
    """
    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, turns in groupby(rows, lambda r: r[0]):
            done, text, between = [], hashlib.sha256(), b""
            for _, edit, role, said in turns:
                done.append(edit)
                if edit != "D":
                    text.update(between + f"{role}:{said}".encode())
                    between = b"\n"
            yield conv, "".join(done), text.hexdigest()

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return _mapped(ordered.select("conv_id", "edit", "role", "text"), read,
                   "conv_id long, audit string, repaired_sha256 string")

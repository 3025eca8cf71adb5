"""Shards of near equal size that never split copies of a text, by minimax contiguous partition.

Documents with equal texts form one atomic group. Groups are ordered by a 64-bit hash of their text and cut into
contiguous runs, one per shard, so that the largest shard is as small as this order allows. The smallest feasible capacity
is found by binary search; a capacity is feasible if filling one shard after the other with it needs no more shards than
there are.

The search needs no list of all groups. Spark sums sizes over ranges of the hash. A range taken as indivisible gives a
capacity that surely suffices, one taken as divisible anywhere gives a capacity below which nothing does. Only ranges in which
a cut may still lie are summed again in finer steps, until both capacities agree. As the shard then follows from the text's
hash alone, no document is joined with its group, and a text with any number of copies is no hot key.

Defined results: a null text counts as an empty one. Texts whose hashes collide stay together as if they were equal. A group
larger than a fair share fills its shard alone, and shards may stay empty if there are few groups. Rows that repeat an id and a
text are placed each on its own. Beyond about a hundred shards the summary's size ends the search early; the largest
shard is then larger than the smallest possible one by at most the size of one range.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docshift.llm.common import keep_table, read_table

SHARDS = 8
#: Hash ranges summed per pass; their sums are all that reaches the driver.
RANGES = 32_768
#: Rows of one shard that are numbered together.
NUMBERED_TOGETHER = 1000
LOWEST, HIGHEST = -(2**63), 2**63 - 1


class Piece(NamedTuple):
    """Neighbouring groups: their first and last hash and their total size. With one hash it is a single group."""

    first: int
    last: int
    size: int


def fill(pieces: list[Piece], ends: list[int], capacity: int, divisible: bool) -> list[int]:
    """Where greedy filling with ``capacity`` ends each shard, in bytes from the start; ``ends`` are the pieces' own ends.

    With ``divisible``, a piece of several groups may be cut anywhere. The list stops early if nothing more fits.
    """
    cuts, at = [], 0
    while at < ends[-1]:
        i = bisect_right(ends, at + capacity)
        reached = ends[i - 1] if i else 0
        if divisible and i < len(pieces) and pieces[i].first != pieces[i].last:
            reached = at + capacity
        if reached <= at:
            break
        cuts.append(reached)
        at = reached
    return cuts


def smallest_capacity(pieces: list[Piece], ends: list[int], shards: int, divisible: bool) -> int:
    """Binary search for the smallest capacity with which ``shards`` shards hold everything."""
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        cuts = fill(pieces, ends, middle, divisible)
        if cuts and cuts[-1] == ends[-1] and len(cuts) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def open_runs(pieces: list[Piece], ends: list[int], shards: int, low: int, high: int) -> list[tuple[int, int]]:
    """Runs (first and last index) of pieces in which a cut may lie for some capacity from ``low`` to ``high``."""
    earliest = fill(pieces, ends, low, divisible=False)
    latest = fill(pieces, ends, high, divisible=True)
    runs: list[tuple[int, int]] = []
    for n in range(min(shards, len(latest))):
        first = bisect_right(ends, earliest[n]) if n < len(earliest) else (runs[-1][0] if runs else 0)
        last = min(bisect_right(ends, latest[n]), len(pieces) - 1)
        if runs and first <= runs[-1][1] + 1:
            runs[-1] = (runs[-1][0], max(last, runs[-1][1]))
        elif first <= last:
            runs.append((first, last))
    return [r for r in runs if any(p.first != p.last for p in pieces[r[0] : r[1] + 1])]


def sum_ranges(sizes: DataFrame, first: int, last: int, ranges: int) -> DataFrame:
    """Pieces of the hashes from ``first`` to ``last``, cut into at most ``ranges`` equal ranges that hold anything."""
    width = (last - first) // ranges + 1
    offset = F.col("text_hash").cast("decimal(20,0)") - F.lit(first).cast("decimal(20,0)")
    return (
        sizes.where(F.col("text_hash").between(first, last))
        .groupBy(F.floor(offset / F.lit(width).cast("decimal(20,0)")).alias("at"))
        .agg(F.min("text_hash").alias("first"), F.max("text_hash").alias("last"), F.sum("size").alias("size"))
        .select("first", "last", "size")
    )


def balanced_cuts(sizes: DataFrame, shards: int = SHARDS, ranges: int = RANGES) -> list[int]:
    """The last hash of every shard but the final one, for rows of ``text_hash`` and ``size`` (at least 1)."""
    pieces = sorted(Piece(*r) for r in sum_ranges(sizes, LOWEST, HIGHEST, ranges).collect())
    if not pieces:
        return []
    ends, high = list(accumulate(p.size for p in pieces)), 0
    for _ in range(64):  # each pass narrows the ranges around the cuts, at least by half of a 64-bit hash
        low, high = (smallest_capacity(pieces, ends, shards, divisible) for divisible in (True, False))
        runs = open_runs(pieces, ends, shards, low, high) if low < high else []
        each = ranges // max(1, len(runs))
        if not runs or any(2 * (last - first + 1) > each for first, last in runs):
            break
        finer = reduce(DataFrame.union, [sum_ranges(sizes, pieces[a].first, pieces[b].last, each) for a, b in runs])
        inside = {i for first, last in runs for i in range(first, last + 1)}
        pieces = sorted([p for i, p in enumerate(pieces) if i not in inside] + [Piece(*r) for r in finer.collect()])
        ends = list(accumulate(p.size for p in pieces))
    return [pieces[bisect_right(ends, cut) - 1].last for cut in fill(pieces, ends, high, divisible=False)[:-1]]


def shard_of(text_hash: Column, cuts: list[int]) -> Column:
    """The shard of a text from its hash."""
    return sum(((text_hash > cut).cast("int") for cut in cuts), F.lit(0))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot, one row per document.

    ``size`` is the text's UTF-8 length plus 1. ``slot`` numbers a shard's documents from 0 in the order of a hash of id and
    text, so neighbours in a shard are unrelated. Slots are counted by hash range and shard, then offset by the ranges before.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    rows = keep_table(rows.withColumn("place", F.xxhash64("doc_id", "text_hash")), "shard-sizes")
    cuts = balanced_cuts(rows, shards)
    bits = max(0, (rows.count() // shards // NUMBERED_TOGETHER).bit_length())
    # The place's top bits, in signed order.
    placed = rows.withColumn("shard", shard_of(F.col("text_hash"), cuts)).withColumn(
        "part", F.shiftright("place", 64 - bits) if bits else F.lit(0).cast("long")
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
            "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
        )
    )
    order = Window.partitionBy("shard", "part").orderBy("place", "doc_id")
    return (
        placed.withColumn("row", F.row_number().over(order) - 1)
        .join(offsets, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("row")).alias("slot"))
    )


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS) -> None:
    """Write the documents with all their columns below ``folder``, one sub-folder per shard (column ``shard``)."""
    text = F.coalesce("text", F.lit(""))
    cuts = balanced_cuts(docs.select(F.xxhash64(text).alias("text_hash"), (F.octet_length(text) + 1).alias("size")), shards)
    docs.withColumn("shard", shard_of(F.xxhash64(text), cuts)).write.partitionBy("shard").parquet(folder)


def shard_document_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 8 shards of near equal bytes. The law is ``bytes``; growing by a shard would move documents."""
    placed = shard_documents(read_table(spark, sf_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

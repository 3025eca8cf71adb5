"""Benchmark decontamination: find benchmark passages in training documents.

A word is a run of ASCII letters and digits (letters lower-cased) and characters beyond ASCII. A window is ``size``
consecutive words of a benchmark item; an item with fewer words is one window. The windows are broadcast as a hash table,
every window of every document is looked up in it, and each hit is verified word by word. Document words inside a hit are
hit words.

Everything runs on built-in functions. Texts never move; one narrow shuffle gathers the hits of each document. A window table
of more than ``broadcast_bytes`` is broadcast in parts of that size, and the documents are read once for each part, so what is
sent around grows neither with the texts nor with their repeated passages.

Defined results: null texts have no words, neither as item nor as document, and nothing in them is hit. Windows of an item
without an id count as hits but name no item. Repeated rows and documents without an id each get their own result.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.llm.common import keep_table, read_table

WINDOW = 10
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_BYTES = 256 * 2**20
#: Bytes that a row and each of its words take in memory besides their text, rounded up.
ROW_BYTES, WORD_BYTES = 128, 24


def words_of(text: Column) -> Column:
    """The words of a text; only A to Z are lower-cased."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), NOT_WORD), "")


def window_hashes(words: Column, size: int) -> Column:
    """A hash for each run of ``size`` words, by its first word; none if there are fewer words."""

    def hashed(start: Column) -> Column:
        return F.xxhash64(F.lit(size), *[F.get(words, start + i) for i in range(size)])

    starts = F.sequence(F.lit(0), F.size(words) - size)
    return F.when(F.size(words) >= size, F.transform(starts, hashed)).otherwise(F.array().cast("array<bigint>"))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows of ``benchmark`` (item_id, text): hash, length, window (its words) and item_ids."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(size))
    windows = items.select("item_id", "words", length.alias("length"), F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("start"))
    return windows.groupBy("length", F.slice("words", F.col("start"), F.col("length")).alias("window")).agg(
        F.collect_set("item_id").alias("item_ids")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, row: Column, size: int = WINDOW, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """``row`` of every document with n_words, ``hits`` (positions of hit words) and ``item_ids`` that occur in it."""
    windows = keep_table(benchmark_windows(benchmark, size), "benchmark-windows")
    in_memory = F.octet_length(F.array_join("window", "")) + F.col("length") * WORD_BYTES + F.size("item_ids") * 8 + ROW_BYTES
    counts = windows.groupBy("length").agg(F.sum(in_memory).alias("bytes")).orderBy("length").collect()  # ``size`` rows at most
    lengths = [r["length"] for r in counts] or [size]
    parts = max(1, -(-sum(r["bytes"] for r in counts) // broadcast_bytes))
    keys = F.coalesce(*[F.when(F.col("length") == n, F.xxhash64(F.lit(n), *[F.get("window", F.lit(i)) for i in range(n)])) for n in lengths])
    known = windows.withColumn("hash", keys)
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), row.alias("row"), "text")
    if parts > 1:
        rows = keep_table(rows, "numbered-texts")  # every reading must find the same row numbers
    found = [look_up(rows, known.where(F.pmod("hash", F.lit(parts)) == part), lengths) for part in range(parts)]
    return (
        reduce(DataFrame.union, found)
        .groupBy("row_id")
        .agg(
            F.first("row").alias("row"),
            F.first("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("covered"))).alias("hits"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("item_ids"),
        )
        .drop("row_id")
    )


def look_up(rows: DataFrame, known: DataFrame, lengths: list[int]) -> DataFrame:
    """row_id, row, n_words, ``covered`` word positions and ``items`` for each ``known`` window met; at least one row per text."""
    scanned = rows.select("row_id", "row", words_of(F.col("text")).alias("words")).select(
        "row_id",
        "row",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.concat(*[window_hashes(F.col("words"), n) for n in lengths]).alias("hashes"),
    )
    # Hashes of the shorter windows come first; ``start`` is the word at which the found window begins.
    before, start = F.lit(0), None
    for n in lengths:
        here = F.when(F.col("length") == n, F.col("place") - before)
        start = here if start is None else F.coalesce(start, here)
        before = before + F.greatest(F.size("words") - n + 1, F.lit(0))
    looked_up = scanned.select("row_id", "row", "words", "n_words", F.posexplode_outer("hashes").alias("place", "found"))
    verified = (F.col("found") == F.col("hash")) & (F.slice("words", start + 1, F.col("length")) == F.col("window"))
    hits = looked_up.join(F.broadcast(known), F.col("found") == F.col("hash"), "left").where(
        F.coalesce(F.col("place") == 0, F.lit(True)) | F.col("hash").isNotNull()
    )
    covered = F.when(verified, F.sequence(start, start + F.col("length") - 1))
    return hits.select("row_id", "row", "n_words", covered.alias("covered"), F.when(verified, F.col("item_ids")).alias("items"))


def find_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the benchmark items with passages in it."""
    docs, benchmark = (read_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    found = find_contamination(docs, benchmark, F.struct("doc_id"))
    ids = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "row.doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without any benchmark passage, with all their columns. Documents without an id stay."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"), F.struct("doc_id"))
    hit = keep_table(found.where(F.size("hits") > 0).select("row.doc_id").distinct(), "contaminated")
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)

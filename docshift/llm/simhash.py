"""SimHash near-duplicates by exact tiled comparison.

A text's words (ASCII letters lower-cased, split at ASCII white space) form shingles; each bit of the fingerprint is the
majority of that bit among the shingles' 64-bit hashes. Two texts are linked if their fingerprints differ in at most
``radius`` bits, and near-duplicate groups are the connected components of the links.

Every pair of distinct fingerprints is covered. Fingerprints are sorted into tiles by their number of set bits. Two
fingerprints within the radius have bit counts within the radius, so only such tile pairs are compared, by exclusive-or
and bit counts in numpy. Texts with equal fingerprints take part once, and a tile pair passes on only as many links as
keep its components together, so large groups of copies stay cheap.

Defined results: a text without words (null, empty) has fingerprint 0 and is linked like any other. A document without an
id has a fingerprint but can't name a component; it gets its component's smallest id, null if there is none. Rows that
repeat an id are one document with several texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.llm.common import keep_table, read_table
from docshift.llm.components import connected_components, spanning_links

SHINGLE_WORDS, RADIUS, HASH_SEED = 3, 2, 42
#: Fingerprints per tile, and rows of a tile compared at once against the other tile.
TILE, ROWS_AT_ONCE = 32_768, 32
#: Shingle hashes whose bits are counted at once.
HASHES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as an unsigned number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, len(words) - n + 1)
    ones = np.zeros(64, np.int64)
    for low in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[low : low + HASHES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprint_of(shingle_words: int = SHINGLE_WORDS) -> Callable[[Column], Column]:
    """A column function: text -> fingerprint as a signed long."""

    @F.pandas_udf("long")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return find


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of two tiles' fingerprints that differ in at most ``radius`` bits, thinned to spanning links.

    Within the tiles the bit counts of the lower halves rule out further pairs in the same way.
    """
    low_half = np.uint64(0xFFFFFFFF)
    left, right = (x[np.argsort(np.bitwise_count(x & low_half), kind="stable")] for x in (left, right))
    left_bits, right_bits = (np.bitwise_count(x & low_half).astype(int) for x in (left, right))
    found_a, found_b = [], []
    for start in range(0, len(left), ROWS_AT_ONCE):
        rows = left[start : start + ROWS_AT_ONCE]
        first = np.searchsorted(right_bits, left_bits[start] - radius, "left")
        last = np.searchsorted(right_bits, left_bits[start + len(rows) - 1] + radius, "right")
        i, j = np.nonzero(np.bitwise_count(rows[:, None] ^ right[None, first:last]) <= radius)
        differ = rows[i] != right[first + j]
        found_a.append(rows[i[differ]])
        found_b.append(right[first + j[differ]])
    return spanning_links(np.concatenate(found_a), np.concatenate(found_b))


def close_links(fingerprints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits of each other."""
    values = fingerprints.select("fingerprint").distinct().withColumn("bits", F.bit_count("fingerprint"))
    values = keep_table(values, "fingerprints")
    sizes = {r["bits"]: -(-r["count"] // tile) for r in values.groupBy("bits").count().collect()}  # 65 rows at most
    if not sizes:
        return fingerprints.select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).limit(0)
    parts = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])
    tiles = (
        values.withColumn("part", F.pmod(F.xxhash64("fingerprint"), parts[F.col("bits")]).cast("int"))
        .groupBy("bits", "part")
        .agg(F.collect_list("fingerprint").alias("members"))  # about one tile's fingerprints
    )
    tiles = keep_table(tiles, "tiles")
    others = tiles.select(F.col("bits").alias("bits_2"), F.col("part").alias("part_2"), F.col("members").alias("others"))
    near = tiles.withColumn("bits_2", F.explode(F.sequence("bits", F.col("bits") + radius)))
    pairs = near.join(others, "bits_2").where("bits_2 > bits or part_2 >= part")

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        members, others = (np.asarray(pair[c].iloc[0], np.int64).view(np.uint64) for c in ("members", "others"))
        a, b = close_pairs(members, others, radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return pairs.groupBy("bits", "part", "bits_2", "part_2").applyInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id (the group's smallest doc_id), one row per document."""
    found = keep_table(docs.select("doc_id", fingerprint_of(shingle_words)("text").alias("fingerprint")), "simhash")
    first = found.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    members = connected_components(close_links(first, radius))
    grouped = first.join(members, first["fingerprint"] == members["node"], "left").select(
        "fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def find_near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with all their columns, but of each near-duplicate group only the one with the smallest doc_id.

    Documents without an id stay.
    """
    repeats = near_duplicate_groups(docs).where("doc_id > component_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)

"""Shards against brute force on small tables."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from docshift.llm import sharding


def text_hash(text: str | None) -> int:
    return int(np.uint64(xxhash.xxh64_intdigest((text or "").encode(), 42)).astype(np.int64))


def smallest_largest_shard(sizes: list[int], shards: int) -> int:
    """Smallest possible size of the largest of ``shards`` contiguous runs, by trying every cut."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    best = ends.copy()
    for _ in range(shards - 1):
        best = np.array([min(max(best[j], ends[i] - ends[j]) for j in range(i + 1)) for i in range(len(ends))])
    return int(best[-1])


@pytest.mark.parametrize(("shards", "ranges"), [(8, 32768), (3, 1024), (5, 4096), (1, 64)])
def test_the_largest_shard_is_as_small_as_possible(spark, shards, ranges):
    draw = np.random.default_rng(shards)
    texts = ["x" * int(n) + str(i) for i, n in enumerate(draw.pareto(1.2, 150) * 40)] + ["copy"] * 60 + [None, "", "é"]
    sizes = Counter()
    for t in texts:
        sizes[text_hash(t)] += len((t or "").encode()) + 1
    table = spark.createDataFrame([(text_hash(t), len((t or "").encode()) + 1) for t in texts], "text_hash long, size long")
    cuts = sharding.balanced_cuts(table, shards, ranges)
    found = Counter()
    for key, size in sizes.items():
        found[sum(key > c for c in cuts)] += size
    assert max(found) < shards
    assert max(found.values()) == smallest_largest_shard([sizes[k] for k in sorted(sizes)], shards)


def test_more_shards_than_the_summary_can_settle_stay_near_the_optimum(spark):
    table = spark.range(20_000).select(F.xxhash64("id").alias("text_hash"), (F.col("id") % 50 + 1).alias("size"))
    cuts = sharding.balanced_cuts(table, 300, ranges=2048)
    found = table.groupBy(sharding.shard_of(F.col("text_hash"), cuts).alias("shard")).agg(F.sum("size").alias("size"))
    largest, filled = found.agg(F.max("size"), F.count("*")).first()
    total = 20_000 * 25.5
    assert filled <= 300 and largest <= total / 300 + 2 * total / 2048 + 50


def test_documents_in_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "NUMBERED_TOGETHER", 10)
    texts = [f"text {i % 150}" * (i % 7) for i in range(900)] + [None, "", "É"] + ["hot"] * 400
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(None, "no id", "x", 0), (5, texts[5], "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, size int")
    found = sharding.shard_documents(docs).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r for r in found}
    shards, slots = defaultdict(set), defaultdict(list)
    for i, text, *_ in rows:
        raw = (text or "").encode()
        assert (by_id[i]["size"], by_id[i]["text_crc32"]) == (len(raw) + 1, zlib.crc32(raw))
        shards[text or ""].add(by_id[i]["shard"])
    assert all(len(s) == 1 for s in shards.values())
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert len(slots) == 8 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(docs.limit(0)).collect() == []


def test_written_shards_hold_every_document(spark, scratch):
    docs = spark.createDataFrame([(i, f"t{i % 40}", "x") for i in range(300)], "doc_id long, text string, lang string")
    sharding.write_shards(docs, os.path.join(scratch, "shards"), shards=4)
    back = spark.read.parquet(os.path.join(scratch, "shards"))
    assert sorted(back.select(docs.columns).collect()) == sorted(docs.collect())
    assert back.groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0

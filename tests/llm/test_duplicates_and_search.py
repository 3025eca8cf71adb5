"""Near-duplicates, benchmark passages, vector search and WARC archives against brute force on small tables."""

from __future__ import annotations

import os
import re
import string

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from docshift.llm import components, decontamination, simhash, vector_search, warc


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: list[int], radius: int = 2) -> list[int]:
    """The smallest position reachable from each one over values within the radius."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= radius and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_near_duplicate_groups(spark):
    base = "the quick brown fox jumps over the lazy dog and runs through many long green fields until night " * 30
    texts = [base, base + " end", base, base.upper(), None, "", "one", "one two", "one two three", base[:-90] + "day"]
    texts += [" ".join(np.random.default_rng(i).choice(base.split(), 40)) for i in range(30)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert found == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, plain_groups(prints), strict=True))}
    kept = simhash.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({g for _, g in found.values()})
    assert simhash.near_duplicate_groups(docs.limit(0)).collect() == []


def test_tiles_miss_no_close_pair(spark):
    draw = np.random.default_rng(1)
    seeds = draw.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << draw.integers(0, 64, (40, 12), dtype=np.uint64)
    values = np.unique(np.concatenate([seeds, (seeds[:, None] ^ flips).ravel(), np.cumsum(flips[0]).astype(np.uint64)]))
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = simhash.close_links(table, radius=2, tile=16)
    names = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    groups = plain_groups([int(v) for v in values])
    found = [names.get(int(v), int(v)) for v in values.view(np.int64)]
    assert len(set(found)) == len(set(groups)) == len(set(zip(found, groups, strict=True)))


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components.connected_components(chain.union(spark.createDataFrame([(900, 901), (5, 5)], "a long, b long")))
    assert {r["node"]: r["component"] for r in found.collect()} == dict.fromkeys(range(201), 0) | {900: 900, 901: 900}


def plain_contamination(docs, items, size=10):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))

    found = []
    for doc in docs:
        own, hit, names = words(doc), set(), set()
        for item, text in items:
            asked = words(text)
            n = min(size, len(asked))
            windows = {tuple(asked[i : i + n]) for i in range(len(asked) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    names.add(item)
        found.append((len(own), sorted(hit), sorted(names - {None})))
    return found


@pytest.mark.parametrize("broadcast_bytes", [2**20, 2000])
def test_benchmark_passages(spark, broadcast_bytes):
    letters = "a b c d e f g h i j k l m n o p"
    texts = [letters.upper(), "x y", None, "", "zz x, Y zz x y É é", "x y", "c d e f g h i j k l m é", letters * 200]
    items = [(1, letters[:21]), (2, "X y"), (None, "é"), (3, None), (3, ""), (4, letters), (4, letters)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, hits int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_contamination(docs, benchmark, F.struct("doc_id"), broadcast_bytes=broadcast_bytes)
    rows = {r["row"]["doc_id"]: (r["n_words"], sorted(r["hits"]), sorted(r["item_ids"])) for r in found.collect()}
    assert rows == dict(enumerate(plain_contamination(texts, items)))
    clean = decontamination.find_contamination(docs, benchmark.limit(0), F.struct("doc_id"))
    assert clean.where(F.size("hits") > 0).count() == 0 and clean.count() == len(texts)


def test_contaminated_documents_go_and_all_others_stay(spark, scratch):
    spark.createDataFrame([("i", "one two three four five six seven eight nine ten")], "item_id string, text string").write.parquet(
        os.path.join(scratch, "benchmark.parquet")
    )
    passage = "so ONE two, three four five six seven eight nine ten!"
    rows = [(1, passage, 0), (2, passage[:-5], 0), (3, None, 0), (4, "", 0), (None, "x", 0), (5, "x", 0), (5, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hits int")
    kept = decontamination.drop_contaminated(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["2", "3", "4", "5", "5", "None"]


def test_nearest_embeddings(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(3000)]
    rows += [(i, [1.0] * 8) for i in range(3000, 3600)]  # many equal vectors: ties go to the smaller id
    rows += [(3600, None), (3650, [1.0] * 7 + [None]), (3700, [float("nan")] * 8), (3750, []), (3800, [2.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.top_k(table, F.col("vec_id") % 50 == 0, k=5)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found.collect()}
    whole = np.floor(256 * np.array([v for _, v in rows[:3600]])).astype(np.int64)
    expected = {}
    for q in range(0, 3600, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(3600), -scores))[:6] if i != q][:5]
        expected |= {(q, rank): (i, scores[i]) for rank, i in enumerate(best, 1)}
    assert got == expected
    assert vector_search.top_k(table.limit(0), F.col("vec_id") % 50 == 0).collect() == []


def test_ball_tree_finds_what_brute_force_finds(monkeypatch):
    monkeypatch.setattr(vector_search, "TOGETHER", 7)
    monkeypatch.setattr(vector_search, "LEAF", 8)
    draw = np.random.default_rng(3)
    vectors = np.concatenate([draw.integers(-50, 50, (700, 3)), np.full((60, 3), 20), np.zeros((40, 3), int)]).astype(np.int64)
    ids = draw.permutation(len(vectors))
    asked = np.arange(0, len(vectors), 9)
    floors = np.where(asked % 2 == 0, -np.inf, 1500.0)
    tree = vector_search.BallTree(vectors, ids)
    found = tree.search(vectors[asked], ids[asked], floors, 4)
    for row, at in enumerate(asked):
        scores = vectors @ vectors[at]
        best = [i for i in np.lexsort((ids, -scores)) if i != at and scores[i] >= floors[row]][:4]
        mine = found[found["query"] == row]
        assert list(zip(mine["vec_id"], mine["score"])) == [(ids[i], scores[i]) for i in best]
    with pytest.raises(OverflowError):
        vector_search.exact_factors(np.full((1, 2), 2**32), np.full((1, 2), 2**32))


def test_archives_give_every_page_back(spark, scratch):
    page = "<p>é " + "text " * 2000
    rows = [(1, "http://a/\r\nX: y", page), (2, None, page), (3, "http://c/", None), (4, "https://d/", ""), (5, "https://e/", "x" * 99_999)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    warc.register(spark)
    for part in (pages.where("page_id < 3"), pages.where("page_id >= 3")):
        warc.page_records(part).write.format("warc").mode("append").save(scratch)
    archive = spark.read.format("warc").load(scratch)
    found = {r["record_id"]: r for r in archive.where("record_type <> 'warcinfo'").collect()}
    assert len(found) == 5
    for number, _, html in rows:
        record = found[f"<urn:page:{number}>"]
        assert record["payload_bytes"] == len((html or "").encode())
        if number in (2, 4):
            assert record["record_type"] == "revisit" and record["refers_to"] == f"<urn:page:{number - 1}>"
        else:
            assert bytes(record["payload"]).decode() == (html or "")
    assert found["<urn:page:1>"]["target_uri"] == "http://a/ X: y" and found["<urn:page:2>"]["target_uri"] is None
    headers = spark.read.format("warc").option("payload", "false").load(scratch)
    some = headers.where("record_type = 'response' and target_uri like 'https%'").collect()
    assert [r["record_id"] for r in some] == ["<urn:page:5>"] and some[0]["payload"] is None
    small = warc.page_records(pages, min_bytes=1).where("record_type = 'revisit'").collect()
    assert [r["record_id"] for r in small] == ["<urn:page:2>"]


def test_foreign_archives_are_read(spark, scratch):
    import gzip

    record = warc.record_bytes({"record_type": "response", "record_id": "<urn:x:1>", "payload": b"y" * 9000})
    with open(os.path.join(scratch, "other.warc.gz"), "wb") as file:
        file.write(gzip.compress(record) + gzip.compress(record.replace(b"urn:x:1", b"urn:x:2")))
    warc.register(spark)
    rows = spark.read.format("warc").load(scratch).collect()
    assert [(r["record_id"], bytes(r["payload"])) for r in rows] == [("<urn:x:1>", b"y" * 9000), ("<urn:x:2>", b"y" * 9000)]

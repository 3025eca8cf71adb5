"""Reconciliation finds exactly the faults seeded into a copy of the mapped documents (checked by brute force)."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from docshift.operators import reconcile
from docshift.plans.rate_push import KEYED_COLUMNS, MAPPED_COLUMNS
from docshift.plans.source_queries import map_documents


def _key(c):
    return F.col("source_key") % c


@pytest.fixture(scope="module")
def sides(spark, sf_mid):
    expected = map_documents(spark, sf_mid).cache()
    k = F.col("source_key")
    damaged = (
        expected.where(k.isNull() | (_key(50) != 3))
        .withColumn("new_published_rate", F.when(_key(100) == 9, F.coalesce("new_published_rate", F.lit(0.0)) + 1).otherwise(F.col("new_published_rate")))
        .withColumn("hotel_id", F.when(_key(500) == 11, F.lit("ghost")).otherwise(F.col("hotel_id")))
        .withColumn("stay_date", F.when(_key(1000) == 13, F.date_add("stay_date", 60)).otherwise(F.col("stay_date")))
        .withColumn("rate_push_transaction_id", F.when(_key(250) == 15, F.concat(F.lit("bad-"), k.cast("string"))).otherwise(F.col("rate_push_transaction_id")))
    )
    actual = damaged.unionByName(damaged.where(_key(200) == 7)).withColumn("id", F.monotonically_increasing_id()).cache()
    return expected, actual


def _rows(df, cols):
    return [tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in cols)) for r in df.select(*cols).collect()]


def test_diff_rows_equals_multiset_difference(sides):
    expected, actual = sides
    e, a = Counter(_rows(expected, KEYED_COLUMNS)), Counter(_rows(actual, KEYED_COLUMNS))
    want = {("expected", n) + row for row, n in (e - a).items()} | {("actual", n) + row for row, n in (a - e).items()}
    got = set(_rows(reconcile.diff_rows(expected, actual, KEYED_COLUMNS), ["side", "copies"] + KEYED_COLUMNS))
    assert got == want and len(want) > 0


def test_checksums_flag_exactly_the_changed_months_and_ignore_order(sides):
    expected, actual = sides
    result = {r.chunk: r for r in reconcile.reconcile_checksums(expected, actual, MAPPED_COLUMNS, "stay_date").collect()}

    def month(d):
        return None if d is None else d.replace(day=1)

    e, a = {}, {}
    for row in _rows(expected, MAPPED_COLUMNS):
        e.setdefault(month(row[1]), Counter())[row] += 1
    for row in _rows(actual, MAPPED_COLUMNS):
        a.setdefault(month(row[1]), Counter())[row] += 1
    assert set(result) == set(e) | set(a)
    for chunk, r in result.items():
        assert r.matches == (e.get(chunk, Counter()) == a.get(chunk, Counter())), chunk
        assert r.expected_count == sum(e.get(chunk, Counter()).values())
    reshuffled = reconcile.reconcile_checksums(expected.repartition(7), expected.orderBy(F.rand(3)), MAPPED_COLUMNS, "stay_date")
    assert all(r.matches for r in reshuffled.collect())


def test_key_counts_and_one_sided_ids(sides):
    expected, actual = sides
    e, a = Counter(r[0] for r in _rows(expected, ["hotel_id"])), Counter(r[0] for r in _rows(actual, ["hotel_id"]))
    want = {(h, e.get(h, 0), a.get(h, 0)) for h in set(e) | set(a) if e.get(h, 0) != a.get(h, 0)}
    got = set(_rows(reconcile.reconcile_keys(expected, actual, "hotel_id"), ["hotel_id", "expected_count", "actual_count"]))
    assert got == want and ("ghost", 0, a["ghost"]) in got

    te = {r[0] for r in _rows(expected, ["rate_push_transaction_id"]) if r[0] is not None}
    ta = {r[0] for r in _rows(actual, ["rate_push_transaction_id"]) if r[0] is not None}
    got_ids = set(_rows(reconcile.reconcile_ids(expected, actual, "rate_push_transaction_id"), ["transaction_id", "side"]))
    assert got_ids == {(t, "expected") for t in te - ta} | {(t, "actual") for t in ta - te}


def test_values_within_tolerance_by_brute_force(spark, sides):
    expected, actual = sides
    by_key: dict = {}
    for k, r in _rows(expected, ["source_key", "new_published_rate"]):
        if k is not None:
            by_key.setdefault(k, []).append(r)
    want = set()
    for i, k, r in _rows(actual, ["id", "source_key", "new_published_rate"]):
        if k is None or k not in by_key:
            continue
        ok = any((x is None and r is None) or (x is not None and r is not None and abs(x - r) <= 0.005) for x in by_key[k])
        if not ok:
            want.add((i, k, r))
    got = set(_rows(reconcile.reconcile_values(expected, actual, "source_key", "new_published_rate", "id"), ["id", "source_key", "actual_rate"]))
    assert got == want and len(want) > 0


def test_values_tolerance_edges(spark):
    src = spark.createDataFrame([(1, 100.0), (1, 100.02), (2, None), (3, 5.0), (4, -0.004)], "source_key long, new_published_rate double")
    tgt = spark.createDataFrame(
        [(10, 1, 100.004), (11, 1, 100.01), (12, 1, 100.0251), (13, 2, None), (14, 2, 1.0), (15, 3, None), (16, 9, 1.0), (17, 4, 0.0)],
        "id long, source_key long, new_published_rate double",
    )
    got = {r.id for r in reconcile.reconcile_values(src, tgt, "source_key", "new_published_rate", "id").collect()}
    assert got == {11, 12, 14, 15}


def test_count_verdicts(spark):
    one = spark.range(3)
    assert reconcile.reconcile_counts(one, one.limit(2)).first().status == "missing"
    assert reconcile.reconcile_counts(one, one).first().status == "complete"
    assert reconcile.reconcile_counts(one, one.union(one)).first().status == "surplus"
    empty = reconcile.reconcile_counts(one.limit(0), one).first()
    assert empty.status == "empty_source" and empty.transfer_percentage is None and empty.missing_count == 0


def test_huge_and_infinite_values_match_only_themselves(spark):
    source = spark.createDataFrame([(1, 1e17), (2, float("inf")), (3, 5.0)], "k long, v double")
    target = spark.createDataFrame([(1, 1, 1e17), (2, 2, 1e17), (3, 3, float("inf")), (4, 3, 5.004)], "id long, k long, v double")
    found = reconcile.reconcile_values(source, target, "k", "v", "id", 0.005).collect()
    assert sorted(r["id"] for r in found) == [2, 3]

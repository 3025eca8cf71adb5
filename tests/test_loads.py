"""Load jobs on a Parquet target: append/overwrite keys, resume, merge, repair, retry, snapshot, trial, positions."""

from __future__ import annotations

import os
import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docshift.operators import loads
from docshift.operators.profile import with_positions
from docshift.plans import jobs
from docshift.plans.common import read_documents, read_target
from docshift.plans.rate_push import CONTRACT_SCHEMA, KEYED_COLUMNS, TARGET_SCHEMA, map_rate_pushes
from docshift.plans.source_queries import map_documents, plan_load_ranges
from docshift.sources.tables import ParquetTable


def _rows(df, cols):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in cols)) for r in df.select(*cols).collect())


@pytest.fixture()
def target(spark, scratch, sf_small):
    table = ParquetTable(spark, os.path.join(scratch, "rate_changes"), TARGET_SCHEMA)
    table.append_exact(read_target(spark, sf_small))
    return table


def test_append_keeps_old_rows_and_gives_new_unique_ids(spark, sf_small, target):
    old = read_target(spark, sf_small)
    old_max = old.agg(F.max("id")).first()[0]
    after = jobs.write_append(spark, sf_small, target)
    assert after.count() == old.count() + map_documents(spark, sf_small).count()
    assert after.select("id").distinct().count() == after.count()
    new = after.where(F.col("id") > old_max)
    assert _rows(new, KEYED_COLUMNS) == _rows(map_documents(spark, sf_small), KEYED_COLUMNS)
    assert _rows(after.where(F.col("id") <= old_max), ["id"] + KEYED_COLUMNS) == _rows(old, ["id"] + KEYED_COLUMNS)


def test_overwrite_replaces_rows_and_keeps_definition(spark, sf_small, target):
    after = jobs.write_overwrite(spark, sf_small, target)
    assert after.schema == TARGET_SCHEMA
    assert _rows(after, KEYED_COLUMNS) == _rows(map_documents(spark, sf_small), KEYED_COLUMNS)


def test_resume_appends_missing_keys_once(spark, sf_small, target, scratch):
    first = jobs.resume_interrupted_migration(spark, sf_small, target, os.path.join(scratch, "w1")).count()
    assert first > 0
    again = jobs.resume_interrupted_migration(spark, sf_small, target, os.path.join(scratch, "w2")).count()
    assert again == 0


def test_merge_leaves_one_latest_row_per_key_and_keeps_ids(spark, sf_small, target):
    old = read_target(spark, sf_small)
    old_first_id = {r.source_key: r.id for r in old.where(F.col("source_key").isNotNull()).groupBy("source_key").agg(F.min("id").alias("id")).collect()}
    keyed = jobs.merge_latest_versions(spark, sf_small, target)
    docs = spark.read.parquet(os.path.join(sf_small, "rate_push_docs.parquet"))
    assert keyed.count() == docs.select("_id.k").where(F.col("k").isNotNull()).distinct().count()
    table = target.read()
    assert table.where(F.col("source_key").isNull()).count() == old.where(F.col("source_key").isNull()).count()
    ids = {r.source_key: r.id for r in table.where(F.col("source_key").isNotNull()).collect()}
    for k, i in old_first_id.items():
        assert ids[k] == i
    best: dict = {}
    for r in map_rate_pushes(read_documents(spark, sf_small), keep=("arrived_at",)).collect():
        order = (r.modified_timestamp is not None, r.modified_timestamp, r.arrived_at)
        if r.source_key is not None and (r.source_key not in best or order > best[r.source_key][0]):
            best[r.source_key] = (order, r)
    want = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in KEYED_COLUMNS)) for _, r in best.values())
    assert _rows(keyed, KEYED_COLUMNS) == want


def test_repair_removes_copies_keeping_smallest_id(spark, target):
    base = target.read()
    dup = base.limit(5).withColumn("id", F.col("id") + 10_000_000)
    target.append_exact(dup)
    repaired = jobs.repair_duplicate_loads(spark, target)
    others = [c for c in TARGET_SCHEMA.names if c != "id"]
    assert repaired.count() == repaired.select(*others).distinct().count()
    assert repaired.where(F.col("id") >= 10_000_000).count() == 0


@pytest.fixture(params=[False, True], ids=["one folder", "batched"])
def ranged_target(request, spark, scratch, sf_small):
    table = ParquetTable(spark, os.path.join(scratch, "ranged"), TARGET_SCHEMA, batched=request.param)
    table.append_exact(read_target(spark, sf_small))
    return table


def _documents_with_a_range(spark, sf_small):
    ranges = spark.read.parquet(os.path.join(sf_small, "load_ranges.parquet")).collect()
    docs = map_rate_pushes(read_documents(spark, sf_small), keep=("_id",)).collect()
    return [r for r in docs if r["_id"].a is not None and _place(r["_id"].a, ranges)]


def _texts(rows):
    return Counter(str([r[c] for c in KEYED_COLUMNS]) for r in rows)


def test_retry_reloads_a_range_whose_write_lost_rows(spark, sf_small, ranged_target):
    before = ranged_target.read().collect()

    def lose_rows_once(round_no, rows):
        return rows.where("range_id != 5 or source_key % 2 = 0") if round_no == 1 else rows

    report = {r.range_id: r for r in jobs.retry_failed_ranges(spark, sf_small, ranged_target, lose_rows_once).collect()}
    assert all(r.status == "complete" for r in report.values())
    assert report[5].rounds == 2 and report[1].rounds == 1
    assert all(r.loaded_rows == r.expected_rows for r in report.values())
    after = ranged_target.read().collect()
    assert len({r.id for r in after}) == len(after)
    assert {r.id for r in before} <= {r.id for r in after}
    assert _texts(after) == _texts(before) + _texts(_documents_with_a_range(spark, sf_small))


def test_a_range_that_never_loads_whole_is_reported_as_failed(spark, sf_small, ranged_target):
    def always_lose_rows(_, rows):
        return rows.where("range_id != 5 or source_key % 2 = 0")

    report = {r.range_id: r for r in jobs.retry_failed_ranges(spark, sf_small, ranged_target, always_lose_rows).collect()}
    assert [rid for rid, r in report.items() if r.status == "failed"] == [5]
    assert report[5].rounds == 3 and 0 < report[5].loaded_rows < report[5].expected_rows


def test_a_batch_loaded_again_leaves_all_other_files_alone(spark, scratch):
    table = ParquetTable(spark, os.path.join(scratch, "batches"), StructType.fromDDL("id long, v string"), batched=True)
    assert table.last_batch() == 0
    table.append(spark.createDataFrame([("old",)], "v string"))
    table.load_batches(spark.createDataFrame([("a", 1), ("b", 2), ("c", 2)], "v string, load_batch int"))
    files = {r[0] for r in spark.table(table.name).where("load_batch != 2").select(F.input_file_name()).collect()}
    table.load_batches(spark.createDataFrame([("d", 2)], "v string, load_batch int"))
    assert sorted(r.v for r in table.read().collect()) == ["a", "d", "old"]
    assert {r[0] for r in spark.table(table.name).where("load_batch != 2").select(F.input_file_name()).collect()} == files
    assert table.last_batch() == 2 and table.batch_counts(1).collect() == [(2, 1)]
    with pytest.raises(ValueError):
        ParquetTable(spark, table.path, table.schema, bucket_by="v", buckets=2, batched=True)


def test_ranges_cover_each_document_once(spark, sf_small, ranged_target):
    before = ranged_target.read().collect()
    report = jobs.migrate_in_date_ranges(spark, sf_small, ranged_target)
    again = jobs.migrate_in_date_ranges(spark, sf_small, ranged_target).collect()
    docs = spark.read.parquet(os.path.join(sf_small, "rate_push_docs.parquet")).count()
    assert report.agg(F.sum("rows_loaded")).first()[0] == docs
    assert report.where(F.col("range_id").isNull()).count() == 1
    assert sorted(map(str, report.collect())) == sorted(map(str, again))
    loaded = _texts(_documents_with_a_range(spark, sf_small))
    assert _texts(ranged_target.read().collect()) == _texts(before) + loaded + loaded


def test_snapshot_restore_round_trip(spark, sf_small, target, scratch):
    before = _rows(target.read(), TARGET_SCHEMA.names)

    def bad_load():
        target.append(map_documents(spark, sf_small))

    restored = jobs.snapshot_restore_target(spark, target, scratch, bad_load)
    assert _rows(restored, TARGET_SCHEMA.names) == before


def test_reload_that_fails_while_writing_leaves_the_target_as_it_was(spark, sf_small, target, scratch, monkeypatch):
    before = _rows(target.read(), TARGET_SCHEMA.names)
    real = jobs.map_rate_pushes

    def failing(docs, **kwargs):
        broken = F.when(F.col("source_key") % 50 == 7, F.raise_error(F.lit("disk full"))).otherwise(F.col("hotel_id"))
        return real(docs, **kwargs).withColumn("hotel_id", broken.cast("string"))

    monkeypatch.setattr(jobs, "map_rate_pushes", failing)
    with pytest.raises(Exception, match="disk full"):
        jobs.snapshot_then_reload(spark, sf_small, target, scratch)
    assert _rows(target.read(), TARGET_SCHEMA.names) == before


def test_a_replaced_table_can_be_reopened_and_keeps_its_last_contents_readable(spark, scratch):
    schema = StructType.fromDDL("id long, v string")
    table = ParquetTable(spark, os.path.join(scratch, "t"), schema)
    assert table.read().count() == 0 and table.max_key() == 0
    table.append_exact(spark.createDataFrame([(1, "a"), (2, "b")], schema))
    for _ in range(11):
        before = table.read()
        table.overwrite(before.withColumn("v", F.concat("v", F.lit("!"))), keep_keys=True)
    assert sorted(map(tuple, before.collect())) == [(1, "a" + "!" * 10), (2, "b" + "!" * 10)]
    again = ParquetTable(spark, table.path, schema)
    assert sorted(map(tuple, again.read().collect())) == [(1, "a" + "!" * 11), (2, "b" + "!" * 11)]


def test_trial_sample_is_about_one_percent_of_keys_and_stable(spark, sf_mid, scratch):
    from docshift.operators.mapping import key_sample_predicate

    keys = spark.range(200_000).withColumnRenamed("id", "k")
    share = keys.where(key_sample_predicate(F.col("k"), 0.01)).count() / 200_000
    assert 0.007 <= share <= 0.013
    target = ParquetTable(spark, os.path.join(scratch, "t"), TARGET_SCHEMA)
    target.append_exact(read_target(spark, sf_mid))
    trial = ParquetTable(spark, os.path.join(scratch, "trial"), TARGET_SCHEMA)
    result = jobs.trial_load_sample(spark, sf_mid, target, trial).collect()
    assert result and all(r.sample_rows >= 1 for r in result)
    docs = spark.read.parquet(os.path.join(sf_mid, "rate_push_docs.parquet"))
    chosen = docs.where(key_sample_predicate(F.col("_id.k"), 0.01)).select("_id.k").distinct().count()
    assert len(result) == chosen


def test_positions_match_a_local_sort(spark):
    df = spark.createDataFrame([(i % 7 if i % 11 else None, (i * 37) % 101, i) for i in range(500)], "h int, d int, id long")
    order = [F.col("h").asc_nulls_last(), F.col("d").asc_nulls_last(), F.col("id").asc()]
    got = [(r.row_pos, r.id) for r in with_positions(df, order, "row_pos", parts=6).collect()]
    rows = sorted(df.collect(), key=lambda r: (r.h is None, r.h if r.h is not None else 0, r.d, r.id))
    assert sorted(got) == [(i + 1, r.id) for i, r in enumerate(rows)]


def test_latest_per_key_picks_greatest_order(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "b"), (1, 2, "c"), (2, 5, "d"), (None, 9, "e")], "k long, t int, v string")
    got = {r.k: r.v for r in loads.latest_per_key(df, "k", [F.col("t")]).collect()}
    assert got == {1: "b", 2: "d"}


RELOAD_CONTRACT = [
    (1, "id", "bigint", "bigint", None, False, None, True),
    (2, "hotel_id", "varchar", "string", 4, False, None, False),
    (3, "rate_codes", "varchar[]", "array<string>", 3, True, None, False),
    (4, "source_key", "bigint", "bigint", None, True, None, False),
]


def test_reloadable_rows_load_fixed_rows_once_and_keep_the_rest(spark):
    cols = ["source_key", "hotel_id", "rate_codes"]
    schema = "source_key long, hotel_id string, rate_codes array<string>"
    contract = spark.createDataFrame(RELOAD_CONTRACT, CONTRACT_SCHEMA)
    # Key 1 loaded one row and had one quarantined; key 2 is still too long; key 3 now passes twice; key 4 was
    # never quarantined; key 5 has no document any more; the quarantine repeats key 1 and holds a NULL key.
    quarantine = spark.createDataFrame([(1,), (1,), (2,), (3,), (5,), (None,)], "source_key long")
    existing = spark.createDataFrame([(1, "h1", ["A"]), (4, "h4", ["B"])], schema)
    current = spark.createDataFrame(
        [
            (1, "h1", ["A"]),
            (1, "h1b", ["A", "C"]),
            (2, "hotel2", ["A"]),
            (2, "h2", ["LONG"]),
            (3, "h3", None),
            (3, "h3", None),
            (4, "h4", ["B"]),
            (4, "h4b", ["D"]),
            (None, "h0", ["A"]),
        ],
        schema,
    )
    fresh, still = loads.reloadable_rows(current, quarantine, existing, contract, "source_key", cols)

    keys = {r.source_key for r in quarantine.collect() if r.source_key is not None}

    def breaks(r):
        return r.hotel_id is None or len(r.hotel_id) > 4 or any(len(c) > 3 for c in (r.rate_codes or []))

    want_fresh = Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in current.collect() if r.source_key in keys and not breaks(r)
    ) - _rows(existing, cols)
    assert _rows(fresh, cols) == want_fresh == Counter({(1, "h1b", ("A", "C")): 1, (3, "h3", None): 2})
    assert {(r.source_key, r.hotel_id, tuple(r.reasons)) for r in still.collect()} == {
        (2, "hotel2", ("hotel_id:too_long",)),
        (2, "h2", ("rate_codes:too_long",)),
    }


def _place(instant, ranges):
    return [r.range_id for r in ranges if r.range_start <= instant < r.range_end]


def test_balanced_ranges_cover_every_instant_once_and_split_evenly(spark):
    start = dt.datetime(2024, 1, 1)
    spread = [(start + dt.timedelta(hours=7 * i),) for i in range(1000)]
    hot = [(start + dt.timedelta(days=100),)] * 500
    df = spark.createDataFrame(spread + hot + [(None,)] * 20, "t timestamp")
    ranges = sorted(loads.balanced_ranges(df, F.col("t"), 10).collect(), key=lambda r: r.range_id)
    assert 1 <= len(ranges) <= 10
    assert [r.range_id for r in ranges] == list(range(1, len(ranges) + 1))
    assert all(a.range_end == b.range_start for a, b in zip(ranges, ranges[1:]))
    instants = [r.t for r in df.collect() if r.t is not None]
    placed = Counter()
    for t in instants:
        hits = _place(t, ranges)
        assert len(hits) == 1
        placed[hits[0]] += 1
    # The quantiles that fall on the hot instant collapse into one boundary, so the range holding it and the one
    # ending at it are uneven; every other range holds about a tenth of the rows.
    touching = {r.range_id for r in ranges if r.range_start <= hot[0][0] <= r.range_end}
    assert len(touching) <= 2
    for rid, n in placed.items():
        if rid not in touching:
            assert abs(n - len(instants) / 10) <= len(instants) / 10 * 0.2 + 5, (rid, n)


def test_balanced_ranges_of_only_nulls_or_one_piece(spark):
    nulls = spark.createDataFrame([(None,), (None,)], "t timestamp")
    assert loads.balanced_ranges(nulls, F.col("t"), 5).count() == 0
    some = spark.createDataFrame([("2024-01-01 00:00:00",), ("2024-03-01 12:00:00",)], "s string").select(F.col("s").cast("timestamp").alias("t"))
    (only,) = loads.balanced_ranges(some, F.col("t"), 1).collect()
    assert only.range_start == min(r.t for r in some.collect())
    assert only.range_end > max(r.t for r in some.collect())


def test_planned_ranges_count_every_document_and_drive_a_ranged_load(spark, sf_small, target):
    planned = plan_load_ranges(spark, sf_small, pieces=8)
    rows = planned.collect()
    ranges = sorted((r for r in rows if r.range_id is not None), key=lambda r: r.range_id)
    docs = spark.read.parquet(os.path.join(sf_small, "rate_push_docs.parquet")).select("_id.a").collect()
    want = Counter(_place(d.a, ranges)[0] if d.a is not None else None for d in docs)
    assert {r.range_id: r.documents for r in rows} == {k: want.get(k, 0) for k in [r.range_id for r in rows]}
    assert sum(r.documents for r in rows) == len(docs)
    report = jobs.migrate_in_date_ranges(spark, sf_small, target, ranges=planned.where(F.col("range_id").isNotNull()))
    assert {r.range_id: r.rows_loaded for r in report.collect()} == {r.range_id: r.documents for r in rows}


def test_rows_between_many_ranges_are_kept_without_a_range(spark):
    ranges = spark.range(12_000).selectExpr(
        "cast(id as int) as range_id",
        "timestamp_seconds(id * 86400) as range_start",
        "timestamp_seconds(id * 86400 + 43200) as range_end",
    )
    rows = spark.range(24_000).selectExpr("id", "timestamp_seconds(id * 43200) as at")
    found = loads.assign_ranges(rows, F.col("at"), ranges)
    assert found.count() == 24_000
    assert found.where("range_id is null and id % 2 = 1 or range_id = id / 2 and id % 2 = 0").count() == 24_000

"""Jobs keep to plans that suit large tables: cheap comparisons, no gathered rows, inputs read once."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from docshift.plans import consistency, jobs
from docshift.plans.common import read_documents, read_target
from docshift.plans.rate_push import CONTRACT_SCHEMA, STORED_DOCUMENT_SCHEMA, TARGET_SCHEMA, map_rate_pushes
from docshift.sources.tables import ParquetTable
from docshift.streaming import streams

NOON = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)


def _document(key, rate, tid="T1", hotel="ho7", arrived=NOON):
    branch = (tid, "web", "STD", ((rate, "EUR"),), [("BAR",)])
    return ((key, NOON), (hotel, NOON, [((branch, None),)]), arrived)


@pytest.fixture()
def folder(spark, scratch):
    """One push of four documents: one loaded with its key, two without a key (rates 0.0 and NaN), one missing."""
    documents = [_document(1, 10.0), _document(2, -0.0), _document(3, float("nan")), _document(4, 40.0)]
    docs = spark.createDataFrame(documents, STORED_DOCUMENT_SCHEMA)
    docs.write.parquet(os.path.join(scratch, "rate_push_docs.parquet"))
    rows = [r.asDict() for r in map_rate_pushes(docs).orderBy("source_key").collect()[:3]]
    rows[1] |= {"source_key": None, "new_published_rate": 0.0}
    rows[2] |= {"source_key": None}
    target = [tuple((r | {"id": i})[c] for c in TARGET_SCHEMA.names) for i, r in enumerate(rows, 1)]
    spark.createDataFrame(target, TARGET_SCHEMA).write.parquet(os.path.join(scratch, "rate_changes.parquet"))
    limit = [(1, "rate_push_transaction_id", "varchar", "string", 2, True, None, False)]
    spark.createDataFrame(limit, CONTRACT_SCHEMA).write.parquet(os.path.join(scratch, "table_contract.parquet"))
    return scratch


@pytest.fixture()
def no_broadcasts(spark):
    """Join as Spark does when neither side is small."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _plan(df):
    return df._jdf.queryExecution().toString()


def _compares_hashes_first(df):
    joins = [line for line in _plan(df).splitlines() if "SortMergeJoin [" in line and "_row#" in line]
    return bool(joins) and all("SortMergeJoin [_hash#" in line for line in joins)


def test_partial_pushes_compare_whole_rows_by_hash_first(spark, folder, no_broadcasts):
    found = consistency.partially_loaded_pushes(spark, folder)
    assert [tuple(r) for r in found.collect()] == [("T1", 4, 3, [4])]
    assert _compares_hashes_first(found)


class WatchedTable(ParquetTable):
    """A table that notes how the rows replacing its contents are computed."""

    def overwrite(self, rows, keep_keys=False):
        self.plan = _plan(rows)
        super().overwrite(rows, keep_keys)


def test_few_codes_leave_the_rows_of_a_large_target_in_place(spark, scratch):
    target = WatchedTable(spark, os.path.join(scratch, "t"), TARGET_SCHEMA)
    target.append(spark.range(20_000).selectExpr("uuid() rate_push_transaction_id", "if(id % 3 = 0, 'web ', 'WEB') target_id", "'STD' room_type_id"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16384")
    try:
        rows = jobs.harmonise_target_codes(spark, target).groupBy("target_id", "room_type_id", "hotel_currency_code").count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [tuple(r) for r in rows] == [("WEB", "STD", None, 20_000)]
    assert "BroadcastHashJoin" in target.plan and "SortMergeJoin" not in target.plan


def test_source_keys_are_found_by_hash_first(spark, folder, no_broadcasts):
    found = jobs.source_key_candidates(map_rate_pushes(read_documents(spark, folder)), read_target(spark, folder).where("source_key is null"))
    assert sorted(map(tuple, found.collect())) == [(2, 1, 2), (3, 1, 3)]
    assert _compares_hashes_first(found)


def test_altered_rows_are_found_by_hash_first(spark, folder, no_broadcasts):
    found = consistency.altered_target_rows(spark, folder)
    assert found.collect() == []
    assert _compares_hashes_first(found)


def test_no_task_computes_all_partitions_of_the_day_counts(spark, folder):
    days = WatchedTable(spark, os.path.join(folder, "days"), streams.DAY_COUNTS_SCHEMA, key=None)
    streams.stream_load_progress(spark, os.path.join(folder, "rate_push_docs.parquet*"), days, os.path.join(folder, "checkpoint"))
    assert [tuple(r)[:3] for r in days.read().collect()] == [(NOON.date(), 4, False)]
    assert "Coalesce" not in days.plan
    assert len(days.read().inputFiles()) == 1


def test_missing_documents_compare_whole_rows_by_hash_first(spark, folder, no_broadcasts):
    found = consistency.explain_missing_documents(spark, folder)
    assert [(r.source_key, r.cause) for r in found.collect()] == [(4, "lost")]
    assert _compares_hashes_first(found)


def test_a_reload_reads_the_documents_once(spark, folder):
    quarantine = os.path.join(folder, "quarantine")
    spark.createDataFrame([(4, ["made up"])], "source_key long, reasons array<string>").write.parquet(quarantine)
    target = ParquetTable(spark, os.path.join(folder, "t"), TARGET_SCHEMA)
    target.append_exact(read_target(spark, folder))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = read_documents(spark, folder)
    report = jobs.reload_quarantined(spark, folder, target, quarantine, os.path.join(folder, "work"), docs.mapInArrow(counted, docs.schema))
    assert [tuple(r) for r in report.collect()] == [(4, 1, 1, 0, [])]
    assert read.value == 4

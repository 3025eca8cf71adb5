"""Streaming jobs across stops and restarts equal their batch counterparts."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docshift.plans.rate_push import KEYED_COLUMNS, STORED_DOCUMENT_SCHEMA, TARGET_SCHEMA, map_rate_pushes
from docshift.plans.common import read_target
from docshift.plans.jobs import parse_json_export
from docshift.operators import loads
from docshift.sources.tables import ParquetTable
from docshift.streaming import streams


def _rows(df, cols):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in cols)) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def parts(spark, sf_small, tmp_path_factory):
    """Three files of documents in arrival order; keys with k % 200 == 7 are delivered again in the next file."""
    base = str(tmp_path_factory.mktemp("stream-parts"))
    docs = spark.read.schema(STORED_DOCUMENT_SCHEMA).parquet(os.path.join(sf_small, "rate_push_docs.parquet"))
    times = sorted(r[0] for r in docs.select("arrived_at").collect())
    cut1, cut2 = times[len(times) // 3], times[2 * len(times) // 3]
    pieces = [
        docs.where(F.col("arrived_at") < cut1),
        docs.where((F.col("arrived_at") >= cut1) & (F.col("arrived_at") < cut2)),
        docs.where(F.col("arrived_at") >= cut2),
    ]
    paths = []
    for i, piece in enumerate(pieces):
        extra = pieces[i - 1].where(F.col("_id.k") % 200 == 7) if i > 0 else piece.limit(0)
        path = os.path.join(base, f"part{i}")
        piece.unionByName(extra).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(parts, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(parts[:upto]):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                dst = os.path.join(folder, f"p{i}-{name}")
                if not os.path.exists(dst):
                    shutil.copy(os.path.join(p, name), dst)


def _all_docs(spark, parts):
    return spark.read.schema(STORED_DOCUMENT_SCHEMA).parquet(*parts)


def test_stream_map_across_restart_equals_batch(spark, parts, scratch):
    src, sink, ckpt = (os.path.join(scratch, n) for n in ("src", "sink", "ckpt"))
    _feed(parts, src, 1)
    streams.stream_map_documents(spark, src, sink, ckpt, max_files_per_trigger=1)
    _feed(parts, src, 3)
    streams.stream_map_documents(spark, src, sink, ckpt, max_files_per_trigger=1)
    streams.stream_map_documents(spark, src, sink, ckpt, max_files_per_trigger=1)
    got = spark.read.parquet(sink)
    assert _rows(got, KEYED_COLUMNS) == _rows(map_rate_pushes(_all_docs(spark, parts)), KEYED_COLUMNS)


def test_stream_dedup_keeps_earliest_and_drops_close_copies(spark, parts, scratch):
    src, sink, ckpt = (os.path.join(scratch, n) for n in ("src", "sink", "ckpt"))
    for upto in (1, 2, 3):
        _feed(parts, src, upto)
        streams.stream_dedup_documents(spark, src, sink, ckpt)
    kept = [(r.source_key, r.arrived_at) for r in spark.read.parquet(sink).collect()]
    docs = [(r.k, r.arrived_at) for r in _all_docs(spark, parts).select("_id.k", "arrived_at").collect()]
    assert Counter(kept) <= Counter(docs)
    earliest: dict = {}
    for k, t in docs:
        earliest[k] = min(t, earliest.get(k, t))
    by_key: dict = {}
    for k, t in kept:
        by_key.setdefault(k, []).append(t)
    hour = dt.timedelta(hours=1)
    for k, t0 in earliest.items():
        assert t0 in by_key.get(k, []), k
        ts = sorted(by_key[k])
        assert all(b - a > hour for a, b in zip(ts, ts[1:])), k
    redelivered = Counter(k for k, _ in docs)
    assert any(n > 1 for n in redelivered.values()) and len(kept) < len(docs)


@pytest.mark.parametrize("buckets", [0, 8])
def test_stream_upsert_equals_batch_merge(spark, parts, scratch, sf_small, buckets):
    src, ckpt = os.path.join(scratch, "src"), os.path.join(scratch, "ckpt")
    layout = {"bucket_by": "source_key", "buckets": buckets} if buckets else {}
    target = ParquetTable(spark, os.path.join(scratch, "t"), TARGET_SCHEMA, **layout)
    # Some rows already in the target claim a later modification than any document: the stream must still replace them.
    future = F.when(F.col("source_key") % 3 == 0, F.lit(dt.datetime(2099, 1, 1))).otherwise(F.col("modified_timestamp"))
    target.append_exact(read_target(spark, sf_small).withColumn("modified_timestamp", future))
    before = {r.source_key: r.id for r in target.read().where(F.col("source_key").isNotNull()).groupBy("source_key").agg(F.min("id").alias("id")).collect()}
    keyless = sorted(r.id for r in target.read().where(F.col("source_key").isNull()).collect())
    _feed(parts, src, 1)
    streams.stream_upsert_target(spark, src, target, ckpt, max_files_per_trigger=1)
    _feed(parts, src, 3)
    streams.stream_upsert_target(spark, src, target, ckpt, max_files_per_trigger=1)
    table = target.read().where(F.col("source_key").isNotNull())
    mapped = map_rate_pushes(_all_docs(spark, parts), keep=("arrived_at",))
    latest = loads.latest_per_key(mapped, "source_key", [F.col("modified_timestamp"), F.col("arrived_at")])
    assert _rows(table, KEYED_COLUMNS) == _rows(latest, KEYED_COLUMNS)
    ids = {r.source_key: r.id for r in table.collect()}
    assert all(ids[k] == i for k, i in before.items())
    assert sorted(r.id for r in target.read().where(F.col("source_key").isNull()).collect()) == keyless


def _fail_once(monkeypatch, table_path):
    """Make the next write to the table at ``table_path`` fail in a task, after other tasks have written their files."""
    real, state = ParquetTable._write, {"armed": True}

    def write(self, rows, *args, **kwargs):
        if state["armed"] and self.path == table_path:
            state["armed"] = False
            column = rows.columns[0]
            failing = F.when(F.rand(1) < 0.2, F.raise_error(F.lit("disk full"))).otherwise(F.col(column))
            rows = rows.withColumn(column, failing.cast(rows.schema[column].dataType))
        return real(self, rows, *args, **kwargs)

    monkeypatch.setattr(ParquetTable, "_write", write)


@pytest.mark.parametrize("fail", [False, True])
def test_stream_progress_counts_every_arrival_day(spark, parts, scratch, monkeypatch, fail):
    src, ckpt = os.path.join(scratch, "src"), os.path.join(scratch, "ckpt")
    days = ParquetTable(spark, os.path.join(scratch, "days"), streams.DAY_COUNTS_SCHEMA, key=None)
    for upto in (1, 2, 3):
        _feed(parts, src, upto)
        if fail and upto == 2:
            _fail_once(monkeypatch, days.path)
            with pytest.raises(Exception, match="disk full"):
                streams.stream_load_progress(spark, src, days, ckpt, delay_days=3650)
            assert days.read().count() > 1
        streams.stream_load_progress(spark, src, days, ckpt, delay_days=3650)
    got = {r.arrival_day: r.rows for r in days.read().collect()}
    docs = _all_docs(spark, parts).select("arrived_at").collect()
    assert got == Counter(r.arrived_at.date() for r in docs)


@pytest.mark.parametrize("buckets", [0, 8])
@pytest.mark.parametrize("fails", ["target", "keys"])
def test_upsert_after_a_failed_write_gives_the_same_table(spark, parts, scratch, monkeypatch, buckets, fails):
    layout = {"bucket_by": "source_key", "buckets": buckets} if buckets else {}
    src = os.path.join(scratch, "src")
    tables = {}
    for run in ("smooth", "broken"):
        tables[run] = ParquetTable(spark, os.path.join(scratch, run), TARGET_SCHEMA, **layout)
    for upto in (1, 3):
        _feed(parts, src, upto)
        for run, table in tables.items():
            ckpt, keys = os.path.join(scratch, f"{run}-ckpt"), os.path.join(scratch, f"{run}-keys")
            if run == "broken" and upto == 3:
                _fail_once(monkeypatch, table.path if fails == "target" else keys)
                with pytest.raises(Exception, match="disk full"):
                    streams.stream_upsert_target(spark, src, table, ckpt, merged_keys=keys)
            streams.stream_upsert_target(spark, src, table, ckpt, merged_keys=keys)
    want = _rows(tables["smooth"].read(), KEYED_COLUMNS)
    assert want and _rows(tables["broken"].read(), KEYED_COLUMNS) == want


def test_stream_json_lines_equals_batch_parse(spark, sf_small, scratch):
    src = os.path.join(scratch, "src")
    lines = spark.read.parquet(os.path.join(sf_small, "rate_push_json.parquet"))
    halves = []
    for name, rest in (("a", 0), ("b", 1)):
        path = os.path.join(scratch, name)
        lines.where(F.col("line_no") % 2 == rest).coalesce(1).write.parquet(path)
        halves.append(path)
    sink, quarantine, ckpt = (os.path.join(scratch, n) for n in ("sink", "q", "ckpt"))
    _feed(halves, src, 1)
    streams.stream_json_lines(spark, src, sink, quarantine, ckpt)
    _feed(halves, src, 2)
    streams.stream_json_lines(spark, src, sink, quarantine, ckpt)
    mapped, bad = parse_json_export(lines)
    assert _rows(spark.read.parquet(sink), ["line_no"] + KEYED_COLUMNS) == _rows(mapped, ["line_no"] + KEYED_COLUMNS)
    assert _rows(spark.read.parquet(quarantine), ["line_no"]) == _rows(bad, ["line_no"])


def test_stream_dedup_keeps_the_earliest_copy_even_when_it_comes_later_in_a_batch(spark, scratch):
    t0 = dt.datetime(2024, 5, 1, 12, 0)
    rows = [
        ((1, None), None, t0 + dt.timedelta(minutes=20)),
        ((1, None), None, t0),
        ((1, None), None, t0 + dt.timedelta(minutes=50)),
        ((2, None), None, t0 + dt.timedelta(minutes=5)),
        ((None, None), None, t0),
        ((None, None), None, t0),
    ]
    src, sink, ckpt = (os.path.join(scratch, n) for n in ("src", "sink", "ckpt"))
    spark.createDataFrame(rows, STORED_DOCUMENT_SCHEMA).coalesce(1).write.parquet(src)
    streams.stream_dedup_documents(spark, src, sink, ckpt)
    later = [((1, None), None, t0 + dt.timedelta(minutes=40)), ((1, None), None, t0 + dt.timedelta(hours=3))]
    spark.createDataFrame(later, STORED_DOCUMENT_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    streams.stream_dedup_documents(spark, src, sink, ckpt)
    kept = sorted((r.source_key if r.source_key is not None else -1, r.arrived_at) for r in spark.read.parquet(sink).collect())
    required = [(-1, t0), (-1, t0), (1, t0), (2, t0 + dt.timedelta(minutes=5))]
    optional = (1, t0 + dt.timedelta(hours=3))
    assert kept in (required, sorted(required + [optional]))


def test_stream_dedup_with_batches_out_of_order(spark, scratch):
    day = dt.datetime(2024, 5, 1)
    src, sink, ckpt = (os.path.join(scratch, n) for n in ("src", "sink", "ckpt"))
    for minutes in (100, 45, 50, 165, 45):
        spark.createDataFrame([((1, None), None, day + dt.timedelta(minutes=minutes))], STORED_DOCUMENT_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(src)
        streams.stream_dedup_documents(spark, src, sink, ckpt)
    kept = sorted((r.arrived_at - day).total_seconds() / 60 for r in spark.read.parquet(sink).collect())
    # 01:40 was written before the earlier 00:45 came; 00:50, the copy of 00:45 and nothing else lie within an hour after a kept row.
    assert kept == [45, 100, 165]


def test_a_final_day_never_changes(spark, scratch):
    src, ckpt = os.path.join(scratch, "src"), os.path.join(scratch, "ckpt")
    days = ParquetTable(spark, os.path.join(scratch, "days"), streams.DAY_COUNTS_SCHEMA, key=None)
    seen = []
    for arrivals in (["2024-05-01 10:00", "2024-05-03 01:00"], ["2024-05-01 11:00", "2024-05-02 09:00"], ["2024-05-04 00:00"]):
        rows = [((i, None), None, dt.datetime.fromisoformat(t)) for i, t in enumerate(arrivals)]
        spark.createDataFrame(rows, STORED_DOCUMENT_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        streams.stream_load_progress(spark, src, days, ckpt, delay_days=1)
        seen.append({r.arrival_day.day: (r.rows, r.is_final) for r in days.read().collect()})
    assert seen[0] == {1: (1, True), 3: (1, False)}
    assert seen[1] == {1: (1, True), 2: (1, False), 3: (1, False)}
    assert seen[2] == {1: (1, True), 2: (1, True), 3: (1, False), 4: (1, False)}

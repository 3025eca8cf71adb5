"""Text conversion, validated publishing, ranged reads and explanations of missing documents."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from docshift.operators import reconcile
from docshift.operators.contracts import convert_text_rows, split_violations
from docshift.plans import consistency, jobs
from docshift.plans.common import read_contract, read_documents, read_target
from docshift.plans.rate_push import CONTRACT_SCHEMA, CURRENT_RATES_SCHEMA, MAPPED_COLUMNS, TARGET_SCHEMA, map_rate_pushes
from docshift.sources.tables import ParquetTable
from tests.oracle import assert_matches, reference_sql

CONTRACT = [
    (1, "id", "bigint", "bigint", None, False, "generated", True),
    (2, "hotel", "varchar", "string", 4, False, None, False),
    (3, "day", "date", "date", None, True, None, False),
    (4, "at", "timestamp", "timestamp", None, True, None, False),
    (5, "rate", "double", "double", None, False, "0.0", False),
    (6, "codes", "varchar[]", "array<string>", 3, True, None, False),
]


def test_text_rows_convert_or_name_their_offending_columns(spark):
    # Export lines made up for the test.
    good, at = "2024-02-29", "2024-02-29 10:00:00"
    rows = [
        (1, " h1 ", f" {good} ", at, " 99.5 ", "{BAR, NR}"),
        (2, "", good, "2024-02-29T10:00:00+02:00", None, "{}"),
        (3, "hotel", "2024-02-30", "yesterday", "1,234.50", "{LONG}"),
        (4, None, None, None, "NaN", None),
        (5, "h  1 ", good, at, "1", "BAR"),
    ]
    lines = spark.createDataFrame(rows, "line int, hotel string, day string, at string, rate string, codes string")
    contract = spark.createDataFrame(CONTRACT, CONTRACT_SCHEMA)
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    try:
        found = convert_text_rows(lines, contract, keep=("line",)).withColumn("at", F.unix_seconds("at"))
        got = {r.line: r for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    noon = int(dt.datetime(2024, 2, 29, 10, tzinfo=dt.timezone.utc).timestamp())
    assert tuple(got[1])[1:] == (" h1 ", dt.date(2024, 2, 29), noon, 99.5, ["BAR", " NR"], [])
    assert tuple(got[2])[1:] == ("", dt.date(2024, 2, 29), noon - 7200, 0.0, [], [])
    assert got[3].offending_columns == ["hotel", "day", "at", "rate", "codes"]
    assert got[4].offending_columns == ["hotel"]
    assert got[5].offending_columns == ["hotel", "codes"]


class LosingTable(ParquetTable):
    """A staging table that loses some of the rows written to it."""

    def overwrite(self, rows, keep_keys=False):
        super().overwrite(rows.where("source_key % 400 != 7"), keep_keys)


@pytest.mark.parametrize("kind", [ParquetTable, LosingTable])
def test_the_target_is_replaced_only_by_a_complete_staging_table(spark, sf_small, scratch, kind):
    target = ParquetTable(spark, os.path.join(scratch, "t"), TARGET_SCHEMA)
    target.append_exact(read_target(spark, sf_small))
    before = target.live_folder()
    staging = kind(spark, os.path.join(scratch, "staging"), TARGET_SCHEMA)
    report = jobs.publish_validated_migration(spark, sf_small, target, staging, scratch).collect()
    valid, bad = split_violations(map_rate_pushes(read_documents(spark, sf_small)), read_contract(spark, sf_small))
    assert sum(r.source_rows for r in report) == valid.count() + bad.count()
    assert sum(r.quarantined_rows for r in report) == bad.count()
    complete = kind is ParquetTable
    assert all(r.matches == (r.staged_rows == r.source_rows - r.quarantined_rows) for r in report)
    assert all(r.matches for r in report) == complete
    assert (target.live_folder() != before) == complete
    if complete:
        assert target.read().count() == valid.count()


def test_a_date_range_is_pushed_to_the_scan_and_may_be_empty(spark, sf_small, scratch):
    target = ParquetTable(spark, os.path.join(scratch, "t"), TARGET_SCHEMA)
    days = [dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc) for m in (1, 2, 3)]
    parts = [jobs.load_date_range(spark, sf_small, target, a, b).count() for a, b in zip(days, days[1:])]
    whole = ParquetTable(spark, os.path.join(scratch, "w"), TARGET_SCHEMA)
    assert jobs.load_date_range(spark, sf_small, whole, days[0], days[2]).count() == sum(parts) > 0
    assert jobs.load_date_range(spark, sf_small, whole, days[0], days[0]).count() == 0
    scan = jobs.documents_in_range(spark, sf_small, days[0], days[1])._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(_id.a" in scan and "LessThan(_id.a" in scan


def test_missing_documents_are_explained_like_a_row_by_row_check(spark, sf_small):
    def values(r):
        return tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in MAPPED_COLUMNS))

    held = read_target(spark, sf_small).collect()
    loaded = {r.source_key for r in held if r.source_key is not None}
    keyless = {values(r) for r in held if r.source_key is None}
    limits = {r.column_name: r for r in read_contract(spark, sf_small).collect() if not r.is_generated}

    def breaks(r):
        for name, c in limits.items():
            texts = r[name] if isinstance(r[name], list) else [r[name]]
            if (r[name] is None and not c.is_nullable) or (c.max_length and any(t and len(t) > c.max_length for t in texts)):
                return True
        return False

    by_key = defaultdict(list)
    for r in map_rate_pushes(read_documents(spark, sf_small), keep=("arrived_at",)).collect():
        by_key[r.source_key].append(r)
    first = {k: min(r.arrived_at for r in rows) for k, rows in by_key.items()}
    end = max(first[k] for k in loaded if k in first)
    want = {}
    for k, rows in by_key.items():
        if k is None or k in loaded or any(values(r) in keyless for r in rows):
            continue
        rejected = all(breaks(r) for r in rows if r.arrived_at <= end)
        want[k] = (first[k], "not_reached" if first[k] > end else "constraint" if rejected else "lost")
    got = {r.source_key: (r.first_arrived, r.cause) for r in consistency.explain_missing_documents(spark, sf_small).collect()}
    assert got == want and len(Counter(cause for _, cause in want.values())) == 3


def test_current_rates_are_the_latest_of_each_series(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    current = ParquetTable(spark, os.path.join(scratch, "current"), CURRENT_RATES_SCHEMA, key=None)
    assert_matches(jobs.build_current_rates(spark, folder, current), folder, reference_sql("build_current_rates"))


def test_codes_get_one_spelling_and_a_second_run_changes_nothing(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    target = ParquetTable(spark, os.path.join(scratch, "t"), TARGET_SCHEMA)
    target.append_exact(read_target(spark, folder))
    untouched = [c for c in TARGET_SCHEMA.names if c not in (*jobs.CODE_COLUMNS, "hotel_id")]
    before = sorted(map(str, target.read().select(untouched).collect()))
    assert_matches(jobs.harmonise_target_codes(spark, target), folder, reference_sql("harmonise_target_codes"))
    assert sorted(map(str, target.read().select(untouched).collect())) == before
    once = sorted(map(str, target.read().collect()))
    jobs.harmonise_target_codes(spark, target)
    assert sorted(map(str, target.read().collect())) == once


def test_altered_columns_are_judged_one_by_one(spark):
    huge, nan = 1e300, float("nan")
    known = [(1, "a", 10.0, ["x"]), (1, "b", 20.0, None), (2, None, huge, ["x", None]), (3, "c", nan, [])]
    rows = [
        (1, 1, "b", 10.004, ["x"]),  # every value is right in some version
        (2, 1, "c", 10.006, ["x"]),
        (3, 1, None, 19.996, []),
        (4, 2, None, huge, ["x", None]),
        (5, 2, "a", None, ["x"]),
        (6, 3, "c", nan, None),
        (7, 9, "unknown key", 1.0, None),
        (8, None, "no key", 1.0, None),
    ]
    source = spark.createDataFrame(known * 2, "k long, name string, rate double, codes array<string>")
    target = spark.createDataFrame(rows, "id long, k long, name string, rate double, codes array<string>")
    found = reconcile.altered_columns(source, target, "k", "id", ["name", "rate", "codes"]).collect()
    assert {r["id"]: r["altered_columns"] for r in found} == {
        2: ["name", "rate"],
        3: ["name", "codes"],
        5: ["name", "rate", "codes"],
        6: ["codes"],
    }

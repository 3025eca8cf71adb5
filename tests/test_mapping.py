"""The document-to-row mapping on hand-written documents covering every semantic trap, plus plan checks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from docshift.plans.rate_push import DOCUMENT_SCHEMA, MAPPED_COLUMNS, map_rate_pushes
from docshift.plans.source_queries import map_documents

# Hand-written documents: the first is a complete one, the others isolate one edge case each.
GOLDEN = [
    '{"_id":{"k":1,"a":"2025-03-02T19:05:41Z"},"v":{"h":"ho600318","a":"2025-02-11T06:20:07Z","ir":[{"v":{"sr":{"tid":"65d2c0a9f3b14e7788aa0c1d","ri":"harbour-stays","pid":"LOFT 2","ur":{"r":{"v":212.4,"c":"CHF"}},"ir":[{"rc":"EARLY"},{"rc":"HB7"}]}}}]}}',
    '{"_id":{"k":2,"a":"2024-01-16T08:00:00Z"},"v":{"h":"77","ir":[{"v":{"er":{"tid":"e2","ri":"web","pid":"TWIN","ur":{"r":{"v":90,"c":"EUR"}},"ir":[{"rc":"NR"}]}}}]}}',
    '{"_id":{"k":3,"a":"2024-01-17T08:00:00Z"},"v":{"h":"hoho7","ir":[{"v":{"sr":{"tid":"s3","ur":{"r":{"c":"USD"}}},"er":{"tid":"e3","pid":"KING","ur":{"r":{"v":12000,"c":"JPY"}}}}}]}}',
    '{"_id":{"k":4,"a":"2024-01-18T08:00:00Z"},"v":{"h":"HO8","ir":[{"v":{"er":{"tid":"e4","ir":[{"rc":"E"},{"rc":"A"}]}}},{"v":{"sr":{"tid":"s4","ur":{"r":{"v":5,"c":"GBP"}},"ir":[{"rc":"A"},{"rc":null}]}}}]}}',
    '{"_id":{"k":5,"a":"2024-01-31T23:30:00-05:00"},"v":{"h":"hotel","ir":[]}}',
    '{"_id":{"k":6,"a":"2024-02-01T00:00:00Z"},"v":{"h":"ho"}}',
    '{"_id":{"k":7,"a":"2024-02-02T08:00:00Z"},"v":{"h":"echo9","ir":[{"v":{}},{"v":{"sr":{"tid":"s7","ir":[{"rc":"X,Y"}]}}}]}}',
    '{"_id":{"k":8}}',
]

T = dt.datetime
D = dt.date
# k: (hotel_id, stay_date, transaction, modified, target, rate_codes, room, rate, currency)
EXPECTED = {
    1: ("600318", D(2025, 3, 2), "65d2c0a9f3b14e7788aa0c1d", T(2025, 2, 11, 6, 20, 7), "harbour-stays", ["EARLY", "HB7"], "LOFT 2", 212.4, "CHF"),
    2: ("77", D(2024, 1, 16), "e2", T(2024, 1, 16, 8, 0), "web", ["NR"], "TWIN", 90.0, "EUR"),
    3: ("ho7", D(2024, 1, 17), "s3", T(2024, 1, 17, 8, 0), None, [], "KING", 12000.0, "USD"),
    4: ("HO8", D(2024, 1, 18), "e4", T(2024, 1, 18, 8, 0), None, ["A", None, "E", "A"], None, None, None),
    5: ("tel", D(2024, 2, 1), None, T(2024, 2, 1, 4, 30), None, [], None, None, None),
    6: ("", D(2024, 2, 1), None, T(2024, 2, 1, 0, 0), None, [], None, None, None),
    7: ("echo9", D(2024, 2, 2), None, T(2024, 2, 2, 8, 0), None, ["X,Y"], None, None, None),
    8: (None, None, None, None, None, [], None, None, None),
}


@pytest.fixture()
def golden_docs(spark, scratch):
    path = os.path.join(scratch, "golden.jsonl")
    with open(path, "w") as f:
        f.write("\n".join(GOLDEN) + "\n")
    return spark.read.schema(DOCUMENT_SCHEMA).json(path)


def test_golden_documents_map_to_expected_rows(golden_docs):
    rows = {r["source_key"]: r for r in map_rate_pushes(golden_docs).collect()}
    assert set(rows) == set(EXPECTED)
    for k, (hotel, day, tid, modified, target, codes, room, rate, currency) in EXPECTED.items():
        r = rows[k]
        got = (r.hotel_id, r.stay_date, r.rate_push_transaction_id, r.modified_timestamp, r.target_id, r.rate_codes,
               r.room_type_id, r.new_published_rate, r.hotel_currency_code)
        assert got == (hotel, day, tid, modified, target, codes, room, rate, currency), k
        assert r.rate_sent_currency_code == r.hotel_currency_code
        assert (r.prev_published_rate, r.prev_published_rate_sent, r.new_published_rate_sent) == (0.0, 0.0, 0.0)
        assert (r.manually_published_by, r.rate_publish_reason, r.optimization_time, r.optimization_type) == (None,) * 4


def test_document_without_er_branch_still_maps(spark, scratch):
    path = os.path.join(scratch, "one.jsonl")
    with open(path, "w") as f:
        f.write(GOLDEN[0] + "\n")
    rows = map_rate_pushes(spark.read.schema(DOCUMENT_SCHEMA).json(path)).collect()
    assert len(rows) == 1 and rows[0].rate_codes == ["EARLY", "HB7"]


def test_stay_date_is_the_utc_day_whatever_the_session_zone(spark, golden_docs):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        days = {r.source_key: r.stay_date for r in map_rate_pushes(golden_docs).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert days[1] == D(2025, 3, 2) and days[5] == D(2024, 2, 1)


def test_mapping_keeps_row_count_and_never_returns_null_codes(spark, sf_mid):
    mapped = map_documents(spark, sf_mid)
    docs = spark.read.parquet(os.path.join(sf_mid, "rate_push_docs.parquet"))
    assert mapped.count() == docs.count()
    assert mapped.where(F.col("rate_codes").isNull()).count() == 0
    assert mapped.columns == MAPPED_COLUMNS + ["source_key"]


def test_mapping_plan_is_one_scan_without_exchange_or_python(spark, sf_mid):
    plan = map_documents(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("FileScan") == 1


def test_first_field_reads_only_needed_leaves(spark, sf_mid):
    from docshift.plans.source_queries import branch_presence, source_currency_counts

    plan = source_currency_counts(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<v:struct<ir:array<struct<v:struct<sr:struct<ur:struct<r:struct<c:string>>>>>>>>" in plan
    plan = branch_presence(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    assert "h:string" not in plan

"""Contract checks: type audit of a text export and NOT NULL / length violations with reasons."""

from __future__ import annotations

from docshift.functions.columns import object_id_date
from docshift.operators.contracts import check_types, length_violation_counts, split_violations
from docshift.plans.rate_push import CONTRACT_SCHEMA

CONTRACT = [
    (1, "id", "serial", "bigint", None, False, "generated", True),
    (2, "hotel_id", "varchar", "string", 50, True, None, False),
    (3, "stay_date", "date", "date", None, True, None, False),
    (4, "modified_timestamp", "timestamp", "timestamp", None, True, None, False),
    (5, "rate_codes", "varchar[]", "array<string>", 5, True, None, False),
    (6, "prev_published_rate", "double precision", "double", None, False, "0.0", False),
    (7, "hotel_currency_code", "varchar", "string", 10, True, None, False),
    (8, "source_key", "bigint", "bigint", None, True, None, False),
]


def contract(spark):
    return spark.createDataFrame(CONTRACT, CONTRACT_SCHEMA)


def test_check_types_reports_missing_extra_and_bad_values(spark):
    export = spark.createDataFrame(
        [
            (1, "h1", "2024-02-29", "2024-01-15 10:30:00", "{BAR,FLEX}", "1,234.50", "USD", "x"),
            (2, "h" * 51, "2024-02-30", "2024-13-01T00:00:00", "{TOOLONG}", "n/a", "UNKNOWN-CURRENCY", None),
            (3, None, "15/01/2024", "2024-01-15T10:30:00+05:00", "{}", " 99.5 ", "EUR", None),
            (4, "h4", " 2024-01-01 ", "yesterday", "BAR", "NaN", "", None),
            (5, "h5", "", "2024-01-15T10:30:00.123Z", None, "-1e3", None, None),
        ],
        "line_no long, hotel_id string, stay_date string, modified_timestamp string, rate_codes string, "
        "prev_published_rate string, hotel_currency_code string, legacy_channel string",
    )
    got = {r.column_name: (r.status, r.bad_values) for r in check_types(export, contract(spark), ignore=("line_no",)).collect()}
    assert got == {
        "hotel_id": ("bad_values", 1),
        "stay_date": ("bad_values", 3),
        "modified_timestamp": ("bad_values", 2),
        "rate_codes": ("bad_values", 2),
        "prev_published_rate": ("bad_values", 2),
        "hotel_currency_code": ("bad_values", 1),
        "source_key": ("missing", None),
        "legacy_channel": ("extra", None),
    }


def test_split_violations_gives_sorted_reasons_and_no_row_twice(spark):
    rows = spark.createDataFrame(
        [
            (1, "h" * 50, None, 1.0, "USD"),
            (2, "h" * 51, None, None, "CURRENCY-11"),
            (3, "", None, None, ""),
            (4, "ok", ["ABCDEF"], 2.0, None),
        ],
        "line_no long, hotel_id string, rate_codes array<string>, prev_published_rate double, hotel_currency_code string",
    )
    valid, violating = split_violations(rows, contract(spark))
    reasons = {r.line_no: r.reasons for r in violating.collect()}
    assert reasons == {
        2: ["hotel_currency_code:too_long", "hotel_id:too_long", "prev_published_rate:null"],
        3: ["prev_published_rate:null"],
        4: ["rate_codes:too_long"],
    }
    assert [r.line_no for r in valid.collect()] == [1]
    skipped = split_violations(rows, contract(spark), skip=("rate_codes",))[1]
    assert 4 not in {r.line_no for r in skipped.collect()}


def test_length_violation_counts_per_limited_column(spark):
    rows = spark.createDataFrame(
        [("h" * 51, ["A", "LONGER"], "USD"), ("ok", [], "é" * 10), ("ok", None, None)],
        "hotel_id string, rate_codes array<string>, hotel_currency_code string",
    )
    got = {r.column_name: (r.max_length, r.too_long) for r in length_violation_counts(rows, contract(spark)).collect()}
    assert got == {"hotel_id": (50, 1), "rate_codes": (5, 1), "hotel_currency_code": (10, 0)}


def test_a_line_break_after_a_value_makes_it_unconvertible(spark):
    export = spark.createDataFrame([("2024-01-01\n", "1.5\n"), ("2024-01-01", "1.5")], "stay_date string, prev_published_rate string")
    found = {r["column_name"]: r["bad_values"] for r in check_types(export, contract(spark)).collect()}
    assert (found["stay_date"], found["prev_published_rate"]) == (1, 1)
    text = spark.createDataFrame([("5f5e1000" + "a" * 16 + "\n",), ("5f5e1000" + "a" * 16,)], "t string")
    assert [r[0] is None for r in text.select(object_id_date("t")).collect()] == [True, False]

"""Profiles: key paths of JSON text against a declared schema (the walk and the distributed count), and key skew."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from docshift.functions.json_paths import json_key_paths
from docshift.operators import profile
from docshift.operators.profile import schema_paths, undeclared_paths

DECLARED = StructType(
    [
        StructField("a", LongType()),
        StructField("items", ArrayType(StructType([StructField("code", StringType())]))),
    ]
)


def test_schema_and_json_paths_share_one_notation():
    assert [p for p, _, _ in schema_paths(DECLARED)] == ["a", "items", "items[].code"]
    assert json_key_paths({"a": 1, "items": [{"code": "x"}, {"code": "y", "extra": {"deep": [1]}}]}) == {
        "a",
        "items",
        "items[].code",
        "items[].extra",
        "items[].extra.deep",
    }


def test_dollar_objects_are_values_and_nested_arrays_stack_brackets():
    assert json_key_paths({"t": {"$date": 5}, "n": {"$numberDecimal": "1.5", "$x": 1}}) == {"t", "n"}
    assert json_key_paths({"m": {"$date": 1, "plain": {"q": 1}}}) == {"m", "m.$date", "m.plain", "m.plain.q"}
    assert json_key_paths({"grid": [[{"c": 1}], [], 3]}) == {"grid", "grid[][].c"}
    assert json_key_paths({"e": {}, "nil": None}) == {"e", "nil"}
    assert json_key_paths({}) == set()


def test_undeclared_paths_counts_object_lines_once_each(spark):
    lines = [
        (1, '{"a": 1, "src": "x", "items": [{"code": "c", "ot": 1}, {"code": "d", "ot": 2}]}'),
        (2, '{"a": 1, "src": "x", "items": [{"code": "c", "ot": 1}, {"code": "d", "ot": 2}]}'),
        (3, '{"a": {"$date": 0}, "items": [], "mb": {"who": null}}'),
        (4, '{"a": 1, "src": '),
        (5, ""),
        (6, "null"),
        (7, '[{"src": 1}]'),
        (8, None),
        (9, '{"a": 1, "items": {"code": "not an array element"}}'),
    ]
    df = spark.createDataFrame(lines, "line_no long, body string").repartition(3)
    got = {r.path: r.lines for r in undeclared_paths(df, "body", DECLARED).collect()}
    assert got == {"src": 2, "items[].ot": 2, "mb": 1, "mb.who": 1, "items.code": 1}


def test_key_skew_finds_the_hot_value_counts_nulls_and_breaks_ties_by_value(spark):
    rows = [("h1", 1, None)] * 6 + [("h2", 2, None)] * 3 + [("h3", 2, None)] * 3 + [(None, 3, None)] * 2
    df = spark.createDataFrame(rows, "hotel string, day int, empty string")
    got = {r.column_name: r for r in profile.key_skew(df, ["hotel", "day", "empty"]).collect()}
    assert (got["hotel"].distinct_values, got["hotel"].rows, got["hotel"].null_rows) == (3, 14, 2)
    assert (got["hotel"].largest_group_value, got["hotel"].largest_group_rows) == ("h1", 6)
    assert got["hotel"].largest_group_share == 6 / 14
    # Two days hold six rows each; the smaller text wins the tie.
    assert (got["day"].distinct_values, got["day"].largest_group_value, got["day"].largest_group_rows) == (3, "1", 6)
    assert (got["empty"].distinct_values, got["empty"].null_rows, got["empty"].largest_group_value) == (0, 14, None)
    assert got["empty"].largest_group_rows is None
    assert profile.key_skew(df.limit(0), ["hotel"]).count() == 0

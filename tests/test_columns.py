"""Column helpers: array literals, lenient JSON values, object-id dates, prefixes, percentages, row encoding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from docshift.functions.columns import (
    canonical_text,
    encode_array,
    object_id_date,
    percentage,
    strip_prefix,
    utc_date,
)


def test_array_literal_plain_and_quoted(spark):
    df = spark.createDataFrame(
        [(1, None), (2, []), (3, ["A", None]), (4, ["X,Y"]), (5, ['say "hi"', "back\\slash"])],
        "id int, codes array<string>",
    )
    got = {
        r.id: (r.plain, r.quoted)
        for r in df.select("id", encode_array("codes").alias("plain"), encode_array("codes", quote=True).alias("quoted")).collect()
    }
    assert got[1] == (None, None)
    assert got[2] == ("{}", "{}")
    assert got[3] == ("{A,None}", '{"A",NULL}')
    assert got[4] == ("{X,Y}", '{"X,Y"}')
    assert got[5] == ('{say "hi",back\\slash}', '{"say \\"hi\\"","back\\\\slash"}')


def test_strip_prefix_removes_one_leading_prefix_only(spark):
    df = spark.createDataFrame([("ho7",), ("hoho7",), ("HO7",), (" ho7",), ("hotel",), ("ho",), (None,)], "h string")
    assert [r[0] for r in df.select(strip_prefix("h", "ho")).collect()] == ["7", "ho7", "HO7", " ho7", "tel", "", None]


def test_object_id_date_and_utc_date(spark):
    df = spark.createDataFrame(
        [("507f1f77bcf86cd799439011",), ("507F1F77BCF86CD799439011",), ("507f1f77",), ("zz7f1f77bcf86cd799439011",)], "t string"
    )
    got = [r[0] for r in df.select(object_id_date("t")).collect()]
    assert got == [dt.date(2012, 10, 17), dt.date(2012, 10, 17), None, None]
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 31, 23, 59, 59),), (None,)], "t timestamp")
    assert [r[0] for r in ts.select(utc_date("t")).collect()] == [dt.date(2024, 1, 31), None]


def test_percentage_is_zero_for_an_empty_whole(spark):
    df = spark.createDataFrame([(1, 4), (0, 0), (3, None)], "p long, w long")
    assert [r[0] for r in df.select(percentage("p", "w")).collect()] == [25.0, 0.0, 0.0]


def test_canonical_text_separates_lookalike_rows(spark):
    df = spark.createDataFrame(
        [(["X,Y"], "a"), (["X", "Y"], "a"), ([], "a"), (None, "a"), ([None], "a"), (["a|b"], None), (["a"], "|b")],
        "c array<string>, s string",
    )
    texts = [r[0] for r in df.select(canonical_text([(F.col("c"), df.schema["c"].dataType), (F.col("s"), df.schema["s"].dataType)])).collect()]
    assert len(set(texts)) == len(texts)

"""Readers, sinks and table handles: split reads, partitioned writes, bucketed tables, array literals, JDBC payloads,
sampled diffs."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docshift.functions.columns import encode_array
from docshift.operators.mapping import encode_array_columns, key_sample_predicate
from docshift.operators.reconcile import diff_rows
from docshift.plans.rate_push import KEYED_COLUMNS, TARGET_SCHEMA
from docshift.plans.source_queries import map_documents
from docshift.sources.readers import scan_inferred, scan_partitioned
from docshift.sources.sinks import write_partitioned
from docshift.sources.tables import BUCKET_COLUMN, JdbcTable, ParquetTable


def parse_quoted_literal(text: str) -> list:
    """Read back the quoted array-literal form: "..." elements with backslash escapes, or NULL."""
    assert text[0] == "{" and text[-1] == "}"
    body, out, i = text[1:-1], [], 0
    while i < len(body):
        if body.startswith("NULL", i):
            out.append(None)
            i += 4
        else:
            assert body[i] == '"'
            i += 1
            chars = []
            while body[i] != '"':
                if body[i] == "\\":
                    i += 1
                chars.append(body[i])
                i += 1
            out.append("".join(chars))
            i += 1
        if i < len(body):
            assert body[i] == ","
            i += 1
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.one_of(st.none(), st.text(alphabet='ab,{}"\\ é', max_size=6)), max_size=4), min_size=1, max_size=8))
def test_quoted_array_literal_round_trips(spark, arrays):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "i int, a array<string>")
    got = {r.i: r.t for r in df.select("i", encode_array("a", quote=True).alias("t")).collect()}
    for i, a in enumerate(arrays):
        assert (parse_quoted_literal(got[i]) if got[i] != "{}" else []) == a


def test_encode_array_columns_replaces_every_array(spark):
    df = spark.createDataFrame([(1, ["A", None], ["x"]), (2, None, [])], "id int, a array<string>, b array<string>")
    out = encode_array_columns(df)
    assert dict(out.dtypes) == {"id": "int", "a": "string", "b": "string"}
    assert [tuple(r) for r in out.orderBy("id").collect()] == [(1, "{A,None}", "{x}"), (2, None, "{}")]


def test_partitioned_write_reads_back_every_row_once(spark, sf_small, scratch):
    mapped = map_documents(spark, sf_small)
    path = os.path.join(scratch, "by_day")
    write_partitioned(mapped, path, ["stay_date"], spread_by=["source_key"])
    back = spark.read.schema(mapped.schema).parquet(path)
    cols = KEYED_COLUMNS

    def rows(df):
        return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*cols).collect())

    assert rows(back) == rows(mapped)
    assert any(name == "stay_date=__HIVE_DEFAULT_PARTITION__" for name in os.listdir(path)) == (
        mapped.where(F.col("stay_date").isNull()).count() > 0
    )


def test_a_hot_partition_value_is_split_across_tasks(spark, scratch):
    # Adaptive execution would merge this small input into one task; real volumes keep several range partitions.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(0, 40_000).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("day"), "id")
    path = os.path.join(scratch, "hot")
    write_partitioned(df.repartition(8), path, ["day"], spread_by=["id"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    hot_files = [f for f in os.listdir(os.path.join(path, "day=hot")) if f.endswith(".parquet")]
    assert len(hot_files) > 1
    assert spark.read.parquet(path).count() == 40_000


def test_split_read_gives_at_least_the_requested_pieces(spark, scratch):
    path = os.path.join(scratch, "many_groups.parquet")
    pq.write_table(pa.table({"k": list(range(200_000))}), path, row_group_size=5_000)
    df = scan_partitioned(spark, path, "k long", parts=20)
    assert "Exchange" not in df._jdf.queryExecution().toString()
    assert df.select(F.spark_partition_id()).distinct().count() >= 20
    assert df.sparkSession.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
    assert df.count() == 200_000 and df.agg(F.sum("k")).first()[0] == sum(range(200_000))


def test_a_read_with_an_inferred_schema_loses_no_line(spark):
    # Made-up lines, some of them damaged on purpose.
    lines = {
        '{"a b":1,"c":{"x":[1,"q",null]}}': (1, None, (["1", "q", None],)),
        ' \t{"n":null,"t":1.5}\r\n': (None, None, None),
        '{"t":"text"}': (None, None, None),
        '{"t":1}{"t":2}': None,
        '{"t":1} x': None,
        '{"t":1}]': None,
        '{"t":1,"t":2}': None,
        '{"t":1': None,
        "[1]": None,
        "null": None,
        "": None,
    }
    read = scan_inferred(spark.createDataFrame([(t,) for t in lines] + [(None,)], "body string"))
    assert read.schema["document"].dataType == StructType.fromDDL("`a b` bigint, c struct<x: array<string>>, n string, t string")
    found = {r["body"]: r["document"] for r in read.collect()}
    assert {t for t, d in found.items() if d is not None} == {t for t, d in lines.items() if d is not None}
    assert found['{"a b":1,"c":{"x":[1,"q",null]}}']["c"]["x"] == ["1", "q", None]
    assert found[' \t{"n":null,"t":1.5}\r\n']["t"] == "1.5" and found['{"t":"text"}']["t"] == "text"
    assert scan_inferred(spark.createDataFrame([("x",)], "body string")).collect()[0]["document"] is None


def test_jdbc_payload_leaves_keys_to_the_database_and_can_encode_arrays(spark):
    # Connection details are made up for the test; nothing is sent anywhere.
    table = JdbcTable(spark, "jdbc:example://db/rates", "rate_changes", TARGET_SCHEMA, {"user": "loader"}, array_literals="quoted")
    rows = spark.createDataFrame([(7, "h", ["A", None])], "id long, hotel_id string, rate_codes array<string>")
    payload = table._payload(rows)
    assert "id" not in payload.columns and payload.columns[0] == "hotel_id"
    assert payload.select("rate_codes").first()[0] == '{"A",NULL}'
    assert table._payload(rows, keep_keys=True).columns[0] == "id"
    opts = table.writer_options(batch_size=10_000, writers=50, truncate=True)
    assert opts["batchsize"] == "10000" and opts["numPartitions"] == "50" and opts["truncate"] == "true"
    assert opts["stringtype"] == "unspecified" and opts["user"] == "loader"


def test_sampled_diff_is_the_full_diff_restricted_to_chosen_keys(spark, sf_mid):
    expected = map_documents(spark, sf_mid)
    actual = expected.where(F.col("source_key") % 7 != 0)
    full = diff_rows(expected, actual, KEYED_COLUMNS)
    sampled = diff_rows(expected, actual, KEYED_COLUMNS, sample_key="source_key", fraction=0.2)
    restricted = full.where(key_sample_predicate("source_key", 0.2))
    assert sorted(map(str, sampled.collect())) == sorted(map(str, restricted.collect()))
    assert 0 < sampled.count() < full.count()


def _files_by_bucket(path):
    found, path = {}, path.removeprefix("file:")
    for folder in os.listdir(path):
        if folder.startswith(f"{BUCKET_COLUMN}="):
            bucket = int(folder.split("=", 1)[1])
            found[bucket] = sorted(f for f in os.listdir(os.path.join(path, folder)) if f.endswith(".parquet"))
    return found


def test_a_replaced_table_reads_right_by_its_name_and_rolls_back_without_copying(spark, scratch):
    schema = StructType.fromDDL("id long, v string")
    table = ParquetTable(spark, os.path.join(scratch, "rates"), schema, name="rates_by_name")
    table.append(spark.createDataFrame([("a",), ("b",)], "v string"))
    snapshot = os.path.join(scratch, "snapshot")
    table.save_snapshot(snapshot)
    saved = sorted(os.listdir(snapshot))
    table.append(spark.createDataFrame([("c",)], "v string"))
    table.overwrite(table.read().where("v <> 'a'"), keep_keys=True)
    assert sorted(r.v for r in spark.sql("select v from rates_by_name").collect()) == ["b", "c"]
    table.restore_snapshot(snapshot)
    assert sorted(r.v for r in spark.table("rates_by_name").collect()) == ["a", "b"]
    assert table.live_folder().removeprefix("file:") == snapshot and sorted(os.listdir(snapshot)) == saved


def test_bucketed_table_replaces_only_the_buckets_it_is_given(spark, scratch):
    schema = "id long, k long, v string"
    table = ParquetTable(
        spark, os.path.join(scratch, "b"), StructType.fromDDL(schema),
        bucket_by="k", buckets=4,
    )
    # A third of the rows share one key, and two rows have no key.
    rows = [(i, i % 20, f"v{i}") for i in range(1, 61)] + [(100 + i, 7, "hot") for i in range(30)] + [(200, None, "x"), (201, None, "y")]
    table.append_exact(spark.createDataFrame(rows, schema))
    assert table.read().columns == ["id", "k", "v"]
    assert Counter(tuple(r) for r in table.read().collect()) == Counter(rows)
    bucket = {r.k: r.b for r in spark.createDataFrame(rows, schema).select("k", table.bucket_of(F.col("k")).alias("b")).collect()}
    hot = bucket[7]
    assert {r.k for r in table.read_buckets([hot]).collect()} == {k for k, b in bucket.items() if b == hot}
    before = _files_by_bucket(table.live_folder())
    changed = table.read_buckets([hot]).withColumn("v", F.concat(F.col("v"), F.lit("!")))
    table.replace_buckets(changed)
    after = _files_by_bucket(table.live_folder())
    assert all(after[b] == files for b, files in before.items() if b != hot)
    assert after[hot] != before[hot]
    want = Counter((i, k, v + "!" if bucket[k] == hot else v) for i, k, v in rows)
    assert Counter(tuple(r) for r in table.read().collect()) == want

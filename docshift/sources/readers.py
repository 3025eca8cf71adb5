"""Readers for document collections and relational targets.

Production sources are a document store (read through its Spark connector, format ``mongodb``) and a relational
database (JDBC). Both are reached through Spark's generic reader, so any format works the same way; Parquet and
JSON files stand in for them locally. No connector jars are pinned here: the caller's cluster provides them.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docshift.functions.documents import as_json_object
from docshift.session import session_with, table_path


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def scan_documents(
    spark: SparkSession,
    path: str | None,
    schema: StructType,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a whole document collection with a declared nested schema.

    Declaring the schema makes fields that no document happens to contain read as NULL instead of failing
    analysis, and skips a full inference pass over the collection.
    """
    reader = spark.read.format(format).schema(schema).options(**(options or {}))
    return reader.load(path) if path is not None else reader.load()


TEXT_TYPES = {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING"}
"""Spark's names for what a variant schema calls otherwise; values of mixed types, and of none, are read as text."""


def inferred_json_schema(lines: DataFrame, body: str) -> str | None:
    """The schema of all readable documents of a text column, as a type name; None if there are none.

    One pass: schemas are merged within each task first, so one schema per task is all that moves.
    """
    found = lines.agg(F.schema_of_variant_agg(as_json_object(F.col(body)))).first()[0]
    if found is None or not found.startswith("OBJECT<"):
        return None
    return re.sub(r"`(?:[^`]|``)*`|\b(?:OBJECT|VARIANT|VOID)\b(?!:)", lambda m: TEXT_TYPES.get(m[0], m[0]), found)


def scan_inferred(lines: DataFrame, body: str = "body", name: str = "document") -> DataFrame:
    """Lines of a document export with their ``body`` parsed by the schema that all readable lines together suggest.

    The parsed document is in column ``name``. It is NULL for lines that hold no complete JSON object, so no line is lost. A field
    whose values have different types is read as text.
    """
    schema = inferred_json_schema(lines, body) or "STRUCT<>"
    return lines.withColumn(name, F.try_variant_get(as_json_object(F.col(body)), "$", schema))


def scan_partitioned(
    spark: SparkSession,
    path: str | None,
    schema: StructType,
    parts: int,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a collection in at least ``parts`` parallel pieces.

    A document store splits the read itself: for ``mongodb`` the connector's paginating partitioner is asked for
    ``parts`` partitions (other connector options pass through). For files, Spark is told the number of pieces when it plans
    the scan: it then cuts them by size, so no row moves after being read. A Parquet file is cut between its row groups only;
    pieces without the start of one stay empty.
    """
    opts = dict(options or {})
    if format == "mongodb":
        opts.setdefault("partitioner", "com.mongodb.spark.sql.connector.read.partitioner.PaginateIntoPartitionsPartitioner")
        opts.setdefault("partitioner.options.max.number.of.partitions", str(parts))
    else:
        # Small files count by their size alone, so that they do not use up the pieces.
        spark = session_with(spark, {"spark.sql.files.minPartitionNum": str(parts), "spark.sql.files.openCostInBytes": "1"})
    return scan_documents(spark, path, schema, format, opts)


def scan_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a relational table over JDBC, split on a numeric column when bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return reader.load()

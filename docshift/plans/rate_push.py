"""The rate-push domain: the nested document schema, its mapping to the ``rate_changes`` table, and the target layout.

A rate-push document records what a revenue system pushed to one sales channel for one hotel and stay instant:

* ``_id``      -- compound key: ``k`` the document key, ``a`` the stay instant.
* ``v.h``      -- hotel id, usually written with an ``ho`` prefix.
* ``v.a``      -- when the rate was modified.
* ``v.ir``     -- result items; each item carries its payload under ``sr`` or ``er`` (or both), with transaction id
  ``tid``, channel ``ri``, room type ``pid``, rate ``ur.r.v`` in currency ``ur.r.c`` and rate codes ``ir[].rc``.

The target keeps one row per document. Scalars come from the first result item, taking each field from ``sr`` and
falling back to ``er`` field by field; rate codes come from every item, all ``sr`` codes first, then all ``er`` codes.
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from docshift.functions.columns import (
    array_or_empty,
    coalesce_branches,
    collect_leaves,
    constant_default,
    fallback,
    first_item,
    strip_prefix,
    typed_null,
    utc_date,
)

BRANCH = StructType(
    [
        StructField("tid", StringType()),
        StructField("ri", StringType()),
        StructField("pid", StringType()),
        StructField("ur", StructType([StructField("r", StructType([StructField("v", DoubleType()), StructField("c", StringType())]))])),
        StructField("ir", ArrayType(StructType([StructField("rc", StringType())]))),
    ]
)

ITEM = StructType([StructField("v", StructType([StructField("sr", BRANCH), StructField("er", BRANCH)]))])

DOCUMENT_SCHEMA = StructType(
    [
        StructField("_id", StructType([StructField("k", LongType()), StructField("a", TimestampType())])),
        StructField(
            "v",
            StructType(
                [
                    StructField("h", StringType()),
                    StructField("a", TimestampType()),
                    StructField("ir", ArrayType(ITEM)),
                ]
            ),
        ),
    ]
)
"""Declared schema of a document (``_id`` and ``v``). Declaring it means absent fields read as NULL."""

STORED_DOCUMENT_SCHEMA = StructType(DOCUMENT_SCHEMA.fields + [StructField("arrived_at", TimestampType())])
"""A landed document as stored: the document plus the instant it arrived."""

BRANCHES = ("sr", "er")
HOTEL_PREFIX = "ho"

TARGET_TABLE = "rate_changes"
SOURCE_TABLE = "rate_push_docs"

MAPPED_COLUMNS = [
    "hotel_id",
    "stay_date",
    "rate_push_transaction_id",
    "modified_timestamp",
    "manually_published_by",
    "rate_publish_reason",
    "target_id",
    "rate_codes",
    "room_type_id",
    "prev_published_rate",
    "prev_published_rate_sent",
    "new_published_rate",
    "new_published_rate_sent",
    "hotel_currency_code",
    "rate_sent_currency_code",
    "optimization_time",
    "optimization_type",
]
"""The 17 target columns a document maps to, in table order."""

KEYED_COLUMNS = MAPPED_COLUMNS + ["source_key"]
TARGET_COLUMNS = ["id"] + KEYED_COLUMNS

TARGET_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("hotel_id", StringType()),
        StructField("stay_date", DateType()),
        StructField("rate_push_transaction_id", StringType()),
        StructField("modified_timestamp", TimestampType()),
        StructField("manually_published_by", StringType()),
        StructField("rate_publish_reason", StringType()),
        StructField("target_id", StringType()),
        StructField("rate_codes", ArrayType(StringType())),
        StructField("room_type_id", StringType()),
        StructField("prev_published_rate", DoubleType()),
        StructField("prev_published_rate_sent", DoubleType()),
        StructField("new_published_rate", DoubleType()),
        StructField("new_published_rate_sent", DoubleType()),
        StructField("hotel_currency_code", StringType()),
        StructField("rate_sent_currency_code", StringType()),
        StructField("optimization_time", StringType()),
        StructField("optimization_type", StringType()),
        StructField("source_key", LongType()),
    ]
)

CURRENT_RATES_SCHEMA = StructType(
    [
        TARGET_SCHEMA[name]
        for name in ("hotel_id", "stay_date", "target_id", "room_type_id", "id", "new_published_rate")
        + ("hotel_currency_code", "modified_timestamp")
    ]
)
"""The table of rates now in force, one row per hotel, stay date, channel and room type."""

CONTRACT_SCHEMA = StructType(
    [
        StructField("ordinal", IntegerType()),
        StructField("column_name", StringType()),
        StructField("sql_type", StringType()),
        StructField("spark_type", StringType()),
        StructField("max_length", IntegerType()),
        StructField("is_nullable", BooleanType()),
        StructField("column_default", StringType()),
        StructField("is_generated", BooleanType()),
    ]
)


def first_field(path: str) -> Column:
    """``v.ir[0].v.sr.<path>``, or the ``er`` value where that is NULL; NULL when ``v.ir`` is NULL or empty."""
    return coalesce_branches(first_item(F.col("v.ir")).getField("v"), BRANCHES, path)


def rate_changes_mapping() -> "OrderedDict[str, Column]":
    """The document-to-row mapping as an ordered ``{target column: expression}`` over a document row."""
    currency = first_field("ur.r.c")
    return OrderedDict(
        [
            ("hotel_id", strip_prefix(F.col("v.h"), HOTEL_PREFIX)),
            ("stay_date", utc_date(F.col("_id.a"))),
            ("rate_push_transaction_id", first_field("tid")),
            ("modified_timestamp", fallback(F.col("v.a"), F.col("_id.a"))),
            ("manually_published_by", typed_null("string")),
            ("rate_publish_reason", typed_null("string")),
            ("target_id", first_field("ri")),
            ("rate_codes", collect_leaves(F.col("v.ir.v"), BRANCHES, "ir", "rc")),
            ("room_type_id", first_field("pid")),
            ("prev_published_rate", constant_default(0.0, "double")),
            ("prev_published_rate_sent", constant_default(0.0, "double")),
            ("new_published_rate", first_field("ur.r.v").cast("double")),
            ("new_published_rate_sent", constant_default(0.0, "double")),
            ("hotel_currency_code", currency),
            ("rate_sent_currency_code", currency),
            ("optimization_time", typed_null("string")),
            ("optimization_type", typed_null("string")),
            ("source_key", F.col("_id.k")),
        ]
    )


def map_rate_pushes(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map each document to one ``rate_changes`` row plus its ``source_key``; extra columns in ``keep`` pass through.

    A single projection: no shuffle, one output row per input row.
    """
    from docshift.operators.mapping import map_documents

    return map_documents(docs, rate_changes_mapping(), keep=keep)


ITEM_RATES_SCHEMA = StructType(
    [TARGET_SCHEMA[name] for name in ("source_key", "hotel_id", "stay_date", "modified_timestamp")]
    + [StructField("item_pos", IntegerType()), StructField("branch", StringType())]
    + [TARGET_SCHEMA[name] for name in ("rate_push_transaction_id", "target_id", "room_type_id", "new_published_rate")]
    + [TARGET_SCHEMA[name] for name in ("hotel_currency_code", "rate_codes")]
)
"""The child table of :func:`item_rates`."""


def item_rates(docs: DataFrame) -> DataFrame:
    """One row per present branch of every result item, with that branch's own values and the item's position from 0."""
    mapping = rate_changes_mapping()
    shared = [mapping[name].alias(name) for name in ("source_key", "hotel_id", "stay_date", "modified_timestamp")]
    items = docs.select(*shared, F.posexplode("v.ir.v").alias("item_pos", "_item"))
    branches = F.array(*[F.struct(F.lit(b).alias("branch"), F.col(f"_item.{b}").alias("_b")) for b in BRANCHES])
    rows = items.select("*", F.inline(branches)).where(F.col("_b").isNotNull())
    return rows.select(
        *ITEM_RATES_SCHEMA.names[:6],
        F.col("_b.tid").alias("rate_push_transaction_id"),
        F.col("_b.ri").alias("target_id"),
        F.col("_b.pid").alias("room_type_id"),
        F.col("_b.ur.r.v").alias("new_published_rate"),
        F.col("_b.ur.r.c").alias("hotel_currency_code"),
        array_or_empty(F.col("_b.ir.rc")).alias("rate_codes"),
    )

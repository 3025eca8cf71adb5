"""Readers for the rate-push tables in a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docshift.plans.rate_push import CONTRACT_SCHEMA, SOURCE_TABLE, STORED_DOCUMENT_SCHEMA, TARGET_SCHEMA, TARGET_TABLE
from docshift.sources.readers import read_table


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The landed documents with the declared nested schema (absent fields read as NULL)."""
    return read_table(spark, folder, SOURCE_TABLE, STORED_DOCUMENT_SCHEMA)


def read_target(spark: SparkSession, folder: str) -> DataFrame:
    """The relational target ``rate_changes`` as loaded."""
    return read_table(spark, folder, TARGET_TABLE, TARGET_SCHEMA)


def read_contract(spark: SparkSession, folder: str) -> DataFrame:
    """The declared target columns: name, SQL and Spark type, length limit, nullability, default, generated."""
    return read_table(spark, folder, "table_contract", CONTRACT_SCHEMA)


def read_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly half-open ranges of stay instants used for ranged loads."""
    return read_table(spark, folder, "load_ranges")


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a JSON document export: ``line_no``, ``file_name``, ``body``."""
    return read_table(spark, folder, "rate_push_json")


def read_flat_export(spark: SparkSession, folder: str) -> DataFrame:
    """Flat rate changes exported as text by another system, one row per line."""
    return read_table(spark, folder, "rate_change_export")

"""Jobs that check data against the declared target contract without writing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docshift.operators import contracts
from docshift.plans.common import read_contract, read_documents, read_flat_export
from docshift.plans.rate_push import map_rate_pushes


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, extra and unconvertible columns of the flat text export against the contract."""
    return contracts.check_types(read_flat_export(spark, folder), read_contract(spark, folder), ignore=("line_no",))


def contract_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per length-limited contract column, how many mapped documents would exceed the limit."""
    return contracts.length_violation_counts(map_rate_pushes(read_documents(spark, folder)), read_contract(spark, folder))

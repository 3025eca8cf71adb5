"""Jobs that compare the mapped documents with the target as loaded.

``expected`` is every document mapped to its target row (repeats kept); ``actual`` is the target table. Each job
takes the Spark session and the folder holding both tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.functions.columns import ROW_KEY, row_key, utc_date
from docshift.operators import reconcile
from docshift.operators.contracts import violation_reasons
from docshift.plans.common import read_contract, read_documents, read_target
from docshift.plans.rate_push import KEYED_COLUMNS, MAPPED_COLUMNS, map_rate_pushes
from docshift.session import checkpoint_root

# Mapped columns that the consistency run compares.
CHECKED_COLUMNS = ["hotel_id", "stay_date", "source_key", "new_published_rate", "rate_push_transaction_id"]


def _sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return map_rate_pushes(read_documents(spark, folder)), read_target(spark, folder)


def verify_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Source and target row counts with a verdict: ``empty_source``, ``missing``, ``complete`` or ``surplus``."""
    return reconcile.reconcile_counts(read_documents(spark, folder), read_target(spark, folder))


def reconcile_hotel_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel ids whose row counts differ between mapped source and target, including one-sided ids."""
    expected, actual = _sides(spark, folder)
    return reconcile.reconcile_keys(expected, actual, "hotel_id")


def reconcile_date_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Stay-date spans of both sides and whether they agree."""
    expected, actual = _sides(spark, folder)
    return reconcile.reconcile_dates(expected, actual, "stay_date")


def reconcile_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Target rows whose rate is within 0.005 of no rate that a document with the same key maps to."""
    expected, actual = _sides(spark, folder)
    return reconcile.reconcile_values(expected, actual, "source_key", "new_published_rate", "id", 0.005)


def reconcile_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids present on only one side."""
    expected, actual = _sides(spark, folder)
    return reconcile.reconcile_ids(expected, actual, "rate_push_transaction_id", "transaction_id")


def reconcile_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Per stay month: row counts and multiset checksums of the 17 mapped columns on both sides."""
    expected, actual = _sides(spark, folder)
    return reconcile.reconcile_checksums(expected, actual, MAPPED_COLUMNS, "stay_date")


def diff_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every surplus row on either side (17 mapped columns plus source key), duplicates counted."""
    expected, actual = _sides(spark, folder)
    return reconcile.diff_rows(expected, actual, KEYED_COLUMNS)


def unloaded_documents_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC arrival day: documents, and how many of them have a key the target does not hold yet.

    The target's keys are reduced to distinct values before the left-anti test, so the join sees each key once.
    """
    docs = read_documents(spark, folder).select(F.col("_id.k").alias("k"), utc_date(F.col("arrived_at")).alias("arrival_day"))
    loaded = read_target(spark, folder).where(F.col("source_key").isNotNull()).select(F.col("source_key").alias("k")).distinct()
    flagged = docs.join(loaded.withColumn("_loaded", F.lit(True)), "k", "left")
    return flagged.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("_loaded").isNull()).alias("unloaded"),
    )


def check_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """The consistency run as one report of ``check``, ``item``, ``detail`` rows.

    Checks: row counts, hotel ids with differing counts, stay-date spans, rates matching no source rate, and
    transaction ids on one side only. Mismatch lists give a count row and a row for every offender.
    """

    def rows(check: str, df: DataFrame, item, detail) -> DataFrame:
        return df.select(F.lit(check).alias("check"), item.cast("string").alias("item"), detail.cast("string").alias("detail"))

    counts = verify_migration(spark, folder)
    # The documents are read and mapped once, into the five columns the checks compare, kept in the shared
    # checkpoint folder; the checks then read that narrow copy instead of mapping the wide documents again.
    # Each mismatch list feeds a count row and its offenders' rows; it is computed once and read twice.
    checkpoint_root(spark)
    expected = map_rate_pushes(read_documents(spark, folder)).select(*CHECKED_COLUMNS).checkpoint(eager=True)
    actual = read_target(spark, folder)
    spans = reconcile.reconcile_dates(expected, actual, "stay_date")
    hotels = reconcile.reconcile_keys(expected, actual, "hotel_id").checkpoint(eager=True)
    rates = reconcile.reconcile_values(expected, actual, "source_key", "new_published_rate", "id", 0.005).checkpoint(eager=True)
    tids = reconcile.reconcile_ids(expected, actual, "rate_push_transaction_id", "transaction_id").checkpoint(eager=True)
    parts = [
        rows("row_counts", counts, F.col("status"), F.format_string("source %d, target %d", "source_count", "target_count")),
        rows("stay_date_span", spans, F.col("spans_match"), F.concat_ws(
            " ", F.lit("expected"), "expected_min_date", "expected_max_date", "expected_unique_dates",
            F.lit("actual"), "actual_min_date", "actual_max_date", "actual_unique_dates")),
        rows("hotel_ids", hotels.agg(F.count(F.lit(1)).alias("n")), F.lit("differing"), F.col("n")),
        rows("hotel_ids", hotels, F.col("hotel_id"),
             F.format_string("expected %d, actual %d", "expected_count", "actual_count")),
        rows("rates", rates.agg(F.count(F.lit(1)).alias("n")), F.lit("unmatched"), F.col("n")),
        rows("rates", rates, F.col("id"), F.col("actual_rate")),
        rows("transaction_ids", tids.groupBy("side").agg(F.count(F.lit(1)).alias("n")), F.col("side"), F.col("n")),
        rows("transaction_ids", tids, F.col("transaction_id"), F.col("side")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def explain_missing_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Why each document key is missing from the target: ``not_reached``, ``constraint`` or ``lost``.

    A key is missing if no target row carries it and no target row without a key equals one of its mapped rows. The load
    ended with the latest first arrival among the loaded keys: keys first seen later were not reached. Of the others, those
    whose rows up to then all break the contract were rejected by it, and the rest were lost.
    """
    key = "source_key"
    mapped = map_rate_pushes(read_documents(spark, folder), keep=("arrived_at",)).where(F.col(key).isNotNull())
    target = read_target(spark, folder)
    loaded = target.where(F.col(key).isNotNull()).select(key).distinct()
    first = mapped.groupBy(key).agg(F.min("arrived_at").alias("first_arrived"))
    load_end = F.lit(first.join(loaded, key, "left_semi").agg(F.max("first_arrived")).first()[0]).cast("timestamp")

    row = row_key(MAPPED_COLUMNS)
    breaks = F.array_size(violation_reasons(mapped, read_contract(spark, folder))) > 0
    absent = mapped.select(key, "arrived_at", *row, breaks.alias("_breaks")).join(loaded, key, "left_anti")
    keyless = target.where(F.col(key).isNull()).select(*row).distinct()
    held = absent.join(keyless, ROW_KEY, "left_semi").select(key).distinct()
    per_key = absent.join(held, key, "left_anti").groupBy(key).agg(
        F.min("arrived_at").alias("first_arrived"),
        F.bool_and(F.when(F.col("arrived_at") <= load_end, F.col("_breaks"))).alias("_rejected"),
    )
    reached = F.coalesce(F.col("first_arrived") <= load_end, F.lit(False))
    cause = F.when(~reached, "not_reached").when(F.col("_rejected"), "constraint").otherwise("lost")
    return per_key.select(key, "first_arrived", cause.alias("cause"))


def altered_target_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Target rows holding values that no version of their source document maps to, and the names of those columns."""
    mapped = map_rate_pushes(read_documents(spark, folder))
    return reconcile.altered_columns(mapped, read_target(spark, folder), "source_key", "id", MAPPED_COLUMNS)


def partially_loaded_pushes(spark: SparkSession, folder: str) -> DataFrame:
    """Rate pushes of which some documents reached the target and others did not, with the keys of the missing ones.

    A push is the documents sharing a transaction id. A document is loaded if the target holds a row with its key and that id, or
    a row without a key that equals one of its mapped rows.
    """
    push, row = "rate_push_transaction_id", row_key(MAPPED_COLUMNS)
    target = read_target(spark, folder).where(F.col(push).isNotNull())
    keyed = target.where("source_key is not null").select(push, "source_key").distinct().withColumn("_keyed", F.lit(True))
    keyless = target.where("source_key is null").select(*row).distinct().withColumn("_equal", F.lit(True))
    mapped = map_rate_pushes(read_documents(spark, folder)).where(F.col(push).isNotNull() & F.col("source_key").isNotNull())
    documents = (
        mapped.select(push, "source_key", *row)
        .join(keyless, ROW_KEY, "left")
        .groupBy(push, "source_key")
        .agg(F.max("_equal").alias("_equal"))
        .join(keyed, [push, "source_key"], "left")
        .withColumn("loaded", F.coalesce("_keyed", "_equal", F.lit(False)))
    )
    per_push = documents.groupBy(push).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if("loaded").alias("loaded_documents"),
        F.array_sort(F.collect_list(F.when(~F.col("loaded"), F.col("source_key")))).alias("missing_keys"),
    )
    return per_push.where((F.col("loaded_documents") > 0) & (F.size("missing_keys") > 0))

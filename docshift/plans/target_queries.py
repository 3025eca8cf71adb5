"""Jobs over the relational target ``rate_changes``: profiles, samples, sorts and duplicate checks.

Each job takes the Spark session and the folder holding the tables and returns a DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.functions.columns import encode_array, month_start, percentage
from docshift.operators import profile
from docshift.plans.common import read_contract, read_target

KEY_COLUMNS = ["hotel_id", "stay_date", "rate_push_transaction_id", "new_published_rate"]
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def scan_target(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the target, unchanged."""
    return read_target(spark, folder)


def count_target_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of target rows."""
    return profile.count_rows(read_target(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts and percentages of hotel, stay date, transaction id and rate, in one scan."""
    return profile.null_profile(read_target(spark, folder), KEY_COLUMNS)


def target_date_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last stay date in the target and the number of distinct stay dates."""
    return profile.date_span(read_target(spark, folder), F.col("stay_date"))


def rate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, min and max published rate (all currencies mixed) and how many rates are above zero."""
    return profile.numeric_summary(read_target(spark, folder), F.col("new_published_rate"))


def rate_summary_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """The rate summary per hotel currency code (NULL currency is one group), with the group's row count."""
    return profile.numeric_summary(read_target(spark, folder), F.col("new_published_rate"), F.col("hotel_currency_code"))


def target_currency_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Target rows per non-NULL hotel currency code, most frequent first."""
    return profile.value_counts(read_target(spark, folder), F.col("hotel_currency_code"), "hotel_currency_code")


def rate_code_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows carrying at least one rate code against rows carrying none."""
    return profile.array_coverage(read_target(spark, folder), F.col("rate_codes"), "with_rate_codes", "without_rate_codes")


def top_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """The ten hotels with the most target rows, ranked, ties by hotel id with NULL last."""
    return profile.top_groups(read_target(spark, folder), "hotel_id", 10)


def first_rows_by_hotel(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel, stay date and transaction id of the first five rows by hotel id, stay date, transaction id."""
    order = [F.col(c).asc_nulls_last() for c in ("hotel_id", "stay_date", "rate_push_transaction_id")]
    return profile.ordered_sample(read_target(spark, folder), ["hotel_id", "stay_date", "rate_push_transaction_id"], order, 5)


def preview_target_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Three whole target rows for a look (the three smallest ids, so the preview is repeatable)."""
    return profile.preview_rows(read_target(spark, folder), 3, [F.col("id").asc()])


def sort_target_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every target row with its position by hotel id, stay date and id (NULLs last), sorted in parallel."""
    target = read_target(spark, folder)
    order = [F.col("hotel_id").asc_nulls_last(), F.col("stay_date").asc_nulls_last(), F.col("id").asc_nulls_last()]
    ranked = profile.with_positions(target, order, "row_pos")
    return ranked.select("row_pos", *target.columns)


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The declared target columns in order beside the NULLs found in each."""
    return profile.profile_columns(read_target(spark, folder), read_contract(spark, folder))


def encode_rate_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The rate-code array as array-literal text, plain (as the original loader wrote it) and safely quoted."""
    return read_target(spark, folder).select(
        "id",
        encode_array(F.col("rate_codes")).alias("rate_codes_text"),
        encode_array(F.col("rate_codes"), quote=True).alias("rate_codes_quoted"),
    )


def null_profile_by_stay_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per stay month (first day; NULL dates form one group): rows and NULLs of four key columns."""
    return (
        read_target(spark, folder)
        .groupBy(month_start(F.col("stay_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("hotel_id").isNull()).alias("null_hotel_id"),
            F.count_if(F.col("rate_push_transaction_id").isNull()).alias("null_transaction_id"),
            F.count_if(F.col("new_published_rate").isNull()).alias("null_rate"),
            F.count_if(F.col("hotel_currency_code").isNull()).alias("null_currency"),
        )
    )


def approx_distinct_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct hotels and transactions per stay month, from fixed-size sketches (HyperLogLog++)."""
    return (
        read_target(spark, folder)
        .where(F.col("stay_date").isNotNull())
        .groupBy(month_start(F.col("stay_date")).alias("month"))
        .agg(
            F.approx_count_distinct("hotel_id", DISTINCT_RSD).cast("double").alias("approx_hotels"),
            F.approx_count_distinct("rate_push_transaction_id", DISTINCT_RSD).cast("double").alias("approx_transactions"),
        )
    )


def approx_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of the published rate per currency, from bounded-size digests."""
    q = F.percentile_approx("new_published_rate", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        read_target(spark, folder)
        .where(F.col("hotel_currency_code").isNotNull() & F.col("new_published_rate").isNotNull())
        .groupBy("hotel_currency_code")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("hotel_currency_code", "rows", F.col("_q")[0].alias("median_rate"), F.col("_q")[1].alias("p95_rate"))
    )


def rate_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per rate code: occurrences across all arrays and the number of rows holding it.

    Each row contributes one entry per distinct code (with its count inside the row), so the explode is no larger
    than the arrays and partial aggregation absorbs frequent codes before the shuffle.
    """
    target = read_target(spark, folder)
    per_row = target.select(F.col("rate_codes").alias("codes")).select(
        "codes", F.explode(F.array_distinct("codes")).alias("rate_code")
    )
    with_occ = per_row.select(
        "rate_code",
        F.array_size(F.filter(F.col("codes"), lambda x: x.eqNullSafe(F.col("rate_code")))).alias("occ"),
    )
    return with_occ.groupBy("rate_code").agg(
        F.sum("occ").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("rows")
    )


def find_duplicate_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Source keys the target holds more than once, with their number of rows."""
    return (
        read_target(spark, folder)
        .where(F.col("source_key").isNotNull())
        .groupBy("source_key")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def investigate_target(spark: SparkSession, folder: str) -> DataFrame:
    """The target profile run as one report of ``section``, ``item``, ``value`` rows.

    Sections: column listing, row count, NULL rates, top hotels, stay-date span, rate statistics, currency counts
    and rate-code coverage. All single figures come from one scan.
    """

    def rows(section: str, df: DataFrame, item, value) -> DataFrame:
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"), value.cast("string").alias("value"))

    day, rate, total = F.col("stay_date"), F.col("new_published_rate"), F.count(F.lit(1))
    nulls = {c: F.count_if(F.col(c).isNull()) for c in KEY_COLUMNS}
    with_codes = F.coalesce(F.array_size("rate_codes"), F.lit(0)) > 0
    metrics = {
        ("row_count", "rows"): total,
        **{("null_rate", c): F.format_string("%d (%.1f%%)", n, percentage(n, total)) for c, n in nulls.items()},
        ("stay_dates", "min_date"): F.min(day),
        ("stay_dates", "max_date"): F.max(day),
        ("stay_dates", "unique_dates"): F.count_distinct(day),
        ("rates", "avg_rate"): F.format_number(F.bround(F.avg(rate), 2), 2),
        ("rates", "min_rate"): F.min(rate),
        ("rates", "max_rate"): F.max(rate),
        ("rates", "positive_rates"): F.count_if(rate > 0),
        ("rate_codes", "with_rate_codes"): F.count_if(with_codes),
        ("rate_codes", "without_rate_codes"): F.count_if(~with_codes),
    }
    parts = [
        rows("columns", profile_columns(spark, folder), F.concat_ws(" ", "ordinal", "column_name", "sql_type"), F.col("null_count")),
        profile.metric_rows(read_target(spark, folder), metrics),
        rows("top_hotels", top_hotels(spark, folder), F.coalesce(F.col("hotel_id"), F.lit("null")), F.col("record_count")),
        rows("currency", target_currency_counts(spark, folder), F.col("hotel_currency_code"), F.col("count")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PLACEHOLDER_RATE = 9_999_999.0
"""Rate value some source systems write when no real rate exists."""


def currency_code_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Target currency codes grouped by their upper-case trimmed form: raw variants, rows, and whether it is ISO-like.

    Rows are counted per raw code first, so frequent currencies are combined map-side before the grouping.
    """
    per_raw = (
        read_target(spark, folder)
        .where(F.col("hotel_currency_code").isNotNull())
        .groupBy(F.col("hotel_currency_code").alias("raw"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_raw.groupBy(F.upper(F.trim("raw")).alias("canonical_code"))
        .agg(F.sort_array(F.collect_list("raw")).alias("variants"), F.sum("n").cast("bigint").alias("rows"))
        .withColumn("iso_like", F.col("canonical_code").rlike(r"^[A-Z]{3}\z"))
    )


def rate_anomalies_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Per hotel currency code (NULL is a group): rows, and rates that are missing, zero, negative or placeholders."""
    rate = F.col("new_published_rate")
    return (
        read_target(spark, folder)
        .groupBy("hotel_currency_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(rate.isNull()).alias("missing_rates"),
            F.count_if(rate == 0).alias("zero_rates"),
            F.count_if(rate < 0).alias("negative_rates"),
            F.count_if(rate >= PLACEHOLDER_RATE).alias("placeholder_rates"),
        )
    )


SKEW_COLUMNS = ["hotel_id", "stay_date", "source_key", "target_id", "room_type_id", "hotel_currency_code", "rate_push_transaction_id"]
"""Target columns that loads, merges and reconciliations shuffle or join on."""


def key_skew_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per join and partition key of the target: distinct values, NULL rows, and the hottest value's share of rows."""
    return profile.key_skew(read_target(spark, folder), SKEW_COLUMNS)

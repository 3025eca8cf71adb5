"""Jobs over the landed documents: the flagship mapping and the source-side profiles.

Each job takes the Spark session and the folder holding the tables and returns a DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docshift.functions.columns import (
    OBJECT_ID_PATTERN,
    collect_leaves,
    first_item,
    object_id_date,
    pluck,
    strip_prefix,
    struct_as_json,
    utc_date,
    value_fingerprint,
)
from docshift.functions.documents import JSON_SPACE
from docshift.operators import loads, profile
from docshift.operators.mapping import project_paths as lift_paths
from docshift.plans.common import read_documents, read_json_lines
from docshift.session import checkpoint_root
from docshift.sources.readers import scan_inferred
from docshift.plans.rate_push import DOCUMENT_SCHEMA, HOTEL_PREFIX, STORED_DOCUMENT_SCHEMA, first_field, map_rate_pushes

MICROS_PER_SECOND = 1_000_000
LATE_AFTER_SECONDS = 3600


def map_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as one flat ``rate_changes`` row plus its ``source_key`` (one projection, no shuffle)."""
    return map_rate_pushes(read_documents(spark, folder))


def count_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of landed documents, repeats counted."""
    return profile.count_rows(read_documents(spark, folder))


ITEM_PROBE = "v.sr.tid"
"""One leaf of a result item: plucked across ``v.ir`` it has one entry per item, NULL items included, so its length
is the item count while a columnar scan reads that single leaf instead of the whole item list."""


def array_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per number of result items (NULL for a missing list)."""
    return profile.length_histogram(read_documents(spark, folder), pluck(F.col("v.ir"), ITEM_PROBE), "ir_length")


def _first_item_value():
    return first_item(F.col("v.ir")).getField("v")


def branch_presence(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents have an ``sr`` and how many an ``er`` branch in their first item (both counted in one scan)."""
    item = _first_item_value()
    return profile.presence_counts(read_documents(spark, folder), {"has_sr": item.getField("sr"), "has_er": item.getField("er")})


def distinct_hotel_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The ten smallest distinct raw hotel ids as stored, NULL first."""
    return profile.distinct_values(read_documents(spark, folder), F.col("v.h"), 10, "hotel_id")


def source_currency_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Currencies of the first item's ``sr`` branch only, most frequent first."""
    currency = _first_item_value().getField("sr").getField("ur").getField("r").getField("c")
    return profile.value_counts(read_documents(spark, folder), currency, "currency")


def source_stay_date_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last UTC stay date and the number of distinct stay dates."""
    return profile.date_span(read_documents(spark, folder), utc_date(F.col("_id.a")))


def sample_source_rate_codes(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Up to ``n`` example ``sr`` rate-code lists of documents whose first item has an ``sr`` branch."""
    docs = read_documents(spark, folder)
    codes = collect_leaves(F.col("v.ir.v"), ("sr",), "ir", "rc")
    return (
        docs.where(_first_item_value().getField("sr").isNotNull())
        .select(codes.alias("rate_codes"))
        .where(F.array_size("rate_codes") > 0)
        .limit(n)
    )


def profile_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every path of the declared document schema with its type and how many documents hold a value there."""
    return profile.profile_paths(read_documents(spark, folder), STORED_DOCUMENT_SCHEMA)


def project_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Key, stay instant, raw hotel id and modification instant lifted to top-level columns."""
    return lift_paths(
        read_documents(spark, folder),
        {"source_key": "_id.k", "stay_instant": "_id.a", "hotel_raw": "v.h", "modified_instant": "v.a"},
    )


def object_id_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Creation day hidden in object-id style transaction ids (24 hex digits; first 8 are epoch seconds)."""
    tid = first_field("tid")
    return (
        read_documents(spark, folder)
        .select(F.col("_id.k").alias("source_key"), tid.alias("transaction_id"))
        .where(F.col("transaction_id").rlike(OBJECT_ID_PATTERN))
        .select("source_key", "transaction_id", object_id_date(F.col("transaction_id")).alias("created_date"))
    )


def document_keys_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each compound key as JSON text that keeps its field names."""
    return read_documents(spark, folder).select(
        F.col("_id.k").alias("source_key"), struct_as_json(F.col("_id")).alias("id_text")
    )


def document_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each whole document as JSON text, field names and NULL fields kept."""
    docs = read_documents(spark, folder)
    return docs.select(
        F.col("_id.k").alias("source_key"),
        struct_as_json(F.struct(*[F.col(c) for c in docs.columns])).alias("doc_json"),
    )


def preview_documents(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Any ``n`` whole documents as JSON text, for a look at their nested structure."""
    return document_json(spark, folder).limit(n)


def hotel_prefix_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel ids that two or more distinct raw spellings collapse onto once the prefix is stripped.

    Documents are first counted per raw spelling (map-side partial counts, so a hotel holding a large share of the
    documents costs one row per task); only the distinct spellings reach the grouping by stripped id.
    """
    per_raw = (
        read_documents(spark, folder)
        .where(F.col("v.h").isNotNull())
        .groupBy(F.col("v.h").alias("raw"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grouped = per_raw.groupBy(strip_prefix(F.col("raw"), HOTEL_PREFIX).alias("hotel_id")).agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sort_array(F.collect_list("raw")).alias("raw_values"),
        F.sum("n").alias("documents"),
    )
    return grouped.where(F.col("spellings") >= 2).select("hotel_id", "raw_values", F.col("documents").cast("bigint"))


def branch_currency_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of different currencies stated by the first item's two branches, with document counts."""
    item = _first_item_value()
    sr = item.getField("sr").getField("ur").getField("r").getField("c")
    er = item.getField("er").getField("ur").getField("r").getField("c")
    return (
        read_documents(spark, folder)
        .select(sr.alias("sr_currency"), er.alias("er_currency"))
        .where(F.col("sr_currency").isNotNull() & F.col("er_currency").isNotNull() & (F.col("sr_currency") != F.col("er_currency")))
        .groupBy("sr_currency", "er_currency")
        .agg(F.count(F.lit(1)).alias("documents"))
    )


# Scalar fields the mapping takes from the first item's sr branch, falling back to er: report name and leaf path.
BRANCH_FIELDS = [
    ("transaction_id", "tid"),
    ("channel", "ri"),
    ("room_type", "pid"),
    ("rate", "ur.r.v"),
    ("currency", "ur.r.c"),
]


def branch_field_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Per mapped scalar field: documents whose first item holds it in both branches, and how many of them disagree.

    The mapping keeps the sr value wherever both are present, so a disagreement is a value the target silently
    drops. Values are compared exactly. All fields are counted in one scan, then turned into one row per field.
    """
    item = _first_item_value()

    def leaf(branch: str, path: str) -> Column:
        col = item.getField(branch)
        for part in path.split("."):
            col = col.getField(part)
        return col

    counts = []
    for name, path in BRANCH_FIELDS:
        sr, er = leaf("sr", path), leaf("er", path)
        both = sr.isNotNull() & er.isNotNull()
        counts += [F.count_if(both).alias(f"{name}_both"), F.count_if(both & (sr != er)).alias(f"{name}_differ")]
    totals = read_documents(spark, folder).agg(*counts)
    rows = F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(f"{name}_both").alias("documents_with_both"), F.col(f"{name}_differ").alias("documents_disagreeing"))
        for name, _ in BRANCH_FIELDS
    ])
    return totals.select(F.inline(rows))


def dropped_item_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rates on result items after the first, which the one-row-per-document mapping does not keep."""
    # Rates are plucked across the items per branch (two leaves read, not whole items) and compared position by
    # position.
    has_rate = F.zip_with(
        pluck(F.col("v.ir"), "v.sr.ur.r.v"), pluck(F.col("v.ir"), "v.er.ur.r.v"), lambda a, b: a.isNotNull() | b.isNotNull()
    )
    dropped = F.coalesce(F.array_size(F.filter(has_rate, lambda x, i: (i >= 1) & x)), F.lit(0))
    return (
        read_documents(spark, folder)
        .select(dropped.alias("n"))
        .agg(F.count_if(F.col("n") > 0).alias("documents_affected"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("items_dropped"))
    )


def late_arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC arrival day: documents with a modification time, how many landed over an hour late, and the worst delay."""
    delay = F.unix_micros("arrived_at") - F.unix_micros("v.a")
    return (
        read_documents(spark, folder)
        .where(F.col("v.a").isNotNull())
        .select(utc_date(F.col("arrived_at")).alias("arrival_day"), delay.alias("delay_us"))
        .groupBy("arrival_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay_us") > LATE_AFTER_SECONDS * MICROS_PER_SECOND).alias("late_rows"),
            (F.max("delay_us") / F.lit(float(MICROS_PER_SECOND))).alias("max_delay_seconds"),
        )
    )


def find_redelivered_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Document keys delivered more than once, with copies and distinct versions (deep comparison, arrival ignored).

    Versions are compared by a fingerprint of the whole document, so only a key and 16 bytes per row are shuffled.
    """
    return (
        read_documents(spark, folder)
        .where(F.col("_id.k").isNotNull())
        .groupBy(F.col("_id.k").alias("source_key"))
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(value_fingerprint(F.col("_id"), F.col("v"))).alias("versions"))
        .where(F.col("copies") > 1)
    )


def document_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """For keys seen in several versions: how many, the modification span and the distinct rates they map to."""
    modified = F.coalesce(F.col("v.a"), F.col("_id.a"))
    return (
        read_documents(spark, folder)
        .where(F.col("_id.k").isNotNull())
        .groupBy(F.col("_id.k").alias("source_key"))
        .agg(
            F.count_distinct(value_fingerprint(F.col("_id"), F.col("v"))).alias("versions"),
            F.min(modified).alias("first_modified"),
            F.max(modified).alias("last_modified"),
            F.count_distinct(first_field("ur.r.v").cast("double")).alias("rates_seen"),
        )
        .where(F.col("versions") >= 2)
    )


def investigate_source(spark: SparkSession, folder: str) -> DataFrame:
    """The source profile run as one report: ``section``, ``item``, ``value`` rows.

    Sections: schema paths, row count, item-count histogram, branch presence, hotel sample, currency counts,
    stay-date span and sample rate codes. All single figures come from one scan.
    """

    def rows(section: str, df: DataFrame, item, value) -> DataFrame:
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"), value.cast("string").alias("value"))

    item, day = _first_item_value(), utc_date(F.col("_id.a"))
    metrics = {
        **{
            ("schema", f"{path} {kind.simpleString()}"): F.count_if(profile.presence(None, steps))
            for path, kind, steps in profile.schema_paths(STORED_DOCUMENT_SCHEMA)
        },
        ("row_count", "documents"): F.count(F.lit(1)),
        ("branch_presence", "has_sr"): F.count_if(item.getField("sr").isNotNull()),
        ("branch_presence", "has_er"): F.count_if(item.getField("er").isNotNull()),
        ("stay_dates", "min_date"): F.min(day),
        ("stay_dates", "max_date"): F.max(day),
        ("stay_dates", "unique_dates"): F.count_distinct(day),
    }
    parts = [
        profile.metric_rows(read_documents(spark, folder), metrics),
        rows("ir_length", array_length_histogram(spark, folder), F.coalesce(F.col("ir_length").cast("string"), F.lit("null")), F.col("count")),
        rows("hotel_sample", distinct_hotel_sample(spark, folder), F.col("hotel_id"), F.lit(None)),
        rows("currency", source_currency_counts(spark, folder), F.col("currency"), F.col("count")),
        rows("sample_rate_codes", sample_source_rate_codes(spark, folder), F.to_json("rate_codes"), F.lit(None)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


HOTEL_SPELLINGS = [
    ("surrounding_space", r"^ | \z"),
    ("prefixed", r"^ho[0-9]+\z"),
    ("bare_digits", r"^[0-9]+\z"),
    ("doubled_prefix", r"^hoho[0-9]+\z"),
    ("prefix_other_case", r"^(HO|Ho|hO)[0-9]+\z"),
]
"""Spelling patterns of raw hotel ids, tested in this order; anything else is ``empty`` or ``other``."""


def hotel_id_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and distinct raw hotel ids per spelling pattern, to decide how ids should be normalised.

    Raw ids are first counted per distinct spelling (map-side partial counts absorb the hotels with the most
    documents), and only the distinct spellings are classified.
    """
    per_raw = read_documents(spark, folder).groupBy(F.col("v.h").alias("raw")).agg(F.count(F.lit(1)).alias("n"))
    raw = F.col("raw")
    pattern = F.when(raw.isNull(), "null")
    for name, regex in HOTEL_SPELLINGS:
        pattern = pattern.when(raw.rlike(regex), name)
    pattern = pattern.when(raw == "", "empty").otherwise("other")
    return per_raw.groupBy(pattern.alias("pattern")).agg(
        F.sum("n").cast("bigint").alias("documents"), F.count(F.lit(1)).alias("distinct_values")
    )


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Key paths in the JSON export that the declared document schema (``_id`` and ``v``) does not know.

    One row per undeclared path with the number of export lines (repeats counted) whose body, a JSON object,
    holds it; shows which new fields upstream writers have started to send before the mapping drops them.
    """
    return profile.undeclared_paths(read_json_lines(spark, folder), "body", DOCUMENT_SCHEMA)


def scan_inferred_json(spark: SparkSession, folder: str) -> DataFrame:
    """The nested schema that the JSON export's documents suggest, with the number of documents holding each path.

    The path ``(no document)`` counts the lines that no schema can read.
    """
    read = scan_inferred(read_json_lines(spark, folder))
    lost = F.when(F.col("document").isNull(), 1).alias("(no document)")
    return profile.profile_paths(read.select("document.*", lost))


def inferred_read_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: its lines, and how many a read with an inferred schema takes as documents, as empty, or cannot read.

    A document is one complete JSON object with nothing but white space around it. Every line is in exactly one of the three.
    """
    read = scan_inferred(read_json_lines(spark, folder))
    blank = F.btrim(F.coalesce("body", F.lit("")), F.lit(JSON_SPACE)) == ""
    document = F.col("document").isNotNull()
    return read.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(document).alias("documents"),
        F.count_if(blank).alias("empty_lines"),
        F.count_if(~document & ~blank).alias("unreadable_lines"),
    )


def json_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Paths of the JSON export that hold values of more than one kind, with the number of lines per kind.

    There an inferred schema falls back to text and a declared one loses values. Kinds are string, number, boolean, array and
    object; an object whose keys all start with ``$`` is a single value named by its keys. Nulls have no kind.
    """
    kinds = profile.path_kinds(read_json_lines(spark, folder), "body")
    several = F.count(F.lit(1)).over(Window.partitionBy("path")) > 1
    return kinds.withColumn("_several", several).where("_several").drop("_several")


def plan_load_ranges(spark: SparkSession, folder: str, pieces: int = 30) -> DataFrame:
    """Stay ranges for a ranged load that hold about equal numbers of documents, with their exact counts.

    Fixed calendar ranges load uneven amounts when documents bunch on some stay dates; these ranges are cut at
    approximate quantiles of the stay instant instead, in one pass over that single column. The planned ranges are
    kept with a reliable checkpoint, so the counts and any load that uses them see the same boundaries. Returns
    ``range_id, range_start, range_end, documents``, plus a row with NULL range for documents with no stay instant.
    """
    docs = read_documents(spark, folder)
    checkpoint_root(spark)
    ranges = loads.balanced_ranges(docs, F.col("_id.a"), pieces).checkpoint(eager=True)
    per_range = loads.assign_ranges(docs.select("_id.a"), F.col("a"), ranges).groupBy("range_id").agg(
        F.count(F.lit(1)).alias("documents")
    )
    planned = ranges.join(per_range, "range_id", "left").select(
        "range_id", "range_start", "range_end", F.coalesce("documents", F.lit(0)).alias("documents")
    )
    unplaced = (
        per_range.where(F.col("range_id").isNull())
        .agg(F.coalesce(F.sum("documents"), F.lit(0)).cast("bigint").alias("documents"))
        .select(
            F.lit(None).cast("int").alias("range_id"),
            F.lit(None).cast("timestamp").alias("range_start"),
            F.lit(None).cast("timestamp").alias("range_end"),
            "documents",
        )
    )
    return planned.unionByName(unplaced)

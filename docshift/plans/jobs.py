"""Rate-push load jobs that write: migrations, ranged and resumable loads, merges, repairs, snapshots, trials.

Every job reads the documents (and other inputs) from ``folder`` and writes to the table handles and folders the
caller passes: ``target`` is a :class:`~docshift.sources.tables.ParquetTable` or
:class:`~docshift.sources.tables.JdbcTable` holding ``rate_changes``; ``work`` is a fresh folder for this run's
staging data (see :func:`docshift.session.new_work_folder`). Jobs remove only staging folders they create.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docshift.functions.columns import ROW_KEY, row_key
from docshift.functions.documents import is_json_object, parse_documents
from docshift.operators import loads
from docshift.operators.contracts import convert_text_rows, split_violations
from docshift.operators.mapping import key_sample_predicate
from docshift.plans.common import read_contract, read_documents, read_flat_export, read_json_lines, read_ranges, read_target
from docshift.plans.rate_push import (
    DOCUMENT_SCHEMA,
    KEYED_COLUMNS,
    MAPPED_COLUMNS,
    SOURCE_TABLE,
    STORED_DOCUMENT_SCHEMA,
    item_rates,
    map_rate_pushes,
)
from docshift.session import table_path
from docshift.sources.readers import scan_partitioned
from docshift.sources.sinks import write_partitioned

TRIAL_FRACTION = 0.01


def migrate_documents(spark: SparkSession, folder: str, target) -> DataFrame:
    """Map every document and append the rows to the target; returns the appended rows (keys left to the target)."""
    before = target.append(map_rate_pushes(read_documents(spark, folder)))
    return target.added_since(before).select(*KEYED_COLUMNS)


def migrate_batched_parallel(
    spark: SparkSession, folder: str, target, read_parts: int = 100, batch_size: int = 10_000, writers: int = 50
) -> DataFrame:
    """The full migration with the read split into ``read_parts`` pieces and writes of at most ``batch_size`` rows
    per insert batch (rows per file for a Parquet target) by at most ``writers`` concurrent writers."""
    docs = scan_partitioned(spark, table_path(folder, SOURCE_TABLE), STORED_DOCUMENT_SCHEMA, read_parts)
    before = target.append(map_rate_pushes(docs), batch_size=batch_size, writers=writers)
    return target.added_since(before).select(*KEYED_COLUMNS)


def documents_in_range(spark: SparkSession, folder: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The documents whose stay instant lies in ``[start, end)``; storage skips what cannot hold the range."""
    stay = F.col("_id.a")
    return read_documents(spark, folder).where((stay >= F.lit(start)) & (stay < F.lit(end)))


def load_date_range(
    spark: SparkSession,
    folder: str,
    target,
    start: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Append the documents whose stay instant lies in ``[start, end)``; returns the appended rows.

    Documents without a stay instant lie in no range.
    """
    before = target.append(map_rate_pushes(documents_in_range(spark, folder, start, end)))
    return target.added_since(before).select(*KEYED_COLUMNS)


def migrate_item_rates(spark: SparkSession, folder: str, child) -> DataFrame:
    """Append one row per branch of every result item to the table ``child``; returns the appended rows' table.

    The main mapping keeps the first item's rate only; here each branch's own values are kept, never mixed with those of
    the other branch.
    """
    child.append(item_rates(read_documents(spark, folder)))
    return child.read()


def publish_validated_migration(spark: SparkSession, folder: str, target, staging, work: str) -> DataFrame:
    """Migrate into ``staging``, compare it with the source month by month, and replace ``target`` only if all agree.

    Rows that break the contract go to a quarantine under ``work``. Returns ``month, source_rows, quarantined_rows,
    staged_rows, matches``, one row per stay month. A failed write or a month that differs leaves the target untouched.
    """
    valid, violating = split_violations(map_rate_pushes(read_documents(spark, folder)), read_contract(spark, folder))
    violating.write.mode("errorifexists").parquet(f"{work}/quarantine")
    staging.overwrite(valid)
    month = F.trunc("stay_date", "MM").alias("month")
    compared = loads.multiset_match_by_key(
        valid.select(month, *KEYED_COLUMNS), staging.read().select(month, *KEYED_COLUMNS), "month", ["month", *KEYED_COLUMNS]
    )
    quarantined = spark.read.parquet(f"{work}/quarantine").select(
        month, F.lit(0).alias("left_rows"), F.lit(0).alias("right_rows"), F.lit(True).alias("matched"), F.lit(1).alias("bad")
    )
    report = compared.withColumn("bad", F.lit(0)).unionByName(quarantined).groupBy("month").agg(
        F.sum(F.col("left_rows") + F.col("bad")).cast("bigint").alias("source_rows"),
        F.sum("bad").cast("bigint").alias("quarantined_rows"),
        F.sum("right_rows").cast("bigint").alias("staged_rows"),
        F.bool_and("matched").alias("matches"),
    )
    report.write.mode("errorifexists").parquet(f"{work}/report")
    report = spark.read.parquet(f"{work}/report")
    if report.where(~F.col("matches")).isEmpty():
        target.overwrite(staging.read(), keep_keys=True)
    return report


def load_flat_export(spark: SparkSession, folder: str, target, quarantine_path: str) -> DataFrame:
    """Convert the flat text export to the contract's types and append it; rows that do not fit go to a quarantine.

    The quarantine holds ``line_no`` and the offending columns. Returns the loaded rows with their ``line_no``.
    """
    converted = convert_text_rows(read_flat_export(spark, folder), read_contract(spark, folder), keep=("line_no",))
    rejected = converted.where(F.array_size("offending_columns") > 0)
    rejected.select("line_no", "offending_columns").write.mode("append").parquet(quarantine_path)
    loaded = converted.where(F.array_size("offending_columns") == 0)
    target.append(loaded.drop("line_no", "offending_columns"))
    return loaded.select("line_no", *MAPPED_COLUMNS)


def source_key_candidates(mapped: DataFrame, keyless: DataFrame) -> DataFrame:
    """``id, candidates, source_key`` per row of ``keyless``: how many keys map to exactly its values, and the key if only one does."""
    row = row_key(MAPPED_COLUMNS)
    found = mapped.groupBy(*row).agg(F.count_distinct("source_key").alias("candidates"), F.min("source_key").alias("_key"))
    return keyless.select("id", *row).join(found, ROW_KEY, "left").select(
        "id",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("_key")).alias("source_key"),
    )


def backfill_source_keys(spark: SparkSession, folder: str, target, work: str) -> DataFrame:
    """Give target rows without a source key the key of the only document that maps to them.

    Returns ``id, candidates, source_key`` per such row: the number of document keys mapping to exactly its values, and the
    key if there is one only. All other rows and columns stay as they are.
    """
    keyless = target.read().where(F.col("source_key").isNull())
    report = source_key_candidates(map_rate_pushes(read_documents(spark, folder)), keyless)
    report.write.mode("errorifexists").parquet(f"{work}/source-keys")
    report = spark.read.parquet(f"{work}/source-keys")
    keys = report.where(F.col("source_key").isNotNull()).select("id", F.col("source_key").alias("_found"))
    filled = target.read().join(keys, "id", "left").withColumn("source_key", F.coalesce("source_key", "_found"))
    target.overwrite(filled.drop("_found"), keep_keys=True)
    return report


RATE_SERIES = ["hotel_id", "stay_date", "target_id", "room_type_id", "hotel_currency_code"]
"""Columns naming what a rate is for; the changes of one such rate form a series in time."""


def fill_previous_rates(spark: SparkSession, target) -> DataFrame:
    """Set each row's previous published rate to that of the latest earlier change of the same rate, else 0.0.

    Changes without a rate are passed over; of several at one instant the one with the greatest id counts. Rows lacking a
    value that names the series or the instant have no earlier change. Returns ``id, prev_published_rate``.
    """
    rows = target.read()
    complete = F.lit(True)
    for name in [*RATE_SERIES, "modified_timestamp"]:
        complete = complete & F.col(name).isNotNull()
    micros = F.unix_micros("modified_timestamp")
    # Incomplete rows are spread by id: together they would form one huge group.
    series = Window.partitionBy(*RATE_SERIES, F.when(~complete, F.col("id"))).orderBy(micros)
    change = F.when(F.col("new_published_rate").isNotNull(), F.struct(micros, F.col("id"), F.col("new_published_rate").alias("rate")))
    earlier = F.max(change).over(series.rangeBetween(Window.unboundedPreceding, -1))
    previous = F.when(complete, earlier.getField("rate"))
    target.overwrite(rows.withColumn("prev_published_rate", F.coalesce(previous, F.lit(0.0))), keep_keys=True)
    return target.read().select("id", "prev_published_rate")


def build_current_rates(spark: SparkSession, folder: str, current) -> DataFrame:
    """Write the rates now in force to the table ``current``: of every rate's changes the latest, at one instant the greatest id.

    A rate is named by hotel, stay date, channel and room type. Changes lacking one of these, the instant or the rate don't count.
    """
    series = ["hotel_id", "stay_date", "target_id", "room_type_id"]
    rows = read_target(spark, folder).dropna(subset=[*series, "modified_timestamp", "new_published_rate"])
    values = ["id", "new_published_rate", "hotel_currency_code", "modified_timestamp"]
    latest = rows.groupBy(*series).agg(F.max_by(F.struct(*values), F.struct("modified_timestamp", "id")).alias("_latest"))
    current.overwrite(latest.select(*series, "_latest.*"), keep_keys=True)
    return current.read()


CODE_COLUMNS = ["target_id", "room_type_id", "hotel_currency_code", "rate_sent_currency_code"]


def harmonise_target_codes(spark: SparkSession, target) -> DataFrame:
    """Give every channel, room type, currency and hotel one spelling in the target; returns ``id`` and the five columns.

    Codes that differ only in case or surrounding white space take their commonest spelling, on a tie the first by code point.
    Hotel ids lose white space, ``ho`` prefixes and a hyphen if only digits remain, and stay as they are otherwise.
    """
    space = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
    rows = target.read()
    bare = {c: F.regexp_replace(c, space, "") for c in [*CODE_COLUMNS, "hotel_id"]}
    entries = F.array(*[F.struct(F.lit(c).alias("column"), bare[c].alias("spelling")) for c in CODE_COLUMNS])
    spellings = rows.select(F.inline(entries)).where("spelling is not null").groupBy("column", "spelling").count()
    chosen = spellings.groupBy("column", F.lower("spelling").alias("code")).agg(
        F.min_by("spelling", F.struct(-F.col("count"), F.col("spelling"))).alias("chosen")
    ).persist()
    digits = F.regexp_replace(bare["hotel_id"], "^(?i:ho)*-?", "")
    rows = rows.withColumn("hotel_id", F.when(digits.rlike(r"^[0-9]+\z"), digits).otherwise(F.col("hotel_id")))
    try:
        # Few codes as a rule. Counting them first tells Spark their size: it then broadcasts them and leaves the target's rows
        # where they are, instead of gathering those of a frequent code. Only codes too many to broadcast cost a shuffle.
        chosen.count()
        for c in CODE_COLUMNS:
            found = chosen.where(F.col("column") == c).select(F.col("code").alias("_code"), F.col("chosen").alias("_chosen"))
            rows = rows.join(found, F.lower(bare[c]) == F.col("_code"), "left").withColumn(c, F.col("_chosen")).drop("_code", "_chosen")
        target.overwrite(rows, keep_keys=True)
    finally:
        chosen.unpersist()
    return target.read().select("id", "hotel_id", *CODE_COLUMNS)


def _documents_by_range(spark: SparkSession, folder: str, ranges: DataFrame) -> DataFrame:
    """The mapped documents with the id of the range that holds their stay instant."""
    mapped = map_rate_pushes(read_documents(spark, folder), keep=("_id",))
    return loads.assign_ranges(mapped, F.col("_id.a"), ranges).drop("_id")


def migrate_in_date_ranges(spark: SparkSession, folder: str, target, ranges: DataFrame | None = None) -> DataFrame:
    """Load the documents by stay range, each range as a batch of its own; report rows per range and rows in none.

    The ranges are ``load_ranges`` unless ``ranges`` is given (for example the ranges of
    :func:`docshift.plans.source_queries.plan_load_ranges`, which hold about equal numbers of documents).
    """
    if ranges is None:
        ranges = read_ranges(spark, folder)
    return loads.load_in_ranges(_documents_by_range(spark, folder, ranges), ranges, target)


def retry_failed_ranges(
    spark: SparkSession, folder: str, target, write_hook: Callable[[int, DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Ranged load that recounts each range in the target and reloads a wrong range, at most three rounds."""
    ranges = read_ranges(spark, folder)
    return loads.retry_ranges(_documents_by_range(spark, folder, ranges), ranges, target, 3, write_hook=write_hook)


def resume_interrupted_migration(spark: SparkSession, folder: str, target, work: str) -> DataFrame:
    """Append only documents whose key the target does not hold yet; returns the appended rows.

    The loaded keys are staged before anything is written, so a rerun finds them and appends nothing.
    """
    loaded = loads.stage_keys(target.read(), "source_key", f"{work}/loaded-keys")
    docs = read_documents(spark, folder)
    missing = loads.rows_not_loaded(docs, F.col("_id.k"), loaded, "source_key")
    before = target.append(map_rate_pushes(missing))
    return target.added_since(before).select(*KEYED_COLUMNS)


def load_with_progress(spark: SparkSession, folder: str, target) -> DataFrame:
    """Append the mapped documents and report the number of rows the load handled."""
    n = loads.load_with_progress(map_rate_pushes(read_documents(spark, folder)), target)
    return spark.createDataFrame([(n,)], "rows_loaded bigint")


def write_append(spark: SparkSession, folder: str, target) -> DataFrame:
    """Append the mapped documents, keys generated by the target; returns the whole target afterwards."""
    target.append(map_rate_pushes(read_documents(spark, folder)))
    return target.read()


def write_overwrite(spark: SparkSession, folder: str, target) -> DataFrame:
    """Replace the target's rows with the mapped documents (new keys), keeping its definition."""
    target.overwrite(map_rate_pushes(read_documents(spark, folder)))
    return target.read()


def merge_latest_versions(spark: SparkSession, folder: str, target) -> DataFrame:
    """Upsert documents by source key so each key ends with one row holding its latest version.

    Latest means greatest modification time, then greatest arrival. Existing rows keep their smallest id; new keys
    get new ids; rows with NULL key are untouched. Returns the target's keyed rows afterwards.
    """
    mapped = map_rate_pushes(read_documents(spark, folder), keep=("arrived_at",))
    latest = loads.latest_per_key(mapped, "source_key", [F.col("modified_timestamp"), F.col("arrived_at")]).drop("arrived_at")
    merged = loads.merge_by_key(target.read(), latest, "source_key", "id", target.max_key())
    target.overwrite(merged, keep_keys=True)
    return target.read().where(F.col("source_key").isNotNull()).select(*KEYED_COLUMNS)


def repair_duplicate_loads(spark: SparkSession, target) -> DataFrame:
    """Remove rows written twice (equal in every column but id), keeping the smallest id; returns the target."""
    target.overwrite(loads.drop_duplicate_rows(target.read(), "id"), keep_keys=True)
    return target.read()


def snapshot_then_reload(spark: SparkSession, folder: str, target, work: str) -> DataFrame:
    """Snapshot the target, replace it with a fresh full mapping, and restore the snapshot if the load fails."""
    snap = f"{work}/snapshot"
    target.save_snapshot(snap)
    try:
        target.overwrite(map_rate_pushes(read_documents(spark, folder)))
    except Exception:
        target.restore_snapshot(snap)
        raise
    return target.read().select(*KEYED_COLUMNS)


def snapshot_restore_target(spark: SparkSession, target, work: str, load: Callable[[], None]) -> DataFrame:
    """Snapshot the target, run ``load``, then roll it back from the snapshot; returns the restored target."""
    snap = f"{work}/snapshot"
    target.save_snapshot(snap)
    try:
        load()
    finally:
        target.restore_snapshot(snap)
    return target.read()


def trial_load_sample(spark: SparkSession, folder: str, target, trial) -> DataFrame:
    """Load about 1% of document keys (chosen by key hash) into a trial table and compare with the target per key.

    Returns ``source_key, sample_rows, target_rows, matched``; the target is filtered by the same key predicate,
    so no join against the whole target is needed.
    """
    chosen = key_sample_predicate(F.col("_id.k"), TRIAL_FRACTION)
    trial.append(map_rate_pushes(read_documents(spark, folder).where(chosen)))
    sample = trial.read().select(*KEYED_COLUMNS)
    in_target = target.read().where(key_sample_predicate(F.col("source_key"), TRIAL_FRACTION)).select(*KEYED_COLUMNS)
    per_key = loads.multiset_match_by_key(sample, in_target, "source_key", KEYED_COLUMNS)
    return per_key.where(F.col("left_rows") > 0).select(
        "source_key", F.col("left_rows").alias("sample_rows"), F.col("right_rows").alias("target_rows"), "matched"
    )


def parse_json_export(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(mapped, unreadable)``: export lines holding a JSON object, mapped with their ``line_no``; and the others."""
    readable = is_json_object(F.col("body"))
    docs = lines.where(readable).select("line_no", parse_documents(F.col("body"), DOCUMENT_SCHEMA).alias("_doc")).select("line_no", "_doc.*")
    bad = lines.where(~readable).select("file_name", "line_no", "body")
    return map_rate_pushes(docs, keep=("line_no",)), bad


def migrate_json_export(spark: SparkSession, folder: str, target, quarantine_path: str) -> DataFrame:
    """Migrate a JSON-lines export: quarantine unreadable lines, map and append the rest; returns mapped rows."""
    mapped, bad = parse_json_export(read_json_lines(spark, folder))
    bad.write.mode("append").parquet(quarantine_path)
    target.append(mapped.drop("line_no"))
    return mapped


def load_with_contract_check(spark: SparkSession, folder: str, target, quarantine_path: str) -> DataFrame:
    """Check mapped rows against the declared contract; append valid rows, quarantine the others with reasons.

    Returns ``source_key, reasons`` of the quarantined rows.
    """
    mapped = map_rate_pushes(read_documents(spark, folder))
    valid, violating = split_violations(mapped, read_contract(spark, folder))
    violating.write.mode("append").parquet(quarantine_path)
    target.append(valid)
    return spark.read.parquet(quarantine_path).select("source_key", "reasons")


def reload_quarantined(
    spark: SparkSession,
    folder: str,
    target,
    quarantine_path: str,
    work: str,
    documents: DataFrame | None = None,
) -> DataFrame:
    """Reload the documents whose rows a contract check quarantined, once their values are fixed upstream.

    The current versions of the documents (``documents``, by default those in ``folder``) are mapped again, but
    only for keys in the quarantine at ``quarantine_path``, and checked against the contract once more. Rows that
    now pass and that the target does not already hold (compared as a multiset per key, so rows of the same key
    that loaded the first time are not doubled) are appended; rows that still break the contract go to a new
    quarantine under ``work``. The quarantined keys and both row sets are staged before the append, so the target
    is never read while it is written and the report does not change once written. The mapped rows of those keys are
    staged too, so the documents are read and mapped once, and only these rows are checked.

    Returns one row per quarantined key: ``source_key, quarantined_rows, reloaded_rows, still_violating_rows,
    reasons`` (sorted reasons the key's rows still break). Quarantined rows without a key cannot be traced to a
    document; they appear under a NULL key with nothing reloaded.
    """
    key = "source_key"
    quarantine = spark.read.parquet(quarantine_path)
    keys = loads.stage_keys(quarantine, key, f"{work}/quarantined-keys")
    docs = documents if documents is not None else read_documents(spark, folder)
    map_rate_pushes(docs).join(keys, key, "left_semi").write.mode("overwrite").parquet(f"{work}/current")
    current = spark.read.parquet(f"{work}/current")
    fresh, still = loads.reloadable_rows(current, keys, target.read(), read_contract(spark, folder), key, KEYED_COLUMNS)
    fresh.write.mode("overwrite").parquet(f"{work}/reload")
    still.write.mode("overwrite").parquet(f"{work}/still-quarantined")
    fresh = spark.read.parquet(f"{work}/reload")
    still = spark.read.parquet(f"{work}/still-quarantined")
    target.append(fresh)

    def tally(df: DataFrame, quarantined: int, reloaded: int, violating: int, reasons) -> DataFrame:
        return df.select(
            key,
            F.lit(quarantined).alias("_q"),
            F.lit(reloaded).alias("_f"),
            F.lit(violating).alias("_s"),
            reasons.cast("array<string>").alias("_why"),
        )

    tallies = (
        tally(quarantine, 1, 0, 0, F.lit(None))
        .unionByName(tally(fresh, 0, 1, 0, F.lit(None)))
        .unionByName(tally(still, 0, 0, 1, F.col("reasons")))
    )
    return tallies.groupBy(key).agg(
        F.sum("_q").cast("bigint").alias("quarantined_rows"),
        F.sum("_f").cast("bigint").alias("reloaded_rows"),
        F.sum("_s").cast("bigint").alias("still_violating_rows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_why")))).alias("reasons"),
    )


def split_export_violations(spark: SparkSession, folder: str, valid_path: str, violating_path: str) -> DataFrame:
    """Split the flat text export into rows that can load and rows that break a length or NOT NULL rule."""
    export = read_flat_export(spark, folder)
    valid, violating = split_violations(export, read_contract(spark, folder), skip=("rate_codes",))
    valid.write.mode("overwrite").parquet(valid_path)
    violating.write.mode("overwrite").parquet(violating_path)
    return spark.read.parquet(violating_path).select("line_no", "reasons")


def write_partitioned_by_stay_date(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Write the mapped rows to a folder partitioned by stay date; report rows per partition as read back.

    Rows are range-partitioned on (stay date, source key) before the write, so each task covers a contiguous run
    of dates and writes few files per date, while a date holding a large share of rows is still split across
    several tasks by key.
    """
    mapped = map_rate_pushes(read_documents(spark, folder))
    write_partitioned(mapped, out_path, ["stay_date"], spread_by=["source_key"])
    back = spark.read.schema(mapped.schema).parquet(out_path)
    return back.groupBy("stay_date").agg(F.count(F.lit(1)).alias("row_count"))

"""Load operators: ranged, resumable, retried, merged and repaired loads into a writable table.

Each operator takes already-mapped rows (or a mapping function) and a table handle from
:mod:`docshift.sources.tables`, so the same code loads a Parquet folder or a JDBC table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from docshift.functions.columns import utc_day_number
from docshift.operators.contracts import split_violations
from docshift.session import checkpoint_root, new_work_folder
from docshift.sources.tables import BATCH_COLUMN, remove_own_folder


def load_with_progress(rows: DataFrame, target, batch_size: int | None = None, writers: int | None = None) -> int:
    """Append rows and return how many the write handled, counted during the write itself (no second scan)."""
    obs = Observation("docshift_load")
    target.append(rows.observe(obs, F.count(F.lit(1)).alias("rows")), batch_size=batch_size, writers=writers)
    return int(obs.get["rows"])


def assign_ranges(df: DataFrame, instant: Column, ranges: DataFrame, range_id: str = "range_id") -> DataFrame:
    """Tag each row with the id of the half-open range ``[range_start, range_end)`` holding ``instant`` (NULL if none).

    Ranges must not overlap. Each range is expanded to the UTC days it touches and joined on the day, so no row is
    compared with ranges elsewhere; the exact bounds are part of the join condition, which keeps rows outside every range.
    """
    r = ranges.select(F.col(range_id).alias("_rid"), F.col("range_start").alias("_rs"), F.col("range_end").alias("_re"))
    last = F.timestamp_micros(F.unix_micros("_re") - 1)
    days = r.where("_rs < _re").withColumn("_range_day", F.explode(F.sequence(utc_day_number("_rs"), utc_day_number(last))))
    tagged = df.withColumn("_instant", instant).withColumn("_day", utc_day_number("_instant"))
    inside = (F.col("_instant") >= F.col("_rs")) & (F.col("_instant") < F.col("_re"))
    joined = tagged.join(days, (F.col("_day") == F.col("_range_day")) & inside, "left")
    return joined.withColumnRenamed("_rid", range_id).drop("_rs", "_re", "_instant", "_day", "_range_day")


def balanced_ranges(df: DataFrame, instant: Column, pieces: int, accuracy: int = 10_000) -> DataFrame:
    """At most ``pieces`` contiguous half-open ranges ``[range_start, range_end)`` holding about equal row counts.

    One pass computes the smallest and largest ``instant`` and its approximate ``1/pieces`` quantiles (rank error
    about ``1/accuracy`` of the rows) with bounded memory per task; the boundaries are the distinct values among
    them, so an instant holding many rows ends one range rather than producing empty ones. The first range starts at
    the smallest instant and the last ends just after the largest, so every non-NULL instant falls in exactly one
    range. Returns ``range_id`` (from 1), ``range_start``, ``range_end``; no rows when every instant is NULL.
    """
    if pieces < 1:
        raise ValueError("pieces must be at least 1")
    micros = F.unix_micros(instant)
    cuts = [i / pieces for i in range(1, pieces)]
    stats = df.agg(
        F.min(micros).alias("_lo"),
        F.max(micros).alias("_hi"),
        (F.percentile_approx(micros, cuts, accuracy) if cuts else F.array().cast("array<bigint>")).alias("_q"),
    ).where(F.col("_lo").isNotNull())
    inner = F.filter("_q", lambda q: (q > F.col("_lo")) & (q <= F.col("_hi")))
    bounds = F.array_sort(F.array_distinct(F.concat(F.array("_lo"), inner, F.array(F.col("_hi") + 1))))
    staged = stats.select(bounds.alias("_b"))
    ranges = F.transform(
        F.sequence(F.lit(1), F.size("_b") - 1),
        lambda i: F.struct(
            i.cast("int").alias("range_id"),
            F.timestamp_micros(F.get("_b", i - 1)).alias("range_start"),
            F.timestamp_micros(F.get("_b", i)).alias("range_end"),
        ),
    )
    return staged.select(F.inline(ranges))


def load_in_ranges(tagged: DataFrame, ranges: DataFrame, target, range_id: str = "range_id") -> DataFrame:
    """Load every range's rows as a batch of its own and report rows loaded per range, plus rows in no range.

    ``tagged`` holds mapped rows with a ``range_id`` column (see :func:`assign_ranges`); rows without a range are counted
    in a row with NULL range id and not loaded. Returns ``range_id, range_start, range_end, rows_loaded``.

    A batched table takes all ranges in one job, which also counts the rows outside, so the input is read once. Any other
    table gets one append per range.
    """
    spark = tagged.sparkSession
    outside = Observation("docshift_outside_ranges")
    if getattr(target, "batched", False):
        last = target.last_batch()
        counted = tagged.observe(outside, F.count_if(F.col(range_id).isNull()).alias("rows"))
        target.load_batches(_as_batches(counted.where(F.col(range_id).isNotNull()), range_id, last))
        counts = target.batch_counts(last).select((F.col(BATCH_COLUMN) - last).alias(range_id), F.col("count").alias("_n"))
        checkpoint_root(spark)
        counts = counts.checkpoint(eager=True)  # what this load added, whatever is loaded later
        missed = int(outside.get["rows"])
    else:
        staged, folder = _stage_by_range(tagged, range_id)
        per_range = {r[0]: r[1] for r in staged.groupBy(range_id).count().collect()}
        missed = per_range.pop(None, 0)
        for rid in sorted(per_range):
            target.append(staged.where(F.col(range_id) == rid).drop(range_id))
        remove_own_folder(spark, folder)
        counts = spark.createDataFrame(list(per_range.items()), f"{range_id} int, _n bigint")
    report = ranges.join(counts, range_id, "left").select(
        F.col(range_id).cast("int").alias(range_id), "range_start", "range_end", F.coalesce("_n", F.lit(0)).cast("bigint").alias("rows_loaded")
    )
    return report.unionByName(spark.createDataFrame([(None, None, None, missed)], report.schema))


def _stage_by_range(tagged: DataFrame, range_id: str) -> tuple[DataFrame, str]:
    """``tagged`` written to a new folder with a part per range, so that loading a range reads that part only."""
    folder = new_work_folder(tagged.sparkSession, "ranges")
    tagged.write.partitionBy(range_id).parquet(folder)
    return tagged.sparkSession.read.schema(tagged.schema).parquet(folder), folder


def _as_batches(rows: DataFrame, range_id: str, last: int) -> DataFrame:
    """``rows`` with the batch number of their range, counted on from the batch ``last``; range ids start at 1."""
    too_low = F.raise_error(F.lit("range ids must be at least 1")).cast("int")
    return rows.withColumn(BATCH_COLUMN, F.when(F.col(range_id) >= 1, (F.col(range_id) + last).cast("int")).otherwise(too_low)).drop(range_id)


def retry_ranges(
    tagged: DataFrame,
    ranges: DataFrame,
    target,
    max_rounds: int = 3,
    range_id: str = "range_id",
    write_hook: Callable[[int, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Load ranges, recount in the target what each range added, and reload ranges whose count is wrong.

    A range whose count differs from its number of rows in ``tagged`` has the rows it added removed and is loaded again in
    the next round, for at most ``max_rounds`` rounds in all. ``write_hook(round, rows)`` may alter what is written, to
    rehearse failures. Returns ``range_id, expected_rows, loaded_rows, rounds, status``.

    A batched table takes a round's ranges in one job, and a range loaded again replaces its own folder. In any other table a
    range's rows are the keys between the marks before and after its append, and removing them rewrites the table.
    """
    spark, batched = tagged.sparkSession, getattr(target, "batched", False)
    if not batched:
        tagged, folder = _stage_by_range(tagged, range_id)
    expected = {r[0]: r[1] for r in tagged.where(F.col(range_id).isNotNull()).groupBy(range_id).count().collect()}
    ids = sorted(r[0] for r in ranges.select(range_id).collect())
    rounds, loaded = dict.fromkeys(ids, 1), dict.fromkeys(ids, 0)
    last = target.last_batch() if batched else 0
    marks: dict[int, tuple[int, int]] = {}
    pending = [rid for rid in ids if rid in expected]
    for round_no in range(1, max_rounds + 1):
        if not pending:
            break
        rows = tagged.where(F.col(range_id).isin(pending))
        if write_hook is not None:
            rows = write_hook(round_no, rows)
        if batched:
            target.load_batches(_as_batches(rows, range_id, last))
            counts = {r[0] - last: r[1] for r in target.batch_counts(last).collect()}
        else:
            if marks:
                added = [F.col(target.key).between(low + 1, high) for low, high in (marks[rid] for rid in pending)]
                target.overwrite(target.read().where(~reduce(or_, added)), keep_keys=True)
            for rid in pending:
                marks[rid] = (target.append(rows.where(F.col(range_id) == rid).drop(range_id)), target.max_key())
            counts = {rid: target.read().where(F.col(target.key).between(marks[rid][0] + 1, marks[rid][1])).count() for rid in pending}
        for rid in pending:
            rounds[rid], loaded[rid] = round_no, counts.get(rid, 0)
        pending = [rid for rid in pending if loaded[rid] != expected[rid]]
    if not batched:
        remove_own_folder(spark, folder)
    results = [
        (rid, expected.get(rid, 0), loaded[rid], rounds[rid], "failed" if rid in pending else "complete") for rid in ids
    ]
    return spark.createDataFrame(
        results, "range_id int, expected_rows bigint, loaded_rows bigint, rounds int, status string"
    )


def stage_keys(target_rows: DataFrame, key: str, path: str) -> DataFrame:
    """Write the distinct non-NULL keys a table holds to ``path`` and read them back.

    Staging them first means a load never reads the table it is appending to.
    """
    target_rows.where(F.col(key).isNotNull()).select(key).distinct().write.mode("overwrite").parquet(path)
    return target_rows.sparkSession.read.parquet(path)


def rows_not_loaded(rows: DataFrame, row_key: Column, loaded_keys: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not among ``loaded_keys`` (a left-anti join; NULL keys are never loaded)."""
    return rows.join(loaded_keys, row_key == loaded_keys[key], "left_anti")


def reloadable_rows(
    current: DataFrame,
    quarantined_keys: DataFrame,
    existing: DataFrame,
    contract: DataFrame,
    key: str,
    columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """``(fresh, still_violating)`` for the keys a contract check quarantined.

    ``current`` holds freshly mapped rows; only rows whose ``key`` is among ``quarantined_keys`` are considered (a
    semi join, so a key quarantined several times does not repeat rows). Rows that now pass the contract are
    compared with the ``existing`` target rows of the same keys as a multiset over ``columns``: a row the target
    already holds as often is not loaded again, so rows of a quarantined key that loaded the first time are never
    doubled. ``still_violating`` carries a ``reasons`` column like :func:`split_violations`.
    """
    keys = quarantined_keys.where(F.col(key).isNotNull()).select(key).distinct()
    valid, still_violating = split_violations(current.join(keys, key, "left_semi"), contract)
    held = existing.join(keys, key, "left_semi").select(*columns)
    return valid.select(*columns).exceptAll(held), still_violating


def latest_per_key(rows: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per non-NULL key: the row that is greatest by ``order`` (ties: any one).

    ``max_by`` combines partial results on the map side, so a key holding a large share of rows is reduced before
    the shuffle rather than sorted in one task.
    """
    cols = rows.columns
    best = rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_best")
    )
    return best.select("_best.*")


def merge_by_key(target_rows: DataFrame, incoming: DataFrame, key: str, id_column: str, new_ids_after: int, replace: Column | None = None) -> DataFrame:
    """The table after upserting ``incoming`` (one row per key) by ``key``.

    Rows with NULL key and rows of keys not in ``incoming`` stay as they are. A key present in both ends with one
    row: the incoming one (or the existing one when ``replace`` is false for it), under the key's smallest
    existing id; surplus copies of the key are removed. New keys get fresh ids above ``new_ids_after``.
    """
    cols = [c for c in target_rows.columns]
    keyed = target_rows.where(F.col(key).isNotNull())
    untouched_null = target_rows.where(F.col(key).isNull())
    incoming_keys = incoming.select(F.col(key).alias("_k")).distinct()
    untouched_keys = keyed.join(incoming_keys, keyed[key] == incoming_keys["_k"], "left_anti")

    existing = keyed.join(incoming_keys, keyed[key] == incoming_keys["_k"], "left_semi")
    first_existing = existing.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(id_column)).alias("_old")
    )
    joined = incoming.alias("n").join(first_existing.alias("o"), key, "left")
    take_new = F.lit(True) if replace is None else F.coalesce(replace, F.lit(True))
    fresh_id = F.lit(new_ids_after + 1) + F.monotonically_increasing_id()
    chosen = []
    for c in cols:
        if c == id_column:
            chosen.append(F.coalesce(F.col(f"_old.{id_column}"), fresh_id).alias(c))
        elif c == key:
            chosen.append(F.col(key))
        else:
            chosen.append(
                F.when(F.col("_old").isNull() | take_new, F.col(f"n.{c}")).otherwise(F.col(f"_old.{c}")).alias(c)
            )
    merged = joined.select(*chosen)
    return untouched_null.select(*cols).unionByName(untouched_keys.select(*cols)).unionByName(merged)


def drop_duplicate_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Keep, of every group of rows equal in all columns but ``id_column``, only the one with the smallest id.

    One aggregation: the kept rows are exactly the groups with their minimum id, so no join back is needed.
    """
    others = [c for c in df.columns if c != id_column]
    kept = df.groupBy(*others).agg(F.min(id_column).alias(id_column))
    return kept.select(*df.columns)


def multiset_match_by_key(left: DataFrame, right: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per key: rows on each side and whether the two multisets of rows (over ``columns``) are equal."""
    signed = left.select(*columns, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*columns, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    per_row = signed.groupBy(*columns).agg(F.sum("_l").alias("_nl"), F.sum("_r").alias("_nr"))
    return per_row.groupBy(key).agg(
        F.sum("_nl").cast("bigint").alias("left_rows"),
        F.sum("_nr").cast("bigint").alias("right_rows"),
        (F.count_if(F.col("_nl") != F.col("_nr")) == 0).alias("matched"),
    )

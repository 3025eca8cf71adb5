"""Reconciliation of a load: the mapped source (``expected``) against the target as read back (``actual``).

Design rules, so that every check holds at any scale and under heavy key skew:

* Both sides are tagged and unioned, then aggregated once, instead of being joined row to row. A key or a row that
  holds a large share of the data is combined map-side into one partial row per task before the shuffle.
* Where rows must meet (value tolerance checks), the source side is first reduced to one small summary per key
  and value bucket, so the join emits at most a handful of candidates per target row, never all pairs of a key.
* No check collects table data to the driver; every result is a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.functions.columns import ROW_KEY, canonical_text, month_start, row_key, struct_as_json


def _tagged(expected: DataFrame, actual: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    e = expected.select(*cols, F.lit(1).alias("_e"), F.lit(0).alias("_a"))
    a = actual.select(*cols, F.lit(0).alias("_e"), F.lit(1).alias("_a"))
    return e.unionByName(a)


def reconcile_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Source and target row counts, transfer percentage, shortfall and a verdict.

    ``status`` is ``empty_source`` (percentage NULL), ``missing``, ``complete`` or ``surplus``. Both counts come from
    one job over the two inputs, so neither side can silently count as 0.
    """
    counts = _tagged(expected, actual, []).agg(
        F.sum("_e").cast("bigint").alias("source_count"), F.sum("_a").cast("bigint").alias("target_count")
    )
    s, t = F.coalesce(F.col("source_count"), F.lit(0)), F.coalesce(F.col("target_count"), F.lit(0))
    return counts.select(
        s.alias("source_count"),
        t.alias("target_count"),
        F.when(s > 0, t.cast("double") / s.cast("double") * 100.0).alias("transfer_percentage"),
        F.greatest(s - t, F.lit(0)).cast("bigint").alias("missing_count"),
        F.when(s == 0, "empty_source").when(t < s, "missing").when(t == s, "complete").otherwise("surplus").alias("status"),
    )


def reconcile_keys(expected: DataFrame, actual: DataFrame, key: str) -> DataFrame:
    """Keys whose row counts differ between the sides (NULL is one key; one-sided keys count 0 on the other)."""
    return (
        _tagged(expected, actual, [key])
        .groupBy(key)
        .agg(F.sum("_e").cast("bigint").alias("expected_count"), F.sum("_a").cast("bigint").alias("actual_count"))
        .where(F.col("expected_count") != F.col("actual_count"))
    )


def reconcile_dates(expected: DataFrame, actual: DataFrame, column: str) -> DataFrame:
    """Both sides' first day, last day and distinct days, and whether all three agree (two NULLs agree)."""
    t = _tagged(expected, actual, [column])
    d = F.col(column)
    e_d, a_d = F.when(F.col("_e") == 1, d), F.when(F.col("_a") == 1, d)
    spans = t.agg(
        F.min(e_d).alias("expected_min_date"),
        F.max(e_d).alias("expected_max_date"),
        F.count_distinct(e_d).alias("expected_unique_dates"),
        F.min(a_d).alias("actual_min_date"),
        F.max(a_d).alias("actual_max_date"),
        F.count_distinct(a_d).alias("actual_unique_dates"),
    )
    same = (
        F.col("expected_min_date").eqNullSafe(F.col("actual_min_date"))
        & F.col("expected_max_date").eqNullSafe(F.col("actual_max_date"))
        & F.col("expected_unique_dates").eqNullSafe(F.col("actual_unique_dates"))
    )
    return spans.withColumn("spans_match", same)


def reconcile_ids(expected: DataFrame, actual: DataFrame, column: str, name: str = "transaction_id") -> DataFrame:
    """Distinct non-NULL values found on one side only, with the side (``expected`` or ``actual``)."""
    t = _tagged(expected.where(F.col(column).isNotNull()), actual.where(F.col(column).isNotNull()), [F.col(column).alias(name)])
    per_value = t.groupBy(name).agg(F.max("_e").alias("_in_e"), F.max("_a").alias("_in_a"))
    return per_value.where(F.col("_in_e") != F.col("_in_a")).select(
        name, F.when(F.col("_in_e") == 1, "expected").otherwise("actual").alias("side")
    )


def reconcile_values(
    expected: DataFrame,
    actual: DataFrame,
    key: str,
    value: str,
    id_column: str,
    tolerance: float = 0.005,
) -> DataFrame:
    """Target rows whose value is within ``tolerance`` of no source value of the same key.

    Two NULLs match; a NULL and a number do not. Target rows whose key has no source row are not reported.

    Each side is read once. Source values are reduced to ``(key, bucket) -> min, max`` with buckets narrower than the
    tolerance, and one entry says that the key exists; each target row probes that entry and the few buckets its
    tolerance window touches. Within one bucket the closest value to the probe is the minimum (bucket above), the
    maximum (bucket below), or the bucket straddles the probe and every value in it is within the tolerance, so the
    check is exact while the join emits a bounded number of rows per target row. Values so large that no other double
    is within the tolerance are matched by equality.
    """
    width = tolerance * 0.8
    largest = 2.0**52 * tolerance / 4  # beyond it neighbouring doubles lie further apart than the tolerance

    def entry(kind: str, number: Column = F.lit(0), amount: Column = F.lit(0.0)) -> Column:
        return F.struct(F.lit(kind).alias("kind"), number.cast("bigint").alias("number"), amount.alias("amount"))

    v, k = F.col(value), F.col(key)
    known, no_value = entry("key"), entry("null")
    huge = F.abs("_v") >= largest
    ordinary = F.when(~huge, F.col("_v"))
    own = (
        F.when(F.col("_v").isNull(), no_value)
        .when(huge, entry("equal", amount=F.col("_v")))
        .otherwise(entry("bucket", F.floor(ordinary / width)))
    )
    source = (
        expected.where(k.isNotNull())
        .select(k.alias("_k"), v.cast("double").alias("_v"))
        .select("_k", "_v", F.explode(F.array(known, own)).alias("_b"))
        .groupBy("_k", "_b")
        .agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    )

    first, last = F.floor((ordinary - tolerance) / width) - 1, F.floor((ordinary + tolerance) / width) + 1
    near = F.transform(F.sequence(first, last), lambda number: entry("bucket", number))
    probes = F.concat(F.array(known), F.when(F.col("_v").isNull() | huge, F.array(own)).otherwise(near))
    kind = F.col("_b.kind")
    hit = (kind == "null") | (kind != "key") & (
        F.col("_v").between(F.col("_lo"), F.col("_hi"))
        | (F.abs(F.col("_lo") - F.col("_v")) <= tolerance)
        | (F.abs(F.col("_hi") - F.col("_v")) <= tolerance)
    )
    return (
        actual.where(k.isNotNull())
        .select(F.col(id_column).alias("_id"), k.alias("_k"), v.cast("double").alias("_v"))
        .select("_id", "_k", "_v", F.explode(probes).alias("_b"))
        .join(source, ["_k", "_b"])
        .groupBy("_id", "_k", "_v")
        .agg(F.count_if(hit).alias("_hits"), F.count_if(kind == "key").alias("_copies"))
        .where("_hits = 0")
        .select("_id", "_k", "_v", F.explode(F.sequence(F.lit(1), F.col("_copies"))))  # equal rows are reported each
        .select(F.col("_id").alias(id_column), F.col("_k").alias(key), F.col("_v").alias("actual_rate"))
    )


def row_hash_parts(df: DataFrame, columns: Sequence[str]) -> tuple[Column, Column]:
    """Two independent 60-bit hashes of a row's canonical text, as decimals, for order-independent sums."""
    fields = [(F.col(c), df.schema[c].dataType) for c in columns]
    digest = F.md5(canonical_text(fields))
    part1 = F.conv(F.substring(digest, 1, 15), 16, 10).cast("decimal(20,0)")
    part2 = F.conv(F.substring(digest, 16, 15), 16, 10).cast("decimal(20,0)")
    return part1, part2


def reconcile_checksums(expected: DataFrame, actual: DataFrame, columns: Sequence[str], day: str) -> DataFrame:
    """Per calendar month of ``day``: both sides' row counts and multiset checksums, and whether they match.

    A checksum is the pair of sums of two independent 60-bit row hashes; sums do not depend on row order, and any
    added, removed, repeated or altered row changes them. ``matches`` requires equal counts and equal checksums.
    """

    def side(df: DataFrame, flag_e: int) -> DataFrame:
        h1, h2 = row_hash_parts(df, columns)
        return df.select(
            month_start(F.col(day)).alias("chunk"),
            F.lit(flag_e).alias("_e"),
            F.lit(1 - flag_e).alias("_a"),
            h1.alias("_h1"),
            h2.alias("_h2"),
        )

    t = side(expected, 1).unionByName(side(actual, 0))
    e, a = F.col("_e") == 1, F.col("_a") == 1

    def checksum(cond: Column) -> Column:
        s1 = F.coalesce(F.sum(F.when(cond, F.col("_h1").cast("decimal(38,0)"))), F.lit(0).cast("decimal(38,0)"))
        s2 = F.coalesce(F.sum(F.when(cond, F.col("_h2").cast("decimal(38,0)"))), F.lit(0).cast("decimal(38,0)"))
        return F.concat_ws("-", s1.cast("string"), s2.cast("string"))

    per_chunk = t.groupBy("chunk").agg(
        F.count_if(e).alias("expected_count"),
        F.count_if(a).alias("actual_count"),
        checksum(e).alias("expected_checksum"),
        checksum(a).alias("actual_checksum"),
    )
    return per_chunk.withColumn(
        "matches",
        (F.col("expected_count") == F.col("actual_count")) & (F.col("expected_checksum") == F.col("actual_checksum")),
    )


def diff_rows(
    expected: DataFrame,
    actual: DataFrame,
    columns: Sequence[str],
    sample_key: str | None = None,
    fraction: float = 1.0,
) -> DataFrame:
    """Whole-row multiset difference: one row per distinct surplus row with its side and surplus copies.

    Rows are grouped by all compared columns (NULLs equal, arrays element by element) with a signed count, so
    matching rows cancel one for one; identical rows are pre-combined on the map side. With ``sample_key`` and a
    ``fraction`` below 1, both sides are first limited to the same keys chosen by key hash, for a cheap trial
    comparison whose result is exact for the chosen keys.
    """
    if sample_key is not None and fraction < 1.0:
        from docshift.operators.mapping import key_sample_predicate

        expected = expected.where(key_sample_predicate(sample_key, fraction))
        actual = actual.where(key_sample_predicate(sample_key, fraction))
    signed = expected.select(*columns, F.lit(1).alias("_s")).unionByName(actual.select(*columns, F.lit(-1).alias("_s")))
    net = signed.groupBy(*columns).agg(F.sum("_s").alias("_net")).where(F.col("_net") != 0)
    return net.select(
        F.when(F.col("_net") > 0, "expected").otherwise("actual").alias("side"),
        F.abs(F.col("_net")).cast("bigint").alias("copies"),
        *columns,
    )


SPARSE_DOUBLES = 1e13
"""From here on neighbouring doubles are too far apart for a tolerance of cents, so only equal ones match."""


def _value_slots(value: Column, kind: str, tolerance: float, reach: int) -> Column:
    """Texts under which equal values meet; a double also gives those of values up to ``reach`` steps of ``tolerance`` away."""
    exact = struct_as_json(F.struct(value.alias("v")))
    if kind != "double":
        return F.array(exact)
    steps = F.when(F.abs(value) < SPARSE_DOUBLES, F.floor(value / tolerance))
    near = F.transform(F.sequence(steps - reach, steps + reach), lambda s: s.cast("string"))
    return F.coalesce(near, F.array(exact))


def altered_columns(
    source: DataFrame, target: DataFrame, key: str, row_id: str, columns: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """``row_id, key, altered_columns`` of target rows with values that no source row of the same key has in that column.

    NULL matches NULL and doubles match within ``tolerance``. Rows whose key the source lacks are left out. Rows equal to a
    source row go first; the others are compared value by value: per key, column and value one row of the source, so a key
    with many versions and many target rows makes no pairs of them.
    """
    keyed = target.where(F.col(key).isNotNull())
    row = row_key([key, *columns])
    versions = source.where(F.col(key).isNotNull()).select(key, *columns).distinct()
    suspects = keyed.select("*", *row).join(versions.select(*row), ROW_KEY, "left_anti").drop(*ROW_KEY)
    kinds = {f.name: f.dataType.typeName() for f in target.schema.fields}

    def values(df: DataFrame, reach: int, *keep: str) -> DataFrame:
        number = {c: F.col(c) if kinds[c] == "double" else F.lit(None).cast("double") for c in columns}
        entries = [
            F.struct(F.lit(i).alias("at"), number[c].alias("number"), _value_slots(F.col(c), kinds[c], tolerance, reach).alias("slots"))
            for i, c in enumerate(columns)
        ]
        return df.select(*keep, key, F.inline(F.array(*entries))).withColumn("slot", F.explode("slots")).drop("slots")

    wanted = versions.join(suspects.select(key).distinct(), key, "left_semi")
    known = values(wanted, 0).groupBy(key, "at", "slot").agg(F.min("number").alias("low"), F.max("number").alias("high"))
    known = known.withColumn("known", F.lit(True))
    near = (F.col("number") - F.col("high") <= tolerance) & (F.col("low") - F.col("number") <= tolerance)
    matched = F.col("known").isNotNull() & (F.col("number").isNull() | (F.abs("number") >= SPARSE_DOUBLES) | near)
    judged = values(suspects, 2, row_id).join(known, [key, "at", "slot"], "left")
    altered = judged.groupBy(row_id, key, "at").agg(F.bool_or(matched).alias("matched")).where("not matched")
    names = F.array(*map(F.lit, columns))
    return (
        altered.join(wanted.select(key).distinct(), key, "left_semi")
        .groupBy(row_id, key)
        .agg(F.transform(F.array_sort(F.collect_list("at")), lambda at: names[at]).alias("altered_columns"))
    )

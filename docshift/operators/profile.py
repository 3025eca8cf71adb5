"""Profiles of either side of a load: counts, distributions, spans, null rates, top groups and samples.

Each profile is one aggregation (partial aggregation on the map side, then one small shuffle) or a top-k with a
total order. Related metrics are computed in a single ``agg`` so the table is scanned once per profile, not once
per metric. Nothing is collected to the driver: results are small DataFrames.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from docshift.functions.columns import array_length, percentage
from docshift.functions import json_paths
from docshift.functions.documents import as_json_object, is_json_object
from docshift.session import checkpoint_root


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_rows(df: DataFrame, name: str = "row_count") -> DataFrame:
    """Exact row count as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias(name))


def metric_rows(df: DataFrame, metrics: dict[tuple[str, str], Column]) -> DataFrame:
    """``section, item, value`` (as text) for each aggregate expression by its section and item, all from one scan."""
    totals = df.agg(*[m.cast("string").alias(f"_m{i}") for i, m in enumerate(metrics.values())])
    entries = [
        F.struct(F.lit(section).alias("section"), F.lit(item).alias("item"), F.col(f"_m{i}").alias("value"))
        for i, (section, item) in enumerate(metrics)
    ]
    return totals.select(F.inline(F.array(*entries)))


def length_histogram(df: DataFrame, array: Column | str, length_name: str = "ir_length") -> DataFrame:
    """Rows per array length (NULL arrays form their own group), ascending by length with NULL first."""
    return (
        df.groupBy(array_length(array).alias(length_name))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col(length_name).asc_nulls_first())
    )


def presence_counts(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """One row: for each named value, how many rows hold a non-NULL value (one scan for all of them)."""
    return df.agg(*[F.count_if(v.isNotNull()).alias(name) for name, v in values.items()])


def distinct_values(df: DataFrame, value: Column | str, n: int = 10, name: str | None = None) -> DataFrame:
    """The ``n`` smallest distinct values, NULL counted as the smallest value."""
    v = _c(value)
    out_name = name or (value if isinstance(value, str) else "value")
    return df.select(v.alias(out_name)).distinct().orderBy(F.col(out_name).asc_nulls_first()).limit(n)


def value_counts(df: DataFrame, value: Column | str, name: str, include_null: bool = False) -> DataFrame:
    """Rows per distinct value, most frequent first (ties by value). NULL is left out unless ``include_null``."""
    v = _c(value)
    src = df if include_null else df.where(v.isNotNull())
    return (
        src.groupBy(v.alias(name))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col(name).asc_nulls_last())
    )


def date_span(df: DataFrame, day: Column | str, prefix: str = "") -> DataFrame:
    """One row: first and last non-NULL day and the exact number of distinct days."""
    d = _c(day)
    return df.agg(
        F.min(d).alias(f"{prefix}min_date"),
        F.max(d).alias(f"{prefix}max_date"),
        F.count_distinct(d).alias(f"{prefix}unique_dates"),
    )


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column, in the given order: NULL count and percentage of all rows (0.0 on an empty table)."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("field"), F.col(c).alias("null_count"))
            for i, c in enumerate(columns)
        ]
    )
    return (
        counts.select(F.col("_rows"), F.inline(entries))
        .select("field", "null_count", percentage(F.col("null_count"), F.col("_rows")).alias("null_percentage"), "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )


def numeric_summary(df: DataFrame, value: Column | str, group: Column | str | None = None, group_name: str | None = None) -> DataFrame:
    """Mean, min and max of non-NULL values and how many are above zero; one row, or one per group."""
    v = _c(value)
    aggs = [
        F.avg(v).alias("avg_rate"),
        F.min(v).alias("min_rate"),
        F.max(v).alias("max_rate"),
        F.count_if(v > 0).alias("positive_rates"),
    ]
    if group is None:
        return df.agg(*aggs)
    g = _c(group).alias(group_name) if group_name else _c(group)
    return df.groupBy(g).agg(F.count(F.lit(1)).alias("rows"), *aggs)


def array_coverage(df: DataFrame, array: Column | str, with_name: str, without_name: str) -> DataFrame:
    """One row: rows whose array has an element, and rows whose array is NULL or empty."""
    n = F.coalesce(array_length(array), F.lit(0))
    return df.agg(F.count_if(n > 0).alias(with_name), F.count_if(n == 0).alias(without_name))


def top_groups(df: DataFrame, key: str, k: int = 10, count_name: str = "record_count", rank_name: str = "rank") -> DataFrame:
    """The ``k`` largest groups by row count (NULL is a group), ties broken by key ascending with NULL last.

    Partial counts are combined before the shuffle, so a hot key costs one row per task, and only the top ``k``
    reach the final step.
    """
    counted = df.groupBy(F.col(key)).agg(F.count(F.lit(1)).alias(count_name))
    top = counted.orderBy(F.col(count_name).desc(), F.col(key).asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col(count_name).desc(), F.col(key).asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias(rank_name), key, count_name)


def key_skew(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: distinct non-NULL values, rows, NULL rows, and the largest non-NULL group and its share of rows.

    Shows which keys a large job cannot shuffle or join on without splitting hot groups. All columns are grouped in
    one aggregation over grouping sets, so the table is scanned once and rows of a hot value are combined map-side
    into one partial count per task. The largest group's value is given as text; ties go to the smallest text.
    """
    grouped = df.groupingSets([[c] for c in columns], *columns).agg(
        F.count(F.lit(1)).alias("_n"), *[F.grouping(c).alias(f"_g{i}") for i, c in enumerate(columns)]
    )
    mine = [F.col(f"_g{i}") == 0 for i in range(len(columns))]
    name = F.coalesce(*[F.when(m, F.lit(c)) for m, c in zip(mine, columns)])
    value = F.coalesce(*[F.when(m, F.col(c).cast("string")) for m, c in zip(mine, columns)])
    is_null = F.coalesce(*[F.when(m, F.col(c).isNull()) for m, c in zip(mine, columns)])
    per_group = grouped.select(name.alias("column_name"), value.alias("_v"), is_null.alias("_null"), "_n")
    present = ~F.col("_null")
    summary = per_group.groupBy("column_name").agg(
        F.count_if(present).alias("distinct_values"),
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.max(F.when(present, F.col("_n"))).cast("bigint").alias("largest_group_rows"),
        F.min_by(F.when(present, F.col("_v")), F.when(present, F.struct(-F.col("_n"), F.col("_v")))).alias("largest_group_value"),
    )
    return summary.select(
        "column_name",
        "distinct_values",
        "rows",
        "null_rows",
        "largest_group_value",
        "largest_group_rows",
        (F.col("largest_group_rows") / F.col("rows")).alias("largest_group_share"),
    )


def ordered_sample(df: DataFrame, columns: Sequence[str], by: Sequence[Column], n: int = 5, pos_name: str = "row_pos") -> DataFrame:
    """The first ``n`` rows by an explicit order, with their 1-based position."""
    top = df.select(*columns).orderBy(*by).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*by)).cast("int").alias(pos_name), *columns)


def preview_rows(df: DataFrame, n: int = 3, by: Sequence[Column] | None = None) -> DataFrame:
    """Any ``n`` whole rows (the first ``n`` by ``by`` when given)."""
    return (df.orderBy(*by) if by else df).limit(n)


def with_positions(df: DataFrame, order: Sequence[Column], pos_name: str = "row_pos", parts: int | None = None) -> DataFrame:
    """Every row with its 1-based position in a total order, computed without a single-partition window.

    Rows are range-partitioned and sorted within partitions; a row's position is the number of rows in earlier
    partitions (a per-partition count, one row per partition) plus its index inside its partition.

    Range bounds come from sampling, so the partitioned rows are materialised once with a reliable checkpoint
    (in the session's checkpoint folder) and both the counts and the positions are taken from that one copy.
    """
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(parts, *order) if parts else df.repartitionByRange(*order)).sortWithinPartitions(*order)
    local = (
        ranged.withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset")
    )
    joined = local.join(F.broadcast(offsets), "_part")
    out = joined.withColumn(pos_name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1)
    return out.drop("_part", "_local", "_offset")


def schema_paths(schema: StructType) -> list[tuple[str, DataType, list]]:
    """Every field of a nested schema at any depth: ``(path, type, steps)`` in schema order.

    Paths join names with dots and mark array elements with ``[]``. ``steps`` describe how to reach the field.
    """
    out: list[tuple[str, DataType, list]] = []

    def walk(dtype: DataType, prefix: str, steps: list) -> None:
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                path = f"{prefix}.{f.name}" if prefix else f.name
                fsteps = steps + [("field", f.name)]
                out.append((path, f.dataType, fsteps))
                walk(f.dataType, path, fsteps)
        elif isinstance(dtype, ArrayType):
            walk(dtype.elementType, prefix + "[]", steps + [("array",)])

    walk(schema, "", [])
    return out


def presence(root: Column | None, steps: list) -> Column:
    """True when the path given by ``steps`` holds at least one non-NULL value in any array element."""
    if not steps:
        return root.isNotNull()
    step = steps[0]
    if step[0] == "field":
        nxt = F.col(step[1]) if root is None else root.getField(step[1])
        return presence(nxt, steps[1:])
    return F.coalesce(F.exists(root, lambda x: presence(x, steps[1:])), F.lit(False))


def profile_paths(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """One row per nested path: ``path``, ``data_type`` (simple string) and ``present_count``, in one scan."""
    paths = schema_paths(schema or df.schema)
    counted = df.agg(*[F.count_if(presence(None, steps)).alias(f"_p{i}") for i, (_, _, steps) in enumerate(paths)])
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("_pos"),
                F.lit(p).alias("path"),
                F.lit(t.simpleString()).alias("data_type"),
                F.col(f"_p{i}").alias("present_count"),
            )
            for i, (p, t, _) in enumerate(paths)
        ]
    )
    return counted.select(F.inline(entries)).orderBy("_pos").drop("_pos")


def undeclared_paths(df: DataFrame, body: str, schema: StructType, name: str = "lines") -> DataFrame:
    """Key paths found in JSON text that ``schema`` does not declare, with the number of rows holding each.

    Only rows whose text is a JSON object count; every distinct path counts once per row. JSON text has no fixed
    depth, so the walk runs in Python over Arrow batches, each batch already counted per path (a map-side combine),
    and Spark sums the per-batch counts in one small shuffle keyed by path.
    """
    declared = {p for p, _, _ in schema_paths(schema)}
    # The walk ships inside the task, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(json_paths)

    def count_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter = Counter()
            for text in batch[body]:
                value = json_paths.parse_object(text)
                if value is not None:
                    counts.update(json_paths.json_key_paths(value) - declared)
            yield pd.DataFrame({"path": list(counts.keys()), name: list(counts.values())}, columns=["path", name])

    objects = df.where(is_json_object(F.col(body))).select(body)
    per_batch = objects.mapInPandas(count_paths, f"path string, {name} bigint")
    return per_batch.groupBy("path").agg(F.sum(name).alias(name))


def path_kinds(df: DataFrame, body: str) -> DataFrame:
    """``path, kind, lines``: every kind of value found at each path of JSON text, with the number of rows holding one.

    Only rows whose text is one complete JSON object count. Batches are counted first, as in :func:`undeclared_paths`.
    """
    cloudpickle.register_pickle_by_value(json_paths)

    def count_kinds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter = Counter()
            for text in batch[body]:
                counts.update(json_paths.json_value_kinds(json_paths.parse_object(text) or {}))
            rows = [(path, kind, n) for (path, kind), n in counts.items()]
            yield pd.DataFrame(rows, columns=["path", "kind", "lines"])

    objects = df.where(as_json_object(F.col(body)).isNotNull()).select(body)
    per_batch = objects.mapInPandas(count_kinds, "path string, kind string, lines bigint")
    return per_batch.groupBy("path", "kind").agg(F.sum("lines").alias("lines"))


def profile_columns(df: DataFrame, contract: DataFrame) -> DataFrame:
    """Declared columns of a table beside the NULLs actually found in each (NULL when the table lacks the column).

    The table is scanned once for all columns; the per-column counts are then joined to the (small, fixed-size)
    contract by name.
    """
    cols = df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]) if cols else None
    if counts is None:
        return contract.select("ordinal", "column_name", "sql_type", "is_nullable", "column_default", F.lit(None).cast("bigint").alias("null_count"))
    observed = counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("_name"), F.col(c).cast("bigint").alias("null_count")) for c in cols]))
    )
    return (
        contract.join(F.broadcast(observed), contract["column_name"] == observed["_name"], "left")
        .select("ordinal", "column_name", "sql_type", "is_nullable", "column_default", "null_count")
        .orderBy("ordinal")
    )

"""Checks of rows against a declared table contract, before they are loaded.

A contract is a small table with one row per target column: ``column_name``, ``spark_type``, ``max_length`` (text
length, or element length for text arrays), ``is_nullable``, ``is_generated``. Its rows are read to the driver to
build the check expressions; there is one row per column. The data itself is checked in one distributed pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.functions.columns import any_element_longer, text_length_over

DATE_TEXT = r"^\d{4}-\d{2}-\d{2}\z"
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
DOUBLE_TEXT = r"^[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)\z"
BIGINT_TEXT = r"^[+-]?\d+\z"
ARRAY_TEXT = r"^\{.*\}\z"


@dataclass(frozen=True)
class ContractColumn:
    ordinal: int
    name: str
    spark_type: str
    max_length: int | None
    nullable: bool
    generated: bool
    default: str | None


def load_contract(contract: DataFrame) -> list[ContractColumn]:
    """Read the (column-count sized) contract rows, in ordinal order."""
    rows = contract.orderBy("ordinal").collect()
    return [
        ContractColumn(
            int(r["ordinal"]),
            r["column_name"],
            (r["spark_type"] or "").lower(),
            None if r["max_length"] is None else int(r["max_length"]),
            bool(r["is_nullable"]),
            bool(r["is_generated"]),
            r["column_default"],
        )
        for r in rows
    ]


def text_converts(text: Column, column: ContractColumn) -> Column:
    """True when export text converts to the column's declared type (surrounding spaces ignored)."""
    t = F.trim(text)
    kind = column.spark_type
    if kind == "date":
        return t.rlike(DATE_TEXT) & F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).isNotNull()
    if kind == "timestamp":
        return t.rlike(TIMESTAMP_TEXT) & t.try_cast("timestamp").isNotNull()
    if kind == "double":
        return t.rlike(DOUBLE_TEXT)
    if kind in ("bigint", "long", "int", "integer"):
        return t.rlike(BIGINT_TEXT) & t.try_cast(kind if kind != "integer" else "int").isNotNull()
    if kind.startswith("array"):
        if column.max_length is None:
            return t.rlike(ARRAY_TEXT)
        inner = F.substring(t, 2, F.greatest(F.char_length(t) - 2, F.lit(0)))
        elements = F.when(F.char_length(inner) == 0, F.array().cast("array<string>")).otherwise(F.split(inner, ",", -1))
        return t.rlike(ARRAY_TEXT) & ~any_element_longer(elements, column.max_length)
    if column.max_length is None:
        return F.lit(True)
    return ~text_length_over(t, column.max_length)


def from_text(text: Column, column: ContractColumn) -> Column:
    """Export text as the column's declared type, NULL where it does not convert; plain text stays as it is, spaces too."""
    t, kind = F.trim(text), column.spark_type
    if kind == "timestamp":
        # Without an offset the text means UTC, whatever the session's time zone.
        value = F.when(t.rlike(r"(Z|[+-]\d{2}:\d{2})\z") & t.contains(":"), t).otherwise(F.concat(t, F.lit("Z"))).try_cast(kind)
    elif kind.startswith("array"):
        inner = F.substring(t, 2, F.greatest(F.char_length(t) - 2, F.lit(0)))
        value = F.when(inner == "", F.array().cast(kind)).otherwise(F.split(inner, ",", -1))
    elif kind == "string":
        return text if column.max_length is None else F.when(~text_length_over(text, column.max_length), text)
    else:
        value = t.try_cast(kind)
    return F.when(text_converts(text, column), value)


def convert_text_rows(df: DataFrame, contract: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The contract's non-generated columns converted from text, and ``offending_columns``: those a row cannot load.

    A NULL or absent value takes the column's default, if it has one. A column offends if its text does not convert or if
    it stays NULL although declared NOT NULL. Columns the contract lacks are dropped, except ``keep``.
    """
    values, offending = [], []
    for c in (c for c in load_contract(contract) if not c.generated):
        text = F.col(c.name).cast("string") if c.name in df.columns else F.lit(None).cast("string")
        given = text if c.default is None else F.coalesce(text, F.lit(c.default))
        value = from_text(given, c)
        values.append(value.alias(c.name))
        bad = value.isNull() & (given.isNotNull() | F.lit(not c.nullable))
        offending.append(F.when(bad, F.lit(c.name)))
    return df.select(*keep, *values, F.array_compact(F.array(*offending)).alias("offending_columns"))


def check_types(df: DataFrame, contract: DataFrame, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Missing, extra and unconvertible columns of a text export against the contract.

    One row per non-generated contract column and per export column the contract lacks: ``status`` is ``missing``,
    ``extra``, ``ok`` or ``bad_values``; ``bad_values`` counts non-NULL values that do not convert.
    """
    declared = [c for c in load_contract(contract) if not c.generated]
    have = [c for c in df.columns if c not in ignore]
    present = [c for c in declared if c.name in have]
    counts = df.agg(
        *[F.count_if(F.col(c.name).isNotNull() & ~text_converts(F.col(c.name).cast("string"), c)).alias(f"_b{i}") for i, c in enumerate(present)],
        F.lit(0).alias("_none"),
    )
    entries = []
    for pos, c in enumerate(declared):
        if c in present:
            i = present.index(c)
            bad = F.col(f"_b{i}").cast("bigint")
            status = F.when(bad > 0, "bad_values").otherwise("ok")
        else:
            bad, status = F.lit(None).cast("bigint"), F.lit("missing")
        entries.append(F.struct(F.lit(pos).alias("_pos"), F.lit(c.name).alias("column_name"), status.alias("status"), bad.alias("bad_values")))
    names = {c.name for c in declared}
    for j, extra in enumerate(c for c in have if c not in names):
        entries.append(
            F.struct(F.lit(len(declared) + j).alias("_pos"), F.lit(extra).alias("column_name"), F.lit("extra").alias("status"), F.lit(None).cast("bigint").alias("bad_values"))
        )
    return counts.select(F.inline(F.array(*entries))).orderBy("_pos").drop("_pos")


def violation_reasons(df: DataFrame, contract: DataFrame, skip: tuple[str, ...] = ()) -> Column:
    """Sorted distinct ``COLUMN:too_long`` / ``COLUMN:null`` reasons a row breaks (empty array when none).

    Checks every non-generated contract column the rows have, except ``skip``: a text longer than ``max_length``
    characters (for text arrays, any element longer) or a NULL where the column is NOT NULL.
    """
    checks: list[Column] = []
    for c in load_contract(contract):
        if c.generated or c.name in skip or c.name not in df.columns:
            continue
        value = F.col(c.name)
        data_type = df.schema[c.name].dataType.typeName()
        if c.max_length is not None:
            too_long = any_element_longer(value, c.max_length) if data_type == "array" else text_length_over(value.cast("string"), c.max_length)
            checks.append(F.when(F.coalesce(too_long, F.lit(False)), F.lit(f"{c.name}:too_long")))
        if not c.nullable:
            checks.append(F.when(value.isNull(), F.lit(f"{c.name}:null")))
    if not checks:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def split_violations(df: DataFrame, contract: DataFrame, skip: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """``(valid, violating)``: rows that can load, and rows that break the contract with a ``reasons`` array.

    Every row lands in exactly one of the two.
    """
    reasons = violation_reasons(df, contract, skip)
    flagged = df.withColumn("reasons", reasons)
    valid = flagged.where(F.array_size("reasons") == 0).drop("reasons")
    violating = flagged.where(F.array_size("reasons") > 0)
    return valid, violating


def length_violation_counts(df: DataFrame, contract: DataFrame) -> DataFrame:
    """Per contract column with a length limit: how many rows are longer (for arrays, hold a longer element)."""
    limited = [c for c in load_contract(contract) if c.max_length is not None]
    aggs = []
    for i, c in enumerate(limited):
        if c.name in df.columns:
            value = F.col(c.name)
            kind = df.schema[c.name].dataType.typeName()
            too_long = any_element_longer(value, c.max_length) if kind == "array" else text_length_over(value.cast("string"), c.max_length)
            aggs.append(F.count_if(F.coalesce(too_long, F.lit(False))).alias(f"_t{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_t{i}"))
    counted = df.agg(*aggs, F.lit(0).alias("_none"))
    entries = [
        F.struct(F.lit(i).alias("_pos"), F.lit(c.name).alias("column_name"), F.lit(c.max_length).cast("int").alias("max_length"), F.col(f"_t{i}").cast("bigint").alias("too_long"))
        for i, c in enumerate(limited)
    ]
    if not entries:
        return counted.select(F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("int").alias("max_length"), F.lit(None).cast("bigint").alias("too_long")).limit(0)
    return counted.select(F.inline(F.array(*entries))).orderBy("_pos").drop("_pos")

"""Row-wise operators: mapping documents to flat rows, lifting paths, and samples by key.

All of these are narrow transformations (one projection or one predicate); none introduces a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.functions.columns import encode_array, get_path


def map_documents(df: DataFrame, mapping: Mapping[str, Column], keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn each row into one flat row: a single ``select`` of the mapping's expressions, in the mapping's order.

    ``keep`` names input columns to carry through in front of the mapped ones (for example a line number).
    """
    return df.select(*[F.col(c) for c in keep], *[expr.alias(name) for name, expr in mapping.items()])


def project_paths(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Lift nested fields to named top-level columns; a NULL anywhere along a path gives NULL."""
    return df.select(*[get_path(F.col(p.split(".")[0]), p.split(".")[1:]).alias(name) for name, p in paths.items()])


def key_sample_predicate(key: Column | str, fraction: float, salt: str = "docshift-sample") -> Column:
    """True for keys chosen for a sample of about ``fraction`` of distinct keys.

    The choice depends on the key alone (an md5 bucket of its text), so every copy of a key is chosen together and
    reruns choose the same keys, whatever the partitioning.
    """
    k = F.col(key) if isinstance(key, str) else key
    bucket = F.conv(F.substring(F.md5(F.concat(F.lit(salt + ":"), k.cast("string"))), 1, 12), 16, 10).cast("bigint")
    scale = 1 << 48
    return k.isNotNull() & (bucket < F.lit(int(fraction * scale)))


def encode_array_columns(df: DataFrame, columns: tuple[str, ...] | None = None, quote: bool = False) -> DataFrame:
    """Replace array columns with array-literal text (see :func:`~docshift.functions.columns.encode_array`).

    For sinks without an array type. ``columns`` defaults to every top-level array column; ``quote=True`` gives the
    unambiguous quoted form.
    """
    names = columns if columns is not None else tuple(f.name for f in df.schema.fields if f.dataType.typeName() == "array")
    return df.withColumns({c: encode_array(F.col(c), quote=quote) for c in names})

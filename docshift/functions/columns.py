"""Column building blocks for reading nested documents and shaping flat rows.

Every function returns a native Spark ``Column``; nothing here runs Python per row. Nested access is written as field
paths (``items.v.sr.ir``) rather than lambdas, so that Parquet nested-column pruning reads only the leaves used.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def get_path(c: Column | str, path: str | Sequence[str]) -> Column:
    """Follow a dotted field path inside a struct (or across an array of structs, giving an array)."""
    out = _col(c)
    parts = path.split(".") if isinstance(path, str) else list(path)
    for part in parts:
        if part:
            out = out.getField(part)
    return out


def first_item(array: Column | str) -> Column:
    """Element 0 of an array, NULL when the array is NULL or empty (in ANSI and non-ANSI mode alike)."""
    return F.get(_col(array), 0)


def coalesce_branches(item: Column | str, branches: Sequence[str], path: str) -> Column:
    """A leaf read from the first branch struct that has it, falling back leaf by leaf, not struct by struct."""
    return F.coalesce(*[get_path(_col(item), f"{b}.{path}") for b in branches])


def fallback(primary: Column | str, secondary: Column | str) -> Column:
    """``primary`` when present, else ``secondary``."""
    return F.coalesce(_col(primary), _col(secondary))


def typed_null(data_type: DataType | str) -> Column:
    """A NULL literal of the given type, for target columns that have no source."""
    return F.lit(None).cast(data_type)


def constant_default(value, data_type: DataType | str) -> Column:
    """A constant of the given type on every row, for NOT NULL target columns without a source."""
    return F.lit(value).cast(data_type)


def strip_prefix(text: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` (case-sensitive, no trimming); other values pass unchanged."""
    t = _col(text)
    return F.when(t.startswith(prefix), F.substring(t, len(prefix) + 1, 1 << 30)).otherwise(t)


def utc_day_number(instant: Column | str) -> Column:
    """Days from 1970-01-01 to an instant's day in UTC, in whole numbers so that the last microsecond of a day counts."""
    micros, day = F.unix_micros(_col(instant)), F.lit(MICROS_PER_DAY).cast("bigint")
    return F.call_function("div", micros - F.pmod(micros, day), day)


def utc_date(instant: Column | str) -> Column:
    """Calendar day of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(utc_day_number(instant).cast("int"))


def month_start(day: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(day), "MM")


OBJECT_ID_PATTERN = r"^[0-9a-fA-F]{24}\z"


def object_id_date(hex_id: Column | str) -> Column:
    """UTC creation day of an object-id style identifier: its first 8 hex digits are seconds since 1970.

    Returns NULL unless the text is exactly 24 hexadecimal digits.
    """
    h = _col(hex_id)
    seconds = F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint")
    return F.when(h.rlike(OBJECT_ID_PATTERN), utc_date(F.timestamp_seconds(seconds)))


def struct_as_json(value: Column | str, keep_nulls: bool = True) -> Column:
    """Render a struct as JSON text keeping its field names and microseconds (a plain cast to string drops the names)."""
    return F.to_json(_col(value), FULL_PRECISION_JSON | {"ignoreNullFields": "false" if keep_nulls else "true"})


def pluck(array: Column | str, path: str) -> Column:
    """One field from every element of an array of structs (NULL elements give NULL)."""
    return get_path(array, path)


def array_or_empty(array: Column | str, element_type: str = "string") -> Column:
    """NULL arrays become empty arrays."""
    return F.coalesce(_col(array), F.array().cast(f"array<{element_type}>"))


def flatten_arrays(arrays: Column | str) -> Column:
    """Remove one nesting level, skipping NULL inner arrays (plain ``flatten`` would return NULL)."""
    return F.flatten(F.array_compact(_col(arrays)))


def concat_arrays(*arrays: Column, element_type: str = "string") -> Column:
    """Concatenate arrays in order, keeping duplicates; NULL arrays count as empty."""
    return F.concat(*[array_or_empty(a, element_type) for a in arrays])


def collect_leaves(items: Column | str, branches: Sequence[str], inner: str, leaf: str) -> Column:
    """Every ``leaf`` of every inner list of every item, branch by branch, in item and element order.

    For each branch the inner lists ``items[*].<branch>.<inner>`` are flattened (NULL lists skipped) and the leaf is
    taken from each element, so NULL leaves and repeats stay. The branches' lists are then concatenated. This is a
    per-row expression: no explode, no shuffle.
    """
    per_branch = [pluck(flatten_arrays(pluck(items, f"{b}.{inner}")), leaf) for b in branches]
    return concat_arrays(*per_branch)


def array_length(array: Column | str) -> Column:
    """Element count: 0 for an empty array, NULL for a NULL array."""
    return F.array_size(_col(array))


def percentage(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` as double, or 0.0 when ``whole`` is 0 or NULL."""
    return F.coalesce(F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * 100.0, F.lit(0.0))


def encode_array(array: Column | str, quote: bool = False) -> Column:
    """Render an array as array-literal text ``{a,b}`` for sinks without an array type.

    Plain form: elements joined by commas, a NULL element written ``None``, nothing escaped, so ``["X,Y"]`` and
    ``["X","Y"]`` look alike. Quoted form: each element in double quotes with ``"`` and ``\\`` escaped by a
    backslash, a NULL element written ``NULL``; this form is unambiguous. A NULL array stays NULL.
    """
    a = _col(array)
    if quote:
        escaped = F.transform(
            a,
            lambda x: F.when(x.isNull(), F.lit("NULL")).otherwise(
                F.concat(F.lit('"'), F.regexp_replace(x, r'(["\\])', r"\\$1"), F.lit('"'))
            ),
        )
        body = F.array_join(escaped, ",")
    else:
        body = F.array_join(a, ",", "None")
    return F.when(a.isNotNull(), F.concat(F.lit("{"), body, F.lit("}")))


def text_length_over(value: Column | str, limit: Column | int) -> Column:
    """True when text is longer than ``limit`` characters (Unicode code points)."""
    lim = F.lit(limit) if isinstance(limit, int) else limit
    return F.char_length(_col(value)) > lim


def any_element_longer(array: Column | str, limit: Column | int) -> Column:
    """True when some element of a string array is longer than ``limit`` characters."""
    lim = F.lit(limit) if isinstance(limit, int) else limit
    return F.exists(_col(array), lambda x: F.coalesce(F.char_length(x) > lim, F.lit(False)))


def _scalar_text(c: Column, data_type: DataType) -> Column:
    name = data_type.typeName()
    if name in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(c.cast("timestamp")).cast("string")
    return c.cast("string")


def _length_prefixed(text: Column) -> Column:
    return F.when(text.isNull(), F.lit("~")).otherwise(F.concat(F.char_length(text).cast("string"), F.lit(":"), text))


def encode_field(c: Column, data_type: DataType) -> Column:
    """Injective text for one value: length-prefixed, NULL marked as ``~``; arrays element by element.

    Doubles are written by their exact shortest representation and instants as microseconds since 1970, so the
    text does not depend on the session time zone.
    """
    from pyspark.sql.types import ArrayType

    if isinstance(data_type, ArrayType):
        elem_type = data_type.elementType
        parts = F.transform(c, lambda x: _length_prefixed(_scalar_text(x, elem_type)))
        body = F.concat(F.lit("["), F.array_size(c).cast("string"), F.lit(":"), F.array_join(parts, ","), F.lit("]"))
        return F.when(c.isNull(), F.lit("~")).otherwise(body)
    return _length_prefixed(_scalar_text(c, data_type))


def canonical_text(fields: Iterable[tuple[Column, DataType]]) -> Column:
    """An injective text encoding of a row, used as input to row hashes and checksums."""
    return F.concat_ws("|", *[encode_field(c, t) for c, t in fields])


FULL_PRECISION_JSON = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


ROW_KEY = ["_hash", "_row"]
"""Names of the columns that :func:`row_key` makes."""


def row_key(columns: Sequence[str]) -> list[Column]:
    """A whole row as join columns: the hash of its values, then the values themselves.

    NULLs are equal here. Joins that sort compare the hashes, and whole rows, which is slow, only where those are equal.
    """
    return [F.xxhash64(*columns).alias(ROW_KEY[0]), F.struct(*columns).alias(ROW_KEY[1])]


def value_fingerprint(*values: Column) -> Column:
    """A 128-bit fingerprint (hex) of nested values: md5 of their full-precision JSON text.

    Field names, NULL fields, array order and microseconds are all kept, so two values share a fingerprint only if
    they are equal (up to a negligible md5 collision). Comparing fingerprints instead of whole nested values keeps a
    shuffle to a few bytes per row.
    """
    return F.md5(F.to_json(F.struct(*values), FULL_PRECISION_JSON))

"""Spans of a text as arrays of structs, found and used with built-in functions only.

A span has ``start`` (from 0), ``end`` (exclusive), both in code points, ``kind`` and ``value``, the text it covers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,kind:string,value:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def matches(text: Column, pattern: str) -> Column:
    """The texts of all leftmost non-overlapping matches. Keep it as a column of its own before ``located``."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def located(text: Column, hits: Column, pattern: str, kind: str) -> Column:
    """The spans of ``hits``, the matches of ``pattern`` in ``text``.

    Splitting at the pattern gives what lies between the matches, so positions are running sums of lengths; the split is
    made only for texts with a match. The pattern must not match empty text.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"))

    def step(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        span = F.struct(
            start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), piece["hit"].alias("value")
        )
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(piece["hit"].isNull(), so_far["spans"]).otherwise(F.concat(so_far["spans"], F.array(span))).alias("spans"),
        )

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), no_spans().alias("spans")), step, lambda end: end["spans"])
    return F.when(F.size(hits) > 0, found).otherwise(no_spans())


def ordered(spans: Column, kinds: list[str], by_kind: bool = False) -> Column:
    """Spans without repeats, by start and then kind as listed, or the other way round."""
    place = F.create_map(*[F.lit(x) for i, kind in enumerate(kinds) for x in (kind, i)])

    def keyed(span: Column) -> Column:
        first = [place[span["kind"]].alias("place"), span["start"].alias("from")]
        return F.struct(*(first if by_kind else first[::-1]), span["end"].alias("to"), span.alias("span"))

    return F.transform(F.array_sort(F.array_distinct(F.transform(spans, keyed))), lambda x: x["span"])


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def masked(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with every stretch that ``spans`` cover replaced by ``mask``; overlapping spans count as one stretch."""

    def step(so_far: Column, span: Column) -> Column:
        clear = F.greatest(span["start"] - so_far["at"], F.lit(0))
        added = F.when(span["end"] <= so_far["at"], "").when(span["start"] < so_far["at"], "").otherwise(
            F.concat(F.substring(text, so_far["at"] + 1, clear), F.lit(mask))
        )
        return F.struct(
            F.greatest(so_far["at"], span["end"]).alias("at"), F.concat(so_far["parts"], F.array(added)).alias("parts")
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    by_start = F.array_sort(spans)
    result = F.aggregate(
        by_start,
        start,
        step,
        lambda end: F.concat(F.array_join(end["parts"], ""), F.substring(text, end["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, result).otherwise(text)

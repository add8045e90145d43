"""Places of pattern matches in texts, with built-in column functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,value:string,before:string>>"


def match_spans(text: Column, pattern: str, context: int = 40) -> Column:
    """All non-overlapping matches of a pattern, leftmost first.

    Each is a struct of ``start`` and ``end`` (code points, end exclusive), the
    matched ``value`` and up to ``context`` characters ``before`` it, back to the
    previous match. Groups that repeat should be possessive: Java matches those
    in a loop, and others by recursion, which long texts can exhaust.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    parts = parts.cast("array<struct<gap:string,value:string>>")
    begin = F.struct(F.lit(0).alias("end"), F.array().cast(SPAN).alias("found"))

    def add(done: Column, part: Column) -> Column:
        start = done["end"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"),
                        F.right(part["gap"], F.lit(context)).alias("before"))
        return F.when(part["value"].isNull(), done).otherwise(
            F.struct(end.alias("end"), F.array_append(done["found"], span).alias("found")))

    return F.aggregate(parts, begin, add, lambda done: done["found"])


def overlaps(spans: Column, span: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < span["end"]) & (span["start"] < s["end"]))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-separated."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

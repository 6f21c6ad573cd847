"""Places of pattern matches within a text, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,text:string>>"


def matched_spans(text: Column, pattern: Column,
                  length: Callable[[Column], Column] = F.char_length) -> Column:
    """array<struct<start, end, text>>: leftmost matches that do not overlap, end exclusive.

    Positions count whatever ``length`` measures, by default code points.  The pieces
    between the matches and the matches themselves are added up from the left.  The pattern
    must not match the empty text.
    """
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.zip_with(F.split(text, pattern, -1), hits, lambda gap, hit: F.struct(
        length(gap).cast("int").alias("gap"), hit.alias("hit")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + piece["gap"]
        end = start + length(piece["hit"]).cast("int")
        span = F.struct(start.alias("start"), end.alias("end"), piece["hit"].alias("text"))
        return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(span)).alias("found"))
    matched = F.filter(pieces, lambda p: p["hit"].isNotNull())
    return (F.when(F.size(hits) > 0, F.aggregate(matched, nothing, add, lambda x: x["found"]))
            .otherwise(F.array().cast(SPANS)))

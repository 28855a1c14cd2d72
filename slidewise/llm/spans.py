"""Positions of regular-expression matches as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_spans(text: Column, pattern: str) -> Column:
    """Array of ``start, end, value`` of the leftmost non-overlapping matches (code points, end exclusive).

    Extracting gives the matches and splitting the text between them; their
    lengths add up to the positions. Null text gives null.
    """
    pairs = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                       lambda value, between: F.struct(value.alias("value"), between.alias("between")))
    none = F.struct(F.lit(0).cast("long").alias("at"),
                    F.array().cast("array<struct<start:bigint,end:bigint,value:string>>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["value"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("spans"))

    return F.aggregate(F.filter(pairs, lambda pair: pair["value"].isNotNull()), none, add,
                       lambda state: state["spans"])

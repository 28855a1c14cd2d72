"""Neighbourhoods of rows along an order, in blocks that share their border rows.

A row's neighbours can lie on the other side of any cut through its group.  So
rows are numbered within their group first (``with_order_stats``, which splits
hot groups), dealt into blocks of consecutive numbers, and the few rows within
reach of a border are copied to the block on the other side.  Every block then
holds all neighbours of its own rows, and no group needs a task to itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slidewise.operators.ordered import with_order_stats

BLOCK_ROWS = 1 << 16


def with_neighbours(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, reach: int, *, shift: int,
                    lead_shift: int | None = None, block_rows: int = BLOCK_ROWS, name: str = "neighbours") -> DataFrame:
    """Add the array of ``value`` of each row, the ``reach`` rows before it and the ``reach`` after it, or as many as exist.

    ``order`` and the shifts are those of :func:`with_order_stats`.
    """
    if block_rows < 2 * reach:
        raise ValueError("a block must hold more rows than a neighbourhood")
    placed = with_order_stats(df, group, order, shift=shift, lead_shift=lead_shift, position="_at")
    own = F.floor(F.col("_at") / block_rows)
    before = F.floor((F.col("_at") - reach) / block_rows)
    after = F.floor((F.col("_at") + reach) / block_rows)
    copies = placed.withColumn("_own", own).withColumn("_block", F.explode(F.array_distinct(F.array(own, before, after))))
    along = Window.partitionBy(*group, "_block").orderBy("_at").rowsBetween(-reach, reach)
    return copies.withColumn(name, F.collect_list(value).over(along)).where("_block = _own").drop("_at", "_own", "_block")


def median(values: Column) -> Column:
    """The median of an array of numbers: the mean of the middle two if their number is even.

    The array is sorted as the one element of another array, so that both of
    the middle values come from the same sort.
    """
    def middle(ordered: Column) -> Column:
        size = F.size(ordered)
        low, high = F.floor((size - 1) / 2).cast("int"), F.floor(size / 2).cast("int")
        return (F.get(ordered, low) + F.get(ordered, high)) / 2

    return F.get(F.transform(F.array(F.sort_array(values)), middle), F.lit(0))


def median_and_deviation(values: Column) -> Column:
    """``middle, spread``: the median of an array of numbers and the median of their distances from it."""
    def measured(middle: Column) -> Column:
        return F.struct(middle.alias("middle"), median(F.transform(values, lambda value: F.abs(value - middle))).alias("spread"))

    return F.get(F.transform(F.array(median(values)), measured), F.lit(0))

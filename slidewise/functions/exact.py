"""Sums that do not depend on the order Spark merges partial results in.

A double sum in Spark depends, in its last bits, on which rows each task
saw and in which order the shuffle delivered the partial sums, so two runs
can print different digits.  Where output must repeat exactly (text lines
rewritten by reruns), finite values are grouped by size, each group covering
a factor of ``2**SPAN``, and scaled by a power of two to whole numbers of
``DECIMAL(38, 0)``, whose addition is exact and so associative.  This holds
for every double, however small or large: the sum of one value is the value.
The few group totals of a result are added in a fixed order.

:func:`partial_sums` aggregates rows; its result can be copied to other keys
(panes to windows) before :func:`total_sums` turns it into doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Binary digits covered by one group. A scaled value stays below 2**85, so a group has room for 10**12 rows.
SPAN = 30
_DIGITS = 54


def _times_power_of_two(x: Column, exponent: Column) -> Column:
    """``x * 2**exponent`` in two steps, as the power alone can be beyond the range of a double."""
    half = F.floor(exponent / 2)
    return x * F.pow(F.lit(2.0), half) * F.pow(F.lit(2.0), exponent - half)


def partial_sums(df: DataFrame, keys: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """Exact partial sums of ``values`` by ``keys`` and by size; ``n`` counts the rows."""
    rows = df.select(*keys, *[x.cast("double").alias(f"{name}__x") for name, x in values.items()])
    for name in values:
        x = F.col(f"{name}__x")
        finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
        rows = rows.withColumn(f"{name}__size", F.when(finite, F.when(x == 0, 0).otherwise(
            F.floor(F.log2(F.abs(x)) / SPAN))).cast("int"))
    sizes = [f"{name}__size" for name in values]
    sums = []
    for name in values:
        x, size = F.col(f"{name}__x"), F.col(f"{name}__size")
        whole = F.when(size.isNotNull(), _times_power_of_two(x, _DIGITS - SPAN * size)).cast("decimal(38,0)")
        sums += [F.sum(whole).alias(f"{name}__whole"), F.sum(F.when(size.isNull(), x)).alias(f"{name}__odd")]
    return rows.groupBy(*keys, *sizes).agg(F.count(F.lit(1)).alias("n"), *sums)


def total_sums(parts: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """``keys…, n`` and one double per name from :func:`partial_sums`; NaN and infinities act as in a plain sum."""
    aggs = [F.sum("n").alias("n")]
    for name in names:
        aggs += [F.collect_list(F.when(F.col(f"{name}__size").isNotNull(),
                                       F.struct(f"{name}__size", f"{name}__whole"))).alias(f"{name}__parts"),
                 F.sum(f"{name}__odd").alias(f"{name}__odd")]

    def value(name: str) -> Column:
        part = F.transform(F.array_sort(f"{name}__parts"), lambda p: F.struct(
            p[f"{name}__size"].alias("size"), p[f"{name}__whole"].alias("whole")))
        total = F.aggregate(part, F.lit(0.0), lambda acc, p: acc + _times_power_of_two(
            p["whole"].cast("double"), SPAN * p["size"] - _DIGITS))
        return F.when(F.col(f"{name}__odd").isNull(), total).otherwise(F.col(f"{name}__odd")).alias(name)

    return parts.groupBy(*keys).agg(*aggs).select(*keys, "n", *[value(name) for name in names])

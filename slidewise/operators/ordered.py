"""Order-dependent statistics within groups, without collapsing a group into one task.

Positions in a window, running sums of a random walk, the largest earlier
timestamp of the late-data rule and a row's predecessor all depend on every
earlier row of a group.  A plain ``Window.partitionBy(group).orderBy(...)``
sends a whole group to one task, so one hot group (a series sending a third
of all rows, a window full of rows stamped 0) would stall the job.

Here a group is cut into *blocks*: contiguous ranges of the sort order whose
key is the sort key with its last, unique integer column shifted right.  Every
block holds at most ``2**shift`` values of that column, so its size is
bounded whatever the skew.  The job then

1. aggregates each block to one summary row (count, sum, max, last row),
2. takes exclusive prefixes of those summaries per group with a window over
   the small block table,
3. joins the prefixes back to the rows on the block key and finishes each
   row's statistic with a window over its own block only.

The rows are shuffled once, by block key; the join and the per-block window
share that partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target rows per block.  Blocks are sorted in one task, so this bounds the
# memory of the per-block window whatever the size of the group.
DEFAULT_ROWS_PER_BLOCK = 1 << 20


def block_shift(df: DataFrame, column: str, rows_per_block: int | None = None) -> int:
    """Choose the right shift of ``column`` that gives about ``rows_per_block`` rows per block.

    The density is taken over the central 98% of values (approximate 1st and
    99th percentiles), so a few far-off values (a timestamp of 0, a series
    stamped in seconds) do not make every block too wide.  Runs one small
    aggregate over one column; the shift only sizes blocks and never changes
    results.  See :func:`block_shifts` for the default target.
    """
    return block_shifts(df, [column], rows_per_block)[column]


# Smallest default block target: below this, per-block overhead outweighs parallelism.
MIN_ROWS_PER_BLOCK = 1 << 16


def block_shifts(df: DataFrame, columns: Sequence[str], rows_per_block: int | None = None,
                 count_scale: float = 1.0) -> dict[str, int]:
    """:func:`block_shift` for several columns from one aggregate (one scan).

    ``count_scale`` multiplies the row count when ``df`` is a sample of the
    data whose blocks are being sized (for example a subset of its files).
    Without ``rows_per_block`` the target is about four blocks per core of
    the cluster, kept between ``MIN_ROWS_PER_BLOCK`` and
    ``DEFAULT_ROWS_PER_BLOCK`` rows: a global order (the late-data rule's
    running maximum) then keeps every core busy on mid-sized tables, while
    on large ones blocks stay at a size one task sorts comfortably.
    """
    aggs = []
    for col in columns:
        aggs += [F.percentile_approx(col, [0.01, 0.99], 1000), F.count(col)]
    row = df.agg(*aggs).first()
    cores = df.sparkSession.sparkContext.defaultParallelism
    out = {}
    for k, col in enumerate(columns):
        q, n = row[2 * k], row[2 * k + 1]
        if not n or q is None:
            out[col] = 0
            continue
        total = n * count_scale
        target = rows_per_block or min(DEFAULT_ROWS_PER_BLOCK, max(MIN_ROWS_PER_BLOCK, int(total / (4 * cores))))
        span = int(q[1]) - int(q[0]) + 1
        per_block = span / max(total * 0.98, 1.0) * target
        out[col] = max(0, min(62, math.ceil(math.log2(max(per_block, 1.0)))))
    return out


# Rows that one task sorts or aggregates; each takes a few hundred bytes of memory there.
ROWS_PER_TASK = 1 << 20


def dealt_out(rows: DataFrame, keys: Sequence[str], total: int) -> DataFrame:
    """``rows`` shuffled by ``keys``, in so many parts that a task's share does not grow with their number ``total``.

    Up to ``ROWS_PER_TASK`` rows per core they stay as they are: Spark's own shuffles do then.
    """
    parts = -(-total // ROWS_PER_TASK)
    if parts <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows
    return rows.repartition(parts, *keys)


def _non_null_keys(df: DataFrame, group: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Stand-in group keys that are never null: the value with nulls replaced, plus a null flag.

    Keeping join and window keys non-null lets every join stay a plain
    equi-join on the same columns the per-block window partitions by, so
    the rows are shuffled once whichever join strategy Spark picks.
    """
    types = dict(df.dtypes)
    keys = []
    for g in group:
        kind = types[g]
        if kind == "string":
            fill = F.lit("")
        elif kind in ("timestamp", "timestamp_ntz", "date"):
            fill = F.timestamp_seconds(F.lit(0)).cast(kind)
        else:
            fill = F.lit(0).cast(kind)
        df = df.withColumn(f"_gv_{g}", F.coalesce(F.col(g), fill)).withColumn(f"_gn_{g}", F.col(g).isNull())
        keys += [f"_gv_{g}", f"_gn_{g}"]
    return df, keys


# A crowded range is cut at this many quantiles of its first column, so into at most as many parts.
RANGE_CUTS = 1000


def split_ranges(rows: DataFrame, group: Sequence[str], order: Sequence[str], shift: int, lead_shift: int,
                 rows_per_block: int) -> tuple[DataFrame, list[str]]:
    """Deal rows with leading order columns into blocks; returns them with the block columns, in sort order.

    The first column is cut into ranges of ``2**lead_shift``.  A range with
    more than twice ``rows_per_block`` rows is cut again at quantiles of that
    column, into as many parts as it needs.  Only a single value that is too
    large by itself is split on, by the other columns and the shifted last one.

    There is at most one crowded range in ``2 * rows_per_block`` rows, so their
    cuts are broadcast and the rows stay where they are.
    """
    first, others, tiebreak = order[0], list(order[1:-1]), order[-1]
    types = dict(rows.dtypes)
    keys = [*group, "_c1"]
    rows = rows.withColumn("_c1", F.shiftright(F.col(first).cast("long"), lead_shift))
    full = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 2 * rows_per_block)
    cuts = rows.select(*keys, first).join(F.broadcast(full), on=keys).groupBy(*keys).agg(
        F.max("_n").alias("_n"),
        F.percentile_approx(first, [k / RANGE_CUTS for k in range(1, RANGE_CUTS)], 10_000).alias("_cuts"))
    # Rows are compared with the borders of the parts only.  A value over at least one part's share of the quantiles is
    # the last one in its part.
    parts = F.least(F.ceil(F.col("_n") / rows_per_block), F.lit(RANGE_CUTS))
    share = F.ceil(RANGE_CUTS / parts).cast("int")
    borders = F.transform(F.sequence(F.lit(1).cast("long"), parts - 1),
                          lambda k: F.get("_cuts", F.ceil(k * RANGE_CUTS / parts).cast("int") - 1))
    large = F.array_distinct(F.filter("_cuts", lambda cut, k: F.get("_cuts", k - share + 1) == cut))
    cuts = cuts.select(*keys, borders.alias("_bounds"), large.alias("_large"))
    rows = rows.join(F.broadcast(cuts), on=keys, how="left")
    split = F.col("_bounds").isNotNull()
    rows = rows.withColumn("_sub", F.when(split, F.size(F.filter("_bounds", lambda bound: bound < F.col(first)))).otherwise(0))
    rows = rows.withColumn("_heavy", F.when(split, F.array_contains("_large", F.col(first))).otherwise(False))
    fine = [f"_f{i}" for i in range(len(others))]
    for name, col in zip(fine, others):
        rows = rows.withColumn(name, F.when(F.col("_heavy"), F.col(col)).otherwise(F.lit(0).cast(types[col])))
    rows = rows.withColumn("_blk", F.when(F.col("_heavy"), F.shiftright(F.col(tiebreak), shift)).otherwise(F.lit(0)))
    return rows.drop("_bounds", "_large"), ["_c1", "_sub", "_heavy", *fine, "_blk"]


def _last_row(cols: Sequence[str], order: Sequence[str]) -> Column:
    """Aggregate giving a struct of ``cols`` from the last row by ``order``.

    Spark sorts all rows of a task to aggregate structs, but not for single
    numbers.  Those are enough where the last row is the one with the largest
    first order column, or where only that column is asked for.
    """
    if list(cols) == list(order[:1]):
        return F.struct(F.max(order[0]).alias(order[0]))
    if len(order) == 1:
        return F.struct(*[F.max_by(col, order[0]).alias(col) for col in cols])
    return F.max_by(F.struct(*cols), F.struct(*order))


def with_order_stats(df: DataFrame, group: Sequence[str], order: Sequence[str], *, shift: int,
                     lead_shift: int | None = None, rows_per_block: int | None = None,
                     position: str | None = None, group_count: str | None = None,
                     sum_before: tuple[str, str] | None = None,
                     max_before: tuple[str, str] | None = None,
                     previous: tuple[Sequence[str], str] | None = None,
                     nullable_groups: bool = True) -> DataFrame:
    """Add order-dependent columns computed over the *earlier* rows of each group.

    ``group`` columns may hold nulls (null is its own group); callers whose
    group keys are never null pass ``nullable_groups=False`` to skip the
    stand-in keys.  ``order`` holds
    numeric columns that sort rows within a group; its last column must be an
    integer that is unique within the group (an arrival number or an offset),
    and ``shift`` sizes blocks of it (see :func:`block_shift`).  When ``order``
    has leading columns, the first one is cut into coarse ranges of
    ``2**lead_shift`` (computed when not given), and crowded ranges are split
    further by :func:`split_ranges`.

    * ``position``: name of a 0-based rank column.
    * ``group_count``: name of a column holding the group's row count.
    * ``sum_before=(col, name)``: sum of ``col`` over earlier rows (0 if none).
    * ``max_before=(col, name)``: max of ``col`` over earlier rows (null if none).
    * ``previous=(cols, name)``: struct of ``cols`` from the immediately
      preceding row (null for the first row).
    """
    user_group, order = list(group), list(order)
    lead, tiebreak = order[:-1], order[-1]
    if nullable_groups:
        rows, group = _non_null_keys(df, user_group)
    else:
        rows, group = df, user_group
    if lead:
        if lead_shift is None:
            lead_shift = block_shift(df, lead[0], rows_per_block)
        rows, block_order = split_ranges(rows, group, order, shift, lead_shift, rows_per_block or DEFAULT_ROWS_PER_BLOCK)
    else:
        rows = rows.withColumn("_blk", F.shiftright(F.col(tiebreak), shift))
        block_order = ["_blk"]
    bkeys = group + block_order

    aggs: list[Column] = [F.count(F.lit(1)).alias("_bc")]
    if sum_before:
        aggs.append(F.sum(sum_before[0]).alias("_bs"))
    if max_before:
        aggs.append(F.max(max_before[0]).alias("_bm"))
    if previous:
        aggs.append(_last_row(previous[0], order).alias("_bl"))
    blocks = rows.groupBy(*bkeys).agg(*aggs)

    by_block = Window.partitionBy(*group).orderBy(*block_order)
    earlier_blocks = by_block.rowsBetween(Window.unboundedPreceding, -1)
    prefix: list[Column] = [F.coalesce(F.sum("_bc").over(earlier_blocks), F.lit(0)).alias("_bo")]
    if group_count:
        prefix.append(F.sum("_bc").over(Window.partitionBy(*group)).alias(group_count))
    if sum_before:
        prefix.append(F.sum("_bs").over(earlier_blocks).alias("_bsb"))
    if max_before:
        prefix.append(F.max("_bm").over(earlier_blocks).alias("_bmb"))
    if previous:
        prefix.append(F.lag("_bl").over(by_block).alias("_blp"))
    prefixes = blocks.select(*bkeys, *prefix)

    # Both sides are dealt out alike, or else the join would shuffle the rows again.
    total = df.count()
    joined = dealt_out(rows, bkeys, total).join(dealt_out(prefixes, bkeys, total), on=bkeys, how="inner")
    in_block = Window.partitionBy(*bkeys).orderBy(*order)
    earlier_rows = in_block.rowsBetween(Window.unboundedPreceding, -1)
    out = joined
    row_no = F.row_number().over(in_block)
    if position:
        out = out.withColumn(position, (F.col("_bo") + row_no - 1).cast("long"))
    if sum_before:
        col, name = sum_before
        out = out.withColumn(name, F.coalesce(F.col("_bsb"), F.lit(0)) +
                             F.coalesce(F.sum(col).over(earlier_rows), F.lit(0)))
    if max_before:
        col, name = max_before
        out = out.withColumn(name, F.greatest(F.col("_bmb"), F.max(col).over(earlier_rows)))
    if previous:
        cols, name = previous
        out = out.withColumn(name, F.when(row_no == 1, F.col("_blp"))
                             .otherwise(F.lag(F.struct(*cols)).over(in_block)))
    helpers = [g for g in group if g not in user_group]
    return out.drop(*block_order, *helpers, "_bo", "_bsb", "_bmb", "_blp")

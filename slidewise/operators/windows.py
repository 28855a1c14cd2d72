"""Sliding event-time windows and weighted averages over them.

A window is ``[start, start + size)`` with ``start`` a multiple of ``slide``
since the epoch, all in integer milliseconds (negative times floor).  Each
reading belongs to ``size / slide`` windows.  Empty windows give no row.

Two physical plans, chosen from the weight:

* **Panes** for weights that ignore position (unit weight, the shipped decay
  whose position never advances): rows are first summed into slide-sized
  panes with map-side partial aggregation, and only the pane sums are fanned
  out to their windows.  Each row is touched once, not ``size / slide`` times,
  and a skewed window costs nothing extra.
* **Positions** for weights of position and window count (the designed decay,
  user weights): rows are ranked by ``(timestamp, tiebreak)`` once inside
  their pane with :func:`with_order_stats`, which splits hot panes into
  bounded blocks; a small table of pane counts gives each window's offsets,
  and joining it copies each row to its windows, where it is weighted and
  summed with map-side partial aggregation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slidewise.functions.exact import partial_sums, total_sums
from slidewise.operators.ordered import DEFAULT_ROWS_PER_BLOCK, block_shifts, with_order_stats
from slidewise.sources.tables import written_once

_UNITS_MS = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}


def duration_ms(value: int | str) -> int:
    """Milliseconds of ``3000``, ``"3 seconds"``, ``"1 hour"``, ``"15 minutes"``."""
    if isinstance(value, int):
        return value
    match = re.fullmatch(r"\s*(\d+)\s*(millisecond|second|minute|hour|day)s?\s*", value)
    if not match:
        raise ValueError(f"unsupported duration: {value!r}")
    return int(match.group(1)) * _UNITS_MS[match.group(2)]


def floor_to(time_ms: Column, step_ms: int) -> Column:
    """The largest multiple of ``step_ms`` at or below ``time_ms`` (floors negatives)."""
    return time_ms - F.pmod(time_ms, F.lit(step_ms))


def window_starts(time_ms: Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every window containing ``time_ms``, latest first."""
    if slide_ms <= 0 or size_ms <= 0:
        raise ValueError("window size and slide must be positive")
    if slide_ms > size_ms:
        raise ValueError("a slide longer than the window leaves readings out")
    last = floor_to(time_ms, slide_ms)
    count = -(-size_ms // slide_ms)
    starts = F.array(*[last - F.lit(k * slide_ms) for k in range(count)])
    if size_ms % slide_ms == 0:
        return starts
    return F.filter(starts, lambda s: s + F.lit(size_ms) > time_ms)


def assign_windows(df: DataFrame, time_col: str, size_ms: int, slide_ms: int,
                   start_col: str = "window_start_ms") -> DataFrame:
    """One row per (row, window containing it), with the window start in ms."""
    return df.withColumn(start_col, F.explode(window_starts(F.col(time_col), size_ms, slide_ms)))


def window_bounds(start_ms: Column, size_ms: int) -> list[Column]:
    """``window_start`` and ``window_end`` timestamps of a start in ms."""
    return [F.timestamp_millis(start_ms).alias("window_start"),
            F.timestamp_millis(start_ms + F.lit(size_ms)).alias("window_end")]


@dataclass(frozen=True)
class Weight:
    """A weight ``w(value, position, count)`` of a reading in its window.

    ``fn`` builds a Column from the three argument Columns, so the weight runs
    inside generated code.  ``positional`` says whether it reads the position
    or the count; if not, the cheaper pane plan is used.
    """

    fn: Callable[[Column, Column, Column], Column]
    positional: bool = True
    name: str = "custom"

    def __call__(self, value: Column, position: Column, count: Column) -> Column:
        return self.fn(value, position, count)


UNIT = Weight(lambda v, i, n: F.lit(1.0), positional=False, name="unit")
# The shipped decay weight: exp(-position / count) with a position that never advances.
SHIPPED_DECAY = Weight(lambda v, i, n: F.exp(-F.lit(0.0) / n), positional=False, name="shipped_decay")
# The designed decay weight: the oldest reading weighs 1, the newest exp(-(n-1)/n).
DECAY = Weight(lambda v, i, n: F.exp(-i.cast("double") / n), positional=True, name="decay")


def python_weight(function: Callable[[float, int, int], float], name: str = "python") -> Weight:
    """A weight computed by ordinary Python code, which Spark calls in Arrow batches inside its tasks.

    ``function`` may be anything that can be called with a value, its position
    and the window's count and gives a number: a lambda, a class instance, a
    function of a compiled module.  Prefer a :class:`Weight` of Column
    expressions where the weight can be written as one.
    """

    @F.arrow_udf("double")
    def weigh(values: pa.Array, positions: pa.Array, counts: pa.Array) -> pa.Array:
        return pa.array([float(function(*row)) for row in zip(
            values.to_pylist(), positions.to_pylist(), counts.to_pylist())], pa.float64())

    return Weight(lambda v, i, n: weigh(v, i, n), positional=True, name=name)


def pane_stats(df: DataFrame, time_col: str, sums: dict[str, Column], size_ms: int, slide_ms: int,
               keys: Sequence[str] = (), exact: bool = False) -> DataFrame:
    """Row count and sums per (keys, window), via slide-sized panes.

    Returns ``keys…, window_start_ms, n`` and one column per entry of ``sums``.
    With ``exact`` the sums do not depend on how Spark merges partial
    results, so reruns give the same doubles (see :mod:`slidewise.functions.exact`).
    """
    keys = list(keys)
    whole = size_ms % slide_ms == 0
    cell = "pane_ms" if whole else "window_start_ms"
    placed = (df.withColumn(cell, floor_to(F.col(time_col), slide_ms)) if whole
              else assign_windows(df, time_col, size_ms, slide_ms))
    if exact:
        parts = partial_sums(placed, [*keys, cell], sums)
    else:
        parts = placed.groupBy(*keys, cell).agg(F.count(F.lit(1)).alias("n"),
                                                *[F.sum(expr).alias(name) for name, expr in sums.items()])
    if whole:
        parts = parts.withColumn("window_start_ms", F.explode(window_starts(F.col("pane_ms"), size_ms, slide_ms)))
    if exact:
        return total_sums(parts, [*keys, "window_start_ms"], list(sums))
    if not whole:
        return parts
    return parts.groupBy(*keys, "window_start_ms").agg(F.sum("n").alias("n"), *[F.sum(name).alias(name) for name in sums])


def window_positions(df: DataFrame, time_col: str, tiebreak: str, size_ms: int, slide_ms: int,
                     keys: Sequence[str] = (), between: Sequence[str] = (),
                     crowded_from: int = 2 * DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Fan rows out to their windows with ``position`` (0-based by time, then tiebreak) and ``window_count``.

    A window is a run of slide-sized panes, so a row's position in a window
    is the number of rows in the window's earlier panes plus its rank inside
    its own pane.  The panes' row counts are stored first, a small table that
    gives both those numbers and the crowded panes.  Rows are then ranked once
    per pane, and joining the windows' offsets is what copies them to their
    windows.  Panes of more than ``crowded_from`` rows are split into blocks by
    :func:`with_order_stats`; there are at most one in ``crowded_from`` rows of
    them, so their list is broadcast.

    Rows are ordered by ``time_col``, then the ``between`` columns, then
    ``tiebreak`` (an integer unique among rows with equal preceding values).
    """
    keys = list(keys)
    order = [time_col, *between, tiebreak]

    def in_blocks(rows: DataFrame, group: list[str], **names: str) -> DataFrame:
        shifts = block_shifts(rows, [tiebreak, time_col])
        return with_order_stats(rows, group, order, shift=shifts[tiebreak], lead_shift=shifts[time_col], **names)

    if size_ms % slide_ms:
        return in_blocks(assign_windows(df, time_col, size_ms, slide_ms), keys + ["window_start_ms"],
                         position="position", group_count="window_count")
    pane = keys + ["pane_ms"]
    rows = df.withColumn("pane_ms", floor_to(F.col(time_col), slide_ms))
    counts = written_once(rows.groupBy(*pane).agg(F.count(F.lit(1)).alias("_c")), "pane-counts")
    crowded = counts.where(F.col("_c") > crowded_from).select(*pane)
    rank = (F.row_number().over(Window.partitionBy(*pane).orderBy(*order)) - 1).cast("long")
    if crowded.isEmpty():
        ranked = rows.withColumn("_in_pane", rank)
    else:
        ranked = rows.join(F.broadcast(crowded), pane, "left_anti").withColumn("_in_pane", rank).unionByName(
            in_blocks(rows.join(F.broadcast(crowded), pane, "left_semi"), pane, position="_in_pane"))
    spans = counts.withColumn("window_start_ms", F.explode(window_starts(F.col("pane_ms"), size_ms, slide_ms)))
    by_window = Window.partitionBy(*keys, "window_start_ms")
    spans = spans.select(
        *pane, "window_start_ms",
        F.coalesce(F.sum("_c").over(by_window.orderBy("pane_ms").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.sum("_c").over(by_window).alias("window_count"))
    placed = ranked.join(spans, on=pane)
    return placed.withColumn("position", (F.col("_before") + F.col("_in_pane")).cast("long")).drop(
        "_before", "_in_pane", "pane_ms")


def weighted_average(df: DataFrame, weight: Weight, *, time_col: str = "timestamp", value_col: str = "reading",
                     tiebreak: str = "seq", size: int | str = 3000, slide: int | str = 1000,
                     keys: Sequence[str] = (), exact: bool = False) -> DataFrame:
    """Weighted average of ``value_col`` over sliding windows.

    Returns ``keys…, window_start, window_end, n_readings, weighted_avg``.
    A zero weight sum gives null; a NaN value makes its windows NaN.  With
    ``exact`` the sums are order-independent, so every run prints the same
    digits (at some cost in speed).
    """
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    keys = list(keys)
    if not weight.positional:
        value = F.col(value_col)
        if weight in (UNIT, SHIPPED_DECAY):
            # Every weight is 1, so the average is the plain mean.
            stats = pane_stats(df, time_col, {"_num": value}, size_ms, slide_ms, keys, exact)
            avg = F.col("_num") / F.col("n")
        else:
            w = weight(value, F.lit(0), F.lit(1))
            stats = pane_stats(df, time_col, {"_num": value * w, "_den": w}, size_ms, slide_ms, keys, exact)
            avg = F.try_divide(F.col("_num"), F.col("_den"))
        return stats.select(*keys, *window_bounds(F.col("window_start_ms"), size_ms),
                            F.col("n").alias("n_readings"), avg.alias("weighted_avg"))
    placed = window_positions(df.select(*keys, time_col, tiebreak, value_col), time_col, tiebreak,
                              size_ms, slide_ms, keys)
    w = weight(F.col(value_col), F.col("position"), F.col("window_count"))
    weighted = placed.select(*keys, "window_start_ms", F.col(value_col), w.alias("_w"))
    product = F.col(value_col) * F.col("_w")
    if exact:
        by = [*keys, "window_start_ms"]
        sums = total_sums(partial_sums(weighted, by, {"_num": product, "_den": F.col("_w")}), by,
                          ["_num", "_den"]).withColumnRenamed("n", "n_readings")
    else:
        sums = weighted.groupBy(*keys, "window_start_ms").agg(
            F.count(F.lit(1)).alias("n_readings"), F.sum(product).alias("_num"), F.sum("_w").alias("_den"))
    return sums.select(*keys, *window_bounds(F.col("window_start_ms"), size_ms), "n_readings",
                       F.try_divide(F.col("_num"), F.col("_den")).alias("weighted_avg"))

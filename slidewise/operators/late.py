"""The late-data rule, replayed deterministically over a batch.

Arrival order is the arrival number ``seq``.  For each reading, ``prior_max``
is the largest timestamp among readings that arrived before it.  With a
disorder bound ``delay``, the reading is left out of each of its windows
whose end is at or before ``prior_max - delay`` (those windows had already
closed when it arrived) and counted in its other windows.  The first reading
is never late.

``prior_max`` is a running maximum over the whole table in arrival order.
It is computed with :func:`with_order_stats` over blocks of ``seq``, so no
task ever holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slidewise.operators.ordered import with_order_stats
from slidewise.operators.windows import floor_to, window_starts


def with_prior_max(readings: DataFrame, *, shift: int, order: str = "seq", time_col: str = "timestamp",
                   out: str = "prior_max") -> DataFrame:
    """Add the largest ``time_col`` among rows earlier in ``order`` (null for the first row)."""
    return with_order_stats(readings, [], [order], shift=shift, max_before=(time_col, out))


def windows_dropped(time_ms: Column, prior_max: Column, size_ms: int, slide_ms: int, delay_ms: int) -> Column:
    """How many of a reading's windows closed before it arrived (0 .. size / slide).

    The reading's windows start at ``floor(t) - k * slide``, k = 0 .. K-1; the
    k-th is dropped when its end ``floor(t) - k * slide + size`` is at or
    before ``prior_max - delay``, which holds for every k from some k0 on.
    """
    if size_ms % slide_ms:
        raise ValueError("the late-data replay needs a window size that is a multiple of the slide")
    windows = size_ms // slide_ms
    last = floor_to(time_ms, slide_ms)
    cutoff = prior_max - F.lit(delay_ms)
    # smallest k with last - k*slide + size <= cutoff, i.e. k >= (last + size - cutoff) / slide
    gap = last + F.lit(size_ms) - cutoff
    k0 = F.when(gap <= 0, F.lit(0)).otherwise(F.ceil(gap / F.lit(slide_ms)).cast("long"))
    dropped = F.lit(windows) - F.least(F.lit(windows).cast("long"), k0)
    return F.when(prior_max.isNull(), F.lit(0)).otherwise(dropped).cast("int")


def kept_placements(ranked: DataFrame, size_ms: int, slide_ms: int, time_col: str = "timestamp",
                    dropped_col: str = "dropped") -> DataFrame:
    """One row per (reading, window it is kept in), with ``window_start_ms``.

    The dropped windows are always a reading's earliest ones, so a window is
    kept when its index (0 for the latest window) is below
    ``size / slide - dropped``.
    """
    placed = ranked.withColumn("window_start_ms", F.explode(window_starts(F.col(time_col), size_ms, slide_ms)))
    index = ((floor_to(F.col(time_col), slide_ms) - F.col("window_start_ms")) / F.lit(slide_ms)).cast("int")
    return placed.where(index < F.lit(size_ms // slide_ms) - F.col(dropped_col))


def late_window_stats(placed: DataFrame, size_ms: int, slide_ms: int, value_col: str = "reading",
                      keys: tuple[str, ...] = ()) -> DataFrame:
    """Per window: kept and late counts, sum of kept and of all values.

    ``placed`` holds ``timestamp``, ``value_col`` and ``dropped`` (from
    :func:`windows_dropped`).  Rows are first summed per (pane, dropped), so
    each row is aggregated once; only pane sums are fanned out to windows.
    Returns ``keys…, window_start_ms, n_kept, n_late, sum_kept, n_all, sum_all``.
    """
    keys = list(keys)
    windows = size_ms // slide_ms
    panes = placed.groupBy(*keys, floor_to(F.col("timestamp"), slide_ms).alias("pane_ms"), "dropped").agg(
        F.count(F.lit(1)).alias("c"), F.sum(value_col).alias("s"))
    fanned = panes.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(windows - 1))))
    fanned = fanned.withColumn("window_start_ms", F.col("pane_ms") - F.col("k") * F.lit(slide_ms)) \
        .withColumn("kept", F.col("k") < F.lit(windows) - F.col("dropped"))
    return fanned.groupBy(*keys, "window_start_ms").agg(
        F.sum(F.when(F.col("kept"), F.col("c")).otherwise(0)).alias("n_kept"),
        F.sum(F.when(~F.col("kept"), F.col("c")).otherwise(0)).alias("n_late"),
        F.sum(F.when(F.col("kept"), F.col("s"))).alias("sum_kept"),
        F.sum("c").alias("n_all"),
        F.sum("s").alias("sum_all"))

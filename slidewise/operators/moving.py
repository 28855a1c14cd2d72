"""One entry point for weighted moving averages over a table, with optional late-data drop.

``weighted_moving_average`` combines :func:`weighted_average` with the
late-data rule of :mod:`slidewise.operators.late`: given a disorder bound
``delay`` and an arrival column, each reading only counts in the windows
that were still open when it arrived, exactly as the streaming job counts
it.  Without ``delay`` every reading counts (a backfill).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidewise.operators.late import kept_placements, windows_dropped, with_prior_max
from slidewise.operators.ordered import block_shifts, with_order_stats
from slidewise.operators.windows import UNIT, Weight, duration_ms, weighted_average, window_bounds


def weighted_moving_average(df: DataFrame, weight: Weight = UNIT, *, size: int | str = "3 seconds",
                            slide: int | str = "1 second", delay: int | str | None = None,
                            keys: Sequence[str] = (), seq: str = "seq", advance_position: bool = True,
                            time_col: str = "timestamp", value_col: str = "reading") -> DataFrame:
    """Weighted average per (keys, window) of ``value_col``.

    * ``delay``: drop each reading from the windows that had closed when it
      arrived (arrival order is ``seq``); ``None`` keeps every reading.
    * ``advance_position=False`` passes position 0 to the weight for every
      reading, the behaviour of a position counter that never advances.

    Returns ``keys…, window_start, window_end, n_readings, weighted_avg``.
    """
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    if not advance_position and weight.positional:
        base = weight
        weight = Weight(lambda v, i, n: base(v, F.lit(0), n), positional=True, name=f"{base.name}_at_zero")
    if delay is None:
        return weighted_average(df, weight, time_col=time_col, value_col=value_col, tiebreak=seq, size=size_ms,
                                slide=slide_ms, keys=keys)
    keys = list(keys)
    delay_ms = duration_ms(delay)
    shifts = block_shifts(df, [seq, time_col])
    rows = df.select(*dict.fromkeys(keys + [seq, time_col, value_col]))
    ranked = with_prior_max(rows, shift=shifts[seq], order=seq, time_col=time_col)
    ranked = ranked.withColumn("_dropped", windows_dropped(F.col(time_col), F.col("prior_max"), size_ms, slide_ms,
                                                           delay_ms))
    kept = kept_placements(ranked, size_ms, slide_ms, time_col, "_dropped")
    if weight.positional:
        kept = with_order_stats(kept, keys + ["window_start_ms"], [time_col, seq], shift=shifts[seq],
                                lead_shift=shifts[time_col], position="_pos", group_count="_n")
        w = weight(F.col(value_col), F.col("_pos"), F.col("_n"))
    else:
        w = weight(F.col(value_col), F.lit(0), F.lit(1))
    sums = kept.groupBy(*keys, "window_start_ms").agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum(F.col(value_col) * w).alias("_num"), F.sum(w).alias("_den"))
    return sums.select(*keys, *window_bounds(F.col("window_start_ms"), size_ms), "n_readings",
                       F.try_divide("_num", "_den").alias("weighted_avg"))

"""Jobs that look at each series as a signal: spikes, level shifts, and how well window averages foretell what comes next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slidewise.operators.neighbours import BLOCK_ROWS, median_and_deviation, with_neighbours
from slidewise.operators.ordered import block_shift, with_order_stats
from slidewise.operators.windows import DECAY, floor_to, window_positions
from slidewise.plans.common import conformed, order_shifts, written_once

SIZE_MS, SLIDE_MS = 3000, 1000
# The deviation of normally distributed values is this many times their median absolute deviation.
MAD_SCALE = 1.4826


def finite_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings with a finite value, stored, as ranking reads them more than once."""
    finite = ~F.isnan("reading") & (F.abs("reading") != F.lit(float("inf")))
    return written_once(conformed(spark, data_dir).where(finite), "finite-readings")


def series_spikes(spark: SparkSession, data_dir: str, reach: int = 10, threshold: float = 6.0,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Readings far off the median of their series' neighbouring readings (a Hampel filter).

    A reading's neighbourhood is itself, the ``reach`` readings before it and
    the ``reach`` after it.  It is a spike if it lies more than ``threshold``
    scaled median deviations from the neighbourhood's median.
    """
    readings = finite_readings(spark, data_dir)
    seq, ts = order_shifts(spark, data_dir)
    near = with_neighbours(readings, ["id"], ["timestamp", "seq"], "reading", reach, shift=seq, lead_shift=ts,
                           block_rows=block_rows)

    def spike(near: Column) -> Column:
        off = F.abs(F.col("reading") - near["middle"])
        return F.when(off > threshold * MAD_SCALE * near["spread"], near["middle"])

    # A filter on a computed column would compute it again wherever the condition names it; rows are exploded from it instead.
    found = F.filter(F.transform(F.array(median_and_deviation(F.col("neighbours"))), spike), lambda middle: middle.isNotNull())
    return near.select("seq", "id", "timestamp", "reading", F.explode(found).alias("local_median"))


def next_after(points: DataFrame, asked: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """``asked`` with ``value`` of the key's first point at or after ``time``; rows without one are left out.

    ``time`` is a whole number and unique within a key on either side.  Both
    sides are laid on one line that runs backwards in time, points before
    questions of the same instant; the answer is then the last point passed,
    which the block-wise running maximum gives without a join of all pairs and
    without a task per key.
    """
    rest = [name for name in asked.columns if name not in (key, time)]
    line = points.select(key, (-2 * F.col(time) - 1).alias("_back"),
                         F.struct((-F.col(time)).alias("at"), F.col(value).alias("value")).alias("_point"),
                         F.lit(None).cast(asked.select(F.struct(time, *rest)).schema[0].dataType).alias("_asked"))
    line = line.unionByName(asked.select(key, (-2 * F.col(time)).alias("_back"), F.struct(time, *rest).alias("_asked")),
                            allowMissingColumns=True)
    passed = with_order_stats(line, [key], ["_back"], shift=block_shift(line, "_back"), max_before=("_point", "_next"))
    return passed.where("_asked is not null and _next is not null").select(
        key, "_asked.*", F.col("_next.value").alias(value))


def compare_weight_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, how far the unit and the decay average of a window lie from the series' next reading.

    Every 3 s / 1 s window forecasts the first reading at or after its end.
    Returns the number of forecasts and both mean absolute errors.
    """
    readings = finite_readings(spark, data_dir).select("id", "timestamp", "seq", "reading")
    placed = window_positions(readings, "timestamp", "seq", SIZE_MS, SLIDE_MS, ["id"])
    w = DECAY(F.col("reading"), F.col("position"), F.col("window_count"))
    forecasts = written_once(placed.groupBy("id", (F.col("window_start_ms") + SIZE_MS).alias("at")).agg(
        F.avg("reading").alias("unit"), (F.sum(F.col("reading") * w) / F.sum(w)).alias("decay")), "forecasts")
    # Windows end on whole slides, so only the first reading of each slide can be the next one.
    firsts = written_once(readings.groupBy("id", floor_to(F.col("timestamp"), SLIDE_MS).alias("at")).agg(
        F.min(F.struct("timestamp", "seq", "reading")).alias("first")).select("id", "at", "first.reading"), "first-readings")
    judged = next_after(firsts, forecasts, "id", "at", "reading")
    return judged.groupBy("id").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(F.abs(F.col("unit") - F.col("reading"))).alias("unit_mae"),
        F.avg(F.abs(F.col("decay") - F.col("reading"))).alias("decay_mae"))


def _value_order(column: str) -> Column:
    """Whole numbers that never fall as the values rise, by which values are cut into ranges (logarithms keep any size apart)."""
    return (F.signum(column) * F.log1p(F.abs(column)) * (1 << 40)).cast("long")


def side_medians(ranked: DataFrame) -> DataFrame:
    """``id, level_before, level_after``: the medians of ``value`` where ``after`` is false and where it is true.

    ``twice_rank`` tells the order of an id's ``n`` values, equal ones alike.  Rows
    are counted by range of ranks first, in at least 64 ranges an id and more for
    long series; only the ranges that hold the middle of a side are then counted
    by rank, so few rows are moved for their place in the order.
    """
    side = ["id", "after"]
    rows = ranked.withColumn("part", F.expr("twice_rank * (64 + n div 65536) div (2 * n + 1)")).drop("n")
    along = Window.partitionBy(*side).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*side, "part").agg(F.count(F.lit(1)).alias("n")).select(
        *side, "part", "n", F.coalesce(F.sum("n").over(along), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy(*side)).alias("size"))
    middle = written_once(parts.where("before <= size div 2 and before + n > (size - 1) div 2").drop("n"), "middle-ranks")

    values = rows.join(middle, [*side, "part"]).groupBy(*side, "part", "before", "size", "twice_rank", "value").agg(
        F.count(F.lit(1)).alias("n"))
    within = Window.partitionBy(*side, "part").orderBy("twice_rank").rowsBetween(Window.unboundedPreceding, -1)
    placed = values.withColumn("at", F.col("before") + F.coalesce(F.sum("n").over(within), F.lit(0)))
    places = placed.withColumn("place", F.explode(F.expr("array_distinct(array((size - 1) div 2, size div 2))")))
    return places.where("place >= at and place < at + n").groupBy("id").agg(
        F.avg(F.when(~F.col("after"), F.col("value"))).alias("level_before"),
        F.avg(F.when(F.col("after"), F.col("value"))).alias("level_after"))


def series_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each series' level shifted most, with the medians on either side (Pettitt's rank test).

    A split's ``u`` says how far the ranks of the readings before it lie from
    those of an even mix; a single spike moves ranks by little.  ``p_value`` is
    the chance of such a ``u`` in a series without a shift.  A series may hold
    any share of the readings: ranks, sums and medians come from blocks.
    """
    readings = finite_readings(spark, data_dir).select(
        "id", "timestamp", "seq", (F.col("reading") + F.lit(0.0)).alias("value"))  # makes -0.0 equal 0.0
    seq, ts = order_shifts(spark, data_dir)

    values = written_once(readings.groupBy("id", "value").agg(F.count(F.lit(1)).alias("ties")), "distinct-values").withColumn(
        "_range", _value_order("value"))
    # A value stands once per id, so the last column of the order never decides.
    ranks = with_order_stats(values, ["id"], ["_range", "value", "ties"], shift=0, sum_before=("ties", "below"),
                             nullable_groups=False).select(
        "id", "value", (2 * F.col("below") + F.col("ties") + 1).alias("twice_rank"))
    ranked = written_once(readings.join(ranks, ["id", "value"]), "ranked-readings")

    splits = with_order_stats(ranked, ["id"], ["timestamp", "seq"], shift=seq, lead_shift=ts, position="k", group_count="n",
                              sum_before=("twice_rank", "ranks_before"), nullable_groups=False).where("k > 0")
    u = F.abs(F.col("ranks_before") - F.col("k") * (F.col("n") + 1))
    best = F.max(F.struct(u.alias("u"), (-F.col("k")).alias("earliest"), "n", "timestamp", "seq"))
    shifts = written_once(splits.groupBy("id").agg(best.alias("best")).select(
        "id", "best.n", F.col("best.seq").alias("shift_seq"), F.col("best.timestamp").alias("shift_timestamp"), "best.u"),
        "level-shifts")

    after = F.struct("timestamp", "seq") >= F.struct("shift_timestamp", "shift_seq")
    levels = side_medians(ranked.join(shifts, "id").select("id", after.alias("after"), "value", "twice_rank", "n"))
    n = F.col("n").cast("double")
    chance = 2 * F.exp(-6 * F.pow(F.col("u").cast("double"), 2) / (n * n * n + n * n))
    return shifts.join(levels, "id").select("id", "n", "shift_seq", "shift_timestamp", "u",
                                            F.least(F.lit(1.0), chance).alias("p_value"), "level_before", "level_after")

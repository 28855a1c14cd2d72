"""Jobs about when readings were stamped and when they arrived: delays, batches, wrong units and regular grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.operators.late import windows_dropped, with_prior_max
from slidewise.operators.ordered import block_shift, with_order_stats
from slidewise.operators.windows import floor_to, window_bounds, window_starts
from slidewise.plans.common import conformed, conformed_once, order_shifts, seq_shift, written_once
from slidewise.plans.readings_jobs import resent_groups
from slidewise.plans.signal_jobs import finite_readings
from slidewise.sources.readings import stamped_in_seconds
from slidewise.sources.tables import read_table

SIZE_MS, SLIDE_MS, DELAY_MS = 3000, 1000, 1000
DELAYS_MS = (0, 1000, 2000, 5000, 10_000, 30_000, 60_000, 300_000, 900_000)
# Stands for "no earlier reading": so early that no window is ever closed by it.
_NEVER = -(1 << 62)


def _by_delay(delays: Sequence[int], table: DataFrame, **counts: Column) -> DataFrame:
    """One row per delay with the sums of the count columns ``<name>_<delay>`` of ``table``."""
    totals = table.agg(*[F.coalesce(F.sum(make(d)), F.lit(0)).cast("long").alias(f"{name}_{d}")
                         for name, make in counts.items() for d in delays])
    rows = F.array(*[F.struct(F.lit(d).cast("long").alias("delay_ms"), *[F.col(f"{name}_{d}").alias(name) for name in counts])
                     for d in delays])
    return totals.select(F.explode(rows).alias("row")).select("row.*")


def choose_watermark_delay(spark: SparkSession, data_dir: str, delays: Sequence[int] = DELAYS_MS) -> DataFrame:
    """What each candidate delay of the watermark would leave out of the 3 s / 1 s window averages.

    A reading is late for a window if an earlier arrival lies ``delay`` or more
    beyond the window's end.  How far beyond is the same question for every
    delay, so one pass answers all: readings are counted by pane, and a window
    misses one of its readings if the largest such distance reaches the delay,
    and all of them if the smallest does.
    """
    placed = with_prior_max(conformed_once(spark, data_dir).select("seq", "timestamp"), shift=seq_shift(spark, data_dir))
    seen = placed.select(floor_to(F.col("timestamp"), SLIDE_MS).alias("pane_ms"),
                         F.coalesce("prior_max", F.lit(_NEVER)).alias("seen"))

    def beyond(end_after: int, delay: int) -> Column:
        return (F.col("seen") - delay >= F.col("pane_ms") + end_after).cast("long")

    panes = written_once(seen.groupBy("pane_ms").agg(
        F.max("seen").alias("most"), F.min("seen").alias("least"),
        *[F.sum(beyond(SLIDE_MS, d)).alias(f"late_{d}") for d in delays],
        *[F.sum(beyond(SIZE_MS, d)).alias(f"lost_{d}") for d in delays]), "lateness-by-pane")
    readings = _by_delay(delays, panes, late_readings=lambda d: F.col(f"late_{d}"), lost_readings=lambda d: F.col(f"lost_{d}"))
    end = F.col("window_start_ms") + SIZE_MS
    windows = panes.select("most", "least", F.explode(window_starts(F.col("pane_ms"), SIZE_MS, SLIDE_MS)).alias(
        "window_start_ms")).groupBy("window_start_ms").agg(F.max("most").alias("most"), F.min("least").alias("least"))
    short = _by_delay(delays, windows, short_windows=lambda d: (F.col("most") - d >= end).cast("long"),
                      empty_windows=lambda d: (F.col("least") - d >= end).cast("long"))
    return readings.join(short, "delay_ms")


def seconds_stamped_rescaled_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped averages by timestamps as written, beside those with seconds converted to milliseconds.

    Readings are summed by their pane before and after conversion, so each pair
    of panes goes to its windows once and tells which of them it left or joined.
    """
    time = F.col("timestamp")
    converted = F.when(stamped_in_seconds(time), time * 1000).otherwise(time)
    panes = conformed(spark, data_dir).groupBy(
        floor_to(time, SLIDE_MS).alias("was"), floor_to(converted, SLIDE_MS).alias("now")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("reading").alias("total"))
    starts = F.array_union(*[window_starts(F.col(pane), SIZE_MS, SLIDE_MS) for pane in ("was", "now")])
    placed = panes.withColumn("start", F.explode(starts))
    before, after = ((F.col(pane) >= F.col("start")) & (F.col(pane) < F.col("start") + SIZE_MS) for pane in ("was", "now"))

    def count(where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col("n"))), F.lit(0))

    sums = placed.groupBy("start").agg(
        count(before).alias("shipped_n"), F.sum(F.when(before, F.col("total"))).alias("shipped"),
        count(after).alias("rescaled_n"), F.sum(F.when(after, F.col("total"))).alias("rescaled"),
        count(after & ~before).alias("moved_in"), count(before & ~after).alias("moved_out"))
    return sums.select(*window_bounds(F.col("start"), SIZE_MS), "shipped_n",
                       F.try_divide("shipped", "shipped_n").alias("shipped_avg"), "rescaled_n",
                       F.try_divide("rescaled", "rescaled_n").alias("rescaled_avg"), "moved_in", "moved_out")


def emitter_batches(spark: SparkSession, data_dir: str, gap_ms: int = 500) -> DataFrame:
    """The batches that emitters sent, put together again from pauses of ``gap_ms`` or more between readings.

    For each: its first and last timestamp, readings, those resent or late,
    the registered batch size and how many readings are missing from it.
    """
    seq, ts = order_shifts(spark, data_dir)
    arrived = with_prior_max(conformed_once(spark, data_dir), shift=seq)
    late = windows_dropped(F.col("timestamp"), F.col("prior_max"), SIZE_MS, SLIDE_MS, DELAY_MS) > 0
    readings = written_once(arrived.select("seq", "id", "timestamp", "reading", late.alias("late")), "late-readings")
    order = {"group": ["id"], "order": ["timestamp", "seq"], "shift": seq, "lead_shift": ts, "nullable_groups": False}
    placed = with_order_stats(readings, previous=(["timestamp"], "prev"), **order)
    pause = F.coalesce(F.col("timestamp") - F.col("prev.timestamp") >= gap_ms, F.lit(True))
    first = resent_groups(readings).agg(F.min("seq").alias("seq")).select("seq", F.lit(False).alias("resent"))
    marked = written_once(placed.withColumn("begins", pause.cast("long")).drop("prev", "reading").join(
        first, "seq", "left").withColumn("resent", F.coalesce("resent", F.lit(True))), "marked-readings")
    numbered = with_order_stats(marked, sum_before=("begins", "before"), **order)
    batches = numbered.groupBy("id", (F.col("before") + F.col("begins")).alias("batch")).agg(
        F.min("timestamp").alias("batch_start"), F.max("timestamp").alias("batch_end"),
        F.count(F.lit(1)).alias("n_readings"), F.count_if("resent").alias("resent"), F.count_if("late").alias("late"))
    registry = read_table(spark, data_dir, "series").select(F.col("series_id").alias("id"), "batch_size")
    return batches.join(registry, "id", "left").select(
        F.col("id").cast("int").alias("id"), "batch_start", "batch_end", "n_readings", "resent", "late", "batch_size",
        (F.col("batch_size") - (F.col("n_readings") - F.col("resent"))).alias("missing"))


def regular_series_grid(spark: SparkSession, data_dir: str, step_ms: int = 1000, max_gap_ms: int = 10_000) -> DataFrame:
    """Every series at regular instants, on the straight line between its neighbouring readings.

    Readings of one timestamp form a point, their mean.  Gaps over
    ``max_gap_ms`` stay empty, so a point fills a bounded number of instants.
    """
    points = written_once(finite_readings(spark, data_dir).groupBy("id", "timestamp").agg(
        F.avg("reading").alias("value")), "series-points")
    placed = with_order_stats(points, ["id"], ["timestamp"], shift=block_shift(points, "timestamp"),
                              previous=(["timestamp", "value"], "prev"), nullable_groups=False)
    time, gap = F.col("timestamp"), F.col("timestamp") - F.col("prev.timestamp")
    first, last = floor_to(F.col("prev.timestamp"), step_ms) + step_ms, floor_to(time - 1, step_ms)
    none = F.array().cast("array<bigint>")
    between = F.when((gap <= max_gap_ms) & (first <= last), F.sequence(first, last, F.lit(step_ms).cast("long"))).otherwise(none)
    here = F.when(F.pmod(time, F.lit(step_ms)) == 0, F.array(time)).otherwise(none)
    filled = placed.withColumn("at", F.explode(F.concat(between, here)))
    own = F.col("at") == time
    line = F.col("prev.value") + (F.col("value") - F.col("prev.value")) * (F.col("at") - F.col("prev.timestamp")) / gap
    return filled.select("id", F.timestamp_millis("at").alias("instant"), F.when(own, F.col("value")).otherwise(line).alias("value"),
                         F.when(own, F.lit(0)).otherwise(gap).cast("long").alias("gap_ms"))

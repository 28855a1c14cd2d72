"""Sliding-window averages over the readings table.

Every query takes ``(spark, data_dir)`` and returns a DataFrame; windows are
epoch-aligned, all in UTC, and empty windows give no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.operators.windows import (DECAY, SHIPPED_DECAY, UNIT, Weight, pane_stats,
                                         weighted_average, window_bounds, window_positions,
                                         window_starts)
from slidewise.plans.common import conformed, conformed_once, decoded_records, written_once
from slidewise.session import run_dir
from slidewise.sinks.tables import merge_by_key

SIZE_MS, SLIDE_MS = 3000, 1000


def sliding_average_shipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipped job's average: 3 s windows every 1 s over all series, the decay
    weight whose position never advances, hence the arithmetic mean."""
    return weighted_average(conformed(spark, data_dir), SHIPPED_DECAY, size=SIZE_MS, slide=SLIDE_MS)


def sliding_average_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Designed exponential decay over 3 s / 1 s windows: w_i = exp(-i / n), oldest first."""
    return weighted_average(conformed_once(spark, data_dir), DECAY, size=SIZE_MS, slide=SLIDE_MS)


# A user weight of value, position and count: later readings and large
# magnitudes weigh less.  Scaling it by a constant changes nothing.
TAPERED_INVERSE_MAGNITUDE = Weight(
    lambda v, i, n: ((n - i).cast("double") / n) / (F.lit(1.0) + F.abs(v)), positional=True,
    name="tapered_inverse_magnitude")


def sliding_average_custom_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding average under a user weight that reads value, position and window count."""
    return weighted_average(conformed_once(spark, data_dir), TAPERED_INVERSE_MAGNITUDE, size=SIZE_MS,
                            slide=SLIDE_MS)


def window_positions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (window, reading) pair with the reading's 0-based position by
    (timestamp, seq) and the window's row count: the inputs of any positional weight."""
    placed = window_positions(conformed_once(spark, data_dir).select("seq", "timestamp"), "timestamp", "seq",
                              SIZE_MS, SLIDE_MS)
    return placed.select(F.timestamp_millis("window_start_ms").alias("window_start"), "seq",
                         "position", F.col("window_count").cast("long").alias("window_count"))


def keyed_sliding_average_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series mean over 3 s / 1 s windows."""
    return weighted_average(conformed(spark, data_dir), UNIT, size=SIZE_MS, slide=SLIDE_MS, keys=["id"])


def keyed_sliding_average_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series designed decay average over 3 s / 1 s windows."""
    return weighted_average(conformed_once(spark, data_dir), DECAY, size=SIZE_MS, slide=SLIDE_MS, keys=["id"])


def hourly_decay_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and designed decay average over 3 h windows sliding by 1 h, all series together."""
    readings = conformed_once(spark, data_dir).select("timestamp", "seq", "reading")
    size, slide = 3 * 3_600_000, 3_600_000
    placed = window_positions(readings, "timestamp", "seq", size, slide)
    w = DECAY(F.col("reading"), F.col("position"), F.col("window_count"))
    sums = placed.groupBy("window_start_ms").agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg("reading").alias("mean"),
        F.sum(F.col("reading") * w).alias("_num"), F.sum(w).alias("_den"))
    return sums.select(*window_bounds(F.col("window_start_ms"), size), "n_readings", "mean",
                       F.try_divide("_num", "_den").alias("decay"))


RESOLUTIONS = (("3s", 3_000, 1_000), ("1m", 60_000, 10_000), ("1h", 3_600_000, 900_000))


def multi_resolution_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series means at 3 s / 1 s, 1 min / 10 s and 1 h / 15 min from one scan.

    Rows are summed once into panes of the finest slide (1 s); every
    resolution's slide is a multiple of it, so each resolution only re-sums
    pane totals.
    """
    readings = conformed(spark, data_dir)
    base = readings.groupBy("id", (F.col("timestamp") - F.pmod("timestamp", F.lit(1000))).alias("t")).agg(
        F.count(F.lit(1)).alias("c"), F.sum("reading").alias("s"))
    outs = []
    for name, size, slide in RESOLUTIONS:
        stats = pane_stats(base, "t", {"_sum": F.col("s"), "_n": F.col("c")}, size, slide, ["id"])
        outs.append(stats.select(F.lit(name).alias("resolution"), "id",
                                 *window_bounds(F.col("window_start_ms"), size),
                                 F.col("_n").alias("n_readings"), (F.col("_sum") / F.col("_n")).alias("mean")))
    result = outs[0]
    for other in outs[1:]:
        result = result.unionByName(other)
    return result


# Size of the quantile sketches: rank error well under 1% of a window's rows,
# and exact for windows with fewer rows than this.
SKETCH_K = 2000


def approx_window_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median reading per 3 s / 1 s window, finite readings only.

    Each 1 s pane is summarised once by a KLL quantile sketch (map-side
    partial aggregation), and a window merges the sketches of its three
    panes, so rows are never copied to their three windows and a crowded
    window never gathers its rows in one place.  The median returned is one
    of the window's readings.
    """
    finite = conformed(spark, data_dir).where(~F.isnan("reading") & (F.abs("reading") != float("inf")))
    panes = finite.groupBy((F.col("timestamp") - F.pmod("timestamp", F.lit(SLIDE_MS))).alias("pane_ms")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("reading", SKETCH_K).alias("sketch"))
    fanned = panes.withColumn("window_start_ms", F.explode(window_starts(F.col("pane_ms"), SIZE_MS, SLIDE_MS)))
    stats = fanned.groupBy("window_start_ms").agg(
        F.sum("n").alias("n_readings"), F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch"))
    return stats.select(*window_bounds(F.col("window_start_ms"), SIZE_MS), "n_readings",
                        F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("approx_median"))


def hourly_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour, how many of its 3,600 window starts the shipped job emits.

    The job emits one value per second of event time while readings flow;
    hours with gaps (emitters down, late or missing data) emit fewer.
    Returns ``hour_start, windows, coverage, readings`` where ``readings``
    counts (reading, window) placements, three per reading.  Built from the
    1 s pane sums, so no row is ever copied to its windows.
    """
    stats = pane_stats(conformed(spark, data_dir), "timestamp", {}, SIZE_MS, SLIDE_MS)
    hour = F.col("window_start_ms") - F.pmod("window_start_ms", F.lit(3_600_000))
    per_hour = stats.groupBy(hour.alias("h")).agg(F.count(F.lit(1)).alias("windows"),
                                                  F.sum("n").alias("readings"))
    return per_hour.select(F.timestamp_millis("h").alias("hour_start"), "windows",
                           (F.col("windows") / F.lit(3600.0)).alias("coverage"), "readings")


def recompute_window_range_frame(readings: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Shipped 3 s / 1 s means for windows starting in ``[from_ms, to_ms)``.

    Only readings that can fall in those windows are read: the filter on
    ``timestamp`` reaches the Parquet scan.
    """
    wanted = readings.where((F.col("timestamp") >= F.lit(from_ms)) &
                            (F.col("timestamp") < F.lit(to_ms + SIZE_MS)))
    out = weighted_average(wanted, SHIPPED_DECAY, size=SIZE_MS, slide=SLIDE_MS)
    return out.where((F.col("window_start") >= F.timestamp_millis(F.lit(from_ms))) &
                     (F.col("window_start") < F.timestamp_millis(F.lit(to_ms))))


def recompute_window_range(spark: SparkSession, data_dir: str, from_ms: int | None = None,
                           to_ms: int | None = None, results_path: str | None = None,
                           hourly_table: str | None = None) -> DataFrame:
    """Recompute the shipped averages of windows starting in ``[from_ms, to_ms)`` and
    replace that range in the results table (insert, update and delete); rows
    outside the range stay as they are.

    Readings come from the landed table, or, when ``hourly_table`` names a
    table written by ``write_readings_partitioned`` (already conformed, one
    row per arrival), from just the hours that the range's windows can
    touch.  Without explicit bounds the range is the whole span of the data,
    so the job recomputes every window.
    """
    if hourly_table is not None and from_ms is not None and to_ms is not None:
        from slidewise.plans.readings_jobs import read_partitioned_range

        readings = read_partitioned_range(spark, hourly_table, from_ms, to_ms + SIZE_MS)
    else:
        readings = conformed(spark, data_dir)
    if from_ms is None or to_ms is None:
        lo, hi = (bound or 0 for bound in readings.agg(F.min("timestamp"), F.max("timestamp")).first())
        from_ms = (lo - lo % SLIDE_MS) - SIZE_MS if from_ms is None else from_ms
        to_ms = (hi - hi % SLIDE_MS) + SLIDE_MS if to_ms is None else to_ms
    fresh = written_once(recompute_window_range_frame(readings, from_ms, to_ms), "recomputed-windows")
    path = results_path or run_dir(spark, "window-results")
    in_range = ((F.col("window_start") >= F.timestamp_millis(F.lit(from_ms))) &
                (F.col("window_start") < F.timestamp_millis(F.lit(to_ms))))
    merge_by_key(spark, path, fresh, ["window_start"], delete_where=in_range)
    return fresh


def sliding_average_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-weight 3 s / 1 s average over the ts-events topic as a batch backfill.

    Redeliveries (same partition and offset) count once; records that do not
    decode are left out; windows follow the payload timestamp.
    """
    recs = decoded_records(spark, data_dir).where(F.col("d.ok"))
    readings = recs.select(F.col("d.reading").alias("reading"), F.col("d.timestamp").alias("timestamp"))
    return weighted_average(readings, UNIT, size=SIZE_MS, slide=SLIDE_MS)


def topic_keyed_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series designed decay average over the topic's decodable records.

    Ties in payload time are broken by broker time, partition and offset;
    the offset is unique within a partition, so it is the rank's tiebreak.
    """
    recs = decoded_records(spark, data_dir).where(F.col("d.ok"))
    readings = written_once(recs.select(
        F.col("d.id").alias("id"), F.col("d.reading").alias("reading"), F.col("d.timestamp").alias("timestamp"),
        F.unix_micros("timestamp").alias("broker_us"), "partition", "offset"), "decoded-readings")
    ranked = window_positions(readings, "timestamp", "offset", SIZE_MS, SLIDE_MS, keys=["id"],
                              between=["broker_us", "partition"])
    w = DECAY(F.col("reading"), F.col("position"), F.col("window_count"))
    sums = ranked.groupBy("id", "window_start_ms").agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum(F.col("reading") * w).alias("_num"), F.sum(w).alias("_den"))
    return sums.select("id", *window_bounds(F.col("window_start_ms"), SIZE_MS), "n_readings",
                       F.try_divide("_num", "_den").alias("weighted_avg"))

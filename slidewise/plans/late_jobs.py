"""Late data: replay of the late-data rule, its side output, corrections and the watermark trace.

Windows are 3 s sliding by 1 s, all series together, with a disorder bound
(delay) of 1 s; ``seq`` is the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.operators.late import late_window_stats, windows_dropped, with_prior_max
from slidewise.operators.windows import window_bounds
from slidewise.plans.common import conformed_once, seq_shift
from slidewise.session import ensure_checkpoint_dir, run_dir
from slidewise.sinks.tables import merge_by_key, versions, write_next

SIZE_MS, SLIDE_MS, DELAY_MS = 3000, 1000, 1000


def _with_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    placed = with_prior_max(conformed_once(spark, data_dir), shift=seq_shift(spark, data_dir))
    return placed.withColumn("dropped", windows_dropped(F.col("timestamp"), F.col("prior_max"),
                                                         SIZE_MS, SLIDE_MS, DELAY_MS))


def late_data_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: readings kept and left out by the late-data rule, and the mean of the kept ones."""
    stats = late_window_stats(_with_drops(spark, data_dir), SIZE_MS, SLIDE_MS)
    return stats.select(*window_bounds(F.col("window_start_ms"), SIZE_MS),
                        F.col("n_kept").alias("n_readings"), "n_late",
                        F.try_divide(F.col("sum_kept"), F.col("n_kept")).alias("weighted_avg"))


def late_rows_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output the rule never wrote: readings left out of at least one window."""
    return _with_drops(spark, data_dir).where(F.col("dropped") > 0).select(
        "seq", "id", "timestamp", "prior_max", F.col("dropped").alias("windows_dropped"))


def _corrections(stats: DataFrame) -> DataFrame:
    late = stats.where(F.col("n_late") > 0)
    return late.select(F.timestamp_millis("window_start_ms").alias("window_start"),
                       F.col("n_kept").alias("streamed_n"),
                       F.try_divide(F.col("sum_kept"), F.col("n_kept")).alias("streamed_avg"),
                       F.col("n_all").alias("corrected_n"),
                       (F.col("sum_all") / F.col("n_all")).alias("corrected_avg"))


def late_window_corrections_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows that missed late readings: the streamed value and the corrected one."""
    return _corrections(late_window_stats(_with_drops(spark, data_dir), SIZE_MS, SLIDE_MS))


def late_window_corrections(spark: SparkSession, data_dir: str, results_path: str | None = None) -> DataFrame:
    """Corrections as an upsert feed, merged into the results table by ``window_start``.

    The results table (``window_start, window_end, n_readings,
    weighted_avg``) starts as the streamed values if there is none yet; the
    merge replaces the corrected windows and keeps every other row.  The per-window statistics
    (one row per window, small) are computed once and checkpointed, so the
    streamed table, the corrections and the returned feed share one pass
    over the readings.
    """
    ensure_checkpoint_dir(spark)
    stats = late_window_stats(_with_drops(spark, data_dir), SIZE_MS, SLIDE_MS).checkpoint(eager=True)
    path = results_path or run_dir(spark, "window-results")
    streamed = stats.where(F.col("n_kept") > 0).select(
        *window_bounds(F.col("window_start_ms"), SIZE_MS), F.col("n_kept").alias("n_readings"),
        (F.col("sum_kept") / F.col("n_kept")).alias("weighted_avg"))
    if not versions(spark, path):
        write_next(streamed, path)
    corrections = _corrections(stats)
    updates = corrections.select("window_start",
                                 (F.col("window_start") + F.expr(f"INTERVAL {SIZE_MS // 1000} SECONDS")
                                  ).alias("window_end"),
                                 F.col("corrected_n").alias("n_readings"),
                                 F.col("corrected_avg").alias("weighted_avg"))
    merge_by_key(spark, path, updates, ["window_start"])
    return corrections


def late_share_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, how many readings the late-data rule leaves out of a window.

    Late rows come from emitters whose clocks lag or whose batches are
    delayed; this names them.  Returns ``id, readings, late_readings`` (left
    out of at least one window), ``dropped_windows`` (reading-window pairs
    left out) and ``late_share``.
    """
    per_id = _with_drops(spark, data_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"), F.count(F.when(F.col("dropped") > 0, 1)).alias("late_readings"),
        F.sum("dropped").cast("long").alias("dropped_windows"))
    return per_id.withColumn("late_share", F.col("late_readings") / F.col("readings"))


def watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watermark after each arrival: largest timestamp so far minus 1 s and 1 ms."""
    placed = with_prior_max(conformed_once(spark, data_dir).select("seq", "timestamp"),
                            shift=seq_shift(spark, data_dir))
    return placed.select("seq", "timestamp",
                         (F.greatest("prior_max", "timestamp") - F.lit(DELAY_MS + 1)).alias("watermark_ms"))

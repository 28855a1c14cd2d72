"""A stored table of window averages that is kept current load by load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.operators.windows import pane_stats, window_bounds
from slidewise.plans.common import decoded_records, written_once
from slidewise.session import run_dir
from slidewise.sinks.parts import merge_into_parts
from slidewise.sources.tables import read_written

SIZE_MS, SLIDE_MS, HOUR_MS = 3000, 1000, 3_600_000

# One row per window. What the latest load brought stays apart from what all earlier ones did, so that applying it
# again replaces its share instead of adding to it.
RESULTS = ("window_start_ms long, n long, total double, loads long, first_load timestamp, last_load timestamp, "
           "last_n long, last_total double, part string")


def hour_part(time_ms: Column) -> Column:
    """The part that holds a window: its start's hour."""
    return F.date_format(F.timestamp_millis(time_ms), "yyyy-MM-dd-HH")


def _with_load(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Every window with the load's count and sum: in place of its earlier share if it was the last one, else added."""
    joined = current.join(updates, ["window_start_ms", "part"], "full")
    old, new = F.col("last_load").isNotNull(), F.col("load").isNotNull()
    again = old & new & (F.col("last_load") == F.col("load"))
    added = old & new & ~again
    zero = F.lit(0).cast("long")
    return joined.select(
        "window_start_ms", "part",
        F.when(~old, zero).when(added, F.col("n") + F.col("last_n")).otherwise(F.col("n")).alias("n"),
        F.when(~old, F.lit(0.0)).when(added, F.col("total") + F.col("last_total")).otherwise(F.col("total")).alias("total"),
        F.when(~old, F.lit(1).cast("long")).when(added, F.col("loads") + 1).otherwise(F.col("loads")).alias("loads"),
        F.coalesce("first_load", "load").alias("first_load"), F.coalesce("load", "last_load").alias("last_load"),
        F.coalesce("load_n", "last_n").alias("last_n"), F.coalesce("load_total", "last_total").alias("last_total"))


def apply_load(readings: DataFrame, load: Column, table_dir: str) -> None:
    """Merge one load of ``timestamp, reading`` rows, named by the time ``load``, into the table of window averages.

    Loads are applied in order of time.  Only the stored hours that hold a
    window of the load are read and rewritten.  The latest load can be applied
    again, as after a failure, and changes nothing.
    """
    sums = pane_stats(readings, "timestamp", {"load_total": F.col("reading")}, SIZE_MS, SLIDE_MS)
    merge_into_parts(sums.select("window_start_ms", F.col("n").alias("load_n"), "load_total", load.alias("load"),
                                 hour_part(F.col("window_start_ms")).alias("part")), table_dir, RESULTS, _with_load)


def window_results(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table's windows with their averages over all loads so far."""
    n = F.col("n") + F.col("last_n")
    return read_written(spark, table_dir, RESULTS).select(
        *window_bounds(F.col("window_start_ms"), SIZE_MS), n.alias("n_readings"),
        ((F.col("total") + F.col("last_total")) / n).alias("weighted_avg"), "loads", "first_load", "last_load")


def maintain_results_table(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the topic's records hour by hour of broker time into the results table, late readings included.

    The records are decoded once and stored by hour, so a load reads its own
    hour only; undecodable ones go to a quarantine.
    """
    base = work_dir or run_dir(spark, "window-results")
    records = written_once(decoded_records(spark, data_dir), "decoded-records")
    records.where("not d.ok").select("partition", "offset", "value", F.col("d.kind").alias("kind")).write.mode(
        "overwrite").parquet(f"{base}/quarantine")
    hour = F.expr(f"unix_millis(timestamp) div {HOUR_MS}")
    records.where("d.ok").select("d.timestamp", "d.reading", hour.alias("hour")).repartition("hour").write.mode(
        "overwrite").partitionBy("hour").parquet(f"{base}/loads")
    hours = sorted(row.hour for row in records.where("d.ok").select(hour.alias("hour")).distinct().collect())
    for at in hours:
        readings = spark.read.schema("timestamp long, reading double, hour long").parquet(f"{base}/loads").where(F.col("hour") == at)
        apply_load(readings, F.timestamp_millis(F.lit(at * HOUR_MS)), f"{base}/table")
    return window_results(spark, f"{base}/table")

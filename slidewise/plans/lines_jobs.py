"""Landing path: JSON lines written by emitters, conformed to readings.

The series id comes only from the file path (``.../series=<id>/...``); lines
landed twice (same path and line number) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.functions.jsonline import parse_line
from slidewise.plans.common import conformed, order_shifts
from slidewise.session import apply_defaults, run_dir
from slidewise.sinks.lines import MAX_BYTES, export_report, reading_lines, write_reading_lines
from slidewise.sources.tables import read_table, written_once


def path_series_id(path_col: str = "path"):
    """The signed 32-bit integer after ``series=`` in a landing path, or null."""
    text = F.regexp_extract(F.col(path_col), r"series=([^/]*)", 1)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


# The canonical line an emitter writes, in either key order.  JSON numbers
# (no leading zeros) for the reading; at most 18 digits for the timestamp, so
# it always fits 64 bits.
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_STAMP = r"-?(?:0|[1-9][0-9]{0,17})"
_READING_FIRST = rf'^\{{"reading": ({_NUMBER}), "timestamp": ({_STAMP})\}}$'
_STAMP_FIRST = rf'^\{{"timestamp": ({_STAMP}), "reading": ({_NUMBER})\}}$'


def classified_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with ``id``, ``reason`` (null when the line conforms), ``reading`` and ``timestamp``.

    Lines in the canonical form are parsed with built-in regular expressions
    and casts inside generated code; only the others (other spacing, quoted
    numbers, extra keys, faults) go through the per-line JSON check.
    """
    once = lines.dropDuplicates(["path", "line_no"]).withColumn("id", path_series_id())
    value = F.col("value")
    reading_first, stamp_first = value.rlike(_READING_FIRST), value.rlike(_STAMP_FIRST)
    canonical = F.coalesce(reading_first | stamp_first, F.lit(False)) & F.col("id").isNotNull()
    fast = once.where(canonical).select(
        "path", "line_no", "value", "id", F.lit(None).cast("string").alias("reason"),
        F.when(reading_first, F.regexp_extract(value, _READING_FIRST, 1))
        .otherwise(F.regexp_extract(value, _STAMP_FIRST, 2)).cast("double").alias("reading"),
        F.when(reading_first, F.regexp_extract(value, _READING_FIRST, 2))
        .otherwise(F.regexp_extract(value, _STAMP_FIRST, 1)).cast("long").alias("timestamp"))
    rest = once.where(~canonical).withColumn("p", F.when(F.col("id").isNotNull(), parse_line("value")))
    slow = rest.select(
        "path", "line_no", "value", "id",
        F.when(F.col("id").isNull(), F.lit("bad_path_id")).otherwise(F.col("p.reason")).alias("reason"),
        F.col("p.reading").alias("reading"), F.col("p.timestamp").alias("timestamp"))
    return fast.unionByName(slow)


def conformed_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select("path", "line_no", "id", "reading", "timestamp")


def land_lines_to_table(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Conformed lines appended to a readings table; other lines to a quarantine table.

    The classified lines are written once to the shared folder, so the two
    tables are cut from one parse instead of parsing every line twice.
    """
    apply_defaults(spark)
    base = table_dir or run_dir(spark, "landed-lines")
    staged = f"{base}/_classified"
    classified_lines(read_table(spark, data_dir, "reading_lines")).write.mode("overwrite").parquet(staged)
    classified = spark.read.parquet(staged)
    conformed_lines(classified).write.mode("append").parquet(f"{base}/readings")
    classified.where(F.col("reason").isNotNull()).select("path", "line_no", "value", "reason") \
        .write.mode("append").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/readings")


def line_quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-conforming lines per reason (first rule broken), with the number of files."""
    apply_defaults(spark)
    bad = classified_lines(read_table(spark, data_dir, "reading_lines")).where(F.col("reason").isNotNull())
    return bad.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("path").alias("files"))


def lines_keyed_minute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed lines rolled up to per-series one-minute means."""
    apply_defaults(spark)
    rows = conformed_lines(classified_lines(read_table(spark, data_dir, "reading_lines")))
    minute = F.col("timestamp") - F.pmod("timestamp", F.lit(60_000))
    per_min = rows.groupBy("id", minute.alias("m")).agg(F.count(F.lit(1)).alias("n_readings"),
                                                        F.avg("reading").alias("mean"))
    return per_min.select("id", F.timestamp_millis("m").alias("window_start"), "n_readings", "mean")


def export_reading_lines(spark: SparkSession, data_dir: str, export_dir: str | None = None,
                         max_bytes: int = MAX_BYTES) -> DataFrame:
    """Export the clean readings as JSON lines in the landing layout, and report every folder's files.

    The lines are stored first: placing them in files reads their sizes several times.
    """
    path = export_dir or run_dir(spark, "exported-lines")
    seq, ts = order_shifts(spark, data_dir)
    lines = written_once(reading_lines(conformed(spark, data_dir)), "reading-lines")
    write_reading_lines(lines, path, max_bytes, shift=seq, lead_shift=ts)
    return export_report(spark, path)


def export_small_files(spark: SparkSession, data_dir: str, export_dir: str | None = None) -> DataFrame:
    """The export in files of at most 256 KiB, for readers that take whole files."""
    return export_reading_lines(spark, data_dir, export_dir, max_bytes=1 << 18)

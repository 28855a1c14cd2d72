"""Text and console sinks for window results.

Each result becomes one UTF-8 line holding its average in the shortest
decimal form that reads back as the same double, with at least one
fractional digit, and an exponent for magnitudes at or above 1e7 or below
1e-3: ``2.4``, ``3.0``, ``1.0E7``, ``1.0E-4``; NaN as ``NaN``.  Lines go to
one folder per UTC hour of the window start, ``bucket=yyyy-MM-dd--HH``.

Streams write through :func:`write_batch`, which replaces exactly the files
of its own batch id, so a retried batch never leaves a line twice.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def format_double(x: float | None) -> str | None:
    """Shortest round-trip decimal in the fixed/scientific style described above."""
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    # repr gives the shortest digits that round-trip; take them from there.
    text = repr(abs(x))
    if "e" in text:
        digits_part, exp_part = text.split("e")
        exponent = int(exp_part)
    else:
        digits_part, exponent = text, None
    if exponent is None:
        whole, _, frac = digits_part.partition(".")
        digits = (whole + frac).lstrip("0")
        lead_zeros = len(whole + frac) - len((whole + frac).lstrip("0"))
        exponent = len(whole) - 1 - lead_zeros
    else:
        whole, _, frac = digits_part.partition(".")
        digits = whole + frac
    digits = digits.rstrip("0") or "0"
    if 1e-3 <= abs(x) < 1e7:
        if exponent >= 0:
            int_part = digits[:exponent + 1].ljust(exponent + 1, "0")
            frac_part = digits[exponent + 1:] or "0"
        else:
            int_part = "0"
            frac_part = "0" * (-exponent - 1) + digits
        return f"{sign}{int_part}.{frac_part}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exponent}"


@F.arrow_udf(T.StringType())
def _format_udf(values: pa.Array) -> pa.Array:
    return pa.array([format_double(v) for v in values.to_pylist()], pa.string())


def double_text(col: Column | str) -> Column:
    """The text form of a double column (see module docstring)."""
    return _format_udf(F.col(col) if isinstance(col, str) else col)


def hour_bucket(start: Column | str = "window_start") -> Column:
    """UTC hour of a timestamp as ``yyyy-MM-dd--HH``."""
    return F.date_format(F.col(start) if isinstance(start, str) else start, "yyyy-MM-dd--HH")


def text_lines(results: DataFrame, value_col: str = "weighted_avg") -> DataFrame:
    """``bucket, line`` rows of window results."""
    return results.select(hour_bucket("window_start").alias("bucket"), double_text(value_col).alias("line"))


# A line holds a double in at most 24 characters and a line feed.
LONGEST_LINE = 25
MAX_BYTES = 1 << 30


def _by_hour(lines: DataFrame, max_bytes: int) -> DataFrameWriter:
    """A writer that gives few files per hour, none above ``max_bytes``.

    Lines of one hour go to one task, or to several if they are many; without
    that every task would write a file into every hour's folder.
    """
    return lines.hint("rebalance", "bucket").write.mode("overwrite").option(
        "maxRecordsPerFile", max(1, max_bytes // LONGEST_LINE))


def write_hourly_text(results: DataFrame, path: str, value_col: str = "weighted_avg", max_bytes: int = MAX_BYTES) -> None:
    """Write one text line per result into hourly folders, replacing earlier output."""
    _by_hour(text_lines(results, value_col), max_bytes).partitionBy("bucket").text(path)


def write_batch(results: DataFrame, path: str, batch_id: int, value_col: str = "weighted_avg",
                max_bytes: int = MAX_BYTES) -> None:
    """Write one micro-batch's lines; a retry of the same batch id replaces its own files only."""
    lines = text_lines(results, value_col).withColumn("batch", F.lit(int(batch_id)))
    _by_hour(lines, max_bytes).option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines written by the writers above, as ``bucket, line``; a write of no lines leaves no bucket folders."""
    raw = spark.read.text(path)
    bucket = F.col("bucket") if "bucket" in raw.columns else F.lit(None)
    return raw.select(bucket.cast("string").alias("bucket"), F.col("value").alias("line"))


def print_results(results: DataFrame, rows: int = 20) -> None:
    """Print the first results to the driver's console (the console sink of a batch job)."""
    results.show(rows, truncate=False)

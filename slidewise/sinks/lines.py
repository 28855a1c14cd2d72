"""Export of readings as JSON lines in the landing layout, in few files of limited size.

A folder's lines are numbered by the bytes before them, and that number says
which file a line goes to, so files fill evenly whatever tasks they come from.
Each file is then written by one task: Spark's writer makes one file per
folder and task, and a folder's files go to neighbouring tasks in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.operators.ordered import with_order_stats
from slidewise.sinks.text import double_text

MAX_BYTES = 1 << 30
# Files are filled evenly to within one line, so a file must have room for several.
LEAST_BYTES = 4096


def reading_lines(readings: DataFrame) -> DataFrame:
    """``dt, series, timestamp, seq, line, size`` of every reading that a JSON line can hold."""
    text = F.concat(F.lit('{"reading": '), double_text("reading"), F.lit(', "timestamp": '),
                    F.col("timestamp").cast("string"), F.lit("}"))
    return readings.where(F.abs("reading") != F.lit(float("inf"))).select(
        F.timestamp_millis("timestamp").cast("date").alias("dt"), F.col("id").alias("series"), "timestamp", "seq",
        text.alias("line")).withColumn("size", F.length("line").cast("long") + 1)


def write_reading_lines(lines: DataFrame, path: str, max_bytes: int = MAX_BYTES, *, shift: int,
                        lead_shift: int | None = None) -> None:
    """Write :func:`reading_lines` to ``path`` in place of an earlier export, in folders ``dt=.../series=...``.

    Lines run by timestamp, then seq, through a folder's files in name order.  No
    file exceeds ``max_bytes``, and any two files of a folder together do.
    """
    if max_bytes < LEAST_BYTES:
        raise ValueError(f"files must be allowed at least {LEAST_BYTES} bytes")
    spark = lines.sparkSession
    folder = ["dt", "series"]
    sizes = lines.groupBy(*folder).agg(F.sum("size").alias("bytes"), F.max("size").alias("longest"))
    files = F.when(F.col("bytes") <= max_bytes, 1).otherwise(
        F.ceil(F.col("bytes") / (max_bytes - F.col("longest")))).cast("long")
    sizes = sizes.select(*folder, "bytes", files.alias("files"))
    most = sizes.agg(F.max("files")).first()[0] or 1
    tasks = max(most, int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = with_order_stats(lines, folder, ["timestamp", "seq"], shift=shift, lead_shift=lead_shift,
                              sum_before=("size", "before"), nullable_groups=False).join(sizes, folder)
    first = F.pmod(F.xxhash64(*folder), F.lit(tasks) - F.col("files") + 1)
    number = F.floor(F.col("before").cast("decimal(38,0)") * F.col("files") / F.col("bytes"))
    dealt = placed.withColumn("task", (first + number).cast("int")).repartitionById(tasks, "task")
    (dealt.sortWithinPartitions(*folder, "timestamp", "seq").select("line", *folder)
     .write.mode("overwrite").partitionBy(*folder).text(path))


def export_report(spark: SparkSession, path: str) -> DataFrame:
    """``folder, lines, bytes, files, largest_file`` of an export, read from its files."""
    per_file = spark.read.text(path).groupBy("_metadata.file_path").agg(
        F.count("*").alias("lines"), F.max("_metadata.file_size").alias("bytes"))
    folder = F.regexp_extract("file_path", "(dt=[^/]+/series=[^/]+)/[^/]+$", 1)
    return per_file.groupBy(folder.alias("folder")).agg(
        F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes"), F.count("*").alias("files"),
        F.max("bytes").alias("largest_file"))

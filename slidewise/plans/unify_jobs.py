"""One clean readings table out of the three ways readings land: typed files, topic records and JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.plans.common import decoded_records, written_once
from slidewise.plans.lines_jobs import classified_lines, conformed_lines
from slidewise.session import apply_defaults, run_dir
from slidewise.sources.readings import quarantined_readings, valid_readings
from slidewise.sources.tables import read_table

PATHS = ("files", "topic", "lines")


def merged_readings(arrivals: dict[str, DataFrame]) -> DataFrame:
    """``id, timestamp, reading`` once each, with the number of arrivals by every path (``from_<path>``).

    Rows are counted before they are shuffled, and each path adds its own
    count, so a reading resent many times costs one row per task.  NaN equals
    NaN and 0.0 equals -0.0.
    """
    rows = None
    for path, readings in arrivals.items():
        own = readings.select("id", "timestamp", "reading", F.lit(path).alias("path"))
        rows = own if rows is None else rows.unionByName(own)
    return rows.groupBy("id", "timestamp", "reading").agg(
        *[F.count(F.when(F.col("path") == path, 1)).alias(f"from_{path}") for path in arrivals])


def unify_landed_readings(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the landing paths into one readings table; what a path rejects goes to that path's quarantine.

    Topic records and lines are decoded once, stored, and split into readings
    and rejected rows from there.
    """
    apply_defaults(spark)
    base = table_dir or run_dir(spark, "unified-readings")
    files = read_table(spark, data_dir, "readings")
    records = written_once(decoded_records(spark, data_dir), "decoded-records")
    lines = written_once(classified_lines(read_table(spark, data_dir, "reading_lines")), "classified-lines")
    rejected = {"files": quarantined_readings(files),
                "topic": records.where("not d.ok").select("partition", "offset", "value", F.col("d.kind").alias("kind")),
                "lines": lines.where("reason is not null").select("path", "line_no", "value", "reason")}
    for path, rows in rejected.items():
        rows.write.mode("overwrite").parquet(f"{base}/quarantine/{path}")
    merged = merged_readings({"files": valid_readings(files), "topic": records.where("d.ok").select("d.*"),
                              "lines": conformed_lines(lines)})
    merged.write.mode("overwrite").parquet(f"{base}/readings")
    return spark.read.schema(merged.schema).parquet(f"{base}/readings")

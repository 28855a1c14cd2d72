"""Shared inputs of the query plans: conformed readings and decoded topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidewise.functions.payload import decode_reading
from slidewise.operators.ordered import block_shifts
from slidewise.schema import DEFAULT_TOPIC
from slidewise.session import apply_defaults
from slidewise.sources.readings import valid_readings
from slidewise.sources.tables import read_table, written_once


def conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings of ``data_dir``, one row per ``seq``."""
    apply_defaults(spark)
    return valid_readings(read_table(spark, data_dir, "readings"))


def conformed_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """``conformed``, stored: plans that rank readings use them twice and would de-duplicate them each time."""
    return written_once(conformed(spark, data_dir), "conformed-readings")


def seq_shift(spark: SparkSession, data_dir: str) -> int:
    """Block shift for ``seq`` from the raw table (a one-column scan)."""
    return order_shifts(spark, data_dir)[0]


# Files read to size rank blocks; a large table is sized from an evenly
# spaced subset of its files rather than from a scan of all of them.
SIZING_FILES = 64


def order_shifts(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """Block shifts for ``seq`` and ``timestamp`` of the readings table.

    They only size the blocks of the ordered statistics (results never
    depend on them), so two raw columns of at most ``SIZING_FILES`` files,
    spread evenly over the sorted file list, are enough; the row count is
    scaled by the share of files read.
    """
    raw, scale = sizing_sample(spark, read_table(spark, data_dir, "readings"))
    shifts = block_shifts(raw.select("seq", "timestamp"), ["seq", "timestamp"], count_scale=scale)
    return shifts["seq"], shifts["timestamp"]


def sizing_sample(spark: SparkSession, table: DataFrame) -> tuple[DataFrame, float]:
    """The table itself, or an evenly spaced subset of its files, with the share factor."""
    files = sorted(table.inputFiles())
    if len(files) <= SIZING_FILES:
        return table, 1.0
    step = len(files) / SIZING_FILES
    picked = [files[int(i * step)] for i in range(SIZING_FILES)]
    return spark.read.schema(table.schema).parquet(*picked), len(files) / len(picked)


def distinct_records(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Topic records, one per (topic, partition, offset); redeliveries are copies."""
    apply_defaults(spark)
    records = read_table(spark, data_dir, "messages")
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return records.dropDuplicates(["topic", "partition", "offset"])


def decoded_records(spark: SparkSession, data_dir: str, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Distinct records with their payload decoded into ``d.ok, d.kind, d.id, d.reading, d.timestamp``."""
    return distinct_records(spark, data_dir, topic).withColumn("d", decode_reading("value"))

"""Jobs over the landed readings table: conformance, stamps, codec, quality reports and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slidewise.functions.payload import decode_reading, encode_reading
from slidewise.plans.common import conformed
from slidewise.session import apply_defaults, run_dir
from slidewise.sources.readings import (quarantined_readings, require_complete, stamped_in_seconds, valid_readings,
                                        with_event_time, with_ingest_stamp, write_quarantine)
from slidewise.sources.tables import read_table, read_written

READING_COLUMNS = ("seq", "id", "reading", "timestamp")


def _finite(col: str = "reading"):
    return ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def conform_typed_readings(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed readings, one per arrival; rows with missing fields go to a quarantine.

    The quarantine (one row per ``seq``, with ``null_fields``) is written to
    ``quarantine_path``, by default a new folder under the shared folder.
    """
    apply_defaults(spark)
    raw = read_table(spark, data_dir, "readings")
    write_quarantine(quarantined_readings(raw), quarantine_path or run_dir(spark, "readings-quarantine"))
    return valid_readings(raw)


def validate_readings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings, one per ``seq``, failing the whole job on any null field."""
    apply_defaults(spark)
    return require_complete(read_table(spark, data_dir, "readings"))


def ingestion_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed readings stamped with one ingestion clock value per run."""
    return with_ingest_stamp(conformed(spark, data_dir))


def event_time_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed readings with their event time (timestamp read as epoch milliseconds)."""
    return with_event_time(conformed(spark, data_dir))


def encode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One binary topic record per conformed reading."""
    return conformed(spark, data_dir).select("seq", encode_reading().alias("value"))


def payload_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed readings encoded and decoded again; equal to the input bit for bit."""
    encoded = conformed(spark, data_dir).select("seq", encode_reading().alias("value"))
    return encoded.select("seq", decode_reading("value").alias("d")).select(
        "seq", F.col("d.id").alias("id"), F.col("d.reading").alias("reading"),
        F.col("d.timestamp").alias("timestamp"))


def resent_groups(readings: DataFrame) -> DataFrame:
    # Spark normalises NaN and -0.0 in grouping keys, so NaN groups with NaN
    # and 0.0 with -0.0, as the duplicate rule asks.
    return readings.groupBy("id", "timestamp", "reading")


def resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrived more than once under different ``seq``: same id, timestamp and value."""
    groups = resent_groups(conformed(spark, data_dir)).agg(
        F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    return groups.where(F.col("copies") >= 2)


def dedupe_resent_frame(readings: DataFrame) -> DataFrame:
    """Keep the first arrival of each (id, timestamp, reading); idempotent."""
    first = resent_groups(readings).agg(F.min(F.struct("seq", "reading")).alias("first"))
    return first.select(F.col("first.seq").alias("seq"), "id", F.col("first.reading").alias("reading"), "timestamp")


def dedupe_resent_readings(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Readings with resent copies removed, written as a Parquet table and read back."""
    path = table_path or run_dir(spark, "deduplicated-readings")
    dedupe_resent_frame(conformed(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def seconds_stamped_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series with readings whose timestamps look like epoch seconds (0 < t < 1e11)."""
    suspect = stamped_in_seconds(F.col("timestamp"))
    per_id = conformed(spark, data_dir).groupBy("id").agg(
        F.count(F.when(suspect, 1)).alias("suspect"), F.count(F.lit(1)).alias("total"))
    return per_id.where(F.col("suspect") > 0).select(
        "id", "suspect", "total", (F.col("suspect") / F.col("total")).alias("share"))


def unregistered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series ids that send readings but are missing from the registry."""
    registry = read_table(spark, data_dir, "series").select(F.col("series_id").alias("id")).where(
        F.col("id").isNotNull())
    per_id = conformed(spark, data_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"))
    return per_id.join(registry, per_id["id"] == registry["id"], "left_anti")


def series_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series count, mean, sample deviation and range of finite readings."""
    finite = conformed(spark, data_dir).where(_finite())
    return finite.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("reading").alias("mean"), F.stddev_samp("reading").alias("std"),
        F.min("reading").alias("min_reading"), F.max("reading").alias("max_reading"))


def arrival_rate_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and distinct series per second of event time."""
    sec = F.col("timestamp") - F.pmod("timestamp", F.lit(1000))
    per_sec = conformed(spark, data_dir).groupBy(sec.alias("s")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("id").alias("series"))
    return per_sec.select(F.timestamp_millis("s").alias("second_start"), "readings", "series")


def heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten series with the most readings, with their share of all valid readings."""
    counts = conformed(spark, data_dir).groupBy("id").agg(F.count(F.lit(1)).alias("readings"))
    total = counts.agg(F.sum("readings").alias("total"))
    top = counts.orderBy(F.col("readings").desc(), F.col("id").asc()).limit(10)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("readings").desc(), F.col("id").asc())).cast("int"))
    return ranked.select("rank", "id", "readings",
                         (F.col("readings") / total.scalar()).alias("share"))


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each series' finite readings."""
    finite = conformed(spark, data_dir).where(_finite())
    q = finite.groupBy("id").agg(F.count(F.lit(1)).alias("n"),
                                 F.percentile_approx("reading", [0.5, 0.9, 0.99], 10_000).alias("q"))
    return q.select("id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_series_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and approximate distinct series per minute of event time.

    The sketch keeps small sets as they are, so low counts are exact.
    """
    minute = F.col("timestamp") - F.pmod("timestamp", F.lit(60_000))
    per_min = conformed(spark, data_dir).groupBy(minute.alias("m")).agg(
        F.count(F.lit(1)).alias("readings"), F.hll_sketch_estimate(F.hll_sketch_agg("id", 14)).alias("approx_series"))
    return per_min.select(F.timestamp_millis("m").alias("window_start"), "readings", "approx_series")


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series counts of rows, arrivals, copies, nulls, NaNs, resent readings and registration."""
    apply_defaults(spark)
    raw = read_table(spark, data_dir, "readings")
    arrivals = raw.groupBy("seq").agg(
        F.count(F.lit(1)).alias("rows"), F.first("id").alias("id"), F.first("reading").alias("reading"),
        F.first("timestamp").alias("timestamp"))
    complete = arrivals.where(F.col("id").isNotNull() & F.col("reading").isNotNull() &
                              F.col("timestamp").isNotNull())
    resent = complete.groupBy("id", "timestamp", "reading").agg(F.count(F.lit(1)).alias("c")).groupBy("id").agg(
        F.sum(F.col("c") - 1).alias("resent"))
    per_id = arrivals.groupBy("id").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("arrivals"),
        F.count(F.when(F.col("reading").isNull(), 1)).alias("null_reading"),
        F.count(F.when(F.col("timestamp").isNull(), 1)).alias("null_timestamp"),
        F.count(F.when(F.isnan("reading"), 1)).alias("nan_reading"))
    registry = read_table(spark, data_dir, "series").where(F.col("series_id").isNotNull()).select(
        F.col("series_id").alias("rid")).distinct()
    out = (per_id.join(resent, on="id", how="left")
           .join(registry, F.col("id").cast("long") == F.col("rid"), "left"))
    return out.select("id", "rows", "arrivals", (F.col("rows") - F.col("arrivals")).alias("copies"),
                      "null_reading", "null_timestamp", "nan_reading",
                      F.coalesce("resent", F.lit(0)).cast("long").alias("resent"),
                      F.col("rid").isNotNull().alias("registered"))


def partitioned_readings_frame(readings: DataFrame) -> DataFrame:
    """Readings with ``dt`` (UTC date) and ``hour`` of their timestamp read as milliseconds."""
    t = F.timestamp_millis("timestamp")
    return readings.select(*READING_COLUMNS, F.date_format(t, "yyyy-MM-dd").alias("dt"),
                           F.hour(t).cast("int").alias("hour"))


def write_partitioned(frame: DataFrame, path: str) -> None:
    """Write readings partitioned by ``dt`` and ``hour``, replacing only the partitions present.

    Range partitioning on (dt, hour, seq) balances the write tasks even when
    one hour holds a large share of rows, and keeps each hour's rows in few
    files.
    """
    n = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (frame.repartitionByRange(n, "dt", "hour", "seq").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dt", "hour").parquet(path))


def read_partitioned_range(spark: SparkSession, path: str, from_ms: int, to_ms: int) -> DataFrame:
    """Readings of a table written by :func:`write_partitioned` with ``from_ms <= timestamp < to_ms``.

    The ``dt`` and ``hour`` predicates select whole partitions for a range of
    any length, so Spark reads only its hours; the ``timestamp`` predicate is
    pushed into the Parquet scan of those files.
    """
    table = spark.read.parquet(path)
    bounds = F.timestamp_millis(F.lit(from_ms)), F.timestamp_millis(F.lit(to_ms - 1))
    (first_day, first_hour), (last_day, last_hour) = spark.range(1).select(*[
        F.struct(F.date_format(t, "yyyy-MM-dd"), F.hour(t)) for t in bounds]).first()
    day, hour = F.col("dt").cast("string"), F.col("hour")
    table = table.where(day.between(first_day, last_day) & ((day > first_day) | (hour >= first_hour))
                        & ((day < last_day) | (hour <= last_hour)))
    return table.where((F.col("timestamp") >= F.lit(from_ms)) & (F.col("timestamp") < F.lit(to_ms))).select(
        *READING_COLUMNS)


def write_readings_partitioned(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Conformed readings written as a table partitioned by event date and hour, read back."""
    path = table_path or run_dir(spark, "readings-by-hour")
    frame = partitioned_readings_frame(conformed(spark, data_dir))
    write_partitioned(frame, path)
    back = read_written(spark, path, frame.schema)
    return back.select(*READING_COLUMNS, F.col("dt").cast("string").alias("dt"), F.col("hour").cast("int"))

"""Streaming jobs over landed tables, run to completion with an ``availableNow`` trigger.

Each job reads its table as a file stream, keeps its progress (and any
Spark-managed state) in a checkpoint folder, writes through ``foreachBatch``
sinks that are idempotent per batch id, and returns the final output read
back as a DataFrame.  Folders default to fresh ones under the shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slidewise.functions.payload import decode_reading
from slidewise.operators.windows import DECAY, SHIPPED_DECAY, Weight, python_weight
from slidewise.schema import DEFAULT_TOPIC, LANDED_READINGS
from slidewise.session import apply_defaults, run_dir
from slidewise.sinks.parts import merge_into_parts, replace_rows
from slidewise.sinks.text import print_results, write_batch
from slidewise.sources.readings import null_fields
from slidewise.sources.tables import read_written, stream_path
from slidewise.sources.topics import DEFAULT_GROUP, each_record_once, topic_stream
from slidewise.streaming.windowed import (ClosedWindowWriter, WindowSpec, read_emitted, start_window_stream,
                                         use_rocksdb_state)


def _reading_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDED_READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _valid(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("id").isNotNull() & F.col("reading").isNotNull() & F.col("timestamp").isNotNull())


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def closed_window_stream(spark: SparkSession, source: str, *, spec: WindowSpec = WindowSpec(),
                         work_dir: str | None = None, sinks=(), max_files_per_trigger: int | None = None,
                         ) -> DataFrame:
    """Run the windowed stream over a readings source folder or file to the end of the input.

    Calling it again with the same ``work_dir`` resumes from the checkpoint:
    only new input is read and no window is emitted twice.
    """
    apply_defaults(spark)
    base = work_dir or run_dir(spark, "window-stream")
    readings = _valid(_reading_stream(spark, source, max_files_per_trigger))
    query = start_window_stream(readings, spec, checkpoint_dir=f"{base}/checkpoint", state_dir=f"{base}/state",
                                output_dir=f"{base}/windows", sinks=sinks)
    _run(query)
    return read_emitted(spark, f"{base}/windows", spec)


def stream_closed_windows(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Closed 3 s / 1 s window means of the readings streamed in arrival order, late readings left out."""
    return closed_window_stream(spark, stream_path(data_dir, "readings"), work_dir=work_dir)


def stream_keyed_decay(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-series designed decay averages over closed 3 s / 1 s windows of the readings stream."""
    spec = WindowSpec(keys=("id",), weight=DECAY)
    out = closed_window_stream(spark, stream_path(data_dir, "readings"), spec=spec, work_dir=work_dir)
    return out.select("id", "window_start", "window_end", "n_readings", "weighted_avg")


def console_preview(spark: SparkSession, data_dir: str, work_dir: str | None = None, rows: int = 20) -> DataFrame:
    """The windowed stream with each batch's closed windows printed to the console beside the text files."""
    base = work_dir or run_dir(spark, "console-preview")

    def text_and_console(results: DataFrame, batch_id: int) -> None:
        write_batch(results, f"{base}/text", batch_id)
        print_results(results.orderBy("window_start"), rows)

    return closed_window_stream(spark, stream_path(data_dir, "readings"), work_dir=base, sinks=[text_and_console])


def topic_analysis_job(spark: SparkSession, data_dir: str, on_bad: str = "fail", topic: str = DEFAULT_TOPIC,
                       work_dir: str | None = None, source: str | None = None,
                       bootstrap_servers: str | None = None, group_id: str = DEFAULT_GROUP,
                       weight: Weight = SHIPPED_DECAY, weightless: bool = False) -> DataFrame:
    """The topic-fed analysis job over what the topic holds now; see :func:`start_topic_analysis`."""
    base = work_dir or run_dir(spark, "topic-job")
    _run(start_topic_analysis(spark, base, source or stream_path(data_dir, "messages"), on_bad=on_bad, topic=topic,
                              bootstrap_servers=bootstrap_servers, group_id=group_id, weight=weight,
                              weightless=weightless, available_now=True))
    return read_emitted(spark, f"{base}/windows", WindowSpec(weightless=weightless))


def start_topic_analysis(spark: SparkSession, work_dir: str, source: str | None = None, *, on_bad: str = "fail",
                         topic: str = DEFAULT_TOPIC, bootstrap_servers: str | None = None,
                         group_id: str = DEFAULT_GROUP, max_files_per_trigger: int | None = None,
                         weight: Weight = SHIPPED_DECAY, weightless: bool = False, remember: str | None = None,
                         available_now: bool = False) -> StreamingQuery:
    """Start the topic-fed analysis job: decode one topic's records as a stream and emit closed window means.

    Arrival order is broker time, then partition, then offset; redeliveries
    count once (see :func:`each_record_once` for ``remember``).  ``on_bad='fail'`` stops the job at an undecodable record;
    ``'skip'`` quarantines it and goes on.  Each batch's windows are also
    written as text lines.  ``weight`` is the job's weight function (by default
    the shipped one); with ``weightless`` a positional weight's windows also tell
    how many readings weigh nothing.  The job runs until it is stopped, unless
    ``available_now`` ends it with the input at hand.
    """
    if on_bad not in ("fail", "skip"):
        raise ValueError("on_bad must be 'fail' or 'skip'")
    apply_defaults(spark)
    base = work_dir
    records = topic_stream(spark, topic=topic, bootstrap_servers=bootstrap_servers, folder=source, group_id=group_id,
                           max_files_per_trigger=max_files_per_trigger)
    records = each_record_once(records, ["partition", "offset"], remember).withColumn("d", decode_reading("value"))
    if on_bad == "fail":
        records = records.withColumn("d", F.when(F.col("d.ok"), F.col("d")).otherwise(
            F.raise_error(F.concat(F.lit("undecodable record at partition "), F.col("partition").cast("string"),
                                   F.lit(" offset "), F.col("offset").cast("string")))))

    def text(results: DataFrame, batch_id: int) -> None:
        write_batch(results, f"{base}/text", batch_id)

    arrival = ("broker_us", "partition", "offset")
    spec = WindowSpec(arrival=arrival, within=("timestamp", *arrival), weight=weight, weightless=weightless)
    windows = ClosedWindowWriter(spec, f"{base}/state", f"{base}/windows", sinks=[text])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # One query: undecodable records go to the quarantine (replaced on a
        # retry of the batch) and decoded ones to the window writer.
        decoded = batch.persist()
        try:
            if on_bad == "skip":
                (decoded.where(~F.col("d.ok")).select("partition", "offset", "value", F.col("d.kind").alias("kind"),
                                                      F.lit(batch_id).alias("batch"))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
                 .parquet(f"{base}/quarantine"))
            readings = decoded.where(F.col("d.ok")).select(
                F.col("d.id").alias("id"), F.col("d.reading").alias("reading"),
                F.col("d.timestamp").alias("timestamp"), F.unix_micros("timestamp").alias("broker_us"),
                "partition", "offset")
            windows(readings, batch_id)
        finally:
            decoded.unpersist()

    use_rocksdb_state(spark)
    stream = records.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{base}/checkpoint")
    return (stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="1 second")).start()


def topic_analysis_job_quarantining(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The topic-fed analysis job with undecodable records quarantined instead of failing the job.

    This is the mode whose output is defined on a topic that holds bad
    records; the default mode stops at the first one.
    """
    return topic_analysis_job(spark, data_dir, on_bad="skip", work_dir=work_dir)


def calm_decay(value: float, position: int, count: int) -> float:
    """The designed decay for calm readings, nothing for spikes: a weight as its user would write it."""
    return 0.0 if abs(value) > 1000 else math.exp(-position / count)


def topic_job_with_user_weight(spark: SparkSession, data_dir: str, function: Callable[[float, int, int], float] = calm_decay,
                               work_dir: str | None = None) -> DataFrame:
    """The topic-fed analysis job with a weight function given as ordinary Python code."""
    return topic_analysis_job(spark, data_dir, on_bad="skip", work_dir=work_dir, weight=python_weight(function),
                              weightless=True)


def ingest_topic_to_table(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                          work_dir: str | None = None, source: str | None = None,
                          bootstrap_servers: str | None = None, group_id: str = DEFAULT_GROUP,
                          remember: str | None = None) -> DataFrame:
    """Land one topic into a typed readings table, once per record; undecodable records to a quarantine.

    Redeliveries are dropped by Spark's streaming de-duplication on
    (partition, offset), of all records or of those of the time ``remember``; each batch's rows go to folders named by batch id
    and are replaced on a retry, so a restart neither repeats nor skips.
    """
    apply_defaults(spark)
    base = work_dir or run_dir(spark, "ingest-topic")
    records = topic_stream(spark, topic=topic, bootstrap_servers=bootstrap_servers,
                           folder=source or stream_path(data_dir, "messages"), group_id=group_id)
    records = each_record_once(records, ["partition", "offset"], remember)

    def land(batch: DataFrame, batch_id: int) -> None:
        decoded = batch.withColumn("d", decode_reading("value")).persist()
        try:
            decoded.where(F.col("d.ok")).select(
                "partition", "offset", F.col("timestamp").alias("broker_time"), F.col("d.id").alias("id"),
                F.col("d.reading").alias("reading"), F.col("d.timestamp").alias("timestamp"),
                F.lit(batch_id).alias("batch")).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{base}/readings")
            decoded.where(~F.col("d.ok")).select(
                "partition", "offset", "value", F.col("d.kind").alias("kind"), F.lit(batch_id).alias("batch")
            ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(
                f"{base}/quarantine")
        finally:
            decoded.unpersist()

    use_rocksdb_state(spark)
    query = (records.writeStream.foreachBatch(land).option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start())
    _run(query)
    return read_written(spark, f"{base}/readings", "partition int, offset long, broker_time timestamp, id int, "
                        "reading double, timestamp long, batch long").drop("batch")


def stream_arrival_rate(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        source: str | None = None, bootstrap_servers: str | None = None,
                        topics: str | None = None, group_id: str = DEFAULT_GROUP) -> DataFrame:
    """Records and payload bytes per topic and second of broker time, as the records stream in.

    Spark keeps the running count per (topic, second) in its state store and
    hands the changed rows of each batch to an upsert into the results table.
    Every topic is counted unless ``topics`` names one.
    """
    apply_defaults(spark)
    base = work_dir or run_dir(spark, "arrival-rate")
    records = topic_stream(spark, topic=topics, bootstrap_servers=bootstrap_servers,
                           folder=source or stream_path(data_dir, "messages"), group_id=group_id)
    records = records.dropDuplicates(["topic", "partition", "offset"])
    counts = records.groupBy("topic", F.window("timestamp", "1 second").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.coalesce(F.length("value"), F.lit(0))).cast("long").alias("bytes"))

    table = "topic string, window_start timestamp, records long, bytes long, part string"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("part", F.date_format("window_start", "yyyy-MM-dd-HH"))
        merge_into_parts(rows, f"{base}/table", table, replace_rows(["topic", "window_start"]))

    use_rocksdb_state(spark)
    query = (counts.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    _run(query)
    return read_written(spark, f"{base}/table", table).drop("part")


def stream_latest_reading_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                 source: str | None = None, parts: int = 8) -> DataFrame:
    """A table of each series' latest reading by (timestamp, seq), upserted per micro-batch.

    The table is kept in ``parts`` by id; a batch rewrites those of its series.
    """
    apply_defaults(spark)
    base = work_dir or run_dir(spark, "latest-reading")
    readings = _valid(_reading_stream(spark, source or stream_path(data_dir, "readings")))
    latest = readings.groupBy("id").agg(F.max(F.struct("timestamp", "seq", "reading")).alias("m"))

    table = "id int, seq long, reading double, timestamp long, part int"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("id", F.col("m.seq").alias("seq"), F.col("m.reading").alias("reading"),
                            F.col("m.timestamp").alias("timestamp"), F.pmod("id", F.lit(parts)).alias("part"))
        merge_into_parts(rows, f"{base}/table", table, replace_rows(["id"]))

    use_rocksdb_state(spark)
    query = (latest.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    _run(query)
    return read_written(spark, f"{base}/table", table).drop("part")


def stream_dedupe_readings(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           source: str | None = None) -> DataFrame:
    """Landed readings streamed into a clean table, each arrival once; incomplete rows quarantined once."""
    apply_defaults(spark)
    base = work_dir or run_dir(spark, "dedupe-stream")
    readings = _reading_stream(spark, source or stream_path(data_dir, "readings")).dropDuplicates(["seq"])

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        complete = F.col("id").isNotNull() & F.col("reading").isNotNull() & F.col("timestamp").isNotNull()
        for name, rows in (("readings", batch.where(complete)),
                           ("quarantine", batch.where(~complete).withColumn("null_fields", null_fields()))):
            (rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{base}/{name}"))
        batch.unpersist()

    use_rocksdb_state(spark)
    query = (readings.writeStream.foreachBatch(land).option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start())
    _run(query)
    return read_written(spark, f"{base}/readings", LANDED_READINGS).select(*LANDED_READINGS.names)



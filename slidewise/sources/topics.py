"""Subscribing to a topic as a stream.

Spark's Kafka source keeps consumed offsets in the query's checkpoint, so a
restart neither repeats nor skips records; the consumer group only names the
reader, and auto-commit must not be set.  Where no broker is reachable the
same pipeline runs over a folder of landed records with the topic reader's
columns (``key, value, topic, partition, offset, timestamp,
timestampType``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slidewise.schema import TOPIC_RECORDS

DEFAULT_BROKER = "localhost:9092"
DEFAULT_GROUP = "default-consumer-group"


def subscribe_options(topic: str | None, bootstrap_servers: str = DEFAULT_BROKER,
                      group_id: str = DEFAULT_GROUP, starting_offsets: str = "latest") -> dict[str, str]:
    """Options of Spark's Kafka source for one topic (or a comma-separated list); None stands for all topics."""
    if topic == "":
        raise ValueError("a topic is required")
    return {
        **({"subscribePattern": ".*"} if topic is None else {"subscribe": topic}),
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.group.id": group_id,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }


def topic_stream(spark: SparkSession, *, topic: str | None, bootstrap_servers: str | None,
                 folder: str | None, starting_offsets: str = "earliest", group_id: str = DEFAULT_GROUP,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records as a stream: from a broker when one is given, else from landed files.

    Both give the topic reader's columns, so the jobs downstream are the same.
    Without a ``topic`` all topics are read.  Deployments that read the same
    topic side by side each need a ``group_id`` of their own.
    """
    if bootstrap_servers:
        return spark.readStream.format("kafka").options(
            **subscribe_options(topic, bootstrap_servers, group_id, starting_offsets)).load()
    if folder is None:
        raise ValueError("give bootstrap_servers or a folder of landed records")
    records = read_landed_stream(spark, folder, max_files_per_trigger)
    return records if topic is None else records.where(records["topic"] == topic)


def each_record_once(records: DataFrame, keys: Sequence[str], remember: str | None = None,
                     time_col: str = "timestamp") -> DataFrame:
    """The stream without repeated records (those with equal ``keys``).

    By default a copy is recognised however late it comes, so one row of state
    stays for every record ever seen.  ``remember``, for example ``"1 hour"``,
    bounds the state: copies are recognised while ``time_col`` lies within that
    time of the latest record, which suits topics whose redeliveries follow soon.
    """
    if remember is None:
        return records.dropDuplicates(list(keys))
    return records.withWatermark(time_col, remember).dropDuplicatesWithinWatermark(list(keys))


def read_landed_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed topic records from a folder of Parquet files."""
    reader = spark.readStream.schema(TOPIC_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)

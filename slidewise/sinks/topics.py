"""Publishing records to a topic.

Records are rows of ``key BINARY, value BINARY, topic STRING``.  With a
broker address they go through Spark's Kafka sink with the emitter's
producer settings (gzip compression, 5 s request timeout).  Without one, for
example where no broker is reachable, they land as Parquet files in a folder
per topic with the same columns, which a file stream can replay later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from slidewise.sources.tables import read_written

# Producer settings of the emitters: compressed batches and a 5,000 ms request timeout.
PRODUCER_OPTIONS = {
    "kafka.compression.type": "gzip",
    "kafka.request.timeout.ms": "5000",
}


def producer_options(bootstrap_servers: str, topic: str | None = None) -> dict[str, str]:
    """Options of Spark's Kafka sink; ``topic`` is only needed when rows carry none."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, **PRODUCER_OPTIONS}
    if topic is not None:
        opts["topic"] = topic
    return opts


def publish(records: DataFrame, *, bootstrap_servers: str | None = None, folder: str | None = None) -> None:
    """Publish ``key, value, topic`` rows to their topics, or land them in ``folder``."""
    rows = records.select("key", "value", "topic")
    if bootstrap_servers:
        rows.write.format("kafka").options(**producer_options(bootstrap_servers)).save()
        return
    if folder is None:
        raise ValueError("give bootstrap_servers or a landing folder")
    rows.write.mode("append").partitionBy("topic").parquet(folder)


def read_landed(spark, folder: str) -> DataFrame:
    """Records landed by :func:`publish` in a folder, as ``key, value, topic``."""
    return read_written(spark, folder, "key binary, value binary, topic string")

"""The topic-fed analysis as long-lived deployments, one per topic, side by side in one application."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slidewise.plans.stream_jobs import start_topic_analysis
from slidewise.schema import WINDOW_RESULT
from slidewise.sources.tables import read_written


def consumer_group(topic: str) -> str:
    """The consumer group of a topic's deployment: brokers keep the groups' progress and lag apart by this name."""
    return f"{topic}-group"


@dataclass(frozen=True)
class Deployment:
    """A running analysis of one topic; its checkpoint, windows, text and quarantine lie in ``work_dir``."""

    topic: str
    consumer_group: str
    work_dir: str
    query: StreamingQuery

    def stop(self, take_in_first: bool = False) -> None:
        """Stop, if wished once all records that can be read now are taken in.

        A deployment started again with the same folder goes on from there.
        """
        try:
            if take_in_first:
                self.query.processAllAvailable()
        finally:
            self.query.stop()

    def windows(self, spark: SparkSession) -> DataFrame:
        """The windows emitted so far, also while the deployment runs."""
        emitted = read_written(spark, f"{self.work_dir}/windows", WINDOW_RESULT)
        return emitted.select(F.lit(self.topic).alias("topic"), F.lit(self.consumer_group).alias("consumer_group"),
                              *WINDOW_RESULT.names)


def deploy_topics(spark: SparkSession, topics: Sequence[str], work_dir: str, *, source: str | None = None,
                  bootstrap_servers: str | None = None, on_bad: str = "skip") -> list[Deployment]:
    """Start a deployment for every topic; each runs until it is stopped, whether or not records arrive.

    Records come from a broker, or from a folder in which they land in order of
    arrival.  The deployments share nothing but the cluster: each has its own
    consumer group, checkpoint and state, so one can be stopped, resumed or
    fail without the others.
    """
    running = []
    try:
        for topic in topics:
            base = f"{work_dir.rstrip('/')}/{topic}"
            running.append(Deployment(topic, consumer_group(topic), base, start_topic_analysis(
                spark, base, source, on_bad=on_bad, topic=topic, bootstrap_servers=bootstrap_servers,
                group_id=consumer_group(topic))))
    except Exception:
        for deployment in running:
            deployment.stop()
        raise
    return running


def emitted_windows(spark: SparkSession, deployments: Sequence[Deployment]) -> DataFrame:
    """The windows of all deployments together."""
    schema = "topic string, consumer_group string, " + ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in WINDOW_RESULT)
    out = spark.createDataFrame([], schema)
    for deployment in deployments:
        out = out.unionByName(deployment.windows(spark))
    return out

"""Deployments of the topic analysis side by side, fed while they run, and weights given as plain code."""

import functools
import math
import operator

import pytest
from pyspark.sql import functions as F

from slidewise.operators.windows import DECAY, Weight, python_weight, weighted_average
from slidewise.plans import deployments as live
from slidewise.plans import stream_jobs
from slidewise.schema import TOPIC_RECORDS


def emitted(spark, deployments):
    rows = live.emitted_windows(spark, deployments).collect()
    return sorted((r.topic, r.window_start.second, r.n_readings) for r in rows)


def test_every_deployment_subscribes_with_its_own_group(spark, monkeypatch, tmp_path):
    asked = []

    def subscribe(spark, **options):
        asked.append((options["topic"], options["bootstrap_servers"], options["group_id"]))
        return spark.readStream.schema(TOPIC_RECORDS).parquet(str(tmp_path))

    monkeypatch.setattr(stream_jobs, "topic_stream", subscribe)
    for deployment in live.deploy_topics(spark, ["x", "y"], str(tmp_path / "work"), bootstrap_servers="broker:9092"):
        deployment.stop()
    assert asked == [("x", "broker:9092", "x-group"), ("y", "broker:9092", "y-group")]


def halving():
    """A weight whose code Spark can't look into."""
    class Halving:
        def __call__(self, value, position, count):
            return 0.5 ** position

    return Halving()


@pytest.mark.parametrize("function, column", [
    (lambda v, i, n: math.exp(-i / n), DECAY),
    (halving(), Weight(lambda v, i, n: F.pow(F.lit(0.5), i))),
    (functools.partial(lambda scale, v, i, n: scale * operator.truediv(i + 1, n), 7), Weight(lambda v, i, n: (i + 1) / n))])
def test_plain_code_weighs_as_columns_do(spark, function, column):
    rows = spark.range(300).select(F.col("id").alias("seq"), (F.col("id") * 37 % 5000).alias("timestamp"),
                                   (F.col("id") * 1.5).alias("reading"))
    got, want = ({r.window_start: (r.n_readings, r.weighted_avg) for r in weighted_average(rows, w).collect()}
                 for w in (python_weight(function), column))
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_topic_job_with_plain_code(spark, small_dir, tmp_path):
    plain = {r.window_start: r for r in stream_jobs.topic_analysis_job(spark, small_dir, on_bad="skip").collect()}
    calm = stream_jobs.topic_job_with_user_weight(spark, small_dir, work_dir=str(tmp_path)).collect()
    assert {r.window_start: r.n_readings for r in calm} == {k: r.n_readings for k, r in plain.items()}
    assert any(r.n_weightless for r in calm)
    assert all((r.weighted_avg is None) == (r.n_weightless == r.n_readings) for r in calm)
    resumed = stream_jobs.topic_job_with_user_weight(spark, small_dir, work_dir=str(tmp_path))
    assert resumed.count() == len(calm) == spark.read.text(f"{tmp_path}/text").count()

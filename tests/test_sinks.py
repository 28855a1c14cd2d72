import datetime
import glob
import os

from pyspark.sql import functions as F

from slidewise.plans import stream_jobs
from slidewise.sinks.tables import merge_by_key, read_latest, versions
from slidewise.sinks.text import format_double, read_text_lines, write_batch, write_hourly_text


def test_double_text():
    cases = {2.4: "2.4", 3.0: "3.0", 1e7: "1.0E7", 1e-4: "1.0E-4", 0.001: "0.001", 12345678.9: "1.23456789E7",
             -2.5: "-2.5", 1710.370083333333: "1710.370083333333", float("nan"): "NaN", 0.0: "0.0",
             9999999.0: "9999999.0", 0.1: "0.1", 1e21: "1.0E21"}
    for value, want in cases.items():
        assert format_double(value) == want
    for value in (0.1 + 0.2, 1 / 3, 123456.789e-9, 6.02214076e23):
        assert float(format_double(value).replace("E", "e")) == value


def test_text_batches_are_idempotent(spark, tmp_path):
    rows = [(datetime.datetime(2024, 3, 4, 1, 0, 0), 2.4), (datetime.datetime(2024, 3, 4, 2, 59, 59), 1e7)]
    df = spark.createDataFrame(rows, "window_start timestamp, weighted_avg double")
    path = str(tmp_path / "text")
    write_batch(df, path, 0)
    write_batch(df, path, 0)
    write_batch(df.limit(1), path, 1)
    got = sorted(tuple(r) for r in read_text_lines(spark, path).collect())
    assert got == [("2024-03-04--01", "2.4"), ("2024-03-04--01", "2.4"), ("2024-03-04--02", "1.0E7")]


def test_merge_by_key_inserts_updates_and_deletes(spark, tmp_path):
    path = str(tmp_path / "results")
    base = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (9, 9.0)], "k int, v double")
    merge_by_key(spark, path, base, ["k"])
    upd = spark.createDataFrame([(2, 20.0), (4, 40.0)], "k int, v double")
    merge_by_key(spark, path, upd, ["k"], delete_where=(F.col("k") >= 2) & (F.col("k") <= 4))
    assert versions(spark, path) == [1, 2]
    assert sorted(tuple(r) for r in read_latest(spark, path).collect()) == [(1, 1.0), (2, 20.0), (4, 40.0),
                                                                           (9, 9.0)]


def test_topic_options():
    from slidewise.sinks.topics import producer_options
    from slidewise.sources.topics import subscribe_options

    sub = subscribe_options("ts-events", "broker:9092", "readers")
    assert sub["subscribe"] == "ts-events" and sub["kafka.bootstrap.servers"] == "broker:9092"
    assert sub["kafka.group.id"] == "readers" and "enable.auto.commit" not in " ".join(sub)
    prod = producer_options("broker:9092")
    assert prod["kafka.compression.type"] == "gzip" and prod["kafka.request.timeout.ms"] == "5000"
    import pytest

    with pytest.raises(ValueError):
        subscribe_options("")


def test_landed_publish_round_trip(spark, tmp_path):
    from slidewise.sinks.topics import publish, read_landed

    rows = spark.createDataFrame([(None, b"\x02", "a"), (b"7", b"\x04", "b")], "key binary, value binary, topic string")
    publish(rows, folder=str(tmp_path / "topics"))
    back = sorted((r.topic, bytes(r.value)) for r in read_landed(spark, str(tmp_path / "topics")).collect())
    assert back == [("a", b"\x02"), ("b", b"\x04")]


def test_many_tasks_and_hours_give_few_bounded_files(spark, tmp_path):
    results = spark.range(3000).repartition(9).select(
        F.timestamp_seconds(F.col("id") % 5 * 3600).alias("window_start"), (F.col("id") / 7).alias("weighted_avg"))
    for name, most in (("whole", 1 << 20), ("split", 5000)):
        write_hourly_text(results, str(tmp_path / name), max_bytes=most)
        sizes = [os.path.getsize(f) for f in glob.glob(f"{tmp_path}/{name}/bucket=*/part-*")]
        assert max(sizes) <= most and len(sizes) <= (10 if name == "whole" else 25)
        assert read_text_lines(spark, str(tmp_path / name)).count() == 3000


def test_remembering_for_a_time_drops_the_same_copies(spark, small_dir):
    whole, bounded = (stream_jobs.ingest_topic_to_table(spark, small_dir, remember=span, group_id="g").count()
                      for span in (None, "2 days"))
    assert whole == bounded

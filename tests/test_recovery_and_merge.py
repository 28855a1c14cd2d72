"""Keyed partitions, dead letters and the merge of the landing paths."""

import struct

import pytest
from pyspark.sql import functions as F
from slidewise.functions.partitioner import murmur2, producer_partition
from slidewise.plans import lines_jobs, readings_jobs, stream_jobs, unify_jobs


def plain_murmur2(data: bytes) -> int:
    m, low = 0x5BD1E995, 0xFFFFFFFF
    h = 0x9747B28C ^ len(data)
    whole = len(data) // 4 * 4
    for (k,) in struct.iter_unpack("<I", data[:whole]):
        k = k * m & low
        h = (h * m & low) ^ ((k ^ k >> 24) * m & low)
    if data[whole:]:
        h = (h ^ int.from_bytes(data[whole:], "little")) * m & low
    h = (h ^ h >> 13) * m & low
    return h ^ h >> 15


def test_keys_go_where_a_producer_sends_them(spark):
    known = spark.createDataFrame([(b"0", 8), (b"1", 3), (b"21", 0)], "key binary, partition int")
    assert known.where(producer_partition(F.col("key"), 12) != F.col("partition")).count() == 0
    keys = [b"", b"-2147483648", bytes(range(256)), b"\xff" * 7, "ä€".encode(), None, *[str(k).encode() for k in range(0, 9**6, 9001)]]
    got = spark.createDataFrame([(key,) for key in keys], "key binary").select("key", murmur2(F.col("key")).alias("h"))
    assert all(h == (None if key is None else plain_murmur2(bytes(key))) for key, h in got.collect())


def test_counts_by_path_add_up(spark, small_dir, tmp_path):
    merged = unify_jobs.unify_landed_readings(spark, small_dir, str(tmp_path / "table"))
    files, topic, lines, rows, keys = merged.agg(
        F.sum("from_files"), F.sum("from_topic"), F.sum("from_lines"), F.count("*"),
        F.count_distinct("id", "timestamp", "reading")).first()
    assert files == readings_jobs.conform_typed_readings(spark, small_dir).count()
    assert topic == stream_jobs.ingest_topic_to_table(spark, small_dir).count()
    assert lines == lines_jobs.land_lines_to_table(spark, small_dir).count()
    assert rows == keys
    for path in unify_jobs.PATHS:
        assert spark.read.parquet(f"{tmp_path}/table/quarantine/{path}").count() > 0


def test_equal_readings_meet_whatever_their_zero_or_nan(spark):
    def rows(*values):
        return spark.createDataFrame([(1, 5, value) for value in values], "id int, timestamp long, reading double")

    merged = unify_jobs.merged_readings({"a": rows(0.0, float("nan"), 2.0), "b": rows(-0.0, -0.0, float("nan"))})
    assert sorted((str(row.reading), row.from_a, row.from_b) for row in merged.collect()) == [
        ("0.0", 1, 2), ("2.0", 1, 0), ("nan", 1, 1)]

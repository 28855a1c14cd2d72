"""Every job over a tiny landed folder built here, full of odd rows."""

import datetime
import struct

import pytest
from pyspark.sql import functions as F

from slidewise.__main__ import jobs


def _record(i: int, r: float, t: int) -> bytes:
    def varint(n, bits):
        z = ((n << 1) ^ (n >> (bits - 1))) & ((1 << bits) - 1)
        out = bytearray()
        while True:
            b, z = z & 0x7F, z >> 7
            out.append(b | (0x80 if z else 0))
            if not z:
                return bytes(out)
    return varint(i, 32) + struct.pack("<d", r) + varint(t, 64)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("landing")
    base = 1_709_514_183_000
    # Made-up readings: copies, nulls, NaN, a resend, timestamp 0, a seconds-stamped series, a negative time.
    readings = [(1, 1, 10.0, base), (1, 1, 10.0, base), (2, 1, 11.0, base + 5), (3, 2, float("nan"), base + 7),
                (4, None, 1.0, base), (5, 2, None, base), (6, 2, 3.0, None), (7, 1, 10.0, base),
                (8, 3, 5.0, 0), (9, 4, 6.0, 1_709_514), (10, 4, 7.0, 1_709_515), (11, 5, -2.5, -1),
                (12, 1, 12.0, base + 4000), (13, 2, 13.0, base + 1500)]
    spark.createDataFrame(readings, "seq long, id int, reading double, timestamp long") \
        .write.parquet(str(root / "readings.parquet"))
    t0 = datetime.datetime(2024, 3, 4, 1, 3, 3)
    # Made-up topic records: good ones, a redelivery, truncated, empty, null, JSON text, trailing bytes.
    good = [_record(1, 10.0, base), _record(2, 11.5, base + 10), _record(-3, float("nan"), base + 1200)]
    messages = [(None, good[0], "ts-events", 0, 0, t0, 0), (None, good[0], "ts-events", 0, 0, t0, 0),
                (None, good[1], "ts-events", 0, 1, t0, 0), (b"3", good[2], "ts-events", 1, 0, t0, 0),
                (None, good[1][:4], "ts-events", 1, 1, t0, 0), (None, b"", "ts-events", 1, 2, t0, 0),
                (None, None, "ts-events-test", 0, 0, t0, 0), (None, b'{"id": 1}', "ts-events-test", 0, 1, t0, 0),
                (None, good[1] + b"\x00", "ts-events-test", 0, 2, t0, 0)]
    spark.createDataFrame(messages, "key binary, value binary, topic string, partition int, offset long, "
                                    "timestamp timestamp, timestampType int") \
        .write.parquet(str(root / "messages.parquet"))
    path = "landing/dt=2024-03-04/series=7/emitter-ab-1.jsonl"
    # Made-up landed lines, including a repeated line and malformed ones.
    lines = [(path, 1, '{"reading": 1.5, "timestamp": 1709514183000}'),
             (path, 1, '{"reading": 1.5, "timestamp": 1709514183000}'),
             (path, 2, '\ufeff{"timestamp": "1709514183001", "reading": " 2.5 "}'),
             (path, 3, '{"reading": NaN, "timestamp": 1709514183002.0}'), (path, 4, ""),
             (path, 5, '{"reading": "x", "timestamp": 1}'), ("landing/series=x/e.jsonl", 1, "{}")]
    spark.createDataFrame(lines, "path string, line_no long, value string") \
        .write.parquet(str(root / "reading_lines.parquet"))
    series = [(1, "gaussian_noise", "mean=10,std=1", "ts-events", 5, 1, t0),
              (2, "gaussian_process", "std=2,start=1", "ts-events", 5, 1, None),
              (3, "sine_wave", "mean=1", "ts-events", 5, 1, t0), (4, "gaussian_noise", None, "ts-events", 5, 1, t0),
              (5, "gaussian_noise", "std = 1", "ts-events-test", 5, 2, t0),
              (3_000_000_000, "gaussian_noise", "mean=1", "ts-events", 5, 1, t0)]
    spark.createDataFrame(series, "series_id long, generator string, options string, topic string, "
                                  "batch_size int, delay_seconds int, started_at timestamp") \
        .write.parquet(str(root / "series.parquet"))
    return str(root)


def test_conformed_and_quarantined_rows(spark, landing, tmp_path):
    conformed = jobs()["conform_typed_readings"](spark, landing, str(tmp_path / "q"))
    assert sorted(r.seq for r in conformed.collect()) == [1, 2, 3, 7, 8, 9, 10, 11, 12, 13]
    quarantine = {r.seq: r.null_fields for r in spark.read.parquet(str(tmp_path / "q")).collect()}
    assert quarantine == {4: ["id"], 5: ["reading"], 6: ["timestamp"]}


def test_skipped_series_and_generated_rows(spark, landing, tmp_path):
    out = jobs()["generate_job"](spark, landing, batches=2, landing_dir=str(tmp_path / "gen"))
    counts = {r.id: r.n for r in out.groupBy("id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {1: 10, 2: 10}
    skipped = {r.series_id: r.reason for r in spark.read.parquet(str(tmp_path / "gen" / "skipped")).collect()}
    assert skipped == {3: "unknown_generator", 4: "bad_options", 5: "bad_options", 3_000_000_000: "id_out_of_range"}

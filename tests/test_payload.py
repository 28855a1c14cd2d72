import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from slidewise.functions.payload import decode_batch, decode_reading, encode_batch, encode_reading
from slidewise.sources.tables import read_table

# Wire bytes of the three-field record (zigzag varint int, little-endian double, zigzag varint long).
VECTORS = [
    (1, 2.4, 12, "02333333333333034018"),
    (0, 2.5, 1607805624, "000000000000000440f0aaa9fd0b"),
    (0, 2.5, 1607805624000, "00000000000000044080fbf68acb5d"),
    (-1, -1.8, 0, "01cdccccccccccfcbf00"),
    (64, 0.0, -1, "8001000000000000000001"),
    (2147483647, 1.0, 9223372036854775807, "feffffff0f000000000000f03ffeffffffffffffffff01"),
]


def _zigzag_varint(n: int, bits: int) -> bytes:
    z = ((n << 1) ^ (n >> (bits - 1))) & ((1 << bits) - 1)
    out = bytearray()
    while True:
        byte = z & 0x7F
        z >>= 7
        if z:
            out.append(byte | 0x80)
        else:
            out.append(byte)
            return bytes(out)


def brute_encode(i: int, r: float, t: int) -> bytes:
    return _zigzag_varint(i, 32) + struct.pack("<d", r) + _zigzag_varint(t, 64)


def brute_decode(value: bytes | None):
    """Plain byte-by-byte decoder used to check the vectorised one."""
    if value is None:
        return "null"
    if len(value) == 0:
        return "empty"
    pos, u = 0, 0
    for k in range(5):
        if pos >= len(value):
            return "short"
        b = value[pos]
        pos += 1
        u |= (b & 0x7F) << (7 * k)
        if b < 0x80:
            break
        if k == 4:
            return "id_range"
    ident = (u >> 1) ^ -(u & 1)
    if not -(2 ** 31) <= ident < 2 ** 31:
        return "id_range"
    if len(value) - pos < 8:
        return "short"
    reading = struct.unpack("<d", value[pos:pos + 8])[0]
    pos += 8
    u = 0
    for k in range(10):
        if pos >= len(value):
            return "short"
        b = value[pos]
        pos += 1
        u |= (b & 0x7F) << (7 * k)
        if b < 0x80:
            break
        if k == 9:
            return "bad_varint"
    u &= (1 << 64) - 1
    ts = (u >> 1) ^ -(u & 1)
    if pos != len(value):
        return "trailing"
    return (ident, reading, ts)


def test_vectors_encode_in_numpy():
    for i, r, t, hexed in VECTORS:
        offsets, data = encode_batch(np.array([i], np.int32), np.array([r]), np.array([t], np.int64))
        assert bytes(data[offsets[0]:offsets[1]]).hex() == hexed
        assert brute_encode(i, r, t).hex() == hexed


def test_vectors_through_spark(spark):
    df = spark.createDataFrame([(i, r, t) for i, r, t, _ in VECTORS], "id int, reading double, timestamp long")
    rows = df.select(F.hex(encode_reading()).alias("h")).collect()
    assert [r.h.lower() for r in rows] == [v[3] for v in VECTORS]
    back = df.select(decode_reading(encode_reading()).alias("d")).select("d.*").collect()
    assert [(r.id, r.reading, r.timestamp) for r in back] == [(i, r, t) for i, r, t, _ in VECTORS]
    assert all(r.ok and r.kind is None for r in back)


def test_fault_kinds():
    # Hand-made faulty payloads, one per kind.
    cases = [None, b"", b"\x80", b"\x02\x33", b"\xff\xff\xff\xff\xff\x01" + b"\x00" * 9,
             b"\x80\x80\x80\x80\x10" + b"\x00" * 9, b"\x02" + b"\x00" * 8 + b"\xff" * 10,
             bytes.fromhex("02333333333333034018") + b"\x00", b"\x02" + b"\x00" * 8 + b"\x80"]
    out = decode_batch(pa.array(cases, pa.binary()))
    for k, case in enumerate(cases):
        want = brute_decode(case)
        if isinstance(want, tuple):
            assert out["ok"][k]
        else:
            assert not out["ok"][k]
            assert out["kind"][k] == want, (case, out["kind"][k], want)


def test_nan_payload_bits_survive():
    odd_nan = struct.unpack("<d", bytes.fromhex("0100000000f8ff7f"))[0]
    offsets, data = encode_batch(np.array([3], np.int32), np.array([odd_nan]), np.array([5], np.int64))
    payload = bytes(data[offsets[0]:offsets[1]])
    assert payload[1:9] == bytes.fromhex("0100000000f8ff7f")
    back = decode_batch(pa.array([payload], pa.binary()))
    assert back["reading"][0:1].view(np.uint64)[0] == np.frombuffer(bytes.fromhex("0100000000f8ff7f"), np.uint64)[0]


def test_topic_table_against_brute_force(spark, small_dir):
    recs = read_table(spark, small_dir, "messages").select("value", decode_reading("value").alias("d")).collect()
    assert recs
    for r in recs:
        want = brute_decode(None if r.value is None else bytes(r.value))
        if isinstance(want, tuple):
            assert r.d.ok and (r.d.id, r.d.timestamp) == want[::2]
            got = r.d.reading
            assert struct.pack("<d", got) == struct.pack("<d", want[1])
        else:
            assert not r.d.ok and r.d.kind == want

"""The topic's binary record: encode readings to it and decode it back.

A record holds one reading with no header, tags or null markers:

* ``id`` as a zigzag varint (a 32-bit int, at most 5 bytes),
* ``reading`` as 8 bytes of little-endian IEEE-754 (NaN keeps its bits),
* ``timestamp`` as a zigzag varint (a 64-bit long, at most 10 bytes).

This is the binary encoding of a three-field record of ``int``, ``double`` and
``long``.  The codec runs as vectorised Arrow UDFs: each batch is encoded or
decoded with a handful of numpy passes over the whole batch, never a Python
loop per row, so the work scales with the executors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kinds of decoding fault, in the order they are met while reading a value.
FAULT_KINDS = ("null", "empty", "short", "id_range", "bad_varint", "trailing")

DECODED_TYPE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("kind", T.StringType()),
    T.StructField("id", T.IntegerType()),
    T.StructField("reading", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

_MAX_ID_BYTES = 5
_MAX_LONG_BYTES = 10


def _varint_lengths(values: np.ndarray) -> np.ndarray:
    lengths = np.ones(len(values), dtype=np.int64)
    for k in range(1, _MAX_LONG_BYTES):
        lengths += values >= np.uint64(1) << np.uint64(7 * k)
    return lengths


def _write_varints(data: np.ndarray, starts: np.ndarray, values: np.ndarray, lengths: np.ndarray) -> None:
    for k in range(int(lengths.max(initial=0))):
        rows = lengths > k
        chunk = (values[rows] >> np.uint64(7 * k)) & np.uint64(0x7F)
        more = (lengths[rows] > k + 1).astype(np.uint64) << np.uint64(7)
        data[starts[rows] + k] = (chunk | more).astype(np.uint8)


def encode_batch(ids: np.ndarray, readings: np.ndarray, timestamps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode arrays of readings; returns Arrow-style ``(offsets, data)``."""
    ids64 = ids.astype(np.int64)
    zz_id = ((ids64 << 1) ^ (ids64 >> 31)).astype(np.uint64) & np.uint64(0xFFFFFFFF)
    ts = timestamps.astype(np.int64)
    zz_ts = ((ts << 1) ^ (ts >> 63)).view(np.uint64)
    len_id = _varint_lengths(zz_id)
    len_ts = _varint_lengths(zz_ts)
    sizes = len_id + 8 + len_ts
    offsets = np.zeros(len(sizes) + 1, dtype=np.int64)
    np.cumsum(sizes, out=offsets[1:])
    data = np.zeros(int(offsets[-1]), dtype=np.uint8)
    starts = offsets[:-1]
    _write_varints(data, starts, zz_id, len_id)
    reading_bytes = np.ascontiguousarray(readings.astype("<f8")).view(np.uint8).reshape(-1, 8)
    at = starts + len_id
    for j in range(8):
        data[at + j] = reading_bytes[:, j]
    _write_varints(data, at + 8, zz_ts, len_ts)
    return offsets, data


def _read_varint(data, pos, end, alive, max_bytes):
    """Read one varint per alive row; returns (value, new_pos, short, too_long)."""
    n = len(pos)
    value = np.zeros(n, dtype=np.uint64)
    done = ~alive
    short = np.zeros(n, dtype=bool)
    too_long = np.zeros(n, dtype=bool)
    length = np.zeros(n, dtype=np.int64)
    for k in range(max_bytes):
        active = ~done
        if not active.any():
            break
        missing = active & (pos + k >= end)
        short |= missing
        done |= missing
        active = ~done
        byte = np.zeros(n, dtype=np.uint64)
        byte[active] = data[pos[active] + k]
        value |= np.where(active, (byte & np.uint64(0x7F)) << np.uint64(7 * k), np.uint64(0))
        last = active & (byte < 0x80)
        length[last] = k + 1
        done |= last
        if k == max_bytes - 1:
            overflow = active & (byte >= 0x80)
            too_long |= overflow
            done |= overflow
    return value, pos + length, short, too_long


def _binary_parts(values: pa.Array):
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if pa.types.is_large_binary(values.type):
        offset_type = np.int64
    else:
        values = values.cast(pa.binary())
        offset_type = np.int32
    n = len(values)
    bufs = values.buffers()
    offsets = np.frombuffer(bufs[1], dtype=offset_type)[values.offset:values.offset + n + 1].astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    valid = ~np.asarray(values.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    return offsets, data, valid


def decode_batch(values: pa.Array) -> dict[str, np.ndarray]:
    """Decode a binary Arrow array into ok/kind/id/reading/timestamp arrays."""
    offsets, data, valid = _binary_parts(values)
    n = len(valid)
    start, end = offsets[:-1], offsets[1:]
    kind = np.full(n, "", dtype=object)
    kind[~valid] = "null"
    empty = valid & (end == start)
    kind[empty] = "empty"
    alive = valid & ~empty

    zz_id, pos, short, too_long = _read_varint(data, start, end, alive, _MAX_ID_BYTES)
    kind[alive & short] = "short"
    kind[alive & too_long] = "id_range"
    alive &= ~(short | too_long)
    id_value = (zz_id >> np.uint64(1)).astype(np.int64) ^ -(zz_id & np.uint64(1)).astype(np.int64)
    out_of_range = alive & ((id_value < -(2 ** 31)) | (id_value > 2 ** 31 - 1))
    kind[out_of_range] = "id_range"
    alive &= ~out_of_range

    no_room = alive & (end - pos < 8)
    kind[no_room] = "short"
    alive &= ~no_room
    raw = np.zeros((n, 8), dtype=np.uint8)
    rows = np.nonzero(alive)[0]
    for j in range(8):
        raw[rows, j] = data[pos[rows] + j]
    reading = raw.view("<f8").reshape(n)
    pos = pos + 8

    zz_ts, pos, short, too_long = _read_varint(data, pos, end, alive, _MAX_LONG_BYTES)
    kind[alive & short] = "short"
    kind[alive & too_long] = "bad_varint"
    alive &= ~(short | too_long)
    ts_value = (zz_ts >> np.uint64(1)).astype(np.int64) ^ -(zz_ts & np.uint64(1)).astype(np.int64)

    trailing = alive & (pos != end)
    kind[trailing] = "trailing"
    alive &= ~trailing
    kind[alive] = None
    return {"ok": alive, "kind": kind, "id": id_value.astype(np.int32), "reading": reading,
            "timestamp": ts_value}


@F.arrow_udf(T.BinaryType())
def _encode_udf(ids: pa.Array, readings: pa.Array, timestamps: pa.Array) -> pa.Array:
    n = len(ids)
    nulls = pc.or_(pc.or_(ids.is_null(), readings.is_null()), timestamps.is_null())
    offsets, data = encode_batch(ids.fill_null(0).to_numpy(zero_copy_only=False),
                                 readings.fill_null(0.0).to_numpy(zero_copy_only=False),
                                 timestamps.fill_null(0).to_numpy(zero_copy_only=False))
    out = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    if pc.any(nulls).as_py():
        out = pc.if_else(nulls, pa.scalar(None, pa.large_binary()), out)
    return out.cast(pa.binary())


@F.arrow_udf(DECODED_TYPE)
def _decode_udf(values: pa.Array) -> pa.Array:
    parts = decode_batch(values)
    ok = parts["ok"]
    mask = ~ok
    return pa.StructArray.from_arrays(
        [pa.array(ok, pa.bool_()),
         pa.array(parts["kind"], pa.string()),
         pa.array(parts["id"], pa.int32(), mask=mask),
         pa.array(parts["reading"], pa.float64(), mask=mask),
         pa.array(parts["timestamp"], pa.int64(), mask=mask)],
        names=["ok", "kind", "id", "reading", "timestamp"])


# Spark copies deterministic functions into every filter on their result, and would decode each record again there.
_decode_udf = _decode_udf.asNondeterministic()


def encode_reading(id_col: Column | str = "id", reading_col: Column | str = "reading",
                   timestamp_col: Column | str = "timestamp") -> Column:
    """The record bytes of ``(id, reading, timestamp)``; null when a field is null."""
    return _encode_udf(F.col(id_col) if isinstance(id_col, str) else id_col,
                       F.col(reading_col) if isinstance(reading_col, str) else reading_col,
                       F.col(timestamp_col) if isinstance(timestamp_col, str) else timestamp_col)


def decode_reading(value_col: Column | str = "value") -> Column:
    """Decode record bytes into ``struct<ok, kind, id, reading, timestamp>``.

    ``ok`` is true when the bytes hold exactly one record; otherwise ``kind``
    names the first fault met and the three fields are null.
    """
    return _decode_udf(F.col(value_col) if isinstance(value_col, str) else value_col)

"""The partition that a topic producer picks for a record key, as a column expression.

Producers hash a key's bytes with 32-bit MurmurHash2, clear the top bit and
take the rest modulo the number of partitions.  Knowing the partition before
anything is sent shows how evenly a keyed topic will be spread.

Products of two 32-bit numbers are kept in 64 bits and cut to 32 after each
step; the multiplier is below ``2**31``, so they never overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of MurmurHash2 and the seed that producers use.
_MULTIPLIER, _SHIFT, _SEED = 0x5BD1E995, 24, 0x9747B28C
_LOW = (1 << 32) - 1


def _times(x: Column) -> Column:
    return (x * F.lit(_MULTIPLIER)).bitwiseAND(F.lit(_LOW))


def _mixed(x: Column, shift: int) -> Column:
    return x.bitwiseXOR(F.shiftrightunsigned(x, shift))


def _number(key: Column, start: Column) -> Column:
    """The four bytes from 0-based ``start`` as a number, the first one lowest; bytes after the end count as 0."""
    total = F.lit(0).cast("long")
    for at in range(4):
        byte = F.conv(F.hex(F.substring(key, start + at + 1, F.lit(1))), 16, 10).cast("long")
        total += F.coalesce(byte, F.lit(0)) * F.lit(256 ** at)
    return total


def murmur2(key: Column) -> Column:
    """32-bit MurmurHash2 of a binary column, as a non-negative long; null for a null key."""
    size = F.octet_length(key)
    words = F.floor(size / 4).cast("int")
    start = F.lit(_SEED).bitwiseXOR(size.cast("long"))
    places = F.when(words > 0, F.sequence(F.lit(0), words - 1)).otherwise(F.array().cast("array<int>"))
    h = F.aggregate(places, start, lambda h, at: _times(h).bitwiseXOR(
        _times(_mixed(_times(_number(key, at * 4)), _SHIFT))))
    h = F.when(size % 4 != 0, _times(h.bitwiseXOR(_number(key, words * 4)))).otherwise(h)
    return _mixed(_times(_mixed(h, 13)), 15)


def producer_partition(key: Column, partitions: int) -> Column:
    """The partition (from 0) that a producer sends a record with this binary key to."""
    return (murmur2(key).bitwiseAND(F.lit((1 << 31) - 1)) % partitions).cast("int")

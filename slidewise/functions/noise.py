"""Repeatable standard-normal draws as a column.

A draw depends only on ``(seed, id, seq)``: take the MD5 hex digest of the
text ``"seed:id:seq"``, read hex digits 1-8 and 9-16 as unsigned integers
``h1`` and ``h2``, map them to ``u = (h + 0.5) / 2^32`` in (0, 1), and apply
the Box-Muller transform ``z = sqrt(-2 ln u1) * cos(2 pi u2)``.

Unlike ``F.randn(seed)``, the value does not change with partitioning or row
order, and it stays a built-in expression (no Python per row).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_TWO_32 = float(1 << 32)


def _unit(hex_digits: Column) -> Column:
    return (F.conv(hex_digits, 16, 10).cast("double") + F.lit(0.5)) / F.lit(_TWO_32)


def standard_normal(id_col: Column | str, seq_col: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """A standard-normal draw fixed by ``(seed, id, seq)``."""
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    seq = F.col(seq_col) if isinstance(seq_col, str) else seq_col
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), ident.cast("string"), seq.cast("string")))
    u1 = _unit(F.substring(digest, 1, 8))
    u2 = _unit(F.substring(digest, 9, 8))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def gaussian(id_col: Column | str, seq_col: Column | str, mean: Column | float = 0.0,
             std: Column | float = 1.0, seed: int = DEFAULT_SEED) -> Column:
    """``mean + std * z`` with ``z`` from :func:`standard_normal`."""
    mean_c = mean if isinstance(mean, Column) else F.lit(float(mean))
    std_c = std if isinstance(std, Column) else F.lit(float(std))
    return mean_c + std_c * standard_normal(id_col, seq_col, seed)

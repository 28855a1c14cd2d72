"""The emitter registry: generator names and ``k=v,k=v`` option overrides.

A run starts only when its generator is exactly ``gaussian_noise`` or
``gaussian_process`` and its options parse: comma-separated pieces, each
with exactly one ``=``; keys taken as written (spaces count), ``mean`` and
``std`` for noise plus ``start`` for walks; values decimal numbers with
optional surrounding spaces; the last of a repeated key wins.  Omitted keys
default to mean 0, std 1 and, for walks, start 0.

Everything here is a column expression, so parsing runs inside generated
code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GENERATORS = ("gaussian_noise", "gaussian_process")
# Keys each generator accepts on the command line.
NOISE_KEYS = ("mean", "std")
WALK_KEYS = ("mean", "std", "start")
DEFAULTS = {"mean": 0.0, "std": 1.0, "start": 0.0}

_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _pieces(options: Column) -> Column:
    return F.transform(F.split(options, ",", -1), lambda p: F.split(p, "=", -1))


def _last_value(pieces: Column, key: str) -> Column:
    matches = F.filter(pieces, lambda kv: kv[0] == F.lit(key))
    return F.when(F.size(matches) > 0, F.trim(F.element_at(matches, -1)[1]).cast("double"))


def parse_registry(series: DataFrame) -> DataFrame:
    """One row per series with ``runnable``, ``reason`` and the parsed ``mean``, ``std``, ``start``."""
    gen, opts = F.col("generator"), F.col("options")
    pieces = _pieces(opts)
    allowed = F.when(gen == "gaussian_noise", F.array(*map(F.lit, NOISE_KEYS))) \
        .otherwise(F.array(*map(F.lit, WALK_KEYS)))
    piece_ok = F.forall(pieces, lambda kv: (F.size(kv) == 2) & F.array_contains(allowed, kv[0]) &
                        kv[1].rlike(_DECIMAL))
    reason = (F.when(gen.isNull() | ~gen.isin(*GENERATORS), F.lit("unknown_generator"))
              .when(opts.isNull(), F.lit("bad_options"))
              .when(~piece_ok, F.lit("bad_options")))
    parsed = series.withColumn("_pieces", pieces).withColumn("reason", reason)
    ok = F.col("reason").isNull()
    values = {k: F.coalesce(_last_value(F.col("_pieces"), k), F.lit(DEFAULTS[k])) for k in WALK_KEYS}
    return parsed.select(
        "series_id", "generator", ok.alias("runnable"), "reason",
        F.when(ok, values["mean"]).alias("mean"), F.when(ok, values["std"]).alias("std"),
        F.when(ok & (gen == "gaussian_process"), values["start"]).alias("start"),
        *[c for c in series.columns if c not in ("series_id", "generator", "options")])


def runnable_series(series: DataFrame) -> DataFrame:
    """Runnable series whose id fits a 32-bit int, as ``id`` with their parameters."""
    parsed = parse_registry(series).where(F.col("runnable"))
    fits = F.col("series_id").between(-(2 ** 31), 2 ** 31 - 1)
    return parsed.where(fits).withColumn("id", F.col("series_id").cast("int"))
